"""Toxicity by a classifier chain.

Categories are predicted one after another by linear models over the words of a document and
their stems, so that inflected and compound words count too; each model also sees the
probabilities of the categories before it.  In training these come from models fitted without the
row in question (out-of-fold), as they would for a new document: the words, too, are chosen without it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from paddock.llm.stage import staged
from paddock.llm.tallies import pack_numbers, unpack_numbers
from paddock.llm.words import Words, byte_values, find_words, mixed, slices
from paddock.sources.tables import read_table

#: Text bytes handled at once in a task, which takes many times as much memory; a longer text is handled alone.
TEXT_BYTES = 1 << 20
#: The most labelled documents that the models are fitted on.
SAMPLE_ROWS = 10_000
#: The most words and stems used for each language.
FEATURES = 512
#: The deviation from an even spread over both classes, in standard deviations, that a word must exceed.
LEAST_DEVIATION = 3.5
#: Characters from the start of a word that make its stems.
STEMS = range(4, 8)
_SLOTS = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _stems(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length in ``STEMS``, the hashed stems and the numbers of the words that are longer."""
    values = byte_values("alphanumeric")
    begins = np.flatnonzero((words.data & 0xC0) != 0x80)
    data = np.append(words.data, np.zeros(3, np.uint8))
    character, inside = values[data[begins]], np.ones(len(begins), bool)
    for k in (1, 2, 3):
        inside &= (data[begins + k] & 0xC0) == 0x80
        character = np.where(inside, character * _BASE + values[data[begins + k]], character)
    first, end = np.searchsorted(begins, words.start), np.searchsorted(begins, words.end)
    word, stem = np.arange(len(first)), np.zeros(len(first), np.uint64)
    for length in range(1, STEMS.stop):
        longer = end[word] - first[word] > length
        word = word[longer]
        stem = stem[longer] * _BASE + character[first[word] + length - 1]
        if length in STEMS:
            yield mixed(stem + np.uint64(length)), word


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct slots of the words and stems of each text, with the text's number."""
    words = find_words(texts, "alphanumeric")
    text_of = words.text_of()
    code = np.unique(np.concatenate([text_of[word] * _SLOTS + (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
                                     for hashes, word in [(words.hashes, np.arange(len(text_of))), *_stems(words)]]))
    return code % _SLOTS, code // _SLOTS


@dataclass
class Texts:
    """Which features each text has, and a few numbers per text besides."""

    text: np.ndarray
    column: np.ndarray
    columns: int
    numbers: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, weights[self.column], len(self.numbers)) + self.numbers @ weights[self.columns:]

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(self.column, values[self.text], self.columns), values @ self.numbers])

    def take(self, rows: np.ndarray) -> Texts:
        """The texts for which ``rows`` is true."""
        here = rows[self.text]
        return Texts((np.cumsum(rows) - 1)[self.text[here]], self.column[here], self.columns, self.numbers[rows])

    def with_number(self, values: np.ndarray) -> Texts:
        return Texts(self.text, self.column, self.columns, np.column_stack([self.numbers, values]))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _fit(x: Texts, y: np.ndarray, penalty: float = 0.1, steps: int = 10) -> np.ndarray:
    """Weights of a ridge logistic regression: Newton steps, each solved by conjugate gradients."""
    weights = np.zeros(x.columns + x.numbers.shape[1])
    for _ in range(steps):
        p = _sigmoid(x.times(weights))
        curve = p * (1 - p) + 1e-6
        scale = np.concatenate([np.bincount(x.column, curve[x.text], x.columns), curve @ np.square(x.numbers)]) + penalty
        rest = x.sums(y - p) - penalty * weights
        step, ahead = np.zeros(len(weights)), rest / scale
        size = goal = rest @ ahead
        for _ in range(25):
            if size <= 1e-8 * goal:
                break
            image = x.sums(curve * x.times(ahead)) + penalty * ahead
            length = size / (ahead @ image)
            step += length * ahead
            rest = rest - length * image
            size, before = rest @ (rest / scale), size
            ahead = rest / scale + size / before * ahead
        weights += step * min(1.0, 4 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-4:
            break
    return weights


@dataclass
class Chain:
    """Linear models in order; model k takes the word features, a constant and k probabilities."""

    categories: list[str]
    slots: np.ndarray  # the word slots used, sorted
    weights: list[np.ndarray]

    def texts(self, slots: np.ndarray, text_of: np.ndarray, count: int) -> Texts:
        return _texts(self.slots, slots, text_of, count)

    def predict(self, texts: pa.Array) -> np.ndarray:
        x = self.texts(*_words(texts), len(texts))
        for weights in self.weights:
            x = x.with_number(_sigmoid(x.times(weights)))
        return x.numbers[:, 1:]


def _texts(chosen: np.ndarray, slots: np.ndarray, text_of: np.ndarray, count: int) -> Texts:
    place = np.minimum(np.searchsorted(chosen, slots), max(0, len(chosen) - 1))
    known = chosen[place] == slots if len(chosen) else np.zeros(len(slots), bool)
    return Texts(text_of[known], place[known], len(chosen), np.ones((count, 1)))


def _telling_slots(sample: DataFrame, categories: list[str], folds: int) -> list[np.ndarray]:
    """The slots whose texts differ most from the other texts of their language, by the signed root of chi-squared.

    Counted in Spark.  Entry f is chosen without fold f, the last one from all rows.
    """
    def sums(out: int) -> list[Column]:
        inside = F.col("fold") != out
        return [F.count_if(inside).alias(f"n_{out}"),
                *(F.sum(F.when(inside, F.col(name)).otherwise(0)).alias(f"{name}_{out}") for name in categories)]

    every = [column for out in range(folds + 1) for column in sums(out)]
    counts = sample.select("_lang", "fold", *categories, F.explode("slots").alias("slot")).groupBy("_lang", "slot").agg(*every)
    totals = sample.groupBy("_lang").agg(*every)
    totals = totals.select("_lang", *(F.col(c).alias(f"all_{c}") for c in totals.columns[1:]))

    def score(out: int) -> Column:
        deviations = []
        for name in categories:
            share = F.coalesce(F.try_divide(F.col(f"all_{name}_{out}"), F.col(f"all_n_{out}")), F.lit(0.0))
            likely = F.col(f"n_{out}") * share
            deviations.append(F.abs(F.col(f"{name}_{out}") - likely) / F.sqrt(likely * (1 - share) + 1))
        return F.greatest(*deviations, F.lit(0.0))

    scores = F.explode(F.array(*(F.struct(F.lit(out).alias("out"), score(out).alias("score")) for out in range(folds + 1))))
    best = Window.partitionBy("_lang", "out").orderBy(F.desc("score"), "slot")
    chosen = (counts.join(totals, "_lang").select("_lang", "slot", scores.alias("_s")).select("_lang", "slot", "_s.*")
              .filter(F.col("score") > LEAST_DEVIATION).withColumn("place", F.row_number().over(best))
              .filter(F.col("place") <= FEATURES).select("out", "slot").distinct().collect())
    return [np.array(sorted(slot for which, slot in chosen if which == out), np.int64) for out in range(folds + 1)]


def _direction(x: Texts) -> np.ndarray:
    """The direction in which the features of some texts vary most, by power iteration."""
    mean = np.bincount(x.column, minlength=x.columns) / max(1, len(x.numbers))
    words = Texts(x.text, x.column, x.columns, np.zeros((len(x.numbers), 0)))
    direction = np.random.default_rng(1).standard_normal(x.columns)
    for _ in range(50):
        along = words.times(direction) - mean @ direction
        direction = words.sums(along) - mean * along.sum()
        direction /= max(1e-12, np.linalg.norm(direction))
    return direction


def _two_kinds(x: Texts, y: np.ndarray, slots: np.ndarray, like: dict[int, float]) -> tuple[np.ndarray, dict[int, float]]:
    """Part the texts of a category in two by their main direction, turned to agree with the direction ``like``."""
    inside = y == 1
    if not inside.any() or not x.columns:
        return np.zeros((len(y), 2)), like
    direction = _direction(x.take(inside))
    if sum(value * like.get(slot, 0.0) for slot, value in zip(slots.tolist(), direction.tolist())) < 0:
        direction = -direction
    along = np.bincount(x.text, direction[x.column], len(y))
    side = along > along[inside].mean() + 1e-9
    return np.column_stack([inside & side, inside & ~side]).astype(float), dict(zip(slots.tolist(), direction.tolist()))


def fit_chain(docs: DataFrame, labels: DataFrame, categories: dict[str, Column], kinds_of: str | None = None,
              sample_rows: int = SAMPLE_ROWS, folds: int = 4) -> Chain:
    """Fit a chain on at most ``sample_rows`` labelled documents, chosen by the hash of their id;
    of documents with the same words, repeated rows among them, one counts.

    ``categories`` gives, in chain order, a 0/1 expression over the columns of ``labels`` and
    ``text`` for each category; rows where one is null are left out.  The documents of the category
    ``kinds_of`` are parted in two kinds by their words, and ``kind_1`` and ``kind_2`` lead the
    chain.  Words are chosen for each language if ``docs`` has a column ``lang``.  A document
    without text has no words.  With no labelled rows every probability is 0.5.

    Words are counted in Spark; the driver gets the chosen words, and which of them each sampled
    document has.  Whole texts are read, a few megabytes at a time or the longest text alone.
    """
    chosen = labels.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    language = F.coalesce(F.col("lang"), F.lit("")) if "lang" in docs.columns else F.lit("")
    names = list(categories)
    rows = docs.select("doc_id", "text", language.alias("_lang")).join(chosen, "doc_id").select(
        F.xxhash64("doc_id").alias("order"), "_lang", "text", *(value.cast("int").alias(name) for name, value in categories.items())).dropna(subset=names)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES):
                found, text_of = _words(part.column("text"))
                first = np.searchsorted(text_of, np.arange(part.num_rows + 1)).astype(np.int32)
                slots = pa.ListArray.from_arrays(pa.array(first), pa.array(found.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("order", "_lang", *names)), slots],
                                                 ["order", "_lang", *names, "slots"])

    schema = ", ".join(["order long, _lang string", *(f"`{name}` int" for name in names), "slots array<int>"])
    same = Window.partitionBy("slots").orderBy("order", "_lang", *names)
    sample = staged(rows.mapInArrow(find, schema).withColumn("copy", F.row_number().over(same)).filter("copy = 1")
                    .withColumn("fold", F.pmod("order", F.lit(folds)).cast("int")).drop("copy"), "toxicity-sample")
    telling = _telling_slots(sample, names, folds)
    used = np.unique(np.concatenate(telling))

    def only_used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [value.values.to_numpy() for value in batch.column("slots")]
            packed = [pack_numbers(own[np.isin(own, used, assume_unique=True)], 3) for own in slots]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("order", "fold", *names)), pa.array(packed, pa.binary())],
                                             ["order", "fold", *names, "words"])

    schema = ", ".join(["order long, fold int", *(f"`{name}` int" for name in names), "words binary"])
    known = sorted(map(tuple, sample.mapInArrow(only_used, schema).collect()))
    found = [unpack_numbers(bytes(row[-1]), 3).astype(np.int64) for row in known]
    flat, text_of = np.concatenate([*found, np.zeros(0, np.int64)]), np.repeat(np.arange(len(found)), [len(f) for f in found])
    fold = np.array([row[1] for row in known], int)
    y = np.array([row[2:-1] for row in known], float).reshape(len(known), len(names))

    # One view of the sample per fold left out, and the whole of it as the last.
    views = [_texts(slots, flat, text_of, len(known)) for slots in telling]
    inside = [fold != out for out in range(folds + 1)]
    answers = [y] * (folds + 1)
    chain = Chain(names, telling[-1], [])
    if kinds_of is not None:
        chain.categories, like = ["kind_1", "kind_2", *names], {}
        for out in reversed(range(folds + 1)):
            own = np.where(inside[out], y[:, names.index(kinds_of)], 0)
            kinds, direction = _two_kinds(views[out], own, telling[out], like)
            like = like or direction
            answers[out] = np.column_stack([kinds, y])
    for k in range(len(chain.categories)):
        chain.weights.append(_fit(views[-1], answers[-1][:, k]))
        unseen = np.full(len(known), 0.5)
        for out in range(folds):
            if inside[out].any() and not inside[out].all():
                weights = _fit(views[out].take(inside[out]), answers[out][inside[out], k])
                unseen[~inside[out]] = _sigmoid(views[out].take(~inside[out]).times(weights))
        views = [x.with_number(unseen) for x in views]
    return chain


def predict_chain(docs: DataFrame, chain: Chain) -> DataFrame:
    """Add a probability column ``p_<category>`` for each category to ``docs``.

    Columns of ``docs`` with these names are replaced.  Null and empty texts have no words and
    get the probabilities that the constant alone gives.
    """
    new = [f"p_{name}" for name in chain.categories]
    docs = docs.drop(*new)
    kept = docs.columns
    model = docs.sparkSession.sparkContext.broadcast(chain)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES):
                p = model.value.predict(part.column("text"))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *(pa.array(p[:, k]) for k in range(len(new)))], [*kept, *new])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), *(f"`{name}` double" for name in new)])
    return docs.mapInArrow(score, schema)


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> Chain:
    """The chain kind_1, kind_2, toxic: labels only say whether a document is toxic, so its kind is found from the words."""
    return fit_chain(docs, labels.select("doc_id", "toxic"), {"toxic": F.col("toxic")}, kinds_of="toxic")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its category probabilities, and whether it is rejected as toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    scored = predict_chain(docs, toxicity_chain(docs, read_table(spark, data_dir, "labels")))
    return scored.drop("text", "lang").withColumn("rejected", F.col("p_toxic") >= 0.5)
