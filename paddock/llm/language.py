"""Language identification by error-correcting output codes.

Every language has a codeword of bits.  For each bit, a binary classifier over byte trigrams
tells the languages with a 1 from those with a 0.  A text gets the language whose codeword fits
the classifiers' margins at the least loss, so single wrong bits are outvoted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from paddock.llm.tallies import tally
from paddock.llm.words import slices, text_bytes
from paddock.sources.tables import read_table

_SLOTS = 1 << 15
#: Below this lead over the second language a prediction is marked as ambiguous.
LEAST_LEAD = 0.2


def codewords(languages: int) -> np.ndarray:
    """A matrix of -1 and 1, a row per language: all ways to split up to 5 languages, else the
    best separated of 50 random codes with 10 bits per doubling of their number."""
    if languages <= 5:
        splits = np.arange(1, max(2, 1 << (languages - 1)))
        return np.where((splits[None, :] >> np.arange(languages)[:, None]) & 1, 1, -1)
    random = np.random.default_rng(0)
    codes = [random.choice([-1, 1], (languages, 10 * int(np.ceil(np.log2(languages))))) for _ in range(50)]
    codes = [c[:, np.abs(c.sum(axis=0)) < languages] for c in codes]
    return min(codes, key=lambda c: (c @ c.T / c.shape[1] - 2 * np.eye(languages)).max())


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A slot for the trigram at each byte (letters folded, anything else in ASCII a blank), and text borders."""
    data, offsets = text_bytes(texts)
    byte = np.arange(256)
    letter = np.where((byte >= 65) & (byte <= 90), byte + 32, np.where((byte >= 97) & (byte <= 122) | (byte >= 128), byte, 32))
    folded = np.concatenate([letter.astype(np.uint32)[data], np.full(2, 32, np.uint32)])
    joined = (folded[:-2] << np.uint32(16)) | (folded[1:-1] << np.uint32(8)) | folded[2:]
    return ((joined * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int32), offsets


@dataclass
class LanguageCode:
    """Languages, their codewords and one weight per trigram slot and bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    middle: np.ndarray
    half_gap: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of the likeliest language, its probability, and its lead over the next."""
        slots, offsets = _trigrams(texts)
        margins = np.empty((len(texts), len(self.weights)))
        for bit, weights in enumerate(self.weights):
            sums = np.concatenate([[0.0], np.cumsum(weights[slots], dtype=np.float64)])
            margins[:, bit] = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)
        margins = np.clip((margins - self.middle) / self.half_gap, -3, 3)
        # A classifier that separates its languages further counts for more.
        trust = self.half_gap / self.half_gap.mean()
        loss = (np.log1p(np.exp(-2 * margins[:, None, :] * self.codes)) * trust).sum(axis=2)
        fit = np.exp(loss.min(axis=1, keepdims=True) - loss)
        fit /= fit.sum(axis=1, keepdims=True)
        ranked = np.sort(fit, axis=1)
        return fit.argmax(axis=1), ranked[:, -1], ranked[:, -1] - (ranked[:, -2] if fit.shape[1] > 1 else 0)


def learn_languages(docs: DataFrame) -> LanguageCode | None:
    """Learn from the text and lang of all ``docs`` where neither is null; None if there are none."""
    docs = docs.filter("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    languages = sorted(row["lang"] for row in docs.select("lang").distinct().collect())
    if not languages:
        return None
    number = {name: k for k, name in enumerate(languages)}

    def count(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(len(number) * _SLOTS, np.int64)
        for part in slices(batch, "text"):
            slots, offsets = _trigrams(part.column("text"))
            lang = np.array([number[name] for name in part.column("lang").to_pylist()])
            total += np.bincount(np.repeat(lang, np.diff(offsets)) * _SLOTS + slots, minlength=len(total))
        return total

    share = tally(docs, count, len(languages) * _SLOTS).reshape(len(languages), _SLOTS) + 0.5
    share = share / share.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    if len(languages) == 1:
        return LanguageCode(languages, codes, np.zeros((codes.shape[1], _SLOTS), np.float32), np.zeros(codes.shape[1]), np.ones(codes.shape[1]))
    weights = np.stack([np.log(share[bit > 0].mean(axis=0) / share[bit < 0].mean(axis=0)) for bit in codes.T])
    usual = share @ weights.T  # the margin that each classifier gives a text of each language
    low = np.where(codes > 0, usual, np.inf).min(axis=0)
    high = np.where(codes < 0, usual, -np.inf).max(axis=0)
    return LanguageCode(languages, codes, weights.astype(np.float32), (low + high) / 2, np.maximum((low - high) / 2, 1e-3))


def identify_language(docs: DataFrame, model: LanguageCode | None) -> DataFrame:
    """Add lang_pred, score (0 to 1) and ambiguous to ``docs``, from the whole text alone.

    Texts that are null or have no letter are ``und`` with score 0, as is every text without a
    model.  Columns of ``docs`` with the new names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "ambiguous")
    kept = docs.columns
    learned = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                best, score, lead = learned.value.predict(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array(learned.value.languages).take(pa.array(best)), pa.array(score), pa.array(lead < LEAST_LEAD)],
                    [*kept, "lang_pred", "score", "ambiguous"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.select("*", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "lang_pred string", "score double", "ambiguous boolean"])
    return docs.mapInArrow(predict, schema).withColumns({
        "lang_pred": F.when(letters, F.col("lang_pred")).otherwise("und"), "score": F.when(letters, F.col("score")).otherwise(0.0),
        "ambiguous": ~letters | F.col("ambiguous")})


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the three quarters of them that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_languages(docs.filter(~held_out))
    return identify_language(docs.drop("lang").withColumn("held_out", F.coalesce(held_out, F.lit(False))), model).drop("text")
