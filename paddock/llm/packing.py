"""Packing token pieces into training sequences by linear grouping and best fit.

A piece is at most as long as a sequence, so the whole corpus is described by the count of
pieces of each length: a table of at most ``capacity`` rows.  The packing is planned on that
table.  Large lengths are rounded up within groups of equal cardinality, which leaves few
sizes; full configurations of these sizes are chosen; real lengths replace the rounded ones;
then small lengths go best-fit into the space that is left.  The plan consists of runs ("the
next 5,000 pieces of length 731 go to the next 5,000 sequences at offset 3,200"), so it stays
small for any corpus, and Spark gives each piece its place by length and rank.
"""

from __future__ import annotations

import bisect
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from paddock.llm.stage import staged
from paddock.llm.words import find_words, slices
from paddock.sources.tables import read_table

CAPACITY = 4096
END_ID = 1
_WORDS_AT_ONCE = 50_000


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words seen before in this process.

    For tokenizers that never join text across white space.  New words are encoded many at a
    time with a lone ``0`` between them, whose id marks the borders; words that hold a ``0`` or
    could hold a special token go one by one.  Words are told apart by their 64-bit hash.
    """

    def __init__(self, definition: str, most_words: int = 2_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.most_words = Tokenizer.from_str(definition), most_words
        border = self._encode(["0"])[0]
        if len(border) != 1:
            raise ValueError("this tokenizer has no single id for a lone 0")
        self.border = border[0]
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted hashes
        self.begin = self.length = np.zeros(0, np.int64)
        self.table = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        odd = [i for i, word in enumerate(words) if "0" in word or "<" in word]
        alone = dict(zip(odd, self._encode([words[i] for i in odd])))
        joined = " 0 ".join("" if i in alone else word for i, word in enumerate(words)) + " 0"
        ids = np.array(self._encode([joined])[0], np.uint32)
        ends = np.flatnonzero(ids == self.border)
        lengths = np.diff(ends, prepend=-1) - 1
        ids = np.delete(ids, ends)
        if odd:
            ids = np.insert(ids, np.repeat(np.cumsum(lengths)[odd], [len(alone[i]) for i in odd]),
                            [x for i in odd for x in alone[i]])
            lengths[odd] = [len(alone[i]) for i in odd]
        return ids, lengths

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        parts = [self._word_ids(words[at : at + _WORDS_AT_ONCE]) for at in range(0, len(words), _WORDS_AT_ONCE)]
        length = np.concatenate([lengths for _, lengths in parts])
        begin = np.cumsum(length) - length + len(self.table)
        self.table = np.concatenate([self.table, *(ids for ids, _ in parts)])
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.known, self.begin, self.length = (np.insert(old, at, new[order]) for old, new in (
            (self.known, hashes), (self.begin, begin), (self.length, length)))

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a batch of texts, each followed by ``end_id``, and where each text's ids begin."""
        words = find_words(texts)
        found = pa.array(words.hashes).dictionary_encode()
        distinct, codes = found.dictionary.to_numpy(), found.indices.to_numpy()
        at = np.searchsorted(self.known, distinct)
        new = np.append(self.known, np.uint64(0))[at] != distinct
        new |= at == len(self.known)
        if len(self.known) + new.sum() > self.most_words:
            self._forget()
            new[:] = True
        if new.any():
            where = np.zeros(len(distinct), np.int64)
            where[codes] = np.arange(len(codes))
            data = words.data.tobytes()
            self._learn(distinct[new], [data[a:b].decode() for a, b in zip(words.start[where[new]].tolist(),
                                                                         words.end[where[new]].tolist())])
        at = np.searchsorted(self.known, distinct)
        begin, length = np.append(self.begin[at], len(self.table)), np.append(self.length[at], 1)
        codes = np.insert(codes.astype(np.int64), words.first[1:], len(distinct))  # the end of each text
        taken = length[codes]
        sums = np.concatenate([[0], np.cumsum(taken)])
        ids = np.append(self.table, np.uint32(end_id))[np.repeat(begin[codes] - sums[:-1], taken) + np.arange(sums[-1])]
        return ids, sums[words.first + np.arange(len(words.first))]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The token ids of whole texts, cut into pieces of at most ``capacity``.

    Returns doc_id, piece (from 0), start (ids before it), length and ids (little-endian
    unsigned 32-bit numbers).  Each document ends with ``end_id``; a null text is empty, so
    it gives one piece with that id alone.  Only documents over ``capacity`` are cut.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(definition.value)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, first = encode(part.column("text"), end_id)
                cuts = -(-np.diff(first) // capacity)
                row = np.repeat(np.arange(part.num_rows), cuts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
                low = first[row] + piece * capacity
                high = np.minimum(low + capacity, first[row + 1])
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").take(pa.array(row)), "piece": pa.array(piece.astype(np.int32)),
                    "start": pa.array(piece * capacity), "length": pa.array(high - low),
                    "ids": pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(low, high)], pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {kind}, piece int, start long, length long, ids binary")


class _Sequences:
    """Runs of sequences with equal free space, and the placements made so far."""

    def __init__(self, capacity: int):
        self.capacity, self.count = capacity, 0
        self.free: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.spaces: list[int] = []
        self.places: list[tuple[int, int, int, int, int]] = []
        self.used: dict[int, int] = defaultdict(int)

    def open(self, number: int) -> tuple[int, int]:
        self.count += number
        return self.count - number, number

    def put_back(self, run: tuple[int, int], space: int) -> None:
        if space and run[1]:
            if not self.free[space]:
                bisect.insort(self.spaces, space)
            self.free[space].append(run)

    def take(self, space: int) -> tuple[int, int]:
        run = self.free[space].pop()
        if not self.free[space]:
            self.spaces.remove(space)
        return run

    def place(self, length: int, first_sequence: int, number: int, space: int) -> None:
        """The next ``number`` pieces of ``length`` go one each to sequences with ``space`` left."""
        self.places.append((length, self.used[length], number, first_sequence, self.capacity - space))
        self.used[length] += number


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY, groups: int = 24, most: int = 4) -> tuple[list, int]:
    """Places for all pieces, given how many there are of each length, and the number of sequences.

    A place is (length, first rank, number, first sequence, offset).  Lengths over
    ``capacity / (most + 1)`` are large: at most ``most`` of them share a sequence.
    """
    bins = _Sequences(capacity)
    left = {n: c for n, c in sorted(counts.items(), reverse=True) if c > 0}
    large = {n: c for n, c in left.items() if n * (most + 1) > capacity}

    # Linear grouping: descending lengths in groups of equal cardinality, each rounded up to its largest.
    share = -(-sum(large.values()) // groups) if large else 1
    members: list[list[list[int]]] = []
    room = 0
    for length, number in large.items():
        while number:
            if not room:
                members.append([])
                room = share
            now = min(number, room)
            members[-1].append([length, now])
            number, room = number - now, room - now
    size = [group[0][0] for group in members]
    remaining = [sum(n for _, n in group) for group in members]

    # Configurations: for the largest size left, the fullest combination with sizes still left.
    options = defaultdict(list)
    for k in range(1, most + 1):
        for combo in combinations_with_replacement(range(len(size)), k):
            if (total := sum(size[g] for g in combo)) <= capacity:
                options[combo[0]].append((total, combo))
    for g in range(len(size)):
        for _, combo in sorted(options[g], reverse=True):
            times = min(remaining[x] // combo.count(x) for x in set(combo))
            if not times:
                continue
            # Real lengths replace the rounded ones; sequences with equal lengths stay one run.
            runs = [(*bins.open(times), capacity)]
            for x in combo:
                remaining[x] -= times
                after = []
                for first, number, space in runs:
                    while number:
                        length, there = members[x][0]
                        now = min(number, there)
                        bins.place(length, first, now, space)
                        after.append((first, now, space - length))
                        first, number = first + now, number - now
                        if now == there:
                            members[x].pop(0)
                        else:
                            members[x][0][1] -= now
                runs = after
            for first, number, space in runs:
                bins.put_back((first, number), space)

    # Best fit for the small ones, largest first.
    for length, number in left.items():
        if length in large:
            continue
        while number:
            at = bisect.bisect_left(bins.spaces, length)
            if at == len(bins.spaces):
                bins.put_back(bins.open(-(-number * length // capacity)), capacity)
                continue
            space = bins.spaces[at]
            first, there = bins.take(space)
            now = min(number, there)
            bins.place(length, first, now, space)
            bins.put_back((first, now), space - length)
            bins.put_back((first + now, there - now), space)
            number -= now
    return bins.places, bins.count


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with doc_id, piece and length (1 to ``capacity``).

    Offsets are gapless from 0 in each sequence.  Pieces of one length are interchangeable,
    so repeated rows need no care.  ``pieces`` is read three times: pass a written table.
    The plan has a few rows per length, at most some ten thousand, whatever the corpus size.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, _ = plan_packing(counts, capacity)
    plan = spark.createDataFrame(places or [(0, 0, 0, 0, 0)],
                                 "length long, first_rank long, number long, first_sequence long, offset long")
    # A length may hold any share of the pieces: rank them in about sqrt(n) salted runs.
    salts = max(1, int(sum(counts.values()) ** 0.5))
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = (salted.groupBy("length", "_salt").count()
             .select("length", "_salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    run = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")
    ranked = (salted.withColumn("_number", F.row_number().over(run)).join(bases, ["length", "_salt"])
              .withColumn("_rank", F.col("_before") + F.col("_number") - 1))
    inside = (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("first_rank") + F.col("number"))
    return (ranked.join(F.broadcast(plan.withColumnRenamed("length", "_length")),
                        (F.col("length") == F.col("_length")) & inside)
            .withColumn("sequence_id", F.col("first_sequence") + F.col("_rank") - F.col("first_rank"))
            .select(*pieces.columns, "sequence_id", "offset"))


def default_tokenizer() -> str:
    """The word-level BPE definition in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences_job(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document in as few sequences of at most 4,096 tokens as the packing finds."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer_path or default_tokenizer())
    written = staged(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces")
    return pack(written).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
