"""Removing passages that an earlier document already holds.

Every window of a fixed number of words gets a Rabin-Karp hash.  The hashes are dealt out by
value, and whoever holds all occurrences of a hash knows which documents repeat it.  Answers
go back to the documents, where covered words merge into maximal intervals and are cut.

Windows travel many to a row, as packed bytes: 7 of the hash's 8 bytes (the bucket stands for
the rest), and compressible document and position numbers.  Repeats inside one slice of
documents are settled before anything is sent, so a passage that a third of the corpus holds
costs one entry per slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from paddock.llm.tallies import pack_numbers, unpack_numbers
from paddock.llm.words import Words, find_words, slices, whole, windows
from paddock.sources.tables import read_table

WINDOW = 13
#: Text bytes per bucket; the windows of a bucket are compared in one task's memory.
BUCKET_BYTES = 16 << 20
_PACKED = "bucket int, ids binary, tags binary, counts binary, starts binary, hashes binary"
_COLUMNS = ("ids", "tags", "counts", "starts", "hashes")


def _packed(buckets: np.ndarray, ids: np.ndarray, tags: np.ndarray, owner: np.ndarray, start: np.ndarray,
            hashes: np.ndarray | None) -> pa.RecordBatch:
    """One row per bucket.  ``owner`` points into ``ids`` and ``tags``."""
    order = np.lexsort((start, owner, buckets))
    buckets, owner, start = buckets[order], owner[order], start[order]
    cuts = np.flatnonzero(np.diff(buckets)) + 1
    out = [[] for _ in range(6)]
    for low, high in zip([0, *cuts], [*cuts, len(buckets)]):
        own = owner[low:high]
        firsts = np.flatnonzero(np.diff(own, prepend=-1))
        docs = own[firsts]
        row = (int(buckets[low]), pack_numbers(ids[docs].view(np.uint64), 8), pack_numbers(tags[docs], 4),
               pack_numbers(np.diff(firsts, append=len(own)), 4), pack_numbers(start[low:high], 4),
               b"" if hashes is None else pack_numbers(hashes[order[low:high]], 7))
        for column, value in zip(out, row):
            column.append(value)
    return pa.RecordBatch.from_arrays([pa.array(out[0], pa.int32()), *(pa.array(c, pa.binary()) for c in out[1:])],
                                      ["bucket", *_COLUMNS])


def _unpacked(table: pa.Table, hashed: bool) -> tuple[np.ndarray, ...]:
    """ids and tags per document entry, and owner, start (and hash) per window of all rows."""
    parts = [[unpack_numbers(value.as_py(), size) for value in table.column(name)]
             for name, size in zip(_COLUMNS, (8, 4, 4, 4, 7)) if hashed or name != "hashes"]
    ids, tags, counts, *rest = (np.concatenate(p) if p else np.zeros(0, np.uint64) for p in parts)
    return ids.view(np.int64), tags, np.repeat(np.arange(len(ids)), counts.astype(np.int64)), *rest


def _later(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether the same hash also occurs with a smaller id."""
    order = np.argsort(hashes, kind="stable")
    runs = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
    least = np.minimum.reduceat(ids[order], runs) if len(order) else ids
    later = np.empty(len(hashes), bool)
    later[order] = ids[order] > np.repeat(least, np.diff(runs, append=len(order)))
    return later


def _kept_text(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    kept = np.flatnonzero(keep)
    first = np.searchsorted(kept, words.first)
    size = words.end[kept] - words.start[kept] + 1
    sums = np.concatenate([[0], np.cumsum(size)])
    source = np.repeat(words.start[kept] - sums[:-1], size) + np.arange(sums[-1])
    joined = np.append(words.data, np.uint8(32))[source]
    joined[sums[1:] - 1] = 32
    joined = joined.tobytes()
    return pa.array([joined[a : max(a, b - 1)].decode() for a, b in zip(sums[first[:-1]].tolist(), sums[first[1:]].tolist())],
                    pa.string())


def remove_repeats(docs: DataFrame, window: int = WINDOW, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Cut every word covered by a window that also starts in a document with a smaller doc_id.

    Words are runs of anything but ASCII white space, unchanged.  Windows are judged on the
    input, so the result does not depend on any order of removal.  Returns doc_id, n_words,
    n_removed and kept_text (the kept words, joined by one space), a row per input row.  Null
    and empty texts have no words.  Rows with a null doc_id keep all their words and take none
    from others; rows with the same doc_id take none from each other.

    Hashes have 56 bits besides the bucket's; two different windows among n share one with a
    chance of about n^2 / (buckets * 2^57), under 1 % for a gigabyte of text.
    """
    spark = docs.sparkSession
    total = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // bucket_bytes))
    # Rows that share a doc_id but not the text are told apart by the tag.
    tagged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                         F.pmod(F.xxhash64("doc_id", "text"), F.lit((1 << 31) - 1)).alias("tag"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"))
                start = np.flatnonzero(whole(words, window))
                if not len(start):
                    continue
                hashes, owner = windows(words.hashes, window)[start], words.text_of()[start]
                ids, tags = part.column("doc_id").to_numpy(), part.column("tag").to_numpy()
                later = _later(hashes, ids[owner])
                start -= words.first[owner]
                if later.any():  # settled here: straight on to the documents
                    yield _packed(-1 - (tags[owner[later]] % buckets), ids, tags, owner[later], start[later], None)
                ahead = ~later
                bucket = ((hashes[ahead] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
                yield _packed(bucket.astype(np.int64), ids, tags, owner[ahead], start[ahead], hashes[ahead])

    def answer(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            return table.set_column(0, "bucket", pa.array([-1 - key[0].as_py()] * len(table), pa.int32()))
        ids, tags, owner, start, hashes = _unpacked(table, hashed=True)
        later = _later(hashes, ids[owner])
        if not later.any():
            return table.slice(0, 0)
        owner = owner[later]
        return pa.Table.from_batches([_packed((tags[owner] % np.uint64(buckets)).astype(np.int64), ids, tags, owner,
                                              start[later], None)])

    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        ids, tags, owner, start = _unpacked(answers, hashed=False)
        order = np.lexsort((tags[owner], ids[owner]))
        own_id, own_tag, start = ids[owner][order], tags[owner][order].astype(np.int64), start[order].astype(np.int64)
        out = []
        for batch in texts.combine_chunks().to_batches():
            for part in slices(batch, "text"):
                words = find_words(part.column("text"))
                edges = np.zeros(len(words.hashes) + 1, np.int64)
                for k, (doc, tag) in enumerate(zip(part.column("doc_id").to_pylist(), part.column("tag").to_pylist())):
                    if doc is None:
                        continue
                    low, high = np.searchsorted(own_id, [doc, doc + 1])
                    if low < high:
                        low, high = low + np.searchsorted(own_tag[low:high], [tag, tag + 1])
                        np.add.at(edges, words.first[k] + start[low:high], 1)
                        np.add.at(edges, words.first[k] + start[low:high] + window, -1)
                gone = np.cumsum(edges[:-1]) > 0
                removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
                out.append(pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words.counts), pa.array(np.diff(removed)), _kept_text(words, ~gone)],
                    ["doc_id", "n_words", "n_removed", "kept_text"]))
        return pa.Table.from_batches(out, result)

    result = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])
    answers = (tagged.filter("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(ask, _PACKED)
               .groupBy("bucket").applyInArrow(answer, _PACKED))
    placed = tagged.withColumn("bucket", (F.col("tag") % buckets).cast("int"))
    return placed.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document after its repeated 13-word passages are cut: word counts and a digest of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
