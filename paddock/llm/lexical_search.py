"""Ranked search for texts by their words, over impact vectors ordered by length.

A document is a vector with an impact for each term that a query uses; a query is a vector of
term weights, and a document's score is their inner product.  Documents are ordered by the length
of their vectors and cut into buckets.  A bucket whose longest vector cannot reach a query's
threshold, by the Cauchy-Schwarz inequality, is skipped.  Inside a bucket the query's heaviest terms are
multiplied out, and the inequality bounds what the other terms can add.  Only documents that may still
reach the threshold are scored, exactly and in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from paddock.llm.stage import staged
from paddock.llm.tallies import tally
from paddock.llm.words import find_words, slices
from paddock.sources.tables import read_table

#: Query bytes searched in one pass over the documents; more queries take more passes.
BLOCK_BYTES = 2 << 20
#: Vectors in a bucket.
BUCKET_ROWS = 2048
#: The heaviest terms of a query, multiplied out for a whole bucket.
FOCUS_TERMS = 8
_ABOVE = 1 + 1e-9  # covers the rounding of lengths and bounds


def query_blocks(queries: DataFrame, id_column: str) -> Iterator[list[tuple[str | None, str]]]:
    """The different queries with their ids as text, at most about ``BLOCK_BYTES`` at once."""
    block, size = [], 0
    for row in queries.filter("text IS NOT NULL").select(F.col(id_column).cast("string"), "text").distinct().toLocalIterator():
        block.append(tuple(row))
        size += len(row[1].encode())
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _terms(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Term counts of all texts; and text, term number and occurrences of each known term in a text."""
    words = find_words(texts, "alphanumeric")
    place = np.minimum(np.searchsorted(vocabulary, words.hashes), max(0, len(vocabulary) - 1))
    known = vocabulary[place] == words.hashes if len(vocabulary) else np.zeros(len(words.hashes), bool)
    code, times = np.unique(words.text_of()[known] * max(1, len(vocabulary)) + place[known], return_counts=True)
    return words.counts, code // max(1, len(vocabulary)), code % max(1, len(vocabulary)), times


def impact_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document with a term: doc_id, n (its terms, with repeats), the known terms and their occurrences."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                counts, text, term, times = _terms(part.column("text"), known.value)
                offsets = pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32))
                terms, times = (pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (term, times))
                rows = pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts), terms, times], ["doc_id", "n", "terms", "times"])
                yield rows.filter(pa.array(counts > 0))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        task, "doc_id long, n long, terms array<int>, times array<int>")


@dataclass
class Queries:
    """Term weights of a block of queries: ``terms[first[q]:first[q + 1]]``, heaviest first."""

    ids: list[str | None]
    first: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def weighted_queries(block: list[tuple[str | None, str]], vocabulary: np.ndarray, holders: np.ndarray, documents: int) -> Queries:
    """``holders`` counts the documents with each term."""
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    _, query, term, _ = _terms(pa.array([text for _, text in block], pa.large_string()), vocabulary)
    order = np.lexsort((term, -weight[term], query))
    return Queries([name for name, _ in block], np.searchsorted(query, np.arange(len(block) + 1)), term[order], weight[term[order]])


class _Bucket:
    """Vectors of about equal length, listed by term."""

    def __init__(self, batch: pa.RecordBatch, terms: int):
        times, term = batch.column("times").flatten().to_numpy().astype(np.int64), batch.column("terms").flatten().to_numpy()
        row = np.repeat(np.arange(batch.num_rows), np.diff(batch.column("terms").offsets.to_numpy()))
        m = batch.column("m").to_numpy()[row]
        order = np.argsort(term, kind="stable")
        self.row, self.impact = row[order], ((1_000_000_000 * times) // (1000 * times + 8 * m))[order]
        self.start = np.searchsorted(term[order], np.arange(terms + 1))
        self.ids, self.length = batch.column("doc_id").to_numpy(), batch.column("length").to_numpy() * _ABOVE

    def entries(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, impact and weight of every entry of some terms."""
        size = self.start[terms + 1] - self.start[terms]
        at = np.repeat(self.start[terms] - np.cumsum(size) + size, size) + np.arange(size.sum())
        return self.row[at], self.impact[at], np.repeat(weights, size)

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that score ``least`` or more."""
        rows = len(self.ids)
        row, impact, weight = self.entries(terms[:FOCUS_TERMS], weights[:FOCUS_TERMS])
        known = np.bincount(row, impact * weight, rows)
        open_length = np.sqrt(np.maximum(0, np.square(self.length) - np.bincount(row, np.square(impact.astype(float)), rows)))
        others = np.linalg.norm(weights[FOCUS_TERMS:].astype(float))
        survivor = (known + others * open_length) * _ABOVE >= least
        if not survivor.any():
            return self.ids[:0], self.ids[:0]
        row, impact, weight = self.entries(terms, weights)
        here = survivor[row]
        score = np.zeros(rows, np.int64)
        np.add.at(score, row[here], impact[here] * weight[here])
        hit = np.flatnonzero(score >= least)
        return self.ids[hit], score[hit]


def _best(vectors: DataFrame, queries: Queries, terms: int, least: np.ndarray, top: int) -> DataFrame:
    """The ``top`` documents of each query, of those that score at least ``least``: query, rank, doc_id, score."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, least))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, least = shared.value
        least, count = least.copy(), len(queries.ids)
        spans = [slice(a, b) for a, b in zip(queries.first[:-1], queries.first[1:])]
        lengths = np.array([np.linalg.norm(queries.weights[span].astype(float)) for span in spans]) * _ABOVE
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * count
        for batch in batches:
            for at in range(0, batch.num_rows, BUCKET_ROWS):
                part = batch.slice(at, BUCKET_ROWS)
                longest = part.column("length").to_numpy().max()
                open_queries = np.flatnonzero(lengths * longest * _ABOVE >= least)
                bucket = _Bucket(part, terms) if len(open_queries) else None
                for q in open_queries.tolist():
                    ids, scores = bucket.search(queries.terms[spans[q]], queries.weights[spans[q]], least[q])
                    if len(ids):
                        ids, scores = np.append(found[q][0], ids), np.append(found[q][1], scores)
                        order = np.lexsort((ids, -scores))[:top]
                        found[q] = ids[order], scores[order]
                        if len(order) == top:
                            least[q] = max(least[q], scores[order[-1]])
        size = [len(ids) for ids, _ in found]
        if sum(size):
            yield pa.record_batch({"query": pa.array(np.repeat(np.arange(count, dtype=np.int32), size)),
                                   "doc_id": pa.array(np.concatenate([ids for ids, _ in found])),
                                   "score": pa.array(np.concatenate([scores for _, scores in found]))})

    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (vectors.select("doc_id", "m", "length", "terms", "times").mapInArrow(task, "query int, doc_id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top))


def _length() -> Column:
    """The length of a document's impact vector."""
    return F.sqrt(F.expr("aggregate(times, 0D, (total, tf) -> total + pow((1000000000L * tf) div (1000L * tf + 8 * m), 2))"))


def search(docs: DataFrame, queries: DataFrame, id_column: str = "item_id", top: int = 10) -> DataFrame:
    """The ``top`` documents for each query with a score above 0: the query's id, rank, doc_id and score.

    Terms are runs of ASCII letters (read in lower case), digits and non-ASCII characters in the
    whole text.  A term counts once in a query.  Of equal scores the smaller doc_id comes first.
    Null and empty texts have no terms: as documents they are in no statistic, as queries they have
    no result.  Rows without doc_id count in the statistics and are not ranked.  A document given
    twice is ranked twice; a query given twice counts once, and queries with the same id but
    different texts are ranked apart.  Other columns are ignored.
    """
    spark = docs.sparkSession
    kind = queries.schema[id_column].dataType.simpleString()
    result = spark.createDataFrame([], f"`{id_column}` {kind}, rank int, doc_id long, score long")
    for block in query_blocks(queries, id_column):
        vocabulary = np.unique(find_words(pa.array([text for _, text in block], pa.large_string()), "alphanumeric").hashes)
        vectors = staged(impact_vectors(docs, vocabulary), "impact-vectors")
        documents, words = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not documents or not len(vocabulary):
            continue
        size = len(vocabulary)
        holders = tally(vectors.select("terms"), lambda batch, size=size: np.bincount(
            batch.column("terms").flatten().to_numpy(), minlength=size), size)
        asked = weighted_queries(block, vocabulary, holders, documents)
        m = F.lit(10) + F.expr(f"cast((cast(90 * n AS decimal(38, 0)) * {documents}) div {words} AS long)")
        sized = vectors.filter("doc_id IS NOT NULL AND size(terms) > 0").withColumn("m", m).withColumn("length", _length())
        # The longest vectors of all give every query a first threshold.
        longest = sized.select("length").orderBy(F.desc("length")).limit(BUCKET_ROWS).agg(F.min("length")).first()[0]
        head = _best(sized.filter(F.col("length") >= F.lit(longest)), asked, size, np.ones(len(block), np.int64), top)
        least = np.ones(len(block), np.int64)
        for row in head.filter(F.col("rank") == top).select("query", "score").collect():
            least[row["query"]] = row["score"]
        ordered = sized.repartitionByRange(F.desc("length"), F.col("doc_id")).sortWithinPartitions(F.desc("length"), "doc_id")
        names = spark.createDataFrame([(k, name) for k, name in enumerate(asked.ids)], "query int, name string")
        result = result.unionByName(_best(ordered, asked, size, least, top).join(names, "query").select(
            F.col("name").cast(kind).alias(id_column), "rank", "doc_id", "score"))
    return result


def benchmark_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
