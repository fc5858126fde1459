"""Finding and cutting benchmark passages out of training documents.

Each shard of documents gets a full-text index, which is searched for every phrase of the
benchmark.  Words that the benchmark never uses cannot be part of a phrase, so they only part
the indexed text into stretches, and stretches shorter than the shortest phrase are left out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paddock.llm.fm_index import FMIndex
from paddock.llm.words import find_words, slices, text_bytes
from paddock.sources.tables import read_table

WINDOW = 10
#: Benchmark bytes searched in one pass over the documents; a larger benchmark takes more passes.
BLOCK_BYTES = 8 << 20
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32())]))


@dataclass
class Phrases:
    """Distinct phrases of a block of benchmark items, as numbers of the sorted vocabulary (from 1)."""

    vocabulary: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def benchmark_phrases(items: list[tuple[str | None, str]], window: int) -> Phrases:
    """Every ``window`` consecutive words of an item; an item with fewer words is one phrase."""
    words = find_words(pa.array([text for _, text in items], pa.large_string()), "alphanumeric")
    vocabulary = np.unique(words.hashes)
    symbols = np.searchsorted(vocabulary, words.hashes) + 1
    owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
    for k, (item, _) in enumerate(items):
        own = symbols[words.first[k] : words.first[k + 1]].tolist()
        for at in range(max(1, len(own) - window + 1) if own else 0):
            owners[tuple(own[at : at + window])].add(item)
    table = np.zeros((len(owners), window), np.int64)
    for k, phrase in enumerate(owners):
        table[k, : len(phrase)] = phrase
    return Phrases(vocabulary, table, np.array([len(p) for p in owners], np.int64), [sorted(x - {None}) for x in owners.values()])


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    """The benchmark a few megabytes at a time; one empty block if it has no text."""
    block, size, first = [], 0, True
    for row in benchmark.filter("text IS NOT NULL").select(
            F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append(tuple(row))
        size += len(row[1].encode())
        if size >= BLOCK_BYTES:
            yield block
            block, size, first = [], 0, False
    if block or first:
        yield block


def _search(texts: pa.Array, phrases: Phrases, earlier: pa.Array | None) -> tuple[np.ndarray, pa.Array, list]:
    """Word counts, merged hit spans and sorted items of one shard of texts."""
    words = find_words(texts, "alphanumeric")
    count = len(words.hashes)
    place = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), max(0, len(phrases.vocabulary) - 1))
    known = phrases.vocabulary[place] == words.hashes if len(phrases.vocabulary) else np.zeros(count, bool)
    text_of = words.text_of()
    ends = np.ones(count, bool)  # whether a stretch of known words must end after this word
    ends[:-1] = (text_of[1:] != text_of[:-1]) | ~known[1:]
    starts = np.ones(count, bool)
    starts[1:] = (text_of[1:] != text_of[:-1]) | ~known[:-1]
    first, last = np.flatnonzero(starts & known), np.flatnonzero(ends & known)
    long = last - first + 1 >= phrases.lengths.min(initial=count + 1)
    first, size = first[long], (last - first + 1)[long]
    hits = np.zeros(count + 1, np.int64)
    items: list[set[str]] = [set() for _ in range(len(texts))]
    if len(first):
        shift = np.repeat(np.cumsum(size + 1) - size - 1, size)
        where = np.repeat(first, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        target = shift + where - np.repeat(first, size)
        text = np.zeros(int((size + 1).sum()), np.int64)
        text[target] = place[where] + 1
        word_at = np.zeros(len(text), np.int64)
        word_at[target] = where
        index = FMIndex(text, len(phrases.vocabulary))
        low, high = index.search(phrases.symbols, phrases.lengths)
        found = high - low
        phrase = np.repeat(np.arange(len(found)), found)
        rows = np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())
        at = word_at[index.locate(rows)]
        np.add.at(hits, at, 1)
        np.add.at(hits, at + phrases.lengths[phrase], -1)
        for code in np.unique(text_of[at] * len(found) + phrase).tolist():
            items[code // len(found)].update(phrases.items[code % len(found)])
    hit = np.cumsum(hits[:-1]) > 0
    origin = text_bytes(texts)[1]
    if earlier is not None:
        for k, spans in enumerate(earlier.to_pylist()):
            for span in spans:
                inside = np.searchsorted(words.start, [origin[k] + span["start"], origin[k] + span["end"]])
                hit[inside[0] : inside[1]] = True
    edge = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    opens, closes = edge[::2], edge[1::2] - 1
    # A span ends with its text, even if the next text goes on with hit words.
    borders = np.flatnonzero(hit[1:] & hit[:-1] & (text_of[1:] != text_of[:-1])) if count else np.zeros(0, np.int64)
    opens, closes = np.sort(np.concatenate([opens, borders + 1])), np.sort(np.concatenate([closes, borders]))
    owner = text_of[opens]
    spans = pa.StructArray.from_arrays(
        [pa.array(x.astype(np.int32)) for x in (words.start[opens] - origin[owner], words.end[closes] - origin[owner],
                                                closes - opens + 1)], names=["start", "end", "words"])
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return words.counts, pa.ListArray.from_arrays(pa.array(offsets), spans).cast(_SPANS), [sorted(x) for x in items]


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Mark the words of ``docs`` that lie in an occurrence of a benchmark phrase.

    Words are runs of ASCII letters (read in lower case), digits and non-ASCII characters.
    Adds n_words, spans (merged hits: start and end byte in the text, and the number of words)
    and item_ids (the benchmark items found, sorted as strings) to the columns of ``docs``;
    columns of ``docs`` with these names are replaced.  A null or empty text, and a benchmark
    item without words, hold and match nothing.  An item without an id is searched, but not listed.  Rows are kept as they are, repeated ones too.
    """
    new = ("n_words", "spans", "item_ids")
    result = docs.drop(*new)
    kept = result.columns
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in result.schema]
                       + ["n_words long", "spans array<struct<start:int,end:int,words:int>>", "item_ids array<string>"])
    for number, block in enumerate(_blocks(benchmark)):
        phrases = docs.sparkSession.sparkContext.broadcast(benchmark_phrases(block, window))

        def search(batches: Iterator[pa.RecordBatch], phrases=phrases, first=number == 0) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in slices(batch, "text"):
                    counts, spans, items = _search(shard.column("text"), phrases.value, None if first else shard.column("spans"))
                    if not first:
                        items = [sorted({*a, *b}) for a, b in zip(items, shard.column("item_ids").to_pylist())]
                    yield pa.RecordBatch.from_arrays(
                        [*(shard.column(c) for c in kept), pa.array(counts), spans, pa.array(items, pa.list_(pa.string()))],
                        [*kept, *new])

        result = result.mapInArrow(search, schema)
    return result


def without_spans(text: str, spans: str) -> Column:
    """The text without the bytes of its spans; null if the text is."""
    return F.expr(f"""if({text} IS NULL, NULL, array_join(transform(sequence(0, size({spans})), i -> cast(substring(cast({text} AS binary),
        if(i = 0, 0, {spans}[greatest(i - 1, 0)].end) + 1,
        if(i = size({spans}), octet_length({text}), {spans}[least(i, size({spans}) - 1)].start)
          - if(i = 0, 0, {spans}[greatest(i - 1, 0)].end)) AS string)), ''))""")


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how many of its words repeat a benchmark passage, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["words"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
