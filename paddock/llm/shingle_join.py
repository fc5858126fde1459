"""Near-duplicate documents: an exact Jaccard join on word shingles, by vertical partitioning.

All shingles have one global order, rare ones first.  It is cut into fragments, so that each
document's set falls into segments; the overlap of two documents is counted segment by segment
and summed per pair.

Which pairs are compared follows from the same order: two similar sets share one of their first
shingles, at places that leave enough of both for the overlap they need.  Documents with equal
sets are one node.  In a long list of nodes that share a shingle, all are first compared with
the most promising one; afterwards only pairs that are not yet connected are left.  So a group
of thousands of near copies takes about one comparison per copy, and no link that connects two
groups is lost.

Every node has a signature with a bit for each shingle or two: the parity of the number of its
shingles that fall on that bit.  Two sets differ in at least as many shingles as their signatures
differ in bits, so most pairs that are not similar are dropped before a set is moved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paddock.llm.components import connected
from paddock.llm.stage import staged
from paddock.llm.tallies import pack_numbers, tally, unpack_numbers
from paddock.llm.words import Words, find_words, mixed, slices, whole, windows
from paddock.sources.tables import read_table

#: Text bytes handled at once in a task, which takes many times as much memory; a longer text is handled alone.
TEXT_BYTES = 1 << 20
#: Counters for words and for shingles; the order needs no exact counts.
WORD_COUNTERS = 1 << 20
SHINGLE_COUNTERS = 1 << 21
FRAGMENTS = 8
#: Marks for the documents whose sets are compared.
MARKS = 1 << 21
#: Lists up to this length are compared pair by pair at once.
SHORT_LIST = 8
#: Bytes of packed entries in a bucket, which is compared in one task's memory.
BUCKET_BYTES = 16 << 20
_CLASS_SHIFT = np.uint64(58)


def _counter(hashes: np.ndarray, counters: int) -> np.ndarray:
    return (hashes & np.uint64(counters - 1)).astype(np.int64)


def _shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every shingle, repeats included.

    A text with fewer words than ``length`` has its whole word sequence as one shingle, an
    empty one none.
    """
    at = np.flatnonzero(whole(words, length))
    hashes, firsts = [windows(words.hashes, length)[at]], [at]
    for short in range(1, length):
        at = words.first[:-1][words.counts == short]
        firsts.append(at)
        hashes.append(mixed(windows(words.hashes, short)[at] + np.uint64(short)) if len(at) else np.zeros(0, np.uint64))
    return np.concatenate(hashes), np.concatenate(firsts)


@dataclass
class ShingleOrder:
    """A global order of shingles, rarest first.

    A shingle of rare words is rare, so most classes stand for the count that the counts of its
    words make likely.  The highest classes are for shingles that were counted more often than
    chance explains: phrases and passages that many documents share.
    """

    length: int
    word_bits: np.ndarray
    total_bits: float
    shingle_class: np.ndarray

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's distinct shingles as numbers that sort in the global order, with the text's number."""
        words = find_words(texts, "folded")
        hashes, first = _shingles(words, self.length)
        sums = np.concatenate([[0.0], np.cumsum(self.word_bits[_counter(words.hashes, WORD_COUNTERS)], dtype=np.float64)])
        last = np.minimum(first + self.length, words.first[1:][words.text_of()[first]])
        likely = np.round(sums[last] - sums[first] - (self.length - 1) * self.total_bits)
        level = np.maximum(np.clip(likely + 39, 0, 39).astype(np.uint64), self.shingle_class[_counter(hashes, SHINGLE_COUNTERS)])
        tokens, owner = (level << _CLASS_SHIFT) | (hashes >> np.uint64(6)), words.text_of()[first]
        order = np.lexsort((tokens, owner))
        tokens, owner = tokens[order], owner[order]
        new = np.ones(len(tokens), bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
        return tokens[new], owner[new]


def shingle_order(docs: DataFrame, length: int) -> ShingleOrder:
    """Count the words and shingles of all documents."""

    def count(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(WORD_COUNTERS + SHINGLE_COUNTERS, np.int64)
        for part in slices(batch, "text", 2 * TEXT_BYTES):
            words = find_words(part.column("text"), "folded")
            total[:WORD_COUNTERS] += np.bincount(_counter(words.hashes, WORD_COUNTERS), minlength=WORD_COUNTERS)
            total[WORD_COUNTERS:] += np.bincount(_counter(_shingles(words, length)[0], SHINGLE_COUNTERS), minlength=SHINGLE_COUNTERS)
        return total

    counts = tally(docs.select("text"), count, WORD_COUNTERS + SHINGLE_COUNTERS)
    words, shingles = counts[:WORD_COUNTERS], counts[WORD_COUNTERS:]
    # Bits are whole sixteenths, so that their sums do not depend on the order of addition.
    excess = 3 * np.log2(np.maximum(shingles / max(1.0, shingles.mean()), 1))
    return ShingleOrder(length, np.round(16 * np.log2(np.maximum(words, 1))).astype(np.float32) / 16,
                        round(16 * float(np.log2(max(1, words.sum())))) / 16,
                        np.where(excess >= 1, np.minimum(39 + excess, 63), 0).astype(np.uint8))


def _mark(ids: pa.Array) -> np.ndarray:
    return _counter(mixed(ids.to_numpy().view(np.uint64)), MARKS)


def _nodes(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each text's whole set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(tokens))])
    return mixed(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _signatures(tokens: np.ndarray, owner: np.ndarray, size: np.ndarray) -> pa.ListArray:
    """For each text 2^k numbers of 64 bits, about a bit for each shingle; one number at least."""
    numbers = np.int64(1) << np.ceil(np.log2(np.maximum(size, 128) / 128)).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(numbers)])
    bits = np.zeros(offsets[-1], np.uint64)
    place = (tokens >> np.uint64(6)).astype(np.int64) & (numbers[owner] - 1)
    np.bitwise_xor.at(bits, offsets[owner] + place, np.uint64(1) << (tokens & np.uint64(63)))
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(bits.view(np.int64)))


def _differing_bits(a: str, b: str) -> Column:
    """In how many bits two signatures differ; the longer one is folded to the length of the other."""
    def folded(long: str, short: str) -> str:
        return (f"transform({short}, (x, i) -> aggregate(sequence(i, size({long}) - 1, size({short})), 0L, (sum, k) -> sum ^ {long}[k]))")

    return F.expr(f"aggregate(zip_with({folded(a, f'if(size({a}) < size({b}), {a}, {b})')}, "
                  f"{folded(b, f'if(size({a}) < size({b}), {a}, {b})')}, (x, y) -> bit_count(x ^ y)), 0, (sum, n) -> sum + n)")


_ENTRY = ("tokens", "nodes", "sizes", "places", "known")


def _packed(bucket: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket, with the entries' columns as packed bytes."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=bucket[order[:1]] - 1))
    packed = [[pack_numbers(column[order[a:b]].astype(np.uint64), size) for a, b in zip(cuts, [*cuts[1:], len(order)])]
              for column, size in zip(columns, (8, 8, 4, 4, 1))]
    return pa.RecordBatch.from_arrays([pa.array(bucket[order][cuts].astype(np.int32)), *(pa.array(c, pa.binary()) for c in packed)],
                                      ["bucket", *_ENTRY])


def repeated_entries(profiles: DataFrame) -> DataFrame:
    """The entries (token, node, n, i) of all prefixes whose token is in the prefix of another node too.

    Most tokens are in one prefix only, so entries are packed, many to a row, and dealt out by token
    to be compared.  Tokens that several nodes of one batch share are known to be repeated:
    they take part with one entry per batch, however many documents hold them.
    """
    spark = profiles.sparkSession
    entries = profiles.agg(F.sum(F.size("prefix"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-entries * 20 // BUCKET_BYTES))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, rows = np.unique(batch.column("node").to_numpy(), return_index=True)
            lengths = batch.column("prefix").value_lengths().to_numpy()
            starts, size = np.cumsum(lengths) - lengths, lengths[rows].astype(np.int64)
            if not size.sum():
                continue
            i = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            token = batch.column("prefix").flatten().to_numpy()[np.repeat(starts[rows], size) + i]
            order = np.argsort(token, kind="stable")
            token, i, node = token[order], i[order], np.repeat(nodes, size)[order]
            n = np.repeat(batch.column("n_shingles").to_numpy()[rows], size)[order]
            first = np.diff(token, prepend=token[0] - 1) != 0
            several = np.repeat(np.diff(np.flatnonzero(first), append=len(token)) > 1, np.diff(np.flatnonzero(first), append=len(token)))
            bucket = (mixed(token[first].view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            yield _packed(bucket, token[first], node[first], n[first], i[first], several[first])
            if several.any():
                yield _packed(-1 - node[several] % buckets, token[several], node[several], n[several], i[several], several[several])

    def answer(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        token, node, n, i, known = (np.concatenate([unpack_numbers(value.as_py(), size) for value in table.column(name)]).view(np.int64)
                                    for name, size in zip(_ENTRY, (8, 8, 4, 4, 1)))
        if key[0].as_py() >= 0:
            order = np.lexsort((node, token))
            token, node, n, i, known = (x[order] for x in (token, node, n, i, known))
            first = np.flatnonzero(np.diff(token, prepend=token[0] - 1))
            size = np.diff(first, append=len(token))
            shared = (node[first] != node[first + size - 1]) | (np.maximum.reduceat(known, first) > 0)
            keep = np.repeat(shared, size) & (known == 0)
            token, node, n, i = token[keep], node[keep], n[keep], i[keep]
        return pa.table({"token": token, "node": node, "n": n, "i": i})

    packed = profiles.select("node", "n_shingles", "prefix").mapInArrow(ask, "bucket int, " + ", ".join(f"{name} binary" for name in _ENTRY))
    return packed.groupBy("bucket").applyInArrow(answer, "token long, node long, n long, i long").dropDuplicates(["token", "node"])


def _fragment(tokens: np.ndarray) -> np.ndarray:
    """The global order is cut between classes."""
    return ((tokens >> _CLASS_SHIFT) * np.uint64(FRAGMENTS) >> np.uint64(6)).astype(np.int32)


def similar_documents(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` %.

    Returns doc_id, n_shingles and component_id, a row per input row: the smallest doc_id that
    can be reached over similar documents, its own included.  Null and empty texts have no
    shingles and are alone.  Null ids never name a component that has another id.  Other
    columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shingles = spark.sparkContext.broadcast(shingle_order(docs, length))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES):
                tokens, owner = shingles.value.tokens(part.column("text"))
                first = np.searchsorted(owner, np.arange(part.num_rows + 1))
                size = np.diff(first)
                node = _nodes(tokens, first)
                ahead = np.where(size > 0, size + (-percent * size // 100) + 1, 0)
                offsets = np.concatenate([[0], np.cumsum(ahead)])
                taken = np.repeat(first[:-1] - offsets[:-1], ahead) + np.arange(offsets[-1])
                prefix = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(tokens[taken].view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(node, mask=size == 0), pa.array(size), prefix,
                                                  _signatures(tokens, owner, size)], ["doc_id", "node", "n_shingles", "prefix", "bits"])

    profiles = staged(docs.mapInArrow(profile, "doc_id long, node long, n_shingles long, prefix array<long>, bits array<long>"), "shingle-profiles")
    # Nothing before the first common shingle is shared, so an entry at place i can only reach an
    # overlap of n - i.  That is enough for partners of up to this many shingles:
    reach = F.floor((F.col("n") - F.col("i")) * (100 + percent) / percent) - F.col("n")
    several = staged(repeated_entries(profiles.filter("node IS NOT NULL")).select("token", "node", "n", reach.alias("reach")), "repeated-shingles")
    lists = several.groupBy("token").agg(F.count("*").alias("entries"), F.min("n").alias("least_n"),
                                         F.max(F.struct(F.col("reach") - F.col("n"), "node", "n", "reach")).alias("best"))
    shared = staged(several.join(lists.filter("entries > 1"), "token").filter("reach >= least_n"), "shared-shingles")

    def segments_of(stand_ins: DataFrame) -> DataFrame:
        """The segments of some documents' sets.  Marks of a fixed size keep most others from being cut at all."""
        marks = spark.sparkContext.broadcast(tally(stand_ins.select("doc_id"), lambda batch: np.bincount(
            _mark(batch.column("doc_id")), minlength=MARKS), MARKS) > 0)

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch.filter(pa.array(marks.value[_mark(batch.column("doc_id"))])), "text", TEXT_BYTES):
                    tokens, owner = shingles.value.tokens(part.column("text"))
                    if not len(tokens):
                        continue
                    nodes = _nodes(tokens, np.searchsorted(owner, np.arange(part.num_rows + 1)))
                    piece = owner * FRAGMENTS + _fragment(tokens)
                    cuts = np.concatenate([[0], np.flatnonzero(np.diff(piece)) + 1, [len(piece)]])
                    text, fragment = np.divmod(piece[cuts[:-1]], FRAGMENTS)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(text)), pa.array(nodes[text]), pa.array(fragment.astype(np.int32)),
                         pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(tokens.view(np.int64)))],
                        ["doc_id", "node", "fragment", "tokens"])

        # A stand-in has its set's least doc_id.  Joined on the set alone, segments are already where
        # repeated rows are dropped, and move once.
        stands = stand_ins.select("node", F.col("doc_id").alias("least_id"))
        return (docs.filter("doc_id IS NOT NULL").mapInArrow(cut, "doc_id long, node long, fragment int, tokens array<long>")
                .join(stands, "node").filter("doc_id <= least_id").select("node", "fragment", "tokens").dropDuplicates(["node", "fragment"]))

    def overlapping(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b, n_a, n_b) that are similar enough: overlaps per fragment, summed per pair."""
        # One document stands for each node that is compared.
        stand_ins = staged(profiles.join(_ends(pairs), "node").groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), F.first("bits").alias("bits")), "stand-ins")
        sides = [stand_ins.select(F.col("node").alias(end), F.col("bits").alias(f"bits_{end}")) for end in "ab"]
        near = _differing_bits("bits_a", "bits_b") * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)
        pairs = staged(pairs.join(sides[0], "a").join(sides[1], "b").filter(near).select("a", "b", "n_a", "n_b"), "near-pairs")
        segments = staged(segments_of(stand_ins.filter("doc_id IS NOT NULL").join(_ends(pairs), "node", "left_semi")), "segments")
        left = segments.select(F.col("node").alias("a"), "fragment", F.col("tokens").alias("tokens_a"))
        right = segments.select(F.col("node").alias("b"), "fragment", F.col("tokens").alias("tokens_b"))
        partial = (pairs.join(left, "a").join(right, ["b", "fragment"])
                   .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("tokens_a", "tokens_b")).alias("shared")))
        enough = F.col("shared") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("shared")) * percent
        return partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared")).filter(enough).select("a", "b")

    def candidates(left: DataFrame, right: DataFrame, banded: bool = True) -> DataFrame:
        """Pairs from two sets of entries that share a shingle and can reach each other.

        In long lists only entries of neighbouring size bands meet.
        """
        band = F.floor(F.log(F.col("n")) / math.log(100 / (percent - 1))).cast("int") if banded else F.lit(0)
        left = left.select("token", F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("reach").alias("reach_a"),
                           F.col("root").alias("root_a"), F.explode(F.array(band - 1, band, band + 1) if banded else F.array(band)).alias("band"))
        right = right.select("token", F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("reach").alias("reach_b"),
                             F.col("root").alias("root_b"), band.alias("band"))
        near = ((F.col("n_b") <= F.col("reach_a")) & (F.col("n_a") <= F.col("reach_b")) & (F.col("root_a") != F.col("root_b"))
                & (F.col("n_a") * 100 >= F.col("n_b") * percent) & (F.col("n_b") * 100 >= F.col("n_a") * percent))
        return _ordered(left.join(right, ["token", "band"]).filter(near))

    own = shared.withColumn("root", F.col("node"))
    short = own.filter(F.col("entries") <= SHORT_LIST)
    led = _ordered(shared.filter((F.col("entries") > SHORT_LIST) & (F.col("node") != F.col("best.node"))
                                 & (F.col("n") <= F.col("best.reach")) & (F.col("best.n") <= F.col("reach")))
                   .select(F.col("node").alias("a"), F.col("best.node").alias("b"), F.col("n").alias("n_a"), F.col("best.n").alias("n_b")))
    compared = staged(candidates(short, short, banded=False).unionByName(led).distinct(), "compared-pairs")
    links = staged(overlapping(compared), "similar-pairs")
    roots = staged(connected(links), "first-roots")
    # What is left in long lists: pairs of which one is not yet connected with the list's best entry.
    best_root = roots.select(F.col("node").alias("_best"), F.col("root").alias("best_root"))
    entries = (shared.filter(F.col("entries") > SHORT_LIST).join(roots, "node", "left")
               .withColumn("root", F.coalesce("root", "node")).withColumn("_best", F.col("best.node"))
               .join(best_root, "_best", "left").withColumn("best_root", F.coalesce("best_root", "_best")))
    entries = staged(entries, "open-entries")
    apart = entries.filter("root <> best_root")
    rest = candidates(apart, entries.join(apart.select("token").distinct(), "token", "left_semi")).distinct()
    more = overlapping(staged(rest.join(compared, ["a", "b"], "left_anti"), "compared-pairs"))
    roots = connected(links.unionByName(more))

    ids = profiles.filter("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("least_id"))
    named = ids.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    members = named.join(names, "root").select("node", "component_id")
    return (profiles.select("doc_id", "n_shingles", "node").join(members, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _ends(pairs: DataFrame) -> DataFrame:
    """The nodes that are in a pair."""
    return pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()


def _ordered(pairs: DataFrame) -> DataFrame:
    turned = F.col("a") > F.col("b")
    return pairs.filter("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
        F.when(turned, F.col("n_b")).otherwise(F.col("n_a")).alias("n_a"),
        F.when(turned, F.col("n_a")).otherwise(F.col("n_b")).alias("n_b"))


def shingle_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by a similarity of at least 90 % on three-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"), length=3, percent=90)
