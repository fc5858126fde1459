"""Exact copies, found by naming blocks of text.

Every text is cut into blocks of a fixed size.  The different blocks are sorted and numbered, so
that equal blocks, and only these, get the same integer as their name.  Then neighbouring names
are paired, the different pairs are sorted and numbered again, and so on until each document has
a single name.  Two documents have the same name only if their texts are equal: no step relies
on a hash being free of collisions.

Blocks are sorted by a 64-bit fingerprint first and by their bytes only where two different
blocks share a fingerprint.  That needs one shuffle of the different blocks, to find such cases;
all later steps move a few numbers per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from paddock.llm.stage import staged
from paddock.sources.tables import read_table

BLOCK_BYTES = 4096
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded_bytes(text: str) -> Column:
    """The UTF-8 bytes of a text with A-Z in lower case; a null text is empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER).cast("binary")


def _cut(texts: DataFrame, size: int, *kept: str | Column) -> DataFrame:
    """One row per block of ``bytes``: ``at`` (from 0), ``blocks`` (how many there are), ``block`` and its fingerprint."""
    blocks = F.greatest(F.lit(1), F.ceil(F.octet_length("bytes") / size)).cast("int")
    rows = texts.withColumn("blocks", blocks).withColumn("at", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select(*kept, "at", "blocks", F.col("bytes").substr(F.col("at") * size + 1, F.lit(size)).alias("block"))
    return rows.withColumn("print", F.xxhash64("block"))


def _named(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sort the different values of ``keys``, number them, and add each row's number as ``name``."""
    names = staged(rows.select(*keys).distinct().orderBy(*keys)
                   .withColumn("name", F.monotonically_increasing_id()), "block-names")
    return rows.join(names, keys).drop(*keys)


def _variants(texts: DataFrame, size: int) -> DataFrame:
    """Different blocks with the same fingerprint, numbered from 1 in the order of their bytes.

    As a rule there are none.  Equal blocks are merged before they are sent, so one block may
    fill any part of the corpus.
    """
    blocks = _cut(texts, size).select("print", "block")
    clashes = staged(blocks.distinct().groupBy("print").count().filter("count > 1").select("print"), "block-clashes")
    number = F.row_number().over(Window.partitionBy("print").orderBy("block"))
    return staged(blocks.join(clashes, "print", "left_semi").distinct().withColumn("variant", number), "block-variants")


def exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are equal when A-Z are read as a-z.

    Returns, for every row of ``docs``: doc_id, keep_id (the largest doc_id of its group),
    group_size, kept (true for one row of each group, one with that doc_id) and text_sha256 of
    the folded text.  A null text counts as empty, and empty texts are equal.  A null doc_id is
    below all others.  A row given twice is two equal documents.  Other columns are ignored.

    A text of any length is cut into blocks that spread over all tasks; each doubling of the
    longest text's length costs one more round over the texts of more than one block.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), folded_bytes("text").alias("bytes"))
    variants = _variants(texts, block_bytes)
    digest = F.when(F.col("at") == 0, F.sha2("bytes", 256)).alias("text_sha256")
    rows = _cut(texts.withColumn("row", F.monotonically_increasing_id()), block_bytes, "row", "doc_id", digest)
    rows = staged(rows.join(variants, ["print", "block"], "left").select(
        "row", "doc_id", "text_sha256", "at", "blocks", "print", F.coalesce("variant", F.lit(0)).alias("variant")), "text-blocks")
    longest = rows.agg(F.max("blocks")).first()[0] or 1

    level = 0
    named = staged(_named(rows.select("row", "at", "blocks", "print", "variant"), ["print", "variant"]), "named-blocks")
    identities = named.filter("blocks = 1").select("row", F.lit(level).alias("level"), "name")
    while longest > 1:
        even = F.col("at") % 2 == 0
        pairs = named.filter("blocks > 1").groupBy("row", F.expr("at div 2").alias("at"), "blocks").agg(
            F.max(F.when(even, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right"))
        named = staged(_named(staged(pairs, "name-pairs"), ["left", "right"]).withColumn(
            "blocks", F.expr("(blocks + 1) div 2")), "named-blocks")
        longest, level = (longest + 1) // 2, level + 1
        identities = identities.unionByName(named.filter("blocks = 1").select("row", F.lit(level).alias("level"), "name"))

    members = staged(rows.filter("at = 0").select("row", "doc_id", "text_sha256").join(identities, "row"), "text-names")
    # Written first, so that the join shuffles both sides and can split a name that many texts share.
    groups = staged(members.groupBy("level", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size")), "copy-groups")
    return members.join(groups, ["level", "name"]).select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"), "text_sha256")


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays of its group of equal texts."""
    return exact_copies(read_table(spark, data_dir, "documents"))
