"""Contiguous shards of nearly equal byte size.

Documents are put in one global order and every document learns how many bytes lie before
it: the totals of the partitions that come earlier, plus a running sum inside its own
partition.  The order is then cut at equal byte targets.  No task sees more than one
partition, and only a row per partition is summed in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from paddock.llm.stage import staged
from paddock.sources.tables import read_table


def cut_by_bytes(items: DataFrame, order_by: str, size: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to ``items``.

    Shards are contiguous in the order of ``order_by``; the byte size of each is within one
    item of the mean.  A null key sorts first.  Rows with equal keys stay apart (they may
    fall on both sides of a cut), so one key may hold any share of the rows.  ``size`` must
    not be negative or null.  An empty table gives an empty result.  ``items`` should hold
    few columns: it is written once and shuffled once.
    """
    ordered = staged(items.withColumn("_row", F.monotonically_increasing_id())
                     .repartitionByRange(F.col(order_by), F.col("_row"))
                     .withColumn("_part", F.spark_partition_id()), "byte-ranges")
    totals = ordered.groupBy("_part").agg(F.sum(size).alias("_bytes"), F.count("*").alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bases = totals.select("_part", F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
                          F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
                          F.sum("_bytes").over(everything).alias("_total"))
    inside = Window.partitionBy("_part").orderBy(order_by, "_row")
    middle = (F.col("_bytes_before") + F.sum(size).over(inside)) * 2 - F.col(size)
    placed = (ordered.join(bases, "_part")
              .withColumn("_middle", middle)
              .withColumn("_index", F.col("_rows_before") + F.row_number().over(inside) - 1)
              .withColumn("shard", F.least(F.lit(shards - 1),
                                           F.expr(f"_middle * {shards} div greatest(2 * _total, 1)")).cast("int")))
    firsts = placed.groupBy("shard").agg(F.min("_index").alias("_first"))
    return (placed.join(firsts, "shard")
            .withColumn("slot", F.col("_index") - F.col("_first"))
            .select(*items.columns, "shard", "slot"))


def byte_shards_job(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """All documents in ``shards`` contiguous shards of nearly equal size.

    The size of a document is its UTF-8 bytes (null text: none) plus 8 for its id.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    items = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return cut_by_bytes(items, "doc_id", "size", shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
