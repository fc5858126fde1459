"""Checks on incoming drops: what a re-sent race changed, and which rows are bad.

Both are joins on keys rather than per-race loops.  A re-sent race is
compared with the previous drop that carried it by a full outer join on
(race, drop, driver, lap); validation flags rows by semi joins against the
known races and drivers and counts exact copies with one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.lake import Lake, new_lake
from paddock.sources.feeds import FACTS
from paddock.sources.tables import read_table


def drop_diff(laps: DataFrame) -> DataFrame:
    """Per re-sent race and drop: lap keys added, removed, changed and unchanged against
    the previous drop that carried the race.  Rows without a race id belong to no race."""
    sends = laps.filter(F.col("raceId").isNotNull()).select("raceId", "file_date").distinct()
    resent = sends.groupBy("raceId").count().filter("count > 1").select("raceId")
    # Most races are sent once; their laps leave before anything is grouped.
    rows = laps.join(resent, "raceId", "left_semi").select(
        "raceId", "driverId", "lap", "position", "time", "milliseconds", "file_date").distinct()
    keyed = rows.groupBy("raceId", "file_date", "driverId", "lap").agg(
        F.array_sort(F.collect_set(F.struct("position", "time", "milliseconds"))).alias("_set"))
    w = Window.partitionBy("raceId").orderBy("file_date")
    pairs = sends.select("raceId", "file_date", F.lag("file_date").over(w).alias("previous_file_date")).filter(
        F.col("previous_file_date").isNotNull())
    new = keyed.join(pairs, ["raceId", "file_date"]).select(
        "raceId", "file_date", "previous_file_date", "driverId", "lap", F.col("_set").alias("_new"))
    old = keyed.join(pairs.select("raceId", F.col("file_date").alias("_n"),
                                  F.col("previous_file_date").alias("file_date")), ["raceId", "file_date"]).select(
        F.col("raceId").alias("_or"), F.col("_n").alias("_of"), F.col("file_date").alias("_op"),
        F.col("driverId").alias("_od"), F.col("lap").alias("_ol"), F.col("_set").alias("_old"))
    cond = ((F.col("raceId") == F.col("_or")) & (F.col("file_date") == F.col("_of"))
            & F.col("driverId").eqNullSafe(F.col("_od")) & F.col("lap").eqNullSafe(F.col("_ol")))
    both = new.join(old, cond, "full_outer").select(
        F.coalesce(F.col("raceId"), F.col("_or")).alias("race_id"),
        F.coalesce(F.col("file_date"), F.col("_of")).alias("file_date"),
        F.coalesce(F.col("previous_file_date"), F.col("_op")).alias("previous_file_date"),
        "_new", "_old")
    counted = both.groupBy("race_id", "file_date", "previous_file_date").agg(
        F.count_if(F.col("_old").isNull()).alias("added"),
        F.count_if(F.col("_new").isNull()).alias("removed"),
        F.count_if(F.col("_new").isNotNull() & F.col("_old").isNotNull() & (F.col("_new") != F.col("_old")))
        .alias("changed"),
        F.count_if(F.col("_new").isNotNull() & F.col("_old").isNotNull() & (F.col("_new") == F.col("_old")))
        .alias("unchanged"))
    # A race re-sent with no lap rows in common still appears through its pairs.
    return pairs.select(F.col("raceId").alias("race_id"), "file_date", "previous_file_date").join(
        counted, ["race_id", "file_date", "previous_file_date"], "left").select(
        "race_id", "file_date", "previous_file_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "changed",
                                                                             "unchanged")])


REASONS = ("null_key", "unknown_race", "unknown_driver", "duplicate_row")


def flag_rows(rows: DataFrame, race_ids: DataFrame, driver_ids: DataFrame, race_column: str = "raceId",
              driver_column: str = "driverId") -> DataFrame:
    """Distinct rows with their number of copies and the reasons each is bad.

    Rows are laid out by race, which serves both the counting of copies and the lookup of races.
    """
    copies = rows.repartition(race_column).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    races = race_ids.select(F.col("race_id").alias("_race")).distinct().withColumn("_known_race", F.lit(True))
    drivers = driver_ids.select(F.col("driverId").alias("_driver")).distinct().withColumn("_known_driver", F.lit(True))
    flagged = (copies.join(races, copies[race_column] == races["_race"], "left")
               .join(drivers, copies[driver_column] == drivers["_driver"], "left"))
    reasons = F.filter(F.array(
        F.when(F.col(race_column).isNull() | F.col(driver_column).isNull(), F.lit("null_key")),
        F.when(F.col("_known_race").isNull(), F.lit("unknown_race")),
        F.when(F.col("_known_driver").isNull(), F.lit("unknown_driver")),
        F.when(F.col("_copies") > 1, F.lit("duplicate_row"))), lambda r: r.isNotNull())
    return flagged.withColumn("reasons", reasons).drop("_race", "_known_race", "_driver", "_known_driver")


def reason_counts(flagged: DataFrame, feed: str) -> DataFrame:
    """Bad rows per drop and reason; an extra copy counts once per copy beyond the first."""
    exploded = flagged.select("file_date", "_copies", F.explode("reasons").alias("reason"))
    n = F.when(F.col("reason") == "duplicate_row", F.col("_copies") - 1).otherwise(F.col("_copies"))
    return exploded.groupBy("file_date", "reason").agg(F.sum(n).cast("bigint").alias("bad_rows")).select(
        F.lit(feed).alias("feed"), "file_date", "reason", "bad_rows")


def clean_rows(flagged: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that pass validation: one copy of every row with no reason but duplication."""
    others = F.filter(F.col("reasons"), lambda r: r != "duplicate_row")
    return flagged.filter(F.size(others) == 0).select(*columns)


def validate_drops(spark: SparkSession, data_dir: str, lake: Lake, file_date: str | None = None) -> DataFrame:
    """Flag every fact row of the chosen drops, quarantine bad rows and count reasons.

    A row with no reason passes on; of n exact copies one passes (unless it has
    another reason) and n-1 are quarantined as duplicates.  Quarantined rows
    are stored once with their number of copies, feed, drop and reasons.  The
    flagged rows are written once (``<lake>/flagged/<feed>``); the clean rows
    a load takes are :func:`clean_rows` over them, so they are not copied.
    """
    race_ids = read_table(spark, data_dir, "races").select("race_id")
    driver_ids = read_table(spark, data_dir, "drivers").select("driverId")
    counts = None
    for feed in FACTS:
        rows = read_table(spark, data_dir, feed.name)
        if file_date is not None:
            rows = rows.filter(F.col("file_date") == file_date)
        flagged = flag_rows(rows, race_ids, driver_ids)
        flagged.write.mode("overwrite").parquet(lake.path("flagged", feed.name))
        flagged = spark.read.parquet(lake.path("flagged", feed.name))
        passes = F.size(F.filter(F.col("reasons"), lambda r: r != "duplicate_row")) == 0
        held = flagged.filter(~passes | (F.col("_copies") > 1)).select(
            *rows.columns, F.lit(feed.name).alias("feed"), "reasons",
            F.when(passes, F.col("_copies") - 1).otherwise(F.col("_copies")).alias("copies"))
        held.write.mode("overwrite").partitionBy("file_date").parquet(lake.path("quarantine", feed.name))
        part = reason_counts(flagged, feed.name)
        part.write.mode("overwrite").parquet(lake.path("validation_counts", feed.name))
        part = spark.read.parquet(lake.path("validation_counts", feed.name))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def validate_drop_job(spark: SparkSession, data_dir: str, file_date: str | None = None,
                      lake: Lake | None = None) -> DataFrame:
    return validate_drops(spark, data_dir, lake or new_lake(spark, "validate"), file_date)


def drop_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_diff(read_table(spark, data_dir, "lap_times"))
