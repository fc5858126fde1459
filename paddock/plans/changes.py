"""Row-level change jobs: merged driver snapshots with their versions, updates, deletes and dimension history.

The snapshots themselves are the versions of the merged drivers table: version 0 is the empty
table and each snapshot, in date order, makes the next one.  Any version is an aggregate over the
snapshots up to it, so nothing is copied or rewritten to keep old versions readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.lake import Lake, new_lake
from paddock.operators.changes import delete_where, update_where
from paddock.sources.tables import current_table, read_table


def snapshot_versions(drivers: DataFrame) -> DataFrame:
    """One row per snapshot: file_date, version (from 1), rows (exact duplicates once) and rejected.

    A snapshot with two different rows for one driver id is rejected as a whole, but takes a version.
    """
    per_driver = drivers.distinct().groupBy("file_date", "driverId").agg(F.count("*").alias("n"))
    twice = F.col("driverId").isNotNull() & (F.col("n") > 1)
    dates = per_driver.filter("file_date IS NOT NULL").groupBy("file_date").agg(
        F.sum("n").alias("rows"), F.bool_or(twice).alias("rejected"))
    # The window sorts one row per snapshot, not the drivers.
    return dates.withColumn("version", F.row_number().over(Window.orderBy("file_date")).cast("long"))


def merged_drivers(drivers: DataFrame, versions: DataFrame) -> DataFrame:
    """The table after the accepted snapshots of ``versions``: one row per driver ever listed.

    Returns driver_id, the newest dob, forename and surname, created_dt (first snapshot), and
    updated_dt (newest snapshot, null if the first is the only one).  A null id matches no other,
    so each of its rows stays a driver of its own.
    """
    rows = drivers.distinct().join(versions.filter("NOT rejected").select("file_date"), "file_date")
    unknown = F.when(F.col("driverId").isNull(), F.struct(*drivers.columns))
    merged = rows.groupBy("driverId", unknown.alias("_unknown")).agg(
        F.max_by(F.struct("dob", "name"), "file_date").alias("newest"),
        F.min("file_date").alias("first"), F.max("file_date").alias("last"))
    return merged.select(
        F.col("driverId").alias("driver_id"), "newest.dob", "newest.name.forename", "newest.name.surname",
        F.col("first").cast("date").alias("created_dt"),
        F.when(F.col("last") > F.col("first"), F.col("last").cast("date")).alias("updated_dt"))


def _with_audit_dates(merged: DataFrame) -> DataFrame:
    return merged.select(F.col("driver_id").alias("driverid"), F.col("dob").cast("string").alias("dob"), "forename",
                         F.col("surname").alias("lastname"), "created_dt", "updated_dt")


def merge_with_audit_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All driver snapshots merged, with the dates each driver was first and last listed."""
    drivers = read_table(spark, data_dir, "drivers")
    return _with_audit_dates(merged_drivers(drivers, snapshot_versions(drivers)))


def merge_partial_insert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All driver snapshots merged where an insert leaves the birth date out and the next match sets it."""
    drivers = read_table(spark, data_dir, "drivers")
    merged = merged_drivers(drivers, snapshot_versions(drivers))
    return merged.select("driver_id", F.when(F.col("updated_dt").isNotNull(), F.col("dob")).alias("dob"),
                         F.col("forename").alias("firstname"), F.col("surname").alias("lastname"),
                         "created_dt", "updated_dt")


def table_as_of_version_job(spark: SparkSession, data_dir: str, version: int = 2) -> DataFrame:
    """The merged drivers table as it stood after ``version``; one that does not exist is an error."""
    drivers = read_table(spark, data_dir, "drivers")
    versions = snapshot_versions(drivers)
    latest = versions.agg(F.max("version")).first()[0] or 0
    if not 0 <= version <= latest:
        raise ValueError(f"version {version} is outside 0..{latest}")
    return _with_audit_dates(merged_drivers(drivers, versions.filter(F.col("version") <= version)))


def table_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of the merged drivers table, newest first, with the rows each inserted and updated."""
    drivers = read_table(spark, data_dir, "drivers")
    versions = snapshot_versions(drivers)
    new = merged_drivers(drivers, versions).groupBy("created_dt").agg(F.count("*").alias("new"))
    merges = versions.join(new, versions["file_date"].cast("date") == new["created_dt"], "left")
    inserted = F.when(F.col("rejected"), 0).otherwise(F.coalesce("new", F.lit(0))).cast("long")
    merges = merges.select("version", F.lit("MERGE").alias("operation"), F.col("file_date").alias("batch_date"),
                           inserted.alias("rows_inserted"),
                           F.when(F.col("rejected"), 0).otherwise(F.col("rows") - inserted).cast("long").alias("rows_updated"),
                           F.lit(0).cast("long").alias("rows_deleted"))
    created = spark.range(1).select(F.col("id").alias("version"), F.lit("CREATE").alias("operation"),
                                    F.lit(None).cast("string").alias("batch_date"),
                                    *(F.lit(0).cast("long").alias(c) for c in merges.columns[3:]))
    return merges.unionByName(created).orderBy(F.desc("version"))


CHANGE_COLUMNS = ["result_id", "race_id", "driver_id", "constructor_id", "points", "position", "file_date"]


def _current_results(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = current_table(spark, data_dir, "results")
    return rows.select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                       F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id"),
                       "points", "position", "file_date")


def _saved_change(changed: DataFrame, path: str, operation: str) -> DataFrame:
    """Save the changed table as version 1, beside the drops that are its version 0, and read it back."""
    saved = changed.withColumns({"version": F.lit(1), "operation": F.lit(operation)})
    saved.write.partitionBy("version", "operation").parquet(path)
    return changed.sparkSession.read.schema(saved.schema).parquet(path).filter("version = 1").select(*CHANGE_COLUMNS)


def update_where_job(spark: SparkSession, data_dir: str, constructor_id: int = 1, points: float = 0.0,
                     lake: Lake | None = None) -> DataFrame:
    """Set the points of every result of one team, as a new version of the results table."""
    lake = lake or new_lake(spark, "update_results")
    changed = update_where(_current_results(spark, data_dir), F.col("constructor_id") == constructor_id,
                           {"points": F.lit(points)})
    return _saved_change(changed, lake.path("results"), "UPDATE")


def delete_where_job(spark: SparkSession, data_dir: str, constructor_id: int = 1,
                     lake: Lake | None = None) -> DataFrame:
    """Delete every result of one team, as a new version; rows with an unknown team stay."""
    lake = lake or new_lake(spark, "delete_results")
    changed = delete_where(_current_results(spark, data_dir), F.col("constructor_id") == constructor_id)
    return _saved_change(changed, lake.path("results"), "DELETE")


def constructor_history(constructors: DataFrame) -> DataFrame:
    """Slowly changing history: one row per run of snapshots with unchanged attributes.

    Snapshot order comes from the distinct snapshot dates; runs are found by
    comparing each team's row with its row in the previous snapshot, inside a
    window per team (a team has one row per snapshot).
    """
    rows = constructors.distinct().groupBy("constructorId", "file_date").agg(
        F.min(F.struct("name", "nationality", "constructorRef")).alias("v"))
    dates = constructors.select("file_date").distinct()
    ordinals = dates.select("file_date", F.dense_rank().over(Window.orderBy("file_date")).alias("_i"))
    nxt = ordinals.select(F.col("file_date").alias("_next_date"), (F.col("_i") - 1).alias("_i"))
    rows = rows.join(ordinals, "file_date")
    w = Window.partitionBy("constructorId").orderBy("_i")
    prev_i, prev_v = F.lag("_i").over(w), F.lag("v").over(w)
    starts = rows.withColumn("_new", F.when(prev_i.isNull() | (prev_i != F.col("_i") - 1) |
                                            ~prev_v.eqNullSafe(F.col("v")), 1).otherwise(0))
    runs = starts.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spans = runs.groupBy("constructorId", "_run").agg(
        F.min("file_date").alias("valid_from"), F.max("_i").alias("_i"), F.first("v").alias("v"))
    spans = spans.join(nxt, "_i", "left")
    return spans.select(F.col("constructorId").alias("constructor_id"),
                        F.col("v.constructorRef").alias("constructor_ref"), F.col("v.name").alias("name"),
                        F.col("v.nationality").alias("nationality"), "valid_from",
                        F.col("_next_date").alias("valid_to"), F.col("_next_date").isNull().alias("is_current"))


def constructor_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return constructor_history(read_table(spark, data_dir, "constructors").drop("url"))
