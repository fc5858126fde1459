"""Bronze, silver and gold layers of drivers and results.

Bronze registers the feed files where they lie (no copy), with typed columns.
Silver takes the current rows, flattens and drops what reports do not need,
and stamps the ingestion time and source file.  Gold answers one question:
career wins per driver name.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import base_name
from paddock.lake import Lake, new_lake, run_time
from paddock.operators.current import current_facts
from paddock.sinks import attach_table, quote, recreate_database
from paddock.sources.tables import table_path

def register_bronze(spark: SparkSession, data_dir: str, lake: Lake) -> dict[str, str]:
    """Register the drivers and results files where they lie; returns the tables' names.

    ``drivers`` and ``results_files`` are tables over the files as stored.  ``results`` is a view
    that reads the status id as a whole number, NULL where it is none.
    """
    database = recreate_database(spark, lake, "bronze")
    tables = {name: f"{database}.{name}" for name in ("drivers", "results_files", "results")}
    attach_table(spark, tables["drivers"], table_path(data_dir, "drivers"))
    attach_table(spark, tables["results_files"], table_path(data_dir, "results"))
    columns = ", ".join("try_cast(statusId AS INT) AS statusId" if c == "statusId" else quote(c)
                        for c in spark.table(tables["results_files"]).columns)
    spark.sql(f"CREATE VIEW {quote(tables['results'])} AS SELECT {columns} FROM {quote(tables['results_files'])}")
    return tables


def _once(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact duplicate rows once, whichever file they came from (the first file name is kept)."""
    return df.groupBy(*columns).agg(F.min("_file").alias("_file"))


def flat_bronze_drivers(bronze: DataFrame) -> DataFrame:
    return bronze.select("driverId", "driverRef", "number", "code",
                         F.col("name.forename").alias("name_forename"),
                         F.col("name.surname").alias("name_surname"), "dob", "nationality", "url",
                         "file_date")


def silver_drivers(bronze: DataFrame, at: _dt.datetime) -> DataFrame:
    """Latest snapshot, name flattened, url dropped, ingestion time and source file added."""
    tagged = bronze.withColumn("_file", base_name(F.col("_metadata.file_path")))
    latest = tagged.filter(F.col("file_date") == tagged.agg(F.max("file_date")).scalar())
    rows = _once(latest, bronze.columns)
    return rows.select("driverId", "driverRef", "number", "code", F.col("name.forename").alias("forename"),
                       F.col("name.surname").alias("surname"), "dob", "nationality",
                       F.lit(at).cast("timestamp").alias("ingestion_timestamp"),
                       F.col("_file").alias("file_path"))


SILVER_RESULT_COLUMNS = ["resultId", "raceId", "driverId", "constructorId", "number", "grid", "position",
                         "positionText", "positionOrder", "points", "laps", "time", "milliseconds",
                         "fastestLap", "rank", "fastestLapTime", "fastestLapSpeed"]


def silver_results(bronze: DataFrame, at: _dt.datetime) -> DataFrame:
    """Current results (each race's latest drop), status id dropped, ingestion time and file added.

    Rows that differ only in their status id are different results and all stay.
    """
    tagged = bronze.withColumn("_file", base_name(F.col("_metadata.file_path")))
    rows = _once(current_facts(tagged, "raceId", distinct=False), bronze.columns)
    return rows.select(*SILVER_RESULT_COLUMNS, F.lit(at).cast("timestamp").alias("ingestion_timestamp"),
                       F.col("_file").alias("file_path"))


def gold_driver_wins(silver_drivers_df: DataFrame, silver_results_df: DataFrame) -> DataFrame:
    """Career wins per (forename, surname); drivers without a win are absent."""
    wins = silver_results_df.filter(F.col("position") == 1).select("driverId")
    joined = wins.join(silver_drivers_df.select("driverId", "forename", "surname"), "driverId")
    return joined.groupBy("forename", "surname").agg(F.count(F.lit(1)).alias("overall_win"))


def refresh_layers(spark: SparkSession, data_dir: str, lake: Lake, at: _dt.datetime | None = None) -> DataFrame:
    """Rebuild bronze, silver and gold in order; one row count per table."""
    at = at or run_time()
    bronze = register_bronze(spark, data_dir, lake)
    silver_db = recreate_database(spark, lake, "silver")
    gold_db = recreate_database(spark, lake, "gold")
    sd = silver_drivers(spark.table(bronze["drivers"]), at)
    sr = silver_results(spark.table(bronze["results_files"]), at)
    sd.write.mode("overwrite").saveAsTable(f"{silver_db}.drivers")
    sr.write.mode("overwrite").saveAsTable(f"{silver_db}.results")
    gold = gold_driver_wins(spark.table(f"{silver_db}.drivers"), spark.table(f"{silver_db}.results"))
    gold.write.mode("overwrite").saveAsTable(f"{gold_db}.driver_wins")
    counts = [("bronze", "bronze_drivers", bronze["drivers"]), ("bronze", "bronze_results", bronze["results"]),
              ("silver", "silver_drivers", f"{silver_db}.drivers"),
              ("silver", "silver_results", f"{silver_db}.results"),
              ("gold", "gold_driver_wins", f"{gold_db}.driver_wins")]
    parts = [spark.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count") for layer, name, t in counts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ jobs


def bronze_drivers_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    lake = lake or new_lake(spark, "bronze_drivers")
    tables = register_bronze(spark, data_dir, lake)
    return flat_bronze_drivers(spark.table(tables["drivers"]))


def bronze_results_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    lake = lake or new_lake(spark, "bronze_results")
    tables = register_bronze(spark, data_dir, lake)
    return spark.table(tables["results"])


def _silver(spark: SparkSession, data_dir: str, lake: Lake, name: str, at: _dt.datetime) -> DataFrame:
    tables = register_bronze(spark, data_dir, lake)
    database = recreate_database(spark, lake, "silver")
    rows = (silver_drivers(spark.table(tables["drivers"]), at) if name == "drivers"
            else silver_results(spark.table(tables["results_files"]), at))
    rows.write.mode("overwrite").saveAsTable(f"{database}.{name}")
    return spark.table(f"{database}.{name}")


def silver_drivers_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    return _silver(spark, data_dir, lake or new_lake(spark, "silver_drivers"), "drivers", run_time())


def silver_results_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    return _silver(spark, data_dir, lake or new_lake(spark, "silver_results"), "results", run_time())


def gold_driver_wins_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    lake = lake or new_lake(spark, "gold_wins")
    refresh_layers(spark, data_dir, lake)
    return spark.table(lake.table("gold", "driver_wins"))


def medallion_refresh_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    return refresh_layers(spark, data_dir, lake or new_lake(spark, "medallion"))
