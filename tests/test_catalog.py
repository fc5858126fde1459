"""Catalog copies of race results round-trip every row; layers and refresh jobs agree with their parts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.lake import new_lake
from paddock.plans import layers, loads, reports

AT = dt.datetime(2024, 1, 2, 3, 4, 5, 678000, tzinfo=dt.timezone.utc)


def expected_typed(spark, folder, points_type):
    rr = reports.build_race_results(spark, folder, AT)
    return sorted((tuple(r) for r in rr.select(
        *[F.col(c).cast("timestamp").alias("race_date") if c == "date" else
          (F.col(c).cast(points_type) if c == "points" else F.col(c)) for c in reports.RACE_RESULT_COLUMNS]
    ).drop("created_dt").collect()), key=repr)


def test_layers_rerun_and_counts(spark, small_dir):
    lake = new_lake(spark, "layers_test")
    first = {r["table_name"]: r["row_count"] for r in layers.refresh_layers(spark, small_dir, lake, AT).collect()}
    again = {r["table_name"]: r["row_count"] for r in layers.refresh_layers(spark, small_dir, lake, AT).collect()}
    assert first == again
    raw = spark.read.parquet(f"{small_dir}/drivers.parquet")
    assert first["bronze_drivers"] == raw.count()
    bronze = layers.flat_bronze_drivers(spark.table(lake.table("bronze", "drivers")))
    flat = raw.select("driverId", "driverRef", "number", "code", F.col("name.forename"), F.col("name.surname"),
                      "dob", "nationality", "url", "file_date")
    assert sorted(map(tuple, bronze.collect()), key=repr) == sorted(map(tuple, flat.collect()), key=repr)


def test_load_drop_reconciles(spark, small_dir):
    lake = new_lake(spark, "drop_test")
    loads.replay_drops(spark, small_dir, lake, stop_after=2)
    dates = sorted(r[0] for r in spark.read.parquet(f"{small_dir}/results.parquet").select("file_date")
                   .distinct().collect())
    out = loads.load_drop(spark, small_dir, lake, dates[-1]).collect()
    assert out and all(r["source_rows"] == r["table_rows"] for r in out)
    again = loads.load_drop(spark, small_dir, lake, dates[-1]).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, out), key=repr)
