"""Elo-style driver ratings, updated race by race from finishing orders.

A rating depends on every earlier race, so races must be processed in date
order; no two races can be rated independently.  The job walks the calendar in
periods of a bounded number of entries: a period's races are rated inside one
grouped pandas task, starting from the ratings carried out of the previous
periods, and the ratings table is checkpointed after each period so lineage
stays short.  Drivers absent from a period keep their rating untouched by that
step.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.lake import Lake, materialize, new_lake
from paddock.sources.tables import current_table

START = 1500.0
K_FACTOR = 32.0
# Entries (a driver in a race) rated in one task.
PERIOD_ENTRIES = 100_000
RATING_SCHEMA = "driver_id BIGINT, rating DOUBLE, races BIGINT"


def race_entries(results: DataFrame, races: DataFrame) -> DataFrame:
    """One row per driver and race with the driver's least finishing order."""
    r = races.select(F.col("race_id").alias("raceId"), "date")
    rows = results.filter(F.col("driverId").isNotNull() & F.col("positionOrder").isNotNull()).join(r, "raceId")
    return rows.groupBy("raceId", "date", "driverId").agg(F.min("positionOrder").alias("po")).select(
        F.col("raceId").alias("race_id"), "date", F.col("driverId").alias("driver_id"), "po")


def with_periods(entries: DataFrame, size: int = PERIOD_ENTRIES) -> DataFrame:
    """Entries with the number of their period: consecutive races of about ``size`` entries.

    The running total is over one row per race.
    """
    so_far = Window.orderBy(F.col("date").asc_nulls_first(), "race_id").rowsBetween(Window.unboundedPreceding, -1)
    races = entries.groupBy("race_id", "date").count().select(
        F.col("race_id").alias("_race"), F.col("date").alias("_date"),
        F.floor(F.coalesce(F.sum("count").over(so_far), F.lit(0)) / size).alias("_period"))
    same = (entries["race_id"] == races["_race"]) & entries["date"].eqNullSafe(races["_date"])
    return entries.join(races, same).drop("_race", "_date")


def rate_period(pdf: pd.DataFrame) -> pd.DataFrame:
    """Rate one period's races in (date, race) order from the carried-in ratings."""
    ratings = dict(zip(pdf["driver_id"], pdf["prior_rating"].fillna(START)))
    counts = dict(zip(pdf["driver_id"], pdf["prior_races"].fillna(0).astype("int64")))
    pdf = pdf.assign(_d=pdf["date"].astype("datetime64[ns]")).sort_values(["_d", "race_id"], na_position="first")
    for _, race in pdf.groupby(["_d", "race_id"], sort=False, dropna=False):
        n = len(race)
        if n < 2:
            continue
        ids = race["driver_id"].to_numpy()
        po = race["po"].to_numpy(dtype=float)
        r = np.array([ratings[i] for i in ids])
        expected = 1.0 / (1.0 + 10.0 ** ((r[None, :] - r[:, None]) / 400.0))
        score = (po[:, None] < po[None, :]).astype(float) + 0.5 * (po[:, None] == po[None, :])
        delta = K_FACTOR / (n - 1) * (score - expected).sum(axis=1)
        for i, d in zip(ids, delta):
            ratings[i] += d
            counts[i] += 1
    ids = list(ratings)
    return pd.DataFrame({"driver_id": ids, "rating": [ratings[i] for i in ids],
                         "races": [counts[i] for i in ids]})


def rate_next(state: DataFrame, rows: DataFrame) -> DataFrame:
    """The ratings after one more period, whose entries are ``rows``.

    Both joins shuffle.  All ratings go into every period, so broadcasting them would send them through the
    driver once a period.
    """
    prior = state.select("driver_id", F.col("rating").alias("prior_rating"), F.col("races").alias("prior_races"))
    rated = rows.join(prior.hint("merge"), "driver_id", "left").groupBy("_period").applyInPandas(rate_period, RATING_SCHEMA)
    untouched = state.join(rows.select("driver_id").hint("merge"), "driver_id", "left_anti")
    return untouched.unionByName(rated)


def elo_ratings(spark: SparkSession, entries: DataFrame, lake: Lake, period_entries: int = PERIOD_ENTRIES) -> DataFrame:
    """Final rating and number of rated races per driver."""
    entries = with_periods(materialize(spark, entries, lake), period_entries)
    # A folder per period: each one reads its own entries only.
    path = lake.path("_periods", uuid.uuid4().hex)
    entries.repartition("_period").write.partitionBy("_period").parquet(path)
    entries = spark.read.schema(entries.schema).parquet(path)
    periods = sorted(r[0] for r in entries.select("_period").distinct().collect())
    state = spark.createDataFrame([], RATING_SCHEMA)
    for period in periods:
        state = materialize(spark, rate_next(state, entries.filter(F.col("_period") == period)), lake)
    return state


def elo_ratings_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    entries = race_entries(current_table(spark, data_dir, "results"), current_table(spark, data_dir, "races"))
    return elo_ratings(spark, entries, lake or new_lake(spark, "elo"))
