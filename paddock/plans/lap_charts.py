"""What lap times say about a race: gaps, duels, undercuts, and laps that are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.current import current_facts
from paddock.sources.tables import read_table


# Rows that one task sorts.  Sorted rows take many times the room of shuffled ones, which Spark sizes tasks by.
ROWS_PER_TASK = 1_000_000


def by_race(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Rows laid out by race in tasks small enough to be sorted in memory."""
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // rows_per_task))
    return rows.repartition(tasks, "raceId")


def current_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Each race's rows of its latest drop, repeated rows included."""
    return current_facts(by_race(read_table(spark, data_dir, name)), "raceId", distinct=False)


def race_times(laps: DataFrame) -> DataFrame:
    """``race_time_ms`` of every driver after each lap, as long as no lap is missing.

    Of several times for one lap the least counts.  Laps are numbered from 1, so a driver has all
    laps up to this one exactly if it is as manieth as its number.
    """
    timed = laps.filter("raceId IS NOT NULL AND driverId IS NOT NULL AND lap >= 1 AND milliseconds IS NOT NULL").groupBy(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap").agg(F.min("milliseconds").alias("ms"))
    own = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    return (timed.withColumn("number", F.row_number().over(own)).withColumn("race_time_ms", F.sum("ms").over(own))
            .filter("number = lap").select("race_id", "driver_id", "lap", "race_time_ms"))


def lap_gaps(laps: DataFrame) -> DataFrame:
    """Each driver's running race time, gap to the leader and interval to the next lower time; ties share both."""
    lap = Window.partitionBy("race_id", "lap")
    ahead = F.max("race_time_ms").over(lap.orderBy("race_time_ms").rangeBetween(Window.unboundedPreceding, -1))
    return race_times(laps).select("race_id", "driver_id", "lap", "race_time_ms",
                                   (F.col("race_time_ms") - F.min("race_time_ms").over(lap)).alias("gap_ms"),
                                   (F.col("race_time_ms") - ahead).alias("interval_ms"))


def lap_coverage(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Drivers whose recorded laps are not the laps 1 to the number that their result claims.

    Counting the recorded laps inside the claimed range tells how many are missing; the range is never listed.
    """
    keys = [F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")]
    claimed = results.filter("raceId IS NOT NULL AND driverId IS NOT NULL").groupBy(*keys).agg(F.max("laps").alias("result_laps"))
    recorded = laps.filter("raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL").select(*keys, "lap").distinct()
    inside = F.coalesce(F.col("lap").between(1, F.col("result_laps")), F.lit(False))
    counts = claimed.join(recorded, ["race_id", "driver_id"], "full_outer").groupBy("race_id", "driver_id").agg(
        F.max("result_laps").alias("result_laps"), F.count("lap").alias("recorded_laps"), F.count_if(inside).alias("inside"))
    missing = F.greatest(F.coalesce("result_laps", F.lit(0)), F.lit(0)) - F.col("inside")
    return counts.select("race_id", "driver_id", "result_laps", "recorded_laps", missing.alias("missing_laps"),
                         (F.col("recorded_laps") - F.col("inside")).alias("extra_laps")).filter("missing_laps > 0 OR extra_laps > 0")


def close_battles(laps: DataFrame, within_ms: int = 1000, least_laps: int = 5) -> DataFrame:
    """Pairs of drivers whose race times stayed within ``within_ms`` for ``least_laps`` laps or more.

    Each driver is compared with those who pass the line at most ``within_ms`` later on the same lap.
    """
    behind = Window.partitionBy("race_id", "lap").orderBy("race_time_ms").rangeBetween(0, within_ms)
    time = F.col("race_time_ms")
    rivals = F.filter("behind", lambda b: (b["race_time_ms"] > time) | (b["driver_id"] > F.col("driver_id")))
    near = race_times(laps).withColumn("behind", F.collect_list(F.struct("driver_id", "race_time_ms")).over(behind)).select(
        "race_id", "lap", "driver_id", time, F.explode(rivals).alias("rival"))
    apart = F.when(F.col("driver_id") < F.col("rival.driver_id"), time - F.col("rival.race_time_ms")).otherwise(
        F.col("rival.race_time_ms") - time)
    close = near.select("race_id", F.least("driver_id", "rival.driver_id").alias("driver_a"),
                        F.greatest("driver_id", "rival.driver_id").alias("driver_b"), "lap", apart.alias("apart"))
    pair = ["race_id", "driver_a", "driver_b"]
    # Lap numbers and row numbers rise together inside a run of consecutive laps.
    run = F.col("lap") - F.row_number().over(Window.partitionBy(*pair).orderBy("lap"))
    return close.withColumn("run", run).groupBy(*pair, "run").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.min(F.abs("apart")).alias("closest_ms"),
        F.count_if(F.col("apart") < 0).alias("a_ahead"), F.count_if(F.col("apart") > 0).alias("b_ahead")).filter(
        F.col("last_lap") - F.col("first_lap") + 1 >= least_laps).drop("run")


def beside_stops(places: DataFrame, stops: DataFrame) -> DataFrame:
    """The rows of ``places`` on laps just before or after a stop of any driver in the race.

    The laps with stops are joined as one row per race, so rows laid out by race stay where they are.
    """
    stop_laps = stops.groupBy("race_id").agg(F.collect_set("lap").alias("stop_laps"))
    return places.join(stop_laps, "race_id").filter(
        "array_contains(stop_laps, lap + 1) OR array_contains(stop_laps, lap - 1)").drop("stop_laps")


def pit_undercuts(pit_stops: DataFrame, laps: DataFrame) -> DataFrame:
    """Attempts to pass the car ahead by stopping before it, and whether they worked.

    Both have stopped equally often before, so the rival answers with the stop of the same number.
    """
    known = "raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL"
    keys = [F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), F.col("lap").cast("bigint").alias("lap")]
    own = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    stops = pit_stops.filter(known).select(*keys).distinct().select(
        "*", F.row_number().over(own).alias("number"), F.lag("lap").over(own).alias("before"), F.lead("lap").over(own).alias("next"))
    places = laps.filter(f"{known} AND position IS NOT NULL").groupBy(*keys).agg(F.min("position").cast("bigint").alias("place"))
    places = beside_stops(places, stops)
    stopping = stops.join(places.withColumn("lap", F.col("lap") + 1), ["race_id", "driver_id", "lap"]).select(
        "race_id", "driver_id", "lap", "number", "next", (F.col("place") - 1).alias("place"))
    ahead = places.select("race_id", F.col("driver_id").alias("rival_id"), (F.col("lap") + 1).alias("lap"), "place")
    answers = stops.select("race_id", F.col("driver_id").alias("rival_id"), "number", F.col("lap").alias("rival_lap"), "before")
    tries = stopping.join(ahead, ["race_id", "lap", "place"]).join(answers, ["race_id", "rival_id", "number"]).filter(
        "rival_lap > lap AND (before IS NULL OR before < lap) AND (next IS NULL OR next > rival_lap)")

    def after(driver: str, name: str) -> DataFrame:
        return places.select("race_id", F.col("driver_id").alias(driver), (F.col("lap") - 1).alias("rival_lap"), F.col("place").alias(name))

    return (tries.drop("place").join(after("driver_id", "own_place"), ["race_id", "driver_id", "rival_lap"], "left")
            .join(after("rival_id", "rival_place"), ["race_id", "rival_id", "rival_lap"], "left")
            .select("race_id", "driver_id", F.col("lap").cast("int").alias("lap"), "rival_id",
                    F.col("rival_lap").cast("int").alias("rival_lap"), (F.col("own_place") < F.col("rival_place")).alias("worked")))


# ------------------------------------------------------------------ jobs


def lap_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lap_gaps(current_rows(spark, data_dir, "lap_times"))


def lap_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lap_coverage(current_rows(spark, data_dir, "results"), current_rows(spark, data_dir, "lap_times"))


def close_battles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return close_battles(current_rows(spark, data_dir, "lap_times"))


def pit_undercuts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pit_undercuts(current_rows(spark, data_dir, "pit_stops"), current_rows(spark, data_dir, "lap_times"))
