"""Championship points over rounds, drops and rule books, and what keeps teams from the finish.

All reports here use current results (each race's latest drop, exact duplicates once) and take
seasons and rounds from the latest races snapshot; a result counts once per different season (and
round) of its race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.sources.tables import current_table, read_table

# Stands for "any position", so that every driver meets every rule book once.
ANY_POSITION = -(1 << 31)


def race_calendar(races: DataFrame, *columns: str) -> DataFrame:
    """The different seasons (and other ``columns``) of each race; rows with a NULL among them are left out."""
    return races.select("race_id", F.col("year").alias("race_year"), *columns).dropna(subset=["race_id", "race_year", *columns]).distinct()


def _in_season(results: DataFrame, calendar: DataFrame) -> DataFrame:
    return results.withColumnRenamed("raceId", "race_id").join(calendar, "race_id")


def _points():
    return F.coalesce(F.col("points").cast("double"), F.lit(0.0))


def championship_gap(results: DataFrame, races: DataFrame) -> DataFrame:
    """Every driver's points after each round they competed in, and the gap to the championship leader.

    The leader counts even when absent.  As a rule totals never fall, and the lead is the greatest total
    so far; a driver who ever lost points is carried through the rounds they missed instead.
    """
    rounds = _in_season(results, race_calendar(races, "round")).filter("driverId IS NOT NULL").groupBy(
        "race_year", "round", F.col("driverId").alias("driver_id")).agg(F.sum(_points()).alias("points"))
    own = Window.partitionBy("race_year", "driver_id")
    totals = (rounds.withColumn("total_points", F.sum("points").over(own.orderBy("round")))
              .withColumn("until", F.lead("round").over(own.orderBy("round")))
              .withColumn("falls", F.min("points").over(own) < 0))
    held = totals.groupBy("race_year", "round").agg(F.max(F.when(~F.col("falls"), F.col("total_points"))).alias("best"))
    falling = totals.filter("falls").select("race_year", F.col("round").alias("since"), "until", "total_points")
    carried = held.select("race_year", "round").join(falling, "race_year").filter(
        "round >= since AND (until IS NULL OR round < until)").groupBy("race_year", "round").agg(F.max("total_points").alias("carried"))
    so_far = F.max("best").over(Window.partitionBy("race_year").orderBy("round"))
    leaders = held.withColumn("best", so_far).join(carried, ["race_year", "round"], "left").select(
        "race_year", "round", F.greatest("best", "carried").alias("leader_points"))
    return totals.join(leaders, ["race_year", "round"]).select(
        "race_year", "round", "driver_id", "total_points", "leader_points", (F.col("leader_points") - F.col("total_points")).alias("gap"))


def standings_ledger(results: DataFrame, races: DataFrame) -> DataFrame:
    """How each drop moved each driver's season points: by races new in it, and by corrections to earlier ones.

    ``results`` holds the rows of all drops.  The points of a race enter with the drop that sends them
    and leave with the next drop that sends the race again, so summing these moves per drop gives the
    difference between successive standings without building any of them.
    """
    rows = results.distinct()
    own = Window.partitionBy("raceId").orderBy("file_date")
    sends = rows.select("raceId", "file_date").distinct().withColumn("again", F.lead("file_date").over(own)).withColumn(
        "first", F.row_number().over(own) == 1)
    points = rows.filter("driverId IS NOT NULL").groupBy("raceId", "file_date", F.col("driverId").alias("driver_id")).agg(
        F.sum(_points()).alias("points"))
    nothing = F.lit(0.0)
    moves = F.array(F.struct(F.col("file_date"), F.when(F.col("first"), F.col("points")).otherwise(nothing).alias("new"),
                             F.when(F.col("first"), nothing).otherwise(F.col("points")).alias("corrected")),
                    F.struct(F.col("again").alias("file_date"), nothing.alias("new"), (-F.col("points")).alias("corrected")))
    ledger = (_in_season(points.join(sends, ["raceId", "file_date"]), race_calendar(races))
              .select("race_year", "driver_id", F.explode(moves).alias("move")).filter("move.file_date IS NOT NULL")
              .groupBy("move.file_date", "race_year", "driver_id")
              .agg(F.sum("move.new").alias("new_points"), F.sum("move.corrected").alias("corrected_points")))
    total = F.sum(F.col("new_points") + F.col("corrected_points")).over(
        Window.partitionBy("race_year", "driver_id").orderBy("file_date").rowsBetween(Window.unboundedPreceding, 0))
    return ledger.withColumn("total_points", total).filter("new_points <> 0 OR corrected_points <> 0")


def constructor_reliability(results: DataFrame, races: DataFrame) -> DataFrame:
    """The share of a team's results in a season that were not classified, by status."""
    counts = _in_season(results, race_calendar(races)).filter("constructorId IS NOT NULL").groupBy(
        "race_year", F.col("constructorId").alias("constructor_id"), F.col("statusId").alias("status_id")).agg(
        F.count_if(F.col("position").isNull()).alias("not_classified"), F.count(F.lit(1)).alias("rows"))
    team = F.sum("rows").over(Window.partitionBy("race_year", "constructor_id"))
    return counts.withColumn("team_results", team).filter("not_classified > 0").select(
        "race_year", "constructor_id", "status_id", "not_classified", "team_results",
        (F.col("not_classified") / F.col("team_results")).alias("share"))


def rescored_standings(results: DataFrame, races: DataFrame) -> DataFrame:
    """Every season's driver standings under the points rules of every season.

    A season's rule for a position is what its results there scored most often; of equally
    frequent points, the most.  Results are counted per driver and position first, so the rules meet a
    few rows per driver.
    """
    rows = _in_season(results, race_calendar(races))
    scored = rows.filter("position IS NOT NULL AND points IS NOT NULL").groupBy(
        F.col("race_year").alias("rules_year"), "position", F.col("points").cast("double").alias("points")).count()
    rules = scored.groupBy("rules_year", "position").agg(F.max_by("points", F.struct("count", "points")).alias("worth"))
    rules = rules.unionByName(rules.select("rules_year", F.lit(ANY_POSITION).alias("position"), F.lit(0.0).alias("worth")).distinct())
    finishes = rows.filter("driverId IS NOT NULL").groupBy("race_year", F.col("driverId").alias("driver_id"), "position").count()
    finishes = finishes.unionByName(finishes.select("race_year", "driver_id", F.lit(ANY_POSITION).alias("position"),
                                                    F.lit(1).cast("bigint").alias("count")).distinct())
    totals = finishes.join(rules, "position").groupBy("race_year", "rules_year", "driver_id").agg(
        F.sum(F.col("worth") * F.col("count")).alias("total_points"))
    return totals.withColumn("rank", F.rank().over(Window.partitionBy("race_year", "rules_year").orderBy(F.desc("total_points"))))


# ------------------------------------------------------------------ jobs


def championship_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return championship_gap(current_table(spark, data_dir, "results"), current_table(spark, data_dir, "races"))


def standings_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings_ledger(read_table(spark, data_dir, "results"), current_table(spark, data_dir, "races"))


def constructor_reliability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return constructor_reliability(current_table(spark, data_dir, "results"), current_table(spark, data_dir, "races"))


def rescored_standings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rescored_standings(current_table(spark, data_dir, "results"), current_table(spark, data_dir, "races"))
