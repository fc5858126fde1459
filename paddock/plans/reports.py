"""Presentation reports: race results, standings and dominance rankings.

Every report is a DataFrame → DataFrame function over curated tables, so the
same code serves a full rebuild, a notebook or a test.  The ``*_job``
functions read the current data from a folder of feed tables, run the report
and, where the report is a stored table, write it.

Scale notes.  ``race_results`` joins the results fact to four dimensions; the
dimensions are one snapshot each and Spark broadcasts them when their measured
size allows, otherwise it shuffles both sides on the join key.  The standings
aggregate with a partial (map-side) hash aggregate before the shuffle on the
group keys, and rank inside each season after aggregation, when a season is a
few hundred rows.  The dominance ranks order all qualifying drivers or teams
in one window; that input is one row per name that cleared the threshold.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import era_neutral_points, truncate_to_int
from paddock.lake import Lake, new_lake, run_time
from paddock.sinks import attach_table, ensure_database, quote, write_files
from paddock.sources.feeds import FEEDS
from paddock.sources.tables import current_curated, table_path

RACE_RESULT_COLUMNS = [
    "race_year", "race_name", "date", "circuit_location", "driver_name", "driver_number",
    "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points", "position",
    "created_dt",
]


@dataclass
class Curated:
    """The current curated tables the reports read."""

    results: DataFrame
    races: DataFrame
    circuits: DataFrame
    drivers: DataFrame
    constructors: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Curated":
        return cls(*(current_curated(spark, data_dir, name) for name in
                     ("results", "races", "circuits", "drivers", "constructors")))


def race_results(
    results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
    constructors: DataFrame, created_dt: _dt.datetime,
) -> DataFrame:
    """One wide row per result of a known race, circuit, driver and team.

    Inner joins drop results whose driver or team is unknown; a key that
    matches two dimension rows gives two rows.  Unordered: sort at the edge.
    """
    r = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                       F.col("time").alias("race_time"), "points", "position")
    ra = races.select("race_id", "race_year", F.col("name").alias("race_name"), "date", "circuit_id")
    c = circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    d = drivers.select("driver_id", F.col("fullname").alias("driver_name"),
                       F.col("number").alias("driver_number"),
                       F.col("nationality").alias("driver_nationality"))
    t = constructors.select("constructor_id", F.col("name").alias("team"))
    joined = (r.join(ra, "race_id").join(c, "circuit_id").join(d, "driver_id")
              .join(t, "constructor_id"))
    return joined.select(*RACE_RESULT_COLUMNS[:-1], F.lit(created_dt).cast("timestamp").alias("created_dt"))


def calculated_race_results(
    results: DataFrame, drivers: DataFrame, constructors: DataFrame, races: DataFrame
) -> DataFrame:
    """Top-ten finishes scored 11 − position, the same in every era."""
    r = results.filter(F.col("position").between(1, 10)).select(
        "race_id", "driver_id", "constructor_id", "position", "points")
    d = drivers.select("driver_id", F.col("fullname").alias("driver_name"))
    t = constructors.select("constructor_id", F.col("name").alias("team_name"))
    ra = races.select("race_id", "race_year")
    joined = r.join(d, "driver_id").join(t, "constructor_id").join(ra, "race_id")
    return joined.select("race_year", "team_name", "driver_name", "position", "points",
                         era_neutral_points(F.col("position")).alias("calculated_points"))


def _season(df: DataFrame, year: int | None) -> DataFrame:
    return df if year is None else df.filter(F.col("race_year") == year)


def _rank_by_points_then_wins(df: DataFrame) -> DataFrame:
    window = Window.partitionBy("race_year").orderBy(F.desc("sum_points"), F.desc("wins"))
    return df.withColumn("rank", F.rank().over(window))


def driver_standings(race_results_df: DataFrame, year: int | None = 2020) -> DataFrame:
    """Points and wins per season, driver and team, ranked within the season."""
    totals = _season(race_results_df, year).groupBy(
        "race_year", "driver_name", "driver_nationality", "team"
    ).agg(F.sum("points").cast("double").alias("sum_points"),
          F.count_if(F.col("position") == 1).alias("wins"))
    return _rank_by_points_then_wins(totals)


def constructor_standings(race_results_df: DataFrame, year: int | None = 2020) -> DataFrame:
    """Points and wins per season and team, ranked within the season."""
    totals = _season(race_results_df, year).groupBy("race_year", "team").agg(
        F.sum("points").cast("double").alias("sum_points"),
        F.count_if(F.col("position") == 1).alias("wins"))
    return _rank_by_points_then_wins(totals)


def dominance(
    calculated: DataFrame, by: str, min_races: int, years: tuple[int, int] | None = None,
    stored: bool = False,
) -> DataFrame:
    """Names with at least ``min_races`` top-ten finishes, ranked by average score.

    The rank uses the exact average.  ``stored`` gives the typed table form:
    every column INT, the average truncated toward zero.
    """
    rows = calculated if years is None else calculated.filter(F.col("race_year").between(*years))
    agg = rows.groupBy(by).agg(F.count(F.lit(1)).alias("total_races"),
                               F.sum("calculated_points").alias("total_points"))
    agg = agg.filter(F.col("total_races") >= min_races).withColumn(
        "avg_points", F.col("total_points") / F.col("total_races"))
    ranked = agg.withColumn("rank", F.rank().over(Window.orderBy(F.desc("avg_points"))))
    if stored:
        return ranked.select(by, F.col("total_races").cast("int").alias("total_races"),
                             F.col("total_points").cast("int").alias("total_points"),
                             truncate_to_int(F.col("avg_points")).alias("avg_points"), "rank")
    return ranked.select(by, "total_races", "total_points", "avg_points", "rank")


def driver_season_totals(
    race_results_df: DataFrame, years: tuple[int, ...] = (2019, 2020), driver: str | None = None
) -> DataFrame:
    """Points and result rows per season and driver name."""
    rows = race_results_df.filter(F.col("race_year").isin(*years))
    if driver is not None:
        rows = rows.filter(F.col("driver_name") == driver)
    return rows.groupBy("race_year", "driver_name").agg(
        F.sum("points").cast("double").alias("sum_points"),
        F.count(F.lit(1)).alias("count_races"))


def rank_in_season(totals: DataFrame) -> DataFrame:
    """Rank drivers by season points within each season."""
    window = Window.partitionBy("race_year").orderBy(F.desc("sum_points"))
    return totals.select("race_year", "sum_points", "driver_name",
                         F.rank().over(window).alias("rank"))


def count_named_results(race_results_df: DataFrame, years: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """Result rows of the seasons that carry a race name (rows, not distinct races)."""
    return race_results_df.filter(F.col("race_year").isin(*years)).agg(
        F.count("race_name").alias("count_of_races"))


def season_champions(race_results_df: DataFrame) -> DataFrame:
    """Drivers and teams ranked first in every season's standings; ties give several rows."""
    drivers = driver_standings(race_results_df, None).filter(F.col("rank") == 1).select(
        "race_year", F.lit("driver").alias("kind"), F.col("driver_name").alias("name"), "team",
        "sum_points", "wins")
    teams = constructor_standings(race_results_df, None).filter(F.col("rank") == 1).select(
        "race_year", F.lit("team").alias("kind"), F.col("team").alias("name"), "team",
        "sum_points", "wins")
    return drivers.unionByName(teams)


# ---------------------------------------------------------------- jobs


def build_race_results(spark: SparkSession, data_dir: str, at: _dt.datetime | None = None) -> DataFrame:
    c = Curated.read(spark, data_dir)
    return race_results(c.results, c.races, c.circuits, c.drivers, c.constructors, at or run_time())


def build_calculated(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Curated.read(spark, data_dir)
    return calculated_race_results(c.results, c.drivers, c.constructors, c.races)


def race_results_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write race results once as files and expose the same files as a table."""
    lake = lake or new_lake(spark, "race_results")
    path = lake.path("presentation", "race_results")
    write_files(build_race_results(spark, data_dir), path)
    table = lake.table("presentation", "race_results")
    ensure_database(spark, lake, "presentation")
    attach_table(spark, table, path)
    return spark.table(table).orderBy(F.desc("points"))


#: Columns that the scoring view takes from each feed, under curated names.
SCORING_COLUMNS = {
    "results": "raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, position, points",
    "drivers": "driverId AS driver_id, name.forename AS first_name, name.surname AS last_name",
    "constructors": "constructorId AS constructor_id, name",
    "races": "race_id, year AS race_year",
}


def register_current_feeds(spark: SparkSession, data_dir: str, database: str) -> None:
    """Register the feed files where they lie, and a view of each feed's current rows; nothing is copied."""
    for name, columns in SCORING_COLUMNS.items():
        files = f"{quote(database)}.{name}_files"
        attach_table(spark, f"{database}.{name}_files", table_path(data_dir, name))
        if FEEDS[name].is_fact:
            rows = (f"SELECT DISTINCT x.* FROM {files} x JOIN (SELECT raceId AS race, max(file_date) AS sent FROM {files} "
                    "GROUP BY raceId) ON x.raceId <=> race AND x.file_date = sent")
        else:
            rows = f"SELECT DISTINCT * FROM {files} WHERE file_date = (SELECT max(file_date) FROM {files})"
        spark.sql(f"CREATE OR REPLACE VIEW {quote(database)}.{name} AS SELECT {columns} FROM ({rows})")


def create_scoring_view(spark: SparkSession, database: str) -> DataFrame:
    """The top-ten scoring as a permanent view over the database's results, drivers, constructors and races."""
    view = f"{database}.calculated_race_results"
    spark.sql(f"""
        CREATE OR REPLACE VIEW {quote(view)} AS
        SELECT ra.race_year, c.name AS team_name,
               concat(d.first_name, ' ', d.last_name) AS driver_name,
               r.position, r.points, CAST(11 - r.position AS INT) AS calculated_points
        FROM {quote(database)}.results r
        JOIN {quote(database)}.drivers d ON r.driver_id = d.driver_id
        JOIN {quote(database)}.constructors c ON r.constructor_id = c.constructor_id
        JOIN {quote(database)}.races ra ON r.race_id = ra.race_id
        WHERE r.position BETWEEN 1 AND 10
    """)
    return spark.table(view)


def calculated_race_results_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """The top-ten scoring, stored as a permanent view over the feed files."""
    database = ensure_database(spark, lake or new_lake(spark, "calculated"), "presentation")
    register_current_feeds(spark, data_dir, database)
    return create_scoring_view(spark, database)


def driver_standings_job(spark: SparkSession, data_dir: str, year: int | None = 2020) -> DataFrame:
    return driver_standings(build_race_results(spark, data_dir), year)


def constructor_standings_job(spark: SparkSession, data_dir: str, year: int | None = 2020) -> DataFrame:
    return constructor_standings(build_race_results(spark, data_dir), year)


def store_dominance(spark: SparkSession, df: DataFrame, lake: Lake, name: str, by: str) -> DataFrame:
    """Replace a typed managed table and fill it by position."""
    database = ensure_database(spark, lake, "presentation")
    table = f"{database}.{name}"
    spark.sql(f"DROP TABLE IF EXISTS {quote(table)}")
    spark.sql(f"CREATE TABLE {quote(table)} ({by} STRING, total_races INT, total_points INT, "
              f"avg_points INT, rank INT) USING parquet")
    df.write.insertInto(table)
    return spark.table(table)


def dominant_drivers_job(spark: SparkSession, data_dir: str, min_races: int = 50,
                         lake: Lake | None = None) -> DataFrame:
    ranked = dominance(build_calculated(spark, data_dir), "driver_name", min_races, stored=True)
    return store_dominance(spark, ranked, lake or new_lake(spark, "dominant_drivers"),
                             "dominant_drivers", "driver_name")


def dominant_teams_job(spark: SparkSession, data_dir: str, min_races: int = 100,
                       lake: Lake | None = None) -> DataFrame:
    ranked = dominance(build_calculated(spark, data_dir), "team_name", min_races, stored=True)
    return store_dominance(spark, ranked, lake or new_lake(spark, "dominant_teams"),
                             "dominant_teams", "team_name")


def dominant_drivers_period_job(spark: SparkSession, data_dir: str, min_races: int = 50,
                                years: tuple[int, int] = (2010, 2020)) -> DataFrame:
    return dominance(build_calculated(spark, data_dir), "driver_name", min_races, years)


def dominant_teams_period_job(spark: SparkSession, data_dir: str, min_races: int = 100,
                              years: tuple[int, int] = (2010, 2020)) -> DataFrame:
    return dominance(build_calculated(spark, data_dir), "team_name", min_races, years)


def driver_season_totals_job(spark: SparkSession, data_dir: str,
                             years: tuple[int, ...] = (2019, 2020), driver: str | None = None) -> DataFrame:
    return driver_season_totals(build_race_results(spark, data_dir), years, driver)


def rank_in_partition_job(spark: SparkSession, data_dir: str,
                          years: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    return rank_in_season(driver_season_totals(build_race_results(spark, data_dir), years))


def count_non_null_job(spark: SparkSession, data_dir: str,
                       years: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    return count_named_results(build_race_results(spark, data_dir), years)


def filter_in_job(spark: SparkSession, data_dir: str, years: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    rows = build_race_results(spark, data_dir).filter(F.col("race_year").isin(*years))
    return rows.drop("created_dt")


def season_champions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_champions(build_race_results(spark, data_dir))
