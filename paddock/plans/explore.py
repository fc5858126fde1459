"""Season lookups over the current dimensions: circuit/race joins, race filters, name shaping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import race_timestamp
from paddock.sources.feeds import RACES, curate
from paddock.sources.tables import current_table

def _circuit_columns() -> list:
    return [F.col("name").alias("circuit_name"), F.col("circuitRef").alias("circuit_ref"),
            "country", "location"]


def _season_races(races: DataFrame, year: int) -> DataFrame:
    return races.filter(F.col("year") == year)


def circuits_with_races(circuits: DataFrame, races: DataFrame, year: int = 2019) -> DataFrame:
    """Each circuit paired with each of its races in the season."""
    r = _season_races(races, year).select(F.col("circuitid").alias("circuitId"),
                                          F.col("name").alias("race_name"), "round")
    c = circuits.select("circuitId", F.col("name").alias("circuit_name"), "location", "country")
    return c.join(r, "circuitId").select("circuit_name", "location", "country", "race_name", "round")


def circuits_used(circuits: DataFrame, races: DataFrame, year: int = 2019) -> DataFrame:
    """Circuits that held at least one race in the season, each row once (semi join)."""
    r = _season_races(races, year).select(F.col("circuitid").alias("circuitId"))
    return circuits.join(r, "circuitId", "left_semi").select(*_circuit_columns())


def circuits_unused(circuits: DataFrame, races: DataFrame, year: int = 2019) -> DataFrame:
    """Circuits that held no race in the season (anti join; a NULL circuit matches nothing)."""
    r = _season_races(races, year).select(F.col("circuitid").alias("circuitId"))
    return circuits.join(r, "circuitId", "left_anti").select(*_circuit_columns())


RACE_COLUMNS = ["race_id", "race_year", "round", "circuit_id", "name", "date"]


def races_named_like(races: DataFrame, year: int = 2019, prefix: str = "Australian") -> DataFrame:
    """Races of a season whose name starts with ``prefix``, case-sensitively."""
    curated = curate(RACES, races, tail=())
    return curated.filter((F.col("race_year") == year) & F.col("name").startswith(prefix)).select(*RACE_COLUMNS)


def races_except(races: DataFrame, year: int = 2019, name: str = "Australian Grand Prix") -> DataFrame:
    """Races of a season except those named ``name``; unnamed (NULL) races drop out too."""
    curated = curate(RACES, races, tail=())
    return curated.filter((F.col("race_year") == year) & (F.col("name") != name)).select(*RACE_COLUMNS)


def races_with_timestamp(races: DataFrame) -> DataFrame:
    """Races with their date and start time combined into one timestamp."""
    curated = curate(RACES, races, tail=())
    return curated.select("race_id", "race_year", "round", "circuit_id", "name",
                          race_timestamp(F.col("date"), F.col("time")).alias("race_timestamp"))


def upper_names(drivers: DataFrame) -> DataFrame:
    """Drivers' name parts upper-cased by full Unicode case mapping, blanks kept."""
    return drivers.select(F.col("driverId").alias("driver_id"),
                          F.upper(F.col("name.forename")).alias("forename"),
                          F.upper(F.col("name.surname")).alias("surname"), "dob")


# ------------------------------------------------------------------ jobs


def _dims(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return current_table(spark, data_dir, "circuits"), current_table(spark, data_dir, "races")


def join_inner_job(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    return circuits_with_races(*_dims(spark, data_dir), year)


def join_semi_job(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    return circuits_used(*_dims(spark, data_dir), year)


def join_anti_job(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    return circuits_unused(*_dims(spark, data_dir), year)


def filter_like_job(spark: SparkSession, data_dir: str, year: int = 2019, prefix: str = "Australian") -> DataFrame:
    return races_named_like(current_table(spark, data_dir, "races"), year, prefix)


def filter_not_equal_job(spark: SparkSession, data_dir: str, year: int = 2019,
                         name: str = "Australian Grand Prix") -> DataFrame:
    return races_except(current_table(spark, data_dir, "races"), year, name)


def race_timestamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return races_with_timestamp(current_table(spark, data_dir, "races"))


def upper_driver_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return upper_names(current_table(spark, data_dir, "drivers"))


def filter_ranges_job(spark: SparkSession, data_dir: str, ranges: tuple[tuple[int, int], ...] = ((1, 5), (5, 20))) -> DataFrame:
    """Current drivers whose id lies in any of the inclusive ``ranges``, each once, with upper-cased names."""
    inside = F.lit(False)
    for low, high in ranges:
        inside = inside | F.col("driverId").between(low, high)
    return current_table(spark, data_dir, "drivers").filter(inside).select(
        F.col("driverId").alias("driver_id"), "dob", F.upper("name.forename").alias("forename"), F.upper("name.surname").alias("surname"))
