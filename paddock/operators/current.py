"""Which raw rows are current.

Dimensions arrive as full snapshots, so the current dimension is the latest
snapshot.  Facts arrive per race and a race may be re-sent in a later drop,
so the current facts are, for every race, the rows of its latest drop.  In
both, exact duplicate rows count once.

A race is a bounded number of rows, so its latest drop is found by a window over the race.  The
rows are moved once, by race; whatever is grouped by race afterwards, the deduplication included,
finds them in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_value(df: DataFrame, column: str = "file_date"):
    """A scalar subquery: the greatest value of ``column``."""
    return df.agg(F.max(column)).scalar()


def current_dimension(df: DataFrame, date_column: str = "file_date") -> DataFrame:
    """Rows of the latest snapshot, exact duplicates once."""
    return df.filter(F.col(date_column) == latest_value(df, date_column)).distinct()


def current_facts(
    df: DataFrame, race_column: str, date_column: str = "file_date", distinct: bool = True
) -> DataFrame:
    """For each race, the rows of its latest drop; exact duplicates once.

    Drop dates are compared as text, so a value that is no date still counts.  Rows with a NULL
    race form one race of their own.
    """
    latest = F.max(date_column).over(Window.partitionBy(race_column))
    kept = df.withColumn("_latest", latest).filter(F.col(date_column) == F.col("_latest")).drop("_latest")
    return kept.distinct() if distinct else kept
