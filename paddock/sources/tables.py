"""Reading the feed tables.

A feed table holds the raw rows of every drop of one feed, read under the
feed's fixed schema and tagged with ``file_date``; it is stored as Parquet
named ``<feed>.parquet`` in one folder.  Only the columns a query uses are
read: Spark prunes the Parquet scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators.current import current_dimension, current_facts
from paddock.sources.feeds import FEEDS, curate


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder ``data_dir``, as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def current_table(spark: SparkSession, data_dir: str, name: str, distinct: bool = True) -> DataFrame:
    """The current raw rows of a feed.

    Dimensions: the rows of the latest snapshot.  Facts: for each race, the
    rows of that race's latest drop.  Exact duplicate rows count once; queries on which repeated
    facts have no effect leave them in with ``distinct=False`` and so read fewer columns.
    """
    raw = read_table(spark, data_dir, name)
    feed = FEEDS[name]
    if feed.is_fact:
        return current_facts(raw, feed.race_column, distinct=distinct)
    return current_dimension(raw)


def current_curated(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The current rows of a feed under curated names, with ``file_date``."""
    return curate(FEEDS[name], current_table(spark, data_dir, name), tail=("file_date",))
