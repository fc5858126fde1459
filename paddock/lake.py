"""Where the library keeps the tables it writes.

A :class:`Lake` is a root folder plus a database-name prefix.  Every curated,
presentation or layer table a job writes lives under the root, and every
catalog database it creates carries the prefix, so two lakes never collide.

The root comes from the session: ``paddock.lake.root`` if the user set it,
otherwise the cluster's shared ``spark.checkpoint.dir``, otherwise the SQL
warehouse.  None of these is a machine-local scratch folder on a cluster.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def lake_root(spark: SparkSession) -> str:
    """Base folder for lakes, read from the session's settings."""
    root = spark.conf.get("paddock.lake.root", None)
    if root:
        return root.rstrip("/")
    checkpoint_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


@dataclass(frozen=True)
class Lake:
    """A folder of tables plus the prefix of the catalog databases that expose them."""

    root: str
    prefix: str = ""

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def db(self, name: str) -> str:
        return f"{self.prefix}{name}"

    def table(self, database: str, name: str) -> str:
        return f"{self.db(database)}.{name}"


def list_folders_in_bulk(spark: SparkSession) -> None:
    """Let each listing task take many folders.

    A table with a folder per race has thousands; Spark starts up to 10,000 tasks to list them, which
    takes longer than the listing itself.  The setting stays, since Spark also lists folders when the rows of
    a returned table are read.  A number that the user has set is kept.
    """
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, str(max(32, 4 * spark.sparkContext.defaultParallelism)))


def new_lake(spark: SparkSession, job: str) -> Lake:
    """A fresh, empty lake for one run of ``job``; nothing earlier lives there."""
    list_folders_in_bulk(spark)
    token = uuid.uuid4().hex[:10]
    return Lake(root=f"{lake_root(spark)}/paddock/{job}-{token}", prefix=f"{job}_{token}_")


def run_time() -> _dt.datetime:
    """One load time per run, shared by every row and table the run writes."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return now.replace(microsecond=(now.microsecond // 1000) * 1000)


def materialize(spark: SparkSession, df: DataFrame, lake: Lake) -> DataFrame:
    """Cut ``df``'s lineage, e.g. before it overwrites what it was read from.

    Uses a reliable checkpoint in the cluster's checkpoint folder when one is
    set, otherwise a staged copy under the lake.
    """
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = lake.path("_staging", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
