"""Written intermediate tables, in the folder that all executors share."""

from __future__ import annotations

import uuid

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from paddock.lake import lake_root
from paddock.operators.partitions import session_setting

#: Bytes that travel at once between Spark and a Python worker; a longer row travels alone.
BATCH_BYTES = 4 << 20


def small_batches(spark: SparkSession) -> AbstractContextManager:
    """Keep memory bounded, however long the texts of the jobs run inside this block are."""
    return session_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def stage_path(df: DataFrame, name: str) -> str:
    """A new path for one run's table ``name`` under the session's shared folder."""
    return f"{lake_root(df.sparkSession)}/paddock/{name}-{uuid.uuid4().hex[:10]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back: cuts the lineage, and lost executors lose nothing."""
    path = stage_path(df, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
