"""Writing tables: files, managed and external catalog tables, views.

Every row is written once; there is no staging copy unless a
caller reads the same path it overwrites (see :func:`paddock.operators.partitions`).
"""

from __future__ import annotations

from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.folders import NewFolders, can_write_folders, disk_path
from paddock.lake import Lake


def quote(name: str) -> str:
    """Back-quote each part of a dotted catalog name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set a session option for the duration of a block, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


# Hadoop's default for local files also writes a checksum file beside each file.  An uncached file system is
# asked for, since the session may already hold the default one.
PLAIN_LOCAL_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@contextmanager
def many_folders(spark: SparkSession):
    """Write thousands of folders in this block without a checksum file for each of their files.

    On a local or mounted disk, every new file and folder costs a process that sets its permissions, which
    takes longer than writing the few rows of a race.  Parquet pages carry checksums of their own.  Other
    storage is written as always.
    """
    with ExitStack() as settings:
        for key, value in PLAIN_LOCAL_FILES.items():
            settings.enter_context(session_setting(spark, key, value))
        yield


def ensure_database(spark: SparkSession, lake: Lake, name: str) -> str:
    """Create the lake's database ``name`` (with its files under the lake) if absent."""
    database = lake.db(name)
    location = lake.path(f"{name}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)} LOCATION {sql_string(location)}")
    return database


def recreate_database(spark: SparkSession, lake: Lake, name: str) -> str:
    """Drop the lake's database ``name`` with its tables, then create it empty."""
    database = lake.db(name)
    spark.sql(f"DROP DATABASE IF EXISTS {quote(database)} CASCADE")
    return ensure_database(spark, lake, name)


# Rows per output file before a partition value is split over several writer tasks.
ROWS_PER_FILE = 1_000_000


def spread_for_write(df: DataFrame, by: str, rows_per_file: int = ROWS_PER_FILE, least_files: int = 1) -> DataFrame:
    """Lay rows out so a write partitioned by ``by`` runs in parallel and no value lands in one task.

    Each value of ``by`` gets ceil(rows / ``rows_per_file``) hash buckets
    (usually one, so one file per folder, and at least ``least_files``); a hot value is split over
    several tasks and files.  The per-value counts are one row per value.  The
    rows then go to the session's shuffle partitions, a value's buckets to
    neighbouring ones, so thousands of small folders are written by all
    tasks at once rather than by the single task small data would be
    coalesced into.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(F.col(by).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    pieces = counts.select("_value", F.greatest(F.lit(least_files), F.ceil(F.col("_rows") / rows_per_file)).alias("_pieces"))
    joined = df.join(pieces, df[by].eqNullSafe(pieces["_value"]), "left")
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("_pieces"))
    task = F.pmod(F.pmod(F.xxhash64(F.col(by)), F.lit(tasks)) + bucket, F.lit(tasks))
    return joined.repartitionById(tasks, task.cast("int")).select(*df.columns)


def write_files(
    df: DataFrame, path: str, partition_by: str | list[str] | None = None, fmt: str = "parquet",
    options: dict | None = None,
) -> None:
    """Replace the dataset at ``path`` (static overwrite: every old partition goes)."""
    disk = disk_path(df.sparkSession, path)
    if disk and fmt == "parquet" and not options and isinstance(partition_by, str) and can_write_folders(df, partition_by):
        folders = NewFolders(disk, partition_by, replace=True)
        folders.write(df).count()
        df.sparkSession.createDataFrame([], df.schema).write.mode("overwrite").partitionBy(partition_by).parquet(path)
        folders.publish()
        return
    writer = df.write.mode("overwrite").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
        with many_folders(df.sparkSession):
            writer.save(path)
        return
    writer.save(path)


def save_table(
    df: DataFrame, table: str, partition_by: str | list[str] | None = None, fmt: str = "parquet",
    path: str | None = None,
) -> None:
    """Replace a catalog table with ``df``; external when ``path`` is given, else managed."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def attach_table(
    spark: SparkSession, table: str, path: str, fmt: str = "parquet", schema: str | None = None,
    options: dict | None = None, partitioned: bool = False, partition_types: dict[str, str] | None = None,
) -> None:
    """Register files already at ``path`` as ``table`` without copying them.

    With no ``schema`` the schema is taken from storage.  Partitioned data has
    its folders discovered so every written partition is readable by name.
    Folder names carry no type, so ``partition_types`` can declare the
    partition columns' types (the data columns still come from the files).
    """
    spark.sql(f"DROP TABLE IF EXISTS {quote(table)}")
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"{k} {sql_string(str(v))}" for k, v in options.items()) + ")"
    parts = ""
    if partition_types and schema is None:
        stored = spark.read.format(fmt).options(**(options or {})).load(path).schema
        data = [f"`{f.name}` {f.dataType.simpleString()}" for f in stored if f.name not in partition_types]
        schema = ", ".join(data + [f"`{k}` {v}" for k, v in partition_types.items()])
        parts = " PARTITIONED BY (" + ", ".join(f"`{k}`" for k in partition_types) + ")"
    cols = f" ({schema})" if schema else ""
    spark.sql(f"CREATE TABLE {quote(table)}{cols} USING {fmt}{opts}{parts} LOCATION {sql_string(path)}")
    if partitioned:
        spark.catalog.recoverPartitions(table)
