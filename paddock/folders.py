"""Writing a folder per value where there are many thousands of values with few rows each.

Spark's own writer asks Hadoop for every folder and file.  On a local or mounted disk Hadoop starts a process
for each, to set its permissions, which takes many times as long as writing the rows.  Here the tasks
write Parquet files with Arrow instead.  Rows are laid out by Spark as for any other write, and nothing shows
in the dataset before all tasks have succeeded.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def disk_path(spark: SparkSession, path: str) -> str | None:
    """Where a dataset lies on disk; None for any other storage."""
    if path.startswith("/") and spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///").startswith("file:"):
        return path
    local = re.fullmatch(r"file:(?://)?(/[^/].*)", path)
    return local and local[1]


def can_write_folders(df: DataFrame, by: str) -> bool:
    """Whether the values of ``by`` are whole numbers, whose folder names need no escapes."""
    return isinstance(df.schema[by].dataType, IntegralType)


class NewFolders:
    """The folders that one write adds to the dataset at ``root`` on disk, or with ``replace`` all that it will have.

    Tasks fill a hidden folder beside the dataset; :meth:`publish` then moves its folders into place.
    """

    def __init__(self, root: str, by: str, replace: bool = False):
        above, name = os.path.split(root.rstrip("/"))
        self.root, self.by, self.hidden = root, by, f"{above}/.{name}-{uuid.uuid4().hex}"
        names = [] if replace else [entry.name for entry in os.scandir(root) if entry.name.startswith(f"{by}=")]
        values = [name.split("=", 1)[1] for name in names]
        self.held = pa.array([None if value == NULL_FOLDER else int(value) for value in values], pa.int64())

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df``'s rows of values without a folder; the result has the other rows, and must be computed once."""
        by, hidden, held = self.by, self.hidden, self.held

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # A task that runs again gives its files the same names, so no row is there twice.
            context = TaskContext.get()
            name, attempt = f"part-{context.partitionId():05d}.parquet", f".attempt-{context.taskAttemptId()}"
            value, folder, file = None, None, None
            for batch in batches:
                known = pc.is_in(batch.column(by).cast(pa.int64()), value_set=held)
                yield batch.filter(known)
                new = batch.filter(pc.invert(known))
                runs = pc.run_end_encode(new.column(by))
                rows, start = new.drop_columns([by]), 0
                for end, run_value in zip(runs.run_ends.to_pylist(), runs.values.to_pylist()):
                    if file is None or run_value != value:
                        if file is not None:
                            file.close()
                            os.replace(f"{folder}/{attempt}", f"{folder}/{name}")
                        value, folder = run_value, f"{hidden}/{by}={NULL_FOLDER if run_value is None else run_value}"
                        os.makedirs(folder, exist_ok=True)
                        file = pq.ParquetWriter(f"{folder}/{attempt}", rows.schema, store_schema=False)
                    file.write_batch(rows.slice(start, end - start))
                    start = end
            if file is not None:
                file.close()
                os.replace(f"{folder}/{attempt}", f"{folder}/{name}")

        return df.sortWithinPartitions(by).mapInArrow(write, df.schema)

    def publish(self) -> int:
        """Move the written folders into the dataset; returns their number."""
        if not os.path.isdir(self.hidden):
            return 0
        names = os.listdir(self.hidden)
        for name in names:
            os.rename(f"{self.hidden}/{name}", f"{self.root}/{name}")
        os.rmdir(self.hidden)
        return len(names)
