"""Drops that arrive late, and raw text files with every kind of missing and odd value."""

from pyspark.sql import functions as F

from paddock.lake import new_lake
from paddock.plans import loads
from paddock.sources.tables import read_table


def test_a_late_drop_never_replaces_newer_data(spark, small_dir):
    snapshots = sorted(r[0] for r in read_table(spark, small_dir, "constructors").select("file_date").distinct().collect())
    late = snapshots[1]  # holds dimensions and races; newer drops send both again
    ordered, delayed = new_lake(spark, "ordered"), new_lake(spark, "delayed")
    loads.replay_drops(spark, small_dir, ordered)
    loads.replay_drops(spark, lambda name: read_table(spark, small_dir, name).filter(F.col("file_date") != late), delayed)
    assert loads.replay_drops(spark, small_dir, delayed) == [late]
    want, got = (sorted(map(tuple, loads.replay_report(spark, lake).collect()), key=repr) for lake in (ordered, delayed))
    assert got == want
