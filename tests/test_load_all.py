"""Loading all feeds reports one row count per feed and audits each load."""

from pyspark.sql import functions as F

from paddock.lake import new_lake
from paddock.plans.loads import load_all_feeds
from paddock.sources.feeds import FEEDS


def test_each_table_is_counted_once(spark, tmp_path, monkeypatch):
    # Made-up teams; the other feeds have no table and fail.
    spark.createDataFrame([(1, "a", "A", "x", None, "2021-01-02")], FEEDS["constructors"].raw_schema + ", file_date STRING").write.parquet(
        f"{tmp_path}/constructors.parquet")
    frame, counted = type(spark.range(0)), []
    count = frame.count
    monkeypatch.setattr(frame, "count", lambda df: counted.append(1) or count(df))
    report = {r["feed"]: (r["row_count"], r["status"]) for r in load_all_feeds(spark, str(tmp_path), new_lake(spark, "count_test")).collect()}
    assert report["constructors"] == (1, "Success") and report["results"] == (0, "Failure")
    assert len(counted) == 1
