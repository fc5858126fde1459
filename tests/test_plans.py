"""Plan checks: filters reach the scans, and relational jobs hold no cartesian product or Python UDF."""

import contextlib
import io

import pytest

from paddock.lake import LISTING_TASKS, new_lake
from paddock.plans import analytics, quality, reports


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_season_and_snapshot_filters_reach_the_scans(spark, small_dir):
    text = plan_text(reports.driver_standings_job(spark, small_dir, 2020))
    assert "EqualTo(year,2020)" in text
    assert "EqualTo(file_date,ScalarSubquery" in text


def test_scan_reads_only_the_columns_used(spark, small_dir):
    text = plan_text(analytics.count_by_group_job(spark, small_dir))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<raceId:bigint,file_date:string>"]


@pytest.mark.parametrize("job", [reports.race_results_job, analytics.lap_overtakes_job,
                                 analytics.teammate_head_to_head_job, analytics.race_summary_job,
                                 quality.drop_diff_job, analytics.pit_duration_outliers_job])
def test_no_cartesian_product_or_python_udf(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


def test_thousands_of_folders_are_listed_by_few_tasks(spark):
    before = spark.conf.get(LISTING_TASKS, None)
    try:
        spark.conf.unset(LISTING_TASKS)
        new_lake(spark, "listing_test")
        assert int(spark.conf.get(LISTING_TASKS)) <= max(32, 4 * spark.sparkContext.defaultParallelism)
        spark.conf.set(LISTING_TASKS, "7")
        new_lake(spark, "listing_test")
        assert spark.conf.get(LISTING_TASKS) == "7"
    finally:
        spark.conf.set(LISTING_TASKS, before) if before else spark.conf.unset(LISTING_TASKS)
