"""Each query with reference SQL gives the same rows as DuckDB over the same tables."""

import os
from pathlib import Path

import duckdb
import pytest

import datetime as dt

from paddock.plans import analytics, changes, explore, loads, quality, reports, restatements

SQL_DIR = Path(reports.__file__).resolve().parent
TABLES = ["circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying",
          "audit_log"]

JOBS = {
    "race_results": lambda s, d: reports.race_results_job(s, d).drop("created_dt"),
    "driver_standings": reports.driver_standings_job,
    "constructor_standings": reports.constructor_standings_job,
    "calculated_race_results": reports.calculated_race_results_job,
    "dominant_drivers_period": reports.dominant_drivers_period_job,
    "driver_season_totals": reports.driver_season_totals_job,
    "lap_time_stats": analytics.lap_time_stats_job,
    "fastest_laps": analytics.fastest_laps_job,
    "lap_overtakes": analytics.lap_overtakes_job,
    "pit_stop_summary": analytics.pit_stop_summary_job,
    "pit_duration_outliers": analytics.pit_duration_outliers_job,
    "qualifying_gaps": analytics.qualifying_gaps_job,
    "driver_careers": analytics.driver_careers_job,
    "points_progression": analytics.points_progression_job,
    "teammate_head_to_head": analytics.teammate_head_to_head_job,
    "race_summary": analytics.race_summary_job,
    "join_inner": explore.join_inner_job,
    "join_semi": explore.join_semi_job,
    "join_anti": explore.join_anti_job,
    "dedupe_results": loads.dedupe_results_job,
    "count_by_group": analytics.count_by_group_job,
    "dominant_drivers": reports.dominant_drivers_job,
    "dominant_teams": reports.dominant_teams_job,
    "dominant_teams_period": reports.dominant_teams_period_job,
    "count_non_null": reports.count_non_null_job,
    "filter_in": reports.filter_in_job,
    "rank_in_partition": reports.rank_in_partition_job,
    "season_champions": reports.season_champions_job,
    "filter_like": explore.filter_like_job,
    "filter_not_equal": explore.filter_not_equal_job,
    "limit_rows": analytics.limit_rows_job,
    "position_changes": analytics.position_changes_job,
    "circuit_lap_records": analytics.circuit_lap_records_job,
    "count_rows": loads.count_rows_job,
    "distinct_batch_races": loads.distinct_batch_races_job,
    "race_timestamp": explore.race_timestamp_job,
    "delete_where": changes.delete_where_job,
    "update_where": changes.update_where_job,
    "refresh_dimension": loads.refresh_dimension_job,
    "replace_race_partitions": loads.replace_race_partitions_job,
    "overwrite_race_partitions": loads.overwrite_race_partitions_job,
    "reconcile_load": loads.reconcile_load_job,
    "drop_diff": quality.drop_diff_job,
    "report_restatements": restatements.report_restatements_job,
}


def _plain(value):
    """Aware timestamps as naive UTC, so both engines' values compare."""
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _close(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > 1e-6 * max(1.0, abs(u)):
                    return False
            elif u != v:
                return False
    return True


@pytest.mark.parametrize("name", sorted(n for n in JOBS if (SQL_DIR / f"{n}.sql").exists()))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    got = sorted((tuple(_plain(v) for v in r) for r in JOBS[name](spark, path).collect()), key=repr)
    result = duck(path).execute((SQL_DIR / f"{name}.sql").read_text()).fetchall()
    expected = sorted((tuple(_plain(v) for v in r) for r in result), key=repr)
    assert _close(got, expected), (name, got[:5], expected[:5])
