"""How often queries over lap times move their rows between tasks."""

import pytest

from conftest import rows
from paddock.lake import Lake
from paddock.operators.current import current_facts
from paddock.plans import lap_charts, model, ratings


def moves(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.fixture
def laps(spark):
    """Made-up laps of two drivers; the race was sent twice."""
    data = [(1, driver, lap, driver, f"{lap}", 90_000 + driver, drop)
            for driver in (1, 2) for lap in range(1, 7) for drop in ("2020-01-01", "2020-01-08")]
    return spark.createDataFrame(
        data, "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT, file_date STRING")


def test_undercuts_compare_places_beside_stops_only(spark):
    places = spark.createDataFrame([(1, 5, lap, 1) for lap in range(1, 9)] + [(2, 5, 3, 1)],
                                   "race_id BIGINT, driver_id BIGINT, lap BIGINT, place BIGINT")
    stops = spark.createDataFrame([(1, 6, 4)], "race_id BIGINT, driver_id BIGINT, lap BIGINT")
    assert [(r["race_id"], r["lap"]) for r in lap_charts.beside_stops(places, stops).orderBy("lap").collect()] == [(1, 3), (1, 5)]


def test_model_computes_its_rows_once(spark, tmp_path):
    """Made-up results of three seasons, two of them for training."""
    races = spark.createDataFrame([(1, 2019, 1, None), (2, 2020, 1, None), (3, 2021, 1, None)],
                                  "race_id BIGINT, year INT, round INT, date DATE")
    results = spark.createDataFrame(
        [(20 * race + car, race, car, car % 5, car, car if car != 9 else 12, 1.0) for race in (1, 2, 3) for car in range(1, 16)],
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, grid INT, position INT, points FLOAT")
    lake = Lake(str(tmp_path))
    scored = model.finish_position_model(spark, results, races, lake)
    assert scored.count() == 15
    assert spark.read.parquet(lake.path("models", "top10_rows")).count() == 45
    assert moves(scored) == 0


def test_laps_are_sorted_in_tasks_of_limited_size(spark, laps):
    dealt = lap_charts.by_race(laps.union(laps), rows_per_task=5)
    assert dealt.rdd.getNumPartitions() == 10
    gaps = lap_charts.lap_gaps(current_facts(dealt, "raceId", distinct=False))
    assert moves(gaps) == 1
    assert rows(gaps)[-1] == (1, 2, 6, 540_012, 6, 6)


def test_ratings_are_not_broadcast_in_every_period(spark):
    state = spark.createDataFrame([(1, 1500.0, 3), (2, 1500.0, 3), (3, 1400.0, 1)], ratings.RATING_SCHEMA)
    entries = spark.createDataFrame([(9, None, 1, 1, 4), (9, None, 2, 2, 4)],
                                    "race_id BIGINT, date DATE, driver_id BIGINT, po INT, _period BIGINT")
    after = ratings.rate_next(state, entries)
    assert rows(after) == [(1, 1516.0, 4), (2, 1484.0, 4), (3, 1400.0, 1)]
    assert "BroadcastExchange" not in after._jdf.queryExecution().executedPlan().toString()
