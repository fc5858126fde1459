"""Column functions, batch ids, rankings fixtures and raw feed file round trips."""

import datetime as dt

from conftest import rows
from pyspark.sql import functions as F

from paddock.functions.columns import full_name, lap_time_ms, race_timestamp
from paddock.plans.reports import dominance, driver_standings


def test_race_timestamp_and_lap_times(spark):
    df = spark.createDataFrame([(dt.date(2020, 7, 5), "13:10:00", "1:23.456"),
                                (dt.date(2020, 7, 5), "\\N", "\\N"), (dt.date(2020, 7, 5), "25:00:00", "x"),
                                (None, "13:10:00", None)], "d DATE, t STRING, q STRING")
    got = df.select(race_timestamp(F.col("d"), F.col("t")), lap_time_ms(F.col("q"))).collect()
    assert got[0][0] == dt.datetime(2020, 7, 5, 13, 10) and got[0][1] == 83456
    assert [r[0] for r in got[1:]] == [None, None, None] and [r[1] for r in got[1:]] == [None, None, None]


def test_full_name_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([(" Max", "Verstappen"), ("Ayrton", None)], "a STRING, b STRING")
    assert [r[0] for r in df.select(full_name(F.col("a"), F.col("b"))).collect()] == [" Max Verstappen", None]


def test_standings_ties_share_and_skip(spark):
    rr = spark.createDataFrame(
        [(2020, f"d{i}", "X", "T", float(p), pos) for i, (p, wins) in enumerate([(50, 2), (50, 1), (50, 1), (40, 0)])
         for pos in [1] * wins + [2]],
        "race_year INT, driver_name STRING, driver_nationality STRING, team STRING, points FLOAT, position INT")
    rr = rr.groupBy("race_year", "driver_name", "driver_nationality", "team").agg(
        (F.max("points")).alias("points"), F.count_if(F.col("position") == 1).alias("w"))
    # Re-expand to one row per result: the points once, then one win row per win.
    base = rr.select("race_year", "driver_name", "driver_nationality", "team", "points", F.lit(2).alias("position"))
    wins = rr.select("race_year", "driver_name", "driver_nationality", "team", F.lit(0.0).alias("points"),
                     F.explode(F.array_repeat(F.lit(1), F.col("w").cast("int"))).alias("position"))
    got = {r["driver_name"]: r["rank"] for r in driver_standings(base.unionByName(wins), 2020).collect()}
    assert got == {"d0": 1, "d1": 2, "d2": 2, "d3": 4}


def test_dominance_threshold_and_truncation(spark):
    rows_ = [("A", 2, 9)] * 45 + [("A", 2, 8)] * 5 + [("B", 2, 8)] * 45 + [("B", 2, 9)] * 5 + [("C", 2, 10)] * 49
    calc = spark.createDataFrame(rows_, "driver_name STRING, race_year INT, calculated_points INT")
    got = rows(dominance(calc, "driver_name", 50, stored=True))
    assert got == [("A", 50, 445, 8, 1), ("B", 50, 405, 8, 2)]


def test_current_facts_keep_drops_whose_name_is_no_date(spark):
    from paddock.operators.current import current_facts

    # Invented drops; "latest" is no date and sorts after every date.
    rows = [(1, 10, "2020-01-01"), (1, 11, "latest"), (2, 12, "first"), (None, 13, "2020-01-01"), (None, 14, "2020-01-02")]
    df = spark.createDataFrame(rows, "raceId INT, v INT, file_date STRING")
    assert sorted(r["v"] for r in current_facts(df, "raceId").collect()) == [11, 12, 14]
