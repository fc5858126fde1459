"""The bronze, silver and gold tables, on a few results worked out by hand."""

import pytest

from paddock.plans import layers

DRIVERS = ("driverId BIGINT, driverRef STRING, number INT, code STRING, name STRUCT<forename: STRING, surname: STRING>, "
           "dob DATE, nationality STRING, url STRING, file_date STRING")
RESULTS = ("resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, grid INT, position INT, "
           "positionText STRING, positionOrder INT, points FLOAT, laps INT, time STRING, milliseconds INT, fastestLap INT, "
           "rank INT, fastestLapTime STRING, fastestLapSpeed FLOAT, statusId STRING, file_date STRING")


def driver(number, surname, drop):
    return (number, surname.lower(), None, None, ("Ann", surname), None, None, None, drop)


def result(number, race, who, position, status, drop):
    return (number, race, who, 1, None, 1, position, None, position, 1.0, None, None, None, None, None, None, None, status, drop)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented feeds: a re-sent race 1, a repeated row and two rows that differ only in status."""
    root = str(tmp_path_factory.mktemp("feeds"))
    drivers = [driver(1, "Old", "2020-01-01"), driver(1, "Fast", "2020-02-01"), driver(2, "Slow", "2020-02-01"),
               driver(2, "Slow", "2020-02-01")]
    results = [result(1, 1, 2, 1, "1", "2020-01-01"), result(1, 1, 1, 1, "1", "2020-02-01"),
               result(1, 1, 1, 1, "1", "2020-02-01"), result(2, 1, 2, 2, "7", "2020-02-01"),
               result(2, 1, 2, 2, "out", "2020-02-01"), result(3, None, 1, 1, None, "2020-01-01")]
    spark.createDataFrame(drivers, DRIVERS).write.parquet(f"{root}/drivers.parquet")
    spark.createDataFrame(results, RESULTS).write.parquet(f"{root}/results.parquet")
    return root


def test_bronze_reads_the_files_in_place(spark, folder):
    drivers = layers.bronze_drivers_job(spark, folder)
    assert sorted(r["name_surname"] for r in drivers.collect()) == ["Fast", "Old", "Slow", "Slow"]
    assert all(f"{folder}/drivers.parquet" in path for path in drivers.inputFiles())
    results = layers.bronze_results_job(spark, folder)
    assert dict(results.dtypes)["statusId"] == "int"
    assert sorted((r["resultId"], r["statusId"] or 0) for r in results.collect()) == [(1, 1), (1, 1), (1, 1), (2, 0), (2, 7), (3, 0)]


def test_silver_keeps_current_rows_once(spark, folder):
    drivers = layers.silver_drivers_job(spark, folder).collect()
    assert sorted((r["driverId"], r["forename"], r["surname"]) for r in drivers) == [(1, "Ann", "Fast"), (2, "Ann", "Slow")]
    results = layers.silver_results_job(spark, folder)
    assert "statusId" not in results.columns
    assert sorted((r["resultId"], r["raceId"] or 0, r["driverId"]) for r in results.collect()) == [(1, 1, 1), (2, 1, 2), (2, 1, 2), (3, 0, 1)]
    assert all(r["file_path"].endswith(".parquet") for r in results.collect())


def test_gold_counts_wins(spark, folder):
    assert [tuple(r) for r in layers.gold_driver_wins_job(spark, folder).collect()] == [("Ann", "Fast", 2)]
