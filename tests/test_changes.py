"""Row changes: one-pass runs equal one-at-a-time merges; updates, deletes, versions."""

import datetime as dt

import pytest
from conftest import rows
from pyspark.sql import functions as F
from paddock.plans.changes import (merge_partial_insert_job, merge_with_audit_dates_job, table_as_of_version_job,
                                   table_history_job)

SCHEMA = "race_id BIGINT, driver_id BIGINT, lap INT, ms INT, file_date STRING"
KEYS = ["race_id", "driver_id", "lap"]

# Batches of invented lap rows: a re-sent race with a changed and a missing row,
# a batch with two rows for one existing key (rejected), NULL keys, and a key new
# to the target sent twice in one batch.
BATCHES = [
    ("2021-01-01", [(1, 1, 1, 100, "2021-01-01"), (1, 1, 2, 101, "2021-01-01"), (1, 2, 1, 102, "2021-01-01"), (1, 2, 1, 102, "2021-01-01"),
            (2, 1, 1, 200, "2021-01-01"), (None, 1, 1, 5, "2021-01-01")]),
    ("2021-01-02", [(1, 1, 1, 110, "2021-01-02"), (3, 1, 1, 300, "2021-01-02"), (None, 1, 1, 6, "2021-01-02")]),
    ("2021-01-03", [(1, 1, 2, 120, "2021-01-03"), (1, 1, 2, 121, "2021-01-03")]),
    ("2021-01-04", [(1, 2, 1, 130, "2021-01-04"), (4, 1, 1, 400, "2021-01-04"), (4, 1, 1, 401, "2021-01-04"), (2, 1, 1, 210, "2021-01-04")]),
    ("2021-01-05", [(4, 1, 1, 410, "2021-01-05"), (1, 1, 2, 140, "2021-01-05")]),
]


def test_versions_of_merged_snapshots(spark, tmp_path):
    # Invented drivers: the third snapshot gives driver 1 two names and is rejected; one row has no id.
    schema = "driverId BIGINT, dob DATE, name STRUCT<forename: STRING, surname: STRING>, file_date STRING"
    born = dt.date(1990, 1, 2)
    spark.createDataFrame([
        (1, born, ("Ann", "Ode"), "2021-01-01"), (1, born, ("Ann", "Ode"), "2021-01-01"), (2, born, ("Bo", "Ray"), "2021-01-01"),
        (1, born, ("Anna", "Ode"), "2021-01-02"), (None, born, ("No", "Id"), "2021-01-02"),
        (1, born, ("Ann", "Lee"), "2021-01-03"), (1, born, ("Ann", "Fox"), "2021-01-03"), (3, born, ("Cy", "Poe"), "2021-01-03"),
        (3, None, ("Cy", "Poe"), "2021-01-04"), (None, born, ("No", "Id"), "2021-01-04"),
    ], schema).write.parquet(str(tmp_path / "drivers.parquet"))
    folder = str(tmp_path)
    first, second, fourth = (dt.date(2021, 1, day) for day in (1, 2, 4))
    bo, anna = (2, "1990-01-02", "Bo", "Ray", first, None), (1, "1990-01-02", "Anna", "Ode", first, second)
    unknown = (None, "1990-01-02", "No", "Id", second, None)
    after = {0: [], 1: [(1, "1990-01-02", "Ann", "Ode", first, None), bo], 2: [anna, bo, unknown], 3: [anna, bo, unknown],
             4: [anna, bo, (3, None, "Cy", "Poe", fourth, None), unknown, (*unknown[:4], fourth, None)]}
    for version, expected in after.items():
        assert rows(table_as_of_version_job(spark, folder, version)) == sorted(expected, key=repr)
    assert rows(merge_with_audit_dates_job(spark, folder)) == sorted(after[4], key=repr)
    with pytest.raises(ValueError):
        table_as_of_version_job(spark, folder, 5)
    assert [tuple(r) for r in table_history_job(spark, folder).collect()] == [
        (4, "MERGE", "2021-01-04", 2, 0, 0), (3, "MERGE", "2021-01-03", 0, 0, 0), (2, "MERGE", "2021-01-02", 1, 1, 0),
        (1, "MERGE", "2021-01-01", 2, 0, 0), (0, "CREATE", None, 0, 0, 0)]
    born_on = {(r.driver_id, r.firstname): r.dob for r in merge_partial_insert_job(spark, folder).collect()}
    assert born_on == {(1, "Anna"): born, (2, "Bo"): None, (3, "Cy"): None, (None, "No"): None}
