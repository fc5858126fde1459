"""How tables with a folder per race are written."""

from conftest import rows
from paddock.sinks import spread_for_write, write_files


def processes_started():
    with open("/proc/stat") as lines:
        return next(int(line.split()[1]) for line in lines if line.startswith("processes"))


def test_folders_cost_no_process_each(spark, tmp_path):
    races = 2000
    batch = spread_for_write(spark.range(races).selectExpr("id AS race_id", "id * 10 AS points"), "race_id")
    before = processes_started()
    write_files(batch, str(tmp_path / "files"), "race_id")
    assert processes_started() - before < races
    assert spark.read.parquet(str(tmp_path / "files")).selectExpr("count(*)", "sum(points - race_id * 10)").first() == (races, 0)


def test_a_dataset_can_be_made_from_itself(spark, tmp_path):
    path = str(tmp_path / "files")
    write_files(spark.range(6).selectExpr("id % 3 AS race_id", "id AS points"), path, "race_id")
    write_files(spark.read.parquet(path).filter("race_id > 0").selectExpr("race_id", "points + 1 AS points"), path, "race_id")
    assert rows(spark.read.parquet(path).select("race_id", "points")) == [(1, 2), (1, 5), (2, 3), (2, 6)]
