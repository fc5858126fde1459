"""How the published results report changed from drop to drop.

A drop can change the report through new results or through a new snapshot of the races,
circuits, drivers or teams.  No state of the report is ever built.  Every row of the inputs is
valid from the drop that brings it until the drop that replaces it, so a report row is valid while
all rows it is joined from are: it enters the report at the latest of their starts and leaves at the
earliest of their ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.loads import Source, feed_rows
from paddock.sources.feeds import FEEDS, curate


def _sent_rows(spark: SparkSession, source: Source, name: str, columns: dict[str, str]) -> DataFrame:
    """Curated rows of all drops under report names; ``copies`` counts rows that differ in other columns only."""
    raw = feed_rows(spark, source, name).filter("file_date IS NOT NULL").distinct()
    rows = curate(FEEDS[name], raw, tail=("file_date",)).select(
        *(F.col(column).alias(new) for column, new in columns.items()), "file_date")
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))


def valid_snapshot_rows(rows: DataFrame) -> DataFrame:
    """Snapshot rows with ``since`` and ``until`` (NULL: still valid) in place of ``file_date``.

    A row that successive snapshots repeat unchanged gives one row, so the result grows with the changes
    and not with the number of snapshots.
    """
    columns = [c for c in rows.columns if c != "file_date"]
    in_order = Window.orderBy("file_date")  # one row per snapshot
    dates = rows.select("file_date").distinct().select(
        "file_date", F.row_number().over(in_order).alias("number"), F.lead("file_date").over(in_order).alias("next"))
    run = F.col("number") - F.row_number().over(Window.partitionBy(*columns).orderBy("number"))
    return rows.join(dates, "file_date").withColumn("run", run).groupBy(*columns, "run").agg(
        F.min("file_date").alias("since"), F.max_by("next", "number").alias("until")).drop("run")


def valid_results(rows: DataFrame) -> DataFrame:
    """Result rows with ``since`` and ``until``: a race's rows are valid until the next drop that holds the race."""
    sends = rows.select("race_id", "file_date").distinct().withColumn(
        "until", F.lead("file_date").over(Window.partitionBy("race_id").orderBy("file_date")))
    return rows.join(sends, ["race_id", "file_date"]).withColumnRenamed("file_date", "since")


def _joined(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Join on ``key`` where both sides are valid at the same time."""
    others = others.withColumnsRenamed({"since": "_since", "until": "_until", "copies": "_copies"})
    since, until = F.greatest("since", "_since"), F.least("until", "_until")  # NULL ends are skipped
    return (rows.join(others, key).withColumns({"since": since, "until": until, "copies": F.col("copies") * F.col("_copies")})
            .filter("until IS NULL OR since < until").drop("_since", "_until", "_copies"))


def report_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Rows that each drop added to and removed from every race of the results report, and the race's rows after it.

    A changed row is one removed and one added.  Results without a race, driver or team id are not in the
    report.  Drops that leave a race's rows as they were have no row for it.
    """
    results = valid_results(_sent_rows(spark, source, "results", {c: c for c in (
        "race_id", "driver_id", "constructor_id", "grid", "fastest_lap", "time", "points", "position")}))
    races, circuits, drivers, teams = (valid_snapshot_rows(_sent_rows(spark, source, name, columns)) for name, columns in (
        ("races", {"race_id": "race_id", "circuit_id": "circuit_id", "race_year": "race_year", "name": "race_name", "date": "date"}),
        ("circuits", {"circuit_id": "circuit_id", "location": "circuit_location"}),
        ("drivers", {"driver_id": "driver_id", "fullname": "driver_name", "number": "driver_number", "nationality": "driver_nationality"}),
        ("constructors", {"constructor_id": "constructor_id", "name": "team"})))
    report = _joined(_joined(_joined(results, _joined(races, circuits, "circuit_id"), "race_id"), drivers, "driver_id"), teams, "constructor_id")
    report = report.drop("circuit_id", "driver_id", "constructor_id")
    line = [c for c in report.columns if c not in ("since", "until", "copies")]
    moves = F.explode(F.array(F.struct(F.col("since").alias("file_date"), F.col("copies").alias("rows")),
                              F.struct(F.col("until").alias("file_date"), (-F.col("copies")).alias("rows"))))
    # A row that leaves and enters with the same drop did not change.
    net = report.select(*line, moves.alias("move")).filter("move.file_date IS NOT NULL").groupBy(*line, "move.file_date").agg(
        F.sum("move.rows").alias("net")).filter("net <> 0")
    changes = net.groupBy("file_date", "race_id").agg(F.sum(F.greatest("net", F.lit(0))).alias("rows_added"),
                                                      F.sum(F.greatest(-F.col("net"), F.lit(0))).alias("rows_removed"))
    so_far = Window.partitionBy("race_id").orderBy("file_date").rowsBetween(Window.unboundedPreceding, 0)
    return changes.withColumn("total_rows", F.sum(F.col("rows_added") - F.col("rows_removed")).over(so_far))


def report_restatements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_restatements(spark, data_dir)
