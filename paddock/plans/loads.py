"""Loading feeds into curated tables and keeping them current.

* Full loads (:func:`load_feed`) curate one feed and replace its table.
* Drop loads (:func:`apply_drop`) refresh the dimensions that have a
  snapshot in the drop and replace, in every fact table, the races the drop
  carries; :func:`replay_drops` applies every drop in date order and records
  each completed drop so a stopped replay resumes where it left off.
* Keyed upserts (:func:`upsert_drops`) merge drops into a target instead,
  keeping rows a re-sent race no longer lists.

A feed's raw rows come from a folder of feed tables or from any function of the feed's name
(:data:`Source`), such as a reader of raw files.

Fact tables are partitioned by ``race_id``; a drop touches only its races'
partitions, so a load costs the size of the drop, not of the table.  Writes
are spread on the partition column (:func:`paddock.sinks.spread_for_write`):
all tasks write folders at once and a hot race is split over several files.
"""

from __future__ import annotations

import datetime as _dt
import logging
import threading
import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paddock.lake import Lake, materialize, new_lake, run_time
from paddock.operators.changes import conflicting_keys, lowest_id_per_key, upsert
from paddock.operators.chunks import accepted_drops, latest_drop_rows, upsert_run
from paddock.operators.current import current_facts
from paddock.operators.partitions import drop_and_append, overwrite_partitions, rows_per_partition, touched_partitions
from paddock.plans.audit import AUDIT_SCHEMA, audit_path, processed_batch_id
from paddock.sinks import attach_table, ensure_database, spread_for_write, write_files
from paddock.sources.feeds import DIMENSIONS, FACTS, FEEDS, Feed, curate
from paddock.sources.tables import read_table

# Time allowed for one feed's load, in seconds.
TIME_LIMITS = {"results": 1200}
DEFAULT_TIME_LIMIT = 600


# Raw rows that a replay applies together; its progress is recorded after each such run of drops.
ROWS_PER_RUN = 50_000_000

# A folder of feed tables, or a function that gives a feed's raw rows by its name.
Source = str | Callable[[str], DataFrame]


def feed_rows(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """The raw rows of one feed, tagged with ``file_date``."""
    return source(name) if callable(source) else read_table(spark, source, name)


def runs_of(drops: list[str], size: int) -> list[list[str]]:
    """Consecutive drops, ``size`` at a time."""
    return [list(drops[start:start + size]) for start in range(0, len(drops), size)]


def runs_by_rows(drops: list[str], rows: dict[str, int], limit: int = ROWS_PER_RUN) -> list[list[str]]:
    """Consecutive drops, as many together as hold at most ``limit`` rows (one at least)."""
    runs, held = [], 0
    for drop in drops:
        if not runs or held + rows[drop] > limit:
            runs.append([])
            held = 0
        runs[-1].append(drop)
        held += rows[drop]
    return runs


def run_sources(spark: SparkSession, source: Source, lake: Lake, feeds: list[str], runs: list[list[str]]) -> list[Source]:
    """Where each run finds its rows.

    With more than two runs the rows are first written once, a folder per run, so that a run reads
    its own rows only and every row is read a fixed number of times.
    """
    if len(runs) <= 2:
        return [source] * len(runs)
    root, ends = lake.path("_runs", uuid.uuid4().hex), F.array(*(F.lit(run[-1]) for run in runs))
    schemas = {}
    for name in feeds:
        rows = feed_rows(spark, source, name).filter(F.col("file_date").isin([drop for run in runs for drop in run]))
        number = F.size(F.filter(ends, lambda end: end < F.col("file_date")))
        rows = rows.withColumn("_run", number)
        schemas[name] = rows.schema
        rows.write.partitionBy("_run").parquet(f"{root}/{name}")

    def of_run(number: int) -> Source:
        return lambda name: spark.read.schema(schemas[name]).parquet(f"{root}/{name}").filter(F.col("_run") == number).drop("_run")

    return [of_run(number) for number in range(len(runs))]


@contextmanager
def time_limit(spark: SparkSession, seconds: float):
    """Cancel the Spark jobs started in this block once ``seconds`` have passed."""
    sc = spark.sparkContext
    group = f"paddock-{uuid.uuid4().hex}"
    sc.setJobGroup(group, "time-limited load", interruptOnCancel=True)
    timer = threading.Timer(seconds, sc.cancelJobGroup, args=(group,))
    timer.daemon = True
    timer.start()
    try:
        yield
    finally:
        timer.cancel()
        for key in ("spark.jobGroup.id", "spark.job.description", "spark.job.interruptOnCancel"):
            sc.setLocalProperty(key, None)


def select_drop(raw: DataFrame, feed: Feed, file_date: str | None) -> DataFrame:
    """The raw rows a load takes: one drop, or by default the latest snapshot of
    a dimension and every drop of a fact."""
    if file_date is not None:
        return raw.filter(F.col("file_date") == file_date)
    if feed.is_fact:
        return raw
    return raw.filter(F.col("file_date") == raw.agg(F.max("file_date")).scalar())


def _rebalanced(df: DataFrame, by: str | None) -> DataFrame:
    return spread_for_write(df, by) if by else df


def read_back(spark: SparkSession, feed: Feed, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*feed.curated_columns)


def load_feed(spark: SparkSession, feed_name: str, raw: DataFrame, lake: Lake,
              file_name: str | None = None, load_ts: _dt.datetime | None = None) -> tuple[DataFrame, int]:
    """Curate raw rows, replace the feed's curated table and return it read back, with its number of rows.

    The rows written are counted in the write and compared with those read back.
    """
    feed = FEEDS[feed_name]
    curated = curate(feed, raw, file_name if file_name is not None else feed.name, load_ts or run_time())
    path = lake.path("processed", feed.name)
    seen = Observation()
    counted = curated.observe(seen, F.count(F.lit(1)).alias("rows"))
    write_files(_rebalanced(counted, feed.partition_by), path, feed.partition_by)
    table = read_back(spark, feed, path, curated.schema)
    written, held = seen.get.get("rows", 0), table.count()
    if written != held:
        raise RuntimeError(f"{feed.name}: {written} rows written, {held} read back")
    return table, held


def load_feed_job(spark: SparkSession, data_dir: str, feed_name: str, file_date: str | None = None,
                  file_name: str | None = None, load_ts: _dt.datetime | None = None,
                  lake: Lake | None = None) -> DataFrame:
    raw = select_drop(read_table(spark, data_dir, feed_name), FEEDS[feed_name], file_date)
    return load_feed(spark, feed_name, raw, lake or new_lake(spark, f"load_{feed_name}"), file_name, load_ts)[0]


def load_circuits_job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return load_feed_job(spark, data_dir, "circuits", **params)


def load_races_job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return load_feed_job(spark, data_dir, "races", **params)


def load_constructors_job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return load_feed_job(spark, data_dir, "constructors", **params)


def load_drivers_job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return load_feed_job(spark, data_dir, "drivers", **params)


def load_results_job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return load_feed_job(spark, data_dir, "results", **params)


def load_pit_stops_job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return load_feed_job(spark, data_dir, "pit_stops", **params)


def load_lap_times_job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return load_feed_job(spark, data_dir, "lap_times", **params)


def load_qualifying_job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return load_feed_job(spark, data_dir, "qualifying", **params)


def _audit_rows(spark: SparkSession, lake: Lake, rows: list[tuple]) -> None:
    try:
        spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(audit_path(lake))
    except Exception as exc:  # a load never fails because of its audit
        logging.getLogger(__name__).warning("%d audit rows not written: %s", len(rows), exc)


def load_all_feeds(spark: SparkSession, data_dir: str, lake: Lake, file_date: str | None = None,
                   file_name: str | None = None, load_ts: _dt.datetime | None = None,
                   user: str | None = None) -> DataFrame:
    """Load the eight feeds one after another; a failed feed does not stop the rest."""
    load_ts = load_ts or run_time()
    user = user if user is not None else spark.sparkContext.sparkUser()
    report, audit = [], []
    for name in FEEDS:
        started = _dt.datetime.now(_dt.timezone.utc)
        try:
            with time_limit(spark, TIME_LIMITS.get(name, DEFAULT_TIME_LIMIT)):
                raw = select_drop(read_table(spark, data_dir, name), FEEDS[name], file_date)
                count = load_feed(spark, name, raw, lake, file_name, load_ts)[1]
            status, error = "Success", None
        except Exception as exc:  # one feed's failure is reported, the others still load
            count, status, error = 0, "Failure", str(exc)
        ended = _dt.datetime.now(_dt.timezone.utc)
        report.append((name, count, status))
        audit.append((processed_batch_id(load_ts, file_name or name), f"load_{name}", count, user,
                      started, ended, (ended - started).total_seconds(), status, error, load_ts))
    _audit_rows(spark, lake, audit)
    return spark.createDataFrame(report, "feed STRING, row_count BIGINT, status STRING")


def load_all_feeds_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    return load_all_feeds(spark, data_dir, lake or new_lake(spark, "load_all_feeds"))


# --------------------------------------------------------- drops over time


def drop_rows(spark: SparkSession, data_dir: Source, feeds: list[str]) -> dict[str, dict[str, int]]:
    """For each feed the rows of every drop, by date (a few hundred numbers), in one job."""
    parts = [feed_rows(spark, data_dir, name).select(F.lit(name).alias("feed"), "file_date") for name in feeds]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    out: dict[str, dict[str, int]] = {name: {} for name in feeds}
    for feed, date, rows in sorted(map(tuple, union.groupBy("feed", "file_date").count().collect())):
        out[feed][date] = rows
    return out


def drop_dates(spark: SparkSession, data_dir: Source, feeds: list[str]) -> dict[str, list[str]]:
    """The drop dates present in each feed, in order."""
    return {name: list(rows) for name, rows in drop_rows(spark, data_dir, feeds).items()}


def _curated_batch(spark: SparkSession, data_dir: Source, feed: Feed, drops: str | list[str],
                   file_name: str | None, load_ts: _dt.datetime | None) -> DataFrame:
    """Curated rows of one drop, or of a run of drops (each race from its latest drop)."""
    raw = feed_rows(spark, data_dir, feed.name)
    if isinstance(drops, str):
        raw = raw.filter(F.col("file_date") == drops)
    else:
        raw = raw.filter(F.col("file_date").isin(drops))
        if len(drops) > 1:
            raw = latest_drop_rows(raw, feed.race_column) if feed.is_fact else raw.filter(
                F.col("file_date") == max(drops))
    return curate(feed, raw, file_name if file_name is not None else feed.name, load_ts)


def processed_table(lake: Lake, feed: Feed) -> str:
    return lake.table("processed", feed.name)


def refresh_dimension(spark: SparkSession, data_dir: Source, lake: Lake, feed_name: str,
                      file_date: str | list[str],
                      file_name: str | None = None, load_ts: _dt.datetime | None = None) -> int | None:
    """Replace a dimension with drop ``file_date``'s snapshot; unchanged if the drop has none.

    Returns the rows written, or None when the drop held no snapshot.
    """
    feed = FEEDS[feed_name]
    batch = _curated_batch(spark, data_dir, feed, file_date, file_name, load_ts or run_time())
    if batch.isEmpty():
        return None
    ensure_database(spark, lake, "processed")
    path = lake.path("processed", feed.name)
    seen = Observation()
    write_files(batch.observe(seen, F.count(F.lit(1)).alias("rows")), path, feed.partition_by)
    attach_table(spark, processed_table(lake, feed), path, partitioned=bool(feed.partition_by))
    return seen.get["rows"]


def races_sent(spark: SparkSession, data_dir: Source, feed: Feed, drops: list[str]) -> DataFrame:
    """The races of a run of drops, each with the latest drop that carries it, from two raw columns."""
    sends = feed_rows(spark, data_dir, feed.name).filter(F.col("file_date").isin(drops))
    return sends.groupBy(F.col(feed.race_column).alias("race_id")).agg(F.max("file_date").alias("file_date"))


def superseded_races(table: DataFrame, sent: DataFrame) -> DataFrame:
    """The races sent of which the table already holds a later drop."""
    held = touched_partitions(table, sent, "race_id").groupBy(F.col("race_id").alias("_race")).agg(F.max("file_date").alias("_held"))
    return sent.join(held, sent["race_id"].eqNullSafe(held["_race"]) & (held["_held"] > sent["file_date"])).select("_race")


def replace_races(spark: SparkSession, data_dir: Source, lake: Lake, feed_name: str, file_date: str | list[str],
                  file_name: str | None = None, load_ts: _dt.datetime | None = None,
                  mode: str = "drop_and_append", only_newer: bool = False) -> int:
    """Replace, in a fact table, every race present in a drop; returns the rows written.

    Given a run of drops, each race is replaced once by its latest drop in the
    run, which leaves the table the drops would leave applied one by one.  With ``only_newer``
    a race stays as it is if the table holds it from a later drop.
    """
    feed = FEEDS[feed_name]
    ensure_database(spark, lake, "processed")
    table = processed_table(lake, feed)
    sent = races_sent(spark, data_dir, feed, [file_date] if isinstance(file_date, str) else file_date)
    batch = _curated_batch(spark, data_dir, feed, file_date, file_name, load_ts or run_time())
    if only_newer and spark.catalog.tableExists(table):
        # Written first: the batch must not read the table it is about to change.
        later = materialize(spark, superseded_races(spark.table(table), sent), lake)
        sent, batch = (df.join(later, df["race_id"].eqNullSafe(later["_race"]), "left_anti") for df in (sent, batch))
    seen = Observation()
    batch = _rebalanced(batch.observe(seen, F.count(F.lit(1)).alias("rows")), "race_id")
    # Managed table: dropping a partition must delete its files, not only its catalog entry.
    if mode == "drop_and_append":
        drop_and_append(spark, batch, table, "race_id", values=sent.select("race_id"))
    else:
        overwrite_partitions(spark, batch, table, "race_id")
    return seen.get.get("rows", 0)


def replace_race_partitions_job(spark: SparkSession, data_dir: str, drops: list[str] | None = None,
                                lake: Lake | None = None) -> DataFrame:
    """Create the table from the first results drop; for later ones, drop their races' partitions, then append.

    Later drops are applied in runs of at most :data:`ROWS_PER_RUN` rows (each race from its latest drop in the run).
    """
    lake = lake or new_lake(spark, "replace_results")
    rows = drop_rows(spark, data_dir, ["results"])["results"]
    drops = drops if drops is not None else list(rows)
    at = run_time()
    runs = ([drops[:1]] if drops else []) + runs_by_rows(drops[1:], {drop: rows.get(drop, 0) for drop in drops})
    for run, source in zip(runs, run_sources(spark, data_dir, lake, ["results"], runs)):
        replace_races(spark, source, lake, "results", run, load_ts=at)
    return spark.table(processed_table(lake, FEEDS["results"])).select(
        "result_id", "race_id", "driver_id", "constructor_id", "points", "position", "position_text",
        "time", "file_date")


def overwrite_race_partitions_job(spark: SparkSession, data_dir: str, feed: str = "pit_stops",
                                  drops: list[str] | None = None, lake: Lake | None = None) -> DataFrame:
    """Create the fact table from the first drop, then overwrite only each later drop's races."""
    lake = lake or new_lake(spark, f"overwrite_{feed}")
    drops = drops if drops is not None else drop_dates(spark, data_dir, [feed])[feed]
    at = run_time()
    if drops:
        replace_races(spark, data_dir, lake, feed, drops[0], load_ts=at, mode="overwrite")
    if len(drops) > 1:
        replace_races(spark, data_dir, lake, feed, list(drops[1:]), load_ts=at, mode="overwrite")
    return rows_per_partition(spark.table(processed_table(lake, FEEDS[feed])))


# ----------------------------------------------------------------- upserts

UPSERT_COLUMNS = {
    "results": ["result_id", "race_id", "driver_id", "constructor_id", "points", "position",
                "position_order", "time", "file_date"],
    "pit_stops": ["race_id", "driver_id", "stop", "lap", "duration", "milliseconds", "file_date"],
    "lap_times": ["race_id", "driver_id", "lap", "position", "time", "milliseconds", "file_date"],
    "qualifying": ["race_id", "qualify_id", "driver_id", "constructor_id", "position", "q1", "q2", "q3",
                   "file_date"],
}


def upsert_batch(spark: SparkSession, lake: Lake, table: str, path: str, batch: DataFrame,
                 keys: list[str], by: str = "race_id") -> str:
    """Merge one batch into a keyed target partitioned by ``by``.

    Only the target partitions the batch touches are read and rewritten (every
    key includes the race, so a batch row can only match in its own race).
    Returns ``created``, ``merged`` or ``rejected``.
    """
    if not spark.catalog.tableExists(table):
        overwrite_partitions(spark, _rebalanced(batch, by), table, by, path)
        return "created"
    target = spark.table(table)
    touched = touched_partitions(target, batch, by)
    if not conflicting_keys(touched, batch, keys).isEmpty():
        return "rejected"
    merged = materialize(spark, upsert(touched, batch.select(*target.columns), keys), lake)
    overwrite_partitions(spark, _rebalanced(merged, by), table, by)
    return "merged"


def _merge_batches(spark: SparkSession, data_dir: str, feed: Feed, drops: list[str],
                   at: _dt.datetime) -> DataFrame:
    rows = read_table(spark, data_dir, feed.name).filter(F.col("file_date").isin(drops))
    batch = curate(feed, rows, feed.name, at)
    if feed.name == "results":
        batch = lowest_id_per_key(batch, ["file_date", "race_id", "driver_id"], "result_id")
    return batch


def upsert_run_into(spark: SparkSession, lake: Lake, table: str, run: DataFrame, keys: list[str],
                    drops: list[str], by: str = "race_id") -> list[tuple[str, str]]:
    """Merge a run of batches into an existing keyed target in one pass.

    Only the target partitions the run touches are read and rewritten.  Every key includes
    ``by``, so a race that the run carries once and the target lacks has nothing to merge with:
    its rows go straight to the write.
    Returns each drop with its outcome, ``merged`` or ``rejected``.
    """
    target = spark.table(table)
    run = run.select(*target.columns)
    touched = touched_partitions(target, run, by)
    sends = run.select(F.col(by).alias("_race"), F.col("file_date").alias("_drop")).unionByName(
        touched.select(F.col(by).alias("_race"), F.lit("").alias("_drop"))).distinct()
    again = materialize(spark, sends.groupBy("_race").count().filter("count > 1").select("_race"), lake)
    several = run.join(again, run[by].eqNullSafe(again["_race"]), "left_semi")
    single = run.join(again, run[by].eqNullSafe(again["_race"]), "left_anti")
    accepted = accepted_drops(touched, several, keys, drops)
    merged = materialize(spark, upsert_run(touched, several, keys, accepted), lake)
    rows = merged.unionByName(single.filter(F.col("file_date").isin(accepted)))
    overwrite_partitions(spark, _rebalanced(rows, by), table, by)
    return [(d, "merged" if d in accepted else "rejected") for d in drops]


def upsert_drops(spark: SparkSession, data_dir: str, feed_name: str, lake: Lake,
                 drops: list[str] | None = None) -> DataFrame:
    """Create the target from the first drop, then merge the later drops by key.

    The later drops are merged as one run, with the same outcome as merging
    them one at a time; each drop's outcome (merged or rejected) is logged.
    """
    feed = FEEDS[feed_name]
    drops = drops if drops is not None else drop_dates(spark, data_dir, [feed_name])[feed_name]
    ensure_database(spark, lake, "merged")
    table = lake.table("merged", feed.name)
    path = lake.path("merged", feed.name)
    at = run_time()
    outcomes = []
    if drops:
        first = _merge_batches(spark, data_dir, feed, [drops[0]], at)
        outcomes.append((drops[0], upsert_batch(spark, lake, table, path, first, list(feed.keys))))
    if len(drops) > 1:
        run = _merge_batches(spark, data_dir, feed, list(drops[1:]), at)
        outcomes += upsert_run_into(spark, lake, table, run, list(feed.keys), list(drops[1:]))
    log = spark.createDataFrame(outcomes, "file_date STRING, outcome STRING")
    log.coalesce(1).write.mode("overwrite").parquet(lake.path("merged", f"{feed.name}_merge_log"))
    return spark.table(table).select(*UPSERT_COLUMNS[feed_name])


def upsert_results_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    return upsert_drops(spark, data_dir, "results", lake or new_lake(spark, "upsert_results"))


def upsert_pit_stops_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    return upsert_drops(spark, data_dir, "pit_stops", lake or new_lake(spark, "upsert_pit_stops"))


def upsert_lap_times_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    return upsert_drops(spark, data_dir, "lap_times", lake or new_lake(spark, "upsert_lap_times"))


def upsert_qualifying_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    return upsert_drops(spark, data_dir, "qualifying", lake or new_lake(spark, "upsert_qualifying"))


# -------------------------------------------------------------- drop loads


def apply_drop(spark: SparkSession, data_dir: str, lake: Lake, file_date: str,
               present: dict[str, list[str]], load_ts: _dt.datetime, user: str | None = None) -> None:
    """Refresh the dimensions with a snapshot in the drop, replace its races in each
    fact, and append one audit row per feed loaded."""
    apply_run(spark, data_dir, lake, [file_date], present, load_ts, user)


def reconcile_drop(spark: SparkSession, data_dir: str, lake: Lake, file_date: str,
                   present: dict[str, list[str]]) -> DataFrame:
    """Per fact feed and race of the drop: rows sent and rows now in the table; plus
    one row per dimension refreshed from the drop."""
    parts = []
    for feed in FACTS:
        if file_date not in present[feed.name]:
            continue
        sent = read_table(spark, data_dir, feed.name).filter(F.col("file_date") == file_date).groupBy(
            F.col(feed.race_column).alias("race_id")).agg(F.count(F.lit(1)).alias("source_rows"))
        table = spark.table(processed_table(lake, feed))
        held = table.join(sent.select(F.col("race_id").alias("_r")), table["race_id"].eqNullSafe(F.col("_r")),
                          "left_semi").groupBy("race_id").agg(F.count(F.lit(1)).alias("table_rows"))
        joined = sent.join(held, sent["race_id"].eqNullSafe(held["race_id"]), "left").select(
            F.lit(feed.name).alias("feed"), sent["race_id"], "source_rows",
            F.coalesce(F.col("table_rows"), F.lit(0)).alias("table_rows"))
        parts.append(joined)
    for feed in DIMENSIONS:
        if file_date not in present[feed.name]:
            continue
        sent = read_table(spark, data_dir, feed.name).filter(F.col("file_date") == file_date).select(
            F.lit(1).alias("s"), F.lit(0).alias("t"))
        held = spark.table(processed_table(lake, feed)).select(F.lit(0).alias("s"), F.lit(1).alias("t"))
        parts.append(sent.unionByName(held).agg(
            F.sum("s").cast("bigint").alias("source_rows"), F.sum("t").cast("bigint").alias("table_rows")).select(
            F.lit(feed.name).alias("feed"), F.lit(None).cast("bigint").alias("race_id"), "source_rows",
            "table_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_drop(spark: SparkSession, data_dir: str, lake: Lake, file_date: str,
              load_ts: _dt.datetime | None = None) -> DataFrame:
    """Load one dated drop and reconcile it, race by race."""
    present = drop_dates(spark, data_dir, list(FEEDS))
    apply_drop(spark, data_dir, lake, file_date, present, load_ts or run_time(),
               spark.sparkContext.sparkUser())
    return reconcile_drop(spark, data_dir, lake, file_date, present)


def load_drop_job(spark: SparkSession, data_dir: str, file_date: str | None = None,
                  lake: Lake | None = None) -> DataFrame:
    """By default loads the latest dimension snapshot's drop."""
    if file_date is None:
        file_date = read_table(spark, data_dir, "constructors").agg(F.max("file_date")).first()[0]
    return load_drop(spark, data_dir, lake or new_lake(spark, "load_drop"), file_date)


def progress_path(lake: Lake) -> str:
    return lake.path("processed", "_completed_drops")


def completed_drops(spark: SparkSession, lake: Lake) -> set[str]:
    try:
        rows = spark.read.schema("file_date STRING, completed_at TIMESTAMP").parquet(progress_path(lake)).collect()
    except AnalysisException as error:  # only progress that was never recorded is empty
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    return {r[0] for r in rows}


def apply_run(spark: SparkSession, data_dir: Source, lake: Lake, drops: list[str],
              present: dict[str, list[str]], load_ts: _dt.datetime, user: str | None = None,
              only_newer: bool = False) -> None:
    """Apply a run of consecutive drops as one load: each dimension from its latest
    snapshot in the run, each fact race from its latest drop in the run.

    With ``only_newer``, dimensions and races that the tables hold from a later drop stay as they are.
    """
    audit = []
    for feed in DIMENSIONS + FACTS:
        mine = [d for d in drops if d in present[feed.name]]
        if not mine:
            continue
        started = _dt.datetime.now(_dt.timezone.utc)
        if feed.is_fact:
            count = replace_races(spark, data_dir, lake, feed.name, mine, load_ts=load_ts, mode="overwrite", only_newer=only_newer)
        elif only_newer and (held_snapshot(spark, lake, feed) or "") > max(mine):
            continue
        else:
            count = refresh_dimension(spark, data_dir, lake, feed.name, max(mine), load_ts=load_ts) or 0
        ended = _dt.datetime.now(_dt.timezone.utc)
        audit.append((processed_batch_id(load_ts, feed.name), f"load_{feed.name}", count, user, started,
                      ended, (ended - started).total_seconds(), "Success", None, load_ts))
    if audit:
        _audit_rows(spark, lake, audit)


def held_snapshot(spark: SparkSession, lake: Lake, feed: Feed) -> str | None:
    """The drop that a dimension table's rows come from; None without a table or rows."""
    table = processed_table(lake, feed)
    return spark.table(table).agg(F.max("file_date")).first()[0] if spark.catalog.tableExists(table) else None


def replay_drops(spark: SparkSession, data_dir: Source, lake: Lake, chunk: int | None = None,
                 stop_after: int | None = None) -> list[str]:
    """Apply every drop not yet completed, in date order, in runs of at most :data:`ROWS_PER_RUN` rows.

    A run of drops loaded together leaves the same tables as loading them one
    by one.  Drops are recorded as completed once their run is written: a
    replay stopped anywhere reruns at most one run, which is idempotent.  A drop that arrives
    late, after newer ones were loaded, only adds what they do not hold.  ``chunk`` sets a number of
    drops per run instead; ``stop_after`` stops after that many newly applied drops.  Returns
    the drops applied in this call.
    """
    rows = drop_rows(spark, data_dir, list(FEEDS))
    present = {name: list(dates) for name, dates in rows.items()}
    every = {}
    for dates in rows.values():
        for drop, count in dates.items():
            every[drop] = every.get(drop, 0) + count
    done = completed_drops(spark, lake)
    pending = [d for d in sorted(every) if d not in done]
    if stop_after is not None:
        pending = pending[:stop_after]
    at = run_time()
    user = spark.sparkContext.sparkUser()
    applied = []
    runs = runs_of(pending, chunk) if chunk else runs_by_rows(pending, every)
    for run, source in zip(runs, run_sources(spark, data_dir, lake, list(FEEDS), runs)):
        late = any(run[0] < earlier for earlier in done)
        apply_run(spark, source, lake, run, present, at, user, only_newer=late)
        now = _dt.datetime.now(_dt.timezone.utc)
        spark.createDataFrame([(d, now) for d in run], "file_date STRING, completed_at TIMESTAMP").coalesce(
            1).write.mode("append").parquet(progress_path(lake))
        applied += run
    return applied


def replay_report(spark: SparkSession, lake: Lake) -> DataFrame:
    """Per fact feed and race: rows and source drop; per dimension: rows and snapshot.  A feed never sent has no row."""
    out = spark.createDataFrame([], "feed STRING, race_id BIGINT, rows BIGINT, file_date STRING")
    for feed in FACTS + DIMENSIONS:
        if not spark.catalog.tableExists(processed_table(lake, feed)):
            continue
        table = spark.table(processed_table(lake, feed))
        rows = rows_per_partition(table) if feed.is_fact else table.agg(
            F.count(F.lit(1)).alias("rows"), F.max("file_date").alias("file_date"))
        race = F.col("race_id") if feed.is_fact else F.lit(None).cast("bigint").alias("race_id")
        out = out.unionByName(rows.select(F.lit(feed.name).alias("feed"), race, "rows", "file_date"))
    return out


def replay_drops_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    lake = lake or new_lake(spark, "replay")
    replay_drops(spark, data_dir, lake)
    return replay_report(spark, lake)


# ---------------------------------------------------------- checks of loads


def reconcile_load(spark: SparkSession, data_dir: str, lake: Lake) -> DataFrame:
    """Rows sent per feed and drop against rows the curated table holds for that drop.

    The curated table is what loading every drop in order with race
    replacement leaves: for each race, the rows of its latest drop.
    """
    parts = []
    for feed in FACTS:
        raw = read_table(spark, data_dir, feed.name)
        curated = curate(feed, current_facts(raw, feed.race_column, distinct=False), feed.name, run_time())
        ensure_database(spark, lake, "processed")
        path = lake.path("processed", feed.name)
        write_files(_rebalanced(curated, "race_id"), path, "race_id")
        attach_table(spark, processed_table(lake, feed), path, partitioned=True,
                     partition_types={"race_id": "BIGINT"})
        held = spark.table(processed_table(lake, feed)).groupBy("file_date").agg(
            F.count(F.lit(1)).alias("table_rows"))
        sent = raw.groupBy("file_date").agg(F.count(F.lit(1)).alias("source_rows"))
        parts.append(sent.join(held, "file_date", "left").select(
            F.lit(feed.name).alias("feed"), "file_date", "source_rows",
            F.coalesce(F.col("table_rows"), F.lit(0)).alias("table_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("superseded", F.col("source_rows") - F.col("table_rows"))


def describe_tables(spark: SparkSession, lake: Lake) -> DataFrame:
    """Schema, kind and format of the curated fact tables, from the catalog."""
    rows = []
    for feed in FACTS:
        table = processed_table(lake, feed)
        info = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
        schema = ", ".join(f"{n} {t}" for n, t in spark.table(table).dtypes)
        rows.append((feed.name, schema, info.get("Type"), info.get("Provider")))
    return spark.createDataFrame(rows, "feed STRING, table_schema STRING, kind STRING, format STRING")


def reconcile_load_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    lake = lake or new_lake(spark, "reconcile")
    report = reconcile_load(spark, data_dir, lake)
    describe_tables(spark, lake).write.mode("overwrite").parquet(lake.path("processed", "_table_info"))
    return report


def refresh_dimension_job(spark: SparkSession, data_dir: str, file_date: str | None = None,
                          feed: str = "constructors", lake: Lake | None = None) -> DataFrame:
    """Replace the curated dimension with one snapshot (default: the latest)."""
    lake = lake or new_lake(spark, f"refresh_{feed}")
    if file_date is None:
        file_date = read_table(spark, data_dir, feed).agg(F.max("file_date")).first()[0]
    refresh_dimension(spark, data_dir, lake, feed, file_date)
    cols = [name for name, _ in FEEDS[feed].columns] + ["file_date"]
    return spark.table(processed_table(lake, FEEDS[feed])).select(*cols)


def dedupe_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One result per race and driver over every drop: the lowest result id."""
    raw = read_table(spark, data_dir, "results")
    kept = lowest_id_per_key(raw, ["raceId", "driverId"], "resultId")
    return kept.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                       F.col("resultId").alias("result_id"), F.col("constructorId").alias("constructor_id"),
                       "position", "points", "file_date")


def distinct_batch_races_job(spark: SparkSession, data_dir: str, file_date: str | None = None) -> DataFrame:
    """The races present in one results drop (default: the latest drop)."""
    raw = read_table(spark, data_dir, "results")
    if file_date is None:
        file_date = raw.agg(F.max("file_date")).scalar()
    return raw.filter(F.col("file_date") == file_date).select(F.col("raceId").alias("race_id")).distinct()


def count_rows_job(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = tuple(FEEDS)) -> DataFrame:
    """Rows of each raw feed table, every drop and duplicate included."""
    parts = [read_table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("cnt")).select(
        F.lit(t.lower()).alias("table_name"), "cnt") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
