"""Race analytics over the current facts: laps, pit stops, qualifying, careers.

Each function takes current raw feed rows (see :mod:`paddock.operators.current`)
and returns one aggregate.  Grouped statistics use Spark's partial hash
aggregation, so a hot race or driver is pre-aggregated on the map side before
the shuffle.  Current facts come with each race in one task, so a grouping or
window that includes the race moves no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import lap_time_ms
from paddock.sources.tables import current_table, read_table


def _join_null_safe(left: DataFrame, right: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``columns`` where NULL matches NULL; keeps the left key columns."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in columns else F.col(c) for c in right.columns])
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in columns])


# ------------------------------------------------------------------ laps


def lap_time_stats(laps: DataFrame) -> DataFrame:
    """Laps driven, best, mean, total and spread of lap times per race and driver."""
    ms = F.col("milliseconds")
    return laps.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("laps"), F.min(ms).alias("best_ms"), F.avg(ms).alias("mean_ms"),
        F.sum(ms).cast("bigint").alias("total_ms"), F.stddev_samp(ms).alias("stddev_ms"))


def fastest_of_each(rows: DataFrame, group: str) -> DataFrame:
    """The rows holding the least lap time of each ``group``; ties all appear, groups without a time have none."""
    best = F.min("milliseconds").over(Window.partitionBy(group))
    return rows.withColumn("_best", best).filter("milliseconds = _best").drop("_best")


def fastest_laps(laps: DataFrame) -> DataFrame:
    """The rows holding each race's least lap time; ties all appear."""
    return fastest_of_each(laps, "raceId").select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "milliseconds", "time").distinct()


def lap_overtakes(laps: DataFrame) -> DataFrame:
    """Laps on which a driver moved up, and places gained and lost, per race and driver."""
    per_lap = laps.groupBy("raceId", "driverId", "lap").agg(F.min("position").alias("pos"))
    own = Window.partitionBy("raceId", "driverId").orderBy("lap")
    before = F.when(F.lag("lap").over(own) == F.col("lap") - 1, F.lag("pos").over(own))
    joined = per_lap.withColumn("delta", before - F.col("pos"))
    return joined.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.count_if(F.col("delta") > 0).alias("laps_up"),
        F.coalesce(F.sum(F.when(F.col("delta") > 0, F.col("delta"))), F.lit(0)).cast("bigint").alias("places_gained"),
        F.coalesce(F.sum(F.when(F.col("delta") < 0, -F.col("delta"))), F.lit(0)).cast("bigint").alias("places_lost"))


def laps_with_circuit(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Lap rows with their race's circuit and season; laps of unknown races drop out."""
    r = races.select(F.col("race_id").alias("raceId"), "circuitid", F.col("year").alias("race_year"))
    return laps.join(r, "raceId")


def circuit_lap_records(laps: DataFrame, races: DataFrame) -> DataFrame:
    """The all-time fastest race lap at each circuit; ties all appear."""
    # A record is its race's fastest lap too, so only few laps are joined and compared.
    rows = fastest_of_each(laps_with_circuit(fastest_of_each(laps, "raceId"), races), "circuitid")
    return rows.select(F.col("circuitid").alias("circuit_id"), "milliseconds",
                       F.col("driverId").alias("driver_id"), F.col("raceId").alias("race_id"),
                       "race_year", "lap").distinct()


def approx_lap_percentiles(laps: DataFrame, races: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile lap time per circuit, with the exact lap count.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges
    summaries across partitions; its rank error is at most n/``accuracy``.
    """
    joined = laps_with_circuit(laps, races).filter(F.col("milliseconds").isNotNull())
    q = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    return joined.groupBy(F.col("circuitid").alias("circuit_id")).agg(
        F.count(F.lit(1)).alias("n_laps"), q.alias("_q")).select(
        "circuit_id", "n_laps", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"))


def lap_counts_by_drop(lap_rows: DataFrame) -> DataFrame:
    """Lap-time rows per drop and race, duplicates included."""
    return lap_rows.groupBy("file_date", F.col("raceId").alias("race_id")).agg(
        F.count(F.lit(1)).alias("rows"))


# ------------------------------------------------------------- pit stops


def pit_stop_summary(stops: DataFrame) -> DataFrame:
    """Stops, total and quickest stop time, and the longest stop's text, per race and driver."""
    # The longest stop is the row with most milliseconds, ties to the least stop text.
    # min_by over (−milliseconds, stop) finds it without a window; rows with NULL
    # milliseconds never win while another row has a time.
    order = F.struct(F.when(F.col("milliseconds").isNull(), 1).otherwise(0).alias("n"),
                     (-F.col("milliseconds").cast("bigint")).alias("m"), F.col("stop").alias("s"))
    return stops.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_pit_ms"),
        F.min("milliseconds").alias("best_stop_ms"),
        F.min_by(F.col("duration"), order).alias("longest_duration"))


def lower_median(values: DataFrame, group: list[str], value: str, name: str) -> DataFrame:
    """The k-th smallest ``value`` per group with k = ceil(n/2), NULLs ignored; exact.

    The aggregate counts distinct values, on the map side first, so its state does not grow
    with repeated ones.
    """
    median = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{value}`)")
    return values.filter(F.col(value).isNotNull()).groupBy(*group).agg(
        median.cast(values.schema[value].dataType).alias(name))


def pit_duration_outliers(stops: DataFrame, factor: float = 3.0) -> DataFrame:
    """Stops taking more than ``factor`` times their race's lower-median stop time."""
    timed = stops.filter(F.col("milliseconds").isNotNull())
    medians = lower_median(timed, ["raceId"], "milliseconds", "race_median_ms")
    joined = _join_null_safe(timed, medians, ["raceId"])
    out = joined.filter(F.col("milliseconds") > F.lit(factor) * F.col("race_median_ms"))
    return out.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stop",
                      "lap", "duration", "milliseconds", "race_median_ms",
                      (F.col("milliseconds") / F.col("race_median_ms")).alias("ratio"))


def longest_pit_stops(stops: DataFrame, n: int = 25) -> DataFrame:
    """The n longest stops, in a stated total order, numbered 1..n.

    ``orderBy().limit()`` is planned as a top-k: each partition keeps its own
    best n and only those reach the final merge.
    """
    order = [F.col("milliseconds").desc_nulls_last(), F.col("raceId").asc_nulls_first(),
             F.col("driverId").asc_nulls_first(), F.col("lap").asc_nulls_first(),
             F.col("stop").asc_nulls_first()]
    top = stops.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("ordinal"), F.col("raceId").alias("race_id"),
                      F.col("driverId").alias("driver_id"), "stop", "lap", "duration", "milliseconds")


def stint_lengths(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Per race and driver, the stints between pit stops: first and last lap and length.

    A stint ends on a pit-stop lap or on the driver's last lap.  The window
    runs over one driver's stop laps in one race (a handful of rows), never
    over lap rows.
    """
    keys = ["raceId", "driverId"]
    last = laps.filter(F.col("raceId").isNotNull() & F.col("driverId").isNotNull() & F.col("lap").isNotNull()
                       ).groupBy(*keys).agg(F.max("lap").alias("_last"))
    pit_laps = stops.select(*keys, "lap").filter(F.col("lap").isNotNull()).distinct().join(last, keys).filter(
        (F.col("lap") >= 1) & (F.col("lap") <= F.col("_last"))).select(*keys, "lap")
    ends = pit_laps.unionByName(last.select(*keys, F.col("_last").alias("lap"))).distinct()
    w = Window.partitionBy(*keys).orderBy("lap")
    spans = ends.select(*keys, F.coalesce(F.lag("lap").over(w) + 1, F.lit(1)).alias("start_lap"),
                        F.col("lap").alias("end_lap"), F.row_number().over(w).alias("stint"))
    return spans.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                        F.col("stint").cast("int").alias("stint"), "start_lap", "end_lap",
                        (F.col("end_lap") - F.col("start_lap") + 1).alias("laps"))


# ------------------------------------------------------------ qualifying


def qualifying_gaps(quali: DataFrame) -> DataFrame:
    """Each qualifier's best session time and gap to the race's fastest."""
    best = F.least(lap_time_ms(F.col("q1")), lap_time_ms(F.col("q2")), lap_time_ms(F.col("q3")))
    rows = quali.select(F.col("qualifyId").alias("qualify_id"), F.col("raceId").alias("race_id"),
                        F.col("driverId").alias("driver_id"), "position", best.alias("best_ms"))
    pole = rows.groupBy("race_id").agg(F.min("best_ms").alias("_pole_ms"))
    joined = _join_null_safe(rows, pole, ["race_id"], "left")
    return joined.select("qualify_id", "race_id", "driver_id", "position", "best_ms",
                         (F.col("best_ms") - F.col("_pole_ms")).alias("gap_ms"))


# --------------------------------------------------------------- results


def position_changes(results: DataFrame) -> DataFrame:
    """Places gained from the grid to the finishing order; NULL for a pit-lane start."""
    valid = F.col("grid").isNotNull() & (F.col("grid") != 0) & F.col("positionOrder").isNotNull()
    return results.select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                          F.col("driverId").alias("driver_id"), "grid",
                          F.col("positionOrder").alias("position_order"),
                          F.when(valid, F.col("grid") - F.col("positionOrder")).alias("gained"))


def results_with_season(results: DataFrame, races: DataFrame) -> DataFrame:
    """Result rows with their race's season and round; results of unknown races drop out."""
    r = races.select(F.col("race_id").alias("raceId"), F.col("year").alias("race_year"), "round", "date")
    return results.join(r, "raceId")


def driver_careers(results: DataFrame, races: DataFrame) -> DataFrame:
    """Seasons, starts, wins, podiums and points per driver."""
    rows = results_with_season(results, races)
    pos = F.col("position")
    return rows.groupBy(F.col("driverId").alias("driver_id")).agg(
        F.min("race_year").alias("first_season"), F.max("race_year").alias("last_season"),
        F.count_distinct("raceId").alias("starts"),
        F.count_distinct(F.when(pos == 1, F.col("raceId"))).alias("wins"),
        F.count_distinct(F.when(pos.between(1, 3), F.col("raceId"))).alias("podiums"),
        F.sum("points").cast("double").alias("total_points"))


def points_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Running championship points of each driver after each round of each season."""
    rows = results_with_season(results, races).filter(F.col("round").isNotNull())
    per_round = rows.groupBy("race_year", F.col("driverId").alias("driver_id"), "round").agg(
        F.sum("points").cast("double").alias("round_points"))
    w = (Window.partitionBy("race_year", "driver_id").orderBy("round")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return per_round.withColumn("cum_points", F.sum("round_points").over(w))


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """How often each driver finished ahead of each team-mate, per season and team.

    Pairs are formed by a self join of (race, team) entries, which are at most
    a few cars each; the join is on (race, team), never a cross product.
    """
    rows = results_with_season(results, races).filter(
        F.col("constructorId").isNotNull() & F.col("driverId").isNotNull())
    entries = rows.groupBy("raceId", "race_year", "constructorId", "driverId").agg(
        F.min("positionOrder").alias("po"))
    a = entries.select("raceId", "race_year", "constructorId", F.col("driverId").alias("driver_a"),
                       F.col("po").alias("po_a"))
    b = entries.select("raceId", "race_year", "constructorId", F.col("driverId").alias("driver_b"),
                       F.col("po").alias("po_b"))
    pairs = a.join(b, ["raceId", "race_year", "constructorId"]).filter(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("race_year", F.col("constructorId").alias("constructor_id"), "driver_a",
                         "driver_b").agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(F.col("po_a") < F.col("po_b")).alias("a_ahead"),
        F.count_if(F.col("po_b") < F.col("po_a")).alias("b_ahead"))


def distinct_drivers_per_season(results: DataFrame, races: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct drivers per season with a mergeable HLL sketch.

    Each partition builds a small sketch per season and the sketches are
    unioned after the shuffle, so the state per season is a few KB whatever
    the data size.  Small seasons stay in the sketch's exact coupon mode.  The
    sketch skips NULLs, so a season without any known driver counts 0.
    """
    return results_with_season(results, races).groupBy("race_year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("driverId", lg_k)).alias("drivers"))


def race_summary(races: DataFrame, results: DataFrame, quali: DataFrame, laps: DataFrame,
                 stops: DataFrame) -> DataFrame:
    """Winner, pole, fastest lap, laps run and pit stops per race."""
    base = races.groupBy("race_id").agg(F.min("year").alias("race_year"), F.min("round").alias("round"))
    winner = results.filter(F.col("position") == 1).groupBy(F.col("raceId").alias("race_id")).agg(
        F.min("driverId").alias("winner"))
    pole = quali.filter(F.col("position") == 1).groupBy(F.col("raceId").alias("race_id")).agg(
        F.min("driverId").alias("pole"))
    # One pass over the laps: a row per race and driver, then per race.
    per_driver = laps.groupBy("raceId", "driverId").agg(F.min("milliseconds").alias("best"), F.max("lap").alias("lap"))
    timed = F.col("best").isNotNull() & F.col("driverId").isNotNull()
    lap_facts = per_driver.groupBy(F.col("raceId").alias("race_id")).agg(
        F.min("best").alias("_best"), F.min(F.when(timed, F.struct("best", "driverId"))).alias("_first"),
        F.max("lap").alias("laps"))
    lap_facts = lap_facts.select("race_id", "laps", F.when(
        F.col("_first.best") == F.col("_best"), F.col("_first.driverId")).alias("fastest"))
    pit = stops.groupBy(F.col("raceId").alias("race_id")).agg(F.count(F.lit(1)).alias("pit_stops"))
    out = base
    for part in (winner, pole, lap_facts, pit):
        out = out.join(part, "race_id", "left")
    return out.select("race_id", "race_year", "round", "winner", "pole", "fastest", "laps",
                      F.coalesce(F.col("pit_stops"), F.lit(0)).alias("pit_stops"))


# ------------------------------------------------------------------ jobs


def lap_time_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lap_time_stats(current_table(spark, data_dir, "lap_times"))


def fastest_laps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fastest_laps(current_table(spark, data_dir, "lap_times", distinct=False))


def lap_overtakes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lap_overtakes(current_table(spark, data_dir, "lap_times", distinct=False))


def circuit_lap_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return circuit_lap_records(current_table(spark, data_dir, "lap_times", distinct=False),
                               current_table(spark, data_dir, "races"))


def approx_lap_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_lap_percentiles(current_table(spark, data_dir, "lap_times"),
                                  current_table(spark, data_dir, "races"))


def count_by_group_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lap_counts_by_drop(read_table(spark, data_dir, "lap_times"))


def pit_stop_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pit_stop_summary(current_table(spark, data_dir, "pit_stops"))


def pit_duration_outliers_job(spark: SparkSession, data_dir: str, factor: float = 3.0) -> DataFrame:
    return pit_duration_outliers(current_table(spark, data_dir, "pit_stops"), factor)


def limit_rows_job(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    return longest_pit_stops(current_table(spark, data_dir, "pit_stops"), n)


def stint_lengths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stint_lengths(current_table(spark, data_dir, "lap_times"), current_table(spark, data_dir, "pit_stops"))


def qualifying_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return qualifying_gaps(current_table(spark, data_dir, "qualifying"))


def position_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return position_changes(current_table(spark, data_dir, "results"))


def driver_careers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return driver_careers(current_table(spark, data_dir, "results"), current_table(spark, data_dir, "races"))


def points_progression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return points_progression(current_table(spark, data_dir, "results"),
                              current_table(spark, data_dir, "races"))


def teammate_head_to_head_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return teammate_head_to_head(current_table(spark, data_dir, "results"),
                                 current_table(spark, data_dir, "races"))


def approx_distinct_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_drivers_per_season(current_table(spark, data_dir, "results"),
                                       current_table(spark, data_dir, "races"))


def race_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [current_table(spark, data_dir, name)
              for name in ("races", "results", "qualifying", "lap_times", "pit_stops")]
    return race_summary(*tables)
