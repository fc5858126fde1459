"""Text quality: fixed rules, then robust multivariate outliers.

Statistics of each document are transformed to a vector.  For every language and source the
minimum covariance determinant finds the centre and spread of the most compact half of the
vectors, which a minority of bad documents cannot pull away.  Documents at a large Mahalanobis
distance from their group's centre are rejected.  Small groups are judged by their language, and
small languages by the whole corpus.  All work is done with DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paddock.llm.stage import staged
from paddock.sources.tables import read_table

_SPACE = r"[\x20\x09-\x0D]+"
FEATURES = ("word_length", "symbols", "dup_lines", "repeats")
#: Spread that every feature has at least: most documents have no symbols or repeats at all.
LEAST_DEVIATION = (0.05, 0.05, 0.05, 0.05)
#: The median and the 0.9999 quantile of a chi-squared variable with as many degrees of freedom as features.
CHI2_MEDIAN, CHI2_LIMIT = 3.357, 23.513
#: Groups with fewer rows get no estimate of their own.
LEAST_ROWS = 50
STEPS = 3


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to ``docs``.

    Words are runs of anything but ASCII white space.  word_chars counts the characters in
    words; n_symbols those among ``#*$%&|<>``; n_dup_lines the lines with a word that equal an
    earlier line; n_repeat_words the words in five-word windows found more than once in the
    text.  A null text has none of these.  Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.when(F.size("_words") >= 5, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("_words") - 5, F.lit(0))),
        lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(5))))).otherwise(F.array().cast("array<bigint>"))
    # Equal windows are neighbours after sorting; only texts that have some are sorted.
    ordered = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
        F.transform("_windows", lambda window, i: F.struct(window.alias("window"), i.alias("at")))))
    places = F.sort_array(F.filter(F.transform("_ordered", lambda x, i: F.when(
        (F.get("_ordered", i - 1)["window"] == x["window"]) | (F.get("_ordered", i + 1)["window"] == x["window"]), x["at"])),
        lambda at: at.isNotNull()))
    covered = F.aggregate(F.transform("_places", lambda at, i: F.least(F.lit(5), F.coalesce(F.get("_places", i + 1) - at, F.lit(5)))),
                          F.lit(0).cast("long"), lambda total, n: total + n)
    return (docs.withColumn("_lines", lines)
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")).drop("_lines")
            .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
            .withColumn("_words", F.filter(F.split(text, _SPACE), lambda word: word != ""))
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.char_length(F.array_join("_words", "")).cast("long"))
            .withColumn("_words", F.transform("_words", lambda word: F.xxhash64(word)))
            .withColumn("_windows", windows).drop("_words")
            .withColumn("_ordered", ordered).drop("_windows")
            .withColumn("_places", places).drop("_ordered")
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_places"))


def _vectors(stats: DataFrame) -> DataFrame:
    """Transformed statistics; twenty usual words are added to each text, so that short ones are not extreme by chance."""
    words = F.col("n_words") + 20
    return stats.withColumns({
        "word_length": F.log((F.col("word_chars") + 100) / words), "symbols": F.log1p(F.col("n_symbols") / words),
        "dup_lines": F.log1p(F.col("n_dup_lines") * 5 / words), "repeats": F.log1p(F.col("n_repeat_words") / words)})


def _covariance() -> list[Column]:
    pairs = [(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[: i + 1]]
    return [F.count("*").alias("_n"), *(F.avg(f).alias(f"m_{f}") for f in FEATURES),
            *(F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in pairs)]


def _factored(moments: DataFrame) -> DataFrame:
    """Add the Cholesky factor l_a_b of each covariance and its log determinant."""
    for i, a in enumerate(FEATURES):
        for j, b in enumerate(FEATURES[: i + 1]):
            rest = F.col(f"c_{a}_{b}") - sum((F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}") for c in FEATURES[:j]), F.lit(0.0))
            floor = LEAST_DEVIATION[i] ** 2
            moments = moments.withColumn(f"l_{a}_{b}", F.sqrt(F.greatest(rest + floor, F.lit(floor))) if i == j else rest / F.col(f"l_{b}_{b}"))
    return moments.withColumn("_spread", sum(F.log(f"l_{f}_{f}") for f in FEATURES)).drop(
        *(f"c_{a}_{b}" for i, a in enumerate(FEATURES) for b in FEATURES[: i + 1]))


def _with_distance(rows: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance, by forward substitution."""
    for i, a in enumerate(FEATURES):
        rest = F.col(a) - F.col(f"m_{a}") - sum((F.col(f"l_{a}_{b}") * F.col(f"_y_{b}") for b in FEATURES[:i]), F.lit(0.0))
        rows = rows.withColumn(f"_y_{a}", rest / F.col(f"l_{a}_{a}"))
    return rows.withColumn("_d2", sum(F.col(f"_y_{f}") ** 2 for f in FEATURES)).drop(*(f"_y_{f}" for f in FEATURES))


def robust_estimates(vectors: DataFrame, group: list[str]) -> DataFrame:
    """The minimum-covariance-determinant centre and factor of each group, and the scale of its distances.

    Two starts, all rows and the rows around the medians, are each improved in ``STEPS``
    concentration steps: the closer half of the rows gives the next estimate.  The one with the
    smaller determinant wins.  Groups are only ever aggregated, so they may have any size.
    """
    key = [*group, "_start"]
    everything = vectors.groupBy(*group).agg(*_covariance(), *(F.percentile_approx(f, 0.5, 1000).alias(f"q_{f}") for f in FEATURES))
    around = everything.withColumns({f"m_{f}": F.col(f"q_{f}") for f in FEATURES}).withColumns(
        {f"c_{a}_{b}": F.lit(0.0) for i, a in enumerate(FEATURES) for b in FEATURES[: i + 1]})
    moments = everything.withColumn("_start", F.lit(0)).unionByName(around.withColumn("_start", F.lit(1))).drop(*(f"q_{f}" for f in FEATURES))
    estimates = staged(_factored(moments.filter(F.col("_n") >= LEAST_ROWS)), "estimates")

    def compared(estimates: DataFrame) -> DataFrame:
        names = {g: f"_{k}" for k, g in enumerate(group)}
        same = [vectors[g].eqNullSafe(F.col(name)) for g, name in names.items()]
        return _with_distance(vectors.join(estimates.withColumnsRenamed(names), same).drop(*names.values()))

    for _ in range(STEPS):
        rows = compared(estimates)
        halves = rows.groupBy(*key).agg(F.percentile_approx("_d2", 0.5, 1000).alias("_half"))
        halves = staged(halves, "halves").withColumnsRenamed({k: f"h_{k}" for k in key})
        close = rows.join(halves, [rows[k].eqNullSafe(F.col(f"h_{k}")) for k in key]).filter("_d2 <= _half")
        estimates = staged(_factored(close.groupBy(*key).agg(*_covariance())), "estimates")
    scales = compared(estimates).groupBy(*key).agg(
        (F.percentile_approx("_d2", 0.5, 1000) / CHI2_MEDIAN).alias("_scale"), F.first("_spread").alias("_spread"),
        *(F.first(c).alias(c) for c in estimates.columns if c.startswith(("m_", "l_"))))
    chosen = scales.groupBy(*group).agg(F.min_by(F.struct(*(c for c in scales.columns if c not in key)), F.struct("_spread", "_start")).alias("_best"))
    return staged(chosen.select(*group, "_best.*"), "estimates")


def _with_estimate(stats: DataFrame, passed: DataFrame) -> DataFrame:
    """Add the estimate of each row's language and source, else of its language, else of all rows."""
    levels = F.explode(F.array(*(F.struct(F.lit(level).alias("_level"), lang.alias("lang"), source.alias("source")) for level, lang, source in (
        (0, F.col("lang"), F.col("source")), (1, F.col("lang"), F.lit(None).cast("string")), (2, F.lit(None).cast("string"), F.lit(None).cast("string"))))))
    estimates = robust_estimates(passed.select(levels.alias("_group"), *FEATURES).select("_group.*", *FEATURES), ["_level", "lang", "source"])
    values = [c for c in estimates.columns if c not in ("_level", "lang", "source")]
    for level, keys in enumerate((["lang", "source"], ["lang"], [])):
        own = estimates.filter(F.col("_level") == level).select(*(F.col(k).alias(f"_{k}") for k in keys), F.struct(*values).alias(f"_estimate_{level}"))
        same = [stats[k].eqNullSafe(F.col(f"_{k}")) for k in keys] or F.lit(True)
        stats = stats.join(own if level == 0 else F.broadcast(own), same, "left").drop(*(f"_{k}" for k in keys))
    return stats.withColumn("_estimate", F.coalesce(*(f"_estimate_{level}" for level in range(3)))).select(
        "*", "_estimate.*").drop("_estimate", *(f"_estimate_{level}" for level in range(3)))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics of each document, base_failed by the fixed rules, distance, and whether it is kept.

    A document fails the rules with fewer than 10 words, or with over 20 % of its words in
    repeated windows.  Of the others, those are rejected whose squared distance from their
    language and source exceeds the 0.9999 quantile that normal vectors would have; the spread
    is never taken as less than the distances of the closer half show.  Null languages and
    sources form groups of their own.  A group with under 50 such documents is judged by its language
    over all sources, a language with under 50 by all documents; a corpus of under 50 allows no
    estimate, so only the rules hold there.  Returns doc_id and the columns named here, a row per input row.
    """
    stats = staged(_vectors(text_statistics(docs.select("doc_id", "text", "lang", "source"))).drop("text").withColumn(
        "base_failed", (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)), "text-statistics")
    passed = stats.filter(~F.col("base_failed"))
    judged = _with_distance(_with_estimate(stats, passed))
    distance = F.col("_d2") / F.greatest(F.col("_scale"), F.lit(1.0))
    return judged.withColumn("distance", distance).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= CHI2_LIMIT, F.lit(True))).alias("kept"), "distance")


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict for every document."""
    return judge_quality(read_table(spark, data_dir, "documents"))
