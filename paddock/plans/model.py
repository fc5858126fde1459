"""A model of each car's chance of a top-ten finish.

Features use only what is known before the race: the starting grid slot and
the driver's and team's form in earlier seasons (top-ten rate and points per
start in the previous season).  A logistic regression from Spark ML is
trained on seasons up to a cut-off and scores later seasons; the fitted
model is saved with its training seasons and the test score (area under the
ROC curve) is stored next to it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.lake import Lake, new_lake
from paddock.plans.analytics import results_with_season
from paddock.sources.tables import current_table

FEATURES = ["grid_slot", "driver_top10_rate", "driver_points_rate", "team_top10_rate", "team_points_rate",
            "has_history"]

# The grid slot that stands for a start from the pit lane or an unknown one: behind a full grid.
PIT_LANE_SLOT = 27


def _form(rows: DataFrame, key: str, prefix: str) -> DataFrame:
    """Top-ten rate and points per start of ``key`` per season, keyed to the next season."""
    top10 = F.col("position").between(1, 10).cast("double")
    return rows.filter(F.col(key).isNotNull()).groupBy(key, "race_year").agg(
        F.avg(F.coalesce(top10, F.lit(0.0))).alias(f"{prefix}_top10_rate"),
        F.avg(F.coalesce(F.col("points"), F.lit(0.0))).alias(f"{prefix}_points_rate")).withColumn(
        "race_year", F.col("race_year") + 1)


def feature_rows(results: DataFrame, races: DataFrame) -> DataFrame:
    """One row per result with its label and pre-race features."""
    rows = results_with_season(results, races)
    slot = F.when(F.col("grid") > 0, F.col("grid")).otherwise(PIT_LANE_SLOT).cast("double")
    rows = rows.withColumn("grid_slot", slot).withColumn(
        "label", F.coalesce(F.col("position").between(1, 10), F.lit(False)).cast("double"))
    rows = rows.join(_form(rows, "driverId", "driver"), ["driverId", "race_year"], "left")
    rows = rows.join(_form(rows, "constructorId", "team"), ["constructorId", "race_year"], "left")
    rows = rows.withColumn("has_history", F.col("driver_top10_rate").isNotNull().cast("double"))
    return rows.fillna(0.0, subset=FEATURES[1:])


def roc_auc(scored: DataFrame, score: str = "p_top10", label: str = "label", bins: int = 100000) -> float:
    """Area under the ROC curve from per-bin counts of positives and negatives.

    Scores in [0, 1] are cut into ``bins`` equal bins (scores in one bin count
    as ties); the per-bin table has at most ``bins`` rows, so the ordered pass
    over it is bounded whatever the data size.
    """
    binned = scored.select(F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).alias("_bin"),
                           F.col(label).alias("_y"))
    per_bin = binned.groupBy("_bin").agg(F.sum("_y").alias("_pos"), F.sum(1 - F.col("_y")).alias("_neg"))
    w = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    below = per_bin.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(w), F.lit(0.0)))
    # Each positive beats the negatives in lower bins and ties half of those in its own bin.
    totals = below.agg(F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))).alias("_wins"),
                       F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n")).first()
    if not totals["_p"] or not totals["_n"]:
        return float("nan")
    return float(totals["_wins"] / (totals["_p"] * totals["_n"]))


def train(rows: DataFrame, last_training_season: int) -> PipelineModel:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.0)
    return Pipeline(stages=[assembler, lr]).fit(rows.filter(F.col("race_year") <= last_training_season))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                         F.col("driverId").alias("driver_id"),
                         vector_to_array("probability")[1].alias("p_top10"), "label")


def finish_position_model(spark: SparkSession, results: DataFrame, races: DataFrame, lake: Lake,
                          last_training_season: int = 2020, scored_seasons: tuple[int, int] = (2021, 2023)
                          ) -> DataFrame:
    # Training, scoring and the test score each read the rows; they are computed once.
    stored = lake.path("models", "top10_rows")
    feature_rows(results, races).select("resultId", "raceId", "driverId", "race_year", "label", *FEATURES).write.parquet(stored)
    rows = spark.read.parquet(stored)
    path = lake.path("models", "top10")
    train(rows, last_training_season).write().overwrite().save(path)
    # Score with the stored model: it is what later runs use, and unlike the
    # freshly fitted one it carries no training summary tied to this session.
    model = PipelineModel.load(path)
    test = rows.filter(F.col("race_year").between(*scored_seasons))
    scored = score(model, test)
    auc = roc_auc(scored)
    spark.createDataFrame([(last_training_season, scored_seasons[0], scored_seasons[1], float(auc))],
                          "trained_through INT, scored_from INT, scored_to INT, test_auc DOUBLE").write.mode(
        "overwrite").parquet(lake.path("models", "top10_report"))
    return scored.drop("label")


def finish_position_model_job(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    return finish_position_model(spark, current_table(spark, data_dir, "results"),
                                 current_table(spark, data_dir, "races"), lake or new_lake(spark, "top10_model"))
