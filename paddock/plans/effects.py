"""How much of a finishing position is due to the driver, and how much to the car.

Every result's score is the sum of a driver's effect and a car's (a team in one season), fitted by
penalised least squares.  Drivers who change teams link the cars, so all effects depend on each other.
The equations have one entry per driver and car that raced together.  Driver effects follow from
car effects; those are found by conjugate gradients, whose steps are joins and sums over that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.lake import Lake, materialize, new_lake
from paddock.plans.championship import race_calendar
from paddock.sources.tables import current_table

CAR = ["constructor_id", "race_year"]


def driver_car_split(spark: SparkSession, results: DataFrame, races: DataFrame, lake: Lake, tolerance: float = 5e-4) -> DataFrame:
    """One row per effect: of a driver over the whole career, or of a car.

    A result's score is its race's mean finishing order minus its own.  The effects minimise the squared
    errors of all scores plus the sum of all squared effects, and each is within ``tolerance`` of
    the exact value: the penalty makes the distance to the solution at most the length of the
    remaining error, at which the iteration stops.
    """
    known = results.filter("driverId IS NOT NULL AND constructorId IS NOT NULL AND positionOrder IS NOT NULL").select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id"), "positionOrder")
    mean = F.avg("positionOrder").over(Window.partitionBy("race_id", "race_year"))
    scores = known.join(race_calendar(races), "race_id").withColumn("score", mean - F.col("positionOrder"))
    pairs = materialize(spark, scores.groupBy("driver_id", *CAR).agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("score")), lake)
    drivers = materialize(spark, pairs.groupBy("driver_id").agg(F.sum("n").alias("results"), F.sum("score").alias("score")), lake)
    cars = pairs.groupBy(*CAR).agg(F.sum("n").alias("results"), F.sum("score").alias("score"))
    weighted = materialize(spark, pairs.select("driver_id", *CAR, "n").join(
        drivers.select("driver_id", (F.col("results") + 1).alias("weight")), "driver_id"), lake)

    def through_drivers(values: DataFrame) -> DataFrame:
        """For each car, what its drivers pass on of the ``value`` of all cars they drove."""
        passed = weighted.join(values, CAR).groupBy("driver_id").agg((F.sum(F.col("n") * F.col("value")) / F.first("weight")).alias("passed"))
        return weighted.join(passed, "driver_id").groupBy(*CAR).agg(F.sum(F.col("n") * F.col("passed")).alias("back"))

    explained = weighted.join(drivers.select("driver_id", "score"), "driver_id").groupBy(*CAR).agg(
        F.sum(F.col("n") * F.col("score") / F.col("weight")).alias("back"))
    state = materialize(spark, cars.join(explained, CAR).select(
        *CAR, "results", F.lit(0.0).alias("effect"), (F.col("score") - F.col("back")).alias("rest")), lake)
    state = state.withColumn("step", F.col("rest") / (F.col("results") + 1))

    def lengths(df: DataFrame) -> tuple[float, float]:
        row = df.agg(F.sum(F.col("rest") ** 2 / (F.col("results") + 1)), F.sum(F.col("rest") ** 2)).first()
        return row[0] or 0.0, (row[1] or 0.0) ** 0.5

    size, error = lengths(state)
    while error > tolerance:
        image = (F.col("results") + 1) * F.col("step") - F.col("back")
        state = materialize(spark, state.join(through_drivers(state.select(*CAR, F.col("step").alias("value"))), CAR)
                            .withColumn("image", image).drop("back"), lake)
        along = size / state.agg(F.sum(F.col("step") * F.col("image"))).first()[0]
        state = state.withColumn("effect", F.col("effect") + along * F.col("step")).withColumn(
            "rest", F.col("rest") - along * F.col("image")).drop("image")
        before, (size, error) = size, lengths(state)
        state = state.withColumn("step", F.col("rest") / (F.col("results") + 1) + size / before * F.col("step"))

    of_cars = pairs.join(state.select(*CAR, "effect"), CAR).groupBy("driver_id").agg(F.sum(F.col("n") * F.col("effect")).alias("of_cars"))
    of_drivers = drivers.join(of_cars, "driver_id").select(
        F.lit("driver").alias("kind"), "driver_id", F.lit(None).cast("bigint").alias("constructor_id"), F.lit(None).cast("int").alias("race_year"),
        "results", ((F.col("score") - F.col("of_cars")) / (F.col("results") + 1)).alias("effect"))
    return of_drivers.unionByName(state.select(F.lit("car").alias("kind"), F.lit(None).cast("bigint").alias("driver_id"), *CAR, "results", "effect"))


def driver_car_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return driver_car_split(spark, current_table(spark, data_dir, "results"), current_table(spark, data_dir, "races"),
                            new_lake(spark, "driver_car_split"))
