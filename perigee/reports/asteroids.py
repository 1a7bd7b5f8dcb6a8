"""Per-asteroid approach statistics and the distribution of asteroids by size and albedo."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    lag,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from perigee.columns import DIAMETER, DISTANCE, HAZARDOUS, ID, INSTANT, VELOCITY
from perigee.functions.arrays import sorted_array_median
from perigee.functions.instants import millis_between
from perigee.functions.measures import size_and_albedo
from perigee.operators.grouping import sum_where
from perigee.operators.ordered import (
    HOT_KEY_ROWS,
    transform_with_skew_split,
    sliced_longest_gap,
    sliced_median,
)
from perigee.sources.extracts import read_extract


def profile_asteroids(
    facts: DataFrame, asteroids: DataFrame, heavy_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Compute approach statistics for each asteroid.

    These are the count, the first, last and closest approach, median velocity and longest gap.
    """
    profiles = transform_with_skew_split(
        facts, ID, _profile_small_keys, _profile_hot_keys, heavy_rows
    )
    return asteroids.join(profiles, ID, "left").select(
        ID,
        "name",
        zeroifnull("approaches").alias("approaches"),
        "first_approach",
        "last_approach",
        col("closest")[DISTANCE].alias("closest_distance"),
        col("closest")[INSTANT].alias("closest_at"),
        "median_velocity",
        "longest_gap_ms",
    )


def cross_size_and_albedo(facts: DataFrame, asteroids: DataFrame) -> DataFrame:
    """Count asteroids, hazardous asteroids and approaches by size class and albedo class."""
    diameter = col(DIAMETER)
    albedo = col("albedo")
    size_class = (
        when(diameter >= 1, "large")
        .when(diameter >= 0.14, "medium")
        .when(diameter > 0, "small")
    )
    albedo_class = (
        when(albedo < 0.1, "dark")
        .when(albedo < 0.3, "moderate")
        .when(albedo <= 1, "bright")
        .when(albedo > 1, "impossible")
    )
    return (
        asteroids.withColumns(size_and_albedo())
        .join(facts.groupBy(ID).count(), ID, "left")
        .groupBy(
            size_class.otherwise("unknown").alias("size_class"),
            albedo_class.otherwise("unknown").alias("albedo_class"),
        )
        .agg(
            count("*").alias("asteroids"),
            count_if(HAZARDOUS).alias("hazardous"),
            sum_where("count").alias("approaches"),
            avg(albedo).alias("mean_albedo"),
        )
    )


def asteroid_approach_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored approaches of each stored asteroid."""
    facts = read_extract(spark, data_dir, "stored_approaches")
    return profile_asteroids(facts, read_extract(spark, data_dir, "stored_asteroids"))


def size_albedo_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the stored asteroids by size and albedo."""
    facts = read_extract(spark, data_dir, "stored_approaches")
    return cross_size_and_albedo(
        facts, read_extract(spark, data_dir, "stored_asteroids")
    )


def _order_independent_aggregates() -> list[Column]:
    return [
        count("*").alias("approaches"),
        F.min(INSTANT).alias("first_approach"),
        F.max(INSTANT).alias("last_approach"),
        F.min(when(isnotnull(DISTANCE), struct(DISTANCE, INSTANT))).alias("closest"),
    ]


def _profile_small_keys(facts: DataFrame) -> DataFrame:
    """Profile only asteroids with few rows, where sorting velocities is faster than `median`."""
    previous_timestamp = lag(INSTANT).over(Window.partitionBy(ID).orderBy(INSTANT))
    return (
        facts.withColumn("gap", millis_between(previous_timestamp, INSTANT))
        .groupBy(ID)
        .agg(
            *_order_independent_aggregates(),
            sort_array(collect_list(VELOCITY)).alias("velocities"),
            F.max(when(col("gap") > 0, col("gap"))).alias("longest_gap_ms"),
        )
        .withColumn("median_velocity", sorted_array_median("velocities"))
        .drop("velocities")
    )


def _profile_hot_keys(facts: DataFrame) -> DataFrame:
    return (
        facts.groupBy(ID)
        .agg(*_order_independent_aggregates())
        .join(sliced_median(facts, ID, VELOCITY, "median_velocity"), ID, "left")
        .join(sliced_longest_gap(facts, ID, INSTANT, "longest_gap_ms"), ID)
    )
