"""Approach aggregates by day, week, month and year."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    countDistinct,
    explode,
    expr,
    flatten,
    lit,
    row_number,
    struct,
    transform,
    try_divide,
)

from perigee.columns import (
    BATCH,
    CALENDAR_COLUMNS,
    DATE,
    DIAMETER,
    DISTANCE,
    HAZARDOUS,
    ID,
    INSTANT,
    VELOCITY,
)
from perigee.functions.instants import calendar_parts, date_of
from perigee.functions.measures import size_and_albedo
from perigee.operators.batches import fill_missing_days
from perigee.operators.grouping import sum_where
from perigee.session import create_local_df
from perigee.sources.extracts import read_extract


def summarise_days(facts: DataFrame, asteroids: DataFrame) -> DataFrame:
    """Return one row for every day in the facts' date range, with a trailing 7-day total."""
    asteroid_daily_stats = facts.groupBy(date_of(INSTANT).alias(DATE), ID).agg(
        count("*").alias("rows"),
        F.min(DISTANCE).alias(DISTANCE),
        F.sum(VELOCITY).alias("velocity_sum"),
        count(VELOCITY).alias("velocities"),
    )
    daily_stats = (
        asteroid_daily_stats.join(
            asteroids.filter(HAZARDOUS).select(ID, HAZARDOUS), ID, "left"
        )
        .groupBy(DATE)
        .agg(
            F.sum("rows").alias("approaches"),
            count("*").alias("asteroids"),
            sum_where("rows", col(HAZARDOUS)).alias("hazardous"),
            F.min(DISTANCE).alias("closest_distance"),
            try_divide(F.sum("velocity_sum"), F.sum("velocities")).alias(
                "mean_velocity"
            ),
        )
    )
    gap_filled = fill_missing_days(daily_stats, DATE).fillna(
        0, ["approaches", "asteroids", "hazardous"]
    )
    trailing_window = Window.orderBy(DATE).rowsBetween(-6, Window.currentRow)
    return gap_filled.withColumn(
        "trailing_approaches", F.sum("approaches").over(trailing_window)
    )


def roll_up_calendar(facts: DataFrame) -> DataFrame:
    """Compute weekly, monthly, yearly and grand totals. Rolled-up levels are shown as 0.

    `rollup` would shuffle four copies of every fact for each distinct count. Here the facts are
    shuffled once to collect each asteroid's set of weeks, which has low cardinality.
    """
    # Encode each period as the integer yyyymmww.
    period_key = expr("int(year) * 10000 + int(month) * 100 + week")
    keyed_facts = facts.withColumns(calendar_parts(INSTANT)).withColumn(
        "period", period_key
    )
    grand_total_row = create_local_df(facts.sparkSession, [(0,)], "period int")
    totals = (
        keyed_facts.groupBy("period", BATCH)
        .agg(
            count("*").alias("rows"),
            F.min(DISTANCE).alias(DISTANCE),
            F.max(VELOCITY).alias(VELOCITY),
        )
        .withColumn("period", explode(_enclosing_periods(col("period"))))
        .unionByName(grand_total_row, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            sum_where("rows").alias("approaches"),
            countDistinct(BATCH).alias("batches"),
            F.min(DISTANCE).alias("closest_distance"),
            F.max(VELOCITY).alias("top_velocity"),
        )
    )
    periods = array_distinct(flatten(transform("weeks", _enclosing_periods)))
    asteroid_counts = (
        keyed_facts.groupBy(ID)
        .agg(collect_set("period").alias("weeks"))
        .select(explode(periods).alias("period"))
        .groupBy("period")
        .count()
    )
    return totals.join(asteroid_counts, "period", "left").selectExpr(
        "smallint(period div 10000) AS year",
        "tinyint(period div 100 % 100) AS month",
        "tinyint(period % 100) AS week",
        "approaches",
        "coalesce(count, 0) AS asteroids",
        "batches",
        "closest_distance",
        "top_velocity",
    )


def rank_closest(facts: DataFrame, asteroids: DataFrame, places: int = 10) -> DataFrame:
    """Rank the closest known asteroids in each week of the month, breaking ties by lowest id.

    Spark applies the limit on `place` within each task first, so no task receives a whole week.
    """
    closest = (
        facts.dropna(subset=DISTANCE)
        .withColumns(calendar_parts(INSTANT))
        .groupBy(*CALENDAR_COLUMNS, ID)
        .agg(F.min(struct(DISTANCE, INSTANT)).alias("closest"))
        .select(*CALENDAR_COLUMNS, ID, "closest.*")
    )
    rank = row_number().over(
        Window.partitionBy(*CALENDAR_COLUMNS).orderBy(DISTANCE, ID)
    )
    return (
        closest.join(asteroids.withColumns(size_and_albedo()), ID)
        .select(
            *CALENDAR_COLUMNS,
            rank.alias("place"),
            ID,
            "name",
            DIAMETER,
            DISTANCE,
            INSTANT
        )
        .filter(col("place") <= places)
    )


def daily_approach_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stored approaches for every calendar day."""
    facts = read_extract(spark, data_dir, "stored_approaches")
    return summarise_days(facts, read_extract(spark, data_dir, "stored_asteroids"))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored approaches at each level of the partition layout."""
    return roll_up_calendar(read_extract(spark, data_dir, "stored_approaches"))


def closest_approaches_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's ten closest asteroids, with their names and sizes."""
    facts = read_extract(spark, data_dir, "stored_approaches")
    return rank_closest(facts, read_extract(spark, data_dir, "stored_asteroids"))


def _enclosing_periods(week: Column) -> Column:
    return array(week, week - week % 100, week - week % 10000, lit(0))
