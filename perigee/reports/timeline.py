"""Time-series reports: encounter sessions, concurrent approaches and record-low distances."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit

from perigee.columns import APPROACH_KEY_COLUMNS, DISTANCE, ID, INSTANT
from perigee.functions.instants import time_bucket
from perigee.operators.joins import broadcast_if_small, join_aggregate
from perigee.operators.ordered import (
    HOT_KEY_ROWS,
    TIME_SLICE,
    transform_with_skew_split,
    count_neighbours,
    preceding_rows_window,
    sessionize,
)
from perigee.sources.extracts import read_extract

_IS_RECORD_LOW = f"previous_record IS NULL OR {DISTANCE} < previous_record"


def fold_encounters(
    facts: DataFrame,
    gap: timedelta = timedelta(hours=24),
    heavy_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Sessionize each asteroid's approaches into episodes separated by more than `gap`."""
    episodes = sessionize(facts, ID, INSTANT, gap, {DISTANCE: F.min}, heavy_rows)
    return episodes.withColumnsRenamed(
        {"session": "episode", DISTANCE: "closest_distance"}
    )


def count_others_nearby(
    facts: DataFrame,
    radius: timedelta = timedelta(minutes=30),
    heavy_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Count other asteroids' approaches within `radius` before or after each distinct approach."""
    return count_neighbours(facts, ID, INSTANT, radius, "others_nearby", heavy_rows)


def find_records(facts: DataFrame, heavy_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Find approaches that set a record-low distance for their asteroid, and flag overall lows."""
    with_distance = facts.dropna(subset=DISTANCE)
    asteroid_lows = transform_with_skew_split(
        with_distance,
        ID,
        light=lambda df: _find_record_lows(df, [ID], INSTANT),
        heavy=lambda df: _find_record_lows_sliced(df, [ID]),
        heavy_rows=heavy_rows,
    )
    # Several approaches with the same timestamp can each be below the previous overall minimum.
    previous_min = coalesce("previous_record", lit(float("inf"))).alias("to_beat")
    overall_lows = _find_record_lows_sliced(with_distance, []).select(
        INSTANT, previous_min
    )

    joined = join_aggregate(
        asteroid_lows, broadcast_if_small(overall_lows), [INSTANT], "left"
    )
    is_overall_low = coalesce(col(DISTANCE) < col("to_beat"), lit(False)).alias(
        "overall_record"
    )
    return joined.select(
        *APPROACH_KEY_COLUMNS, DISTANCE, "previous_record", is_overall_low
    )


def encounter_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored approaches at most a day apart, such as time corrections, into encounters."""
    return fold_encounters(read_extract(spark, data_dir, "stored_approaches"))


def concurrent_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrow the mart's daily count to a one-hour window centred on each stored approach."""
    return count_others_nearby(read_extract(spark, data_dir, "stored_approaches"))


def record_close_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored approaches that set a record-low distance."""
    return find_records(read_extract(spark, data_dir, "stored_approaches"))


def _find_record_lows(df: DataFrame, keys: list[str], time_column: str) -> DataFrame:
    """Return the `time_column` values at which each key reaches a new minimum distance."""
    min_distances = df.groupBy(*keys, time_column).agg(F.min(DISTANCE).alias(DISTANCE))
    previous_min = F.min(DISTANCE).over(preceding_rows_window(keys, time_column))
    return min_distances.withColumn("previous_record", previous_min).filter(
        _IS_RECORD_LOW
    )


def _find_record_lows_sliced(df: DataFrame, keys: list[str]) -> DataFrame:
    """Find record lows by timestamp for hot keys that are too large for one task.

    A record low can only occur in an hour whose minimum is below that of all earlier hours. Such
    hours are rare, and rows from other hours are never shuffled.
    """
    bucketed = df.withColumn("hour", time_bucket(INSTANT, TIME_SLICE))
    record_hours = _find_record_lows(bucketed, keys, "hour").select(
        *keys, "hour", col("previous_record").alias("carried")
    )
    candidates = join_aggregate(
        bucketed, broadcast_if_small(record_hours), [*keys, "hour"]
    )
    return (
        _find_record_lows(candidates, record_hours.columns, INSTANT)
        .withColumn("previous_record", least("previous_record", "carried"))
        .filter(_IS_RECORD_LOW)
        .drop("hour", "carried")
    )
