"""Order-dependent operators for skewed data, where a hot key is too large for one task.

A window sorts each key in a single task. These operators split a key's rows into contiguous
slices, process the slices in parallel, and exchange only one summary row per slice.
Keys and timestamps must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    lit,
    sequence,
    when,
    zeroifnull,
)

from perigee.functions.instants import (
    epoch_micros,
    duration_to_micros,
    millis_between,
    time_bucket,
)
from perigee.operators.histogram import with_bucket
from perigee.operators.joins import broadcast_if_small, join_aggregate
from perigee.session import materialise

Transform = Callable[[DataFrame], DataFrame]

HOT_KEY_ROWS = 50_000
# There are 3.6 million milliseconds in an hour and 2.6 million hours in three centuries, so with
# hourly slices both a single slice and a key's slice summaries fit in one task.
TIME_SLICE = timedelta(hours=1)

_MAX_LISTED_HOT_KEYS = 1_000
_SAMPLES_PER_HOT_KEY = 100
_VALUE_SLICES = 4_096


def transform_with_skew_split(
    df: DataFrame,
    key: str,
    light: Transform,
    heavy: Transform,
    heavy_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Apply a cheap transform to regular keys and an equivalent sliced transform to hot keys.

    `light` receives rows partitioned by key, so it needs no further shuffle. `heavy` receives the
    keys with more than about `heavy_rows` rows, or all rows if there are too many hot keys. Key
    counts are estimated by sampling, which affects how a row is routed but never the result.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / heavy_rows)
    sample_counts_df = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_key_counts = sample_counts_df.filter(col("count") > heavy_rows * fraction).take(
        _MAX_LISTED_HOT_KEYS + 1
    )
    if not hot_key_counts:
        return light(df.repartition(key))
    if len(hot_key_counts) > _MAX_LISTED_HOT_KEYS:
        return heavy(df)
    hot_keys = [row[key] for row in hot_key_counts]
    is_hot_key = coalesce(
        col(key).isin(hot_keys), col(key).isNull() & lit(None in hot_keys)
    )
    # Materialise the input because the sliced operators read it several times.
    hot_result_df = heavy(materialise(df.filter(is_hot_key), "heavy-keys"))
    return light(df.filter(~is_hot_key).repartition(key)).unionByName(hot_result_df)


def preceding_rows_window(partition_by: Sequence[str], order_by: str) -> WindowSpec:
    """Return a window over all preceding rows in the partition, excluding the current row."""
    window = Window.partitionBy(*partition_by).orderBy(order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sliced_median(
    df: DataFrame, key: str, value_column: str, output_column: str
) -> DataFrame:
    """Compute the exact median per key. Approximate quantiles only set the slice boundaries.

    Per-slice counts locate the one or two slices containing the median, and only those are sorted.
    """
    non_null_df = df.select(key, value_column).dropna(subset=value_column)
    probabilities = [step / _VALUE_SLICES for step in range(1, _VALUE_SLICES)]
    boundaries = non_null_df.approxQuantile(
        value_column, probabilities, 1 / _VALUE_SLICES
    )
    sliced_df = with_bucket(non_null_df, value_column, boundaries, "_slice")
    contains_median = "_half BETWEEN _below AND _below + count"

    median_slices_df = (
        sliced_df.groupBy(key, "_slice")
        .count()
        .withColumn(
            "_below",
            zeroifnull(F.sum("count").over(preceding_rows_window([key], "_slice"))),
        )
        .withColumn("_half", F.sum("count").over(Window.partitionBy(key)) / 2)
        .filter(contains_median)
        .drop("count")
    )
    preceding_in_slice = zeroifnull(
        F.sum("count").over(preceding_rows_window([key, "_slice"], value_column))
    )
    return (
        join_aggregate(sliced_df, broadcast_if_small(median_slices_df), [key, "_slice"])
        .groupBy(*median_slices_df.columns, value_column)
        .count()
        .withColumn("_below", col("_below") + preceding_in_slice)
        .filter(contains_median)
        .groupBy(key)
        .agg(avg(value_column).alias(output_column))
    )


def sliced_longest_gap(
    df: DataFrame, key: str, time_column: str, output_column: str
) -> DataFrame:
    """Compute each key's longest gap in ms between distinct timestamps; null if it has only one."""
    timestamps_df = df.select(key, time_column).distinct()
    timestamps_df = timestamps_df.withColumn(
        "_slice", time_bucket(time_column, TIME_SLICE)
    )
    previous_timestamp = lag(time_column).over(
        Window.partitionBy(key, "_slice").orderBy(time_column)
    )
    slice_stats_df = (
        timestamps_df.withColumn(
            "_gap", millis_between(previous_timestamp, time_column)
        )
        .groupBy(key, "_slice")
        .agg(
            F.max("_gap").alias("_gap"),
            F.min(time_column).alias("_first"),
            F.max(time_column).alias("_last"),
        )
    )
    previous_timestamp = lag("_last").over(Window.partitionBy(key).orderBy("_slice"))
    gaps_df = slice_stats_df.withColumn(
        "_gap", greatest("_gap", millis_between(previous_timestamp, "_first"))
    )
    return gaps_df.groupBy(key).agg(F.max("_gap").alias(output_column))


def sessionize(
    df: DataFrame,
    key: str,
    time_column: str,
    gap: timedelta,
    measures: Mapping[str, Callable[[str], Column]],
    heavy_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Group each key's events into numbered sessions, split by inactivity longer than `gap`.

    Returns `session`, `started_at`, `ended_at`, the distinct timestamp count `instants`, and each
    column in `measures` aggregated by its function, which must be re-aggregatable (e.g. `min`,
    `max` or `sum`). Hot keys are pre-aggregated into time buckets of width `gap`, which is safe
    because a session boundary cannot fall within a bucket.
    """
    bound_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    measure_aggs = [
        agg_func(column).alias(column) for column, agg_func in measures.items()
    ]

    def merge_intervals(grouped: GroupedData, timestamp_count: Column) -> DataFrame:
        return grouped.agg(
            *bound_aggs, timestamp_count.alias("instants"), *measure_aggs
        )

    def build_sessions(intervals_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(key).orderBy("started_at")
        idle_time = col("started_at") - lag("ended_at").over(window)
        new_session_flag = when(col("_pause") <= lit(gap), 0).otherwise(1)
        distinct_count = when(col("_pause") == lit(timedelta(0)), 0).otherwise(
            col("instants")
        )
        gaps_df = intervals_df.withColumn("_pause", idle_time)
        numbered_df = gaps_df.withColumn(
            "session", F.sum(new_session_flag).over(window)
        )
        return merge_intervals(
            numbered_df.groupBy(key, "session"), F.sum(distinct_count)
        )

    def build_hot_key_sessions(intervals_df: DataFrame) -> DataFrame:
        distinct_df = merge_intervals(intervals_df.groupBy(key, time_column), lit(1))
        return build_sessions(
            merge_intervals(
                distinct_df.groupBy(key, time_bucket(time_column, gap)), count("*")
            )
        )

    timestamp = col(time_column)
    events_df = df.withColumns(
        {"started_at": timestamp, "ended_at": timestamp, "instants": lit(1)}
    )
    return transform_with_skew_split(
        events_df, key, build_sessions, build_hot_key_sessions, heavy_rows
    )


def count_neighbours(
    df: DataFrame,
    key: str,
    time_column: str,
    radius: timedelta,
    output_column: str,
    heavy_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """For each distinct (key, timestamp) pair, count the pairs of other keys within `radius`.

    Subtracting the same-key count from the total count in range avoids a self-join. Rows are
    partitioned into time slices, and those near a boundary are replicated to the adjacent slice.
    Skewed slices are pre-aggregated to a count per timestamp before sorting.
    """
    timestamp = col(time_column)
    radius_interval = lit(radius)
    unit_weight = lit(1)

    def sum_within_radius(weight: Column, *partition_by: str) -> Column:
        """Subtract two running sums, since Spark recomputes a sliding frame for every row."""
        window = Window.partitionBy("_slice", *partition_by).orderBy("_micros")
        upper_window = window.rangeBetween(
            Window.unboundedPreceding, duration_to_micros(radius)
        )
        lower_window = window.rangeBetween(
            Window.unboundedPreceding, -duration_to_micros(radius) - 1
        )
        return F.sum(weight).over(upper_window) - zeroifnull(
            F.sum(weight).over(lower_window)
        )

    def count_in_regular_slices(sliced_df: DataFrame) -> DataFrame:
        return sliced_df.distinct().withColumns(
            {
                "_own": sum_within_radius(unit_weight, key),
                "_all": sum_within_radius(unit_weight),
            }
        )

    def count_in_skewed_slices(sliced_df: DataFrame) -> DataFrame:
        distinct_df = sliced_df.distinct()
        time_keys = ["_slice", "_micros"]
        totals_df = (
            distinct_df.groupBy(*time_keys)
            .count()
            .withColumn("_all", sum_within_radius(col("count")))
        )
        key_counts_df = distinct_df.withColumn(
            "_own", sum_within_radius(unit_weight, key)
        )
        return join_aggregate(key_counts_df, totals_df.drop("count"), time_keys)

    slice_width = max(8 * radius, TIME_SLICE)
    slices = sequence(
        time_bucket(timestamp - radius_interval, slice_width),
        time_bucket(timestamp + radius_interval, slice_width),
    )
    events_df = df.select(key, time_column, epoch_micros(timestamp).alias("_micros"))
    replicated_df = events_df.withColumn("_slice", explode(slices))
    return (
        transform_with_skew_split(
            replicated_df,
            "_slice",
            count_in_regular_slices,
            count_in_skewed_slices,
            heavy_rows,
        )
        .filter(col("_slice") == time_bucket(timestamp, slice_width))
        .select(key, time_column, (col("_all") - col("_own")).alias(output_column))
    )
