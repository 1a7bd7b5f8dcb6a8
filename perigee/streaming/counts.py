"""Streaming aggregates that include late data and ignore duplicates.

Deduplicating with no limit on lateness requires unbounded state. That is too much for Spark's
state store, so the rows seen are kept in a table partitioned by week, and each micro-batch
recomputes the aggregates for the days that it affects.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    octet_length,
    trunc,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from perigee.columns import APPROACH_KEY_COLUMNS, BATCH, DATE, DISTANCE, INSTANT
from perigee.functions.instants import date_of
from perigee.operators.grouping import sum_where
from perigee.operators.merge import KeyMatch, insert_new, replace_matching
from perigee.plans.lake import Lake, create_scratch_lake
from perigee.session import cached
from perigee.sources.extracts import stream_extract
from perigee.sources.records import filter_valid_approaches, with_measures
from perigee.sources.table import Table
from perigee.streaming.sink import start_merge_stream

_THROTTLED_STATUS = 429
_HEALTH_WINDOW = "1 hour"
_HEALTH_SLIDE = "15 minutes"
_HEALTH_TOTALS = ("requests", "throttled", "failed", "body_bytes")


def daily_counts(lake: Lake) -> Table:
    """Return the table maintained by `start_daily_counts`."""
    return Table(lake.spark, f"{lake.settings.gold}/daily_counts")


def request_tallies(lake: Lake) -> Table:
    """Return the table maintained by `start_request_tallies`."""
    return Table(lake.spark, f"{lake.settings.gold}/request_tallies")


def start_daily_counts(
    lake: Lake, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the distinct approach count, minimum distance and latest batch per date."""
    approaches = with_measures(filter_valid_approaches(records)).select(
        "record_id",
        *APPROACH_KEY_COLUMNS,
        DISTANCE,
        BATCH,
        date_of(INSTANT).alias("day"),
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(col("day").alias(DATE)).agg(
            countDistinct(*APPROACH_KEY_COLUMNS).alias("approaches"),
            F.min(DISTANCE).alias("closest_distance"),
            F.max(BATCH).alias("last_batch"),
        )

    merge = _make_recount_merge(
        lake, "approaches_seen", "record_id", aggregate, daily_counts(lake), DATE
    )
    return start_merge_stream(lake, "daily_counts", approaches, merge, every)


def start_request_tallies(
    lake: Lake, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain total, throttled and failed request counts and body bytes per 15-minute window."""
    requests = responses.select(
        "response_id",
        "fetched_at",
        "status",
        octet_length("body").alias("bytes"),
        date_of("fetched_at").alias("day"),
    )

    def aggregate(df: DataFrame) -> DataFrame:
        status = col("status")
        return df.groupBy(
            window("fetched_at", _HEALTH_SLIDE).start.alias("quarter")
        ).agg(
            count("*").alias("requests"),
            count_if(status == _THROTTLED_STATUS).alias("throttled"),
            count_if(status.isNull() | ~status.isin(200, _THROTTLED_STATUS)).alias(
                "failed"
            ),
            sum_where("bytes").alias("body_bytes"),
        )

    tallies_table = request_tallies(lake)
    merge = _make_recount_merge(
        lake, "requests_seen", "response_id", aggregate, tallies_table, "quarter"
    )
    return start_merge_stream(lake, "request_tallies", requests, merge, every)


def aggregate_hourly_health(tallies: DataFrame) -> DataFrame:
    """Roll up 15-minute totals into sliding one-hour windows, matching the API's rate limit."""
    window_start = window("quarter", _HEALTH_WINDOW, _HEALTH_SLIDE).start.alias(
        "window_start"
    )
    return tallies.groupBy(window_start).agg(
        *(F.sum(metric).alias(metric) for metric in _HEALTH_TOTALS)
    )


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the approach records into daily counts and return the result."""
    lake = create_scratch_lake(spark, data_dir, "stream-counts")
    start_daily_counts(
        lake, stream_extract(spark, data_dir, "approach_records")
    ).awaitTermination()
    return daily_counts(lake).read()


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed lookups and return volume, throttling and failures per sliding hour."""
    lake = create_scratch_lake(spark, data_dir, "stream-health")
    lookups = stream_extract(spark, data_dir, "lookup_responses")
    start_request_tallies(lake, lookups).awaitTermination()
    return aggregate_hourly_health(request_tallies(lake).read())


def _make_recount_merge(
    lake: Lake,
    state_table_name: str,
    id_col: str,
    aggregate: Callable[[DataFrame], DataFrame],
    target_table: Table,
    period_col: str,
) -> Callable[[DataFrame], None]:
    """Build a merge that stores rows deduplicated on `id_col` and re-aggregates affected days."""
    state_table = Table(
        lake.spark,
        f"{lake.settings.silver}/{state_table_name}",
        ["monday"],
        cluster_by=["day"],
    )

    def merge(batch_df: DataFrame) -> None:
        with cached(batch_df.withColumn("monday", trunc("day", "week"))) as cached_df:
            day_filter = _build_day_filter(cached_df)
            insert_new(
                state_table, cached_df.distinct(), KeyMatch([id_col]), among=day_filter
            )
        replace_matching(
            target_table,
            aggregate(state_table.read().filter(day_filter)),
            KeyMatch([period_col]),
        )

    return merge


def _build_day_filter(df: DataFrame) -> Column:
    """Build a filter for the days in `df` that also prunes the partitions of other weeks."""
    days = [row.day for row in df.select("day").distinct().collect()]
    week_starts = {day - timedelta(days=day.weekday()) for day in days}
    return col("monday").isin(week_starts) & col("day").isin(days)
