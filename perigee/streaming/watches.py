"""Monitoring streams based on running minimums, unaffected by duplicates or arrival order.

Late data is always accepted, so the minimums are retained indefinitely. They are stored in tables,
where a micro-batch rewrites only the files that it updates. The streams themselves are stateless.
"""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from perigee.columns import BATCH, DISTANCE, HAZARDOUS, ID, INSTANT, VELOCITY
from perigee.functions.instants import millis_between
from perigee.operators.merge import build_partition_filter, replace_by_keys, upsert
from perigee.plans.lake import (
    ASTEROID_MATCH,
    ASTEROID_BATCH_MATCH,
    Lake,
    create_scratch_lake,
)
from perigee.session import run_concurrently, staged
from perigee.sources.extracts import read_extract, stream_extract
from perigee.sources.records import (
    filter_valid_descriptions,
    filter_valid_approaches,
    with_measures,
)
from perigee.sources.responses import (
    decode_feed,
    decode_lookups,
    extract_feed_approaches,
    extract_lookup_descriptions,
)
from perigee.sources.table import Table
from perigee.streaming.sink import AsteroidReader, start_merge_stream


def watchlist(lake: Lake) -> Table:
    """Return the table maintained by `start_watchlist`."""
    return Table(lake.spark, f"{lake.settings.gold}/hazard_watchlist", cluster_by=[ID])


def lookup_waits(lake: Lake) -> Table:
    """Return the table maintained by `start_lookup_match`."""
    return Table(lake.spark, f"{lake.settings.gold}/lookup_waits", partition_by=[BATCH])


def start_watchlist(
    lake: Lake, records: DataFrame, asteroids: AsteroidReader, every: str | None = None
) -> StreamingQuery:
    """Track each hazardous asteroid's closest reported approach, breaking ties by earliest time.

    The state table holds the closest approach of every asteroid, hazardous or not. The watchlist
    is refreshed with the dimension's current flags and names on startup and on each micro-batch.
    """
    state_table = Table(
        lake.spark, f"{lake.settings.silver}/closest_approaches", cluster_by=[ID]
    )

    def refresh_watchlist() -> None:
        hazardous = (
            state_table.read()
            .select(ID, "closest.*")
            .join(asteroids().filter(HAZARDOUS), ID)
        )
        _sync_table(
            watchlist(lake), hazardous.select(ID, "name", INSTANT, DISTANCE, VELOCITY)
        )

    def merge(batch_df: DataFrame) -> None:
        closest = F.min(struct(DISTANCE, INSTANT, "record_id", VELOCITY)).alias(
            "closest"
        )
        is_closer = "src.closest < tgt.closest"
        upsert(
            state_table,
            batch_df.groupBy(ID).agg(closest),
            ASTEROID_MATCH,
            only_if=is_closer,
        )
        refresh_watchlist()

    if state_table.exists():
        refresh_watchlist()
    approaches = with_measures(filter_valid_approaches(records)).dropna(subset=DISTANCE)
    return start_merge_stream(lake, "closest_approaches", approaches, merge, every)


def start_lookup_match(
    lake: Lake,
    feed_responses: DataFrame,
    lookup_responses: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Track the earliest feed and lookup timestamps per batch and asteroid.

    A stream-stream join would keep both sides in state and pair every feed row with every matching
    lookup. Their union is aggregated instead, and a key is published once it has both timestamps.
    """
    state_table = Table(
        lake.spark, f"{lake.settings.silver}/first_mentions", partition_by=[BATCH]
    )
    approaches = filter_valid_approaches(
        extract_feed_approaches(decode_feed(feed_responses))
    )
    descriptions = filter_valid_descriptions(
        extract_lookup_descriptions(decode_lookups(lookup_responses))
    )
    events = approaches.select(
        BATCH, ID, col("fetched_at").alias("announced_at")
    ).unionByName(
        descriptions.select(BATCH, ID, col("fetched_at").alias("described_at")),
        allowMissingColumns=True,
    )

    def aggregate_first_seen(df: DataFrame) -> DataFrame:
        min_exprs = (
            F.min(name).alias(name) for name in ("announced_at", "described_at")
        )
        return df.groupBy(BATCH, ID).agg(*min_exprs)

    def merge(batch_df: DataFrame) -> None:
        with ExitStack() as stack:
            first_seen = stack.enter_context(staged(aggregate_first_seen(batch_df)))
            if state_table.exists():
                existing = state_table.read().filter(
                    build_partition_filter(first_seen, [BATCH])
                )
                matched = existing.join(first_seen, [BATCH, ID], "left_semi")
                first_seen = stack.enter_context(
                    staged(aggregate_first_seen(first_seen.unionByName(matched)))
                )
            wait_ms = millis_between("announced_at", "described_at")
            completed = first_seen.dropna().withColumn("wait_ms", wait_ms)
            run_concurrently(
                lake.spark,
                lambda: upsert(state_table, first_seen, ASTEROID_BATCH_MATCH),
                lambda: upsert(lookup_waits(lake), completed, ASTEROID_BATCH_MATCH),
            )

    return start_merge_stream(lake, "first_mentions", events, merge, every)


def stream_hazard_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the approach records into a watchlist of the stored hazardous asteroids."""
    lake = create_scratch_lake(spark, data_dir, "stream-watchlist")
    records = stream_extract(spark, data_dir, "approach_records")
    read_asteroids = partial(read_extract, spark, data_dir, "stored_asteroids")
    start_watchlist(lake, records, read_asteroids).awaitTermination()
    return watchlist(lake).read()


def stream_feed_lookup_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed feed and lookups, and return the lookup latency per batch and asteroid."""
    lake = create_scratch_lake(spark, data_dir, "stream-match")
    feed = stream_extract(spark, data_dir, "feed_responses")
    lookups = stream_extract(spark, data_dir, "lookup_responses")
    start_lookup_match(lake, feed, lookups).awaitTermination()
    return lookup_waits(lake).read()


def _sync_table(table: Table, df: DataFrame) -> None:
    """Sync a table with one row per asteroid to `df`, rewriting only the files that differ."""
    if not table.exists():
        table.append(df)
        return
    row_counts = df.unionByName(table.read()).groupBy(*df.columns).count()
    with staged(row_counts.filter("count = 1").select(ID)) as changed_keys:
        if not changed_keys.isEmpty():
            replace_by_keys(
                table,
                changed_keys,
                df.join(changed_keys, ID, "left_semi"),
                ASTEROID_MATCH,
            )
