"""Streaming silver and gold loads over landed files."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from perigee.columns import ARRIVAL, ID
from perigee.operators.grouping import last_per_key
from perigee.operators.merge import upsert
from perigee.plans import gold, silver
from perigee.plans.bronze import flatten_approaches, build_week_filter
from perigee.plans.lake import ASTEROID_MATCH, Lake, create_scratch_lake
from perigee.plans.quarantine import (
    rejected_approach_records,
    rejected_feed,
    rejected_responses,
    write_quarantine,
)
from perigee.session import cached, run_concurrently
from perigee.sources.extracts import read_extract, stream_extract
from perigee.sources.records import with_arrival_order
from perigee.sources.responses import (
    decode_feed,
    decode_lookups,
    extract_feed_approaches,
    extract_lookup_descriptions,
)
from perigee.sources.table import Table
from perigee.streaming.sink import (
    AsteroidReader,
    start_merge_stream,
    start_ordered_merge_stream,
)


def start_approach_ingest(
    lake: Lake, extract: str = "feed_responses", every: str | None = None
) -> StreamingQuery:
    """Merge feed responses into the silver facts as they land, keeping the first record per key.

    Files must land in the order in which their responses arrived.
    """
    body_format = lake.settings.bodies

    def merge(batch_df: DataFrame, batch_dates: list[date]) -> None:
        with cached(decode_feed(batch_df, body_format)) as feed:
            records = extract_feed_approaches(feed)
            week_filter = (
                build_week_filter(records) if lake.silver_approaches.exists() else None
            )
            run_concurrently(
                lake.spark,
                lambda: silver.load_approaches(
                    lake, flatten_approaches(records, body_format), week_filter
                ),
                lambda: write_quarantine(
                    lake, rejected_feed(feed), batches=batch_dates
                ),
            )

    return start_ordered_merge_stream(lake, "approach_ingest", extract, merge, every)


def start_asteroid_upsert(
    lake: Lake, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert lookups into the silver dimension, tolerating out-of-order arrival.

    A state table tracks each asteroid's latest lookup version, and only that version is applied.
    The state table is written first, so a replayed micro-batch selects the same lookups.
    """
    state_table = Table(
        lake.spark, f"{lake.settings.silver}/newest_lookups", cluster_by=[ID]
    )
    body_format = lake.settings.bodies

    def upsert_descriptions(lookups: DataFrame) -> None:
        cleaned = silver.clean_descriptions(
            extract_lookup_descriptions(lookups), lake.manifest, body_format
        )
        latest = last_per_key(cleaned, [ID], ARRIVAL).withColumn(
            "version", col(ARRIVAL)
        )
        versions = latest.select(ID, "version", ARRIVAL)
        upsert(
            state_table,
            versions,
            ASTEROID_MATCH,
            ARRIVAL,
            only_if="src.version > tgt.version",
        )
        updates = latest.join(state_table.read(), [ID, "version"], "left_semi").drop(
            "version"
        )
        upsert(lake.silver_asteroids, updates, ASTEROID_MATCH, ARRIVAL)

    def merge(batch_df: DataFrame) -> None:
        with cached(decode_lookups(batch_df, body_format)) as lookups:
            run_concurrently(
                lake.spark,
                lambda: upsert_descriptions(lookups),
                lambda: write_quarantine(lake, rejected_responses(lookups, "lookup")),
            )

    return start_merge_stream(lake, "asteroid_upsert", responses, merge, every)


def start_mart_feed(
    lake: Lake, extract: str, asteroids: AsteroidReader, every: str | None = None
) -> StreamingQuery:
    """Load an extract of approach records into silver and then the mart as its files land.

    Daily counts are computed per batch, so batches must land complete and in chronological order.
    """

    def merge(batch_df: DataFrame, batch_dates: list[date]) -> None:
        week_filter = build_week_filter(batch_df)
        flattened = flatten_approaches(
            with_arrival_order(batch_df), lake.settings.bodies
        )
        run_concurrently(
            lake.spark,
            lambda: silver.load_approaches(lake, flattened, week_filter),
            lambda: write_quarantine(
                lake, rejected_approach_records(batch_df), batches=batch_dates
            ),
        )
        facts = silver.read_new_facts(lake, batch_dates, week_filter)
        gold.load_batches(lake, facts, asteroids(), batch_dates, week_filter)

    return start_ordered_merge_stream(lake, "mart_feed", extract, merge, every)


def stream_approach_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed feed into an empty silver fact table and return it."""
    lake = create_scratch_lake(spark, data_dir, "stream-approaches")
    start_approach_ingest(lake).awaitTermination()
    return lake.silver_approaches.read().drop(silver.ADOPTED)


def stream_asteroid_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of landed lookups into the stored dimension and return the result."""
    lake = create_scratch_lake(spark, data_dir, "stream-asteroids")
    silver.bootstrap_asteroids(lake, data_dir)
    lookups = stream_extract(spark, data_dir, "lookup_responses")
    start_asteroid_upsert(lake, lookups).awaitTermination()
    return lake.silver_asteroids.read()


def stream_gold_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the approach records into an empty mart and return it."""
    lake = create_scratch_lake(spark, data_dir, "stream-mart")
    read_asteroids = partial(read_extract, spark, data_dir, "stored_asteroids")
    start_mart_feed(lake, "approach_records", read_asteroids).awaitTermination()
    return lake.mart.read()
