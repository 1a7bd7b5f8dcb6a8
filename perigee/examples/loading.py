"""Examples of incremental loading: date windows, batches, the cursor and individual stages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from perigee.columns import BATCH, INSTANT
from perigee.functions.instants import date_of
from perigee.operators.batches import (
    batch_dates,
    split_into_date_windows,
    filter_batches,
)
from perigee.plans import bronze, gold, silver
from perigee.plans.lake import Lake, create_scratch_lake
from perigee.plans.runlog import find_position
from perigee.session import cached
from perigee.sources.extracts import EXTRACTED_ON, read_extract
from perigee.sources.records import read_incoming_approaches, with_arrival_order
from perigee.sources.responses import decode_feed, decode_lookups
from perigee.streaming.sink import start_ordered_merge_stream


def newest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facts from the latest batch."""
    facts_df = read_extract(spark, data_dir, "stored_approaches")
    return filter_batches(facts_df, batch_dates(facts_df)[-1:])


def windows_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date windows covering each batch of approaches, including late-arriving rows."""
    dates_df = read_incoming_approaches(spark, data_dir).select(
        BATCH, date_of(INSTANT).alias("day")
    )
    date_ranges_df = dates_df.groupBy(BATCH).agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    return split_into_date_windows(date_ranges_df, "first", "last").select(
        BATCH, "start_date", "end_date"
    )


def unread_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed feed responses with a batch date on or after the cursor."""
    cursor = find_position(
        read_extract(spark, data_dir, "run_log"), EXTRACTED_ON
    ).cursor
    responses_df = read_extract(spark, data_dir, "feed_responses").filter(
        col(BATCH) >= cursor
    )
    return responses_df.select("response_id", BATCH, "status")


def streamed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream approach records into silver facts. Any batch merge can serve as a streaming sink."""
    lake = create_scratch_lake(spark, data_dir, "stream")

    def merge_micro_batch(records_df: DataFrame, batches: list[date]) -> None:
        silver.load_approaches(
            lake, bronze.flatten_approaches(with_arrival_order(records_df))
        )

    start_ordered_merge_stream(
        lake, "facts", "approach_records", merge_micro_batch, every=None
    ).awaitTermination()
    return lake.silver_approaches.read().drop(silver.ADOPTED)


def bronze_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze stage and count the approach and asteroid rows written per batch."""
    lake, _ = _build_bronze_lake(spark, data_dir)
    fact_counts_df = (
        lake.bronze_approaches.read().groupBy(BATCH).agg(count("*").alias("approaches"))
    )
    lookup_counts_df = (
        lake.bronze_lookups.read().groupBy(BATCH).agg(count("*").alias("asteroids"))
    )
    return fact_counts_df.join(lookup_counts_df, BATCH, "full").fillna(0)


def silver_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze and silver stages and return the asteroid dimension."""
    lake, batches = _build_bronze_lake(spark, data_dir)
    silver.run_stage(lake, batches, weeks=lit(True))
    return lake.silver_asteroids.read()


def mart_in_two_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the mart from older stored batches, then merge the latest as a weekly run would."""
    lake = create_scratch_lake(spark, data_dir, "gold")
    facts_df = read_extract(spark, data_dir, "stored_approaches")
    asteroids_df = read_extract(spark, data_dir, "stored_asteroids")
    batches = batch_dates(facts_df)
    gold.load_batches(lake, facts_df, asteroids_df, batches[:-1])
    gold.load_batches(lake, facts_df, asteroids_df, batches[-1:])
    return lake.mart.read()


def _build_bronze_lake(
    spark: SparkSession, extracts_dir: str
) -> tuple[Lake, list[date]]:
    lake = create_scratch_lake(spark, extracts_dir, "stages")
    raw_feed_df = lake.landed("feed_responses")
    raw_lookups_df = lake.landed("lookup_responses")
    batches = batch_dates(raw_feed_df.select(BATCH).union(raw_lookups_df.select(BATCH)))
    with cached(decode_feed(raw_feed_df)) as feed_df, cached(
        decode_lookups(raw_lookups_df)
    ) as lookups_df:
        bronze.run_stage(lake, feed_df, lookups_df, batches, weeks=lit(True))
    return lake, batches
