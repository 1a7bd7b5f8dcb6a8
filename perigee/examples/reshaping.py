"""Examples of parsing, exploding and flattening raw responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    countDistinct,
    date_add,
    lit,
)

from perigee.columns import ARRIVAL, BATCH, ID, MAGNITUDE
from perigee.operators.batches import WINDOW_DAYS
from perigee.operators.grouping import last_per_key
from perigee.operators.nested import explode_records, flatten_structs
from perigee.plans.bronze import get_feed_asteroid_ids
from perigee.sources.extracts import read_extract
from perigee.sources.records import (
    EPOCH,
    HISTORY,
    earth_approach_count,
    filter_valid_descriptions,
)
from perigee.sources.responses import (
    accepted,
    explode_feed_entries,
    extract_lookup_descriptions,
    read_feed,
    read_lookups,
)


def feed_documents(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date.min,
    end_date: date = date.max,
) -> DataFrame:
    """Return the accepted feed documents whose window starts within the inclusive date range."""
    in_range = col(BATCH).between(start_date.isoformat(), end_date.isoformat())
    documents_df = accepted(read_feed(spark, data_dir).filter(in_range)).select(
        "response_id",
        col(BATCH).alias("start_date"),
        date_add(BATCH, WINDOW_DAYS).alias("end_date"),
        array_size("document.entries").alias("entries"),
    )
    return documents_df.distinct()


def lookups_of_named_asteroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid lookup per asteroid and batch, for asteroids in that batch's feed."""
    valid_df = filter_valid_descriptions(
        extract_lookup_descriptions(read_lookups(spark, data_dir))
    )
    valid_df = valid_df.select(ID, BATCH, "response_id", "name", MAGNITUDE, ARRIVAL)
    latest_df = last_per_key(valid_df, [ID, BATCH], ARRIVAL).drop(ARRIVAL)
    return latest_df.join(
        get_feed_asteroid_ids(read_feed(spark, data_dir)), [ID, BATCH], "left_semi"
    )


def decoding_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lookup responses by batch and outcome (accepted, or the rejection reason)."""
    outcome = coalesce("reason", lit("accepted")).alias("outcome")
    grouped = read_lookups(spark, data_dir).groupBy(BATCH, outcome)
    return grouped.agg(countDistinct("response_id").alias("responses"))


def entries_by_feed_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed entry with its date key, which is null for entries from a plain list."""
    entries_df = explode_feed_entries(read_feed(spark, data_dir))
    return entries_df.select(
        "response_id", "entry_position", "feed_date", ID
    ).distinct()


def raw_history_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each asteroid record's history into one row per entry, keeping the parent IDs."""
    records_df = read_extract(spark, data_dir, "asteroid_records")
    entries_df = explode_records(records_df, HISTORY, ["record_id", ID])
    return entries_df.select("record_id", ID, EPOCH, "orbiting_body")


def flat_approach_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested fields of the approach records into top-level columns."""
    return flatten_structs(
        read_extract(spark, data_dir, "approach_records"), separator="__"
    )


def earth_approach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Earth approaches per asteroid record. The count is null if the history is missing."""
    records_df = read_extract(spark, data_dir, "asteroid_records")
    return records_df.select(
        "record_id", ID, earth_approach_count().alias("approaches_to_earth")
    )
