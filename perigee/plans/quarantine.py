"""Quarantine: a single table of all rejected input, with the rejection reason and payload.

Rows are keyed by `source`, the `delivery_id` of the response or record, and `item`, which is the
position of an approach or entry in its response (otherwise empty). API tokens are never stored.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, struct, to_json, when

from perigee.columns import ARRIVAL, BATCH, ID
from perigee.functions.text import is_valid_id, mask_body, mask_url
from perigee.operators.batches import in_batches
from perigee.operators.merge import KeyMatch, insert_new
from perigee.plans.lake import Lake, create_scratch_lake
from perigee.sources.records import is_valid_description, is_valid_approach
from perigee.sources.responses import (
    extract_catalogue_descriptions,
    extract_feed_approaches,
    read_feed,
    read_lookups,
)

_ITEM_MATCH = KeyMatch(["source", "delivery_id", "item"], same_partition=True)


def rejected_responses(responses: DataFrame, source: str) -> DataFrame:
    """Build quarantine rows, including the masked body, for decoded responses with a `reason`."""
    return responses.filter(col("reason").isNotNull()).select(
        lit(source).alias("source"),
        col("response_id").alias("delivery_id"),
        lit("").alias("item"),
        BATCH,
        "reason",
        "status",
        mask_url("request_url").alias("safe_url"),
        mask_body("body", "request_url").alias("payload"),
    )


def rejected_feed(decoded_feed: DataFrame) -> DataFrame:
    """Build quarantine rows for invalid feed responses and for approaches without a valid key."""
    item = concat_ws(".", "entry_position", "approach_position")
    invalid = extract_feed_approaches(decoded_feed).filter(~is_valid_approach())
    approaches = _to_quarantine_rows(
        invalid, "feed", "response_id", item, "missing_epoch"
    )
    return rejected_responses(decoded_feed, "feed").unionByName(approaches)


def rejected_catalogue(decoded_pages: DataFrame) -> DataFrame:
    """Build quarantine rows for invalid catalogue pages and entries missing an id or a history."""
    invalid = extract_catalogue_descriptions(decoded_pages).filter(
        ~is_valid_description()
    )
    item = col("entry_position").cast("string")
    entries = _to_quarantine_rows(
        invalid, "catalogue", "response_id", item, "missing_history"
    )
    return rejected_responses(decoded_pages, "catalogue").unionByName(entries)


def rejected_approach_records(records: DataFrame) -> DataFrame:
    """Build quarantine rows for approach records missing a valid id or an epoch."""
    invalid = records.filter(~is_valid_approach())
    return _to_quarantine_rows(
        invalid, "approach_record", "record_id", lit(""), "missing_epoch"
    )


def rejected_asteroid_records(records: DataFrame) -> DataFrame:
    """Build quarantine rows for asteroid records missing a valid id or a history."""
    invalid = records.filter(~is_valid_description())
    return _to_quarantine_rows(
        invalid, "asteroid_record", "record_id", lit(""), "missing_history"
    )


def write_quarantine(
    lake: Lake, *rejected: DataFrame, batches: Sequence[date] | None = None
) -> None:
    """Write quarantine rows idempotently, so redeliveries and reloads create no duplicates.

    Passing the rows' `batches` avoids an extra scan of the input.
    """
    rows = reduce(DataFrame.unionByName, rejected).distinct()
    insert_new(
        lake.quarantine, rows, _ITEM_MATCH, in_batches(batches) if batches else None
    )


def response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all failed or malformed responses and return them with their rejection reasons."""
    lake = create_scratch_lake(spark, data_dir, "quarantine")
    feed = read_feed(spark, data_dir)
    lookups = read_lookups(spark, data_dir)
    write_quarantine(
        lake, rejected_responses(feed, "feed"), rejected_responses(lookups, "lookup")
    )
    return lake.quarantine.read().select(
        "source",
        col("delivery_id").alias("response_id"),
        BATCH,
        "status",
        "reason",
        "safe_url",
    )


def _to_quarantine_rows(
    records: DataFrame,
    source: str,
    delivery_id_column: str,
    item: Column,
    default_reason: str,
) -> DataFrame:
    reason = when(is_valid_id(ID), default_reason).otherwise("unreadable_id")
    return records.drop(ARRIVAL).select(
        lit(source).alias("source"),
        col(delivery_id_column).alias("delivery_id"),
        item.alias("item"),
        BATCH,
        reason.alias("reason"),
        lit(None).cast("int").alias("status"),
        lit(None).cast("string").alias("safe_url"),
        to_json(struct("*")).alias("payload"),
    )
