"""Audits of landed responses: feed validation, and missing or redundant lookups."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    countDistinct,
    count_if,
    datediff,
    isnull,
    lag,
    lit,
    max_by,
    struct,
)

from perigee.columns import ARRIVAL, BATCH, ID, INSTANT
from perigee.functions.arrays import count_where
from perigee.functions.instants import date_of, epoch_to_timestamp
from perigee.functions.text import try_parse_id
from perigee.manifest import Manifest, load_manifest
from perigee.operators.batches import WINDOW_DAYS
from perigee.plans.silver import clean_descriptions
from perigee.sources.extracts import read_extract
from perigee.sources.records import EPOCH, filter_valid_approaches
from perigee.sources.responses import (
    accepted,
    approaches_in_document,
    decode_lookups,
    extract_feed_approaches,
    extract_lookup_descriptions,
    read_feed,
    read_lookups,
    valid_approaches_in_document,
)


def check_envelopes(feed: DataFrame) -> DataFrame:
    """Validate each accepted feed response's declared count, date window and date consistency."""

    def utc_date(approach: Column) -> Column:
        return date_of(epoch_to_timestamp(approach[EPOCH]))

    def is_outside_window(approach: Column) -> Column:
        return ~datediff(utc_date(approach), BATCH).between(0, WINDOW_DAYS)

    def has_date_mismatch(approach: Column) -> Column:
        return ~approach["close_approach_date"].eqNullSafe(
            utc_date(approach).cast("string")
        )

    declared_count = col("document.element_count")
    entry_count = array_size("document.entries")
    approach_count = array_size(approaches_in_document()).cast("bigint")
    return (
        accepted(feed)
        .withColumn("usable", valid_approaches_in_document())
        .select(
            "response_id",
            declared_count.alias("declared_count"),
            entry_count.cast("bigint").alias("entries"),
            declared_count.eqNullSafe(entry_count).alias("count_matches"),
            approach_count.alias("approaches"),
            (approach_count - array_size("usable")).alias("unusable"),
            count_where("usable", is_outside_window)
            .cast("bigint")
            .alias("outside_window"),
            count_where("usable", has_date_mismatch)
            .cast("bigint")
            .alias("date_mismatches"),
        )
        .distinct()
    )


def owed_lookups(
    feed: DataFrame, raw_lookups: DataFrame, asteroids: DataFrame
) -> DataFrame:
    """Return asteroids that appear in a batch's feed but have no accepted lookup in that batch."""
    feed_ids = (
        filter_valid_approaches(extract_feed_approaches(feed))
        .groupBy(BATCH, ID)
        .agg(countDistinct(INSTANT).alias("approaches"))
    )
    # Match on the id in the response body, which may differ from the requested id.
    lookups = accepted(decode_lookups(raw_lookups))
    returned_ids = lookups.select(
        BATCH, try_parse_id(f"document.{ID}").alias(ID)
    ).distinct()
    attempts = raw_lookups.groupBy(BATCH, try_parse_id("requested_id").alias(ID)).agg(
        countDistinct("response_id").alias("attempts"),
        max_by("status", "response_id").alias("last_status"),
    )
    return (
        feed_ids.join(returned_ids, [BATCH, ID], "left_anti")
        .join(attempts, [BATCH, ID], "left")
        .join(asteroids.select(ID, lit(True).alias("already_stored")), ID, "left")
        .fillna({"attempts": 0, "already_stored": False})
        .select(BATCH, ID, "approaches", "attempts", "last_status", "already_stored")
    )


def measure_yield(lookups: DataFrame, manifest: Manifest) -> DataFrame:
    """Count each batch's accepted lookups by whether they returned new or changed data.

    All but an asteroid's last lookup in a batch are `superseded`. The last is `first_seen`, or else
    `changed` or `unchanged` in the manifest's columns since the asteroid's previous batch.
    """
    cleaned = clean_descriptions(extract_lookup_descriptions(lookups), manifest)
    description = struct(*cleaned.drop(ID, ARRIVAL).columns)
    latest_per_batch = (
        cleaned.distinct()
        .groupBy(ID, col(ARRIVAL)[BATCH].alias(BATCH))
        .agg(count("*").alias("lookups"), max_by(description, ARRIVAL).alias("last"))
    )
    previous = lag("last").over(Window.partitionBy(ID).orderBy(BATCH))
    compared = latest_per_batch.withColumn("same", col("last") == previous)
    return compared.groupBy(BATCH).agg(
        F.sum("lookups").alias("lookups"),
        F.sum(col("lookups") - 1).alias("superseded"),
        count_if(isnull("same")).alias("first_seen"),
        count_if(~col("same")).alias("changed"),
        count_if("same").alias("unchanged"),
    )


def feed_envelope_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed feed document."""
    return check_envelopes(read_feed(spark, data_dir))


def lookup_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lookups that failed or were never requested, so that they can be retried."""
    return owed_lookups(
        read_feed(spark, data_dir),
        read_extract(spark, data_dir, "lookup_responses"),
        read_extract(spark, data_dir, "stored_asteroids"),
    )


def lookup_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each batch's rate-limited lookups returned no new data."""
    return measure_yield(read_lookups(spark, data_dir), load_manifest())
