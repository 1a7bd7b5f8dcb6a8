"""Bronze stage: flatten nested records into tables, preserving the raw API values."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from perigee.columns import (
    APPROACH_KEY_COLUMNS,
    ARRIVAL,
    BATCH,
    CALENDAR_COLUMNS,
    ID,
    INSTANT,
)
from perigee.functions.instants import calendar_parts
from perigee.operators.batches import batch_dates, in_batches
from perigee.operators.conform import LAST_SEGMENT, rename_by_pattern
from perigee.operators.grouping import first_per_key, last_per_key
from perigee.operators.merge import (
    insert_new,
    build_partition_filter,
    replace_partitions,
    upsert,
)
from perigee.operators.nested import flatten_structs
from perigee.plans.lake import APPROACH_MATCH, ASTEROID_MATCH, Lake, create_scratch_lake
from perigee.plans.quarantine import rejected_feed, rejected_responses, write_quarantine
from perigee.session import cached, run_concurrently
from perigee.sources.extracts import APPROACH_FIELDS, DESCRIPTION_FIELDS
from perigee.sources.fields import (
    DEFAULT_BODY_FORMAT,
    BodyFormat,
    get_retained_columns,
    with_extra_fields,
)
from perigee.sources.records import (
    EPOCH,
    earth_approach_count,
    filter_valid_descriptions,
    filter_valid_approaches,
)
from perigee.sources.responses import (
    extract_feed_approaches,
    extract_lookup_descriptions,
    read_feed,
    read_lookups,
)


def flatten_approaches(
    records_df: DataFrame, body_format: BodyFormat = DEFAULT_BODY_FORMAT
) -> DataFrame:
    """Build bronze facts: keep each approach's first valid record and flatten to dotted names."""
    fields = get_retained_columns(
        records_df, APPROACH_FIELDS, body_format.approach_fields
    )
    valid_df = filter_valid_approaches(records_df).select(
        *APPROACH_KEY_COLUMNS, *fields, BATCH, ARRIVAL
    )
    deduplicated_df = first_per_key(
        valid_df, APPROACH_KEY_COLUMNS, ARRIVAL
    ).withColumns(calendar_parts(INSTANT))
    flattened_df = flatten_structs(
        deduplicated_df.select(*APPROACH_KEY_COLUMNS, *fields, *CALENDAR_COLUMNS, BATCH)
    )
    return with_extra_fields(flattened_df, body_format.approach_fields)


def flatten_descriptions(
    records_df: DataFrame, body_format: BodyFormat = DEFAULT_BODY_FORMAT
) -> DataFrame:
    """Flatten valid asteroid records, replacing their history with a count of Earth approaches."""
    descriptions_df = filter_valid_descriptions(records_df).select(
        *get_retained_columns(
            records_df, DESCRIPTION_FIELDS, body_format.asteroid_fields
        ),
        earth_approach_count().alias("approaches_to_earth"),
        BATCH,
        ARRIVAL,
    )
    return with_extra_fields(
        flatten_structs(descriptions_df, whole=[ARRIVAL]), body_format.asteroid_fields
    )


def get_feed_asteroid_ids(feed_df: DataFrame) -> DataFrame:
    """Return the distinct asteroid IDs with a valid approach in each batch of a decoded feed."""
    return (
        filter_valid_approaches(extract_feed_approaches(feed_df))
        .select(ID, BATCH)
        .distinct()
    )


def build_week_filter(records_df: DataFrame) -> Column:
    """Build a partition filter for the calendar weeks present in raw approach records.

    The fact tables of all three stages are partitioned by week. This filter prunes a load to the
    weeks it writes to, so its cost scales with the batch size rather than the size of the lake.
    """
    return build_partition_filter(
        filter_valid_approaches(records_df).withColumns(calendar_parts(INSTANT)),
        CALENDAR_COLUMNS,
    )


def load_approaches(
    lake: Lake, feed_df: DataFrame, weeks: Column | None = None
) -> None:
    """Insert the approaches from a decoded feed that are not already in bronze."""
    facts_df = flatten_approaches(
        extract_feed_approaches(feed_df), lake.settings.bodies
    )
    insert_new(lake.bronze_approaches, facts_df, APPROACH_MATCH, weeks)


def load_asteroids(
    lake: Lake, feed_df: DataFrame, lookups_df: DataFrame, batches: Sequence[date]
) -> None:
    """Upsert the lookups for asteroids that appear in the same batch's feed.

    The inputs must hold all responses for `batches`. Later batches are included in the upsert, so
    reprocessing an old batch cannot restore a stale description.
    """
    descriptions_df = flatten_descriptions(
        extract_lookup_descriptions(lookups_df), lake.settings.bodies
    )
    latest_df = last_per_key(descriptions_df, [ID, BATCH], ARRIVAL)
    matched_df = latest_df.drop(ARRIVAL).join(
        get_feed_asteroid_ids(feed_df), [ID, BATCH], "left_semi"
    )
    replace_partitions(lake.bronze_lookups, matched_df, in_batches(batches))
    recent_df = lake.bronze_lookups.read().filter(
        col(BATCH) >= min(batches, default=None)
    )
    upsert(lake.bronze_asteroids, recent_df, ASTEROID_MATCH, order_by=BATCH)


def run_stage(
    lake: Lake,
    feed_df: DataFrame,
    lookups_df: DataFrame,
    batches: Sequence[date],
    weeks: Column,
) -> None:
    """Load the decoded responses for `batches` into bronze and quarantine rejected records.

    Both inputs are read several times, so the caller should cache them.
    """

    def quarantine_rejected() -> None:
        write_quarantine(
            lake,
            rejected_feed(feed_df),
            rejected_responses(lookups_df, "lookup"),
            batches=batches,
        )

    run_concurrently(
        lake.spark,
        lambda: load_asteroids(lake, feed_df, lookups_df, batches),
        lambda: load_approaches(lake, feed_df, weeks),
        quarantine_rejected,
    )


def bronze_approach_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feed responses into a new bronze fact table; return it with short column names."""
    lake = create_scratch_lake(spark, data_dir, "bronze-approaches")
    with cached(read_feed(spark, data_dir)) as feed_df:
        run_concurrently(
            spark,
            lambda: load_approaches(lake, feed_df),
            lambda: write_quarantine(lake, rejected_feed(feed_df)),
        )
    return rename_by_pattern(lake.bronze_approaches.read().drop(EPOCH), LAST_SEGMENT)


def bronze_asteroid_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all lookups into a new bronze dimension table; return it with short column names."""
    lake = create_scratch_lake(spark, data_dir, "bronze-asteroids")
    batches = batch_dates(lake.landed("lookup_responses"))
    with cached(read_lookups(spark, data_dir)) as lookups_df:
        run_concurrently(
            spark,
            lambda: load_asteroids(
                lake, read_feed(spark, data_dir), lookups_df, batches
            ),
            lambda: write_quarantine(lake, rejected_responses(lookups_df, "lookup")),
        )
    short_names = {
        f"estimated_diameter.{unit}.estimated_diameter_{bound}": f"{unit}_{bound}"
        for unit in ("kilometers", "meters")
        for bound in ("min", "max")
    }
    return lake.bronze_asteroids.read().withColumnsRenamed(short_names)
