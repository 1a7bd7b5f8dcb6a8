"""Silver stage: clean bronze rows according to the manifest and merge them into typed tables."""

from collections import Counter
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from perigee.columns import ARRIVAL, BATCH, CALENDAR_COLUMNS, ID, INSTANT
from perigee.functions.instants import calendar_parts
from perigee.manifest import APPROACHES, ASTEROIDS, Manifest
from perigee.operators.batches import filter_batches
from perigee.operators.conform import clean_table
from perigee.operators.grouping import last_per_key
from perigee.operators.joins import versions_as_of
from perigee.operators.merge import insert_new, find_unmatched, upsert
from perigee.plans.bronze import (
    flatten_approaches,
    flatten_descriptions,
    build_week_filter,
)
from perigee.plans.lake import (
    APPROACH_MATCH,
    ASTEROID_MATCH,
    ASTEROID_BATCH_MATCH,
    Lake,
    create_scratch_lake,
)
from perigee.plans.quarantine import (
    rejected_approach_records,
    rejected_asteroid_records,
    write_quarantine,
)
from perigee.session import run_concurrently
from perigee.sources.extracts import read_extract
from perigee.sources.fields import DEFAULT_BODY_FORMAT, BodyFormat
from perigee.sources.records import read_records

# Flags facts imported from another loader. New facts are deduplicated against them, but they are
# not attributed to any run of this lake.
ADOPTED = "adopted"


class BatchCounts(NamedTuple):
    """Per-batch counts of inserted facts, upserted asteroids, and upserted asteroids that are new.

    Asteroids already stored by an interrupted attempt do not count as new.
    """

    inserted: int
    upserted: int
    new_asteroids: int


def with_calendar(facts: DataFrame) -> DataFrame:
    """Add the calendar partition columns to the facts, just before the batch column."""
    other_columns = [
        name for name in facts.columns if name not in (*CALENDAR_COLUMNS, BATCH)
    ]
    return facts.withColumns(calendar_parts(INSTANT)).select(
        *other_columns, *CALENDAR_COLUMNS, BATCH
    )


def read_stored_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `stored_approaches` extract and add its partition columns."""
    return with_calendar(read_extract(spark, folder, "stored_approaches"))


def bootstrap_approaches(lake: Lake, folder: str) -> None:
    """Create the silver fact table from the `stored_approaches` extract, unless it exists."""
    facts = read_stored_facts(lake.spark, folder).withColumn(ADOPTED, lit(True))
    lake.silver_approaches.save(facts, mode="ignore")


def bootstrap_asteroids(lake: Lake, folder: str) -> None:
    """Create the silver dimension from the `stored_asteroids` extract, unless it exists."""
    asteroids = read_extract(lake.spark, folder, "stored_asteroids")
    lake.silver_asteroids.save(asteroids, mode="ignore", arranged=True)


def clean_descriptions(
    records: DataFrame,
    manifest: Manifest,
    body_format: BodyFormat = DEFAULT_BODY_FORMAT,
) -> DataFrame:
    """Convert each valid asteroid record to a silver row, keeping its `arrival` column."""
    return clean_table(
        flatten_descriptions(records, body_format), manifest[ASTEROIDS], carry=[ARRIVAL]
    )


def get_latest_descriptions(records: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the latest valid record of each asteroid as a silver row."""
    return last_per_key(clean_descriptions(records, manifest), [ID], ARRIVAL).drop(
        ARRIVAL
    )


def load_approaches(
    lake: Lake, bronze_rows: DataFrame, weeks: Column | None = None
) -> None:
    """Clean bronze facts and insert those not already in silver."""
    facts = clean_table(bronze_rows, lake.manifest[APPROACHES]).withColumn(
        ADOPTED, lit(False)
    )
    insert_new(lake.silver_approaches, facts, APPROACH_MATCH, weeks)


def read_new_facts(lake: Lake, batches: Sequence[date], weeks: Column) -> DataFrame:
    """Read the silver facts inserted by these batches. `weeks` must select their partitions."""
    facts = filter_batches(lake.silver_approaches.read().filter(weeks), batches)
    return facts.filter(~col(ADOPTED)).drop(ADOPTED)


def read_asteroids_as_of(lake: Lake, batches: Sequence[date]) -> DataFrame:
    """Read the asteroid dimension as of each of these batches.

    Returns the current dimension for a batch loaded on its own. Otherwise returns the snapshots,
    which also include the batch column.
    """
    if lake.silver_snapshots.exists():
        snapshots = filter_batches(lake.silver_snapshots.read(), batches)
        if len(batches) > 1 or not snapshots.isEmpty():
            return snapshots.filter("described").drop("described")
    return lake.silver_asteroids.read()


def load_dimension(
    lake: Lake, descriptions: DataFrame, approaches: DataFrame, batches: Sequence[date]
) -> Counter[date]:
    """Upsert the descriptions of these batches and count the new asteroids per batch.

    `descriptions` has one silver row per id and batch, and may include later batches. Steps that
    read the dimension's previous state must run before the upsert.
    """
    table = lake.silver_asteroids
    updates = filter_batches(descriptions, batches)
    existing = table.read() if table.exists() else updates.drop(BATCH).limit(0)
    first_seen = updates.groupBy(ID).agg(F.min(BATCH).alias(BATCH))
    new_asteroids, _ = run_concurrently(
        lake.spark,
        lambda: count_rows_per_batch(
            find_unmatched(first_seen, existing, ASTEROID_MATCH)
        ),
        lambda: _write_snapshots(lake, existing, descriptions, approaches, batches),
    )
    upsert(table, updates, ASTEROID_MATCH, order_by=BATCH)
    return new_asteroids


def count_rows_per_batch(df: DataFrame) -> Counter[date]:
    """Return the row count of each batch."""
    return Counter(dict(df.groupBy(BATCH).count().collect()))


def run_stage(
    lake: Lake, batches: Sequence[date], weeks: Column
) -> dict[date, BatchCounts]:
    """Load batches from bronze into silver and return the counts for each batch."""
    approaches = filter_batches(lake.bronze_approaches.read().filter(weeks), batches)
    lookups = lake.bronze_lookups.read().filter(
        col(BATCH) >= min(batches, default=None)
    )
    descriptions = clean_table(lookups, lake.manifest[ASTEROIDS], carry=[BATCH])

    def load_facts() -> Counter[date]:
        load_approaches(lake, approaches, weeks)
        return count_rows_per_batch(read_new_facts(lake, batches, weeks))

    inserted, new_asteroids, upserted = run_concurrently(
        lake.spark,
        load_facts,
        lambda: load_dimension(lake, descriptions, approaches, batches),
        lambda: count_rows_per_batch(filter_batches(descriptions, batches)),
    )
    return {b: BatchCounts(inserted[b], upserted[b], new_asteroids[b]) for b in batches}


def silver_approach_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the decoded approach records into the stored facts and return the whole table."""
    lake = create_scratch_lake(spark, data_dir, "silver-approaches")
    records = read_records(spark, data_dir, "approach_records")
    week_filter, *_ = run_concurrently(
        spark,
        lambda: build_week_filter(records),
        lambda: bootstrap_approaches(lake, data_dir),
        lambda: write_quarantine(lake, rejected_approach_records(records)),
    )
    load_approaches(lake, flatten_approaches(records), week_filter)
    return lake.silver_approaches.read().drop(ADOPTED)


def silver_asteroid_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the decoded asteroid records into the stored dimension and return the whole table."""
    lake = create_scratch_lake(spark, data_dir, "silver-asteroids")
    records = read_records(spark, data_dir, "asteroid_records")
    run_concurrently(
        spark,
        lambda: bootstrap_asteroids(lake, data_dir),
        lambda: write_quarantine(lake, rejected_asteroid_records(records)),
    )
    cleaned = clean_descriptions(records, lake.manifest)
    upsert(lake.silver_asteroids, cleaned, ASTEROID_MATCH, order_by=ARRIVAL)
    return lake.silver_asteroids.read()


def _write_snapshots(
    lake: Lake,
    existing: DataFrame,
    descriptions: DataFrame,
    approaches: DataFrame,
    batches: Sequence[date],
) -> None:
    """Write point-in-time snapshots of each batch's asteroids before the upsert overwrites them.

    Asteroids without a description also get a row. On a retry the dimension may contain data from
    later batches, so it is never used to update an existing snapshot. A late-arriving description
    does update the snapshots of its own batch and of later ones.
    """
    table = lake.silver_snapshots
    snapshot_keys = approaches.select(ID, BATCH)
    batch_filter = col(BATCH) >= min(batches, default=None)
    is_retry = table.exists() and not filter_batches(table.read(), batches).isEmpty()
    if is_retry:
        snapshot_keys = snapshot_keys.union(
            table.read().filter(batch_filter).select(ID, BATCH)
        )
    elif len(batches) <= 1:
        return
    versions = descriptions.unionByName(existing, allowMissingColumns=True)
    snapshots = versions_as_of(
        snapshot_keys, versions.withColumn("described", lit(True)), ID, BATCH
    )
    snapshots = snapshots.fillna({"described": False})
    insert_new(
        table, snapshots.drop("version_date"), ASTEROID_BATCH_MATCH, batch_filter
    )
    if is_retry:
        updates = snapshots.dropna(subset="version_date").drop("version_date")
        upsert(table, updates, ASTEROID_BATCH_MATCH)
