"""Gold stage: a mart of approaches enriched with asteroid size, albedo and daily counts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    grouping,
    lit,
    struct,
    when,
)

from perigee.columns import (
    BATCH,
    DATE,
    DIAMETER,
    DIAMETER_MAX,
    DIAMETER_MIN,
    ID,
    INSTANT,
    MAGNITUDE,
)
from perigee.functions.instants import calendar_parts, date_of, time_of_day
from perigee.functions.measures import size_and_albedo
from perigee.manifest import MART, Manifest, load_manifest
from perigee.operators.batches import filter_batches
from perigee.operators.changes import compare_by_key
from perigee.operators.conform import clean_table
from perigee.operators.grouping import count_per_group
from perigee.operators.joins import broadcast_if_small, inner_join, join_aggregate
from perigee.operators.merge import insert_new, replace_by_keys, find_unmatched
from perigee.plans import silver
from perigee.plans.lake import (
    ASTEROID_MATCH,
    ASTEROID_DATE_MATCH,
    Lake,
    create_scratch_lake,
)
from perigee.session import run_concurrently, materialise, staged
from perigee.sources.extracts import read_extract
from perigee.sources.records import read_records

_REFRESHED_COLUMNS = ("name", MAGNITUDE, DIAMETER_MIN, DIAMETER_MAX)


def with_daily_counts(facts: DataFrame, per_batch: bool) -> DataFrame:
    """Add each fact's date and `count_per_date`, computed per batch or across all batches."""
    dated_facts = facts.withColumn(DATE, date_of(INSTANT))
    return count_per_group(
        dated_facts, [BATCH, DATE] if per_batch else [DATE], ID, "count_per_date"
    )


def build_mart_rows(
    counted_facts: DataFrame, asteroids: DataFrame, manifest: Manifest
) -> DataFrame:
    """Join facts with daily counts to their asteroids and select the manifest's columns.

    Facts with no matching asteroid are dropped but still contribute to the counts. If `asteroids`
    has a batch column, it is included in the join key.
    """
    join_keys = [ID, BATCH] if BATCH in asteroids.columns else [ID]
    joined = inner_join(
        counted_facts, asteroids.withColumns(size_and_albedo()), join_keys
    )
    enriched = joined.withColumns(
        {"approach_time": time_of_day(INSTANT)} | calendar_parts(INSTANT)
    )
    return clean_table(enriched, manifest[MART])


def load_batches(
    lake: Lake,
    facts: DataFrame,
    asteroids: DataFrame,
    batches: Sequence[date] | None = None,
    weeks: Column | None = None,
) -> list[str]:
    """Merge the given batches of facts (default: all) into the mart, as if merged sequentially.

    For each asteroid and date, the mart keeps all rows from the first batch that supplies that key.
    Existing counts are never updated. `weeks` is an optional partition filter for the batches.
    Returns the URIs of the added files.
    """

    def insert_facts(counted_facts: DataFrame) -> list[str]:
        rows = build_mart_rows(counted_facts, asteroids, lake.manifest)
        return insert_new(lake.mart, rows, ASTEROID_DATE_MATCH, weeks)

    facts = facts if batches is None else filter_batches(facts, batches)
    if batches is not None and len(batches) <= 1:
        return insert_facts(with_daily_counts(facts, per_batch=True))
    with staged(_daily_counts_and_conflicts(facts, asteroids)) as summary:
        daily_counts = summary.filter("is_daily").select(BATCH, DATE, "count_per_date")
        conflicts = summary.filter("NOT is_daily").select(ID, DATE, "first_batch")
        dated_facts = facts.withColumn(DATE, date_of(INSTANT))
        counted_facts = dated_facts.join(
            broadcast_if_small(daily_counts), [BATCH, DATE]
        )
        return insert_facts(
            counted_facts.join(conflicts, [ID, DATE], "left").filter(_is_first_batch())
        )


def classify_fact_outcomes(
    facts: DataFrame, asteroids: DataFrame, inserted_rows: DataFrame
) -> DataFrame:
    """Join the facts passed to `load_batches` to their asteroids and add an `outcome` column.

    `inserted_rows` are the mart rows that the load added. `outcome` is `no_asteroid`, `added`, or
    `day_present` if an earlier batch had already loaded the same asteroid and date.
    """
    join_keys = [ID, BATCH] if BATCH in asteroids.columns else [ID]
    enriched = facts.join(
        asteroids.withColumn("_described", lit(True)), join_keys, "left"
    )
    inserted_keys = inserted_rows.select(ID, DATE, lit(True).alias("_added")).distinct()
    inserted_keys = inserted_keys.join(
        _resolve_batch_conflicts(facts, asteroids), [ID, DATE], "left"
    )
    flagged = join_aggregate(
        enriched.withColumn(DATE, date_of(INSTANT)), inserted_keys, [ID, DATE], "left"
    )
    outcome = (
        when(col("_described").isNull(), "no_asteroid")
        .when(col("_added") & _is_first_batch(), "added")
        .otherwise("day_present")
    )
    return flagged.withColumn("outcome", outcome).drop(
        "_described", "_added", "first_batch"
    )


def bootstrap_silver_and_mart(lake: Lake, folder: str) -> None:
    """Initialise silver from the stored tables in `folder` and load their batches into the mart."""
    run_concurrently(
        lake.spark,
        lambda: silver.bootstrap_approaches(lake, folder),
        lambda: silver.bootstrap_asteroids(lake, folder),
        lambda: load_batches(lake, *_read_stored_silver(lake.spark, folder)),
    )


def run_stage(lake: Lake, batches: Sequence[date], weeks: Column) -> None:
    """Load the new silver facts from the given batches into the mart."""
    asteroids = silver.read_asteroids_as_of(lake, batches)
    load_batches(
        lake, silver.read_new_facts(lake, batches, weeks), asteroids, batches, weeks
    )


def rebuild_mart(lake: Lake, facts: DataFrame, asteroids: DataFrame) -> None:
    """Overwrite the mart from all facts, so counts are complete and independent of batch order."""
    lake.mart.save(
        build_mart_rows(
            with_daily_counts(facts, per_batch=False), asteroids, lake.manifest
        )
    )


def refresh_asteroids(
    lake: Lake, facts: DataFrame, changed_asteroids: DataFrame, per_batch: bool
) -> None:
    """Update the changed asteroids' attributes in the mart and insert rows for their missing dates.

    Existing rows keep their counts. New rows are selected and counted as in the weekly load
    if `per_batch` is true, and as in `rebuild_mart` otherwise.
    """
    mart = lake.mart.read()
    enriched = changed_asteroids.withColumns(size_and_albedo())
    attribute_columns = [
        name for name in mart.columns if name in enriched.columns and name != ID
    ]
    updates = mart.drop(*attribute_columns).join(
        enriched.select(ID, *attribute_columns), ID
    )

    counted_facts = with_daily_counts(facts, per_batch)
    if per_batch:
        affected_facts = facts.join(changed_asteroids, ID, "left_semi")
        conflicts = _resolve_batch_conflicts(affected_facts, changed_asteroids)
        counted_facts = join_aggregate(
            counted_facts, conflicts, [ID, DATE], "left"
        ).filter(_is_first_batch())
    rows = build_mart_rows(counted_facts, changed_asteroids, lake.manifest)
    inserts = find_unmatched(rows, updates, ASTEROID_DATE_MATCH)
    upserts = inserts.unionByName(updates, allowMissingColumns=True)
    replace_by_keys(lake.mart, changed_asteroids, upserts, ASTEROID_MATCH)


def refresh_stale_asteroids(lake: Lake, per_batch: bool = True) -> None:
    """Sync the mart with the silver dimension, refreshing only the asteroids that differ."""
    outdated = outdated_asteroids(lake.mart.read(), lake.silver_asteroids.read())
    changed_asteroids = materialise(outdated, "outdated-asteroids")
    refresh_asteroids(lake, lake.silver_approaches.read(), changed_asteroids, per_batch)


def outdated_asteroids(mart: DataFrame, asteroids: DataFrame) -> DataFrame:
    """Return asteroids that are missing from the mart or have stale attributes in any mart row."""
    enriched = asteroids.withColumns(size_and_albedo())
    attributes = struct(*(name for name in mart.columns if name in enriched.columns))
    versions = mart.select(ID, attributes.alias("shown")).distinct()
    unique_version = when(count("*") == 1, first("shown")).alias("shown")
    joined = enriched.join(versions.groupBy(ID).agg(unique_version), ID, "left")
    return joined.filter(~attributes.eqNullSafe(col("shown"))).select(
        *asteroids.columns
    )


def near_earth_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart rows for all stored facts without writing them."""
    facts, asteroids = _read_stored_silver(spark, data_dir)
    return build_mart_rows(
        with_daily_counts(facts, per_batch=False), asteroids, load_manifest()
    )


def gold_mart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every stored batch into an empty mart, oldest first, and return the mart."""
    lake = create_scratch_lake(spark, data_dir, "gold-load")
    load_batches(lake, *_read_stored_silver(spark, data_dir))
    return lake.mart.read()


def gold_mart_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart from all stored facts at once and return it."""
    lake = create_scratch_lake(spark, data_dir, "gold-rebuild")
    rebuild_mart(lake, *_read_stored_silver(spark, data_dir))
    return lake.mart.read()


def gold_asteroid_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply new and changed descriptions to a built mart and return the affected approaches.

    The weekly load never updates mart rows, so attributes go stale and facts that arrived before
    their asteroid stay missing. This job fixes both.
    """
    lake = create_scratch_lake(spark, data_dir, "gold-refresh")
    facts, asteroids = _read_stored_silver(spark, data_dir)
    records = read_records(spark, data_dir, "asteroid_records")
    latest = silver.get_latest_descriptions(records, lake.manifest)
    diff = compare_by_key(latest, asteroids, [ID], _REFRESHED_COLUMNS)
    changes = diff.filter(col("action") != "unchanged").select(
        *latest.columns, "action"
    )
    _, changed_asteroids = run_concurrently(
        spark,
        lambda: rebuild_mart(lake, facts, asteroids),
        lambda: materialise(changes, "changed-asteroids"),
    )
    refresh_asteroids(lake, facts, changed_asteroids, per_batch=False)
    # The mart only has second precision, so take the exact timestamps from the facts.
    attribute_columns = ["name", MAGNITUDE, DIAMETER, "albedo"]
    affected_rows = lake.mart.read().join(changed_asteroids.select(ID, "action"), ID)
    asteroid_dates = affected_rows.select(
        ID, DATE, "action", *attribute_columns
    ).distinct()
    dated_facts = facts.withColumn(DATE, date_of(INSTANT))
    return join_aggregate(dated_facts, asteroid_dates, [ID, DATE]).select(
        ID, INSTANT, "action", *attribute_columns
    )


def _is_first_batch() -> Column:
    return coalesce("first_batch", BATCH) == col(BATCH)


def _daily_counts_and_conflicts(facts: DataFrame, asteroids: DataFrame) -> DataFrame:
    """Compute per-batch daily counts and the `_resolve_batch_conflicts` rows in a single scan."""
    dated_facts = facts.select(ID, date_of(INSTANT).alias(DATE), BATCH)
    if BATCH in asteroids.columns:
        asteroid_keys = asteroids.select(ID, BATCH, col(BATCH).alias("could_insert"))
        dated_facts = dated_facts.join(asteroid_keys, [ID, BATCH], "left")
    else:
        dated_facts = dated_facts.withColumn("could_insert", col(BATCH))
    summary = dated_facts.groupingSets(
        [[BATCH, DATE], [ID, DATE]], ID, DATE, BATCH
    ).agg(
        (grouping(ID) == 1).alias("is_daily"),
        count("*").alias("count_per_date"),
        F.min("could_insert").alias("first_batch"),
        F.max("could_insert").alias("last_batch"),
    )
    return summary.filter("is_daily OR first_batch < last_batch")


def _resolve_batch_conflicts(facts: DataFrame, asteroids: DataFrame) -> DataFrame:
    """Return the `first_batch` for each asteroid and date that multiple batches could insert."""
    if BATCH in asteroids.columns:
        facts = facts.join(asteroids, [ID, BATCH], "left_semi")
    batch_ranges = facts.groupBy(ID, date_of(INSTANT).alias(DATE)).agg(
        F.min(BATCH).alias("first_batch"), F.max(BATCH).alias("last_batch")
    )
    return batch_ranges.filter("first_batch < last_batch").drop("last_batch")


def _read_stored_silver(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    facts = read_extract(spark, folder, "stored_approaches")
    return facts, read_extract(spark, folder, "stored_asteroids")
