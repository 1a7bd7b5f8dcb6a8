"""Audits of decoded records: what a load will reject, deduplicate or ignore."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    countDistinct,
    count_if,
    datediff,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from perigee.columns import (
    APPROACH_KEY_COLUMNS,
    ARRIVAL,
    BATCH,
    DIAMETER_MAX,
    DIAMETER_MIN,
    DISTANCE,
    HAZARDOUS,
    ID,
    INSTANT,
    MAGNITUDE,
    VELOCITY,
)
from perigee.functions.instants import date_of, epoch_to_timestamp
from perigee.functions.text import try_parse_id, try_parse_number
from perigee.manifest import APPROACHES, load_manifest
from perigee.operators.conform import cast_failures
from perigee.operators.grouping import sum_where
from perigee.operators.merge import AmbiguousMergeError, KeyMatch, upsert
from perigee.operators.nested import flatten_structs
from perigee.session import scratch_folder
from perigee.sources.extracts import read_extract
from perigee.sources.records import (
    EPOCH,
    earth_approach_count,
    read_incoming_approaches,
    read_incoming_descriptions,
    with_arrival_order,
)
from perigee.sources.table import Table

# Maps each measure to (loaded unit, dropped unit, loaded units per dropped unit).
_UNIT_CONVERSIONS = {
    VELOCITY: ("kilometers_per_hour", "kilometers_per_second", 3_600),
    DISTANCE: ("kilometers", "lunar", 384_400),
}
# Values in the dropped unit are rounded to three or more decimal places.
_ROUNDING_TOLERANCE = 0.001


def profile_batches(records: DataFrame) -> DataFrame:
    """Count each batch's rows by category and measure how late the new records arrived.

    A row is `redelivered` if it duplicates another, `unusable` if it has no key, `replayed` if an
    earlier batch had its key, `fresh` if it is the first with its key, and otherwise `repeated`.
    """
    per_key_and_batch = records.groupBy(
        try_parse_id(ID).alias(ID), epoch_to_timestamp(EPOCH).alias(INSTANT), BATCH
    ).agg(count("*").alias("rows"), countDistinct("record_id").alias("records"))
    has_key = col(ID).isNotNull() & col(INSTANT).isNotNull()
    first_batch = F.min(BATCH).over(Window.partitionBy(*APPROACH_KEY_COLUMNS))
    key_counts = per_key_and_batch.withColumn(
        "is_first", has_key & (col(BATCH) == first_batch)
    )

    is_first = col("is_first")
    days_late = datediff(BATCH, date_of(INSTANT))
    is_late = is_first & (days_late > 0)
    return key_counts.groupBy(BATCH).agg(
        F.sum("rows").alias("received"),
        F.sum(col("rows") - col("records")).alias("redelivered"),
        sum_where("records", ~has_key).alias("unusable"),
        sum_where("records", has_key & ~is_first).alias("replayed"),
        sum_where(col("records") - 1, is_first).alias("repeated"),
        count_if(is_first).alias("fresh"),
        count_if(is_late).alias("late"),
        F.max(when(is_late, days_late)).alias("max_days_late"),
    )


def find_revised_approaches(approaches: DataFrame) -> DataFrame:
    """Return approaches whose first and last deliveries differ in velocity or distance."""
    sort_columns = [BATCH, "record_id", VELOCITY, DISTANCE]
    deliveries = approaches.select(*APPROACH_KEY_COLUMNS, *sort_columns).distinct()
    per_key = deliveries.groupBy(*APPROACH_KEY_COLUMNS).agg(
        count("*").alias("deliveries"),
        F.min(struct(*sort_columns)).alias("first"),
        F.max(struct(*sort_columns)).alias("last"),
    )
    first, last = col("first"), col("last")
    unchanged = first[VELOCITY].eqNullSafe(last[VELOCITY]) & first[DISTANCE].eqNullSafe(
        last[DISTANCE]
    )
    output_columns = [
        col(version)[column].alias(f"{version}_{label}")
        for label, column in (
            ("batch", BATCH),
            ("velocity", VELOCITY),
            ("distance", DISTANCE),
        )
        for version in ("first", "last")
    ]
    return per_key.filter(~unchanged).select(
        *APPROACH_KEY_COLUMNS, "deliveries", *output_columns
    )


def find_duplicate_ids(descriptions: DataFrame) -> DataFrame:
    """Return ids with multiple records in a batch, with their number of distinct `variants`."""
    attributes = struct(
        "name",
        "catalog_url",
        HAZARDOUS,
        MAGNITUDE,
        f"estimated_diameter.kilometers.{DIAMETER_MIN}",
        f"estimated_diameter.kilometers.{DIAMETER_MAX}",
        earth_approach_count().alias("approaches_to_earth"),
    )
    per_variant = descriptions.groupBy(BATCH, ID, attributes).agg(
        countDistinct("record_id").alias("records"),
        F.max("record_id").alias("record_id"),
    )
    per_id = per_variant.groupBy(BATCH, ID).agg(
        F.sum("records").alias("records"),
        count("*").alias("variants"),
        F.max("record_id").alias("winning_record_id"),
    )
    return per_id.filter("records > 1")


def compare_units(records: DataFrame) -> DataFrame:
    """Compare the values in the loaded and dropped units, per batch and measure.

    Each record is `agreeing` or `conflicting` if both values parse, `unverified` if only the
    loaded one does, `recoverable` if only the dropped one does, and otherwise `missing`.
    """
    unit_pairs = [
        struct(
            lit(measure).alias("measure"),
            (try_parse_number(f"{measure}.{loaded_unit}") / factor).alias("loaded"),
            try_parse_number(f"{measure}.{dropped_unit}").alias("dropped"),
        )
        for measure, (loaded_unit, dropped_unit, factor) in _UNIT_CONVERSIONS.items()
    ]
    values = records.select("record_id", BATCH, inline(array(*unit_pairs))).distinct()
    has_loaded = isnotnull("loaded")
    has_dropped = isnotnull("dropped")
    within_tolerance = F.abs(col("loaded") - col("dropped")) <= _ROUNDING_TOLERANCE
    return values.groupBy(BATCH, "measure").agg(
        count_if(within_tolerance).alias("agreeing"),
        count_if(~within_tolerance).alias("conflicting"),
        count_if(has_loaded & ~has_dropped).alias("unverified"),
        count_if(~has_loaded & has_dropped).alias("recoverable"),
        count_if(~has_loaded & ~has_dropped).alias("missing"),
    )


def batch_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each batch of approach records."""
    return profile_batches(read_extract(spark, data_dir, "approach_records"))


def ignored_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the revisions that the insert-only load ignores."""
    return find_revised_approaches(read_incoming_approaches(spark, data_dir))


def upsert_duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids that fail a batch's description upsert, and the record kept for each.

    The records are upserted into a scratch table keyed by batch and id. If the merge is ambiguous,
    it is retried with arrival order as the tiebreaker. The kept records are read from the table.
    """
    descriptions = read_incoming_descriptions(spark, data_dir)
    records = descriptions.select(BATCH, ID, "record_id").distinct()
    key_match = KeyMatch([BATCH, ID])
    table = Table(spark, scratch_folder(spark, "descriptions"))
    table.save(records.limit(0), arranged=True)
    try:
        upsert(table, records, key_match)
    except AmbiguousMergeError:
        upsert(table, with_arrival_order(records), key_match, order_by=ARRIVAL)
    merged = table.read().withColumnRenamed("record_id", "winning_record_id")
    return (
        find_duplicate_ids(descriptions)
        .drop("winning_record_id")
        .join(merged, [BATCH, ID])
    )


def unit_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the loaded velocities and distances against their values in an alternative unit."""
    return compare_units(read_extract(spark, data_dir, "approach_records"))


def lenient_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report string values in the approach records that cannot be cast to their manifest type."""
    flattened = flatten_structs(read_extract(spark, data_dir, "approach_records"))
    string_cols = {name for name, dtype in flattened.dtypes if dtype == "string"}
    types = {
        c.name: c.type
        for c in load_manifest()[APPROACHES].columns
        if c.name in string_cols
    }
    failures = cast_failures(flattened, types, keep=["record_id", BATCH])
    return failures.select(
        "record_id", "column_name", BATCH, "target_type", "raw_value"
    ).distinct()
