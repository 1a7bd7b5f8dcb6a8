"""Examples of selecting, casting and renaming columns."""

from pyspark.sql import DataFrame, SparkSession

from perigee.columns import BATCH, DISTANCE, HAZARDOUS, ID, INSTANT, VELOCITY
from perigee.manifest import ASTEROIDS, load_manifest
from perigee.operators.conform import (
    FIRST_SEGMENT,
    cast_columns,
    clean_table,
    keep_columns,
    ordered_select,
    rename_by_pattern,
)
from perigee.operators.nested import flatten_structs
from perigee.plans.bronze import flatten_descriptions
from perigee.sources.extracts import read_extract
from perigee.sources.records import read_records

_MEASURES = (f"{VELOCITY}.kilometers_per_hour", f"{DISTANCE}.kilometers")


def asteroid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select three stored asteroid columns in schema order, ignoring a fourth that is missing."""
    asteroids_df = read_extract(spark, data_dir, "stored_asteroids")
    return keep_columns(asteroids_df, [HAZARDOUS, "name", ID, "orbit_class"])


def typed_approach_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the IDs and measures of approach records to numeric types; failed casts become null."""
    records_df = read_extract(spark, data_dir, "approach_records").select(
        "record_id", ID, *_MEASURES
    )
    column_types = {
        ID: "identifier",
        "kilometers_per_hour": "float64",
        "kilometers": "float64",
    }
    return cast_columns(records_df, column_types, lenient=True)


def shortly_named_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the approach measures and rename each to the first segment of its field path."""
    flat_df = flatten_structs(read_extract(spark, data_dir, "approach_records"))
    return rename_by_pattern(
        keep_columns(flat_df, ["record_id", *_MEASURES]), FIRST_SEGMENT
    )


def cleaned_asteroid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the manifest's cleaning rules to all valid asteroid records."""
    flat_df = flatten_descriptions(read_records(spark, data_dir, "asteroid_records"))
    return clean_table(flat_df, load_manifest()[ASTEROIDS])


def facts_in_key_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facts with the key columns first."""
    facts_df = read_extract(spark, data_dir, "stored_approaches")
    return ordered_select(facts_df, [ID, INSTANT, BATCH, DISTANCE, VELOCITY])
