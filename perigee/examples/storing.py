"""Examples of writing, reading and merging tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract

from perigee.columns import APPROACH_KEY_COLUMNS, CALENDAR_COLUMNS, ID
from perigee.manifest import load_manifest
from perigee.operators.merge import KeyMatch, insert_new, upsert
from perigee.plans.silver import get_latest_descriptions, read_stored_facts
from perigee.session import scratch_folder
from perigee.sources.extracts import read_extract
from perigee.sources.records import read_incoming_approaches, read_records
from perigee.sources.table import Table


def saved_asteroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored asteroids to a table and read them back."""
    table = Table(spark, scratch_folder(spark, "asteroids"))
    table.save(read_extract(spark, data_dir, "stored_asteroids"), arranged=True)
    return table.read()


def rows_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored facts partitioned by year, month and week, and count rows per partition."""
    table = Table(spark, scratch_folder(spark, "facts"), partition_by=CALENDAR_COLUMNS)
    table.save(read_stored_facts(spark, data_dir))
    rows_per_file_df = (
        table.read().groupBy(col("_metadata.file_path").alias("file")).count()
    )
    partition_path = regexp_extract(
        "file", r"(year=\d+/month=\d+/week=\d+)/[^/]+$", 1
    ).alias("folder")
    return rows_per_file_df.groupBy(partition_path).agg(
        F.sum("count").alias("row_count")
    )


def facts_after_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facts after an insert-only merge. The source is not deduplicated."""
    table = Table(spark, scratch_folder(spark, "facts"))
    existing_df = read_extract(spark, data_dir, "stored_approaches")
    table.save(existing_df, arranged=True)
    incoming_df = read_incoming_approaches(spark, data_dir).select(*existing_df.columns)
    insert_new(table, incoming_df, KeyMatch(APPROACH_KEY_COLUMNS))
    return table.read()


def asteroids_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored asteroids after an upsert with a SQL string as the merge condition."""
    table = Table(spark, scratch_folder(spark, "asteroids"))
    table.save(read_extract(spark, data_dir, "stored_asteroids"), arranged=True)
    records_df = read_records(spark, data_dir, "asteroid_records")
    latest_df = get_latest_descriptions(records_df, load_manifest())
    upsert(table, latest_df, f"src.{ID} = tgt.{ID}", source_keys=[ID])
    return table.read()
