"""Jobs that correct the silver facts in cases the weekly insert-only merge does not handle."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull, lit, struct

from perigee.columns import (
    APPROACH_KEY_COLUMNS,
    ARRIVAL,
    BATCH,
    CALENDAR_COLUMNS,
    DISTANCE,
    ID,
    INSTANT,
    VELOCITY,
)
from perigee.operators.merge import (
    MatchCondition,
    ToleranceMatch,
    insert_new,
    replace_by_keys,
    upsert,
)
from perigee.plans.lake import APPROACH_MATCH, create_scratch_lake
from perigee.plans.silver import read_stored_facts, with_calendar
from perigee.sources.records import read_incoming_approaches
from perigee.sources.table import Table

FACT_COLUMNS = (ID, VELOCITY, DISTANCE, INSTANT, BATCH)

# Predicted times that differ by up to ten minutes are treated as the same approach.
APPROACH_TOLERANCE_MATCH = ToleranceMatch([ID], INSTANT, timedelta(minutes=10))


def deduplicate_facts(fact_table: Table, repairs_table: Table) -> None:
    """Deduplicate by approach, logging surviving rows and duplicate counts in `repairs_table`.

    Keep the row with the earliest batch, then the lowest distance, then the lowest velocity, with
    nulls last. Only files containing duplicate keys are rewritten.
    """
    facts_df = fact_table.read()
    keys = [*APPROACH_KEY_COLUMNS, *CALENDAR_COLUMNS]
    ranking_columns = [BATCH, DISTANCE, VELOCITY]
    sort_order = [BATCH, isnull(DISTANCE), DISTANCE, isnull(VELOCITY), VELOCITY]
    preferred_row = F.min(
        struct(*sort_order, *facts_df.drop(*keys, *ranking_columns).columns)
    )
    grouped_df = facts_df.groupBy(*keys).agg(
        preferred_row.alias("kept"), count("*").alias("copies")
    )
    duplicates_df = (
        grouped_df.filter("copies > 1")
        .select("*", "kept.*")
        .select(*facts_df.columns, "copies")
    )
    retained_df = repairs_table.read_files(repairs_table.append(duplicates_df)).drop(
        "copies"
    )
    replace_by_keys(fact_table, retained_df, retained_df, APPROACH_MATCH)


def deduplicate_stored_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored facts and return them with each key's original count in `copies`."""
    lake = create_scratch_lake(spark, data_dir, "deduplicate")
    fact_table = lake.silver_approaches
    repairs_table = lake.repairs
    fact_table.save(read_stored_facts(spark, data_dir))
    deduplicate_facts(fact_table, repairs_table)
    duplicate_counts_df = repairs_table.read().select(*APPROACH_KEY_COLUMNS, "copies")
    deduplicated_df = fact_table.read().join(
        duplicate_counts_df, list(APPROACH_KEY_COLUMNS), "left"
    )
    return deduplicated_df.select(
        *FACT_COLUMNS, coalesce("copies", lit(1)).alias("copies")
    )


def merge_insert_by_predicate(
    spark: SparkSession, data_dir: str, on: MatchCondition = APPROACH_TOLERANCE_MATCH
) -> DataFrame:
    """Insert and return the incoming approaches that match no existing row under `on`."""
    fact_table = create_scratch_lake(
        spark, data_dir, "merge-by-predicate"
    ).silver_approaches
    fact_table.save(read_stored_facts(spark, data_dir))
    incoming_df = with_calendar(
        read_incoming_approaches(spark, data_dir).select(*FACT_COLUMNS)
    )
    return fact_table.read_files(insert_new(fact_table, incoming_df, on)).select(
        *FACT_COLUMNS
    )


def upsert_approach_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest incoming record for each approach and return the full table.

    The `action` column indicates whether a row was `kept`, `updated` or `inserted`.
    """
    fact_table = create_scratch_lake(spark, data_dir, "corrections").silver_approaches
    fact_table.save(
        read_stored_facts(spark, data_dir).withColumn("action", lit("kept"))
    )
    incoming_df = with_calendar(
        read_incoming_approaches(spark, data_dir).select(*FACT_COLUMNS, ARRIVAL)
    )
    upsert(
        fact_table,
        incoming_df,
        APPROACH_MATCH,
        order_by=ARRIVAL,
        action_column="action",
    )
    return fact_table.read().select(*FACT_COLUMNS, "action")
