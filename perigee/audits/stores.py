"""Audits of the stored tables: integrity checks and reconciliation with incoming data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    count,
    countDistinct,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)

from perigee.columns import (
    APPROACH_KEY_COLUMNS,
    ARRIVAL,
    BATCH,
    DATE,
    DIAMETER_MAX,
    DIAMETER_MIN,
    DISTANCE,
    ID,
    INSTANT,
    MAGNITUDE,
    VELOCITY,
)
from perigee.functions.instants import date_of
from perigee.functions.measures import size_and_albedo
from perigee.manifest import load_manifest
from perigee.operators.changes import compare_by_key
from perigee.operators.grouping import first_per_key, sum_where
from perigee.operators.joins import inner_join
from perigee.operators.merge import find_unmatched
from perigee.plans.corrections import APPROACH_TOLERANCE_MATCH
from perigee.plans.silver import get_latest_descriptions
from perigee.reports.history import explode_history_entries
from perigee.sources.extracts import read_extract
from perigee.sources.records import (
    EARTH,
    read_incoming_approaches,
    read_incoming_descriptions,
    read_records,
    filter_valid_approaches,
    with_measures,
)
from perigee.sources.responses import extract_feed_approaches, read_feed


def reconcile(approaches: DataFrame, facts: DataFrame) -> DataFrame:
    """Count the feed-only, stored-only, matching and mismatched keys per day.

    Each incoming key uses the values of its first delivery, and matches if any stored row has them.
    """
    columns = [*APPROACH_KEY_COLUMNS, VELOCITY, DISTANCE]
    incoming = first_per_key(
        approaches.select(*columns, ARRIVAL), APPROACH_KEY_COLUMNS, ARRIVAL
    )
    combined = incoming.select(*columns, lit(True).alias("incoming")).unionByName(
        facts.select(*columns, lit(False).alias("incoming"))
    )
    in_feed = col("fed")
    in_store = col("stored")
    values_match = col("agreed")
    return (
        combined.groupBy(*columns)
        .agg(
            bool_or("incoming").alias("fed"), bool_or(~col("incoming")).alias("stored")
        )
        .groupBy(*APPROACH_KEY_COLUMNS)
        .agg(
            bool_or(in_feed & in_store).alias("agreed"),
            bool_or(in_feed).alias("fed"),
            bool_or(in_store).alias("stored"),
        )
        .groupBy(date_of(INSTANT).alias(DATE))
        .agg(
            count_if(~in_store).alias("only_feed"),
            count_if(~in_feed).alias("only_stored"),
            count_if(values_match).alias("agreeing"),
            count_if(in_feed & in_store & ~values_match).alias("differing"),
        )
    )


def find_missing_approaches(descriptions: DataFrame, facts: DataFrame) -> DataFrame:
    """Return Earth approaches that are in the latest asteroid histories but not in the facts.

    Histories span centuries, so only the facts' date range is checked. A fact within ten minutes
    counts as a match. Entries with the same key are deduplicated to the smallest miss distance.
    """
    min_date, max_date = facts.agg(
        F.min(date_of(INSTANT)), F.max(date_of(INSTANT))
    ).first()
    expected = (
        explode_history_entries(descriptions)
        .filter(
            (col("orbiting_body") == EARTH)
            & date_of(INSTANT).between(min_date, max_date)
        )
        .groupBy(*APPROACH_KEY_COLUMNS)
        .agg(F.min(DISTANCE).alias(DISTANCE))
    )
    return find_unmatched(expected, facts, APPROACH_TOLERANCE_MATCH)


def mart_losses(facts: DataFrame, asteroids: DataFrame) -> DataFrame:
    """Count the facts that the incremental gold load keeps and drops per day, by drop reason.

    Kept rows are `undercounted` when their day spans multiple batches, because each batch counts
    only its own rows.
    """
    counts = facts.groupBy(ID, date_of(INSTANT).alias(DATE), BATCH).count()
    first_batch = F.min(BATCH).over(Window.partitionBy(ID, DATE))
    is_loaded = when(col("known"), col(BATCH) == first_batch)
    classified = _with_known_flag(counts, asteroids).withColumn("lands", is_loaded)
    daily_counts = classified.groupBy(DATE).agg(
        F.sum("count").alias("silver_rows"),
        countDistinct(BATCH).alias("batches"),
        sum_where("count", isnull("lands")).alias("no_asteroid"),
        sum_where("count", ~col("lands")).alias("later_batch"),
        sum_where("count", col("lands")).alias("gold_rows"),
    )
    undercounted = when(col("batches") > 1, col("gold_rows")).otherwise(0)
    return daily_counts.withColumn("undercounted", undercounted)


def check_constraints(facts: DataFrame, asteroids: DataFrame) -> DataFrame:
    """Count the rows that violate each of eight constraints that the load does not enforce."""
    row_count = col("count")
    min_diameter = col(DIAMETER_MIN)
    max_diameter = col(DIAMETER_MAX)
    key_counts = facts.groupBy(*APPROACH_KEY_COLUMNS).agg(
        count("*").alias("count"), count_if(_has_null(facts)).alias("with_null")
    )
    id_counts = key_counts.groupBy(ID).agg(
        sum_where(row_count, row_count > 1).alias("repeated"),
        F.sum("with_null").alias("with_null"),
        F.sum(row_count).alias("count"),
    )
    fact_violations = _count_violations(
        _with_known_flag(id_counts, asteroids),
        {
            "approach_has_null": col("with_null"),
            "repeated_key": col("repeated"),
            "unknown_asteroid": when(isnull("known"), row_count),
        },
    )
    daily_violations = _count_violations(
        facts.groupBy(date_of(INSTANT)).count(),
        {
            "day_count_overflow": when(
                row_count.try_cast("smallint").isNull(), row_count
            )
        },
    )
    asteroid_violations = _count_violations(
        asteroids.withColumn("count", lit(1)),
        {
            "asteroid_has_null": when(_has_null(asteroids), 1),
            "id_overflow": when(col(ID).try_cast("int").isNull(), 1),
            "bad_diameter": when(
                (min_diameter <= 0)
                | (max_diameter <= 0)
                | (min_diameter > max_diameter),
                1,
            ),
            "albedo_above_one": when(size_and_albedo()["albedo"] > 1, 1),
        },
    )
    return fact_violations.unionByName(daily_violations).unionByName(
        asteroid_violations
    )


def feed_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the landed feed with the stored facts, day by day."""
    approaches = with_measures(
        filter_valid_approaches(extract_feed_approaches(read_feed(spark, data_dir)))
    )
    return reconcile(approaches, read_extract(spark, data_dir, "stored_approaches"))


def missed_approach_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the asteroid histories to find approaches that the feed never delivered."""
    facts = read_extract(spark, data_dir, "stored_approaches")
    return find_missing_approaches(read_incoming_descriptions(spark, data_dir), facts)


def gold_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many stored facts an incremental gold load would drop."""
    facts = read_extract(spark, data_dir, "stored_approaches")
    return mart_losses(facts, read_extract(spark, data_dir, "stored_asteroids"))


def silver_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored tables for nulls, duplicate keys, orphans, invalid sizes and overflows."""
    facts = read_extract(spark, data_dir, "stored_approaches")
    return check_constraints(facts, read_extract(spark, data_dir, "stored_asteroids"))


def join_on_two_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join incoming approaches (`_x`) to stored facts (`_y`) on asteroid id and timestamp."""
    incoming = read_incoming_approaches(spark, data_dir)
    suffixed_cols = [
        f"{name}_{suffix}" for suffix in "xy" for name in (VELOCITY, DISTANCE, BATCH)
    ]
    facts = read_extract(spark, data_dir, "stored_approaches")
    return inner_join(
        incoming,
        facts,
        APPROACH_KEY_COLUMNS,
        ["record_id", *APPROACH_KEY_COLUMNS, *suffixed_cols],
    )


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an upsert of the asteroid records: new ids, updated ids and their changed columns."""
    records = read_records(spark, data_dir, "asteroid_records")
    incoming = get_latest_descriptions(records, load_manifest())
    stored = read_extract(spark, data_dir, "stored_asteroids")
    return compare_by_key(incoming, stored, [ID], stored.drop(ID).columns).select(
        ID,
        "action",
        when(col("action") == "updated", array_join("changed", ",")).alias(
            "changed_columns"
        ),
        col("old")[MAGNITUDE].alias("old_magnitude"),
        col(MAGNITUDE).alias("new_magnitude"),
    )


def _with_known_flag(df: DataFrame, asteroids: DataFrame) -> DataFrame:
    """Add a `known` column: true if the id is in the asteroid dimension, otherwise null."""
    return df.join(asteroids.select(ID, lit(True).alias("known")), ID, "left")


def _has_null(df: DataFrame) -> Column:
    return greatest(*map(isnull, df.columns))


def _count_violations(
    group_counts: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Return the number of checked and violating rows for each rule.

    Each input row represents `count` rows, and each rule gives how many of them violate it.
    """
    totals = [
        sum_where(violation_count).alias(rule)
        for rule, violation_count in rules.items()
    ]
    wide = group_counts.agg(sum_where("count").alias("checked"), *totals)
    unpivoted = wide.unpivot("checked", list(rules), "rule", "violations")
    return unpivoted.select("rule", "checked", "violations")
