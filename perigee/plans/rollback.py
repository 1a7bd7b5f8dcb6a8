"""Delete bad batches from a lake and rewind its cursor so that they can be reloaded.

Insert-only loads never replace a row, so a bad batch must be deleted before it can be reloaded.
Gold is rolled back first, while silver can still identify the affected rows, and the cursor last.
Each step is idempotent and deletes only bad batch rows, so an interrupted rollback can be rerun.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, struct

from perigee.columns import BATCH, CALENDAR_COLUMNS, DATE, ID, INSTANT
from perigee.functions.instants import date_of, time_of_day
from perigee.operators.merge import (
    KeyMatch,
    build_partition_filter,
    remove_where,
    replace_by_keys,
    find_unmatched,
)
from perigee.plans import gold
from perigee.plans.lake import ASTEROID_DATE_MATCH, Lake, create_scratch_lake
from perigee.session import run_concurrently, materialise, staged
from perigee.sources.extracts import read_extract
from perigee.sources.fetch import FEED, LOOKUPS


def roll_back(lake: Lake, to: date) -> date:
    """Delete batches dated `to` or later, leaving the dimension intact, and return the cursor.

    Only files containing affected rows are rewritten. If the lake fetches from a service, the
    landed responses for these batches are also removed, so that the next load refetches them.
    """
    in_rollback_range = col(BATCH) >= to
    if lake.mart.exists() and lake.silver_approaches.exists():
        _roll_back_mart(lake, to)
    tables = [lake.silver_approaches, lake.silver_snapshots, lake.quarantine]
    tables += [lake.bronze_approaches, lake.bronze_lookups]
    if lake.fetcher:
        tables += map(lake.fetcher.table, (FEED, LOOKUPS))
    run_concurrently(
        lake.spark,
        *(partial(remove_where, table, in_rollback_range) for table in tables),
    )

    position = lake.position()
    if to < position.cursor:
        lake.run_log.roll_back(to, position.last_run_id)
    return lake.position().cursor


def rollback_to_date(
    spark: SparkSession, data_dir: str, to: date = date(2024, 11, 4)
) -> DataFrame:
    """Roll back the stored tables and their mart, and count the rows kept and removed per week."""
    lake = create_scratch_lake(spark, data_dir, "rollback")
    gold.bootstrap_silver_and_mart(lake, data_dir)
    lake.run_log.adopt(read_extract(spark, data_dir, "run_log"))
    counts_before = materialise(_count_rows_per_week(lake, "held"), "rows-per-week")
    cursor = roll_back(lake, to)
    weekly_counts = counts_before.join(
        _count_rows_per_week(lake, "kept"), list(CALENDAR_COLUMNS), "left"
    ).fillna(0)
    return weekly_counts.select(
        *CALENDAR_COLUMNS,
        "silver_kept",
        (col("silver_held") - col("silver_kept")).alias("silver_removed"),
        "gold_kept",
        (col("gold_held") - col("gold_kept")).alias("gold_removed"),
        lit(cursor).alias("cursor_date"),
    )


def _roll_back_mart(lake: Lake, to: date) -> None:
    """Delete the mart rows that derive only from facts in the batches being rolled back.

    The mart has no batch column, so rows are matched to facts on all shared columns.
    """
    facts = lake.silver_approaches.read()
    week_filter = build_partition_filter(
        facts.filter(col(BATCH) >= to), CALENDAR_COLUMNS
    )
    facts = facts.filter(week_filter).withColumns(
        {DATE: date_of(INSTANT), "approach_time": time_of_day(INSTANT)}
    )
    mart = lake.mart.read().filter(week_filter)
    fact_key = struct(*(name for name in mart.columns if name in facts.columns)).alias(
        "_fact"
    )
    fact_match, mart = KeyMatch(["_fact"]), mart.select("*", fact_key)
    with staged(
        find_unmatched(mart, facts.filter(col(BATCH) < to).select(fact_key), fact_match)
    ) as deletes:
        if not deletes.isEmpty():
            affected_rows = mart.join(deletes, [ID, DATE], "left_semi")
            retained_rows = find_unmatched(affected_rows, deletes, fact_match).drop(
                "_fact"
            )
            replace_by_keys(lake.mart, deletes, retained_rows, ASTEROID_DATE_MATCH)


def _count_rows_per_week(lake: Lake, suffix: str) -> DataFrame:
    tables = {"silver": lake.silver_approaches, "gold": lake.mart}
    stage_dfs = [
        t.read().select(*CALENDAR_COLUMNS, lit(stage).alias("stage"))
        for stage, t in tables.items()
    ]
    counts = [
        count_if(col("stage") == stage).alias(f"{stage}_{suffix}") for stage in tables
    ]
    return reduce(DataFrame.union, stage_dfs).groupBy(*CALENDAR_COLUMNS).agg(*counts)
