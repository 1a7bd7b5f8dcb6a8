"""Tests for lake repairs: refreshing stale mart rows and deduplicating facts."""

from datetime import date, datetime

import pytest

from perigee.config import Settings
from perigee.operators.merge import upsert
from perigee.plans import gold, silver
from perigee.plans.corrections import deduplicate_facts
from perigee.plans.lake import ASTEROID_MATCH, Lake
from perigee.session import create_local_df
from perigee.sources.extracts import SCHEMAS
from tests.compare import assert_rows, collect_rows

BATCH_DATE = date(2024, 1, 1)
# Asteroid 1 has its own month partition, 2 has a duplicate key, 3 has no dimension row initially.
FACT_ROWS = [
    (1, 1.0, 1.0, datetime(2024, 1, 2), BATCH_DATE),
    (2, 2.0, 2.0, datetime(2024, 2, 2), BATCH_DATE),
    (2, 9.0, None, datetime(2024, 2, 2), BATCH_DATE),
    (3, 3.0, 3.0, datetime(2024, 2, 2, 12), BATCH_DATE),
]


def asteroids(spark, names_by_id: dict[int, str | None]):
    rows = [
        (neo_id, name, "", False, 20.0, 0.25, 0.75, 1)
        for neo_id, name in names_by_id.items()
    ]
    return create_local_df(spark, rows, SCHEMAS["stored_asteroids"])


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    lake = Lake(spark, Settings.under(str(tmp_path), "unused", BATCH_DATE))
    facts_df = create_local_df(spark, FACT_ROWS, SCHEMAS["stored_approaches"])
    lake.silver_approaches.save(silver.with_calendar(facts_df))
    lake.silver_asteroids.save(asteroids(spark, {1: None, 2: "old"}))
    return lake


def test_refresh_matches_rebuild_without_rewriting_files_of_unchanged_asteroids(
    spark, lake
):
    gold.rebuild_mart(lake, lake.silver_approaches.read(), lake.silver_asteroids.read())
    january_files = {
        file for file in lake.mart.read().inputFiles() if "/month=1/" in file
    }
    upsert(
        lake.silver_asteroids, asteroids(spark, {2: "new", 3: "late"}), ASTEROID_MATCH
    )

    gold.refresh_stale_asteroids(lake)
    assert january_files < set(lake.mart.read().inputFiles())
    assert gold.outdated_asteroids(
        lake.mart.read(), lake.silver_asteroids.read()
    ).isEmpty()
    refreshed_rows = collect_rows(lake.mart.read())
    gold.rebuild_mart(lake, lake.silver_approaches.read(), lake.silver_asteroids.read())
    assert_rows(lake.mart.read(), refreshed_rows)


def test_refresh_preserves_counts_in_incrementally_loaded_mart(spark, lake):
    next_batch = [
        (neo_id, 4.0, 4.0, datetime(2024, 2, 2, 18), date(2024, 1, 8))
        for neo_id in (1, 3)
    ]
    fact_table = lake.silver_approaches
    fact_table.append(
        silver.with_calendar(
            create_local_df(spark, next_batch, SCHEMAS["stored_approaches"])
        )
    )
    gold.load_batches(lake, fact_table.read(), lake.silver_asteroids.read())
    upsert(
        lake.silver_asteroids, asteroids(spark, {2: "new", 3: "late"}), ASTEROID_MATCH
    )
    gold.refresh_stale_asteroids(lake)
    assert_rows(
        lake.mart.read().filter("month = 2").select("name", "count_per_date"),
        [("new", 3), ("new", 3), ("late", 3), (None, 2)],
    )


def test_asteroid_is_outdated_if_any_mart_row_is_stale(spark):
    rows = [(1, "old"), (1, "new"), (2, "same"), (2, "same")]
    mart_df = create_local_df(spark, rows, "neo_reference_id bigint, name string")
    outdated_df = gold.outdated_asteroids(
        mart_df, asteroids(spark, {1: "new", 2: "same"})
    )
    assert_rows(outdated_df.select("neo_reference_id"), [(1,)])


def test_deduplicate_facts_rewrites_no_files_on_rerun(lake):
    fact_table = lake.silver_approaches
    deduplicate_facts(fact_table, lake.repairs)
    files_before = set(fact_table.read().inputFiles())
    deduplicate_facts(fact_table, lake.repairs)
    assert set(fact_table.read().inputFiles()) == files_before
    assert_rows(fact_table.read().select("relative_velocity"), [(1.0,), (2.0,), (3.0,)])
    assert_rows(lake.repairs.read().select("neo_reference_id", "copies"), [(2, 2)])
