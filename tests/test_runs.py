"""End-to-end load tests: expected output, backfill vs. incremental loads, and failure recovery."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from perigee.config import Settings, load_settings
from perigee.operators.conform import ColumnError
from perigee.plans import bronze, rollback, runs, silver
from perigee.plans.lake import Lake
from perigee.plans.recovery import LoadAbortedError, abort_after
from perigee.plans.reload import reload_windows
from perigee.sources.responses import read_feed, read_lookups
from perigee.sources.table import TableExistsError
from tests.builders import (
    TOKEN,
    approach,
    description,
    entry,
    feed_body,
    write_extracts,
    response,
)
from tests.compare import assert_rows, collect_rows

FIRST = date(2024, 9, 23)
SECOND = date(2024, 9, 30)
THIRD = date(2024, 10, 7)

FEED_RESPONSES = [
    response(
        1,
        FIRST,
        feed_body(
            entry("1001", approach("2024-09-29 23:59", "36000.5", "750000.25")),
            entry(
                "1002",
                approach("2024-09-30 00:00", "48000.0", "1200000.0"),
                approach(None),
            ),
            entry("1003", approach("2024-09-30 12:30", "52000.0", "900000.0")),
        ),
    ),
    response(
        2,
        SECOND,
        feed_body(
            entry(
                "1002",
                approach("2024-09-30 00:00", "99999.0"),
                approach("2024-09-30 18:00"),
            ),
            entry("1001", approach("2024-10-01 06:15", "35000.0", "800000.0")),
            entry("1003", approach("2024-09-30 12:30")),
        ),
    ),
]
LOOKUP_RESPONSES = [
    response(
        1, FIRST, description("1001", "Alpha", 20.0, bodies=["Earth", "Mars", "Earth"])
    ),
    response(2, FIRST, description("1002", "Beta", 22.1, (0.1, 0.2))),
    # Synthetic error page that echoes the dummy token.
    response(3, FIRST, f"<html>Too busy for {TOKEN}</html>"),
    response(4, SECOND, description("1001", "Alpha", 21.0, bodies=["Earth"] * 3)),
    response(5, SECOND, description("1003", "Gamma")),
    response(6, SECOND, description("1004", "Never named by the feed")),
]


def collect_table_rows(lake: Lake) -> list[list[tuple]]:
    tables = (
        lake.bronze_approaches,
        lake.bronze_asteroids,
        lake.silver_approaches,
        lake.silver_asteroids,
        lake.mart,
        lake.quarantine,
    )
    return [collect_rows(table.read()) for table in tables]


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("landing"),
        feed_responses=FEED_RESPONSES,
        lookup_responses=LOOKUP_RESPONSES,
    )


@pytest.fixture(scope="module")
def week_by_week(spark, landing, tmp_path_factory) -> Lake:
    lake = Lake(
        spark, Settings.under(str(tmp_path_factory.mktemp("lake")), landing, FIRST)
    )
    runs.load_next_window(lake)
    runs.load_next_window(lake)
    return lake


@pytest.fixture
def lake(spark, landing, tmp_path) -> Lake:
    return Lake(spark, Settings.under(str(tmp_path), landing, FIRST))


def test_two_weekly_runs_produce_expected_mart(week_by_week):
    """Alpha's first row keeps its original magnitude. Beta's count includes Gamma, dropped for
    having no lookup yet. Beta's second approach that day arrives in a later batch and is skipped.
    """
    mart_df = week_by_week.mart.read().withColumn("albedo", F.round("albedo", 9))
    asteroid_columns = [
        "name",
        "estimated_diameter_avg",
        "albedo",
        "approaches_to_earth",
    ]
    assert_rows(
        mart_df.select(
            *asteroid_columns,
            "relative_velocity",
            "approach_time",
            "count_per_date",
            "week",
        ),
        [
            ("Alpha", 0.5, 0.070674052, 2, 36000.5, "23:59:00", 1, 5),
            ("Beta", 0.15000000223517418, 0.113505607, 1, 48000.0, "00:00:00", 2, 6),
            ("Alpha", 0.5, 0.028135847, 3, 35000.0, "06:15:00", 1, 1),
        ],
    )
    assert week_by_week.silver_approaches.read().count() == 5
    assert "miss_distance.kilometers" in week_by_week.bronze_approaches.read().columns


def test_run_log_records_start_and_end_of_each_attempt(week_by_week):
    count_columns = ["fetched", "inserted", "upserted", "new_asteroids"]
    assert_rows(
        week_by_week.run_log.read().select(
            "run_id", "start_date", "status", *count_columns
        ),
        [
            (1, FIRST, None, 0, 0, 0, 0),
            (1, FIRST, "completed", 3, 3, 2, 2),
            (2, SECOND, None, 0, 0, 0, 0),
            (2, SECOND, "completed", 4, 2, 2, 1),
        ],
    )
    assert week_by_week.run_log.position(FIRST).cursor == THIRD


def test_quarantine_keeps_bodies_and_redacts_token(week_by_week):
    quarantine_df = week_by_week.quarantine.read()
    assert_rows(
        quarantine_df.select("source", "delivery_id", "item", "reason"),
        [("feed", 1, "1.1", "missing_epoch"), ("lookup", 3, "", "bad_json")],
    )
    assert "<html>Too busy for ***</html>" in str(collect_rows(quarantine_df))
    assert TOKEN not in str(collect_rows(quarantine_df))


def test_catch_up_matches_weekly_runs_and_is_idempotent(lake, week_by_week):
    statuses = [(attempt.start_date, attempt.status) for attempt in runs.catch_up(lake)]
    assert statuses == [(FIRST, "completed"), (SECOND, "completed"), (THIRD, "failed")]
    assert [(a.start_date, a.status) for a in runs.catch_up(lake)] == [
        (THIRD, "failed")
    ]
    assert runs.backfill(lake) == []
    assert collect_table_rows(lake) == collect_table_rows(week_by_week)


@pytest.mark.parametrize(
    ("load", "windows_tried"), [(runs.catch_up, 3), (runs.backfill, 2)]
)
def test_backlog_loads_in_multiple_passes(
    spark, lake, week_by_week, load, windows_tried
):
    attempts = load(Lake(spark, replace(lake.settings, windows_per_pass=1)))
    expected = [(1, FIRST), (2, SECOND), (3, THIRD)][:windows_tried]
    assert [(attempt.run_id, attempt.start_date) for attempt in attempts] == expected
    assert collect_table_rows(lake) == collect_table_rows(week_by_week)


def test_retry_with_later_run_date_resumes_logged_batch(spark, lake, week_by_week):
    with pytest.raises(LoadAbortedError):
        runs.load_next_window(lake, after_stage=abort_after("bronze"))
    assert not lake.silver_approaches.exists()

    retry_lake = Lake(spark, replace(lake.settings, run_date=date(2024, 9, 25)))
    with pytest.raises(LoadAbortedError):
        runs.load_next_window(retry_lake, after_stage=abort_after("gold"))
    assert retry_lake.run_log.position(retry_lake.settings.run_date).cursor == FIRST

    runs.backfill(retry_lake)
    assert collect_table_rows(retry_lake) == collect_table_rows(week_by_week)


def test_adopt_resumes_if_interrupted_and_raises_if_complete(lake, small_extracts):
    silver.bootstrap_asteroids(lake, small_extracts)
    asteroid_rows = collect_rows(lake.silver_asteroids.read())
    runs.adopt(lake, small_extracts)
    assert lake.silver_approaches.exists()
    with pytest.raises(TableExistsError):
        runs.adopt(lake, small_extracts)
    assert_rows(lake.silver_asteroids.read(), asteroid_rows)


def test_failed_first_window_does_not_set_cursor(spark, lake):
    misconfigured_lake = Lake(spark, replace(lake.settings, run_date=date(2000, 1, 1)))
    assert [
        attempt.status for attempt in runs.load_next_window(misconfigured_lake)
    ] == ["failed"]
    assert lake.run_log.position(FIRST).cursor == FIRST


def test_load_prunes_unaffected_week_partitions(lake):
    runs.load_next_window(lake)
    previous_week_files = list(
        Path(lake.settings.gold).parent.glob("*/*/*/month=9/week=5/*.parquet")
    )
    assert len(previous_week_files) == 3
    for file in previous_week_files:
        # Corrupted on purpose: reading this file would fail the load.
        file.write_text("not Parquet")
    assert [(a.status, a.inserted) for a in runs.load_next_window(lake)] == [
        ("completed", 2)
    ]


def test_weekly_runs_complete_backfill_aborted_after_silver(lake, week_by_week):
    """The dimension already contains the second batch, which must not leak into the first."""
    with pytest.raises(LoadAbortedError):
        runs.backfill(lake, after_stage=abort_after("silver"))
    runs.load_next_window(lake)
    runs.load_next_window(lake)
    assert collect_table_rows(lake) == collect_table_rows(week_by_week)


def test_replaying_old_batch_keeps_bronze_dimension_current(
    spark, lake, landing, week_by_week
):
    for batch_date in (FIRST, SECOND, FIRST):
        in_batch = col("extraction_date") == batch_date
        feed_df = read_feed(spark, landing)
        lookups_df = read_lookups(spark, landing)
        bronze.load_asteroids(
            lake, feed_df.filter(in_batch), lookups_df.filter(in_batch), [batch_date]
        )
    assert_rows(
        lake.bronze_asteroids.read(), collect_rows(week_by_week.bronze_asteroids.read())
    )


def create_isolated_lake(
    spark, base_dir: Path, feed=FEED_RESPONSES, lookups=LOOKUP_RESPONSES, **options
) -> Lake:
    """Create a lake with its own landing directory that a test can safely append to."""
    landing = write_extracts(
        base_dir / "landing", feed_responses=feed, lookup_responses=lookups
    )
    return Lake(spark, Settings.under(str(base_dir), landing, FIRST, **options))


@pytest.mark.parametrize(("stopped", "retried"), [(1, 1), (26, 26), (26, 1)])
def test_retry_includes_late_arriving_lookup_for_any_pass_size(
    spark, tmp_path, stopped, retried
):
    second_body = feed_body(entry("1005", approach("2024-10-02 08:00")))
    feed = [
        *FEED_RESPONSES,
        response(3, FIRST, feed_body(entry("1005", approach("2024-09-24 07:00")))),
    ]
    lake = create_isolated_lake(
        spark,
        tmp_path,
        [*feed, response(4, SECOND, second_body)],
        windows_per_pass=stopped,
    )
    with pytest.raises(LoadAbortedError):
        runs.backfill(lake, after_stage=abort_after("silver"))
    write_extracts(
        lake.settings.landing,
        lookup_responses=[response(7, FIRST, description("1005", "Late"))],
    )
    runs.backfill(Lake(spark, replace(lake.settings, windows_per_pass=retried)))
    assert_rows(
        lake.mart.read().select("name", "approaches_to_earth"),
        [("Alpha", 2), ("Beta", 1), ("Alpha", 3), ("Late", 1), ("Late", 1)],
    )


def test_reloading_skipped_window_preserves_newer_descriptions_and_cursor(
    spark, tmp_path
):
    lake = create_isolated_lake(spark, tmp_path, FEED_RESPONSES[1:])
    runs.backfill(lake)
    write_extracts(lake.settings.landing, feed_responses=FEED_RESPONSES[:1])
    attempts = reload_windows(lake, FIRST, FIRST)
    assert [(a.status, a.inserted, a.new_asteroids) for a in attempts] == [
        ("completed", 1, 1)
    ]
    assert lake.position().cursor == THIRD
    asteroids_df = lake.silver_asteroids.read().select("name", "approaches_to_earth")
    assert_rows(asteroids_df, [("Alpha", 3), ("Beta", 1), ("Gamma", 1)])
    assert_rows(lake.mart.read().groupBy("name").count(), [("Alpha", 2), ("Gamma", 1)])

    rows_after_reload = collect_table_rows(lake)
    reload_windows(lake, FIRST, FIRST)
    assert collect_table_rows(lake) == rows_after_reload


def test_reloading_ahead_does_not_advance_cursor(lake):
    assert [attempt.status for attempt in reload_windows(lake, SECOND, THIRD)] == [
        "loaded_ahead"
    ]
    assert lake.position().cursor == FIRST


def test_rollback_resumes_after_abort_and_allows_batch_reload(
    lake, week_by_week, monkeypatch
):
    def collect_fact_rows() -> list[list[tuple]]:
        return collect_table_rows(lake)[::2]

    def abort(*args) -> None:
        raise LoadAbortedError

    runs.load_next_window(lake)
    first_batch_rows = collect_fact_rows()
    runs.load_next_window(lake)
    unaffected_files = {
        file for file in lake.mart.read().inputFiles() if "/month=9/" in file
    }
    with monkeypatch.context() as patch, pytest.raises(LoadAbortedError):
        patch.setattr(rollback, "remove_where", abort)
        rollback.roll_back(lake, SECOND)
    for _ in range(2):
        assert (
            rollback.roll_back(lake, SECOND) == SECOND
            and collect_fact_rows() == first_batch_rows
        )
    assert set(lake.mart.read().inputFiles()) == unaffected_files

    runs.backfill(lake)
    assert (
        collect_table_rows(lake) == collect_table_rows(week_by_week)
        and lake.position().cursor == THIRD
    )


def test_new_nested_fields_reach_silver_with_only_config_changes(spark, tmp_path):
    approach_with_mph = approach("2024-10-03 01:00") | {
        "relative_velocity": {"miles_per_hour": "12.5"}
    }
    description_with_orbit = description("1001") | {"orbit": {"family": {"code": "F1"}}}
    feed = [
        FEED_RESPONSES[0],
        response(2, SECOND, {"rocks": [entry("1001", approach_with_mph)]}),
    ]
    lake = create_isolated_lake(
        spark,
        tmp_path,
        feed,
        [*LOOKUP_RESPONSES[:2], response(3, SECOND, description_with_orbit)],
    )
    runs.load_next_window(lake)

    folders = ("landing", "bronze", "silver", "gold", "control")
    (tmp_path / "settings.toml").write_text(f"""
        folders = {{ {", ".join(f'{name} = "{tmp_path}/{name}"' for name in folders)} }}
        load.manifest = "{tmp_path}/manifest.toml"
        [bodies]
        feed_envelope = "rocks"
        approach_fields = {{ "relative_velocity.miles_per_hour" = "double" }}
        asteroid_fields = {{ "orbit.family.code" = "string" }}""")

    def load_with_column(column_spec: str) -> None:
        (tmp_path / "manifest.toml").write_text(f"""
            close_approach_data.more_columns = [{{ {column_spec} }}]
            asteroid_data.more_columns = [{{ name = "orbit.family.code" }}]""")
        runs.load_next_window(
            Lake(spark, load_settings(str(tmp_path / "settings.toml")))
        )

    with pytest.raises(ColumnError, match="relative_velocity"):
        load_with_column('name = "relative_velocity.miles_per_hour"')
    load_with_column('name = "relative_velocity.miles_per_hour", rename = "mph"')
    assert_rows(lake.silver_approaches.read().select("mph"), [(None,)] * 3 + [(12.5,)])
    assert_rows(lake.silver_asteroids.read().select("code"), [(None,), ("F1",)])
