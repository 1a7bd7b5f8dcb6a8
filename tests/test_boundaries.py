"""Test the reports' boundary conditions against hand-computed results."""

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame

from perigee.audits.stores import check_constraints
from perigee.operators.ordered import HOT_KEY_ROWS
from perigee.reports.periods import rank_closest
from perigee.reports.timeline import count_others_nearby, find_records, fold_encounters
from perigee.session import create_local_df
from perigee.sources.extracts import SCHEMAS
from tests.compare import assert_rows

parametrize_heavy_rows = pytest.mark.parametrize(
    "heavy_rows", [HOT_KEY_ROWS, 1], ids=["whole", "sliced"]
)


def at(day_and_time: str) -> datetime:
    return datetime.fromisoformat(f"2024-01-{day_and_time}")


def facts(spark, *rows: tuple[int, str, float | None]) -> DataFrame:
    stored_rows = [
        (asteroid_id, 1.0, km, at(ts), date(2024, 1, 1)) for asteroid_id, ts, km in rows
    ]
    return create_local_df(spark, stored_rows, SCHEMAS["stored_approaches"])


def asteroids(spark, asteroid_ids) -> DataFrame:
    rows = [
        (asteroid_id, "n", "", False, 20.0, 0.25, 0.75, 1)
        for asteroid_id in asteroid_ids
    ]
    return create_local_df(spark, rows, SCHEMAS["stored_asteroids"])


@parametrize_heavy_rows
def test_new_episode_starts_only_when_gap_exceeds_one_day(spark, heavy_rows):
    facts_df = facts(
        spark, (1, "01 10:00", 5.0), (1, "02 10:00", 3.0), (1, "03 10:00:00.001", None)
    )
    assert_rows(
        fold_encounters(facts_df, heavy_rows=heavy_rows),
        [
            (1, 1, at("01 10:00"), at("02 10:00"), 2, 3.0),
            (1, 2, at("03 10:00:00.001"), at("03 10:00:00.001"), 1, None),
        ],
    )


@parametrize_heavy_rows
def test_nearby_window_is_30_minutes_inclusive(spark, heavy_rows):
    nearby_counts = {
        (1, "01 23:45"): 1,
        (2, "02 00:15"): 2,
        (3, "02 00:15:00.001"): 2,
        (2, "02 00:20"): 1,
    }
    facts_df = facts(spark, *((*key, 1.0) for key in [*nearby_counts, (1, "01 23:45")]))
    expected = [
        (asteroid_id, at(ts), count)
        for (asteroid_id, ts), count in nearby_counts.items()
    ]
    assert_rows(count_others_nearby(facts_df, heavy_rows=heavy_rows), expected)


@parametrize_heavy_rows
def test_tied_distance_does_not_set_new_record(spark, heavy_rows):
    asteroid_1_rows = [(1, "01 10:00", 5.0), (1, "02 10:00", 5.0), (1, "03 10:00", 4.0)]
    asteroid_2_rows = [(2, "02 10:00", 5.0), (2, "03 10:00", 4.5)]
    assert_rows(
        find_records(facts(spark, *asteroid_1_rows, *asteroid_2_rows), heavy_rows),
        [
            (1, at("01 10:00"), 5.0, None, True),
            (1, at("03 10:00"), 4.0, 5.0, True),
            (2, at("02 10:00"), 5.0, None, False),
            (2, at("03 10:00"), 4.5, 5.0, True),
        ],
    )


def test_tie_at_rank_ten_is_broken_by_lowest_id(spark):
    rows = [
        (asteroid_id, "02 10:00", min(30.0 - asteroid_id, 10.0))
        for asteroid_id in range(19, 31)
    ]
    ranked_df = rank_closest(facts(spark, *rows), asteroids(spark, range(30)))
    expected = [*((rank, 30 - rank) for rank in range(1, 10)), (10, 19)]
    assert_rows(ranked_df.select("place", "neo_reference_id"), expected)


def test_daily_count_and_id_overflow_at_integer_limits(spark):
    facts_df = facts(
        spark, *[(1, "01 10:00", 1.0)] * 32_767, *[(1, "02 10:00", 1.0)] * 32_768
    )
    checks_df = check_constraints(facts_df, asteroids(spark, [1, 2**31 - 1, 2**31]))
    assert_rows(
        checks_df.filter("rule LIKE '%overflow'"),
        [("day_count_overflow", 65_535, 32_768), ("id_overflow", 3, 1)],
    )
