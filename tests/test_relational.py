"""Tests for joins, per-group operators and request date windows."""

from datetime import date

import pytest

from perigee.operators.batches import (
    split_into_date_windows,
    filter_batches,
    with_batch_date,
)
from perigee.operators.conform import ColumnError
from perigee.operators.grouping import count_per_group, first_per_key, last_per_key
from perigee.operators.joins import inner_join, versions_as_of
from perigee.session import create_local_df
from tests.compare import assert_rows


def day(number: int) -> date:
    return date(2024, 1, number)


def test_inner_join_fans_out_duplicate_keys_and_suffixes_overlapping_columns(spark):
    left_df = create_local_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, `v.w` string"
    )
    right_df = create_local_df(
        spark, [(1, "x", 0), (None, "y", 0)], "key int, `v.w` string, own int"
    )
    joined_df = inner_join(left_df, right_df, "key")
    assert joined_df.columns == ["key", "v.w_x", "v.w_y", "own"]
    assert_rows(
        inner_join(left_df, right_df, ["key"], ["v.w_y", "v.w_x"]),
        [("x", "a"), ("x", "b")],
    )
    with pytest.raises(ColumnError):
        inner_join(left_df, right_df, "key", ["v.w"])
    with pytest.raises(ColumnError):
        inner_join(left_df, right_df, "own")


def test_first_and_last_per_key_return_one_whole_row(spark):
    rows = [(1, 1, None, "a"), (1, 2, "b", "b"), (1, 3, "c", None), (2, None, "d", "d")]
    df = create_local_df(spark, rows, "key int, came int, x string, y string")
    assert_rows(first_per_key(df, ["key"], "came"), [rows[0], rows[3]])
    assert_rows(last_per_key(df, ["key"], "came"), [rows[2], rows[3]])


def test_group_counts_keep_every_row_and_skip_null_values(spark):
    df = create_local_df(
        spark, [("a", 1), ("a", 1), ("a", None), (None, 2)], "key string, id int"
    )
    result_df = count_per_group(df, ["key"], "id", "n")
    assert_rows(result_df, [("a", 1, 2), ("a", 1, 2), ("a", None, 2), (None, 2, 1)])


def test_versions_as_of_returns_effective_version_without_forward_filling_nulls(spark):
    versions = [(1, day(2), "a"), (1, day(4), None), (2, None, "start")]
    lookups = [
        (1, day(1)),
        (1, day(2)),
        (1, day(3)),
        (1, day(3)),
        (1, day(9)),
        (2, day(1)),
    ]
    result_df = versions_as_of(
        create_local_df(spark, lookups, "key int, day date"),
        create_local_df(spark, versions, "key int, day date, value string"),
        "key",
        "day",
    )
    expected = [
        (1, day(1), None, None),
        (1, day(2), day(2), "a"),
        (1, day(3), day(2), "a"),
        (1, day(9), day(4), None),
        (2, day(1), None, "start"),
    ]
    assert_rows(result_df, expected)


def test_date_windows_overlap_by_one_day_and_cover_the_range(spark):
    date_ranges = [(day(1), day(1)), (day(1), day(8)), (day(1), day(9)), (None, None)]
    windows_df = split_into_date_windows(
        create_local_df(spark, date_ranges, "first date, last date"), "first", "last"
    )
    expected = [(1, 1, 8), (8, 1, 8), (9, 1, 8), (9, 8, 15)]
    assert_rows(windows_df.drop("first"), [tuple(map(day, row)) for row in expected])


def test_filter_batches_only_filters_tables_with_a_batch_date_column(spark):
    unbatched_df = create_local_df(spark, [(1,)], "id int")
    batched_df = with_batch_date(unbatched_df, day(1)).unionByName(
        with_batch_date(unbatched_df, day(8))
    )
    assert_rows(filter_batches(batched_df, [day(8)]), [(1, day(8))])
    assert_rows(filter_batches(unbatched_df, [day(8)]), [(1,)])
