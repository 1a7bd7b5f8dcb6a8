"""Tests for column expressions, using hand-computed values and plain Python references."""

import bisect
import calendar
import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import from_json, lit, struct

from perigee.functions.arrays import concat_map_lists, count_where, sorted_array_median
from perigee.functions.instants import (
    calendar_parts,
    epoch_micros,
    epoch_to_timestamp,
    millis_between,
    time_of_day,
    time_bucket,
)
from perigee.functions.measures import albedo, range_midpoint
from perigee.functions.text import (
    mask_body,
    mask_url,
    parse_json_object,
    try_parse_id,
    try_parse_number,
)
from perigee.operators.histogram import with_bucket
from perigee.session import create_local_df


def evaluate_expression(spark, expression, dtype, inputs) -> list:
    """Evaluate the expression for each input value, supplied as column `x`."""
    df = create_local_df(spark, [(value,) for value in inputs], f"x {dtype}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
def test_timestamps_do_not_depend_on_session_time_zone(spark, session_conf, zone):
    session_conf({"spark.sql.session.timeZone": zone})
    timestamp = epoch_to_timestamp("x")
    parts = struct(timestamp, time_of_day(timestamp), epoch_micros(timestamp))
    assert evaluate_expression(
        spark, parts, "bigint", [1710037800000, -1, 7289654399999, None]
    ) == [
        (datetime(2024, 3, 10, 2, 30), "02:30:00", 1710037800000000),
        (datetime(1969, 12, 31, 23, 59, 59, 999000), "23:59:59", -1000),
        (datetime(2200, 12, 31, 23, 59, 59, 999000), "23:59:59", 7289654399999000),
        (None, None, None),
    ]


def test_week_of_month_matches_monday_first_calendar(spark):
    days = [date(2020, 1, 1) + timedelta(days=offset) for offset in range(2200)]

    def expected_parts(day: date) -> tuple:
        weeks = calendar.Calendar(calendar.MONDAY).monthdayscalendar(
            day.year, day.month
        )
        return (
            day.year,
            day.month,
            next(n for n, week in enumerate(weeks, 1) if day.day in week),
        )

    parts = struct(*calendar_parts("x").values())
    assert evaluate_expression(spark, parts, "date", days) == list(
        map(expected_parts, days)
    )


def test_durations_truncate_toward_zero_but_time_buckets_have_equal_width(spark):
    epoch = datetime(1970, 1, 1)
    timestamps = [
        epoch + timedelta(microseconds=offset) for offset in (-1999, -999, 999, 1999)
    ]
    elapsed_ms = millis_between(epoch_to_timestamp(lit(0)), "x")
    assert evaluate_expression(spark, elapsed_ms, "timestamp_ntz", timestamps) == [
        -1,
        0,
        0,
        1,
    ]
    buckets = evaluate_expression(
        spark, time_bucket("x", timedelta(milliseconds=1)), "timestamp_ntz", timestamps
    )
    assert [bucket - buckets[0] for bucket in buckets] == [0, 1, 2, 3]


def test_try_parse_id_accepts_up_to_eighteen_ascii_digits(spark):
    valid = {" 007 ": 7, "0": 0, "9" * 18: 10**18 - 1}
    invalid = ["1" * 19, "", " ", "-7", "+7", "7.0", "7\n", "\t7", "7 7", "٧", None]
    actual = evaluate_expression(spark, try_parse_id("x"), "string", [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_try_parse_number_accepts_finite_decimal_or_scientific_values(spark):
    valid = {" 1.5 ": 1.5, "-2": -2.0, "+1E+3": 1000.0, "1e-999": 0.0}
    invalid = [
        "NaN",
        "Infinity",
        "1e999",
        "-1e999",
        "1,5",
        ".5",
        "5.",
        "1d",
        "0x1",
        "",
        None,
    ]
    actual = evaluate_expression(
        spark, try_parse_number("x"), "string", [*valid, *invalid]
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_parse_json_object_requires_a_single_complete_object(spark):
    # Synthetic documents, deliberately corrupted by truncating, appending or deleting characters.
    valid_json = '{"a": "x}", "b": [{"c": 1}, {"c": [2]}], "d": {"e": "\\"]"}}'
    documents = [valid_json[:length] for length in range(len(valid_json) + 1)]
    documents += [
        valid_json[:index] + valid_json[index + 1 :] for index in range(len(valid_json))
    ]
    documents += [
        valid_json + suffix
        for suffix in (" \n", "x", "}", "]", "]}", ",", valid_json, "," + valid_json)
    ]
    documents += [
        "[]",
        f"[{valid_json}]",
        "null",
        "7",
        '""',
        "{'a': 1}",
        '{"z": 01}',
        '{"z": 1,}',
    ]

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    is_parsed = parse_json_object("x", "a string").isNotNull()
    assert evaluate_expression(spark, is_parsed, "string", documents) == list(
        map(is_json_object, documents)
    )
    assert evaluate_expression(spark, is_parsed, "string", ['{"z": NaN}', None]) == [
        False,
        False,
    ]


def test_api_keys_are_masked_in_urls_and_response_bodies(spark):
    # The API keys are dummy values.
    urls = ["u?api_key=a%2Bb&x=1&api_key=second#f", "u?API_KEY=k", "u?api_key="]
    masked = ["u?api_key=***&x=1&api_key=***", "u?API_KEY=k", "u?api_key=***"]
    assert evaluate_expression(spark, mask_url("x"), "string", urls) == masked
    bodies = [
        '{"next": "u?api_key=other", "n": 1}',
        "Key a+b or second is invalid",
        None,
    ]
    masked = ['{"next": "u?api_key=***", "n": 1}', "Key *** or *** is invalid", None]
    assert (
        evaluate_expression(spark, mask_body("x", lit(urls[0])), "string", bodies)
        == masked
    )


def test_midpoint_widens_floats_before_adding(spark):
    midpoint = range_midpoint("x", lit(0.2).cast("float"))
    assert evaluate_expression(spark, midpoint, "float", [0.1, None]) == [
        0.15000000223517418,
        None,
    ]


def test_albedo_is_unclamped_and_null_without_a_positive_diameter(spark):
    actual = evaluate_expression(
        spark, albedo("x", lit(20.0)), "double", [0.5, 0.05, 0.0, -1.0, None]
    )
    assert actual == [
        pytest.approx(0.070674052),
        pytest.approx(7.0674052),
        None,
        None,
        None,
    ]


def test_count_where_counts_exact_matches(spark):
    arrays = [["Earth", "Mars", "Earth", None], ["earth"], [], None]
    earth_count = count_where("x", lambda body: body == "Earth")
    assert evaluate_expression(spark, earth_count, "array<string>", arrays) == [
        2,
        0,
        0,
        None,
    ]


def test_median_of_even_length_array_averages_the_middle_values(spark):
    arrays = [[1.0, 2.0, 9.0], [1.0, 2.0, 4.0, 9.0], [1.7e308, 1.7e308], [], None]
    actual = evaluate_expression(
        spark, sorted_array_median("x"), "array<double>", arrays
    )
    assert actual == [2.0, 3.0, 1.7e308, None, None]


def test_concat_map_lists_preserves_document_order(spark):
    lists_by_key = from_json("x", "map<string, array<struct<n int>>>")
    document = '{"b": [{"n": 1}, {"n": 2}], "c": [], "d": null, "a": [{"n": 3}]}'
    actual = evaluate_expression(
        spark, concat_map_lists(lists_by_key, "key"), "string", [document, "{}"]
    )
    assert actual == [[(1, "b"), (2, "b"), (3, "a")], []]


@pytest.mark.parametrize(
    "cuts", [[], [1], [1, 1, 2], list(range(8)), [-1e300, 0.1, 1e-3 + 3]]
)
def test_with_bucket_matches_bisect_right(spark, cuts):
    values = [step / 2 for step in range(-2, 18)] + [0.1]
    expected = [bisect.bisect_right(cuts, value) for value in values]
    df = create_local_df(spark, [(value,) for value in (*values, None)], "x double")
    assert [row.n for row in with_bucket(df, "x", cuts, "n").collect()] == [
        *expected,
        0,
    ]
