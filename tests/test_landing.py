"""Tests for landing feed responses as JSON files partitioned by batch date."""

from datetime import date, datetime

import pytest

from perigee.sources.extracts import SCHEMAS
from perigee.sources.landing import read_json_batches, write_json_batches
from tests.builders import to_arrow, response
from tests.compare import assert_rows, collect_rows

BATCH_DATES = [date(2024, 1, day) for day in (1, 8, 15, 22)]
# Synthetic response bodies, deliberately malformed.
RESPONSE_BODIES = ['{"cut": "sho', None, '{\r\n"name": "Zoë \u2028\x00"}\n', ""]


@pytest.fixture
def responses(spark):
    overrides = {"fetched_at": datetime(2024, 3, 10, 2, 30, 0, 1)}
    rows = [
        response(n, *date_and_body) | overrides
        for n, date_and_body in enumerate(zip(BATCH_DATES, RESPONSE_BODIES))
    ]
    return spark.createDataFrame(
        to_arrow("feed_responses", rows), SCHEMAS["feed_responses"]
    )


def test_responses_round_trip_unchanged(spark, responses, tmp_path):
    write_json_batches(responses, str(tmp_path))
    result_df = read_json_batches(spark, str(tmp_path))
    assert_rows(result_df.select(*responses.columns), collect_rows(responses))


def test_date_range_is_inclusive_and_prunes_other_partitions(
    spark, responses, tmp_path
):
    write_json_batches(responses, str(tmp_path))
    for batch_date in (BATCH_DATES[0], BATCH_DATES[-1]):
        # Deliberately corrupted: reading this file would fail the scan.
        (tmp_path / f"extraction_date={batch_date}" / "broken.json").write_text(
            "not JSON"
        )
    result_df = read_json_batches(spark, str(tmp_path), BATCH_DATES[1], BATCH_DATES[2])
    assert_rows(result_df.select("response_id"), [(1,), (2,)])
    assert_rows(read_json_batches(spark, str(tmp_path), first=date(2030, 1, 1)), [])
