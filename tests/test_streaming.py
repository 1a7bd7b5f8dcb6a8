"""Tests that stream output is unaffected by micro-batch boundaries, restarts and replays."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, explode, lit

from perigee.config import Settings
from perigee.equivalents import equivalent_sql
from perigee.plans import gold, quarantine
from perigee.plans.lake import Lake
from perigee.plans.silver import bootstrap_asteroids
from perigee.sources.extracts import EXTRACTED_ON, SCHEMAS, extract_path, stream_extract
from perigee.sources.table import Table
from perigee.streaming import counts, loads, watches
from perigee.streaming.catalogue import (
    DIMENSION,
    ORDERED_STREAMS,
    STREAMS,
    start_stream,
)
from tests.builders import to_arrow, write_extracts
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.odd_rows import BATCH_DATES, EdgeCaseRowGenerator

# Stream name -> (job whose equivalent SQL gives the expected result, output table reader).
STREAM_CASES = {
    "approach_ingest": (
        loads.stream_approach_ingest,
        lambda lake: lake.silver_approaches.read().drop("adopted"),
    ),
    "asteroid_upsert": (
        loads.stream_asteroid_upsert,
        lambda lake: lake.silver_asteroids.read(),
    ),
    "mart_feed": (loads.stream_gold_mart, lambda lake: lake.mart.read()),
    "daily_counts": (
        counts.stream_daily_counts,
        lambda lake: counts.daily_counts(lake).read(),
    ),
    "request_tallies": (
        counts.stream_request_health,
        lambda lake: counts.aggregate_hourly_health(
            counts.request_tallies(lake).read()
        ),
    ),
    "watchlist": (
        watches.stream_hazard_watchlist,
        lambda lake: watches.watchlist(lake).read(),
    ),
    "lookup_match": (
        watches.stream_feed_lookup_match,
        lambda lake: watches.lookup_waits(lake).read(),
    ),
}


@pytest.fixture(scope="module")
def tables() -> dict[str, list[dict]]:
    return EdgeCaseRowGenerator(seed=2).extracts()


@pytest.fixture(scope="module")
def everything(spark, tables, tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("everything"), **tables)


def create_lake(spark, base_dir: Path, everything: str) -> Lake:
    lake = Lake(
        spark, Settings.under(str(base_dir), str(base_dir / "landing"), EXTRACTED_ON)
    )
    bootstrap_asteroids(lake, everything)
    return lake


def write_to_landing(lake: Lake, extract: str, rows: list[dict]) -> None:
    """Append rows to the landing directory, partitioned by extraction date like a real fetch."""
    table = Table(
        lake.spark, extract_path(lake.settings.landing, extract), ["extraction_date"]
    )
    table.append(lake.spark.createDataFrame(to_arrow(extract, rows), SCHEMAS[extract]))


def split_into_overlapping_deliveries(
    rows: list[dict], in_order: bool
) -> list[list[dict]]:
    """Split rows into two overlapping deliveries, as ordered whole batches or out of order."""
    if not in_order:
        return [rows[::2], rows[1::2] + rows[::6]]
    first_delivery = [row for row in rows if row["extraction_date"] <= BATCH_DATES[1]]
    return [
        first_delivery,
        [row for row in rows if row["extraction_date"] >= BATCH_DATES[1]],
    ]


def assert_final_result_matches_sql(lake: Lake, name: str, everything: str) -> None:
    job, read_result = STREAM_CASES[name]
    assert_matches_sql(read_result(lake), equivalent_sql(job), everything)


@pytest.fixture(scope="module")
def outcomes(spark, tables, everything, tmp_path_factory):
    """Check the streams in a thread pool, restarting each between two deliveries."""

    def run_and_verify(name: str, base_dir: Path) -> None:
        lake = create_lake(spark, base_dir, everything)
        for delivery_index in range(2):
            for extract in set(STREAMS[name][1:]) - {DIMENSION}:
                write_to_landing(
                    lake,
                    extract,
                    split_into_overlapping_deliveries(
                        tables[extract], name in ORDERED_STREAMS
                    )[delivery_index],
                )
            start_stream(Lake(spark, lake.settings), name).awaitTermination()
        assert_final_result_matches_sql(lake, name, everything)

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(run_and_verify, name, tmp_path_factory.mktemp(name))
            for name in STREAMS
        }


def test_stream_supports_one_file_per_trigger(spark, tables, everything, tmp_path):
    lake = create_lake(spark, tmp_path, everything)
    for offset in range(3):
        write_extracts(
            lake.settings.landing,
            approach_records=tables["approach_records"][offset::3],
        )
    records_df = stream_extract(
        spark, lake.settings.landing, "approach_records", files_per_trigger=1
    )
    query = watches.start_watchlist(lake, records_df, lake.silver_asteroids.read)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    assert_final_result_matches_sql(lake, "watchlist", everything)


def test_restart_completes_micro_batch_that_failed_between_silver_and_gold(
    spark, tables, everything, tmp_path, monkeypatch
):
    lake = create_lake(spark, tmp_path, everything)
    write_to_landing(lake, "approach_records", tables["approach_records"])

    def fail(*args) -> None:
        raise RuntimeError("planned failure")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned"
    ):
        patch.setattr(gold, "load_batches", fail)
        start_stream(lake, "mart_feed").awaitTermination()
    start_stream(lake, "mart_feed").awaitTermination()
    assert_final_result_matches_sql(lake, "mart_feed", everything)

    # Losing the checkpoint replays every file, which must not insert duplicates.
    lake_without_checkpoint = Lake(
        spark, replace(lake.settings, control=str(tmp_path / "new-control"))
    )
    start_stream(lake_without_checkpoint, "mart_feed").awaitTermination()
    assert_final_result_matches_sql(lake, "mart_feed", everything)


def test_backlog_commits_per_pass_and_restart_retries_only_failed_pass(
    spark, tables, everything, tmp_path, monkeypatch
):
    lake = Lake(
        spark,
        replace(create_lake(spark, tmp_path, everything).settings, windows_per_pass=2),
    )
    write_extracts(lake.settings.landing, approach_records=tables["approach_records"])
    passes = []
    original_load_batches = gold.load_batches

    def fail_on_second_pass(lake, facts, asteroids, batches, weeks) -> None:
        passes.append(batches)
        if len(passes) == 2:
            raise RuntimeError("planned failure")
        original_load_batches(lake, facts, asteroids, batches, weeks)

    monkeypatch.setattr(gold, "load_batches", fail_on_second_pass)
    with pytest.raises(StreamingQueryException, match="planned"):
        start_stream(lake, "mart_feed").awaitTermination()
    start_stream(lake, "mart_feed").awaitTermination()
    assert passes == [
        BATCH_DATES[:2],
        BATCH_DATES[2:4],
        BATCH_DATES[2:4],
        BATCH_DATES[4:],
    ]
    assert_final_result_matches_sql(lake, "mart_feed", everything)


def test_concurrent_streams_are_stateless_and_preserve_all_quarantine_rows(
    spark, everything, tmp_path
):
    lake = Lake(spark, Settings.under(str(tmp_path), everything, EXTRACTED_ON))
    stream_names = ("approach_ingest", "asteroid_upsert", "lookup_match")
    for query in [start_stream(lake, name) for name in stream_names]:
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    expected_df = quarantine.response_quarantine(spark, everything).select(
        "source", "response_id"
    )
    actual_df = (
        lake.quarantine.read().filter("item = ''").select("source", "delivery_id")
    )
    assert_rows(actual_df, collect_rows(expected_df))


def test_watchlist_adds_and_removes_asteroids_when_hazard_flag_changes(
    spark, tables, everything, tmp_path
):
    lake = create_lake(spark, tmp_path, everything)
    write_to_landing(lake, "approach_records", tables["approach_records"])
    template = lake.silver_asteroids.read().limit(1).toArrow()
    for hazardous_id in (7, 3):
        ids = explode(lit([3, 7]).cast("array<bigint>"))
        asteroids_df = spark.createDataFrame(template).withColumn(
            "neo_reference_id", ids
        )
        is_hazardous = col("neo_reference_id") == hazardous_id
        lake.silver_asteroids.save(
            asteroids_df.withColumn("is_potentially_hazardous_asteroid", is_hazardous)
        )
        start_stream(lake, "watchlist").awaitTermination()
        assert_rows(
            watches.watchlist(lake).read().select("neo_reference_id"), [(hazardous_id,)]
        )
