"""Scalability tests for skew handling and query plan shape."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when, xxhash64

from perigee.equivalents import equivalent_sql
from perigee.jobs import find_jobs
from perigee.manifest import load_manifest
from perigee.operators.batches import filter_batches
from perigee.operators.grouping import first_per_key, last_per_key
from perigee.operators.histogram import with_bucket
from perigee.operators.joins import broadcast_if_small, join_aggregate
from perigee.operators.merge import find_unmatched
from perigee.operators.ordered import transform_with_skew_split
from perigee.plans.bronze import flatten_descriptions
from perigee.plans.gold import build_mart_rows, near_earth_approaches, with_daily_counts
from perigee.plans.lake import ASTEROID_DATE_MATCH
from perigee.reports import asteroids, periods, timeline
from perigee.session import create_local_df, repartition_if_small
from perigee.sources.extracts import SCHEMAS, read_extract
from perigee.sources.responses import extract_lookup_descriptions, read_lookups
from perigee.sources.table import Table
from tests.builders import write_extracts
from tests.compare import assert_matches_sql, assert_rows
from tests.odd_rows import EdgeCaseRowGenerator

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Lower the AQE thresholds so a few hundred thousand rows trigger the same handling as billions.
SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which about a third of the rows share one key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 50).alias("key")
    return spark.range(300_000, numPartitions=8).select(
        key, xxhash64("id").alias("value")
    )


@pytest.mark.parametrize(("dataset", "heavy_rows"), [("odd", 1), ("realistic", 20)])
def test_skew_split_results_match_sql(
    spark, small_extracts, tmp_path, dataset, heavy_rows
):
    extracts_dir = (
        write_extracts(tmp_path, **EdgeCaseRowGenerator(seed=6).extracts())
        if dataset == "odd"
        else small_extracts
    )
    facts_df = read_extract(spark, extracts_dir, "stored_approaches")
    asteroids_df = read_extract(spark, extracts_dir, "stored_asteroids")
    results = {
        asteroids.asteroid_approach_profile: asteroids.profile_asteroids(
            facts_df, asteroids_df, heavy_rows
        ),
        timeline.concurrent_approaches: timeline.count_others_nearby(
            facts_df, heavy_rows=heavy_rows
        ),
        timeline.encounter_episodes: timeline.fold_encounters(
            facts_df, heavy_rows=heavy_rows
        ),
        timeline.record_close_approaches: timeline.find_records(facts_df, heavy_rows),
    }
    for job, result_df in results.items():
        assert_matches_sql(result_df, equivalent_sql(job), extracts_dir)


def test_skew_split_routes_only_hot_keys_to_heavy_path_unless_too_many(spark, skewed):
    def count_by_route(df: DataFrame, hot_key_threshold: int) -> DataFrame:
        def tag_route(route: str):
            return lambda branch_df: branch_df.withColumn("way", lit(route))

        routed_df = transform_with_skew_split(
            df, "key", tag_route("light"), tag_route("heavy"), hot_key_threshold
        )
        return routed_df.groupBy("way").count()

    assert_rows(
        count_by_route(skewed, 50_000), [("heavy", 104_000), ("light", 196_000)]
    )
    many_hot_keys_df = spark.range(5_000).select((col("id") % 3_000).alias("key"))
    assert_rows(count_by_route(many_hot_keys_df, 1), [("heavy", 5_000)])


def test_join_aggregate_uses_skew_join_for_hot_key(skewed, session_conf):
    session_conf(NO_BROADCAST_CONF | SMALL_PARTITION_CONF)
    joined_df = join_aggregate(skewed, skewed.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 300_000
    assert "SortMergeJoin(skew=true)" in get_executed_plan(joined_df)


@pytest.mark.parametrize("pick", [first_per_key, last_per_key])
def test_deduplication_applies_partial_group_limit_before_shuffle(skewed, pick):
    plan = get_executed_plan(pick(skewed, ["key"], "value"))
    assert re.search(
        r"Exchange hashpartitioning\(key.*\n.*WindowGroupLimit.*1, Partial", plan
    )


def test_skewed_partition_is_written_by_multiple_tasks(
    spark, skewed, session_conf, tmp_path
):
    session_conf(SMALL_PARTITION_CONF)
    Table(spark, str(tmp_path / "table"), partition_by=["key"]).save(skewed)
    assert len(list(tmp_path.glob("table/key=0/*.parquet"))) >= 4


def test_aggregate_is_broadcast_only_within_row_limit(spark, session_conf):
    session_conf(NO_BROADCAST_CONF)
    for max_rows, strategy in ((10, "BroadcastHashJoin"), (9, "SortMergeJoin")):
        aggregate_df = broadcast_if_small(spark.range(10), max_rows)
        joined_df = join_aggregate(spark.range(20), aggregate_df, ["id"])
        assert strategy in get_executed_plan(joined_df) and joined_df.count() == 10


def test_repartitions_only_when_fewer_partitions_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    small_df, large_df = (
        spark.range(1_000, numPartitions=num_partitions)
        for num_partitions in (1, cores + 1)
    )
    assert (
        repartition_if_small(small_df).select(spark_partition_id()).distinct().count()
        == cores
    )
    assert repartition_if_small(large_df) is large_df


def test_bucket_filter_keeps_plan_size_bounded_with_many_buckets(spark):
    values_df = spark.range(5_000).select(col("id").cast("double").alias("value"))
    filtered_df = with_bucket(values_df, "value", range(4_096), "bucket").filter(
        "bucket = 7"
    )
    assert len(filtered_df._jdf.queryExecution().optimizedPlan().toString()) < 200_000
    assert_rows(filtered_df, [(6.0, 7)])


def test_mart_avoids_shuffle_when_dimension_is_small(spark, small_extracts):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        near_earth_approaches(spark, small_extracts)
    )


def test_body_is_parsed_once_and_batch_filter_is_pushed_down(spark, small_extracts):
    lookups_df = filter_batches(
        read_lookups(spark, small_extracts), [date(2024, 12, 30)]
    )
    plan = get_executed_plan(
        flatten_descriptions(extract_lookup_descriptions(lookups_df))
    )
    assert plan.count("from_json(") == 1
    assert re.search(
        r"PushedFilters: \[[^]]*EqualTo\(extraction_date,2024-12-30\)", plan
    )


def test_weekly_rankings_apply_partial_group_limit_before_shuffle(
    spark, small_extracts
):
    plan = get_executed_plan(periods.closest_approaches_per_week(spark, small_extracts))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_audits_and_reports_avoid_cross_joins_and_python_udfs(spark, small_extracts):
    for name, job in find_jobs().items():
        if job.__module__.split(".")[1] in ("audits", "reports"):
            plan = get_executed_plan(job(spark, small_extracts))
            assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan), name


@pytest.mark.parametrize("null_key", [0, 7], ids=["heavy", "light"])
def test_skew_split_preserves_null_keys(skewed, null_key):
    input_df = skewed.withColumn("key", nullif("key", lit(null_key)))
    assert (
        transform_with_skew_split(
            input_df, "key", light=lambda df: df, heavy=lambda df: df
        ).count()
        == 300_000
    )


def test_mart_uses_skew_join_without_forced_optimization(spark, skewed, session_conf):
    default_conf = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    session_conf(NO_BROADCAST_CONF | SMALL_PARTITION_CONF | default_conf)
    facts_df = skewed.selectExpr(
        "key AS neo_reference_id",
        "double(value) AS relative_velocity",
        "1d AS miss_distance",
        "timestampadd(DAY, pmod(value, 300), TIMESTAMP_NTZ '2024-01-02') AS approach_datetime",
    )
    rows = [
        (asteroid_id, "n", "", False, 20.0, 0.25, 0.75, 1) for asteroid_id in range(50)
    ]
    asteroids_df = create_local_df(spark, rows, SCHEMAS["stored_asteroids"])
    mart_df = build_mart_rows(
        with_daily_counts(facts_df, per_batch=False), asteroids_df, load_manifest()
    )
    existing_df = create_local_df(
        spark, [(1, date(2024, 1, 1))], "neo_reference_id long, approach_date date"
    )
    unmatched_df = find_unmatched(mart_df, existing_df, ASTEROID_DATE_MATCH).hint(
        "rebalance", "week"
    )
    assert unmatched_df.toArrow().num_rows == 300_000
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[[^,]*\], \[[^,]*\], Inner",
        get_executed_plan(unmatched_df),
    )
