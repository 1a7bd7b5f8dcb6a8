"""Test that estimates stay within their error bounds of exact results computed in plain Python."""

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from perigee.operators.bloom import build_bloom_filter, probe_bloom_filter
from perigee.reports import estimates
from perigee.sources.extracts import SCHEMAS, read_extract
from perigee.sources.records import read_incoming_approaches
from perigee.sources.table import Table
from tests.builders import write_extracts
from tests.compare import assert_rows, collect_rows
from tests.odd_rows import EdgeCaseRowGenerator


@pytest.fixture(scope="module", params=["realistic", "odd", "empty"])
def folder(request, spark, extracts, tmp_path_factory) -> str:
    if request.param == "realistic":
        return extracts
    tables = (
        EdgeCaseRowGenerator(seed=4).extracts()
        if request.param == "odd"
        else dict.fromkeys(SCHEMAS, ())
    )
    return write_extracts(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="module")
def facts(spark, folder) -> list:
    return read_extract(spark, folder, "stored_approaches").collect()


def test_estimates_per_batch_and_cumulative_distinct_asteroids(spark, folder, facts):
    ids_by_batch = defaultdict(list)
    for fact in facts:
        ids_by_batch[fact.extraction_date].append(fact.neo_reference_id)
    actual = sorted(estimates.approx_distinct_asteroids(spark, folder).collect())
    assert [row[:2] for row in actual] == [
        (batch, len(ids_by_batch[batch])) for batch in sorted(ids_by_batch)
    ]
    seen_ids = set()
    for batch, _, batch_estimate, cumulative_estimate in actual:
        seen_ids |= set(ids_by_batch[batch])
        assert batch_estimate == pytest.approx(
            len(set(ids_by_batch[batch])), rel=0.05, abs=2
        )
        assert cumulative_estimate == pytest.approx(len(seen_ids), rel=0.05, abs=2)


def test_frequent_asteroid_counts_are_within_error_bounds(spark, folder, facts):
    counts = Counter(fact.neo_reference_id for fact in facts)
    total = len(facts)
    actual = estimates.approx_frequent_asteroids(spark, folder).collect()
    assert {row[0] for row in actual} >= {
        key for key, n in counts.items() if n >= 0.002 * total
    }
    for key, estimate, total_rows in actual:
        assert counts[key] >= 0.001 * total and total_rows == total
        assert abs(estimate - counts[key]) <= 0.001 * total


def test_finds_frequent_asteroids_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    key = (
        when(row_id % 3 == 0, -1)
        .when(row_id % 480 == 1, -2)
        .when(row_id % 1200 == 2, -3)
    )
    asteroid_id = key.otherwise(row_id).alias("neo_reference_id")
    df = spark.range(600_000, numPartitions=6).select(asteroid_id)
    actual = {row[0]: row[1] for row in estimates.frequent_asteroids(df).collect()}
    assert actual == {
        -1: pytest.approx(200_000, abs=600),
        -2: pytest.approx(1250, abs=600),
    }


def test_monthly_quantiles_are_observed_values_within_rank_tolerance(
    spark, folder, facts
):
    values = defaultdict(list)
    for fact in facts:
        for measure in ("relative_velocity", "miss_distance"):
            if fact[measure] is not None:
                ts = fact.approach_datetime
                bisect.insort(values[ts.year, ts.month, measure], fact[measure])
    actual = estimates.approx_monthly_quantiles(spark, folder).collect()
    expected = [
        (*key, p, len(values[key])) for key in values for p in estimates.PERCENTILES
    ]
    assert sorted(row[:5] for row in actual) == sorted(expected)
    for *key, percentile, count, estimate in actual:
        sorted_values = values[tuple(key)]
        min_rank = sorted_values.index(estimate) + 1
        max_rank = bisect.bisect_right(sorted_values, estimate)
        tolerance = 0.005 * count + 1
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def test_key_filter_has_no_false_negatives_and_few_false_positives(
    spark, folder, facts
):
    stored_keys = {(fact.neo_reference_id, fact.approach_datetime) for fact in facts}
    probed_df = estimates.approx_stored_key_filter(spark, folder)
    keys_df = read_incoming_approaches(spark, folder).select(
        "neo_reference_id", "approach_datetime"
    )
    assert_rows(probed_df.drop("maybe_stored"), set(collect_rows(keys_df)))
    probe_results = {
        (key, ts): maybe_stored for key, ts, maybe_stored in probed_df.collect()
    }
    assert all(probe_results[key] for key in stored_keys & probe_results.keys())
    new_key_results = [probe_results[key] for key in probe_results.keys() - stored_keys]
    assert sum(new_key_results) <= 0.02 * len(new_key_results) + 5


def test_saved_bloom_filter_uses_under_four_bytes_per_key(spark, tmp_path):
    table = Table(spark, str(tmp_path / "filter"), cluster_by=["block"])
    table.save(build_bloom_filter(spark.range(100_000), ["id"]))
    assert table.files().agg(F.sum("bytes")).first()[0] < 4 * 100_000
    matched_df = probe_bloom_filter(
        spark.range(200_000), table.read(), ["id"], "passes"
    ).filter("passes")
    is_member = matched_df.id < 100_000
    true_positives, false_positives = matched_df.agg(
        count_if(is_member), count_if(~is_member)
    ).first()
    assert true_positives == 100_000 and false_positives < 1_000
