"""Sketch-based estimates for planning loads without shuffling the fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from perigee.columns import APPROACH_KEY_COLUMNS, BATCH, DISTANCE, ID, INSTANT, VELOCITY
from perigee.functions.instants import year_month
from perigee.operators.bloom import build_bloom_filter, probe_bloom_filter
from perigee.operators.merge import KeyMatch, replace_matching
from perigee.session import scratch_folder
from perigee.sources.extracts import read_extract
from perigee.sources.records import read_incoming_approaches
from perigee.sources.table import Table

PERCENTILES = (1, 25, 50, 75, 99)

# 2^14 registers: 8 kB per batch and a standard error of 0.8%.
_HLL_BITS = 14
# The rank error is at most 0.1% of the number of values.
_QUANTILE_ACCURACY = 1_000
# Tracking and returning this many ids bounds the error of each count at 0.03% of all rows.
_TRACKED_IDS = 20_000
_LISTED_IDS = 5_000
_SKETCH_MERGE_TASKS = 256


def write_batch_sketches(table: Table, facts: DataFrame) -> None:
    """Store a row count and a HyperLogLog sketch of the ids for each batch in `facts`."""
    sketches = facts.groupBy(BATCH).agg(
        count("*").alias("approaches"), hll_sketch_agg(ID, _HLL_BITS).alias("ids")
    )
    replace_matching(table, sketches, KeyMatch([BATCH]))


def estimate_distinct_asteroids(sketches: DataFrame) -> DataFrame:
    """Estimate per-batch and cumulative distinct id counts from one sketch per batch."""
    cumulative_sketch = hll_union_agg("ids").over(Window.orderBy(BATCH))
    return sketches.select(
        BATCH,
        "approaches",
        hll_sketch_estimate("ids").alias("batch_asteroids"),
        hll_sketch_estimate(cumulative_sketch).alias("cumulative_asteroids"),
    )


def frequent_asteroids(facts: DataFrame, share: float = 0.0015) -> DataFrame:
    """Estimate which ids account for at least `share` of the rows, using frequent-item sketches.

    A single task could not merge the sketches from every file, so several tasks each merge a
    subset and return their top ids, whose counts are then summed.
    """
    top_ids = expr(f"approx_top_k({ID}, {_LISTED_IDS}, {_TRACKED_IDS})")
    return (
        facts.withColumn("merge_task", spark_partition_id() % _SKETCH_MERGE_TASKS)
        .groupBy("merge_task")
        .agg(top_ids.alias("top"))
        .select(inline("top"))
        .groupBy(col("item").alias(ID))
        .agg(F.sum("count").alias("estimated_rows"))
        .withColumn("total_rows", facts.agg(count("*")).scalar())
        .filter(col("estimated_rows") >= share * col("total_rows"))
    )


def monthly_quantiles(
    facts: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate monthly velocity and distance percentiles. Each estimate is an observed value."""
    fractions = [percentile / 100 for percentile in percentiles]
    unpivoted = facts.withColumns(year_month(INSTANT)).unpivot(
        ["year", "month"], [VELOCITY, DISTANCE], "measure", "value"
    )
    summaries = (
        unpivoted.dropna(subset="value")
        .groupBy("year", "month", "measure")
        .agg(
            count("*").alias("value_count"),
            lit(list(percentiles)).alias("percentile"),
            percentile_approx("value", fractions, _QUANTILE_ACCURACY).alias("estimate"),
        )
    )
    exploded = summaries.withColumn(
        "pair", explode(arrays_zip("percentile", "estimate"))
    )
    return exploded.select(
        "year", "month", "measure", "pair.percentile", "value_count", "pair.estimate"
    )


def approx_distinct_asteroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per batch, and estimate lookup volume and dimension growth from them."""
    table = Table(spark, scratch_folder(spark, "id-sketches"))
    write_batch_sketches(table, read_extract(spark, data_dir, "stored_approaches"))
    return estimate_distinct_asteroids(table.read())


def approx_frequent_asteroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the asteroids that dominate the stored facts and would skew merges and joins."""
    return frequent_asteroids(read_extract(spark, data_dir, "stored_approaches"))


def approx_monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of the stored velocities and distances."""
    return monthly_quantiles(read_extract(spark, data_dir, "stored_approaches"))


def approx_stored_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the stored keys and check incoming keys using only that filter.

    A key with `maybe_stored` false is definitely new and can skip the merge's key comparison.
    """
    table = Table(spark, scratch_folder(spark, "key-filter"))
    blocks = build_bloom_filter(
        read_extract(spark, data_dir, "stored_approaches"), APPROACH_KEY_COLUMNS
    )
    table.save(blocks.sortWithinPartitions("block"), arranged=True)
    incoming_keys = (
        read_incoming_approaches(spark, data_dir)
        .select(*APPROACH_KEY_COLUMNS)
        .distinct()
    )
    return probe_bloom_filter(
        incoming_keys, table.read(), APPROACH_KEY_COLUMNS, "maybe_stored"
    )
