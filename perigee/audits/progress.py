"""Load progress audits: high-water marks, backfill windows, coverage gaps and unloaded batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    isnull,
    lit,
    row_number,
    when,
    zeroifnull,
)

from perigee.columns import APPROACH_KEY_COLUMNS, BATCH, DATE, ID, INSTANT
from perigee.functions.instants import date_of
from perigee.operators.batches import (
    WINDOW_DAYS,
    date_range,
    split_into_date_windows,
    fill_missing_days,
)
from perigee.operators.grouping import sum_where
from perigee.plans.runlog import COMPLETED, find_position, is_completed_load
from perigee.session import create_local_df
from perigee.sources.extracts import EXTRACTED_ON, read_extract
from perigee.sources.records import read_incoming_approaches


def cursors(runs: DataFrame, responses: DataFrame, run_date: date) -> DataFrame:
    """Return each table's cursor, next window, and counts of open attempts and unread responses."""
    is_completed = col("status").eqNullSafe(COMPLETED)
    max_end_date = F.max(when(is_completed, col("end_date")))
    marks = runs.groupBy("table_name").agg(
        coalesce(max_end_date, lit(run_date)).alias("mark")
    )
    open_attempts = (
        runs.filter(~is_completed)
        .groupBy("table_name", col("start_date").alias("mark"))
        .agg(countDistinct("run_id").alias("open_attempts"))
    )
    batches = responses.groupBy(col(BATCH).alias("mark")).agg(
        countDistinct("response_id").alias("responses")
    )
    # Union the per-table and per-batch rows so a reverse running total gives each table's backlog.
    timeline = marks.join(open_attempts, ["table_name", "mark"], "left").unionByName(
        batches, allowMissingColumns=True
    )
    backlog_window = Window.orderBy(desc("mark"))
    return timeline.select(
        "table_name",
        "mark",
        date_add("mark", WINDOW_DAYS).alias("next_end_date"),
        zeroifnull("open_attempts").alias("open_attempts"),
        zeroifnull(F.sum("responses").over(backlog_window)).alias("unread_responses"),
        count("responses").over(backlog_window).alias("unread_batches"),
    ).dropna(subset="table_name")


def size_windows(facts: DataFrame) -> DataFrame:
    """Split the facts' date range into request windows and count what each would fetch."""
    fact_dates = facts.select(ID, date_of(INSTANT).alias(DATE))
    min_date, max_date = fact_dates.agg(F.min(DATE), F.max(DATE)).first()
    bounds = create_local_df(
        facts.sparkSession, [(min_date, max_date)], "first date, last date"
    )
    windows = split_into_date_windows(bounds, "first", "last")

    # Windows overlap by one day: each start date is also the previous window's end date.
    offset = datediff(DATE, lit(min_date).cast("date"))
    window_start = date_sub(DATE, offset % WINDOW_DAYS)
    is_overlap = (offset % WINDOW_DAYS == 0) & (offset > 0)
    overlap_starts = array(DATE, date_sub(DATE, WINDOW_DAYS))
    start_dates = when(is_overlap, overlap_starts).otherwise(array(window_start))
    counts = (
        fact_dates.withColumn("start_date", explode(start_dates))
        .groupBy("start_date")
        .agg(
            count("*").alias("approaches"),
            count_if(is_overlap & (col(DATE) == col("start_date"))).alias("overlap"),
            countDistinct(ID).alias("lookups"),
        )
    )
    return (
        windows.select("start_date", "end_date")
        .join(counts, "start_date", "left")
        .fillna(0)
    )


def uncovered_stretches(runs: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the gaps in the facts' date range that no completed run covered."""
    covered_days = runs.filter(
        is_completed_load() & (col("start_date") <= col("end_date"))
    ).select(explode(date_range("start_date", "end_date")).alias(DATE))
    daily_counts = fill_missing_days(
        facts.groupBy(date_of(INSTANT).alias(DATE)).count(), DATE
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    gap_id = date_sub(DATE, row_number().over(Window.orderBy(DATE)))
    return (
        daily_counts.join(covered_days.distinct(), DATE, "left_anti")
        .withColumn("stretch", gap_id)
        .groupBy("stretch")
        .agg(
            F.min(DATE).alias("gap_start"),
            F.max(DATE).alias("gap_end"),
            count("*").cast("int").alias("gap_days"),
            sum_where("count").alias("stored_rows"),
            count_if(col("count").isNull()).cast("int").alias("empty_days"),
        )
        .drop("stretch")
    )


def batch_verdicts(
    approaches: DataFrame, facts: DataFrame, runs: DataFrame, run_date: date
) -> DataFrame:
    """Classify each batch by whether the keys first seen in it have been loaded into silver.

    A batch with missing keys is `pending` if it is at or after the cursor. Before the cursor, it is
    `incomplete` if it has a completed run and `stranded` if it does not.
    """
    stored_keys = (
        facts.select(*APPROACH_KEY_COLUMNS).distinct().withColumn("stored", lit(True))
    )
    batches = (
        approaches.groupBy(*APPROACH_KEY_COLUMNS)
        .agg(F.min(BATCH).alias(BATCH))
        .join(stored_keys, list(APPROACH_KEY_COLUMNS), "left")
        .groupBy(BATCH)
        .agg(
            count("*").alias("owned_keys"),
            count_if(isnull("stored")).alias("missing_keys"),
        )
    )
    completed_runs = runs.filter(is_completed_load()).select(
        col("start_date").alias(BATCH), lit(True).alias("run_completed")
    )
    load_status = (
        when(col("missing_keys") == 0, "loaded")
        .when(col(BATCH) >= find_position(runs, run_date).cursor, "pending")
        .when(col("run_completed"), "incomplete")
        .otherwise("stranded")
    )
    joined = batches.join(completed_runs.distinct(), BATCH, "left").fillna(
        {"run_completed": False}
    )
    return joined.withColumn("verdict", load_status)


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's cursor from the run log and its backlog of landed responses."""
    runs = read_extract(spark, data_dir, "run_log")
    return cursors(runs, read_extract(spark, data_dir, "feed_responses"), EXTRACTED_ON)


def backfill_window_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the request windows needed to re-extract the stored facts."""
    return size_windows(read_extract(spark, data_dir, "stored_approaches"))


def window_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the run log's date coverage and count the stored facts in each."""
    runs = read_extract(spark, data_dir, "run_log")
    return uncovered_stretches(runs, read_extract(spark, data_dir, "stored_approaches"))


def stranded_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each extracted batch's silver load status, separating skipped from pending ones."""
    return batch_verdicts(
        read_incoming_approaches(spark, data_dir),
        read_extract(spark, data_dir, "stored_approaches"),
        read_extract(spark, data_dir, "run_log"),
        EXTRACTED_ON,
    )
