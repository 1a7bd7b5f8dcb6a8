"""Recovery drill: inject a failure after each stage in turn to check that no data is lost."""

from contextlib import suppress
from dataclasses import replace
from datetime import timedelta
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from perigee.columns import BATCH, DATE, ID, INSTANT
from perigee.functions.instants import date_of
from perigee.operators.batches import batch_dates
from perigee.plans.lake import Lake, create_scratch_lake
from perigee.plans.runs import StageHook, backfill
from perigee.sources.extracts import read_extract


class LoadAbortedError(Exception):
    """Raised when a load is aborted intentionally."""


def abort_after(target_stage: str, passes: int = 1) -> StageHook:
    """Return a hook that aborts the load once `target_stage` has been written `passes` times."""
    pass_counter = count(1)

    def hook(stage: str) -> None:
        if stage == target_stage and next(pass_counter) == passes:
            raise LoadAbortedError(stage)

    return hook


def count_rows_per_stage(lake: Lake) -> DataFrame:
    """Return the first batch, last batch and per-stage row counts for each asteroid and date."""
    columns = [ID, date_of(INSTANT).alias(DATE), BATCH]
    stages = {
        "bronze": lake.bronze_approaches.read().select(*columns),
        "silver": lake.silver_approaches.read().select(*columns),
        "gold": lake.mart.read().select(ID, DATE, lit(None).cast("date").alias(BATCH)),
    }
    stage_dfs = [df.withColumn("stage", lit(stage)) for stage, df in stages.items()]
    counts = [
        count_if(col("stage") == stage).alias(f"{stage}_rows") for stage in stages
    ]
    return (
        reduce(DataFrame.unionByName, stage_dfs)
        .groupBy(ID, DATE)
        .agg(
            F.min(BATCH).alias("first_batch"), F.max(BATCH).alias("last_batch"), *counts
        )
    )


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty lake with three injected failures and return the row counts per stage.

    Run 1 aborts after writing batch 1 to bronze. Run 2 completes that batch, advancing the cursor,
    and aborts after writing batch 2 to silver. Run 3 completes batch 2 and aborts after writing
    batch 3 to gold, before the cursor advances. A final run finishes the backfill. Each run reopens
    the lake with a later run date and relies only on persisted state.
    """
    settings = create_scratch_lake(spark, data_dir, "recovery-drill").settings
    landed_batches = batch_dates(read_extract(spark, data_dir, "feed_responses"))
    for run_date, stage, passes in zip(landed_batches, settings.stages, (1, 2, 2)):
        lake = Lake(spark, replace(settings, run_date=run_date, windows_per_pass=1))
        with suppress(LoadAbortedError):
            backfill(lake, through=run_date, after_stage=abort_after(stage, passes))
    final_run_date = max(landed_batches, default=settings.run_date) + timedelta(days=1)
    lake = Lake(spark, replace(settings, run_date=final_run_date))
    backfill(lake)
    return count_rows_per_stage(lake)
