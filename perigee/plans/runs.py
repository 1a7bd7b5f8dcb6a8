"""Load orchestration for the next window, all due windows, or all landed batches.

A load logs its windows, runs bronze, silver and gold, and advances the cursor last. Each stage
reads only the previous stage's output and every merge is idempotent, so an interrupted load can
simply be rerun. Multiple windows are processed together in a single pass over their data, with
the same result as running them one week at a time.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    flatten,
    size,
    sort_array,
    transform,
    xxhash64,
)

from perigee.columns import BATCH, CALENDAR_COLUMNS
from perigee.functions.instants import calendar_parts, epoch_to_timestamp
from perigee.operators.batches import WINDOW, batch_dates, filter_batches
from perigee.operators.merge import in_partitions, build_partition_filter
from perigee.plans import bronze, gold, silver
from perigee.plans.extraction import fetch_due_windows, get_fetch_progress
from perigee.plans.lake import Lake, create_replay_lake, create_scratch_lake
from perigee.plans.runlog import COMPLETED, FAILED, Attempt
from perigee.session import cached, run_concurrently, create_local_df
from perigee.sources.extracts import read_extract
from perigee.sources.files import list_input_files
from perigee.sources.recording import RECORDED_ON
from perigee.sources.records import EPOCH
from perigee.sources.responses import accepted, valid_approaches_in_document
from perigee.sources.table import TableExistsError

logger = logging.getLogger(__name__)

StageHook = Callable[[str], None]


def log_stage(stage: str) -> None:
    """Log that a stage has finished. This is the default `after_stage` hook."""
    logger.info("The %s stage is written", stage)


def adopt(lake: Lake, folder: str) -> None:
    """Bootstrap an empty lake from another loader's silver tables and run log.

    The run log marks the lake as initialised. It is written last so that an interrupted bootstrap
    can be retried.
    """
    if lake.run_log.table.exists():
        raise TableExistsError(
            f"This lake has a run log already: {lake.run_log.table.path}"
        )
    run_concurrently(
        lake.spark,
        lambda: silver.bootstrap_approaches(lake, folder),
        lambda: silver.bootstrap_asteroids(lake, folder),
    )
    lake.run_log.adopt(read_extract(lake.spark, folder, "run_log"))


def load_next_window(lake: Lake, after_stage: StageHook = log_stage) -> list[Attempt]:
    """Load the window at the cursor. It fails if a page is missing or no response is valid."""
    cursor, _, last_run_id, _ = lake.position()
    return _load_windows(
        lake,
        [cursor],
        last_run_id,
        after_stage,
        whole=fetch_due_windows(lake, [cursor]),
    )


def catch_up(
    lake: Lake, after_stage: StageHook = log_stage, through: date = date.max
) -> list[Attempt]:
    """Load consecutive windows from the cursor until one fails or starts after `through`."""
    attempts = []
    while all(attempt.status == COMPLETED for attempt in attempts):
        cursor, _, last_run_id, _ = lake.position()
        if cursor > through:
            break
        window_count = min(
            lake.settings.windows_per_pass, (through - cursor) // WINDOW + 1
        )
        starts = [cursor + i * WINDOW for i in range(window_count)]
        fully_fetched = fetch_due_windows(
            lake, [start for start in starts if start <= lake.settings.run_date]
        )
        attempts += _load_windows(
            lake, starts, last_run_id, after_stage, fully_fetched, stop_at_failure=True
        )
    return attempts


def backfill(
    lake: Lake, through: date = date.max, after_stage: StageHook = log_stage
) -> list[Attempt]:
    """Load each landed batch after the last loaded one, skipping gaps and failed windows.

    Batches recorded by an interrupted attempt are retried regardless of `through`. One pass runs
    even when there is nothing to load, which creates the tables of an empty lake.
    """
    _, last_loaded, last_run_id, interrupted = lake.position()
    landed = [
        batch
        for batch in batch_dates(lake.landed("feed_responses"))
        if batch <= through
    ]
    starts = sorted(
        batch for batch in {*landed, *interrupted} if batch > (last_loaded or date.min)
    )
    pass_size = lake.settings.windows_per_pass
    attempts = []
    for offset in range(0, len(starts) or 1, pass_size):
        attempts += _load_windows(
            lake, starts[offset : offset + pass_size], last_run_id + offset, after_stage
        )
    return attempts


def weekly_elt_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap from the stored tables, load the window at their cursor, and return the mart."""
    lake = create_scratch_lake(spark, data_dir, "weekly-run")
    adopt(lake, data_dir)
    load_next_window(lake)
    return lake.mart.read()


def catch_up_from_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap from the stored tables, catch up, and return the logged result of each attempt."""
    lake = create_scratch_lake(spark, data_dir, "catch-up")
    adopt(lake, data_dir)
    run_ids = [attempt.run_id for attempt in catch_up(lake)]
    finished_runs = lake.run_log.read().filter(
        col("run_id").isin(run_ids) & col("status").isNotNull()
    )
    return finished_runs.select(
        "start_date",
        "end_date",
        "status",
        "fetched",
        "inserted",
        "upserted",
        "new_asteroids",
    )


def backfill_all_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed batches into an empty lake and return the mart."""
    lake = create_scratch_lake(spark, data_dir, "backfill")
    backfill(lake)
    return lake.mart.read()


def live_elt_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both days of the recorded service end to end, and return the attempted windows.

    The second run reopens the lake and resumes any pagination that failed on the first day.
    """
    initial_lake = create_replay_lake(spark, data_dir, "live-run")
    adopt(initial_lake, data_dir)
    rows, mart_files = [], set()
    for run_date in RECORDED_ON:
        lake = Lake(spark, replace(initial_lake.settings, run_date=run_date))
        if attempts := catch_up(lake, through=run_date):
            new_files = set(list_input_files(lake.mart.read())) - mart_files
            gold_counts = _count_gold_rows(
                lake, attempts, lake.mart.read_files(sorted(new_files))
            )
            rows += [
                (run_date, a.start_date, a.end_date, a.status)
                + (a.pages, a.inserted, a.upserted, gold_counts[a.batch_date])
                for a in attempts
            ]
            mart_files |= new_files
    schema = """run_date date, start_date date, end_date date, status string,
        pages bigint, inserted bigint, upserted bigint, gold_rows bigint"""
    return create_local_df(spark, rows, schema)


class _FeedSummary(NamedTuple):
    """The number of valid approaches in a batch and the hashes of their week partitions."""

    approaches: int = 0
    weeks: Sequence[int] = ()


def _load_windows(
    lake: Lake,
    starts: Sequence[date],
    last_run_id: int,
    after_stage: StageHook,
    whole: Sequence[date] = (),
    stop_at_failure: bool = False,
) -> list[Attempt]:
    """Run the given windows through bronze, silver and gold in a single pass.

    A window fails, and none of its data is loaded, if its fetch is missing a page. A window with
    no valid feed response also fails, unless `whole` lists it as fully fetched.
    """
    progress = get_fetch_progress(lake, starts)
    readable = [
        start for start in starts if start not in progress or progress[start].is_whole
    ]
    with cached(lake.feed(readable)) as decoded:
        summaries = dict.fromkeys(whole, _FeedSummary()) | _summarise(decoded)
        first_failure = min(set(starts) - set(summaries), default=date.max)
        attempted = (
            [start for start in starts if start <= first_failure]
            if stop_at_failure
            else starts
        )
        attempts = lake.run_log.begin(attempted, last_run_id)
        batches = [
            attempt.batch_date
            for attempt in attempts
            if attempt.batch_date in summaries
        ]
        week_filter = in_partitions(
            CALENDAR_COLUMNS,
            (week for batch in batches for week in summaries[batch].weeks),
        )
        with cached(lake.lookups(attempted)) as lookups:
            bronze.run_stage(
                lake,
                filter_batches(decoded, attempted),
                lookups,
                attempted,
                week_filter,
            )
    after_stage("bronze")
    counts = silver.run_stage(lake, batches, week_filter)
    after_stage("silver")
    gold.run_stage(lake, batches, week_filter)
    after_stage("gold")

    def with_outcome(attempt: Attempt) -> Attempt:
        batch = attempt.batch_date
        if batch in progress:
            attempt = attempt._replace(pages=progress[batch].pages)
        if batch not in batches:
            return attempt._replace(status=FAILED)
        metrics = {"fetched": summaries[batch].approaches, **counts[batch]._asdict()}
        return attempt._replace(status=COMPLETED, **metrics)

    return lake.run_log.finish([with_outcome(attempt) for attempt in attempts])


def _summarise(feed: DataFrame) -> dict[date, _FeedSummary]:
    """Summarise each batch with an accepted response, even an empty one, in one aggregation."""
    responses = accepted(feed).select(
        "response_id", BATCH, valid_approaches_in_document().alias("usable")
    )
    week_hashes = transform(
        col("usable")[EPOCH],
        lambda epoch: xxhash64(*calendar_parts(epoch_to_timestamp(epoch)).values()),
    )
    response_stats = responses.select(
        "response_id",
        BATCH,
        size("usable").alias("n"),
        array_distinct(week_hashes).alias("weeks"),
    )
    all_weeks = array_distinct(flatten(collect_set(sort_array("weeks"))))
    batch_stats = response_stats.distinct().groupBy(BATCH).agg(F.sum("n"), all_weeks)
    return {batch: _FeedSummary(*summary) for batch, *summary in batch_stats.collect()}


def _count_gold_rows(
    lake: Lake, attempts: Sequence[Attempt], new_rows: DataFrame
) -> dict[date, int]:
    """Count the mart rows just added by these attempts (`new_rows`) per source batch."""
    batches = [
        attempt.batch_date for attempt in attempts if attempt.status == COMPLETED
    ]
    facts = silver.read_new_facts(
        lake, batches, build_partition_filter(new_rows, CALENDAR_COLUMNS)
    )
    outcomes = gold.classify_fact_outcomes(
        facts, silver.read_asteroids_as_of(lake, batches), new_rows
    )
    return silver.count_rows_per_batch(outcomes.filter(col("outcome") == "added"))
