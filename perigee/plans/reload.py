"""Reload a range of past windows to fill gaps left by skipped or partial batches.

A reload is insert-only. Existing facts and mart rows are preserved, stored asteroids take
precedence over any description in the range, and the cursor does not move.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from perigee.columns import ARRIVAL, BATCH, DISTANCE, ID, INSTANT, MAGNITUDE, VELOCITY
from perigee.operators.batches import batch_dates, filter_batches
from perigee.operators.grouping import last_per_key
from perigee.operators.merge import insert_new, find_unmatched
from perigee.plans import bronze, gold, quarantine, silver
from perigee.plans.extraction import (
    get_due_windows,
    fetch_due_windows,
    get_fetch_progress,
)
from perigee.plans.lake import APPROACH_MATCH, ASTEROID_MATCH, Lake, create_scratch_lake
from perigee.plans.runlog import COMPLETED, FAILED, LOADED_AHEAD, Attempt
from perigee.session import cached, run_concurrently, staged
from perigee.sources.records import read_records
from perigee.sources.responses import (
    accepted,
    extract_feed_approaches,
    extract_lookup_descriptions,
)


def reload_windows(lake: Lake, first_batch: date, last_batch: date) -> list[Attempt]:
    """Reload the responses from `first_batch` through `last_batch`, inclusive.

    If a service is configured, missing data for the weekly windows from `first_batch` is fetched
    first. A window fails if it has a missing page or no valid feed response.
    """
    for start in get_due_windows(first_batch, last_batch):
        fetch_due_windows(lake, [start])
    landed_batches = batch_dates(
        lake.landed("feed_responses").filter(
            col(BATCH).between(first_batch, last_batch)
        )
    )
    chunk_size = lake.settings.windows_per_pass
    attempts = []
    for batches in (
        landed_batches[i : i + chunk_size]
        for i in range(0, len(landed_batches), chunk_size)
    ):
        incomplete = {
            start
            for start, progress in get_fetch_progress(lake, batches).items()
            if not progress.is_whole
        }
        with cached(lake.feed(batches)) as feed, cached(
            lake.lookups(batches)
        ) as lookups:
            rejected = quarantine.rejected_responses(lookups, "lookup")
            quarantine.write_quarantine(
                lake, quarantine.rejected_feed(feed), rejected, batches=batches
            )
            valid_batches = sorted(set(batch_dates(accepted(feed))) - incomplete)
            records = extract_feed_approaches(feed), extract_lookup_descriptions(
                lookups
            )
            attempts += _reload(lake, *records, batches, valid_batches)[0]
    return attempts


def reload_records(lake: Lake, first_batch: date, last_batch: date) -> DataFrame:
    """Reload the decoded records from `first_batch` through `last_batch`, inclusive.

    Returns the facts that these batches added to silver, labelled by `gold.classify_fact_outcomes`.
    """
    in_range = col(BATCH).between(first_batch, last_batch)
    approaches, descriptions = (
        read_records(lake.spark, lake.settings.landing, name).filter(in_range)
        for name in ("approach_records", "asteroid_records")
    )
    batches = batch_dates(approaches.select(BATCH).union(descriptions.select(BATCH)))
    rejected = (
        quarantine.rejected_approach_records(approaches),
        quarantine.rejected_asteroid_records(descriptions),
    )
    quarantine.write_quarantine(lake, *rejected, batches=batches)
    return _reload(lake, approaches, descriptions, batches, batches)[1]


def reload_date_range(
    spark: SparkSession,
    data_dir: str,
    first_batch: date = date(2024, 12, 2),
    last_batch: date = date(2024, 12, 23),
) -> DataFrame:
    """Reload past batches of records into the stored tables and return each new fact's outcome."""
    lake = create_scratch_lake(spark, data_dir, "reload")
    gold.bootstrap_silver_and_mart(lake, data_dir)
    outcomes = reload_records(lake, first_batch, last_batch)
    return outcomes.select(
        ID, INSTANT, BATCH, VELOCITY, DISTANCE, "name", MAGNITUDE, "outcome"
    )


def _reload(
    lake: Lake,
    approaches: DataFrame,
    descriptions: DataFrame,
    attempted_batches: list[date],
    batches: list[date],
) -> tuple[list[Attempt], DataFrame]:
    """Log all `attempted_batches` and load the raw records of `batches` through every stage."""
    position = lake.position()
    bodies = lake.settings.bodies
    attempts = lake.run_log.begin(attempted_batches, position.last_run_id)
    approaches = filter_batches(approaches, batches)
    week_filter = bronze.build_week_filter(approaches)

    cleaned = silver.clean_descriptions(descriptions, lake.manifest, bodies)
    batch_descriptions = filter_batches(
        cleaned.withColumn(BATCH, col(ARRIVAL)[BATCH]), batches
    )
    new_descriptions = last_per_key(batch_descriptions, [ID, BATCH], ARRIVAL).drop(
        ARRIVAL
    )
    if lake.silver_asteroids.exists():
        new_descriptions = find_unmatched(
            new_descriptions, lake.silver_asteroids.read(), ASTEROID_MATCH
        )
    with staged(bronze.flatten_approaches(approaches, bodies)) as flattened:
        *_, new_asteroid_counts = run_concurrently(
            lake.spark,
            lambda: insert_new(
                lake.bronze_approaches, flattened, APPROACH_MATCH, week_filter
            ),
            lambda: silver.load_approaches(lake, flattened, week_filter),
            lambda: silver.load_dimension(lake, new_descriptions, flattened, batches),
        )

    facts = silver.read_new_facts(lake, batches, week_filter)
    asteroids = silver.read_asteroids_as_of(lake, batches)
    new_mart_rows = lake.mart.read_files(
        gold.load_batches(lake, facts, asteroids, batches, week_filter)
    )
    inserted_counts = silver.count_rows_per_batch(facts)

    def with_outcome(attempt: Attempt) -> Attempt:
        batch = attempt.batch_date
        if batch not in batches:
            return attempt._replace(status=FAILED)
        return attempt._replace(
            status=(
                COMPLETED
                if attempt.end_date <= position.completed_until
                else LOADED_AHEAD
            ),
            inserted=inserted_counts[batch],
            new_asteroids=new_asteroid_counts[batch],
        )

    finished_attempts = lake.run_log.finish(
        [with_outcome(attempt) for attempt in attempts]
    )
    return finished_attempts, gold.classify_fact_outcomes(
        facts, asteroids, new_mart_rows
    )
