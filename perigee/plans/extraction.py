"""Extraction step before bronze: fetch missing API responses for the due windows.

The API is rate limited, so valid responses that have already landed are never requested again.
This also means that a load rerun after an interruption sees the same feed as the first attempt.
"""

from collections.abc import Sequence
from datetime import date
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from perigee.columns import BATCH, ID
from perigee.functions.text import try_parse_id
from perigee.operators.batches import WINDOW, filter_batches, with_batch_date
from perigee.plans.bronze import get_feed_asteroid_ids
from perigee.plans.lake import Lake, create_replay_lake
from perigee.plans.quarantine import rejected_responses, write_quarantine
from perigee.plans.runlog import find_position
from perigee.sources.extracts import EXTRACTED_ON, read_extract
from perigee.sources.fetch import FEED, LOOKUPS
from perigee.sources.records import filter_valid_descriptions
from perigee.sources.responses import (
    decode_feed,
    decode_lookups,
    extract_lookup_descriptions,
)


class FetchProgress(NamedTuple):
    """Fetch progress of a window: the number of valid pages and whether the fetch is complete."""

    pages: int
    is_whole: bool


def get_due_windows(cursor: date, today: date) -> list[date]:
    """Return the window start dates from `cursor` through `today`, inclusive."""
    return [
        cursor + offset * WINDOW for offset in range((today - cursor) // WINDOW + 1)
    ]


def fetch_due_windows(lake: Lake, window_starts: Sequence[date]) -> list[date]:
    """Fetch windows in order until one has a missing page, and return the complete ones.

    Also fetches asteroid lookups for the complete windows. No-op if no service is configured.
    """
    fetcher = lake.fetcher
    bodies = lake.settings.bodies
    if fetcher is None:
        return []
    complete = list(takewhile(lambda start: fetcher.feed([start]), window_starts))
    if incomplete := window_starts[len(complete) :][:1]:
        failures = filter_batches(fetcher.landed(FEED), incomplete).filter(
            ~col("is_good")
        )
        write_quarantine(
            lake,
            rejected_responses(decode_feed(failures, bodies), "feed"),
            batches=incomplete,
        )
    if complete:
        feed_ids = get_feed_asteroid_ids(
            decode_feed(filter_batches(fetcher.landed(FEED), complete), bodies)
        )
        lookups = decode_lookups(filter_batches(fetcher.landed(LOOKUPS), complete))
        fetched_ids = (
            filter_valid_descriptions(extract_lookup_descriptions(lookups))
            .select(ID, BATCH)
            .distinct()
        )
        fetcher.lookups(feed_ids.join(fetched_ids, [ID, BATCH], "left_anti"))
    return complete


def get_fetch_progress(
    lake: Lake, window_starts: Sequence[date]
) -> dict[date, FetchProgress]:
    """Return the fetch progress of each given window that has been requested from the service."""
    if lake.fetcher is None:
        return {}
    page_chains = lake.fetcher.chains(FEED, list(window_starts))
    windows = page_chains.groupBy(BATCH).agg(F.sum("pages"), count("resume_at") == 0)
    return {start: FetchProgress(*progress) for start, *progress in windows.collect()}


def live_feed_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all sectors of all due windows in parallel and return the landed pages."""
    fetcher = create_replay_lake(spark, data_dir, "feed-fetch").fetcher
    cursor = find_position(
        read_extract(spark, data_dir, "run_log"), EXTRACTED_ON
    ).cursor
    fetcher.feed(get_due_windows(cursor, fetcher.run_date))
    pages = decode_feed(fetcher.landed(FEED))
    return pages.select(BATCH, "sector_id", "page", "request_url", "status", "reason")


def live_lookup_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each distinct id in the approach records once and return the landed responses."""
    fetcher = create_replay_lake(spark, data_dir, "lookup-fetch").fetcher
    ids = read_extract(spark, data_dir, "approach_records").select(
        try_parse_id(ID).alias(ID)
    )
    responses = decode_lookups(
        fetcher.lookups(with_batch_date(ids.dropna(), fetcher.run_date))
    )
    return responses.select("requested_id", "request_url", "status", "reason")
