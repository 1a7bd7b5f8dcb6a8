"""Bulk-refresh the asteroid dimension from the paginated catalogue API, without per-ID lookups."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from perigee.columns import ARRIVAL
from perigee.operators.batches import filter_batches
from perigee.operators.merge import upsert
from perigee.plans import silver
from perigee.plans.lake import ASTEROID_MATCH, Lake, create_replay_lake
from perigee.plans.quarantine import rejected_catalogue, write_quarantine
from perigee.session import cached, run_concurrently
from perigee.sources.fetch import CATALOGUE
from perigee.sources.responses import extract_catalogue_descriptions, decode_catalogue

logger = logging.getLogger(__name__)


def load_catalogue(lake: Lake) -> DataFrame:
    """Fetch the catalogue, upsert it into silver, and return the sectors whose pagination failed.

    Pages fetched before a failure are still loaded, and a rerun on the same date resumes from the
    failed page. Entries are deduplicated by ID, keeping the last by sector, page and position.
    Asteroids missing from the catalogue are retained.
    """
    fetcher = lake.fetcher
    batches = [lake.settings.run_date]
    if fetcher is None:
        raise ValueError("The settings name no service to fetch the catalogue from")
    if not fetcher.catalogue():
        logger.warning(
            "Some chains of the catalogue broke, so it is loaded only in part"
        )

    responses_df = filter_batches(fetcher.landed(CATALOGUE), batches)
    with cached(decode_catalogue(responses_df, lake.settings.bodies)) as pages_df:
        entries_df = extract_catalogue_descriptions(pages_df)
        cleaned_df = silver.clean_descriptions(
            entries_df, lake.manifest, lake.settings.bodies
        )
        run_concurrently(
            lake.spark,
            lambda: upsert(
                lake.silver_asteroids, cleaned_df, ASTEROID_MATCH, order_by=ARRIVAL
            ),
            lambda: write_quarantine(
                lake, rejected_catalogue(pages_df), batches=batches
            ),
        )
    failed_sectors_df = fetcher.chains(CATALOGUE, batches).dropna(subset="resume_at")
    return failed_sectors_df.select(
        "sector_id", "pages", col("resume_at").alias("failed_page")
    )


def catalog_browse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the recorded catalogue into the existing dimension and return the full table."""
    lake = create_replay_lake(spark, data_dir, "catalogue")
    silver.bootstrap_asteroids(lake, data_dir)
    load_catalogue(lake)
    return lake.silver_asteroids.read()
