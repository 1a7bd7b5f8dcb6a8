"""Schema evolution: add source fields to a dimension using only settings and the manifest."""

from dataclasses import replace
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from perigee.columns import ARRIVAL, BATCH
from perigee.manifest import ASTEROIDS
from perigee.operators.conform import clean_table
from perigee.operators.merge import upsert
from perigee.plans import bronze, silver
from perigee.plans.lake import ASTEROID_MATCH, Lake, create_scratch_lake
from perigee.plans.quarantine import rejected_responses, write_quarantine
from perigee.session import cached, run_concurrently
from perigee.sources.fields import BodyFormat
from perigee.sources.responses import decode_lookups, extract_lookup_descriptions

# Source fields that `orbit_manifest.toml` maps to columns.
ORBIT_BODY_FORMAT = BodyFormat(
    asteroid_fields={"orbit.family.code": "string", "orbit.uncertainty": "identifier"}
)


def backfill_descriptions(lake: Lake) -> None:
    """Backfill bronze and silver from each asteroid's latest valid lookup in the landing zone.

    The weekly load populates new columns only for the asteroids it looks up. This covers every
    asteroid ever looked up, without API requests. The new columns stay null for the rest.
    """
    body_format = lake.settings.bodies
    with cached(
        decode_lookups(lake.landed("lookup_responses"), body_format)
    ) as lookups_df:
        flattened_df = bronze.flatten_descriptions(
            extract_lookup_descriptions(lookups_df), body_format
        ).drop(BATCH)
        run_concurrently(
            lake.spark,
            lambda: upsert(
                lake.bronze_asteroids, flattened_df, ASTEROID_MATCH, order_by=ARRIVAL
            ),
            lambda: write_quarantine(lake, rejected_responses(lookups_df, "lookup")),
        )
    cleaned_df = clean_table(lake.bronze_asteroids.read(), lake.manifest[ASTEROIDS])
    upsert(lake.silver_asteroids, cleaned_df, ASTEROID_MATCH)


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a diameter in metres and two orbit columns to the existing dimension and return it."""
    original_lake = create_scratch_lake(spark, data_dir, "schema-evolution")
    silver.bootstrap_asteroids(original_lake, data_dir)
    with resources.as_file(
        resources.files(__package__) / "orbit_manifest.toml"
    ) as manifest_path:
        lake = Lake(
            spark,
            replace(
                original_lake.settings,
                bodies=ORBIT_BODY_FORMAT,
                manifest=str(manifest_path),
            ),
        )
    backfill_descriptions(lake)
    return lake.silver_asteroids.read()
