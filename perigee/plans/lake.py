"""Lake table definitions: storage paths, partitioning, clustering and merge keys."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from perigee.columns import APPROACH_KEY_COLUMNS, BATCH, CALENDAR_COLUMNS, DATE, ID
from perigee.config import Settings
from perigee.manifest import APPROACHES, ASTEROIDS, MART, load_manifest
from perigee.operators.batches import filter_batches
from perigee.operators.merge import KeyMatch
from perigee.plans.runlog import LoadPosition, RunLog
from perigee.session import scratch_folder
from perigee.sources.extracts import EXTRACTED_ON, read_extract
from perigee.sources.fetch import FEED, LOOKUPS, Fetcher
from perigee.sources.recording import RECORDED_ON, recorded_service
from perigee.sources.responses import decode_feed, decode_lookups
from perigee.sources.table import Table

ASTEROID_MATCH = KeyMatch([ID])
APPROACH_MATCH = KeyMatch(APPROACH_KEY_COLUMNS, same_partition=True)
ASTEROID_DATE_MATCH = KeyMatch([ID, DATE], same_partition=True)
ASTEROID_BATCH_MATCH = KeyMatch([ID, BATCH], same_partition=True)


class Lake:
    """Handles to all tables in a lake. The object is stateless: all state is kept in storage."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.manifest = load_manifest(settings.manifest)
        bronze, silver = settings.bronze, settings.silver
        # Allow schema evolution so tables pick up columns added to the settings or the manifest.
        table = partial(Table, spark, may_widen=True)

        self.bronze_approaches = table(
            f"{bronze}/{APPROACHES}", CALENDAR_COLUMNS, [BATCH]
        )
        self.bronze_asteroids = table(f"{bronze}/{ASTEROIDS}", cluster_by=[ID])
        self.silver_approaches = table(
            f"{silver}/{APPROACHES}", CALENDAR_COLUMNS, [BATCH]
        )
        self.silver_asteroids = table(f"{silver}/{ASTEROIDS}", cluster_by=[ID])
        self.mart = table(f"{settings.gold}/{MART}", CALENDAR_COLUMNS)

        # Latest description per asteroid and batch, so silver need not reread every description.
        self.bronze_lookups = table(f"{bronze}/asteroid_lookups", [BATCH])
        # Per-batch snapshots of the dimension. Written only when batches are loaded together.
        self.silver_snapshots = table(f"{silver}/asteroid_snapshots", [BATCH])
        self.quarantine = table(f"{bronze}/quarantine", [BATCH])
        # The facts retained when duplicate keys were removed.
        self.repairs = table(f"{settings.control}/repairs")
        self.run_log = RunLog(table(f"{settings.control}/run_log"))

        self.fetcher = settings.service and Fetcher(
            spark,
            settings.service,
            settings.landing,
            settings.run_date,
            settings.bodies,
        )

    def position(self) -> LoadPosition:
        """Return the current load position from the run log."""
        return self.run_log.position(
            self.settings.first_window or self.settings.run_date
        )

    def landed(self, name: str) -> DataFrame:
        """Read a raw extract from the landing folder. Empty if it has not been fetched yet."""
        if (
            self.fetcher
            and name in (FEED, LOOKUPS)
            and not self.fetcher.table(name).exists()
        ):
            return self.fetcher.landed(name)
        return read_extract(self.spark, self.settings.landing, name)

    def feed(self, batches: list[date]) -> DataFrame:
        """Read and decode the landed feed responses for the given batches."""
        return decode_feed(
            filter_batches(self.landed(FEED), batches), self.settings.bodies
        )

    def lookups(self, batches: list[date]) -> DataFrame:
        """Read and decode the landed lookup responses for the given batches."""
        return decode_lookups(
            filter_batches(self.landed(LOOKUPS), batches), self.settings.bodies
        )


def create_scratch_lake(spark: SparkSession, landing_dir: str, purpose: str) -> Lake:
    """Create an empty lake in the shared scratch folder that reads extracts from `landing_dir`."""
    return Lake(
        spark, Settings.under(scratch_folder(spark, purpose), landing_dir, EXTRACTED_ON)
    )


def create_replay_lake(spark: SparkSession, data_dir: str, purpose: str) -> Lake:
    """Create a scratch lake that replays recorded API responses as of the first recording date."""
    root = scratch_folder(spark, purpose)
    options = {"first_window": EXTRACTED_ON, "service": recorded_service(data_dir)}
    return Lake(
        spark, Settings.under(root, f"{root}/landing", RECORDED_ON[0], **options)
    )
