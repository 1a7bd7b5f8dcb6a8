"""Jobs that write an extract with a given schema or storage layout and read it back."""

from datetime import date
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_extract

from perigee.columns import (
    BATCH,
    CALENDAR_COLUMNS,
    DISTANCE,
    ID,
    INSTANT,
    MAGNITUDE,
    VELOCITY,
)
from perigee.functions.instants import year_month
from perigee.operators.batches import batch_dates, filter_batches
from perigee.operators.conform import keep_columns
from perigee.operators.layout import cluster_table
from perigee.operators.nested import flatten_structs
from perigee.plans.silver import read_stored_facts
from perigee.session import run_concurrently, scratch_folder
from perigee.sources.extracts import read_extract
from perigee.sources.table import SAVE_MODES, Table, TableExistsError

# `orbit_class` is exported only when the records include it.
EXPORTED_FIELDS = (
    "record_id",
    ID,
    "name",
    MAGNITUDE,
    "estimated_diameter",
    "orbit_class",
)

# With fewer files, the min/max ranges of both columns would be too wide for data skipping.
_CLUSTERED_FILES = 24


def flatten_asteroid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the asteroid records as a flat table and return it with `__` for dots in names."""
    table = Table(spark, scratch_folder(spark, "flat-asteroids"))
    records = read_extract(spark, data_dir, "asteroid_records")
    table.save(flatten_structs(keep_columns(records, EXPORTED_FIELDS)), arranged=True)
    flattened = table.read()
    return flattened.toDF(*(name.replace(".", "__") for name in flattened.columns))


def latest_batch_scan(
    spark: SparkSession, data_dir: str, batch: date | None = None
) -> DataFrame:
    """Write the facts partitioned by calendar week and read back one batch, by default the latest.

    Late-arriving rows land in old partitions, so partition pruning is not possible. Rows are
    sorted by batch within each file instead, so Parquet statistics can skip the other batches.
    """
    table = Table(
        spark,
        scratch_folder(spark, "latest-batch"),
        CALENDAR_COLUMNS,
        cluster_by=[BATCH],
    )
    facts = read_stored_facts(spark, data_dir)
    _, stored_batches = run_concurrently(
        spark, lambda: table.save(facts), lambda: batch_dates(facts)
    )
    return filter_batches(table.read(), [batch] if batch else stored_batches[-1:])


def zorder_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-order the stored facts by distance and velocity, and return rows with their file number."""
    table = Table(spark, scratch_folder(spark, "z-order"))
    table.save(read_extract(spark, data_dir, "stored_approaches"), arranged=True)
    cluster_table(table, [DISTANCE, VELOCITY], min_files=_CLUSTERED_FILES)
    file_number = regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    return table.read().withColumn("file_number", file_number)


def write_modes(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Check every save mode on the shared storage, with and without an existing table.

    Batches on or after `cutoff` are written both to a table of the older batches and to an empty
    location. Each case reports whether the write was rejected and what the table holds afterwards.
    """
    root = scratch_folder(spark, "write-modes")
    facts = read_extract(spark, data_dir, "stored_approaches").withColumns(
        year_month(INSTANT)
    )
    old_facts = facts.filter(col(BATCH) < cutoff)
    new_facts = facts.filter(col(BATCH) >= cutoff)

    def check_save_mode(mode: str, target_existed: bool) -> DataFrame:
        table = Table(
            spark, f"{root}/{mode}-{target_existed}", partition_by=["year", "month"]
        )
        if target_existed:
            table.save(old_facts)
        try:
            table.save(new_facts, mode)
            refused = False
        except TableExistsError:
            refused = True
        return table.read().agg(
            lit(mode).alias("mode"),
            lit(target_existed).alias("target_existed"),
            lit(refused).alias("refused"),
            count("*").alias("row_count"),
            F.min(BATCH).alias("first_batch"),
            F.max(BATCH).alias("last_batch"),
        )

    cases = [
        partial(check_save_mode, *case) for case in product(SAVE_MODES, (True, False))
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, *cases))
