"""Examples of deriving columns from timestamps, diameters, aggregates and joins."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from perigee.columns import (
    APPROACH_KEY_COLUMNS,
    BATCH,
    DATE,
    DIAMETER,
    DIAMETER_MAX,
    DIAMETER_MIN,
    DISTANCE,
    HAZARDOUS,
    ID,
    INSTANT,
    MAGNITUDE,
)
from perigee.functions.instants import (
    date_of,
    epoch_to_timestamp,
    time_of_day,
    week_of_month,
    year_month,
)
from perigee.functions.measures import albedo, range_midpoint
from perigee.operators.batches import with_batch_date
from perigee.operators.grouping import count_per_group
from perigee.operators.joins import inner_join
from perigee.sources.extracts import EXTRACTED_ON, read_extract
from perigee.sources.records import EPOCH


def record_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each approach record's epoch milliseconds to a UTC timestamp."""
    records_df = read_extract(spark, data_dir, "approach_records")
    return records_df.select(
        "record_id", EPOCH, epoch_to_timestamp(EPOCH).alias(INSTANT)
    )


def restamped_records(
    spark: SparkSession, data_dir: str, batch_date: date = EXTRACTED_ON
) -> DataFrame:
    """Assign one batch date to all approach records, keeping the original as `delivered_on`."""
    records_df = read_extract(spark, data_dir, "approach_records").select(
        "record_id", ID, BATCH
    )
    return with_batch_date(
        records_df.withColumnRenamed(BATCH, "delivered_on"), batch_date
    )


def approach_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year and month of each stored approach."""
    return _read_stored_keys(spark, data_dir).withColumns(year_month(INSTANT))


def approach_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week of the month for each stored approach."""
    return _read_stored_keys(spark, data_dir).withColumn("week", week_of_month(INSTANT))


def approach_dates_and_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each stored approach timestamp into date and time columns."""
    datetime_columns = {DATE: date_of(INSTANT), "approach_time": time_of_day(INSTANT)}
    return _read_stored_keys(spark, data_dir).withColumns(datetime_columns)


def approaches_with_daily_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored approach with the number of approaches on the same date."""
    approaches_df = _read_stored_keys(spark, data_dir).withColumn(
        DATE, date_of(INSTANT)
    )
    return count_per_group(approaches_df, [DATE], ID, "count_per_date")


def mean_diameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the midpoint of each stored asteroid's diameter range."""
    asteroids_df = read_extract(spark, data_dir, "stored_asteroids")
    return asteroids_df.select(
        ID, range_midpoint(DIAMETER_MIN, DIAMETER_MAX).alias(DIAMETER)
    )


def asteroid_albedos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the albedo (fraction of light reflected) of each stored asteroid."""
    albedo_col = albedo(range_midpoint(DIAMETER_MIN, DIAMETER_MAX), MAGNITUDE)
    return read_extract(spark, data_dir, "stored_asteroids").select(
        ID, albedo_col.alias("albedo")
    )


def named_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the stored approaches to asteroids to add names and hazard flags."""
    asteroids_df = read_extract(spark, data_dir, "stored_asteroids")
    facts_df = read_extract(spark, data_dir, "stored_approaches")
    return inner_join(
        asteroids_df, facts_df, ID, select=[ID, "name", HAZARDOUS, INSTANT, DISTANCE]
    )


def _read_stored_keys(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return read_extract(spark, extracts_dir, "stored_approaches").select(
        *APPROACH_KEY_COLUMNS
    )
