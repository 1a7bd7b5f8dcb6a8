"""Validation and arrival ordering of raw approach and asteroid records.

Records have the same schema whether they were parsed from responses or read from an extract.
Both carry an `arrival` struct, the sort key that defines "first" and "last" across the library.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct

from perigee.columns import ARRIVAL, BATCH, DISTANCE, ID, INSTANT, VELOCITY
from perigee.functions.arrays import count_where
from perigee.functions.instants import epoch_to_timestamp
from perigee.functions.text import is_valid_id, try_parse_id, try_parse_number
from perigee.sources.extracts import read_extract

EPOCH = "epoch_date_close_approach"
HISTORY = "close_approach_data"
EARTH = "Earth"


def with_arrival_order(records: DataFrame) -> DataFrame:
    """Add the `arrival` sort key, which orders extract records by batch, then by record id."""
    return records.withColumn(ARRIVAL, struct(BATCH, "record_id"))


def read_records(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `approach_records` or `asteroid_records` and add the `arrival` column."""
    return with_arrival_order(read_extract(spark, folder, name))


def is_valid_approach(raw_id: Column | str = ID, epoch: Column | str = EPOCH) -> Column:
    """Check that an approach has a complete composite key: a parseable id and a non-null epoch."""
    return isnotnull(epoch) & is_valid_id(raw_id)


def filter_valid_approaches(records: DataFrame) -> DataFrame:
    """Keep approaches with a valid key, parse the id as an integer and add the timestamp."""
    key_columns = {ID: try_parse_id(ID), INSTANT: epoch_to_timestamp(EPOCH)}
    return records.filter(is_valid_approach()).withColumns(key_columns)


def with_measures(approaches: DataFrame) -> DataFrame:
    """Replace the nested velocity and distance with numbers in km/h and km; null if unparseable."""
    return approaches.withColumns(
        {
            VELOCITY: try_parse_number(f"{VELOCITY}.kilometers_per_hour"),
            DISTANCE: try_parse_number(f"{DISTANCE}.kilometers"),
        }
    )


def read_incoming_approaches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid rows of `approach_records`, with typed keys and measures."""
    return with_measures(
        filter_valid_approaches(read_records(spark, folder, "approach_records"))
    )


def is_valid_description(
    raw_id: Column | str = ID, history: Column | str = HISTORY
) -> Column:
    """Check that an asteroid record has a parseable id and a non-null (possibly empty) history."""
    return isnotnull(history) & is_valid_id(raw_id)


def filter_valid_descriptions(records: DataFrame) -> DataFrame:
    """Keep valid asteroid records and parse the id as an integer."""
    return records.filter(is_valid_description()).withColumn(ID, try_parse_id(ID))


def read_incoming_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid rows of `asteroid_records`."""
    return filter_valid_descriptions(read_records(spark, folder, "asteroid_records"))


def earth_approach_count() -> Column:
    """Count the Earth approaches in a record's full history, both past and predicted."""
    return count_where(f"{HISTORY}.orbiting_body", lambda body: body == EARTH).cast(
        "smallint"
    )
