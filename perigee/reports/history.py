"""Reports on asteroid data that the dimension omits: approach histories and earlier versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_size,
    col,
    count,
    countDistinct,
    transform,
    unix_date,
)

from perigee.columns import (
    ARRIVAL,
    BATCH,
    CALENDAR_COLUMNS,
    DIAMETER_MAX,
    DIAMETER_MIN,
    DISTANCE,
    HAZARDOUS,
    ID,
    INSTANT,
    MAGNITUDE,
    VELOCITY,
)
from perigee.functions.instants import calendar_parts, epoch_to_timestamp
from perigee.functions.text import try_parse_number
from perigee.operators.changes import build_scd2_versions
from perigee.operators.grouping import last_per_key
from perigee.operators.joins import join_aggregate, versions_as_of
from perigee.operators.nested import explode_records
from perigee.sources.records import (
    EARTH,
    EPOCH,
    HISTORY,
    read_incoming_approaches,
    read_incoming_descriptions,
    with_measures,
)

_MILLIS_PER_DAY = 86_400_000
_VERSIONED_COLUMNS = ("name", HAZARDOUS, MAGNITUDE, DIAMETER_MIN, DIAMETER_MAX)


def get_latest_histories(descriptions: DataFrame) -> DataFrame:
    """Return the approach history and batch from each asteroid's latest record."""
    return last_per_key(descriptions.select(ID, BATCH, HISTORY, ARRIVAL), [ID], ARRIVAL)


def explode_history_entries(descriptions: DataFrame) -> DataFrame:
    """Explode the latest histories into a typed row per past or predicted approach to any body."""
    entries = explode_records(
        get_latest_histories(descriptions), HISTORY, [ID], "entry_position"
    )
    return (
        with_measures(entries)
        .withColumn(INSTANT, epoch_to_timestamp(EPOCH))
        .withColumns(calendar_parts(INSTANT))
        .select(
            ID,
            "entry_position",
            INSTANT,
            *CALENDAR_COLUMNS,
            VELOCITY,
            DISTANCE,
            "orbiting_body",
        )
    )


def count_by_body(entries: DataFrame) -> DataFrame:
    """Count history entries per orbiting body and decade. Body names are not normalised."""
    decade = (col("year") - col("year") % 10).cast("int").alias("decade")
    return (
        entries.dropna(subset=[INSTANT, "orbiting_body"])
        .groupBy("orbiting_body", decade)
        .agg(
            count("*").alias("approaches"),
            countDistinct(ID).alias("asteroids"),
            F.min(DISTANCE).alias("closest_distance"),
        )
    )


def find_adjacent_earth_approaches(descriptions: DataFrame) -> DataFrame:
    """Find each asteroid's previous and next Earth approach as of its latest record's date."""
    cutoff_ms = unix_date(BATCH).cast("bigint") * _MILLIS_PER_DAY
    earth_approaches = F.filter(HISTORY, lambda entry: entry["orbiting_body"] == EARTH)
    split_histories = get_latest_histories(descriptions).select(
        ID,
        BATCH,
        F.filter(earth_approaches, lambda entry: entry[EPOCH] < cutoff_ms).alias(
            "past"
        ),
        F.filter(earth_approaches, lambda entry: entry[EPOCH] >= cutoff_ms).alias(
            "coming"
        ),
    )
    next_entries = F.filter("coming", lambda entry: entry[EPOCH] == col("next_epoch"))
    distances = transform(
        next_entries, lambda entry: try_parse_number(entry[DISTANCE]["kilometers"])
    )
    return split_histories.withColumn(
        "next_epoch", array_min(f"coming.{EPOCH}")
    ).select(
        ID,
        col(BATCH).alias("as_of"),
        epoch_to_timestamp(array_max(f"past.{EPOCH}")).alias("previous_approach"),
        epoch_to_timestamp("next_epoch").alias("next_approach"),
        array_min(distances).alias("next_distance"),
        array_size(array_distinct(f"coming.{EPOCH}")).alias("upcoming"),
    )


def build_description_versions(descriptions: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each asteroid from its latest record in each batch."""
    flattened = descriptions.select("*", "estimated_diameter.kilometers.*")
    snapshots = last_per_key(
        flattened.select(ID, BATCH, *_VERSIONED_COLUMNS, ARRIVAL), [ID, BATCH], ARRIVAL
    )
    return build_scd2_versions(snapshots, ID, BATCH, _VERSIONED_COLUMNS)


def join_descriptions_as_of_batch(
    approaches: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Join each approach record to its asteroid's description as of the record's batch."""
    attributes = ["name", MAGNITUDE, HAZARDOUS]
    snapshots = last_per_key(
        descriptions.select(ID, BATCH, *attributes, ARRIVAL), [ID, BATCH], ARRIVAL
    )
    effective_versions = versions_as_of(approaches, snapshots.drop(ARRIVAL), ID, BATCH)
    records = approaches.select("record_id", ID, INSTANT, BATCH).distinct()
    return join_aggregate(records, effective_versions, [ID, BATCH]).select(
        "record_id", ID, INSTANT, col("version_date").alias("described_on"), *attributes
    )


def explode_approach_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the history arrays, which the load only counts, into a table of approaches."""
    return explode_history_entries(read_incoming_descriptions(spark, data_dir))


def history_by_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the asteroid records' past and predicted approaches per body and decade."""
    return count_by_body(
        explode_history_entries(read_incoming_descriptions(spark, data_dir))
    )


def next_earth_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each recorded asteroid's previous and next approach to Earth."""
    return find_adjacent_earth_approaches(read_incoming_descriptions(spark, data_dir))


def asteroid_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of the values that the dimension upsert overwrites."""
    return build_description_versions(read_incoming_descriptions(spark, data_dir))


def point_in_time_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming approach with only the asteroid attributes known as of its batch."""
    descriptions = read_incoming_descriptions(spark, data_dir)
    return join_descriptions_as_of_batch(
        read_incoming_approaches(spark, data_dir), descriptions
    )
