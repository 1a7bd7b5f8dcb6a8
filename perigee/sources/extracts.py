"""The input extracts and their declared schemas.

An extract is `<data_dir>/<name>.parquet`, either a single file or a directory. Rows that share a
`response_id`, `record_id`, `run_id` or `exchange_id` are duplicates caused by redelivery.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from perigee.sources.files import FileSystem, read_parquet_files

# Snapshot date of the extracts. Jobs that read them use it as their run date.
EXTRACTED_ON = date(2024, 12, 30)

# Process a backlog in micro-batches of about a terabyte, so an interruption loses little work.
FILES_PER_TRIGGER = 10_000

# Ids and numbers are declared as strings because the API sends them both quoted and unquoted.
APPROACH_FIELDS = """
    close_approach_date string,
    epoch_date_close_approach bigint,
    relative_velocity struct<kilometers_per_second string, kilometers_per_hour string>,
    miss_distance struct<lunar string, kilometers string>,
    orbiting_body string"""

DESCRIPTION_FIELDS = """
    neo_reference_id string,
    name string,
    catalog_url string,
    is_potentially_hazardous_asteroid boolean,
    absolute_magnitude_h double,
    estimated_diameter struct<
        kilometers struct<estimated_diameter_min double, estimated_diameter_max double>,
        meters struct<estimated_diameter_min double, estimated_diameter_max double>>"""

_HISTORY_FIELD = """
    close_approach_data array<struct<
        epoch_date_close_approach bigint,
        relative_velocity struct<kilometers_per_hour string>,
        miss_distance struct<kilometers string>,
        orbiting_body string>>"""

RESPONSE_FIELDS = """
    fetched_at timestamp_ntz, request_url string, status int, content_type string, body string"""

SCHEMAS = {
    "feed_responses": f"response_id bigint, extraction_date date, {RESPONSE_FIELDS}",
    "lookup_responses": f"""
        response_id bigint, extraction_date date, requested_id string, {RESPONSE_FIELDS}""",
    "approach_records": f"""
        record_id bigint, extraction_date date, neo_reference_id string, {APPROACH_FIELDS}""",
    "asteroid_records": f"""
        record_id bigint, extraction_date date, {DESCRIPTION_FIELDS}, {_HISTORY_FIELD}""",
    "stored_approaches": """
        neo_reference_id bigint, relative_velocity double, miss_distance double,
        approach_datetime timestamp_ntz, extraction_date date""",
    "stored_asteroids": """
        neo_reference_id bigint, name string, catalog_url string,
        is_potentially_hazardous_asteroid boolean, absolute_magnitude_h float,
        estimated_diameter_min float, estimated_diameter_max float, approaches_to_earth smallint""",
    "run_log": """
        run_id bigint, table_name string, start_date date, end_date date,
        started_at timestamp_ntz, finished_at timestamp_ntz, status string""",
    "sky_sectors": "sector_id bigint, label string",
    "http_exchanges": """
        exchange_id bigint, url string, answered_at timestamp_ntz, status int, content_type string,
        link string, retry_after string, body string""",
}


def extract_path(folder: str, name: str) -> str:
    """Return the path of an extract."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an extract with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(extract_path(folder, name))


def read_extract_files(
    spark: SparkSession, folder: str, name: str, uris: list[str]
) -> DataFrame:
    """Read the given files of an extract, including their partition columns."""
    path = extract_path(folder, name)
    reader = spark.read.schema(SCHEMAS[name])
    is_folder = FileSystem(spark, path).is_folder(path)
    return read_parquet_files(
        reader.option("basePath", path) if is_folder else reader, uris
    )


def stream_extract(
    spark: SparkSession,
    folder: str,
    name: str,
    files_per_trigger: int | None = FILES_PER_TRIGGER,
) -> DataFrame:
    """Read an extract's existing and newly arriving files as a stream.

    Files beyond `files_per_trigger` are deferred to the next trigger. None disables the limit.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = extract_path(folder, name)
    # The streaming file source rejects a path to a single file, but accepts a glob matching it.
    is_folder = FileSystem(spark, path).is_folder(path)
    return reader.parquet(path if is_folder else extract_path(folder, f"{{{name}}}"))
