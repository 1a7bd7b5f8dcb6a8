"""Feed responses stored as JSON files partitioned by batch, for exchange with other tools."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, lit

from perigee.columns import BATCH, ID
from perigee.functions.text import try_parse_id
from perigee.session import create_local_df, scratch_folder
from perigee.sources.extracts import SCHEMAS, read_extract
from perigee.sources.files import FileSystem
from perigee.sources.responses import decode_feed, explode_feed_entries


def write_json_batches(responses: DataFrame, folder: str) -> None:
    """Append responses to `folder` as JSON Lines. Bodies stay raw strings, even if malformed."""
    writer = responses.write.mode("append").partitionBy(BATCH)
    writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(folder)


def read_json_batches(
    spark: SparkSession, folder: str, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Read batches `first` to `last` inclusive, pruning other partitions before listing files."""
    schema = SCHEMAS["feed_responses"]
    partitions = FileSystem(spark, folder).visible_names(folder)
    paths = [
        f"{folder}/{p}"
        for p in partitions
        if f"{BATCH}={first}" <= p <= f"{BATCH}={last}"
    ]
    if not paths:
        return create_local_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", folder)
        .json(paths, mode="FAILFAST")
    )


def list_feed_entries(responses: DataFrame) -> DataFrame:
    """Return one row per asteroid entry in each valid response, deduplicating redeliveries."""
    entries = explode_feed_entries(decode_feed(responses))
    return entries.select(
        "response_id",
        "entry_position",
        BATCH,
        "feed_date",
        try_parse_id(ID).alias(ID),
        "name",
        coalesce(array_size("close_approach_data"), lit(0)).alias("approach_count"),
    ).distinct()


def landed_feed_scan(
    spark: SparkSession, data_dir: str, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Land the feed responses as JSON and return the entries in a batch range (default: all)."""
    folder = scratch_folder(spark, "landed-feed")
    write_json_batches(read_extract(spark, data_dir, "feed_responses"), folder)
    return list_feed_entries(read_json_batches(spark, folder, first, last))
