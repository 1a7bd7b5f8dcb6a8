"""Decode API responses.

A feed response lists the asteroids with approaches in a date range, a lookup describes one
asteroid, and a catalogue page describes many. Each body is parsed once, and invalid responses get
a rejection `reason`:

- `bad_status`: the request failed or its status is not 200, regardless of the body;
- `bad_json`: the body is not a single JSON object matching the declared schema;
- `missing_field`: the object lacks a required field, as error payloads do.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    flatten,
    lit,
    struct,
    transform,
    when,
)

from perigee.columns import ARRIVAL, BATCH, ID
from perigee.functions.arrays import concat_map_lists
from perigee.functions.names import quoted
from perigee.functions.text import parse_json_object
from perigee.operators.nested import explode_records
from perigee.session import repartition_if_small
from perigee.sources.extracts import APPROACH_FIELDS, DESCRIPTION_FIELDS, read_extract
from perigee.sources.fields import (
    DEFAULT_BODY_FORMAT,
    BodyFormat,
    extend_schema_with_extras,
)
from perigee.sources.records import (
    EPOCH,
    HISTORY,
    is_valid_description,
    is_valid_approach,
)


def decode_feed(
    responses: DataFrame, body_format: BodyFormat = DEFAULT_BODY_FORMAT
) -> DataFrame:
    """Add `reason` and a `document` struct with `element_count` and `entries` in source order.

    Entries are usually keyed by date, but may be a flat array. The array schema is only tried for
    bodies that do not match the map schema.
    """
    field = body_format.feed_envelope
    approach_schema = extend_schema_with_extras(
        APPROACH_FIELDS, body_format.approach_fields
    )
    entries_schema = f"array<struct<{ID} string, name string, {HISTORY} array<struct<{approach_schema}>>>>"

    def build_document(parsed: Column, entries: Column) -> Column:
        return struct(
            parsed["element_count"].alias("element_count"), entries.alias("entries")
        )

    def from_map(parsed: Column) -> Column:
        return build_document(parsed, concat_map_lists(parsed[field], "feed_date"))

    def from_list(parsed: Column) -> Column:
        null_date = lit(None).cast("string")
        entries = parsed[field]
        return build_document(
            parsed, transform(entries, lambda e: e.withField("feed_date", null_date))
        )

    schema_prefix = f"element_count bigint, {quoted(field)}"
    document = coalesce(
        parse_json_object(
            "body", f"{schema_prefix} map<string, {entries_schema}>", from_map
        ),
        parse_json_object("body", f"{schema_prefix} {entries_schema}", from_list),
    )
    return _decode_responses(responses, document, col("document.entries").isNotNull())


def decode_lookups(
    responses: DataFrame, body_format: BodyFormat = DEFAULT_BODY_FORMAT
) -> DataFrame:
    """Add `reason` and a `document` struct with the asteroid's description."""
    is_complete = is_valid_description(f"document.{ID}", f"document.{HISTORY}")
    return _decode_responses(
        responses, parse_json_object("body", _description(body_format)), is_complete
    )


def decode_catalogue(
    responses: DataFrame, body_format: BodyFormat = DEFAULT_BODY_FORMAT
) -> DataFrame:
    """Add `reason` and a `document` struct with the page's asteroid descriptions."""
    field = body_format.catalogue_envelope
    page_schema = f"{quoted(field)} array<struct<{_description(body_format)}>>"
    document = parse_json_object(
        "body", page_schema, lambda parsed: struct(parsed[field].alias("entries"))
    )
    return _decode_responses(responses, document, col("document.entries").isNotNull())


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the feed responses in a landing directory."""
    return decode_feed(read_extract(spark, data_dir, "feed_responses"))


def read_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the lookup responses in a landing directory."""
    return decode_lookups(read_extract(spark, data_dir, "lookup_responses"))


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the decoded responses that have no rejection reason."""
    return decoded.filter(col("reason").isNull())


def explode_feed_entries(decoded_feed: DataFrame) -> DataFrame:
    """Explode accepted responses into one row per asteroid entry, indexed by `entry_position`."""
    parent_cols = ["response_id", BATCH, "fetched_at"]
    return explode_records(
        accepted(decoded_feed), "document.entries", parent_cols, "entry_position"
    )


def extract_feed_approaches(decoded_feed: DataFrame) -> DataFrame:
    """Return one raw record per approach in the accepted responses, with its `arrival` order."""
    parent_cols = ["response_id", BATCH, "fetched_at", "entry_position", ID]
    approaches = explode_records(
        explode_feed_entries(decoded_feed),
        "close_approach_data",
        parent_cols,
        "approach_position",
    )
    arrival = struct(BATCH, "response_id", "entry_position", "approach_position")
    return approaches.withColumn(ARRIVAL, arrival)


def approaches_in_document() -> Column:
    """Flatten a decoded feed response's approaches into one array, to count without exploding."""
    return flatten(array_compact("document.entries.close_approach_data"))


def valid_approaches_in_document() -> Column:
    """Flatten a decoded feed response's valid approaches into one array."""

    def get_valid_approaches(entry: Column) -> Column:
        approaches = entry["close_approach_data"]
        return F.filter(
            approaches, lambda approach: is_valid_approach(entry[ID], approach[EPOCH])
        )

    return flatten(array_compact(transform("document.entries", get_valid_approaches)))


def extract_lookup_descriptions(decoded_lookups: DataFrame) -> DataFrame:
    """Return one raw asteroid record per accepted lookup, with its `arrival` order."""
    records = accepted(decoded_lookups).select(
        "response_id", BATCH, "fetched_at", "document.*"
    )
    return records.withColumn(ARRIVAL, struct(BATCH, "response_id"))


def extract_catalogue_descriptions(decoded_pages: DataFrame) -> DataFrame:
    """Explode accepted pages into raw asteroid records; `arrival` orders each batch by sector."""
    pages = accepted(decoded_pages)
    parent_cols = ["response_id", BATCH, "sector_id", "page"]
    entries = explode_records(pages, "document.entries", parent_cols, "entry_position")
    return entries.withColumn(
        ARRIVAL, struct(BATCH, "sector_id", "page", "entry_position")
    )


def _description(body_format: BodyFormat) -> str:
    # The load only counts approach history by orbiting body, so the parser can skip other fields.
    fields = extend_schema_with_extras(DESCRIPTION_FIELDS, body_format.asteroid_fields)
    return f"{fields}, {HISTORY} array<struct<orbiting_body string>>"


def _decode_responses(
    responses: DataFrame, document: Column, is_complete: Column
) -> DataFrame:
    is_success = col("status").eqNullSafe(200)
    reason = (
        when(~is_success, "bad_status")
        .when(col("document").isNull(), "bad_json")
        .when(~is_complete, "missing_field")
    )
    # Predicate pushdown through a projection would repeat the parsing. A generator blocks it.
    parsed_document = explode(array(when(is_success, document))).alias("document")
    decoded = (
        repartition_if_small(responses)
        .select("*", parsed_document)
        .withColumn("reason", reason)
    )
    # Only rejected bodies are needed downstream. Null the others to keep the result cheap to cache.
    return decoded.withColumn("body", when(col("reason").isNotNull(), col("body")))
