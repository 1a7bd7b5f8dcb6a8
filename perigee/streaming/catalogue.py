"""Registry of named streams, wired to a lake's landing directory and silver dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from perigee.plans.lake import Lake
from perigee.sources.extracts import stream_extract
from perigee.streaming import counts, loads, watches
from perigee.streaming.sink import AsteroidReader

DIMENSION = "dimension"

# Each stream's start function, followed by its sources: landed extracts or the dimension.
STREAMS = {
    "approach_ingest": (loads.start_approach_ingest, "feed_responses"),
    "asteroid_upsert": (loads.start_asteroid_upsert, "lookup_responses"),
    "mart_feed": (loads.start_mart_feed, "approach_records", DIMENSION),
    "daily_counts": (counts.start_daily_counts, "approach_records"),
    "request_tallies": (counts.start_request_tallies, "lookup_responses"),
    "watchlist": (watches.start_watchlist, "approach_records", DIMENSION),
    "lookup_match": (watches.start_lookup_match, "feed_responses", "lookup_responses"),
}
# These streams keep the first record per key, so they read their own extract in batch order.
ORDERED_STREAMS = ("approach_ingest", "mart_feed")


def start_stream(lake: Lake, name: str, every: str | None = None) -> StreamingQuery:
    """Start one of `STREAMS`, or resume it from its checkpoint."""
    start_fn, *sources = STREAMS[name]

    def resolve_source(source: str) -> DataFrame | AsteroidReader | str:
        if source == DIMENSION:
            return lake.silver_asteroids.read
        if name in ORDERED_STREAMS:
            return source
        return stream_extract(lake.spark, lake.settings.landing, source)

    return start_fn(lake, *map(resolve_source, sources), every=every)
