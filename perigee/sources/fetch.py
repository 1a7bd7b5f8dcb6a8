"""Distributed API fetching on the executors.

Each request is a row, and the partition count limits concurrency. Raw responses are written to
landing tables before parsing, so recomputing a downstream plan does not resend requests.

The feed and catalogue are paginated, with one *chain* of pages per batch and sector. Chains are
fetched in parallel. Every landed page stores a resume URL, so a later fetch resumes a failed
chain at the failed page and never refetches a valid one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    date_add,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    struct,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perigee.columns import BATCH, ID
from perigee.operators.batches import WINDOW_DAYS, filter_batches
from perigee.session import create_local_df, register_pickle_by_value
from perigee.sources.client import Client, Endpoint, Service
from perigee.sources.extracts import SCHEMAS, extract_path
from perigee.sources.fields import DEFAULT_BODY_FORMAT, BodyFormat
from perigee.sources.recording import Ask, replay
from perigee.sources.table import Table

register_pickle_by_value(__name__, Client.__module__)

FEED = "feed_responses"
LOOKUPS = "lookup_responses"
CATALOGUE = "catalogue_responses"

_PAGE_SCHEMA = f"""{SCHEMAS[FEED]},
    chain string, sector_id bigint, page bigint, is_good boolean, resume_at string"""
_LANDING_SCHEMAS = {
    FEED: _PAGE_SCHEMA,
    LOOKUPS: SCHEMAS[LOOKUPS],
    CATALOGUE: _PAGE_SCHEMA,
}
_RESPONSE_BUFFER_SIZE = 64


@dataclass(frozen=True)
class Fetcher:
    """Fetches API responses for the run on `run_date` and writes them to a landing directory."""

    spark: SparkSession
    service: Service
    landing: str
    run_date: date
    bodies: BodyFormat = DEFAULT_BODY_FORMAT

    def feed(self, start_dates: list[date]) -> bool:
        """Fetch the feed windows with these start dates and return whether all are complete.

        A window's pages belong to the batch of its start date, regardless of the fetch date.
        """
        query = {"start_date": col(BATCH), "end_date": date_add(BATCH, WINDOW_DAYS)}
        return self._follow(
            FEED, start_dates, self.service.feed, self.bodies.feed_envelope, query
        )

    def catalogue(self) -> bool:
        """Fetch the catalogue into the run date's batch and return whether it is complete."""
        endpoint = self.service.catalogue
        envelope = self.bodies.catalogue_envelope
        return self._follow(CATALOGUE, [self.run_date], endpoint, envelope, {})

    def lookups(self, asteroid_ids: DataFrame) -> DataFrame:
        """Look up the asteroid ids of each batch and return the newly landed responses.

        Each id is requested once, and its response is written for every batch that contains it.
        """

        def fetch_lookup(client: Client, request: dict) -> Iterator[dict]:
            response = request | client.fetch(request["address"])._asdict()
            return (response | {BATCH: batch} for batch in request["batches"])

        # An id has at most one batch per day, so the collected set stays small.
        requests = asteroid_ids.groupBy(
            col(ID).cast("string").alias("requested_id")
        ).agg(collect_set(BATCH).alias("batches"))
        url = self._address(self.service.lookup, {}, url_encode("requested_id"))
        return self._land(LOOKUPS, requests.withColumn("address", url), fetch_lookup)

    def landed(self, name: str) -> DataFrame:
        """Read a landing table, or return an empty DataFrame if it does not exist yet."""
        table = self.table(name)
        empty_df = create_local_df(self.spark, [], _LANDING_SCHEMAS[name])
        if not table.exists():
            return empty_df
        return empty_df.unionByName(table.read(), allowMissingColumns=True)

    def chains(self, name: str, batches: list[date]) -> DataFrame:
        """Return the progress of each pagination chain started in these batches.

        `pages` counts the valid pages, and `resume_at` is null once the chain is complete.
        """
        pages = filter_batches(self.landed(name), batches).dropna(subset="chain")
        return pages.groupBy(BATCH, "chain", "sector_id").agg(
            count_if("is_good").alias("pages"),
            max_by("resume_at", struct("page", "response_id")).alias("resume_at"),
            collect_set(when(col("is_good"), col("resume_at"))).alias("linked"),
        )

    def table(self, name: str) -> Table:
        """Return the landing table with the given name."""
        return Table(
            self.spark, extract_path(self.landing, name), [BATCH], may_widen=True
        )

    def _follow(
        self,
        name: str,
        batches: list[date],
        endpoint: Endpoint,
        envelope: str,
        query: dict,
    ) -> bool:
        page_limit = self.service.pages_per_step

        def fetch_pages(client: Client, request: dict) -> Iterator[dict]:
            visited_urls = [request["chain"], *(request["linked"] or ())]
            pages = islice(
                client.pages(request["address"], envelope, visited_urls), page_limit
            )
            for page_number, page in enumerate(pages, request["pages"] or 0):
                yield request | page.answer._asdict() | page._asdict() | {
                    "page": page_number
                }

        first_page_url = self._address(endpoint, query | {"sector": col("sector_id")})
        sectors = self._sectors().withColumn(
            BATCH, explode(lit(batches).cast("array<date>"))
        )
        pending = sectors.withColumn("chain", first_page_url)
        is_complete = True
        while True:
            progress = self.chains(name, batches).drop("sector_id")
            url = when(col("pages").isNull(), col("chain")).otherwise(col("resume_at"))
            requests = pending.join(progress, [BATCH, "chain"], "left").withColumn(
                "address", url
            )
            responses = self._land(name, requests.dropna(subset="address"), fetch_pages)
            chain_status = responses.groupBy(*pending.columns).agg(
                F.min("is_good").alias("unbroken"),
                max_by("resume_at", "page").alias("next"),
            )
            is_paused = col("unbroken") & col("next").isNotNull()
            num_failed, num_paused = chain_status.agg(
                count_if(~col("unbroken")), count_if(is_paused)
            ).first()
            is_complete = is_complete and not num_failed
            if not num_paused:
                return is_complete
            pending = chain_status.where(is_paused).select(*pending.columns)

    def _sectors(self) -> DataFrame:
        if self.service.sectors is None:
            return create_local_df(self.spark, [(None,)], "sector_id bigint")
        sectors = self.spark.read.schema("sector_id bigint").parquet(
            self.service.sectors
        )
        return sectors.dropna().distinct()

    def _address(
        self, endpoint: Endpoint, query: dict[str, Column], *segments: Column
    ) -> Column:
        """Build an endpoint URL with its own parameters, then the non-null ones from `query`."""
        params = {key: lit(value) for key, value in endpoint.parameters.items()} | query
        encoded = {
            key: url_encode(value.cast("string")) for key, value in params.items()
        }
        pairs = [concat(lit(f"{key}="), value) for key, value in encoded.items()]
        path = concat_ws(
            "/", lit(self.service.url.rstrip("/")), lit(endpoint.path), *segments
        )
        return concat_ws("?", path, nullif(concat_ws("&", *pairs), lit("")))

    def _land(self, name: str, requests: DataFrame, handler: Ask) -> DataFrame:
        """Fetch and append responses, with ids above the current maximum to keep arrival order.

        Each fetch task writes its own responses. With no shuffle in between, executor loss cannot
        mix the output of two task attempts.
        """
        table = self.table(name)
        schema = StructType.fromDDL(_LANDING_SCHEMAS[name])[1:]
        if self.service.recording:
            responses = replay(requests, self.service, self.run_date, handler, schema)
        else:
            responses = _fetch_over_http(requests, self.service, handler, schema)
        max_id = (
            table.read().agg(F.max("response_id")).first()[0]
            if table.exists()
            else None
        )
        response_id = monotonically_increasing_id() + (max_id or 0) + 1
        responses_with_ids = responses.select(response_id.alias("response_id"), "*")
        return table.read_files(table.append(responses_with_ids, arranged=True))


def _fetch_over_http(
    requests: DataFrame, service: Service, handler: Ask, schema: StructType
) -> DataFrame:
    token = service.token()
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = Client(service, token)
        request_rows = (request for batch in batches for request in batch.to_pylist())
        responses = (
            response
            for request in request_rows
            for response in handler(client, request)
        )
        while buffer := list(islice(responses, _RESPONSE_BUFFER_SIZE)):
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    partitioned_requests = requests.repartition(
        service.connections
    ).sortWithinPartitions("address")
    return partitioned_requests.mapInArrow(fetch_partition, schema)
