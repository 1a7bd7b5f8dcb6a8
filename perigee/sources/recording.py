"""Replay a table of recorded HTTP exchanges to run a load offline.

Requests and exchanges are cogrouped by URL, and the regular client runs against each group's
recorded responses. A URL that was not recorded returns a 404 rather than synthetic data.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from datetime import date
from itertools import chain, repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import col, rank, regexp_replace, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perigee.session import register_pickle_by_value
from perigee.sources.client import Client, HttpResponse, Service, strip_token
from perigee.sources.extracts import SCHEMAS, extract_path

register_pickle_by_value(__name__)

# Base URL and recording dates of the `http_exchanges` extract.
RECORDED_URL = "https://api.skyfeed.invalid/v1"
RECORDED_ON = (date(2025, 2, 3), date(2025, 2, 4))

_EXCHANGES_PER_GROUP = 2_000
_PLACEHOLDER_TOKEN = "a-recording-needs-no-token"

# A request handler: takes a client and one request row, and yields response rows.
Ask = Callable[[Client, dict], Iterator[dict]]


def recorded_service(folder: str) -> Service:
    """Return a `Service` backed by the `http_exchanges` and `sky_sectors` extracts in `folder`."""
    sectors, recording = (
        extract_path(folder, name) for name in ("sky_sectors", "http_exchanges")
    )
    return Service(RECORDED_URL, sectors=sectors, recording=recording)


def replay(
    requests: DataFrame,
    service: Service,
    run_date: date,
    handler: Ask,
    schema: StructType,
) -> DataFrame:
    """Replay each request's `address` from its latest recording date on or before `run_date`.

    Successive attempts get that day's responses in order, and the last one repeats. A pagination
    chain that links outside its group pauses there and resumes in the next fetch step.
    """
    reader = requests.sparkSession.read.schema(SCHEMAS["http_exchanges"])
    exchanges = reader.parquet(service.recording)
    num_groups = max(
        service.connections, math.ceil(exchanges.count() / _EXCHANGES_PER_GROUP)
    )
    recorded_date = col("answered_at").cast("date")
    arrow_schema = to_arrow_schema(schema)
    latest_exchanges = (
        exchanges.where(recorded_date <= run_date)
        .join(requests, _resource_key("url") == _resource_key("address"), "left_semi")
        .withColumn(
            "age", rank().over(Window.partitionBy("url").orderBy(recorded_date.desc()))
        )
        .where("age = 1")
        .dropDuplicates(["url", "exchange_id"])
    )

    def replay_group(group_requests: pa.Table, group_exchanges: pa.Table) -> pa.Table:
        responses, rows = defaultdict(list), []
        for exchange in group_exchanges.sort_by("exchange_id").to_pylist():
            responses[exchange["url"]].append(
                HttpResponse(*map(exchange.get, HttpResponse._fields))
            )
        for request in group_requests.to_pylist():
            client = Client(
                service,
                _PLACEHOLDER_TOKEN,
                _make_replay_transport(responses),
                wait=lambda _: None,
            )
            for row in handler(client, request):
                rows.append(row)
                if row.get("resume_at") and row["resume_at"] not in responses:
                    break
        return pa.Table.from_pylist(rows, arrow_schema)

    def group_by_url(df: DataFrame, url_col: str) -> GroupedData:
        return df.withColumn(
            "group", xxhash64(_resource_key(url_col)) % num_groups
        ).groupBy("group")

    cogrouped = group_by_url(requests, "address").cogroup(
        group_by_url(latest_exchanges, "url")
    )
    return cogrouped.applyInArrow(replay_group, schema)


def _resource_key(url_col: str) -> Column:
    """Strip the `page` parameter to get a key that is normally shared by all pages of a chain."""
    return regexp_replace(url_col, "[?&]page=[^&]*", "")


def _make_replay_transport(
    responses: dict[str, list[HttpResponse]],
) -> Callable[[str], HttpResponse]:
    queues = {}

    def get(url: str) -> HttpResponse:
        recorded = responses.get(strip_token(url), [HttpResponse(404)])
        return next(queues.setdefault(url, chain(recorded, repeat(recorded[-1]))))

    return get
