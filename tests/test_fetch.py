"""Test fetching with a stubbed HTTP transport. All hosts and tokens are fake."""

import io
import json
import ssl
import urllib.error
import urllib.request
from dataclasses import replace
from datetime import date, datetime
from email.message import Message
from urllib.parse import urlsplit

import pytest

from perigee.config import Settings
from perigee.plans import runs
from perigee.plans.catalogue import load_catalogue
from perigee.plans.extraction import fetch_due_windows
from perigee.plans.lake import Lake
from perigee.plans.rollback import roll_back
from perigee.session import create_local_df
from perigee.sources.client import (
    Client,
    Endpoint,
    HttpResponse,
    Service,
    WaitTooLongError,
    https_transport,
)
from perigee.sources.extracts import read_extract
from perigee.sources.fetch import Fetcher
from perigee.sources.fields import BodyFormat
from tests.builders import TOKEN, approach, description, entry, feed_body
from tests.compare import assert_rows, collect_rows

URL = "https://service.invalid/v1"


def make_stub_client(
    *responses: HttpResponse, token: str = TOKEN, **options
) -> tuple[Client, list[str]]:
    """Return a client that receives `responses` in order, and a list recording its request URLs."""
    requested_urls = []

    def get(url: str) -> HttpResponse:
        requested_urls.append(url)
        return responses[len(requested_urls) - 1]

    return Client(Service(URL, connect=lambda: get, **options), token), requested_urls


def make_stub_service(responses: dict[str, HttpResponse], **options) -> Service:
    """Return a service with fixed responses for resources under `URL`. Other requests fail the test."""
    resource_by_url = {
        f"{URL}/{r}{'&' if '?' in r else '?'}api_key={TOKEN}": r for r in responses
    }

    def get(url: str) -> HttpResponse:
        return responses[resource_by_url[url]]

    return Service(URL, connections=2, attempts=1, connect=lambda: get, **options)


def page(document: dict, next_resource: str | None = None) -> HttpResponse:
    link = next_resource and f'<{URL}/{next_resource}>; rel="next"'
    return HttpResponse(200, body=json.dumps(document), link=link)


@pytest.fixture
def waits(monkeypatch) -> list[float]:
    delays = []
    monkeypatch.setattr("perigee.sources.client.sleep", delays.append)
    return delays


@pytest.mark.parametrize("asked", ["3600", "Mon, 03 Feb 2025 10:30:00 GMT"])
def test_retries_back_off_exponentially_and_respect_retry_after(waits, asked):
    throttled = HttpResponse(
        429, retry_after=asked, answered_at=datetime(2025, 2, 3, 9, 30)
    )
    client, _ = make_stub_client(
        HttpResponse(None),
        HttpResponse(599, retry_after="soon"),
        throttled,
        HttpResponse(200),
    )
    assert client.fetch(f"{URL}/neo/1").status == 200
    assert 1 <= waits[0] <= 1.5 and 2 <= waits[1] <= 3 and waits[2] == 3600


def test_raises_when_retry_after_exceeds_max_wait(waits):
    client, _ = make_stub_client(
        HttpResponse(429, retry_after="61"), HttpResponse(200), max_wait_seconds=60
    )
    with pytest.raises(WaitTooLongError):
        client.fetch(f"{URL}/neo/1")


def test_exhausted_retries_return_last_response_and_404_is_not_retried(waits):
    client, requested_urls = make_stub_client(
        HttpResponse(429), HttpResponse(429), HttpResponse(404), attempts=2
    )
    assert [client.fetch(f"{URL}/{name}").status for name in "ab"] == [429, 404]
    assert len(requested_urls) == 3


def test_token_is_sent_but_redacted_from_result():
    client, requested_urls = make_stub_client(
        HttpResponse(403, body="a+b/c, sent as a%2Bb%2Fc, is wrong"), token="a+b/c"
    )
    result = client.fetch(f"{URL}/feed?start_date=2024-01-01")
    assert requested_urls == [f"{URL}/feed?start_date=2024-01-01&api_key=a%2Bb%2Fc"]
    assert result.request_url == f"{URL}/feed?start_date=2024-01-01&api_key=***"
    assert result.body == "***, sent as ***, is wrong"


@pytest.mark.parametrize(
    ("last_link", "is_whole"),
    [
        ("?page=2", True),
        (f"feed?api_key={TOKEN}", True),
        ("https://other.invalid/", False),
        ("http://service.invalid/", False),
    ],
)
def test_pagination_stops_at_cycles_and_cross_origin_links(last_link, is_whole):
    links = (f'<{link}>; rel="next"' for link in ("?page=2", last_link))
    client, requested_urls = make_stub_client(
        *(HttpResponse(200, body='{"items": []}', link=link) for link in links)
    )
    *_, last_page = client.pages(f"{URL}/feed", "items")
    assert requested_urls[1:] == [f"{URL}/feed?page=2&api_key={TOKEN}"]
    assert (last_page.resume_at is None) == is_whole


@pytest.mark.parametrize(
    "body", [None, '{"items": [', '{"items": null}', '{"items": NaN}', "[]"]
)
def test_pagination_stops_at_invalid_page(body):
    client, _ = make_stub_client(
        HttpResponse(200, body=body, link='<?page=2>; rel="next"')
    )
    assert [page[1:] for page in client.pages(f"{URL}/feed", "items")] == [
        (False, f"{URL}/feed")
    ]


def test_https_transport_verifies_tls_and_converts_errors_to_responses(monkeypatch):
    headers = Message()
    headers["Retry-After"], headers["Link"] = (
        "7",
        '<?page=1>; rel="prev", <?page=3>; rel="next"',
    )
    errors = [
        urllib.error.HTTPError(URL, 429, "", headers, io.BytesIO(b"slow")),
        TimeoutError(),
    ]

    def urlopen(url: str, timeout: float, context: ssl.SSLContext):
        assert context.verify_mode == ssl.CERT_REQUIRED and context.check_hostname
        raise errors.pop(0)

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    get = https_transport()
    assert [get(URL), get(URL)] == [
        HttpResponse(429, None, "slow", "7", headers["Link"]),
        HttpResponse(None),
    ]


def test_service_requires_https_and_token(monkeypatch):
    with pytest.raises(ValueError, match="https"):
        Service("http://service.invalid")
    monkeypatch.setenv("PERIGEE_API_KEY", "")
    with pytest.raises(RuntimeError, match="PERIGEE_API_KEY"):
        Service(URL).token()


def test_lookups_deduplicate_requests_and_respect_connection_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setenv("PERIGEE_API_KEY", TOKEN)
    connection_count = spark.sparkContext.accumulator(0)
    request_count = spark.sparkContext.accumulator(0)

    def get(url: str) -> HttpResponse:
        request_count.add(1)
        return HttpResponse(404 if "/3?" in url else 200)

    def connect():
        connection_count.add(1)
        return get

    first_date = date(2024, 1, 1)
    second_date = date(2024, 1, 8)
    rows = [
        (1, first_date),
        (1, first_date),
        (1, second_date),
        (2, first_date),
        (3, second_date),
    ]
    requests_df = create_local_df(
        spark, rows, "neo_reference_id bigint, extraction_date date"
    )
    fetcher = Fetcher(
        spark, Service(URL, connections=2, connect=connect), str(tmp_path), second_date
    )
    responses_df = fetcher.lookups(requests_df)
    assert_rows(
        responses_df.select("requested_id", "extraction_date", "status"),
        [
            ("1", first_date, 200),
            ("1", second_date, 200),
            ("2", first_date, 200),
            ("3", second_date, 404),
        ],
    )
    assert request_count.value == 3 and connection_count.value <= 2

    ids = collect_rows(responses_df.select("response_id"))
    later_ids = collect_rows(fetcher.lookups(requests_df).select("response_id"))
    assert len(set(ids)) == 4 and max(ids) < min(later_ids)


def test_due_windows_are_fetched_landed_and_loaded(spark, tmp_path, monkeypatch):
    feed_template = "/v1/feed?start_date=2024-01-0{}&end_date=2024-01-{}"
    documents = {
        feed_template.format(1, "08"): feed_body(
            entry("7", approach("2024-01-02 10:00"))
        ),
        feed_template.format(8, "15"): feed_body(
            entry("7", approach("2024-01-09 11:00"))
        ),
        "/v1/neo/7": description("7", "Seven"),
    }
    api_key_param = f"api_key={TOKEN}"

    def get(url: str) -> HttpResponse:
        resource = urlsplit(url)._replace(scheme="", netloc="").geturl()
        return HttpResponse(
            200, body=json.dumps(documents[resource.removesuffix(api_key_param)[:-1]])
        )

    monkeypatch.setenv("PERIGEE_API_KEY", TOKEN)
    landing_dir = str(tmp_path / "landing")
    service = Service(URL, connections=2, connect=lambda: get)
    lake = Lake(
        spark,
        Settings.under(str(tmp_path), landing_dir, date(2024, 1, 1), service=service),
    )
    runs.load_next_window(lake)
    # The second window starts after the run date, so load_next_window fetches it but catch_up does not.
    assert [attempt.status for attempt in runs.catch_up(lake)] == ["failed"]
    runs.load_next_window(lake)
    loaded_df = lake.mart.read().select("name", "approach_time")
    assert_rows(loaded_df, [("Seven", "10:00:00"), ("Seven", "11:00:00")])
    for name in ("feed_responses", "lookup_responses"):
        assert TOKEN not in str(collect_rows(read_extract(spark, landing_dir, name)))


def test_second_fetch_retries_only_failed_requests(spark, tmp_path, monkeypatch):
    feed_json = json.dumps(
        feed_body(*(entry(n, approach("2024-01-02 10:00")) for n in "78"))
    )
    lookup_json = json.dumps(description("7"))

    def get(url: str) -> HttpResponse:
        if "start_date=2024-01-01" in url:
            return HttpResponse(200, body=feed_json)
        return HttpResponse(200, body=lookup_json if "/neo/7?" in url else "<html>")

    monkeypatch.setenv("PERIGEE_API_KEY", TOKEN)
    first_date = date(2024, 1, 1)
    second_date = date(2024, 1, 8)
    landing_dir = str(tmp_path / "landing")
    service = Service(URL, connections=1, connect=lambda: get)
    lake = Lake(
        spark, Settings.under(str(tmp_path), landing_dir, first_date, service=service)
    )
    fetch_due_windows(lake, [first_date, second_date])
    fetch_due_windows(lake, [first_date, second_date])
    feeds_df = lake.landed("feed_responses")
    lookups_df = lake.landed("lookup_responses")
    assert_rows(
        feeds_df.groupBy("extraction_date").count(), [(first_date, 1), (second_date, 2)]
    )
    assert_rows(lookups_df.groupBy("requested_id").count(), [("7", 1), ("8", 2)])


def test_failed_page_blocks_cursor_until_window_completes(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("PERIGEE_API_KEY", TOKEN)
    start = date(2024, 1, 1)
    first_resource = "feed?start_date=2024-01-01&end_date=2024-01-08"
    body_1, body_2, body_3 = (
        feed_body(entry("7", approach(f"2024-01-0{n} 10:00"))) for n in (1, 2, 3)
    )

    def make_lake(responses: dict[str, HttpResponse]) -> Lake:
        service = make_stub_service(responses, pages_per_step=1)
        landing_dir = str(tmp_path / "landing")
        return Lake(
            spark, Settings.under(str(tmp_path), landing_dir, start, service=service)
        )

    failing_lake = make_lake(
        {first_resource: page(body_1, "feed?page=2"), "feed?page=2": HttpResponse(503)}
    )
    for load in (runs.load_next_window, runs.backfill):
        assert [(a.status, a.pages) for a in load(failing_lake)] == [("failed", 1)]
    assert (
        failing_lake.position().cursor == start
        and failing_lake.silver_approaches.read().isEmpty()
    )
    assert_rows(
        failing_lake.quarantine.read().select("source", "status"), [("feed", 503)]
    )

    remaining_pages = {
        "feed?page=2": page(body_2, "feed?page=3"),
        "feed?page=3": page(body_3, first_resource),
    }
    recovered_lake = make_lake(remaining_pages | {"neo/7": page(description("7"))})
    attempts = runs.load_next_window(recovered_lake)
    assert [(a.status, a.pages, a.inserted) for a in attempts] == [("completed", 3, 3)]
    assert (
        recovered_lake.position().cursor == date(2024, 1, 8)
        and recovered_lake.mart.read().count() == 3
    )

    revised_lake = make_lake(
        {first_resource: page(body_2), "neo/7": page(description("7"))}
    )
    roll_back(revised_lake, start)
    assert [(a.pages, a.inserted) for a in runs.load_next_window(revised_lake)] == [
        (1, 1)
    ]


def test_catalogue_load_uses_config_and_reports_incomplete_pagination(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setenv("PERIGEE_API_KEY", TOKEN)
    spark.range(9, 11).toDF("sector_id").write.parquet(str(tmp_path / "sectors"))
    responses = {
        "all?kind=a+b&sector=9": page(
            {"rocks": [description(1, "old"), description("x")]}, "more"
        ),
        "more": HttpResponse(500),
        "all?kind=a+b&sector=10": page(
            {"rocks": [description(1, "new"), description(2, "two")]}
        ),
    }
    endpoint = Endpoint("all", {"kind": "a b"})
    sectors_path = str(tmp_path / "sectors")
    settings = Settings.under(
        str(tmp_path), str(tmp_path / "landing"), date(2024, 1, 1)
    )
    service = make_stub_service(responses, catalogue=endpoint, sectors=sectors_path)
    body_format = BodyFormat(catalogue_envelope="rocks")
    lake = Lake(spark, replace(settings, service=service, bodies=body_format))
    assert_rows(load_catalogue(lake), [(9, 1, f"{URL}/more")])
    assert_rows(lake.silver_asteroids.read().select("name"), [("new",), ("two",)])
    assert_rows(
        lake.quarantine.read().select("reason"), [("bad_status",), ("unreadable_id",)]
    )
