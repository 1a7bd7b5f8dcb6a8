"""HTTP client used by fetch tasks. It has no third-party dependencies."""

import http.client
import json
import os
import random
import re
import ssl
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from time import sleep
from typing import NamedTuple
from urllib.parse import quote_plus, urljoin, urlsplit

from perigee.functions.text import TOKEN_MASK, TOKEN_PARAMETER

# Retry on connection failures (no status), rate limiting and server errors.
_RETRYABLE_STATUSES = {None, 429, *range(500, 600)}
_NEXT_LINK = re.compile(r'<([^>]*)>[^<]*;\s*rel=(?:"next"|next(?![\w-]))')
_MAX_BACKOFF_SECONDS = 300


class HttpResponse(NamedTuple):
    """An HTTP response with selected headers. `status` is None if no response was received."""

    status: int | None
    content_type: str | None = None
    body: str | None = None
    retry_after: str | None = None
    link: str | None = None
    answered_at: datetime | None = None

    def received_at(self) -> datetime:
        """Return the response timestamp in UTC, defaulting to the current time."""
        return self.answered_at or datetime.now(UTC).replace(tzinfo=None)

    def asked_wait(self) -> float:
        """Parse `Retry-After` (a number or a date) into seconds; 0 if missing or invalid."""
        if re.fullmatch("[0-9]{1,9}", self.retry_after or ""):
            return float(self.retry_after)
        try:
            retry_at = datetime(
                *parsedate_to_datetime(self.retry_after).utctimetuple()[:6]
            )
        except (ValueError, OverflowError):
            return 0.0
        return max(0.0, (retry_at - self.received_at()).total_seconds())


class LandedResponse(NamedTuple):
    """A response as stored in a landing table, with every occurrence of the token masked."""

    fetched_at: datetime
    request_url: str
    status: int | None
    content_type: str | None
    body: str | None


class Page(NamedTuple):
    """One page of a pagination chain. `resume_at` is the URL to fetch next, or None when done."""

    answer: LandedResponse
    is_good: bool
    resume_at: str | None


class WaitTooLongError(RuntimeError):
    """Raised when the requested retry delay exceeds the configured maximum."""


Transport = Callable[[str], HttpResponse]


def https_transport(timeout_seconds: float = 60) -> Transport:
    """Create a transport that sends GET requests, verifying certificates and host names."""
    ssl_context = ssl.create_default_context()

    def send(url: str):
        try:
            return urllib.request.urlopen(
                url, timeout=timeout_seconds, context=ssl_context
            )
        except urllib.error.HTTPError as response:
            return response

    def get(url: str) -> HttpResponse:
        try:
            with send(url) as response:
                body = response.read().decode("utf-8", errors="replace")
        except (OSError, http.client.HTTPException):
            # Suppress the exception because its message may contain the URL and leak the token.
            return HttpResponse(None)
        header = response.headers.get
        links = ", ".join(response.headers.get_all("Link", ()))
        return HttpResponse(
            response.status, header("Content-Type"), body, header("Retry-After"), links
        )

    return get


@dataclass(frozen=True)
class Endpoint:
    """A path relative to the service URL, and the query parameters sent with each request to it."""

    path: str
    parameters: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class Service:
    """API connection settings. `connections` limits the number of concurrent requests.

    Tasks honour `Retry-After`. If the delay exceeds `max_wait_seconds` the run fails, as retrying
    sooner would only exhaust the attempts. Long pagination chains are landed in steps of
    `pages_per_step` pages.

    `sectors` is an optional Parquet table of the `sector_id` values by which the feed and catalogue
    are paginated. `recording` is an optional Parquet table of recorded exchanges to replay instead
    of using the network.
    """

    url: str
    token_variable: str = "PERIGEE_API_KEY"
    connections: int = 8
    attempts: int = 5
    backoff_seconds: float = 1.0
    max_wait_seconds: float = 6 * 3600
    pages_per_step: int = 1000
    feed: Endpoint = Endpoint("feed")
    lookup: Endpoint = Endpoint("neo")
    catalogue: Endpoint = Endpoint("neo/browse", {"size": 20})
    sectors: str | None = None
    recording: str | None = None
    connect: Callable[[], Transport] = https_transport

    def __post_init__(self):
        if urlsplit(self.url).scheme != "https":
            raise ValueError(
                "The service URL must use https, since requests carry the token"
            )

    def token(self) -> str:
        """Read the access token from the environment. It is never stored in a file."""
        token = os.environ.get(self.token_variable)
        if not token:
            raise RuntimeError(
                f"Set {self.token_variable} to the service's access token"
            )
        return token

    def wait(self, seconds: float) -> None:
        """Sleep for `seconds`, or raise `WaitTooLongError` if that exceeds `max_wait_seconds`."""
        if seconds > self.max_wait_seconds:
            raise WaitTooLongError(
                f"The service asks for a pause of {seconds:.0f} seconds"
            )
        sleep(seconds)


class Client:
    """Sends one task's requests sequentially, retrying with exponential backoff.

    URLs passed to its methods exclude the token. `get` and `wait` default to the service's own.
    """

    def __init__(
        self,
        service: Service,
        token: str,
        get: Transport | None = None,
        wait: Callable[[float], None] | None = None,
    ):
        self._service = service
        self._token = token
        self._get = get or service.connect()
        self._wait = wait or service.wait

    def fetch(self, url: str) -> LandedResponse:
        """Fetch a URL with retries and return the final response, even if it is a failure."""
        return self._answer(url, self._get_patiently(url))

    def pages(
        self, url: str, envelope: str, visited_urls: Iterable[str] = ()
    ) -> Iterator[Page]:
        """Follow `next` links until a page is invalid, has no link, or links to a visited URL.

        A valid page has status 200 and a JSON object with the field `envelope`. A cross-origin
        link fails the chain, since following it would leak the token.
        """
        visited_urls = set(visited_urls)
        while url:
            response = self._get_patiently(url)
            landed_response = self._answer(url, response)
            if not (response.status == 200 and _has_field(response.body, envelope)):
                yield Page(landed_response, False, url)
                return
            visited_urls.add(url)
            link_match = _NEXT_LINK.search(response.link or "")
            next_url = link_match and strip_token(urljoin(url, link_match[1]))
            url = None if next_url in visited_urls else next_url
            yield Page(landed_response, True, url)

    def _get_patiently(self, url: str) -> HttpResponse:
        if urlsplit(url)[:2] != urlsplit(self._service.url)[:2]:
            return HttpResponse(None)
        authenticated_url = _add_token(url, quote_plus(self._token))
        response = self._get(authenticated_url)
        for retry in range(self._service.attempts - 1):
            if response.status not in _RETRYABLE_STATUSES:
                break
            backoff = self._service.backoff_seconds * 2**retry * random.uniform(1, 1.5)
            self._wait(max(min(backoff, _MAX_BACKOFF_SECONDS), response.asked_wait()))
            response = self._get(authenticated_url)
        return response

    def _answer(self, url: str, response: HttpResponse) -> LandedResponse:
        body = response.body and response.body.replace(
            quote_plus(self._token), TOKEN_MASK
        )
        body = body and body.replace(self._token, TOKEN_MASK)
        masked_url = _add_token(url, TOKEN_MASK)
        return LandedResponse(
            response.received_at(),
            masked_url,
            response.status,
            response.content_type,
            body,
        )


def strip_token(url: str) -> str:
    """Remove the token and fragment from a URL. Other parameters keep their order and encoding."""
    path, _, query = url.partition("#")[0].partition("?")
    params = "&".join(
        pair for pair in query.split("&") if pair.split("=")[0] != TOKEN_PARAMETER
    )
    return f"{path}?{params}" if params else path


def _add_token(url: str, token: str) -> str:
    return f"{url}{'&' if '?' in url else '?'}{TOKEN_PARAMETER}={token}"


def _has_field(body: str | None, name: str) -> bool:
    """Check that `body` is a strict JSON object with a non-null field `name`. Never raises."""
    try:
        # `int` rejects NaN and Infinity, which are invalid JSON; `len` skips number conversion.
        document = json.loads(
            body or "", parse_constant=int, parse_int=len, parse_float=len
        )
    except (ValueError, RecursionError):
        return False
    return isinstance(document, dict) and document.get(name) is not None
