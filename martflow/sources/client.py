"""HTTP client for the source API: request building, retries and pagination."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from time import sleep
from typing import Any
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

from martflow.sources.source import Source

# HTTP status code and response body; both are None if no response was received.
HttpResponse = tuple[int | None, str | None]

# Request types: a source's latest timestamp, row count since the interval start, page of records.
NEWEST, COUNT, PAGE = "newest", "count", "page"
COUNT_FIELD = "row_count"

_TOKEN_HEADER = "X-App-Token"


class ServiceError(RuntimeError):
    """The API returned no valid response after all retries."""


def send_http(request: Request, timeout: float) -> HttpResponse:
    try:
        with urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, error.reason
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True, kw_only=True)
class ApiClient:
    """Fetches paginated JSON datasets using ``$where``, ``$order``, ``$limit`` and ``$offset``.

    Attributes:
        token: Optional API token. Sent as a header, never in the URL or on redirects.
        page_size: Number of records requested per page.
        max_pages: Optional page limit. An extract that exceeds it fails instead of being truncated.
        attempts: Maximum number of attempts per request.
        retry_wait: Seconds to wait before the first retry. Doubles with each subsequent retry.
        timeout: Request timeout in seconds.
        send: Function that sends a single HTTP request.
    """

    token: str | None = field(default=None, repr=False)
    page_size: int = 1000
    max_pages: int | None = None
    attempts: int = 3
    retry_wait: float = 5.0
    timeout: float = 60.0
    send: Callable[[Request, float], HttpResponse] = send_http

    def address(self, source: Source, run: Mapping[str, Any], offset: int) -> str:
        """Build the request URL for a run's site, interval and ``request_kind``."""
        time_field = source.freshness_field
        start_filter = f"{time_field} >= '{run['interval_start'].isoformat()}'"
        page_filter = (
            f"{start_filter} AND {time_field} < '{run['interval_end'].isoformat()}'"
        )
        if source.where_filter:
            page_filter += f" AND ({source.where_filter})"
        queries = {
            NEWEST: {"$select": f"max({time_field}) AS {source.newest_field}"},
            COUNT: {"$select": f"count(*) AS {COUNT_FIELD}", "$where": start_filter},
            PAGE: {
                # System fields such as the update time are returned only if explicitly selected.
                "$select": ":*, *",
                "$where": page_filter,
                # Without the key as a tiebreaker, pagination could skip or duplicate records.
                "$order": f"{time_field}, {source.key}",
                "$limit": self.page_size,
                "$offset": offset,
            },
        }
        base_url = source.url.replace("{site}", str(run["site_id"]))
        return f"{base_url}?{urlencode(queries[run['request_kind']], quote_via=quote)}"

    def read(
        self, source: Source, run: Mapping[str, Any], pages: range
    ) -> Iterator[dict]:
        """Fetch ``pages`` in order, stopping at the first partial or failed page (``last``)."""
        for page_no in pages:
            if self.max_pages is not None and page_no >= self.max_pages:
                body = None
                size = 0
                error = f"more than {self.max_pages} pages are needed"
            else:
                body, size, error = self._ask(
                    self.address(source, run, page_no * self.page_size)
                )
            is_last = size < self.page_size
            yield {
                "page_no": page_no,
                "response_body": body,
                "problem": error,
                "last": is_last,
            }
            if is_last:
                return

    def _ask(self, url: str) -> tuple[str | None, int, str | None]:
        """Fetch a JSON array with retries and return (body, record count, error message)."""
        request = Request(url)
        if self.token:
            request.add_unredirected_header(_TOKEN_HEADER, self.token)
        for attempt in range(self.attempts):
            if attempt:
                sleep(self.retry_wait * 2 ** (attempt - 1))
            status, body = self.send(request, self.timeout)
            if status == HTTPStatus.OK and (size := _array_length(body)) is not None:
                return body, size, None
        error_messages = {None: "no answer", HTTPStatus.OK: "no JSON array"}
        return (
            None,
            0,
            f"{error_messages.get(status, f'status {status}')} at try {self.attempts}",
        )


def _array_length(body: str | None) -> int | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        value = json.loads(body or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return len(value) if isinstance(value, list) else None
