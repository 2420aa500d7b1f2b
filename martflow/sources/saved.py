"""Run API jobs offline by replaying saved responses."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.request import Request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.sources.client import PAGE, HttpResponse, ApiClient
from martflow.sources.service import (
    READER_KEYS,
    RUN_KEYS,
    ApiService,
    map_readers,
    fetch_reader_responses,
)
from martflow.sources.source import Source

# Fallback for sources without a URL. The .invalid top-level domain never resolves.
PLACEHOLDER_URL = "https://site-{site}.invalid/rows.json"


@dataclass(frozen=True, kw_only=True)
class ReplayService(ApiService):
    """An ``ApiService`` that stubs the client's ``send`` to return the saved responses for each URL.

    ``saved`` has the ``service_answers`` schema and determines the site IDs. The n-th attempt of a
    request gets the n-th saved response, or no response once they are exhausted.
    """

    saved: DataFrame

    def site_ids(self, spark: SparkSession) -> DataFrame:
        return self.saved.select("site_id").distinct()

    def answers(self, sources: Sequence[Source], readers: DataFrame) -> DataFrame:
        join_keys = [*RUN_KEYS, "request_kind"]
        saved = self.saved.withColumnsRenamed(
            {key: f"saved_{key}" for key in join_keys}
        )
        page_no = F.floor(F.col("row_offset") / self.client.page_size)
        page_offset = page_no - F.col("first_page")
        join_conditions = [
            *(F.col(key) == F.col(f"saved_{key}") for key in join_keys),
            (page_offset >= 0)
            & (page_offset % F.col("stride") == 0)
            & (page_no < F.col("stop_page")),
            (F.col("request_kind") == PAGE) | (F.col("row_offset") == 0),
        ]
        sorted_responses = (
            readers.join(saved, join_conditions, "left")
            .repartition(self.connections, *READER_KEYS)
            .sortWithinPartitions(*READER_KEYS, "row_offset", "answer_id")
            .select(*READER_KEYS, "row_offset", "http_status", "response_body")
        )
        sources_by_name = {
            s.name: replace(s, url=s.url or PLACEHOLDER_URL) for s in sources
        }
        return map_readers(
            sorted_responses, partial(_replay_responses, self.client, sources_by_name)
        )


def _replay_responses(
    client: ApiClient, sources: Mapping[str, Source], rows: Iterable[Mapping]
) -> Iterator[dict]:
    for key_values, saved_rows in groupby(rows, itemgetter(*READER_KEYS)):
        reader = dict(zip(READER_KEYS, key_values, strict=True))
        source = sources[reader["source_name"]]
        url_row_pairs = (
            (client.address(source, reader, row["row_offset"]), row)
            for row in saved_rows
        )
        offline_client = replace(
            client, retry_wait=0, send=partial(_next_saved_response, url_row_pairs)
        )
        yield from fetch_reader_responses(offline_client, source, reader)


def _next_saved_response(
    saved: Iterator[tuple], request: Request, timeout: float
) -> HttpResponse:
    """Return the next saved response for the request's URL, or ``(None, None)`` if there is none.

    One forward pass is enough: a reader makes requests in the order its responses are sorted, and
    stops at the first request without a response.
    """
    for url, row in saved:
        if url == request.full_url:
            return row["http_status"], row["response_body"]
    return None, None
