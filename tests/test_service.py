import json
from dataclasses import replace
from io import BytesIO
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit
from urllib.request import Request
from urllib.response import addinfourl

import pytest

from martflow.jobs.remote import load_from_service
from martflow.operators.intervals import Interval
from martflow.plans.service import LONG_WEEKEND, live_api_extract
from martflow.plans.service_sql import LIVE_API_EXTRACT
from martflow.sources import client
from martflow.sources.city import COMPLAINTS, CRASHES, NOISE
from martflow.sources.client import ApiClient, ServiceError
from martflow.sources.saved import ReplayService
from martflow.sources.service import ApiService, extract_feed
from martflow.sources.tables import SCHEMAS
from tests.awkward_tables import write_tables
from tests.builders import as_json, complaint, make_df, may
from tests.compare import assert_tables_equal, collect_sorted_rows, run_sql

# Dummy URL and token, used only in these tests.
URL = "https://site-{site}.invalid/rows.json"
TOKEN = "not-a-real-token"

FIRST_DAY = Interval(may(1), may(2))
BOUNDS = ":updated_at >= '2026-05-01T00:00:00' AND :updated_at < '2026-05-02T00:00:00'"
FULL = as_json([complaint("a"), complaint("b")])
SHORT = as_json([complaint("a")])
REPORT_COLUMNS = ("outcome", "problem", "rows_extracted", "rows_stored")


def fetch_stubbed_page(responses, **options):
    """Fetch one page using stubbed responses; return its error, if any, and the requests sent."""
    requests, response_iter = [], iter(responses)
    api_client = ApiClient(
        send=lambda request, _: requests.append(request) or next(response_iter),
        **options,
    )
    run = {
        "site_id": 7,
        "interval_start": may(1),
        "interval_end": may(2),
        "request_kind": "page",
    }
    (page,) = api_client.read(replace(NOISE, url=URL), run, range(3, 9))
    return page["problem"], requests


def make_stub_service(max_timestamp, pages, log_path=None, **options):
    """Build a stub service that reports ``max_timestamp`` and serves ``pages`` by offset."""
    freshness_body = as_json(
        [
            {
                "max_updated_at": max_timestamp,
                "max_freshness": max_timestamp,
                "row_count": "5",
            }
        ]
    )

    def send(request, _):
        query = dict(parse_qsl(urlsplit(request.full_url).query))
        if log_path:
            with open(log_path, "a") as file:
                file.write(json.dumps(query | dict(request.header_items())) + "\n")
        return (
            pages.get(int(query["$offset"]), (500, ""))
            if "$offset" in query
            else (200, freshness_body)
        )

    api_client = ApiClient(send=send, retry_wait=0, **{"page_size": 2, **options})
    return ApiService(client=api_client, connections=3)


def load_first_day(warehouse, source, service):
    report_df = load_from_service(
        warehouse, [replace(source, url=URL)], service, FIRST_DAY
    )
    (report_row,) = collect_sorted_rows(report_df, *REPORT_COLUMNS)
    return report_row


def test_page_request_is_bounded_and_ordered_and_does_not_leak_token():
    _, (request,) = fetch_stubbed_page([(200, "[]")], token=TOKEN)
    assert request.host == "site-7.invalid"
    assert dict(parse_qsl(urlsplit(request.full_url).query)) == {
        "$select": ":*, *",
        "$where": f"{BOUNDS} AND (complaint_type='Noise')",
        "$order": ":updated_at, unique_key",
        "$limit": "1000",
        "$offset": "3000",
    }
    assert request.get_header("X-app-token") == TOKEN
    assert TOKEN not in repr(ApiService(client=ApiClient(token=TOKEN)))
    assert fetch_stubbed_page([(200, "[]")])[1][0].header_items() == []


@pytest.mark.parametrize(
    "answers, tries, problem",
    [
        ([(429, ""), (None, None), (200, "[]")], 3, None),
        ([(200, "[{"), (200, "[]")], 2, None),
        ([(403, "[]"), (200, "[]")], 2, None),
        ([(200, "[NaN]"), (200, "{}"), (200, "")], 3, "no JSON array at try 3"),
        ([*[(503, "")] * 3, (200, "[]")], 3, "status 503 at try 3"),
    ],
)
def test_failed_requests_are_retried_with_backoff(monkeypatch, answers, tries, problem):
    delays = []
    monkeypatch.setattr(client, "sleep", delays.append)
    actual_problem, requests = fetch_stubbed_page(answers, retry_wait=2)
    assert (actual_problem, len(requests), delays) == (
        problem,
        tries,
        [2, 4][: tries - 1],
    )


@pytest.mark.parametrize(
    "outcome, answer",
    [
        (addinfourl(BytesIO('["é"]'.encode()), {}, URL, 200), (200, '["é"]')),
        (HTTPError(URL, 503, "busy", {}, None), (503, "busy")),
        (URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_send_http_maps_responses_and_errors_to_status_and_body(
    monkeypatch, outcome, answer
):
    def fake_urlopen(request, timeout):
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(client, "urlopen", fake_urlopen)
    assert client.send_http(Request(URL), 1) == answer


def test_extract_requests_only_required_pages_and_raises_on_persistent_error(
    spark, tmp_path
):
    records = [complaint(str(n)) for n in range(1001)]
    log_path = str(tmp_path / "requests")
    pages = {
        offset: (200, as_json(records[offset : offset + 1000])) for offset in (0, 1000)
    }
    service = make_stub_service(
        None, pages, log_path, page_size=ApiClient.page_size, token=TOKEN
    )
    extracted_df = live_api_extract(spark, "", FIRST_DAY, service, URL)
    actual_rows = collect_sorted_rows(
        extracted_df, "page_no", "record_no", "unique_key"
    )
    assert actual_rows == [(*divmod(n, 1000), str(n)) for n in range(1001)]
    common_params = {
        "$select": ":*, *",
        "$where": BOUNDS,
        "$order": ":updated_at, unique_key",
    }
    common_params |= {"$limit": "1000", "X-app-token": TOKEN}
    with open(log_path) as file:
        logged_requests = list(map(json.loads, file))
    assert logged_requests == [
        common_params | {"$offset": offset} for offset in ("0", "1000")
    ]

    del pages[1000]
    with pytest.raises(ServiceError, match="page 1: status 500 at try 3"):
        live_api_extract(spark, "", FIRST_DAY, service, URL)


def test_large_extract_is_parallelized_across_connections(spark, warehouse, tmp_path):
    records = [complaint(str(n % 30), status=str(n)) for n in range(31)]
    pages = {
        offset: (200, as_json(records[offset : offset + 2]))
        for offset in range(0, 40, 2)
    }
    service = make_stub_service(
        "2026-05-01T12:00:00.000Z", pages, str(tmp_path / "requests")
    )
    for load_count in (1, 2):
        assert load_first_day(warehouse, COMPLAINTS, service) == (
            "loaded",
            None,
            31,
            30,
        )
        assert ("0", "30") in collect_sorted_rows(
            spark.table(COMPLAINTS.target_table), "unique_key", "status"
        )
        gate_requests = 2
        page_requests = 16
        extra_requests = service.connections - 1
        assert (tmp_path / "requests").read_text().count("\n") == load_count * (
            gate_requests + page_requests + extra_requests
        )
    signals_df = warehouse.signals.read().dropna(subset="sent_at").drop("sent_at")
    assert (
        collect_sorted_rows(signals_df) == [("raw_complaints", may(1), may(2), 30)] * 2
    )


def test_replay_matches_responses_by_request_and_stops_after_three_attempts(spark):
    def make_replay_service(*last_page_attempts):
        attempts = [(2 * page, 200, FULL) for page in range(11)] + [
            (22, *response) for response in last_page_attempts
        ]
        run = (4, "complaints", "page", may(1), may(2))
        rows = [
            (n, *run, offset, status, may(3), body)
            for n, (offset, status, body) in enumerate(attempts)
        ]
        responses_df = make_df(SCHEMAS["service_answers"], *reversed(rows))
        return ReplayService(
            saved=responses_df, client=ApiClient(page_size=2), connections=2
        )

    assert (
        live_api_extract(
            spark, "", FIRST_DAY, make_replay_service((403, ""), (200, SHORT))
        ).count()
        == 23
    )
    with pytest.raises(ServiceError, match="site 4 .* page 11: status 500"):
        live_api_extract(
            spark, "", FIRST_DAY, make_replay_service(*[(500, "")] * 3, (200, SHORT))
        )


def test_failed_site_is_reported_without_records_and_does_not_block_others(
    spark, tmp_path
):
    full_page = as_json([complaint(str(n)) for n in range(1000)])
    attempts = [(1, 0, 200, SHORT), (2, 0, 200, full_page), (3, 1000, 200, SHORT)]
    attempts += [(2, 1000, 503, "")] * 3
    run = ("complaints", "page", LONG_WEEKEND.start, LONG_WEEKEND.end)
    rows = [
        (n, site_id, *run, offset, status, may(3), body)
        for n, (site_id, offset, status, body) in enumerate(attempts)
    ]
    tables = write_tables(tmp_path, {"service_answers": rows})
    extracted_df = live_api_extract(spark, str(tables))
    assert collect_sorted_rows(extracted_df, "site_id", "unique_key", "problem") == [
        (1, "a", None),
        (2, None, "page 1: status 503 at try 3"),
        (3, None, "page 0: no answer at try 3"),
    ]
    assert_tables_equal(
        extracted_df.drop("payload"), run_sql(LIVE_API_EXTRACT, tables).drop("payload")
    )
    service = ReplayService(saved=make_df(SCHEMAS["service_answers"], *rows))
    with pytest.raises(ServiceError, match="site 2 .* page 1: status 503"):
        extract_feed(spark, service, COMPLAINTS, LONG_WEEKEND)


def test_loads_all_records_returned_by_server_side_filter(warehouse):
    source = replace(NOISE, where_filter="complaint_type LIKE 'Noise%'")
    page = as_json([{"unique_key": "a", "complaint_type": "Noise - Street"}])
    service = make_stub_service(may(2), {0: (200, page)})
    assert load_first_day(warehouse, source, service) == ("loaded", None, 1, 1)


@pytest.mark.parametrize(
    "options, problem",
    [
        ({}, "page 1: status 500 at try 3"),
        ({"max_pages": 1}, "page 1: more than 1 pages are needed"),
    ],
)
def test_page_error_or_page_limit_fails_run_without_writing(
    warehouse, options, problem
):
    service = make_stub_service(may(2), {0: (200, FULL)}, **options)
    assert load_first_day(warehouse, COMPLAINTS, service) == (
        "extract_failed",
        problem,
        0,
        0,
    )
    assert not warehouse.landing(COMPLAINTS).exists()
    assert not warehouse.signals.counts()


@pytest.mark.parametrize("newest", [None, may(1)])
def test_stale_service_is_skipped_without_requesting_pages(warehouse, tmp_path, newest):
    service = make_stub_service(newest, {}, str(tmp_path / "requests"))
    assert load_first_day(warehouse, CRASHES, service) == ("skipped", None, 0, 0)
    assert "$offset" not in (tmp_path / "requests").read_text()


def test_soft_fail_does_not_suppress_service_errors(warehouse):
    service = ApiService(client=ApiClient(send=lambda *_: (403, ""), retry_wait=0))
    expected = ("gate_failed", "newest request: status 403 at try 3", 0, 0)
    assert load_first_day(warehouse, CRASHES, service) == expected
