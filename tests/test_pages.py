from datetime import timedelta

from martflow.jobs.routing import load_page_files
from martflow.sources.city import COMPLAINTS
from martflow.sources.pages import PagedExtracts, save_page_files
from martflow.sources.tables import SCHEMAS
from tests.builders import as_json, complaint, make_df, may
from tests.compare import collect_sorted_rows

FULL = as_json([complaint("a"), complaint("b")])
SHORT = as_json([complaint("a")])


def make_responses(*responses):
    """Build API responses (page size 2) from (extract_id, page, status, body) in arrival order."""
    rows = [
        (
            i,
            extract_id,
            may(1),
            may(2),
            page,
            2,
            status,
            may(3) + timedelta(microseconds=i),
            body,
        )
        for i, (extract_id, page, status, body) in enumerate(responses)
    ]
    return make_df(SCHEMAS["api_pages"], *rows)


def test_audit_classifies_each_extract_outcome():
    retried = [
        (1, 0, 429, None),
        (1, 0, 200, FULL),
        (1, 1, 200, SHORT),
        (1, 2, 500, None),
    ]
    missing_page = [(2, 0, 200, FULL), (2, 2, 200, SHORT)]
    last_attempt_failed = [(3, 0, 200, SHORT), (3, 0, None, None)]
    over_page_cap = [*[(6, page, 200, FULL) for page in range(60)], (6, 60, 200, "[]")]
    malformed = [(4, 0, 200, FULL[:-1]), (5, -1, 200, SHORT)]
    extracts = PagedExtracts(
        make_responses(
            *retried, *missing_page, *last_attempt_failed, *malformed, *over_page_cap
        )
    )
    assert collect_sorted_rows(extracts.audit(COMPLAINTS, page_cap=50)) == [
        (1, "complete", 1, 3, 2, 4, False),
        (2, "missing_page", 1, 2, 2, 2, False),
        (3, "http_error", 0, 0, 0, 2, False),
        (4, "bad_body", 0, 0, 0, 1, False),
        (5, "missing_page", 0, 0, 0, 1, False),
        (6, "complete", 60, 120, 2, 61, True),
    ]
    assert collect_sorted_rows(extracts.records().groupBy("extract_id").count()) == [
        (1, 3),
        (6, 120),
    ]
    assert collect_sorted_rows(extracts.failures(), "extract_id") == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_loads_valid_page_files_and_quarantines_malformed_ones(warehouse):
    updated_page = as_json(
        [complaint("a", status="earlier"), complaint("a", status="last")]
    )
    responses_df = make_responses(
        (1, 0, 200, FULL),
        (2, 0, 200, updated_page),
        (3, 0, 200, "["),
        (4, 0, 500, FULL),
    )
    archive = warehouse.folder / "pages"
    for _ in range(2):
        save_page_files(responses_df, archive)
        assert collect_sorted_rows(
            load_page_files(warehouse, COMPLAINTS, archive), "response_id"
        ) == [(2,)]
        stored_df = warehouse.landing(COMPLAINTS).records()
        assert collect_sorted_rows(stored_df, "unique_key", "status") == [
            ("a", "last"),
            ("b", None),
        ]
