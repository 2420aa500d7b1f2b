"""Tests for credential scanning. All credentials in this file are fake."""

from martflow.llm import plans
from martflow.llm.corpus import SCHEMAS
from martflow.llm.credentials import scan_credentials
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm import plain
from tests.llm.builders import generate_text, make_dirty_corpus

DOCS_WITH_OWNER_SCHEMA = "doc_id bigint, text string, org string, project string"
OWN = "ghp_" + "q7Zk2mW9" * 5
COPIED = "ghp_" + "R4tb8Lx3" * 5


def test_classifies_single_owner_token_as_live_and_shared_token_as_example():
    rows = [
        *((n, f"é {OWN}", "one", f"project {n % 12}") for n in range(30)),
        *(
            (100 + n, COPIED, org, None)
            for n, org in enumerate(["one", "two", None, None])
        ),
        (200, "password = changeme1", "one", "docs"),
        (201, f"token: {COPIED}", "two", "docs"),
        (202, "https://user:s3cr3tw0rd9@host.invalid/", "two", "docs"),
    ]
    findings = dict(
        scan_credentials(
            make_df(DOCS_WITH_OWNER_SCHEMA, *rows), "org", "project"
        ).collect()
    )
    fields = ("kind", "start", "n_owners", "n_repositories", "verdict", "reported")
    samples = [findings[doc_id] for doc_id in (0, 100, 200, 201, 202)]
    assert [
        [tuple(finding[name] for name in fields) for finding in doc_findings]
        for doc_findings in samples
    ] == [
        [("vendor", 2, 1, 12, "live", True)],
        [("vendor", 0, 3, 4, "example", False)],
        [("assign", 0, 1, 1, "placeholder", True)],
        [("assign", 0, 3, 4, "example", True)],
        [("url", 13, 1, 1, "live", True)],
    ]
    assert findings[0][0].secret_sha256 == plain.digest(OWN) and OWN not in str(
        findings
    )


def test_base_secret_spans_match_reference_on_boundary_cases(spark, tmp_path):
    edge_cases = [
        f"😀 API_KEY':  '{'a' * 24} apikey={'b' * 5} ",
        "ſecret=123456 toKen=123456 token=token=1234567",
        f"AKIA{'A' * 15} AKIAKIA{'7' * 24} {'0' * 23} xAKIA{'B' * 16}x Passwd\t=123456",
        f"{generate_text(1, 60_000)} {'f' * 100_000} password{' ' * 9000}",
        *(None, ""),
    ]
    rows = [(n, text, None, None, None) for n, text in enumerate(edge_cases)]
    make_df(SCHEMAS["documents"], *rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_sorted_rows(plans.secret_scan(spark, str(tmp_path)))
    assert [row[1:5] for row in actual] == list(map(plain.base_secrets, edge_cases))
    assert (actual[0][5], actual[-1][5]) == ("assign:2:38,hex:14:38", "")


def test_assignment_span_includes_name_but_only_value_is_hashed():
    docs_df = make_df(
        DOCS_WITH_OWNER_SCHEMA,
        (1, "é token = 'abc123' PASSWD:abc123 secret=short", "one", "docs"),
    )
    ((_, findings),) = scan_credentials(docs_df, "org", "project").collect()
    assert [(finding.start, finding.end) for finding in findings] == [(2, 17), (19, 32)]
    assert {finding.secret_sha256 for finding in findings} == {plain.digest("abc123")}


def test_handles_dirty_and_empty_tables():
    docs_df = make_dirty_corpus({1: OWN, 2: None}, "owner", "repo", "findings", "start")
    actual = collect_sorted_rows(scan_credentials(docs_df, "repo", "owner"))
    assert [(doc_id, len(findings)) for doc_id, findings in actual] == [(1, 1), (2, 0)]
    assert (
        scan_credentials(make_df(DOCS_WITH_OWNER_SCHEMA), "org", "project").collect()
        == []
    )


def test_secret_scan_matches_reference_on_corpus(spark, corpus_tables, texts):
    expected = [
        (doc_id, *plain.base_secrets(text)) for doc_id, text in sorted(texts.items())
    ]
    assert [
        row[:5] for row in collect_sorted_rows(plans.secret_scan(spark, corpus_tables))
    ] == expected
