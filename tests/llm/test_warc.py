import gzip
import io
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.sql import datasource as ds

from martflow.llm import plans, warc, warc_format
from martflow.llm.corpus import SCHEMAS
from martflow.llm.warc_source import WarcDataSource
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.builders import generate_text

CHUNKED = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
RESPONSE = {"warc-type": "response", "Content-Type": warc.HTTP_RESPONSE_CONTENT_TYPE}
# Synthetic records covering typical WARC record types written by a crawler.
RECORDS = [
    warc_format.encode_record({"WARC-Type": "warcinfo"}, b"WARC/1.1\r\n\r\n"),
    warc_format.encode_record(RESPONSE, CHUNKED),
    b"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: one\r\n two\r\n"
    b"Content-Length: 1\r\n\r\n\xff\r\n\r\n",
]
LAYOUTS = {
    "plain.warc": b"".join(RECORDS),
    "whole.warc.gz": gzip.compress(b"".join(RECORDS)),
    "members.warc.gz": b"".join(map(gzip.compress, RECORDS)),
    "sized.warc.gz": b"".join(
        warc_format.encode_gzip_member(record, 1) for record in RECORDS
    ),
}


def make_reader(path, **options):
    source = WarcDataSource(
        {"path": str(path), "header_columns": "note=X-Note", **options}
    )
    return source.reader(source.schema())


def read(reader, *columns):
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [
        tuple(map(row.get, columns)) for batch in batches for row in batch.to_pylist()
    ]


@pytest.mark.parametrize("name", LAYOUTS)
def test_reads_each_layout_and_raises_on_truncated_file(tmp_path, name):
    (tmp_path / name).write_bytes(LAYOUTS[name])
    assert read(make_reader(tmp_path), "record_type", "note", "payload") == [
        ("warcinfo", None, b"WARC/1.1\r\n\r\n"),
        ("response", None, b"abc"),
        ("resource", "one two", b"\xff"),
    ]
    (tmp_path / name).write_bytes(LAYOUTS[name][:-6])
    with pytest.raises((warc_format.WarcError, EOFError), match=name):
        read(make_reader(tmp_path))


@pytest.mark.parametrize(
    "test, kinds",
    [
        (ds.In(("record_type",), ("response", "resource")), ["response", "resource"]),
        (ds.Not(ds.In(("record_type",), ("response", None))), []),
        (ds.Not(ds.StringContains(("note",), "three")), ["resource"]),
        (ds.Not(ds.EqualNullSafe(("note",), "one two")), ["warcinfo", "response"]),
        (ds.LessThan(("content_length",), 2), ["resource"]),
    ],
)
def test_header_filters_are_pushed_down_with_sql_null_semantics(tmp_path, test, kinds):
    (tmp_path / "a.warc").write_bytes(LAYOUTS["plain.warc"])
    reader = make_reader(tmp_path)
    payload_filter = ds.IsNotNull(("payload",))
    assert list(reader.pushFilters([test, payload_filter])) == [payload_filter]
    assert read(reader, "record_type") == list(zip(kinds))


def test_skipped_payloads_are_not_decompressed(tmp_path):
    record = warc_format.encode_record(
        {"WARC-Type": "request"}, generate_text(1, 5000).encode()
    )
    member = warc_format.encode_gzip_member(record, 1)
    # The end of this payload is deliberately corrupted.
    corrupt_member = member[:-2000] + bytes(2000)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_member + LAYOUTS["sized.warc.gz"])
    assert len(read(make_reader(tmp_path, payloads="false"))) == 4
    reader = make_reader(tmp_path)
    with pytest.raises(Exception, match="a.warc.gz"):
        read(reader)
    reader.pushFilters([ds.EqualTo(("record_type",), "response")])
    assert read(reader, "payload") == [(b"abc",)]


def test_partitions_files_by_size_and_ignores_hidden_files(tmp_path):
    for name, size in {
        "a.warc": 90,
        "b.warc": 30,
        "c.warc": 20,
        ".d.warc": 9,
        "e.txt": 9,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = make_reader(f"file:{tmp_path}", partition_bytes="60").partitions()
    assert [[path[-6] for path in partition.value] for partition in partitions] == [
        ["a"],
        ["b", "c"],
    ]


def test_pushed_filters_do_not_leak_into_parent_dataframe(spark, tmp_path, capsys):
    (tmp_path / "a.warc").write_bytes(LAYOUTS["plain.warc"])
    records_df = warc.read_warc(spark, str(tmp_path))
    responses_df = records_df.where("record_type = 'response'")
    responses_df.explain()
    assert "Filter (" not in capsys.readouterr().out
    assert (responses_df.count(), records_df.count()) == (1, 3)


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_html = "é\r\n\r\nWARC/1.1\r\n" * 50_000
    html = {
        1: long_html,
        2: "same",
        3: None,
        4: "",
        5: long_html,
        6: "same",
        7: long_html,
    }
    urls = {1: "http://a.invalid/\r\nWARC-Type: x"}
    rows = [(key, urls.get(key), page) for key, page in html.items()]
    pages_df = make_df(SCHEMAS["pages"], *rows, *rows, (None, None, "x")).selectExpr(
        "*", "1 AS payload"
    )
    warc.archive_pages(pages_df, str(tmp_path), min_revisit_bytes=1)

    actual = collect_sorted_rows(
        warc.read_archived_pages(spark, str(tmp_path)),
        "page_id",
        "refers_to",
        "payload",
    )
    revisit_targets = {1: 7, 2: 6, 5: 7}
    assert actual == [
        (key, revisit_targets.get(key), (page or "").encode())
        for key, page in html.items()
    ]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert len(list(warc_format.read_records(io.BytesIO(decompressed)))) == len(html)
    assert decompressed.count(long_html.encode()) == 1


def test_empty_input_round_trips(spark, tmp_path):
    warc.archive_pages(make_df(SCHEMAS["pages"]), str(tmp_path / "none"))
    assert warc.read_archived_pages(spark, str(tmp_path / "none")).collect() == []


def test_archive_plan_preserves_corpus_payloads(spark, corpus_tables, read_columns):
    pages = [
        (key, html.encode())
        for key, html in sorted(read_columns("pages", "page_id", "html"))
    ]
    expected = [
        (key, len(page), b32encode(sha1(page).digest()).decode()) for key, page in pages
    ]
    assert [
        row[:3] for row in collect_sorted_rows(plans.warc_archive(spark, corpus_tables))
    ] == expected
