"""The ``warc`` data source, which exposes web archives as a table with one row per record."""

from __future__ import annotations

import io
import operator
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from martflow.llm import warc_format

# Column name to WARC header. Filters on these columns are evaluated before the block is read.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
SUFFIXES = (".warc", ".warc.gz")

_BATCH_BYTES = 2**22
_ROW_BYTES = 1024
_FILTER_OPERATORS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, options: value in options
    or (None if None in options else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


class WarcDataSource(ds.DataSource):
    """Reads and appends ``.warc`` and ``.warc.gz`` files on any filesystem PyArrow supports.

    The schema has the ``HEADER_COLUMNS``, the source ``file``, all ``headers`` keyed by lowercase
    name, and the block split into ``http_head`` (HTTP messages only) and ``payload``. Options:

    - ``header_columns``: extra header columns, as comma-separated ``column=Header-Name`` pairs.
    - ``payloads``: ``false`` omits ``http_head`` and ``payload`` and skips block decoding.
    - ``partitions`` and ``partition_bytes``: the minimum partition count and maximum partition
      size. Both are best effort, because files are never split across partitions.
    - ``file_bytes`` and ``level``: the size at which the writer rolls over to a new file, and the
      gzip compression level; 0 writes uncompressed files.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        column_types = dict.fromkeys(
            ["file", *_resolve_header_columns(self.options)], StringType()
        )
        column_types |= {
            "content_length": LongType(),
            "headers": MapType(StringType(), StringType()),
        }
        if self.options.get("payloads", "true").lower() != "false":
            column_types |= {"http_head": StringType(), "payload": BinaryType()}
        return StructType(
            [StructField(name, data_type) for name, data_type in column_types.items()]
        )

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(dict(self.options), schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended to")
        return WarcWriter(dict(self.options))


class WarcReader(ds.DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        self.options, self.schema = options, schema
        self.columns = {
            name: header.lower()
            for name, header in _resolve_header_columns(options).items()
        }
        self.filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self.filters = [
            predicate
            for predicate in filters
            if _get_filter_column(predicate) in self.columns
        ]
        return [predicate for predicate in filters if predicate not in self.filters]

    def partitions(self) -> list[ds.InputPartition]:
        files = _list_archives(self.options["path"])
        target_bytes = sum(file.size for file in files) / int(
            self.options.get("partitions", 1)
        )
        max_bytes = min(target_bytes, int(self.options.get("partition_bytes", 2**27)))
        file_groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if group_bytes and group_bytes + file.size > max_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [ds.InputPartition(paths) for paths in file_groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, path: str) -> Iterator[dict]:
        filesystem, _ = _resolve_filesystem(self.options["path"])
        try:
            with io.BufferedReader(filesystem.open_input_file(path), 2**20) as file:
                for headers, read_block in warc_format.read_records(file):
                    row = {
                        name: headers.get(header)
                        for name, header in self.columns.items()
                    }
                    row["content_length"] = int(row["content_length"])
                    if not all(
                        _evaluate_filter(predicate, row) for predicate in self.filters
                    ):
                        continue
                    if "payload" in self.schema.names:
                        row |= _parse_block_columns(
                            read_block(), row["content_type"] or ""
                        )
                    yield row | {"file": path, "headers": headers}
        except Exception as error:
            error.add_note(f"while reading {path}")
            raise


@dataclass
class WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Stages output in hidden files; commit publishes only those from successful task attempts."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self.path = options["path"]
        self.columns = _resolve_header_columns(options)
        del self.columns["content_length"]
        self.file_bytes = int(options.get("file_bytes", 2**27))
        self.level = int(options.get("level", 1))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, output_dir = _resolve_filesystem(self.path)
        filesystem.create_dir(output_dir)
        chunks = (
            batch[start : start + 256]
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        records = (self._record(row) for chunk in chunks for row in chunk.to_pylist())
        file_names = []
        for first_record in records:
            file_names.append(f"{uuid.uuid4().hex}{SUFFIXES[self.level > 0]}")
            with filesystem.open_output_stream(
                f"{output_dir}/.{file_names[-1]}", compression=None
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self.file_bytes:
                        break
        return WarcCommitMessage(file_names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir = _resolve_filesystem(self.path)
        for file_name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{output_dir}/.{file_name}", f"{output_dir}/{file_name}")

    def _record(self, row: dict) -> bytes:
        column_headers = {
            header: row.get(name) for name, header in self.columns.items()
        }
        reserved_names = {
            "content-length",
            *(
                header.lower()
                for header in column_headers
                if column_headers[header] is not None
            ),
        }
        header_items = row.get("headers") or ()
        extra_headers = {
            name: value
            for name, value in header_items
            if name.lower() not in reserved_names
        }
        headers = {
            name: value
            for name, value in (column_headers | extra_headers).items()
            if value is not None
        }
        block = row.get("payload") or b""
        if row.get("http_head") is not None:
            block = row["http_head"].encode("latin-1") + warc_format.BLANK_LINE + block
        record = warc_format.encode_record(headers, block)
        return (
            warc_format.encode_gzip_member(record, self.level) if self.level else record
        )


def _parse_block_columns(block: bytes, content_type: str) -> dict:
    is_http = content_type.lower().startswith("application/http")
    http_head, payload = warc_format.split_http(block) if is_http else (None, block)
    return {"http_head": http_head, "payload": payload}


def _resolve_header_columns(options: Mapping[str, str]) -> dict[str, str]:
    column_specs = filter(None, options.get("header_columns", "").split(","))
    return HEADER_COLUMNS | dict(spec.strip().split("=") for spec in column_specs)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and a path within it."""
    return fs.FileSystem.from_uri(
        re.sub(r"^file:/+", "/", re.sub(r"^s3a:", "s3:", path))
    )


def _list_archives(path: str) -> list[fs.FileInfo]:
    """Return the file at ``path``, or recursively list the non-hidden archives under it."""
    filesystem, root = _resolve_filesystem(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    return [
        file
        for file in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if file.is_file and file.path.endswith(SUFFIXES)
        if not re.search(r"/[._]", file.path.removeprefix(root.rstrip("/")))
    ]


def _get_filter_column(predicate: ds.Filter) -> str:
    return (
        _get_filter_column(predicate.child)
        if isinstance(predicate, ds.Not)
        else ".".join(predicate.attribute)
    )


def _evaluate_filter(predicate: ds.Filter, row: dict) -> bool | None:
    """Evaluate a predicate with SQL three-valued logic, where comparing with null yields null."""
    value = row[_get_filter_column(predicate)]
    match predicate:
        case ds.Not(child):
            return (
                None
                if (child_result := _evaluate_filter(child, row)) is None
                else not child_result
            )
        case ds.IsNull():
            return value is None
        case ds.IsNotNull():
            return value is not None
        case ds.EqualNullSafe():
            return value == predicate.value
    return (
        None
        if value is None
        else _FILTER_OPERATORS[type(predicate)](value, predicate.value)
    )
