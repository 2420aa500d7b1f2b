from os.path import getsize
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from martflow.llm import storage


@pytest.fixture(scope="session")
def corpus_tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def read_columns(corpus_tables):
    def read(table_name, *columns):
        table = pq.read_table(
            f"{corpus_tables}/{table_name}.parquet", columns=list(columns)
        )
        return list(zip(*table.to_pydict().values(), strict=True))

    return read


@pytest.fixture(scope="session")
def texts(read_columns):
    return dict(read_columns("documents", "doc_id", "text"))


@pytest.fixture
def stored_pairs(monkeypatch):
    """Record the row count of each line-pair table written to storage."""
    counts, original_write = [], storage._written

    def write_and_count_pairs(df, directory):
        written_df = original_write(df, directory)
        if written_df.columns == ["line", "other"]:
            counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(storage, "_written", write_and_count_pairs)
    return counts


@pytest.fixture
def stored_bytes(monkeypatch):
    """Record the size in bytes of each table written to storage."""
    sizes, original_write = [], storage._written

    def write_and_record_size(df, directory):
        written_df = original_write(df, directory)
        sizes.append(
            sum(getsize(urlparse(file).path) for file in written_df.inputFiles())
        )
        return written_df

    monkeypatch.setattr(storage, "_written", write_and_record_size)
    return sizes
