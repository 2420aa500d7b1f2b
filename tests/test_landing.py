"""Test the I/O and shuffle cost of upserts and compaction, and recovery after an interruption."""

import re
from contextlib import suppress

import pytest
from pyspark.sql import DataFrameWriter

from martflow.jobs.ingest import apply_feed
from martflow.operators import merge
from martflow.operators.diff import fingerprint, fingerprints
from martflow.sinks.journal import Journal
from martflow.sinks.landing import UnfinishedCompactionError
from martflow.sinks.table import DatePartitionedTable
from martflow.sources.city import NOISE
from tests.builders import complaint, list_data_files, landed, may_day, make_feed_batch
from tests.compare import collect_sorted_rows

SEED_RECORDS = [complaint("moves", 1), complaint("neighbour", 1), complaint("stays", 2)]
BATCH = [complaint("moves", 3), complaint("new", None)]
EXPECTED_ROWS = [
    ("moves", may_day(3)),
    ("neighbour", may_day(1)),
    ("new", None),
    ("stays", may_day(2)),
]


@pytest.fixture
def landing(warehouse):
    table = warehouse.landing(NOISE)
    table.create(landed(NOISE, *SEED_RECORDS))
    return table


def collect_event_days(landing):
    return collect_sorted_rows(landing.read(), "unique_key", "event_day")


def test_upsert_is_append_only_and_compaction_rewrites_only_stale_partitions(
    warehouse, landing
):
    files = list_data_files(landing.folder.path)
    seed_position = landing.position()
    assert apply_feed(warehouse, NOISE, make_feed_batch(2, *BATCH)) == 2
    assert files <= list_data_files(landing.folder.path)

    for _ in range(2):
        assert collect_event_days(landing) == EXPECTED_ROWS
        assert collect_sorted_rows(landing.read([may_day(1)]), "unique_key") == [
            ("neighbour",)
        ]
        assert landing.changed_days(seed_position, landing.position()) == {
            None,
            may_day(1),
            may_day(3),
        }
        landing.compact()
    rewritten_files = files - list_data_files(landing.folder.path)
    assert {name.partition("/")[0] for name in rewritten_files} == {
        "event_day=2026-05-01"
    }
    assert not any("_batches" in name for name in landing.read().inputFiles())


def test_compacting_insert_only_batch_rewrites_no_files(warehouse, landing):
    files = list_data_files(landing.folder.path)
    apply_feed(warehouse, NOISE, make_feed_batch(2, complaint("new", 1)))
    landing.compact()
    assert files <= list_data_files(landing.folder.path)
    assert landing.read().count() == len(SEED_RECORDS) + 1


@pytest.mark.parametrize("any_order", [False, True])
def test_in_order_batch_does_not_read_existing_data(
    warehouse, landing, monkeypatch, any_order
):
    apply_feed(
        warehouse, NOISE, make_feed_batch(2, complaint("moves", 9)), any_order=any_order
    )
    with monkeypatch.context() as patch:
        patch.delattr(DatePartitionedTable, "read")
        apply_feed(warehouse, NOISE, make_feed_batch(3, *BATCH), any_order=any_order)
    assert (collect_event_days(landing), landing.latest_day()) == (
        EXPECTED_ROWS,
        may_day(3),
    )


def test_compaction_does_not_shuffle_unchanged_rows(
    warehouse, landing, monkeypatch, capsys
):
    apply_feed(warehouse, NOISE, make_feed_batch(2, *BATCH))
    shuffled_keys = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        writer._df.explain()
        if "Exchange hashpartitioning" in capsys.readouterr().out:
            shuffled_keys.extend(collect_sorted_rows(writer._df, "unique_key"))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    landing.compact()
    assert shuffled_keys == [("moves",), ("new",)]


def test_batches_over_broadcast_limit_are_fingerprinted_before_shuffle(
    warehouse, landing, monkeypatch, capsys
):
    for day, batch in enumerate(
        [[complaint("moves", 9), complaint("once", 9)], BATCH], 2
    ):
        apply_feed(warehouse, NOISE, make_feed_batch(day, *batch))
        day_filters = [None, [may_day(1)], [may_day(9), None]]
        expected_rows = [
            collect_sorted_rows(landing.read(days)) for days in day_filters
        ]
        expected_fingerprints = collect_sorted_rows(fingerprints(landing.records()))
        with monkeypatch.context() as patch:
            patch.setattr(merge, "BROADCAST_LIMIT_BYTES", 0)
            assert [
                collect_sorted_rows(landing.read(days)) for days in day_filters
            ] == expected_rows
            fingerprints_df = landing.select(fingerprint(landing.record_columns))
        fingerprints_df.explain("formatted")
        plan_before_join = re.split(r"\(\d+\) \w+Join", capsys.readouterr().out)[0]
        assert "sha2" in plan_before_join
        assert collect_sorted_rows(fingerprints_df) == expected_fingerprints


def test_interrupted_partition_overwrite_loses_no_rows(warehouse, landing, monkeypatch):
    apply_feed(warehouse, NOISE, make_feed_batch(2, BATCH[0]))
    original_overwrite = DatePartitionedTable.overwrite_partitions

    def truncate_partitions_and_interrupt(table, days, rows, **options):
        original_overwrite(table, days, rows.limit(0))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, suppress(KeyboardInterrupt):
        patch.setattr(
            DatePartitionedTable,
            "overwrite_partitions",
            truncate_partitions_and_interrupt,
        )
        landing.compact()
    with pytest.raises(UnfinishedCompactionError):
        landing.read()
    apply_feed(warehouse, NOISE, make_feed_batch(3, BATCH[1]))
    assert collect_event_days(landing) == EXPECTED_ROWS


def test_compaction_interrupted_after_append_creates_no_duplicates(
    warehouse, landing, monkeypatch
):
    apply_feed(warehouse, NOISE, make_feed_batch(2, *BATCH))
    original_append = Journal.append
    with monkeypatch.context() as patch:
        patch.setattr(
            Journal,
            "append",
            lambda journal, entry: entry["step"] == "folded"
            or original_append(journal, entry),
        )
        landing.compact()
    assert collect_event_days(landing) == EXPECTED_ROWS
    landing.compact()
    assert (
        collect_sorted_rows(landing.compacted.read(), "unique_key", "event_day")
        == EXPECTED_ROWS
    )


def test_published_table_matches_landing_records(spark, warehouse, landing):
    for day, record in enumerate([complaint("moves", 9), *BATCH], 2):
        apply_feed(warehouse, NOISE, make_feed_batch(day, record))
    assert warehouse.publish_landing(NOISE) == NOISE.target_table
    expected = collect_sorted_rows(landing.records())
    assert collect_sorted_rows(spark.table(NOISE.target_table)) == expected
    warehouse.compact(NOISE)
    assert collect_sorted_rows(spark.table(NOISE.target_table)) == expected
