from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martflow.files import Folder, safe_name
from martflow.jobs.ingest import apply_feed
from martflow.sinks.journal import Journal
from martflow.sinks.signals import Signal
from martflow.sinks.warehouse import Warehouse
from martflow.sources.city import COMPLAINTS, NOISE
from tests.builders import (
    complaint,
    list_data_files,
    make_df,
    may,
    may_day,
    make_feed_batch,
)
from tests.compare import collect_sorted_rows

SCHEMA = "day date, k string, v int"
OLD = date(2019, 3, 4)
ROWS = [
    (None, "a", 1),
    (OLD, "a", 1),
    (may_day(1), None, 1),
    (may_day(1), "a", 1),
    (may_day(2), "a", 1),
]


@pytest.fixture(params=["day", "month", "year"])
def table(request, warehouse):
    partitioned_table = warehouse.table("t", SCHEMA, "day", request.param)
    partitioned_table.create(make_df(SCHEMA, *ROWS))
    return partitioned_table


def test_reads_rows_by_date(table):
    assert collect_sorted_rows(table.read()) == ROWS
    assert collect_sorted_rows(table.read([None, may_day(2), may_day(9)])) == [
        ROWS[0],
        ROWS[4],
    ]
    assert collect_sorted_rows(table.read_since(may_day(2))) == [ROWS[4]]
    assert table.latest_day() == may_day(2)
    assert pq.read_table(table.folder.path).num_rows == len(ROWS)


def test_replace_days_clears_days_without_new_rows_and_preserves_other_partitions(
    table,
):
    untouched_files = {
        name for name in list_data_files(table.folder.path) if "=2019" in name
    }
    table.replace_days(
        {None, may_day(2), may_day(3)}, make_df(SCHEMA, (may_day(3), "b", 2))
    )
    assert collect_sorted_rows(table.read()) == [*ROWS[1:4], (may_day(3), "b", 2)]
    assert untouched_files and untouched_files <= list_data_files(table.folder.path)

    table.replace_days({may_day(1), may_day(3)}, make_df(SCHEMA))
    assert table.latest_day() == OLD


def test_replace_keys_is_null_safe_and_preserves_unmatched_rows(table):
    updates = [(None, "a", 2), (may_day(1), None, 2)]
    table.replace_keys(make_df(SCHEMA, *updates), ["day", "k"])
    assert collect_sorted_rows(table.read()) == [
        updates[0],
        ROWS[1],
        updates[1],
        *ROWS[3:],
    ]


def test_create_preserves_existing_rows_and_partition_grain(warehouse):
    warehouse.table("t", SCHEMA, "day", "month").create(make_df(SCHEMA, *ROWS))
    reopened = warehouse.table("t", SCHEMA, "day", "day")
    reopened.create(make_df(SCHEMA))
    assert (reopened.grain, collect_sorted_rows(reopened.read())) == ("month", ROWS)


def test_missing_table_reads_as_empty(warehouse):
    missing = warehouse.table("t", SCHEMA, "day")
    assert (missing.exists(), missing.read().count(), missing.latest_day()) == (
        False,
        0,
        None,
    )


@pytest.mark.parametrize("write", ["create", "overwrite", "append"])
def test_write_rejects_directory_with_unrelated_data(warehouse, write):
    table = warehouse.table("t", SCHEMA, "day")
    df = make_df(SCHEMA, ROWS[1])
    df.write.partitionBy("day").parquet(table.folder.path)
    original_files = list_data_files(table.folder.path)
    with pytest.raises(FileExistsError):
        getattr(table, write)(df)
    assert list_data_files(table.folder.path) == original_files


def test_task_failure_during_overwrite_leaves_table_unchanged(warehouse):
    table = warehouse.table("t", SCHEMA, "day")
    table.create(make_df(SCHEMA, *ROWS))
    failing_expr = F.when(F.col("day") == OLD, F.raise_error("lost task")).otherwise(2)
    with pytest.raises(Exception, match="lost task"):
        table.overwrite(table.read().withColumn("v", failing_expr))
    assert collect_sorted_rows(table.read()) == ROWS


def test_published_table_is_readable_by_name_after_adding_partitions(spark, warehouse):
    table = warehouse.table("t", SCHEMA, "day")
    for rows in (ROWS[:2], ROWS):
        table.overwrite(make_df(SCHEMA, *rows))
        name = warehouse.publish(table, "published", "t")
        assert collect_sorted_rows(spark.table(name), "day", "k", "v") == rows


def test_catalog_name_resolves_to_most_recently_published_table(spark, tmp_path):
    for folder, rows in (("one", ROWS), ("other", ROWS[:2]), ("one", ROWS)):
        warehouse = Warehouse.at(spark, tmp_path / folder)
        table = warehouse.table("t", SCHEMA, "day")
        table.create(make_df(SCHEMA, *rows))
        name = warehouse.publish(table, "contested", "t")
        assert collect_sorted_rows(spark.table(name), "day", "k", "v") == rows


def test_publish_does_not_replace_unrelated_catalog_table(spark, warehouse):
    spark.range(3).write.saveAsTable("default.foreign")
    with pytest.raises(FileExistsError):
        warehouse.publish(warehouse.table("t", SCHEMA, "day"), "default", "foreign")
    assert spark.table("default.foreign").count() == 3


def test_empty_partition_is_dropped_from_catalog_until_repopulated(spark, warehouse):
    table = warehouse.table("t", SCHEMA, "day")

    def publish_and_list_partitions():
        name = warehouse.publish(table, "emptied", "t")
        return [
            partition[4:14]
            for (partition,) in collect_sorted_rows(
                spark.sql(f"SHOW PARTITIONS {name}")
            )
        ]

    table.create(make_df(SCHEMA, *ROWS))
    assert len(publish_and_list_partitions()) == 4
    table.replace_days({None, may_day(2)}, make_df(SCHEMA))
    assert publish_and_list_partitions() == ["2019-03-04", "2026-05-01"]
    table.append(make_df(SCHEMA, ROWS[4]))
    assert publish_and_list_partitions() == ["2019-03-04", "2026-05-01", "2026-05-02"]


@pytest.mark.parametrize("any_order, winner", [(False, "earlier"), (True, "later")])
def test_out_of_order_batch_overwrites_newer_row_unless_any_order(
    warehouse, any_order, winner
):
    for fetched_on, status in ((3, "later"), (2, "earlier")):
        feed = make_feed_batch(fetched_on, complaint("a", status=status))
        apply_feed(warehouse, COMPLAINTS, feed, any_order=any_order)
    assert collect_sorted_rows(warehouse.landing(COMPLAINTS).records(), "status") == [
        (winner,)
    ]


def test_aborted_upsert_writes_nothing(warehouse):
    landing = warehouse.landing(NOISE)
    batch = NOISE.last_deliveries(make_feed_batch(1, complaint("a")))
    with pytest.raises(KeyboardInterrupt), landing.upserting(batch):
        raise KeyboardInterrupt
    assert (landing.read().count(), landing.position().noted) == (0, 0)


def test_journal_tracks_length_and_entries_across_appends(warehouse):
    journal = Journal(warehouse.folder / "notes")
    assert journal.last() is None
    for index in range(10):
        assert len(journal) == index
        journal.append([index])
    assert (journal.note(2), journal.last()) == ([2], [9])


def test_signals_round_trip(warehouse):
    assert warehouse.signals.read().count() == 0
    warehouse.signals.send(Signal("a", may(1), may(2), 5), Signal("b"))
    signals_df = warehouse.signals.read().dropna(subset="sent_at").drop("sent_at")
    assert collect_sorted_rows(signals_df) == [
        ("a", may(1), may(2), 5),
        ("b", None, None, None),
    ]


def test_warehouse_accepts_uri_with_spaces(spark, tmp_path):
    warehouse = Warehouse.at(spark, f"file:{tmp_path}/a b/")
    for _ in range(2):
        apply_feed(warehouse, NOISE, make_feed_batch(1, complaint("a")))
    assert warehouse.landing(NOISE).records().count() == 1


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "kept").touch()
    with Folder(spark, str(tmp_path)).temporary_child() as child:
        child.write_note("note.json", 1)
        assert Path(child.path, "note.json").exists()
    assert [entry.name for entry in tmp_path.iterdir()] == ["kept"]


def test_folder_listing_handles_special_characters_and_skips_hidden_files(
    spark, tmp_path
):
    folder = Folder(spark, str(tmp_path))
    names = {"a,b", "c d\ne", "_day=1", "%2F"}
    assert list(folder.names()) == []
    for name in (*names, "_note", ".draft"):
        (tmp_path / name).touch()
    assert set(folder.names()) == names


def test_safe_names_are_unique_single_path_segments():
    raw_names = [
        "landed_noise",
        "Landed_noise",
        "",
        "..",
        "a/b",
        "a-b",
        "_x",
        "x" * 300,
        "x" * 301,
    ]
    names = [safe_name(raw_name) for raw_name in raw_names]
    assert names[0] == "landed_noise" and len(set(names)) == len(raw_names)
    assert all(
        len(name) < 200 and name[0] not in "._" and "/" not in name for name in names
    )
