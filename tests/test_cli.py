import pytest

from martflow.cli import main
from martflow.jobs.marts import CrossSourceMart
from martflow.plans import all_plans
from tests.builders import complaint, crash, make_feed_batch
from tests.compare import collect_sorted_rows


def test_list_prints_every_plan_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_plans().keys()


def test_run_writes_plan_result_to_output_directory(spark, awkward_tables, tmp_path):
    output = str(tmp_path / "trips")
    assert (
        main(["run", "stage_trips", "--data", awkward_tables, "--output", output]) == 0
    )
    assert spark.read.parquet(output).count() == 40


def test_commands_load_and_refresh_warehouse(warehouse, tmp_path):
    def run_cli(command, feed=None):
        args = [*command.split(), "--warehouse", warehouse.folder.path]
        return main([*args, "--feed", str(tmp_path / feed)] if feed else args)

    make_feed_batch(
        1, complaint("a"), complaint("b", None, "2026-05-03")
    ).write.parquet(str(tmp_path / "c"))
    make_feed_batch(1, crash("a", 1), crash("b", 2)).write.parquet(str(tmp_path / "x"))

    assert run_cli("ingest complaints --start 2026-05-01 --end 2026-05-02", "c") == 0
    assert run_cli("backfill crashes --first 2026-05-01 --last 2026-05-03", "x") == 0
    assert run_cli("refresh") == 0
    assert collect_sorted_rows(
        CrossSourceMart(warehouse).read(), "complaint_count", "crash_count"
    ) == [(1, 1)]

    assert run_cli("ingest complaints --start 2026-05-04 --end 2026-05-05", "c") == 1
    assert run_cli("ingest complaints --start 2026-05-02 --end 2026-05-04", "c") == 0
    assert run_cli("compact complaints") == 0
    assert run_cli("refresh") == 1
    with pytest.raises(SystemExit, match="unknown source"):
        run_cli("ingest ferries --start 2026-05-01 --end 2026-05-02", "c")


def test_load_list_ingests_stages_and_validates_source_from_config(
    spark, warehouse, tmp_path
):
    config_path = tmp_path / "sources.yaml"
    config_path.write_text("""
        sources:
          - source_name: boats
            feed_table: harbour_feed
            primary_key: unique_key
            freshness_field: created_date
            asset_uri: boats
            columns:
              knots: number
              pier: {field: Pier, type: integer, required: true}
    """)
    records = [complaint("a", knots="7.5", Pier=2.5), complaint("b", knots="n/a")]
    make_feed_batch(1, *records).write.parquet(str(tmp_path / "harbour_feed.parquet"))
    options = (
        f"--first 2026-05-01 --last 2026-05-01 --warehouse {warehouse.folder.path}"
    )
    assert main(f"load-list {config_path} --feeds {tmp_path} {options}".split()) == 1
    assert spark.table("raw_boats.records").count() == 2
    staged_rows = collect_sorted_rows(
        spark.table("stage_boats"), "unique_key", "knots", "pier"
    )
    assert staged_rows == [("a", 7.5, 3), ("b", None, None)]
