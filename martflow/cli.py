"""The command line: run a plan over input tables, or a job against a warehouse of your own."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from martflow.files import Folder
from martflow.jobs.backfill import backfill
from martflow.jobs.end_to_end import load_and_stage, refresh_marts, start_refresh_stream
from martflow.jobs.ingest import LoadReport, LoadOutcome, ingest
from martflow.jobs.remote import load_from_service
from martflow.operators.intervals import Interval
from martflow.plans import all_plans
from martflow.session import build_session
from martflow.sinks.table import Grain
from martflow.sinks.warehouse import Warehouse
from martflow.sources.city import SOURCES
from martflow.sources.client import ApiClient
from martflow.sources.service import ApiService
from martflow.sources.source import Source
from martflow.sources.source_list import sources_from_yaml
from martflow.sources.tables import FEED_SCHEMA, file_name

TOKEN_VARIABLE = "MARTFLOW_API_TOKEN"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code: 1 if a load or check needs attention."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martflow").setLevel(logging.INFO)
    return args.command(args)


def _cmd_list(_: argparse.Namespace) -> int:
    for name, plan in all_plans().items():
        print(f"{name:32} {plan.__doc__.splitlines()[0]}")
    return 0


def _cmd_run(args: argparse.Namespace) -> int:
    plan = all_plans()[args.plan]
    if args.warehouse and "warehouse" not in inspect.signature(plan).parameters:
        raise SystemExit(f"{args.plan} stores no table and takes no warehouse")
    options = {"warehouse": _warehouse(args)} if args.warehouse else {}
    result_df = plan(_get_session(), args.data, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
    return 0


def _cmd_ingest(args: argparse.Namespace) -> int:
    source = _source(args)
    interval = Interval(args.start, args.end)
    if args.feed:
        return _exit_code_for_reports(
            [ingest(_warehouse(args), source, _feed(args.feed), interval)]
        )
    return _run_service_load(
        args, [replace(source, url=args.url or source.url)], interval, False
    )


def _cmd_backfill(args: argparse.Namespace) -> int:
    source = _source(args)
    interval = Interval.of_days(args.first, args.last)
    if args.feed:
        runs = backfill(
            _warehouse(args), source, _feed(args.feed), args.first, args.last
        )
        return _exit_code_for_reports(runs.values())
    return _run_service_load(
        args, [replace(source, url=args.url or source.url)], interval, True
    )


def _cmd_load_list(args: argparse.Namespace) -> int:
    sources = sources_from_yaml(args.sources.read_text())
    interval = Interval.of_days(args.first, args.last)
    if not args.feeds:
        return _run_service_load(args, sources, interval, True)
    folder = Folder(_get_session(), args.feeds)
    files = {source.feed: file_name(source.feed) for source in sources}
    feeds = {
        name: _feed((folder / file).path)
        for name, file in files.items()
        if folder.has(file)
    }
    report = load_and_stage(_warehouse(args), sources, feeds, interval)
    return _exit_code_for_reports(report.loads) | _exit_code_for_checks(report.checks)


def _cmd_refresh(args: argparse.Namespace) -> int:
    return _exit_code_for_checks(refresh_marts(_warehouse(args)))


def _cmd_follow(args: argparse.Namespace) -> int:
    start_refresh_stream(
        _warehouse(args), every=args.every, exact=True
    ).awaitTermination()
    return 0


def _cmd_compact(args: argparse.Namespace) -> int:
    _warehouse(args).compact(_source(args))
    return 0


def _run_service_load(
    args: argparse.Namespace,
    sources: Sequence[Source],
    interval: Interval,
    scheduled: bool,
) -> int:
    if sources_without_url := [source.name for source in sources if not source.url]:
        raise SystemExit(f"give a url or a feed for {', '.join(sources_without_url)}")
    service = ApiService(
        client=ApiClient(token=os.environ.get(TOKEN_VARIABLE)), sites=args.sites
    )
    runs_df = load_from_service(
        _warehouse(args), sources, service, interval, scheduled=scheduled
    )
    if not (failed_df := runs_df.dropna(subset="problem")).isEmpty():
        failed_df.show(truncate=False)
    counts = runs_df.groupBy("outcome").count().collect()
    return _exit_code_for_outcomes({LoadOutcome(name): count for name, count in counts})


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse.at(_get_session(), args.warehouse, args.grain)


def _feed(path: str) -> DataFrame:
    return _get_session().read.schema(FEED_SCHEMA).parquet(path)


def _source(args: argparse.Namespace) -> Source:
    custom_sources = sources_from_yaml(args.sources.read_text()) if args.sources else []
    sources_by_name = SOURCES | {source.name: source for source in custom_sources}
    if len(sources_by_name) < len(SOURCES) + len(custom_sources):
        raise SystemExit(
            f"the names {', '.join(SOURCES)} belong to the bundled sources"
        )
    if args.source not in sources_by_name:
        raise SystemExit(
            f"unknown source {args.source!r}; choose from {', '.join(sources_by_name)}"
        )
    return sources_by_name[args.source]


def _exit_code_for_reports(reports: Iterable[LoadReport]) -> int:
    return _exit_code_for_outcomes(Counter(report.outcome for report in reports))


def _exit_code_for_checks(checks_df: DataFrame) -> int:
    failed_df = checks_df.where("NOT passed")
    if failed_df.isEmpty():
        return 0
    failed_df.show(truncate=False)
    return 1


def _exit_code_for_outcomes(outcome_counts: Mapping[LoadOutcome, int]) -> int:
    print(", ".join(f"{outcome}: {count}" for outcome, count in outcome_counts.items()))
    return int(any(outcome.needs_attention for outcome in outcome_counts))


def _build_parser() -> argparse.ArgumentParser:
    grain_opts = argparse.ArgumentParser(add_help=False)
    grain_opts.add_argument(
        "--grain", choices=get_args(Grain), default="day", help="for new tables"
    )
    warehouse_opts = argparse.ArgumentParser(add_help=False, parents=[grain_opts])
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="the warehouse's folder"
    )
    source_opts = argparse.ArgumentParser(add_help=False, parents=[warehouse_opts])
    source_opts.add_argument("source", help="a bundled source, or one from --sources")
    source_opts.add_argument(
        "--sources", type=Path, help="a YAML file with further sources"
    )
    api_opts = argparse.ArgumentParser(add_help=False)
    api_opts.add_argument(
        "--sites", type=int, nargs="+", default=[0], help="for {site} in a url"
    )
    input_opts = argparse.ArgumentParser(add_help=False, parents=[api_opts])
    input_group = input_opts.add_mutually_exclusive_group()
    input_group.add_argument("--feed", help="a Parquet table of deliveries")
    input_group.add_argument(
        "--url", help=f"the paged service; a token is read from {TOKEN_VARIABLE}"
    )
    date_opts = argparse.ArgumentParser(add_help=False)
    date_opts.add_argument(
        "--first", type=date.fromisoformat, required=True, help="included"
    )
    date_opts.add_argument(
        "--last", type=date.fromisoformat, required=True, help="included"
    )

    parser = argparse.ArgumentParser(prog="martflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, help_text: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _cmd_list, "list the plans")

    run_parser = add_command(
        "run", _cmd_run, "run a plan over a folder of input tables", grain_opts
    )
    run_parser.add_argument(
        "--warehouse", help="the folder for the plan's tables; by default a new one"
    )
    run_parser.add_argument("plan", choices=all_plans(), metavar="plan")
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--output", help="a new folder for the result; by default its top is shown"
    )

    ingest_parser = add_command(
        "ingest", _cmd_ingest, "load one interval of a source", source_opts, input_opts
    )
    ingest_parser.add_argument(
        "--start", type=datetime.fromisoformat, required=True, help="included"
    )
    ingest_parser.add_argument(
        "--end", type=datetime.fromisoformat, required=True, help="excluded"
    )
    add_command(
        "backfill",
        _cmd_backfill,
        "load every scheduled interval of some days",
        source_opts,
        input_opts,
        date_opts,
    )

    load_list_parser = add_command(
        "load-list",
        _cmd_load_list,
        "load every source of a list",
        warehouse_opts,
        api_opts,
        date_opts,
    )
    load_list_parser.add_argument("sources", type=Path, help="a YAML file of sources")
    load_list_parser.add_argument(
        "--feeds", help="a folder of feeds to read in place of the service"
    )

    add_command(
        "compact",
        _cmd_compact,
        "fold a source's upserted batches into its partitions",
        source_opts,
    )
    add_command(
        "refresh",
        _cmd_refresh,
        "bring both marts up to date and check them",
        warehouse_opts,
    )
    follow_parser = add_command(
        "follow",
        _cmd_follow,
        "refresh and check the marts when a load is signalled",
        warehouse_opts,
    )
    follow_parser.add_argument(
        "--every", help="keep looking at this interval, such as '5 minutes'"
    )
    return parser
