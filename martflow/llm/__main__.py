"""Run a corpus operator with its production settings over a folder of corpus tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from martflow.llm import plans
from martflow.session import build_session

PLANS = (
    plans.quality_rules,
    plans.warc_archive,
    plans.pii_pseudonyms,
    plans.near_duplicates,
    plans.line_dedup,
    plans.secret_scan,
    plans.benchmark_decontamination,
    plans.toxicity_scores,
    plans.suffix_dedup,
    plans.sequence_packing,
)


def main(argv: Sequence[str] | None = None) -> None:
    plans_by_name = {plan.__name__: plan for plan in PLANS}
    parser = argparse.ArgumentParser(prog="martflow.llm", description=__doc__)
    parser.add_argument("plan", choices=plans_by_name)
    parser.add_argument("--data", required=True, help="the folder of corpus tables")
    parser.add_argument(
        "--output", help="a new folder for the result; by default its top is shown"
    )
    args = parser.parse_args(argv)

    result = plans_by_name[args.plan](
        SparkSession.getActiveSession() or build_session(), args.data
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
