"""Data quality checks for the marts: invariants and reconciliation against their sources."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.clock import date_literal
from martflow.models import daily
from martflow.models.activity import CASUALTY_COLUMNS, MART_KEYS, crash_severity
from martflow.models.cross_source import SOURCE_COLUMNS, RATIOS
from martflow.models.staging import normalize_borough
from martflow.operators.checks import (
    Expectations,
    find_rule_violations,
    find_duplicate_keys,
)
from martflow.operators.ranking import covering_sample
from martflow.sources.city import BOROUGH_LABELS, UNKNOWN_BOROUGH


def invariants() -> dict[str, Column]:
    """Return the predicates every cross-source mart row must satisfy, keyed by rule name."""
    rules = {
        spec.count: F.col(spec.count).isNull() == ~F.col(spec.covered)
        for spec in SOURCE_COLUMNS
    }
    covered_values = [
        F.when(F.col(spec.covered), F.col(name))
        for spec in SOURCE_COLUMNS
        for name in (spec.count, *spec.totals)
    ]
    rules["non_negative"] = F.least(F.lit(0), *covered_values) == 0
    for name, divisor in RATIOS.items():
        is_undefined = F.col("complaint_count").isNull() | (
            F.coalesce(divisor, F.lit(0)) == 0
        )
        rules[name] = F.col(name).isNull() == is_undefined
    return rules


def cross_source_expectations() -> Expectations:
    """Return the data quality expectations for the cross-source mart."""
    return Expectations(
        unique=MART_KEYS,
        not_null=[*MART_KEYS, *[spec.covered for spec in SOURCE_COLUMNS]],
        accepted={"borough": BOROUGH_LABELS},
        rules=invariants(),
    )


def find_invariant_violations(mart: DataFrame) -> DataFrame:
    """Return one row per cross-source mart key and violated rule."""
    return find_rule_violations(mart, MART_KEYS, invariants(), "rule_name")


def find_casualty_total_mismatches(mart: DataFrame, crashes: DataFrame) -> DataFrame:
    """Return covered totals that differ from all-or-null sums recomputed from staged crashes."""
    mart_totals = mart.where("crashes_covered").unpivot(
        MART_KEYS, CASUALTY_COLUMNS, "measure", "mart_total"
    )
    source_totals = crash_severity(crashes).withColumnRenamed(
        "crash_date", "activity_date"
    )
    expected = F.when(F.col("crash_count").isNull(), 0).otherwise(F.col("persons"))
    return (
        mart_totals.join(source_totals, [*MART_KEYS, "measure"], "left")
        .select(*MART_KEYS, "measure", "mart_total", expected.alias("expected_total"))
        .where(~F.col("mart_total").eqNullSafe(F.col("expected_total")))
    )


def reconcile(mart: DataFrame, rollup: DataFrame) -> DataFrame:
    """Reconcile mart counts against the rollup, returning a ``verdict`` per key and source.

    Covered counts must equal the source count, and uncovered counts must be null.
    """
    count_structs = [
        F.struct(
            F.lit(spec.source).alias("source_name"),
            F.col(spec.covered).alias("covered"),
            F.col(spec.count).alias("mart_count"),
        )
        for spec in SOURCE_COLUMNS
    ]
    source_counts = rollup.select(
        *MART_KEYS, "source_name", F.col("record_count").alias("source_count")
    )
    covered = F.col("covered")
    mart_count = F.col("mart_count")
    verdict = (
        F.when(covered & (mart_count == F.col("source_count")), "match")
        .when(~covered & mart_count.isNull(), "uncovered")
        .otherwise("mismatch")
    )
    return (
        mart.select(*MART_KEYS, F.inline(F.array(*count_structs)))
        .join(source_counts, [*MART_KEYS, "source_name"], "left")
        .fillna(0, ["source_count"])
        .withColumn("verdict", verdict)
    )


def reconciliation_sample(mart: DataFrame, sample_size: int = 10) -> DataFrame:
    """Sample rows for manual reconciliation.

    Targets four cases: an unknown borough, full coverage, a true zero count and a coverage gap.
    """
    all_covered = F.least(*[spec.covered for spec in SOURCE_COLUMNS])
    has_zero_count = F.least(*[spec.count for spec in SOURCE_COLUMNS]) == 0
    cases = [
        F.col("borough") == UNKNOWN_BOROUGH,
        all_covered,
        has_zero_count,
        ~all_covered,
    ]
    return covering_sample(mart, MART_KEYS, cases, "borough", sample_size)


def rows_past_frontier(
    mart: DataFrame, crash_frontier: date | None, limit: int = 5
) -> DataFrame:
    """Return the first rows after the crash frontier, which must show crashes as uncovered."""
    frontier = date_literal(crash_frontier)
    columns = ["complaint_count", "c311_covered", "crash_count", "crashes_covered"]
    past_frontier = mart.where(F.col("activity_date") > frontier)
    return (
        past_frontier.select(*MART_KEYS, *columns, frontier.alias("crash_frontier"))
        .orderBy(*MART_KEYS)
        .limit(limit)
    )


def find_relabelling_collisions(daily_mart: DataFrame) -> DataFrame:
    """Return the daily mart keys that would become duplicates if boroughs were normalized."""
    normalized = daily_mart.withColumn("borough", normalize_borough(F.col("borough")))
    return find_duplicate_keys(
        normalized, daily.KEYS, F.sum("complaint_count").alias("complaint_count")
    )
