"""The cross-source mart: complaint, crash and noise counts per day and borough.

A source covers the days it has published. A missing count is 0 on covered days and null on
uncovered days. Noise is a subset of complaints and is never added to or subtracted from them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.clock import MIN_TIMESTAMP, timestamp_literal
from martflow.models.activity import CASUALTY_COLUMNS, MART_KEYS, daily_rollup
from martflow.operators.coverage import (
    is_covered,
    count_if_covered,
    total_if_covered,
    safe_divide,
    spine_join,
)
from martflow.operators.intervals import find_fully_covered_days
from martflow.operators.merge import semi_join_on_keys, replace_by_key
from martflow.operators.reshape import aggregate_to_rows
from martflow.session import checkpointed

Frontiers = Mapping[str, date | None]
Watermarks = Mapping[str, datetime]


@dataclass(frozen=True)
class SourceColumns:
    """The mart columns a source populates, and the source whose latest day sets its frontier."""

    source: str
    count: str
    covered: str
    watermark: str
    frontier_of: str
    totals: tuple[str, ...] = ()


# Noise is filtered from the complaint feed and shares its frontier. Using its own latest day would
# make a day with no noise complaints look unpublished.
SOURCE_COLUMNS = (
    SourceColumns(
        source="complaints",
        count="complaint_count",
        covered="c311_covered",
        watermark="_c311_loaded_at_hwm",
        frontier_of="complaints",
    ),
    SourceColumns(
        source="crashes",
        count="crash_count",
        covered="crashes_covered",
        watermark="_crashes_loaded_at_hwm",
        frontier_of="crashes",
        totals=CASUALTY_COLUMNS,
    ),
    SourceColumns(
        source="noise",
        count="noise_count",
        covered="noise_covered",
        watermark="_noise_loaded_at_hwm",
        frontier_of="complaints",
    ),
)

# Each ratio divides ``complaint_count`` by the named column.
RATIOS = {
    "complaints_per_crash": "crash_count",
    "complaints_per_person_injured": "persons_injured",
}
METADATA_COLUMNS = tuple(spec.watermark for spec in SOURCE_COLUMNS)
SCHEMA = """
    activity_date date, borough string, complaint_count bigint, c311_covered boolean,
    crash_count bigint, persons_injured bigint, persons_killed bigint, crashes_covered boolean,
    noise_count bigint, noise_covered boolean, complaints_per_crash double,
    complaints_per_person_injured double, _c311_loaded_at_hwm timestamp_ntz,
    _crashes_loaded_at_hwm timestamp_ntz, _noise_loaded_at_hwm timestamp_ntz
"""


def build_dated_rollup(activity: DataFrame) -> DataFrame:
    """Build and checkpoint the daily rollup, excluding records with a null date.

    This is the only scan of the records. Downstream steps process a few rows per calendar day.
    """
    return checkpointed(daily_rollup(activity)).where(
        F.col("activity_date").isNotNull()
    )


def frontiers_from_latest_days(latest_days: Frontiers) -> Frontiers:
    """Return each source's frontier, given the latest day of each source that has data."""
    return {spec.source: latest_days.get(spec.frontier_of) for spec in SOURCE_COLUMNS}


def frontiers_from_rollup(rollup: DataFrame) -> Frontiers:
    latest_days = rollup.groupBy("source_name").agg(F.max("activity_date"))
    return frontiers_from_latest_days(dict(latest_days.collect()))


def watermarks_of(mart: DataFrame) -> Watermarks:
    """Return the mart's high-water mark for each source. Sources load independently."""
    latest = mart.agg(
        *[F.max(spec.watermark).alias(spec.source) for spec in SOURCE_COLUMNS]
    ).first()
    return {
        source: loaded_at or MIN_TIMESTAMP
        for source, loaded_at in latest.asDict().items()
    }


def cross_source_daily(
    rollup: DataFrame, frontiers: Frontiers | None = None
) -> DataFrame:
    """Build the mart from a dated rollup. For a subset of days, pass the global ``frontiers``."""
    frontiers = frontiers_from_rollup(rollup) if frontiers is None else frontiers
    return _apply_coverage(
        _join_source_rollups(rollup).withColumns(_coverage_flags(frontiers))
    )


def build_mart_from_manifest(rollup: DataFrame, manifest: DataFrame) -> DataFrame:
    """Build the mart, marking a day covered only if the source's loaded intervals fully span it."""
    days = find_fully_covered_days(
        manifest, ["source_name"], "interval_start", "interval_end", "activity_date"
    )
    flags = days.groupBy("activity_date").agg(
        *[
            F.bool_or(F.col("source_name") == spec.source).alias(spec.covered)
            for spec in SOURCE_COLUMNS
        ]
    )
    flagged = _join_source_rollups(rollup).join(flags, "activity_date", "left")
    return _apply_coverage(
        flagged.fillna(False, [spec.covered for spec in SOURCE_COLUMNS])
    )


def drop_metadata_columns(mart: DataFrame) -> DataFrame:
    """Drop the watermark columns from the mart."""
    return mart.drop(*METADATA_COLUMNS)


def get_publication_frontiers(activity: DataFrame) -> DataFrame:
    """Return each source's latest day, frontier, frontier lag behind complaints, and watermark."""

    def max_for_source(column: str, source: str) -> Column:
        is_dated_source_row = (F.col("source_name") == source) & F.col(
            "activity_date"
        ).isNotNull()
        return F.max(F.when(is_dated_source_row, F.col(column)))

    def summarize_source(spec: SourceColumns) -> Column:
        frontier = max_for_source("activity_date", spec.frontier_of)
        last_loaded_at = max_for_source("_loaded_at", spec.source)
        return F.struct(
            F.lit(spec.source).alias("source_name"),
            max_for_source("activity_date", spec.source).alias("latest_day"),
            frontier.alias("frontier"),
            F.datediff(max_for_source("activity_date", "complaints"), frontier).alias(
                "lag_days"
            ),
            F.coalesce(last_loaded_at, timestamp_literal(MIN_TIMESTAMP)).alias(
                "watermark"
            ),
        )

    return aggregate_to_rows(activity, [], map(summarize_source, SOURCE_COLUMNS))


def build_watermark_filters(
    watermarks: Watermarks, loaded_at_col: str
) -> dict[str, Column]:
    """Build a predicate per source matching its rows loaded at or after its watermark.

    The bound is inclusive so that ties are not missed; reprocessing the last load is idempotent.
    """
    return {
        source: (F.col("source_name") == source)
        & (F.col(loaded_at_col) >= timestamp_literal(watermark))
        for source, watermark in watermarks.items()
    }


def coverage_advanced(frontiers: Frontiers) -> Column:
    """Return true for a stored row that any source has gone from not covering to covering."""
    return reduce(
        or_,
        [
            covered & ~F.col(flag_col)
            for flag_col, covered in _coverage_flags(frontiers).items()
        ],
    )


def coverage_changed(frontiers: Frontiers) -> Column:
    """Return true for a stored row that has gained coverage or, after a revision, lost it."""
    return reduce(
        or_,
        [
            covered != F.col(flag_col)
            for flag_col, covered in _coverage_flags(frontiers).items()
        ],
    )


def build_refresh_plan(
    stored_mart: DataFrame,
    rollup: DataFrame,
    frontiers: Frontiers,
    watermarks: Watermarks | None = None,
) -> DataFrame:
    """Return the ``rollup`` keys to recompute when refreshing ``stored_mart``, with reason flags."""
    filters = build_watermark_filters(
        watermarks or watermarks_of(stored_mart), "last_loaded_at"
    )
    reasons = [
        F.bool_or(predicate).alias(f"{source}_changed")
        for source, predicate in filters.items()
    ]
    advanced = stored_mart.select(
        *MART_KEYS, coverage_advanced(frontiers).alias("coverage_advanced")
    )
    plan = (
        rollup.groupBy(*MART_KEYS)
        .agg(*reasons)
        .join(advanced, list(MART_KEYS), "left")
        .fillna(False)
    )
    return plan.where(F.greatest(*plan.drop(*MART_KEYS).columns))


def refreshed(
    stored_mart: DataFrame,
    rollup: DataFrame,
    frontiers: Frontiers | None = None,
    watermarks: Watermarks | None = None,
) -> DataFrame:
    """Return ``stored_mart`` with the keys in its refresh plan recomputed from the current rollup.

    If the inputs hold only a subset of days, pass the global ``frontiers`` and ``watermarks``.
    """
    frontiers = frontiers or frontiers_from_rollup(rollup)
    plan = build_refresh_plan(stored_mart, rollup, frontiers, watermarks)
    updates = semi_join_on_keys(cross_source_daily(rollup, frontiers), plan, MART_KEYS)
    return replace_by_key(stored_mart, updates, MART_KEYS, plan)


def _coverage_flags(frontiers: Frontiers) -> dict[str, Column]:
    day = F.col("activity_date")
    return {
        spec.covered: is_covered(day, frontiers[spec.source]) for spec in SOURCE_COLUMNS
    }


def _join_source_rollups(rollup: DataFrame) -> DataFrame:
    source_rollups = (
        rollup.where(F.col("source_name") == spec.source).select(
            *MART_KEYS,
            F.col("record_count").alias(spec.count),
            *spec.totals,
            F.col("last_loaded_at").alias(spec.watermark),
        )
        for spec in SOURCE_COLUMNS
    )
    return spine_join(source_rollups, MART_KEYS)


def _apply_coverage(flagged: DataFrame) -> DataFrame:
    exprs = {}
    for spec in SOURCE_COLUMNS:
        count, covered = F.col(spec.count), F.col(spec.covered)
        exprs[spec.count] = count_if_covered(count, covered)
        exprs.update(
            {
                name: total_if_covered(F.col(name), count, covered)
                for name in spec.totals
            }
        )
        exprs[spec.covered] = covered
    for name, divisor in RATIOS.items():
        exprs[name] = safe_divide(exprs["complaint_count"], exprs[divisor])
    return flagged.select(
        *MART_KEYS,
        *[expr.alias(name) for name, expr in exprs.items()],
        *METADATA_COLUMNS,
    )
