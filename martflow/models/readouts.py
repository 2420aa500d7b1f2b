"""Reporting queries on the cross-source mart, plus a citywide equivalent for taxi trips."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.clock import date_literal
from martflow.models.activity import MART_KEYS
from martflow.operators.coverage import (
    is_covered,
    count_if_covered,
    safe_divide,
    spine_join,
)
from martflow.operators.days import consecutive_day_group_id
from martflow.session import checkpointed
from martflow.sources.city import BOROUGHS, UNKNOWN_BOROUGH


def borough_series(
    mart: DataFrame, borough: str, start_date: date, end_date: date
) -> DataFrame:
    """Return one borough's rows from ``start_date`` to ``end_date`` inclusive, ordered by date."""
    in_range = F.col("activity_date").between(
        date_literal(start_date), date_literal(end_date)
    )
    return mart.where((F.col("borough") == borough) & in_range).orderBy("activity_date")


def injury_ratio_null_reason(mart: DataFrame) -> DataFrame:
    """Return the reason ``complaints_per_person_injured`` is null, or null if it has a value."""
    reason = (
        F.when(~F.col("crashes_covered"), "crashes_uncovered")
        .when(F.col("crash_count") == 0, "no_crashes")
        .when(F.col("persons_injured") == 0, "no_injuries")
        .when(F.col("persons_injured").isNull(), "severity_unreported")
        .when(~F.col("c311_covered"), "complaints_uncovered")
    )
    return mart.select(
        *MART_KEYS, "complaints_per_person_injured", reason.alias("null_reason")
    )


def coverage_regions(
    mart: DataFrame, overlap_days: int = 30, uncovered_days: int = 7
) -> DataFrame:
    """Group consecutive days with the same coverage state into runs (gaps and islands).

    A run meets its target if it is long enough to show that state's behaviour: ``overlap_days``
    with all five boroughs where both sources have published, ``uncovered_days`` where crashes lag.
    """
    complaints_covered = F.col("c311_covered")
    crashes_covered = F.col("crashes_covered")
    state_expr = (
        F.when(complaints_covered & crashes_covered, "overlap")
        .when(complaints_covered, "complaints_only")
        .when(crashes_covered, "crashes_only")
        .otherwise("neither")
    )
    day_count = F.col("day_count")
    state = F.col("coverage_state")
    has_all_boroughs = F.col("borough_count") == len(BOROUGHS)
    meets_target = (
        (state == "overlap") & (day_count >= overlap_days) & has_all_boroughs
    ) | ((state == "complaints_only") & (day_count >= uncovered_days))
    return (
        mart.groupBy("activity_date", state_expr.alias("coverage_state"))
        .agg(
            F.collect_set(F.nullif("borough", F.lit(UNKNOWN_BOROUGH))).alias("boroughs")
        )
        .withColumn("run", consecutive_day_group_id("activity_date", "coverage_state"))
        .withColumn("borough", F.explode_outer("boroughs"))
        .groupBy("coverage_state", "run")
        .agg(
            F.min("activity_date").alias("first_date"),
            F.max("activity_date").alias("last_date"),
            F.count_distinct("borough").alias("borough_count"),
        )
        .withColumn(
            "day_count", (F.datediff("last_date", "first_date") + 1).cast("long")
        )
        .select("first_date", "last_date", state, day_count, "borough_count")
        .withColumn("meets_target", meets_target)
    )


def complaint_crash_correlation(mart: DataFrame, start_date: date) -> DataFrame:
    """Compute each borough's Pearson correlation of complaints and crashes on days both cover."""
    complaints = F.col("complaint_count")
    crashes = F.col("crash_count")
    both_vary = (F.min(complaints) < F.max(complaints)) & (
        F.min(crashes) < F.max(crashes)
    )
    stddev_product = F.stddev_pop(complaints) * F.stddev_pop(crashes)
    pearson = F.when(
        both_vary, safe_divide(F.covar_pop(complaints, crashes), stddev_product)
    )
    both_covered = F.col("c311_covered") & F.col("crashes_covered")
    return (
        mart.where(both_covered & (F.col("activity_date") >= date_literal(start_date)))
        .groupBy("borough")
        .agg(
            F.count("*").alias("day_count"),
            F.sum(complaints).alias("complaint_total"),
            F.sum(crashes).alias("crash_total"),
            safe_divide(F.sum(complaints), F.sum(crashes)).alias(
                "complaints_per_crash"
            ),
            F.round(pearson, 6).alias("correlation"),
        )
    )


def complaints_per_trip(complaints: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute daily complaint and trip counts and their ratio from staged data.

    Each source is counted only up to its own publication frontier.
    """

    def count_by_day(staged: DataFrame, date_col: str, count_col: str) -> DataFrame:
        return staged.groupBy(F.col(date_col).alias("activity_date")).agg(
            F.count("*").alias(count_col)
        )

    rollups = [
        count_by_day(complaints, "complaint_date", "complaint_count"),
        count_by_day(trips, "trip_date", "trip_count"),
    ]
    day = F.col("activity_date")
    daily_counts = checkpointed(spine_join(rollups, ["activity_date"])).where(
        day.isNotNull()
    )

    flag_cols = {"complaint_count": "c311_covered", "trip_count": "trips_covered"}
    frontiers = daily_counts.agg(
        *[F.max(F.when(F.col(count_col) > 0, day)) for count_col in flag_cols]
    ).first()
    columns = []
    for (count_col, flag_col), frontier in zip(
        flag_cols.items(), frontiers, strict=True
    ):
        covered = is_covered(day, frontier)
        columns += [
            count_if_covered(F.col(count_col), covered).alias(count_col),
            covered.alias(flag_col),
        ]
    ratio = safe_divide(F.col("complaint_count"), F.col("trip_count"))
    return daily_counts.select(day, *columns).withColumn("complaints_per_trip", ratio)
