"""Track complaint revisions and their effect on an incrementally refreshed daily mart.

The date-bounded refresh recomputes only the mart's latest date and later dates. Late updates that
close or move a complaint from an earlier date are therefore never reflected in the mart.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.clock import MIN_TIMESTAMP, date_literal
from martflow.models import daily
from martflow.models.staging import stage_complaints, normalize_borough
from martflow.operators.days import collect_distinct_days
from martflow.operators.history import build_version_history
from martflow.operators.merge import fits_broadcast, latest_per_key
from martflow.operators.reshape import union_by_name
from martflow.session import checkpointed, create_small_df
from martflow.sources.city import COMPLAINTS
from martflow.sources.source import ARRIVAL_ORDER, DELIVERY_ID


def complaint_history(landed: DataFrame, feed: DataFrame) -> DataFrame:
    """Build the version history of each complaint's mart key and closing time.

    Landed rows are ordered before feed deliveries.
    """
    tracked_cols = [*daily.KEYS, "closed_at"]

    def to_observations(staged: DataFrame, *arrival_cols: str) -> DataFrame:
        normalized = staged.withColumn("borough", normalize_borough(F.col("borough")))
        return normalized.select("unique_key", *tracked_cols, *arrival_cols)

    stored = to_observations(
        stage_complaints(landed, keep=["_loaded_at"]), "_loaded_at"
    )
    delivered = checkpointed(to_observations(_stage_deliveries(feed), *ARRIVAL_ORDER))
    keys = delivered.select("unique_key").distinct()
    key_count, key_bytes = keys.agg(
        F.count("*"), F.sum(F.octet_length("unique_key"))
    ).first()
    keys = F.broadcast(keys) if fits_broadcast(key_count, key_bytes or 0) else keys

    # Most complaints have no deliveries, so assign them version 1 directly and skip the sort.
    unchanged = stored.join(keys, "unique_key", "anti").withColumn(
        "version_no", F.lit(1)
    )
    revised = union_by_name([stored.join(keys, "unique_key", "semi"), delivered])
    revised = revised.withColumn("delivered", F.col(DELIVERY_ID).isNotNull())
    order_by = ["delivered", *ARRIVAL_ORDER]
    history = build_version_history(
        revised, "unique_key", order_by, "_loaded_at", tracked_cols
    )
    return union_by_name(
        [history, unchanged.withColumnRenamed("_loaded_at", "valid_from")]
    )


def frozen_history_drift(landed: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the keys whose counts differ between one date-bounded refresh and a full rebuild."""
    columns = ["unique_key", *daily.KEYS, "closed_at"]
    existing = stage_complaints(landed).select(*columns)
    delivered = _stage_deliveries(feed).select(*columns, *ARRIVAL_ORDER)
    updates = checkpointed(latest_per_key(delivered, ["unique_key"], ARRIVAL_ORDER))

    replaced_keys = updates.select("unique_key", F.lit(True).alias("replaced"))
    combined = union_by_name(
        [
            existing.join(replaced_keys, "unique_key", "left").withColumn(
                "old", F.lit(True)
            ),
            updates.withColumn("old", F.lit(False)),
        ]
    )

    def counts(condition: Column) -> Column:
        total = F.count_if(condition)
        closed = F.count_if(condition & F.col("closed_at").isNotNull())
        return F.when(total > 0, F.struct(total.alias("count"), closed.alias("closed")))

    before, rebuilt = F.col("before"), F.col("after")
    cutoff = date_literal(_max_complaint_date(existing) or MIN_TIMESTAMP.date())
    stored = F.when(
        rebuilt.isNotNull() & (F.col("complaint_date") >= cutoff), rebuilt
    ).otherwise(before)
    drift = (
        F.when(stored.isNull(), "missing")
        .when(rebuilt.isNull(), "orphaned")
        .otherwise("stale")
    )
    return (
        combined.groupBy(*daily.KEYS)
        .agg(
            counts(F.col("old")).alias("before"),
            counts(F.isnull("replaced")).alias("after"),
        )
        .where(~stored.eqNullSafe(rebuilt))
        .select(
            *daily.KEYS,
            drift.alias("drift"),
            stored["count"].alias("stored_count"),
            rebuilt["count"].alias("true_count"),
            stored["closed"].alias("stored_closed"),
            rebuilt["closed"].alias("true_closed"),
        )
    )


def replay_daily_refreshes(landed: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the mart after one load and date-bounded refresh cycle per fetch date.

    The result is derived without running the cycles sequentially. Cycle 0 is the initial build.
    For each complaint version, find the last cycle in which it was current and its date was still
    in the refresh range. Each mart row was last written in the maximum such cycle for its key, and
    aggregates only the versions with that cycle. ``refreshed_on`` is that cycle's date.
    """
    stored = stage_complaints(landed).select("unique_key", *daily.INPUT_COLUMNS)
    fetched_on = F.col("_loaded_at").cast("date").alias("fetched_on")
    delivered = _stage_deliveries(feed).select(
        *stored.columns, fetched_on, *ARRIVAL_ORDER
    )
    loads = checkpointed(
        latest_per_key(delivered, ["unique_key", "fetched_on"], ARRIVAL_ORDER)
    )

    # A fetch date counts as a cycle even if none of its deliveries has a key.
    fetch_dates = sorted(collect_distinct_days(feed, F.col("fetched_at").cast("date")))
    max_stored_date = _max_complaint_date(stored)
    max_date_by_load = dict(
        loads.groupBy("fetched_on").agg(F.max("complaint_date")).collect()
    )
    cutoffs = _refresh_cutoffs(max_stored_date, map(max_date_by_load.get, fetch_dates))
    days = (collect_distinct_days(loads, "complaint_date") | {max_stored_date}) - {None}

    def broadcast_lookup(rows: Iterable[tuple], schema: str) -> DataFrame:
        """Build a lookup table that is safe to broadcast: it has at most one row per day."""
        return F.broadcast(create_small_df(feed.sparkSession, rows, schema))

    cycles = broadcast_lookup(enumerate(fetch_dates, 1), "cycle int, refreshed_on date")
    last_refreshes = broadcast_lookup(
        ((day, bisect_right(cutoffs, day)) for day in days),
        "complaint_date date, last_refresh int",
    )
    loads_with_cycle = loads.join(cycles.toDF("since", "fetched_on"), "fetched_on")
    versions = union_by_name([stored.withColumn("since", F.lit(0)), loads_with_cycle])

    # A complaint has at most one version per cycle, so the window partitions stay small.
    superseded_in = F.lead("since").over(
        Window.partitionBy("unique_key").orderBy("since")
    )
    written_versions = (
        versions.join(last_refreshes, "complaint_date", "left")
        .withColumn(
            "cycle", F.least(superseded_in - 1, F.coalesce("last_refresh", F.lit(0)))
        )
        .where(F.col("cycle") >= F.col("since"))
    )
    candidates = daily.complaints_daily(written_versions, [*daily.KEYS, "cycle"])
    mart = latest_per_key(candidates, daily.KEYS, ["cycle"])
    return mart.join(cycles, "cycle", "left").drop("cycle")


def _refresh_cutoffs(
    max_stored_date: date | None, max_loaded_dates: Iterable[date | None]
) -> list[date]:
    """Return the first date each cycle refreshes: the mart's latest date when the cycle starts."""
    cutoffs = [max_stored_date or MIN_TIMESTAMP.date()]
    for max_loaded_date in max_loaded_dates:
        cutoffs.append(max(cutoffs[-1], max_loaded_date or date.min))
    return cutoffs[:-1]


def _stage_deliveries(feed: DataFrame) -> DataFrame:
    return stage_complaints(COMPLAINTS.extract(feed), keep=ARRIVAL_ORDER)


def _max_complaint_date(staged: DataFrame) -> date | None:
    return staged.agg(F.max("complaint_date")).first()[0]
