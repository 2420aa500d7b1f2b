"""Throttle bursts of events and count the suppressed events."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.clock import window_start
from martflow.operators.merge import semi_join_on_keys, join_on_keys
from martflow.operators.ordered import SlicedWindow
from martflow.session import checkpointed, concurrently


def first_per_window(
    events: DataFrame, key_col: str, time_col: str, id_col: str, window_size: timedelta
) -> DataFrame:
    """Return the earliest event per key and tumbling window, with the suppressed event count."""
    return (
        events.groupBy(
            key_col, window_start(F.col(time_col), window_size).alias("window_start")
        )
        .agg(
            F.min(F.struct(time_col, id_col)).alias("_first"),
            (F.count("*") - 1).alias("suppressed_count"),
        )
        .select(
            key_col,
            "window_start",
            f"_first.{id_col}",
            f"_first.{time_col}",
            "suppressed_count",
        )
    )


def apply_cooldown(
    events: DataFrame,
    key_col: str,
    time_col: str,
    id_col: str,
    cooldown: timedelta,
    slices: int | None = None,
) -> DataFrame:
    """Throttle events so that each emitted event suppresses its key for ``cooldown``.

    Whether an event is emitted depends on all earlier events, but no single task scans a whole key.
    Each event points to the first event after its own cooldown. An event preceded by a gap of at
    least ``cooldown`` is always emitted; the other emitted events are those reachable from it by
    following the pointers.
    """
    if cooldown <= timedelta(0):
        raise ValueError(f"the wait must be positive, got {cooldown}")
    boundaries = checkpointed(
        _count_cooldown_boundaries(events, key_col, time_col, id_col, cooldown, slices)
    )
    start_count = F.col("begun")
    end_count = F.col("ended")

    # Cooldowns end in the order they start, so either running count gives an event's rank.
    cooldown_starts = boundaries.where("begins").select(
        key_col,
        start_count.alias("rank"),
        (end_count == start_count - 1).alias("after_quiet"),
    )
    ranked = boundaries.where(~F.col("begins")).select(
        id_col,
        key_col,
        time_col,
        end_count.alias("rank"),
        (start_count - end_count).alias("suppressed_count"),
    )
    pointers = ranked.where(F.col("suppressed_count") > 0).select(
        key_col, "rank", (F.col("rank") + F.col("suppressed_count") + 1).alias("target")
    )
    unresolved = cooldown_starts.where(~F.col("after_quiet")).withColumnRenamed(
        "rank", "target"
    )
    emitted = _find_reachable(
        cooldown_starts.where("after_quiet").select(key_col, "rank"),
        semi_join_on_keys(pointers, unresolved, [key_col, "target"]),
        key_col,
    )
    return semi_join_on_keys(ranked, emitted, [key_col, "rank"]).drop("rank")


def _count_cooldown_boundaries(
    events: DataFrame,
    key_col: str,
    time_col: str,
    id_col: str,
    cooldown: timedelta,
    slices: int | None,
) -> DataFrame:
    """Return a start and an end row for each event's cooldown, with running counts of both."""
    is_start = F.col("begins")
    boundaries = events.select(
        key_col,
        time_col,
        id_col,
        F.explode(F.array(F.lit(True), F.lit(False))).alias("begins"),
    ).withColumn(
        "at",
        F.when(is_start, F.col(time_col)).otherwise(F.col(time_col) + F.lit(cooldown)),
    )
    window = SlicedWindow.of(boundaries, [key_col], ["at", "begins", id_col], slices)
    counts = {"begun": is_start.cast("long"), "ended": (~is_start).cast("long")}
    return window.annotate(totals=counts).rows


def _find_reachable(roots: DataFrame, pointers: DataFrame, key_col: str) -> DataFrame:
    """Find events reachable from ``roots`` by pointer doubling, in log n steps for a chain of n."""
    reached, pointers = roots, checkpointed(pointers)
    while not pointers.isEmpty():
        newly_reached = semi_join_on_keys(pointers, reached, [key_col, "rank"]).select(
            key_col, "target"
        )
        # Chains merge, so the set of targets shrinks. Prune events that are no longer reachable.
        candidates = reached.union(pointers.select(key_col, "target").distinct())
        active_pointers = semi_join_on_keys(pointers, candidates, [key_col, "rank"])
        next_hops = pointers.toDF(key_col, "target", "beyond")
        doubled = join_on_keys(active_pointers, next_hops, [key_col, "target"], "inner")
        doubled = doubled.select(key_col, "rank", F.col("beyond").alias("target"))
        checkpoint_tasks = [
            partial(checkpointed, df) for df in (reached.union(newly_reached), doubled)
        ]
        reached, pointers = concurrently(roots.sparkSession, checkpoint_tasks)
    return reached
