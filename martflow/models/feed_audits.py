"""Pre-landing feed audits: freshness, keys, arrival lag and validity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions.clock import DAY, HOUR
from martflow.functions.lenient import read_day
from martflow.functions.payloads import field, is_json_object, with_json_fields
from martflow.operators.freshness import is_fresh
from martflow.operators.intervals import Interval
from martflow.operators.reshape import aggregate_to_rows, union_by_name
from martflow.session import create_small_df
from martflow.sources.source import Source


def source_freshness(
    spark: SparkSession,
    sources: Sequence[Source],
    feeds: Mapping[str, DataFrame],
    span: Interval,
) -> DataFrame:
    """Evaluate the freshness check for every source and scheduled interval in ``span``.

    Each feed is read once, however many sources share it. A source without a feed is never fresh.
    """
    missing_feed_rows = [
        (s.name, s.step == HOUR, None) for s in sources if s.feed not in feeds
    ]
    schema = "source_name string, hourly boolean, max_freshness timestamp_ntz"
    freshness_dfs = [create_small_df(spark, missing_feed_rows, schema)]
    for name, feed in feeds.items():
        if feed_sources := [source for source in sources if source.feed == name]:
            freshness_dfs.append(_max_freshness_by_source(feed, feed_sources))
    interval_starts = F.when(F.col("hourly"), span.steps(HOUR)).otherwise(
        span.steps(DAY)
    )
    return (
        union_by_name(freshness_dfs)
        .select(
            "source_name",
            F.explode(interval_starts).alias("interval_start"),
            "max_freshness",
        )
        .withColumn(
            "is_fresh", is_fresh(F.col("max_freshness"), F.col("interval_start"))
        )
    )


def audit_pulls(source: Source, feed: DataFrame) -> DataFrame:
    """Count received, malformed and keyed rows per pull, before any deduplication."""
    key = F.when(source.has_key(), field(source.key))
    key_counts = (
        with_json_fields(feed, "payload", [source.key])
        .groupBy("fetched_at", key.alias("key"))
        .agg(
            F.count("*").alias("rows"), F.count_if(~is_json_object()).alias("malformed")
        )
    )
    return key_counts.groupBy("fetched_at").agg(
        F.sum("rows").alias("rows_received"),
        F.sum("malformed").alias("rows_malformed"),
        F.sum(F.when(F.col("key").isNull(), 0).otherwise(F.col("rows"))).alias(
            "rows_keyed"
        ),
        F.count("key").alias("distinct_keys"),
        (F.count("key") == 0).alias("no_keys"),
    )


def find_duplicate_feed_keys(source: Source, feed: DataFrame) -> DataFrame:
    """Return duplicate keys with their counts of rows, distinct deliveries and distinct payloads."""
    # Compare payloads by SHA-256 hash to avoid shuffling the full payload.
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    return (
        with_json_fields(feed, "payload", [source.key])
        .where(field(source.key).isNotNull())
        .groupBy(field(source.key).alias("record_key"), digest)
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("delivery_id").alias("deliveries"),
        )
        .groupBy("record_key")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("deliveries").alias("delivery_count"),
            F.count("*").alias("payload_count"),
        )
        .where(F.col("row_count") > 1)
    )


def with_event_date(source: Source, feed: DataFrame) -> DataFrame:
    """Replace each feed row's payload with the ``event_date`` parsed from it."""
    event_date = read_day(field(source.event_time_field)).alias("event_date")
    return with_json_fields(feed, "payload", [source.event_time_field]).select(
        "delivery_id", "fetched_at", event_date
    )


def arrival_lag(source: Source, feed: DataFrame) -> DataFrame:
    """Count deliveries by the lag in calendar days between event and fetch."""
    lag = F.datediff(F.col("fetched_at").cast("date"), "event_date").alias("lag_days")
    counts = (
        with_event_date(source, feed)
        .groupBy(F.lit(source.feed).alias("feed_table"), lag)
        .agg(F.count_distinct("delivery_id").alias("delivery_count"))
    )
    return counts.where(F.col("lag_days").isNotNull())


def with_missed_share(lags: DataFrame) -> DataFrame:
    """Add to each ``arrival_lag`` row the share of its feed's deliveries with a greater lag."""
    feed_window = Window.partitionBy("feed_table")
    total_count = F.sum("delivery_count").over(feed_window)
    cumulative_count = F.sum("delivery_count").over(feed_window.orderBy("lag_days"))
    return lags.withColumn(
        "missed_share", (total_count - cumulative_count) / total_count
    )


def build_key_sketches(
    source: Source, feed: DataFrame, precision: int = 14
) -> DataFrame:
    """Count keyed rows and build a HyperLogLog key sketch (2**precision buckets) per fetch date."""
    key = field(source.key)
    return (
        with_json_fields(feed, "payload", [source.key])
        .where(key != "")
        .groupBy(
            F.lit(source.feed).alias("feed_table"),
            F.col("fetched_at").cast("date").alias("fetch_date"),
        )
        .agg(
            F.count("*").alias("rows_keyed"),
            F.hll_sketch_agg(key, precision).alias("sketch"),
        )
    )


def estimate_distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct keys. Merging sketches avoids rescanning the feed."""
    cumulative_window = Window.partitionBy("feed_table").orderBy("fetch_date")
    return sketches.select(
        "feed_table",
        "fetch_date",
        "rows_keyed",
        F.hll_sketch_estimate("sketch").alias("day_keys"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "keys_so_far"
        ),
    )


def with_rejection_reason(source: Source, feed: DataFrame) -> DataFrame:
    """Deduplicate deliveries and add the first applicable rejection ``reason``, or null if valid."""
    required_fields = dict(source.required_fields)
    reason = (
        F.when(~is_json_object(), "malformed")
        .when(~source.has_key(), "no_key")
        .when(read_day(field(source.event_time_field)).isNull(), "no_event_time")
    )
    for name, label in required_fields.items():
        reason = reason.when(field(name).isNull(), label)
    field_names = [source.key, source.event_time_field, *required_fields]
    deliveries = with_json_fields(
        feed.dropDuplicates(["delivery_id"]), "payload", field_names
    )
    return deliveries.select(
        "delivery_id", "fetched_at", reason.alias("reason"), "payload"
    )


def _max_freshness_by_source(feed: DataFrame, sources: Sequence[Source]) -> DataFrame:
    def summarize_source(source: Source) -> Column:
        return F.struct(
            F.lit(source.name).alias("source_name"),
            F.lit(source.step == HOUR).alias("hourly"),
            F.max(source.freshness()).alias("max_freshness"),
        )

    field_names = [name for source in sources for name in source.freshness_fields]
    return aggregate_to_rows(
        with_json_fields(feed, "payload", field_names),
        [],
        map(summarize_source, sources),
    )
