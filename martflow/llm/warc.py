"""Write web pages to WARC archives with payload deduplication, and read them back."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.corpus import deduplicate_by_key
from martflow.llm.spans import bind_once
from martflow.llm.storage import scratch, stored
from martflow.llm.warc_source import WarcDataSource
from martflow.session import ship_package

PAGE_ID_HEADER = "Page-ID"
# Values defined by the WARC 1.1 standard for HTTP response and revisit records.
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_REGISTERED_CONF_KEY = "martflow.warc.registered"


def register(spark: SparkSession) -> None:
    """Register the ``warc`` data source in the session and enable filter pushdown."""
    ship_package(spark)
    # Spark resolves formats through the calling thread's active session, and a new thread has none.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    if not spark.conf.get(_REGISTERED_CONF_KEY, None):
        spark.dataSource.register(WarcDataSource)
        spark.conf.set(_REGISTERED_CONF_KEY, "true")


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    payloads: bool = True,
    header_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the WARC records at ``path``; see ``WarcDataSource``. Corrupt files raise an error.

    Spark 4.1 caches one planned reader per loaded DataFrame. A query that applies two different
    filters to the archives, such as a union or self-join, must call this function once per filter.
    """
    register(spark)
    column_spec = ",".join(
        f"{name}={header}" for name, header in (header_columns or {}).items()
    )
    reader = spark.read.option("partitions", 2 * spark.sparkContext.defaultParallelism)
    records_df = reader.load(
        path, "warc", payloads=payloads, header_columns=column_spec
    )
    # An always-true predicate forces each query to replan its reader, discarding stale filters.
    return records_df.where(F.col("content_length").isNotNull())


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Append one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``path``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    id is written as a response and the rest as revisits that refer to it. Null html becomes an
    empty payload, and a null url becomes a URN built from the id. Pages are deduplicated by id,
    null ids are dropped, and other columns are ignored. Empty input creates an empty directory.
    """
    spark = pages.sparkSession
    register(spark)
    page_id = F.col("page_id")
    response_id = F.col("response_id")
    payload = F.col("payload")
    captures_df = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    # SHA-1 is vulnerable to collision attacks, so deduplicate payloads by SHA-256.
    captures_df = captures_df.withColumn("identity", F.sha2(payload, 256))
    with scratch(spark) as materialize:
        duplicates_df = materialize(
            captures_df.where(F.length(payload) >= min_revisit_bytes)
            .groupBy("identity")
            .agg(F.max(page_id).alias("response_id"), F.count("*").alias("pages"))
            .where("pages > 1")
        )
        is_revisit = F.coalesce(page_id != response_id, F.lit(False))
        capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
        records_df = captures_df.join(duplicates_df, "identity", "left").select(
            page_id.cast("string").alias("page_id"),
            F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _record_id(page_id).alias("record_id"),
            F.lit(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
            F.coalesce("url", F.concat(F.lit("urn:page:"), page_id)).alias(
                "target_uri"
            ),
            F.when(is_revisit, _record_id(response_id)).alias("refers_to"),
            F.when(is_revisit, REVISIT_PROFILE).alias("profile"),
            F.concat(F.lit("sha1:"), base32_sha1(payload)).alias("payload_digest"),
            F.lit(HTTP_RESPONSE_CONTENT_TYPE).alias("content_type"),
            F.concat(F.lit(_HTTP_HEAD), F.length(payload)).alias("http_head"),
            F.when(~is_revisit, payload).alias("payload"),
        )
        records_df.write.save(
            path, "warc", "append", header_columns=f"page_id={PAGE_ID_HEADER}"
        )


def read_archived_pages(
    spark: SparkSession, path: str, **measures: Column
) -> DataFrame:
    """Read the pages written by ``archive_pages``: ``page_id``, ``url``, ``record_type`` and
    ``refers_to``, the id of the page that a revisit duplicates.

    Each of ``measures`` is an expression over ``payload``; the default is the payload itself. It is
    computed once per response and joined to its revisits, for which only the headers are read.
    """
    measures = measures or {"payload": F.col("payload")}

    def read_by_type(record_type: str, payloads: bool) -> DataFrame:
        records_df = read_warc(
            spark, path, payloads=payloads, header_columns={"page": PAGE_ID_HEADER}
        )
        derived_cols = {
            "page_id": F.col("page").cast("bigint"),
            "url": F.col("target_uri"),
        }
        return records_df.where(F.col("record_type") == record_type).withColumns(
            derived_cols
        )

    page_cols = ["page_id", "url", "record_type"]
    measures_df = read_by_type("response", payloads=True).withColumns(measures)
    responses_df = stored(measures_df.select(*page_cols, "record_id", *measures))
    originals_df = responses_df.select(
        "record_id", F.col("page_id").alias("refers_to"), *measures
    )
    join_key = F.col("refers_to").alias("record_id")
    revisits_df = read_by_type("revisit", payloads=False).select(*page_cols, join_key)
    resolved_df = revisits_df.join(originals_df, "record_id", "left")
    return resolved_df.unionByName(responses_df, allowMissingColumns=True).drop(
        "record_id"
    )


def base32_sha1(content: Column) -> Column:
    """Return the SHA-1 digest in uppercase Base32, as used in WARC archives.

    Each group of ten hex digits is converted to eight Base32 characters.
    """

    def to_base32hex(digest: Column) -> Column:
        chunks = (
            F.conv(F.substring(digest, start, 10), 16, 32) for start in range(1, 41, 10)
        )
        return F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))

    base32hex_chars = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    base32_chars = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return F.translate(
        bind_once(F.sha1(content), to_base32hex), base32hex_chars, base32_chars
    )


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID from the page id and payload hash.

    The UUID is deterministic, so a revisit can derive the record id of its response.
    """
    digest = F.md5(F.concat_ws(":", page_id, "identity"))
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
