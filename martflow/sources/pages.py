"""Parse the saved responses of a paginated JSON API into records.

An extract reads pages 0, 1, 2 and so on until it reaches a partial page. If a page was requested
several times, its latest response is used. An extract's terminal page is found by aggregating
per-page metadata, so processing stays distributed for extracts of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.files import Folder
from martflow.functions.lenient import read_time
from martflow.functions.payloads import (
    field,
    with_json_array_length,
    with_json_array_elements,
    with_json_fields,
)
from martflow.operators.merge import semi_join_on_id
from martflow.session import checkpointed
from martflow.sources.source import Source

HTTP_OK = 200
COMPLETE = "complete"
MISSING_PAGE = "missing_page"

_PAGE_FILE_SCHEMA = "response_id string, received_at string, response_body string"


class PagedExtracts:
    """Paginated extracts reconstructed from a response table with the ``api_pages`` schema.

    Attributes:
        endings: One row per extract, with its ``outcome`` and the ``last_page`` it reads.
    """

    def __init__(self, responses: DataFrame) -> None:
        self._responses = responses
        self._pages = checkpointed(classify_page_outcomes(responses))
        self.endings = checkpointed(find_terminal_pages(self._pages))

    def failures(self) -> DataFrame:
        """Return the extracts that hit a missing or invalid page before reaching a partial page."""
        return self.endings.where(F.col("outcome") != COMPLETE)

    def records(self) -> DataFrame:
        """Return the records of complete extracts as JSON ``payload``, excluding failed extracts."""
        return self._records_up_to(self.endings.where(F.col("outcome") == COMPLETE))

    def audit(self, source: Source, page_cap: int) -> DataFrame:
        """Return each extract's outcome, counts, and whether ``page_cap`` would truncate it."""
        records = with_json_fields(
            self._records_up_to(self.endings), "payload", [source.key]
        )
        record_counts = records.groupBy("extract_id").agg(
            F.count("*").alias("record_count"),
            F.count_distinct(F.when(source.has_key(), field(source.key))).alias(
                "distinct_keys"
            ),
        )
        response_counts = self._responses.groupBy("extract_id").agg(
            F.count("*").alias("response_count")
        )
        return (
            self.endings.join(record_counts, "extract_id", "left")
            .fillna(0, ["record_count", "distinct_keys"])
            .join(response_counts, "extract_id")
            .withColumn("over_cap", F.col("last_page") >= page_cap)
        )

    def _records_up_to(self, terminal_pages: DataFrame) -> DataFrame:
        valid_pages = self._pages.where(
            F.col("outcome").isNull() | (F.col("outcome") == COMPLETE)
        )
        pages_in_range = valid_pages.join(
            terminal_pages.select("extract_id", "last_page"), "extract_id"
        ).where(F.col("page_no") <= F.col("last_page"))
        return explode_page_records(
            semi_join_on_id(self._responses, pages_in_range, "response_id")
        )


def classify_page_outcomes(responses: DataFrame) -> DataFrame:
    """Return one row per received or expected page, with its ``outcome``.

    The outcome is null for a full page, meaning that pagination continues.
    """
    size = F.col("size")
    outcome = (
        F.when(~F.col("http_status").eqNullSafe(HTTP_OK), "http_error")
        .when(size.isNull(), "bad_body")
        .when(size < F.col("page_limit"), COMPLETE)
    )
    # To detect missing pages, each response also emits placeholders for page 0 and the next page.
    # A placeholder has a null response ID, so it is selected only if no real response exists.
    placeholders = [
        F.struct(
            page_no.alias("page_no"),
            F.lit(None).cast("long").alias("response_id"),
            F.lit(MISSING_PAGE).alias("outcome"),
        )
        for page_no in (F.lit(0), F.try_add("page_no", F.lit(1)))
    ]
    received_page = F.struct("page_no", "response_id", outcome.alias("outcome"))
    return (
        with_json_array_length(responses, "response_body", "size")
        .select("extract_id", F.inline(F.array(received_page, *placeholders)))
        .where(F.col("page_no") >= 0)
        .groupBy("extract_id", "page_no")
        .agg(F.max(F.struct("response_id", "outcome")).alias("last"))
        .select("extract_id", "page_no", "last.*")
    )


def find_terminal_pages(pages: DataFrame) -> DataFrame:
    """Return the first page with a non-null outcome for each extract."""
    return (
        pages.where(F.col("outcome").isNotNull())
        .groupBy("extract_id")
        .agg(
            F.min_by("outcome", "page_no").alias("outcome"),
            F.min("page_no").alias("last_page"),
        )
    )


def explode_page_records(responses: DataFrame) -> DataFrame:
    """Explode each JSON array body into one row per element, with ``record_no`` and ``payload``."""
    other_columns = [name for name in responses.columns if name != "response_body"]
    # Use posexplode_outer so the optimizer does not recompute the elements in an inferred filter.
    elements = F.posexplode_outer("elements").alias("record_no", "payload")
    records = with_json_array_elements(responses, "response_body", "elements").select(
        *other_columns, elements
    )
    return records.where(F.col("record_no").isNotNull())


def find_malformed_pages(responses: DataFrame) -> DataFrame:
    """Return the responses whose body is not a single well-formed JSON array."""
    responses_with_size = with_json_array_length(responses, "response_body", "size")
    return responses_with_size.where(F.col("size").isNull()).drop("size")


def records_to_feed(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert page records to the feed schema. ``record_no`` orders records within a response."""
    return records.select(
        F.col("response_id").alias("delivery_id"),
        F.col("received_at").alias("fetched_at"),
        "payload",
        "record_no",
        *keep,
    )


def save_page_files(responses: DataFrame, folder: Folder) -> None:
    """Append the successful responses to a folder as JSON Lines, one response per line."""
    responses.where(F.col("http_status") == HTTP_OK).select(
        F.col("response_id").cast("string"),
        F.col("received_at").cast("string"),
        "response_body",
    ).write.mode("append").json(folder.path)


def read_page_files(folder: Folder) -> DataFrame:
    """Read the responses written by ``save_page_files``."""
    raw_responses = folder.spark.read.schema(_PAGE_FILE_SCHEMA).json(
        folder.path, mode="FAILFAST"
    )
    return raw_responses.select(
        F.col("response_id").cast("long"),
        read_time(F.col("received_at")).alias("received_at"),
        "response_body",
    )
