"""Check freshness and extract runs from the paginated API, making requests on the executors.

A *run* is one source at one site for one interval. A *reader* is a row that assigns a task the
requests of one kind for a run, covering the pages ``range(first_page, stop_page, stride)``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martflow.functions.clock import timestamp_literal
from martflow.functions.lenient import read_integer, read_time
from martflow.functions.payloads import (
    field,
    with_json_array_elements,
    with_json_fields,
)
from martflow.operators.freshness import is_fresh
from martflow.operators.intervals import Interval
from martflow.operators.merge import semi_join_on_id
from martflow.operators.reshape import union_by_name
from martflow.session import checkpointed, ship_package, create_small_df
from martflow.sources.client import (
    COUNT,
    COUNT_FIELD,
    NEWEST,
    PAGE,
    ApiClient,
    ServiceError,
)
from martflow.sources.pages import records_to_feed, explode_page_records
from martflow.sources.source import InvalidSourceError, Source

RUN_KEYS = ["source_name", "site_id", "interval_start", "interval_end"]
READER_KEYS = [*RUN_KEYS, "request_kind", "first_page", "stop_page", "stride"]

# Most extracts are short, so the first pages are fetched sequentially to avoid wasted requests.
# Later pages are fetched in parallel, and each connection may request one page past the end.
_SEQUENTIAL_PAGES = 8
_RESPONSE_SCHEMA = """
    source_name string, site_id bigint, interval_start timestamp_ntz, interval_end timestamp_ntz,
    request_kind string, page_no int, response_body string, problem string, last boolean
"""

_log = logging.getLogger(__name__)


@dataclass(frozen=True, kw_only=True)
class ApiService:
    """A remote paginated API, queried from Spark executors.

    Attributes:
        client: The HTTP client that makes the requests.
        sites: Site IDs. Each is queried separately and replaces ``{site}`` in a source's ``url``.
        connections: Maximum concurrent requests. Size this for the API, not for the cluster.
    """

    client: ApiClient = ApiClient()
    sites: Sequence[int] = (0,)
    connections: int = 8

    def site_ids(self, spark: SparkSession) -> DataFrame:
        return create_small_df(spark, zip(self.sites), "site_id bigint")

    def answers(self, sources: Sequence[Source], readers: DataFrame) -> DataFrame:
        """Return the final response, after retries, to each request made by the readers."""
        if sources_without_url := [source.name for source in sources if not source.url]:
            raise InvalidSourceError(
                f"these sources have no url: {sources_without_url}"
            )
        fetch = partial(
            _fetch_responses, self.client, {source.name: source for source in sources}
        )
        return map_readers(readers.repartition(self.connections), fetch)


@dataclass(frozen=True)
class Extraction:
    """The API results for a set of runs, checkpointed so that no page is fetched twice.

    Attributes:
        runs: One row per run, with a ``fresh`` flag and a ``problem`` if its freshness check or a
            page request failed. ``fresh`` is null if the freshness check itself failed.
        pages: The pages of the fully extracted runs, each with a ``response_id``.
    """

    runs: DataFrame
    pages: DataFrame

    @classmethod
    def of(
        cls,
        service: ApiService,
        sources: Sequence[Source],
        runs: DataFrame,
        *,
        gated: bool = True,
    ) -> Extraction:
        """Extract all runs. If ``gated``, fetch pages only for runs whose source is fresh."""
        assumed_fresh = runs.withColumns(
            {"fresh": F.lit(True), "problem": F.lit(None).cast("string")}
        )
        freshness = (
            checkpointed(_check_freshness(service, sources, runs))
            if gated
            else assumed_fresh
        )

        def fetch_pages(
            runs: DataFrame, start: Column, stop: int, stride: int, phase: int
        ) -> DataFrame:
            responses = service.answers(
                sources, _build_readers(runs, F.lit(PAGE), start, stop, stride)
            )
            response_id = F.monotonically_increasing_id() * 2 + phase
            return checkpointed(responses.withColumn("response_id", response_id))

        pages = fetch_pages(
            freshness.where("fresh"), F.lit(0), _SEQUENTIAL_PAGES, 1, phase=0
        )
        unfinished_runs = pages.where(
            ~F.col("last") & (F.col("page_no") == _SEQUENTIAL_PAGES - 1)
        )
        if unfinished_runs.count():
            start_pages = F.explode(
                F.lit([_SEQUENTIAL_PAGES + n for n in range(service.connections)])
            )
            pages = pages.union(
                fetch_pages(
                    unfinished_runs,
                    start_pages,
                    2**31 - 1,
                    service.connections,
                    phase=1,
                )
            )

        error_message = F.concat(F.lit("page "), "page_no", F.lit(": "), "problem")
        terminal_pages = checkpointed(
            pages.where("last")
            .groupBy(*RUN_KEYS)
            .agg(
                F.min("page_no").alias("last_page"),
                F.min_by(error_message, "page_no").alias("failure"),
            )
        )
        valid_pages = pages.join(terminal_pages, RUN_KEYS).where(
            "failure IS NULL AND page_no <= last_page"
        )
        outcomes = freshness.join(terminal_pages, RUN_KEYS, "left")
        return cls(
            outcomes.select(
                *RUN_KEYS, "fresh", F.coalesce("problem", "failure").alias("problem")
            ),
            semi_join_on_id(
                pages.drop("request_kind", "problem", "last"),
                valid_pages,
                "response_id",
            ),
        )

    def failures(self) -> DataFrame:
        """Return the runs in which a request exhausted its retries, each with its ``problem``."""
        return self.runs.dropna(subset="problem").select(*RUN_KEYS, "problem")

    def require_success(self, *, every_run: bool = True) -> Extraction:
        """Raise ``ServiceError`` if any run failed or, with ``every_run=False``, if all failed."""
        if failure := self.failures().orderBy(*RUN_KEYS).first():
            run_label = f"{failure.source_name} at site {failure.site_id} from {failure.interval_start}"
            if every_run or self.runs.where(F.col("problem").isNull()).isEmpty():
                raise ServiceError(f"{run_label}, {failure.problem}")
            _log.warning(
                "not every run could be read; the first is %s, %s",
                run_label,
                failure.problem,
            )
        return self

    def feed(self, source: Source, fetched_at: datetime | None = None) -> DataFrame:
        """Return a source's records as a feed, with the run keys, ``page_no`` and ``record_no``."""
        received_at = timestamp_literal(
            fetched_at or datetime.now(UTC).replace(tzinfo=None)
        )
        source_pages = self.pages.where(F.col("source_name") == source.name)
        return records_to_feed(
            explode_page_records(source_pages.withColumn("received_at", received_at)),
            keep=[*RUN_KEYS, "page_no"],
        )


def build_runs(
    sites: DataFrame, sources: Sequence[Source], interval: Interval, scheduled: bool
) -> DataFrame:
    """Build one run per site and source over ``interval``, or per schedule step if ``scheduled``."""

    def build_source_runs(source: Source) -> Column:
        step = source.step if scheduled else interval.end - interval.start

        def build_run(start: Column) -> Column:
            end = F.least(start + F.lit(step), timestamp_literal(interval.end))
            values = (F.lit(source.name), F.col("site_id"), start, end)
            return F.struct(
                *[
                    value.alias(name)
                    for name, value in zip(RUN_KEYS, values, strict=True)
                ]
            )

        return F.transform(interval.steps(step), build_run)

    return sites.select(F.inline(F.concat(*map(build_source_runs, sources))))


def extract_feed(
    spark: SparkSession,
    service: ApiService,
    source: Source,
    interval: Interval,
    *,
    every_site: bool = True,
) -> DataFrame:
    """Extract an interval's records from all sites as a feed. Raise if a page fails after retries.

    With ``every_site=False``, a failed page affects only its own site, which yields a single row
    with the ``problem`` instead of its records. An error is still raised if every site fails.
    """
    runs = build_runs(service.site_ids(spark), [source], interval, scheduled=False)
    result = Extraction.of(service, [source], runs, gated=False).require_success(
        every_run=every_site
    )
    return (
        result.feed(source)
        if every_site
        else union_by_name([result.feed(source), result.failures()])
    )


def map_readers(
    df: DataFrame, fetch: Callable[[Iterator[dict]], Iterator[dict]]
) -> DataFrame:
    """Map each partition's rows to responses with ``fetch``, holding about one page in memory."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(_RESPONSE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for response in fetch(rows):
            yield pa.RecordBatch.from_pylist([response], arrow_schema)

    return df.mapInArrow(process_partition, schema)


def fetch_reader_responses(
    client: ApiClient, source: Source, reader: Mapping
) -> Iterator[dict]:
    pages = range(reader["first_page"], reader["stop_page"], reader["stride"])
    return ({**reader, **response} for response in client.read(source, reader, pages))


def _fetch_responses(
    client: ApiClient, sources: Mapping[str, Source], readers: Iterable[Mapping]
) -> Iterator[dict]:
    for reader in readers:
        yield from fetch_reader_responses(
            client, sources[reader["source_name"]], reader
        )


def _build_readers(
    runs: DataFrame, kind: Column, start: Column, stop: int, stride: int
) -> DataFrame:
    return runs.select(*RUN_KEYS, kind, start, F.lit(stop), F.lit(stride)).toDF(
        *READER_KEYS
    )


def _check_freshness(
    service: ApiService, sources: Sequence[Source], runs: DataFrame
) -> DataFrame:
    """Flag each run as fresh if the source's latest timestamp is after the interval start.

    Sources that count new rows must also meet their ``min_new_rows`` threshold.
    """

    def lookup_setting(getter: Callable[[Source], object]) -> Column:
        pairs = [
            F.lit(item) for source in sources for item in (source.name, getter(source))
        ]
        return F.create_map(*pairs)[F.col("source_name")]

    request_kinds = lookup_setting(
        lambda source: [NEWEST, COUNT] if source.counts_new_rows else [NEWEST]
    )
    responses = service.answers(
        sources, _build_readers(runs, F.explode(request_kinds), F.lit(0), 1, 1)
    )
    first_records = with_json_array_elements(
        responses, "response_body", "first"
    ).withColumn("first", F.get("first", 0))
    timestamp_fields = {source.newest_field for source in sources}
    source_field = lookup_setting(lambda source: source.newest_field)
    raw_timestamp = F.coalesce(
        *[F.when(source_field == name, field(name)) for name in timestamp_fields]
    )

    kind = F.col("request_kind")
    latest_timestamp = F.max(F.when(kind == NEWEST, read_time(raw_timestamp)))
    meets_threshold = read_integer(field(COUNT_FIELD)) >= lookup_setting(
        lambda source: source.min_new_rows
    )
    has_enough_rows = F.bool_and(
        (kind != COUNT) | F.coalesce(meets_threshold, F.lit(False))
    )
    error_message = F.min(F.concat(kind, F.lit(" request: "), "problem"))
    fresh = F.when(
        error_message.isNull(),
        is_fresh(latest_timestamp, F.col("interval_start"), has_enough_rows),
    )
    return (
        with_json_fields(first_records, "first", [*timestamp_fields, COUNT_FIELD])
        .groupBy(*RUN_KEYS)
        .agg(fresh.alias("fresh"), error_message.alias("problem"))
    )
