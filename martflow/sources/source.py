"""Source configuration and the transformation of feed rows into landing table rows.

A feed has one row per delivery: ``delivery_id``, ``fetched_at`` and the JSON ``payload``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.clock import DAY, HOUR
from martflow.functions.lenient import PARSERS, read_day, read_time
from martflow.functions.payloads import (
    field,
    first_non_empty_field,
    has_parsed_fields,
    with_json_fields,
)
from martflow.operators.intervals import Interval, filter_by_interval
from martflow.operators.merge import latest_per_key

# Metadata columns carried on landed rows.
EVENT_DAY = "event_day"
DELIVERY_ID = "_delivery_id"
ARRIVAL_ORDER = ("_loaded_at", DELIVERY_ID)

# Delivery flags. MATCHES_FILTER: passes the source's filter. HAS_KEY: also has a valid key.
MATCHES_FILTER = "_selected"
HAS_KEY = "_keyed"

_EQUALITY_PATTERN = r"([A-Za-z0-9_]+)='([^']*)'"
_FILTER_PATTERN = re.compile(rf"{_EQUALITY_PATTERN}(?: OR {_EQUALITY_PATTERN})*")
_IDENTIFIER_PATTERN = re.compile(
    r"(?!(?:raw|freshness_at|event_day|partition_.*)\Z)[a-z][a-z0-9_]*"
)
_LABEL_PATTERN = re.compile(r"[A-Z][A-Za-z0-9 -]*")


class InvalidSourceError(ValueError):
    """Raised when a source's configuration is invalid."""


@dataclass(frozen=True)
class StagedColumn:
    """A staging view column: a payload ``field`` parsed as one of the types in ``PARSERS``."""

    name: str
    field: str
    type: str = "text"
    required: bool = False

    def __post_init__(self) -> None:
        if not _IDENTIFIER_PATTERN.fullmatch(self.name) or self.type not in PARSERS:
            raise InvalidSourceError(
                f"{self} needs a plain name and one of the types {list(PARSERS)}"
            )


@dataclass(frozen=True, kw_only=True)
class Source:
    """A source whose records land as an envelope of key, freshness timestamp and raw payload.

    Attributes:
        name: Unique name of the source.
        feed: The input feed. Several sources may share one.
        key: The primary key field.
        freshness_field: The timestamp field used for interval extraction and freshness checks.
        asset: The asset name used for storage and for load completion signals.
        url: The dataset's URL, if the source is read from the paginated API.
        schedule: ``@hourly`` for hourly intervals; any other value means daily.
        where_filter: Equality predicates ``field='text'`` joined by `` OR ``. If empty, all
            records are kept.
        soft_fail: Whether to skip a stalled source instead of reporting it as stale.
        day_field: The event time field, if different from the freshness field.
        min_new_rows: Minimum number of rows at or after an interval's start for it to run.
        required_fields: Fields that validation requires besides the key and the event time, each
            paired with the failure reason reported when it is null.
        promoted: Fields promoted to top-level columns, each paired with the type ``string`` or
            ``timestamp_ntz``.
        columns: Staging view columns in addition to the key and the freshness timestamp.
    """

    name: str
    feed: str
    key: str
    freshness_field: str
    asset: str
    url: str | None = None
    schedule: str | None = None
    where_filter: str | None = None
    soft_fail: bool = False
    day_field: str | None = None
    min_new_rows: int = 1
    required_fields: tuple[tuple[str, str], ...] = ()
    promoted: tuple[tuple[str, str], ...] = ()
    columns: tuple[StagedColumn, ...] = ()

    freshness_column: ClassVar[str] = "freshness_at"
    # Alias for the source's latest timestamp in the API freshness query.
    newest_field: ClassVar[str] = "max_freshness"
    rejects_keyless_batches: ClassVar[bool] = True

    @property
    def table(self) -> str:
        """The name used for the source's landed records in input tables, views and reports."""
        return f"landed_{self.name}"

    @property
    def target_schema(self) -> str:
        return f"raw_{self.asset.removeprefix('raw_')}"

    @property
    def target_table(self) -> str:
        """The source's landing table in the warehouse, as ``schema.table``."""
        return f"{self.target_schema}.records"

    @property
    def step(self) -> timedelta:
        return HOUR if self.schedule == "@hourly" else DAY

    @property
    def counts_new_rows(self) -> bool:
        """Whether to also request a row count. A newer timestamp already implies one new row."""
        return self.min_new_rows > 1

    @property
    def key_column(self) -> str:
        """The key field's name, or ``record_key`` if it is reserved or not a plain identifier."""
        return self.key if _IDENTIFIER_PATTERN.fullmatch(self.key) else "record_key"

    @property
    def schema(self) -> str:
        columns = [
            (self.key_column, "string"),
            *self.promoted,
            (self.freshness_column, "timestamp_ntz"),
            ("raw", "string"),
            ("_loaded_at", "timestamp_ntz"),
        ]
        return ", ".join(f"{name} {data_type}" for name, data_type in columns)

    @property
    def freshness_fields(self) -> tuple[str, str]:
        """The two candidate names of the freshness field, in order of precedence."""
        return self.freshness_field.lstrip(":"), self.freshness_field

    @property
    def event_time_field(self) -> str:
        return self.day_field or self.freshness_field

    @property
    def gate_fields(self) -> list[str]:
        """The payload fields read by ``freshness``, ``selects`` and ``has_key``."""
        return [
            self.key,
            *self.freshness_fields,
            *[name for name, _ in self.filter_tests()],
        ]

    @property
    def landing_fields(self) -> list[str]:
        """The payload fields read by ``deliveries``."""
        return [*self.gate_fields, *dict(self.promoted), self.event_time_field]

    def filter_tests(self) -> list[tuple[str, str]]:
        """Parse ``where_filter`` into one ``(field, value)`` pair per predicate."""
        if self.where_filter and not _FILTER_PATTERN.fullmatch(self.where_filter):
            raise InvalidSourceError(
                f"{self.name}: cannot read the filter {self.where_filter!r}"
            )
        return re.findall(_EQUALITY_PATTERN, self.where_filter or "")

    def freshness(self) -> Column:
        return read_time(first_non_empty_field(*self.freshness_fields))

    def selects(self) -> Column:
        predicates = [
            field(name).eqNullSafe(value) for name, value in self.filter_tests()
        ]
        return reduce(or_, predicates) if predicates else F.lit(True)

    def has_key(self) -> Column:
        return field(self.key).isNotNull()

    def deliveries(self, feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Project every feed row to the landing schema, plus its flags and the ``keep`` columns."""
        if not has_parsed_fields(feed, self.landing_fields):
            feed = with_json_fields(feed, "payload", self.landing_fields)
        event_day = (
            read_day(field(self.day_field))
            if self.day_field
            else self.freshness().cast("date")
        )
        return feed.select(
            field(self.key).alias(self.key_column),
            *[
                (
                    field(name) if data_type == "string" else read_time(field(name))
                ).alias(name)
                for name, data_type in self.promoted
            ],
            self.freshness().alias(self.freshness_column),
            F.col("payload").alias("raw"),
            F.col("fetched_at").alias("_loaded_at"),
            F.col("delivery_id").alias(DELIVERY_ID),
            event_day.alias(EVENT_DAY),
            self.selects().alias(MATCHES_FILTER),
            (self.selects() & self.has_key()).alias(HAS_KEY),
            *keep,
        )

    def extract(
        self,
        feed: DataFrame,
        interval: Interval | None = None,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Return deliveries that match the filter, have a key and fall in ``interval``, if given."""
        deliveries = self.deliveries(feed.where(self._may_pass_filter()), keep)
        valid_df = deliveries.where(HAS_KEY).drop(MATCHES_FILTER, HAS_KEY)
        return (
            filter_by_interval(valid_df, self.freshness_column, interval)
            if interval
            else valid_df
        )

    def latest(
        self, deliveries: DataFrame, order_by: Sequence[str | Column] = ARRIVAL_ORDER
    ) -> DataFrame:
        """Deduplicate extracted deliveries, keeping the latest per key according to ``order_by``."""
        return latest_per_key(deliveries, [self.key_column], order_by)

    def last_deliveries(
        self, feed: DataFrame, interval: Interval | None = None
    ) -> DataFrame:
        """Return the latest valid delivery per key in the feed, optionally within ``interval``."""
        return self.latest(self.extract(feed, interval))

    def _may_pass_filter(self) -> Column:
        """Build a substring prefilter that avoids parsing most non-matching payloads.

        It has no false negatives: a value made of capitalized plain words appears in JSON either
        verbatim in quotes or with some of its characters written as Unicode escapes.
        """
        values = [value for _, value in self.filter_tests()]
        if not values or not all(map(_LABEL_PATTERN.fullmatch, values)):
            return F.lit(True)
        substrings = [*(f'"{value}"' for value in values), "\\u00"]
        return reduce(or_, map(F.col("payload").contains, substrings))


@dataclass(frozen=True, kw_only=True)
class TypedSource(Source):
    """A source whose known fields are promoted to columns on landing.

    It prefers the API's system field over a data field of the same name, treats an empty key as
    missing, and treats a batch without keys as an empty load.
    """

    freshness_column: ClassVar[str] = "updated_at"
    newest_field: ClassVar[str] = "max_updated_at"
    counts_new_rows: ClassVar[bool] = True
    rejects_keyless_batches: ClassVar[bool] = False

    @property
    def freshness_fields(self) -> tuple[str, str]:
        return self.freshness_field, self.freshness_field.lstrip(":")

    def has_key(self) -> Column:
        return super().has_key() & (field(self.key) != "")
