"""Signals: small files that notify downstream jobs when a load or build completes."""

from __future__ import annotations

import uuid
from collections import Counter
from dataclasses import asdict, dataclass, fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.files import Folder

SIGNAL_SCHEMA = """
    asset string, interval_start timestamp_ntz, interval_end timestamp_ntz, row_count bigint,
    sent_at timestamp_ntz
"""


@dataclass(frozen=True)
class Signal:
    """A notification that ``asset`` is ready, with optional load interval and merged row count."""

    asset: str
    interval_start: datetime | None = None
    interval_end: datetime | None = None
    row_count: int | None = None


@dataclass(frozen=True)
class SignalStore:
    """A folder of signals that supports both batch and streaming reads."""

    folder: Folder

    def send(self, *signals: Signal) -> None:
        if signals:
            now = datetime.now(UTC).replace(tzinfo=None)
            records = [{**asdict(signal), "sent_at": now} for signal in signals]
            self.folder.write_note(
                f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex}.json", records
            )

    def send_rows(self, signals_df: DataFrame) -> None:
        """Send one signal per row. Column names must match the fields of ``Signal``."""
        now = F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat())
        df = signals_df.select(
            *(field.name for field in fields(Signal)), now.alias("sent_at")
        )
        timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        df.write.option("timestampNTZFormat", timestamp_format).json(
            self.folder.path, mode="append"
        )

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(SIGNAL_SCHEMA).json(
            self.folder.create().path
        )

    def counts(self) -> Counter[str]:
        """Return the number of signals sent for each asset."""
        return Counter(dict(self.read().groupBy("asset").count().collect()))

    def stream(self) -> DataFrame:
        return self.folder.spark.readStream.schema(SIGNAL_SCHEMA).json(
            self.folder.create().path
        )
