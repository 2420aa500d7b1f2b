"""Column functions for arrays of spans, each a struct of ``start`` and exclusive ``end``."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from martflow.llm.texts import TextBatch, make_text_udf


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if nested lambdas refer to it."""
    return F.transform(F.array(value), func)[0]


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of disjoint spans."""

    def merge(bounds: Column) -> Column:
        sorted_starts = bounds["starts"]
        sorted_ends = bounds["ends"]
        merged_starts = F.filter(
            sorted_starts,
            lambda x, i: F.coalesce(x > F.get(sorted_ends, i - 1), F.lit(True)),
        )
        merged_ends = F.filter(
            sorted_ends,
            lambda x, i: F.coalesce(x < F.get(sorted_starts, i + 1), F.lit(True)),
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )

    bounds = F.struct(
        F.sort_array(starts).alias("starts"), F.sort_array(ends).alias("ends")
    )
    return bind_once(bounds, merge)


def covered(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def remove_spans_as_bytes(text: Column, spans: Column) -> Column:
    """Remove already merged byte spans from a text and return the remaining UTF-8 bytes."""
    remainder = make_text_udf(_remove_spans_batch, "binary")(
        _text_if_has_spans(text, spans), spans
    )
    return F.when(F.size(spans) > 0, remainder).otherwise(text.cast("binary"))


def remove_spans_as_text(text: Column, spans: Column) -> Column:
    """Like ``remove_spans_as_bytes``, but return a string, dropping partial UTF-8 characters."""
    remainder = make_text_udf(_remove_spans_and_decode, "string")(
        _text_if_has_spans(text, spans), spans
    )
    return F.when(F.size(spans) > 0, remainder).otherwise(text)


def _text_if_has_spans(text: Column, spans: Column) -> Column:
    """Null out texts without spans to avoid serializing them, as Spark runs the UDF on all rows."""
    return F.when(F.size(spans) > 0, text)


def _remove_spans_batch(texts: TextBatch, spans: pa.Array) -> list[bytes]:
    remainders = []
    for text, text_spans in zip(texts, spans.to_pylist(), strict=True):
        starts = [0, *(span["end"] for span in text_spans)]
        ends = [*(span["start"] for span in text_spans), len(text)]
        remainders.append(
            b"".join(text[a:b] for a, b in zip(starts, ends, strict=True))
        )
    return remainders


def _remove_spans_and_decode(texts: TextBatch, spans: pa.Array) -> list[str]:
    return [
        remainder.decode(errors="ignore")
        for remainder in _remove_spans_batch(texts, spans)
    ]
