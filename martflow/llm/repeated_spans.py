"""Remove every long string that occurred earlier in a corpus, found with suffix arrays.

No task can hold the suffix array of a corpus, so the text is dealt into shards in such a way that
equal windows meet. A window's *anchor* is its substring with the least hash. It depends on nothing
but the window, and neighbouring windows mostly share it. Text whose anchor occurs once cannot
repeat and is sent nowhere. The rest goes to the anchor's *home*, the first document that has it, so
that a copied passage travels in one piece. There the suffix array finds the repeats, byte for byte.

A home that is too large for a shard is split, and its parts remove their own repeats. What survives
in them goes through another level with longer anchors, until no home has to be split.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.components import aggregate_for_skew_join
from martflow.llm.corpus import deduplicate_by_key, join_findings
from martflow.llm.spans import remove_spans_as_bytes, merge_spans, remove_spans_as_text
from martflow.llm.storage import Materializer, scratch, stored
from martflow.llm.suffix_array import build_lcp_array, build_suffix_array
from martflow.llm.texts import (
    TextBatch,
    sliding_uint64,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    hash_spans,
    to_struct_array,
    make_text_udf,
)
from martflow.operators.reshape import union_by_name

SHARD_BYTES = 2**20

# A piece is some ``bytes`` of a document, known by the ``offset`` at which they begin.
_CHUNK_KEY = ["doc_id", "offset"]
_ANCHORS_SCHEMA = (
    "array<struct<anchor: bigint, first: int, stop: int, occurrences: int>>"
)
# A span to remove has no bytes; one with bytes survived in a part of a split home.
_MATCHES_SCHEMA = "doc_id bigint, start bigint, end bigint, bytes binary"
# Any odd number scatters the order of eight-byte strings; this is 2**64 over the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_spans(
    docs: DataFrame, length: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Cut out each UTF-8 byte that lies in a string of ``length`` bytes which also starts earlier.

    Earlier means in a document with a smaller id, or further left in the same one; strings may
    overlap but never cross documents, and are judged on the input. Adds the former ``n_bytes``, the
    maximal ``removed`` byte spans and the ``kept`` bytes, and rewrites ``text`` from those without
    any character that was cut in two. Null and empty texts stay as they are. Rows without an id are
    left out, repeated ids count once, and other columns pass through. ``shard_bytes`` bounds the
    text of one suffix array and has no effect on the result.
    """
    if not 0 < 8 * length <= shard_bytes:
        raise ValueError(
            "length must be positive, and a shard hold at least eight such strings"
        )
    docs = deduplicate_by_key(docs)
    text = F.coalesce("text", F.lit(""))
    removed = F.col("removed")
    with scratch(docs.sparkSession) as store:
        pieces, levels = _split_into_chunks(docs, length, shard_bytes // 8), []
        for level in count():
            stretches = _partition_window_runs(pieces, length, level, store)
            levels.append(
                store(
                    _build_search_shards(stretches, pieces, length, shard_bytes, level)
                )
            )
            pieces = (
                levels[-1]
                .dropna()
                .select("doc_id", F.col("start").alias("offset"), "bytes")
            )
            if pieces.count() == 0:
                break
        spans = merge_spans(F.collect_list("start"), F.collect_list("end")).alias(
            "removed"
        )
        repeats = stored(
            union_by_name(levels).where("bytes IS NULL").groupBy("doc_id").agg(spans)
        )
    marked = join_findings(docs, repeats).withColumn(
        "removed", F.coalesce(removed, F.array())
    )
    return marked.withColumns(
        {
            "n_bytes": F.octet_length(text).cast("bigint"),
            "kept": remove_spans_as_bytes(text, removed),
            "text": remove_spans_as_text(F.col("text"), removed),
        }
    )


def _split_into_chunks(docs: DataFrame, length: int, step: int) -> DataFrame:
    """Cut long texts into pieces that overlap just so that each window lies in exactly one."""
    last_start = F.length("bytes") - length
    return (
        docs.select("doc_id", F.col("text").cast("binary").alias("bytes"))
        .where(last_start >= 0)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), last_start, F.lit(step))))
        .withColumn(
            "bytes", F.substring("bytes", F.col("offset") + 1, step + length - 1)
        )
        .withColumn("offset", F.col("offset").cast("bigint"))
    )


def _partition_window_runs(
    pieces: DataFrame, length: int, level: int, store: Materializer
) -> DataFrame:
    """The runs of windows, ``first`` to ``stop`` in their piece, that go to one ``home``.

    Anchors grow by a third of a window per level. After the first, each is its own home, so that
    in the end a home holds equal windows only, and one of them survives per part.
    """
    width = min(length, -(-length * (level + 1) // 3))
    anchors_of = make_text_udf(
        partial(_find_anchor_runs, length, width), _ANCHORS_SCHEMA
    )
    with scratch(pieces.sparkSession) as briefly:
        anchors = briefly(pieces.select(*_CHUNK_KEY, F.inline(anchors_of("bytes"))))
        homes = (
            anchors.groupBy("anchor")
            .agg(F.sum("occurrences").alias("total"), F.min("doc_id").alias("earliest"))
            .where("total > 1")
            .select("anchor", F.col("anchor" if level else "earliest").alias("home"))
        )
        in_piece = Window.partitionBy(*_CHUNK_KEY).orderBy("first")
        adjoins = F.lag("stop").over(in_piece) == F.col("first")
        goes_on = adjoins & (F.lag("home").over(in_piece) == F.col("home"))
        return store(
            anchors.join(homes.hint("rebalance"), "anchor")
            .withColumn("opens", F.when(goes_on, None).otherwise(F.col("first")))
            .withColumn("opened", F.max("opens").over(in_piece))
            .groupBy(*_CHUNK_KEY, "home", F.col("opened").alias("first"))
            .agg(F.max("stop").alias("stop"))
        )


def _build_search_shards(
    stretches: DataFrame, pieces: DataFrame, length: int, shard_bytes: int, level: int
) -> DataFrame:
    size = F.col("stop") - F.col("first") + (length - 1)
    sizes = aggregate_for_skew_join(
        stretches, ["home"], F.ceil(F.sum(size) / shard_bytes).alias("parts")
    )
    part = F.pmod(F.xxhash64(*_CHUNK_KEY, "first", F.lit(level)), F.col("parts"))
    return (
        stretches.join(sizes, "home")
        .join(pieces, _CHUNK_KEY)
        .select(
            F.xxhash64("home", part).alias("shard"),
            "doc_id",
            (F.col("offset") + F.col("first")).alias("start"),
            (F.col("parts") > 1).alias("split"),
            F.substring("bytes", F.col("first") + 1, size).alias("bytes"),
        )
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(partial(_search_shards, length, shard_bytes // 4), _MATCHES_SCHEMA)
    )


def _find_anchor_runs(length: int, width: int, texts: TextBatch) -> pa.Array:
    """Per text, its maximal runs of windows with the same anchor of ``width`` bytes."""
    # The high half of a key ranks a position by the bytes there, the low half is the position.
    leading = sliding_uint64(texts.data) << np.uint64(8 * max(8 - width, 0))
    low_half = np.uint64(2**32 - 1)
    keys = (leading * _HASH_MULTIPLIER) & ~low_half | np.arange(
        len(texts.data), dtype=np.uint64
    )
    reach, choices = 1, length - width + 1
    while reach < choices:
        step = min(reach, choices - reach)
        keys = np.minimum(keys[:-step], keys[step:])
        reach = reach + step

    windows = np.maximum(np.diff(texts.offsets) - length + 1, 0)
    stops = texts.offsets[:-1] + windows
    changes = np.ones(len(keys), bool)
    changes[1:] = keys[1:] != keys[:-1]
    changes[texts.offsets[:-1][windows > 0]] = True
    first = np.flatnonzero(changes)
    text = np.searchsorted(texts.offsets, first, "right") - 1
    first, text = first[first < stops[text]], text[first < stops[text]]
    at = (keys[first] & low_half).view(np.int64)
    anchor = hash_spans(texts.data, at, at + width).view(np.int64)

    # Periodic text has the same anchor again and again.
    differs = np.ones(len(first), bool)
    differs[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    occurrences = np.diff(np.flatnonzero(differs), append=len(first))
    first = first[differs]
    text = text[differs]
    anchor = anchor[differs]
    stop = np.minimum(np.append(first, len(texts.data))[1:], stops[text])
    first = first - texts.offsets[text]
    stop = stop - texts.offsets[text]
    runs = to_struct_array(
        anchor=anchor, first=first, stop=stop, occurrences=occurrences
    )
    return to_list_array(runs, text, len(texts))


def _search_shards(
    length: int, enough_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Small shards share a suffix array, which does no harm: any match found is a true one."""
    rows = (
        row
        for batch in batches
        for row in zip(
            *(column.to_numpy(zero_copy_only=False).tolist() for column in batch)
        )
    )
    stretches, size = [], 0
    for _, shard in groupby(rows, itemgetter(0)):
        for _, *stretch in shard:
            stretches.append(stretch)
            size += len(stretch[-1])
        if size >= enough_bytes:
            yield from _find_repeated_spans(stretches, length)
            stretches, size = [], 0
    if stretches:
        yield from _find_repeated_spans(stretches, length)


def _find_repeated_spans(
    stretches: list[list], length: int
) -> Iterator[pa.RecordBatch]:
    # Laid out in corpus order, the earliest of equal windows is the one at the least position.
    doc_ids, starts, splits, contents = zip(*sorted(stretches), strict=True)
    doc_ids, starts, splits = np.array(doc_ids), np.array(starts), np.array(splits)
    text = b"".join(contents)
    sizes = np.array([len(content) for content in contents])
    offsets = counts_to_offsets(sizes)
    is_window = np.zeros(len(text), bool)
    is_window[concat_ranges(offsets[:-1], sizes - length + 1)] = True

    order = build_suffix_array(text, length)
    differs = build_lcp_array(text, order, length) < length
    windows = np.flatnonzero(is_window[order])
    groups = np.flatnonzero(np.diff(np.cumsum(differs)[windows], prepend=0))
    earliest = np.zeros(len(text), bool)
    earliest[np.minimum.reduceat(order[windows], groups)] = True

    def spans(flags: np.ndarray, with_bytes: bool) -> pa.RecordBatch:
        first, stop = (
            np.flatnonzero(np.diff(flags, prepend=False, append=False)).reshape(-1, 2).T
        )
        # With windows of one byte, a run could otherwise reach into the next stretch.
        borders = offsets[1:-1][flags[offsets[1:-1]] & flags[offsets[1:-1] - 1]]
        first, end = np.union1d(first, borders), np.union1d(stop, borders) + length - 1
        stretch = np.searchsorted(offsets, first, "right") - 1
        shift = starts[stretch] - offsets[stretch]
        held = [
            text[a:b] if with_bytes else None for a, b in zip(first, end, strict=True)
        ]
        columns = [
            doc_ids[stretch],
            first + shift,
            end + shift,
            pa.array(held, pa.binary()),
        ]
        return pa.record_batch(columns, names=["doc_id", "start", "end", "bytes"])

    yield spans(is_window & ~earliest, with_bytes=False)
    yield spans(earliest & np.repeat(splits, sizes), with_bytes=True)
