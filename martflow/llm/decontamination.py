"""Detect benchmark n-grams in a training corpus and remove the matching spans or documents."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.spans import covered, merge_spans, remove_spans_as_text
from martflow.llm.storage import scratch, stored
from martflow.llm.texts import (
    LOWER_ALPHANUMERIC_TABLE,
    TextBatch,
    WordBatch,
    to_list_array,
    concat_ranges,
    to_struct_array,
    make_text_udf,
)

MAX_BROADCAST_BYTES = 64 * 2**20

# Memory overhead per n-gram and per item ID in an ``NgramIndex``, excluding the text itself.
_WINDOW_BYTES, _ITEM_BYTES = 64, 8
_HITS_SCHEMA = """
    n_words bigint, item_ids array<string>,
    windows array<struct<first: bigint, stop: bigint, start: bigint, end: bigint>>
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``contaminated`` and the byte spans ``hits``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    benchmark item is split into n-grams of ``window`` words; a shorter item forms a single n-gram.
    A document word counts as a hit if it is part of a matching n-gram. ``item_ids`` lists the
    matched items as sorted strings.

    The n-grams are broadcast so the corpus can be scanned without a shuffle. If their estimated
    size exceeds ``broadcast_bytes``, they are hash-partitioned into shards, with one scan per shard.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Items with no words match nothing,
    items with a null ID produce hits but are not listed, and duplicate items count once. Null texts
    have no words. Rows are processed independently regardless of ID, and other columns pass through.
    """
    spark, hits = docs.sparkSession, F.col("hits")
    with scratch(spark) as materialize:
        ngrams_df = materialize(
            benchmark.select(
                F.col("item_id").cast("string"),
                F.explode(
                    make_text_udf(partial(_extract_ngrams, window), "array<string>")(
                        "text"
                    )
                ),
            )
            .groupBy(F.col("col").alias("words"))
            .agg(F.collect_set("item_id").alias("item_ids"))
        )
        text_bytes = F.octet_length(F.concat_ws("", "words", "item_ids"))
        size_df = ngrams_df.agg(
            F.sum(text_bytes + _ITEM_BYTES * F.size("item_ids") + _WINDOW_BYTES)
        )
        num_shards = math.ceil((size_df.first()[0] or 1) / broadcast_bytes)
        for shard_id in range(num_shards):
            shard = ngrams_df.where(
                F.pmod(F.xxhash64("words"), num_shards) == shard_id
            ).toArrow()
            broadcast_index = spark.sparkContext.broadcast(NgramIndex.of(shard))
            matches = make_text_udf(
                partial(_scan, broadcast_index), _HITS_SCHEMA
            ).asNondeterministic()("text")
            if shard_id:
                docs = stored(docs)
                matches = F.struct(
                    hits["n_words"].alias("n_words"),
                    F.array_union(hits["item_ids"], matches["item_ids"]).alias(
                        "item_ids"
                    ),
                    F.concat(hits["windows"], matches["windows"]).alias("windows"),
                )
            docs = docs.withColumn("hits", matches)
    matches = hits["windows"]
    return docs.withColumns(
        {
            "n_words": hits["n_words"],
            "n_hit": covered(merge_spans(matches["first"], matches["stop"])),
            "item_ids": F.sort_array(hits["item_ids"]),
            "contaminated": F.size(matches) > 0,
            "hits": merge_spans(matches["start"], matches["end"]),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving all columns unchanged."""
    annotated_df = find_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, window
    )
    return annotated_df.where("NOT contaminated").select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove the spans matched by ``find_contamination`` from each text, keeping all rows."""
    annotated_df = find_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, window
    )
    cleaned_row = F.col("row").withField(
        "text", remove_spans_as_text(F.col("text"), F.col("hits"))
    )
    return annotated_df.select(cleaned_row.alias("row")).select("row.*")


@dataclass(frozen=True)
class NgramIndex:
    """N-grams sorted by hash. ``taken`` is a bitmap of their hash prefixes, used as a prefilter."""

    hashes: np.ndarray
    words: pa.Array
    item_ids: pa.Array
    lengths: frozenset[int]
    taken: np.ndarray
    shift: np.uint64

    @classmethod
    def of(cls, ngrams: pa.Table) -> NgramIndex:
        words, item_ids = (column.combine_chunks() for column in ngrams.columns)
        hashes = np.zeros(len(words), np.uint64)
        lengths = set()
        for start in range(0, len(words), 2**14):
            batch = WordBatch.of(
                TextBatch.of(words[start : start + 2**14]), LOWER_ALPHANUMERIC_TABLE
            )
            lengths.update(batch.counts.tolist())
            for n, ngram_hashes in batch.run_hashes(max(lengths)):
                rows = np.flatnonzero(batch.counts == n)
                hashes[start + rows] = ngram_hashes[batch.offsets[rows]]
        prefix_bits = len(hashes).bit_length() + 4
        bitmap = np.zeros(2**prefix_bits, bool)
        shift = np.uint64(64 - prefix_bits)
        order = np.argsort(hashes)
        bitmap[hashes >> shift] = True
        sorted_columns = hashes[order], words.take(order), item_ids.take(order)
        return cls(*sorted_columns, frozenset(lengths), bitmap, shift)

    def occurrences(self, words: WordBatch) -> np.ndarray:
        """Return a (first word index, length, n-gram index) row for each exact n-gram match."""
        matches = [np.empty((0, 3), np.int64)]
        for n, ngram_hashes in words.run_hashes(max(self.lengths, default=0)):
            if n not in self.lengths:
                continue
            starts = np.flatnonzero(
                self.taken[(ngram_hashes >> self.shift).view(np.int64)]
                & (words.room >= n)
            )
            low, high = (
                self.hashes.searchsorted(ngram_hashes[starts], side)
                for side in ("left", "right")
            )
            starts, ngram_ids = np.repeat(starts, high - low), concat_ranges(
                low, high - low
            )
            if starts.size:
                is_match = np.asarray(
                    pc.equal(_join_words(words, starts, n), self.words.take(ngram_ids))
                )
                matches.append(
                    np.column_stack([starts, np.full_like(starts, n), ngram_ids])[
                        is_match
                    ]
                )
        rows = np.concatenate(matches)
        return rows[np.argsort(rows[:, 0])]


def _join_words(
    words: WordBatch, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.Array:
    """Return the space-joined n-grams of ``lengths`` words beginning at ``starts``."""
    lengths = np.broadcast_to(lengths, starts.shape)
    ngram_words = words.array.take(concat_ranges(starts, lengths)).cast(pa.string())
    return pc.binary_join(
        to_list_array(
            ngram_words, np.repeat(np.arange(starts.size), lengths), starts.size
        ),
        " ",
    )


def _extract_ngrams(window: int, texts: TextBatch) -> pa.Array:
    words = WordBatch.of(texts, LOWER_ALPHANUMERIC_TABLE)
    lengths = np.minimum(words.counts, window)[words.text_of]
    starts = np.flatnonzero(words.room >= lengths)
    return to_list_array(
        _join_words(words, starts, lengths[starts]), words.text_of[starts], len(texts)
    )


def _scan(shared: Broadcast[NgramIndex], texts: TextBatch) -> pa.Array:
    words = WordBatch.of(texts, LOWER_ALPHANUMERIC_TABLE)
    first_word, lengths, ngram_ids = shared.value.occurrences(words).T
    text_indices = words.text_of[first_word]
    stop = first_word + lengths
    item_ids = [set() for _ in range(len(texts))]
    for text_index, ngram_id in set(
        zip(text_indices.tolist(), ngram_ids.tolist(), strict=True)
    ):
        item_ids[text_index].update(shared.value.item_ids[ngram_id].as_py())
    text_offsets = texts.offsets[text_indices]
    start_byte = words.starts[first_word] - text_offsets
    end_byte = words.ends[stop - 1] - text_offsets
    spans = to_struct_array(first=first_word, stop=stop, start=start_byte, end=end_byte)
    return to_struct_array(
        n_words=words.counts,
        item_ids=pa.array(map(list, item_ids), pa.list_(pa.string())),
        windows=to_list_array(spans, text_indices, len(texts)),
    )
