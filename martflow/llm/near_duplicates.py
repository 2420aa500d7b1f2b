"""Group near-duplicate documents using bottom-k MinHash sketches of their word shingles.

1. Hash all shingles with one hash function and keep each document's k smallest values as its
   sketch. Documents with identical shingle sets are represented by the one with the smallest id.
2. Build an inverted index on each sketch's rarest values (prefix filtering). Similar sketches
   differ in few values, so they share a posting list. Boilerplate is frequent and rarely indexed.
3. Merge posting lists with the same head (their most central member) into a candidate group. Each
   task takes a bounded tile of a group, finds pairs that share a posting list, filters them by the
   estimate from their union sketch, and verifies them on the full sets. It emits only new edges.
4. Replicate the head to every tile of a large group, which connects most members in one pass. Then
   compare the remaining members with all others, tile by tile, so that no edge is missed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.components import (
    connected_components,
    aggregate_for_skew_join,
    with_component_root,
)
from martflow.llm.corpus import deduplicate_by_key
from martflow.llm.storage import Materializer, scratch, stored
from martflow.llm.texts import (
    LOWER_WHITESPACE_TABLE,
    TextBatch,
    WordBatch,
    mix64,
    counts_to_offsets,
    concat_ranges,
    to_struct_array,
    make_text_udf,
)
from martflow.operators.merge import semi_join_on_id

# Fixed overhead added to each document's shingle count, which bounds the documents per tile.
_DOCUMENT_WEIGHT = 256


@dataclass(frozen=True)
class JaccardSimilarity:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``percent``."""

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 64
    # Maximum false negative rate of the sketch filter for a pair exactly at the threshold.
    miss_rate: float = 1e-9
    # Target number of shingles per partition of a candidate group. Does not affect the result.
    tile_shingles: int = 2**18

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.slack >= self.sketch_size:
            raise ValueError(
                "percent must be 1 to 100, and the sketch large enough to detect it"
            )

    @cached_property
    def slack(self) -> int:
        """The number of mismatches allowed among k sampled values for a pair at the threshold."""
        k = self.sketch_size
        threshold = self.percent / 100
        tail_prob = 0.0
        for mismatches in range(k, 0, -1):
            tail_prob += (
                math.comb(k, mismatches)
                * (1 - threshold) ** mismatches
                * threshold ** (k - mismatches)
            )
            if tail_prob > self.miss_rate:
                return mismatches
        return 0

    def tolerance(self, n_shingles: Column) -> Column:
        """Return ``slack``, capped at the largest set difference that a matching pair can have."""
        max_difference = F.floor(n_shingles * (100 - self.percent) / self.percent)
        return F.least(max_difference, F.lit(self.slack))


def group_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (its cluster's minimum id) and ``kept``.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared as 64-bit
    hashes. A text shorter than one shingle yields a single shingle. A null or wordless text yields
    none and matches nothing. The threshold is inclusive. Rows with a null id are dropped, rows are
    deduplicated by id, and other columns are ignored.
    """
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    sketch_udf = make_text_udf(
        partial(_compute_sketches, similarity),
        "n_shingles bigint, digest binary, sketch array<bigint>",
    )
    with scratch(docs.sparkSession) as materialize:
        sketches = materialize(
            docs.select("doc_id", sketch_udf("text").alias("s")).select("doc_id", "s.*")
        )
        non_empty = sketches.where("n_shingles > 0")
        representatives = aggregate_for_skew_join(
            non_empty, ["digest"], F.min("doc_id").alias("root")
        )
        exact_duplicates = materialize(
            non_empty.join(representatives, "digest")
            .where("doc_id != root")
            .select(F.col("doc_id").alias("node"), "root")
        )
        distinct = non_empty.join(
            exact_duplicates, F.col("doc_id") == F.col("node"), "left_anti"
        )
        members = materialize(
            _build_candidate_groups(
                materialize(_build_inverted_index(distinct, similarity)), similarity
            )
        )
        members = materialize(
            members.join(semi_join_on_id(docs, members, "doc_id"), "doc_id")
        )
        components = _find_components(members, similarity, materialize)

        with_representative = with_component_root(
            sketches.select("doc_id", "n_shingles"), exact_duplicates, "doc_id", "first"
        )
        clustered = with_component_root(
            with_representative, components, "first", "component_id"
        )
        is_kept = (F.col("doc_id") == F.col("component_id")).alias("kept")
        return stored(clustered.select("doc_id", "n_shingles", "component_id", is_kept))


def compute_shingle_sets(
    texts: TextBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, plus their offsets."""
    words = WordBatch.of(texts, LOWER_WHITESPACE_TABLE)
    shingle_lengths = np.minimum(words.counts, shingle_words)
    counts = np.where(shingle_lengths > 0, words.counts - shingle_lengths + 1, 0)
    offsets = counts_to_offsets(counts)
    hashes = np.empty(offsets[-1], np.uint64)
    for n, ngram_hashes in words.run_hashes(shingle_words):
        rows = np.flatnonzero(shingle_lengths == n)
        hashes[concat_ranges(offsets[rows], counts[rows])] = ngram_hashes[
            concat_ranges(words.offsets[rows], counts[rows])
        ]
    values = mix64(hashes).view(np.int64)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _compute_sketches(similarity: JaccardSimilarity, texts: TextBatch) -> pa.Array:
    values, offsets = compute_shingle_sets(texts, similarity.shingle_words)
    sketch_lengths = np.minimum(np.diff(offsets), similarity.sketch_size)
    bottom_k = values[concat_ranges(offsets[:-1], sketch_lengths)]
    return to_struct_array(
        n_shingles=np.diff(offsets),
        digest=[
            blake2b(values[start:end], digest_size=16).digest()
            for start, end in pairwise(offsets)
        ],
        sketch=pa.ListArray.from_arrays(counts_to_offsets(sketch_lengths), bottom_k),
    )


def _build_inverted_index(
    sketches: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return postings for each sketch's rarest values, skipping values unique to one sketch.

    If at most ``tolerance`` values of either sketch are missing from the other, their rarest shared
    value is among the ``tolerance + 1`` rarest of both.
    """
    postings = sketches.select(
        "doc_id", "n_shingles", F.explode("sketch").alias("value")
    )
    shared_values = (
        postings.groupBy("value").count().where("count > 1").hint("rebalance")
    )
    doc_window = Window.partitionBy("doc_id")
    frequency_rank = F.row_number().over(doc_window.orderBy(F.desc("count"), "value"))
    sketch_length = F.least("n_shingles", F.lit(similarity.sketch_size))
    return (
        postings.join(shared_values, "value")
        .withColumn("tolerance", similarity.tolerance(F.col("n_shingles")))
        .withColumns(
            {
                "commonness": frequency_rank,
                "centrality": F.sum("count").over(doc_window),
            }
        )
        .where(F.col("commonness") >= sketch_length - F.col("tolerance"))
        .drop("count", "commonness")
    )


def _build_candidate_groups(
    postings: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return each (``head``, member) with its posting ``lists`` and the group's number of ``parts``."""
    head = F.max_by("doc_id", F.struct("centrality", "doc_id")).alias("head")
    heads = aggregate_for_skew_join(
        postings, ["value"], head, F.count("*").alias("size")
    ).where("size > 1")
    members = (
        postings.join(heads, "value")
        .groupBy("head", "doc_id", "n_shingles", "tolerance")
        .agg(F.collect_list("value").alias("lists"))
    )
    part_counts = aggregate_for_skew_join(
        members, ["head"], _num_tile_parts(F.lit(True), similarity).alias("parts")
    )
    return members.join(part_counts, "head")


def _num_tile_parts(condition: Column, similarity: JaccardSimilarity) -> Column:
    weight = F.sum(
        F.when(condition, F.col("n_shingles") + _DOCUMENT_WEIGHT).otherwise(0)
    )
    return F.least(F.ceil(weight / similarity.tile_shingles), F.count_if(condition))


def _find_components(
    members: DataFrame, similarity: JaccardSimilarity, materialize: Materializer
) -> DataFrame:
    def find_edges(tiles: DataFrame) -> DataFrame:
        def process_tile(tile: pa.Table) -> pa.Table:
            return _find_tile_edges(tile, similarity)

        return tiles.groupBy("head", "low", "high").applyInArrow(
            process_tile, "node bigint, root bigint"
        )

    def hash_partition(num_parts_col: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.greatest(num_parts_col, F.lit(1)))

    def partition_range(num_parts: Column) -> Column:
        return F.sequence(F.lit(0), num_parts - 1)

    is_head = F.col("doc_id") == F.col("head")
    assigned_parts = F.when(is_head, partition_range(F.col("parts"))).otherwise(
        F.array(hash_partition("parts"))
    )
    head_tiles = members.withColumn("part", F.explode(assigned_parts)).withColumns(
        {"low": F.col("part"), "high": F.col("part"), "label": F.col("doc_id")}
    )
    components = connected_components(find_edges(head_tiles), materialize)

    large_groups = members.where("parts > 1")
    if large_groups.isEmpty():
        return components
    large_groups = with_component_root(
        with_component_root(large_groups, components, "doc_id", "label"),
        components,
        "head",
        "core",
    )
    is_outer = F.col("label") != F.col("core")
    num_outer = _num_tile_parts(is_outer, similarity)
    num_inner = _num_tile_parts(~is_outer, similarity)
    part_counts = aggregate_for_skew_join(
        large_groups, ["head"], num_outer.alias("outer"), num_inner.alias("inner")
    )
    # Outer partitions (members outside the head's component) are numbered first and paired with
    # every partition. Inner partitions are paired only with outer ones.
    part = F.when(is_outer, hash_partition("outer")).otherwise(
        F.col("outer") + hash_partition("inner")
    )
    paired_parts = partition_range(
        F.col("outer") + F.when(is_outer, F.col("inner")).otherwise(0)
    )
    cross_tiles = (
        large_groups.join(part_counts.where(F.col("outer") > 0), "head")
        .withColumn("part", part)
        .withColumn("other", F.explode(paired_parts))
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
    )
    return connected_components(components.union(find_edges(cross_tiles)), materialize)


def _find_tile_edges(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    """Return new edges between a tile's ``low`` and ``high`` partitions, which may be the same.

    Members with the same ``label`` are already connected and are not compared.
    """
    tile = tile.sort_by([("part", "ascending"), ("doc_id", "ascending")])
    part, initial_labels, tolerance = (
        tile[name].to_numpy() for name in ("part", "label", "tolerance")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()

    posting_lists = tile["lists"].combine_chunks()
    list_keys, list_indices = np.unique(posting_lists.flatten(), return_inverse=True)
    membership = np.zeros((len(list_keys), len(tile)), bool)
    membership[list_indices, posting_lists.value_parent_indices()] = True

    texts = TextBatch.of(tile["text"].combine_chunks())
    values, offsets = compute_shingle_sets(texts, similarity.shingle_words)
    sizes = np.diff(offsets)
    ranks = np.unique(values, return_inverse=True)[1]
    # Store each sketch as a row of ranks, padded with a sentinel rank that no shingle has.
    pad_rank = ranks.max() + 1
    sketches = np.full((len(tile), similarity.sketch_size), pad_rank, np.int32)
    sketch_mask = np.arange(similarity.sketch_size) < sizes[:, None]
    sketches[sketch_mask] = ranks[concat_ranges(offsets[:-1], sketch_mask.sum(axis=1))]

    labels = initial_labels.copy()
    in_doc = np.zeros(pad_rank, bool)
    for i in np.flatnonzero(part == low):
        is_candidate = (
            membership[membership[:, i]].any(axis=0)
            & (part == high)
            & (labels != labels[i])
        )
        candidates = i + 1 + np.flatnonzero(is_candidate[i + 1 :])
        if candidates.size:
            candidates = candidates[
                _count_sketch_mismatches(sketches[i], sketches[candidates], pad_rank)
                <= tolerance[i]
            ]
        if candidates.size:
            doc_ranks = ranks[offsets[i] : offsets[i + 1]]
            in_doc[doc_ranks] = True
            is_shared = in_doc[
                ranks[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            in_doc[doc_ranks] = False
            intersection = np.add.reduceat(
                is_shared, counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union = sizes[i] + sizes[candidates] - intersection
            matches = candidates[100 * intersection >= similarity.percent * union]
            merged_labels = np.append(labels[matches], labels[i])
            labels[np.isin(labels, merged_labels)] = merged_labels.min()
    return pa.table(
        {
            "node": initial_labels[labels != initial_labels],
            "root": labels[labels != initial_labels],
        }
    )


def _count_sketch_mismatches(
    sketch: np.ndarray, candidates: np.ndarray, pad_rank: int
) -> np.ndarray:
    """For each candidate, count the k smallest values of the union that are in only one sketch."""
    merged = np.sort(
        np.hstack([candidates, np.broadcast_to(sketch, candidates.shape)]), axis=1
    )
    is_duplicate = np.zeros(merged.shape, bool)
    is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
    in_union_sketch = (
        np.cumsum(~is_duplicate, axis=1, dtype=np.int16) <= len(sketch)
    ) & (merged != pad_rank)
    return in_union_sketch.sum(axis=1) - 2 * (in_union_sketch & is_duplicate).sum(
        axis=1
    )
