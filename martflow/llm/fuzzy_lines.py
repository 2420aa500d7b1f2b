"""Remove exact and near-duplicate lines across a corpus. Everything runs in the JVM."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import combinations
from math import ceil, log
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.components import (
    can_broadcast_edges,
    connected_components,
    aggregate_for_skew_join,
    with_component_root,
)
from martflow.llm.corpus import deduplicate_by_key, join_findings
from martflow.llm.spans import bind_once
from martflow.llm.storage import Materializer, scratch, stored
from martflow.operators.merge import fits_broadcast, semi_join_on_id
from martflow.operators.reshape import union_by_name

_BITS = 64
# Lines below this size have fewer than 2**14 words, so their SimHash counts fit in 16 bits.
_SHORT_LINE_BYTES = 2**15 - 1
# Lines below this size have fewer than 2**6 words, and are smaller than their shuffled counters.
_TINY_LINE_BYTES = 2**7 - 2
# Matches a word separator. Checking a-z first avoids a Unicode lookup for the most common letters.
_GAP = r"[[^a-z]&&[^\p{L}\p{M}\p{N}]]"
# A normalised line is identified by a regular hash combined with its SimHash.
_FORM = ["digest", "simhash"]
_OTHERS = {"line": "other", "simhash": "other_simhash", "length": "other_length"}
_TILE = ["bucket", "salt"]
# Selects pairs in different components, comparing each pair in one direction only.
_UNSETTLED = "other_label = core OR label < other_label"
# The cost of Levenshtein distance is proportional to its threshold, so try small thresholds first.
_EDIT_LIMITS = (16, 128, 1024, 2**30)
# Target number of pairs per task, reduced if their text would exceed the byte target.
_TASK_PAIRS, _TASK_BYTES = 50_000, 2**22
# Target number of pairs per task in dense buckets, where most are pruned without a comparison.
_TASK_MEETINGS = 1_000_000
# A bucket's cost is its outsider count (members outside the leader's component) times the sum of
# squared line lengths. Higher costs take seconds, and are split into up to one tile per core.
_TILE_WORK = 2**37
# Number of length bins per unit of log(length), which gives fewer than 700 bins in total.
_RUNGS = 32
# Minimum line length at which the word-level precheck pays off.
_WORDWISE_LENGTH = 400
# Segment length for comparing near-duplicates, and length of the anchor that aligns each segment.
_STRETCH, _ANCHOR = 40, 8
# Length of an anchor searched for across a whole line, and the maximum product of segment lengths
# for an exact comparison between two anchors. Larger segments count as completely different.
_FAR_ANCHOR, _STRETCH_CELLS = 20, 2**14
# Above this many allowed edits, prefiltering a pair is cheaper than computing its edit distance.
_SCREENED_EDITS = 16
# Substring lengths to try, in order, when searching for one that is missing from the other line.
_PIECE_LENGTHS = (3, 4, 5, 7, 12, 24, 48, 96, 192, 384, 1536, 6144)
# Buckets with more members outside the leader's component have too many pairs to materialise.
_LISTED_OUTSIDERS = 8
# Keys and pairs can be many times larger than the text, so they are processed in sequential
# batches. These set each batch's shuffle budget: bytes per corpus character, and a minimum size.
_ROOM_PER_CHAR = 0.4
_LEAST_ROOM = 2**25
# Approximate shuffle size per row, in bytes.
_KEY_BYTES = 10
_SIMHASH_BYTES = 24
_MEMBER_BYTES = 80
# Maximum expected number of unrelated lines in a line's bucket for early pruning to stay effective.
_MAX_STRANGERS = 0.5
# Maps the minimum length of a pair's longer line to the maximum substring width. Wider substrings
# reduce collisions between unrelated lines; shorter pairs are matched on deletion variants.
_PASSAGE_WIDTHS = {20: 8, 30: 12, 40: 16, 80: 20}
# Number of smallest substring hashes kept per line (a bottom-k sketch). Two lines that share a
# substring are missed only if edits changed every sampled substring in one of them.
_PASSAGES = 16

# Looks up a column of a pair's other line by name.
_ColumnGetter = Callable[[str], Column]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LineSimilarity:
    """Thresholds for matching two normalised lines as near-duplicates.

    Lines match if their edit similarity, relative to the longer line, is at least ``percent``. It
    is computed only for pairs that share a blocking key (``_text_blocking_keys``,
    ``_generate_deletion_variants``) or have similar SimHashes.

    SimHashes are split into ``blocks``, all but ``sure_bits`` of which must match. The pigeonhole
    principle guarantees this for Hamming distances up to ``sure_bits``. Pairs whose blocks match
    at a distance of up to ``max_bits`` are also candidates.
    """

    percent: int = 80
    sure_bits: int = 3
    max_bits: int = 8
    # More blocks give longer join keys. Use ``sized_for`` to choose a value for a corpus.
    blocks: int = 5
    # Number of bucket members per task in a join. Does not affect the result.
    bucket_rows: int = 1000

    def __post_init__(self) -> None:
        if (
            not 0 <= self.sure_bits < self.blocks <= _BITS
            or self.max_bits < self.sure_bits
        ):
            raise ValueError("sure_bits must be below blocks and at most max_bits")

    def sized_for(self, distinct_lines: int) -> LineSimilarity:
        """Return a copy with enough blocks to keep the join linear in ``distinct_lines``.

        Adding blocks keeps every pair within ``sure_bits``, but lowers recall beyond that distance.
        Text blocking keys are unaffected.
        """
        for blocks in range(self.blocks, _BITS + 1):
            key_bits = _BITS * (blocks - self.sure_bits) / blocks
            if distinct_lines <= _MAX_STRANGERS * 2**key_bits:
                break
        return replace(self, blocks=blocks)

    def masks(self) -> list[int]:
        """Return a signed 64-bit mask for each combination of blocks that must match."""
        num_blocks = self.blocks
        block_masks = [
            sum(1 << bit for bit in range(offset, _BITS, num_blocks))
            for offset in range(num_blocks)
        ]
        masks = map(sum, combinations(block_masks, num_blocks - self.sure_bits))
        return [mask - 2**_BITS if mask >> (_BITS - 1) else mask for mask in masks]


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Keep the first line, by ``doc_id`` and position, in each cluster of similar lines.

    Rewrites ``text``, and adds ``n_lines`` (the original line count) and ``removed_lines``
    (zero-based indices). Lines are compared on their lowercased letters and digits, with a single
    space between words. Lines without letters or digits are always kept, and null or empty texts
    are unchanged. Rows without an id are dropped, duplicate ids are deduplicated, and other columns
    pass through.
    """
    docs = deduplicate_by_key(docs)
    with scratch(docs.sparkSession) as store:
        with scratch(docs.sparkSession) as temp_store:
            distinct_lines, duplicates = _split_distinct_and_duplicates(
                docs, temp_store, store
            )
            total_chars = F.sum(F.col("length") * F.col("copies"))
            distinct_count, total_chars = distinct_lines.agg(
                F.count("*"), total_chars
            ).first()
            if (recommended := similarity.sized_for(distinct_count)) != similarity:
                _log.warning(
                    "so many lines crowd the buckets; blocks=%d would suit",
                    recommended.blocks,
                )
            batch_bytes = max(_LEAST_ROOM, _ROOM_PER_CHAR * (total_chars or 0))
            members = [
                *_build_simhash_buckets(distinct_lines, similarity, batch_bytes, store),
                *_build_deletion_buckets(
                    distinct_lines, docs, similarity, batch_bytes, store
                ),
                *_build_substring_buckets(
                    distinct_lines, duplicates, docs, similarity, batch_bytes, store
                ),
            ]
        components = _cluster_similar_lines(
            union_by_name(members), docs, similarity, batch_bytes, store
        )
        removed = stored(
            duplicates.select("doc_id", F.explode("numbers").alias("line_no"))
            .union(components.select("node.*"))
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_list("line_no")).alias("removed_lines"))
        )
    removed = _broadcast_if_small(removed, "removed_lines")

    def drop_removed_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(
            F.transform(retained_indices, lambda line_no: lines[line_no]), "\n"
        )

    text, lines = F.col("text"), F.split("text", "\n")
    is_unchanged = F.col("removed_lines").isNull()
    return join_findings(docs, removed).withColumns(
        {
            "text": F.when(is_unchanged, text).otherwise(
                bind_once(lines, drop_removed_lines)
            ),
            "n_lines": F.when(text != "", F.size(lines)).otherwise(0).cast("bigint"),
            "removed_lines": F.coalesce("removed_lines", F.array()),
        }
    )


def compute_line_fingerprints(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``line_no``, ``digest``, ``length`` and ``simhash`` for each line.

    Lines without words are skipped. A SimHash bit is set if it is set in the hashes of more than
    half of the line's distinct words.
    """
    lines = _explode_lines(docs)
    num_bytes = F.octet_length("text")
    is_tiny = num_bytes < _TINY_LINE_BYTES
    is_short = num_bytes < _SHORT_LINE_BYTES
    long_lines = _explode_lines(docs.where(~is_short)).where(~is_short)
    lines_by_width = {
        8: lines.where(is_tiny),
        16: lines.where(is_short & ~is_tiny),
        32: long_lines,
    }
    return union_by_name(
        _compute_simhashes(subset, width) for width, subset in lines_by_width.items()
    )


def _compute_simhashes(lines: DataFrame, width: int) -> DataFrame:
    """Compute SimHashes using ``width``-bit counters packed into 64-bit sums."""
    line_cols = ["doc_id", "line_no", "digest", "length"]
    words = lines.select(
        "doc_id",
        "line_no",
        _evaluate_once(_extract_words(F.col("text"))).alias("words"),
    )
    words = words.where(F.size("words") > 0).withColumns(
        {"digest": F.xxhash64("words"), "length": F.length(F.concat_ws(" ", "words"))}
    )
    lsb_mask = sum(1 << bit for bit in range(0, _BITS, width))
    carry_bit = width - 2
    bit_exprs = {
        f"sum{bit}": f"((hash >>> {bit}) & {lsb_mask})" for bit in range(width)
    }
    if width == 8:
        hashes = F.transform(F.array_distinct("words"), lambda word: F.xxhash64(word))
        sums = [
            f"aggregate(hashes, 0L, (total, hash) -> total + {bit_expr}) AS {name}"
            for name, bit_expr in bit_exprs.items()
        ]
        bit_counts = words.withColumn("hashes", _evaluate_once(hashes))
        bit_counts = bit_counts.selectExpr(*line_cols, "size(hashes) AS voters", *sums)
    else:
        hashes = words.select(
            *line_cols, F.explode(F.array_distinct("words")).alias("word")
        )
        sums = [
            F.expr(f"sum({bit_expr}) AS {name}") for name, bit_expr in bit_exprs.items()
        ]
        bit_counts = hashes.withColumn("hash", F.xxhash64("word"))
        bit_counts = bit_counts.groupBy(*line_cols).agg(
            F.count("*").alias("voters"), *sums
        )
    # Adding the bias sets a counter's carry bit if and only if its count is a majority.
    bias = F.expr(f"({2**carry_bit - 1} - voters DIV 2) * {lsb_mask}")
    majority_bits = [
        f"((((sum{bit} + bias) >>> {carry_bit}) & {lsb_mask}) << {bit})"
        for bit in range(width)
    ]
    simhash = F.expr(" | ".join(majority_bits)).alias("simhash")
    return bit_counts.withColumn("bias", bias).select(*line_cols, simhash)


def _explode_lines(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    )


def _extract_words(line: Column) -> Column:
    return F.regexp_extract_all(F.lower(line), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _normalize_line(line: Column) -> Column:
    """Lowercase a line and separate its words with single spaces.

    Most separators are already a single space, so the regex skips those.
    """
    return F.trim(F.regexp_replace(F.lower(line), f"{_GAP}(?:{_GAP}+|(?<! ))", " "))


def _evaluate_once(value: Column) -> Column:
    """Wrap a column in a generator so Spark evaluates it once, however often it is referenced."""
    return F.explode(F.array(value))


def _split_into_batches(
    df: DataFrame, keys: list[str], size: float | None, batch_bytes: float
) -> list[DataFrame]:
    """Hash-partition an estimated ``size`` bytes of rows into batches that fit ``batch_bytes``."""
    num_batches = ceil((size or 0) / batch_bytes)
    if num_batches <= 1:
        return [df]
    return [
        df.where(F.pmod(F.xxhash64(*keys), F.lit(num_batches)) == batch_id)
        for batch_id in range(num_batches)
    ]


def _split_distinct_and_duplicates(
    docs: DataFrame, store_distinct: Materializer, store_duplicates: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct normalised lines and their exact duplicates.

    Distinct lines have their first occurrence in ``line``. Duplicates are grouped by document, with
    their line numbers in ``numbers``.
    """
    with scratch(docs.sparkSession) as temp_store:
        lines = temp_store(compute_line_fingerprints(docs))
        line_id = F.struct("doc_id", "line_no")
        first_line = F.min(line_id).alias("line")
        copies = F.count("*").alias("copies")
        distinct_lines = store_distinct(
            lines.groupBy(*_FORM, "length").agg(first_line, copies)
        )
        duplicates = lines.join(distinct_lines.where("copies > 1"), _FORM).where(
            line_id != F.col("line")
        )
        line_numbers = F.collect_list("line_no").alias("numbers")
        return distinct_lines, store_duplicates(
            duplicates.groupBy("doc_id").agg(line_numbers)
        )


def _build_simhash_buckets(
    distinct_lines: DataFrame,
    similarity: LineSimilarity,
    batch_bytes: float,
    store: Materializer,
) -> Iterator[DataFrame]:
    """Yield batches with a row per distinct line and SimHash bucket that may contain a match."""
    mask, masks = F.col("mask"), similarity.masks()
    postings = (
        distinct_lines.select("line.*", "simhash", "copies")
        .withColumn("mask", F.explode(F.lit(masks).cast("array<bigint>")))
        .withColumn("bucket", F.xxhash64(mask, F.col("simhash").bitwiseAND(mask)))
    )
    aggregates = [agg_fn("simhash") for agg_fn in (F.count, F.min, F.max, F.bit_xor)]
    # Most shared buckets hold two or three unrelated lines. The min, max and XOR of their SimHashes
    # give every pairwise Hamming distance, so those buckets can be pruned without a join.
    min_distance = "least(bit_count(a ^ b), bit_count(abc ^ a), bit_count(abc ^ b))"
    has_candidates = f"size > 3 OR size > 1 AND {min_distance} <= {similarity.max_bits}"
    line_id = F.struct("doc_id", "line_no").alias("line")
    for batch in _split_into_batches(
        postings,
        ["bucket"],
        distinct_lines.count() * len(masks) * _SIMHASH_BYTES,
        batch_bytes,
    ):
        buckets = (
            batch.groupBy("bucket")
            .agg(*aggregates)
            .toDF("bucket", "size", "a", "b", "abc")
        )
        with scratch(distinct_lines.sparkSession) as temp_store:
            members = semi_join_on_id(
                batch,
                temp_store(buckets.where(has_candidates).select("bucket")),
                "bucket",
            )
            yield store(members.select("bucket", line_id, "simhash", "copies"))


def _drop_singleton_buckets(postings: DataFrame, store: Materializer) -> DataFrame:
    """Keep postings that share a bucket, nesting ``doc_id`` and ``line_no`` under ``line``."""
    shared_buckets = store(
        postings.groupBy("bucket").count().where("count > 1").select("bucket")
    )
    members = semi_join_on_id(postings, shared_buckets, "bucket")
    return members.withColumn("line", F.struct("doc_id", "line_no")).drop(
        "doc_id", "line_no"
    )


def _build_deletion_buckets(
    distinct_lines: DataFrame,
    docs: DataFrame,
    similarity: LineSimilarity,
    batch_bytes: float,
    store: Materializer,
) -> Iterator[DataFrame]:
    """Yield batches with a row per short line and shared deletion variant, including ``length``.

    Two similar lines under 20 characters are guaranteed to share a variant. A line can have up to
    a thousand variants, so they are recomputed for each batch rather than materialised.
    """
    short_lines = distinct_lines.where(F.col("length") < min(_PASSAGE_WIDTHS)).select(
        "line", "length", "copies"
    )
    with scratch(docs.sparkSession) as temp_store:
        short_lines = short_lines.join(
            _fetch_normalized_lines(short_lines, docs, temp_store), "line"
        )
        short_lines = short_lines.select("line.*", "length", "copies", "text")
        short_lines = temp_store(
            short_lines.repartition(docs.sparkSession.sparkContext.defaultParallelism)
        )
        variants = _generate_deletion_variants(short_lines, similarity)
        postings = variants.withColumn("bucket", F.xxhash64("text")).drop("text")
        for batch in _split_into_batches(
            postings, ["bucket"], postings.count() * _KEY_BYTES, batch_bytes
        ):
            with scratch(docs.sparkSession) as batch_store:
                yield store(_drop_singleton_buckets(batch, batch_store))


def _generate_deletion_variants(
    lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return a row per distinct ``text`` produced by up to the allowed number of deletions."""
    text = F.col("text")
    pos = F.col("at")
    one = F.lit(1)
    # Deleting past the end is a no-op, which preserves the original text as a variant.
    end = F.length(text) + 1
    max_edits = _max_edit_distance(similarity, F.col("length"))
    # Avoid duplicate variants by deleting left to right and skipping consecutive equal characters.
    is_new_variant = (pos == 1) | (text.substr(pos, one) != text.substr(pos - 1, one))
    lines = lines.withColumn("at", one)
    for num_deleted in range(
        (min(_PASSAGE_WIDTHS) - 1) * (100 - similarity.percent) // 100
    ):
        positions = F.sequence(F.when(max_edits > num_deleted, pos).otherwise(end), end)
        lines = lines.withColumn("at", F.explode(positions)).where(is_new_variant)
        lines = lines.withColumn("text", F.overlay(text, F.lit(""), pos, 1))
    return lines.drop("at")


def _build_substring_buckets(
    distinct_lines: DataFrame,
    repeats: DataFrame,
    docs: DataFrame,
    similarity: LineSimilarity,
    batch_bytes: float,
    store: Materializer,
) -> Iterator[DataFrame]:
    """Yield batches with a row per distinct line and shared substring key, including ``length``."""
    length = F.col("length").cast("bigint")
    normalized = F.col("form")
    # This estimate assumes five characters per word, and affects only the number of batches.
    estimated_keys = sum(
        F.when(in_range, 2 + F.least(F.lit(_PASSAGES), (length - width) / 5)).otherwise(
            0
        )
        for width, in_range in _substring_widths(length, similarity.percent)
    )
    estimated_bytes = (
        distinct_lines.agg(F.sum(estimated_keys)).first()[0] or 0
    ) * _KEY_BYTES
    # Generating keys requires a full corpus scan, so each pass materialises keys for two batches.
    num_passes = max(1, ceil(estimated_bytes / (2 * batch_bytes)))

    def select_first_occurrences(lines: Column) -> Column:
        line_numbers = F.sequence(F.lit(0), F.size(lines) - 1)
        return _select_lines(
            lines, F.array_except(line_numbers, F.coalesce("numbers", F.array()))
        )

    annotated_docs = join_findings(
        docs.select("doc_id", "text"), _broadcast_if_small(repeats, "numbers")
    )
    lines = annotated_docs.where(F.col("text").isNotNull())
    lines = lines.select(
        "doc_id", F.inline(bind_once(F.split("text", "\n"), select_first_occurrences))
    )
    lines = lines.withColumn("form", _evaluate_once(_normalize_line(F.col("text"))))
    lines = lines.select(
        "doc_id", "line_no", "form", F.length(normalized).alias("length")
    )
    copy_counts = distinct_lines.where("copies > 1").select("line", "copies")
    copy_counts = (
        F.broadcast(copy_counts) if can_broadcast_edges(copy_counts) else copy_counts
    )
    for pass_id in range(num_passes):
        keys = _text_blocking_keys(normalized, similarity.percent)
        if num_passes > 1:
            keys = F.filter(keys, lambda key: F.pmod(key, F.lit(num_passes)) == pass_id)
        keyed_lines = lines.withColumn("keys", keys).drop("form")
        with scratch(docs.sparkSession) as pass_store:
            postings = (
                pass_store(keyed_lines)
                .withColumn("bucket", F.explode("keys"))
                .drop("keys")
            )
            for batch in _split_into_batches(
                postings, ["bucket"], estimated_bytes / num_passes, batch_bytes
            ):
                with scratch(docs.sparkSession) as batch_store:
                    members = _drop_singleton_buckets(batch, batch_store).join(
                        copy_counts, "line", "left"
                    )
                    yield store(members.fillna({"copies": 1}))


def _text_blocking_keys(form: Column, percent: int) -> Column:
    """Return blocking keys for finding similar pairs whose longer line has 20 or more characters.

    A shared key is guaranteed if all edits fall in one span no longer than the allowed distance,
    which leaves the prefix or suffix intact. Scattered edits must leave at least one sampled
    substring unchanged.
    """
    keys = [
        F.when(in_range, _substring_keys(form, width)).otherwise(F.array())
        for width, in_range in _substring_widths(F.length(form).cast("bigint"), percent)
    ]
    return F.array_distinct(F.concat(*keys))


def _substring_keys(form: Column, width: int) -> Column:
    """Return the prefix and suffix hashes, plus the smallest hashes of word-aligned substrings."""

    def hash_substring(substring: Column) -> Column:
        return F.xxhash64(F.lit(width), substring)

    affix_keys, inner_keys = (
        F.transform(substrings, hash_substring) for substrings in _passages(form, width)
    )
    return F.concat(
        affix_keys, F.slice(F.sort_array(F.array_distinct(inner_keys)), 1, _PASSAGES)
    )


def _passages(form: Column, width: int) -> tuple[Column, Column]:
    """Return two arrays: the prefix and suffix, and the substrings that start after a space."""
    affixes = F.array(F.left(form, F.lit(width)), F.right(form, F.lit(width)))
    return affixes, F.regexp_extract_all(form, F.lit(f" (?=(.{{{width}}}))"), 1)


def _substring_widths(length: Column, percent: int) -> Iterator[tuple[int, Column]]:
    """Yield each substring width with a predicate for whether it applies to this line length."""
    min_lengths = list(_PASSAGE_WIDTHS)
    for start, end in zip(min_lengths, [*min_lengths[1:], 2**31]):
        width = max(1, min(_PASSAGE_WIDTHS[start], start * percent // 200))
        yield width, (length * 100 >= start * percent) & (length < end)


def _cluster_similar_lines(
    members: DataFrame,
    docs: DataFrame,
    similarity: LineSimilarity,
    batch_bytes: float,
    store: Materializer,
) -> DataFrame:
    """Find connected components of similar lines without an all-pairs comparison in each bucket.

    Each member is first compared with its bucket's leader (the most frequent line), which connects
    most of a large cluster. Only members still outside the leader's component, the ``outsiders``,
    are then compared with the rest.
    """
    other_cols = [F.col(name).alias(alias) for name, alias in _OTHERS.items()]
    leader = F.max_by(F.struct(*other_cols), F.struct("copies", "line")).alias("leader")

    def pair_with_leader(batch: DataFrame) -> DataFrame:
        leaders = aggregate_for_skew_join(
            batch, ["bucket"], leader, F.count("*").alias("size")
        )
        joined = batch.join(leaders.select("bucket", "size", "leader.*"), "bucket")
        return store(joined.where("line != other"))

    batches = _split_into_batches(
        members, ["bucket"], members.count() * _MEMBER_BYTES, batch_bytes
    )
    leader_pairs = list(map(pair_with_leader, batches))
    edges = _verify_pairs(
        union_by_name(leader_pairs).where(_is_candidate_pair(similarity)),
        docs,
        similarity,
        batch_bytes,
        store,
    )
    components = connected_components(edges, store)
    roots = F.broadcast(components) if can_broadcast_edges(components) else components

    def select_unresolved_buckets(batch: DataFrame) -> DataFrame:
        with scratch(docs.sparkSession) as temp_store:
            batch = with_component_root(batch.where("size > 2"), roots, "line", "label")
            batch = temp_store(
                with_component_root(batch, roots, "other", "core").drop(
                    *_OTHERS.values(), "copies"
                )
            )
            count = F.count("*").alias("outsiders")
            outsider_counts = aggregate_for_skew_join(
                batch.where("label != core"), ["bucket"], count
            )
            return store(batch.join(outsider_counts, "bucket"))

    unresolved = union_by_name(map(select_unresolved_buckets, leader_pairs))
    is_sparse = F.col("outsiders") <= _LISTED_OUTSIDERS
    left, right = _build_tiled_join_sides(unresolved.where(is_sparse), similarity)
    pairs = left.join(right, _TILE).where(
        _is_candidate_pair(similarity) & F.expr(_UNSETTLED)
    )
    sparse_edges = _verify_pairs(pairs, docs, similarity, batch_bytes, store)
    dense_edges = _verify_within_buckets(
        unresolved.where(~is_sparse), docs, similarity, batch_bytes, store
    )
    return connected_components(
        components.union(sparse_edges).union(dense_edges), store
    )


def _is_candidate_pair(
    similarity: LineSimilarity, other: _ColumnGetter = F.col
) -> Column:
    """Check a pair's Hamming distance or length ratio.

    Bucket members have either a SimHash or a length, depending on the type of blocking key.
    """
    hamming_distance = F.bit_count(F.col("simhash").bitwiseXOR(other("other_simhash")))
    lengths = [
        length.cast("bigint") for length in (F.col("length"), other("other_length"))
    ]
    has_similar_length = (
        F.least(*lengths) * 100 >= F.greatest(*lengths) * similarity.percent
    )
    return F.coalesce(hamming_distance <= similarity.max_bits, has_similar_length)


def _build_tiled_join_sides(
    members: DataFrame, similarity: LineSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Build both sides of a salted join that pairs each outsider with every bucket member once."""
    num_salts = F.ceil(F.col("size") / similarity.bucket_rows)
    all_salts = F.explode(F.sequence(F.lit(1), num_salts))
    salted_members = members.select(
        "bucket",
        (F.pmod(F.xxhash64("line"), num_salts) + 1).alias("salt"),
        *(F.col(name).alias(alias) for name, alias in _OTHERS.items()),
        F.col("label").alias("other_label"),
    )
    return members.where("label != core").withColumn("salt", all_salts), salted_members


def _assign_tiles(members: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Range-partition each bucket into tiles by length, so a line need not probe every tile.

    Adds each member's tile as ``salt``, and the ``first`` and ``last`` tiles that can contain a
    similar line. Only the length histogram is sorted, so no task receives a whole bucket.
    """
    length_bin = F.floor(F.log(F.coalesce("length", F.lit(1))) * _RUNGS)
    bin_radius = (
        int(_RUNGS * log(100 / similarity.percent if similarity.percent else 2**31)) + 1
    )
    members = members.withColumn("rung", length_bin)
    bucket_window = Window.partitionBy("bucket")
    cost = F.sum(F.col("outsiders") * F.pow("length", 2)).alias("work")
    histogram = members.groupBy("bucket", "rung").agg(F.count("*").alias("peers"), cost)

    def cumulative_count(offset: int) -> Column:
        window = bucket_window.orderBy("rung").rangeBetween(
            Window.unboundedPreceding, offset
        )
        return F.coalesce(F.sum("peers").over(window), F.lit(0))

    parallelism = F.lit(members.sparkSession.sparkContext.defaultParallelism)
    num_splits = F.least(
        parallelism,
        F.floor(F.sum(F.zeroifnull("work")).over(bucket_window) / _TILE_WORK) + 1,
    )
    tile_size = F.least(
        F.lit(similarity.bucket_rows),
        F.ceil(F.sum("peers").over(bucket_window) / num_splits),
    )
    histogram = histogram.withColumns(
        {
            "seats": tile_size,
            "before": cumulative_count(-1),
            "low": cumulative_count(-bin_radius - 1),
            "high": cumulative_count(bin_radius) - 1,
        }
    )
    return members.join(histogram, ["bucket", "rung"]).withColumns(
        {
            "salt": F.expr("(before + pmod(xxhash64(line), peers)) DIV seats"),
            "first": F.expr("low DIV seats"),
            "last": F.expr("high DIV seats"),
        }
    )


def _select_probe_and_build_sides(
    lines: DataFrame, batch_id: int, num_batches: int
) -> tuple[DataFrame, DataFrame]:
    """Return the probe side (outsiders, once per tile in range) and build side (all members).

    Build rows appear only in their own tile. A bucket's tiles are assigned to batches round-robin,
    and only the rows for this batch are generated.
    """

    def offset_to_batch(assignment: Column, tile_field: str) -> Column:
        slot = (
            F.pmod(F.xxhash64(assignment["bucket"]), F.lit(num_batches))
            + assignment[tile_field]
        )
        return F.pmod(batch_id - slot, F.lit(num_batches))

    def should_probe(assignment: Column) -> Column:
        in_batch = (
            assignment["first"] + offset_to_batch(assignment, "first")
            <= assignment["last"]
        )
        return (assignment["core"] != F.col("label")) & in_batch

    def explode_assignments(seats: Column, salt: Column) -> DataFrame:
        rows = lines.withColumn("seat", F.explode(seats)).withColumn("salt", salt)
        rows = rows.select("*", "seat.bucket", "seat.core").drop("seat", "seats")
        return rows.withColumn("start", F.expr("starts[bucket]"))

    assignment = F.col("seat")
    probe_tiles = F.sequence(
        assignment["first"] + offset_to_batch(assignment, "first"),
        assignment["last"],
        F.lit(num_batches),
    )
    probe_df = explode_assignments(
        F.filter("seats", should_probe), F.explode(probe_tiles)
    )
    build_df = explode_assignments(
        F.filter("seats", lambda x: offset_to_batch(x, "salt") == 0), assignment["salt"]
    )
    value_cols = [name for name in build_df.columns if name not in _TILE]
    return probe_df, build_df.withColumnsRenamed(
        {n: _OTHERS.get(n, f"other_{n}") for n in value_cols}
    )


def _verify_pairs(
    pairs: DataFrame,
    docs: DataFrame,
    similarity: LineSimilarity,
    batch_bytes: float,
    store: Materializer,
) -> DataFrame:
    """Keep the ``line`` and ``other`` pairs whose normalised texts are within the edit distance."""
    max_edits = _max_edit_distance(similarity, F.greatest("chars", "other_chars"))

    def check_distance(one: Column, other: Column) -> Column:
        is_fast_match = _segments_within_distance(
            one, other, max_edits
        ) | _aligned_segments_within_distance(one, other, max_edits)
        is_fast_match |= (
            F.length(one) >= _WORDWISE_LENGTH
        ) & _word_edits_within_distance(one, other, max_edits)
        exact_checks = [
            (max_edits > prev_limit)
            & _within(one, other, F.least(max_edits, F.lit(limit)))
            for prev_limit, limit in zip((-1, *_EDIT_LIMITS), _EDIT_LIMITS)
        ]
        return is_fast_match | (
            _prefix_and_suffix_within_distance(max_edits, one, other)
            & reduce(or_, exact_checks)
        )

    is_match = _is_within_edit_distance(max_edits, check_distance)
    with scratch(docs.sparkSession) as temp_store:
        pairs = temp_store(pairs.select("line", "other").distinct())
        texts = temp_store(
            _fetch_normalized_lines(
                pairs.select("line").union(pairs.select("other")), docs, temp_store
            )
        )
        texts = texts.withColumn("chars", F.length("text"))
        pair_count = pairs.count()
        avg_bytes = texts.agg(F.avg(F.octet_length("text"))).first()[0]
        batches = _split_into_batches(
            pairs,
            ["other"],
            pair_count * (_MEMBER_BYTES + (avg_bytes or 0)),
            batch_bytes,
        )
        num_partitions = _estimate_num_partitions(
            docs,
            pair_count // len(batches),
            min(_TASK_PAIRS, ceil(_TASK_BYTES / (avg_bytes or 1))),
        )

        def verify_batch(batch: DataFrame) -> DataFrame:
            left = batch.join(texts, "line").repartition(num_partitions, "other")
            right = _with_char_bytes(
                texts.toDF("other", "other_text", "other_chars"), "other_"
            )
            joined = _with_char_bytes(left).join(right, "other")
            return store(joined.where(is_match).select("line", "other"))

        return union_by_name(map(verify_batch, batches))


def _verify_within_buckets(
    members: DataFrame,
    docs: DataFrame,
    similarity: LineSimilarity,
    batch_bytes: float,
    store: Materializer,
) -> DataFrame:
    """Find matches in dense buckets of unrelated lines, such as lines quoting the same passage.

    Texts are shuffled to their buckets and compared inside the join, so only matching pairs are
    ever written or shuffled. Each pair is compared in just one of its eligible buckets, except for
    short lines, where carrying the bucket list would cost more than repeating the comparison. The
    bucket is chosen by a per-pair hash, which balances the load across a long passage's buckets.

    One edge connects a line to a whole component, so that component's remaining members in the tile
    are skipped after the first match.
    """
    pair_count = members.agg(F.sum("outsiders")).first()[0]
    if not pair_count:
        return members.select("line", F.col("line").alias("other"))
    text = F.col("text")
    chars = F.col("chars").cast("bigint")
    should_compare = chars * 100 >= F.col("shortest") * similarity.percent
    should_compare &= (F.col("longest") * 100 >= chars * similarity.percent) & F.expr(
        _UNSETTLED
    )
    is_match = F.when(
        should_compare,
        F.exists(
            "hosts",
            lambda candidate: _is_match_in_bucket(similarity, candidate.getField),
        ),
    )

    with scratch(docs.sparkSession) as temp_store:
        substrings = _get_bucket_substrings(
            members, docs, similarity.percent, temp_store
        )
        tiled_members = _assign_tiles(members, similarity).join(
            substrings, "bucket", "left"
        )
        assignments = F.collect_list(
            F.struct("bucket", "core", "salt", "first", "last", "passage")
        )
        # SimHash and text keys use different candidate filters, so a line has one row per key type.
        lines = tiled_members.groupBy("line", "label", "simhash", "length").agg(
            assignments.alias("seats")
        )
        starts = _find_substring_starts(text, F.col("seats"))
        is_long = F.col("chars") >= min(_PASSAGE_WIDTHS)
        starts = F.map_filter(starts, lambda _, start: is_long | start.isNotNull())
        lines = lines.join(_fetch_normalized_lines(members, docs, temp_store), "line")
        lines = lines.withColumns({"chars": F.length(text), "draw": F.xxhash64("line")})
        max_edits = _max_edit_distance(similarity, chars)
        lines = temp_store(lines.withColumns({"starts": starts, "edits": max_edits}))
        row_bytes = _MEMBER_BYTES + F.octet_length(text) + _KEY_BYTES * F.size("starts")
        probe_count = "IF(seat.core = label, 0, seat.last - seat.first + 1)"
        row_count = F.expr(
            f"aggregate(seats, 0L, (total, seat) -> total + 1 + {probe_count})"
        )
        num_batches = ceil(
            lines.agg(F.sum(row_bytes * row_count)).first()[0] / batch_bytes
        )
        num_partitions = _estimate_num_partitions(
            docs, pair_count // num_batches, _TASK_MEETINGS
        )

        def verify_batch(batch_id: int) -> DataFrame:
            sides = _select_probe_and_build_sides(lines, batch_id, num_batches)
            probe_df, build_df = (
                side.repartition(num_partitions, *_TILE) for side in sides
            )
            edges = (
                _with_char_bytes(probe_df)
                .join(_aggregate_by_group(build_df), _TILE)
                .where(is_match)
            )
            return store(edges.select("line", F.col("other_label").alias("other")))

        return union_by_name(map(verify_batch, range(num_batches)))


def _aggregate_by_group(build_df: DataFrame) -> DataFrame:
    """Collect ``hosts`` per tile and component, with their ``shortest`` and ``longest`` length."""
    field_names = (
        "simhash",
        "length",
        "chars",
        "edits",
        "start",
        "starts",
        "draw",
        "text",
        "bytes",
    )
    candidate = F.struct(*(f"other_{name}" for name in field_names))
    chars = F.col("other_chars")
    grouped = _with_char_bytes(build_df, "other_").groupBy(*_TILE, "other_label")
    return grouped.agg(
        F.collect_list(candidate).alias("hosts"),
        F.min(chars).cast("bigint").alias("shortest"),
        F.max(chars).cast("bigint").alias("longest"),
    )


def _is_match_in_bucket(similarity: LineSimilarity, other: _ColumnGetter) -> Column:
    """Check whether a pair is assigned to this bucket and is within the edit distance."""
    length_diff = F.col("chars") - other("other_chars")
    max_edits = F.greatest("edits", other("other_edits"))

    def passes_position_filter(start: Column, other_start: Column) -> Column:
        # If the substring is unchanged, edits must cover the length difference on each side of it.
        shift = start - other_start
        return F.coalesce(
            F.abs(shift) + F.abs(length_diff - shift) <= max_edits, F.lit(True)
        )

    def is_preferred_bucket(bucket: Column) -> Column:
        pair_hash = F.col("draw").bitwiseXOR(other("other_draw"))
        sorts_earlier = bucket.bitwiseXOR(pair_hash) < F.col("bucket").bitwiseXOR(
            pair_hash
        )
        return sorts_earlier & passes_position_filter(
            F.col("starts")[bucket], other("other_starts")[bucket]
        )

    def check_distance(text: Column, other_text: Column) -> Column:
        return _prefix_and_suffix_within_distance(
            max_edits, text, other_text
        ) & _within(text, other_text, max_edits)

    should_compare = passes_position_filter(
        F.col("start"), other("other_start")
    ) & _is_candidate_pair(similarity, other)
    shared_buckets = F.array_intersect(
        F.map_keys("starts"), F.map_keys(other("other_starts"))
    )
    return (
        should_compare
        & ~F.exists(shared_buckets, is_preferred_bucket)
        & _is_within_edit_distance(max_edits, check_distance, other)
    )


def _get_bucket_substrings(
    members: DataFrame, docs: DataFrame, percent: int, store: Materializer
) -> DataFrame:
    """Return the shared substring of each substring bucket as ``passage``.

    Every member contains the substring, so it is extracted from the shortest line.
    """
    text, substring = F.col("text"), F.col("passage")
    shortest_line = F.min(F.struct("length", "line"))["line"].alias("line")
    representatives = (
        members.where(F.col("length").isNotNull()).groupBy("bucket").agg(shortest_line)
    )
    lines = representatives.groupBy("line").agg(
        F.collect_list("bucket").alias("buckets")
    )
    substring_arrays = [
        F.when(in_range, F.concat(*_passages(text, width))).otherwise(F.array())
        for width, in_range in _substring_widths(F.length(text).cast("bigint"), percent)
    ]
    substrings = (
        lines.join(_fetch_normalized_lines(representatives, docs, store), "line")
        .select("buckets", F.explode(F.concat(*substring_arrays)).alias("passage"))
        .withColumn("bucket", F.xxhash64(F.length(substring), substring))
        .where(F.array_contains("buckets", F.col("bucket")))
    )
    return aggregate_for_skew_join(
        substrings, ["bucket"], F.min(substring).alias("passage")
    )


def _find_substring_starts(form: Column, seats: Column) -> Column:
    """Map each bucket to its substring's position, or null if it has none or it is not unique."""

    def find_unique_position(assignment: Column) -> Column:
        first_pos = F.position(assignment["passage"], form)
        return F.when(
            F.position(assignment["passage"], form, first_pos + 1) == 0, first_pos
        )

    return F.map_from_arrays(seats["bucket"], F.transform(seats, find_unique_position))


def _fetch_normalized_lines(
    line_ids: DataFrame, docs: DataFrame, store: Materializer
) -> DataFrame:
    """Look up the normalised ``text`` of each distinct ``line`` in ``line_ids``."""
    line_numbers = F.collect_set("line.line_no").alias("numbers")
    line_numbers_by_doc = store(
        line_ids.groupBy(F.col("line.doc_id").alias("doc_id")).agg(line_numbers)
    )
    selected_lines = bind_once(
        F.split("text", "\n"), lambda lines: _select_lines(lines, F.col("numbers"))
    )
    lines = docs.select("doc_id", "text").join(
        _broadcast_if_small(line_numbers_by_doc, "numbers"), "doc_id"
    )
    return lines.select("doc_id", F.inline(selected_lines)).select(
        F.struct("doc_id", "line_no").alias("line"),
        _normalize_line(F.col("text")).alias("text"),
    )


def _select_lines(lines: Column, line_numbers: Column) -> Column:
    return F.transform(
        line_numbers,
        lambda line_no: F.struct(
            line_no.alias("line_no"), lines[line_no].alias("text")
        ),
    )


def _broadcast_if_small(documents: DataFrame, line_numbers_col: str) -> DataFrame:
    doc_count, line_count = documents.agg(
        F.count("*"), F.sum(F.size(line_numbers_col))
    ).first()
    return (
        F.broadcast(documents)
        if fits_broadcast(doc_count, 4 * (line_count or 0))
        else documents
    )


def _estimate_num_partitions(
    docs: DataFrame, pair_count: int, pairs_per_task: int
) -> int:
    """Choose a partition count from the number of pairs.

    Pairs are small but expensive to compare, so Spark's size-based estimate gives too few tasks.
    """
    return max(
        docs.sparkSession.sparkContext.defaultParallelism, pair_count // pairs_per_task
    )


def _max_edit_distance(similarity: LineSimilarity, longer_length: Column) -> Column:
    return F.floor(
        longer_length.cast("bigint") * (100 - similarity.percent) / 100
    ).cast("int")


def _with_char_bytes(lines: DataFrame, prefix: str = "") -> DataFrame:
    return lines.withColumn(
        f"{prefix}bytes", _last_byte_per_char(F.col(f"{prefix}text"))
    )


def _is_within_edit_distance(
    max_edits: Column,
    check_distance: Callable[[Column, Column], Column],
    other: _ColumnGetter = F.col,
) -> Column:
    """Check a pair's edit distance, using ``check_distance`` only if cheap bounds cannot decide.

    Computing the distance is quadratic in length, and a common prefix or suffix does not affect it,
    so both are stripped before comparing.
    """
    texts, char_bytes, lengths = (
        [F.col(n), other(f"other_{n}")] for n in ("text", "bytes", "chars")
    )
    min_length = F.least(*lengths)

    def find_common_affixes(both: Column) -> Column:
        def with_prefix_length(suffix_len: Column) -> Column:
            prefix_len = _common_affix_length(
                both, min_length - suffix_len, lambda length: F.lit(1)
            )
            return F.struct(prefix_len.alias("head"), suffix_len.alias("tail"))

        return bind_once(
            _common_affix_length(both, min_length, lambda length: -length),
            with_prefix_length,
        )

    def compare_trimmed(affix_lengths: Column) -> Column:
        prefix_len = affix_lengths["head"]
        suffix_len = affix_lengths["tail"]

        def strip_affixes(both: list[Column]) -> list[Column]:
            return [
                F.substring(value, prefix_len + 1, n - prefix_len - suffix_len)
                for value, n in zip(both, lengths)
            ]

        # Different characters can share a last byte, so verify the affixes against the actual text.
        affixes, other_affixes = (
            F.concat(F.left(text, prefix_len), F.right(text, suffix_len))
            for text in texts
        )
        trimmed = F.when(
            affixes == other_affixes, F.array(*strip_affixes(texts))
        ).otherwise(F.array(*texts))
        return F.when(
            _passes_lower_bound_filter(*strip_affixes(char_bytes), max_edits),
            bind_once(trimmed, verify),
        )

    def verify(both: Column) -> Column:
        max_length = F.greatest(F.length(both[0]), F.length(both[1]))
        return (max_length <= max_edits) | check_distance(both[0], both[1])

    return bind_once(
        bind_once(F.array(*char_bytes), find_common_affixes), compare_trimmed
    )


def _common_affix_length(
    both: Column, max_length: Column, start: Callable[[Column], Column]
) -> Column:
    """Binary search for the greatest length at which both values match from ``start(length)``."""

    def matches_at_length(length: Column) -> Column:
        one, other = (F.substring(both[side], start(length), length) for side in (0, 1))
        return (length <= max_length) & (one == other)

    def try_extend(acc: Column, bit: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(matches_at_length(candidate), candidate).otherwise(acc)

    bits = F.sequence(F.log2(max_length + 0.5).cast("int"), F.lit(0))
    return F.when(
        matches_at_length(F.lit(1)), F.aggregate(bits, F.lit(0), try_extend)
    ).otherwise(0)


def _within(one: Column, other: Column, edits: Column) -> Column:
    """Check whether the Levenshtein distance is at most ``edits``.

    A threshold adds overhead to every step, so it is passed only when it skips enough steps.
    """
    is_short = F.greatest(F.length(one), F.length(other)) / 2 <= edits
    bounded_check = F.call_function("levenshtein", one, other, edits) >= 0
    return F.when(is_short, F.levenshtein(one, other) <= edits).otherwise(bounded_check)


def _last_byte_per_char(text: Column) -> Column:
    """Reduce each character to its last UTF-8 byte, which allows constant-time indexing."""
    latin1 = F.decode(text.cast("binary"), "ISO-8859-1")
    leading_bytes_pattern = r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])"
    last_bytes = F.encode(
        F.regexp_replace(latin1, leading_bytes_pattern, ""), "ISO-8859-1"
    )
    return F.when(
        F.octet_length(text) == F.length(text), text.cast("binary")
    ).otherwise(last_bytes)


def _passes_lower_bound_filter(one: Column, other: Column, max_edits: Column) -> Column:
    """Return false only if the edit distance must exceed ``max_edits``.

    Expects one byte per character. Scans the longer line for substrings missing from the other,
    each of which costs an edit. The offset between the lines is bounded by the edits used so far,
    and by the need for the remaining edits to cover the length difference, so each search uses a
    narrow window. The pair is rejected if the edit budget runs out before the end of the line. This
    takes one step per edit, whereas computing the distance is quadratic in the number of edits.
    """

    def reaches_end(pair: Column) -> Column:
        edits = pair["edits"]
        length_diff = pair["gap"]
        past_end = pair["size"] + 2
        # The lag can grow by one per edit, until the remaining edits are needed to offset it.
        max_lag = F.shiftright(edits + length_diff, 1)
        increasing_lags = F.sequence(F.lit(0), max_lag)
        decreasing_lags = F.slice(
            F.sequence(edits + length_diff - max_lag, length_diff), 2, edits
        )

        def scan(longer: Column, shorter: Column) -> Column:
            def step_widening(pos: Column, lag: Column) -> Column:
                return _next_missing_substring_end(
                    longer, pos, shorter, pos - lag, F.least(lag + lag, pair["spare"])
                )

            def step_narrowing(pos: Column, lag: Column) -> Column:
                return _next_missing_substring_end(
                    longer, pos, shorter, pos - lag, F.shiftleft(lag - length_diff, 1)
                )

            return F.aggregate(
                decreasing_lags,
                F.aggregate(increasing_lags, F.lit(1), step_widening),
                step_narrowing,
            )

        final_pos = F.zip_with(F.array(pair["longer"]), F.array(pair["shorter"]), scan)[
            0
        ]
        return F.coalesce(final_pos, past_end) >= past_end

    def may_match(both: Column) -> Column:
        lengths = F.length(both[0]), F.length(both[1])
        first_is_longer = lengths[0] >= lengths[1]
        length_diff = F.abs(lengths[0] - lengths[1])
        pair = F.struct(
            F.when(first_is_longer, both[0]).otherwise(both[1]).alias("longer"),
            F.when(first_is_longer, both[1]).otherwise(both[0]).alias("shorter"),
            F.greatest(*lengths).alias("size"),
            max_edits.alias("edits"),
            length_diff.alias("gap"),
            (max_edits - length_diff).alias("spare"),
        )
        has_enough_substrings = F.greatest(*lengths) / _PIECE_LENGTHS[0] > max_edits
        scan_result = F.when(
            (max_edits > _SCREENED_EDITS) & has_enough_substrings,
            bind_once(pair, reaches_end),
        )
        return F.when(length_diff > max_edits, False).otherwise(
            scan_result.otherwise(True)
        )

    return bind_once(F.array(one, other), may_match)


def _next_missing_substring_end(
    line: Column, pos: Column, other: Column, start: Column, slack: Column
) -> Column:
    """Return the position after the shortest substring at ``pos`` that is missing from ``other``.

    Searches ``other`` at positions ``start`` to ``start + slack``. Returns null if every length in
    ``_PIECE_LENGTHS`` is found.
    """
    next_pos = F.lit(None)
    for length in reversed(_PIECE_LENGTHS):
        window = F.substring(other, start, slack + length)
        substring = F.substring(line, pos, length)
        # String search is also bytewise, and is much faster than searching binary values.
        found = window.cast("string").contains(substring.cast("string"))
        # Use IF: inside a lambda, CASE cost grows with the branch count even if the first matches.
        next_pos = F.call_function("if", found, next_pos, pos + length)
    return next_pos


def _prefix_and_suffix_within_distance(
    max_edits: Column, one: Column | str = "text", other: Column | str = "other_text"
) -> Column:
    """Check whether a pair's prefixes and suffixes are each within the edit distance.

    Trimming the same number of characters from both lines never increases their distance. This
    rejects lines that differ around a long shared quotation without comparing the quotation.
    """
    trim_length = F.greatest(F.length(one), F.length(other)) - (max_edits * 1.5).cast(
        "int"
    )
    sides = [(text, F.length(text) - trim_length) for text in (one, other)]
    prefixes_match, suffixes_match = (
        _within(*(affix_fn(*side) for side in sides), max_edits)
        for affix_fn in (F.left, F.right)
    )
    return F.when(
        (max_edits > _SCREENED_EDITS) & (trim_length > max_edits),
        prefixes_match & suffixes_match,
    ).otherwise(True)


def _segments_within_distance(one: Column, other: Column, max_edits: Column) -> Column:
    """Confirm most near-duplicates in linear time, however their edits are distributed.

    For any split of two lines, the sum of the segment distances is an upper bound on their edit
    distance. The bound is tight when ``other`` is split where it realigns with ``one``.
    """

    def make_state(chars: Column, edits: Column) -> Column:
        return F.struct(chars.alias("chars"), edits.alias("edits"))

    def step(acc: Column, pos: Column) -> Column:
        def align_segment(both: Column) -> Column:
            anchor, other_anchor = (
                both[side].substr(_STRETCH + 1, _ANCHOR) for side in (0, 1)
            )
            is_shifted = (anchor != other_anchor) & (F.length(anchor) == _ANCHOR)
            aligned_length = F.when(
                is_shifted & both[1].contains(anchor), F.position(anchor, both[1]) - 1
            )

            def consume_segment(length: Column) -> Column:
                segment = F.left(both[0], F.lit(_STRETCH))
                other_segment = F.left(both[1], length)
                edits = F.when(segment == other_segment, 0).otherwise(
                    F.levenshtein(segment, other_segment)
                )
                return make_state(acc["chars"] + length, acc["edits"] + edits)

            return bind_once(aligned_length.otherwise(_STRETCH), consume_segment)

        lookahead = F.substring(other, acc["chars"] + 1, 2 * _STRETCH + _ANCHOR)
        both = F.array(F.substring(one, pos, _STRETCH + _ANCHOR), lookahead)
        return F.when(acc["edits"] > max_edits, acc).otherwise(
            bind_once(both, align_segment)
        )

    def is_within_limit(acc: Column) -> Column:
        return (
            acc["edits"] + F.greatest(F.length(other) - acc["chars"], F.lit(0))
            <= max_edits
        )

    starts = F.sequence(F.lit(1), F.length(one) + 1, F.lit(_STRETCH))
    return F.aggregate(starts, make_state(F.lit(0), F.lit(0)), step, is_within_limit)


def _aligned_segments_within_distance(
    one: Column, other: Column, max_edits: Column
) -> Column:
    """Confirm near-duplicates with long insertions or deletions by summing segment distances.

    The lines are split only where an anchor from ``one`` is found in ``other``, however far ahead.
    """

    def make_state(pos: Column, other_pos: Column, edits: Column) -> Column:
        return F.struct(
            pos.alias("at"), other_pos.alias("other_at"), edits.alias("edits")
        )

    def distance_upper_bound(both: Column) -> Column:
        lengths = F.length(both[0]).cast("bigint"), F.length(both[1])
        is_small = lengths[0] * lengths[1] <= _STRETCH_CELLS
        exact_distance = F.when(both[0] == both[1], 0).when(
            is_small, F.levenshtein(both[0], both[1])
        )
        return exact_distance.otherwise(F.greatest(*lengths).cast("int"))

    def edits_before(acc: Column, pos: Column, other_pos: Column) -> Column:
        segment = F.substring(one, acc["at"], pos - acc["at"])
        other_segment = F.substring(other, acc["other_at"], other_pos - acc["other_at"])
        return acc["edits"] + bind_once(
            F.array(segment, other_segment), distance_upper_bound
        )

    def step(acc: Column, pos: Column) -> Column:
        def advance_to_anchor(anchor_pos: Column) -> Column:
            shift = F.abs((pos - acc["at"]) - (anchor_pos - acc["other_at"]))
            can_align = (anchor_pos > 0) & (shift <= max_edits - acc["edits"])
            next_state = make_state(pos, anchor_pos, edits_before(acc, pos, anchor_pos))
            return F.when(can_align, next_state).otherwise(acc)

        anchor_pos = F.position(
            F.substring(one, pos, _FAR_ANCHOR), other, acc["other_at"]
        )
        return F.when(acc["edits"] > max_edits, acc).otherwise(
            bind_once(anchor_pos, advance_to_anchor)
        )

    def is_within_limit(acc: Column) -> Column:
        return edits_before(acc, F.length(one) + 1, F.length(other) + 1) <= max_edits

    starts = F.sequence(F.lit(1), F.greatest(F.length(one), F.lit(1)), F.lit(_STRETCH))
    return F.aggregate(
        starts, make_state(F.lit(1), F.lit(1), F.lit(0)), step, is_within_limit
    )


def _word_edits_within_distance(
    one: Column, other: Column, max_edits: Column
) -> Column:
    """Confirm most matches cheaply using word-level edit distance.

    Each word is hashed to one of about a million code points. One word edit costs at most the
    length of the longest word plus one in character edits.
    """

    def hash_word(word: Column) -> Column:
        return F.lpad(F.hex(F.pmod(F.xxhash64(word), 2**20) + 2**16), 8, "0")

    def encode_words(words: Column) -> Column:
        return F.decode(
            F.unhex(F.array_join(F.transform(words, hash_word), "")), "UTF-32"
        )

    def is_within_limit(both: Column) -> Column:
        max_word_length = F.array_max(F.transform(F.flatten(both), F.length))
        return _within(
            encode_words(both[0]),
            encode_words(both[1]),
            (max_edits / (max_word_length + 1)).cast("int"),
        )

    return bind_once(F.array(F.split(one, " "), F.split(other, " ")), is_within_limit)
