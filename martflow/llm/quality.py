"""Filter low-quality documents with heuristic rules and an isolation forest on text statistics."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.corpus import get_consistent_labels, hash_sample, deduplicate_by_key
from martflow.llm.isolation import IsolationForest
from martflow.llm.storage import scratch, stored
from martflow.llm.texts import (
    WHITESPACE_TABLE,
    TextBatch,
    WordBatch,
    to_struct_array,
    make_text_udf,
)

REPEAT_WINDOW = 8
# Byte classes to count in each text, keyed by output column.
BYTE_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_punctuation": string.punctuation.encode(),
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
    "n_marked_words",
    *BYTE_CLASSES,
)
# Model features as (numerator, denominator) pairs. Ratios do not scale with text length.
FEATURES = (
    ("word_chars", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_stutters", "n_words"),
    ("n_marked_words", "n_words"),
)

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_SCORE_STEPS = 1000
# With fewer good training examples than this, almost every other document would look anomalous.
_MIN_EXAMPLES = 32


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 20
    max_repeat_percent: int = 30
    trees: int = 100
    tree_size: int = 256
    # Maximum number of documents collected to the driver for training.
    sample_size: int = 20_000
    # Cost of rejecting a good document, relative to keeping a bad one.
    rejection_cost: float = 2.0
    # Maximum accepted anomaly score when the labels do not include both classes.
    default_threshold: float = 0.7
    seed: int = 0


def score_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Score each document and decide whether to keep it.

    Returns ``doc_id``, ``STATISTICS``, ``base_failed``, ``anomaly_score``, ``threshold`` and
    ``kept``. A document fails the base rules if it is too short (including null and empty texts) or
    too repetitive. The rest are kept if their score is at most the threshold. ``labels`` has
    ``doc_id`` and ``quality`` (1 for good, 0 for bad); null and conflicting labels are ignored.

    The forest is trained on a sample of good documents, because low-quality text comes in large,
    uniform batches that would otherwise look normal. If there are too few, unlabelled documents are
    included. The threshold minimizes misclassification cost over all labelled documents, taking the
    median on ties. Rows with a null id are dropped, ids are deduplicated, and other columns are
    ignored.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    with scratch(docs.sparkSession) as materialize:
        stats_df = materialize(
            deduplicate_by_key(docs.select("doc_id", "text"))
            .select(
                "doc_id", compute_text_statistics(F.col("text")).alias("statistics")
            )
            .select("doc_id", "statistics.*")
            .withColumn(
                "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
            )
            .join(get_consistent_labels(labels, "quality"), "doc_id", "left")
        )
        scored_df = stored(
            stats_df.withColumn("anomaly_score", _scores(_fit(stats_df, rules)))
        )
    threshold = _calibrate_threshold(scored_df, rules)
    is_kept = ~F.col("base_failed") & (F.col("anomaly_score") <= threshold)
    return scored_df.drop("label").withColumns(
        {"threshold": F.lit(threshold), "kept": is_kept}
    )


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of ``STATISTICS`` for a text, splitting words on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_lines`` non-blank lines, and ``n_dup_lines``
    those that duplicate an earlier line. ``n_repeat_words`` counts words covered by a repeated
    8-gram, ``n_stutters`` words equal to the previous word, and ``n_marked_words`` words that end
    in ASCII punctuation.
    """
    return make_text_udf(
        _compute_batch_statistics, ", ".join(f"{name} bigint" for name in STATISTICS)
    )(text)


def _compute_batch_statistics(texts: TextBatch) -> pa.Array:
    def build_byte_mask(byte_class: bytes) -> np.ndarray:
        return np.frombuffer(
            texts.data.translate(bytes(b in byte_class for b in range(256))), bool
        )

    def count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    words = WordBatch.of(texts, WHITESPACE_TABLE)
    word_ids = _factorize(words.array)
    excluded_mask = build_byte_mask(string.whitespace.encode() + _CONTINUATION_BYTES)
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    class_masks = {
        name: build_byte_mask(byte_class) for name, byte_class in BYTE_CLASSES.items()
    }
    return to_struct_array(
        n_words=words.counts,
        word_chars=np.diff(texts.offsets)
        - count_per_text(excluded_mask, texts.offsets),
        n_lines=[len(lines) for lines in lines_by_text],
        n_dup_lines=[len(lines) - len(set(lines)) for lines in lines_by_text],
        n_repeat_words=count_per_text(
            _in_repeated_window(words, word_ids), words.offsets
        ),
        n_stutters=count_per_text(
            (word_ids[1:] == word_ids[:-1]) & (words.room[:-1] > 1), words.offsets
        ),
        n_marked_words=count_per_text(
            class_masks["n_punctuation"][words.ends - 1], words.offsets
        ),
        **{
            name: count_per_text(mask, texts.offsets)
            for name, mask in class_masks.items()
        },
    )


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as dense integer ids."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _in_repeated_window(words: WordBatch, word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an 8-gram that repeats within its text.

    Uses prefix doubling: each 2-, 4- and 8-gram gets an id from the ids of its two halves, and
    n-grams that occur only once are pruned at each step.
    """
    n_words = len(word_ids)
    positions = np.arange(n_words)
    ngram_ids = _factorize(word_ids * len(words.counts) + words.text_of)
    width = 1
    while True:
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        positions = positions[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        if width == REPEAT_WINDOW:
            break
        id_by_position = np.full(n_words + width, -1)
        id_by_position[positions] = ngram_ids
        can_extend = (words.room[positions] >= 2 * width) & (
            id_by_position[positions + width] >= 0
        )
        positions = positions[can_extend]
        ngram_ids = _factorize(
            ngram_ids[can_extend] * n_words + id_by_position[positions + width]
        )
        width *= 2
    is_covered = np.zeros(n_words, bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[positions + offset] = True
    return is_covered


def _build_features() -> Column:
    return F.array(
        *[
            F.col(numerator) / F.greatest(denominator, F.lit(1))
            for numerator, denominator in FEATURES
        ]
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def _fit(stats_df: DataFrame, rules: QualityRules) -> IsolationForest:
    for label_filter in ("label = 1", "label IS DISTINCT FROM 0"):
        sample_df = hash_sample(
            stats_df.where("NOT base_failed").where(label_filter), rules.sample_size
        )
        features = _to_feature_matrix(
            sample_df.select(_build_features()).toArrow().column(0).combine_chunks()
        )
        if len(features) >= _MIN_EXAMPLES:
            break
    return IsolationForest.fit(features, rules.trees, rules.tree_size, rules.seed)


def _scores(forest: IsolationForest) -> Column:
    def score_batch(features: pa.Array) -> pa.Array:
        return pa.array(forest.scores(_to_feature_matrix(features)))

    return F.arrow_udf(score_batch, "double")(_build_features())


def _calibrate_threshold(scored_df: DataFrame, rules: QualityRules) -> float:
    """Grid-search the lowest-cost threshold in steps of 0.001 on a histogram of labelled scores."""
    score_bin = F.ceil(F.col("anomaly_score") * _SCORE_STEPS)
    histogram = np.zeros((2, _SCORE_STEPS + 1))
    labelled_df = scored_df.where("label IS NOT NULL AND NOT base_failed")
    for label, bin_index, count in (
        labelled_df.groupBy("label", score_bin).count().collect()
    ):
        histogram[label, bin_index] = count
    if not histogram.any(axis=1).all():
        return rules.default_threshold
    bad_kept, good_kept = histogram.cumsum(axis=1)
    cost = bad_kept + rules.rejection_cost * (good_kept[-1] - good_kept)
    best_bins = np.flatnonzero(cost == cost.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_STEPS)
