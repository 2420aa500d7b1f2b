"""Pack tokenized documents into training sequences with little padding and few document splits."""

from __future__ import annotations

from collections import Counter
from functools import partial
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.corpus import deduplicate_by_key
from martflow.llm.cutting_stock import Pattern, plan_bins
from martflow.llm.storage import stored
from martflow.llm.texts import TextBatch, make_text_udf
from martflow.llm.tokens import ID_BYTES, encode_texts, packed_ids
from martflow.operators.ordered import SlicedWindow
from martflow.session import create_small_df

SEQUENCE_LENGTH = 2048
# Lengths are rounded up into at most this many buckets, each a row of the linear program.
NUM_LENGTH_BUCKETS = 512

_CHUNK_KEY = ["doc_id", "start"]
_CHUNKS_SCHEMA = (
    "array<struct<start: bigint, length: bigint, doc_tokens: bigint, ids: binary>>"
)
_SLOTS_SCHEMA = "size bigint, first_rank bigint, stop_rank bigint, per_sequence int, first_sequence bigint"


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``max_length``.

    Each chunk has ``doc_id``, ``start``, ``length``, ``doc_tokens`` (the document's token count)
    and ``ids`` (little-endian uint32). A null or empty text yields only ``end_id``. Rows with a
    null id are dropped, rows are deduplicated by id, and other columns are ignored. The tokenizer
    file is read on the driver and broadcast, so executors do not need access to it.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)
    chunk_udf = make_text_udf(
        partial(_chunk_texts, broadcast_definition, end_id, max_length), _CHUNKS_SCHEMA
    )
    return deduplicate_by_key(docs.select("doc_id", "text")).select(
        "doc_id", F.inline(chunk_udf("text"))
    )


def pack_chunks(
    chunks: DataFrame,
    max_length: int = SEQUENCE_LENGTH,
    classes: int = NUM_LENGTH_BUCKETS,
) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Only the length histogram is collected to the driver. A cutting-stock plan sets how many
    sequences use each pattern of lengths, and the chunks in each length bucket fill its slots in
    ``doc_id``, ``start`` order. Other columns pass through; drop ``ids`` first if it is not needed,
    to avoid shuffling it.
    """
    bucket_width = -(-max_length // classes)
    capacity = max_length // bucket_width
    chunks = stored(chunks.drop("sequence_id", "offset"))
    size = F.least(F.ceil(F.col("length") / bucket_width), F.lit(capacity))
    bucketed = chunks.select(*_CHUNK_KEY, "length", size.alias("size"))

    histogram = bucketed.groupBy("size").agg(F.count("*"), F.max("length")).collect()
    if any(not 0 < longest <= max_length for _, _, longest in histogram):
        raise ValueError(f"pieces must have 1 to {max_length} tokens")
    plan = plan_bins({size: count for size, count, _ in histogram}, capacity)
    # Safe to broadcast: the number of patterns depends on the bucket count, not the corpus size.
    slots = F.broadcast(
        create_small_df(chunks.sparkSession, _assign_slots(plan), _SLOTS_SCHEMA)
    )

    # Lengths can be heavily skewed, so rank in slices instead of one window partition per bucket.
    ranked = (
        SlicedWindow.of(bucketed, ["size"], _CHUNK_KEY)
        .annotate(totals={"rank": F.lit(1)})
        .rows
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(*_CHUNK_KEY)
    assignments = (
        ranked.join(slots, "size")
        .where("rank >= first_rank AND rank < stop_rank")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - F.col("length"))
    )
    return chunks.join(
        assignments.select(*_CHUNK_KEY, "sequence_id", "offset"), _CHUNK_KEY
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int = 0, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, chunk ``offsets`` and padded ``ids``.

    A sequence is padded to ``max_length`` unless its length is a power of two.
    """
    n_tokens = F.col("n_tokens")
    padded_bytes = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(max_length) * ID_BYTES
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.offset").alias("offsets"),
            F.rpad(ids, padded_bytes.cast("int"), F.lit(packed_ids([pad_id]))).alias(
                "ids"
            ),
        )
    )


def _chunk_texts(
    definition: Broadcast[str], end_id: int, max_length: int, texts: TextBatch
) -> list[list]:
    chunks_per_doc = []
    for ids in encode_texts(definition.value, texts):
        ids += packed_ids([end_id])
        doc_tokens, chunks = len(ids) // ID_BYTES, []
        for start in range(0, doc_tokens, max_length):
            stop = min(start + max_length, doc_tokens)
            chunks.append(
                (
                    start,
                    stop - start,
                    doc_tokens,
                    ids[start * ID_BYTES : stop * ID_BYTES],
                )
            )
        chunks_per_doc.append(chunks)
    return chunks_per_doc


def _assign_slots(plan: Counter[Pattern]) -> list[tuple]:
    """Map ranges of one-based chunk ranks in each length bucket to each pattern's sequences."""
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for pattern, num_sequences in sorted(plan.items(), reverse=True):
        for size, per_sequence in Counter(pattern).items():
            first_rank = assigned_counts[size] + 1
            assigned_counts[size] += per_sequence * num_sequences
            slots.append(
                (
                    size,
                    first_rank,
                    assigned_counts[size] + 1,
                    per_sequence,
                    first_sequence,
                )
            )
        first_sequence += num_sequences
    return slots
