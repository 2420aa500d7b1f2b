"""Flat array representations of texts and words for vectorized Arrow UDFs."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from martflow.session import ship_package

# Kernels use many times their input size in memory, so batches are sliced to about this size.
SLICE_BYTES = 2**18

_SPACE = ord(" ")
# SplitMix64 constants.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def build_byte_table(separator_pattern: bytes, *, lower: bool) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases A-Z."""
    table = re.sub(separator_pattern, b" ", bytes(range(256)))
    return table.lower() if lower else table


WHITESPACE_TABLE = build_byte_table(rb"[\x20\x09-\x0D]", lower=False)
LOWER_WHITESPACE_TABLE = build_byte_table(rb"[\x20\x09-\x0D]", lower=True)
LOWER_ALPHANUMERIC_TABLE = build_byte_table(rb"[^0-9A-Za-z\x80-\xFF]", lower=True)


def make_text_udf(
    kernel: Callable[..., pa.Array | list], return_type: str
) -> Callable[..., Column]:
    """Wrap ``kernel(texts, *other_arrays)``, which returns one value per text, as an Arrow UDF."""
    ship_package(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        sizes = pc.binary_length(columns[0]).fill_null(0).to_numpy()
        split_points = (
            np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES)) + 1
        )
        results = []
        for start, stop in pairwise([0, *split_points, len(sizes)]):
            text_array, *other_arrays = (column[start:stop] for column in columns)
            results.append(
                pa.array(kernel(TextBatch.of(text_array), *other_arrays), arrow_type)
            )
        # Arrow would otherwise retain the largest batch's memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_kernel, spark_type)


@dataclass(frozen=True)
class TextBatch:
    """Texts concatenated into one buffer; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> TextBatch:
        """Build a batch from a string or binary array, treating nulls as empty texts."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def array(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_string(), len(self), buffers)

    def matching(self, pattern: str) -> np.ndarray:
        """Return a mask of the texts containing a match for the RE2 ``pattern``, in linear time."""
        return pc.match_substring_regex(self.array(), pattern).to_numpy(
            zero_copy_only=False
        )


@dataclass(frozen=True)
class WordBatch:
    """The words of a text batch; text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, table: bytes) -> WordBatch:
        data = texts.data.translate(table)
        is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, texts.offsets))

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def room(self) -> np.ndarray:
        """For each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    @cached_property
    def array(self) -> pa.Array:
        return TextBatch(
            self.data.translate(None, b" "), counts_to_offsets(self.ends - self.starts)
        ).array()

    def run_hashes(self, max_n: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each ``n`` up to ``max_n`` with the hashes of the n-grams starting at each word.

        A hash is valid only where ``room`` is at least ``n``.
        """
        word_hashes = hash_spans(self.data, self.starts, self.ends)
        ngram_hashes = np.zeros_like(word_hashes)
        for n in range(1, max_n + 1):
            ngram_hashes = ngram_hashes * _GOLDEN_RATIO_64
            shifted_hashes = word_hashes[n - 1 :]
            ngram_hashes[: len(shifted_hashes)] += shifted_hashes
            yield n, ngram_hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_struct_array(**fields: pa.Array | np.ndarray | list) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``n_lists`` lists by ``parent_indices``, which must be ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)), values
    )


def sliding_uint64(data: bytes, padding: int = 0) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end of the data."""
    return np.ndarray(len(data) + padding, "<u8", data + bytes(padding + 8), strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span of ``data``. Spans must be non-empty."""
    blocks = sliding_uint64(data)

    def read_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return blocks[positions] << (8 * np.maximum(8 - remaining_bytes, 0)).view(
            np.uint64
        )

    lengths = ends - starts
    hashes = mix64(read_blocks(starts, lengths)) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = (
        read_blocks(starts[span_idx] + offsets, lengths[span_idx] - offsets)
        + offsets.view(np.uint64) * _GOLDEN_RATIO_64
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_blocks), counts_to_offsets(tail_counts)[:-1]
    )
    return mix64(hashes)
