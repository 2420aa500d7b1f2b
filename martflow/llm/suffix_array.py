"""Depth-limited suffix array construction by two-stage sorting (Itoh and Tanaka, 1999).

Suffixes are compared on their first ``depth`` bytes, treating the text as zero-padded. This is
enough to find repeats of that length, and it bounds the cost of long repeats.
"""

from __future__ import annotations

import numpy as np

from martflow.llm.texts import sliding_uint64, counts_to_offsets, concat_ranges

_COMPARISON_BATCH_SIZE = 2**12


def build_suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Return the start positions of the suffixes of a non-empty text, in sorted order.

    Only S-type suffixes (those smaller than their successor) are sorted directly; they fill the
    tails of their first-byte buckets. Each L-type suffix sorts after its successor, so a single
    induced-sorting pass over the buckets places the rest.
    """
    data = np.frombuffer(text, np.uint8)
    run_ends = np.append(np.flatnonzero(data[1:] != data[:-1]), len(data) - 1)
    run_lengths = np.diff(run_ends, prepend=-1)
    run_bytes = data[run_ends]
    is_s_type = np.repeat(np.append(run_bytes[:-1] < run_bytes[1:], False), run_lengths)
    s_suffixes = _radix_sort_suffixes(text, np.flatnonzero(is_s_type), depth)

    bucket_offsets = counts_to_offsets(np.bincount(data, minlength=256))
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    s_starts = bucket_offsets[1:] - s_counts
    next_free = bucket_offsets[:-1].copy()
    suffix_array = np.empty(len(data), np.int64)
    suffix_array[concat_ranges(s_starts, s_counts)] = s_suffixes
    suffix_array[next_free[data[-1]]] = len(data) - 1
    next_free[data[-1]] += 1

    run_remaining = np.zeros(len(data), np.int32)
    run_remaining[run_ends] = run_lengths - 1
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        # Within a run of identical bytes, each suffix induces its predecessor into the same bucket.
        run_tails = suffix_array[bucket_offsets[byte] : next_free[byte]]
        run_tails = run_tails[run_remaining[run_tails] > 0]
        distances = concat_ranges(1, run_remaining[run_tails])
        run_suffixes = np.repeat(run_tails, run_remaining[run_tails]) - distances
        suffix_array[next_free[byte] : s_starts[byte]] = run_suffixes[
            np.argsort(distances, kind="stable")
        ]

        induced = suffix_array[bucket_offsets[byte] : bucket_offsets[byte + 1]] - 1
        induced = induced[(induced >= 0) & (data[induced] > byte)]
        induced_counts = np.bincount(data[induced], minlength=256)
        suffix_array[concat_ranges(next_free, induced_counts)] = induced[
            np.argsort(data[induced], kind="stable")
        ]
        next_free += induced_counts
    return suffix_array


def build_lcp_array(text: bytes, suffix_array: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix length of each suffix and the previous entry in the array.

    Lengths are in bytes and capped at ``depth``.
    """
    width = depth + 1
    prefixes = np.ndarray(len(text), f"V{width}", text + bytes(width), strides=1)
    lcp = np.zeros(len(suffix_array), np.int32)
    for start in range(1, len(suffix_array), _COMPARISON_BATCH_SIZE):
        stop = start + _COMPARISON_BATCH_SIZE
        prefix_bytes = prefixes[suffix_array[start - 1 : stop]].view(np.uint8)
        mismatches = (prefix_bytes[width:] != prefix_bytes[:-width]).reshape(-1, width)
        mismatches[:, depth] = True
        lcp[start:stop] = mismatches.argmax(axis=1)
    return lcp


def _radix_sort_suffixes(text: bytes, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by MSD radix sort, eight bytes per pass, refining only the remaining ties."""
    blocks = sliding_uint64(text, depth)
    suffixes = suffixes[np.argsort(blocks[suffixes].byteswap())]
    # Indices of the tied suffixes, and whether each is tied with the next one.
    tied_idx = np.arange(len(suffixes))
    tied_with_next = np.ones(max(len(suffixes) - 1, 0), bool)
    for offset in range(0, depth, 8):
        if not tied_with_next.any():
            break
        keys = blocks[offset:][suffixes[tied_idx]].byteswap()
        inversions = np.flatnonzero(tied_with_next & (keys[1:] < keys[:-1]))
        if inversions.size:
            group_starts = np.concatenate(
                [[0], np.flatnonzero(~tied_with_next) + 1, [len(tied_idx)]]
            )
            groups = np.unique(np.searchsorted(group_starts, inversions, "right")) - 1
            sizes = group_starts[groups + 1] - group_starts[groups]
            rows = concat_ranges(group_starts[groups], sizes)
            by_key = np.argsort(keys[rows])
            by_group = np.sort(
                np.repeat(groups, sizes)[by_key] * len(rows) + np.arange(len(rows))
            )
            sorted_rows = rows[by_key[by_group % len(rows)]]
            suffixes[tied_idx[rows]], keys[rows] = (
                suffixes[tied_idx[sorted_rows]],
                keys[sorted_rows],
            )
        tied_with_next &= keys[1:] == keys[:-1]
        still_tied = np.flatnonzero(
            np.append(tied_with_next, False) | np.append(False, tied_with_next)
        )
        tied_idx = tied_idx[still_tied]
        tied_with_next = tied_with_next[still_tied[:-1]]
    return suffixes
