"""Brute-force reference implementations of the operators, over a dict of texts keyed by ID."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterable
from hashlib import sha256
from itertools import combinations

SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def windows(items, size: int) -> list[tuple]:
    return [tuple(items[i : i + size]) for i in range(len(items) - size + 1)]


def roots(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find(src), find(dst)))
        parent[high] = low
    return {node: find(node) for node in parent}


def rule_statistics(text: str | None) -> tuple:
    """Count words, word characters, symbols, repeated lines and words; flag base rule failure."""
    text = text or ""
    words = SPACED_WORD.findall(text)
    lines = [line for line in text.split("\n") if SPACED_WORD.search(line)]
    ngrams = windows(words, 8)
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def find_near_duplicates(texts: dict, threshold_percent: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = SPACED_WORD.findall(ascii_lower(text))
        shingles[doc_id] = (
            set(map(" ".join, windows(words, min(5, len(words))))) if words else set()
        )

    def is_similar(left: set, right: set) -> bool:
        min_size, max_size = sorted((len(left), len(right)))
        if not min_size or 100 * min_size < threshold_percent * max_size:
            return False
        overlap = len(left & right)
        return 100 * overlap >= threshold_percent * (min_size + max_size - overlap)

    cluster_ids = roots(
        shingles,
        (
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ),
    )
    return [
        (key, len(shingles[key]), cluster_ids[key], cluster_ids[key] == key)
        for key in sorted(shingles)
    ]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def base_secrets(text: str | None) -> tuple:
    """Return the match count for each of the three base secret kinds and a digest of the spans."""
    keywords = "password|passwd|secret|token|api_?key"
    rules = [
        ("assign", f"""(?i)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )
    counts = Counter(rank for _, rank, _ in spans)
    return (
        counts[0],
        counts[1],
        counts[2],
        digest(",".join(span for _, _, span in spans)),
    )


def contamination(
    texts: dict, benchmark_items: Iterable[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Return each document's ID, word count, matched word count and sorted matching item IDs."""
    ngram_index = {}
    for item_id, text in benchmark_items:
        words = ALPHANUMERIC_WORD.findall(ascii_lower(text))
        for ngram in windows(words, min(ngram_size, len(words))) if words else ():
            ngram_index.setdefault(ngram, set()).add(item_id)
    rows, lengths = [], set(map(len, ngram_index))
    for doc_id, text in sorted(texts.items()):
        words = ALPHANUMERIC_WORD.findall(ascii_lower(text))
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(ngram_index[ngram])
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return rows


def without_repeats(texts: dict, min_length: int) -> list[tuple]:
    """Remove repeated substrings; return each document's ID, size, removed spans and kept bytes."""
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        deduplicated = b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", duplicate_mask)
        )
        rows.append((doc_id, len(data), spans, deduplicated))
    return rows
