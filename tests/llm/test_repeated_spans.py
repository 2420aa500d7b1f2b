import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martflow.llm import plans
from martflow.llm.repeated_spans import remove_repeated_spans
from martflow.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.compare import collect_sorted_rows
from tests.llm import plain
from tests.llm.builders import make_corpus, generate_text, make_dirty_corpus

COLUMNS = ("doc_id", "n_bytes", "removed", "kept")


@settings(deadline=None, database=None, max_examples=300)
@given(
    values=st.lists(st.sampled_from([0, 1, 1, 255]), min_size=1, max_size=30),
    repeats=st.integers(1, 4),
    depth=st.integers(1, 40),
)
def test_suffix_array_is_sorted_to_requested_depth(values, repeats, depth):
    text = bytes(values) * repeats
    suffix_array = build_suffix_array(text, depth)
    prefixes = [text[start:].ljust(depth, b"\0")[:depth] for start in suffix_array]
    assert sorted(suffix_array) == [*range(len(text))] and prefixes == sorted(prefixes)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert build_lcp_array(text, suffix_array, depth).tolist() == [0, *lcp_lengths]


def test_handles_edge_cases_in_dirty_corpus():
    passage = generate_text(1, 60).replace("é", "e")
    long_text = generate_text(2, 50_000)
    edge_cases = [
        *(f"é{passage[:99]}|{passage[100:200]}", f"©{passage[:99]}", passage[100:199]),
        *(passage[100:200], "a" * 100, "a" * 100, "b" * 101, "xyz" * 70_000, None, ""),
        *(passage[200:260], passage[260:320], passage[200:320]),
        *(long_text, f"{long_text[131_000:131_200]} {long_text[-150:]}"),
    ]
    texts = dict(enumerate(edge_cases, -2))
    result_df = remove_repeated_spans(
        make_dirty_corpus(texts, "bytes", "offset", "removed", "kept")
    )
    rows = collect_sorted_rows(result_df, *COLUMNS, "text", "bytes")
    assert [row[:4] for row in rows] == plain.without_repeats(texts, 100)
    assert rows[1][3:] == (b"\xc2", "", "extra") and rows[8][3:5] == (b"", None)


@pytest.mark.parametrize("length, shard_bytes", [(24, 2000), (1, 2**20)])
def test_splitting_skewed_shards_misses_no_repeats(length, shard_bytes):
    """Cover a heavily duplicated text, boilerplate in varying contexts, and two-letter alphabets."""
    rng = random.Random(9)
    copies = [generate_text("hot", 40)] * 60
    boilerplate_texts = [
        f"{generate_text(n, 5)} all rights reserved {generate_text(1000 + n, 5)}"
        for n in range(1, 200)
    ]
    two_letter_texts = [
        "".join(rng.choices("ab", [9, 1], k=rng.randrange(400))) for _ in range(30)
    ]
    texts = dict(
        zip(
            rng.sample(range(1000), 289),
            copies + boilerplate_texts + two_letter_texts,
            strict=True,
        )
    )
    result_df = remove_repeated_spans(make_corpus(texts), length, shard_bytes)
    assert collect_sorted_rows(result_df, *COLUMNS) == plain.without_repeats(
        texts, length
    )


def test_handles_empty_corpus():
    assert remove_repeated_spans(make_corpus({})).select(*COLUMNS).collect() == []


def test_corpus_results_match_brute_force(spark, corpus_tables, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            plain.digest(kept_bytes),
        )
        for doc_id, n_bytes, spans, kept_bytes in plain.without_repeats(texts, 100)
    ]
    assert collect_sorted_rows(plans.suffix_dedup(spark, corpus_tables)) == expected
