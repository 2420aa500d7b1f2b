import random

import pytest

from martflow.llm import plans
from martflow.llm.near_duplicates import JaccardSimilarity, group_near_duplicates
from tests.compare import collect_sorted_rows
from tests.llm import plain
from tests.llm.builders import (
    make_corpus,
    replace_words,
    generate_text,
    make_dirty_corpus,
)


def test_handles_edge_cases_and_exact_threshold_in_dirty_corpus():
    words = generate_text(1, 24).split()
    long_text = generate_text(2, 60_000)
    edge_cases = [
        *(
            "One  two\tTHREE",
            "one two three\n",
            "one two",
            "É",
            "é",
            None,
            None,
            "",
            " ",
        ),
        *(
            " ".join(words),
            " ".join(words[:21]),
            " ".join(words[4:]),
            "a " * 5,
            "a " * 50,
        ),
        *(
            long_text,
            replace_words(long_text, 59_999),
            " ".join(long_text.split()[:50_000]),
        ),
    ]
    texts = dict(enumerate(edge_cases, -3))
    docs_df = make_dirty_corpus(texts, "n_shingles", "sketch", "head", "value", "kept")
    expected = plain.find_near_duplicates(texts, 85)
    assert [row[2] for row in expected[9:12]] == [6, 6, 8]
    assert (
        collect_sorted_rows(group_near_duplicates(docs_df, JaccardSimilarity(85)))
        == expected
    )


def test_tiling_large_group_preserves_all_matches():
    """Cover variants of one text at varying distances, a transitive chain, and a shared passage."""
    rng = random.Random(3)
    base = generate_text("base", 150)
    chain_words = generate_text("chain", 400).split()
    copies = [
        replace_words(base, *rng.sample(range(0, 150, 9), rng.randint(0, 5)))
        for _ in range(150)
    ]
    chain = [" ".join(chain_words[start : start + 150]) for start in range(0, 250, 10)]
    shared_prefix_texts = [
        f"{generate_text('passage', 120)} {generate_text(n, rng.randint(5, 40))}"
        for n in range(60)
    ]
    texts = dict(
        zip(
            rng.sample(range(1000), 235),
            copies + chain + shared_prefix_texts,
            strict=True,
        )
    )
    result_df = group_near_duplicates(
        make_corpus(texts), JaccardSimilarity(85, tile_shingles=5000)
    )
    assert collect_sorted_rows(result_df) == plain.find_near_duplicates(texts, 85)


def test_handles_empty_corpus():
    assert group_near_duplicates(make_corpus({})).collect() == []


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="large enough"):
        JaccardSimilarity(percent=50, sketch_size=8)


def test_corpus_results_match_brute_force(spark, corpus_tables, texts):
    assert collect_sorted_rows(
        plans.near_duplicates(spark, corpus_tables)
    ) == plain.find_near_duplicates(texts, 85)
