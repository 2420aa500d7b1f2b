import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martflow.llm.components import connected_components
from martflow.llm.corpus import get_consistent_labels, deduplicate_by_key
from martflow.llm.spans import merge_spans
from martflow.llm.storage import scratch
from martflow.llm.texts import LOWER_WHITESPACE_TABLE, TextBatch, WordBatch
from tests.builders import evaluate, make_df
from tests.compare import collect_sorted_rows
from tests.llm import plain
from tests.llm.builders import make_dirty_corpus


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aA\0é \n\x0b\xa0", max_size=40), min_size=1))
def test_words_and_hashes_match_regex_tokenization(texts):
    words = WordBatch.of(
        TextBatch.of(pa.array(["skipped", *texts], pa.string())[1:]),
        LOWER_WHITESPACE_TABLE,
    )
    expected = [plain.SPACED_WORD.findall(plain.ascii_lower(text)) for text in texts]
    actual = words.array.to_pylist()
    assert (words.counts.tolist(), actual) == (
        list(map(len, expected)),
        sum(expected, []),
    )
    ((_, hashes),) = words.run_hashes(1)
    assert (
        len(set(hashes))
        == len(set(actual))
        == len(set(zip(hashes, actual, strict=True)))
    )


def test_merges_overlapping_and_adjacent_spans():
    rows = [([7, 0, 1, 3], [9, 3, 2, 5]), ([], [])]
    merged = evaluate(
        merge_spans(F.col("a"), F.col("b")), "a array<int>, b array<int>", *rows
    )
    assert merged == [[(0, 5), (7, 9)], []]


def test_deduplicate_by_key_keeps_text_that_sorts_last():
    docs_df = make_dirty_corpus({1: "b", 2: None}, "row", "count").union(
        make_dirty_corpus({1: "a"}, "row", "count")
    )
    assert deduplicate_by_key(docs_df).columns == docs_df.columns
    assert collect_sorted_rows(deduplicate_by_key(docs_df), "doc_id", "text") == [
        (1, "b"),
        (2, None),
    ]


def test_drops_conflicting_and_invalid_labels():
    rows = [(1, 1), (1, 1), (1, None), (2, 0), (2, 1), (3, None), (4, 7), (None, 1)]
    assert collect_sorted_rows(
        get_consistent_labels(make_df("doc_id bigint, toxic int", *rows), "toxic")
    ) == [(1, 1)]


def test_connected_components_maps_chain_and_hub_nodes_to_roots(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 160)),
        (7, 7),
        (300, 300),
    ]
    with scratch(spark) as store:
        actual = collect_sorted_rows(
            connected_components(make_df("a int, b int", *edges, *edges), store)
        )
    expected = plain.roots({node for edge in edges for node in edge}, edges)
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_connected_components_handles_edges_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("martflow.operators.merge.BROADCAST_LIMIT_BYTES", 0)
    chain = random.Random(2).sample(range(12), 12)
    with scratch(spark) as store:
        actual = collect_sorted_rows(
            connected_components(make_df("a int, b int", *zip(chain, chain[1:])), store)
        )
    assert actual == [(node, 0) for node in range(1, 12)]
