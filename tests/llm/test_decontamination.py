from dataclasses import replace

import pyarrow as pa
import pytest

from martflow.llm import decontamination, plans
from martflow.llm.corpus import SCHEMAS
from martflow.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    NgramIndex,
    find_contamination,
)
from martflow.llm.texts import LOWER_ALPHANUMERIC_TABLE, TextBatch, WordBatch
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm import plain
from tests.llm.builders import make_corpus, generate_text, make_dirty_corpus

WORDS = generate_text("item", 25).split()
ITEMS = [
    *((2, " ".join(WORDS)), (10, " ".join(WORDS[5:15]))),
    *((3, "Who, ME?"), (3, "who me"), (4, "?"), (5, None), (None, "x1")),
]
TEXTS = {
    1: f"Before: {'--'.join(WORDS[2:18]).replace('a', 'A')}! After",
    2: " ".join(WORDS[:9]),
    3: " ".join(WORDS[9:15]),
    4: "é who_me who me who\xa0me X1",
    5: f"{generate_text(5, 60_000)} {' '.join(WORDS[-10:])}",
    6: None,
    7: "",
}
COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids")


@pytest.fixture
def benchmark():
    return make_df(SCHEMAS["benchmark"], *ITEMS).coalesce(1)


@pytest.mark.parametrize("limit", [MAX_BROADCAST_BYTES, 1000])
def test_single_and_multi_pass_find_same_matches(benchmark, limit):
    result_df = find_contamination(make_corpus(TEXTS), benchmark, broadcast_bytes=limit)
    expected = plain.contamination(TEXTS, ITEMS)
    assert expected[0] == (1, 18, 16, ["10", "2"])
    assert collect_sorted_rows(result_df, *COLUMNS) == expected


def test_removes_contaminated_spans_or_documents_per_row(benchmark):
    docs_df = make_dirty_corpus(TEXTS, "hits", "row", "contaminated")
    filtered_df = decontamination.drop_contaminated(docs_df, benchmark)
    cleaned_df = decontamination.remove_contaminated_spans(docs_df, benchmark)
    assert filtered_df.dtypes == cleaned_df.dtypes == docs_df.dtypes
    assert [doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")] == [
        1,
        2,
        2,
        3,
        3,
        6,
        6,
        7,
        7,
    ]
    expected_text = "Before: ! After"
    assert collect_sorted_rows(cleaned_df, "doc_id", "text")[:3] == [
        (None, expected_text),
        (1, None),
        (1, expected_text),
    ]


def test_hash_collision_is_not_a_match():
    index = NgramIndex.of(pa.table({"words": ["who me"], "item_ids": [["1"]]}))
    words = WordBatch.of(TextBatch.of(pa.array(["who me"])), LOWER_ALPHANUMERIC_TABLE)
    assert len(index.occurrences(words)) == 1
    assert len(replace(index, words=pa.array(["not you"])).occurrences(words)) == 0


def test_handles_empty_tables(benchmark):
    assert find_contamination(make_corpus({}), benchmark).collect() == []
    result_df = find_contamination(
        make_dirty_corpus({1: "a b"}, "hits", "n_hit"), make_df(SCHEMAS["benchmark"])
    )
    assert collect_sorted_rows(result_df, *COLUMNS)[-1] == (1, 2, 0, [])


def test_decontamination_matches_reference_on_corpus(
    spark, corpus_tables, texts, read_columns
):
    benchmark = read_columns("benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            plain.digest(",".join(item_ids)),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in plain.contamination(texts, benchmark)
    ]
    assert (
        collect_sorted_rows(plans.benchmark_decontamination(spark, corpus_tables))
        == expected
    )
