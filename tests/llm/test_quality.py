import random

import numpy as np

from martflow.llm import plans
from martflow.llm.isolation import IsolationForest
from martflow.llm.quality import QualityRules, score_quality
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm import plain
from tests.llm.builders import make_corpus, generate_text, make_dirty_corpus

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BASE_COLUMNS = ("doc_id", *COUNT_COLUMNS, "base_failed")
LABEL_SCHEMA = "doc_id bigint, quality int"


def expected_base(texts):
    return [
        (doc_id, *plain.rule_statistics(text)) for doc_id, text in sorted(texts.items())
    ]


def test_computes_statistics_for_edge_cases_in_dirty_corpus():
    rng = random.Random(1)
    eight_words = generate_text("eight", 8)
    edge_cases = [
        *("é\xa0# <b>\r\né\xa0# <b>\r\n\n \n \né\xa0# <b>\x0b\x1c", None, "", " \t\n"),
        *(
            "a " * 8,
            "a " * 9,
            f"{eight_words} x {eight_words}",
            eight_words,
            generate_text("long", 100_000),
            "x" * 300_000,
        ),
        *(" ".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(20)),
    ]
    texts = dict(enumerate(edge_cases))
    scored_df = score_quality(
        make_dirty_corpus(texts, "n_words", "label", "kept"),
        make_df(LABEL_SCHEMA, (0, None)),
    )
    assert collect_sorted_rows(scored_df, *BASE_COLUMNS) == expected_base(texts)
    assert set(
        collect_sorted_rows(scored_df.where("base_failed"), "kept", "threshold")
    ) == {(False, 0.7)}


def test_calibrates_threshold_from_labels():
    """The texts vary in their share of uppercase words; the labels accept up to 4%."""
    words = [generate_text(n, 100).split() for n in range(300)]
    uppercase_counts = [n % 5 if n < 280 else 20 + n % 20 for n in range(300)]
    texts = {
        n: " ".join([*map(str.upper, words[n][:k]), *words[n][k:]])
        for n, k in enumerate(uppercase_counts)
    }
    labels_df = make_df(LABEL_SCHEMA, *((n, int(n < 280)) for n in range(0, 300, 2)))
    scored_df = score_quality(
        make_corpus(texts), labels_df, QualityRules(default_threshold=1.0)
    )
    rejected_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(scored_df.where("NOT kept"), "doc_id")
    }
    assert len(rejected_ids ^ set(range(280, 300))) <= 3


def test_sparse_labels_do_not_flag_unlabeled_texts_as_outliers():
    docs_df = make_corpus({n: generate_text(n, 100) for n in range(60)})
    scored_df = score_quality(docs_df, make_df(LABEL_SCHEMA, (1, 1), (2, 1), (3, 1)))
    assert scored_df.where("kept").count() >= 58


def test_handles_empty_corpus():
    assert (
        score_quality(make_corpus({}), make_df(LABEL_SCHEMA))
        .select(*BASE_COLUMNS, "kept")
        .collect()
        == []
    )


def test_isolation_forest_score_increases_with_distance_from_center():
    forest = IsolationForest.fit(
        np.random.default_rng(0).normal(size=(1000, 2)), 50, 256, seed=0
    )
    center, edge, far, farther = forest.scores(
        np.array([[0, 0], [2, 2], [6, 6], [60, 60]])
    )
    assert center < 0.5 < edge < far < farther < 1
    assert (
        IsolationForest.fit(np.ones((9, 2)), 5, 256, 0).scores(np.ones((1, 2))).round(9)
        == 0.5
    )


def test_corpus_statistics_and_held_out_accuracy(
    spark, corpus_tables, texts, read_columns
):
    assert collect_sorted_rows(
        plans.quality_rules(spark, corpus_tables), *BASE_COLUMNS
    ) == expected_base(texts)
    labels = read_columns("labels", "doc_id", "quality")
    scored_df = score_quality(
        make_corpus(texts), make_df(LABEL_SCHEMA, *labels[::2])
    ).where("NOT base_failed")
    predictions = dict(collect_sorted_rows(scored_df, "doc_id", "kept"))
    for quality in (0, 1):
        held_out = [
            predictions[doc_id]
            for doc_id, label in labels[1::2]
            if label == quality and doc_id in predictions
        ]
        assert held_out.count(bool(quality)) >= 0.9 * len(held_out) > 0
