"""The abusive texts in this module are synthetic test data."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from martflow.llm import plans
from martflow.llm.corpus import read_table
from martflow.llm.label_model import LabelModel
from martflow.llm.toxicity import train_toxicity
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.builders import make_corpus, generate_text, make_dirty_corpus

LABEL_SCHEMA = "doc_id bigint, toxic int"


def scores(model, *texts):
    scored_df = make_corpus(dict(enumerate(texts))).select(
        "doc_id", model.score(F.col("text")).alias("s")
    )
    return [score for _, score in collect_sorted_rows(scored_df)]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(50_000) < 0.2
    vote_probs = np.where(
        y_true[:, None], [0.8, 0.7, 0.6, 0.5, 0.3], [0.02, 0.05, 0.02, 0.2, 0.3]
    )
    votes = (rng.random(vote_probs.shape) < vote_probs).astype(int)
    votes = np.column_stack([votes, votes[:, 3]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, guess=patterns[:, 0], known=np.zeros(len(counts), bool)
    )

    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies() == pytest.approx(
        y_true @ votes / votes.sum(axis=0), abs=0.02
    )
    assert model.correlations()[3, 5] > 0.95 and abs(model.correlations()[0, 1]) < 0.05
    odds = (0.2 * 0.2 * 0.3 * 0.4 * 0.5) / (0.8 * 0.98 * 0.95 * 0.98 * 0.2)
    duplicate_vote_posterior = model.posterior(np.array([[0, 0, 0, 1, 0, 1]]))
    assert duplicate_vote_posterior == pytest.approx(odds / (1 + odds), abs=0.005)


def test_classifier_learns_out_of_lexicon_term_without_labels():
    toxic_phrases = [
        "idiot stupid zorblat zorblat",
        "moron scum zorblat",
        "pathetic trash zorblat loser",
    ]
    texts = {
        n: f"{generate_text(n, 40)} {toxic_phrases[n % 3] if n % 5 == 0 else ''}"
        for n in range(200)
    }
    docs_df = make_dirty_corpus(
        texts | {200: None, 201: ""}, "label", "votes", "family"
    )
    model = train_toxicity(
        docs_df, make_df(LABEL_SCHEMA, (1, None), (2, 0), (2, 1), (None, 1))
    )
    long_text = generate_text("long", 60_000)
    short_text = f"{generate_text('a', 30)} ZORBLAT… «zorblat» idiots"
    toxic_scores = scores(model, short_text, long_text + " stupid scum" * 900)
    assert {"zorblat", "zorbl*"} <= set(model.terms) and min(toxic_scores) > 0.7
    benign_scores = scores(
        model, generate_text("b", 30), long_text + " idiot", "", None
    )
    assert all(0 <= score < 0.1 for score in benign_scores)


def test_empty_corpus_falls_back_to_seed_lexicons():
    model = train_toxicity(make_corpus({}), make_df(LABEL_SCHEMA))
    benign_score, toxic_score = scores(model, "good morning", "you stupid idiot")
    assert benign_score < 0.1 and toxic_score > 0.7


def test_held_out_precision_and_recall_without_label_leakage(
    spark, data_root, monkeypatch
):
    data_dir = str(data_root / "sf0.1")
    training_ids = []

    def spy_train_toxicity(docs, labels):
        training_ids.extend(collect_sorted_rows(labels, "doc_id"))
        return train_toxicity(docs, labels)

    monkeypatch.setattr(plans, "train_toxicity", spy_train_toxicity)
    labels_df = read_table(spark, data_dir, "labels")
    scored_df = plans.toxicity_scores(spark, data_dir).join(labels_df, "doc_id")
    pairs = collect_sorted_rows(scored_df.where("held_out"), "toxic", "predicted")
    assert training_ids and all(
        zlib.crc32(str(doc_id).encode()) % 3 != 1 for (doc_id,) in training_ids
    )
    true_positives = pairs.count((1, 1))
    assert true_positives / (true_positives + pairs.count((1, 0))) > 0.9
    assert true_positives / (true_positives + pairs.count((0, 1))) > 0.95
