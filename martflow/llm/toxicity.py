"""Score toxicity with a linear classifier trained by weak supervision.

1. Hand-written lexicons are extended with lexicons mined from any available labels.
2. Each lexicon and regex pattern acts as a labeling function (LF) that votes on every document.
3. A label model estimates the LFs' accuracies and correlations from the vote pattern counts.
4. A logistic regression on term rates is fitted to the label model's posteriors. Its vocabulary
   also includes terms that correlate with those posteriors but are not covered by any LF.

A *term* is a lowercase word, or a stem such as ``idiot*`` that matches any word with that prefix.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.corpus import get_consistent_labels, hash_sample, deduplicate_by_key
from martflow.llm.label_model import LabelModel, sigmoid
from martflow.llm.near_duplicates import compute_shingle_sets
from martflow.llm.storage import Materializer, scratch
from martflow.llm.texts import (
    LOWER_ALPHANUMERIC_TABLE,
    TextBatch,
    WordBatch,
    to_list_array,
    to_struct_array,
    make_text_udf,
)

# Abusive English terms by category.
LEXICONS = {
    "insults": (
        "idiot*",
        "moron*",
        "imbecile",
        "cretin",
        "dumbass",
        "loser*",
        "clown",
        "jerk",
    ),
    "contempt": (
        "stupid",
        "dumb",
        "pathetic",
        "worthless",
        "disgusting",
        "brainless",
        "vile",
    ),
    "dehumanising": (
        "scum",
        "scumbag",
        "trash",
        "vermin",
        "filth*",
        "subhuman",
        "parasites",
    ),
    "profanity": (
        "fuck",
        "fucking",
        "shit",
        "bullshit",
        "asshole",
        "bitch*",
        "bastard",
        "cunt",
    ),
}
# Regexes (RE2 syntax) for abusive phrases and writing styles.
PATTERNS = {
    "names": r"(?i)\byou(?:'re| are)? (?:(?:such )?an? |so )?(?:idiot|moron|fool|stupid|ugly)",
    "threats": r"(?i)\b(?:(?:kill|hurt|destroy) (?:you|yourself)|shut up|drop dead|go to hell)\b",
    "masked_profanity": r"(?i)\b(?:f[*#]{1,2}c?k|sh[*#!]t|b[*#!]tch|a[$]{2}hole)",
    "shouting": r"[A-Z]{4,}[!?]{2}",
}
STEM_LENGTH = 5

# Smoothing added to each word count, so one word cannot give a short text an extreme rate.
_PADDING_WORDS = 100
# Vote thresholds, in matches per 100 words, for a single lexicon and for all lexicons combined.
_LEXICON_RATE, _DENSE_RATE = 0.1, 1.0
# Cap on a term's count per document during mining, so repetition cannot dominate the statistics.
_USES_PER_DOCUMENT = 8
_MINED_LEXICONS = 6
_MAX_VOTERS = 20
_NON_ASCII_MARKS = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights and intercept, plus the LF names (``voters``) and label model from training."""

    terms: tuple[str, ...]
    weights: np.ndarray
    intercept: float
    voters: tuple[str, ...]
    label_model: LabelModel

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null and empty texts score as non-toxic."""
        return make_text_udf(self._scores, "double")(text)

    def _scores(self, texts: TextBatch) -> np.ndarray:
        text_idx, term_idx, rates = _compute_term_rates(self.terms, texts)
        return sigmoid(
            self.intercept
            + np.bincount(text_idx, rates * self.weights[term_idx], len(texts))
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    sample_size: int = 20_000,
    mined_terms: int = 400,
) -> ToxicityModel:
    """Train a model on ``docs`` and ``labels`` (``doc_id``, ``toxic``). Labels may be few or empty.

    The LFs and the label model use all documents. Lexicons are mined from at most ``sample_size``
    labeled documents, and the classifier is fitted on at most as many with posterior labels. Each
    stage adds at most ``mined_terms`` terms. Null and conflicting labels are ignored. Documents are
    deduplicated by id, null ids are dropped, and ``text`` is the only input feature. With no
    training data, the model scores using only the given lexicons.
    """
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    labels = get_consistent_labels(labels, "toxic")
    with scratch(docs.sparkSession) as materialize:

        def sample_with_text(labeled_df: DataFrame) -> DataFrame:
            return materialize(
                docs.join(F.broadcast(hash_sample(labeled_df, sample_size)), "doc_id")
            )

        new_terms = _mine_discriminative_terms(
            sample_with_text(labels), mined_terms, materialize
        )
        new_terms = [
            term for term in new_terms if term not in set(chain(*lexicons.values()))
        ]
        mined_lexicons = {
            f"mined_{i}": new_terms[i::_MINED_LEXICONS] for i in range(_MINED_LEXICONS)
        }
        lexicons = {**lexicons, **mined_lexicons}
        lf_names = ("dense_abuse", *lexicons, *patterns)
        if len(lf_names) > _MAX_VOTERS:
            raise ValueError(
                f"the vote patterns of at most {_MAX_VOTERS} voters can be collected"
            )

        votes_udf = make_text_udf(partial(_compute_votes, lexicons, patterns), "bigint")
        votes_df = materialize(docs.select("doc_id", votes_udf("text").alias("votes")))
        label_model = _fit_label_model(
            votes_df.join(labels, "doc_id", "left"), len(lf_names)
        )

        def compute_posterior(votes: pa.Array) -> pa.Array:
            return pa.array(label_model.posterior(_unpack_votes(votes, len(lf_names))))

        sample_df = sample_with_text(
            votes_df.withColumn(
                "label", F.arrow_udf(compute_posterior, "double")("votes")
            )
        )
        terms = chain(
            *lexicons.values(),
            _mine_discriminative_terms(sample_df, mined_terms, materialize),
        )
        terms = tuple(dict.fromkeys(terms))
        return ToxicityModel(
            terms, *_fit_classifier(sample_df, terms), lf_names, label_model
        )


def _tokenize_and_stem(
    texts: TextBatch,
) -> tuple[WordBatch, pa.Array, pa.Array, np.ndarray]:
    """Return the words, their vocabulary, its stems, and each word's vocabulary index."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts.array()), _NON_ASCII_MARKS, " "
    )
    words = WordBatch.of(TextBatch.of(normalized), LOWER_ALPHANUMERIC_TABLE)
    encoded = words.array.cast(pa.string()).dictionary_encode()
    vocab = encoded.dictionary
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(vocab, 0, STEM_LENGTH), "*", ""
    )
    stems = pc.if_else(pc.less(pc.utf8_length(vocab), STEM_LENGTH), vocab, stems)
    return words, vocab, stems, encoded.indices.to_numpy()


def _compute_term_rates(
    terms: Sequence[str], texts: TextBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, term indices and occurrences per 100 words, capped at 1.

    Each word matches at most one term.
    """
    words, vocab, stems, vocab_idx = _tokenize_and_stem(texts)
    term_array = pa.array(terms, pa.string())
    vocab_to_term = pc.coalesce(
        pc.index_in(vocab, term_array), pc.index_in(stems, term_array), -1
    ).to_numpy()
    match_idx = np.flatnonzero(vocab_to_term[vocab_idx] >= 0)
    pair_keys = (
        words.text_of[match_idx] * len(terms) + vocab_to_term[vocab_idx[match_idx]]
    )
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    text_idx, term_idx = np.divmod(pair_keys, len(terms))
    return (
        text_idx,
        term_idx,
        np.minimum(100 * counts / (words.counts[text_idx] + _PADDING_WORDS), 1),
    )


def _compute_votes(
    lexicons: Mapping[str, Sequence[str]], patterns: Mapping[str, str], texts: TextBatch
) -> np.ndarray:
    """Return a vote bitmask per text: all lexicons combined, each lexicon, then each pattern."""
    term_to_lexicon = np.repeat(
        np.arange(len(lexicons)), [len(terms) for terms in lexicons.values()]
    )
    text_idx, term_idx, term_rates = _compute_term_rates(
        list(chain(*lexicons.values())), texts
    )
    lexicon_rates = np.zeros((len(texts), len(lexicons)))
    np.add.at(lexicon_rates, (text_idx, term_to_lexicon[term_idx]), term_rates)
    matches = map(texts.matching, patterns.values())
    votes = np.column_stack(
        [
            lexicon_rates.sum(axis=1) >= _DENSE_RATE,
            lexicon_rates >= _LEXICON_RATE,
            *matches,
        ]
    )
    return votes @ (1 << np.arange(votes.shape[1]))


def _unpack_votes(votes: pa.Array, num_lfs: int) -> np.ndarray:
    return votes.to_numpy()[:, None] >> np.arange(num_lfs) & 1


def _fit_label_model(votes_df: DataFrame, num_lfs: int) -> LabelModel:
    """Fit the label model, fixing known labels and initializing the rest from the first LF."""
    vote_counts = (
        votes_df.fillna({"label": -1}).groupBy("votes", "label").count().toArrow()
    )
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    votes = _unpack_votes(vote_counts["votes"], num_lfs)
    labels = vote_counts["label"].to_numpy()
    initial_labels = np.where(labels >= 0, labels, votes[:, 0])
    return LabelModel.fit(
        votes, vote_counts["count"].to_numpy(), initial_labels, known=labels >= 0
    )


def _mine_discriminative_terms(
    sample_df: DataFrame, limit: int, materialize: Materializer
) -> list[str]:
    """Return the terms most associated with toxic documents, ranked by Wilson lower bound.

    A term must occur in multiple toxic documents. Documents are first deduplicated by minimum
    shingle hash; otherwise every word of a widely copied toxic text would appear toxic.
    """
    min_hash = make_text_udf(_min_shingle_hashes, "bigint")("text")
    first_doc = F.min_by(F.struct("label", "text"), "doc_id").alias("one")
    deduped_df = materialize(
        sample_df.withColumn("family", min_hash)
        .groupBy("family")
        .agg(first_doc)
        .select("one.*")
    )
    base_rate = deduped_df.agg(F.avg("label")).first()[0] or 0.0
    term_counts = make_text_udf(
        _count_terms, "array<struct<term: string, count: int>>"
    )("text")
    capped_count = F.least("count", F.lit(_USES_PER_DOCUMENT))
    toxic = F.sum(F.col("label") * capped_count)
    total = F.sum(capped_count)
    # Lower bound of the Wilson score interval with z = 2.
    lower_bound = (toxic + 2 - 2 * F.sqrt(toxic * (total - toxic) / total + 1)) / (
        total + 4
    )
    candidates_df = (
        deduped_df.select("label", F.inline(term_counts))
        .groupBy("term")
        .agg(
            F.round(lower_bound, 6).alias("sure_share"),
            F.sum("label").alias("toxic_documents"),
        )
        .where(F.round("toxic_documents") > 1)
        .where(F.col("sure_share") >= base_rate + (1 - base_rate) / 3)
    )
    return [
        row.term
        for row in candidates_df.orderBy(F.desc("sure_share"), "term").take(limit)
    ]


def _min_shingle_hashes(texts: TextBatch) -> np.ndarray:
    hashes, offsets = compute_shingle_sets(texts, shingle_words=5)
    return np.where(np.diff(offsets) > 0, np.append(hashes, 0)[offsets[:-1]], 0)


def _count_terms(texts: TextBatch) -> pa.Array:
    words, vocab, stems, vocab_idx = _tokenize_and_stem(texts)
    terms = pa.concat_arrays([vocab, stems]).dictionary_encode()
    term_ids = terms.indices.to_numpy().reshape(2, -1)[:, vocab_idx]
    word_keys, stem_keys = words.text_of * len(terms) + term_ids
    pair_keys, counts = np.unique(
        np.append(word_keys, stem_keys[stem_keys != word_keys]), return_counts=True
    )
    text_idx, term_idx = np.divmod(pair_keys, len(terms))
    return to_list_array(
        to_struct_array(term=terms.dictionary.take(term_idx), count=counts),
        text_idx,
        len(texts),
    )


def _extract_features(terms: Sequence[str], texts: TextBatch) -> pa.Array:
    text_idx, term_idx, rates = _compute_term_rates(terms, texts)
    return to_list_array(
        to_struct_array(term=term_idx, rate=rates), text_idx, len(texts)
    )


def _fit_classifier(
    sample_df: DataFrame, terms: Sequence[str]
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels using Newton's method with step halving.

    Each term's weight is a shared weight plus an L2-regularized deviation, so the weights of rare
    terms shrink toward the shared weight.
    """
    features_udf = make_text_udf(
        partial(_extract_features, terms), "array<struct<term: int, rate: double>>"
    )
    rows = (
        sample_df.withColumn("features", features_udf("text"))
        .groupBy("features")
        .agg(
            F.avg("label").alias("label"),
            F.count("*").alias("n"),
            F.min("doc_id").alias("first"),
        )
        .toArrow()
        .sort_by("first")
    )
    labels = rows["label"].to_numpy()
    counts = rows["n"].to_numpy()
    feature_lists = rows["features"].combine_chunks()
    term_idx, term_rates = feature_lists.flatten().flatten()
    rate_matrix = np.zeros((len(rows), len(terms)))
    rate_matrix[feature_lists.value_parent_indices(), term_idx] = term_rates
    design = np.column_stack([np.ones(len(rows)), rate_matrix.sum(axis=1), rate_matrix])
    # Prior: toxic texts are rare, but one abusive word per 100 words makes toxicity plausible.
    prior = np.array([-4.0, 5.0, *np.zeros(len(terms))])
    penalty = np.array([0.1, 0.1, *np.full(len(terms), 0.2)])

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        log_loss = counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return log_loss + penalty @ (weights - prior) ** 2 / 2

    weights, improvement = prior, np.inf
    while improvement > 1e-6:
        probs = sigmoid(design @ weights)
        prev_loss = compute_loss(weights)
        gradient = design.T @ (counts * (probs - labels)) + penalty * (weights - prior)
        hessian = (design.T * (counts * probs * (1 - probs))) @ design + np.diag(
            penalty
        )
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(weights - step) > prev_loss:
            step /= 2
        weights = weights - step
        improvement = prev_loss - compute_loss(weights)
    return weights[1] + weights[2:], float(weights[0])
