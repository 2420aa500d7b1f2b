import random
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martflow.llm import plans, tokens
from martflow.llm.cutting_stock import plan_bins, solve_relaxation
from martflow.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from martflow.llm.texts import TextBatch
from martflow.llm.tokens import encoder_for, packed_ids
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.builders import make_corpus, generate_text, make_dirty_corpus

FRAGMENTS = [*"AJIab.,'s1 \n\x00\x1c\xa0̌̇Σé😀", "<|endoftext|>", "<|Endoftext|>"]


def tokenize_texts(texts):
    tokenizer = Tokenizer.from_file(plans.get_tokenizer_file())
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }


def check_sequence_lengths(packed_df):
    """Assert that each sequence's chunks are contiguous and return the token count per sequence."""
    lengths = {}
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert lengths.get(sequence_id, 0) == offset
        lengths[sequence_id] = offset + length
    assert list(lengths) == [*range(len(lengths))]
    return list(lengths.values())


@pytest.fixture(
    scope="module", params=[("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def encoder(request):
    filename, by_word = request.param
    instance = encoder_for(
        Path(plans.get_tokenizer_file()).with_name(filename).read_text()
    )
    assert instance.by_word == by_word
    return instance


@settings(deadline=None, database=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join), min_size=1
    )
)
def test_cached_word_encoding_matches_tokenizer(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(TextBatch.of(pa.array(texts))) == list(
        map(packed_ids, expected)
    )


def test_column_generation_beats_first_fit_decreasing():
    """First-fit decreasing needs 11/9 of the optimal number of bins on this input."""
    demand = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert sum(solve_relaxation(demand, 100, pricings=0).values()) == pytest.approx(
        11_000
    )
    assert plan_bins(demand, 100) == {(51, 26, 23): 6000, (27, 27, 23, 23): 3000}


@pytest.mark.parametrize("most", [1, 50, 10**12])
def test_bin_plan_matches_demand_exactly(most):
    rng = random.Random(most)
    demand = {size: rng.randint(1, most) for size in rng.sample(range(1, 129), 90)}
    plan = plan_bins(demand, 128)
    packed_counts = Counter()
    for pattern, n_bins in plan.items():
        assert sum(pattern) <= 128
        for size in pattern:
            packed_counts[size] += n_bins
    assert packed_counts == demand
    assert plan.total() <= sum(solve_relaxation(demand, 128).values()) * 1.0002 + 3


def test_packing_round_trips_dirty_corpus():
    texts = {n: generate_text(n, n) for n in range(1, 40)} | {
        50: None,
        51: "",
        52: generate_text(0, 50_000),
    }
    chunks_df = tokenize_and_chunk(
        make_dirty_corpus(texts, "start", "length", "ids"),
        plans.get_tokenizer_file(),
        1,
        100,
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "1 AS size", "1 AS offset"), 100, classes=32
    )
    assert max(check_sequence_lengths(packed_df)) == 100

    sequences = dict(
        collect_sorted_rows(
            assemble_sequences(packed_df, max_length=100), "sequence_id", "ids"
        )
    )
    documents = dict.fromkeys(texts, b"")
    placements = collect_sorted_rows(
        packed_df, "doc_id", "start", "sequence_id", "offset", "length"
    )
    for doc_id, _, sequence_id, offset, length in placements:
        documents[doc_id] += sequences[sequence_id][4 * offset : 4 * (offset + length)]
    assert documents == {
        doc_id: packed_ids(ids) for doc_id, ids in tokenize_texts(texts).items()
    }


def test_pads_sequences_unless_length_is_power_of_two():
    rows = [(n, 0, n, packed_ids([9] * n)) for n in (3, 4)]
    packed_df = make_df(
        "sequence_id bigint, offset bigint, length bigint, ids binary", *rows
    )
    padded = collect_sorted_rows(
        assemble_sequences(packed_df, pad_id=7, max_length=6), "sequence_id", "ids"
    )
    assert padded == [(3, packed_ids([9, 9, 9, 7, 7, 7])), (4, packed_ids([9] * 4))]


def test_handles_empty_corpus():
    assert (
        pack_chunks(
            tokenize_and_chunk(make_corpus({}), plans.get_tokenizer_file(), 1)
        ).collect()
        == []
    )


def test_packs_entire_corpus_with_little_padding(spark, corpus_tables, texts):
    packed_df = plans.sequence_packing(spark, corpus_tables)
    expected = [
        (
            doc_id,
            start,
            len(chunk := ids[start : start + 2048]),
            zlib.crc32(packed_ids(chunk)),
            len(ids),
        )
        for doc_id, ids in sorted(tokenize_texts(texts).items())
        for start in range(0, len(ids), 2048)
    ]
    assert [row[:5] for row in collect_sorted_rows(packed_df)] == expected
    lengths = check_sequence_lengths(packed_df)
    assert max(lengths) <= 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)


def test_encoder_is_cached_while_in_use_and_evicted_when_idle(monkeypatch):
    tokenizer_json = Path(plans.get_tokenizer_file()).read_text()
    texts = TextBatch.of(pa.array(["some words"]))
    ids = tokens.encode_texts(tokenizer_json, texts)
    assert encoder_for.cache_info().currsize == 1
    monkeypatch.setattr(tokens, "_IDLE_SECONDS", 0)
    assert tokens.encode_texts(tokenizer_json, texts) == ids
    tokens._release.join()
    assert encoder_for.cache_info().currsize == 0
    assert tokens.encode_texts(tokenizer_json, texts) == ids
