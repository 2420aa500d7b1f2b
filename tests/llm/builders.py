"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import make_df

_SYLLABLES = "ba co di fu ga he ji ko lu ma ne pi ro sa tu vé".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate random pseudo-words. Texts from different seeds have no passage in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, by: str = "changed") -> str:
    words = text.split(" ")
    return " ".join(by if i in positions else word for i, word in enumerate(words))


def make_shared_prefix_lines(count):
    """Build unrelated lines with a common prefix, plus near-duplicates sharing only that passage."""
    prefix = generate_text("quote", 8)
    texts = {n: f"{prefix} {generate_text(f'own {n}', 40)[:120]}" for n in range(count)}
    # Create near-duplicates by corrupting every tenth character after the prefix.
    for n in range(0, count, 10):
        suffix = texts[n].removeprefix(prefix)
        texts[1000 + n] = prefix + "".join(
            "0" if i % 10 == 1 else c for i, c in enumerate(suffix)
        )
    return texts


def make_corpus(texts: dict[int, str | None]) -> DataFrame:
    return make_df("doc_id bigint, text string", *texts.items()).coalesce(2)


def make_dirty_corpus(
    texts: dict[int, str | None], *conflicting_columns: str
) -> DataFrame:
    """Build a corpus from the texts, adding the edge cases that every operator must handle.

    Every document is duplicated, the first ID also appears with a null text, and its text also
    appears with a null ID. Extra columns include a map (a non-orderable type) with a dot in its
    name, and one column for each name in ``conflicting_columns``.
    """
    first_id = next(iter(texts))
    rows = [*texts.items(), *texts.items(), (first_id, None), (None, texts[first_id])]
    extra_columns = {name: F.lit("extra") for name in conflicting_columns} | {
        "a.b": F.create_map(F.lit(1), F.lit(2))
    }
    return (
        make_df("doc_id bigint, text string", *rows)
        .coalesce(2)
        .withColumns(extra_columns)
    )
