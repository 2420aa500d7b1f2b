"""Tokenize texts into token ids packed as little-endian uint32 values."""

from __future__ import annotations

import struct
from functools import lru_cache
from threading import Timer

import numpy as np
from tokenizers import Tokenizer

from martflow.llm.texts import TextBatch, counts_to_offsets

ID_BYTES = 4

_CACHED_WORDS = 500_000
_CACHED_WORD_BYTES = 40
_IDLE_SECONDS = 15
# If per-word and whole-text encoding agree on this string, the tokenizer ignores whitespace and
# case and splits on punctuation.
_PROBE = "  The Quick,  brown\tfox's 12 cubs.\n\nAren't (Über) naïve... Yes, sir. e.g. x,y \n"

_release: Timer | None = None


def packed_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_texts(definition: str, texts: TextBatch) -> list[bytes]:
    """Return the packed token ids of each text, given a tokenizer's JSON definition.

    Python workers outlive the job, so the cached encoder is evicted after an idle timeout. Its word
    cache would otherwise take memory from every later job on the same executor.
    """
    global _release
    if _release is not None:
        _release.cancel()
    ids = encoder_for(definition).encode(texts)
    _release = Timer(_IDLE_SECONDS, encoder_for.cache_clear)
    _release.daemon = True
    _release.start()
    return ids


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker across tasks."""
    return Encoder(Tokenizer.from_str(definition))


class Encoder(dict[bytes, bytes]):
    """Caching tokenizer wrapper that returns the same token ids, without adding special tokens.

    If the tokenizer encodes each word independently, ids are cached per word, which is about ten
    times faster than tokenizing every occurrence. Otherwise it falls back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        probe = _PROBE.encode()
        self.by_word = self._by_word(
            TextBatch(probe, counts_to_offsets([len(probe)]))
        ) == [self[probe]]

    def encode(self, texts: TextBatch) -> list[bytes]:
        return self._by_word(texts) if self.by_word else [self[text] for text in texts]

    def __missing__(self, text: bytes) -> bytes:
        encoding = self.tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        ids = packed_ids(encoding.ids)
        if len(text) <= _CACHED_WORD_BYTES and len(self) < _CACHED_WORDS:
            self[text] = ids
        return ids

    def _by_word(self, texts: TextBatch) -> list[bytes]:
        return [
            b"".join(map(self.__getitem__, text.split()))
            for text in _normalize_case_and_punctuation(texts)
        ]


def _normalize_case_and_punctuation(texts: TextBatch) -> TextBatch:
    """Normalize ``Word,`` to ``word ,``, affecting only ASCII letters followed by ASCII."""
    data = np.frombuffer(texts.data, np.uint8).copy()
    is_lower = (data >= ord("a")) & (data <= ord("z"))
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    data[1:-1][(data[:-2] <= ord(" ")) & is_upper[1:-1] & is_lower[2:]] += ord(
        "a"
    ) - ord("A")
    punctuation_idx = (
        np.flatnonzero(
            is_lower[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
        )
        + 1
    )
    normalized = np.insert(data, punctuation_idx, ord(" ")).tobytes()
    return TextBatch(
        normalized, texts.offsets + np.searchsorted(punctuation_idx, texts.offsets)
    )
