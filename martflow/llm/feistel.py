"""Keyed permutations over arbitrary finite domains, implemented with Feistel networks."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from hashlib import blake2b

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A cipher with one permutation per domain size and tweak. Set ``inverse`` to decrypt."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def __post_init__(self) -> None:
        if not 16 <= len(self.key) <= blake2b.MAX_KEY_SIZE:
            raise ValueError(f"the key must have 16 to {blake2b.MAX_KEY_SIZE} bytes")

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Map ``value`` to its permuted value in ``range(domain_size)``.

        Uses cycle walking: the network permutes the smallest perfect-square domain that covers the
        range, and is reapplied until the result is in range.
        """
        if not 0 <= value < domain_size:
            raise ValueError("the value lies outside the range")
        modulus = math.isqrt(domain_size - 1) + 1

        def round_function(round_index: int, half: int) -> int:
            message = f"{domain_size}|{round_index}|{half}|{tweak}".encode()
            return int.from_bytes(blake2b(message, key=self.key).digest())

        while True:
            left, right = divmod(value, modulus)
            for round_index in range(ROUNDS):
                if self.inverse:
                    left, right = (
                        right - round_function(ROUNDS - 1 - round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < domain_size:
                return value

    def permute_choices(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Encode ``symbols`` as a mixed-radix number over ``alphabets``, permute it and decode it.

        Raises ``ValueError`` if a symbol is not in its corresponding alphabet.
        """
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, math.prod(map(len, alphabets)), tweak)
        result = []
        for alphabet in reversed(alphabets):
            value, digit = divmod(value, len(alphabet))
            result.append(alphabet[digit])
        return result[::-1]
