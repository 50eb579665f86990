"""Polynomial sequence fingerprints that can be combined without rehashing the items.

The fingerprint of items with hashes ``h0, h1, ...`` is an array holding the item count and, for
each of a few bases ``b``, the sum ``h0 + h1 b + h2 b^2 + ...`` modulo a prime. Fingerprints form a
monoid, with the empty sequence as the identity and :meth:`SequenceHasher.product` as
concatenation. All operations are Spark column expressions.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Both the product of two residues modulo this prime and the sum of 2^32 residues fit in 64 bits.
PRIME = 2**31 - 1

_DIGIT_BITS = 4


@dataclass(frozen=True)
class SequenceHasher:
    """Fingerprints sequences of up to ``longest`` items using ``lanes`` independent hashes."""

    longest: int
    lanes: int
    prime: int = PRIME

    def of_sums(self, length: Column, sums: Sequence[Column]) -> Column:
        """Build the fingerprint of ``length`` items from per-lane ``sums`` of :meth:`terms`."""
        return array(length.cast("bigint"), *(total % self.prime for total in sums))

    def identity(self) -> Column:
        """Return the fingerprint of the empty sequence."""
        return array_repeat(lit(0).cast("bigint"), self.lanes + 1)

    def of_item(self, *cols: str) -> Column:
        """Return the fingerprint of a single item made up of the given columns."""
        hashes = (xxhash64(lit(lane), *cols) for lane in range(self.lanes))
        return self.of_sums(
            lit(1), [pmod(hashed, lit(self.prime)) for hashed in hashes]
        )

    def terms(self, fingerprint: Column, offset: Column) -> list[Column]:
        """Return the contribution to each lane's sum of a subsequence starting at ``offset``."""
        return [
            fingerprint[lane + 1] * self._power(lane, offset) % self.prime
            for lane in range(self.lanes)
        ]

    def product(self, left: Column, right: Column) -> Column:
        """Return the fingerprint of the left sequence concatenated with the right."""
        shifted_terms = self.terms(right, sequence_length(left))
        sums = [left[lane + 1] + term for lane, term in enumerate(shifted_terms)]
        return self.of_sums(sequence_length(left) + sequence_length(right), sums)

    def _power(self, lane: int, exponent: Column) -> Column:
        """Compute a modular power of the lane's base using a lookup table per exponent digit."""
        base = random.Random(lane).randrange(1, self.prime)
        power = lit(1)
        for shift in range(0, self.longest.bit_length(), _DIGIT_BITS):
            powers = (
                pow(base, digit << shift, self.prime) for digit in range(2**_DIGIT_BITS)
            )
            lookup_table = expr(f"array({', '.join(f'{value}L' for value in powers)})")
            digit = (
                shiftright(exponent, shift).bitwiseAND(2**_DIGIT_BITS - 1).cast("int")
            )
            power = power * lookup_table[digit] % self.prime
        return power


def sequence_length(fingerprint: Column) -> Column:
    """Return the number of items in the fingerprinted sequence."""
    return fingerprint[0]
