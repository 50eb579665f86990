"""Deterministic pseudorandom values.

Each value is a hash of the seed, the row number and a salt that identifies the sample. Unlike
``rand()``, it does not depend on partitioning or task retries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, get, lit, pmod, shiftrightunsigned, xxhash64

_DOUBLE_BITS = 53


@dataclass(frozen=True)
class RowSampler:
    """Generate independent uniform samples for the row identified by ``row_no``."""

    seed: int
    row_no: Column

    def whole(self, salt: str, low: int, high: int) -> Column:
        """Sample an integer between ``low`` and ``high``, inclusive."""
        return pmod(self._bits(salt), lit(high - low + 1)) + low

    def real(self, salt: str, low: float, high: float) -> Column:
        """Sample a double from ``[low, high)``."""
        fraction = (
            shiftrightunsigned(self._bits(salt), 64 - _DOUBLE_BITS) / 2.0**_DOUBLE_BITS
        )
        return fraction * (high - low) + low

    def choice(self, salt: str, choices: list[Column]) -> Column:
        """Sample one value from ``choices``."""
        return get(array(*choices), self.whole(salt, 0, len(choices) - 1).cast("int"))

    def _bits(self, salt: str) -> Column:
        return xxhash64(lit(self.seed).cast("bigint"), self.row_no, lit(salt))
