"""Deterministic, hash-based random values.

``F.rand`` depends on row order and partitioning, so a retried task may produce different values.
These expressions hash each row's ID columns and return the same values on every evaluation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


@dataclass(frozen=True)
class RowRandom:
    """Deterministic random value generator for rows identified by the ``ids`` columns.

    Different salts produce independent values.
    """

    ids: tuple[str, ...] = ("row_seq",)
    seed: int = DEFAULT_SEED

    def key(self, salt: str) -> Column:
        """Return a uniform 64-bit sort key, collision-free for a single bigint ID column."""
        return xxhash64(lit(self.seed), lit(salt), *self.ids)

    def uniform(self, salt: str) -> Column:
        """Return a uniformly distributed double in ``[0, 1)``."""
        return shiftrightunsigned(self.key(salt), 11) / 2.0**53

    def below(self, bound: int, salt: str) -> Column:
        """Return a uniformly distributed integer in ``[0, bound)``."""
        return pmod(self.key(salt), lit(bound))
