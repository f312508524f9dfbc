"""Rounding, exact monetary arithmetic and out-of-range value handling.

Amounts are stored as doubles, but a distributed sum of doubles depends on the summation order.
They are therefore summed as integer cents, which is exact up to 9e16 and needs no decimal type.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when, zeroifnull

from wardledger.functions.columns import ColumnOrName, as_column, case_when


def round_half_even(value: ColumnOrName, places: int) -> Column:
    """Scale the double by ``10**places``, round half to even and scale back, as NumPy does.

    ``F.round`` and ``F.bround`` use the value's decimal representation and differ on near ties.
    Adding zero normalises ``-0.0`` to ``0.0``.
    """
    scale = 10.0**places
    return rint(as_column(value) * scale) / scale + 0.0


def to_units(value: ColumnOrName, places: int) -> Column:
    """Convert a number with at most ``places`` decimals to a fixed-point integer."""
    return rint(as_column(value) * 10.0**places).cast("long")


def from_units(units: ColumnOrName, places: int) -> Column:
    return as_column(units) / 10.0**places


def to_cents(amount: ColumnOrName) -> Column:
    return to_units(amount, 2)


def from_cents(cents: ColumnOrName) -> Column:
    return from_units(cents, 2)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return zeroifnull(F.sum(value))


def money_sum(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts in a group exactly, returning 0 if there are none."""
    return from_cents(sum_or_zero(to_cents(amount)))


def percent(ratio: ColumnOrName, places: int) -> Column:
    return round_half_even(as_column(ratio) * 100, places)


def clip(
    value: ColumnOrName, low: float | None = None, high: float | None = None
) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    cases = []
    if low is not None:
        cases.append((value < low, low))
    if high is not None:
        cases.append((value > high, high))
    return case_when(cases, default=value)


def null_outside(value: ColumnOrName, low: float, high: float) -> Column:
    """Replace values outside the inclusive range ``[low, high]`` with null."""
    value = as_column(value)
    return when(value.between(low, high), value)


def bucketize(value: ColumnOrName, upper_bounds: Mapping[str, float]) -> Column:
    """Return the label of the first bucket with ``value <= bound``, or null if none matches."""
    value = as_column(value)
    return case_when((value <= bound, label) for label, bound in upper_bounds.items())


def finite_number(value: ColumnOrName) -> Column:
    """Cast to double, returning null for non-numeric, NaN or infinite values."""
    number = as_column(value).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def coerce_numeric(value: ColumnOrName, default: float = 0.0) -> Column:
    """Cast to double, returning ``default`` if the value is null or not a finite number."""
    return coalesce(finite_number(value), lit(default))
