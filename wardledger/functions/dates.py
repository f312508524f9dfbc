"""Strict date parsing and calendar labels, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    month,
    quarter,
    substring,
    try_to_date,
    when,
)

from wardledger.functions.columns import ColumnOrName, as_column

# Matches the yyyy-MM-dd format, excluding the invalid year 0000.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: ColumnOrName, pattern: str | None = None) -> Column:
    """Strictly parse a date using ``pattern`` (default ``yyyy-MM-dd``), returning null if invalid.

    A cast alone would also accept ``2023-4-5``, ``2023`` and trailing text.
    """
    if pattern:
        return try_to_date(text, pattern)
    text = as_column(text)
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def swap_if_inverted(start: ColumnOrName, end: ColumnOrName) -> tuple[Column, Column]:
    """Return the two dates in chronological order, or unchanged if either is null."""
    start, end = as_column(start), as_column(end)
    is_inverted = end < start
    return when(is_inverted, end).otherwise(start), when(is_inverted, start).otherwise(
        end
    )


def month_index(date_col: ColumnOrName) -> Column:
    """Return months since January of year 0, so consecutive months have consecutive indexes."""
    return F.year(date_col) * 12 + month(date_col) - 1


def month_label(date_col: ColumnOrName) -> Column:
    """Format a date as year and month, e.g. ``2023-04``."""
    return substring(as_column(date_col).cast("string"), 1, 7)


def quarter_label(date_col: ColumnOrName) -> Column:
    """Format a date as year and quarter, e.g. ``2023Q2``."""
    year = substring(as_column(date_col).cast("string"), 1, 4)
    return concat(year, lit("Q"), quarter(date_col).cast("string"))
