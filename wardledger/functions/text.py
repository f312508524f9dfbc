"""Category normalisation, null markers and display formatting."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, lit, when

from wardledger.functions.columns import ColumnOrName, as_column, case_when

# CSV values treated as null (case-sensitive).
NULL_WORDS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")


def null_if_missing(
    text: ColumnOrName, null_markers: Iterable[str] = NULL_WORDS
) -> Column:
    text = as_column(text)
    return when(~text.isin(*null_markers), text)


def normalize_category(
    text: ColumnOrName, allowed: Iterable[str], default: str
) -> Column:
    """Map text to an allowed value, ignoring case and surrounding Unicode whitespace."""
    text = as_column(text)
    whitespace = r"\p{IsWhite_Space}*+"
    return case_when(
        (
            (text.rlike(rf"(?iu)\A{whitespace}\Q{value}\E{whitespace}\z"), value)
            for value in allowed
        ),
        default,
    )


def format_decimal(
    value: ColumnOrName, pattern: str, prefix: str = "", suffix: str = ""
) -> Column:
    """Format with a ``DecimalFormat`` pattern, which rounds the exact binary value half to even."""
    formatted = call_function("format_number", as_column(value), lit(pattern))
    return concat(lit(prefix), formatted, lit(suffix))


def format_count(value: ColumnOrName) -> Column:
    """Format a count with thousands separators, e.g. ``12,345``."""
    return format_decimal(value, "#,##0")


def format_dollars(value: ColumnOrName, cents: bool = True) -> Column:
    """Format a dollar amount, e.g. ``$1,947.64``, or ``$1,948`` without cents."""
    return format_decimal(value, "#,##0.00" if cents else "#,##0", prefix="$")


def millions_label(value: ColumnOrName) -> Column:
    """Format a dollar amount in millions, e.g. ``$27.14M``."""
    return format_decimal(as_column(value) / 1e6, "0.00", prefix="$", suffix="M")


def percent_label(value: ColumnOrName, max_places: int = 1) -> Column:
    """Format a percentage with 1 to ``max_places`` decimal places as needed, e.g. ``9.8%``."""
    return format_decimal(value, "0.0" + "#" * (max_places - 1), suffix="%")
