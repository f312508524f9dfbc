"""Fault injection for testing data quality rules at scale.

Each operator returns the full table with an extra boolean column, named by ``flag``, that marks the
affected rows. None of them shuffles the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_sub, explode, get, lit, when

from wardledger.functions.chance import RowRandom
from wardledger.functions.dates import parse_date
from wardledger.operators.sampling import sample_condition


def inject_nulls(
    df: DataFrame,
    column: str,
    rate: float,
    dice: RowRandom = RowRandom(),
    flag: str = "picked",
) -> DataFrame:
    """Set ``column`` to null in each row with probability ``rate``."""
    is_sampled = dice.uniform(f"blank {column}") < rate
    return _inject_fault(df, column, lit(None), is_sampled, flag)


def inject_outliers(
    df: DataFrame,
    column: str,
    n: int,
    factor: float,
    dice: RowRandom = RowRandom(),
    flag: str = "picked",
) -> DataFrame:
    """Multiply ``column`` by ``factor`` in exactly ``n`` rows."""
    is_sampled = sample_condition(df, n, dice.key(f"inflate {column}"))
    return _inject_fault(df, column, col(column) * factor, is_sampled, flag)


def inject_sentinels(
    df: DataFrame,
    column: str,
    n: int,
    values: Sequence[Any],
    dice: RowRandom = RowRandom(),
    flag: str = "picked",
) -> DataFrame:
    """Overwrite ``column`` in exactly ``n`` rows, each with a random choice from ``values``."""
    is_sampled = sample_condition(df, n, dice.key(f"overwrite {column}"))
    sentinel = get(lit(list(values)), dice.below(len(values), "sentinel").cast("int"))
    return _inject_fault(df, column, sentinel, is_sampled, flag)


def inject_inverted_dates(
    df: DataFrame,
    start: str,
    end: str,
    n: int,
    max_days: int = 5,
    dice: RowRandom = RowRandom(),
    flag: str = "picked",
) -> DataFrame:
    """Set ``end`` to between 1 and ``max_days`` days before ``start`` in exactly ``n`` rows.

    Both columns hold ``yyyy-MM-dd`` strings. Only rows with a valid ``start`` date are sampled.
    """
    start_date = parse_date(start)
    is_sampled = sample_condition(
        df, n, when(start_date.isNotNull(), dice.key(f"invert {end}"))
    )
    offset_days = dice.below(max_days, "days early").cast("int") + 1
    return _inject_fault(
        df, end, date_sub(start_date, offset_days).cast("string"), is_sampled, flag
    )


def inject_duplicates(
    df: DataFrame, n: int, dice: RowRandom = RowRandom(), flag: str = "picked"
) -> DataFrame:
    """Add one exact duplicate of each of ``n`` different rows; ``flag`` marks the duplicates."""
    is_sampled = sample_condition(df, n, dice.key("copy"))
    duplicate_flags = when(is_sampled, lit([False, True])).otherwise(lit([False]))
    return df.withColumn(flag, explode(duplicate_flags))


def _inject_fault(
    df: DataFrame, column: str, fault: Column, is_sampled: Column, flag: str
) -> DataFrame:
    return df.withColumns(
        {column: when(is_sampled, fault).otherwise(col(column)), flag: is_sampled}
    )
