"""Column helpers shared by the expression modules."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return reduce(and_, [isnotnull(name) for name in names])


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ``(condition, result)`` pairs, evaluated in order."""
    expr = None
    for condition, result in cases:
        expr = when(condition, result) if expr is None else expr.when(condition, result)
    return lit(default) if expr is None else expr.otherwise(default)


def constant_array(values: Sequence[Any], element_type: str) -> Column:
    """Build an array literal of any length. ``F.lit`` would create one expression per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def explode_rows(names: Iterable[str], rows: Iterable[tuple]) -> Column:
    """Explode each input row into one row per tuple of literals or columns in ``rows``."""
    names = list(names)
    structs = [
        struct(
            *[lit(value).alias(name) for name, value in zip(names, row, strict=True)]
        )
        for row in rows
    ]
    return inline(array(*structs))
