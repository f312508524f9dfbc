"""Building blocks for column expressions over whole texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, lit, transform

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` once for ``body``, as Spark would re-evaluate it per element in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def total(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array as ``data_type``."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)
