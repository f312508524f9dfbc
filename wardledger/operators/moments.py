"""Means and standard deviations, for z-scores and feature scaling."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, posexplode, stddev_pop, stddev_samp

from wardledger.functions.columns import ColumnOrName, as_column


class ColumnStats(NamedTuple):
    """A column's mean and standard deviation; the mean is None if the column has no values."""

    mean: float | None
    deviation: float

    def standardize(self, value: ColumnOrName) -> Column:
        """Return the z-score of ``value``, treating a standard deviation of 0 as 1."""
        return (as_column(value) - lit(self.mean).cast("double")) / (
            self.deviation or 1.0
        )


def compute_column_stats(
    df: DataFrame, columns: Sequence[ColumnOrName], sample: bool = False
) -> list[ColumnStats]:
    """Compute the mean and standard deviation of each column in a single scan.

    Uses the population standard deviation unless ``sample`` is true.
    """
    value_array = array(*columns).cast("array<double>")
    unpivoted = df.select(posexplode(value_array).alias("number", "value"))
    stddev_func = stddev_samp if sample else stddev_pop
    stats_df = unpivoted.groupBy("number").agg(
        F.min("value"), F.max("value"), avg("value"), stddev_func("value")
    )
    stats = [ColumnStats(None, 0.0)] * len(columns)
    for index, low, high, mean, stddev in stats_df.collect():
        # Merging partial moments can give a constant column a tiny nonzero standard deviation.
        stats[index] = (
            ColumnStats(low, 0.0) if low == high else ColumnStats(mean, stddev)
        )
    return stats


def standard_scale(
    df: DataFrame, columns: Sequence[str], training: DataFrame
) -> DataFrame:
    """Standardise ``columns`` by their mean and population standard deviation in ``training``."""
    column_stats = compute_column_stats(training, columns)
    return df.withColumns(
        {
            name: stats.standardize(name)
            for name, stats in zip(columns, column_stats, strict=True)
        }
    )
