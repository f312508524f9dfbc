"""Exact quantiles for datasets of any size.

``F.percentile`` collects every distinct value of a group in one task. Both methods here avoid that:

* ``values_at_ranks`` finds individual values for a few series by refining histograms. It makes
  two or three scans of one column, and never sorts or shuffles the rows.
* ``add_cumulative_counts`` and ``quantile_from_counts`` build a table of quantiles for many groups.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence
from functools import reduce
from itertools import starmap
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from wardledger.functions.columns import ColumnOrName, as_column, case_when
from wardledger.operators.ordering import sort_into_slices

# The first histogram is logarithmic, so it needs no bounds: amounts up to a million fall in about
# 14,000 buckets, and all finite doubles in under 1.5 million. Later passes split a bucket into
# equal-width sub-buckets.
BUCKETS_PER_LOG_UNIT = 1024
SUB_BUCKETS_PER_BUCKET = 65_536

# Once the remaining ranges hold at most this many rows, collect them instead of splitting again.
MAX_FETCHED_ROWS = 1_000


class _RankSearch(NamedTuple):
    """Search state for one rank: the target is ``offset`` rows into the range ``[low, high]``."""

    offset: int
    size: int
    low: float
    high: float

    @property
    def result(self) -> float | None:
        if self.offset == 0 or self.low == self.high:
            return self.low
        return self.high if self.offset == self.size - 1 else None


def values_at_ranks(
    df: DataFrame,
    value: ColumnOrName,
    series: str,
    ranks: Mapping[Hashable, Sequence[int]],
) -> dict[tuple[Hashable, int], float]:
    """Return the value at each requested ``(series, rank)``; ranks are 0-based and skip nulls."""
    if not ranks:
        return {}
    return _select_ranks(_as_series(df, value, series), _ranks_by_series(ranks))[0]


def exact_quantile(
    df: DataFrame, value: ColumnOrName, q: float, weight: str | None = None
) -> float | None:
    """Return the ``q`` quantile of the non-null values, or None if there are none.

    The sorted values are linearly interpolated at the 0-based position ``q * (n - 1)``. Each row
    counts ``weight`` times; weights must be positive.
    """
    return _compute_quantiles(_as_series(df, value, weight=weight), q).get(0)


def exact_medians(
    df: DataFrame, values: Mapping[str, ColumnOrName]
) -> dict[str, float | None]:
    """Return the median of each named expression, sharing scans across all of them."""
    value_array = array(*values.values()).cast("array<double>")
    unpivoted = df.select(posexplode(value_array).alias("number", "value"))
    medians = _compute_quantiles(_as_series(unpivoted, "value", "number"), 0.5)
    return {name: medians.get(index) for index, name in enumerate(values)}


def add_cumulative_counts(
    counts: DataFrame,
    groups: Sequence[str],
    value: str,
    count_col: str,
    **measures: Column,
) -> DataFrame:
    """Prepare a table with one row per group and distinct ``value`` for ``quantile_from_counts``.

    Adds ``values_so_far`` and ``values_total``, which exclude nulls, along with the running
    totals of any additional ``measures``.
    """
    valid_count = when(isnotnull(value), col(count_col)).otherwise(0)
    return sort_into_slices(counts, groups, [value]).running_totals(
        values=valid_count, **measures
    )


def quantile_from_counts(value: str, q: float) -> Column:
    """Build an interpolated quantile aggregate over grouped ``add_cumulative_counts`` output."""
    position = (col("values_total") - 1) * q
    low = F.min(when(col("values_so_far") > floor(position), col(value)))
    high = F.min(when(col("values_so_far") > ceil(position), col(value)))
    frac = F.max(position - floor(position))
    return when(low == high, low).otherwise(low * (1 - frac) + high * frac)


def _as_series(
    df: DataFrame,
    value: ColumnOrName,
    series: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    rows = df.select(series or lit(0), weight or lit(1), as_column(value))
    return rows.toDF("series", "weight", "value").filter(
        "value IS NOT NULL AND NOT isnan(value)"
    )


def _ranks_by_series(ranks: Mapping[Hashable, Sequence[int]]) -> Column:
    return case_when((col("series") == name, lit(list(ranks[name]))) for name in ranks)


def _compute_quantiles(rows: DataFrame, q: float) -> dict[Hashable, float]:
    position = expr("total - 1") * float(q)
    values, sizes = _select_ranks(rows, array(floor(position), ceil(position)))
    quantiles = {}
    for series, size in sizes.items():
        pos = (size - 1) * q
        low = values[series, math.floor(pos)]
        high = values[series, math.ceil(pos)]
        frac = pos % 1
        quantiles[series] = low if low == high else low * (1 - frac) + high * frac
    return quantiles


def _select_ranks(
    rows: DataFrame, ranks: Column
) -> tuple[dict[tuple, float], dict[Hashable, int]]:
    """Return the values at ``ranks`` and the total weight of each series.

    ``ranks`` is an array expression that may reference the ``series`` and ``total`` columns.
    """
    bucket = expr(
        f"floor(signum(value) * log1p(abs(double(value))) * {BUCKETS_PER_LOG_UNIT})"
    )
    searches, sizes = _locate_rank_buckets(rows, bucket, ranks)
    while pending := {key: s for key, s in searches.items() if s.result is None}:
        can_collect = (
            sum(search.size for search in pending.values()) <= MAX_FETCHED_ROWS
        )
        searches |= (
            _resolve_searches(rows, pending)
            if can_collect
            else _narrow_searches(rows, pending)
        )
    return {key: search.result for key, search in searches.items()}, sizes


def _in_series_range(series: Hashable, low: float, high: float) -> Column:
    return (col("series") == series) & col("value").between(low, high)


def _distinct_ranges(searches: dict[tuple, _RankSearch]) -> list[tuple]:
    return list(
        dict.fromkeys((series, s.low, s.high) for (series, _), s in searches.items())
    )


def _resolve_searches(
    rows: DataFrame, searches: dict[tuple, _RankSearch]
) -> dict[tuple, _RankSearch]:
    """Resolve the searches on the driver by collecting the few rows left in their ranges."""
    fetched = rows.filter(
        reduce(or_, starmap(_in_series_range, _distinct_ranges(searches)))
    ).collect()
    resolved = {}
    for (series, rank), search in searches.items():
        matches = [
            r
            for r in fetched
            if r.series == series and search.low <= r.value <= search.high
        ]
        value = sorted(row.value for row in matches for _ in range(row.weight))[
            search.offset
        ]
        resolved[series, rank] = search._replace(low=value, high=value)
    return resolved


def _narrow_searches(
    rows: DataFrame, searches: dict[tuple, _RankSearch]
) -> dict[tuple, _RankSearch]:
    """Split all ranges in one scan and narrow each search to the sub-bucket containing its rank."""
    ranges, cases = _distinct_ranges(searches), []
    for index, (series, low, high) in enumerate(ranges):
        sub_bucket = floor(
            (col("value") - low) / float(high - low) * SUB_BUCKETS_PER_BUCKET
        )
        bucket_key = struct(lit(index).alias("series"), sub_bucket.alias("part"))
        cases.append((_in_series_range(series, low, high), bucket_key))
    bucketed = rows.withColumn("cut", case_when(cases)).filter("cut IS NOT NULL")

    targets = {
        k: (ranges.index((k[0], s.low, s.high)), s.offset) for k, s in searches.items()
    }
    offsets = {
        n: [o for index, o in targets.values() if index == n]
        for n in range(len(ranges))
    }
    narrowed, _ = _locate_rank_buckets(
        bucketed.select("cut.*", "weight", "value"),
        col("part"),
        _ranks_by_series(offsets),
    )
    return {key: narrowed[targets[key]] for key in searches}


def _locate_rank_buckets(
    rows: DataFrame, bucket: Column, ranks: Column
) -> tuple[dict[tuple, _RankSearch], dict[Hashable, int]]:
    """Build a histogram and collect only the buckets that contain the requested ranks."""
    histogram = rows.groupBy("series", bucket.alias("bucket")).agg(
        F.sum("weight").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    series_window = Window.partitionBy("series")
    running_totals = {
        "so_far": F.sum("size").over(series_window.orderBy("bucket")),
        "total": F.sum("size").over(series_window),
    }
    rank_buckets = (
        histogram.withColumns(running_totals)
        .withColumn("rank", explode(ranks))
        .filter("rank BETWEEN so_far - size AND so_far - 1")
        .collect()
    )
    searches = {}
    for row in rank_buckets:
        offset = row.rank - (row.so_far - row.size)
        searches[row.series, row.rank] = _RankSearch(
            offset, row.size, row.low, row.high
        )
    return searches, {row.series: row.total for row in rank_buckets}
