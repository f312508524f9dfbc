"""Isotonic regression of labels on scores between 0 and 1, for any number of sources at once.

The pool adjacent violators algorithm (PAVA) runs within each slice of the sorted scores and then
across the resulting pools, which gives the exact fit. Pool rates are strictly increasing ratios of
counts, so ``n`` rows produce at most about ``n ** (2 / 3)`` pools, and usually a few dozen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from wardledger.functions.columns import explode_rows
from wardledger.operators.joins import lookup_join
from wardledger.operators.ordering import SLICE, sort_into_slices

NUM_GRID_CELLS = 64


def fit_isotonic(scored: DataFrame, source_col: str, score_col: str) -> DataFrame:
    """Fit an isotonic curve to each source's 0/1 ``label``, returning ``knot`` and ``value`` rows."""
    points = scored.groupBy(source_col, col(score_col).alias("low")).agg(
        count("*").alias("n"), F.sum("label").alias("hits")
    )
    slices = sort_into_slices(
        points.withColumn("high", col("low")), [source_col], ["low"]
    )
    pools = _pool_adjacent_violators(
        _pool_adjacent_violators(slices.rows, [source_col, SLICE]), [source_col]
    )
    boundaries = explode(array_distinct(array("low", "high"))).alias("knot")
    return pools.select(source_col, boundaries, (col("hits") / col("n")).alias("value"))


def apply_isotonic(
    df: DataFrame, knots: DataFrame, source_col: str, score_col: str
) -> DataFrame:
    """Add ``calibrated`` by interpolating linearly between knots.

    The result is clamped outside the knot range, and is null for a source with no knots. Segments
    are bucketed by grid cell, so each row searches only the segments in its own cell.
    """
    knot_window = Window.partitionBy(source_col).orderBy("knot")
    knot, value = col("knot"), col("value")
    knot_pairs = knots.withColumns(
        {
            "is_first": row_number().over(knot_window) == 1,
            "next_knot": lead(knot, default=2.0).over(knot_window),
            "next_value": coalesce(lead(value).over(knot_window), value),
        }
    )
    left_segment = (col("is_first"), -1.0, value, knot, value)
    right_segment = (True, knot, value, col("next_knot"), col("next_value"))
    fields = ["used", "x0", "y0", "x1", "y1"]
    segments = knot_pairs.select(
        source_col, explode_rows(fields, [left_segment, right_segment])
    )
    segments_by_cell = (
        segments.filter("used")
        .withColumn("_cell", explode(sequence(_cell(col("x0")), _cell(col("x1")))))
        .groupBy(source_col, "_cell")
        .agg(collect_list(struct("x0", "y0", "x1", "y1")).alias("_segments"))
    )
    x = col(score_col)
    joined = lookup_join(
        df.withColumn("_cell", _cell(x)), segments_by_cell, [source_col, "_cell"]
    )
    matched_segment = array_max(
        F.filter("_segments", lambda segment: segment["x0"] <= x)
    )
    x0, y0, x1, y1 = (col(f"_own.{name}") for name in ("x0", "y0", "x1", "y1"))
    calibrated = least(y0 + (x - x0) / (x1 - x0) * (y1 - y0), y1)
    return joined.withColumn("_own", matched_segment).select(
        *df.columns, calibrated.alias("calibrated")
    )


def _cell(score: Column) -> Column:
    return greatest(lit(0), least(floor(score * NUM_GRID_CELLS), lit(NUM_GRID_CELLS)))


def _pool_adjacent_violators(pools: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge adjacent pools in each group until their rates are strictly increasing.

    The ``all_*`` fields are cumulative counts up to and including each pool.
    """

    def push_pool(stack: Column, new_pool: Column) -> Column:
        top = try_element_at(stack, lit(-1))
        cum_n = zeroifnull(top["all_n"]) + new_pool["n"]
        cum_hits = zeroifnull(top["all_hits"]) + new_pool["hits"]

        def is_monotonic(pool: Column) -> Column:
            rate_after = (cum_hits - pool["all_hits"]) / (cum_n - pool["all_n"])
            return pool["hits"] / pool["n"] < rate_after

        def merge_pools(first: Column) -> Column:
            n = coalesce(cum_n - first["all_n"] + first["n"], new_pool["n"])
            hits = coalesce(
                cum_hits - first["all_hits"] + first["hits"], new_pool["hits"]
            )
            low = coalesce(first["low"], new_pool["low"])
            return struct(low, new_pool["high"], n, hits, cum_n, cum_hits)

        first_violator = array(
            get(F.filter(stack, lambda pool: ~is_monotonic(pool)), 0)
        )
        return concat(
            F.filter(stack, is_monotonic),
            transform(first_violator, merge_pools).cast(stack_type),
        )

    stack_type = "array<struct<low:double, high:double, n:long, hits:long, all_n:long, all_hits:long>>"
    sorted_pools = sort_array(collect_list(struct("low", "high", "n", "hits")))
    grouped = pools.groupBy(*group_cols).agg(sorted_pools.alias("rows"))
    return grouped.select(
        *group_cols, inline(aggregate("rows", array().cast(stack_type), push_pool))
    )
