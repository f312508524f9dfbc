"""Running totals and row numbers over groups of any size.

A window function processes each group in a single task. This module splits the sorted rows into
contiguous slices instead: the window runs on each slice independently, and offsets from the other
slices come from a table of slice totals. Only the first and last group of a slice can cross its
boundaries, so that table has at most two rows per slice and is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    zeroifnull,
)

from wardledger.functions.columns import ColumnOrName, alias_columns
from wardledger.operators.joins import fits_in_broadcast, join_on, shuffle_partitions
from wardledger.operators.ranking import deduplicate
from wardledger.sources.scratch import materialize

SLICE, _PLACE = "_slice", "_stored_place"

# Use many more slices than tasks so that hash partitioning distributes them evenly.
SLICES_PER_PARTITION = 16
MIN_SLICES = 256


@dataclass(frozen=True)
class SlicedOrder:
    """Rows with a slice ID that is non-decreasing when sorted by ``(*groups, *order)``."""

    rows: DataFrame
    groups: Sequence[str]
    order: Sequence[ColumnOrName]
    stored_in_order: bool = False

    def running_totals(self, **measures: Column) -> DataFrame:
        """Add ``<name>_so_far`` (inclusive running total) and ``<name>_total`` per group.

        The measures must not be null. Pass ``F.lit(1)`` to get 1-based row numbers.
        """
        group_window = Window.partitionBy(*self.groups)
        prior_slices = group_window.orderBy(SLICE).rowsBetween(
            Window.unboundedPreceding, -1
        )
        running_frame = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        slice_window = Window.partitionBy(SLICE, *self.groups)

        sums, carry_cols, output_cols = {}, {}, {}
        for name, measure in measures.items():
            offset = f"_{name}_before"
            total = f"_{name}_total"
            sums[name] = F.sum(measure)
            carry_cols[offset] = F.sum(name).over(prior_slices)
            carry_cols[total] = F.sum(name).over(group_window)
            output_cols[f"{name}_so_far"] = sums[name].over(running_frame) + zeroifnull(
                offset
            )
            output_cols[f"{name}_total"] = coalesce(
                total, sums[name].over(slice_window)
            )

        boundary_df = (
            self.rows.groupBy(SLICE, *self.groups)
            .agg(*alias_columns(sums))
            .transform(self._gathered)
            .withColumns({**carry_cols, "_slices": count("*").over(group_window)})
            .filter(col("_slices") > 1)
            .select(SLICE, *self.groups, *carry_cols)
        )
        return (
            self._attach(boundary_df)
            .withColumns(output_cols)
            .drop(SLICE, _PLACE, *carry_cols)
        )

    def with_neighbours(
        self, value: Column, following: str, is_first: str
    ) -> SlicedOrder:
        """Add the non-null ``value`` of the group's next row, if any, and a first-row flag."""
        window = Window.partitionBy(*self.groups).orderBy(SLICE)
        carry_cols = {
            following: lead(value).over(window),
            "_previous": lag(SLICE).over(window),
        }
        boundary_df = (
            deduplicate(self.rows, [SLICE, *self.groups], self.order)
            .transform(self._gathered)
            .select(SLICE, *self.groups, *alias_columns(carry_cols))
            .dropna(how="all", subset=list(carry_cols))
        )
        output_cols = {
            following: coalesce(lead(value).over(self._within_slice), following),
            is_first: (row_number().over(self._within_slice) == 1)
            & isnull("_previous"),
        }
        result_df = self._attach(boundary_df).withColumns(output_cols).drop("_previous")
        return replace(self, rows=result_df, stored_in_order=False)

    @property
    def _within_slice(self):
        return Window.partitionBy(SLICE, *self.groups).orderBy(*self.order)

    def _gathered(self, per_slice: DataFrame) -> DataFrame:
        """Coalesce per-slice results of sorted, ungrouped data to one partition to avoid a shuffle.

        With sorted storage, that partition receives one row per slice and one per file split.
        """
        return (
            per_slice.coalesce(1)
            if self.stored_in_order and not self.groups
            else per_slice
        )

    def _attach(self, boundary_df: DataFrame) -> DataFrame:
        keys = [SLICE, *self.groups]
        return join_on(
            self.rows, broadcast(boundary_df), keys, "left", null_safe=bool(self.groups)
        )


def sort_into_slices(
    df: DataFrame, groups: Sequence[str], order: Sequence[ColumnOrName]
) -> SlicedOrder:
    """Sort the rows into evenly sized slices; ``order`` should have no ties within a group.

    Range partition boundaries are sampled, so row positions are materialised before use.
    """
    sorted_df = df.orderBy(*groups, *order).withColumn(
        _PLACE, monotonically_increasing_id()
    )
    indexed_df = materialize(sorted_df, "sorted")
    bits = (indexed_df.count() // _slice_count(df)).bit_length()
    sliced_df = indexed_df.withColumn(SLICE, shiftright(_PLACE, bits))
    return SlicedOrder(sliced_df, groups, [_PLACE], stored_in_order=True)


def add_row_numbers(
    df: DataFrame, groups: Sequence[str], order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add 1-based row numbers per group, using a plain window only if ``df`` is broadcast-sized."""
    if not fits_in_broadcast(df):
        df = materialize(df, "unnumbered")
    if fits_in_broadcast(df):
        return df.withColumn(
            name, row_number().over(Window.partitionBy(*groups).orderBy(*order))
        )
    numbered = sort_into_slices(df, groups, order).running_totals(_rows=lit(1))
    numbered = numbered.withColumn(name, col("_rows_so_far").cast("int"))
    return numbered.drop("_rows_so_far", "_rows_total")


def rank_by_metric(
    totals: DataFrame, metric: ColumnOrName, key: str, descending: bool = True
) -> DataFrame:
    """Sort a report by ``metric`` and add ``position``; nulls sort last and ``key`` breaks ties."""
    metric_order = desc_nulls_last(metric) if descending else asc_nulls_last(metric)
    return add_row_numbers(totals, [], [metric_order, key], "position").orderBy(
        "position"
    )


def slice_by_random_key(
    df: DataFrame, key: Column, tiebreakers: Sequence[str]
) -> SlicedOrder:
    """Slice by the leading bits of a uniform 64-bit ``key``, without an extra scan."""
    bits = _slice_count(df).bit_length()
    return SlicedOrder(
        df.withColumn(SLICE, shiftright(key, 64 - bits)), [], [key, *tiebreakers]
    )


def _slice_count(df: DataFrame) -> int:
    return max(MIN_SLICES, shuffle_partitions(df) * SLICES_PER_PARTITION)
