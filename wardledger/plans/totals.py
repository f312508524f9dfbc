"""Additive aggregates of the master table, from which every report is derived.

Totals are exact sums and counts, so they can be rolled up to a coarser grain. A report therefore
accepts either master rows or pre-aggregated totals, and a job that writes many reports scans the
master table only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, grouping_id, isnotnull, try_divide

from wardledger.functions.columns import ColumnOrName
from wardledger.functions.numbers import from_units, sum_or_zero, to_units
from wardledger.sources.scratch import materialize

ROW_COUNT = "n_rows"

# Master columns to sum, mapped to their decimal scale; None sums the values without scaling.
MEASURES = {
    "charge_amount": 2,
    "reimbursed_amt": 2,
    "revenue_gap": 2,
    "write_off_amount": 2,
    "collection_rate": 4,
    "claim_denied": None,
    "readmit_30day": None,
    "length_of_stay": None,
    "payment_delay_days": None,
}


def totals_by(
    master: DataFrame, *keys: ColumnOrName, extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute totals grouped by ``keys``, including groups with null keys.

    Spark prunes the aggregates that a report does not use, and their columns from the scan.
    """
    return master.groupBy(*keys).agg(*build_aggregates(master), *extra)


def totals_by_non_null_key(master: DataFrame, key: str) -> DataFrame:
    """Compute totals for each non-null value of ``key``."""
    return totals_by(master.filter(isnotnull(key)), key)


def totals_by_grouping_sets(
    master: DataFrame, *grouping_sets: Sequence[str]
) -> list[DataFrame]:
    """Return one DataFrame of totals per grouping set, all computed in a single scan."""
    keys = list(dict.fromkeys(key for grouping in grouping_sets for key in grouping))
    grouped = master.groupingSets([list(grouping) for grouping in grouping_sets], *keys)
    totals = materialize(
        grouped.agg(grouping_id().alias("_set"), *build_aggregates(master)), "totals"
    )

    def get_grouping_id(grouping: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grouping
        )

    return [
        totals.filter(col("_set") == get_grouping_id(grouping))
        for grouping in grouping_sets
    ]


def build_aggregates(master: DataFrame) -> list[Column]:
    """Build the expressions that aggregate master rows or roll up pre-aggregated totals."""
    columns = master.columns
    if ROW_COUNT in columns:
        aggregate_columns = [
            name for name in columns if name.endswith(("_sum", "_count"))
        ]
        return [
            sum_or_zero(name).alias(name) for name in (ROW_COUNT, *aggregate_columns)
        ]
    aggregates = [
        count("*").alias(ROW_COUNT),
        count("claim_id").alias("claim_id_count"),
    ]
    for name, scale in MEASURES.items():
        if name in columns:
            sum_expr = sum_or_zero(to_units(name, scale) if scale else name)
            aggregates += [
                sum_expr.alias(units(name)),
                count(name).alias(f"{name}_count"),
            ]
    return aggregates


def units(measure: str) -> str:
    """Return the name of the column holding a measure's sum in its smallest unit, such as cents."""
    return f"{measure}_sum"


def total(measure: str) -> Column:
    """Return the sum of a measure's non-null values, or 0 if there are none."""
    scale = MEASURES[measure]
    return from_units(units(measure), scale) if scale else col(units(measure))


def non_null_count(column: str) -> Column:
    """Return the number of non-null values of a measure or of ``claim_id``."""
    return col(f"{column}_count")


def mean(measure: str) -> Column:
    """Return the mean of a measure's non-null values, or null if there are none."""
    return try_divide(total(measure), non_null_count(measure))
