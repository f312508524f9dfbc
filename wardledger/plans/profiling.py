"""Exact profiles of raw columns, for choosing valid ranges, imputation values and caps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    get,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from wardledger.operators.ordering import sort_into_slices
from wardledger.operators.quantiles import add_cumulative_counts, quantile_from_counts
from wardledger.operators.reshape import literal_rows, union_all

ColumnsByTable = Mapping[str, Sequence[str]]

NUMERIC_COLUMNS = {
    "patients": ("age", "bmi"),
    "claims": ("length_of_stay", "charge_amount", "reimbursed_amt"),
    "billing": ("payment_delay_days", "write_off_amount"),
}
CATEGORY_COLUMNS = {
    "patients": ("gender", "state", "insurance_type"),
    "claims": ("department", "payer_type", "cpt_code", "icd10_primary"),
    "billing": ("billing_status",),
}
_PROFILE_KEYS = ("table_name", "column_name")


def numeric_profile(
    tables: Mapping[str, DataFrame], columns: ColumnsByTable = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute counts, range, mean, sample standard deviation, median and p99 for each column."""
    value = col("value")
    n_rows = col("n_rows")
    n_values = col("values_total")
    counts = _value_counts(tables, columns, "double")
    cumulative_counts = add_cumulative_counts(
        counts, _PROFILE_KEYS, "value", "n_rows", amount=zeroifnull(value * n_rows)
    )
    # Add a zero-count row per column so that empty tables still appear in the profile.
    zero_counts = [
        (table, column, 0) for table, names in columns.items() for column in names
    ]
    placeholders = literal_rows(
        counts.sparkSession, [*_PROFILE_KEYS, "n_rows"], zero_counts
    )

    mean = try_divide("amount_total", n_values)
    is_constant = F.min(value) == F.max(value)
    sum_sq_dev = when(is_constant, 0.0).otherwise(
        F.sum(n_rows * (value - mean) * (value - mean))
    )
    return (
        union_all([cumulative_counts, placeholders])
        .groupBy(*_PROFILE_KEYS)
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(when(value.isNull(), n_rows)).alias("n_null"),
            count(value).alias("n_distinct"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.max(mean).alias("mean_value"),
            sqrt(try_divide(sum_sq_dev, F.max(n_values) - 1)).alias("std_value"),
            quantile_from_counts("value", 0.5).alias("median_value"),
            quantile_from_counts("value", 0.99).alias("p99_value"),
        )
    )


def category_counts(
    tables: Mapping[str, DataFrame], columns: ColumnsByTable = CATEGORY_COLUMNS
) -> DataFrame:
    """Rank each column's distinct values, including null, by descending frequency.

    Free-text columns can have one distinct value per row, so the ranking avoids a plain window.
    """
    order = [desc("n_rows"), asc_nulls_last("value")]
    sorted_counts = sort_into_slices(
        _value_counts(tables, columns, "string"), _PROFILE_KEYS, order
    )
    return sorted_counts.running_totals(values=lit(1), rows=col("n_rows")).select(
        *_PROFILE_KEYS,
        col("values_so_far").alias("position"),
        "value",
        "n_rows",
        (col("n_rows") / col("rows_total")).alias("share"),
    )


def _value_counts(
    tables: Mapping[str, DataFrame], columns: ColumnsByTable, dtype: str
) -> DataFrame:
    """Count rows per table, column and value, scanning each table once."""

    def count_values(table: str, names: Sequence[str]) -> DataFrame:
        values = posexplode(array(*[col(name).cast(dtype) for name in names]))
        grouped = (
            tables[table]
            .select(values.alias("number", "value"))
            .groupBy("number", "value")
        )
        return grouped.agg(count("*").alias("n_rows")).select(
            lit(table).alias("table_name"),
            get(lit(list(names)), "number").alias("column_name"),
            "value",
            "n_rows",
        )

    return union_all(count_values(table, names) for table, names in columns.items())
