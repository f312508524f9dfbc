"""Iterative z-score outlier detection, which finds outliers masked by more extreme ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
)

from wardledger.functions.columns import all_not_null
from wardledger.functions.numbers import to_cents
from wardledger.operators.joins import lookup_join
from wardledger.operators.reshape import union_all
from wardledger.sources.scratch import materialize

_STATS_COLUMNS = (
    "round_no",
    "_low",
    "_high",
    "_mean_whole",
    "_mean_rest",
    "_deviation",
)


def find_outliers_iteratively(
    df: DataFrame, group: str, amount: str, threshold: float
) -> DataFrame:
    """Return the outlier rows of each group, with their ``round_no`` and ``z_score``.

    Each round removes amounts more than ``threshold`` sample standard deviations from the mean of
    the remaining amounts. A group converges when a round removes nothing. The remaining amounts
    always form a contiguous range, so each round scans only the counts of distinct amounts and
    stores one row per unconverged group. The input rows are read twice in total.
    """
    rows = df.filter(all_not_null(group, amount)).withColumn("_cents", to_cents(amount))
    counts = materialize(
        rows.groupBy(group, "_cents").agg(count("*").alias("_n")), "amounts"
    )
    in_range = col("_cents").between(col("_low"), col("_high"))
    is_outlier = F.abs(_z_score("_cents")) > threshold
    has_outlier = (_z_score("_high") > threshold) | (_z_score("_low") < -threshold)

    round_stats, remaining = [], counts
    while True:
        unconverged = materialize(
            _compute_group_stats(remaining, group).filter(has_outlier), "screening"
        )
        round_stats.append(
            unconverged.withColumn("round_no", lit(len(round_stats) + 1))
        )
        if unconverged.isEmpty():
            break
        remaining = lookup_join(counts, unconverged, [group], "inner").filter(
            in_range & ~is_outlier
        )

    history = union_all(round_stats).groupBy(group)
    history = history.agg(collect_list(struct(*_STATS_COLUMNS)).alias("_screenings"))
    return (
        lookup_join(rows, history, [group], "inner")
        .select(*df.columns, "_cents", inline("_screenings"))
        .filter(in_range & is_outlier)
        .select(*df.columns, "round_no", _z_score("_cents").alias("z_score"))
    )


def _z_score(cents: str) -> Column:
    return try_divide(col(cents) - col("_mean_whole") - col("_mean_rest"), "_deviation")


def _compute_group_stats(counts: DataFrame, group: str) -> DataFrame:
    """Compute each group's range, mean and sample standard deviation from exact sums of cents.

    Amounts are centred on the integer part of the mean using integer arithmetic. This avoids
    catastrophic cancellation and gives equal amounts a standard deviation of exactly 0.
    """
    decimal_type = "decimal(20,0)"
    weighted = col("_cents") * col("_n")
    sums = counts.groupBy(group).agg(
        F.min("_cents").alias("_low"),
        F.max("_cents").alias("_high"),
        F.sum("_n").alias("n"),
        F.sum(weighted).alias("total"),
        F.sum(weighted.cast(decimal_type) * col("_cents")).alias("squares"),
    )
    n, total = col("n"), col("total")
    quotient = expr("total div n")
    remainder = total % n
    centred = (col("squares") - quotient.cast(decimal_type) * (total + remainder)).cast(
        "double"
    )
    variance = try_divide(centred - remainder * (remainder / n), n - 1)
    return sums.select(
        group,
        "_low",
        "_high",
        quotient.alias("_mean_whole"),
        (remainder / n).alias("_mean_rest"),
        sqrt(variance).alias("_deviation"),
    )
