"""Year-over-year feature drift, used to decide when to retrain the models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    struct,
)

from wardledger.functions.columns import explode_rows
from wardledger.models.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from wardledger.operators.ordering import sort_into_slices
from wardledger.operators.timeseries import with_previous_year
from wardledger.sources.scratch import materialize

NUM_BINS = 10
MIN_SHARE = 0.0001
YEAR_COLUMN = "admission_year"


def feature_drift(master: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) against the previous calendar year.

    Numeric features are binned by their exact deciles over all years. Nulls and each categorical
    value get their own bin.
    """
    dated = master.filter(isnotnull(YEAR_COLUMN))
    null_double = lit(None).cast("double")
    null_string = lit(None).cast("string")
    values = [
        (name, col(name).cast("double"), null_string) for name in NUMERIC_FEATURES
    ]
    values += [(name, null_double, col(name)) for name in CATEGORICAL_FEATURES]
    unpivoted = dated.select(
        YEAR_COLUMN, explode_rows(["feature", "number", "bin"], values)
    )
    counts = materialize(
        unpivoted.groupBy(*unpivoted.columns).count(), "feature-values"
    )
    binned = (
        counts.filter(isnull("number"))
        .drop("number")
        .unionByName(_bin_by_decile(counts))
    )

    bin_counts = with_previous_year(
        binned, ["feature", "bin"], YEAR_COLUMN, in_bin=col("count")
    )
    first_feature_counts = counts.filter(col("feature") == NUMERIC_FEATURES[0])
    year_totals = with_previous_year(
        first_feature_counts, [], YEAR_COLUMN, n=col("count")
    )
    current_share = greatest(col("in_bin") / col("n"), lit(MIN_SHARE))
    previous_share = greatest(
        col("in_bin_previous") / col("n_previous"), lit(MIN_SHARE)
    )
    return (
        bin_counts.join(
            broadcast(year_totals.filter("n > 0 AND n_previous > 0")), YEAR_COLUMN
        )
        .groupBy("feature", YEAR_COLUMN, col("n").alias("n_rows"), "n_previous")
        .agg(
            F.sum(
                (current_share - previous_share) * log(current_share / previous_share)
            ).alias("psi")
        )
    )


def _bin_by_decile(counts: DataFrame) -> DataFrame:
    """Assign each numeric value a zero-based decile from the share of values strictly below it."""
    value_counts = counts.filter(isnotnull("number")).groupBy("feature", "number")
    value_counts = value_counts.agg(
        F.sum("count").alias("n"),
        collect_list(struct(YEAR_COLUMN, "count")).alias("years"),
    )
    cumulative = sort_into_slices(value_counts, ["feature"], ["number"]).running_totals(
        n=col("n")
    )
    decile = expr(f"string({NUM_BINS} * (n_so_far - n) div n_total)")
    return cumulative.select("feature", decile.alias("bin"), inline("years"))
