"""Sketch-based estimates with known error bounds, for when exact results are too expensive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from wardledger.functions.columns import all_not_null, explode_rows
from wardledger.functions.numbers import clip, sum_or_zero
from wardledger.operators.reshape import literal_rows, union_all

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# A frequent-items sketch overestimates by at most 3.5 / slots of all rows; its load factor is 0.75.
ITEMS_PER_INVERSE_ERROR = 3.5 * 0.75

# Pre-merge per-partition sketches in this many groups so that no single task merges them all.
MERGE_GROUPS = 256


def approx_charge_cap(
    claims: DataFrame, quantile: float = 0.99, rank_error: float = 0.0001
) -> DataFrame:
    """Cap charges at an approximate quantile with a relative rank error up to ``rank_error``."""
    (cap,) = claims.approxQuantile("charge_amount", [quantile], rank_error) or [None]
    return claims.select(
        "row_seq",
        "charge_amount",
        lit(cap).cast("double").alias("cap"),
        clip("charge_amount", high=cap).alias("capped_charge"),
    )


def approx_unique_patients(claims: DataFrame) -> DataFrame:
    """Estimate distinct patients per department and payer, merging HLL sketches for subtotals."""
    id_hash = when(isnotnull("patient_id"), xxhash64("patient_id"))
    sketches = (
        claims.filter(all_not_null("department", "payer_type"))
        .groupBy("department", "payer_type")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg(id_hash, DISTINCT_SKETCH_BITS).alias("seen"),
        )
    )
    keys = ["level", "department", "payer_type"]
    department = col("department")
    payer = col("payer_type")
    grouping_sets = [
        ("both", department, payer),
        ("department", department, None),
        ("payer", None, payer),
        ("all", None, None),
    ]
    grand_total = literal_rows(claims.sparkSession, ["level"], [("all",)])
    return (
        union_all(
            [
                sketches.select(explode_rows(keys, grouping_sets), "n", "seen"),
                grand_total,
            ]
        )
        .groupBy(*keys)
        .agg(
            sum_or_zero("n").alias("n_claims"),
            hll_sketch_estimate(hll_union_agg("seen")).alias("unique_patients"),
        )
    )


def frequent_patients(
    claims: DataFrame, min_share: float = 0.0005, error: float = 0.0001
) -> DataFrame:
    """Find the patient ids that account for more than ``min_share`` of claims, in a single scan.

    Counts are never underestimated, and are overestimated by at most ``error`` times the total
    claim count. There are no false negatives, but ids just below ``min_share`` may be included.
    """
    capacity = lit(math.ceil(ITEMS_PER_INVERSE_ERROR / error))
    max_candidates = lit(math.ceil(1 / (min_share - error)))
    sketch = call_function("approx_top_k_accumulate", col("patient_id"), capacity)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), capacity)
    top_items = call_function("approx_top_k_estimate", col("sketch"), max_candidates)
    return (
        claims.filter(isnotnull("patient_id"))
        .withColumn("group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("group")
        .agg(sketch.alias("sketch"), count("*").alias("n"))
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("n").alias("n_total"))
        .select(inline(top_items), "n_total")
        .filter(col("count") > col("n_total") * min_share)
        .toDF("patient_id", "est_claims", "n_total")
    )
