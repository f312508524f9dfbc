"""Low-cost approximate queries over the raw claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardledger.plans import estimates
from wardledger.sources.tables import read_raw


def approx_charge_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap charges at the approximate 99th percentile."""
    return estimates.approx_charge_cap(read_raw(spark, data_dir, "claims"))


def approx_unique_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient counts per department and payer, with subtotals."""
    return estimates.approx_unique_patients(read_raw(spark, data_dir, "claims"))


def frequent_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: patient accounts with a disproportionate share of the claims."""
    return estimates.frequent_patients(read_raw(spark, data_dir, "claims"))
