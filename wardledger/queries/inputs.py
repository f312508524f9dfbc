"""Loaders for the cleaned inputs used by queries."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from wardledger.plans.cleaning import (
    AMOUNT_COLUMNS,
    ClaimCleaning,
    MasterCleaning,
    PatientCleaning,
)
from wardledger.sources.tables import read_raw


def load_cleaning(
    spark: SparkSession, data_dir: str, columns: Collection[str] | None = None
) -> ClaimCleaning:
    """Build the claim cleaning pipeline for the claim id and ``columns`` (default: all)."""
    return ClaimCleaning(*_load_claims_and_patients(spark, data_dir, columns), columns)


def load_master_cleaning(
    spark: SparkSession,
    data_dir: str,
    columns: Collection[str] | None = None,
    dedupe_billing: bool = False,
) -> MasterCleaning:
    """Build the same pipeline as ``load_cleaning``, with billing joined."""
    claims, patient_cleaning = _load_claims_and_patients(spark, data_dir, columns)
    billing = read_raw(spark, data_dir, "billing")
    return MasterCleaning(claims, patient_cleaning, billing, columns, dedupe_billing)


def load_claims(
    spark: SparkSession, data_dir: str, columns: Collection[str]
) -> DataFrame:
    """Load the cleaned claims with the claim id, the capped amounts and ``columns``."""
    return load_cleaning(spark, data_dir, [*AMOUNT_COLUMNS, *columns]).enriched


def load_master(
    spark: SparkSession, data_dir: str, columns: Collection[str] | None = None
) -> DataFrame:
    """Load the master table with the claim id and ``columns`` (default: all)."""
    return load_master_cleaning(spark, data_dir, columns).master


def load_revenue(
    spark: SparkSession, data_dir: str, columns: Collection[str]
) -> DataFrame:
    """Load the master table with the claim id, the capped amounts and ``columns``."""
    return load_master(spark, data_dir, [*AMOUNT_COLUMNS, *columns])


def _load_claims_and_patients(
    spark: SparkSession, data_dir: str, columns: Collection[str] | None
) -> tuple[DataFrame, PatientCleaning]:
    claims = read_raw(spark, data_dir, "claims", needs=columns or ())
    return claims, PatientCleaning(read_raw(spark, data_dir, "patients"))
