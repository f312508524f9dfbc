"""Queries for the cleaned tables, the master table and data quality audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardledger import schemas
from wardledger.operators.outliers import find_outliers_iteratively
from wardledger.plans import audit, cleaning, identity, profiling, reconciliation
from wardledger.plans.repairs import CleaningRules
from wardledger.queries.inputs import load_cleaning, load_master, load_master_cleaning
from wardledger.sources.tables import read_raw


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per medical record number, with the risk flag and bands."""
    return cleaning.PatientCleaning(read_raw(spark, data_dir, "patients")).clean


def clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first submission of each claim with a matching patient, cleaned and capped."""
    return load_cleaning(
        spark, data_dir, ["row_seq", *schemas.CLEAN_CLAIM_FIELDS.names]
    ).clean


def clean_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing rows of cleaned claims, with negative payment delays clamped to 0."""
    claim_cleaning = load_cleaning(spark, data_dir, [])
    return cleaning.clean_billing(
        read_raw(spark, data_dir, "billing"), claim_cleaning.kept
    )


def build_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned claims to patient attributes and billing, repeating a claim per billing row."""
    return load_master(spark, data_dir, schemas.MASTER.names)


def claim_level_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master table with one row per claim, using the claim's latest posting."""
    return load_master_cleaning(
        spark, data_dir, schemas.MASTER.names, dedupe_billing=True
    ).master


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows affected by each data quality check."""
    claim_cleaning = load_cleaning(spark, data_dir, audit.AUDITED_COLUMNS)
    return audit.quality_report(claim_cleaning, read_raw(spark, data_dir, "billing"))


def cleaning_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for a cleaning run."""
    columns = [
        "admission_date",
        "readmit_30day",
        "claim_denied",
        *cleaning.AMOUNT_COLUMNS,
    ]
    master_cleaning = load_master_cleaning(spark, data_dir, columns)
    return audit.cleaning_stats(master_cleaning, master_cleaning.master)


def unlisted_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows changed by each repair that the quality report does not list."""
    tables = [
        read_raw(spark, data_dir, name) for name in ("patients", "claims", "billing")
    ]
    return reconciliation.unlisted_repairs(*tables)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw claim totals to the master table, showing each cleaning step's effect."""
    claim_cleaning = load_cleaning(spark, data_dir, cleaning.AMOUNT_COLUMNS)
    return reconciliation.revenue_reconciliation(
        claim_cleaning, read_raw(spark, data_dir, "billing")
    )


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient and claim rows dropped by deduplication."""
    patients, claims = (
        read_raw(spark, data_dir, name) for name in ("patients", "claims")
    )
    return audit.duplicate_records(patients, claims)


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim and billing rows dropped because they have no parent record."""
    claim_cleaning = load_cleaning(spark, data_dir, ["patient_id", "charge_amount"])
    return audit.orphan_records(claim_cleaning, read_raw(spark, data_dir, "billing"))


def charge_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned claims whose raw charge is an outlier relative to the overall mean."""
    return audit.charge_outliers(
        load_cleaning(spark, data_dir, ["row_seq", "charge_amount"])
    )


def charge_outlier_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw charges removed by iterative z-score outlier detection per procedure."""
    claims = read_raw(spark, data_dir, "claims").select(
        "row_seq", "cpt_code", "charge_amount"
    )
    return find_outliers_iteratively(
        claims, "cpt_code", "charge_amount", CleaningRules().outlier_z_score
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for the raw numeric columns."""
    tables = {
        name: read_raw(spark, data_dir, name) for name in profiling.NUMERIC_COLUMNS
    }
    return profiling.numeric_profile(tables)


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the raw categorical columns, most frequent first."""
    tables = {
        name: read_raw(spark, data_dir, name) for name in profiling.CATEGORY_COLUMNS
    }
    return profiling.category_counts(tables)


def patient_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group registrations linked by shared patient ids or medical record numbers."""
    return identity.resolve_identity_groups(read_raw(spark, data_dir, "patients"))
