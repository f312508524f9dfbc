"""Exploratory queries on readmissions, payers, KPIs and patient histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardledger.plans import exploratory, patient_history, stays
from wardledger.queries.inputs import (
    load_claims,
    load_cleaning,
    load_master,
    load_revenue,
)

_STAY_COLUMNS = ("patient_id", "admission_date", "discharge_date")


def readmit_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by 30-day readmission rate."""
    master = load_master(spark, data_dir, ["department", "readmit_30day"])
    return exploratory.readmit_by_dept(master)


def payer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate charges, reimbursements, collection rate and denials per payer."""
    return exploratory.payer_summary(
        load_revenue(spark, data_dir, ["payer_type", "claim_denied"])
    )


def risk_factor_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare readmission rates without and with each patient risk factor."""
    master = load_master(spark, data_dir, ["readmit_30day", *exploratory.RISK_FACTORS])
    return exploratory.risk_factor_lift(master)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue per admission month, including months with no admissions."""
    return exploratory.monthly_revenue(
        load_revenue(spark, data_dir, ["admission_date"])
    )


def kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for claims, patients, revenue, readmissions, denials and length of stay."""
    columns = ["patient_id", "readmit_30day", "claim_denied", "length_of_stay"]
    return exploratory.kpi_snapshot(load_revenue(spark, data_dir, columns))


def readmit_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission rates by age group, BMI category and gender."""
    master = load_master(
        spark, data_dir, ["patient_id", "readmit_30day", *exploratory.COHORT]
    )
    return exploratory.readmit_by_cohort(master)


def risk_adjusted_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's observed readmissions with those expected for its case mix."""
    master = load_master(
        spark, data_dir, ["department", "readmit_30day", *exploratory.CASE_MIX]
    )
    return exploratory.risk_adjusted_readmissions(master)


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate admissions, days in hospital, revenue and readmissions per patient."""
    columns = [
        "patient_id",
        "admission_date",
        "department",
        "readmit_30day",
        "length_of_stay",
    ]
    claim_cleaning = load_cleaning(
        spark, data_dir, [*columns, "charge_amount", "revenue_gap"]
    )
    return patient_history.patient_summary(
        claim_cleaning.patients.attributes, claim_cleaning.enriched
    )


def observed_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the source readmission label against each patient's later admissions."""
    claim_cleaning = load_cleaning(
        spark, data_dir, ["row_seq", "readmit_30day", *_STAY_COLUMNS]
    )
    return patient_history.observed_readmissions(claim_cleaning.kept)


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each patient's stays and 30-day readmissions into episodes of care."""
    return patient_history.care_episodes(load_claims(spark, data_dir, _STAY_COLUMNS))


def daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily admissions, discharges and overnight patients per department."""
    return stays.daily_census(
        load_cleaning(spark, data_dir, ["department", *_STAY_COLUMNS]).kept
    )


def overlapping_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims whose stay shares a day with another for the same patient and procedure."""
    return stays.overlapping_claims(
        load_claims(spark, data_dir, ["row_seq", "cpt_code", *_STAY_COLUMNS])
    )


def prior_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission with the patient's point-in-time utilisation over the past year."""
    columns = ["row_seq", "department", "length_of_stay", "received_at", *_STAY_COLUMNS]
    return stays.prior_utilisation(load_claims(spark, data_dir, columns))
