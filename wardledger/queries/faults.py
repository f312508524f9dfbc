"""Fault-injected, shuffled and resampled copies of the raw tables, for full-scale testing.

Each query writes the entire modified table to a new scratch directory, and returns a row-level
record of the changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from wardledger import schemas
from wardledger.jobs.drill import run_fault_drill
from wardledger.jobs.faulty_copy import (
    INVALID_AGES,
    STAY_DATE_COLUMNS,
    FaultPlan,
    write_faulty,
)
from wardledger.jobs.resampling import sample_patients
from wardledger.operators import faults, sampling
from wardledger.queries.inputs import load_cleaning
from wardledger.sources.scratch import materialize, create_scratch_folder
from wardledger.sources.tables import read_raw

_FAULT_PLAN = FaultPlan()


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set a fraction of the claims' diagnosis and length-of-stay values to null."""
    claims = (
        read_raw(spark, data_dir, "claims")
        .transform(
            faults.inject_nulls,
            "icd10_primary",
            _FAULT_PLAN.blank_diagnosis_rate,
            flag="icd_hit",
        )
        .transform(
            faults.inject_nulls,
            "length_of_stay",
            _FAULT_PLAN.blank_stay_rate,
            flag="stay_hit",
        )
    )
    _round_trip_raw(claims, "claims")
    return claims.select(
        "row_seq", "claim_id", "icd10_primary", "length_of_stay", "icd_hit", "stay_hit"
    )


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate a sample of claim rows and return the number of copies of each row."""
    with_duplicates = faults.inject_duplicates(
        read_raw(spark, data_dir, "claims"), _FAULT_PLAN.duplicate_claims
    )
    grouped = _round_trip_raw(with_duplicates, "claims").groupBy("row_seq", "claim_id")
    return grouped.agg(count("*").alias("n_copies"))


def inject_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the charges of a sample of claims to create outliers."""
    claims = read_raw(spark, data_dir, "claims")
    claims = claims.withColumn("original_charge", col("charge_amount"))
    claims = faults.inject_outliers(
        claims,
        "charge_amount",
        _FAULT_PLAN.inflated_charges,
        _FAULT_PLAN.inflation_factor,
    )
    _round_trip_raw(claims, "claims")
    return claims.select("row_seq", "original_charge", "charge_amount", "picked")


def inject_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the ages of a sample of patients with invalid sentinel values."""
    patients = read_raw(spark, data_dir, "patients").withColumn(
        "original_age", col("age")
    )
    patients = faults.inject_sentinels(
        patients, "age", _FAULT_PLAN.bad_ages, INVALID_AGES
    )
    _round_trip_raw(patients, "patients")
    return patients.select("row_seq", "original_age", "age", "picked")


def inject_inverted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the discharge date before the admission date for a sample of claims."""
    claims = read_raw(spark, data_dir, "claims")
    claims = faults.inject_inverted_dates(
        claims, *STAY_DATE_COLUMNS, _FAULT_PLAN.inverted_dates
    )
    _round_trip_raw(claims, "claims")
    return claims.select("row_seq", *STAY_DATE_COLUMNS, "picked")


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim row's position in a reproducible random order."""
    shuffled = sampling.shuffle_rows(read_raw(spark, data_dir, "claims"))
    return materialize(shuffled, "shuffled-claims").select(
        "row_seq", "claim_id", "position"
    )


def weighted_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each patient's occurrences in a weighted sample with one draw per claim row."""
    patients, claims = (
        read_raw(spark, data_dir, name) for name in ("patients", "claims")
    )
    return sample_patients(
        patients, claims.count(), create_scratch_folder(spark, "sample")
    )


def fault_detection_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of faults injected into clean data with the number the audit detects."""
    claim_cleaning = load_cleaning(spark, data_dir, schemas.CLAIMS.names)
    return run_fault_drill(claim_cleaning, create_scratch_folder(spark, "drill"))


def _round_trip_raw(df: DataFrame, table_name: str) -> DataFrame:
    out_dir = create_scratch_folder(df.sparkSession, "faulty")
    write_faulty(df, out_dir, table_name)
    return read_raw(df.sparkSession, out_dir, table_name)
