"""Inject known faults into clean data, and check that the audit detects exactly those."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, row_number

from wardledger import schemas
from wardledger.concurrency import run_concurrently
from wardledger.functions.columns import all_not_null, explode_rows
from wardledger.jobs.faulty_copy import (
    INVALID_AGES,
    STAY_DATE_COLUMNS,
    FaultPlan,
    write_faulty,
)
from wardledger.operators.faults import (
    inject_duplicates,
    inject_inverted_dates,
    inject_sentinels,
)
from wardledger.operators.reshape import (
    conform_to_schema,
    empty_table,
    merge_single_rows,
)
from wardledger.plans.audit import AUDITED_COLUMNS, quality_report
from wardledger.plans.cleaning import ClaimCleaning, PatientCleaning
from wardledger.sources.scratch import materialize
from wardledger.sources.tables import read_raw

# Maps each fault type to the audit check that should detect it.
CHECK_ID_BY_FAULT = {
    "duplicate_patient": 1,
    "bad_age": 2,
    "duplicate_claim": 7,
    "inverted_dates": 9,
}


def run_fault_drill(
    cleaning: ClaimCleaning, out_dir: str, plan: FaultPlan = FaultPlan()
) -> DataFrame:
    """Write faulty raw tables to ``out_dir``, audit them, and compare the counts per fault."""
    spark = cleaning.raw.sparkSession
    injected_counts = run_concurrently(
        spark,
        lambda: _write_faulty_patients(cleaning.patients.clean, out_dir, plan),
        lambda: _write_faulty_claims(cleaning.enriched, out_dir, plan),
    )

    rules = replace(cleaning.rules, date_pattern=None)
    patient_cleaning = PatientCleaning(read_raw(spark, out_dir, "patients"), rules)
    claim_cleaning = ClaimCleaning(
        read_raw(spark, out_dir, "claims"), patient_cleaning, AUDITED_COLUMNS
    )
    report = quality_report(claim_cleaning, billing=empty_table(spark, schemas.BILLING))

    faults = [
        (fault, check_id, col(fault)) for fault, check_id in CHECK_ID_BY_FAULT.items()
    ]
    expected = merge_single_rows(*injected_counts).select(
        explode_rows(["fault", "seq", "n_injected"], faults)
    )
    return expected.join(report, "seq").select(
        "fault", "n_injected", col("n_affected").alias("n_found")
    )


def _write_faulty_patients(
    clean_df: DataFrame, out_dir: str, plan: FaultPlan
) -> DataFrame:
    rng = plan.dice
    df = materialize(conform_to_schema(clean_df, schemas.PATIENTS), "clean-patients")
    df = inject_sentinels(df, "age", plan.bad_ages, INVALID_AGES, rng, "altered")
    df = inject_duplicates(df, plan.duplicate_patients, rng, "copied")
    return _write_faulty(df, out_dir, "patients").toDF("bad_age", "duplicate_patient")


def _write_faulty_claims(
    clean_df: DataFrame, out_dir: str, plan: FaultPlan
) -> DataFrame:
    rng, date_cols = plan.dice, STAY_DATE_COLUMNS
    df = conform_to_schema(clean_df.filter(all_not_null(*date_cols)), schemas.CLAIMS)
    df = inject_inverted_dates(
        df, *date_cols, plan.inverted_dates, dice=rng, flag="altered"
    )
    df = inject_duplicates(df, plan.duplicate_claims, rng, "copied")
    return _write_faulty(df, out_dir, "claims").toDF(
        "inverted_dates", "duplicate_claim"
    )


def _write_faulty(df: DataFrame, out_dir: str, table: str) -> DataFrame:
    """Write a raw table with duplicates ordered last; return altered and duplicate row counts."""
    is_duplicate = col("copied")
    max_seq = df.agg(F.max("row_seq")).first()[0]
    new_seq = row_number().over(Window.orderBy("row_seq")).cast("long") + (max_seq or 0)
    duplicates = df.filter(is_duplicate).withColumn("row_seq", new_seq)
    write_faulty(df.filter(~is_duplicate).unionByName(duplicates), out_dir, table)
    return df.agg(count_if(col("altered") & ~is_duplicate), count_if(is_duplicate))
