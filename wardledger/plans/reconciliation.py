"""Reconcile the raw tables with the master table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, isnotnull, isnull, lag, lit

from wardledger.functions.columns import explode_rows
from wardledger.functions.dates import parse_date
from wardledger.functions.numbers import clip, from_cents
from wardledger.operators.reshape import union_named_tables
from wardledger.plans.cleaning import (
    AMOUNT_COLUMNS,
    ClaimCleaning,
    PatientCleaning,
    build_master,
    clean_billing,
)
from wardledger.plans.repairs import GENDERS, UNKNOWN, CleaningRules, capped_charge
from wardledger.plans.totals import ROW_COUNT, total, totals_by, units


def revenue_reconciliation(claims: ClaimCleaning, billing: DataFrame) -> DataFrame:
    """Report row counts, totals and changes in totals for each step from raw claims to master."""
    steps = {
        "raw claims": claims.raw,
        "resubmissions dropped": claims.first_submissions,
        "orphans dropped": claims.kept,
        "amounts repaired": claims.enriched,
        "repeated per billing row": build_master(claims.enriched, billing),
    }
    amount_cols = ("charge_amount", "reimbursed_amt")
    totals = {
        step_no: totals_by(
            df.select("claim_id", *amount_cols), extra=[lit(step).alias("step")]
        )
        for step_no, (step, df) in enumerate(steps.items(), start=1)
    }

    def compute_change(amount_col: str) -> Column:
        previous_total = lag(units(amount_col)).over(Window.orderBy("step_no"))
        return from_cents(col(units(amount_col)) - previous_total)

    return union_named_tables(totals, "step_no").select(
        "step_no",
        "step",
        ROW_COUNT,
        total("charge_amount").alias("total_charged"),
        total("reimbursed_amt").alias("total_collected"),
        compute_change("charge_amount").alias("charged_change"),
        compute_change("reimbursed_amt").alias("collected_change"),
    )


def unlisted_repairs(
    patients: DataFrame,
    claims: DataFrame,
    billing: DataFrame,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Count the retained rows affected by each repair that the quality report does not cover."""

    def parse_raw_date(name: str) -> Column:
        return parse_date(name, rules.date_pattern)

    def is_invalid_date(name: str) -> Column:
        return isnotnull(name) & parse_raw_date(name).isNull()

    days = F.abs(
        datediff(parse_raw_date("discharge_date"), parse_raw_date("admission_date"))
    )
    raw_checks = {
        "date_blanked": is_invalid_date("admission_date")
        | is_invalid_date("discharge_date"),
        "stay_replaced": ~clip(days, high=rules.max_stay_days).eqNullSafe(
            col("length_of_stay")
        ),
        "diagnosis_filled": isnull("icd10_primary"),
    }
    patient_cleaning = PatientCleaning(patients, rules)
    flagged = claims.withColumns(raw_checks)
    claim_cleaning = ClaimCleaning(
        flagged, patient_cleaning, [*raw_checks, *AMOUNT_COLUMNS]
    )

    patient_repairs = {
        "gender_rewritten": isnull("gender") | ~col("gender").isin(*GENDERS, UNKNOWN),
        "date_blanked": is_invalid_date("registration_date"),
    }
    claim_repairs = {
        **{name: col(name) for name in raw_checks},
        "charge_capped": capped_charge(claim_cleaning.charge_cap)
        < col("charge_amount"),
        "reimbursement_assumed": isnull("reimbursed_amt") & isnotnull("charge_amount"),
    }
    negative_delays = clean_billing(
        billing.filter(col("payment_delay_days") < 0), claim_cleaning.kept
    )
    counts = {
        "patients": _count_repairs(patient_cleaning.kept, patient_repairs),
        "claims": _count_repairs(claim_cleaning.kept, claim_repairs),
        "billing": _count_repairs(negative_delays, {"delay_raised": lit(True)}),
    }
    return union_named_tables(counts, "table_name")


def _count_repairs(df: DataFrame, repairs: Mapping[str, Column]) -> DataFrame:
    counts = [(name, count_if(condition)) for name, condition in repairs.items()]
    return df.agg(explode_rows(["repair", "n_affected"], counts))
