"""Tests for the cleaning rules, with hand-computed expected values."""

from datetime import date, datetime

from tests.support import make_raw_df, rows
from wardledger.plans.cleaning import (
    ClaimCleaning,
    PatientCleaning,
    build_master,
    clean_billing,
)
from wardledger.plans.repairs import CleaningRules, repair_amounts, repair_stays
from wardledger.schemas import MASTER


def clean_patients_with(spark, column, values, rules=CleaningRules()):
    records = [{"mrn": f"M{i}", column: value} for i, value in enumerate(values)]
    return PatientCleaning(make_raw_df(spark, "patients", records), rules).clean


def collect_ordered(df, *columns):
    ordered_rows = [row[1:] for row in rows(df, "row_seq", *columns)]
    return [row[0] for row in ordered_rows] if len(columns) == 1 else ordered_rows


def make_claim_cleaning(spark, claims):
    patients = make_raw_df(
        spark, "patients", [{"patient_id": "P", "mrn": "M", "age": 70}]
    )
    records = [
        {"claim_id": f"C{i}", "patient_id": "P", **c} for i, c in enumerate(claims)
    ]
    return ClaimCleaning(
        make_raw_df(spark, "claims", records), PatientCleaning(patients)
    )


def test_deduplication_keeps_first_registration_and_groups_null_mrns(spark):
    records = [
        {"row_seq": row_seq, "mrn": mrn}
        for row_seq, mrn in [(2, "A"), (1, "A"), (4, None), (3, None)]
    ]
    cleaned_df = PatientCleaning(make_raw_df(spark, "patients", records)).clean
    assert rows(cleaned_df, "row_seq") == [(1,), (3,)]


def test_imputes_invalid_ages_with_truncated_median_of_valid_ages(spark):
    cleaned_df = clean_patients_with(spark, "age", [18, 95, 17, 96, None])
    assert collect_ordered(cleaned_df, "age") == [18, 95, 56, 56, 56]


def test_clips_bmi_before_median_imputation(spark):
    assert collect_ordered(
        clean_patients_with(spark, "bmi", [10.0, 70.0, None]), "bmi"
    ) == [15, 60, 37.5]


def test_imputation_leaves_nulls_when_no_valid_values_exist(spark):
    cleaned_df = clean_patients_with(spark, "age", [5, None])
    assert set(
        collect_ordered(cleaned_df, "age", "age_group", "bmi", "is_high_risk")
    ) == {(None, None, None, 0)}


def test_flags_high_risk_on_age_alone(spark):
    assert collect_ordered(
        clean_patients_with(spark, "age", [64, 65]), "is_high_risk"
    ) == [0, 1]
    rules = CleaningRules(high_risk_age=60)
    assert collect_ordered(
        clean_patients_with(spark, "age", [59, 64], rules), "is_high_risk"
    ) == [0, 1]


def test_repair_stays_swaps_inverted_dates_caps_length_and_nulls_invalid_dates(spark):
    stays = [
        ("2021-04-02", "2021-03-30"),
        ("2021-02-30", "2021-03-02"),
        ("2021-01-01", "2021-12-31"),
    ]
    claims = make_raw_df(
        spark, "claims", [{"admission_date": a, "discharge_date": d} for a, d in stays]
    )
    columns = (
        "admission_date",
        "discharge_date",
        "length_of_stay",
        "admission_quarter",
    )
    assert collect_ordered(repair_stays(claims, CleaningRules()), *columns) == [
        (date(2021, 3, 30), date(2021, 4, 2), 3, "2021Q1"),
        (None, date(2021, 3, 2), None, None),
        (date(2021, 1, 1), date(2021, 12, 31), 180, "2021Q1"),
    ]


def test_parses_raw_dates_with_custom_pattern(spark):
    rules = CleaningRules(date_pattern="MM/dd/yyyy")
    raw_dates = ["04/02/2021", "02/30/2021", "2021-04-02"]
    cleaned_df = clean_patients_with(spark, "registration_date", raw_dates, rules)
    assert collect_ordered(cleaned_df, "registration_date") == [
        date(2021, 4, 2),
        None,
        None,
    ]


def test_charge_cap_ignores_duplicate_and_orphan_claims(spark):
    duplicate = {"claim_id": "C0", "charge_amount": 1e6}
    orphan = {"patient_id": "nobody", "charge_amount": 1e6}
    assert (
        make_claim_cleaning(
            spark, [{"charge_amount": 10.0}, duplicate, orphan]
        ).charge_cap
        == 10.0
    )


def test_drops_claim_when_first_submission_is_orphaned(spark):
    assert make_claim_cleaning(
        spark, [{"patient_id": None}, {"claim_id": "C0"}]
    ).clean.isEmpty()


def test_caps_reimbursement_at_charge_amount(spark):
    amounts = [(100.0, 120.0), (100.0, None), (0.0, 0.0), (None, 5.0), (900.0, 600.0)]
    records = [
        {"charge_amount": charge, "reimbursed_amt": paid} for charge, paid in amounts
    ]
    repaired_df = repair_amounts(make_raw_df(spark, "claims", records), cap=500.0)
    assert collect_ordered(
        repaired_df, "reimbursed_amt", "revenue_gap", "collection_rate"
    ) == [
        (100, 0, 1),
        (100, 0, 1),
        (0, 0, None),
        (5, None, None),
        (500, 0, 1),
    ]


def test_billing_join_fans_out_claims_unless_deduplicated(spark):
    postings = [
        ("C0", "Open", -2.0, 1),
        ("C0", "Settled", None, 2),
        ("stray", "Open", 1.0, 1),
    ]
    billing = make_raw_df(
        spark,
        "billing",
        [
            {
                "claim_id": claim_id,
                "billing_status": status,
                "payment_delay_days": delay,
                "posted_at": datetime(2023, month, 1),
            }
            for claim_id, status, delay, month in postings
        ],
    )
    claims = make_claim_cleaning(spark, [{}, {}]).enriched
    master_df = build_master(claims, billing)
    assert master_df.dtypes == [(f.name, f.dataType.simpleString()) for f in MASTER]
    assert rows(master_df, "claim_id", "billing_status") == [
        ("C0", "Open"),
        ("C0", "Settled"),
        ("C1", None),
    ]
    deduped_df = build_master(claims, billing, dedupe_billing=True)
    assert rows(deduped_df, "claim_id", "billing_status") == [
        ("C0", "Settled"),
        ("C1", None),
    ]
    assert rows(clean_billing(billing, claims), "payment_delay_days") == [
        (0.0,),
        (None,),
    ]
