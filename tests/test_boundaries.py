"""Boundary tests for the reporting rules, with hand-computed expected values."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import make_df, make_raw_df, rows
from wardledger.models.evaluation import RocCurve, decile_gains
from wardledger.operators.reshape import conform_to_schema
from wardledger.plans import patient_history, pricing, receivables, stays
from wardledger.plans.cleaning import ClaimCleaning, PatientCleaning
from wardledger.plans.reconciliation import revenue_reconciliation, unlisted_repairs
from wardledger.schemas import MASTER, ROW_ORDER, TIMESTAMP, schema

STAY_SCHEMA = "patient_id string, admission_date date, discharge_date date"


def day(offset: int) -> date:
    return date(2023, 1, 1) + timedelta(offset)


def claims(spark, ddl, values):
    """Build a cleaned claims DataFrame with all unspecified columns set to null."""
    return conform_to_schema(
        make_df(spark, ddl, values), schema(ROW_ORDER, MASTER, received_at=TIMESTAMP)
    )


def test_readmission_window_includes_day_30_and_excludes_days_0_and_31(spark):
    spans = [(0, 2), (32, 33), (64, 65), (65, 66)]
    claims_df = claims(
        spark, STAY_SCHEMA, [("P", day(start), day(end)) for start, end in spans]
    )
    episodes = rows(
        patient_history.care_episodes(claims_df), "start_date", "end_date", "n_claims"
    )
    assert episodes == [(day(0), day(33), 2), (day(64), day(66), 2)]
    readmissions = patient_history.observed_readmissions(claims_df)
    actual = rows(readmissions, "discharge_date", "days_to_next", "observed")
    assert [row[1:] for row in actual] == [(30, 1), (31, 0), (None, 0), (None, 0)]


def test_prior_utilisation_looks_back_365_days_at_already_received_claims(spark):
    values = [("P", day(0), day(0), datetime(2023, 1, 11))]
    values += [("P", day(offset), None, None) for offset in (10, 11, 365, 366)]
    history = stays.prior_utilisation(
        claims(spark, f"{STAY_SCHEMA}, received_at timestamp_ntz", values)
    )
    actual = rows(history, "admission_date", "days_since_discharge")
    assert [days_since for _, days_since in actual] == [None, None, 11, 365, None]


def test_ageing_buckets_receivables_and_ignores_postings_after_report_date(spark):
    ages = {"a": 30, "b": 31, "c": 90, "d": 91, "paid": 5}
    ddl = "claim_id string, payer_type string, admission_date date, discharge_date date"
    claims_df = claims(
        spark,
        ddl,
        [(claim_id, "X", day(0), day(-age)) for claim_id, age in ages.items()],
    )
    settled_at = {"paid": datetime(2023, 1, 1, 23), "a": datetime(2023, 1, 2)}
    postings = [
        {"claim_id": claim_id, "billing_status": "Settled", "posted_at": posted_at}
        for claim_id, posted_at in settled_at.items()
    ]
    billing = make_raw_df(spark, "billing", postings)
    ageing = receivables.receivables_ageing(claims_df.drop("billing_status"), billing)
    bands = ("0-30", "31-60", "61-90", "91+")
    assert rows(ageing, "age_band", "n_unbilled") == [(band, 1) for band in bands]


def test_claim_is_late_from_first_day_of_next_month(spark):
    arrivals = [datetime(2022, 12, 31), datetime(2023, 1, 31, 23), datetime(2023, 2, 1)]
    ddl = "admission_date date, received_at timestamp_ntz, charge_amount double"
    claims_df = claims(spark, ddl, [(day(30), arrival, 10.0) for arrival in arrivals])
    actual = rows(receivables.late_claim_development(claims_df))
    assert actual == [("2023-01", 0, 2, 20, 20, 2 / 3), ("2023-01", 1, 1, 10, 30, 1)]


def test_one_cent_underpayment_is_counted_and_not_offset_by_overpayment(spark):
    ddl = "payer_type string, cpt_code string, reimbursed_amt double"
    claims_df = claims(
        spark, ddl, [("X", "1", paid) for paid in (79.99, 80.0, 95.0, None)]
    )
    fees = make_df(spark, "cpt_code string, fee double", [("1", 100.0)])
    rates = make_df(spark, "payer_type string, rate double", [("X", 0.8)])
    actual = rows(pricing.payer_underpayment(claims_df, fees, rates))
    assert actual == [("X", "1", 3, 240, 254.99, 1, 0.01)]


def test_payment_delay_percentiles_interpolate_and_ignore_nulls(spark):
    values = [("X", "Settled", delay) for delay in (10.0, 20.0, None)] + [
        ("X", "Open", None)
    ]
    ddl = "payer_type string, billing_status string, payment_delay_days double"
    claims_df = claims(spark, ddl, values)
    assert rows(receivables.payer_payment_behaviour(claims_df)) == [
        ("X", "Open", 1, 0.25, 0, None, None),
        ("X", "Settled", 3, 0.75, 0, 15, 19),
    ]


def test_decile_gains_and_best_threshold_on_small_sample(spark):
    scores = [(1, "t", 0.9, 1), (2, "t", 0.5, 0), (3, "t", 0.5, 0), (4, "t", 0.2, 1)]
    scored = make_df(spark, "id long, tool string, risk double, label int", scores)
    gains = rows(decile_gains(scored, "tool", "risk", "id"), "decile", "captured_share")
    assert gains == [(1, 0.5), (3, 0.5), (6, 0.5), (8, 1)]
    assert rows(RocCurve(scored, "tool", "risk").best_thresholds()) == [
        ("t", 0.9, 1, 1, 0.5, 2 / 3)
    ]


@pytest.fixture(scope="module")
def raw(spark):
    """Return raw patients, claims and billing DataFrames.

    Patient Q is dropped as a duplicate of P, which orphans claim C. Claim A is resubmitted
    and billed twice.
    """
    patients = [
        {"patient_id": patient_id, "mrn": "M", "gender": "f"} for patient_id in "PQ"
    ]
    columns = ("claim_id", "patient_id", "charge_amount", "reimbursed_amt")
    submissions = [
        ("A", "P", 100.0, None),
        ("A", "P", 7.0, None),
        ("B", "P", 200.0, 50.0),
    ]
    submissions += [
        ("C", "Q", 1.0, 1.0),
        ("D", "nobody", 2.0, 2.0),
        ("E", None, 4.0, 4.0),
    ]
    billing = [
        {"claim_id": claim_id, "payment_delay_days": -1.0} for claim_id in "AACZ"
    ]
    records = [dict(zip(columns, row, strict=True)) for row in submissions]
    tables = {"patients": patients, "claims": records, "billing": billing}
    return [make_raw_df(spark, name, table) for name, table in tables.items()]


def test_reconciliation_reports_every_step_and_repair(raw):
    steps = revenue_reconciliation(
        ClaimCleaning(raw[1], PatientCleaning(raw[0])), raw[2]
    )
    actual = rows(steps, "step_no", "n_rows", "total_charged", "total_collected")
    expected = [(6, 314, 57), (5, 307, 57), (2, 300, 50), (2, 299, 150), (3, 399, 250)]
    assert [step[1:] for step in actual] == expected
    assert rows(
        unlisted_repairs(*raw).filter("n_affected > 0"), "repair", "n_affected"
    ) == [
        ("charge_capped", 1),
        ("delay_raised", 2),
        ("diagnosis_filled", 2),
        ("gender_rewritten", 1),
        ("reimbursement_assumed", 1),
    ]
