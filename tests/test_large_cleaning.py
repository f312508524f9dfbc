"""Tests for cleaning tables too large for the session's shuffle partition count."""

import re

import pytest

from tests.support import (
    assert_same_rows,
    executed_plans,
    large_table_routes,
    session_settings,
)
from tests.test_plans import NO_BROADCAST, get_shuffle_keys
from wardledger.operators import joins
from wardledger.plans.cleaning import MasterCleaning, PatientCleaning
from wardledger.sources.tables import read_raw


def build_cleaned_tables(spark, data_dir, dedupe_billing=True):
    patients = PatientCleaning(
        read_raw(spark, data_dir, "patients"), reused=True
    ).settled()
    claims = read_raw(spark, data_dir, "claims")
    billing = read_raw(spark, data_dir, "billing")
    cleaning = MasterCleaning(claims, patients, billing, dedupe_billing=dedupe_billing)
    return cleaning.master, patients.clean, cleaning.clean, cleaning.billing


def test_sorts_scale_partitions_with_row_count_and_avoid_full_master_rows(
    spark, awkward, awkward_dir, monkeypatch
):
    max_row_count = max(len(awkward["claims"]), len(awkward["billing"]))
    monkeypatch.setattr(
        joins, "SORTED_ROWS_PER_TASK", max_row_count / 10.5, raising=False
    )
    with session_settings(spark, NO_BROADCAST), executed_plans(spark) as plans:
        build_cleaned_tables(spark, awkward_dir)
    assert len(get_shuffle_keys(plans, r"hashpartitioning\(claim_id")) == 2
    assert len(get_shuffle_keys(plans, r"hashpartitioning\(claim_id#\d+, 11\)")) == 2
    assert len(get_shuffle_keys(plans, r"hashpartitioning\(patient_id#\d+, 11\)")) == 2
    sort_inputs = re.findall(
        r"\) Sort.*\nInput \[\d+\]: (.*charge_amount.*)", "".join(plans)
    )
    assert sort_inputs and all(
        "_claim_codes" in s and "billing_status" not in s for s in sort_inputs
    )


@pytest.mark.parametrize("dedupe_billing", [False, True])
def test_encoding_and_repartitioning_preserve_cleaned_tables(
    spark, awkward_dir, monkeypatch, dedupe_billing
):
    expected = [
        df.toArrow() for df in build_cleaned_tables(spark, awkward_dir, dedupe_billing)
    ]
    monkeypatch.setattr(joins, "SORTED_ROWS_PER_TASK", expected[1].num_rows // 6)
    with large_table_routes(spark):
        actual = build_cleaned_tables(spark, awkward_dir, dedupe_billing)
        for actual_df, expected_table in zip(actual, expected, strict=True):
            assert_same_rows(actual_df, expected_table)
