"""Test splits, folds, shuffles, sampling and fault injection for size, bias and determinism."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.support import index_by_key, make_df, rows, run_sql, write_tables
from wardledger.cli import main
from wardledger.jobs.faulty_copy import INVALID_AGES
from wardledger.operators import sampling
from wardledger.operators.reshape import number_duplicates
from wardledger.queries import faults, readmission
from wardledger.sources.tables import read_raw

RANDOM_QUERIES = [
    readmission.stratified_split,
    readmission.stratified_folds,
    faults.inject_nulls,
    faults.inject_duplicates,
    faults.inject_outliers,
    faults.inject_sentinels,
    faults.inject_inverted_dates,
    faults.shuffle_rows,
    faults.weighted_sample,
]


def make_split_assignments(spark, negatives, positives, *splitters):
    df = make_df(
        spark, "row_seq long, label int", enumerate([0] * negatives + [1] * positives)
    )
    return df.select("*", *[splitter(df, "label") for splitter in splitters])


def read_raw_claims(data_dir):
    return index_by_key(run_sql(data_dir, "FROM claims"), "row_seq")


@pytest.fixture(scope="module")
def reordered_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("reordered")
    for name in ("patients", "claims"):
        df = read_raw(spark, awkward_dir, name).repartition(3)
        df.sortWithinPartitions(desc("row_seq")).write.parquet(str(output_dir / name))
    return str(output_dir)


@pytest.mark.parametrize("query", RANDOM_QUERIES, ids=lambda query: query.__name__)
def test_results_are_independent_of_row_order_and_partitioning(
    spark, awkward_dir, reordered_dir, query, request
):
    expected = rows(query(spark, awkward_dir))
    request.getfixturevalue("as_if_large")
    assert rows(query(spark, reordered_dir)) == expected


@pytest.mark.parametrize(
    ("negatives", "positives", "expected"),
    [
        (16304, 1775, {0: 3261, 1: 355}),
        (7, 4, {0: 2, 1: 1}),
        (2, 1, {0: 1}),
        (0, 1, {1: 1}),
        (0, 0, {}),
    ],
)
def test_stratified_split_has_exact_class_counts(spark, negatives, positives, expected):
    assignments = rows(
        make_split_assignments(spark, negatives, positives, sampling.stratified_split)
    )
    assert (
        Counter(label for _, label, split in assignments if split == "test") == expected
    )
    n_train = negatives + positives - sum(expected.values())
    assert sum(split == "train" for *_, split in assignments) == n_train


@pytest.mark.parametrize(("negatives", "positives"), [(1003, 208), (3, 3), (4, 0)])
def test_folds_are_balanced_per_class_and_overall(spark, negatives, positives):
    assignments = rows(
        make_split_assignments(spark, negatives, positives, sampling.stratified_folds)
    )
    for classes in ({0}, {1}, {0, 1}):
        sizes = [
            sum(label in classes and f == fold for _, label, f in assignments)
            for fold in range(1, 6)
        ]
        assert max(sizes) - min(sizes) <= 1
    assert sum(sizes) == negatives + positives


def test_split_folds_and_row_order_are_uncorrelated(spark):
    splitters = (sampling.stratified_split, sampling.stratified_folds)
    assignments = make_split_assignments(spark, 10_000, 0, *splitters).toPandas()
    variables = [
        assignments["row_seq"],
        assignments["split"] == "test",
        assignments["fold"],
    ]
    assert np.abs(np.corrcoef(variables) - np.eye(3)).max() < 0.05


def test_shuffle_rows_returns_permutation_uncorrelated_with_input_order(
    spark, medium_dir
):
    shuffled = rows(faults.shuffle_rows(spark, medium_dir))
    positions = [position for *_, position in shuffled]
    assert [row[:2] for row in shuffled] == rows(
        run_sql(medium_dir, "SELECT row_seq, claim_id FROM claims")
    )
    assert sorted(positions) == list(range(1, len(positions) + 1))
    assert abs(np.corrcoef(positions, range(len(positions)))[0, 1]) < 5 / math.sqrt(
        len(positions)
    )


def test_weighted_sample_is_proportional_to_skewed_weights(spark, as_if_large):
    weights = {
        "heavy": 125,
        **{f"light {n}": 1 for n in range(50)},
        **{f"{n}": 4 for n in range(50)},
    }
    df = make_df(spark, "key string, weight long", weights.items())
    sample = rows(sampling.weighted_sample(df, "key", "weight", 30_000))
    assert [draw for draw, _ in sample] == list(range(1, 30_001))
    draw_counts = Counter(key for _, key in sample)
    for key, weight in weights.items():
        expected = 30_000 * weight / 375
        assert abs(draw_counts[key] - expected) < 5 * math.sqrt(expected)


def test_chronic_condition_records_increase_patient_weight(spark, awkward, awkward_dir):
    expected = {p["patient_id"]: 1 for p in awkward["patients"] if p["patient_id"]}
    for patient in awkward["patients"]:
        if patient["patient_id"] and 1 in (
            patient["has_diabetes"],
            patient["has_hypertension"],
        ):
            expected[patient["patient_id"]] += 3
    actual = rows(faults.weighted_sample(spark, awkward_dir))
    assert {patient_id: weight for patient_id, weight, _ in actual} == expected
    assert sum(draws for *_, draws in actual) == len(awkward["claims"])


def test_number_duplicates_handles_any_group_size(spark, as_if_large):
    counts = {"many": 50, "whole chunks": 14, "one chunk": 7, None: 2, "once": 1}
    df = make_df(
        spark, "x string", [(x,) for x, count in counts.items() for _ in range(count)]
    )
    expected = [
        (x, copy) for x, count in counts.items() for copy in range(1, count + 1)
    ]
    assert Counter(rows(number_duplicates(df, "copy"))) == Counter(expected)


def test_nulls_are_injected_independently_at_expected_rates(spark, medium_dir):
    raw = read_raw_claims(medium_dir)
    actual = index_by_key(faults.inject_nulls(spark, medium_dir), "row_seq")
    for flags, rate in [
        (["icd_hit"], 0.03),
        (["stay_hit"], 0.04),
        (["icd_hit", "stay_hit"], 0.0012),
    ]:
        n_flagged = sum(all(row[flag] for flag in flags) for row in actual.values())
        assert abs(n_flagged - rate * len(raw)) < 5 * math.sqrt(rate * len(raw))
    for column, flag in [("icd10_primary", "icd_hit"), ("length_of_stay", "stay_hit")]:
        assert all(
            actual[row_seq][column]
            == (None if actual[row_seq][flag] else raw[row_seq][column])
            for row_seq in raw
        )


def test_exactly_eighty_rows_are_duplicated(spark, awkward, awkward_dir):
    copies = Counter(
        n for (n,) in rows(faults.inject_duplicates(spark, awkward_dir), "n_copies")
    )
    assert copies == {2: 80, 1: len(awkward["claims"]) - 80}


def test_exactly_thirty_charges_are_inflated(spark, awkward_dir):
    raw = read_raw_claims(awkward_dir)
    actual = rows(faults.inject_outliers(spark, awkward_dir))
    assert Counter(selected for *_, selected in actual) == {
        True: 30,
        False: len(raw) - 30,
    }
    for row_seq, original, charge, selected in actual:
        assert original == raw[row_seq]["charge_amount"]
        assert charge == (
            original * 8 if selected and original is not None else original
        )


def test_exactly_ten_ages_are_replaced_with_sentinels(spark, awkward_dir):
    actual = rows(
        faults.inject_sentinels(spark, awkward_dir), "original_age", "age", "picked"
    )
    assert sum(selected for *_, selected in actual) == 10
    assert all(
        age in INVALID_AGES if selected else age == original
        for original, age, selected in actual
    )


def test_exactly_fifteen_discharges_are_moved_before_admission(spark, awkward_dir):
    raw = read_raw_claims(awkward_dir)
    actual = rows(faults.inject_inverted_dates(spark, awkward_dir))
    assert sum(selected for *_, selected in actual) == 15
    for row_seq, admission, discharge, selected in actual:
        assert admission == raw[row_seq]["admission_date"]
        if selected:
            assert (
                1
                <= (date.fromisoformat(admission) - date.fromisoformat(discharge)).days
                <= 5
            )
        else:
            assert discharge == raw[row_seq]["discharge_date"]


def test_all_eligible_rows_are_selected_when_fewer_than_sample_size(spark, tmp_path):
    days = ["2023-01-01", "soon", None]
    claims = [
        {"row_seq": row_seq, "admission_date": day} for row_seq, day in enumerate(days)
    ]
    actual = faults.inject_inverted_dates(
        spark, write_tables(tmp_path, {"claims": claims})
    )
    assert rows(actual, "row_seq", "picked") == [(0, True), (1, False), (2, False)]


def test_audit_detects_exactly_the_injected_faults(spark, awkward_dir):
    assert rows(faults.fault_detection_drill(spark, awkward_dir)) == [
        ("bad_age", 10, 10),
        ("duplicate_claim", 80, 80),
        ("duplicate_patient", 40, 40),
        ("inverted_dates", 15, 15),
    ]


def test_faulty_copy_preserves_and_renumbers_all_rows(
    spark, awkward, awkward_dir, tmp_path
):
    main(["faulty-copy", awkward_dir, str(tmp_path)])
    for table, key, n_duplicates in [
        ("patients", "mrn", 40),
        ("claims", "claim_id", 80),
    ]:
        original = Counter(row[key] for row in awkward[table])
        actual = rows(read_raw(spark, str(tmp_path), table), "row_seq", key)
        assert [row_seq for row_seq, _ in actual] == list(
            range(1, original.total() + n_duplicates + 1)
        )
        assert original <= Counter(value for _, value in actual)
