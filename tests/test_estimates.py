"""Tests that approximate results stay within their stated error bounds."""

import random

import pytest
from pyspark.sql.functions import col, lit

from tests.support import make_df, rows, run_sql
from wardledger.models.evaluation import RocCurve, approx_auc
from wardledger.plans.estimates import frequent_patients
from wardledger.queries import estimates, screening
from wardledger.queries.definitions import load_sql_definition


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_charge_cap_is_an_observed_charge_within_rank_error(spark, data_dir):
    actual = rows(estimates.approx_charge_cap(spark, data_dir))
    charges = [charge for _, charge, _, _ in actual if charge is not None]
    (cap,) = {cap for _, _, cap, _ in actual}
    assert cap in charges
    assert sum(charge <= cap for charge in charges) >= 0.989 * len(charges)
    assert sum(charge < cap for charge in charges) <= 0.991 * len(charges)
    assert all(
        capped == (None if c is None else min(c, cap)) for _, c, _, capped in actual
    )


def test_estimates_distinct_patients_for_every_grouping_set(spark, data_dir):
    claims = rows(
        run_sql(data_dir, "SELECT department, payer_type, patient_id FROM claims")
    )
    patients_by_group = {}
    for department, payer, patient_id in claims:
        if department is not None and payer is not None:
            group_keys = [("both", department, payer), ("department", department, None)]
            for key in [*group_keys, ("payer", None, payer), ("all", None, None)]:
                patients_by_group.setdefault(key, []).append(patient_id)

    actual = {
        row[:3]: row[3:]
        for row in rows(estimates.approx_unique_patients(spark, data_dir))
    }
    assert actual == {
        key: (len(ids), pytest.approx(len(set(ids) - {None}), rel=0.05, abs=2))
        for key, ids in patients_by_group.items()
    }


def test_finds_frequent_ids_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {"walk-in": 200_000, "just frequent": 301, "rare": 239}
    repeated_id_dfs = [
        spark.range(n).select(lit(name).alias("patient_id"))
        for name, n in counts.items()
    ]
    claims = spark.range(600_000 - sum(counts.values())).select(
        col("id").cast("string")
    )
    for df in repeated_id_dfs:
        claims = df.union(claims)
    actual = rows(frequent_patients(claims.repartition(4)))
    assert actual == [
        ("just frequent", pytest.approx(301, abs=60), 600_000),
        ("walk-in", pytest.approx(200_000, abs=60), 600_000),
    ]


def test_estimates_handle_empty_tables(spark, empty_dir):
    assert rows(estimates.approx_unique_patients(spark, empty_dir)) == [
        ("all", None, None, 0, 0)
    ]
    for query in (
        estimates.frequent_patients,
        estimates.approx_charge_cap,
        screening.approx_roc_auc,
    ):
        assert rows(query(spark, empty_dir)) == []


def test_approx_auc_is_within_tolerance_for_screening_tools(spark, data_dir):
    exact = rows(run_sql(data_dir, load_sql_definition("roc_auc")))
    actual = rows(screening.approx_roc_auc(spark, data_dir))
    assert actual == [
        (*counts, pytest.approx(auc, abs=0.002)) for *counts, auc in exact
    ]


def test_approx_auc_is_within_tolerance_for_tightly_clustered_scores(spark):
    rng = random.Random(5)
    labels = [int(rng.random() < 0.02) for _ in range(30_000)]
    data = [("tool", label, 0.3 + 1e-9 * rng.gauss(label, 1)) for label in labels]
    scored = make_df(spark, "tool string, label int, risk double", data).repartition(6)
    exact = RocCurve(scored, "tool", "risk").auc(places=None).first().auc
    assert exact > 0.7
    assert approx_auc(scored, "tool", "risk").first().auc == pytest.approx(
        exact, abs=0.002
    )
