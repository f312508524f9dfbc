import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from tests import by_hand
from tests.support import make_df, rows, run_sql
from wardledger.models.evaluation import RocCurve, classification_metrics
from wardledger.models.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    LABEL_COLUMN,
)
from wardledger.queries import readmission
from wardledger.queries.definitions import load_sql_definition


def test_features_are_imputed_and_encoded(spark, awkward_dir):
    labelled = by_hand.build_reference_master(awkward_dir).dropna(subset=LABEL_COLUMN)
    encoded = by_hand.encode(labelled, labelled).to_numpy()
    expected = [
        (
            claim_id,
            label,
            *x[: len(NUMERIC_FEATURES)],
            "".join(f"{bit:.0f}" for bit in x[len(NUMERIC_FEATURES) :]),
        )
        for claim_id, label, x in zip(
            labelled["claim_id"], labelled[LABEL_COLUMN], encoded, strict=True
        )
    ]
    assert Counter(
        rows(readmission.readmission_features(spark, awkward_dir))
    ) == Counter(expected)


def test_scaler_is_fitted_on_labelled_claims_only(spark, awkward_dir):
    claims = (
        run_sql(awkward_dir, load_sql_definition("clean_claims"))
        .to_pandas()
        .set_index("row_seq")
    )
    actual = (
        readmission.standard_scale(spark, awkward_dir).toPandas().set_index("row_seq")
    )
    claims = claims.loc[actual.index]
    assert actual.pop("is_train").equals(claims[LABEL_COLUMN].notna())
    training = claims.dropna(subset=LABEL_COLUMN)[actual.columns]
    expected = (claims[actual.columns] - training.mean()) / training.std(ddof=0)
    np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_balanced_weights_give_each_class_equal_total_weight(spark, awkward_dir):
    class_counts = (
        by_hand.build_reference_master(awkward_dir)[LABEL_COLUMN]
        .value_counts()
        .sort_index()
    )
    n = class_counts.sum()
    expected = [
        (label, count, count / n, n / (2 * count))
        for label, count in class_counts.items()
    ]
    assert rows(readmission.balanced_weights(spark, awkward_dir)) == expected


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_logistic_regression_converges_to_optimum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    labelled = by_hand.build_reference_master(data_dir).dropna(subset=LABEL_COLUMN)
    scored = readmission.readmit_logistic(spark, data_dir).toPandas()
    scored = scored.merge(labelled.drop_duplicates("claim_id"), on="claim_id")
    assert len(scored) == len(labelled)
    assert sum(scored["split"] == "test") == math.ceil(len(labelled) / 5)

    features = by_hand.encode(scored, labelled)
    is_train = scored["split"] == "train"
    predict_proba, _ = by_hand.fit_logistic_regression(
        features[is_train], scored["label"][is_train]
    )
    np.testing.assert_allclose(
        scored["probability"], predict_proba(features), atol=0.002
    )
    assert (scored["prediction"] == (scored["probability"] > 0.5)).all()


def test_unlabelled_claims_are_scored_exactly_once(spark, awkward_dir):
    master = by_hand.build_reference_master(awkward_dir)
    unlabelled = master[master[LABEL_COLUMN].isna()].drop_duplicates("claim_id")
    scored = readmission.score_unlabelled_claims(spark, awkward_dir).toPandas()
    merged = scored.merge(
        unlabelled, on=["claim_id", "patient_id"], validate="one_to_one"
    )
    assert len(merged) == len(scored) == len(unlabelled)
    expected = by_hand.compute_reference_scores(master, merged)
    np.testing.assert_allclose(merged["probability"], expected, atol=0.002)


def test_random_forest_auc_is_stable_across_folds(spark, medium_dir):
    folds = readmission.cross_validate_auc(spark, medium_dir).toPandas()
    labels = by_hand.build_reference_master(medium_dir)[LABEL_COLUMN].dropna()
    assert (folds["n_rows"].sum(), folds["n_positive"].sum()) == (
        len(labels),
        labels.sum(),
    )
    assert np.ptp(folds["n_rows"]) <= 1 and np.ptp(folds["n_positive"]) <= 1
    assert 0.64 < folds["auc_mean"][0] < 0.80 and folds["auc_std"][0] < 0.04


def make_synthetic_master(spark, n_rows, n_departments):
    """Build a synthetic master table in which readmission probability increases with age."""
    columns = {
        name: pmod(F.hash("id", lit(name)), 100) for name in (*NUMERIC_FEATURES, "luck")
    }
    columns |= {name: (col("id") % 3).cast("string") for name in CATEGORICAL_FEATURES}
    columns |= {"claim_id": F.hex("id"), "department": F.hex(col("id") % n_departments)}
    return (
        spark.range(n_rows)
        .withColumns(columns)
        .withColumn(LABEL_COLUMN, expr("int(age > luck)"))
    )


def test_roc_curve_and_auc_match_known_values(spark):
    data = [
        ("t", 0, 0.1),
        ("t", 0, 0.4),
        ("t", 1, 0.4),
        ("t", 1, 0.8),
        ("one class", 1, 0.3),
    ]
    roc = RocCurve(
        make_df(spark, "tool string, label int, risk double", data), "tool", "risk"
    )
    assert rows(roc.auc()) == [("one class", 1, 0, None), ("t", 2, 2, 0.875)]
    assert rows(roc.curve(stride=1), "position", "threshold", "fpr", "tpr") == [
        (0, None, 0, 0),
        (1, 0.8, 0, 0.5),
        (2, 0.4, 0.5, 1),
        (3, 0.1, 1, 1),
    ]


def test_classification_metrics_match_known_confusion_matrices(spark):
    confusion_counts = {"eager": (2298, 963, 217, 138), "silent": (3261, 0, 355, 0)}
    outcomes = [(0, 0.5), (0, 0.51), (1, 0.5), (1, 0.51)]
    data = [
        (tool, *outcome)
        for tool, counts in confusion_counts.items()
        for outcome, count in zip(outcomes, counts, strict=True)
        for _ in range(count)
    ]
    scored = make_df(spark, "tool string, label int, risk double", data)
    assert rows(classification_metrics(scored, "tool", "risk")) == [
        ("eager", *confusion_counts["eager"], 0.1253, 0.3887, 0.1896, 0.6737),
        ("silent", *confusion_counts["silent"], 0, 0, 0, 0.9018),
    ]
