"""Test year-end closes, backtests and calibration against single-node reference implementations."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tests import by_hand
from tests.support import (
    assert_same_rows,
    index_by_key,
    make_df,
    rows,
    run_sql,
    write_tables,
)
from wardledger.cli import main
from wardledger.jobs.closing import YearEndSnapshotStore
from wardledger.models.features import LABEL_COLUMN
from wardledger.models.isotonic import apply_isotonic, fit_isotonic
from wardledger.queries import readmission, screening
from wardledger.queries.definitions import load_sql_definition


def test_year_end_close_logs_changes_and_is_immutable(
    spark, awkward, awkward_dir, tmp_path
):
    store = YearEndSnapshotStore(spark, str(tmp_path / "books"))
    timestamp_cols = ("received_at", "posted_at")
    arrival_cols = dict(zip(("claims", "billing"), timestamp_cols, strict=True))
    years = sorted(
        {row[col].year for name, col in arrival_cols.items() for row in awkward[name]}
    )
    main(["close", awkward_dir, store.folder, "--through", str(years[0])])
    mtimes = {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")}
    store.close_years(awkward_dir)
    store.close_years(awkward_dir)
    assert store.closed_years() == years
    assert mtimes and all(
        file.stat().st_mtime_ns == mtime for file, mtime in mtimes.items()
    )

    expected, previous = [], {}
    for year in years:
        as_of_tables = {
            name: [row for row in awkward[name] if row[col].year <= year]
            for name, col in arrival_cols.items()
        }
        data_dir = write_tables(tmp_path / str(year), awkward | as_of_tables)
        snapshot = run_sql(data_dir, load_sql_definition("claim_level_master"))
        assert_same_rows(store.snapshot(year), snapshot)
        current = index_by_key(snapshot, "claim_id")
        for claim_id in previous.keys() | current.keys():
            old, new = previous.get(claim_id, {}), current.get(claim_id, {})
            change_type = "restated" if old and new else "added" if new else "removed"
            changed_cols = ",".join(
                name for name in old if name in new and old[name] != new[name]
            )
            amount_cols = ("charge_amount", "reimbursed_amt")
            deltas = [
                round((new.get(name) or 0) - (old.get(name) or 0), 2)
                for name in amount_cols
            ]
            expected += [
                (year, claim_id, change_type, changed_cols or None, *deltas)
            ] * (old != new)
        previous = current
    actual = rows(store.changes())
    assert len(actual) == len(expected) and set(actual) == set(expected)


def test_backtest_scores_each_year_with_model_fitted_on_prior_outcomes(
    spark, small_dir
):
    claims = run_sql(small_dir, load_sql_definition("clean_claims")).to_pandas()[
        ["claim_id", "row_seq"]
    ]
    stays = (
        by_hand.build_reference_master(small_dir)
        .drop_duplicates("claim_id")
        .merge(claims)
    )
    stays = stays.dropna(subset=["admission_date", "discharge_date", LABEL_COLUMN])
    actual = (
        readmission.readmission_backtest_job(spark, small_dir)
        .toPandas()
        .set_index("row_seq")
    )
    n_tested = 0
    for year, test in stays.groupby("admission_year"):
        time_since_discharge = pd.Timestamp(int(year), 1, 1) - pd.to_datetime(
            stays["discharge_date"]
        )
        train = stays[time_since_discharge.dt.days > 30]
        if train[LABEL_COLUMN].nunique() == 2:
            scored = actual.loc[test["row_seq"]]
            n_tested = n_tested + len(test)
            assert set(scored["n_train"]) == {len(train)} and set(
                scored["test_year"]
            ) == {year}
            expected = by_hand.compute_reference_scores(train, test)
            np.testing.assert_allclose(scored["probability"], expected, atol=0.005)
            auc = by_hand.pairwise_auc(scored["label"], scored["probability"])
            assert set(scored["year_auc"]) == {round(auc, 4)}
    assert n_tested == len(actual) > 0


def reference_isotonic_fit(points: list[list[int]]) -> list[float]:
    """Fit isotonic regression to [positive count, row count] points using the min-max formula."""
    positives, n = np.vstack([[0, 0], np.cumsum(points, axis=0)]).T
    fitted, start = [], 0
    while start < len(points):
        rates = (positives[start + 1 :] - positives[start]) / (
            n[start + 1 :] - n[start]
        )
        fitted += [rates.min()] * (rates.argmin() + 1)
        start = len(fitted)
    return fitted


def test_calibration_matches_reference_isotonic_fit(spark, medium_dir):
    actual = screening.score_calibration_job(spark, medium_dir).toPandas()
    valid_ids_sql = "SELECT DISTINCT screening_id FROM screenings WHERE tool NOTNULL AND risk NOTNULL"
    assert sorted(zip(actual["screening_id"])) == rows(
        run_sql(medium_dir, valid_ids_sql)
    )
    for _, tool_scores in actual.groupby("tool"):
        points = defaultdict(lambda: [0, 0])
        for risk, label in sorted(
            tool_scores[["risk", "label"]].dropna().itertuples(index=False)
        ):
            points[risk] = [points[risk][0] + label, points[risk][1] + 1]
        expected = np.interp(
            tool_scores["risk"],
            list(points),
            reference_isotonic_fit(list(points.values())),
        )
        np.testing.assert_allclose(tool_scores["calibrated"], expected, atol=1e-12)


def test_calibration_interpolates_between_knots_and_clamps_outside(spark):
    labelled = [("t", 0.2, 1), ("t", 0.4, 0), ("t", 0.8, 1)]
    scored = make_df(spark, "tool string, risk double, label int", labelled)
    knots = fit_isotonic(scored, "tool", "risk")
    inputs = [
        ("t", 0.0),
        ("t", 0.3),
        ("t", 0.6),
        ("t", 0.8),
        ("t", 1.0),
        ("unlabelled", 0.5),
    ]
    actual = apply_isotonic(
        make_df(spark, "tool string, risk double", inputs), knots, "tool", "risk"
    )
    assert [row[2] for row in rows(actual)] == [
        0.5,
        0.5,
        pytest.approx(0.75),
        1,
        1,
        None,
    ]
