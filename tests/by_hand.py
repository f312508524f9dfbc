"""Single-node reference feature encoding and logistic regression for validating the Spark code."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

from tests.support import run_sql
from wardledger.models.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    LABEL_COLUMN,
)
from wardledger.queries.definitions import load_sql_definition


def build_reference_master(data_dir: str) -> pd.DataFrame:
    return run_sql(data_dir, load_sql_definition("build_master")).to_pandas()


def encode(df: pd.DataFrame, train_df: pd.DataFrame) -> pd.DataFrame:
    medians = train_df[list(NUMERIC_FEATURES)].astype(float).median().fillna(0)
    features = df[list(NUMERIC_FEATURES)].astype(float).fillna(medians)
    for column in CATEGORICAL_FEATURES:
        for value in sorted(train_df[column].dropna().unique())[1:]:
            features[f"{column}_{value}"] = (df[column] == value).astype(float)
    return features


def fit_logistic_regression(
    features: pd.DataFrame, labels: pd.Series
) -> tuple[Callable, pd.Series]:
    """Minimise the class-balanced, L2-regularised log loss with Newton's method.

    Return a scoring function and the coefficients of the standardised features.
    """
    mean = features.mean()
    std = features.std(ddof=0).replace(0, 1)

    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        return np.column_stack([np.ones(len(df)), (df - mean) / std])

    x = build_design_matrix(features)
    y = labels.to_numpy(dtype=float)
    weights = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    beta = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (weights * (p - y)) + penalty @ beta
        beta -= np.linalg.solve((x.T * (weights * p * (1 - p))) @ x + penalty, gradient)

    def score(df: pd.DataFrame) -> np.ndarray:
        return 1 / (1 + np.exp(-build_design_matrix(df) @ beta))

    return score, pd.Series(beta[1:], features.columns)


def compute_reference_scores(master_df: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    """Fit on all labelled master rows and return the predicted probabilities for ``df``."""
    labelled_df = master_df.dropna(subset=LABEL_COLUMN)
    score, _ = fit_logistic_regression(
        encode(labelled_df, labelled_df), labelled_df[LABEL_COLUMN]
    )
    return score(encode(df, labelled_df))


def pairwise_auc(labels: pd.Series, scores: pd.Series) -> float:
    margins = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return float(np.mean((margins > 0) + (margins == 0) / 2))
