"""Queries that evaluate how well the bedside screening tools predict readmission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardledger.jobs.calibration import run_calibration
from wardledger.models import evaluation
from wardledger.sources.scratch import create_scratch_folder
from wardledger.sources.tables import read_raw


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tool's confusion counts, precision, recall, F1 and accuracy."""
    return evaluation.classification_metrics(
        _load_labelled_screenings(spark, data_dir), "tool", "risk"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tool's confusion matrix as four rows, including zero counts."""
    return evaluation.confusion_matrix(classification_metrics(spark, data_dir), "tool")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tool's exact area under the ROC curve."""
    return evaluation.RocCurve(
        _load_labelled_screenings(spark, data_dir), "tool", "risk"
    ).auc()


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tenth point of each tool's ROC curve."""
    return evaluation.RocCurve(
        _load_labelled_screenings(spark, data_dir), "tool", "risk"
    ).curve()


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the risk threshold that maximises F1 for each tool."""
    return evaluation.RocCurve(
        _load_labelled_screenings(spark, data_dir), "tool", "risk"
    ).best_thresholds()


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast approximation of each tool's AUC."""
    return evaluation.approx_auc(
        _load_labelled_screenings(spark, data_dir), "tool", "risk"
    )


def risk_decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tool's calibration and captured readmissions by risk decile."""
    return evaluation.decile_gains(
        _load_labelled_screenings(spark, data_dir), "tool", "risk", "screening_id"
    )


def score_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each screening's score to a readmission probability, calibrated per tool."""
    screenings, claims = (
        read_raw(spark, data_dir, name) for name in ("screenings", "claims")
    )
    return run_calibration(
        screenings, claims, create_scratch_folder(spark, "calibration")
    )


def _load_labelled_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    screenings, claims = (
        read_raw(spark, data_dir, name) for name in ("screenings", "claims")
    )
    return evaluation.label_screenings(screenings, claims)
