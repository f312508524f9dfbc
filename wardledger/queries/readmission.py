"""Features, splits and trained models for 30-day readmission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from wardledger.jobs.backtest import run_backtest
from wardledger.jobs.scoring import score_unlabelled, train_and_save
from wardledger.models import classifiers, drift, features, selection
from wardledger.models.examples import FOLDS, prepare_examples
from wardledger.models.features import MODEL_COLUMNS, LABEL_COLUMN
from wardledger.operators import moments, sampling
from wardledger.plans.cleaning import AMOUNT_COLUMNS
from wardledger.queries.inputs import load_claims, load_master
from wardledger.sources.scratch import create_scratch_folder
from wardledger.sources.tables import read_raw

_NUMERIC_CLAIM_COLUMNS = ("length_of_stay", *AMOUNT_COLUMNS)


def readmission_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model features for every labelled master row."""
    return features.build_feature_table(load_master(spark, data_dir, MODEL_COLUMNS))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled raw claims 80/20, with exact stratification by label."""
    labels_df = _load_labels(spark, data_dir)
    return labels_df.select("*", sampling.stratified_split(labels_df, "label"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled raw claims to five folds, stratified by label."""
    labels_df = _load_labels(spark, data_dir)
    return labels_df.select(
        "*", sampling.stratified_folds(labels_df, "label", folds=FOLDS)
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the clean claims' numeric columns using statistics from the labelled claims."""
    claims = load_claims(
        spark, data_dir, ["row_seq", LABEL_COLUMN, *_NUMERIC_CLAIM_COLUMNS]
    )
    df = claims.select(
        "row_seq", isnotnull(LABEL_COLUMN).alias("is_train"), *_NUMERIC_CLAIM_COLUMNS
    )
    return moments.standard_scale(
        df, _NUMERIC_CLAIM_COLUMNS, training=df.filter("is_train")
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution and balanced class weights for the master table."""
    return features.compute_class_weights(
        load_master(spark, data_dir, [LABEL_COLUMN]), LABEL_COLUMN
    )


def readmit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the training split and score every labelled row."""
    return _fit_and_score(spark, data_dir, classifiers.train_logistic)


def readmit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training split and score every labelled row."""
    return _fit_and_score(spark, data_dir, classifiers.train_random_forest)


def readmit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the training split and score every labelled row."""
    return _fit_and_score(spark, data_dir, classifiers.train_gradient_boosting)


def cross_validate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's AUC on each of five stratified folds."""
    examples = prepare_examples(load_master(spark, data_dir, MODEL_COLUMNS), folds=True)
    return selection.cross_validate(examples, classifiers.train_random_forest)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most important features for each of the three models."""
    examples = prepare_examples(load_master(spark, data_dir, MODEL_COLUMNS), split=True)
    return selection.leading_features(selection.fit_all(examples.train))


def score_unlabelled_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a logistic regression, then reload it to score the unlabelled claims."""
    master = load_master(spark, data_dir, ["patient_id", *MODEL_COLUMNS])
    model_dir = create_scratch_folder(spark, "model")
    train_and_save(master, model_dir)
    return score_unlabelled(master, model_dir, create_scratch_folder(spark, "scores"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-on-year drift for each model feature."""
    return drift.feature_drift(
        load_master(spark, data_dir, ["admission_year", *MODEL_COLUMNS])
    )


def readmission_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each year's admissions with a model trained on data available when that year began."""
    columns = ["row_seq", "admission_year", "discharge_date", *MODEL_COLUMNS]
    return run_backtest(
        load_claims(spark, data_dir, columns), create_scratch_folder(spark, "backtest")
    )


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    claims = read_raw(spark, data_dir, "claims").filter(isnotnull(LABEL_COLUMN))
    return claims.select("row_seq", col(LABEL_COLUMN).alias("label"))


def _fit_and_score(
    spark: SparkSession, data_dir: str, trainer: classifiers.Trainer
) -> DataFrame:
    examples = prepare_examples(load_master(spark, data_dir, MODEL_COLUMNS), split=True)
    return trainer(examples.train).score(examples.rows)
