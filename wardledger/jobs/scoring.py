"""Train a model on all labelled claims, and score the unlabelled ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from wardledger.models.classifiers import Trainer, train_logistic
from wardledger.models.examples import prepare_examples
from wardledger.models.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    LABEL_COLUMN,
)
from wardledger.models.storage import SavedModel, load_model, save_model
from wardledger.schemas import DOUBLE, INT, TEXT, schema
from wardledger.sources.scratch import releasing_scratch
from wardledger.sources.tables import read_table, write_table

SCORES_SCHEMA = schema(
    claim_id=TEXT, patient_id=TEXT, probability=DOUBLE, prediction=INT
)


@releasing_scratch()
def train_and_save(
    master: DataFrame, model_dir: str, trainer: Trainer = train_logistic
) -> None:
    """Fit on all labelled master rows and save the model for later scoring.

    The charge cap is saved with the model. It equals the maximum charge in the master table,
    because the cap is a quantile and so never exceeds the maximum raw charge.
    """
    charge_cap = master.agg(F.max("charge_amount")).first()[0]
    model = trainer(prepare_examples(master))
    save_model(master.sparkSession, SavedModel(model, charge_cap), model_dir)


def score_unlabelled(master: DataFrame, model_dir: str, out_dir: str) -> DataFrame:
    """Write ``<out_dir>/scores``, one row per unlabelled claim, and return that table."""
    spark = master.sparkSession
    unlabelled = master.filter(isnull(LABEL_COLUMN))
    claims = unlabelled.select(
        "claim_id", "patient_id", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
    ).distinct()
    scores = (
        load_model(spark, model_dir).model.score(claims).select(*SCORES_SCHEMA.names)
    )
    return read_table(spark, write_table(scores, out_dir, "scores"), SCORES_SCHEMA)
