"""Score each incoming claim's readmission risk with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardledger.models.storage import SavedModel, load_model
from wardledger.plans.cleaning import PatientCleaning, prepare_submissions
from wardledger.plans.repairs import CleaningRules, repair_amounts
from wardledger.schemas import BIGINT, DOUBLE, INT, TEXT, schema
from wardledger.sources.batch_store import BatchTable
from wardledger.sources.scratch import materialize
from wardledger.streaming.runner import start_stream

SCORES = BatchTable(
    "scores", schema(row_seq=BIGINT, claim_id=TEXT, probability=DOUBLE, prediction=INT)
)


def score_submissions(
    claims: DataFrame,
    patient_attributes: DataFrame,
    saved_model: SavedModel,
    rules: CleaningRules,
) -> DataFrame:
    """Clean and score the raw claim rows that have a patient in ``patient_attributes``."""
    matched_claims = prepare_submissions(claims, patient_attributes, rules).filter(
        "has_patient"
    )
    return saved_model.model.score(
        repair_amounts(matched_claims, saved_model.charge_cap)
    ).select(*SCORES.schema.names)


def start_scoring(
    claims: DataFrame,
    patients: DataFrame,
    model_dir: str,
    out_dir: str,
    interval: str | None = None,
    rules: CleaningRules = CleaningRules(),
) -> StreamingQuery:
    """Append a score for every incoming row, including resubmissions, to the ``scores`` table."""
    saved_model = load_model(claims.sparkSession, model_dir)
    patient_attributes = materialize(
        PatientCleaning(patients, rules).attributes, "patient-attributes"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        SCORES.write(
            score_submissions(batch, patient_attributes, saved_model, rules),
            out_dir,
            batch_id,
        )

    return start_stream(claims, out_dir, process_batch, interval)


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    return SCORES.read(spark, out_dir)
