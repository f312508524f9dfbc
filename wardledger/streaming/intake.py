"""Ingest streaming claims: deduplicate to the first submission and flag orphan claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from wardledger import schemas
from wardledger.operators.joins import flag_matching
from wardledger.plans.cleaning import PatientCleaning
from wardledger.sources.batch_store import BatchTable, merge_keep_first_with_count
from wardledger.sources.scratch import materialize
from wardledger.streaming.runner import start_stream

ACCEPTED, ORPHAN = "accepted", "orphan"

SUBMISSIONS = BatchTable(
    "first_submissions",
    schemas.schema(schemas.CLAIMS, status=schemas.TEXT, n_submissions=schemas.BIGINT),
    merge_keep_first_with_count("claim_id", "n_submissions"),
    partition_by=("status",),
)


def start_claim_intake(
    claims: DataFrame, patients: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Keep the submission with the lowest ``row_seq`` per claim ID, regardless of arrival order."""
    patient_ids = materialize(PatientCleaning(patients).ids, "patient-ids")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        flagged = flag_matching(batch, patient_ids, "patient_id", "has_patient")
        status = when(col("has_patient"), ACCEPTED).otherwise(ORPHAN)
        submissions = flagged.withColumns({"status": status, "n_submissions": lit(1)})
        SUBMISSIONS.write(SUBMISSIONS.merged(submissions), out_dir, batch_id)

    return start_stream(claims, out_dir, process_batch, interval)


def read_submissions(
    spark: SparkSession, out_dir: str, status: str | None = None
) -> DataFrame:
    """Return each claim's first submission with all columns, optionally filtered by ``status``."""
    submissions = SUBMISSIONS.read(spark, out_dir)
    return submissions.filter(col("status") == status) if status else submissions
