"""Maintain the cleaned patient registry, and hold each claim until its patient is registered.

Any registration can change the medians used to impute other patients' missing values, so each batch
writes a full registry snapshot. Claims are written incrementally, on arrival or status change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from wardledger import schemas
from wardledger.operators.joins import (
    flag_matching,
    keep_matching,
    deduplicate_hot_keys,
)
from wardledger.operators.reshape import empty_table, union_named_tables, union_all
from wardledger.operators.sieve import keep_few_matching
from wardledger.plans.cleaning import PatientCleaning
from wardledger.schemas import BIGINT, DATE, INT, TEXT, schema
from wardledger.sources.batch_store import (
    BatchTable,
    merge_keep_first_with_count,
    deduplicate_range_partitioned,
    key_pushdown_filter,
)
from wardledger.sources.folders import child
from wardledger.sources.journal import Journal
from wardledger.sources.scratch import materialize
from wardledger.sources.tables import read_table, write_table
from wardledger.streaming.runner import start_stream

RELEASED, HELD = "released", "held"

REGISTRATIONS = BatchTable(
    "registrations",
    schema(schemas.PATIENTS, n_registrations=BIGINT),
    merge_keep_first_with_count("mrn", "n_registrations"),
)
REGISTRY_SCHEMA = schema(
    [field for field in schemas.PATIENTS if field.name != "registration_date"],
    registration_date=DATE,
    is_high_risk=INT,
    bmi_category=TEXT,
    age_group=TEXT,
    n_registrations=BIGINT,
)
CLAIMS = BatchTable(
    "claims",
    schema(schemas.CLAIMS, status=TEXT),
    retract_by="claim_id",
    partition_by=("status",),
    sort_by="claim_id",
)


def start_patient_registry(
    patients: DataFrame, claims: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Update the registry with incoming patients and mark claims as released or held."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        is_claim = col("side") == "claim"
        registrations = batch.filter(~is_claim).withColumn("n_registrations", lit(1))
        REGISTRATIONS.write(REGISTRATIONS.merged(registrations), out_dir, batch_id)
        cleaning = PatientCleaning(
            REGISTRATIONS.read(spark, out_dir, batch_id), reused=True
        )
        write_table(cleaning.clean, child(out_dir, "registry"), f"{batch_id:08d}")
        _classify_claims(
            batch.filter(is_claim).select(*schemas.CLAIMS.names), out_dir, batch_id
        )

    combined = union_named_tables({"patient": patients, "claim": claims}, "side")
    return start_stream(combined, out_dir, process_batch, interval)


def read_registry(
    spark: SparkSession, out_dir: str, batch: int | None = None
) -> DataFrame:
    """Return the cleaned patients with ``n_registrations`` as of ``batch`` (default: latest)."""
    batch = Journal(spark, out_dir).count() - 1 if batch is None else batch
    if batch < 0:
        return empty_table(spark, REGISTRY_SCHEMA)
    return read_table(
        spark, child(out_dir, "registry", f"{batch:08d}"), REGISTRY_SCHEMA
    )


def read_claims(spark: SparkSession, out_dir: str, status: str) -> DataFrame:
    """Return first submissions in ``status`` (``RELEASED`` or ``HELD``), with all claim columns."""
    return CLAIMS.read(spark, out_dir).filter(col("status") == status).drop("status")


def read_registry_with_claims(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the registry with each patient's released claim count as ``n_released``.

    The count is assigned to the first registration of each patient ID; later ones get 0.
    """
    latest_batch_id = Journal(spark, out_dir).count() - 1
    registry = read_registry(spark, out_dir, latest_batch_id)
    released = CLAIMS.read(spark, out_dir, latest_batch_id).filter(
        col("status") == RELEASED
    )
    combined = union_all([registry, released.select("patient_id", "status")])
    counts = combined.groupBy("patient_id").agg(
        F.min("row_seq").alias("row_seq"), count("status").alias("n_released")
    )
    return registry.join(counts.drop("patient_id"), "row_seq", "left").fillna(
        0, "n_released"
    )


def _classify_claims(new_claims: DataFrame, out_dir: str, batch_id: int) -> None:
    """Deduplicate the claims affected by this batch and upsert them as released or held.

    This covers incoming claims, stored claims with the same claim ID, and stored claims whose
    patient was added to or removed from the registry.
    """
    spark = new_claims.sparkSession
    previous_patient_ids, current_patient_ids = (
        read_registry(spark, out_dir, snapshot_id)
        .select("patient_id")
        .dropna()
        .distinct()
        for snapshot_id in (batch_id - 1, batch_id)
    )
    changed_patient_ids = (
        previous_patient_ids.union(current_patient_ids)
        .groupBy("patient_id")
        .count()
        .filter("count = 1")
    )
    stored_claims = CLAIMS.read(spark, out_dir, batch_id - 1).drop("status")
    candidates = stored_claims.filter(key_pushdown_filter(new_claims, "claim_id"))
    stored_duplicates = keep_few_matching(
        candidates, new_claims, "claim_id", null_safe=True
    )
    changed_patient_claims = keep_matching(
        stored_claims, changed_patient_ids, "patient_id"
    )
    affected_claims = materialize(
        stored_duplicates.unionByName(changed_patient_claims), "revised"
    )
    CLAIMS.retract(affected_claims.select("claim_id").distinct(), out_dir, batch_id)

    unclassified = deduplicate_hot_keys(new_claims, ["claim_id"]).unionByName(
        affected_claims
    )
    flagged = flag_matching(
        unclassified, current_patient_ids, "patient_id", "has_patient"
    )
    status = when(col("has_patient"), RELEASED).otherwise(HELD)
    classified = deduplicate_range_partitioned(flagged, "claim_id").withColumn(
        "status", status
    )
    CLAIMS.write(classified, out_dir, batch_id, in_ranges=True)
