"""Build a test population by sampling patients with replacement, weighted by chronic illness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, greatest, isnotnull

from wardledger.functions.chance import DEFAULT_SEED
from wardledger.operators.reshape import union_all
from wardledger.operators.sampling import weighted_sample
from wardledger.schemas import BIGINT, TEXT, schema
from wardledger.sources.scratch import materialize
from wardledger.sources.tables import read_table, write_table

SAMPLE_SCHEMA = schema(draw=BIGINT, patient_id=TEXT)

# Added to a patient's base weight of 1 for each registration with diabetes or hypertension.
CHRONIC_WEIGHT = 3


def compute_patient_weights(patients: DataFrame) -> DataFrame:
    chronic_count = count_if(greatest("has_diabetes", "has_hypertension") == 1)
    by_patient = patients.filter(isnotnull("patient_id")).groupBy("patient_id")
    return by_patient.agg((chronic_count * CHRONIC_WEIGHT + 1).alias("weight"))


def sample_patients(
    patients: DataFrame, n_draws: int, out_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write one row per draw to ``<out_dir>/sample``; return weight and draw count per patient."""
    weights = materialize(compute_patient_weights(patients), "weights")
    sample = weighted_sample(weights, "patient_id", "weight", n_draws, seed)
    path = write_table(sample, out_dir, "sample")
    combined = union_all(
        [weights, read_table(patients.sparkSession, path, SAMPLE_SCHEMA)]
    )
    return combined.groupBy("patient_id").agg(
        F.max("weight").alias("weight"), count("draw").alias("n_draws")
    )
