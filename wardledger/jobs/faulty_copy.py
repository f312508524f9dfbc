"""Write a shuffled copy of the raw tables with injected faults, to test cleaning at full scale."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardledger import schemas
from wardledger.concurrency import map_concurrently
from wardledger.functions.chance import DEFAULT_SEED, RowRandom
from wardledger.operators import faults
from wardledger.operators.sampling import shuffle_rows
from wardledger.sources.scratch import releasing_scratch
from wardledger.sources.tables import read_raw, write_table

# Sentinel values outside the valid age range.
INVALID_AGES = (-1, 0, 150, 999)
STAY_DATE_COLUMNS = ("admission_date", "discharge_date")


@dataclass(frozen=True)
class FaultPlan:
    """The number or fraction of rows affected by each fault type."""

    blank_bmi_rate: float = 0.05
    blank_state_rate: float = 0.02
    bad_ages: int = 10
    duplicate_patients: int = 40
    blank_diagnosis_rate: float = 0.03
    blank_stay_rate: float = 0.04
    inflated_charges: int = 30
    inflation_factor: float = 8.0
    inverted_dates: int = 15
    duplicate_claims: int = 80
    seed: int = DEFAULT_SEED

    @property
    def dice(self) -> RowRandom:
        return RowRandom(seed=self.seed)


def inject_patient_faults(patients: DataFrame, plan: FaultPlan) -> DataFrame:
    rng = plan.dice
    return (
        patients.transform(faults.inject_nulls, "bmi", plan.blank_bmi_rate, rng)
        .transform(faults.inject_nulls, "state", plan.blank_state_rate, rng)
        .transform(faults.inject_sentinels, "age", plan.bad_ages, INVALID_AGES, rng)
        .transform(_duplicate_and_shuffle, plan.duplicate_patients, rng)
    )


def inject_claim_faults(claims: DataFrame, plan: FaultPlan) -> DataFrame:
    rng = plan.dice
    outlier_args = (plan.inflated_charges, plan.inflation_factor)
    return (
        claims.transform(
            faults.inject_nulls, "icd10_primary", plan.blank_diagnosis_rate, rng
        )
        .transform(faults.inject_nulls, "length_of_stay", plan.blank_stay_rate, rng)
        .transform(faults.inject_outliers, "charge_amount", *outlier_args, rng)
        .transform(
            faults.inject_inverted_dates,
            *STAY_DATE_COLUMNS,
            plan.inverted_dates,
            dice=rng,
        )
        .transform(_duplicate_and_shuffle, plan.duplicate_claims, rng)
    )


@releasing_scratch()
def run_faulty_copy(
    spark: SparkSession, raw_dir: str, out_dir: str, plan: FaultPlan = FaultPlan()
) -> None:
    """Write raw ``patients`` and ``claims`` with the plan's faults, and ``billing`` unchanged."""
    tables = {
        "patients": inject_patient_faults(read_raw(spark, raw_dir, "patients"), plan),
        "claims": inject_claim_faults(read_raw(spark, raw_dir, "claims"), plan),
        "billing": read_raw(spark, raw_dir, "billing"),
    }
    map_concurrently(
        spark, lambda name: write_faulty(tables[name], out_dir, name), tables
    )


def write_faulty(rows: DataFrame, out_dir: str, table: str) -> None:
    """Write the rows in the raw table's schema, dropping the fault flag columns."""
    write_table(rows.select(*schemas.RAW_TABLES[table].names), out_dir, table)


def _duplicate_and_shuffle(rows: DataFrame, copies: int, dice: RowRandom) -> DataFrame:
    with_duplicates = faults.inject_duplicates(rows, copies, dice, flag="is_copy")
    shuffled = shuffle_rows(
        with_duplicates, RowRandom((*dice.ids, "is_copy"), dice.seed)
    )
    return shuffled.withColumn("row_seq", col("position"))
