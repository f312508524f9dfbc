"""Per-patient summaries, readmissions and care episodes.

Claims can be heavily skewed towards a catch-all patient id. They are pre-aggregated to one row per
patient and day before any window runs, so each window partition is bounded by the number of days.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    desc,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from wardledger.functions.columns import all_not_null, explode_rows
from wardledger.functions.numbers import from_cents, sum_or_zero, to_cents
from wardledger.operators.joins import hot_values, lookup_join
from wardledger.sources.scratch import materialize

READMISSION_WINDOW_DAYS = 30
SUMMED_ROWS_PER_TASK = 300_000


def patient_summary(patients: DataFrame, claims: DataFrame) -> DataFrame:
    """Summarize admissions, days in hospital, revenue and readmissions for every patient.

    Nearly every claim forms its own group, so rows are repartitioned by patient into bounded
    partitions before aggregation. Only claims with hot patient ids are pre-aggregated map-side.
    """
    patients = materialize(patients.select("patient_id", "is_high_risk"), "risk-flags")
    stays = claims.select(
        "patient_id",
        "department",
        lit(None).cast("int").alias("is_high_risk"),
        lit(1).alias("claims"),
        col("readmit_30day").alias("readmits"),
        col("length_of_stay").alias("days"),
        to_cents("charge_amount").alias("charged"),
        to_cents("revenue_gap").alias("gap"),
        col("admission_date").alias("first_admission"),
        col("admission_date").alias("last_admission"),
    )
    id_hash = xxhash64("patient_id")
    if hot_hashes := hot_values(stays, id_hash):
        is_hot = id_hash.isin(hot_hashes)
        stays = stays.filter(~is_hot).unionByName(
            _aggregate_by_department(stays.filter(is_hot))
        )
    # Union in the patients before grouping to avoid a second aggregation and an outer join.
    combined = stays.unionByName(patients, allowMissingColumns=True)
    num_partitions = math.ceil(combined.count() / SUMMED_ROWS_PER_TASK)
    parallelism = claims.sparkSession.sparkContext.defaultParallelism
    by_department = _aggregate_by_department(
        combined.repartition(max(num_partitions, parallelism), "patient_id")
    )
    return by_department.groupBy("patient_id").agg(
        F.max("is_high_risk").alias("is_high_risk"),
        sum_or_zero("claims").alias("n_claims"),
        sum_or_zero("readmits").alias("n_readmits"),
        count("department").alias("n_departments"),
        sum_or_zero("days").alias("total_stay_days"),
        from_cents(sum_or_zero("charged")).alias("total_charged"),
        from_cents(sum_or_zero("gap")).alias("total_gap"),
        F.min("first_admission").alias("first_admission"),
        F.max("last_admission").alias("last_admission"),
    )


def _aggregate_by_department(stays: DataFrame) -> DataFrame:
    return stays.groupBy("patient_id", "department").agg(
        *[
            F.sum(name).alias(name)
            for name in ("claims", "readmits", "days", "charged", "gap")
        ],
        *[F.max(name).alias(name) for name in ("is_high_risk", "last_admission")],
        F.min("first_admission").alias("first_admission"),
    )


def observed_readmissions(
    claims: DataFrame, days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Match each discharge to the patient's next admission and check the readmission label.

    Only admissions after the discharge date count, which excludes transfers and overlapping stays.
    """
    events = [(col("admission_date"), True), (col("discharge_date"), False)]
    daily_events = (
        claims.select("patient_id", explode_rows(["day", "is_admission"], events))
        .filter(isnotnull("day"))
        .groupBy("patient_id", "day")
        .agg(
            bool_or("is_admission").alias("admitted"),
            bool_or(~col("is_admission")).alias("discharged"),
        )
    )
    later_days_window = (
        Window.partitionBy("patient_id")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_admission = F.min(when(col("admitted"), col("day"))).over(later_days_window)
    readmissions = (
        daily_events.withColumn("next_admission", next_admission)
        .filter(col("discharged") & isnotnull("next_admission"))
        .select("patient_id", col("day").alias("discharge_date"), "next_admission")
    )

    claim_cols = ["row_seq", "patient_id", "discharge_date", "readmit_30day"]
    discharges = claims.filter(isnotnull("discharge_date")).select(*claim_cols)
    days_to_next = datediff("next_admission", "discharge_date")
    observed = when(days_to_next <= days, 1).otherwise(0)
    return lookup_join(
        discharges, readmissions, ["patient_id", "discharge_date"]
    ).select(
        *claim_cols,
        "next_admission",
        days_to_next.alias("days_to_next"),
        observed.alias("observed"),
        (observed == col("readmit_30day")).alias("agrees"),
    )


def care_episodes(claims: DataFrame, days: int = READMISSION_WINDOW_DAYS) -> DataFrame:
    """Sessionize each patient's stays into care episodes.

    A new episode starts when an admission is more than ``days`` after the latest prior discharge.
    """
    admissions = (
        claims.filter(all_not_null("admission_date", "discharge_date"))
        .groupBy("patient_id", "admission_date")
        .agg(
            F.max("discharge_date").alias("discharge_date"),
            count("*").alias("claims"),
            F.sum(to_cents("charge_amount")).alias("charged"),
            F.sum(to_cents("reimbursed_amt")).alias("collected"),
        )
    )
    patient_window = Window.partitionBy("patient_id").orderBy("admission_date")
    prior_stays_window = patient_window.rowsBetween(Window.unboundedPreceding, -1)
    gap_days = datediff(
        "admission_date", F.max("discharge_date").over(prior_stays_window)
    )
    return (
        admissions.withColumn("opens", when(gap_days <= days, 0).otherwise(1))
        .withColumn("episode_no", F.sum("opens").over(patient_window).cast("int"))
        .groupBy("patient_id", "episode_no")
        .agg(
            F.min("admission_date").alias("start_date"),
            F.max("discharge_date").alias("end_date"),
            F.sum("claims").alias("n_claims"),
            from_cents(sum_or_zero("charged")).alias("total_charged"),
            from_cents(sum_or_zero("collected")).alias("total_collected"),
        )
    )
