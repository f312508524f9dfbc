"""Monitor incoming claims for data quality issues and changes in the denial rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnull
from pyspark.sql.streaming import StreamingQuery

from wardledger.functions.columns import all_not_null, alias_columns
from wardledger.functions.dates import parse_date
from wardledger.operators.joins import flag_matching
from wardledger.schemas import BIGINT, DATE, DOUBLE, TEXT, schema
from wardledger.sources.batch_store import BatchTable, merge_by_sum, merge_keep_latest
from wardledger.sources.scratch import materialize
from wardledger.streaming.runner import start_stream, require_arrival_time

DAILY_FAULTS = BatchTable(
    "daily_faults",
    schema(
        received_day=DATE,
        n_rows=BIGINT,
        n_unknown_patient=BIGINT,
        n_bad_date=BIGINT,
        n_inverted=BIGINT,
        n_null_diagnosis=BIGINT,
        n_overpaid=BIGINT,
    ),
    merge_by_sum(["received_day"]),
)
DENIAL_RATES = BatchTable(
    "denial_rates",
    schema(
        window_start=DATE,
        payer_type=TEXT,
        n_claims=BIGINT,
        n_denied=BIGINT,
        denial_rate=DOUBLE,
    ),
    merge_keep_latest(["window_start", "payer_type"]),
)

# Spark aligns windows to the Unix epoch (1970-01-01), which was a Thursday.
_MONDAY_WINDOW_OFFSET = "4 days"


def start_quality_monitor(
    claims: DataFrame, patients: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Count rows and data quality failures per arrival day; a row can fail several checks."""
    patient_ids = materialize(patients.select("patient_id").distinct(), "patient-ids")
    length_of_stay = datediff(
        parse_date("discharge_date"), parse_date("admission_date")
    )
    quality_inputs = require_arrival_time(claims).select(
        col("received_at").cast("date").alias("received_day"),
        "patient_id",
        length_of_stay.alias("stay"),
        isnull("icd10_primary").alias("undiagnosed"),
        (col("reimbursed_amt") > col("charge_amount")).alias("overpaid"),
    )
    count_exprs = {
        "n_rows": count("*"),
        "n_unknown_patient": count_if(~col("has_patient")),
        "n_bad_date": count_if(isnull("stay")),
        "n_inverted": count_if(col("stay") < 0),
        "n_null_diagnosis": count_if("undiagnosed"),
        "n_overpaid": count_if("overpaid"),
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        grouped_by_day = flag_matching(
            batch, patient_ids, "patient_id", "has_patient"
        ).groupBy("received_day")
        DAILY_FAULTS.write(
            grouped_by_day.agg(*alias_columns(count_exprs)), out_dir, batch_id
        )

    return start_stream(quality_inputs, out_dir, process_batch, interval)


def read_daily_faults(spark: SparkSession, out_dir: str) -> DataFrame:
    return DAILY_FAULTS.read(spark, out_dir)


def start_denial_monitor(
    claims: DataFrame, out_dir: str, interval: str | None = None, weeks: int = 4
) -> StreamingQuery:
    """Track each payer's denial rate over sliding windows of ``weeks`` that start every Monday.

    The state is one row per week and payer, so it stays small without a watermark.
    """
    window = F.window(
        "received_at", f"{7 * weeks} days", "7 days", _MONDAY_WINDOW_OFFSET
    )
    rates = (
        require_arrival_time(claims)
        .filter(all_not_null("payer_type", "claim_denied"))
        .groupBy(window, "payer_type")
        .agg(count("*").alias("n_claims"), F.sum("claim_denied").alias("n_denied"))
        .withColumn("window_start", col("window.start").cast("date"))
        .withColumn("denial_rate", col("n_denied") / col("n_claims"))
    )

    def process_batch(updated_windows: DataFrame, batch_id: int) -> None:
        DENIAL_RATES.write(updated_windows, out_dir, batch_id)

    return start_stream(rates, out_dir, process_batch, interval)


def read_denial_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    return DENIAL_RATES.read(spark, out_dir)
