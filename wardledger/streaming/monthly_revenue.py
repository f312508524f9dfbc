"""Incrementally aggregate monthly revenue per payer, handling late and resubmitted claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wardledger.functions.columns import all_not_null
from wardledger.functions.dates import month_label, parse_date
from wardledger.functions.numbers import from_cents, sum_or_zero, to_cents
from wardledger.operators.duplicates import first_row_changes
from wardledger.operators.joins import keep_matching
from wardledger.operators.ranking import deduplicate
from wardledger.schemas import BIGINT, TEXT, schema
from wardledger.sources.batch_store import BatchTable, merge_by_sum, key_pushdown_filter
from wardledger.streaming.runner import start_stream

_GROUP_KEY_SCHEMA = schema(month=TEXT, payer_type=TEXT)
_AMOUNTS_SCHEMA = schema(charged_cents=BIGINT, collected_cents=BIGINT)

CONTRIBUTIONS = BatchTable(
    "contributions",
    schema(_GROUP_KEY_SCHEMA, _AMOUNTS_SCHEMA, claim_id=TEXT, row_seq=BIGINT),
    lambda df: deduplicate(df, ["claim_id"]),
    sort_by="claim_id",
)
MONTHLY_TOTALS = BatchTable(
    "monthly_totals",
    schema(_GROUP_KEY_SCHEMA, _AMOUNTS_SCHEMA, n_claims=BIGINT),
    merge_by_sum(_GROUP_KEY_SCHEMA.names),
    compact_every=1,
)


def start_monthly_revenue(
    claims: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Add each claim's first submission to the monthly totals, retracting any it supersedes."""
    contributions = claims.select(
        "claim_id",
        "row_seq",
        month_label(parse_date("admission_date")).alias("month"),
        "payer_type",
        to_cents("charge_amount").alias("charged_cents"),
        to_cents("reimbursed_amt").alias("collected_cents"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_claims = CONTRIBUTIONS.write(CONTRIBUTIONS.merged(batch), out_dir, batch_id)
        stored_claims = CONTRIBUTIONS.unmerged(
            batch.sparkSession, out_dir, batch_id - 1
        )
        candidates = stored_claims.filter(key_pushdown_filter(new_claims, "claim_id"))
        stored_duplicates = keep_matching(
            candidates, new_claims, "claim_id", null_safe=True
        )
        deltas = (
            first_row_changes(stored_duplicates, new_claims, "claim_id")
            .filter(all_not_null(*_GROUP_KEY_SCHEMA.names))
            .groupBy(*_GROUP_KEY_SCHEMA.names)
            .agg(
                F.sum("sign").alias("n_claims"),
                *[
                    sum_or_zero(col(name) * col("sign")).alias(name)
                    for name in _AMOUNTS_SCHEMA.names
                ],
            )
        )
        MONTHLY_TOTALS.write(deltas, out_dir, batch_id)

    return start_stream(contributions, out_dir, process_batch, interval)


def read_monthly_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return claim counts, charges and collections per admission month and payer."""
    totals = MONTHLY_TOTALS.read(spark, out_dir).filter(col("n_claims") > 0)
    return totals.select(
        *_GROUP_KEY_SCHEMA.names,
        "n_claims",
        from_cents("charged_cents").alias("total_charged"),
        from_cents("collected_cents").alias("total_collected"),
    )
