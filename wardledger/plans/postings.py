"""Select the current billing posting for each claim."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc_nulls_last, isnotnull

from wardledger.operators.ranking import deduplicate
from wardledger.schemas import require_columns

# Order by posting time; the other columns break ties so the result is independent of row order.
PRECEDENCE_COLUMNS = (
    "posted_at",
    "billing_status",
    "payment_delay_days",
    "write_off_amount",
)


def latest_first_order(billing: DataFrame) -> list[Column]:
    """Return descending, nulls-last sort expressions for the ``PRECEDENCE_COLUMNS`` present."""
    require_columns(["posted_at"], billing.columns, "billing")
    return [
        desc_nulls_last(name) for name in PRECEDENCE_COLUMNS if name in billing.columns
    ]


def current_postings(billing: DataFrame) -> DataFrame:
    """Return the latest posting per non-null claim id, as ranked by ``latest_first_order``."""
    return deduplicate(
        billing.filter(isnotnull("claim_id")), ["claim_id"], latest_first_order(billing)
    )
