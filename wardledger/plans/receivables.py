"""Accounts receivable reports on billing, denials, payments, ageing and late-arriving claims."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from wardledger.functions.columns import all_not_null
from wardledger.functions.dates import month_label, month_index
from wardledger.functions.numbers import (
    bucketize,
    from_cents,
    money_sum,
    sum_or_zero,
    to_cents,
)
from wardledger.operators.quantiles import add_cumulative_counts, quantile_from_counts
from wardledger.operators.ranking import top_k
from wardledger.plans.postings import current_postings

OUTSTANDING_STATUSES = ("Open", "In Appeal")

# Maps each ageing band's label to its inclusive upper bound in days.
AGEING_BANDS = {"0-30": 30, "31-60": 60, "61-90": 90, "91+": math.inf}


def billing_double_count(claims: DataFrame, billing: DataFrame) -> DataFrame:
    """Measure how much billing join fan-out overstates claim counts and revenue per payer."""
    posting_counts = billing.groupBy("claim_id").agg(count("*").alias("n_postings"))
    joined = claims.filter(isnotnull("payer_type")).join(
        posting_counts, "claim_id", "left"
    )
    extra_rows = zeroifnull(col("n_postings") - 1)

    def sum_excess(amount_col: str) -> Column:
        return from_cents(sum_or_zero(to_cents(amount_col) * extra_rows))

    return joined.groupBy("payer_type").agg(
        count("*").alias("n_claims"),
        count_if(isnull("n_postings")).alias("n_unbilled"),
        count_if(extra_rows > 0).alias("n_multi_billed"),
        F.sum(extra_rows + 1).alias("n_master_rows"),
        money_sum("charge_amount").alias("charged_once"),
        money_sum("reimbursed_amt").alias("collected_once"),
        sum_excess("charge_amount").alias("charged_excess"),
        sum_excess("reimbursed_amt").alias("collected_excess"),
    )


def top_denied_procedures(claims: DataFrame, k: int = 5) -> DataFrame:
    """Return each payer's top ``k`` procedures by denied charges."""
    is_denied = col("claim_denied") == 1
    procedures = (
        claims.filter(all_not_null("payer_type", "cpt_code"))
        .groupBy("payer_type", "cpt_code")
        .agg(
            count("claim_denied").alias("n_claims"),
            count_if(is_denied).alias("n_denied"),
            money_sum(when(is_denied, col("charge_amount"))).alias("denied_charges"),
        )
        .filter(col("n_denied") > 0)
    )
    return top_k(
        procedures, ["payer_type"], [desc("denied_charges"), "cpt_code"], k
    ).select(
        "payer_type",
        "position",
        "cpt_code",
        "n_claims",
        "n_denied",
        try_divide("n_denied", "n_claims").alias("denial_rate"),
        "denied_charges",
    )


def payer_payment_behaviour(master: DataFrame) -> DataFrame:
    """Compute row share, write-offs and median and p90 payment delay per payer and status."""
    keys = ["payer_type", "billing_status"]
    delay_col = "payment_delay_days"
    delay_counts = (
        master.filter(all_not_null("payer_type", "billing_status"))
        .groupBy(*keys, delay_col)
        .agg(
            count("*").alias("n"),
            sum_or_zero(to_cents("write_off_amount")).alias("cents"),
        )
    )
    status_summary = (
        add_cumulative_counts(delay_counts, keys, delay_col, "n")
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_rows"),
            from_cents(F.sum("cents")).alias("total_write_offs"),
            quantile_from_counts(delay_col, 0.5).alias("median_delay"),
            quantile_from_counts(delay_col, 0.9).alias("p90_delay"),
        )
    )
    share = col("n_rows") / F.sum("n_rows").over(Window.partitionBy("payer_type"))
    return status_summary.select(
        *keys,
        "n_rows",
        share.alias("share"),
        "total_write_offs",
        "median_delay",
        "p90_delay",
    )


def receivables_ageing(claims: DataFrame, billing: DataFrame) -> DataFrame:
    """Aggregate unbilled, open and appealed claims by payer and ageing band.

    The report is computed as of the latest admission date.
    """
    as_of_date = lit(
        claims.agg(F.max("admission_date").cast("string")).first()[0]
    ).cast("date")
    posted = billing.filter(col("posted_at").cast("date") <= as_of_date)
    latest_postings = current_postings(
        posted.select("claim_id", "posted_at", "billing_status")
    )
    is_unbilled = isnull("posted_at")
    age_band = bucketize(datediff(as_of_date, "discharge_date"), AGEING_BANDS)
    return (
        claims.filter(isnotnull("payer_type"))
        .join(latest_postings, "claim_id", "left")
        .filter(is_unbilled | col("billing_status").isin(*OUTSTANDING_STATUSES))
        .groupBy("payer_type", coalesce(age_band, lit("unknown")).alias("age_band"))
        .agg(
            count("*").alias("n_claims"),
            count_if(is_unbilled).alias("n_unbilled"),
            money_sum("charge_amount").alias("total_charged"),
        )
    )


def late_claim_development(claims: DataFrame) -> DataFrame:
    """Compute cumulative charges for each admission month by reporting lag in months."""
    lag = greatest(month_index("received_at") - month_index("admission_date"), lit(0))
    charges_by_lag = (
        claims.filter(isnotnull("admission_date"))
        .groupBy(
            trunc("admission_date", "month").alias("month"), lag.alias("lag_months")
        )
        .agg(
            count("*").alias("n_claims"),
            sum_or_zero(to_cents("charge_amount")).alias("cents"),
        )
    )
    window = Window.partitionBy("month")
    running_total = from_cents(F.sum("cents").over(window.orderBy("lag_months")))
    return charges_by_lag.select(
        month_label("month").alias("month"),
        "lag_months",
        "n_claims",
        from_cents("cents").alias("charged"),
        running_total.alias("charged_so_far"),
        try_divide(running_total, from_cents(F.sum("cents").over(window))).alias(
            "share_known"
        ),
    )
