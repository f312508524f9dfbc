"""Revenue, leakage and denial reports. Each accepts the master table or pre-aggregated totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trunc, try_divide

from wardledger.functions.columns import all_not_null
from wardledger.functions.dates import month_label
from wardledger.functions.numbers import (
    from_cents,
    percent,
    round_half_even,
    sum_or_zero,
)
from wardledger.operators.ordering import rank_by_metric
from wardledger.operators.timeseries import (
    fill_months,
    growth_pct,
    rolling_mean,
    with_previous_year,
)
from wardledger.plans.totals import (
    ROW_COUNT,
    build_aggregates,
    non_null_count,
    mean,
    total,
    totals_by,
    totals_by_non_null_key,
    units,
)

AMOUNTS = ("charge_amount", "reimbursed_amt", "revenue_gap")
ROLLING_MONTHS = 3


def amount_aggregates(collected_alias: str = "total_collected") -> list[Column]:
    return [
        total("charge_amount").alias("total_charged"),
        total("reimbursed_amt").alias(collected_alias),
        total("revenue_gap").alias("total_gap"),
    ]


def collection_metrics() -> list[Column]:
    return [
        round_half_even(mean("collection_rate"), 2).alias("avg_collection"),
        non_null_count("claim_id").alias("n_claims"),
        round_half_even(mean("claim_denied"), 2).alias("denial_rate"),
    ]


def percentage_columns(*rate_columns: str) -> dict[str, Column]:
    """Derive ``<name>_pct`` from each already rounded rate, so the two columns always agree."""
    return {f"{name}_pct": percent(name, 1) for name in rate_columns}


def payer_leakage(master: DataFrame) -> DataFrame:
    """Rank payers by unpaid revenue, with collection rate, denial rate and payment delay."""
    payers = totals_by_non_null_key(master, "payer_type").select(
        "payer_type",
        *amount_aggregates(),
        *collection_metrics(),
        round_half_even(mean("payment_delay_days"), 2).alias("avg_payment_delay"),
    )
    leakage = percent(try_divide("total_gap", "total_charged"), 1)
    pct_columns = {
        **percentage_columns("avg_collection", "denial_rate"),
        "leakage_pct": leakage,
    }
    return rank_by_metric(payers.withColumns(pct_columns), "total_gap", "payer_type")


def revenue_by_dept(master: DataFrame) -> DataFrame:
    """Rank departments by total charges, with collection and denial rates and mean stay length."""
    departments = totals_by_non_null_key(master, "department").select(
        "department",
        *amount_aggregates(),
        *collection_metrics(),
        round_half_even(round_half_even(mean("length_of_stay"), 2), 1).alias("avg_los"),
    )
    pct_columns = percentage_columns("avg_collection", "denial_rate")
    return rank_by_metric(
        departments.withColumns(pct_columns), "total_charged", "department"
    )


def revenue_by_cpt(master: DataFrame) -> DataFrame:
    """Rank procedure codes by total charges, with volume, mean charge and denial rate."""
    procedures = totals_by_non_null_key(master, "cpt_code").select(
        "cpt_code",
        total("charge_amount").alias("total_revenue"),
        total("reimbursed_amt").alias("total_collected"),
        non_null_count("claim_id").alias("n_procedures"),
        round_half_even(mean("charge_amount"), 2).alias("avg_charge"),
        round_half_even(mean("claim_denied"), 2).alias("denial_rate"),
    )
    pct_columns = percentage_columns("denial_rate")
    return rank_by_metric(
        procedures.withColumns(pct_columns), "total_revenue", "cpt_code"
    )


def denial_rates(master: DataFrame, key: str) -> DataFrame:
    """Rank the values of ``key`` by denial rate among adjudicated claims."""
    rates = totals_by_non_null_key(master, key).select(
        key,
        mean("claim_denied").alias("denial_rate"),
        total("claim_denied").alias("n_denied"),
        non_null_count("claim_denied").alias("n_claims"),
        percent(mean("claim_denied"), 2).alias("denial_rate_pct"),
    )
    return rank_by_metric(rates, "denial_rate", key)


def monthly_totals(master: DataFrame, segment_keys: Sequence[str] = ()) -> DataFrame:
    """Sum amounts in cents per segment and admission ``month``, filling missing months with 0."""
    valid_rows = master.filter(all_not_null(*segment_keys, "admission_date"))
    monthly = totals_by(
        valid_rows, *segment_keys, trunc("admission_date", "month").alias("month")
    )
    filled = fill_months(
        monthly, "month", [units(amount) for amount in AMOUNTS], segment_keys
    )
    return filled.withColumn("month", month_label("month"))


def monthly_trend(master: DataFrame) -> DataFrame:
    """Return monthly revenue, with the rolling mean and month-on-month growth of collections."""
    window = Window.orderBy("month")
    rolling_avg = rolling_mean(units("reimbursed_amt"), window, ROLLING_MONTHS)
    growth = growth_pct(total("reimbursed_amt"), window, 1)
    trend = monthly_totals(master).select(
        "month",
        *[total(amount).alias(amount) for amount in AMOUNTS],
        round_half_even(rolling_avg, 2).alias("rolling_avg_3m"),
        round_half_even(growth, 2).alias("mom_growth_pct"),
    )
    return trend.orderBy("month")


def segment_monthly_trend(
    master: DataFrame, segment_keys: Sequence[str] = ("payer_type", "department")
) -> DataFrame:
    """Return monthly collections per segment, with the rolling mean and MoM and YoY growth."""
    window = Window.partitionBy(*segment_keys).orderBy("month")
    collected = total("reimbursed_amt")
    return monthly_totals(master, segment_keys).select(
        *segment_keys,
        "month",
        collected.alias("collected"),
        rolling_mean(units("reimbursed_amt"), window, ROLLING_MONTHS).alias(
            "rolling_avg_3m"
        ),
        growth_pct(collected, window, 1).alias("mom_growth_pct"),
        growth_pct(collected, window, 12).alias("yoy_growth_pct"),
    )


def quarterly_trend(master: DataFrame) -> DataFrame:
    """Return quarterly revenue, with year-on-year growth of collections using a four-row lag.

    Quarters without admissions are not filled in, so such a gap shifts the comparison.
    """
    growth = growth_pct(total("reimbursed_amt"), Window.orderBy("admission_quarter"), 4)
    trend = totals_by_non_null_key(master, "admission_quarter").select(
        col("admission_quarter").alias("quarter"),
        *amount_aggregates(),
        non_null_count("claim_id").alias("n_claims"),
        round_half_even(growth, 2).alias("yoy_growth_pct"),
    )
    return trend.orderBy("quarter")


def revenue_kpis(master: DataFrame) -> DataFrame:
    """Return one row of revenue KPIs. The collection rate here is a ratio of sums."""
    collection_rate = try_divide(total("reimbursed_amt"), total("charge_amount"))
    return totals_by(master).select(
        *amount_aggregates(),
        percent(collection_rate, 2).alias("overall_collection_pct"),
        percent(mean("claim_denied"), 2).alias("overall_denial_rate"),
        round_half_even(mean("payment_delay_days"), 1).alias("avg_payment_delay_days"),
        total("write_off_amount").alias("total_write_offs"),
        round_half_even(mean("reimbursed_amt"), 2).alias("avg_revenue_per_claim"),
    )


def leakage_subtotals(
    master: DataFrame,
    keys: Sequence[str] = ("payer_type", "department", "admission_year"),
) -> DataFrame:
    """Build a cube of leakage and denials over ``keys`` for drill-down analysis.

    ``totalled`` is the grouping id: one bit per key, first key most significant, set when that key
    is rolled up. It distinguishes a subtotal from a null key. The cube is built from totals at the
    finest grain to avoid expanding the master rows for each grouping set.
    """
    base_totals = totals_by(master, *keys)
    grouping_id = F.grouping_id().cast("int").alias("totalled")
    return (
        base_totals.cube(*keys)
        .agg(grouping_id, *build_aggregates(base_totals))
        .select(
            "totalled",
            *keys,
            ROW_COUNT,
            total("claim_denied").alias("n_denied"),
            total("charge_amount").alias("total_charged"),
            total("revenue_gap").alias("total_gap"),
        )
        .withColumn("leakage_pct", try_divide("total_gap", "total_charged") * 100)
    )


def growth_drivers(master: DataFrame) -> DataFrame:
    """Decompose each payer's yearly change in collections into volume, price and mix effects.

    Volume is the change in row count at last year's mean payment. Price is the change in each
    procedure's mean payment at this year's volume. Mix is the residual, so the three effects sum
    to the total change.
    """
    keys = ("payer_type", "cpt_code", "admission_year")
    procedures = totals_by(master.filter(all_not_null(*keys, "reimbursed_amt")), *keys)
    measures = {"n": col(ROW_COUNT), "cents": col(units("reimbursed_amt"))}
    yoy_totals = with_previous_year(procedures, keys[:2], "admission_year", **measures)
    price_effect = col("cents") - col("n") * try_divide("cents_previous", "n_previous")
    payers = yoy_totals.groupBy("payer_type", "admission_year").agg(
        F.sum("n").alias("n_rows"),
        F.sum("n_previous").alias("n_previous"),
        from_cents(F.sum("cents")).alias("collected"),
        from_cents(F.sum("cents_previous")).alias("collected_previous"),
        from_cents(sum_or_zero(price_effect)).alias("price_effect"),
    )
    volume_effect = expr("(n_rows - n_previous) * collected_previous / n_previous")
    return payers.filter("n_rows > 0 AND n_previous > 0").select(
        *payers.columns[:-1],
        volume_effect.alias("volume_effect"),
        "price_effect",
        (expr("collected - collected_previous - price_effect") - volume_effect).alias(
            "mix_effect"
        ),
    )
