"""Dashboard tables computed directly from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardledger.operators.reshape import union_named_tables
from wardledger.plans import charts, exploratory, revenue
from wardledger.plans.totals import totals_by_grouping_sets
from wardledger.queries.exploratory import kpi_snapshot, risk_factor_lift
from wardledger.queries.inputs import load_revenue
from wardledger.queries.revenue import monthly_trend


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four KPI cards with their display labels."""
    return charts.kpi_cards(kpi_snapshot(spark, data_dir))


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three series for the monthly revenue chart."""
    return charts.trend_series(monthly_trend(spark, data_dir))


def risk_factor_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grouped bar chart data for readmission rates without and with each risk factor."""
    return charts.risk_factor_bars(risk_factor_lift(spark, data_dir))


def ranked_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data: revenue gap by payer, and readmissions and denials by department."""
    payers, departments = _load_totals_by_keys(
        spark, data_dir, "payer_type", "department"
    )
    chart_tables = charts.ranked_bars(
        revenue.payer_leakage(payers),
        exploratory.readmit_by_dept(departments),
        revenue.denial_rates(departments, "department"),
    )
    return union_named_tables(chart_tables, "chart")


def report_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked departments, payers and procedure from the reports."""
    totals = _load_totals_by_keys(
        spark, data_dir, "payer_type", "department", "cpt_code"
    )
    return charts.report_leaders(*totals)


def _load_totals_by_keys(
    spark: SparkSession, data_dir: str, *keys: str
) -> list[DataFrame]:
    measures = ["readmit_30day", "claim_denied", "length_of_stay", "payment_delay_days"]
    master = load_revenue(spark, data_dir, [*keys, *measures])
    return totals_by_grouping_sets(master, *[[key] for key in keys])
