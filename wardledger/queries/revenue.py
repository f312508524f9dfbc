"""Queries for revenue, leakage, denials, contract prices and receivables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardledger.plans import pricing, receivables, revenue
from wardledger.queries.inputs import load_claims, load_master, load_revenue
from wardledger.schemas import BILLING_FIELDS
from wardledger.sources.tables import read_raw


def payer_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payers by revenue leakage (unpaid charges)."""
    master = load_revenue(
        spark, data_dir, ["payer_type", "claim_denied", "payment_delay_days"]
    )
    return revenue.payer_leakage(master)


def revenue_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by total charges."""
    master = load_revenue(
        spark, data_dir, ["department", "claim_denied", "length_of_stay"]
    )
    return revenue.revenue_by_dept(master)


def revenue_by_cpt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank procedure codes by total charges."""
    return revenue.revenue_by_cpt(
        load_revenue(spark, data_dir, ["cpt_code", "claim_denied"])
    )


def denial_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by denial rate."""
    master = load_master(spark, data_dir, ["department", "claim_denied"])
    return revenue.denial_rates(master, "department")


def denial_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payers by denial rate."""
    master = load_master(spark, data_dir, ["payer_type", "claim_denied"])
    return revenue.denial_rates(master, "payer_type")


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue with the rolling mean and growth of collections."""
    return revenue.monthly_trend(load_revenue(spark, data_dir, ["admission_date"]))


def segment_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly collections and their growth by payer and department."""
    master = load_revenue(
        spark, data_dir, ["payer_type", "department", "admission_date"]
    )
    return revenue.segment_monthly_trend(master)


def quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly revenue with year-on-year growth of collections."""
    return revenue.quarterly_trend(load_revenue(spark, data_dir, ["admission_quarter"]))


def revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall revenue KPIs."""
    columns = ["claim_denied", "payment_delay_days", "write_off_amount"]
    return revenue.revenue_kpis(load_revenue(spark, data_dir, columns))


def leakage_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate leakage and denials by payer, department and year, with all subtotals."""
    columns = ["payer_type", "department", "admission_year", "claim_denied"]
    return revenue.leakage_subtotals(load_revenue(spark, data_dir, columns))


def revenue_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each payer's yearly change in collections into volume, price and procedure mix."""
    master = load_revenue(spark, data_dir, ["payer_type", "cpt_code", "admission_year"])
    return revenue.growth_drivers(master)


def expected_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw claim's contract price with the amount paid."""
    return pricing.expected_payment(
        read_raw(spark, data_dir, "claims"), *_load_pricing_tables(spark, data_dir)
    )


def payer_underpayment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute underpayment against contract prices by payer and procedure."""
    claims = load_claims(spark, data_dir, ["payer_type", "cpt_code"])
    return pricing.payer_underpayment(claims, *_load_pricing_tables(spark, data_dir))


def billing_double_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate billing rows overstate each payer's claim count and revenue."""
    claims = load_claims(spark, data_dir, ["payer_type"])
    return receivables.billing_double_count(
        claims, read_raw(spark, data_dir, "billing")
    )


def top_denied_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payer's top five procedures by denied amount."""
    claims = load_claims(spark, data_dir, ["payer_type", "cpt_code", "claim_denied"])
    return receivables.top_denied_procedures(claims)


def payer_payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise billing outcomes, write-offs and payment delays by payer."""
    master = load_master(spark, data_dir, ["payer_type", *BILLING_FIELDS.names])
    return receivables.payer_payment_behaviour(master)


def receivables_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise claims that are still unbilled, open or in appeal, by payer and claim age."""
    claims = load_claims(
        spark, data_dir, ["payer_type", "admission_date", "discharge_date"]
    )
    billing = read_raw(spark, data_dir, "billing", needs=["posted_at"])
    return receivables.receivables_ageing(claims, billing)


def late_claim_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how late-arriving claims increase each admission month's revenue."""
    claims = load_claims(spark, data_dir, ["admission_date", "received_at"])
    return receivables.late_claim_development(claims)


def _load_pricing_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_raw(spark, data_dir, name) for name in ("procedure_fees", "payer_rates")
    ]
