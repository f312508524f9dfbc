"""Chart-ready tables built from the final reports, for use by any dashboard."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wardledger.functions.columns import explode_rows
from wardledger.functions.numbers import coerce_numeric, finite_number
from wardledger.functions.text import (
    format_count,
    millions_label,
    format_decimal,
    percent_label,
)
from wardledger.operators.ordering import rank_by_metric
from wardledger.operators.reshape import union_named_tables
from wardledger.plans import exploratory, revenue

# Display names for risk factors and chart series.
FACTOR_NAMES = {
    "has_diabetes": "Diabetes",
    "has_hypertension": "Hypertension",
    "is_smoker": "Smoker",
    "is_high_risk": "High Risk",
}
TREND_SERIES = {
    "charge_amount": "Charged",
    "reimbursed_amt": "Collected",
    "rolling_avg_3m": "3M Avg",
}
RISK_SERIES = {"rate_without": "Without", "rate_with": "With"}
MODEL_SERIES = {"auc_roc": "AUC-ROC", "f1": "F1 Score"}


def kpi_cards(snapshot: DataFrame) -> DataFrame:
    """Build the four headline KPI cards, with columns ``title``, ``value`` and ``label``."""
    collected, gap, readmit = map(
        finite_number,
        ("total_revenue_collected", "total_revenue_gap", "readmit_rate_pct"),
    )
    cards = [
        ("Total Claims", finite_number("total_claims"), format_count("total_claims")),
        ("Revenue Collected", collected, millions_label(collected)),
        ("Revenue Gap", gap, millions_label(gap)),
        ("30-day Readmit", readmit, percent_label(readmit, max_places=2)),
    ]
    return snapshot.select(explode_rows(["title", "value", "label"], cards))


def trend_series(monthly_trend: DataFrame) -> DataFrame:
    """Build the three series of the monthly revenue line chart."""
    return _unpivot_series(monthly_trend, "month", TREND_SERIES)


def ranked_bars(
    payer_leakage: DataFrame, readmit_by_dept: DataFrame, denial_by_dept: DataFrame
) -> dict[str, DataFrame]:
    """Build the three bar charts, keyed by name; ``position`` ranks bars by ascending value."""
    return {
        "payer_gap": _build_bars(
            payer_leakage, "payer_type", "total_gap", millions_label
        ),
        "dept_readmit": _build_bars(
            readmit_by_dept, "department", "readmit_rate", percent_label
        ),
        "dept_denial": _build_bars(
            denial_by_dept, "department", "denial_rate_pct", percent_label
        ),
    }


def risk_factor_bars(risk_factor_lift: DataFrame) -> DataFrame:
    """Build grouped bars comparing readmission rates without and with each risk factor."""
    factors = risk_factor_lift.withColumnRenamed("factor", "category")
    return _unpivot_series(
        factors.replace(FACTOR_NAMES, subset="category"), "category", RISK_SERIES
    )


def model_comparison_bars(model_metrics: DataFrame) -> DataFrame:
    """Build grouped bars of each model's AUC and F1 score."""
    models = model_metrics.withColumnRenamed("model", "category")
    bars = _unpivot_series(models, "category", MODEL_SERIES)
    return bars.withColumn("label", format_decimal("value", "0.0000"))


def report_leaders(
    payers: DataFrame, departments: DataFrame, procedures: DataFrame
) -> DataFrame:
    """Return the top rows of five rankings.

    Each input can be master rows or pre-aggregated totals with the relevant grouping key.
    """
    denials = revenue.denial_rates(departments, "department")
    rankings = {
        "dept_readmit": (
            exploratory.readmit_by_dept(departments),
            "department",
            "readmit_rate",
            3,
        ),
        "payer_gap": (revenue.payer_leakage(payers), "payer_type", "total_gap", 3),
        "dept_denial": (denials, "department", "denial_rate_pct", 3),
        "dept_revenue": (
            revenue.revenue_by_dept(departments),
            "department",
            "total_charged",
            1,
        ),
        "procedure_revenue": (
            revenue.revenue_by_cpt(procedures),
            "cpt_code",
            "total_revenue",
            1,
        ),
    }
    return union_named_tables(
        {name: _select_top_rows(*ranking) for name, ranking in rankings.items()},
        "ranking",
    )


def _select_top_rows(
    report: DataFrame, category: str, metric: str, top_n: int
) -> DataFrame:
    return report.filter(col("position") <= top_n).select(
        "position", col(category).alias("category"), col(metric).alias("value")
    )


def _build_bars(
    report: DataFrame,
    category: str,
    metric: str,
    format_label: Callable[[Column], Column],
) -> DataFrame:
    value = coerce_numeric(metric)
    return rank_by_metric(
        report, finite_number(metric), category, descending=False
    ).select(
        col(category).alias("category"),
        value.alias("value"),
        format_label(value).alias("label"),
        "position",
    )


def _unpivot_series(
    report: DataFrame, key: str, series: Mapping[str, str]
) -> DataFrame:
    points = [(name, coerce_numeric(column)) for column, name in series.items()]
    return report.select(key, explode_rows(["series", "value"], points))
