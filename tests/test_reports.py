"""Test the reports against hand-computed examples."""

from datetime import date

import pytest

from tests.support import assert_same_rows, make_df, physical_plan, rows
from wardledger.operators.reshape import conform_to_schema
from wardledger.plans import revenue
from wardledger.plans.totals import totals_by
from wardledger.queries.inputs import load_master
from wardledger.schemas import MASTER
from wardledger.sources.tables import read_master, write_table


def make_master_df(spark, schema, data):
    return conform_to_schema(make_df(spark, schema, data), MASTER)


@pytest.fixture(scope="module")
def saved_master(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("tables"))
    return read_master(
        spark, write_table(load_master(spark, awkward_dir), output_dir, "master")
    )


def test_monthly_trend_fills_missing_month_with_zero(spark):
    payments = [(date(2023, 1, 31), 100.0), (date(2023, 3, 1), 50.0), (None, 7.0)]
    trend = revenue.monthly_trend(
        make_master_df(spark, "admission_date date, reimbursed_amt double", payments)
    )
    assert rows(
        trend, "month", "reimbursed_amt", "rolling_avg_3m", "mom_growth_pct"
    ) == [
        ("2023-01", 100, 100, None),
        ("2023-02", 0, 50, -100),
        ("2023-03", 50, 50, None),
    ]


def test_rolling_mean_and_monthly_growth(spark):
    amounts = [595054.57, 587246.59, 574383.81, 562965.81]
    payments = [
        (date(2021, month, 15), amount) for month, amount in enumerate(amounts, start=1)
    ]
    trend = revenue.monthly_trend(
        make_master_df(spark, "admission_date date, reimbursed_amt double", payments)
    )
    assert [(row.rolling_avg_3m, row.mom_growth_pct) for row in trend.collect()] == [
        (595054.57, None),
        (591150.58, -1.31),
        (585561.66, -2.19),
        (574865.40, -1.99),
    ]


def test_missing_quarter_shifts_yoy_comparison(spark):
    payments = zip(
        ["2021Q1", "2021Q2", "2021Q4", "2022Q1", "2022Q2"],
        [100.0, 400.0, 1.0, 1.0, 150.0],
    )
    master = make_master_df(
        spark, "admission_quarter string, reimbursed_amt double", payments
    )
    growth = [row.yoy_growth_pct for row in revenue.quarterly_trend(master).collect()]
    assert growth == [None, None, None, None, 50.0]


def test_payer_report_rounds_denial_rate_more_coarsely_than_denial_report(spark):
    decisions = [("Alder", int(n < 252)) for n in range(2681)]
    master = make_master_df(spark, "payer_type string, claim_denied int", decisions)
    assert revenue.payer_leakage(master).first().denial_rate_pct == 9.0
    assert revenue.denial_rates(master, "payer_type").first().denial_rate_pct == 9.4


@pytest.mark.parametrize(
    "report", [revenue.payer_leakage, revenue.monthly_trend, revenue.revenue_kpis]
)
def test_reports_are_unchanged_by_pre_aggregation(saved_master, report):
    totals = totals_by(
        saved_master.repartition(7), "payer_type", "department", "admission_date"
    )
    assert_same_rows(report(totals), report(saved_master))


def test_report_uses_column_pruning_and_predicate_pushdown(saved_master):
    plan = physical_plan(revenue.denial_rates(saved_master, "payer_type"))
    assert "ReadSchema: struct<payer_type:string,claim_denied:int>" in plan
    assert "PushedFilters: [IsNotNull(payer_type)]" in plan
