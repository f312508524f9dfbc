"""Queries that run a job and return the output it publishes to a new scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardledger.concurrency import map_concurrently
from wardledger.jobs import dashboard
from wardledger.jobs.cleaning import MASTER_TABLE
from wardledger.jobs.closing import YearEndSnapshotStore
from wardledger.jobs.exploratory import EXPLORATORY_REPORT, run_exploratory_report
from wardledger.jobs.feed_ingest import read_ingested_lines, run_feed_ingest
from wardledger.jobs.modelling import MODEL_REPORT, run_model_report
from wardledger.jobs.revenue import REVENUE_REPORT, run_revenue_report
from wardledger.queries.cleaning import build_master
from wardledger.sources.scratch import create_scratch_folder
from wardledger.sources.tables import read_raw, write_table


def exploratory_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploratory report job and return all metrics from the saved report."""
    report_dir = create_scratch_folder(spark, "reports")
    run_exploratory_report(spark, _write_master(spark, data_dir), report_dir)
    return EXPLORATORY_REPORT.figures(spark, report_dir)


def revenue_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the revenue report job and return all metrics from the saved report."""
    report_dir = create_scratch_folder(spark, "reports")
    run_revenue_report(spark, _write_master(spark, data_dir), report_dir)
    return REVENUE_REPORT.figures(spark, report_dir)


def readmission_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model report job and return the saved test metrics for the three models."""
    return MODEL_REPORT.read(spark, _write_model_report(spark, data_dir))["metrics"]


def dashboard_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the KPI cards and chart data for the exploratory and revenue reports."""
    master_dir = _write_master(spark, data_dir)
    report_dir = create_scratch_folder(spark, "reports")
    jobs = [run_exploratory_report, run_revenue_report]
    map_concurrently(spark, lambda job: job(spark, master_dir, report_dir), jobs)
    out_dir = create_scratch_folder(spark, "dashboard")
    dashboard.run_dashboard_feed(spark, report_dir, out_dir)
    return dashboard.read_charts(spark, out_dir).drop("position")


def model_comparison_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the AUC and F1 bar chart data for the model report."""
    tables = dashboard.model_charts(spark, _write_model_report(spark, data_dir))
    out_dir = create_scratch_folder(spark, "dashboard")
    dashboard.publish_charts(spark, tables, out_dir)
    return dashboard.read_charts(spark, out_dir, tuple(tables)).drop(
        "chart", "position"
    )


def claim_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the clinics' claim feed and return each line as accepted or quarantined."""
    out_dir = create_scratch_folder(spark, "feed")
    run_feed_ingest(read_raw(spark, data_dir, "claim_feed"), out_dir)
    return read_ingested_lines(spark, out_dir)


def year_end_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the year-end closes and return every claim they added, removed or restated."""
    snapshot_store = YearEndSnapshotStore(spark, create_scratch_folder(spark, "closes"))
    snapshot_store.close_years(data_dir)
    return snapshot_store.changes()


def _write_master(spark: SparkSession, data_dir: str) -> str:
    return write_table(
        build_master(spark, data_dir),
        create_scratch_folder(spark, "tables"),
        MASTER_TABLE,
    )


def _write_model_report(spark: SparkSession, data_dir: str) -> str:
    report_dir = create_scratch_folder(spark, "reports")
    run_model_report(spark, _write_master(spark, data_dir), report_dir)
    return report_dir
