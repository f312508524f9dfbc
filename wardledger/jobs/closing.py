"""Snapshot the master table as of each year end, and write a change log between snapshots."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    equal_null,
    expr,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from wardledger.functions.numbers import from_cents, to_cents
from wardledger.operators.reshape import empty_table, union_all
from wardledger.plans.cleaning import PatientCleaning
from wardledger.plans.repairs import CleaningRules
from wardledger.plans.versions import ClaimVersions
from wardledger.schemas import ARRIVAL_TIME_COLUMNS, DOUBLE, INT, MASTER, TEXT, schema
from wardledger.sources.csv_files import CsvOptions
from wardledger.sources.folders import child
from wardledger.sources.journal import Journal
from wardledger.sources.scratch import releasing_scratch
from wardledger.sources.tables import read_raw, read_table, write_table

CHANGES_SCHEMA = schema(
    close_year=INT,
    claim_id=TEXT,
    change_type=TEXT,
    changed_columns=TEXT,
    charged_change=DOUBLE,
    collected_change=DOUBLE,
)


@dataclass(frozen=True)
class YearEndSnapshotStore:
    """Stores ``snapshots/<year>`` and ``changes/<year>`` in ``folder``. Closed years are immutable.

    A snapshot has one row per claim, with its current posting and that year's own charge cap.
    """

    spark: SparkSession
    folder: str
    rules: CleaningRules = CleaningRules()

    def closed_years(self) -> list[int]:
        return Journal(self.spark, self.folder).latest().get("closed", [])

    def snapshot(self, year: int) -> DataFrame:
        return read_table(
            self.spark, child(self.folder, "snapshots", str(year)), MASTER
        )

    def changes(self) -> DataFrame:
        """Return the claims added, removed or restated between consecutive snapshots."""
        paths = [
            child(self.folder, "changes", str(year)) for year in self.closed_years()
        ]
        change_logs = [read_table(self.spark, path, CHANGES_SCHEMA) for path in paths]
        return union_all([empty_table(self.spark, CHANGES_SCHEMA), *change_logs])

    @releasing_scratch()
    def close_years(
        self, raw_dir: str, end_year: int | None = None, csv: CsvOptions = CsvOptions()
    ) -> None:
        """Close each year in which rows arrived after the last closed one, through ``end_year``."""
        raw_patients, claims, billing = (
            read_raw(self.spark, raw_dir, name, csv, needs=ARRIVAL_TIME_COLUMNS)
            for name in ("patients", "claims", "billing")
        )
        received_year, posted_year = map(F.year, ARRIVAL_TIME_COLUMNS)
        years = (
            claims.select(received_year).union(billing.select(posted_year)).distinct()
        )
        closed = self.closed_years()
        pending = [
            year
            for (year,) in sorted(years.collect())
            if all(year > other for other in closed)
            and (end_year is None or year <= end_year)
        ]
        if not pending:
            return
        patients = PatientCleaning(raw_patients, self.rules).settled()
        inputs = (
            claims.filter(received_year <= pending[-1]),
            patients,
            billing.filter(posted_year <= pending[-1]),
        )
        versions = ClaimVersions(*inputs)
        for prev_year, year in pairwise([None, *pending]):
            self._close(year, prev_year, versions)

    def _close(self, year: int, prev_year: int | None, versions: ClaimVersions) -> None:
        """Write the snapshot and change log for ``year``, then mark it as closed.

        ``prev_year`` is the last closed year if it was built from the same ``versions``, else None.
        """
        closed = self.closed_years()
        empty_df = empty_table(self.spark, MASTER)
        write_table(versions.snapshot(year), child(self.folder, "snapshots"), str(year))
        if prev_year is None:
            prev_snapshot = self.snapshot(closed[-1]) if closed else empty_df
            change_log = compare_snapshots(prev_snapshot, self.snapshot(year))
        else:
            added = compare_snapshots(empty_df, versions.newcomers(prev_year, year))
            change_log = added.union(
                compare_snapshots(*versions.revisions(prev_year, year))
            )
        change_log = change_log.select(lit(year).alias("close_year"), "*")
        write_table(change_log, child(self.folder, "changes"), str(year))
        Journal(self.spark, self.folder).append(closed=[*closed, year])


def compare_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two snapshots that have one row per ``claim_id``, using a null-safe join."""
    joined = old.select(struct("*").alias("old")).join(
        new.select(struct("*").alias("new")),
        expr("old.claim_id <=> new.claim_id"),
        "full",
    )
    changed_cols = [
        when(~equal_null(f"old.{name}", f"new.{name}"), name) for name in new.columns
    ]
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .otherwise("restated")
    )

    def compute_delta(column: str) -> Column:
        before, after = (
            zeroifnull(to_cents(f"{side}.{column}")) for side in ("old", "new")
        )
        return from_cents(after - before)

    return joined.filter(~equal_null("old", "new")).select(
        coalesce("new.claim_id", "old.claim_id").alias("claim_id"),
        change_type.alias("change_type"),
        when(change_type == "restated", concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
        compute_delta("charge_amount").alias("charged_change"),
        compute_delta("reimbursed_amt").alias("collected_change"),
    )
