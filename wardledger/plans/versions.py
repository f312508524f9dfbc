"""Point-in-time year-end snapshots of the master table, from one pass over claims and billing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, exists, get, struct

from wardledger.functions.columns import ColumnOrName
from wardledger.operators.joins import deduplicate_hot_keys
from wardledger.operators.quantiles import exact_quantile
from wardledger.plans.cleaning import PatientCleaning, prepare_submissions
from wardledger.plans.postings import latest_first_order
from wardledger.plans.repairs import repair_amounts, repair_billing
from wardledger.schemas import ARRIVAL_TIME_COLUMNS, BILLING_FIELDS, MASTER
from wardledger.sources.scratch import materialize


class ClaimVersions:
    """Version history of the submissions and postings that were current at any year end.

    Versions are materialized with their validity intervals in a single scratch table. Each snapshot
    filters that table to one row per claim.
    """

    def __init__(
        self, claims: DataFrame, patients: PatientCleaning, billing: DataFrame
    ):
        received_year, posted_year = map(F.year, ARRIVAL_TIME_COLUMNS)
        claims = claims.withColumn("since", received_year).drop(*ARRIVAL_TIME_COLUMNS)
        claims = deduplicate_hot_keys(claims, ["claim_id", "since"])
        submissions = prepare_submissions(claims, patients.attributes, patients.rules)
        submissions = _add_validity_intervals(
            submissions.drop("dates_swapped"), ["row_seq"]
        )

        postings = (
            repair_billing(billing)
            .dropna(subset="claim_id")
            .withColumn("since", posted_year)
        )
        order_by = latest_first_order(postings)
        postings = _add_validity_intervals(
            deduplicate_hot_keys(postings, ["claim_id", "since"], order_by), order_by
        )
        # After deduplication, each claim has at most one posting per year.
        postings_array = collect_list(struct("since", "until", *BILLING_FIELDS.names))
        postings_by_claim = postings.groupBy("claim_id").agg(
            postings_array.alias("postings")
        )

        versions = submissions.filter("has_patient").join(
            postings_by_claim, "claim_id", "left"
        )
        self._rows = materialize(versions, "claim-versions")
        self._cap_quantile = patients.rules.charge_cap_quantile
        self._caps: dict[int, float | None] = {}

    def snapshot(self, year: int) -> DataFrame:
        return self._as_of(self._rows, year)

    def newcomers(self, base_year: int, year: int) -> DataFrame:
        """Return the ``year`` snapshot rows whose claim id was first seen after ``base_year``."""
        return self._as_of(self._rows.filter(col("first_seen") > base_year), year)

    def revisions(self, base_year: int, year: int) -> tuple[DataFrame, DataFrame]:
        """Return both years' snapshots, excluding new claims and those that cannot have changed."""

        def is_between_snapshots(arrival_year: Column) -> Column:
            return arrival_year.between(base_year + 1, year)

        may_differ = is_between_snapshots(col("since")) | is_between_snapshots(
            col("until")
        )
        may_differ |= exists("postings.since", is_between_snapshots)
        if caps := {self._cap(base_year), self._cap(year)} - {None}:
            may_differ |= col("charge_amount") > min(caps)
        candidates = self._rows.filter((col("first_seen") <= base_year) & may_differ)
        return self._as_of(candidates, base_year), self._as_of(candidates, year)

    def _cap(self, year: int) -> float | None:
        if year not in self._caps:
            valid_versions = self._rows.filter(
                _is_valid_in_year(col("since"), col("until"), year)
            )
            self._caps[year] = exact_quantile(
                valid_versions, "charge_amount", self._cap_quantile
            )
        return self._caps[year]

    def _as_of(self, versions: DataFrame, year: int) -> DataFrame:
        valid_postings = F.filter(
            "postings", lambda p: _is_valid_in_year(p["since"], p["until"], year)
        )
        valid_versions = versions.filter(
            _is_valid_in_year(col("since"), col("until"), year)
        )
        with_billing = valid_versions.withColumn(
            "posting", get(valid_postings, 0)
        ).select("*", "posting.*")
        return repair_amounts(with_billing, self._cap(year)).select(*MASTER.names)


def _add_validity_intervals(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``until`` and ``first_seen`` years, dropping rows that were never valid at a year end.

    A row is valid over ``[since, until)``, where ``until`` is the earliest arrival year among the
    claim's rows that precede it in ``order_by``, or null if there are none.
    """
    window = Window.partitionBy("claim_id").orderBy(*order_by)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    year_columns = {
        "until": F.min("since").over(preceding_frame),
        "first_seen": F.min("since").over(full_frame),
    }
    return df.withColumns(year_columns).filter("until IS NULL OR since < until")


def _is_valid_in_year(valid_from: Column, valid_to: Column, year: int) -> Column:
    return (valid_from <= year) & (valid_to.isNull() | (valid_to > year))
