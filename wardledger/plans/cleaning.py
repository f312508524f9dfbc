"""Clean the raw patients, claims and billing tables and build the master table."""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wardledger import schemas
from wardledger.functions.columns import all_not_null
from wardledger.operators.codebook import Codebook, fit_codebook
from wardledger.operators.joins import (
    one_to_many_join,
    one_to_many_join_with_first_child,
    fits_in_broadcast,
    flag_matching,
    deduplicate_balanced,
    lookup_join,
    estimate_sort_partitions,
    spread,
    deduplicate_hot_keys,
)
from wardledger.operators.moments import ColumnStats, compute_column_stats
from wardledger.operators.quantiles import exact_medians, exact_quantile
from wardledger.operators.ranking import deduplicate
from wardledger.plans.postings import current_postings, latest_first_order
from wardledger.plans.repairs import (
    PATIENT_CLASSES,
    CleaningRules,
    classify_patients,
    derive_stays,
    parse_stays,
    sanitize_measurements,
    repair_amounts,
    repair_billing,
    repair_patients,
    repair_stays,
)
from wardledger.sources.scratch import materialize

# Columns that depend on the charge cap. Selecting any one of them retains all of them.
AMOUNT_COLUMNS = ("charge_amount", "reimbursed_amt", "revenue_gap", "collection_rate")

# Columns whose frequent values are dictionary-encoded before large tables are shuffled.
CLAIM_CATEGORIES = (
    "department",
    "attending_dept",
    "payer_type",
    "claim_denied",
    "readmit_30day",
    "icd10_primary",
    "cpt_code",
)
PATIENT_CATEGORIES = (
    "has_diabetes",
    "has_hypertension",
    "is_smoker",
    "gender",
    "insurance_type",
    "state",
    "age",
)


class PatientCleaning:
    """Cleaning pipeline for the patients table. Each step is computed on first access.

    Set ``reused`` to materialize the deduplicated rows to scratch storage, which is worthwhile
    when many steps read them.
    """

    def __init__(
        self,
        raw: DataFrame,
        rules: CleaningRules = CleaningRules(),
        reused: bool = False,
    ):
        self.raw = raw
        self.rules = rules
        self._reused = reused

    @cached_property
    def kept(self) -> DataFrame:
        """Raw patients deduplicated to the first registration per medical record number."""
        deduped = deduplicate_balanced(
            self.raw, "mrn", estimate_sort_partitions(self.raw)
        )
        return (
            materialize(deduped, "patients", compact=True) if self._reused else deduped
        )

    @cached_property
    def clean(self) -> DataFrame:
        medians = exact_medians(self.kept, sanitize_measurements(self.rules))
        return repair_patients(self.kept, medians, self.rules)

    @cached_property
    def ids(self) -> DataFrame:
        """The distinct non-null ids of the clean patients."""
        return self.kept.select("patient_id").dropna().distinct()

    @cached_property
    def attributes(self) -> DataFrame:
        """Patient attributes for the master table, with one row per patient id.

        If an id is registered under several medical record numbers, its first registration is used.
        """
        with_id = self.clean.filter(all_not_null("patient_id")).drop(*PATIENT_CLASSES)
        deduped = deduplicate_balanced(
            with_id, "patient_id", estimate_sort_partitions(with_id)
        )
        classified = classify_patients(deduped, self.rules)
        return classified.select("patient_id", *schemas.PATIENT_ATTRIBUTES.names)

    def settled(self) -> PatientCleaning:
        """Materialize ``attributes`` eagerly, for jobs that join them repeatedly."""
        self.attributes = materialize(self.attributes, "patient-attributes")
        return self


def prepare_submissions(
    claims: DataFrame, patients: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Repair each raw claim's stay columns and join ``patients``, which must be unique by id.

    ``has_patient`` flags claims with a matching patient. Amounts are left unchanged.
    """
    return flag_matching(
        repair_stays(claims, rules), patients, "patient_id", "has_patient"
    )


class ClaimCleaning:
    """Cleaning pipeline for the claims table. Each step is computed on first access.

    The charge cap depends on all retained claims, so they are materialized to scratch storage once
    and reused. ``columns`` lists the claim and patient columns to select besides the claim id; only
    those are read, shuffled and written. None selects every column.
    """

    def __init__(
        self,
        raw: DataFrame,
        patients: PatientCleaning,
        columns: Collection[str] | None = None,
    ):
        self.raw = raw
        self.patients = patients
        self.rules = patients.rules
        self._columns = columns

    @cached_property
    def first_submissions(self) -> DataFrame:
        """The first row per claim id, including orphan claims, with raw amounts."""
        return materialize(self._deduplicated(), "claims")

    @cached_property
    def kept(self) -> DataFrame:
        """The first submissions that have a matching patient, with raw amounts."""
        return self.first_submissions.filter("has_patient")

    @cached_property
    def charge_cap(self) -> float | None:
        return exact_quantile(
            self.kept, "charge_amount", self.rules.charge_cap_quantile
        )

    @cached_property
    def charge_spread(self) -> ColumnStats:
        """The mean and sample standard deviation of the retained charges before capping."""
        return compute_column_stats(self.kept, ["charge_amount"], sample=True)[0]

    @cached_property
    def enriched(self) -> DataFrame:
        """The clean claims with all selected columns, including patient attributes."""
        if not self._is_carried("charge_amount"):
            return self.kept
        return repair_amounts(self.kept, self.charge_cap)

    @cached_property
    def clean(self) -> DataFrame:
        return _select_existing_columns(
            self.enriched, ["row_seq", *schemas.CLEAN_CLAIM_FIELDS.names]
        )

    def _deduplicated(self) -> DataFrame:
        needs_attributes = any(map(self._is_carried, schemas.PATIENT_ATTRIBUTES.names))
        patients = self.patients.attributes if needs_attributes else self.patients.ids
        deduped = self._first_prepared(patients.drop(*PATIENT_CLASSES))
        if needs_attributes:
            risk_flag = when(col("has_patient"), col("is_high_risk"))
            deduped = classify_patients(deduped, self.rules).withColumn(
                "is_high_risk", risk_flag
            )
        return deduped.select(*filter(self._is_carried, deduped.columns))

    def _first_prepared(self, patients: DataFrame) -> DataFrame:
        """Keep the first row per claim id and prepare it as in ``prepare_submissions``.

        The two steps commute. A skew-aware join reads its input more than once, so it is cheapest
        directly on the scan; a broadcast join is cheapest after deduplication, on the fewest rows.
        In both cases, derived columns are added after the shuffles.
        """
        rules, num_partitions = self.rules, self._tasks
        if fits_in_broadcast(patients):
            deduped = deduplicate_balanced(self.raw, "claim_id", num_partitions)
            return prepare_submissions(deduped, patients, rules)

        claim_codebook = self._codebook(self.raw, CLAIM_CATEGORIES, "_claim_codes")
        patient_codebook = self._codebook(
            self.patients.raw, PATIENT_CATEGORIES, "_patient_codes"
        )
        claims = (
            deduplicate_hot_keys(self.raw, ["claim_id"]) if num_partitions else self.raw
        )
        claims = claim_codebook.encode(parse_stays(claims, rules))
        patients = patient_codebook.encode(patients)
        flagged = flag_matching(
            claims, patients, "patient_id", "has_patient", num_partitions
        )
        deduped = deduplicate(
            spread(flagged, ["claim_id"], num_partitions), ["claim_id"]
        )
        return derive_stays(
            patient_codebook.decode(claim_codebook.decode(deduped)), rules
        )

    def _codebook(
        self, raw: DataFrame, categories: Collection[str], codes_col: str
    ) -> Codebook:
        return fit_codebook(raw, list(filter(self._is_carried, categories)), codes_col)

    @cached_property
    def _tasks(self) -> int | None:
        return estimate_sort_partitions(self.raw)

    def _is_carried(self, column: str) -> bool:
        if self._columns is None or column in ("claim_id", "has_patient"):
            return True
        related_columns = AMOUNT_COLUMNS if column in AMOUNT_COLUMNS else (column,)
        return any(name in self._columns for name in related_columns)


class MasterCleaning(ClaimCleaning):
    """Claim cleaning that reuses the claim id partitioning from deduplication to join billing.

    Claims and billing are each shuffled by claim id once, and the clean claims, clean billing and
    master table are all filtered from one materialized table. ``columns`` also lists the billing
    columns to select. See ``build_master`` for ``dedupe_billing``.
    """

    def __init__(
        self,
        raw: DataFrame,
        patients: PatientCleaning,
        raw_billing: DataFrame,
        columns: Collection[str] | None = None,
        dedupe_billing: bool = False,
    ):
        super().__init__(raw, patients, columns)
        self.raw_billing = raw_billing
        self._dedupe_billing = dedupe_billing

    @cached_property
    def first_submissions(self) -> DataFrame:
        return self._billed.filter("is_lead")

    @cached_property
    def billing(self) -> DataFrame:
        """The repaired billing rows of the clean claims."""
        matched = self._billed.filter("has_patient AND is_pair AND has_child")
        return _select_existing_columns(matched, schemas.BILLING.names)

    @cached_property
    def master(self) -> DataFrame:
        df = (
            self.kept
            if self._dedupe_billing
            else self._billed.filter("has_patient AND is_pair")
        )
        if self._is_carried("charge_amount"):
            df = repair_amounts(df, self.charge_cap)
        return _select_existing_columns(df, schemas.MASTER.names)

    @cached_property
    def _billed(self) -> DataFrame:
        postings = repair_billing(self.raw_billing)
        order = latest_first_order(postings) if self._dedupe_billing else ["claim_id"]
        claims = self._deduplicated()
        joined = one_to_many_join_with_first_child(
            claims, postings, "claim_id", order, self._tasks
        )
        unused_columns = [
            name for name in postings.columns if not self._is_carried(name)
        ]
        return materialize(joined.drop(*unused_columns), "billed-claims", compact=True)

    @cached_property
    def _tasks(self) -> int | None:
        return estimate_sort_partitions(self.raw, self.raw_billing)


def clean_billing(billing: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the repaired billing rows that match ``claims``, without deduplicating them.

    ``claims`` must have one row per claim id.
    """
    matched = lookup_join(billing, claims.select("claim_id"), ["claim_id"], "left_semi")
    return repair_billing(matched)


def join_billing(claims: DataFrame, billing: DataFrame) -> DataFrame:
    """Left join claims to repaired billing, keeping unbilled claims and dropping orphan billing."""
    postings = repair_billing(billing).select("claim_id", *schemas.BILLING_FIELDS.names)
    return one_to_many_join(claims, postings, "claim_id")


def build_master(
    claims: DataFrame, billing: DataFrame, dedupe_billing: bool = False
) -> DataFrame:
    """Build the master table from enriched clean claims and raw billing.

    The join fans out to one row per billing row, so reports count a claim once per posting. Set
    ``dedupe_billing`` to join only each claim's latest posting instead.
    """
    postings = current_postings(repair_billing(billing)) if dedupe_billing else billing
    return _select_existing_columns(
        join_billing(claims, postings), schemas.MASTER.names
    )


def _select_existing_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    existing_columns = set(df.columns)
    return df.select(*[name for name in columns if name in existing_columns])
