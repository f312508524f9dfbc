"""Row-level repairs of patients, claims and billing.

Table-level statistics, such as medians and the charge cap, are passed in as arguments so that the
batch, incremental and streaming jobs all apply the same row-level logic.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    least,
    lit,
    month,
    try_divide,
    when,
    year,
)

from wardledger.functions.dates import swap_if_inverted, parse_date, quarter_label
from wardledger.functions.numbers import bucketize, clip, null_outside, round_half_even
from wardledger.functions.text import normalize_category

UNKNOWN = "Unknown"
UNKNOWN_DIAGNOSIS = "Z99.9"
GENDERS = ("M", "F")

# Maps each band's label to its inclusive upper bound.
BMI_BANDS = {"Underweight": 18.5, "Normal": 25.0, "Overweight": 30.0, "Obese": math.inf}
AGE_BANDS = {"18-30": 30, "31-45": 45, "46-60": 60, "61-75": 75, "76+": math.inf}

PATIENT_CLASSES = ("is_high_risk", "bmi_category", "age_group")
STAY_DATES = ("admission_date", "discharge_date")


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning thresholds and an optional pattern for raw dates not in ``yyyy-MM-dd`` format."""

    age_range: tuple[int, int] = (18, 95)
    bmi_range: tuple[float, float] = (15.0, 60.0)
    high_risk_age: int = 65
    max_stay_days: int = 180
    charge_cap_quantile: float = 0.99
    outlier_z_score: float = 4.0
    date_pattern: str | None = None


def sanitize_measurements(rules: CleaningRules) -> dict[str, Column]:
    """Return expressions that set out-of-range ages to null and clip BMI, before imputation."""
    return {
        "age": null_outside("age", *rules.age_range),
        "bmi": clip("bmi", *rules.bmi_range),
    }


def repair_patients(
    patients: DataFrame, medians: Mapping[str, float | None], rules: CleaningRules
) -> DataFrame:
    """Impute and normalize patient columns, then derive the risk flag and bands from them."""
    imputed = {
        name: coalesce(value, lit(medians[name]))
        for name, value in sanitize_measurements(rules).items()
    }
    repaired = patients.withColumns(
        {
            "age": imputed["age"].cast("int"),
            "bmi": round_half_even(imputed["bmi"], 1),
            "gender": normalize_category("gender", GENDERS, UNKNOWN),
            "state": coalesce("state", lit(UNKNOWN)),
            "registration_date": parse_date("registration_date", rules.date_pattern),
        }
    )
    return classify_patients(repaired, rules)


def classify_patients(repaired: DataFrame, rules: CleaningRules) -> DataFrame:
    """Derive the ``PATIENT_CLASSES`` columns from the repaired patient columns."""
    has_condition = greatest("has_diabetes", "has_hypertension", "is_smoker") == 1
    is_high_risk = has_condition | (col("age") >= rules.high_risk_age)
    return repaired.withColumns(
        {
            "is_high_risk": when(is_high_risk, 1).otherwise(0),
            "bmi_category": bucketize("bmi", BMI_BANDS),
            "age_group": bucketize("age", AGE_BANDS),
        }
    )


def repair_stays(claims: DataFrame, rules: CleaningRules) -> DataFrame:
    """Parse and order the stay dates, derive length of stay and date parts, and fill diagnoses.

    ``dates_swapped`` flags rows whose discharge date preceded their admission date.
    """
    return derive_stays(parse_stays(claims, rules), rules)


def parse_stays(claims: DataFrame, rules: CleaningRules) -> DataFrame:
    """Parse the stay dates. This step of ``repair_stays`` reduces row size."""
    return claims.withColumns(
        {name: parse_date(name, rules.date_pattern) for name in STAY_DATES}
    )


def derive_stays(parsed: DataFrame, rules: CleaningRules) -> DataFrame:
    """Swap inverted dates, add derived columns and fill missing diagnoses.

    This step of ``repair_stays`` increases row size.
    """
    admission, discharge = swap_if_inverted(*STAY_DATES)
    with_ordered_dates = parsed.withColumns(
        {
            "admission_date": admission,
            "discharge_date": discharge,
            "dates_swapped": col("discharge_date") < col("admission_date"),
        }
    )
    stay_days = datediff("discharge_date", "admission_date")
    return with_ordered_dates.withColumns(
        {
            "length_of_stay": clip(stay_days, high=rules.max_stay_days),
            "icd10_primary": coalesce("icd10_primary", lit(UNKNOWN_DIAGNOSIS)),
            "admission_year": year("admission_date"),
            "admission_month": month("admission_date"),
            "admission_quarter": quarter_label("admission_date"),
        }
    )


def capped_charge(cap: float | None) -> Column:
    return round_half_even(clip("charge_amount", high=cap), 2)


def repair_amounts(claims: DataFrame, cap: float | None) -> DataFrame:
    """Cap the charge, limit reimbursement to it, and derive the revenue gap and collection rate.

    A null reimbursement is imputed as the full charge, so it does not count as lost revenue.
    """
    charge = capped_charge(cap)
    capped = claims.withColumns(
        {"charge_amount": charge, "reimbursed_amt": least("reimbursed_amt", charge)}
    )
    return capped.withColumns(
        {
            "revenue_gap": round_half_even(
                col("charge_amount") - col("reimbursed_amt"), 2
            ),
            "collection_rate": round_half_even(
                try_divide("reimbursed_amt", "charge_amount"), 4
            ),
        }
    )


def repair_billing(billing: DataFrame) -> DataFrame:
    return billing.withColumn("payment_delay_days", clip("payment_delay_days", low=0.0))
