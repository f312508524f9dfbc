"""Compare expected payments under payer contracts with actual reimbursements.

Multiplying a fee in cents by a rate in hundredths gives an integer number of ten-thousandths, so
all arithmetic and comparisons in this module are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from wardledger.functions.numbers import (
    from_units,
    money_sum,
    sum_or_zero,
    to_cents,
    to_units,
)
from wardledger.operators.joins import lookup_join

DECIMAL_PLACES = 4


def expected_payment(claims: DataFrame, fees: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each claim's fee, contract rate, expected amount and shortfall; null if unmatched."""
    return _add_contract_pricing(claims, fees, rates, "left").select(
        "row_seq",
        "claim_id",
        "fee",
        "rate",
        from_units("expected", DECIMAL_PLACES).alias("expected_amt"),
        from_units("shortfall", DECIMAL_PLACES).alias("shortfall"),
    )


def payer_underpayment(
    claims: DataFrame, fees: DataFrame, rates: DataFrame
) -> DataFrame:
    """Aggregate underpayments by payer and procedure. Overpayments do not offset them."""
    priced = _add_contract_pricing(
        claims.filter(isnotnull("reimbursed_amt")), fees, rates, "inner"
    )
    underpayment = when(col("shortfall") > 0, col("shortfall"))
    return priced.groupBy("payer_type", "cpt_code").agg(
        count("*").alias("n_claims"),
        from_units(F.sum("expected"), DECIMAL_PLACES).alias("total_expected"),
        money_sum("reimbursed_amt").alias("total_reimbursed"),
        count(underpayment).alias("n_underpaid"),
        from_units(sum_or_zero(underpayment), DECIMAL_PLACES).alias("total_shortfall"),
    )


def _add_contract_pricing(
    claims: DataFrame, fees: DataFrame, rates: DataFrame, how: str
) -> DataFrame:
    joined = lookup_join(
        lookup_join(claims, fees, ["cpt_code"], how), rates, ["payer_type"], how
    )
    expected = to_cents("fee") * to_units("rate", 2)
    shortfall = expected - to_cents("reimbursed_amt") * 100
    return joined.withColumns({"expected": expected, "shortfall": shortfall})
