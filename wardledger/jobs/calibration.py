"""Calibrate each screening tool's risk scores to probabilities using isotonic regression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from wardledger.functions.columns import all_not_null
from wardledger.models.evaluation import claim_outcomes
from wardledger.models.isotonic import apply_isotonic, fit_isotonic
from wardledger.operators.joins import lookup_join
from wardledger.schemas import BIGINT, DOUBLE, INT, TEXT, schema
from wardledger.sources.folders import child
from wardledger.sources.journal import publishing
from wardledger.sources.scratch import materialize, releasing_scratch
from wardledger.sources.tables import read_table, write_table

MAPPING_SCHEMA = schema(tool=TEXT, knot=DOUBLE, value=DOUBLE)
SCORES_SCHEMA = schema(
    screening_id=BIGINT, tool=TEXT, risk=DOUBLE, label=INT, calibrated=DOUBLE
)


@releasing_scratch()
def run_calibration(
    screenings: DataFrame, claims: DataFrame, out_dir: str
) -> DataFrame:
    """Write each tool's ``mapping`` and the calibrated ``scores``, and return the scores.

    Unlabelled screenings are excluded from fitting but are still calibrated.
    """
    spark = screenings.sparkSession
    valid_df = screenings.filter(all_not_null("tool", "risk"))
    joined_df = lookup_join(valid_df, claim_outcomes(claims), ["claim_id"]).distinct()
    joined_df = materialize(
        joined_df.select("screening_id", "tool", "risk", "label"), "screenings"
    )
    with publishing(spark, out_dir):
        mapping_df = fit_isotonic(joined_df.filter(isnotnull("label")), "tool", "risk")
        write_table(mapping_df, out_dir, "mapping")
        path = write_table(calibrate(joined_df, out_dir), out_dir, "scores")
    return read_table(spark, path, SCORES_SCHEMA)


def calibrate(screenings: DataFrame, out_dir: str) -> DataFrame:
    """Add a ``calibrated`` column from ``tool`` and ``risk`` using the mapping in ``out_dir``."""
    mapping_df = read_table(
        screenings.sparkSession, child(out_dir, "mapping"), MAPPING_SCHEMA
    )
    return apply_isotonic(screenings, mapping_df, "tool", "risk")
