"""Synthetic data and helpers for testing the large-table code path."""

from dataclasses import replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod
from wardledger.models.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    LABEL_COLUMN,
)
from wardledger.sources.scratch import materialize


def make_synthetic_master(spark, n_rows=6_000, n_departments=40):
    """Build a master table with low-cardinality numeric features so all binning methods agree."""
    columns = {
        name: pmod(F.hash("id", lit(name)), 20) for name in (*NUMERIC_FEATURES, "luck")
    }
    columns |= {
        name: pmod(F.hash("id", lit(name)), 3).cast("string")
        for name in CATEGORICAL_FEATURES
    }
    columns |= {"claim_id": F.hex("id"), "department": F.hex(col("id") % n_departments)}
    risk_expr = "age + bmi / 2 + 20 * int(department = 'F') + 6 * int(gender = '1')"
    df = spark.range(n_rows, numPartitions=2).withColumns(
        columns | {"is_smoker": lit(1)}
    )
    return df.withColumn(LABEL_COLUMN, expr(f"int({risk_expr} > 3 * luck)"))


def predict_probabilities(model, df):
    scored_df = model.transform(df).select(
        "claim_id", vector_to_array("probability")[1]
    )
    return [probability for _, probability in sorted(scored_df.collect())]
