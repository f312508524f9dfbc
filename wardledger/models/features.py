"""Feature engineering for the readmission models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    get,
    isnotnull,
    lit,
    octet_length,
    repeat,
    rpad,
)

from wardledger.concurrency import run_concurrently
from wardledger.functions.columns import constant_array, explode_rows
from wardledger.operators.joins import broadcast_threshold, lookup_join
from wardledger.operators.ordering import add_row_numbers
from wardledger.operators.quantiles import exact_medians
from wardledger.operators.reshape import literal_rows
from wardledger.schemas import INT, TEXT, schema
from wardledger.sources.scratch import materialize

LABEL_COLUMN = "readmit_30day"

# Master table columns used as model inputs, in feature vector order.
NUMERIC_FEATURES = (
    "age",
    "bmi",
    "length_of_stay",
    "charge_amount",
    "reimbursed_amt",
    "revenue_gap",
    "collection_rate",
    "has_diabetes",
    "has_hypertension",
    "is_smoker",
    "is_high_risk",
    "claim_denied",
    "admission_month",
)
CATEGORICAL_FEATURES = (
    "gender",
    "payer_type",
    "department",
    "bmi_category",
    "age_group",
)
MODEL_COLUMNS = (LABEL_COLUMN, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

# One row per one-hot encoded value; ``place`` is its zero-based index within its category.
INDICATOR_SCHEMA = schema(category=TEXT, value=TEXT, place=INT)
_BYTES_PER_ROW = 32

# Compact feature array: the imputed numeric features, then each category's indicator index.
VALUES_COLUMN = "_values"
# Up to this many features, a dense vector is cheaper to build and to score than a sparse one.
MAX_DENSE_FEATURES = 128


def labelled_rows(master: DataFrame) -> DataFrame:
    """Select ``claim_id``, ``label`` and the feature columns from master rows that have a label."""
    labelled = master.filter(isnotnull(LABEL_COLUMN))
    return labelled.select(
        "claim_id",
        col(LABEL_COLUMN).alias("label"),
        *NUMERIC_FEATURES,
        *CATEGORICAL_FEATURES,
    )


@dataclass(frozen=True)
class FeatureSpec:
    """Encoding parameters fitted on training data, so that new data is encoded consistently.

    Null numeric features are imputed with the column median. Categorical features are one-hot
    encoded, dropping the first value in code point order; that value, nulls and unseen values
    encode as all zeros. The vocabulary is held in the ``indicators`` DataFrame to support any
    cardinality. Per category, ``widths`` is the number of indicators and ``value_bytes`` is the
    estimated vocabulary size in bytes.
    """

    medians: dict[str, float]
    indicators: DataFrame = field(compare=False)
    widths: dict[str, int]
    value_bytes: dict[str, int]

    @classmethod
    def fit(cls, df: DataFrame) -> FeatureSpec:
        medians, indicators = run_concurrently(
            df.sparkSession,
            lambda: exact_medians(df, {name: name for name in NUMERIC_FEATURES}),
            lambda: _build_indicators(df),
        )
        return cls(
            {name: median or 0.0 for name, median in medians.items()}, *indicators
        )

    @property
    def size(self) -> int:
        return len(NUMERIC_FEATURES) + sum(self.widths.values())

    @property
    def is_narrow(self) -> bool:
        return self.size <= MAX_DENSE_FEATURES

    def names(self) -> DataFrame:
        """Return each ``feature`` name with its ``index`` in the feature vector."""
        names = literal_rows(
            self.indicators.sparkSession,
            ["index", "feature"],
            enumerate(NUMERIC_FEATURES),
        )
        offset = len(NUMERIC_FEATURES)
        for category, width in self.widths.items():
            name = concat_ws("_", "category", "value")
            names = names.union(
                self._values_of(category).select(col("place") + offset, name)
            )
            offset += width
        return names

    def with_digits(self, df: DataFrame) -> DataFrame:
        """Impute the numeric features and add ``indicators``, the one-hot encoding as a bit string."""
        bit_strings = []
        for category, width in self.widths.items():
            prefix = concat(repeat(lit("0"), col(_place(category))), lit("1"))
            bit_strings.append(rpad(prefix, width, "0"))
        imputed = self._placed(df).withColumns(
            {name: self._filled(name) for name in NUMERIC_FEATURES}
        )
        return imputed.select(
            *df.columns, concat(lit(""), *bit_strings).alias("indicators")
        )

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add ``features``, a sparse vector of the imputed numeric features and then the indicators."""
        return self._with_sparse_vector(self._placed(df), df.columns)

    def with_values(self, df: DataFrame) -> DataFrame:
        """Add ``VALUES_COLUMN`` and a dense or sparse ``features`` vector, whichever is cheaper."""
        imputed = list(map(self._filled, NUMERIC_FEATURES))
        output_cols = [*df.columns, VALUES_COLUMN]
        indexed = self._placed(df).withColumn(
            VALUES_COLUMN, array(*imputed, *map(_place, self.widths))
        )
        if not self.is_narrow:
            return self._with_sparse_vector(indexed, output_cols)
        indicators = [
            expr(f"double({_place(category)} = {index})")
            for category, width in self.widths.items()
            for index in range(width)
        ]
        return indexed.select(
            *output_cols, self._sized(array_to_vector(array(*imputed, *indicators)))
        )

    def weighted_sum(self, weights: Sequence[float]) -> Column:
        """Compute the dot product of a row's features and ``weights`` from ``VALUES_COLUMN``."""
        values, offset = col(VALUES_COLUMN), len(NUMERIC_FEATURES)
        terms = [values[i] * weight for i, weight in enumerate(weights[:offset])]
        for i, width in enumerate(self.widths.values(), offset):
            category_weights = constant_array(
                [*weights[offset : offset + width], 0.0], "double"
            )
            terms.append(get(category_weights, values[i].cast("int")))
            offset += width
        return sum(terms)

    def _with_sparse_vector(
        self, indexed: DataFrame, output_cols: list[str]
    ) -> DataFrame:
        imputed = {f"_{name}_filled": self._filled(name) for name in NUMERIC_FEATURES}
        encoded = indexed.withColumns(imputed)
        one_hot_cols = [f"_{category}_one_hot" for category in self.widths]
        if one_hot_cols:
            encoder = OneHotEncoder(
                inputCols=list(map(_place, self.widths)), outputCols=one_hot_cols
            )
            encoded = encoder.fit(encoded).transform(encoded)
        assembler = VectorAssembler(
            inputCols=[*imputed, *one_hot_cols], outputCol="features"
        )
        return assembler.transform(encoded).select(
            *output_cols, self._sized(col("features"))
        )

    def _sized(self, vector: Column) -> Column:
        # Size metadata saves estimators a scan. Feature names are omitted as they bloat every plan.
        return vector.alias("features", metadata={"ml_attr": {"num_attrs": self.size}})

    def _filled(self, feature: str) -> Column:
        return coalesce(feature, lit(self.medians[feature]))

    def _values_of(self, category: str) -> DataFrame:
        return self.indicators.filter(col("category") == category)

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add each category's indicator index; values without an indicator get the last index + 1."""
        index_exprs = {}
        for category, width in self.widths.items():
            index_col = _place(category)
            vocabulary = (
                self._values_of(category)
                .select("value", "place")
                .toDF(category, index_col)
            )
            if self.value_bytes[category] <= broadcast_threshold(df):
                df = df.join(broadcast(vocabulary), category, "left")
            else:
                df = materialize(lookup_join(df, vocabulary, [category]), "placed")
            metadata = {"ml_attr": {"type": "nominal", "num_vals": width + 1}}
            index_exprs[index_col] = coalesce(index_col, lit(width)).alias(
                index_col, metadata=metadata
            )
        return df.select(*(index_exprs.get(name, name) for name in df.columns))


def build_feature_table(master: DataFrame) -> DataFrame:
    """Encode labelled master rows in readable form: imputed numerics and an indicator bit string."""
    labelled = materialize(labelled_rows(master), "labelled-rows")
    encoded = FeatureSpec.fit(labelled).with_digits(labelled)
    return encoded.select("claim_id", "label", *NUMERIC_FEATURES, "indicators")


def compute_class_weights(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Compute each class's row count, share and balanced weight (equal total weight per class)."""
    by_class = df.filter(isnotnull(label_col)).groupBy(col(label_col).alias("label"))
    global_window = Window.partitionBy()
    n_rows = col("n_rows")
    n_total = F.sum("n_rows").over(global_window)
    return by_class.agg(count("*").alias("n_rows")).withColumns(
        {
            "share": n_rows / n_total,
            "weight": n_total / (count("*").over(global_window) * n_rows),
        }
    )


def _build_indicators(
    df: DataFrame,
) -> tuple[DataFrame, dict[str, int], dict[str, int]]:
    """Return the ``INDICATOR_SCHEMA`` table with each non-empty category's row count and byte size."""
    unpivoted = df.select(
        explode_rows(["category", "value"], [(c, col(c)) for c in CATEGORICAL_FEATURES])
    )
    numbered = add_row_numbers(
        unpivoted.dropna().distinct(), ["category"], ["value"], "place"
    )
    indicators = numbered.filter("place > 1").withColumn("place", col("place") - 2)
    indicators = materialize(indicators, "indicators")
    size_bytes = F.sum(octet_length("value") + _BYTES_PER_ROW)
    stats = indicators.groupBy("category").agg(count("*"), size_bytes).collect()
    stats.sort(key=lambda row: CATEGORICAL_FEATURES.index(row.category))
    return (
        indicators,
        {c: width for c, width, _ in stats},
        {c: n_bytes for c, _, n_bytes in stats},
    )


def _place(category: str) -> str:
    return f"_{category}_place"
