import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import make_df
from wardledger.functions import dates, numbers, text
from wardledger.functions.chance import RowRandom
from wardledger.plans.repairs import AGE_BANDS, BMI_BANDS


def evaluate(spark, data_type, values, expression):
    df = make_df(spark, f"at int, x {data_type}", enumerate(values))
    return df.orderBy("at").select(expression.alias("y")).toArrow()["y"].to_pylist()


@pytest.mark.parametrize("places", [1, 2, 4])
def test_rounding_matches_numpy_on_ties(spark, places):
    values = (np.arange(-5000, 5000) / 10 ** (places + 1)).tolist()
    actual = evaluate(spark, "double", values, numbers.round_half_even("x", places))
    assert actual == np.round(values, places).tolist()
    assert all(math.copysign(1, value) == 1 for value in actual if value == 0)


def test_money_sum_is_exact_and_zero_for_empty_input(spark):
    amounts_df = spark.range(100_000, numPartitions=7).select(lit(0.1).alias("x"))
    assert amounts_df.agg(numbers.money_sum("x")).first()[0] == 10_000.0
    assert amounts_df.limit(0).agg(numbers.money_sum("x")).first()[0] == 0.0


def test_clip_and_null_outside_preserve_nulls(spark):
    values = [10.0, 15.0, 60.0, 70.0, None]
    assert evaluate(spark, "double", values, numbers.clip("x", 15, 60)) == [
        15,
        15,
        60,
        60,
        None,
    ]
    assert evaluate(spark, "double", values, numbers.clip("x")) == values
    actual = evaluate(spark, "double", values, numbers.null_outside("x", 15, 60))
    assert actual == [None, 15, 60, None, None]


def test_bucketize_upper_bounds_are_inclusive(spark):
    bmi = evaluate(
        spark,
        "double",
        [18.5, 25.0, 30.0, 30.1, None],
        numbers.bucketize("x", BMI_BANDS),
    )
    assert bmi == ["Underweight", "Normal", "Overweight", "Obese", None]
    ages = evaluate(
        spark, "int", [18, 30, 31, 75, 76], numbers.bucketize("x", AGE_BANDS)
    )
    assert ages == ["18-30", "18-30", "31-45", "61-75", "76+"]


def test_coerces_non_numeric_and_non_finite_values_to_zero(spark):
    values = ["1.5", "soon", "NaN", "Infinity", None]
    assert evaluate(spark, "string", values, numbers.coerce_numeric("x")) == [
        1.5,
        0,
        0,
        0,
        0,
    ]


def test_parses_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2023-2-03",
        " 2023-02-03",
        "2023-02-03\n",
        "2023-02-03T00",
        "0000-01-01",
    ]
    actual = evaluate(
        spark, "string", ["2024-02-29", "1582-10-10", *invalid], dates.parse_date("x")
    )
    assert actual == [date(2024, 2, 29), date(1582, 10, 10)] + [None] * len(invalid)


def test_formats_month_and_quarter_labels(spark):
    values = [date(2021, 3, 31), date(2023, 10, 1), None]
    assert evaluate(spark, "date", values, dates.month_label("x")) == [
        "2021-03",
        "2023-10",
        None,
    ]
    assert evaluate(spark, "date", values, dates.quarter_label("x")) == [
        "2021Q1",
        "2023Q4",
        None,
    ]


def test_normalize_category_ignores_case_and_surrounding_whitespace(spark):
    values = [" m ", "\tf", "m\u00a0", "male", "Ｍ", "", None]
    actual = evaluate(spark, "string", values, text.normalize_category("x", "MF", "?"))
    assert actual == ["M", "F", "M", "?", "?", "?", "?"]


def test_label_rounding_matches_python_float_formatting(spark):
    rates = [hundredths / 100 for hundredths in range(10_001)]
    assert evaluate(spark, "double", rates, text.percent_label("x")) == [
        f"{r:.1f}%" for r in rates
    ]
    trimmed_labels = evaluate(
        spark, "double", rates, text.percent_label("x", max_places=2)
    )
    assert trimmed_labels == [f"{rate}%" for rate in rates]

    amounts = [5000.0 * step for step in range(-2000, 2000)] + [1234.5e6, -0.01]
    millions_labels = evaluate(spark, "double", amounts, text.millions_label("x"))
    assert millions_labels == [f"${amount / 1e6:.2f}M" for amount in amounts]


def test_labels_use_thousands_separators_and_preserve_nulls(spark):
    counts = evaluate(spark, "bigint", [18079, 0, None], text.format_count("x"))
    assert counts == ["18,079", "0", None]
    assert evaluate(spark, "double", [1947.64], text.format_dollars("x")) == [
        "$1,947.64"
    ]


def test_row_random_is_uniform_and_independent_across_streams_and_seeds(spark):
    rng = RowRandom(("id",))
    columns = [
        rng.uniform("a"),
        rng.uniform("b"),
        RowRandom(("id",), seed=1).uniform("a"),
        col("id"),
    ]
    samples = spark.range(40_000).select(*columns).toDF("a", "b", "c", "id").toPandas()
    assert np.histogram(samples["a"], bins=10, range=(0, 1))[0] == pytest.approx(
        [4000] * 10, abs=300
    )
    assert np.abs(samples.corr().to_numpy() - np.eye(4)).max() < 0.025
