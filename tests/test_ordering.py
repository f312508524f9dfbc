import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from tests.support import index_by_key, make_df
from wardledger.operators import quantiles
from wardledger.operators.ordering import sort_into_slices

finite_floats = st.floats(min_value=-1e300, max_value=1e300)


@pytest.fixture(params=[0, quantiles.MAX_FETCHED_ROWS], ids=["narrowed", "fetched"])
def either_ending(request, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_FETCHED_ROWS", request.param)


def test_running_totals_and_lead_values_span_slice_boundaries(spark, as_if_large):
    rng = random.Random(1)
    groups = (
        ["large"] * 900 + [None] * 90 + [f"g{n % 20}" for n in range(50)] + ["single"]
    )
    data = [(idx, group, rng.randrange(-5, 9)) for idx, group in enumerate(groups)]
    sliced = sort_into_slices(
        make_df(spark, "id int, grp string, x int", data), ["grp"], [desc("id")]
    )
    assert sliced.rows.filter("grp = 'large'").select("_slice").distinct().count() > 2

    with_lead = sliced.with_neighbours(
        col("x"), following="next_x", is_first="is_first"
    )
    rows_by_id = index_by_key(with_lead.running_totals(x=col("x")), "id")
    for group in set(groups):
        group_rows = sorted((row for row in data if row[1] == group), reverse=True)
        values = [x for _, _, x in group_rows]
        records = [rows_by_id[idx] for idx, _, _ in group_rows]
        assert [r["x_so_far"] for r in records] == list(accumulate(values))
        assert {r["x_total"] for r in records} == {sum(values)}
        assert [r["next_x"] for r in records] == [*values[1:], None]
        assert [r["is_first"] for r in records] == [True] + [False] * (len(values) - 1)


@given(
    st.lists(finite_floats | st.none(), max_size=60), st.sampled_from([0, 0.5, 0.99, 1])
)
@example([100.0, 200.0, 300.0, 400.0, 500.0], 0.99)
@example([1 + n * 2.0**-52 for n in range(40)] + [1.0001, 1 + 1e-8], 0.5)
@example([-0.0, 0.0, 5e-324, 1e-323, -5e-324, -1e-300, 1e-300], 0.5)
@example([None, None], 0.5)
def test_exact_quantile_matches_numpy(spark, either_ending, values, q):
    non_null = [value for value in values if value is not None]
    actual = quantiles.exact_quantile(make_df(spark, "x double", zip(values)), "x", q)
    assert actual == (
        pytest.approx(np.quantile(non_null, q), rel=1e-14, abs=0) if non_null else None
    )


def test_values_at_ranks_distinguishes_integers_beyond_double_precision(
    spark, either_ending
):
    values = [2**62 + n for n in range(50)] + [-(2**63), 2**63 - 1]
    df = make_df(spark, "x bigint, series int", [(value, 0) for value in values])
    actual = quantiles.values_at_ranks(df, "x", "series", {0: range(len(values))})
    assert [actual[0, rank] for rank in range(len(values))] == sorted(values)


def test_exact_quantile_treats_weights_as_frequencies(spark, either_ending):
    counts = [(1.0, 5), (1.0001, 1), (1.0002, 3), (9.0, 2)]
    actual = quantiles.exact_quantile(
        make_df(spark, "x double, n bigint", counts), "x", 0.55, "n"
    )
    assert actual == pytest.approx(
        np.quantile(np.repeat(*zip(*counts)), 0.55), rel=1e-14
    )


def test_exact_medians_handles_multiple_columns(spark):
    df = make_df(
        spark, "a int, b double, c double", [(n, n / 8, None) for n in (1, 2, 3, 4)]
    )
    medians = quantiles.exact_medians(df, {name: name for name in "abc"})
    assert medians == {"a": 2.5, "b": 0.3125, "c": None}
