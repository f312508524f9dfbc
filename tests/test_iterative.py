"""Tests for operators that iterate until convergence."""

import random
import statistics
from collections import defaultdict

import pytest

from tests.support import index_by_key, make_df, rows
from wardledger.operators.components import connected_components
from wardledger.operators.outliers import find_outliers_iteratively


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    shuffled = random.Random(3).sample(range(1000, 1100), 100)
    expected = [range(300), shuffled, range(2000, 2200), [3000, 3001, 3002], [-1, -2]]
    edges = [(n, n + 1) for n in range(299)] + list(zip(shuffled, shuffled[1:]))
    edges += [(2100, leaf) for leaf in range(2000, 2200)]
    edges += [
        (3000, 3001),
        (3001, 3002),
        (3002, 3000),
        (-1, -2),
        (-2, -1),
        (5000, 5000),
        (None, 7),
    ]

    members = defaultdict(set)
    components_df = connected_components(
        make_df(spark, "x long, y long", edges), "x", "y"
    )
    for node, component in rows(components_df):
        members[component].add(node)
    assert sorted(map(sorted, members.values())) == sorted(map(sorted, expected))


def reference_outlier_screen(amounts: dict[int, float]) -> dict[int, tuple]:
    removed, round_no = {}, 0
    while len(amounts) > 1 and (stddev := statistics.stdev(amounts.values())):
        round_no += 1
        mean = statistics.mean(amounts.values())
        z_scores = {idx: (amount - mean) / stddev for idx, amount in amounts.items()}
        outliers = {
            idx: (round_no, pytest.approx(z))
            for idx, z in z_scores.items()
            if abs(z) > 4
        }
        if not outliers:
            break
        removed |= outliers
        amounts = {
            idx: amount for idx, amount in amounts.items() if idx not in outliers
        }
    return removed


def test_outlier_detection_iterates_until_convergence(spark):
    groups = {
        "layered": [10.0, 10.01] * 30 + [20.0, 2e3, 2e5, 2e7, -2e9],
        "equal but one": [1e9 + 0.1] * 40 + [1e9 + 0.11],
        "exactly four deviations": [0.0] * 31 + [8.0, -8.0],
        "equal": [0.1] * 30,
        "single": [5.0],
    }
    pairs = [(group, amount) for group, amounts in groups.items() for amount in amounts]
    data = [
        (idx, *pair)
        for idx, pair in enumerate([*pairs, (None, 1e6), ("layered", None)])
    ]
    expected = {}
    for group in groups:
        expected |= reference_outlier_screen(
            {idx: x for idx, g, x in data if g == group and x is not None}
        )

    outliers_df = find_outliers_iteratively(
        make_df(spark, "id int, grp string, x double", data), "grp", "x", 4.0
    )
    actual = {
        idx: (row["round_no"], row["z_score"])
        for idx, row in index_by_key(outliers_df, "id").items()
    }
    assert actual == expected
    assert max(round_no for round_no, _ in actual.values()) == 5
