"""Deterministic random sampling, splits, folds, shuffles and weighted sampling.

Each result depends only on the rows and the seed, never on row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from wardledger.functions.chance import DEFAULT_SEED, RowRandom
from wardledger.functions.columns import case_when
from wardledger.operators.joins import lookup_join
from wardledger.operators.ordering import slice_by_random_key
from wardledger.operators.quantiles import values_at_ranks
from wardledger.operators.reshape import repeat_rows
from wardledger.sources.scratch import materialize


def sample_condition(df: DataFrame, n: int, key: Column) -> Column:
    """Return a predicate matching the ``n`` rows with the lowest non-null ``key``, or all if fewer.

    Only the ``n``-th key is collected, so flagging the rows requires no join.
    """
    keys = df.select(key.alias("key")).filter(isnotnull("key"))
    cutoff_key = keys.orderBy("key").limit(n).agg(F.max("key")).first()[0]
    return coalesce(key <= lit(cutoff_key).cast("long"), lit(False))


def stratified_split(
    df: DataFrame, label: str, dice: RowRandom = RowRandom(), test_share: float = 0.2
) -> Column:
    """Return a ``split`` column that is ``test`` for exactly ``test_share`` of rows, rounded up.

    The rest are ``train``. Each class gets its proportional share of the test rows, rounded down,
    and leftover rows go to the largest remainders. ``label`` must be low-cardinality and non-null.
    """
    sizes = _count_by_class(df, label)
    n_rows = sum(sizes.values())
    n_test = math.ceil(Fraction(str(test_share)) * n_rows)
    shares = {cls: divmod(size * n_test, n_rows) for cls, size in sizes.items()}
    n_unallocated = n_test - sum(base_quota for base_quota, _ in shares.values())
    rounded_up_classes = sorted(shares, key=lambda cls: -shares[cls][1])[:n_unallocated]

    quotas = {}
    for cls, (base_quota, _) in shares.items():
        test_rows = base_quota + (cls in rounded_up_classes)
        quotas[cls] = {"test": test_rows, "train": sizes[cls] - test_rows}
    return (
        _assign_stratified_splits(df, label, dice.key("split"), quotas)
        .cast("string")
        .alias("split")
    )


def stratified_folds(
    df: DataFrame, label: str, dice: RowRandom = RowRandom(), folds: int = 5
) -> Column:
    """Return a 1-based ``fold`` column. Fold sizes differ by at most one, per class and overall."""
    quotas, n_assigned = {}, 0
    for cls, size in _count_by_class(df, label).items():
        # Assign remainder rows round-robin, starting at the fold where the previous class stopped.
        quotas[cls] = {
            fold + 1: size // folds + ((fold - n_assigned) % folds < size % folds)
            for fold in range(folds)
        }
        n_assigned += size
    return (
        _assign_stratified_splits(df, label, dice.key("folds"), quotas)
        .cast("int")
        .alias("fold")
    )


def _count_by_class(df: DataFrame, label: str) -> dict[Hashable, int]:
    return dict(sorted(df.groupBy(label).count().collect()))


def _assign_stratified_splits(
    df: DataFrame,
    label: str,
    key: Column,
    quotas: Mapping[Hashable, Mapping[Hashable, int]],
) -> Column:
    """Assign each class's rows to splits in key order, according to ``quotas``.

    Rows are compared with the key at each split boundary, so they are never sorted or shuffled.
    """
    boundary_ranks = {
        cls: {
            split: end - 1
            for split, end in zip(sizes, accumulate(sizes.values()))
            if sizes[split]
        }
        for cls, sizes in quotas.items()
    }
    ranks_by_class = {
        cls: list(ranks.values()) for cls, ranks in boundary_ranks.items()
    }
    boundary_keys = values_at_ranks(df, key, label, ranks_by_class)
    return case_when(
        ((col(label) == cls) & (key <= boundary_keys[cls, rank]), split)
        for cls, ranks in boundary_ranks.items()
        for split, rank in ranks.items()
    )


def shuffle_rows(
    df: DataFrame, dice: RowRandom = RowRandom(), position: str = "position"
) -> DataFrame:
    """Add each row's 1-based position in a random permutation of the whole table."""
    numbered = slice_by_random_key(df, dice.key("shuffle"), dice.ids).running_totals(
        _rows=lit(1)
    )
    return numbered.select(*df.columns, col("_rows_so_far").alias(position))


def weighted_sample(
    df: DataFrame, key: str, weight: str, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw ``n`` independent samples with replacement, returning ``draw`` and ``key`` for each.

    ``key`` must be unique and ``weight`` a positive integer. Each row is expanded into one indexed
    pool entry per unit of weight, and each draw selects a random index. This spreads the draws of
    a heavily weighted row over many join keys, which avoids skew.
    """
    spark = df.sparkSession
    pool = materialize(
        repeat_rows(df.select(key, weight), weight, "_copy").drop(weight), "pool"
    )
    pool_size = pool.count()
    indexed = shuffle_rows(pool, RowRandom((key, "_copy"), seed), "_ticket").select(
        "_ticket", key
    )
    draws = spark.range(1, n + 1).toDF("draw")
    random_index = RowRandom(("draw",), seed).below(max(pool_size, 1), "ticket") + 1
    sampled_indices = draws.withColumn("_ticket", random_index)
    return lookup_join(sampled_indices, indexed, ["_ticket"], "inner").select(
        "draw", key
    )
