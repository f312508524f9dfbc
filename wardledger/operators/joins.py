"""Equi-joins that handle skewed join keys.

A shuffle join sends all rows of a key to one task. Adaptive query execution can split a skewed
partition, but not when the other side comes straight from an aggregation, nor on the nullable side
of an outer join. These operators detect hot keys first and join their rows separately.

Hot keys are detected by sampling. The sample only affects the join strategy, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from wardledger.functions.columns import all_not_null, constant_array
from wardledger.operators.ranking import deduplicate
from wardledger.sources.scratch import is_parquet_scan

HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 1_000
SAMPLED_ROWS_PER_HOT_KEY = 50
# Target number of rows per salt bucket, for each key on each side of a many-to-many join.
ROWS_PER_HAND = 2_000
# A task can sort this many rows from each side of a join in a few hundred megabytes.
SORTED_ROWS_PER_TASK = 750_000


def broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_in_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's broadcast threshold."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= broadcast_threshold(df)
    )


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(*tables: DataFrame) -> int | None:
    """Estimate the partitions needed to sort without spilling; None if the session setting suffices.

    Only Parquet scans are counted, since counting other DataFrames would recompute their lineage.
    """
    row_counts = [
        df.count() for df in tables if not fits_in_broadcast(df) and is_parquet_scan(df)
    ]
    num_partitions = math.ceil(max(row_counts, default=0) / SORTED_ROWS_PER_TASK)
    return num_partitions if num_partitions > shuffle_partitions(tables[0]) else None


def spread(df: DataFrame, keys: Sequence[str], tasks: int | None) -> DataFrame:
    """Repartition by ``keys`` for a join or window; without ``tasks``, defer to the planner."""
    return df.repartition(tasks, *keys) if tasks else df


def hot_values(df: DataFrame, value: Column) -> list[Any]:
    """Return up to ``MAX_HOT_KEYS`` values estimated to have at least ``HOT_KEY_ROWS`` rows."""
    return (
        []
        if fits_in_broadcast(df)
        else list(_estimate_hot_key_counts(df, value, HOT_KEY_ROWS))
    )


def deduplicate_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str] = ("row_seq",),
) -> DataFrame:
    """Deduplicate only rows where ``keys[0]`` is hot, to avoid skew when shuffling by that key."""
    key_hash = xxhash64(keys[0])
    hot_hashes = hot_values(rows, key_hash)
    if not hot_hashes:
        return rows
    is_hot = key_hash.isin(hot_hashes)
    return rows.filter(~is_hot).unionByName(
        deduplicate(rows.filter(is_hot), keys, order_by)
    )


def deduplicate_balanced(rows: DataFrame, key: str, tasks: int | None) -> DataFrame:
    """Deduplicate by ``key``, balancing the work across ``tasks`` partitions if given."""
    return deduplicate(
        spread(deduplicate_hot_keys(rows, [key]), [key], tasks) if tasks else rows,
        [key],
    )


def _estimate_hot_key_counts(
    df: DataFrame, value: Column, min_rows: int
) -> dict[Any, float]:
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    counts = (
        df.select(value.alias("value"))
        .sample(fraction, seed=0)
        .groupBy("value")
        .count()
    )
    hot_counts = counts.filter(col("count") >= min_rows * fraction).orderBy(
        desc("count")
    )
    return {
        value: count / fraction
        for value, count in hot_counts.limit(MAX_HOT_KEYS).collect()
    }


def _collect_hot_keys(summary: DataFrame, value: Column, counted: str) -> list[Any]:
    hot_counts = summary.filter(col(counted) >= HOT_KEY_ROWS).select(value, counted)
    return [
        row[0]
        for row in hot_counts.orderBy(desc(counted)).limit(MAX_HOT_KEYS).collect()
    ]


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Join on same-named key columns, keeping the left ones; ``null_safe`` matches null to null."""
    if not null_safe:
        return left.join(right, list(keys), how)
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(and_, [col(key).eqNullSafe(col(aliases[key])) for key in keys])
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    counted: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Perform a many-to-one ``inner``, ``left``, ``left_semi`` or ``left_anti`` join.

    ``lookup`` must have at most one row per key, with the same key types as ``rows``. It therefore
    has at most ``MAX_HOT_KEYS`` rows for the hot keys, and those rows are broadcast.

    If ``lookup`` is a materialized aggregate of ``rows``, pass its per-key row count column as
    ``counted``. Hot keys are then read from that column instead of by sampling ``rows``, and the
    column is dropped. See ``spread`` for ``tasks``.
    """

    def shuffle_join(left: DataFrame, right: DataFrame) -> DataFrame:
        return join_on(
            spread(left, keys, tasks), spread(right, keys, tasks), keys, how, null_safe
        )

    key_hash, summary = xxhash64(*keys), lookup
    lookup = summary.drop(counted) if counted else summary
    if fits_in_broadcast(lookup):
        return join_on(rows, lookup, keys, how, null_safe)
    hot_hashes = (
        _collect_hot_keys(summary, key_hash, counted)
        if counted
        else hot_values(rows, key_hash)
    )
    if not hot_hashes:
        return shuffle_join(rows, lookup)
    is_hot = key_hash.isin(hot_hashes)
    shuffle_joined = shuffle_join(rows.filter(~is_hot), lookup.filter(~is_hot))
    broadcast_joined = join_on(
        rows.filter(is_hot), broadcast(lookup.filter(is_hot)), keys, how, null_safe
    )
    return shuffle_joined.unionByName(broadcast_joined)


def keep_matching(
    child: DataFrame, parent: DataFrame, key: str, null_safe: bool = False
) -> DataFrame:
    """Return the child rows whose key exists in ``parent`` (left semi join)."""
    return lookup_join(
        child, parent.select(key).distinct(), [key], "left_semi", null_safe
    )


def find_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose key is null or missing from ``parent`` (left anti join)."""
    return lookup_join(child, parent.select(key).distinct(), [key], "left_anti")


def flag_matching(
    rows: DataFrame, lookup: DataFrame, key: str, flag: str, tasks: int | None = None
) -> DataFrame:
    """Perform a left ``lookup_join`` and mark matched rows in the boolean column ``flag``."""
    joined = lookup_join(rows, lookup.withColumn(flag, lit(True)), [key], tasks=tasks)
    return joined.withColumn(flag, isnotnull(flag))


def one_to_many_join(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join parents to children: one row per child, or one with nulls if a parent has none.

    ``parents`` must have at most one row per key, which bounds the size of the hot key broadcast.
    A hot key is known to have children, so an inner join on those keys drops no parents.
    """
    children = children.filter(isnotnull(key))
    hot_keys = hot_values(children, col(key))
    if not hot_keys:
        return parents.join(children, key, "left")
    is_hot = col(key).isin(hot_keys)
    shuffle_joined = parents.filter(isnull(key) | ~is_hot).join(
        children.filter(~is_hot), key, "left"
    )
    broadcast_joined = children.filter(is_hot).join(
        broadcast(parents.filter(is_hot)), key
    )
    return shuffle_joined.unionByName(broadcast_joined)


def one_to_many_join_with_first_child(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    tasks: int | None = None,
) -> DataFrame:
    """Join parents to all children and to their first child at once, reusing their partitioning.

    Rows flagged ``is_pair`` match the output of ``one_to_many_join``. Rows flagged ``is_lead`` hold
    each parent once, with its first child by ``order_by`` if it has any. A lead row is also a pair
    unless its key is hot. ``has_child`` marks rows that matched a child. If ``parents`` was
    repartitioned with ``spread``, pass the same ``tasks``.
    """
    children = children.filter(isnotnull(key)).withColumn("has_child", lit(True))
    hot_keys = hot_values(children, col(key))
    is_hot = col(key).isin(hot_keys) if hot_keys else lit(False)
    is_first_child = row_number().over(Window.partitionBy(key).orderBy(*order_by)) == 1

    def add_flags(rows: DataFrame, is_lead: Column | bool, is_pair: bool) -> DataFrame:
        flags = {
            "is_lead": is_lead,
            "is_pair": is_pair,
            "has_child": isnotnull("has_child"),
        }
        return rows.withColumns({name: lit(flag) for name, flag in flags.items()})

    # Rank children before the join so both share one sort and the wide joined rows are never sorted.
    ranked = spread(children.filter(~is_hot), [key], tasks).withColumn(
        "is_lead", is_first_child
    )
    shuffle_joined = parents.filter(isnull(key) | ~is_hot).join(ranked, key, "left")
    joined = add_flags(shuffle_joined, coalesce("is_lead", lit(True)), is_pair=True)
    if not hot_keys:
        return joined
    hot_parents = broadcast(parents.filter(is_hot))
    hot_children = children.filter(is_hot)
    hot_leads = add_flags(
        deduplicate(hot_children, [key], order_by).join(hot_parents, key),
        True,
        is_pair=False,
    )
    hot_pairs = add_flags(hot_children.join(hot_parents, key), False, is_pair=True)
    return joined.unionByName(hot_leads).unionByName(hot_pairs)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    left_id: str,
    right_id: str,
) -> DataFrame:
    """Perform a many-to-many inner join, salting keys that are skewed on either or both sides.

    The cost of a key is the product of its row counts on the two sides. Its rows are therefore
    hashed into salt buckets by their id column, and each pair of left and right buckets is joined
    independently. Small tables are salted too, since their product can still be large.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    left = left.filter(all_not_null(*keys))
    right = right.filter(all_not_null(*keys))
    left_buckets = _salt_bucket_count(left, keys)
    right_buckets = _salt_bucket_count(right, keys)
    if left_buckets is None and right_buckets is None:
        return left.join(right, keys)
    left, right = _salt_and_replicate(left, right, left_buckets, left_id, "_left_hand")
    right, left = _salt_and_replicate(
        right, left, right_buckets, right_id, "_right_hand"
    )
    join_keys = [*keys, "_left_hand", "_right_hand"]
    tasks = shuffle_partitions(left)
    joined = left.repartition(tasks, *join_keys).join(
        right.repartition(tasks, *join_keys), join_keys
    )
    return joined.drop("_left_hand", "_right_hand")


def _salt_bucket_count(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of salt buckets for each key, or None if no key needs salting."""
    key_hash = xxhash64(*keys)
    counts = _estimate_hot_key_counts(rows, key_hash, ROWS_PER_HAND)
    if not counts:
        return None
    max_buckets = 4 * shuffle_partitions(rows)
    num_buckets = [
        min(max_buckets, math.ceil(count / ROWS_PER_HAND)) for count in counts.values()
    ]
    buckets_by_hash = map_from_arrays(
        constant_array(list(counts), "long"), constant_array(num_buckets, "int")
    )
    return when(key_hash.isin(*counts), buckets_by_hash[key_hash]).otherwise(1)


def _salt_and_replicate(
    rows: DataFrame,
    other_side: DataFrame,
    num_buckets: Column | None,
    id_col: str,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    num_buckets = lit(1) if num_buckets is None else num_buckets
    return (
        rows.withColumn(salt_col, pmod(F.hash(id_col), num_buckets)),
        other_side.withColumn(salt_col, explode(sequence(lit(0), num_buckets - 1))),
    )
