"""Filter a wide table to a small subset by key, without shuffling the remaining rows.

A bounded-size bitmap is broadcast as a Bloom-style prefilter. It only selects candidate rows;
the final matches are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    isnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from wardledger.operators.joins import fits_in_broadcast, join_on, lookup_join
from wardledger.operators.reshape import number_duplicates
from wardledger.sources.scratch import materialize, ensure_materialized

BITMAP_WORDS = 1 << 20


def split_by_keys(
    rows: DataFrame, keys: DataFrame, key: str, null_safe: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into ``(matched, unmatched)`` by whether their key appears in ``keys``.

    ``keys`` must be distinct and have the same key type as ``rows``.
    """
    excluded = rows.limit(0)
    if not fits_in_broadcast(keys):
        rows, excluded = _prefilter_by_keys(rows, keys, key)
    matched, unmatched = (
        lookup_join(rows, keys, [key], how, null_safe)
        for how in ("left_semi", "left_anti")
    )
    return matched, unmatched.unionByName(excluded)


def keep_few_matching(
    child: DataFrame, parent: DataFrame, key: str, null_safe: bool = False
) -> DataFrame:
    """Semi-join like ``keep_matching``, optimised for two large tables that share few keys.

    Scans ``child`` twice.
    """
    keys = parent.select(key).distinct()
    if fits_in_broadcast(keys) or fits_in_broadcast(child):
        return lookup_join(child, keys, [key], "left_semi", null_safe)
    shared_keys = join_on(child.select(key).distinct(), keys, [key], "left_semi")
    if null_safe:
        # Add the null key separately: a null-safe join could not reuse the distinct() shuffles.
        shared_keys = shared_keys.union(keys.filter(isnull(key)))
    return split_by_keys(
        child, materialize(shared_keys, "shared-keys"), key, null_safe
    )[0]


def number_sparse_duplicates(df: DataFrame, key: str, index_col: str) -> DataFrame:
    """Apply ``number_duplicates`` to wide rows, shuffling only those that may share a ``key``."""
    if fits_in_broadcast(df):
        return number_duplicates(df, index_col)
    rows = ensure_materialized(df, "unnumbered")
    duplicate_keys = (
        rows.groupBy(key).agg(count("*").alias("_rows")).filter("_rows > 1")
    )
    candidates, unique = _prefilter_by_keys(rows, duplicate_keys, key)
    return number_duplicates(candidates, index_col).unionByName(
        unique.withColumn(index_col, lit(1).cast("long"))
    )


def _prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches."""
    word_index = pmod(shiftright(xxhash64(key), 6), lit(BITMAP_WORDS))
    bit_mask = expr(f"shiftleft(1L, int(xxhash64(`{key}`) & 63))")
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    bitmap = broadcast(materialize(bitmap, "key-bitmap"))
    joined = rows.join(bitmap, word_index == col("_word"), "left")
    may_match = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return tuple(
        joined.filter(cond).drop("_word", "_bits") for cond in (may_match, ~may_match)
    )
