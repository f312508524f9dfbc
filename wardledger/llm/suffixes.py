"""A distributed suffix array with longest common prefixes (LCP), over many symbol sequences.

Prefix doubling ranks every suffix by its first ``2h`` symbols from the ranks for ``h``. To reduce
shuffles, one pass does three doublings at once by sorting tuples of eight ranks spaced ``h`` apart
(Dementiev et al., 2008). A sequence skips later passes once the ranks cover its full length. Only
distinct tuples and suffixes are sorted, so heavily duplicated sequences do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    coalesce,
    col,
    first,
    get,
    lead,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from wardledger.functions.columns import alias_columns
from wardledger.operators.joins import lookup_join
from wardledger.operators.ordering import SlicedOrder, sort_into_slices
from wardledger.operators.reshape import union_all
from wardledger.sources.scratch import materialize

DOUBLINGS_PER_PASS = 3
PARTS_PER_RANK = 1 << DOUBLINGS_PER_PASS


@dataclass(frozen=True)
class RankedSuffixes:
    """Suffix ``rows`` with a sort ``key`` that holds the suffix's rank after each pass.

    ``passes[k]`` maps ``parts`` (ranks of ``PARTS_PER_RANK ** k`` symbols) to the next ``rank``.
    """

    rows: DataFrame
    passes: Sequence[DataFrame]

    def suffix_array(self, **aggregates: Column) -> SlicedOrder:
        """Return the sorted distinct suffixes and ``lcp``, the LCP length with the next suffix."""
        distinct = self.rows.groupBy("key", "length").agg(*alias_columns(aggregates))
        ordered = sort_into_slices(distinct, [], [col("key")[0], "key"])
        ordered = ordered.with_neighbours(col("key"), "next_key", "is_first")
        neighbours = materialize(ordered.rows.drop("is_first"), "neighbours")
        return replace(ordered, rows=materialize(self._with_lcp(neighbours), "lcp"))

    def _with_lcp(self, neighbours: DataFrame) -> DataFrame:
        """Add ``lcp`` by summing matching parts, descending from the first pass that differs."""
        key = col("key")
        next_key = col("next_key")
        level = col("level")
        pairs = neighbours.withColumn(
            "level", zeroifnull(_common_prefix_length(key, next_key))
        )
        pairs = pairs.withColumns(
            {
                "lcp": when(level == size(key), col("length"))
                .otherwise(0)
                .cast("long"),
                "one": get(key, level),
                "other": get(next_key, level),
                "level": when(level < size(key), level).otherwise(0),
            }
        )
        active_pairs = pairs.filter(level == len(self.passes))
        for pass_idx in reversed(range(len(self.passes))):
            narrowed = _narrow_to_first_mismatch(
                active_pairs, self.passes[pass_idx], PARTS_PER_RANK**pass_idx
            )
            active_pairs = narrowed.unionByName(pairs.filter(level == pass_idx))
        return active_pairs.drop("next_key", "level", "one", "other")


def rank_suffixes(
    symbols: DataFrame, sequence_cols: Sequence[str], position_col: str
) -> RankedSuffixes:
    """Rank the suffix that starts at each row.

    Each row has a non-negative bigint ``symbol`` and the ``length`` of its suffix.
    ``sequence_cols`` identify a sequence, and ``position_col`` orders the rows within it.
    """
    window = Window.partitionBy(*sequence_cols).orderBy(position_col)

    def with_parts(rows: DataFrame, prefix_length: int) -> DataFrame:
        lead_ranks = [
            lead("rank", part * prefix_length).over(window)
            for part in range(1, PARTS_PER_RANK)
        ]
        parts = array_compact(array("rank", *lead_ranks))
        return materialize(rows.withColumn("parts", parts), "suffixes")

    initial_cols = {"key": array("symbol"), "whole": first("length").over(window)}
    rows = with_parts(
        symbols.withColumns(initial_cols).withColumnRenamed("symbol", "rank"), 1
    )
    max_length = rows.agg(F.max("whole")).first()[0] or 0
    finished, passes, prefix_length = [], [], 1
    while prefix_length < max_length:
        finished.append(rows.filter(col("whole") <= prefix_length))
        rows = rows.filter(col("whole") > prefix_length).drop("rank")
        tuples = rows.groupBy("parts").count().orderBy(col("parts")[0], "parts")
        ranks = tuples.withColumn("rank", monotonically_increasing_id())
        passes.append(materialize(ranks, "ranks"))
        extended_key = when(
            col("length") > prefix_length, array_append("key", col("rank"))
        )
        ranked = lookup_join(rows, passes[-1], ["parts"], "inner", counted="count")
        prefix_length *= PARTS_PER_RANK
        rows = with_parts(
            ranked.withColumn("key", extended_key.otherwise(col("key"))), prefix_length
        )
    return RankedSuffixes(
        union_all([*finished, rows]).drop("rank", "parts", "whole"), passes
    )


def _narrow_to_first_mismatch(
    pairs: DataFrame, ranks: DataFrame, part_length: int
) -> DataFrame:
    """Replace each pair of ranks with their first differing parts, or null past a suffix's end."""
    for side in ("one", "other"):
        parts = ranks.select(
            col("rank").alias(side), col("parts").alias(f"{side}_parts")
        )
        # Salt null join keys (exhausted suffixes) with a negative hash to avoid skew.
        salted_key = coalesce(side, xxhash64("key").bitwiseOR(-(1 << 63)))
        pairs = pairs.withColumn(side, salted_key).join(parts, side, "left")
    n_matching = zeroifnull(_common_prefix_length(col("one_parts"), col("other_parts")))
    return pairs.withColumns(
        {
            "lcp": col("lcp") + n_matching.cast("long") * part_length,
            "one": get("one_parts", n_matching),
            "other": get("other_parts", n_matching),
        }
    ).drop("one_parts", "other_parts")


def _common_prefix_length(left: Column, right: Column) -> Column:
    matches = zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return (array_position(array_append(matches, False), False) - 1).cast("int")
