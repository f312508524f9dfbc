"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each step, every node merges into the node with the lowest random priority within two hops. A
path shrinks to about a third and a star collapses in one step, so the number of steps is
logarithmic in the component size and the total cost is a small multiple of the first step's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from wardledger.functions.columns import explode_rows
from wardledger.operators.joins import lookup_join
from wardledger.sources.scratch import materialize


def connected_components(raw_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node`` and ``component`` for each node that has an edge to another node.

    Node ids are bigints. Each component is identified by the id of one of its nodes.
    """
    edges = _distinct_edges(
        raw_edges.select(col(src_col).alias("a"), col(dst_col).alias("b"))
    )
    merge_history = []
    while not edges.isEmpty():
        merges = materialize(_choose_merges(edges, step=len(merge_history)), "merges")
        merge_history.append(merges.drop("degree"))
        for endpoint in ("a", "b"):
            edges = relabel(edges, endpoint, merges, counted="degree")
        edges = _distinct_edges(edges)
    if not merge_history:
        return edges.toDF("node", "component")

    components = merge_history.pop()
    for merges in reversed(merge_history):
        components = materialize(relabel(merges, "component", components), "components")
    return components


def relabel(
    df: DataFrame, column: str, components: DataFrame, counted: str | None = None
) -> DataFrame:
    """Replace each node id in ``column`` with its component id, leaving unmatched ids unchanged.

    See ``lookup_join`` for ``counted``.
    """
    lookup = components.select(
        col("node").alias(column),
        col("component").alias("_label"),
        *filter(None, [counted]),
    )
    labelled = lookup_join(df, lookup, [column], counted=counted)
    return labelled.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _distinct_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    canonical = without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical.distinct(), "edges")


def _choose_merges(edges: DataFrame, step: int) -> DataFrame:
    a, b = col("a"), col("b")
    adjacency = edges.select(
        explode_rows(["node", "near"], [(a, a), (a, b), (b, a), (b, b)])
    )

    def min_by_priority(candidate_col: str) -> Column:
        return min_by(candidate_col, xxhash64(lit(step), candidate_col)).alias(
            "component"
        )

    one_hop_min = (
        adjacency.groupBy("node")
        .agg(min_by_priority("near"))
        .withColumnRenamed("node", "near")
    )
    candidates = lookup_join(adjacency, one_hop_min, ["near"], "inner")
    degree = count_if(col("node") != col("near")).alias("degree")
    return candidates.groupBy("node").agg(min_by_priority("component"), degree)
