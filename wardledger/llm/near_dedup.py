"""Near-duplicate detection using a Chosen Path similarity join on word shingles.

1. Deduplicate documents with identical shingle sets.
2. Assign each set to its first-level tree nodes. Most sets share no node and need no comparison.
3. Group the rest into bounded-size home buckets with sets that share their nodes. Exact all-pairs
   comparison within each bucket resolves most groups while shuffling each text once.
4. Expand the tree nodes that span multiple buckets and still hold unconnected sets. Their leaves
   yield cross-bucket candidates, which get the same exact comparison.
5. Merge the resulting edges with connected components.

Tasks return a spanning forest rather than all matching pairs, so there are few edges per set.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from wardledger.functions.columns import explode_rows
from wardledger.llm.batches import (
    to_binary_array,
    group_bounds,
    map_groups,
    map_text_batches,
)
from wardledger.llm.chosen_path import SKETCH_COLUMNS, ChosenPathForest
from wardledger.llm.corpus import DOC_KEY_COLUMNS, broadcast_if_small, text_hash
from wardledger.llm.shingle_sets import NUM_MINHASHES, ShingleSets, find_component_roots
from wardledger.operators.components import connected_components, relabel
from wardledger.operators.joins import lookup_join
from wardledger.sources.scratch import materialize

# Approximate maximum shingles and sets per home bucket or per group of cross-bucket candidates.
HOME_SHINGLES, HOME_SETS = 250_000, 500


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75, recall: float = 0.999
) -> DataFrame:
    """Return each row's key columns, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``percent``;
    ``recall`` is the minimum probability of finding a link. A component is identified by its
    smallest ``doc_id``, whose rows are all kept, including duplicates. A text with fewer words than
    a shingle counts as one shingle. Null texts, texts with no words and rows with a null id are
    never linked and always kept. Rows with the same id but different texts are separate documents.
    """
    signatures = materialize(_compute_signatures(docs, shingle_words), "signatures")
    linkable = signatures.filter((col("n_shingles") > 0) & isnotnull("doc_id"))
    duplicate_edges = _link_identical_sets(linkable)
    distinct_sets = linkable.join(
        broadcast_if_small(duplicate_edges), "set_id", "left_anti"
    )

    forest = ChosenPathForest(percent / 100, recall)
    members = _drop_singleton_nodes(materialize(forest.plant(distinct_sets), "nodes"))
    bucketed = _assign_home_buckets(members, signatures)
    n_bucketed = bucketed.count()
    texts = _fetch_texts(
        broadcast_if_small(bucketed.select(*DOC_KEY_COLUMNS, "set_id"), n_bucketed),
        docs,
    )

    def find_edges(groups: DataFrame) -> DataFrame:
        return _compare_within_groups(
            groups.join(texts, "set_id"), shingle_words, percent
        )

    intra_edges = find_edges(
        broadcast_if_small(_build_intra_bucket_groups(bucketed), 2 * n_bucketed)
    )
    labels = intra_edges.groupBy("set_id").agg(F.min("root").alias("label"))
    labelled = bucketed.join(labels, "set_id", "left").select(
        "set_id", "home", coalesce("label", "set_id").alias("label"), *SKETCH_COLUMNS
    )
    tokens = bucketed.select("set_id", "tokens")
    candidates = materialize(
        forest.visits(members.drop("anchor"), labelled, tokens), "visits"
    )
    cross_edges = find_edges(_build_cross_bucket_groups(candidates, bucketed))

    edges = duplicate_edges.unionByName(intra_edges).unionByName(cross_edges)
    return _label_components(signatures, connected_components(edges, "set_id", "root"))


def _compute_signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> dict:
        sets = ShingleSets.of(batch["text"], shingle_words)
        tokens, sketches = sets.minwise()
        return {
            "n_shingles": sets.sizes,
            "tokens": to_binary_array(
                tokens.ravel(), np.arange(len(batch) + 1) * NUM_MINHASHES
            ),
            **dict(
                zip(
                    ("high", "low", *SKETCH_COLUMNS),
                    [*sets.fingerprints(), *sketches.T],
                    strict=True,
                )
            ),
        }

    long_columns = (*DOC_KEY_COLUMNS, "n_shingles", "high", "low", *SKETCH_COLUMNS)
    schema = ", ".join([*(f"{name} long" for name in long_columns), "tokens binary"])
    signatures = map_text_batches(
        docs.select("doc_id", text_hash(), "text"), hash_batch, schema
    )
    return signatures.withColumn("set_id", monotonically_increasing_id())


def _link_identical_sets(signatures: DataFrame) -> DataFrame:
    """Return an edge from each duplicate set to its ``root``, the first identical set."""
    root = F.min("set_id").alias("root")
    groups = signatures.groupBy("high", "low").agg(root, count("*").alias("n"))
    roots = materialize(groups.filter("n > 1"), "roots")
    linked = lookup_join(signatures, roots, ["high", "low"], "inner", counted="n")
    return materialize(
        linked.select("set_id", "root").filter("set_id != root"), "copies"
    )


def _drop_singleton_nodes(members: DataFrame) -> DataFrame:
    """Keep members of nodes with multiple sets, adding the node's minimum set id as ``anchor``."""
    nodes = members.groupBy("node").agg(
        F.min("set_id").alias("anchor"), count("*").alias("n")
    )
    shared_nodes = materialize(nodes.filter("n > 1"), "nodes")
    return materialize(
        lookup_join(members, shared_nodes, ["node"], "inner", counted="n"), "members"
    )


def _assign_home_buckets(members: DataFrame, signatures: DataFrame) -> DataFrame:
    """Assign each set a ``home`` bucket by its minimum ``anchor``, salted to bound bucket size."""
    weight = greatest("n_shingles", lit(HOME_SHINGLES // HOME_SETS)).alias("weight")
    anchored = members.groupBy("set_id").agg(F.min("anchor").alias("anchor"))
    anchored = signatures.select(
        "set_id", *DOC_KEY_COLUMNS, weight, "tokens", *SKETCH_COLUMNS
    ).join(broadcast_if_small(materialize(anchored, "anchors")), "set_id")
    anchored = materialize(anchored, "anchored")
    salt_counts = anchored.groupBy("anchor").agg(_num_salt_buckets().alias("homes"))
    bucketed = lookup_join(anchored, salt_counts, ["anchor"], "inner")
    return materialize(
        bucketed.withColumn("home", _salted_key("anchor", "homes")), "residents"
    )


def _fetch_texts(doc_keys: DataFrame, docs: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", text_hash(), "text").join(
        doc_keys, list(DOC_KEY_COLUMNS)
    )
    return materialize(texts.select("set_id", "text").distinct(), "texts")


def _build_intra_bucket_groups(bucketed: DataFrame) -> DataFrame:
    """Build one comparison group per bucket, adding the anchor to connect its salted buckets."""
    entries = [(col("set_id"), True), (col("anchor"), False)]
    group_key = col("home").alias("meeting")
    exploded = bucketed.select(group_key, explode_rows(["set_id", "hosts"], entries))
    return exploded.groupBy("meeting", "set_id").agg(F.max("hosts").alias("hosts"))


def _build_cross_bucket_groups(candidates: DataFrame, bucketed: DataFrame) -> DataFrame:
    """Salt a bucket's candidates into bounded groups and replicate its own sets to each group."""
    probe_side = candidates.join(bucketed.select("set_id", "weight"), "set_id")
    salt_counts = materialize(
        probe_side.groupBy("home").agg(_num_salt_buckets().alias("parties")), "parties"
    )
    probe_side = lookup_join(candidates, salt_counts, ["home"], "inner")
    replicated = bucketed.join(salt_counts, "home").withColumn(
        "party", explode(sequence(lit(0), col("parties") - 1))
    )
    return (
        probe_side.select("set_id", _salted_key("home", "parties"), lit(False))
        .union(replicated.select("set_id", xxhash64("home", "party"), lit(True)))
        .toDF("set_id", "meeting", "hosts")
    )


def _num_salt_buckets() -> Column:
    return ceil(F.sum("weight") / HOME_SHINGLES)


def _salted_key(key_col: str, salt_count_col: str) -> Column:
    return xxhash64(key_col, pmod(xxhash64(key_col, "set_id"), salt_count_col))


def _compare_within_groups(
    groups: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Compare sets flagged ``hosts`` with their whole group; link sets to their component root."""

    def build_spanning_forest(batch: pa.RecordBatch) -> dict:
        batch = batch.sort_by([("meeting", "ascending"), ("set_id", "ascending")])
        sets = ShingleSets.of(batch["text"], shingle_words)
        ids = batch["set_id"].to_numpy()
        in_bucket = batch["hosts"].to_numpy(zero_copy_only=False)
        roots = ids.copy()
        for start, end in pairwise(group_bounds(batch["meeting"].to_numpy())):
            adjacency = sets[start:end].links(in_bucket[start:end], percent)
            roots[start:end] = ids[
                start + find_component_roots(adjacency, in_bucket[start:end])
            ]
        return {"set_id": ids[roots != ids], "root": roots[roots != ids]}

    edges = map_groups(
        groups, "meeting", build_spanning_forest, "set_id long, root long"
    )
    return materialize(edges, "links")


def _label_components(signatures: DataFrame, components: DataFrame) -> DataFrame:
    members = signatures.select(
        *DOC_KEY_COLUMNS, "n_shingles", col("set_id").alias("component")
    )
    members = materialize(relabel(members, "component", components), "components")
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    labelled = lookup_join(members, component_ids, ["component"], "inner")
    return labelled.select(*DOC_KEY_COLUMNS, "n_shingles", "component_id", is_canonical)
