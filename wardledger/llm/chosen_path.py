"""Trees for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

Each node samples a few MinHash functions and assigns each of its sets to the child keyed by that
set's tokens for those functions. This is repeated just enough times that a pair at the threshold
shares at least one child in expectation. A node is compared by brute force once that is cheaper
than splitting: when it is small, or when its sets are too similar for a split to separate them.

Members are rows of ``node`` and ``set_id``. Each set has a ``home`` bucket, in which all pairs have
already been compared, and a ``label`` shared with the sets known to be connected to it. The trees
therefore return the other home buckets that a set must be compared against, rather than pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from wardledger.llm.batches import group_bounds, map_groups
from wardledger.llm.shingle_sets import NUM_MINHASHES, SKETCH_WORDS
from wardledger.operators.joins import lookup_join
from wardledger.operators.reshape import union_all
from wardledger.sources.scratch import materialize

TOKENS_PER_BRANCH = 3
MAX_DEPTH = 4
LEAF_SETS = 512
SKETCH_COLUMNS = tuple(f"sketch_{word}" for word in range(SKETCH_WORDS))
_PROBED_BITS = 48
_TILE_COLUMNS = ["tile", "set_id", "home", "label"]


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest sized so that a pair at ``threshold`` is compared with probability ``recall``.

    This bound is for a pair whose nodes split down to ``MAX_DEPTH``. Most pairs reach a leaf
    immediately or are more similar, and are missed far less often.
    """

    threshold: float
    recall: float

    @property
    def branches(self) -> int:
        return math.ceil(self.threshold**-TOKENS_PER_BRANCH)

    @cached_property
    def trees(self) -> int:
        """Number of trees, from a pair's extinction probability at each token match rate."""
        collision_prob = (
            np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES
        ) ** TOKENS_PER_BRANCH
        miss_prob = np.zeros(NUM_MINHASHES + 1)
        for _ in range(MAX_DEPTH):
            miss_prob = (
                1 - collision_prob + collision_prob * miss_prob
            ) ** self.branches
        match_pmf = _binomial_pmf(self.threshold)
        return next(
            n for n in count(1) if match_pmf @ miss_prob**n <= 0.99 * (1 - self.recall)
        )

    @cached_property
    def max_distance(self) -> int:
        """Maximum Hamming distance between sketches, using 1% of the false negative budget."""
        cdf = np.cumsum(_binomial_pmf((1 - self.threshold) / 2))
        return int(np.searchsorted(cdf, 1 - 0.01 * (1 - self.recall)))

    def plant(self, sets: DataFrame) -> DataFrame:
        """Assign sets (``set_id``, ``tokens``) to the children of each tree's root."""
        roots = explode(sequence(lit(1), lit(self.trees)).cast("array<long>"))
        return self._branch(sets.select("set_id", "tokens", roots.alias("node")))

    def visits(
        self, members: DataFrame, sets: DataFrame, tokens: DataFrame
    ) -> DataFrame:
        """Return distinct (``set_id``, ``home``) rows where the bucket may hold a new match."""
        leaves = []
        is_oversized = col("outsiders") > LEAF_SETS
        for depth in range(1, MAX_DEPTH + 1):
            members = materialize(members.join(sets, "set_id"), "members")
            nodes = _find_active_nodes(members)
            members = lookup_join(members, nodes, ["node"], "inner", counted="sets")
            if depth == MAX_DEPTH or nodes.filter(is_oversized).isEmpty():
                break
            oversized = members.filter(is_oversized)
            nodes_to_split = materialize(self._worth_branching(oversized), "splitting")
            if nodes_to_split.isEmpty():
                break
            leaves.append(lookup_join(members, nodes_to_split, ["node"], "left_anti"))
            parents = lookup_join(oversized, nodes_to_split, ["node"], "left_semi")
            members = self._branch(
                parents.select("node", "set_id").join(tokens, "set_id")
            )
        tiles = _build_tiles(union_all([*leaves, members]))
        candidates = map_groups(
            tiles, "tile", self._compare_sketches, "set_id long, home long"
        )
        return candidates.distinct()

    def _branch(self, members: DataFrame) -> DataFrame:
        def hash_child(branch: int) -> Column:
            minhash_indices = (
                pmod(F.hash("node", lit(branch), lit(token)), NUM_MINHASHES)
                for token in range(TOKENS_PER_BRANCH)
            )
            sampled_tokens = [
                substring("tokens", 2 * idx + 1, 2) for idx in minhash_indices
            ]
            return xxhash64("node", lit(branch), *sampled_tokens)

        children = explode(array(*map(hash_child, range(self.branches))))
        return members.select(children.alias("node"), "set_id")

    def _worth_branching(self, members: DataFrame) -> DataFrame:
        """Return nodes where a split would keep under half the pairs, based on mean similarity."""
        bit_means = [
            f"avg(getbit({SKETCH_COLUMNS[0]}, {bit}))" for bit in range(_PROBED_BITS)
        ]
        agreement = " + ".join(f"pow(2 * {mean} - 1, 2)" for mean in bit_means)
        nodes = members.groupBy("node").agg(
            (expr(agreement) / _PROBED_BITS).alias("similarity")
        )
        retained_fraction = self.branches * col("similarity") ** TOKENS_PER_BRANCH
        return nodes.filter(retained_fraction < 0.5).select("node")

    def _compare_sketches(self, batch: pa.RecordBatch) -> dict:
        """Compare each leading row with the rows after it, vectorized across the batch's tiles."""
        batch = batch.sort_by([("tile", "ascending"), ("leads", "descending")])
        tile, set_id, home, label = map(np.asarray, batch.select(_TILE_COLUMNS).columns)
        sketches = [batch[name].to_numpy().view(np.uint64) for name in SKETCH_COLUMNS]
        is_left, is_diagonal = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("leads", "inner")
        )
        bounds = group_bounds(tile)
        tile_end = np.repeat(bounds[1:], np.diff(bounds))
        right_start = np.repeat(
            bounds[:-1] + np.add.reduceat(is_left, bounds[:-1]), np.diff(bounds)
        )
        homes, home = np.unique(home, return_inverse=True)

        left = np.flatnonzero(is_left)
        right = np.where(is_diagonal[left], left + 1, right_start[left])
        last_target = np.full(len(tile), -1)
        candidates = [np.empty(0, np.int64)]
        while (in_bounds := right < tile_end[left]).any():
            left, right = left[in_bounds], right[in_bounds]
            distance = sum(
                np.bitwise_count(s[left] ^ s[right]).astype(np.int16) for s in sketches
            )
            is_candidate = (distance <= self.max_distance) & (
                label[left] != label[right]
            )
            is_candidate &= home[left] != home[right]
            row_idx = np.where(home[left] > home[right], left, right)[is_candidate]
            target_home = np.minimum(home[left], home[right])[is_candidate]
            candidates.append(
                (row_idx * len(homes) + target_home)[
                    last_target[row_idx] != target_home
                ]
            )
            last_target[row_idx] = target_home
            right = right + 1
        row_idx, target_home = np.divmod(
            np.unique(np.concatenate(candidates)), len(homes)
        )
        return {"set_id": set_id[row_idx], "home": homes[target_home]}


def _find_active_nodes(members: DataFrame) -> DataFrame:
    """Return nodes that may hold a new match, with their most frequent label and set counts."""
    label_stats = members.groupBy("node", "label").agg(
        F.count("*").alias("n"), F.min("home").alias("low"), F.max("home").alias("high")
    )
    nodes = label_stats.groupBy("node").agg(
        max_by("label", "n").alias("majority"),
        F.sum("n").alias("sets"),
        F.max("n").alias("insiders"),
        (F.sum("n") - F.max("n")).alias("outsiders"),
        (F.min("low") < F.max("high")).alias("spread"),
    )
    return materialize(nodes.filter("spread AND outsiders > 0").drop("spread"), "nodes")


def _build_tiles(leaves: DataFrame) -> DataFrame:
    """Split leaves into blocks, and pair each minority-label block with itself and all later ones.

    Sets with the most frequent label need not be compared with each other, so a large group of
    duplicates has linear rather than quadratic cost. In a small leaf, they share a single tile with
    the minority-label sets.
    """
    is_minority = col("label") != col("majority")
    minority_blocks, majority_blocks = (
        ceil(col(name) / LEAF_SETS) for name in ("outsiders", "insiders")
    )
    is_small = col("outsiders") + col("insiders") <= LEAF_SETS
    set_hash = xxhash64("set_id")
    block = col("block")
    partner = col("partner")
    block_id = when(is_minority | is_small, pmod(set_hash, minority_blocks))
    n_partners = when(
        is_minority & ~is_small, minority_blocks + majority_blocks
    ).otherwise(minority_blocks)
    return (
        leaves.withColumn(
            "block",
            block_id.otherwise(minority_blocks + pmod(set_hash, majority_blocks)),
        )
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .select(
            xxhash64("node", least(block, partner), greatest(block, partner)).alias(
                "tile"
            ),
            (is_minority & (block <= partner)).alias("leads"),
            (block == partner).alias("inner"),
            *("set_id", "home", "label", *SKETCH_COLUMNS),
        )
    )


def _binomial_pmf(p: float) -> np.ndarray:
    """Return the binomial PMF for ``NUM_MINHASHES`` trials with success probability ``p``."""
    successes = range(NUM_MINHASHES + 1)
    return np.array(
        [
            math.comb(NUM_MINHASHES, k) * p**k * (1 - p) ** (NUM_MINHASHES - k)
            for k in successes
        ]
    )
