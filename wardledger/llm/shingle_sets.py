"""Task-local operations on word shingle sets: MinHash tokens, sketches and exact comparison."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wardledger.llm.batches import sizes_to_bounds, group_bounds, parent_indices, sums
from wardledger.llm.words import WordSpans, mix64

NUM_MINHASHES = 256
SKETCH_WORDS = NUM_MINHASHES // 64

_MULTIPLIERS = (
    mix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_SHINGLES_PER_BLOCK = 1 << 16
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle hashes of each text, as a ragged array."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        hashes, bounds = WordSpans.between_spaces(texts).shingles(width)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_first = np.zeros(len(hashes) + 1, bool)
        is_first[group_bounds(hashes)] = is_first[bounds] = True
        return cls(hashes[is_first[:-1]], sizes_to_bounds(is_first)[bounds])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def __getitem__(self, rows: slice) -> ShingleSets:
        bounds = self.bounds[rows.start : rows.stop + 1]
        return ShingleSets(self.hashes[bounds[0] : bounds[-1]], bounds - bounds[0])

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 128-bit fingerprint per set as two halves; equal sets have equal fingerprints."""
        high = sums(self.hashes, self.bounds)
        low = sums(mix64(self.hashes), self.bounds)
        return high.view(np.int64), low.view(np.int64)

    def minwise(self) -> tuple[np.ndarray, np.ndarray]:
        """Compute a 16-bit MinHash token and one extra sketch bit per set and hash function."""
        non_empty = self.sizes > 0
        bounds = np.unique(self.bounds)
        values = self.hashes.astype(np.uint32)
        minhashes = np.empty((NUM_MINHASHES, non_empty.sum()), np.uint32)
        for first, end in pairwise(group_bounds(bounds[:-1] // _SHINGLES_PER_BLOCK)):
            block = values[bounds[first] : bounds[end]]
            starts = bounds[first:end] - bounds[first]
            permuted = np.empty_like(block)
            for row, multiplier in enumerate(_MULTIPLIERS):
                np.multiply(block, multiplier, out=permuted)
                np.minimum.reduceat(permuted, starts, out=minhashes[row, first:end])
        mixed = np.zeros((len(non_empty), NUM_MINHASHES), np.uint64)
        mixed[non_empty] = mix64(minhashes.T.astype(np.uint64))
        sketches = np.packbits(mixed.view(np.int64) < 0, axis=1).view(np.int64)
        return mixed.astype(np.uint16), sketches

    def links(self, query_mask: np.ndarray, percent: int) -> np.ndarray:
        """Return a boolean matrix, query sets by all sets, of Jaccard similarity >= ``percent``."""
        _, shingle_ids, counts = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        rows = parent_indices(self.bounds)
        is_shared = np.zeros(len(counts), bool)
        is_shared[shingle_ids[query_mask[rows]]] = True
        is_shared &= counts > 1
        rows = rows[is_shared[shingle_ids]]
        columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]

        intersection = np.zeros((query_mask.sum(), len(query_mask)), np.int64)
        block_size = _MATRIX_CELLS // len(query_mask)
        n_columns = int(is_shared.sum())
        for start in range(0, n_columns, block_size):
            in_block = (columns >= start) & (columns < start + block_size)
            incidence = np.zeros(
                (len(query_mask), min(block_size, n_columns - start)), np.float32
            )
            incidence[rows[in_block], columns[in_block] - start] = 1
            intersection += (incidence[query_mask] @ incidence.T).astype(np.int64)
        return 100 * intersection >= percent * (
            self.sizes[query_mask, None] + self.sizes - intersection
        )


def find_component_roots(adjacency: np.ndarray, query_mask: np.ndarray) -> np.ndarray:
    """Return the lowest index in each set's connected component, given ``ShingleSets.links``."""
    src, dst = np.nonzero(adjacency)
    src = np.flatnonzero(query_mask)[src]
    roots = np.arange(len(query_mask))
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
