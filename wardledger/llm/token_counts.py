"""Incremental token counts that update after edits without re-encoding whole documents.

Each document has a segment tree whose leaves are short runs of pre-tokens; every node stores its
subtree's character and token counts. An edit locates its leaves by the character sums. Only those
leaves are re-encoded, and their ancestors updated. The trees are plain array columns, so an index
can be saved as a table and edited by a later job. Neither step requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from wardledger.functions.columns import as_column
from wardledger.llm.batches import (
    sizes_to_bounds,
    to_list_array,
    parent_indices,
    concat_ranges,
)
from wardledger.llm.encoding import ChunkEncoder, EncodedChunks, map_with_encoder

CHUNKS_PER_LEAF = 16
# A leaf boundary depends on two characters: a space and the character after it.
BORDER_CONTEXT = 2
INDEX_SCHEMA = "doc_id long, text string, n_tokens long, char_sums array<int>, token_sums array<int>"
EDITED_INDEX_SCHEMA = (
    f"{INDEX_SCHEMA}, n_tokens_before long, n_edits long, encoded_chars long"
)

Edit = tuple[int, int, str]


def index_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``text``, ``n_tokens`` and tree (``char_sums``, ``token_sums``).

    Node 1 is the root, node ``i`` has children ``2i`` and ``2i + 1``, and the leaves fill the second
    half of each array. A null or empty text has no tokens. Duplicate rows and null ids are kept.
    """
    return map_with_encoder(
        docs.select("doc_id", "text"), _index_batch, INDEX_SCHEMA, tokenizer_path
    )


def apply_edits(
    index: DataFrame, edits: Column | str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the updated index, with ``n_tokens_before``, ``n_edits`` and ``encoded_chars``.

    ``edits`` is an array of (start, exclusive end, replacement) structs, with code point offsets
    into the current text. Edits are applied in position order, with ties broken by array order.
    Offsets are clamped to the text and to the end of the previous edit. A null replacement deletes,
    an edit with a null offset is skipped, and a null text is treated as empty when edited.
    """
    rows = index.select(
        "doc_id", "text", "n_tokens", "char_sums", "token_sums", _cast_edits(edits)
    )
    return map_with_encoder(rows, _edit_batch, EDITED_INDEX_SCHEMA, tokenizer_path)


def index_and_edit(
    docs: DataFrame, edits: Column | str, tokenizer_path: str | None = None
) -> DataFrame:
    """Run ``index_tokens`` then ``apply_edits`` in one Python worker per task instead of two."""

    def index_and_edit_batch(batch: pa.RecordBatch, encoder: ChunkEncoder) -> dict:
        indexed = {
            "text": batch["text"],
            "edits": batch["edits"],
            **_index_batch(batch, encoder),
        }
        return _edit_batch(pa.record_batch(indexed), encoder)

    rows = docs.select("doc_id", "text", _cast_edits(edits))
    return map_with_encoder(
        rows, index_and_edit_batch, EDITED_INDEX_SCHEMA, tokenizer_path
    )


def _cast_edits(edits: Column | str) -> Column:
    data_type = "array<struct<start: long, end: long, replacement: string>>"
    return as_column(edits).cast(data_type).alias("edits")


@dataclass
class _Region:
    """Leaves ``first`` through ``last``, covering the character range ``[start, end)``."""

    first: int
    last: int
    start: int
    end: int
    edits: list[Edit] = field(default_factory=list)


@dataclass
class _SegmentTree:
    """``sums`` has a row of character counts, a row of token counts, and a column per node."""

    sums: np.ndarray

    def regions(self, edits: Iterable[Edit]) -> list[_Region]:
        """Group edits into disjoint leaf ranges whose boundaries are unaffected by the edits."""
        regions: list[_Region] = []
        for edit in edits:
            first, start, _ = self._leaf_at(edit[0] - BORDER_CONTEXT)
            last, _, end = self._leaf_at(edit[1])
            if not regions or regions[-1].last < first:
                regions.append(_Region(first, last, start, end))
            regions[-1].last, regions[-1].end = last, end
            regions[-1].edits.append(edit)
        return regions

    def update(self, changes: list[tuple[_Region, np.ndarray]]) -> None:
        """Distribute each region's new chunks, given as prefix sums, across its existing leaves.

        If they do not fit, the tree is rebuilt from its leaves without re-encoding.
        """
        leaf_updates = []
        for region, prefix_sums in changes:
            n_chunks, n_leaves = (
                prefix_sums.shape[1] - 1,
                region.last - region.first + 1,
            )
            if n_chunks > 4 * CHUNKS_PER_LEAF * n_leaves:
                n_leaves = n_chunks // CHUNKS_PER_LEAF
            bounds = prefix_sums[
                :, [n_chunks * i // n_leaves for i in range(n_leaves + 1)]
            ]
            leaf_updates.append(
                (region.first, region.last + 1, bounds[:, 1:] - bounds[:, :-1])
            )
        if all(leaves.shape[1] == end - first for first, end, leaves in leaf_updates):
            for first, end, leaves in leaf_updates:
                self._set_leaves(first, end, leaves)
            return
        unchanged_start = self.sums.shape[1] // 2
        parts = []
        for first, end, leaves in leaf_updates:
            parts += [self.sums[:, unchanged_start:first], leaves]
            unchanged_start = end
        leaves = np.hstack([*parts, self.sums[:, unchanged_start:]])
        leaves = leaves[:, leaves[0] > 0]
        self.sums, _ = _build_trees(leaves, np.array([leaves.shape[1]]))

    def _leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the node, start and end of the leaf at ``position``, clamped to the text."""
        chars = self.sums[0].data
        position = max(0, min(position, chars[1] - 1))
        node, start = 1, 0
        while 2 * node < len(chars):
            node *= 2
            if position >= start + chars[node]:
                start += chars[node]
                node += 1
        return node, start, start + chars[node]

    def _set_leaves(self, first: int, end: int, leaves: np.ndarray) -> None:
        self.sums[:, first:end] = leaves
        chars = self.sums[0].data
        tokens = self.sums[1].data
        while first > 1:
            first, end = first // 2, (end + 1) // 2
            for node in range(first, end):
                chars[node] = chars[2 * node] + chars[2 * node + 1]
                tokens[node] = tokens[2 * node] + tokens[2 * node + 1]


def _index_batch(batch: pa.RecordBatch, encoder: ChunkEncoder) -> dict:
    chunks = encoder.encode(batch["text"])
    n_leaves = -(-np.diff(chunks.bounds) // CHUNKS_PER_LEAF)
    leaf_indices = concat_ranges(np.zeros_like(n_leaves), n_leaves)
    leaf_starts = (
        chunks.bounds[parent_indices(sizes_to_bounds(n_leaves))]
        + leaf_indices * CHUNKS_PER_LEAF
    )
    leaves = np.diff(_prefix_sums_at(chunks, np.append(leaf_starts, chunks.bounds[-1])))
    return _tree_columns(*_build_trees(leaves, n_leaves))


def _edit_batch(batch: pa.RecordBatch, encoder: ChunkEncoder) -> dict:
    sums = np.array(
        [batch[name].flatten().to_numpy() for name in ("char_sums", "token_sums")]
    )
    bounds = sizes_to_bounds(batch["char_sums"].value_lengths().to_numpy())
    trees = [_SegmentTree(sums[:, start:end]) for start, end in pairwise(bounds)]

    texts = batch["text"].to_pylist()
    regions = []
    rewritten = []
    n_edits = []
    for row, raw_edits in enumerate(batch["edits"].to_pylist()):
        text = texts[row] or ""
        edits = list(_normalize_edits(raw_edits or [], len(text)))
        regions.append(trees[row].regions(edits))
        rewritten.append(
            [
                _rewrite(text, region.start, region.end, region.edits)
                for region in regions[row]
            ]
        )
        n_edits.append(len(edits))
        if edits:
            texts[row] = _rewrite(text, 0, len(text), edits)

    chunks = encoder.encode(
        pa.array([part for parts in rewritten for part in parts], pa.string())
    )
    prefix_sums = _prefix_sums_at(chunks, np.arange(len(chunks.byte_bounds)))
    region_sums = (
        prefix_sums[:, start : end + 1] for start, end in pairwise(chunks.bounds)
    )
    for tree, edited_regions in zip(trees, regions, strict=True):
        tree.update([(region, next(region_sums)) for region in edited_regions])

    bounds = sizes_to_bounds([tree.sums.shape[1] for tree in trees])
    return {
        **_tree_columns(np.hstack([tree.sums for tree in trees]), bounds),
        "text": texts,
        "n_tokens_before": batch["n_tokens"],
        "n_edits": n_edits,
        "encoded_chars": [sum(map(len, parts)) for parts in rewritten],
    }


def _normalize_edits(edits: list[dict | None], length: int) -> Iterator[Edit]:
    valid_edits = [
        edit for edit in edits if edit and None not in (edit["start"], edit["end"])
    ]
    end = 0
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], end), length)
        end = min(max(edit["end"], start), length)
        yield start, end, edit["replacement"] or ""


def _rewrite(text: str, start: int, end: int, edits: Iterable[Edit]) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])


def _prefix_sums_at(chunks: EncodedChunks, chunk_indices: np.ndarray) -> np.ndarray:
    """Return the number of characters and tokens in the batch before each given chunk."""
    chars = chunks.text.code_points_before(chunks.byte_bounds[chunk_indices])
    return np.array([chars, chunks.token_bounds[chunk_indices]])


def _build_trees(
    leaves: np.ndarray, n_leaves: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a tree per document, level by level; return the concatenated trees and their bounds."""
    widths = 1 << np.ceil(np.log2(np.maximum(n_leaves, 1))).astype(np.int64)
    bounds = sizes_to_bounds(2 * widths)
    sums = np.zeros((2, bounds[-1]), np.int32)
    sums[:, concat_ranges(bounds[:-1] + widths, n_leaves)] = leaves
    while (widths := widths // 2).any():
        nodes = concat_ranges(widths, widths)
        offsets = np.repeat(bounds[:-1], widths)
        sums[:, offsets + nodes] = (
            sums[:, offsets + 2 * nodes] + sums[:, offsets + 2 * nodes + 1]
        )
    return sums, bounds


def _tree_columns(sums: np.ndarray, bounds: np.ndarray) -> dict:
    return {
        "n_tokens": sums[1, bounds[:-1] + 1].astype(np.int64),
        "char_sums": to_list_array(sums[0], bounds),
        "token_sums": to_list_array(sums[1], bounds),
    }
