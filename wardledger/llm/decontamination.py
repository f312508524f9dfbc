"""Detect benchmark passages in training texts, allowing for word substitutions.

A text overlaps an item if, in some alignment, at least 10 words match in a 13-word window. Words
are compared in lowercase and without punctuation. Spaced seeds hash only the ``#`` positions of a
mask. The three masks are lossless: for any three mismatches in 13 words, one mask avoids them all.

Training seeds are prefiltered with a Bloom filter of the benchmark seeds before the join, so only
hits are shuffled. Both sides include each seed's context words, which are used to verify overlaps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    shiftrightunsigned,
    zeroifnull,
)

from wardledger.llm.batches import to_list_array, map_text_batches
from wardledger.llm.corpus import DOC_KEY_COLUMNS, text_hash
from wardledger.llm.words import GOLDEN_GAMMA, WordSpans
from wardledger.operators.joins import lookup_join, salted_join
from wardledger.sources.scratch import materialize

SEED_MASKS = ("####-#", "#-#-##--#", "##--#---##")
WINDOW, MIN_MATCHES = 13, 10
MIN_ITEM_WORDS = 6
BLOOM_FILTER_BITS = range(16, 25)

_LEFT_CONTEXT_WORDS = WINDOW - min(map(len, SEED_MASKS))
_CONTEXT_OFFSETS = np.arange(-_LEFT_CONTEXT_WORDS, WINDOW)
_BLOOM_FILTER_SHIFTS = (16, 22, 28, 34)


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per overlapping pair of document and ``benchmark`` item (item_id, text).

    Each row has the document key, ``item_id``, the number of ``matches`` in the best window, and
    the first and last document positions where a verified seed starts (``first_word`` and
    ``last_word``). Items of six to nine words must match in full; shorter ones are ignored as
    common phrases. Items are deduplicated by text, keeping the smallest id. Null and empty texts
    never match.
    """
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    schema = "item_id long, seed long, word long, n_words long, context array<int>"
    item_seeds = map_text_batches(
        items, lambda batch: _extract_seeds(batch, filler=0), schema
    )
    item_seeds = materialize(
        item_seeds.withColumnsRenamed({"context": "expected", "word": "at"}), "seeds"
    )
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_seeds))

    schema = "doc_id long, text_hash long, seed long, word long, context array<int>"
    texts = docs.select("doc_id", text_hash(), "text")
    hits = map_text_batches(
        texts, lambda batch: _extract_seeds(batch, filler=1, bloom=bloom.value), schema
    )
    hits = materialize(hits, "hits")

    joined = salted_join(hits, item_seeds, "seed", "doc_id", "item_id")
    verified = joined.withColumn("equal", _word_match_bitmask()).withColumn(
        "matches", _max_window_matches()
    )
    verified = verified.filter(col("matches") >= least("n_words", lit(MIN_MATCHES)))
    return verified.groupBy(*DOC_KEY_COLUMNS, "item_id").agg(
        F.max("matches").alias("matches"),
        F.min("word").alias("first_word"),
        F.max("word").alias("last_word"),
    )


def flag_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Flag each row that overlaps a benchmark item.

    Returns ``doc_id``, ``contaminated``, the number of overlapping items (``n_items``) and
    ``first_item_id``. Duplicate rows and rows with a null id are checked like any other.
    """
    overlaps = find_overlaps(docs, benchmark).groupBy(*DOC_KEY_COLUMNS)
    summary = overlaps.agg(
        count("*").alias("n_items"), F.min("item_id").alias("first_item_id")
    )
    doc_keys = docs.select("doc_id", text_hash())
    return lookup_join(
        doc_keys, materialize(summary, "overlaps"), DOC_KEY_COLUMNS, null_safe=True
    ).select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "first_item_id",
    )


def _extract_seeds(
    batch: pa.RecordBatch, filler: int, bloom: np.ndarray | None = None
) -> dict:
    """Return a row per seed that passes ``bloom``, padding out-of-range context with ``filler``."""
    words = WordSpans.alphanumeric(batch["text"])
    hashes = np.pad(words.hashes, (0, WINDOW))
    seeds_per_mask = []
    for mask in SEED_MASKS:
        seeds = np.full(len(words.hashes), len(mask), np.uint64)
        for offset in (i for i, char in enumerate(mask) if char == "#"):
            seeds += hashes[offset : offset + len(seeds)]
            seeds *= GOLDEN_GAMMA
        positions = (
            np.arange(len(seeds))
            if bloom is None
            else _probe_bloom_filter(bloom, seeds)
        )
        rows = np.searchsorted(words.bounds, positions, side="right") - 1
        in_bounds = positions + len(mask) <= words.bounds[rows + 1]
        seeds_per_mask.append(
            np.array([rows, positions, seeds[positions].view(np.int64)])[:, in_bounds]
        )
    rows, positions, seeds = np.hstack(seeds_per_mask)

    context_idx = positions[:, None] + _CONTEXT_OFFSETS
    in_bounds = (context_idx >= words.bounds[rows, None]) & (
        context_idx < words.bounds[rows + 1, None]
    )
    context = np.where(
        in_bounds, hashes.astype(np.int32)[context_idx], np.int32(filler)
    )
    return {
        **{
            name: batch[name].take(rows)
            for name in batch.schema.names
            if name != "text"
        },
        "seed": seeds,
        "word": positions - words.bounds[rows],
        "n_words": words.counts[rows],
        "context": to_list_array(
            context.ravel(), np.arange(len(rows) + 1) * len(_CONTEXT_OFFSETS)
        ),
    }


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of 64-bit blocks, up to 128 MB. Saturation only adds false positives."""
    bits = min(
        max(seeds.count().bit_length() + 1, BLOOM_FILTER_BITS[0]), BLOOM_FILTER_BITS[-1]
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in _BLOOM_FILTER_SHIFTS
    )
    blocks = seeds.groupBy(shiftrightunsigned("seed", 64 - bits)).agg(
        bit_or(expr(bitmask_sql))
    )
    block_indices, bitmasks = (column.to_numpy() for column in blocks.toArrow().columns)
    bloom = np.zeros(1 << bits, np.uint64)
    bloom[block_indices] = bitmasks.view(np.uint64)
    return bloom


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    blocks = bloom.take(
        (seeds >> np.uint64(65 - len(bloom).bit_length())).view(np.int64)
    )
    positions = np.flatnonzero(blocks)
    for shift in _BLOOM_FILTER_SHIFTS:
        bit = seeds[positions] >> np.uint64(shift) & np.uint64(63)
        positions = positions[blocks[positions] >> bit & np.uint64(1) == 1]
    return positions


def _word_match_bitmask() -> Column:
    """Return a bitmask of the context positions where both sides have the same word."""
    bits = (
        f"if(context[{i}] = expected[{i}], {1 << i}, 0)"
        for i in range(len(_CONTEXT_OFFSETS))
    )
    return expr(" + ".join(bits))


def _max_window_matches() -> Column:
    window_masks = (
        ((1 << WINDOW) - 1) << start for start in range(_LEFT_CONTEXT_WORDS + 1)
    )
    return greatest(
        *(bit_count(col("equal").bitwiseAND(mask)) for mask in window_masks)
    )
