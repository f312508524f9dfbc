"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Pieces are range-sorted by size once; gaps (the remaining capacity of each sequence) are re-sorted
in every superstep. Assignment works like parenthesis matching: in descending size order, a gap
opens and a piece closes. This pairs every piece with its best fit, the smallest gap that holds it
and is not taken by a higher-ranked piece. Nesting depth follows from the sort position, and matched
pairs are adjacent at the same depth, so the matching is partitioned by depth. Gaps are then
updated, and unmatched pieces carry over to the next superstep.

Sequences are opened only when a lower bound proves them necessary.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from wardledger.functions.columns import constant_array
from wardledger.llm.batches import (
    to_binary_array,
    sizes_to_bounds,
    parent_indices,
    concat_ranges,
)
from wardledger.llm.corpus import draw
from wardledger.llm.encoding import ChunkEncoder, map_with_encoder
from wardledger.llm.expressions import total
from wardledger.operators.reshape import union_all
from wardledger.sources.scratch import materialize

CAPACITY = 1024
END_OF_DOCUMENT = 2


def split_into_pieces(
    docs: DataFrame,
    capacity: int = CAPACITY,
    eod_token_id: int = END_OF_DOCUMENT,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit integers).
    ``eod_token_id`` is appended to every document, so a null or empty text yields only that token.
    Only a document's first piece may be shorter than ``capacity``. Duplicate rows and rows with a
    null id are processed like any other.
    """

    def split_batch(batch: pa.RecordBatch, encoder: ChunkEncoder) -> dict:
        ids, bounds = encoder.encode(batch["text"]).ids()
        doc_lengths = np.diff(bounds) + 1
        n_pieces = -(-doc_lengths // capacity)
        row = parent_indices(sizes_to_bounds(n_pieces))
        piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        end = doc_lengths[row] - (n_pieces[row] - 1 - piece) * capacity
        start = np.maximum(end - capacity, 0)
        return {
            "doc_id": batch["doc_id"].take(row),
            "piece": piece.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary_array(
                np.insert(ids, bounds[1:], eod_token_id), sizes_to_bounds(end - start)
            ),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_with_encoder(
        docs.select("doc_id", "text"), split_batch, schema, tokenizer_path
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    tiebreakers: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, replacing any columns with those names.

    Raises ``ValueError`` unless every ``length`` is between 1 and ``capacity``. Pieces of equal
    length are ranked by a hash of ``tiebreakers``. Pieces are contiguous within a sequence, but
    sequence ids are not consecutive.
    """
    length = col("length").cast("long")
    indexed = pieces.select(
        struct(*(f"`{n}`" for n in pieces.drop("sequence_id", "offset").columns)).alias(
            "row"
        ),
        monotonically_increasing_id().alias("item"),
        when(length.between(1, capacity), length).otherwise(0).alias("size"),
        draw(*tiebreakers).alias("rank"),
    )
    indexed = materialize(indexed, "pieces")
    short_pieces = indexed.filter(col("size") != capacity)
    sequences, n_sequences = _fill_sequences(short_pieces.drop("row"), capacity)

    def with_offset(piece: Column, index: Column) -> Column:
        return struct(
            piece["item"], total(F.slice("contents.size", 1, index)).alias("offset")
        )

    item_offsets = inline(transform("contents", with_offset)).alias("item", "offset")
    packed = short_pieces.join(sequences.select("sequence_id", item_offsets), "item")
    full_pieces = indexed.filter(col("size") == capacity).select(
        "row.*",
        (col("item") + n_sequences).alias("sequence_id"),
        lit(0).alias("offset"),
    )
    return packed.select("row.*", "sequence_id", "offset").unionByName(full_pieces)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )


def _fill_sequences(pieces: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Return each ``sequence_id`` with its ``contents``, and the number of sequences opened.

    A sequence's ``size`` is its remaining capacity. ``pending`` and ``gap_counts`` are histograms
    of unassigned pieces and of gaps, indexed by size.
    """
    spark = pieces.sparkSession
    size = col("size")
    ordinal = col("ordinal")
    pieces, piece_counts = _range_sort(pieces, ["rank", "item"], capacity)
    if piece_counts[0]:
        raise ValueError(
            f"{piece_counts[0]} pieces have no length between 1 and {capacity}"
        )

    sequences, closed, n_opened = (
        _create_empty_sequences(spark, range(0), capacity, 0),
        [],
        0,
    )
    pending = piece_counts
    gap_counts = np.zeros_like(piece_counts)
    while pending.any():
        min_size, max_size = np.flatnonzero(pending)[[0, -1]].tolist()
        if n_opened:
            sequences, gap_counts = _range_sort(sequences, ["sequence_id"], capacity)
            closed.append(sequences.filter(size < min_size))
            sequences, gap_counts[:min_size] = sequences.filter(size >= min_size), 0
        new_ids = range(
            n_opened, n_opened + _count_sequences_needed(pending, gap_counts, max_size)
        )
        sequences = sequences.unionByName(
            _create_empty_sequences(spark, new_ids, capacity, int(gap_counts[capacity]))
        )
        n_opened, gap_counts[capacity] = new_ids.stop, gap_counts[capacity] + len(
            new_ids
        )

        slots, slot_counts = _split_gaps_into_slots(sequences, gap_counts, max_size)
        depths, unmatched = _compute_nesting_depths(slot_counts, pending)
        queued = pieces.withColumn(
            "ordinal", ordinal - _array_lookup(piece_counts - pending, size)
        )
        matched = queued.filter(size.between(min_size, max_size) & (ordinal >= 0))
        matched = matched.filter(ordinal < _array_lookup(pending - unmatched, size))
        sequences, pending = (
            _assign_pieces_to_slots(matched.drop("rank"), slots, depths),
            unmatched,
        )
    parts = [part.select("sequence_id", "contents") for part in (*closed, sequences)]
    return union_all(parts), n_opened


def _range_sort(
    df: DataFrame, tiebreakers: Sequence[str], capacity: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the rows with a zero-based ``ordinal`` within each size, and the row counts by size.

    Sorted rows form at most one run per partition plus one per size, which bounds the data
    collected to the driver.
    """
    position_cols = {
        "range": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.orderBy("size", *tiebreakers).withColumns(position_cols), "sorted"
    )
    runs = sorted_df.groupBy("range", "size").agg(F.min("place"), count("*"))
    runs = sorted(runs.coalesce(1).collect())
    partition_ids, sizes, run_starts, run_lengths = (
        np.array(runs, np.int64).reshape(-1, 4).T
    )

    counts = np.zeros(capacity + 1, np.int64)
    offsets = np.zeros(partition_ids.max(initial=0) + 1, np.int64)
    np.add.at(counts, sizes, run_lengths)
    offsets[partition_ids] = sizes_to_bounds(run_lengths)[:-1] - run_starts
    position = col("place") + _array_lookup(offsets, col("range"))
    ordinal = position - _array_lookup(sizes_to_bounds(counts), col("size"))
    return sorted_df.withColumn("ordinal", ordinal).drop(*position_cols), counts


def _array_lookup(values: np.ndarray, index: Column) -> Column:
    return get(constant_array(values.tolist(), "long"), index.cast("int"))


def _create_empty_sequences(
    spark: SparkSession, ids: range, capacity: int, first_ordinal: int
) -> DataFrame:
    return spark.range(ids.start, ids.stop).select(
        col("id").alias("sequence_id"),
        lit(capacity).cast("long").alias("size"),
        array().cast("array<struct<size: long, item: long>>").alias("contents"),
        (col("id") - ids.start + first_ordinal).alias("ordinal"),
    )


def _count_sequences_needed(
    piece_counts: np.ndarray, gap_counts: np.ndarray, max_size: int
) -> int:
    """Lower-bound the new sequences needed for pieces over half ``max_size``, by count or volume."""
    sizes = np.arange(len(piece_counts))
    capacity = len(piece_counts) - 1
    needed = 0
    for size in range(max_size // 2 + 1, max_size + 1):
        excess_pieces = piece_counts[size:].sum() - gap_counts @ (sizes // size)
        excess_tokens = (piece_counts[size:] - gap_counts[size:]) @ sizes[size:]
        needed = max(
            needed,
            -(-excess_pieces // (capacity // size)),
            -(-excess_tokens // capacity),
        )
    return int(needed)


def _split_gaps_into_slots(
    sequences: DataFrame, gap_counts: np.ndarray, max_size: int
) -> tuple[DataFrame, np.ndarray]:
    """Split each gap that fits several ``max_size`` pieces into that many slots; count by size.

    A gap's first slot includes the remainder and carries the sequence's state. Slots of equal size
    are ordered by ascending gap size.
    """
    sizes = np.arange(len(gap_counts))
    extra_slots = np.maximum(sizes // max_size - 1, 0)
    first_size = sizes - extra_slots * max_size
    slot_counts, first_offsets, extra_offsets = np.zeros((3, len(gap_counts)), np.int64)
    for gap in np.flatnonzero(gap_counts):
        first_offsets[gap] = slot_counts[first_size[gap]]
        slot_counts[first_size[gap]] += gap_counts[gap]
        extra_offsets[gap] = slot_counts[max_size]
        slot_counts[max_size] += gap_counts[gap] * extra_slots[gap]

    size = col("size")
    ordinal = col("ordinal")
    slot = col("slot")
    n_extra = _array_lookup(extra_slots, size)
    is_first = slot == 0
    extra_ordinal = _array_lookup(extra_offsets, size) + ordinal * n_extra + slot - 1
    slots = sequences.withColumn("slot", explode(sequence(lit(0), n_extra))).select(
        "sequence_id",
        when(is_first, size - n_extra * max_size).otherwise(max_size).alias("size"),
        when(is_first, _array_lookup(first_offsets, size) + ordinal)
        .otherwise(extra_ordinal)
        .alias("ordinal"),
        when(is_first, size).alias("gap"),
        when(is_first, col("contents")).alias("contents"),
    )
    return slots, slot_counts


def _compute_nesting_depths(
    slot_counts: np.ndarray, piece_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per size, the nesting depth after its slots open and the unmatched piece count.

    The lowest-ranked pieces of a size are the ones left unmatched.
    """
    depth_after_pieces = np.cumsum((slot_counts - piece_counts)[::-1])
    unmatched = -np.diff(np.minimum.accumulate(np.append(0, depth_after_pieces)))
    return depth_after_pieces[::-1] + piece_counts, unmatched[::-1]


def _assign_pieces_to_slots(
    pieces: DataFrame, slots: DataFrame, depths: np.ndarray
) -> DataFrame:
    """Assign each piece to its best-fit slot and return the updated sequences."""
    size = col("size")
    is_piece = isnotnull("item")
    # Each depth is crossed at most twice per size, which bounds the window partitions.
    depth_window = Window.partitionBy("depth").orderBy(size.desc(), is_piece)
    matched = (
        union_all([pieces, slots])
        .withColumn("depth", _array_lookup(depths, size) - col("ordinal"))
        .withColumn(
            "sequence_id",
            coalesce("sequence_id", lag("sequence_id").over(depth_window)),
        )
    )
    row_contents = when(is_piece, array(struct("size", "item"))).otherwise(
        col("contents")
    )
    return matched.groupBy("sequence_id").agg(
        F.sum(when(is_piece, -size).otherwise(col("gap"))).alias("size"),
        sort_array(flatten(collect_list(row_contents)), asc=False).alias("contents"),
    )
