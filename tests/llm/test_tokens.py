"""Tests for incremental token counting and sequence packing."""

import random
import zlib
from itertools import groupby

import numpy as np
import pytest

from tests.llm import by_hand
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_text
from tests.support import make_df, rows
from wardledger.llm import encoding, packing, stages, token_counts
from wardledger.sources.scratch import materialize

EDITS_SCHEMA = (
    "doc_id long, edits array<struct<start: int, end: int, replacement: string>>"
)


def test_token_counts_stay_exact_across_batches_of_random_edits(spark):
    rng = random.Random(0)
    fragments = ["a", "the", " ", " ", "  ", "\n", "'s", "'", "1", "é", "😀", ".", " "]
    texts = {n: "".join(rng.choices(fragments, k=3 * n)) for n in range(300)}
    index = token_counts.index_tokens(documents(spark, texts.items()))
    for _ in range(3):
        edits = {}
        for doc_id, text in texts.items():
            starts = sorted(rng.choices(range(len(text) + 1), k=rng.randrange(12)))
            edits[doc_id] = []
            for start, max_end in reversed(
                list(zip(starts, [*starts[1:], len(text)], strict=False))
            ):
                end = min(max_end, start + rng.choice([0, 1, 2, 300]))
                replacement = "".join(
                    rng.choices(fragments, k=rng.choice([0, 1, 1, 2, 3, 3, 700]))
                )
                edits[doc_id].insert(0, (start, end, replacement))
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        with_edits = index.join(make_df(spark, EDITS_SCHEMA, edits.items()), "doc_id")
        index = materialize(token_counts.apply_edits(with_edits, "edits"), "index")
        expected = [
            (n, text, len(by_hand.token_ids(text))) for n, text in texts.items()
        ]
        assert rows(index, "doc_id", "text", "n_tokens") == expected


def test_editing_retokenizes_only_nearby_text_and_handles_edge_cases(spark):
    long_text = make_text(1, 20_000)
    cases = [
        (
            long_text,
            [(50_000, 50_004, "new")],
            long_text[:50_000] + "new" + long_text[50_004:],
        ),
        (None, None, None),
        (None, [(5, 9, "x")], "x"),
        (
            "abcdef",
            [(4, 99, None), (-3, 2, "1"), (1, 3, "2"), None, (None, 1, "?")],
            "12d",
        ),
        ("abc def", [(0, 7, "")], ""),
    ]
    docs = make_df(
        spark,
        f"{EDITS_SCHEMA}, text string",
        [(n, c[1], c[0]) for n, c in enumerate(cases)],
    )
    edited = token_counts.index_and_edit(docs, "edits").collect()
    assert [(row.text, row.n_tokens) for row in edited] == [
        (text, len(by_hand.token_ids(text))) for *_, text in cases
    ]
    assert edited[0].encoded_chars < 300


@pytest.mark.parametrize("table", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_counts_tokens_for_edge_case_and_empty_input(spark, table):
    actual = rows(
        token_counts.index_tokens(documents(spark, table)), "doc_id", "n_tokens"
    )
    assert actual == [(doc_id, len(by_hand.token_ids(text))) for doc_id, text in table]


def test_reused_worker_starts_each_task_with_empty_token_cache(spark):
    def measure_cache_size(batch, encoder):
        size_before = len(encoder._pool)
        encoder.encode(batch["text"])
        return {"before": [size_before], "after": [len(encoder._pool)]}

    n_tasks = 3 * spark.sparkContext.defaultParallelism
    texts = spark.range(n_tasks, numPartitions=n_tasks).selectExpr(
        "'one two three' AS text"
    )
    cache_sizes = encoding.map_with_encoder(
        texts, measure_cache_size, "before long, after long"
    )
    assert rows(cache_sizes) == [(0, 3)] * n_tasks


def count_sequences(packed, capacity):
    """Count the sequences, asserting that each is contiguous from offset 0 and within capacity."""
    placements = rows(packed, "sequence_id", "offset", "length")
    for _, pieces in groupby(placements, key=lambda piece: piece[0]):
        total_length = 0
        for _, offset, length in pieces:
            assert offset == total_length
            total_length += length
        assert total_length <= capacity
    return len({sequence_id for sequence_id, *_ in placements})


def test_packs_every_token_exactly_once(spark):
    boundary_rows = [(n, " a" * n) for n in (1022, 1023, 1024, 2047)]
    data = boundary_rows + EDGE_CASE_ROWS
    expected = []
    for doc_id, text in data:
        ids = np.array([*by_hand.token_ids(text), 2], "<u4")
        for piece, end in enumerate(
            range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        ):
            start = max(0, end - 1024)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed = stages.pack(spark, documents(spark, data), "").toArrow()
    assert rows(packed, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    lengths = [piece[3] for piece in expected]
    assert count_sequences(packed, 1024) == by_hand.best_fit_decreasing(lengths, 1024)


def test_packing_skewed_lengths_is_close_to_sequential_best_fit(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 32) for _ in range(2_000)] + [11] * 1_000
    data = [
        (n, 0, length, bytes([n % 256]) * 4 * length)
        for n, length in enumerate(lengths)
    ]
    pieces = make_df(spark, "doc_id long, piece int, length long, ids binary", data)
    packed = materialize(
        packing.pack_pieces(pieces.withColumn("item", pieces.piece), 32), "packed"
    )
    assert count_sequences(packed, 32) <= 1.02 * by_hand.best_fit_decreasing(
        lengths, 32
    )
    sequences = packing.assemble_sequences(packed).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(3_000)
    )
    assert all(
        row.ids == b"".join(data[n][3] for n in row.doc_ids) for row in sequences
    )


def test_partitioned_packing_is_no_worse_than_sequential_best_fit(
    spark, medium_dir, as_if_large
):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    packed = stages.pack(spark, docs, medium_dir).toArrow()
    lengths = packed["length"].to_pylist()
    assert sum(lengths) == sum(
        len(by_hand.token_ids(text)) + 1 for (text,) in rows(docs, "text")
    )
    assert count_sequences(packed, 1024) <= by_hand.best_fit_decreasing(lengths, 1024)


def test_packing_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert rows(stages.pack(spark, documents(spark, []), "")) == []
    data = [(1, 0, None), (2, 0, 9), (3, 0, 8)]
    pieces = make_df(spark, "doc_id long, piece int, length long", data)
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(pieces, capacity=8)
