"""Test that multi-pass operators return correct results after an executor loses shuffle output."""

import random
from contextlib import contextmanager

import pytest

from tests.llm import by_hand
from tests.llm.texts import documents, make_text, replace_words
from tests.support import executed_stages, make_df, losing_shuffle_output, rows
from wardledger.llm import line_dedup, near_dedup, packing


@contextmanager
def recomputing_stages(spark):
    with executed_stages(spark) as stages, losing_shuffle_output(spark, failures=6):
        yield
    assert any(stage.attemptId() > 0 for stage in stages)


def test_near_dedup_recovers_from_shuffle_loss(spark):
    texts = {
        n: replace_words(make_text(n % 12, 100), range(0, 10 * (n // 12), 10))
        for n in range(72)
    }
    with recomputing_stages(spark):
        groups_df = near_dedup.group_near_duplicates(documents(spark, texts.items()))
        actual = rows(groups_df.drop("text_hash"))
    assert actual == by_hand.near_duplicate_groups(texts)


@pytest.mark.parametrize("min_lines", [1, 3])
def test_line_dedup_recovers_from_shuffle_loss(spark, min_lines):
    rng = random.Random(0)
    texts = {n: "\n".join(rng.choices("abcde", k=n % 8)) for n in range(80)}
    with recomputing_stages(spark):
        deduped_df = line_dedup.dedup_lines(documents(spark, texts.items()), min_lines)
        actual = rows(deduped_df, "doc_id", "text", "n_removed_lines")
    assert actual == by_hand.dedup_lines(texts, min_lines)


def test_packing_is_deterministic_after_shuffle_loss(spark):
    rng = random.Random(0)
    data = [(n, 0, rng.randint(1, 7)) for n in range(200)]
    pieces_df = make_df(spark, "doc_id long, piece int, length long", data)
    expected = rows(packing.pack_pieces(pieces_df, capacity=8))
    with recomputing_stages(spark):
        assert rows(packing.pack_pieces(pieces_df, capacity=8)) == expected
