"""Tests for near-duplicate detection, line deduplication and benchmark decontamination."""

import random
import re
from itertools import combinations

import pytest

from tests.llm import by_hand
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    DUPLICATE_ROW,
    VERY_LONG_TEXT,
    NULL_ID_ROW,
    documents,
    make_text,
    replace_words,
)
from tests.support import executed_plans, make_df, rows
from wardledger.llm import (
    chosen_path,
    decontamination,
    line_dedup,
    near_dedup,
    queries,
    stages,
)


def test_near_duplicate_groups_match_all_pairs_reference(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "HOME_SETS", 5)
    monkeypatch.setattr(chosen_path, "LEAF_SETS", 12)
    rng = random.Random(0)
    base = make_text(1, 120)
    template = make_text(2, 40)
    chain = make_text(3, 400).split()
    texts = [
        replace_words(base, rng.sample(range(120), n % 9), f"w{n}") for n in range(90)
    ]
    texts += [f"{template} {make_text(100 + n // 2, 16)} {n}" for n in range(160)]
    texts += [" ".join(chain[i : i + 74]) for i in range(0, 320, 10)]
    for n in range(30):
        words = make_text(500 + n, 84).split()
        texts += [" ".join(words), " ".join(words[: 64 - n % 2])]
    texts += [
        "Two  Words",
        "two\nwords",
        "two words more",
        "É",
        "é",
        VERY_LONG_TEXT + " end",
        "",
        None,
    ]
    rng.shuffle(texts)
    data = [*enumerate(texts), *EDGE_CASE_ROWS, (None, base)]

    result_df = near_dedup.group_near_duplicates(documents(spark, data)).drop(
        "text_hash"
    )
    expected = by_hand.near_duplicate_groups(
        {n: text for n, text in data if n is not None}
    )
    null_id_rows = [(None, 36, None, True), (None, 116, None, True)]
    assert rows(result_df) == [*expected, expected[-1], *null_id_rows]


def test_higher_recall_requires_more_trees_and_wider_sketch_margin():
    low = chosen_path.ChosenPathForest(0.75, 0.9)
    high = chosen_path.ChosenPathForest(0.75, 0.9999)
    assert low.trees < high.trees and low.max_distance < high.max_distance


@pytest.mark.parametrize("min_lines", [1, 3])
def test_line_dedup_matches_reference(spark, min_lines):
    rng = random.Random(0)
    lines = ["a", "b", "}", "", "  ", "x" * 24, "y" * 25, "é" * 26, "z" * 49, "w" * 50]
    texts = ["\n".join(rng.choices(lines, k=n % 30)) for n in range(120)]
    texts += [
        "\n".join(rng.choices("cd", k=90)),
        "e\n" * 200,
        "\n" + "\n".join("fghijklmnopq"),
    ]
    run = [f"{n}" for n in range(150)]
    texts += [
        "\n".join(part) for part in (run, run[:70] + ["new"] + run[70:], run[148:], run)
    ]
    data = [*enumerate(texts), *EDGE_CASE_TEXTS.items(), DUPLICATE_ROW]

    with executed_plans(spark) as plans:
        docs_df = documents(spark, [*data, DUPLICATE_ROW, (None, texts[-1])])
        actual = line_dedup.dedup_lines(docs_df, min_lines).toArrow()
    expected = by_hand.dedup_lines(dict(data), min_lines)
    expected += [expected[-1], (None, texts[-1], 0)]
    assert rows(actual, "doc_id", "text", "n_removed_lines") == expected
    assert set(rows(actual, *CONFLICTING_COLUMNS)) == {
        ("clash",) * len(CONFLICTING_COLUMNS)
    }
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", "".join(plans))


def test_line_dedup_keeps_only_first_occurrence_of_short_lines(spark, tmp_path):
    footer = "All rights reserved."
    data_dir = str(tmp_path)
    data = [(n, f"{make_text(n, 9)}\n{footer}") for n in range(12)]
    data += [
        (12, "Home\nHelp\nfirst\nok"),
        (13, "ok\nsecond\nHome\nHelp"),
        (14, footer),
    ]
    docs_df = documents(spark, data)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    expected = [(*data[0], 0), *((n, make_text(n, 9), 1) for n in range(1, 12))]
    expected += [(*data[12], 0), (13, "second", 3)]
    query_df = queries.deduplicated_lines(spark, data_dir)
    assert rows(query_df, "doc_id", "text", "n_removed_lines") == [
        *expected,
        (14, "", 1),
    ]
    stage_df = stages.drop_repeated_lines(spark, docs_df, data_dir)
    assert rows(stage_df, "doc_id", "text") == [row[:2] for row in expected]


@pytest.mark.parametrize(
    "operator", [near_dedup.group_near_duplicates, line_dedup.dedup_lines]
)
def test_dedup_handles_empty_input(spark, operator):
    assert rows(operator(documents(spark, []))) == []


def test_seed_masks_tolerate_any_three_word_substitutions():
    window = decontamination.WINDOW
    for replaced in combinations(range(window), window - decontamination.MIN_MATCHES):
        alignment = "".join("-" if i in replaced else "#" for i in range(window))
        assert any(
            re.search(mask.replace("-", "."), alignment)
            for mask in decontamination.SEED_MASKS
        )


def test_overlaps_match_exhaustive_alignment_reference(spark, as_if_large):
    rng = random.Random(0)
    items = {n: make_text(n, 4 + n) for n in range(20)} | {
        20: None,
        21: "",
        22: NULL_ID_ROW[1],
    }
    texts = []
    for n in range(200):
        item = items[n % 20]
        n_words = len(item.split())
        leaked_text = replace_words(
            item, rng.sample(range(n_words), min(n_words, n // 20))
        )
        reformatted = leaked_text.replace(" ", ", ").title()
        texts.append(
            f"{make_text(n + 100, n % 3)} {reformatted} {make_text(n + 400, n % 5)}"
        )
    data = [*enumerate([*texts, f"{VERY_LONG_TEXT} {items[19]}"]), *EDGE_CASE_ROWS]
    docs_df = documents(spark, data)
    benchmark_df = make_df(
        spark, "item_id long, text string", [*items.items(), (99, items[19])]
    )

    expected = [
        (doc_id, item_id, matches)
        for doc_id, text in data
        for item_id, item in items.items()
        if (matches := by_hand.best_overlap(text, item))
    ]
    result_df = decontamination.find_overlaps(docs_df, benchmark_df)
    assert (
        rows(result_df, "doc_id", "item_id", "matches") == expected
        and 50 < len(expected) < 150
    )
    flags = rows(
        decontamination.flag_contamination(docs_df, benchmark_df),
        "doc_id",
        "contaminated",
    )
    assert flags == [(n, any(n == doc_id for doc_id, *_ in expected)) for n, _ in data]


def test_decontamination_handles_empty_inputs(spark):
    docs_df = documents(spark, [DUPLICATE_ROW])
    benchmark_df = make_df(spark, "item_id long, text string", [DUPLICATE_ROW])
    result_df = decontamination.flag_contamination(docs_df, benchmark_df.limit(0))
    assert rows(result_df) == [(9007, False, 0, None)]
    assert (
        rows(decontamination.flag_contamination(docs_df.limit(0), benchmark_df)) == []
    )
