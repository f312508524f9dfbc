"""Synthetic text generators and edge-case rows that every text operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = "ba ke li mo nu ra se ti vo wu an er in or ul é ñ ße".split()
# Column names the operators also use, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = "row text_hash score kept start length rank seed set_id position n_words a.b".split()


def make_text(seed: int, n_words: int, syllables: Iterable[str] = SYLLABLES) -> str:
    rng, syllables = random.Random(seed), list(syllables)
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def replace_words(text: str, positions: Iterable[int], prefix: str = "other") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    df = make_df(spark, "doc_id long, text string", rows).coalesce(2)
    return df.select("*", *(lit("clash").alias(name) for name in CONFLICTING_COLUMNS))


VERY_LONG_TEXT = "\n".join(make_text(-line, 300) for line in range(1_000, 1_300))
EDGE_CASE_TEXTS = {
    9001: None,
    9002: "",
    9003: " \t\r\n\x0b\x0c",
    9004: "😀   İstanbul “quoted”　中文 K",
    9005: VERY_LONG_TEXT,
    9006: "x" * 100_000,
}
DUPLICATE_ROW = (9007, make_text(9007, 40))
NULL_ID_ROW = (None, make_text(9008, 40))
EDGE_CASE_ROWS = [*EDGE_CASE_TEXTS.items(), DUPLICATE_ROW, DUPLICATE_ROW, NULL_ID_ROW]
