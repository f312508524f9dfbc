"""Heuristic quality rules: a table of thresholds, compiled into built-in Spark expressions.

The plan is a scan and a projection. Nothing is shuffled and no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from wardledger.functions.columns import alias_columns
from wardledger.llm.expressions import NON_WHITESPACE_PATTERN, let, total

REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les ou par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Require ``measure / per`` to be within inclusive bounds; the rule passes if ``per`` is 0.

    ``measure`` and ``per`` name columns from ``compute_text_metrics``. If ``per`` is not set,
    ``measure`` is compared directly.
    """

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None

    def broken(self) -> Column:
        value = try_divide(self.measure, self.per) if self.per else col(self.measure)
        return coalesce((value < lit(self.low)) | (value > lit(self.high)), lit(False))


BASE_RULES = (
    QualityRule("too_short", "n_words", low=20),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", high=0.3),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", low=3, high=12),
    QualityRule("symbols", "n_symbols", per="n_words", high=0.1),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", low=0.02),
    QualityRule("few_letters", "n_letter_words", per="n_words", low=0.7),
    QualityRule("shouting", "n_capital_words", per="n_words", high=0.5),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return text metrics with ``failed_rules`` (in rule order) and ``kept`` (true if none failed).

    Returns one row per input row, including duplicate rows and null ids. A null text is treated as
    empty: its metrics are 0 and it fails ``too_short``.
    """
    violations = array(*[when(rule.broken(), rule.name) for rule in rules])
    failed_rules = array_compact(violations.cast("array<string>"))
    return compute_text_metrics(docs, stop_words).withColumns(
        {"failed_rules": failed_rules, "kept": size(failed_rules) == 0}
    )


def compute_text_metrics(
    docs: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return ``doc_id`` with word, character and line counts over each document's full text.

    Words are delimited by ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts
    lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by an 8-gram that
    occurs more than once.
    """
    text = coalesce("text", lit(""))
    stop_word_forms = [*stop_words, *(word.capitalize() for word in stop_words)]

    def count_matches(items: Column, pattern: str) -> Column:
        return size(F.filter(items, lambda item: item.rlike(pattern)))

    def build_metrics(words: Column, lines: Column) -> Column:
        # Most words start with a lowercase ASCII letter and can skip the regex checks.
        regex_words = F.filter(words, lambda word: (word < "a") | (word >= "{"))
        return let(regex_words, lambda bound: build_counts(words, lines, bound))

    def build_counts(words: Column, lines: Column, regex_words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_letter_words": size(words)
            - size(regex_words)
            + count_matches(regex_words, r"\p{L}"),
            "n_capital_words": count_matches(regex_words, r"^\P{L}*+\p{Lu}\P{Ll}++\z"),
            "n_lines": size(lines),
            "n_bullet_lines": count_matches(lines, r"^\s*+[-*•]\s"),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *alias_columns({name: count.cast("long") for name, count in counts.items()})
        )

    words = regexp_extract_all(text, lit(f"{NON_WHITESPACE_PATTERN}+"), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN))
    # Single-element arrays ensure words and lines are evaluated once; inline prevents a downstream
    # filter from duplicating the whole expression.
    return docs.select(
        "doc_id", inline(zip_with(array(words), array(lines), build_metrics))
    )


def _ends_with_ellipsis(line: Column) -> Column:
    return line.endswith("...") | line.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. A hash pre-check lets most texts skip exact comparison."""
    hashes = transform(words, lambda word: F.hash(word).cast("long"))
    width = 1
    while width < REPEAT_WINDOW:
        hashes = let(hashes, partial(_double_window_hashes, width=width))
        width = 2 * width
    may_repeat = size(array_distinct(hashes)) <= size(words) - REPEAT_WINDOW
    is_long_enough = size(words) > REPEAT_WINDOW
    return when(
        is_long_enough & may_repeat, _count_words_in_repeated_windows(words)
    ).otherwise(0)


def _double_window_hashes(hashes: Column, width: int) -> Column:
    """Hash windows twice as wide. Each doubling adds ten bits, so three fit in a bigint."""
    left_hashes = F.slice(hashes, 1, size(hashes) - width)
    factor = lit(1021 - 2 * width).cast("long")
    return transform(
        left_hashes, lambda left, index: left * factor + get(hashes, index + width)
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    def build_ngram(start: Column) -> Column:
        text = concat_ws(
            " ", *(get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )
        return struct(text.alias("text"), start.alias("at"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = get(sorted_ngrams, index - 1)
            next_ngram = get(sorted_ngrams, index + 1)
            return (ngram["text"] == prev_ngram["text"]) | (
                ngram["text"] == next_ngram["text"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return least(lit(REPEAT_WINDOW), start - get(starts, index - 1))

        return total(transform(starts, count_newly_covered))

    ngrams = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), build_ngram)
    return let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
