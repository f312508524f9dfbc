"""Secret detection using fixed regex patterns and formats inferred from labelled credentials.

One probabilistic automaton is fitted per credential kind, plus a background automaton for ordinary
tokens. Every long token is scored, and reported if it is far more likely under a credential format
than under the background. This detects keys with no surrounding context, provided others of the
same format were seen after ``token =``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, regexp_extract_all

from wardledger.llm.automata import (
    Automaton,
    PrefixCount,
    infer_automaton,
    infer_from_counts,
    count_prefixes,
)
from wardledger.llm.batches import map_text_batches
from wardledger.llm.corpus import draw
from wardledger.operators.ranking import top_k

# Match assignments to sensitive variable names, cloud access key ids and long hex strings.
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
PATTERNS = {
    "assign": rf"""(?i)({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?({VALUE_CHAR_PATTERN}+)""",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
MIN_ASSIGNED_LENGTH = 6
INFERRED_KIND = "format"

MIN_CANDIDATE, MAX_EXAMPLE = 16, 256
_TOKEN_PATTERN = "[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{%d,}[A-Za-z0-9+/_-]=*"
CANDIDATE = _TOKEN_PATTERN % (MIN_CANDIDATE - 2)
ORDINARY = _TOKEN_PATTERN % 8
MIN_LOG_RATIO = 12.0
NATS_PER_CHAR_MARGIN = 0.25


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    value: str


@dataclass(frozen=True)
class SecretFormat:
    """An automaton with length and per-character log-likelihood thresholds learned from examples."""

    automaton: Automaton
    min_length: int
    min_fit: float

    @classmethod
    def infer(cls, examples: list[str]) -> SecretFormat:
        automaton = infer_automaton(examples)
        per_char_scores = [
            automaton.log_likelihood(example) / len(example) for example in examples
        ]
        min_fit = float(np.quantile(per_char_scores, 0.02)) - NATS_PER_CHAR_MARGIN
        return cls(automaton, min(map(len, examples)), min_fit)


@dataclass(frozen=True)
class SecretModel:
    formats: dict[str, SecretFormat]
    ordinary: Automaton

    def best_format(self, token: str) -> tuple[str, float] | None:
        """Return the best matching format and its log-likelihood ratio to the background, or None."""
        matches = []
        for name, secret_format in self.formats.items():
            if len(token) >= secret_format.min_length:
                log_likelihood = secret_format.automaton.log_likelihood(token)
                if log_likelihood >= secret_format.min_fit * len(token):
                    matches.append((log_likelihood, name))
        if not matches:
            return None
        log_likelihood, name = max(matches)
        log_ratio = log_likelihood - self.ordinary.log_likelihood(token)
        return (name, log_ratio) if log_ratio >= MIN_LOG_RATIO else None


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, ordered by start then kind, omitting values.

    Each secret has a ``kind``, and a ``start`` and exclusive ``end`` in code points. The kind is
    either a pattern name, with the full match as the span, or ``format`` for a token that no pattern
    covers; the latter also have ``format`` and ``log_ratio`` set. Null or empty texts have no
    secrets. Duplicate rows and rows with a null id are scanned like any other.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def scan_batch(batch: pa.RecordBatch) -> dict:
        spans_by_row = [[] for _ in range(len(batch))]
        covered: dict[int, set[int]] = {}
        for row, span in _find_pattern_spans(batch["text"]):
            spans_by_row[row].append((span.kind, span.start, span.end, None, None))
            covered.setdefault(row, set()).update(range(span.start, span.end))
        for row, match in _iter_matches(batch["text"], CANDIDATE):
            if row in covered and covered[row].issuperset(range(*match.span())):
                continue
            if best := broadcast_model.value.best_format(match[0]):
                spans_by_row[row].append((INFERRED_KIND, *match.span(), *best))
        return {
            "secrets": [
                sorted(spans, key=lambda span: span[1]) for spans in spans_by_row
            ]
        }

    secret_fields = (
        "kind: string, start: long, end: long, format: string, log_ratio: double"
    )
    schema = f"doc_id long, secrets array<struct<{secret_fields}>>"
    return map_text_batches(docs.select("doc_id", "text"), scan_batch, schema)


def extract_credentials(docs: DataFrame) -> DataFrame:
    """Extract each pattern match's ``kind`` and ``value`` as labels for ``fit_secret_model``."""

    def extract_batch(batch: pa.RecordBatch) -> dict:
        spans = [span for _, span in _find_pattern_spans(batch["text"])]
        return {
            "kind": [span.kind for span in spans],
            "value": [span.value for span in spans],
        }

    return map_text_batches(
        docs.select("text"), extract_batch, "kind string, value string"
    )


def fit_secret_model(
    credentials: DataFrame,
    docs: DataFrame,
    max_per_kind: int = 500,
    max_examples: int = 5_000,
) -> SecretModel:
    """Fit one format per credential ``kind``, and a background model on all of ``docs``.

    Formats are trained on at most ``max_per_kind`` distinct values per kind and ``max_examples`` in
    total. Nulls are excluded, as are values that do not look generated: those under 16 or over 256
    characters, with only letters, or with characters outside ``VALUE_CHAR_PATTERN``. With no
    credentials, the model detects nothing beyond the fixed patterns. Each distinct background token
    is counted once, including tokens from rows with a null id.
    """
    generated_pattern = (
        rf"^(?=.*[^A-Za-z]){VALUE_CHAR_PATTERN}{{{MIN_CANDIDATE},{MAX_EXAMPLE}}}\z"
    )
    eligible = credentials.filter(
        isnotnull("kind") & col("value").rlike(generated_pattern)
    )
    sample = top_k(
        eligible.select("kind", "value").distinct(),
        ["kind"],
        [draw("value")],
        max_per_kind,
    )
    examples: dict[str, list[str]] = {}
    for kind, value, _ in (
        sample.orderBy("position", "kind").limit(max_examples).collect()
    ):
        examples.setdefault(kind, []).append(value)
    formats = {kind: SecretFormat.infer(values) for kind, values in examples.items()}
    return SecretModel(
        formats, infer_from_counts(_count_background_prefixes(docs, formats))
    )


def _count_background_prefixes(
    docs: DataFrame, formats: dict[str, SecretFormat]
) -> Iterator[PrefixCount]:
    """Yield ``count_prefixes`` totals over all distinct tokens, excluding possible credentials.

    The output is sorted so that the automaton does not depend on partitioning.
    """
    filter_model = docs.sparkSession.sparkContext.broadcast(
        SecretModel(formats, infer_automaton([]))
    )
    columns = ("prefix", "char", "n")

    def count_batch(batch: pa.RecordBatch) -> dict:
        tokens = batch["text"].to_pylist()
        best_format = filter_model.value.best_format
        counts = count_prefixes(
            token
            for token in tokens
            if _is_word_or_number(token) or not best_format(token)
        )
        return {
            name: [row[index] for row in counts] for index, name in enumerate(columns)
        }

    tokens = docs.select(explode(regexp_extract_all("text", lit(ORDINARY), 0))).toDF(
        "text"
    )
    partial_counts = map_text_batches(
        tokens.distinct(), count_batch, "prefix binary, char string, n long"
    )
    totals = (
        partial_counts.groupBy("prefix", "char").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = totals.sort_by([("prefix", "ascending"), ("char", "ascending")])
    for batch in totals.to_batches(max_chunksize=10_000):
        yield from zip(*(batch[name].to_pylist() for name in columns), strict=True)


def _is_word_or_number(token: str) -> bool:
    """Return whether the token is a number or a lowercase, capitalized or uppercase word."""
    return (
        token.isdigit() or token.isalpha() and (token[1:].islower() or token.isupper())
    )


def _find_pattern_spans(texts: pa.Array) -> Iterator[tuple[int, Span]]:
    for kind, pattern in PATTERNS.items():
        for row, match in _iter_matches(texts, pattern):
            value = match[match.lastindex or 0]
            if len(value) >= MIN_ASSIGNED_LENGTH:
                yield row, Span(kind, *match.span(), value)


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield each match with its row index, pre-filtering texts with Arrow's faster regex engine."""
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    compiled = re.compile(pattern, re.ASCII)
    for row, text in zip(rows.to_pylist(), texts.take(rows).to_pylist(), strict=True):
        for match in compiled.finditer(text):
            yield row, match
