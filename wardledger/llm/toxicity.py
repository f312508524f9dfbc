"""Detect toxic passages as maximum-scoring segments of token log-odds.

A word is scored by the log-odds of its full form or one of its stems, if that feature is clearly
more frequent in toxic documents, and otherwise by a slightly negative background log-odds. A linear
scan finds every maximal segment. An extreme-value distribution, fitted to clean documents, gives
their length-adjusted significance, so a long text neither dilutes a passage nor accumulates false
positives. Platt scaling converts their combined evidence into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    monotonically_increasing_id,
    transform,
)

from wardledger.llm.batches import map_batches, map_text_batches, parent_indices
from wardledger.llm.corpus import draw, text_hash
from wardledger.llm.expressions import total
from wardledger.llm.segments import NullDistribution, Segment, find_maximal_segments
from wardledger.llm.words import WordSpans, mix64
from wardledger.operators.ranking import deduplicate
from wardledger.sources.scratch import materialize, releasing_scratch

STEM_BYTES = (4, 5, 6, 7, 8, 10)
NUM_FOLDS = 5
PRIOR_WORDS = 2.0
MIN_LOG_ODDS = 2.0
# Minimum share of toxic-class words per feature; caps the features of each length at 100,000.
MIN_FEATURE_SHARE = 1e-5
_ORDINARY, _ABSENT = 0, 1


@dataclass(frozen=True)
class Lexicon:
    """Positive log-odds for ``units`` (hashed word and stem features), plus background log-odds."""

    units: np.ndarray
    weights: np.ndarray
    background: float

    def best_units(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's highest-weighted feature and its weight, or ``_ORDINARY`` and 0."""
        weights = np.append(self.weights, 0.0)[_lookup_indices(units, self.units)]
        best_idx = np.arange(len(units)), weights.argmax(axis=1)
        return (
            np.where(weights[best_idx] > 0, units[best_idx], _ORDINARY),
            weights[best_idx],
        )

    def scan(self, words: WordSpans) -> list[list[Segment]]:
        """Return the maximal segments of each text, in word positions."""
        features, vocab_indices = _extract_features(words)
        scores = self.best_units(features)[1][vocab_indices]
        hits = np.flatnonzero(scores > 0)
        bounds = np.searchsorted(hits, words.bounds)
        positions = hits - words.bounds[parent_indices(bounds)]
        scored = list(zip(positions.tolist(), scores[hits].tolist(), strict=True))
        return [
            find_maximal_segments(scored[a:b], self.background)
            for a, b in pairwise(bounds)
        ]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float
    base_rate: float

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        """Return probabilities floored at ``base_rate``, the toxic rate of zero-evidence texts."""
        probs = _sigmoid(self.intercept + self.slope * np.log1p(evidence))
        return np.maximum(probs, self.base_rate)


UNTRAINED_MODEL = ToxicityModel(
    Lexicon(np.empty(0, np.int64), np.empty(0), -1.0),
    NullDistribution(0.0, 1.0),
    -np.inf,
    0.0,
    0.0,
)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Return each row's key, ``score`` from 0 to 1, ``evidence`` and significant ``passages``.

    A passage has ``start`` and exclusive ``end`` in code points, ``log_odds`` and ``p_value``. Null
    and empty texts have no evidence and get the zero-evidence score. Duplicate rows and rows with a
    null id are scored like all others.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> dict:
        local_model = broadcast_model.value
        words = WordSpans.alphanumeric(batch["text"])
        evidence = np.zeros(batch.num_rows)
        passages = [[] for _ in range(batch.num_rows)]
        lengths = words.counts.tolist()
        for row, segments in enumerate(local_model.lexicon.scan(words)):
            evidence[row] = local_model.chance.evidence(
                [seg.score for seg in segments], lengths[row]
            )
            for first, end, log_odds in segments:
                p_value = local_model.chance.p_value(log_odds, lengths[row])
                if p_value <= significance:
                    passages[row].append(
                        (*words.span(row, first, end), log_odds, p_value)
                    )
        return {
            "score": local_model.probability(evidence),
            "evidence": evidence,
            "passages": passages,
        }

    schema = (
        "doc_id long, text_hash long, score double, evidence double,"
        "passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"
    )
    return map_text_batches(
        docs.select("doc_id", text_hash(), "text"), score_batch, schema
    )


@releasing_scratch()
def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 200_000
) -> ToxicityModel:
    """Fit a model on the full texts of at most ``max_examples`` ids in ``labels`` (doc_id, toxic).

    Null ids and labels are ignored, and conflicting labels resolve to toxic. If no toxic feature is
    found, for instance because a class is missing, the model scores everything 0.
    """
    examples = _build_training_examples(docs, labels, max_examples)
    candidates = _select_candidate_features(examples)
    if not len(candidates.units):
        return UNTRAINED_MODEL
    lexicon, fold_lexicons = _fit_lexicons(examples, candidates)
    scans = materialize(_scan_out_of_fold(examples, fold_lexicons), "scans")
    tail_scores = F.filter("scores", lambda score: score >= MIN_LOG_ODDS)
    excesses = transform(tail_scores, lambda score: score - MIN_LOG_ODDS)
    clean_stats = scans.filter(~col("toxic")).agg(
        F.sum("length"), F.sum(F.size(excesses)), F.sum(total(excesses, "double"))
    )
    null_dist = NullDistribution.fit(
        MIN_LOG_ODDS, *(value or 0 for value in clean_stats.first())
    )
    return ToxicityModel(lexicon, null_dist, *_fit_platt_scaling(scans, null_dist))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text``, ``toxic`` and ``fold`` for examples deduplicated by shingle MinHash.

    Duplicates of one toxic text would make all its rare words look toxic. A second MinHash assigns
    the fold, so the remaining near-duplicates mostly share one.
    """
    sampled_labels = (
        labels.filter(isnotnull("doc_id") & isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(draw("doc_id"))
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    labelled = labelled.select(draw("doc_id", "text").alias("example"), "text", "toxic")
    labelled = materialize(
        labelled.withColumn("row", monotonically_increasing_id()), "examples"
    )

    def compute_minhashes(batch: pa.RecordBatch) -> dict:
        shingles, bounds = WordSpans.alphanumeric(batch["text"]).shingles(3)
        non_empty = np.diff(bounds) > 0
        dedup_hash, fold_hash = np.minimum.reduceat(
            [shingles, mix64(shingles)], bounds[:-1][non_empty], axis=1
        )
        columns = {
            name: batch[name].filter(non_empty) for name in ("row", "example", "toxic")
        }
        return {
            **columns,
            "family": dedup_hash.view(np.int64),
            "fold": (fold_hash % NUM_FOLDS).view(np.int64),
        }

    schema = "row long, example long, toxic boolean, family long, fold long"
    minhashes = map_text_batches(labelled, compute_minhashes, schema)
    deduplicated = deduplicate(minhashes, ["family", "toxic"], ["example"]).select(
        "row", "fold"
    )
    deduplicated = broadcast(materialize(deduplicated, "originals"))
    return labelled.join(deduplicated, "row").select("text", "toxic", "fold")


def _select_candidate_features(examples: DataFrame) -> Lexicon:
    """Select features overrepresented in toxic texts, correcting for multiple comparisons."""
    toxic_counts = materialize(
        _count(examples.filter("toxic"), _add_background_feature, by=()), "units"
    )
    toxic_total = toxic_counts.agg(F.max("count")).first()[0] or 0
    frequent = toxic_counts.filter(
        col("count") >= max(3, MIN_FEATURE_SHARE * toxic_total)
    ).toArrow()
    features = frequent["unit"].to_numpy()
    toxic = frequent["count"].to_numpy()

    def keep_frequent(word_features: np.ndarray) -> np.ndarray:
        return _add_background_feature(
            np.where(
                _lookup_indices(word_features, features) < 0, _ABSENT, word_features
            )
        )

    clean_counts = _count(
        examples.filter(~col("toxic")), keep_frequent, by=()
    ).toArrow()
    counts = np.append(clean_counts["count"].to_numpy(), 0)
    clean = counts[_lookup_indices(features, clean_counts["unit"].to_numpy())]
    clean_total = counts.max()
    if not len(features) or not clean_total:
        return UNTRAINED_MODEL.lexicon

    pooled_rate = (toxic + clean) / (toxic_total + clean_total)
    log_likelihood_ratio = toxic * np.log(
        toxic / (pooled_rate * toxic_total)
    ) + clean * np.log(np.maximum(clean, 1) / (pooled_rate * clean_total))
    weights = _log_odds(toxic, clean, toxic_total, clean_total)
    selected = (weights >= MIN_LOG_ODDS) & (
        log_likelihood_ratio >= np.log(len(features))
    )
    return Lexicon(features[selected], weights[selected], -1.0)


def _fit_lexicons(
    examples: DataFrame, candidates: Lexicon
) -> tuple[Lexicon, list[Lexicon]]:
    """Fit one lexicon on all folds, and one with each fold held out.

    Each word counts only towards its highest-weighted feature, so a short stem gets no credit for
    occurrences that a longer one explains.
    """

    def select_best_feature(units: np.ndarray) -> np.ndarray:
        return candidates.best_units(units)[0][:, None]

    feature_counts = _count(
        examples, select_best_feature, by=("fold", "toxic")
    ).toArrow()
    feature, fold, toxic, count = (
        feature_counts[n].to_numpy() for n in ("unit", "fold", "toxic", "count")
    )
    counts = np.zeros((NUM_FOLDS, 2, len(candidates.units) + 1))
    counts[fold, toxic.astype(int), _lookup_indices(feature, candidates.units)] = count

    def build_lexicon(clean: np.ndarray, toxic: np.ndarray) -> Lexicon:
        weights = _log_odds(toxic, clean, max(toxic.sum(), 1), max(clean.sum(), 1))
        selected = weights[:-1] >= MIN_LOG_ODDS / 2
        return Lexicon(
            candidates.units[selected], weights[:-1][selected], min(weights[-1], -1e-3)
        )

    totals = counts.sum(axis=0)
    return build_lexicon(*totals), [
        build_lexicon(*(totals - fold_counts)) for fold_counts in counts
    ]


def _log_odds(
    toxic: np.ndarray, clean: np.ndarray, toxic_total: int, clean_total: int
) -> np.ndarray:
    """Return the log ratio of posterior rates, under Dirichlet priors with equal class rates."""
    prior_rate = PRIOR_WORDS / (toxic_total + clean_total)
    return np.log(toxic / toxic_total + prior_rate) - np.log(
        clean / clean_total + prior_rate
    )


def _count(
    examples: DataFrame, selector: Callable[[np.ndarray], np.ndarray], by: Sequence[str]
) -> DataFrame:
    """Count the features that ``selector`` returns for each word; a word counts once per text."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        words = WordSpans.alphanumeric(batch["text"])
        features, vocab_indices = _extract_features(words)
        pairs = pc.unique(parent_indices(words.bounds) << 32 | vocab_indices).to_numpy()
        selected = selector(features)[pairs & 0xFFFFFFFF]
        present = np.nonzero(selected != _ABSENT)
        columns = {name: batch[name].take(pairs[present[0]] >> 32) for name in by}
        table = pa.table({**columns, "unit": selected[present]})
        batch_counts = table.group_by([*by, "unit"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        return {
            name: batch_counts[name].combine_chunks()
            for name in batch_counts.column_names
        }

    key_fields = [f"{name} {dtype}" for name, dtype in examples.dtypes if name in by]
    counts = map_text_batches(
        examples, count_batch, ", ".join([*key_fields, "unit long", "count_all long"])
    )
    return counts.groupBy(*by, "unit").agg(F.sum("count_all").alias("count"))


def _scan_out_of_fold(examples: DataFrame, lexicons: Sequence[Lexicon]) -> DataFrame:
    def scan_batch(batch: pa.RecordBatch) -> dict:
        columns = {"toxic": [], "length": [], "scores": []}
        for fold, lexicon in enumerate(lexicons):
            rows = batch.filter(pc.equal(batch["fold"], fold))
            words = WordSpans.alphanumeric(rows["text"])
            columns["toxic"] += rows["toxic"].to_pylist()
            columns["length"] += words.counts.tolist()
            columns["scores"] += [
                [seg.score for seg in segments] for segments in lexicon.scan(words)
            ]
        return columns

    return map_text_batches(
        examples, scan_batch, "toxic boolean, length long, scores array<double>"
    )


def _fit_platt_scaling(
    scans: DataFrame, null_dist: NullDistribution
) -> tuple[float, float, float]:
    """Fit Platt scaling on a histogram of log(1 + evidence); return intercept, slope, base rate."""

    def compute_log_evidence(batch: pa.RecordBatch) -> dict:
        evidence = map(
            null_dist.evidence, batch["scores"].to_pylist(), batch["length"].to_pylist()
        )
        return {"level": np.log1p(list(evidence)).round(2)}

    binned = map_batches(scans, compute_log_evidence, "level double, toxic boolean")
    log_evidence, toxic, count = np.array(
        sorted(binned.groupBy("level", "toxic").count().collect())
    ).T
    undetected = count * toxic * (log_evidence == 0)
    base_rate = undetected.sum() / (count @ (log_evidence == 0) + 1)
    count -= undetected
    n_toxic = count @ toxic
    n_clean = count @ (1 - toxic)
    target = np.where(toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.column_stack([np.ones_like(log_evidence), log_evidence])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(design @ coefs)
        hessian = design.T * (count * probs * (1 - probs)) @ design + np.eye(2) * 1e-3
        coefs -= np.linalg.solve(hessian, design.T @ (count * (probs - target)))
    return float(coefs[0]), float(coefs[1]), float(base_rate)


def _extract_features(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of features per distinct word, and the row index of each word occurrence."""
    representatives, vocab_indices = words.distinct()
    starts = words.starts[representatives]
    sizes = words.sizes[representatives]
    features = np.full((len(representatives), 1 + len(STEM_BYTES)), _ABSENT, np.uint64)
    for column, size in enumerate(STEM_BYTES):
        rows = np.flatnonzero(sizes >= size)
        features[rows, column] = ~words.text.hash_spans(
            starts[rows], np.full_like(rows, size)
        )
    features[:, -1] = words.hashes[representatives]
    return features.view(np.int64), vocab_indices


def _add_background_feature(units: np.ndarray) -> np.ndarray:
    """Add a feature shared by every word, so that its count is the total word count."""
    return np.column_stack([units, np.full(len(units), _ORDINARY)])


def _lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    indices = pc.index_in(values.ravel(), value_set=pa.array(value_set))
    return indices.fill_null(-1).to_numpy().reshape(values.shape)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
