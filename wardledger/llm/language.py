"""Language identification using averaged, hashed subword embeddings and a linear softmax.

The model is trained with stochastic gradient descent on a bounded sample of passages from Spark.
Whole held-out documents are then used to calibrate a length-dependent temperature and the
confidence threshold for rejecting a prediction. Inference is a single pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
)

from wardledger.llm.batches import (
    sizes_to_bounds,
    to_list_array,
    map_text_batches,
    concat_ranges,
    sums,
)
from wardledger.llm.corpus import draw
from wardledger.llm.words import GOLDEN_GAMMA, Utf8Buffer, WordSpans
from wardledger.operators.ranking import deduplicate, top_k
from wardledger.sources.scratch import materialize, releasing_scratch

UNDETERMINED = "und"
SUBWORD_BYTES = (2, 3, 4, 5)
BUCKET_BITS = 18
DIMENSIONS = 16
EPOCHS = 3
MIN_STEPS = 5_000
LEARNING_RATE = 0.5
PASSAGE_PATTERN = r"(?s)\S.{0,119}(?!\S)|\S{120}"
CALIBRATE_EVERY = 5
_NO_SUBWORD = 0
_PARTS = 50


@dataclass(frozen=True)
class LanguageModel:
    """Model parameters: ``embeddings`` has a row per dimension, ``weights`` a column per language."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    min_confidence: float = 0.5

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits and the subword count of each full text."""
        words = WordSpans.alphanumeric(texts)
        buckets, bounds, word_ids = _hash_subwords(words)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return sums(
                sums(values.sum(axis=0), bounds).astype(float).take(word_ids),
                words.bounds,
            )

        lengths = np.maximum(sum_per_text(buckets != _NO_SUBWORD), 1)
        embedding_sums = [sum_per_text(row.take(buckets)) for row in self.embeddings]
        return (np.array(embedding_sums) / lengths).T @ self.weights, lengths

    def probabilities(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return _softmax(
            logits * self.sharpness * (lengths[:, None] / 500) ** self.length_power
        )


UNTRAINED_MODEL = LanguageModel([], np.empty((0, 0)), np.empty((0, 0)))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred``, ``score`` and ``rejected``.

    Low-confidence predictions are rejected. Null texts and texts without a letter are labelled
    ``und`` with score 0 and rejected, as is every text if the model has no languages. Duplicate
    rows and rows with a null id are treated like any other. Ties are broken by language name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> dict:
        local_model = broadcast_model.value
        if not local_model.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(batch),
                "score": np.zeros(len(batch)),
            }
        probs = local_model.probabilities(*local_model.logits(batch["text"]))
        has_letter = batch["lettered"].to_numpy(zero_copy_only=False)
        top_language = np.array(local_model.languages, object)[probs.argmax(axis=1)]
        return {
            "lang_pred": np.where(has_letter, top_language, UNDETERMINED),
            "score": probs.max(axis=1) * has_letter,
        }

    texts = docs.select("doc_id", "text", _has_letter().alias("lettered"))
    predictions = map_text_batches(
        texts, predict, "doc_id long, lang_pred string, score double"
    )
    return predictions.withColumn("rejected", col("score") <= model.min_confidence)


@releasing_scratch()
def fit_language_model(
    docs: DataFrame,
    per_language: int = 1_000,
    max_documents: int = 50_000,
    max_passages: int = 30_000,
    precision: float = 0.99,
) -> LanguageModel:
    """Fit a ``lang`` classifier on a bounded sample, ignoring rows with a null id, lang or text.

    The sample has at most ``per_language`` documents per language and ``max_documents`` in total.
    Every fifth is held out for calibration, so that accepted predictions reach ``precision``. The
    rest are split into passages of up to 120 characters, of which at most ``max_passages`` are
    sampled for training.
    """
    is_valid = isnotnull("doc_id") & isnotnull("lang")
    labelled = docs.select("doc_id", "lang", "text").filter(is_valid)
    # Salt each language before sampling, so that a dominant one does not skew a single task.
    salted = (
        labelled.drop("text")
        .distinct()
        .withColumn("part", pmod(F.hash("doc_id"), _PARTS))
    )
    candidates = top_k(
        salted, ["lang", "part"], [draw("doc_id")], -(-per_language // _PARTS)
    )
    sampled_ids = top_k(
        candidates.select("doc_id", "lang"), ["lang"], [draw("doc_id")], per_language
    )
    sampled_ids = sampled_ids.orderBy("position", "lang").limit(max_documents)
    sample = labelled.join(broadcast(sampled_ids), ["doc_id", "lang"]).filter(
        _has_letter()
    )
    sample = materialize(deduplicate(sample, ["doc_id", "lang"], ["text"]), "examples")

    is_calibration = col("position") % CALIBRATE_EVERY == 0
    passages = posexplode(regexp_extract_all("text", lit(PASSAGE_PATTERN), 0)).alias(
        "at", "text"
    )
    training = sample.filter(~is_calibration).select("doc_id", "lang", passages)
    training = (
        training.orderBy(draw("doc_id", "lang", "at")).limit(max_passages).toArrow()
    )
    if not training.num_rows:
        return UNTRAINED_MODEL
    model = _train_sgd(training["text"].combine_chunks(), training["lang"].to_pylist())
    return _calibrate(model, sample.filter(is_calibration), precision)


def _train_sgd(passages: pa.Array, labels: list[str]) -> LanguageModel:
    """Train with SGD. Embeddings are zero-initialized so unseen subwords favour no language."""
    languages, targets = np.unique(np.array(labels, object), return_inverse=True)
    examples = []
    for start in range(0, len(passages), 1_000):
        words = WordSpans.alphanumeric(passages[start : start + 1_000])
        buckets, bounds, word_ids = _hash_subwords(words)
        sizes = np.diff(bounds)[word_ids]
        ordered_buckets = buckets.T[concat_ranges(bounds[word_ids], sizes)].astype(
            np.int32
        )
        passage_buckets = np.split(
            ordered_buckets, sizes_to_bounds(sizes)[words.bounds[1:-1]]
        )
        examples += [
            bucket_ids[bucket_ids != _NO_SUBWORD] for bucket_ids in passage_buckets
        ]

    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.normal(size=(DIMENSIONS, len(languages))).astype(np.float32)
    n_steps = max(MIN_STEPS, EPOCHS * len(examples))
    for step, idx in enumerate(rng.permutation(n_steps) % len(examples)):
        buckets = examples[idx]
        learning_rate = LEARNING_RATE * (1 - step / n_steps)
        vectors = embeddings.take(buckets, axis=0)
        n_subwords = max(len(buckets), 1)
        mean_embedding = vectors.sum(axis=0) / n_subwords
        error = _softmax(mean_embedding @ weights)
        error[targets[idx]] -= 1
        embeddings[buckets] = vectors - learning_rate / n_subwords * (weights @ error)
        weights -= learning_rate * np.outer(mean_embedding, error)

    # Only the subspace spanned by the weights affects the logits: at most a dimension per language.
    basis, weights = np.linalg.qr(weights)
    return LanguageModel(languages.tolist(), basis.T @ embeddings.T, weights)


def _calibrate(
    model: LanguageModel, docs: DataFrame, precision: float
) -> LanguageModel:
    """Select the temperature with the best Brier score, then the confidence threshold."""

    def compute_logits(batch: pa.RecordBatch) -> dict:
        logits, lengths = model.logits(batch["text"])
        bounds = np.arange(len(batch) + 1) * len(model.languages)
        return {"logits": to_list_array(logits.ravel(), bounds), "length": lengths}

    schema = "lang string, logits array<double>, length double"
    scored = map_text_batches(docs, compute_logits, schema).toArrow()
    if not scored.num_rows:
        return model
    logits = np.array(scored["logits"].to_pylist())
    lengths = scored["length"].to_numpy()
    one_hot = scored["lang"].to_numpy()[:, None] == np.array(model.languages, object)
    # Label smoothing prevents overconfidence when the sample has no misclassifications.
    target = (one_hot * len(one_hot) + 1 / one_hot.shape[1]) / (len(one_hot) + 1)
    candidates = [
        replace(model, sharpness=sharpness, length_power=power)
        for sharpness, power in product(np.geomspace(0.1, 10, 21), (0, 0.25, 0.5))
    ]
    losses = [
        np.square(candidate.probabilities(logits, lengths) - target).sum()
        for candidate in candidates
    ]
    model = candidates[np.argmin(losses)]

    probs = model.probabilities(logits, lengths)
    confidence = probs.max(axis=1)
    is_correct = one_hot[np.arange(len(one_hot)), probs.argmax(axis=1)]
    thresholds = np.arange(0.5, 1, 0.01)
    for threshold in thresholds:
        accepted = confidence > threshold
        if is_correct[accepted].sum() >= precision * accepted.sum():
            break
    return replace(model, min_confidence=float(threshold))


def _hash_subwords(words: WordSpans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the byte n-grams of each distinct word into buckets.

    Returns the buckets, their bounds per distinct word, and each word's index among the distinct
    words. The bucket matrix has a row per n-gram length and a column per starting byte offset.
    """
    unique_idx, word_ids = words.distinct()
    sizes = words.sizes[unique_idx] + 2
    bounds = sizes_to_bounds(sizes)
    data = words.text.padded[concat_ranges(words.starts[unique_idx] - 1, sizes)]
    data[bounds[:-1]], data[bounds[1:] - 1] = ord("<"), ord(">")
    positions = np.arange(len(data))
    windows = Utf8Buffer(np.pad(data, (0, 8)), bounds).load(positions, 8)
    remaining_bytes = np.repeat(bounds[1:], sizes) - positions
    buckets = np.empty((len(SUBWORD_BYTES), len(data)), np.int64)
    for row, size in zip(buckets, SUBWORD_BYTES, strict=True):
        row[:] = (windows & np.uint64((1 << 8 * size) - 1)) * GOLDEN_GAMMA >> np.uint64(
            64 - BUCKET_BITS
        )
        row[remaining_bytes < size] = _NO_SUBWORD
    return buckets, bounds, word_ids


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
