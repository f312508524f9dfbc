"""Entry points that run each operator on a full table from a data directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id,
toxic) and ``benchmark`` (item_id, text). Models are never trained on the held-out 20% of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    transform,
)

from wardledger.llm import (
    decontamination,
    language,
    line_dedup,
    near_dedup,
    quality,
    secrets,
    stages,
)
from wardledger.llm.corpus import is_held_out, read_table


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and number of toxic passages."""
    scored = stages.fit_and_score_toxicity(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= stages.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics and failed quality rules."""
    results = quality.apply_rules(read_table(spark, data_dir, "documents"))
    base_rules = lit([rule.name for rule in quality.BASE_RULES])
    return results.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    docs = read_table(spark, data_dir, "documents")
    return near_dedup.group_near_duplicates(docs).drop("text_hash")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions as rejected."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.filter(~is_held_out()))
    predictions = language.identify_language(docs, model)
    held_out = is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, plus pattern match counts and digest."""
    docs = read_table(spark, data_dir, "documents")
    model = secrets.fit_secret_model(secrets.extract_credentials(docs), docs)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return secrets.find_secrets(docs, model).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secrets.PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document's text."""
    return line_dedup.dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return stages.pack(spark, read_table(spark, data_dir, "documents"), data_dir)
