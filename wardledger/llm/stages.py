"""Pipeline stages from raw documents to packed training sequences, and a runner to chain them.

A stage takes a session, the current documents, and the directory with ``labels`` and ``benchmark``.
All stages except ``pack`` preserve the input columns. Null and empty texts, rows with a null id and
duplicate rows pass every filter unless the text itself is flagged, and empty input produces empty
output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from wardledger.llm import decontamination, line_dedup, near_dedup, packing, toxicity
from wardledger.llm.corpus import is_held_out, read_table, exclude_documents
from wardledger.llm.expressions import NON_WHITESPACE_PATTERN
from wardledger.sources.scratch import materialize_with_cleanup

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
TOXICITY_THRESHOLD = 0.5


def run_stages(
    spark: SparkSession, stages: Iterable[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Apply the stages to ``documents`` in order, materializing each result as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in stages:
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, docs, data_dir), name
        )
    return docs


def fit_and_score_toxicity(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a toxicity model on the labelled training split and score all documents."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least ``TOXICITY_THRESHOLD``."""
    is_toxic = col("score") >= TOXICITY_THRESHOLD
    return exclude_documents(
        docs, lambda: fit_and_score_toxicity(spark, docs, data_dir).filter(is_toxic)
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents that become blank."""
    texts = docs.select(struct("*").dropFields("text").alias("row"), "doc_id", "text")
    deduplicated = line_dedup.dedup_lines(texts)
    should_keep = (col("n_removed_lines") == 0) | col("text").rlike(
        NON_WHITESPACE_PATTERN
    )
    result = deduplicated.filter(should_keep).select("row.*", "text")
    if "n_chars" in docs.columns:
        result = result.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return result.select(*(f"`{name}`" for name in docs.columns))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return exclude_documents(
        docs, lambda: near_dedup.group_near_duplicates(docs).filter(~col("kept"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return exclude_documents(
        docs, lambda: decontamination.find_overlaps(docs, benchmark)
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences, replacing token ids with a CRC-32."""
    pieces = packing.split_into_pieces(docs)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
