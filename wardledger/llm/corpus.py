"""Shared helpers for document tables: reading, document keys, sampling and filtering."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, struct, xxhash64

from wardledger.operators.joins import join_on
from wardledger.sources.folders import child
from wardledger.sources.scratch import materialize_with_cleanup

# A document is identified by doc_id and text. Rows sharing both are duplicates and get one result.
DOC_KEY_COLUMNS = ("doc_id", "text_hash")
MAX_BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(child(data_dir, f"{name}.parquet"))


def text_hash() -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``."""
    return xxhash64("text").alias("text_hash")


def is_held_out() -> Column:
    """Flag documents held out from all training: a fixed 20%, plus those with a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def draw(*columns: str) -> Column:
    """Return a deterministic pseudorandom sort key that is independent of partitioning."""
    return xxhash64(lit("draw"), *columns)


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Broadcast a narrow table of at most ``MAX_BROADCAST_ROWS`` rows to avoid shuffling texts."""
    n_rows = df.count() if n_rows is None else n_rows
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct alongside its document key to avoid name collisions."""
    return docs.select(struct("*").alias("row"), "doc_id", text_hash())


def exclude_documents(
    docs: DataFrame, find_excluded: Callable[[], DataFrame]
) -> DataFrame:
    """Anti-join ``docs`` against the document keys from ``find_excluded``, keeping all columns."""
    excluded = materialize_with_cleanup(
        docs.sparkSession, lambda: find_excluded().select(*DOC_KEY_COLUMNS), "unwanted"
    )
    retained = join_on(
        wrap_rows(docs),
        broadcast_if_small(excluded),
        DOC_KEY_COLUMNS,
        "left_anti",
        null_safe=True,
    )
    return retained.select("row.*")
