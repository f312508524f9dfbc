"""Merge-on-read Parquet tables, updated incrementally by numbered batches.

Each batch writes only its own rows, and reads merge the batches. Every 16 batches are also
compacted into one folder, as is every group of 16 such folders, and so on. The number of folders
per read and the write amplification therefore grow only logarithmically with the batch count.

A batch becomes visible once it is committed to the folder's journal, so an interrupted batch can
safely be retried. Compacted folders are never deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    lit,
    min_by,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from wardledger.operators.joins import lookup_join
from wardledger.operators.ranking import deduplicate
from wardledger.operators.reshape import empty_table, union_named_tables
from wardledger.sources.folders import child
from wardledger.sources.journal import Journal
from wardledger.sources.tables import write_table

# Exposes the last batch ID of each row's source folder to merge functions.
BATCH_COLUMN = "_batch"

_ROWS, _RETRACTED = "rows", "retracted"

# Parquet skips data by page, and predicates must stay small enough for the query planner.
ROWS_PER_PAGE = 2_000
MAX_IN_FILTER_KEYS = 500

MergeFunction = Callable[[DataFrame], DataFrame]


def merge_by_sum(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that groups by ``keys`` and sums the other data columns."""

    def merge(df: DataFrame) -> DataFrame:
        measures = [name for name in df.columns if name not in (*keys, BATCH_COLUMN)]
        return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures])

    return merge


def merge_keep_latest(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the latest row per key, ordered by batch ID."""
    return lambda df: deduplicate(df, keys, [desc(BATCH_COLUMN)])


def merge_keep_first_with_count(key: str, count_column: str) -> MergeFunction:
    """Return a merge function that keeps each key's first row by ``row_seq`` and sums counts."""

    def merge(df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in (key, count_column)]
        first_values = [min_by(name, "row_seq").alias(name) for name in value_columns]
        return df.groupBy(key).agg(
            *first_values, F.sum(count_column).alias(count_column)
        )

    return merge


def deduplicate_range_partitioned(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate using the range shuffle a sorted write already needs. Reduce key skew first."""
    return deduplicate(df.repartitionByRange(key), [key])


def key_pushdown_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a predicate for Parquet page skipping that matches a superset of the given keys.

    Uses equality predicates for up to ``MAX_IN_FILTER_KEYS`` keys, and a min/max range otherwise.
    """
    key = col(column)
    non_null_keys = keys_df.select(column).filter(isnotnull(column))
    key_rows = non_null_keys.distinct().limit(MAX_IN_FILTER_KEYS + 1).collect()
    if len(key_rows) > MAX_IN_FILTER_KEYS:
        return key.isNull() | key.between(
            *non_null_keys.agg(F.min(key), F.max(key)).first()
        )
    # Parquet skips pages for each equality predicate, but treats an IN list as one min/max range.
    predicates = [key.isNull(), *(key == value for (value,) in key_rows)]
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0]


@dataclass(frozen=True)
class BatchTable:
    """A table stored as batches in a journalled folder. Append-only by default.

    ``merge`` reduces the rows of all batches on read; merging incrementally must give the same
    result as merging all rows at once. With ``retract_by``, each batch also writes tombstones:
    values of that column whose earlier rows are logically deleted. ``compact_every=1`` rewrites
    the whole table on every batch, which suits small aggregates. ``sort_by`` sorts stored rows by
    a key, so that ``key_pushdown_filter`` can skip pages without the requested keys.
    """

    name: str
    schema: StructType
    merge: MergeFunction | None = None
    retract_by: str | None = None
    compact_every: int = 16
    partition_by: tuple[str, ...] = ()
    sort_by: str | None = None

    def read(
        self, spark: SparkSession, folder: str, through: int | None = None
    ) -> DataFrame:
        """Read the table as of batch ``through``, which defaults to the last committed batch."""
        if through is None:
            through = Journal(spark, folder).count() - 1
        return self.merged(self.unmerged(spark, folder, through))

    def unmerged(self, spark: SparkSession, folder: str, through: int) -> DataFrame:
        """Read the stored rows without merging, so that callers can filter by key first."""
        return self._combine(spark, folder, self.live_spans(through))

    def merged(self, df: DataFrame) -> DataFrame:
        return (self.merge(df) if self.merge else df).select(*self.schema.names)

    def retract(self, keys_df: DataFrame, folder: str, batch_id: int) -> DataFrame:
        """Write a batch's retracted keys and return a scan of them. Call before ``write``."""
        return self._save(keys_df, folder, _RETRACTED, range(batch_id, batch_id + 1))

    def write(
        self, changes_df: DataFrame, folder: str, batch_id: int, in_ranges: bool = False
    ) -> DataFrame:
        """Write a batch's rows, overwriting any earlier attempt, and return a scan of them.

        Set ``in_ranges`` to skip the shuffle if rows are already range-partitioned by ``sort_by``.
        """
        batch_span = range(batch_id, batch_id + 1)
        written_df = self._save(changes_df, folder, _ROWS, batch_span, in_ranges)
        target_span = self.live_spans(batch_id)[-1]
        if target_span != batch_span:
            prior_spans = [
                span
                for span in self.live_spans(batch_id - 1)
                if span.start in target_span
            ]
            self._compact(
                changes_df.sparkSession, folder, [*prior_spans, batch_span], target_span
            )
        return written_df

    def live_spans(self, through: int) -> list[range]:
        """Return the batch ranges whose folders a read needs; other folders may be archived."""
        spans, start, end = [], 0, through + 1
        while start < end:
            length = end if self.compact_every == 1 else 1
            while self.compact_every > 1 and start + length * self.compact_every <= end:
                length *= self.compact_every
            spans.append(range(start, start + length))
            start += length
        return spans

    def _compact(
        self, spark: SparkSession, folder: str, spans: list[range], target_span: range
    ) -> None:
        self._save(
            self.merged(self._combine(spark, folder, spans)), folder, _ROWS, target_span
        )
        if self.retract_by:
            keys_df = (
                self._stack(spark, folder, _RETRACTED, spans)
                .drop(BATCH_COLUMN)
                .distinct()
            )
            self._save(keys_df, folder, _RETRACTED, target_span)

    def _combine(
        self, spark: SparkSession, folder: str, spans: list[range]
    ) -> DataFrame:
        if not spans:
            return empty_table(spark, self.schema).withColumn(BATCH_COLUMN, lit(0))
        df = self._stack(spark, folder, _ROWS, spans)
        if not self.retract_by or len(spans) == 1:
            return df
        tombstones = self._stack(spark, folder, _RETRACTED, spans[1:])
        latest_tombstones = tombstones.groupBy(self.retract_by).agg(
            F.max(BATCH_COLUMN).alias("_valid_from")
        )
        joined_df = lookup_join(
            df, latest_tombstones, [self.retract_by], null_safe=True
        )
        return joined_df.filter(col(BATCH_COLUMN) >= zeroifnull("_valid_from")).drop(
            "_valid_from"
        )

    def _stack(
        self, spark: SparkSession, folder: str, kind: str, spans: list[range]
    ) -> DataFrame:
        return union_named_tables(
            {span[-1]: self._scan(spark, folder, kind, span) for span in spans},
            BATCH_COLUMN,
        )

    def _scan(
        self, spark: SparkSession, folder: str, kind: str, span: range
    ) -> DataFrame:
        path = child(folder, self.name, _part_name(kind, span))
        return spark.read.schema(self._schema_of(kind)).parquet(path)

    def _save(
        self,
        df: DataFrame,
        folder: str,
        kind: str,
        span: range,
        in_ranges: bool = False,
    ) -> DataFrame:
        df = df.select(*self._schema_of(kind).names)
        partition_by = self.partition_by if kind == _ROWS else ()
        options = {}
        if self.sort_by and kind == _ROWS:
            sort = df.sortWithinPartitions if in_ranges else df.orderBy
            # The hash acts as a salt, spreading a hot key's rows across several tasks.
            df = sort(*partition_by, self.sort_by, xxhash64(*df.columns))
            options = {"parquet.page.row.count.limit": ROWS_PER_PAGE}
        name = _part_name(kind, span)
        write_table(
            df, child(folder, self.name), name, "parquet", partition_by, options
        )
        return self._scan(df.sparkSession, folder, kind, span)

    def _schema_of(self, kind: str) -> StructType:
        return (
            self.schema if kind == _ROWS else StructType([self.schema[self.retract_by]])
        )


def _part_name(kind: str, span: range) -> str:
    return f"{kind}-{span[0]:08d}-{span[-1]:08d}"
