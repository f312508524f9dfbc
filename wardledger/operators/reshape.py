"""Combining and repeating rows."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence
from pyspark.sql.types import StructType

from wardledger.functions.columns import explode_rows
from wardledger.operators.joins import shuffle_partitions

COPIES_PER_CHUNK = 10_000


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, filling missing columns with nulls."""
    quoted_names = {name: f"`{name}`" for name in df.columns}
    casts = [
        f"CAST({quoted_names.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in schema
    ]
    return df.selectExpr(*casts)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so joins with it can be eliminated."""
    return conform_to_schema(spark.range(0).limit(0), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_named_tables(
    tables: Mapping[Hashable, DataFrame], name_column: str
) -> DataFrame:
    """Union the tables, adding each table's name as the first column."""
    return union_all(
        table.select(lit(name).alias(name_column), "*")
        for name, table in tables.items()
    )


def literal_rows(
    spark: SparkSession, names: Iterable[str], rows: Iterable[tuple]
) -> DataFrame:
    """Build a small literal DataFrame. Unlike ``createDataFrame``, this starts no Python worker."""
    return spark.range(1, numPartitions=1).select(explode_rows(names, rows))


def merge_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with distinct column names into one row, without a join."""
    unioned = union_all(single_row_dfs)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (at least once), numbered from 1 in ``index_col``.

    Large repeat counts are split into chunks that are exploded by different tasks to avoid skew.
    """
    count = col(count_col)
    unchunked = df.filter(count <= COPIES_PER_CHUNK).withColumn(
        "_start", lit(1).cast("long")
    )
    chunked = (
        df.filter(count > COPIES_PER_CHUNK)
        .withColumn("_start", explode(sequence(lit(1), count, lit(COPIES_PER_CHUNK))))
        .repartition(shuffle_partitions(df), "_start", *df.columns)
    )
    chunk_end = least(count, col("_start") + (COPIES_PER_CHUNK - 1))
    copy_index = explode(sequence("_start", chunk_end))
    return (
        unchunked.unionByName(chunked).withColumn(index_col, copy_index).drop("_start")
    )


def number_duplicates(df: DataFrame, index_col: str) -> DataFrame:
    """Number each set of identical rows from 1, independently of their storage order."""
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return repeat_rows(counts, "_copies", index_col).drop("_copies")
