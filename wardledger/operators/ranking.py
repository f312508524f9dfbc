"""Top-k selection and deduplication per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardledger.functions.columns import ColumnOrName


def top_k(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    position: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1; null keys form one group.

    Spark applies the limit on both sides of the shuffle (``WindowGroupLimit``), so even a huge
    group shuffles only ``k`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn(position, row_number).filter(col(position) <= k)


def deduplicate(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName] = ("row_seq",)
) -> DataFrame:
    """Keep the first row per key by ``order``; ``dropDuplicates`` would keep an arbitrary one."""
    return top_k(df, keys, order, 1, position="_place").drop("_place")
