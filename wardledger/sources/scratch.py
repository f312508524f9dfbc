"""Store intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardledger.sources.folders import TemporaryFolder, child

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir_uri = Path(tempfile.gettempdir()).as_uri()
    sc.setCheckpointDir(TemporaryFolder(spark, temp_dir_uri, "wardledger").location)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder inside the shared folder and return its path.

    It is deleted when the enclosing ``releasing_scratch`` block ends, or else on application exit.
    """
    folder = TemporaryFolder(spark, shared_folder(spark), label)
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.location


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders created inside this block or decorated function.

    DataFrames built inside the block must not be used afterwards.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, label: str, compact: bool = False) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a scan of that table.

    This truncates the lineage, enables column pruning in later passes, and gives the planner
    accurate size statistics for choosing a join strategy. ``compact`` uses stronger but slightly
    slower zstd compression, intended for tables that hold a job's entire input.
    """
    spark = df.sparkSession
    table_path = child(create_scratch_folder(spark, label), "rows")
    df.write.parquet(table_path, compression="zstd" if compact else None)
    return spark.read.schema(df.schema).parquet(table_path)


def is_parquet_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a Parquet scan with only projections and filters applied."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    is_scan = plan.nodeName() == "LogicalRelation"
    return is_scan and all(file.endswith("parquet") for file in df.inputFiles())


def ensure_materialized(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` unless it is already a Parquet scan."""
    return df if is_parquet_scan(df) else materialize(df, label, compact=True)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build``, then delete its intermediate scratch tables."""
    table_path = child(create_scratch_folder(spark, label), "rows")
    with releasing_scratch():
        result = build()
        result.write.parquet(table_path)
    return spark.read.schema(result.schema).parquet(table_path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df``. Unlike ``materialize``, this preserves its partitioning."""
    spark = df.sparkSession
    folder = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()
