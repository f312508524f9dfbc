"""Read and write named tables in a directory, as Parquet or CSV with a header."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nanvl
from pyspark.sql.types import StructType

from wardledger import schemas
from wardledger.operators.reshape import empty_table
from wardledger.sources.csv_files import (
    GZIP_OPTIONS,
    WRITE_OPTIONS,
    CsvOptions,
    read_csv,
    read_raw_csv,
)
from wardledger.sources.folders import SharedPath, child
from wardledger.sources.journal import NotPublishedError, require_published

FORMAT_OPTIONS = {
    "parquet": {"partitionOverwriteMode": "static"},
    "csv": WRITE_OPTIONS,
    "csv.gz": WRITE_OPTIONS | GZIP_OPTIONS,
    "json": {"ignoreNullFields": False},
    "text": {},
}

CsvReader = Callable[[SparkSession, str, StructType], DataFrame]


def read_table(
    spark: SparkSession, path: str, schema: StructType, csv_reader: CsvReader = read_csv
) -> DataFrame:
    """Read a Parquet or CSV file or directory that contains the columns in ``schema``.

    Raises ``NotPublishedError`` if ``write_table`` left the table partially written.
    """
    sample_file = SharedPath(spark, path).first_data_file()
    if not SharedPath(spark, child(path, "_SUCCESS")).exists():
        if (
            sample_file is None
            or _write_marker_path(spark, *_split_table_path(path)).exists()
        ):
            raise NotPublishedError(f"there is no finished table in {path}")
    if sample_file is None:
        return empty_table(spark, schema)
    if not (
        str(path).endswith(".parquet") or sample_file.location.endswith(".parquet")
    ):
        return csv_reader(spark, path, schema)
    # Spark would read a missing column as nulls, and it moves partition columns to the end.
    actual_columns = sample_file.parquet_columns()
    schema = schemas.drop_missing_arrival_fields(schema, actual_columns)
    schemas.require_columns(schema.names, actual_columns, path)
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def read_master(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved master table, raising if its publishing job is still running or has failed."""
    require_published(spark, _split_table_path(path)[0], if_journalled=True)
    return read_table(spark, path, schemas.MASTER)


def read_raw(
    spark: SparkSession,
    folder: str,
    name: str,
    csv_options: CsvOptions = CsvOptions(),
    needs: Collection[str] = (),
) -> DataFrame:
    """Read the raw table stored in ``folder`` as ``<name>.parquet``, ``<name>.csv`` or ``<name>``.

    The arrival time column is optional unless it is listed in ``needs``.
    """
    schema = schemas.RAW_TABLES[name]
    for path in (child(folder, name + suffix) for suffix in (".parquet", ".csv", "")):
        if SharedPath(spark, path).exists():
            df = read_table(
                spark, path, schema, partial(read_raw_csv, options=csv_options)
            )
            schemas.require_columns(
                [c for c in schema.names if c in needs], df.columns, path
            )
            return _replace_nan_with_null(df)
    raise FileNotFoundError(f"there is no {name} table in {folder}")


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    options: Mapping[str, object] | None = None,
) -> str:
    """Save ``df`` as the table ``name`` in ``folder``, and return its path.

    An existing table is overwritten only if a marker file in ``<folder>/_written`` shows that
    this function wrote it, so a mistyped path cannot destroy unrelated data.
    """
    spark, path = df.sparkSession, child(folder, name)
    marker = _write_marker_path(spark, folder, name)
    if not marker.exists():
        if SharedPath(spark, path).exists():
            raise FileExistsError(
                f"{path} was not written by wardledger and is left as it is"
            )
        marker.create_text("")
    writer = df.write.options(**FORMAT_OPTIONS[file_format], **(options or {}))
    writer.partitionBy(*partition_by).save(
        path, file_format.removesuffix(".gz"), mode="overwrite"
    )
    return path


def _write_marker_path(spark: SparkSession, folder: str, name: str) -> SharedPath:
    return SharedPath(spark, child(folder, "_written", name))


def _split_table_path(path: str) -> tuple[str, str]:
    folder, separator, name = str(path).rstrip("/").rpartition("/")
    return folder if separator else ".", name


def _replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns.

    Some tools store a missing number as NaN, which Spark would treat as the greatest value.
    """
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: nanvl(name, lit(None)) for name in double_columns})
