"""CSV files with a header row and RFC 4180 quoting, which preserves arbitrary text.

Columns are matched by header name. A malformed record, or a value that cannot be cast to its
declared type, fails the read instead of becoming null.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    row_number,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructType

from wardledger import schemas
from wardledger.functions.numbers import finite_number
from wardledger.functions.text import NULL_WORDS, null_if_missing
from wardledger.operators.joins import lookup_join
from wardledger.operators.reshape import conform_to_schema
from wardledger.sources.scratch import materialize

ORDER_COLUMN = "row_seq"

# Spark's defaults escape with a backslash and trim values on write; both alter text.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {
    **CSV_DIALECT,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Gzip files are not splittable, so cap the number of records per file.
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": 500_000,
}

# monotonically_increasing_id stores the row number within a partition in its low 33 bits.
ROWS_PER_SPLIT = 2**33


@dataclass(frozen=True)
class CsvOptions:
    """Options for reading raw CSV files.

    Large files are first scanned for multiline values, and split across tasks if there are none.
    Set ``multiline=False`` to skip that scan when the files are known to have no such values.
    ``first_row_seq`` is the starting sequence number for files without a ``row_seq`` column.
    """

    null_words: tuple[str, ...] = NULL_WORDS
    multiline: bool = True
    first_row_seq: int = 1


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a clean CSV file or folder, treating only empty fields as null."""
    # Integers are often exported as 12.0, which only parses as a double.
    column_types = {
        f.name: schemas.DOUBLE if f.dataType == schemas.INT else f.dataType
        for f in schema
    }
    return conform_to_schema(_scan(spark, path, column_types, multiline=True), schema)


def read_raw_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Parse a raw CSV file or folder into a scratch table, so later passes avoid reparsing it.

    If the schema has ``row_seq`` and the files do not, it is generated in file name and line
    order. Arrival time columns missing from the files are omitted.
    """
    raw_df = _scan(
        spark, path, dict.fromkeys(schema.names, schemas.TEXT), options.multiline
    )
    schema = schemas.drop_missing_arrival_fields(schema, raw_df.columns)
    null_words = options.null_words
    if ORDER_COLUMN in raw_df.columns or ORDER_COLUMN not in schema.names:
        parsed_df = conform_to_schema(
            _parse_columns(raw_df, schema, null_words), schema
        )
        return materialize(parsed_df, "parsed-csv", compact=True)

    position_columns = {
        "_file": col("_metadata.file_path"),
        "_block": col("_metadata.file_block_start"),
        "_place": monotonically_increasing_id() % ROWS_PER_SPLIT,
    }
    parsed_df = _parse_columns(raw_df.withColumns(position_columns), schema, null_words)
    staged_df = materialize(parsed_df, "parsed-csv", compact=True)
    split_index = row_number().over(Window.orderBy("_file", "_block")).cast("long") - 1
    splits_df = (
        staged_df.select("_file", "_block").distinct().withColumn("_split", split_index)
    )
    joined_df = lookup_join(
        staged_df, materialize(splits_df, "csv-splits"), ["_file", "_block"]
    )
    row_seq = col("_split") * ROWS_PER_SPLIT + col("_place") + options.first_row_seq
    return conform_to_schema(joined_df.withColumn(ORDER_COLUMN, row_seq), schema)


def _scan(
    spark: SparkSession, path: str, column_types: dict[str, DataType], multiline: bool
) -> DataFrame:
    multiline = multiline and not _should_split_files(spark, path)
    options = {
        **CSV_DIALECT,
        "multiLine": multiline,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    header = spark.read.options(**options).csv(path).columns
    schemas.require_columns(column_types, [*header, *schemas.METADATA_COLUMNS], path)
    file_schema = schemas.schema(
        **{name: column_types.get(name, schemas.TEXT) for name in header}
    )
    return spark.read.options(**options).schema(file_schema).csv(path)


def _should_split_files(spark: SparkSession, path: str) -> bool:
    """Return whether splitting the files would increase parallelism without breaking a record.

    Multiline values are detected by looking for lines with an odd number of quotes.
    """
    lines = spark.read.text(path)
    if lines.rdd.getNumPartitions() <= len(lines.inputFiles()):
        return False
    quoted_lines = lines.filter(col("value").contains('"'))
    return quoted_lines.filter(regexp_count("value", lit('"')) % 2 == 1).count() == 0


def _parse_columns(
    raw_df: DataFrame, schema: StructType, null_words: Collection[str]
) -> DataFrame:
    """Cast string columns to their declared types, using one array per target type.

    An expression per column would generate a method too large for the JVM to compile.
    """
    available_fields = [field for field in schema if field.name in raw_df.columns]
    arrays, columns = {}, {}
    for dtype in dict.fromkeys(field.dataType for field in available_fields):
        names = [field.name for field in available_fields if field.dataType == dtype]
        array_column = f"_{dtype.simpleString()}_values"
        arrays[array_column] = _convert_strings(array(*names), dtype, null_words)
        columns |= {name: get(array_column, i) for i, name in enumerate(names)}
    return raw_df.withColumns(arrays).withColumns(columns).drop(*arrays)


def _convert_strings(
    strings: Column, dtype: DataType, null_words: Collection[str]
) -> Column:
    def cast_or_raise(text: Column) -> Column:
        is_numeric = dtype in (schemas.INT, schemas.DOUBLE)
        value = (finite_number(text) if is_numeric else text).try_cast(dtype)
        error_message = concat(lit(f"cannot read as {dtype.simpleString()}: "), text)
        return when(text.isNotNull(), coalesce(value, raise_error(error_message)))

    cleaned = transform(strings, lambda text: null_if_missing(text, null_words))
    return cleaned if dtype == schemas.TEXT else transform(cleaned, cast_or_raise)
