"""Validation of raw CSV lines from outlying clinics against the claim schema.

Spark's CSV reader silently repairs malformed quoting and parses numbers leniently. Those lines
need to be quarantined, so each line is matched against the RFC 4180 record pattern instead.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructField

from wardledger import schemas
from wardledger.functions.text import null_if_missing

FIELDS = schemas.CLAIM_FIELDS
HEADER = ",".join(FIELDS.names)
LINE_COLUMNS = ("line_id", "file_name", "line_no")
ACCEPTED_STATUS = "ok"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on very long lines.
FIELD_PATTERN = r'(?:"[^"]*+")++|[^,"]*+'
RECORD_PATTERN = rf"\A(?:(?:{FIELD_PATTERN}),){{{len(FIELDS)}}}\z"
NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
FLAG_PATTERN = r"\A[01](?:\.0)?\z"


def validate_lines(feed: DataFrame) -> DataFrame:
    """Parse each line into a ``status`` and typed claim columns, skipping blanks and headers.

    The status is the first match among ``bad_shape``, ``bad_number``, ``bad_flag`` and ``ok``.
    The claim columns are null unless it is ``ok``. Dates and codes remain unvalidated strings.
    """
    record = concat("line_text", lit(","))
    raw_fields = regexp_extract_all(record, lit(f"({FIELD_PATTERN}),"), 1)
    lines = feed.filter(~col("line_text").isin("", HEADER))
    values = transform(raw_fields, lambda field: null_if_missing(_unquote(field)))
    parsed = lines.withColumn("fields", when(record.rlike(RECORD_PATTERN), values))
    untyped = parsed.withColumns(
        {name: get("fields", i) for i, name in enumerate(FIELDS.names)}
    )
    status = (
        when(isnull("fields"), "bad_shape")
        .when(_any_mismatch(schemas.DOUBLE, NUMBER_PATTERN), "bad_number")
        .when(_any_mismatch(schemas.INT, FLAG_PATTERN), "bad_flag")
        .otherwise(ACCEPTED_STATUS)
    )
    return untyped.withColumn("status", status).select(
        *LINE_COLUMNS, "line_text", "status", *map(_cast_if_accepted, FIELDS)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _any_mismatch(data_type: DataType, pattern: str) -> Column:
    return reduce(
        or_, [~col(f.name).rlike(pattern) for f in FIELDS if f.dataType == data_type]
    )


def _cast_if_accepted(field: StructField) -> Column:
    value = when(col("status") == ACCEPTED_STATUS, col(field.name))
    if field.dataType != schemas.TEXT:
        value = value.cast("double").cast(field.dataType)
    return value.alias(field.name)
