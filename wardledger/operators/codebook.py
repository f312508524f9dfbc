"""Dictionary encoding to reduce shuffle size, since a shuffle writes every value in full.

Frequent values are found by sampling. The sample only affects which values are encoded; the round
trip is always lossless.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    desc,
    get,
    length,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    when,
)

from wardledger.functions.columns import constant_array, alias_columns
from wardledger.operators.ranking import top_k

# Each column's code is packed into one byte of a bigint. Code 0 means not in the dictionary.
CODE_BITS = 8
MAX_CODE = 2**CODE_BITS - 1
MAX_COLUMNS = 64 // CODE_BITS
# With fewer columns than this, the savings do not justify the cost of sampling.
MIN_COLUMNS = 3
MAX_VALUE_LENGTH = 100
SAMPLE_SIZE = 50_000


@dataclass(frozen=True)
class Codebook:
    """An array of each column's most frequent values, and the name of the packed codes column."""

    listed: Mapping[str, Column]
    codes: str

    def encode(self, df: DataFrame) -> DataFrame:
        """Null out values found in the dictionary and add their codes; leave others unchanged."""
        if not self.listed:
            return df
        shifted_codes, unencoded = [], {}
        for i, (name, values) in enumerate(self.listed.items()):
            code = coalesce(array_position(values, col(name)), lit(0))
            shifted_codes.append(shiftleft(code, i * CODE_BITS))
            unencoded[name] = when(code == 0, col(name))
        passthrough_cols = [name for name in df.columns if name not in self.listed]
        packed_codes = reduce(lambda left, right: left.bitwiseOR(right), shifted_codes)
        return df.select(
            *passthrough_cols, *alias_columns(unencoded), packed_codes.alias(self.codes)
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Reverse ``encode``. Rows with null codes from an outer join keep their nulls."""
        decoded = {}
        for i, (name, values) in enumerate(self.listed.items()):
            code = (
                shiftright(self.codes, i * CODE_BITS).bitwiseAND(MAX_CODE).cast("int")
            )
            decoded[name] = coalesce(name, get(values, code - 1))
        return df.withColumns(decoded).drop(self.codes)


def fit_codebook(df: DataFrame, columns: Sequence[str], codes_col: str) -> Codebook:
    """Fit a codebook for up to ``MAX_COLUMNS`` string or integer columns."""
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"a codebook holds at most {MAX_COLUMNS} columns")
    if len(columns) < MIN_COLUMNS:
        return Codebook({}, codes_col)
    fraction = SAMPLE_SIZE / max(df.count(), SAMPLE_SIZE)
    string_values = array(*[col(name).cast("string") for name in columns])
    counts = (
        df.select(*columns)
        .sample(fraction, seed=0)
        .select(posexplode(string_values).alias("at", "value"))
        .filter(length("value") <= MAX_VALUE_LENGTH)
        .groupBy("at", "value")
        .count()
    )
    most_frequent = top_k(counts, ["at"], [desc("count"), "value"], MAX_CODE)
    entries = sorted(most_frequent.select("at", "position", "value").collect())
    dtypes, dictionaries = dict(df.dtypes), {}
    for i, name in enumerate(columns):
        values = [row.value for row in entries if row.at == i]
        dictionaries[name] = constant_array(values, "string").cast(
            f"array<{dtypes[name]}>"
        )
    return Codebook(dictionaries, codes_col)
