"""Tests for the data that cleaning writes to disk and shuffles."""

import csv
import gzip

from tests.support import make_df, rows
from wardledger.sources.tables import read_table, write_table


def test_gzip_csv_round_trips_edge_case_strings(spark, tmp_path):
    texts = [
        'a, "b"',
        "two\nlines",
        " outer ",
        "back\\slash",
        "Çé",
        "007",
        "x" * 50_000,
        None,
    ]
    df = make_df(spark, "n int, text string", list(enumerate(texts)))
    path = write_table(df, str(tmp_path), "texts", "csv.gz")
    assert rows(read_table(spark, path, df.schema)) == rows(df)
