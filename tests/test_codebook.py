import pytest

from tests.support import assert_same_rows, make_df, rows
from wardledger.operators.codebook import MAX_CODE, MAX_COLUMNS, fit_codebook


def test_encoding_round_trips_common_rare_and_unseen_values(spark):
    # Synthetic edge-case strings.
    texts = [
        "",
        " ",
        "007",
        "7",
        'a, "b"',
        "two\nlines",
        "Çé",
        "null",
        "x" * 5_000,
        None,
    ]
    values = [
        (n, texts[n % 10], f"code {n}", [None, 0, -(2**31)][n % 3], None)
        for n in range(900)
    ]
    df = make_df(
        spark, "id int, text string, code string, flag int, blank string", values
    )
    codebook = fit_codebook(df.filter("id < 600"), df.columns[1:], "codes")
    encoded = codebook.encode(df)
    assert set(rows(encoded, "text", "flag")) == {(None, None), ("x" * 5_000, None)}
    assert encoded.filter("code IS NULL").count() == MAX_CODE
    assert codebook.decode(encoded).dtypes == df.dtypes
    assert_same_rows(codebook.decode(encoded), df)


def test_codebook_supports_max_columns_and_rejects_more(spark):
    df = spark.range(300).selectExpr(
        "id", *[f"id + {n} AS c{n}" for n in range(MAX_COLUMNS)]
    )
    codebook = fit_codebook(df, df.columns[1:], "codes")
    assert_same_rows(codebook.decode(codebook.encode(df)), df)
    with pytest.raises(ValueError, match="at most"):
        fit_codebook(df, df.columns, "codes")
