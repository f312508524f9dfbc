from collections import Counter
from tests.support import make_df, rows
from wardledger.operators.reshape import number_duplicates
from wardledger.operators.sieve import number_sparse_duplicates
from wardledger.sources.scratch import materialize


def test_number_sparse_duplicates_matches_number_duplicates(spark, as_if_large):
    values = (
        [(str(n), n) for n in range(50)]
        + [("1", 1), ("2", 9), (None, 3)]
        + [(None, 4)] * 20
    )
    df = make_df(spark, "key string, n int", values)
    expected = Counter(rows(number_duplicates(df, "copy")))
    for source_df in (df, materialize(df, "stored")):
        assert (
            Counter(rows(number_sparse_duplicates(source_df, "key", "copy")))
            == expected
        )
