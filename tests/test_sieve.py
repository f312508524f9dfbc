import pytest

from tests.support import executed_stages, make_df, rows, session_settings
from wardledger.operators import sieve
from wardledger.operators.joins import keep_matching

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("null_safe", [False, True])
def test_split_by_keys_is_exact_despite_bitmap_collisions(
    spark, monkeypatch, null_safe
):
    monkeypatch.setattr(sieve, "BITMAP_WORDS", 1)
    df = spark.range(300).selectExpr("id", "nullif(id % 150, 0) AS key")
    keys_df = make_df(spark, "key long", [(None,), *[(key,) for key in range(1, 30)]])
    with session_settings(spark, NO_BROADCAST):
        splits = sieve.split_by_keys(df, keys_df, "key", null_safe)
        matched, unmatched = (rows(split_df, "id") for split_df in splits)
    assert matched == [(n,) for n in range(300) if (not null_safe) <= n % 150 < 30]
    assert sorted(matched + unmatched) == [(n,) for n in range(300)]


def test_unmatched_wide_rows_are_not_shuffled(spark):
    text_exprs = [f"sha2(string(id + {n}e6), 512) AS text_{n}" for n in range(3)]
    df = spark.range(5_000).selectExpr("id", *text_exprs)
    keys_df = spark.range(4_990, 10_000)

    def measure_shuffle_bytes(semi_join):
        with session_settings(spark, NO_BROADCAST), executed_stages(spark) as stages:
            assert [row[0] for row in rows(semi_join(df, keys_df, "id"))] == list(
                range(4_990, 5_000)
            )
        return sum(stage.shuffleWriteBytes() for stage in stages)

    assert 5 * measure_shuffle_bytes(sieve.keep_few_matching) < measure_shuffle_bytes(
        keep_matching
    )
