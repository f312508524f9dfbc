from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tests.support import assert_same_rows, make_df, physical_plan
from wardledger.operators import joins
from wardledger.operators.ranking import deduplicate


@pytest.fixture
def facts(spark):
    keys = (
        ["hot"] * 300
        + [None] * 100
        + ["hot orphan"] * 100
        + [f"k{n % 150}" for n in range(400)]
    )
    return make_df(spark, "id int, key string", enumerate(keys)).repartition(5, "id")


@pytest.fixture
def lookup(spark):
    keys = ["hot", None, "childless", *[f"k{n}" for n in range(100)]]
    return make_df(spark, "value int, key string", enumerate(keys))


def max_partition_size(df):
    return max(
        Counter(row[0] for row in df.select(spark_partition_id()).collect()).values()
    )


def test_hot_keys_are_detected_only_in_large_tables(facts, request):
    assert joins.hot_values(facts, col("key")) == []
    request.getfixturevalue("as_if_large")
    assert set(joins.hot_values(facts, col("key"))) == {"hot", "hot orphan", None}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(facts, lookup, as_if_large, how):
    joined_df = joins.lookup_join(facts, lookup, ["key"], how)
    assert_same_rows(joined_df, facts.join(lookup, "key", how))
    assert max_partition_size(joined_df) < 200


def test_precomputed_counts_identify_hot_keys_without_sampling(
    facts, as_if_large, monkeypatch
):
    monkeypatch.delattr(joins, "hot_values")
    summary_df = facts.groupBy("key").agg(
        F.min("id").alias("first"), count("*").alias("n")
    )
    joined_df = joins.lookup_join(facts, summary_df, ["key"], counted="n")
    assert_same_rows(joined_df, facts.join(summary_df.drop("n"), "key", "left"))
    assert max_partition_size(joined_df) < 200


def test_null_safe_lookup_join_matches_null_keys(facts, lookup, as_if_large):
    joined_df = joins.lookup_join(facts, lookup, ["key"], "inner", null_safe=True)
    assert joined_df.filter("key IS NULL AND value = 1").count() == 100


def test_keys_beyond_hot_key_limit_are_still_joined(
    facts, lookup, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    assert_same_rows(
        joins.lookup_join(facts, lookup, ["key"]), facts.join(lookup, "key", "left")
    )


def test_one_to_many_join_matches_plain_left_join(facts, lookup, as_if_large):
    joined_df = joins.one_to_many_join(lookup, facts, "key")
    assert_same_rows(joined_df, lookup.join(facts, "key", "left"))
    assert max_partition_size(joined_df) < 200


def test_salted_join_handles_skew_on_either_or_both_sides(spark, facts, as_if_large):
    keys = ["hot"] * 30 + ["k1"] * 200 + ["hot orphan", "k2", "absent", None]
    right_df = make_df(spark, "other_id int, key string", enumerate(keys))
    joined_df = joins.salted_join(facts, right_df, "key", "id", "other_id")
    assert_same_rows(joined_df, facts.join(right_df, "key"))
    assert max_partition_size(joined_df) < 300 * 30 / 2


def test_matched_and_orphan_rows_cover_input_exactly(facts, lookup, as_if_large):
    parents_df = lookup.union(lookup)
    matched_df = joins.keep_matching(facts, parents_df, "key")
    orphans_df = joins.find_orphans(facts, parents_df, "key")
    assert_same_rows(matched_df.unionByName(orphans_df).select(facts.columns), facts)
    assert matched_df.filter("key IS NULL").isEmpty()


def test_deduplicate_reduces_each_key_before_shuffle(facts):
    deduped_df = deduplicate(facts, ["key"], ["id"])
    assert "row_number(), 1, Partial" in physical_plan(deduped_df)
    assert_same_rows(
        deduped_df,
        facts.groupBy("key").agg(F.min("id").alias("id")).select("id", "key"),
    )
