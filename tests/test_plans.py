"""Tests for shuffles in the physical plans used for large tables."""

import re

from pyspark.sql.functions import col

from tests.support import executed_plans, rows, session_settings
from wardledger.operators.ordering import rank_by_metric

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def get_shuffle_keys(plans: list[str], partitioning: str) -> list[str]:
    exchange_pattern = rf"\) Exchange\nInput \[\d+\]: (.*)\nArguments: {partitioning}"
    return re.findall(exchange_pattern, "".join(plans))


def test_ranking_many_codes_avoids_single_partition_shuffle(spark):
    totals = spark.range(5_000).select(
        col("id").alias("code"), (col("id") % 7).alias("paid")
    )
    with session_settings(spark, NO_BROADCAST), executed_plans(spark) as plans:
        actual = rows(rank_by_metric(totals, "paid", "code"), "position", "code")
    assert actual == list(
        enumerate(sorted(range(5_000), key=lambda code: -(code % 7)), start=1)
    )
    assert get_shuffle_keys(plans, "rangepartitioning")
    assert not any(
        "code" in columns for columns in get_shuffle_keys(plans, "SinglePartition")
    )
