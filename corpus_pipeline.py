"""Pipeline that converts raw documents to packed training sequences. Part of ``wardledger.llm``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardledger.llm import stages

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("line_dedup", stages.drop_repeated_lines),
    ("near_dedup", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` in ``sf_dir`` and return one row per packed piece."""
    return stages.run_stages(spark, STAGES, sf_dir)
