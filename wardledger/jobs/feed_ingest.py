"""Split the clinics' raw CSV lines into typed claims and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wardledger import schemas
from wardledger.concurrency import map_concurrently
from wardledger.plans.claim_feed import ACCEPTED_STATUS, LINE_COLUMNS, validate_lines
from wardledger.sources.folders import child
from wardledger.sources.reports import publishing, require_published
from wardledger.sources.scratch import materialize, releasing_scratch
from wardledger.sources.tables import write_table

_LINE_SCHEMA = schemas.schema(
    line_id=schemas.BIGINT, file_name=schemas.TEXT, line_no=schemas.INT
)
ACCEPTED_CLAIMS_SCHEMA = schemas.schema(_LINE_SCHEMA, schemas.CLAIM_FIELDS)
QUARANTINE_SCHEMA = schemas.schema(
    _LINE_SCHEMA, line_text=schemas.TEXT, reason=schemas.TEXT
)


@releasing_scratch()
def run_feed_ingest(feed: DataFrame, out_dir: str) -> None:
    """Write the Parquet tables ``accepted`` and ``quarantine``, overwriting existing ones."""
    spark = feed.sparkSession
    is_accepted = col("status") == ACCEPTED_STATUS
    lines = validate_lines(feed).withColumn(
        "line_text", when(~is_accepted, col("line_text"))
    )
    lines = materialize(lines, "validated-lines")
    rejected = lines.filter(~is_accepted).withColumnRenamed("status", "reason")
    tables = {
        "accepted": lines.filter(is_accepted).select(*ACCEPTED_CLAIMS_SCHEMA.names),
        "quarantine": rejected.select(*QUARANTINE_SCHEMA.names),
    }
    with publishing(spark, out_dir):
        map_concurrently(
            spark, lambda name: write_table(tables[name], out_dir, name), tables
        )


def read_ingested_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Union both tables, returning each line's ``status`` and, if accepted, its claim columns."""
    require_published(spark, out_dir)
    accepted = spark.read.schema(ACCEPTED_CLAIMS_SCHEMA).parquet(
        child(out_dir, "accepted")
    )
    rejected = spark.read.schema(QUARANTINE_SCHEMA).parquet(
        child(out_dir, "quarantine")
    )
    lines = accepted.withColumn("status", lit(ACCEPTED_STATUS)).unionByName(
        rejected.withColumnRenamed("reason", "status"), allowMissingColumns=True
    )
    return lines.select(*LINE_COLUMNS, "status", *schemas.CLAIM_FIELDS.names)
