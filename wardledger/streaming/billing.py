"""Streaming billing jobs: upsert the latest posting per claim and match claims to postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnotnull,
    lit,
    make_dt_interval,
    monotonically_increasing_id,
    sequence,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from wardledger import schemas
from wardledger.operators.joins import find_orphans, salted_join
from wardledger.operators.reshape import union_named_tables
from wardledger.plans.postings import current_postings
from wardledger.schemas import BIGINT, BOOLEAN, TEXT, TIMESTAMP, schema
from wardledger.sources.batch_store import BatchTable
from wardledger.sources.journal import Journal
from wardledger.streaming.runner import start_stream, require_arrival_time

# Match window for postings, in days before and after the claim's arrival time.
DAYS_BEFORE, DAYS_AFTER = 14, 90

_CLAIM_SCHEMA = schema(row_seq=BIGINT, claim_id=TEXT, received_at=TIMESTAMP)
_POSTING_SCHEMA = schema(billing_status=TEXT, posted_at=TIMESTAMP)

CURRENT_POSTINGS = BatchTable("current_postings", schemas.BILLING, current_postings)
SEEN_CLAIMS = BatchTable("seen_claims", _CLAIM_SCHEMA)
SEEN_POSTINGS = BatchTable(
    "seen_postings", schema(_POSTING_SCHEMA, claim_id=TEXT, posting_no=BIGINT)
)
MATCHED_CLAIMS = BatchTable(
    "matched", schema(_CLAIM_SCHEMA, _POSTING_SCHEMA, claim_was_stored=BOOLEAN)
)
UNMATCHED_CLAIMS = BatchTable("unmatched_on_arrival", _CLAIM_SCHEMA)


def start_billing_upsert(
    billing: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest posting per claim; a late-arriving older posting does not replace it."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        CURRENT_POSTINGS.write(current_postings(batch), out_dir, batch_id)

    return start_stream(require_arrival_time(billing), out_dir, process_batch, interval)


def read_current_postings(spark: SparkSession, out_dir: str) -> DataFrame:
    return CURRENT_POSTINGS.read(spark, out_dir)


def start_billing_match(
    claims: DataFrame, billing: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Join each claim row to its postings within the match window, regardless of arrival order.

    A watermarked outer join would drop late rows and delay the newest unmatched claims. Instead,
    each micro-batch is joined to the other stream's stored rows in the relevant time range.
    """
    claims = require_arrival_time(claims)
    billing = require_arrival_time(billing)
    streams = {
        "claim": claims.select(*_CLAIM_SCHEMA.names),
        "posting": billing.filter(isnotnull("claim_id")).select(
            "claim_id", *_POSTING_SCHEMA.names
        ),
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        is_claim = col("side") == "claim"
        # posting_no is only used to salt the join; once persisted, it is stable across retries.
        postings_with_id = batch.filter(~is_claim).withColumn(
            "posting_no", monotonically_increasing_id()
        )
        new_postings = SEEN_POSTINGS.write(postings_with_id, out_dir, batch_id)
        new_claims = SEEN_CLAIMS.write(batch.filter(is_claim), out_dir, batch_id)

        min_ts, max_ts = _get_time_bounds(new_claims, "received_at")
        postings = SEEN_POSTINGS.read(spark, out_dir, batch_id).filter(
            col("posted_at").between(
                _add_days(min_ts, -DAYS_BEFORE), _add_days(max_ts, DAYS_AFTER)
            )
        )
        min_ts, max_ts = _get_time_bounds(new_postings, "posted_at")
        stored_claims = SEEN_CLAIMS.read(spark, out_dir, batch_id - 1).filter(
            col("received_at").between(
                _add_days(min_ts, -DAYS_AFTER), _add_days(max_ts, DAYS_BEFORE)
            )
        )
        matches_by_stored_flag = {
            False: join_postings_within_window(new_claims, postings),
            True: join_postings_within_window(stored_claims, new_postings),
        }
        matched = MATCHED_CLAIMS.write(
            union_named_tables(matches_by_stored_flag, "claim_was_stored"),
            out_dir,
            batch_id,
        )
        UNMATCHED_CLAIMS.write(
            find_orphans(new_claims, matched, "row_seq"), out_dir, batch_id
        )

    return start_stream(
        union_named_tables(streams, "side"), out_dir, process_batch, interval
    )


def read_billing_matches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return all matches, plus each still-unmatched claim row once with null posting columns."""
    latest_batch_id = Journal(spark, out_dir).count() - 1
    matched = MATCHED_CLAIMS.read(spark, out_dir, latest_batch_id)
    matched_later = matched.filter("claim_was_stored")
    unmatched = find_orphans(
        UNMATCHED_CLAIMS.read(spark, out_dir, latest_batch_id), matched_later, "row_seq"
    )
    return matched.drop("claim_was_stored").unionByName(
        unmatched, allowMissingColumns=True
    )


def join_postings_within_window(claims: DataFrame, postings: DataFrame) -> DataFrame:
    """Range-join claims to postings on claim ID and time bucket, to avoid comparing distant rows.

    The bucket size equals the match window length, so a window overlaps at most two buckets.
    """

    def time_bucket(timestamp: Column) -> Column:
        return floor(unix_date(timestamp.cast("date")) / (DAYS_BEFORE + DAYS_AFTER))

    received_at = col("received_at")
    posted_at = col("posted_at")
    window_start = _add_days(received_at, -DAYS_BEFORE)
    window_end = _add_days(received_at, DAYS_AFTER)
    exploded_claims = claims.withColumn(
        "period", explode(sequence(time_bucket(window_start), time_bucket(window_end)))
    )
    postings = postings.withColumn("period", time_bucket(posted_at))
    joined = salted_join(
        exploded_claims, postings, ["claim_id", "period"], "row_seq", "posting_no"
    )
    return joined.filter(posted_at.between(window_start, window_end)).drop("period")


def _add_days(timestamp: Column, days: int) -> Column:
    return timestamp + make_dt_interval(lit(days))


def _get_time_bounds(rows: DataFrame, column: str) -> list[Column]:
    """Return the min and max timestamps as literals, so Parquet scans can skip row groups."""
    bounds = rows.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    return [lit(bound).cast(TIMESTAMP) for bound in bounds]
