"""Read an inbox directory as a stream and apply its micro-batches to stored tables exactly once.

These jobs accept arbitrarily late data, so they use no watermark. Per-claim state is kept in
their Parquet tables rather than in the state store, which would grow without bound.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.streaming import StreamingQuery

from wardledger import schemas
from wardledger.functions.dates import parse_date
from wardledger.sources.folders import child
from wardledger.sources.journal import Journal
from wardledger.sources.scratch import releasing_scratch

# By default, Spark ignores files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def read_inbox(
    spark: SparkSession,
    inbox_dir: str,
    table: str,
    files_per_batch: int | None = None,
    date_pattern: str | None = None,
) -> DataFrame:
    """Stream Parquet files from ``<inbox_dir>/<table>`` using that raw table's schema.

    If ``date_pattern`` is set, dates are normalized to ``yyyy-MM-dd``, or null if parsing fails.
    """
    reader = spark.readStream.schema(schemas.RAW_TABLES[table]).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(child(inbox_dir, table))
    date_columns = [
        name
        for name in schemas.STRING_DATE_COLUMNS
        if date_pattern and name in df.columns
    ]
    return df.withColumns(
        {name: parse_date(name, date_pattern).cast("string") for name in date_columns}
    )


def require_arrival_time(df: DataFrame) -> DataFrame:
    """Fail the query on a null arrival time, which also catches files missing the column."""
    arrival_columns = [
        name for name in schemas.ARRIVAL_TIME_COLUMNS if name in df.columns
    ]
    return df.withColumns(
        {
            name: coalesce(name, raise_error(f"a row lacks its {name}"))
            for name in arrival_columns
        }
    )


def start_stream(
    df: DataFrame,
    out_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, then commit it to the journal in ``out_dir``.

    Without ``interval`` the query processes the available data and stops; with one, such as
    ``"1 minute"``, it keeps running. Restarting with the same ``out_dir`` resumes from the
    checkpoint: a replayed batch is skipped if already committed, and otherwise overwrites its own
    partial output.
    """

    def process_batch_idempotently(batch: DataFrame, batch_id: int) -> None:
        journal = Journal(batch.sparkSession, out_dir)
        committed_count = journal.count()
        if batch_id == committed_count:
            with releasing_scratch():
                process_batch(batch, batch_id)
            journal.append(batch=batch_id)
        elif batch_id == committed_count - 1:
            # A stateful query has to evaluate even a replayed batch, to rebuild its state.
            batch.write.format("noop").mode("overwrite").save()
        else:
            raise RuntimeError(
                f"batch {batch_id} does not follow the {committed_count} stored in {out_dir}"
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", child(out_dir, "_checkpoint"))
        .trigger(**trigger)
        .foreachBatch(process_batch_idempotently)
        .start()
    )
