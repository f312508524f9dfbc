"""Test helpers for building small tables, comparing results and inspecting Spark execution."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from threading import Event, Thread
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardledger import schemas
from wardledger.operators import joins, quantiles, reshape


def make_arrow_table(table_name: str, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with a raw table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(schemas.RAW_TABLES[table_name])
    )


def make_raw_df(
    spark: SparkSession, table_name: str, records: Iterable[dict]
) -> DataFrame:
    """Build a raw table DataFrame, defaulting ``row_seq`` to each record's 1-based position."""
    numbered = [
        {"row_seq": row_seq, **record}
        for row_seq, record in enumerate(records, start=1)
    ]
    return spark.createDataFrame(
        make_arrow_table(table_name, numbered), schemas.RAW_TABLES[table_name]
    )


def make_df(spark: SparkSession, ddl: str, values: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in values]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write every raw table as a Parquet file. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in schemas.RAW_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_plain_csv(
    output_dir: Path, tables: Mapping[str, Iterable[dict]], null_value: str = ""
) -> str:
    """Write raw tables as plain CSV exports, without ``row_seq`` or arrival timestamps."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        columns = [
            c
            for c in schemas.RAW_TABLES[name].names
            if c not in schemas.METADATA_COLUMNS
        ]
        sorted_records = sorted(records, key=lambda record: record.get("row_seq", 0))
        csv_rows = [
            [null_value if r.get(c) is None else r[c] for c in columns]
            for r in sorted_records
        ]
        with open(
            output_dir / f"{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows([columns, *csv_rows])
    return str(output_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in schemas.RAW_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, selecting only ``columns`` if given."""
    arrow = _as_arrow(table)
    values = [arrow[name].to_pylist() for name in columns or arrow.column_names]
    return sorted(zip(*values, strict=True), key=_sort_key)


def index_by_key(table: DataFrame | pa.Table, key: str) -> dict:
    arrow = _as_arrow(table)
    records = {record[key]: record for record in arrow.to_pylist()}
    assert len(records) == arrow.num_rows, f"{key} repeats"
    return records


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert actual.column_names == expected.column_names
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows, strict=True):
        assert left == right or all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every action in the block, including scratch writes.

    The yielded list is populated on exit.
    """
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []
    _await_listeners(spark)
    prior_executions = store.executionsList()
    last_id = (
        -1 if prior_executions.isEmpty() else prior_executions.last().executionId()
    )
    yield plans
    _await_listeners(spark)
    executions = store.executionsList().reverseIterator()
    while (
        executions.hasNext()
        and (execution := executions.next()).executionId() > last_id
    ):
        plans.append(execution.physicalPlanDescription())


@contextmanager
def executed_stages(spark: SparkSession) -> Iterator[list]:
    """Capture Spark's status data for every stage attempt in the block.

    The yielded list is populated on exit.
    """
    store = spark.sparkContext._jsc.sc().statusStore()
    stages = []
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def iter_stages_newest_first():
        _await_listeners(spark)
        return store.stageList(None, False, False, no_quantiles, None).iterator()

    prior_stages = iter_stages_newest_first()
    last_id = prior_stages.next().stageId() if prior_stages.hasNext() else -1
    yield stages
    all_stages = iter_stages_newest_first()
    while all_stages.hasNext() and (stage := all_stages.next()).stageId() > last_id:
        stages.append(stage)


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, every_seconds: float = 0.05, failures: int = 3
) -> Iterator[None]:
    """Inject up to ``failures`` rounds of fetch failures by repeatedly dropping all shuffle output."""
    context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    executor_id = spark.conf.get("spark.executor.id")

    def count_failed_tasks():
        return context.statusStore().executorSummary(executor_id).failedTasks()

    def drop_shuffle_output():
        for _ in range(failures):
            prior_failures = count_failed_tasks()
            while count_failed_tasks() == prior_failures and not stop_event.wait(
                every_seconds
            ):
                context.env().mapOutputTracker().removeOutputsOnExecutor(executor_id)
            stop_event.wait(20 * every_seconds)

    thread = Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def large_table_routes(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths: shuffle joins, hot-key handling and multiple partitions.

    Also sets the session time zone to one that once skipped a calendar day.
    """
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.session.timeZone": "Pacific/Apia",
    }
    with (
        session_settings(spark, settings),
        patch.object(joins, "HOT_KEY_ROWS", 25),
        patch.object(joins, "ROWS_PER_HAND", 25),
        patch.object(quantiles, "MAX_FETCHED_ROWS", 0),
        patch.object(reshape, "COPIES_PER_CHUNK", 7),
    ):
        yield


def _await_listeners(spark: SparkSession) -> None:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _sort_key(row: tuple) -> list:
    return [(v is None, round(v, 7) if isinstance(v, float) else v) for v in row]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-10)
    return one == other
