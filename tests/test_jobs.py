"""End-to-end tests for the batch jobs."""

import json
from pathlib import Path

import pytest

from tests.support import assert_same_rows, rows, run_sql
from wardledger.cli import main
from wardledger.queries.definitions import load_sql_definition
from wardledger.sources.tables import read_raw, write_table


class SimulatedCrash(Exception):
    pass


def get_file_mtimes(*directories: Path) -> dict:
    return {
        path: path.stat().st_mtime_ns
        for root in directories
        for path in root.rglob("*")
    }


def read_part_files(directory: Path) -> str:
    return "".join(part.read_text() for part in directory.glob("part-*"))


@pytest.fixture(scope="module")
def raw_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("raw"))
    for name in ("patients", "claims", "billing"):
        write_table(
            read_raw(spark, awkward_dir, name).repartition(3), output_dir, name, "csv"
        )
    return output_dir


def test_rejected_feed_lines_are_quarantined_with_raw_text(
    spark, awkward, awkward_dir, tmp_path
):
    main(["ingest-feed", awkward_dir, str(tmp_path)])
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    feed_lines = {
        (line["file_name"], line["line_no"], line["line_text"])
        for line in awkward["claim_feed"]
    }
    assert set(rows(quarantine_df, "file_name", "line_no", "line_text")) < feed_lines
    reason_counts = rows(quarantine_df.groupBy("reason").count())
    assert reason_counts == [("bad_flag", 4), ("bad_number", 9), ("bad_shape", 6)]
    assert spark.read.parquet(str(tmp_path / "accepted")).count() == 7


def test_cli_saves_query_result_and_rejects_unknown_query(
    spark, awkward_dir, tmp_path, capsys
):
    options = ["--out-dir", str(tmp_path), "--format", "parquet"]
    main(["query", awkward_dir, "revenue.expected_payment", *options])
    saved_df = spark.read.parquet(str(tmp_path / "expected_payment"))
    assert_same_rows(
        saved_df, run_sql(awkward_dir, load_sql_definition("expected_payment"))
    )
    with pytest.raises(SystemExit):
        main(["query", awkward_dir, "revenue.guesswork"])
    assert "no query revenue.guesswork" in capsys.readouterr().err
