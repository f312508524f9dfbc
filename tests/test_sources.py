from datetime import date
from types import SimpleNamespace

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.support import make_df, rows, session_settings, write_tables
from wardledger.concurrency import map_concurrently
from wardledger.functions.text import NULL_WORDS
from wardledger.schemas import BIGINT, DATE, INT, TEXT, schema
from wardledger.sources import scratch
from wardledger.sources.batch_store import BatchTable, merge_by_sum
from wardledger.sources.csv_files import CsvOptions, read_csv, read_raw_csv
from wardledger.sources.journal import Journal
from wardledger.sources.tables import read_raw, read_table, write_table

NUMBERED_SCHEMA = schema(row_seq=BIGINT, code=TEXT, n=INT)
TRICKY_TEXTS = [
    'a,"b"',
    '"',
    '""',
    "\\",
    '\\"',
    " x ",
    "\t",
    "a\nb",
    "a\r\nb",
    "\r",
    "#c",
    "007",
]
texts = st.text('ab,"\\\n\r\t #é😀', min_size=1).filter(
    lambda text: text not in NULL_WORDS
)


@given(st.lists(texts | st.none(), max_size=30))
@example([*TRICKY_TEXTS, "é" * 9000])
def test_csv_round_trip_preserves_strings(spark, tmp_path_factory, values):
    source_df = make_df(
        spark, "a string, at int, b string", [(v, i, v) for i, v in enumerate(values)]
    )
    path = write_table(source_df, str(tmp_path_factory.mktemp("csv")), "texts", "csv")
    assert rows(read_csv(spark, path, source_df.schema)) == rows(source_df)
    assert rows(read_raw_csv(spark, path, source_df.schema)) == rows(source_df)


def test_raw_csv_parses_null_markers_and_matches_columns_by_name(spark, tmp_path):
    path = tmp_path / "raw.csv"
    path.write_bytes(
        b'n,extra,code,row_seq\r\n12.0,x,007,1\r\nNA,x,N/A,2\r\nnan,x,"",3\r\n,x,na,4\r\n'
    )
    actual = rows(read_raw_csv(spark, str(path), NUMBERED_SCHEMA))
    assert actual == [(1, "007", 12), (2, None, None), (3, None, None), (4, "na", None)]


def test_read_csv_casts_dates_and_integers(spark, tmp_path):
    (tmp_path / "clean.csv").write_text("day,n\n2023-04-05,3.0\n,\n")
    actual = rows(read_csv(spark, str(tmp_path), schema(n=INT, day=DATE)))
    assert actual == [(3, date(2023, 4, 5)), (None, None)]


@pytest.mark.parametrize("multiline", [True, False])
def test_missing_row_seq_is_generated_in_file_order(spark, tmp_path, multiline):
    for name, numbers in {"b.csv": range(300, 900), "a.csv": range(300)}.items():
        (tmp_path / name).write_text("code,n\n" + "".join(f"c,{n}\n" for n in numbers))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual = rows(
            read_raw_csv(
                spark, str(tmp_path), NUMBERED_SCHEMA, CsvOptions(multiline=multiline)
            )
        )
    assert [n for _, _, n in actual] == list(range(900))
    assert len({row_seq for row_seq, _, _ in actual}) == 900


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("row_seq,code,n\n1,c,many\n", "cannot read as int: many"),
        ("row_seq,code\n1,c\n", "lacks the columns n"),
        ("row_seq,code,n\n1,c,2,3\n", "MALFORMED_RECORD|FAILED_READ_FILE"),
    ],
)
def test_raw_csv_raises_on_schema_mismatch(spark, tmp_path, content, complaint):
    (tmp_path / "raw.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_raw_csv(spark, str(tmp_path), NUMBERED_SCHEMA)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no claims table"):
        read_raw(spark, str(tmp_path), "claims")


def test_parquet_read_uses_schema_order_and_requires_all_columns(spark, tmp_path):
    df = make_df(
        spark, "row_seq long, code string, n int", [(1, "007", 2), (2, None, 3)]
    )
    path = write_table(df, str(tmp_path), "codes", partition_by=["code"])
    assert rows(read_table(spark, path, NUMBERED_SCHEMA)) == rows(df)
    with pytest.raises(ValueError, match="lacks the columns day"):
        read_table(spark, path, schema(NUMBERED_SCHEMA, day=DATE))

    write_table(df.limit(0), str(tmp_path), "codes", partition_by=["code"])
    assert rows(read_table(spark, path, NUMBERED_SCHEMA)) == []


def test_read_raw_converts_nan_to_null(spark, tmp_path):
    patients = [{"row_seq": 1, "bmi": float("nan")}, {"row_seq": 2, "bmi": 20.5}]
    df = read_raw(spark, write_tables(tmp_path, {"patients": patients}), "patients")
    assert rows(df, "row_seq", "bmi") == [(1, None), (2, 20.5)]


def test_write_table_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "master").mkdir()
    (tmp_path / "master/theirs.csv").write_text("keep")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path), "master")
    assert (tmp_path / "master/theirs.csv").read_text() == "keep"


def test_job_cleans_up_only_its_own_scratch_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: tmp_path.as_uri())
    existing_df = scratch.materialize(spark.range(3), "earlier")
    with scratch.releasing_scratch():
        map_concurrently(
            spark, lambda label: scratch.materialize(existing_df, label), ["a", "b"]
        )
        assert len(list(tmp_path.iterdir())) == 3
    assert len(list(tmp_path.iterdir())) == 1
    assert existing_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.shared_folder(session) == "hdfs:///shared"


def test_journal_returns_latest_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "job"))
    assert (journal.count(), journal.latest()) == (0, {})
    for step in range(1, 10):
        journal.append(step=step, note="é")
        assert (journal.count(), journal.latest()) == (
            step,
            {"step": step, "note": "é"},
        )


def test_batches_are_merged_across_compactions_and_rewrites(spark, tmp_path):
    table = BatchTable(
        "sums", schema(key=TEXT, n=BIGINT), merge_by_sum(["key"]), compact_every=2
    )
    path = str(tmp_path)
    for batch in (0, 1, 2, 2, 3, 4):
        table.write(
            make_df(spark, "key string, n long", [("a", 1), (None, batch)]), path, batch
        )
    assert rows(table.read(spark, path)) == []
    assert rows(table.read(spark, path, through=3)) == [("a", 4), (None, 6)]
    latest_df = table.read(spark, path, through=4)
    assert rows(latest_df) == [("a", 5), (None, 10)]
    input_dirs = {file.split("/")[-2] for file in latest_df.inputFiles()}
    assert input_dirs == {"rows-00000000-00000003", "rows-00000004-00000004"}


@pytest.mark.parametrize("batches", [0, 1, 15, 16, 17, 256, 4095, 500_000])
def test_live_span_count_is_logarithmic_in_batch_count(batches):
    spans = BatchTable("rows", NUMBERED_SCHEMA).live_spans(batches - 1)
    assert [batch for span in spans for batch in span] == list(range(batches))
    assert len(spans) == sum(int(digit, 16) for digit in f"{batches:x}")


def test_retracted_rows_stay_deleted_after_compaction(spark, tmp_path):
    table = BatchTable(
        "rows", schema(key=TEXT, n=INT), retract_by="key", compact_every=2
    )
    history = [
        (
            [],
            [("a", 0), ("a", 0), ("b", 0), (None, 0)],
            [("a", 0), ("a", 0), ("b", 0), (None, 0)],
        ),
        (["a"], [("a", 1)], [("a", 1), ("b", 0), (None, 0)]),
        (["b"], [], [("a", 1), (None, 0)]),
        ([None], [("b", 3)], [("a", 1), ("b", 3)]),
        (["a"], [("c", 4)], [("b", 3), ("c", 4)]),
        (["c"], [("c", 5)], [("b", 3), ("c", 5)]),
    ]
    for batch, (retracted_keys, new_rows, expected) in enumerate(history):
        table.retract(
            make_df(spark, "key string", zip(retracted_keys)), str(tmp_path), batch
        )
        table.write(make_df(spark, "key string, n int", new_rows), str(tmp_path), batch)
        assert rows(table.read(spark, str(tmp_path), batch)) == expected
