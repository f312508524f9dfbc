"""Plain CSV exports, other input formats and partial writes yield correct results or raise."""

from datetime import datetime

import pytest

from tests.support import make_df, rows, session_settings, write_plain_csv
from wardledger.operators.reshape import conform_to_schema
from wardledger.queries import cleaning, exploratory, published, revenue
from wardledger.schemas import MASTER
from wardledger.sources.csv_files import read_csv
from wardledger.sources.journal import NotPublishedError, publishing
from wardledger.sources.tables import read_master, write_table

CLAIM = {"patient_id": "P", "admission_date": "03/14/2023", "charge_amount": 10.0}
TABLES = {
    "patients": [{"patient_id": "P"}],
    "claims": [{**CLAIM, "claim_id": "A"}, {**CLAIM, "claim_id": "B"}],
    "billing": [{"claim_id": "A", "posted_at": datetime(2023, 4, 1)}],
}


@pytest.fixture(scope="module")
def plain_dir(tmp_path_factory):
    return write_plain_csv(tmp_path_factory.mktemp("plain"), TABLES)


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (revenue.receivables_ageing, "posted_at"),
        (revenue.late_claim_development, "received_at"),
        (exploratory.prior_utilisation, "received_at"),
        (cleaning.claim_level_master, "posted_at"),
        (published.year_end_close_job, "received_at"),
    ],
)
def test_query_error_names_missing_arrival_time_column(spark, plain_dir, query, column):
    with pytest.raises(ValueError, match=f"lacks the columns {column}"):
        query(spark, plain_dir)


def test_read_master_rejects_partially_written_table(spark, tmp_path):
    master = conform_to_schema(spark.range(3), MASTER)
    with pytest.raises(InterruptedError), publishing(spark, str(tmp_path / "stopped")):
        path = write_table(master, str(tmp_path / "stopped"), "master")
        raise InterruptedError
    with pytest.raises(NotPublishedError, match="only partly written"):
        read_master(spark, path)

    path = write_table(master, str(tmp_path), "master")
    (tmp_path / "master/_SUCCESS").unlink()
    with pytest.raises(NotPublishedError, match="no finished table"):
        read_master(spark, path)


@pytest.mark.parametrize(("text", "is_split"), [('a, "b"', True), ('"a"\nb', False)])
def test_large_csv_is_split_unless_it_has_multiline_values(
    spark, tmp_path, text, is_split
):
    df = make_df(spark, "n int, text string", [(n, text) for n in range(500)]).coalesce(
        1
    )
    path = write_table(df, str(tmp_path), "texts", "csv")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        loaded_df = read_csv(spark, path, df.schema)
        assert (loaded_df.rdd.getNumPartitions() > 1) == is_split
        assert rows(loaded_df) == rows(df)
