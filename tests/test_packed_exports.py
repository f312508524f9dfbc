from tests.support import make_df, rows
from wardledger.sources.csv_files import CsvOptions, read_raw_csv
from wardledger.sources.tables import write_table


def test_gzipped_csv_with_custom_null_value_is_staged_as_zstd_parquet(spark, tmp_path):
    df = make_df(
        spark, "n int, day string", [(1, "04/05/2023"), (None, "unknown"), (3, None)]
    )
    path = write_table(
        df, str(tmp_path), "claims", "csv.gz", options={"nullValue": "<NA>"}
    )
    parsed_df = read_raw_csv(spark, path, df.schema, CsvOptions(("<NA>",)))
    assert set(rows(parsed_df)) == set(rows(df)) and parsed_df.count() == 3
    assert all(file.endswith(".zstd.parquet") for file in parsed_df.inputFiles())
