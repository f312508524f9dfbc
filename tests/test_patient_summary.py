from tests.support import rows
from wardledger.plans import patient_history


def test_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(patient_history, "SUMMED_ROWS_PER_TASK", 100)
    patients = spark.range(1_000).selectExpr(
        "string(id) AS patient_id", "1 AS is_high_risk"
    )
    claims = spark.range(3_000).selectExpr(
        "string(id % 1000) AS patient_id",
        "string(nullif(id div 1000, 0)) AS department",
        "1 AS readmit_30day",
        "2 AS length_of_stay",
        "0.1d AS charge_amount",
        "double(NULL) AS revenue_gap",
        "date'2024-01-01' AS admission_date",
    )
    summary = patient_history.patient_summary(patients, claims)
    assert summary.rdd.getNumPartitions() >= 40
    assert [row[1:8] for row in rows(summary)] == [(1, 3, 3, 2, 6, 0.3, 0.0)] * 1_000
