"""Test that each stream produces correct output despite out-of-order rows and a crash."""

import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, spark_partition_id

from tests import by_hand
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    index_by_key,
    physical_plan,
    make_raw_df,
    rows,
    run_sql,
)
from wardledger.cli import main
from wardledger.jobs.scoring import train_and_save
from wardledger.models.storage import load_model
from wardledger.plans.repairs import CleaningRules
from wardledger.queries.definitions import load_sql_definition
from wardledger.queries.inputs import load_cleaning, load_master
from wardledger.sources.journal import Journal
from wardledger.sources.scratch import materialize
from wardledger.streaming import (
    billing,
    intake,
    monitors,
    monthly_revenue,
    registry,
    scoring,
)
from wardledger.streaming.runner import read_inbox


@pytest.fixture
def run_stream(spark, awkward, tmp_path, monkeypatch, compacting_early):
    """Run a stream over three micro-batches, crashing between writing and committing the second."""
    compacting_early(billing, intake, monitors, monthly_revenue, registry, scoring)
    inbox = tmp_path / "inbox"
    out_dir = str(tmp_path / "out")
    original_append = Journal.append

    def write_input_batch(part):
        for table in ("patients", "claims", "billing"):
            shuffled = random.Random(11).sample(awkward[table], len(awkward[table]))
            (inbox / table).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(table, shuffled[part::3]),
                inbox / table / f"{part}.parquet",
            )

    def fail_on_second_batch(journal, batch):
        assert batch != 1, "planned crash"
        original_append(journal, batch=batch)

    def run(name, *extra_dirs):
        command = [
            "stream",
            name,
            str(inbox),
            *extra_dirs,
            out_dir,
            "--files-per-batch",
            "1",
        ]
        write_input_batch(0)
        write_input_batch(1)
        with monkeypatch.context() as patch:
            patch.setattr(Journal, "append", fail_on_second_batch)
            with pytest.raises(StreamingQueryException, match="planned crash"):
                main(command)
        write_input_batch(2)
        main(command)
        return out_dir

    return run


def first_record_per_key(records, key):
    return {
        r[key]: r for r in sorted(records, key=lambda r: r["row_seq"], reverse=True)
    }.values()


def parse_date_or_none(text):
    try:
        return date.fromisoformat(text)
    except (TypeError, ValueError):
        return None


def test_intake_keeps_first_submissions(
    spark, awkward, awkward_dir, run_stream, as_if_large
):
    patient_ids = {
        patient["patient_id"]
        for patient in first_record_per_key(awkward["patients"], "mrn")
    } - {None}
    submission_counts = Counter(claim["claim_id"] for claim in awkward["claims"])
    expected = {
        claim["row_seq"]: {
            **claim,
            "status": "accepted" if claim["patient_id"] in patient_ids else "orphan",
            "n_submissions": submission_counts[claim["claim_id"]],
        }
        for claim in first_record_per_key(awkward["claims"], "claim_id")
    }
    out_dir = run_stream("intake", awkward_dir)
    assert index_by_key(intake.read_submissions(spark, out_dir), "row_seq") == expected
    accepted_df = intake.read_submissions(spark, out_dir, intake.ACCEPTED)
    clean_claims = run_sql(awkward_dir, load_sql_definition("clean_claims"))
    assert rows(accepted_df, "row_seq") == rows(clean_claims, "row_seq")


def test_monthly_revenue_retracts_superseded_submissions(spark, awkward, run_stream):
    totals = defaultdict(lambda: np.zeros(3))
    for claim in first_record_per_key(awkward["claims"], "claim_id"):
        if claim["payer_type"] and parse_date_or_none(claim["admission_date"]):
            amounts = [claim["charge_amount"] or 0, claim["reimbursed_amt"] or 0]
            totals[claim["admission_date"][:7], claim["payer_type"]] += [1, *amounts]
    actual_df = monthly_revenue.read_monthly_revenue(
        spark, run_stream("monthly-revenue")
    )
    assert rows(actual_df) == sorted(
        (*key, *sums.round(2)) for key, sums in totals.items()
    )


def test_quality_monitor_counts_each_fault_type(
    spark, awkward, awkward_dir, run_stream
):
    patient_ids = {patient["patient_id"] for patient in awkward["patients"]} - {None}
    counts = defaultdict(lambda: np.zeros(6, dtype=int))
    for claim in awkward["claims"]:
        admitted = parse_date_or_none(claim["admission_date"])
        discharged = parse_date_or_none(claim["discharge_date"])
        charge = claim["charge_amount"]
        paid = claim["reimbursed_amt"]
        counts[claim["received_at"].date()] += [
            True,
            claim["patient_id"] not in patient_ids,
            None in (admitted, discharged),
            None not in (admitted, discharged) and discharged < admitted,
            claim["icd10_primary"] is None,
            None not in (charge, paid) and paid > charge,
        ]
    actual_df = monitors.read_daily_faults(spark, run_stream("quality", awkward_dir))
    assert rows(actual_df) == sorted((day, *faults) for day, faults in counts.items())


def test_denial_monitor_counts_claims_in_four_sliding_windows(
    spark, awkward, run_stream, as_if_large
):
    windows = defaultdict(list)
    for claim in awkward["claims"]:
        day = claim["received_at"].date()
        if claim["payer_type"] and claim["claim_denied"] is not None:
            for weeks in range(4):
                window_start = day - timedelta(days=day.weekday(), weeks=weeks)
                windows[window_start, claim["payer_type"]].append(claim["claim_denied"])
    actual_df = monitors.read_denial_rates(spark, run_stream("denials"))
    assert rows(actual_df) == sorted(
        (*key, len(flags), sum(flags), sum(flags) / len(flags))
        for key, flags in windows.items()
    )


def test_billing_upsert_keeps_latest_posting(spark, awkward, run_stream):
    def sort_key(posting):
        columns = (
            "posted_at",
            "billing_status",
            "payment_delay_days",
            "write_off_amount",
        )
        return [(posting[name] is not None, posting[name]) for name in columns]

    expected = {
        p["claim_id"]: p
        for p in sorted(awkward["billing"], key=sort_key)
        if p["claim_id"]
    }
    actual_df = billing.read_current_postings(spark, run_stream("postings"))
    assert index_by_key(actual_df, "claim_id") == expected


def test_running_stream_updates_output_as_files_arrive(spark, tmp_path):
    (tmp_path / "billing").mkdir()
    out_dir = str(tmp_path / "out")
    stream_df = read_inbox(spark, str(tmp_path), "billing")
    query = billing.start_billing_upsert(
        stream_df, out_dir, interval="100 milliseconds"
    )
    try:
        for day, expected_day in [(2, 2), (1, 2), (3, 3)]:
            posting = {"claim_id": "C", "posted_at": datetime(2023, 1, day)}
            batch_df = make_raw_df(spark, "billing", [posting])
            batch_df.write.parquet(str(tmp_path / "billing"), mode="append")
            query.processAllAvailable()
            actual_df = billing.read_current_postings(spark, out_dir)
            assert rows(actual_df, "posted_at") == [(datetime(2023, 1, expected_day),)]
    finally:
        query.stop()


def test_claims_join_postings_within_window_in_any_arrival_order(
    spark, awkward, run_stream, as_if_large
):
    expected = Counter()
    for claim in awkward["claims"]:
        matches = [
            (posting["billing_status"], posting["posted_at"])
            for posting in awkward["billing"]
            if claim["claim_id"] is not None
            and posting["claim_id"] == claim["claim_id"]
            and timedelta(-14)
            <= posting["posted_at"] - claim["received_at"]
            <= timedelta(90)
        ]
        claim_fields = (claim["row_seq"], claim["claim_id"], claim["received_at"])
        expected.update(claim_fields + match for match in matches or [(None, None)])
    assert (
        Counter(rows(billing.read_billing_matches(spark, run_stream("matches"))))
        == expected
    )


def test_streamed_scores_equal_batch_scores(spark, awkward_dir, run_stream, tmp_path):
    model_dir = str(tmp_path / "model")
    train_and_save(load_master(spark, awkward_dir), model_dir)
    streamed_df = scoring.read_scores(
        spark, run_stream("scores", awkward_dir, model_dir)
    )

    saved_model = load_model(spark, model_dir)
    cleaning = load_cleaning(spark, awkward_dir)
    assert saved_model.charge_cap == round(cleaning.charge_cap, 2)
    attributes = cleaning.patients.attributes
    assert_same_rows(
        streamed_df,
        scoring.score_submissions(
            cleaning.raw, attributes, saved_model, CleaningRules()
        ),
    )

    master = by_hand.build_reference_master(awkward_dir)
    clean_scores = streamed_df.join(
        cleaning.clean.select("row_seq"), "row_seq"
    ).toPandas()
    clean_scores = clean_scores.merge(master.drop_duplicates("claim_id"), on="claim_id")
    np.testing.assert_allclose(
        clean_scores["probability"],
        by_hand.compute_reference_scores(master, clean_scores),
        atol=0.002,
    )


def test_registry_releases_matched_claims_and_holds_orphans(
    spark, awkward, awkward_dir, run_stream
):
    out_dir = run_stream("registry")
    actual = registry.read_registry_with_claims(spark, out_dir).toArrow()
    clean_patients = run_sql(awkward_dir, load_sql_definition("clean_patients"))
    assert_same_rows(
        actual.drop_columns(["n_registrations", "n_released"]), clean_patients
    )

    patient_ids = set(clean_patients["patient_id"].to_pylist()) - {None}
    deduped = {
        claim["row_seq"]: claim
        for claim in first_record_per_key(awkward["claims"], "claim_id")
    }
    released = {
        seq: claim
        for seq, claim in deduped.items()
        if claim["patient_id"] in patient_ids
    }
    held = {seq: claim for seq, claim in deduped.items() if seq not in released}
    assert (
        index_by_key(registry.read_claims(spark, out_dir, registry.RELEASED), "row_seq")
        == released
    )
    assert (
        index_by_key(registry.read_claims(spark, out_dir, registry.HELD), "row_seq")
        == held
    )

    claim_counts = Counter(claim["patient_id"] for claim in released.values())
    registration_counts = Counter(patient["mrn"] for patient in awkward["patients"])
    assert rows(actual, "row_seq", "n_registrations", "n_released") == [
        (seq, registration_counts[mrn], claim_counts.pop(patient_id, 0))
        for seq, mrn, patient_id in rows(clean_patients, "row_seq", "mrn", "patient_id")
    ]


def test_join_spreads_skewed_claim_id_across_tasks(spark):
    def make_skewed_df(n, id_col, time_col, day):
        timestamp = lit(day).cast("timestamp_ntz").alias(time_col)
        ids_df = spark.range(0, n, 1, 1).toDF(id_col)
        return materialize(
            ids_df.select("*", lit("C").alias("claim_id"), timestamp), "side"
        )

    def build_join(n, posted_at):
        claims_df = make_skewed_df(n, "row_seq", "received_at", "2023-01-01")
        return billing.join_postings_within_window(
            claims_df, make_skewed_df(n, "posting_no", "posted_at", posted_at)
        )

    # Evaluating the join condition on all 4e10 row pairs would take hours.
    out_of_window_df = build_join(200_000, "2024-01-01")
    assert out_of_window_df.count() == 0
    assert not re.search("NestedLoop|Cartesian", physical_plan(out_of_window_df))
    rows_per_task = rows(
        build_join(6_000, "2023-01-02").groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(n for (n,) in rows_per_task) == 6_000**2 > 2 * max(rows_per_task)[0]


def test_stream_fails_when_required_timestamp_is_missing(spark, awkward, tmp_path):
    (tmp_path / "billing").mkdir()
    without_timestamp = make_arrow_table("billing", awkward["billing"]).drop_columns(
        "posted_at"
    )
    pq.write_table(without_timestamp, tmp_path / "billing/0.parquet")
    with pytest.raises(StreamingQueryException, match="lacks its posted_at"):
        main(["stream", "postings", str(tmp_path), str(tmp_path / "out")])
