"""The command line: one subcommand per job. Folders may be on any file system Spark can reach."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from wardledger.functions.text import NULL_WORDS
from wardledger.jobs.backtest import run_backtest
from wardledger.jobs.calibration import run_calibration
from wardledger.jobs.cleaning import MASTER_TABLE, run_cleaning
from wardledger.jobs.closing import YearEndSnapshotStore
from wardledger.jobs.dashboard import run_dashboard_feed
from wardledger.jobs.drill import run_fault_drill
from wardledger.jobs.exploratory import run_exploratory_report
from wardledger.jobs.faulty_copy import run_faulty_copy
from wardledger.jobs.feed_ingest import run_feed_ingest
from wardledger.jobs.incremental import MasterStore, open_master
from wardledger.jobs.modelling import run_model_report
from wardledger.jobs.refresh import Refresh
from wardledger.jobs.revenue import run_revenue_report
from wardledger.jobs.scoring import score_unlabelled, train_and_save
from wardledger.models.classifiers import TRAINERS
from wardledger.plans.repairs import CleaningRules
from wardledger.queries.inputs import load_cleaning
from wardledger.session import build_session
from wardledger.sources.csv_files import CsvOptions
from wardledger.sources.tables import read_raw, write_table
from wardledger.streaming import (
    billing,
    intake,
    monitors,
    monthly_revenue,
    registry,
    scoring,
)
from wardledger.streaming.runner import read_inbox

Handler = Callable[[SparkSession, Namespace], None]

# Each stream's starter, the tables it reads from the inbox, and its further arguments.
STREAMS = {
    "intake": (intake.start_claim_intake, ["claims"], ["raw_dir"]),
    "monthly-revenue": (monthly_revenue.start_monthly_revenue, ["claims"], []),
    "quality": (monitors.start_quality_monitor, ["claims"], ["raw_dir"]),
    "denials": (monitors.start_denial_monitor, ["claims"], []),
    "postings": (billing.start_billing_upsert, ["billing"], []),
    "matches": (billing.start_billing_match, ["claims", "billing"], []),
    "registry": (registry.start_patient_registry, ["patients", "claims"], []),
    "scores": (scoring.start_scoring, ["claims"], ["raw_dir", "model_dir"]),
}


def build_cleaning_rules(args: Namespace) -> CleaningRules:
    return CleaningRules(date_pattern=args.date_pattern)


def build_csv_options(args: Namespace) -> CsvOptions:
    return CsvOptions((*NULL_WORDS, *args.null_word), multiline=not args.single_line)


def build_cleaning_options(args: Namespace) -> dict:
    return {
        "rules": build_cleaning_rules(args),
        "csv": build_csv_options(args),
        "file_format": args.format,
        "dedupe_billing": args.dedupe_billing,
    }


def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean the raw tables; publish them with the master table and the quality report."""
    run_cleaning(spark, args.raw_dir, args.out_dir, **build_cleaning_options(args))


def explore(spark: SparkSession, args: Namespace) -> None:
    """Write the exploratory report."""
    run_exploratory_report(spark, args.master_dir, args.report_dir)


def revenue(spark: SparkSession, args: Namespace) -> None:
    """Write the revenue report."""
    run_revenue_report(spark, args.master_dir, args.report_dir)


def model(spark: SparkSession, args: Namespace) -> None:
    """Compare the readmission models and write the model report."""
    run_model_report(spark, args.master_dir, args.report_dir)


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard's tables from the saved reports."""
    run_dashboard_feed(
        spark, args.report_dir, args.out_dir, with_models=args.with_models
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Run all stages from cleaning to the dashboard, resuming an interrupted refresh."""
    trainers = {} if args.without_models else TRAINERS
    job = Refresh(
        spark,
        args.raw_dir,
        args.out_dir,
        trainers=trainers,
        **build_cleaning_options(args),
    )
    job.run(resume=not args.from_start).show()


def ingest_feed(spark: SparkSession, args: Namespace) -> None:
    """Split the clinics' CSV lines into typed claims and a quarantine."""
    run_feed_ingest(read_raw(spark, args.raw_dir, "claim_feed"), args.out_dir)


def train(spark: SparkSession, args: Namespace) -> None:
    """Fit the logistic model on all known outcomes and save it."""
    train_and_save(open_master(spark, args.master_dir), args.model_dir)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score the claims whose outcome is unknown with a saved model."""
    score_unlabelled(open_master(spark, args.master_dir), args.model_dir, args.out_dir)


def backtest(spark: SparkSession, args: Namespace) -> None:
    """Replay yearly retraining of the logistic model, and score each coming year."""
    run_backtest(load_cleaning(spark, args.raw_dir).enriched, args.out_dir)


def calibrate(spark: SparkSession, args: Namespace) -> None:
    """Learn the real chances behind each screening tool's scores, and apply them."""
    tables = [read_raw(spark, args.raw_dir, name) for name in ("screenings", "claims")]
    run_calibration(*tables, args.out_dir)


def close(spark: SparkSession, args: Namespace) -> None:
    """Freeze the master table at each year end that is still open, and log what changed."""
    books = YearEndSnapshotStore(spark, args.out_dir, build_cleaning_rules(args))
    books.close_years(args.raw_dir, args.through, build_csv_options(args))


def drill(spark: SparkSession, args: Namespace) -> None:
    """Plant known faults in a clean copy of the data and audit that copy."""
    run_fault_drill(load_cleaning(spark, args.raw_dir), args.out_dir).show()


def faulty_copy(spark: SparkSession, args: Namespace) -> None:
    """Write a dirty, reordered copy of the raw tables."""
    run_faulty_copy(spark, args.raw_dir, args.out_dir)


def load_patients(spark: SparkSession, args: Namespace) -> None:
    """Start an incrementally maintained master table from the raw patients."""
    patients = read_raw(spark, args.raw_dir, "patients", build_csv_options(args))
    MasterStore(spark, args.store_dir, build_cleaning_rules(args)).load_patients(
        patients
    )


def deliver(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery of raw claims and billing into the stored master table."""
    store = MasterStore(spark, args.store_dir, build_cleaning_rules(args))
    applied = store.deliver(args.delivery_id, args.raw_dir, build_csv_options(args))
    print(f"{args.delivery_id}: {'applied' if applied else 'already applied'}")


def export_master(spark: SparkSession, args: Namespace) -> None:
    """Write the stored master table as a plain folder, for other tools to read."""
    master = MasterStore(spark, args.store_dir).master()
    write_table(master, args.out_dir, MASTER_TABLE, args.format)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on the raw tables; show its first rows, or save all of them."""
    result = args.name(spark, args.raw_dir)
    if args.out_dir:
        write_table(result, args.out_dir, args.name.__name__, args.format)
    else:
        result.show(50, truncate=False)


def ready_made_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.rpartition(".")
    try:
        return getattr(import_module(f"wardledger.queries.{module}"), function)
    except (ImportError, AttributeError) as error:
        raise ArgumentTypeError(
            f"there is no query {name} in wardledger.queries"
        ) from error


def stream(spark: SparkSession, args: Namespace) -> None:
    start, tables, further = STREAMS[args.stream]
    inputs: list[DataFrame | str] = [
        read_inbox(
            spark, args.inbox_dir, table, args.files_per_batch, args.date_pattern
        )
        for table in tables
    ]
    if "raw_dir" in further:
        inputs.append(
            read_raw(spark, args.raw_dir, "patients", build_csv_options(args))
        )
    if "model_dir" in further:
        inputs.append(args.model_dir)
    start(*inputs, args.out_dir, args.interval).awaitTermination()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wardledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(handler: Handler, *folders: str, file_format: str = "") -> ArgumentParser:
        command = commands.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for folder in folders:
            command.add_argument(folder)
        if file_format:
            formats = ["csv", "csv.gz", "parquet"]
            command.add_argument("--format", choices=formats, default=file_format)
        return command

    def switch(command: ArgumentParser, name: str, meaning: str) -> None:
        command.add_argument(name, action="store_true", help=meaning)

    def reads_raw(command: ArgumentParser) -> ArgumentParser:
        command.add_argument(
            "--date-pattern", help="how raw dates are written, such as MM/dd/yyyy"
        )
        more = "a further CSV value that means null; may be repeated"
        command.add_argument("--null-word", action="append", default=[], help=more)
        switch(
            command,
            "--single-line",
            "no CSV value holds a line break, so files can be split",
        )
        return command

    cleaning = add(clean, "raw_dir", "out_dir", file_format="csv.gz")
    refreshing = add(refresh, "raw_dir", "out_dir", file_format="csv.gz")
    for command in (cleaning, refreshing):
        switch(
            reads_raw(command),
            "--dedupe-billing",
            "join only each claim's current posting",
        )
    switch(refreshing, "--from-start", "do not resume")
    switch(refreshing, "--without-models", "leave out the model report and its chart")
    for report in (explore, revenue, model):
        add(report, "master_dir", "report_dir")
    switch(
        add(dashboard, "report_dir", "out_dir"),
        "--with-models",
        "add the model comparison",
    )
    add(ingest_feed, "raw_dir", "out_dir")
    add(train, "master_dir", "model_dir")
    add(score, "master_dir", "model_dir", "out_dir")
    add(backtest, "raw_dir", "out_dir")
    add(calibrate, "raw_dir", "out_dir")
    closing = reads_raw(add(close, "raw_dir", "out_dir"))
    closing.add_argument(
        "--through", type=int, help="the last year to close; by default all"
    )
    add(drill, "raw_dir", "out_dir")
    add(faulty_copy, "raw_dir", "out_dir")
    reads_raw(add(load_patients, "raw_dir", "store_dir"))
    reads_raw(add(deliver, "raw_dir", "store_dir", "delivery_id"))
    add(export_master, "store_dir", "out_dir", file_format="csv")
    querying = add(query, "raw_dir", file_format="csv")
    querying.add_argument(
        "name", type=ready_made_query, help="such as revenue.payer_leakage"
    )
    querying.add_argument("--out-dir")

    streaming = commands.add_parser(
        "stream", help="Keep a table current as files arrive."
    )
    streams = streaming.add_subparsers(required=True, dest="stream", metavar="stream")
    for name, (start, _, further) in STREAMS.items():
        command = reads_raw(
            streams.add_parser(name, help=start.__doc__.splitlines()[0])
        )
        command.set_defaults(handler=stream)
        for folder in ("inbox_dir", *further, "out_dir"):
            command.add_argument(folder)
        command.add_argument(
            "--interval", help="keep running, for example every '1 minute'"
        )
        command.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.handler(build_session(), args)
