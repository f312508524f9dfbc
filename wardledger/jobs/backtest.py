"""Walk-forward backtest: train on labels available at the start of each year, then score it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, date_add, lit

from wardledger.concurrency import map_concurrently
from wardledger.functions.columns import all_not_null
from wardledger.models.classifiers import Trainer, train_logistic
from wardledger.models.evaluation import RocCurve, classification_metrics
from wardledger.models.examples import prepare_examples
from wardledger.models.features import LABEL_COLUMN
from wardledger.models.storage import SavedModel, save_model
from wardledger.operators.reshape import conform_to_schema, empty_table, union_all
from wardledger.plans.patient_history import READMISSION_WINDOW_DAYS
from wardledger.schemas import BIGINT, DOUBLE, INT, schema
from wardledger.sources.folders import child
from wardledger.sources.journal import publishing
from wardledger.sources.scratch import materialize, releasing_scratch
from wardledger.sources.tables import read_table, write_table

_PREDICTIONS_SCHEMA = schema(
    row_seq=BIGINT,
    test_year=INT,
    label=INT,
    n_train=BIGINT,
    probability=DOUBLE,
    prediction=INT,
)
SCORES_SCHEMA = schema(_PREDICTIONS_SCHEMA, year_auc=DOUBLE)


@releasing_scratch()
def run_backtest(
    claims: DataFrame,
    out_dir: str,
    trainer: Trainer = train_logistic,
    concurrent_fits: int = 3,
) -> DataFrame:
    """Write ``models/<year>``, ``scores`` and yearly ``metrics``, and return the scores.

    ``claims`` holds clean claims enriched with patient attributes. A year is skipped unless both
    label classes were observed before it began.
    """
    spark = claims.sparkSession
    first_usable_year = F.year(date_add("discharge_date", READMISSION_WINDOW_DAYS)) + 1
    stays_df = claims.filter(
        all_not_null("admission_year", "discharge_date", LABEL_COLUMN)
    ).withColumns(
        {
            "known_from": first_usable_year,
            "test_year": col("admission_year"),
            "label": col(LABEL_COLUMN),
        }
    )
    charge_cap = claims.agg(F.max("charge_amount")).first()[0]

    def backtest_year(year: int) -> DataFrame:
        examples = prepare_examples(stays_df.filter(col("known_from") <= year))
        model = trainer(examples)
        save_model(
            spark, SavedModel(model, charge_cap), child(out_dir, "models", str(year))
        )
        scored_df = model.score(stays_df.filter(col("test_year") == year))
        return conform_to_schema(
            scored_df.withColumn("n_train", lit(examples.size)), _PREDICTIONS_SCHEMA
        )

    with publishing(spark, out_dir):
        yearly_dfs = map_concurrently(
            spark, backtest_year, _get_test_years(stays_df), concurrent_fits
        )
        scored_df = materialize(
            union_all([empty_table(spark, _PREDICTIONS_SCHEMA), *yearly_dfs]), "scores"
        )
        auc_df = RocCurve(scored_df, "test_year", "probability").auc()
        auc_df = broadcast(materialize(auc_df.select("test_year", "auc"), "aucs"))
        metrics_df = classification_metrics(scored_df, "test_year", "probability")
        write_table(metrics_df.join(auc_df, "test_year"), out_dir, "metrics")
        result_df = scored_df.join(auc_df, "test_year").withColumnRenamed(
            "auc", "year_auc"
        )
        path = write_table(result_df, out_dir, "scores")
    return read_table(spark, path, SCORES_SCHEMA)


def _get_test_years(stays_df: DataFrame) -> list[int]:
    label_stats = (
        stays_df.groupBy("label")
        .agg(F.min("known_from"), collect_set("test_year"))
        .collect()
    )
    if len(label_stats) < 2:
        return []
    first_test_year = max(first_usable_year for _, first_usable_year, _ in label_stats)
    return sorted(
        {year for *_, years in label_stats for year in years if year >= first_test_year}
    )
