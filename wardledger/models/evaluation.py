"""Binary classification metrics for readmission risk scores.

The metrics take rows with a 0/1 ``label`` and a non-null score, and are grouped by ``source_col``,
which identifies a screening tool, a model or a fold. No single task holds all scores of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    min_by,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wardledger.functions.columns import (
    all_not_null,
    constant_array,
    alias_columns,
    explode_rows,
)
from wardledger.functions.numbers import round_half_even
from wardledger.operators.joins import lookup_join
from wardledger.operators.ordering import sort_into_slices
from wardledger.operators.ranking import deduplicate
from wardledger.sources.scratch import materialize

DECISION_THRESHOLD = 0.5

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def predicted_label(score: str) -> Column:
    return (col(score) > DECISION_THRESHOLD).cast("int")


def claim_outcomes(claims: DataFrame) -> DataFrame:
    """Return the ``label`` from the first submission of each raw claim id, dropping null labels."""
    labels = claims.groupBy("claim_id").agg(
        min_by("readmit_30day", "row_seq").alias("label")
    )
    return labels.filter(isnotnull("label"))


def label_screenings(screenings: DataFrame, claims: DataFrame) -> DataFrame:
    """Label distinct screenings that have a tool and a risk, using each claim's first submission."""
    valid_screenings = screenings.filter(all_not_null("claim_id", "tool", "risk"))
    return lookup_join(
        valid_screenings, claim_outcomes(claims), ["claim_id"], "inner"
    ).distinct()


def classification_metrics(scored: DataFrame, source_col: str, score: str) -> DataFrame:
    """Compute confusion counts, precision, recall, F1 and accuracy. Undefined ratios are 0."""
    cell_index = col("label") * 2 + predicted_label(score)
    cell_counts = {
        name: count_if(cell_index == label * 2 + prediction)
        for name, (label, prediction) in CONFUSION_CELLS.items()
    }
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    ratios = {
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
        "accuracy": (tp + tn, tn + fp + fn + tp),
    }
    metrics = {
        name: round_half_even(zeroifnull(try_divide(numerator, denominator)), 4)
        for name, (numerator, denominator) in ratios.items()
    }
    return (
        scored.groupBy(source_col).agg(*alias_columns(cell_counts)).withColumns(metrics)
    )


def confusion_matrix(metrics: DataFrame, source_col: str) -> DataFrame:
    """Unpivot the ``classification_metrics`` counts into ``label``, ``prediction`` and ``n``."""
    cells = [(*outcome, col(name)) for name, outcome in CONFUSION_CELLS.items()]
    return metrics.select(source_col, explode_rows(["label", "prediction", "n"], cells))


class RocCurve:
    """The exact ROC curve of each source, with one step per distinct score."""

    def __init__(self, scored: DataFrame, source_col: str, score: str):
        steps = scored.groupBy(source_col, col(score).alias("threshold")).agg(
            count_if(col("label") == 0).alias("fp"),
            count_if(col("label") == 1).alias("tp"),
        )
        self._source = source_col
        self._steps = sort_into_slices(steps, [source_col], [desc("threshold")])

    def auc(self, places: int | None = 4) -> DataFrame:
        """Compute AUC as the share of correctly ranked positive-negative pairs; ties count as half.

        The AUC is null for a source with only one class.
        """
        points = self._steps.running_totals(tp=col("tp"))
        concordant_pairs = col("fp") * (col("tp_so_far") - col("tp") / 2)
        auc = try_divide(
            F.sum(concordant_pairs), F.sum("tp").cast("double") * F.sum("fp")
        )
        return points.groupBy(self._source).agg(
            F.sum("tp").alias("n_positive"),
            F.sum("fp").alias("n_negative"),
            (auc if places is None else round_half_even(auc, places)).alias("auc"),
        )

    def curve(self, stride: int = 10) -> DataFrame:
        """Downsample the curve for plotting to every ``stride``-th point, starting at the origin.

        Points between two equal steps are dropped first. The result may not reach (1, 1).
        """
        step = struct("fp", "tp")
        step_changes = ~step.eqNullSafe(col("next_step"))
        steps = self._steps.with_neighbours(
            step, following="next_step", is_first="is_first"
        )
        is_vertex = (step_changes | col("is_first")).cast("int")
        points = steps.running_totals(fp=col("fp"), tp=col("tp"), points=is_vertex)

        origin = (col("is_first"), 0, None, 0.0, 0.0)
        point = (
            col("points_so_far") % stride == 0,
            col("points_so_far"),
            col("threshold"),
            try_divide("fp_so_far", "fp_total"),
            try_divide("tp_so_far", "tp_total"),
        )
        candidates = explode_rows(
            ["shown", "position", "threshold", "fpr", "tpr"], [origin, point]
        )
        return (
            points.filter((is_vertex == 1) & (least("fp_total", "tp_total") > 0))
            .select(self._source, candidates)
            .filter("shown")
            .drop("shown")
        )

    def best_thresholds(self) -> DataFrame:
        """Find each source's inclusive threshold that maximises F1; ties go to the highest one.

        Readmissions are rare, so a calibrated score seldom reaches the default threshold.
        """
        points = self._steps.running_totals(fp=col("fp"), tp=col("tp"))
        true_positives = col("tp_so_far")
        actual_positives = col("tp_total")
        predicted_positives = true_positives + col("fp_so_far")
        threshold_metrics = points.filter(actual_positives > 0).select(
            self._source,
            "threshold",
            predicted_positives.alias("n_flagged"),
            (true_positives / predicted_positives).alias("precision"),
            (true_positives / actual_positives).alias("recall"),
            (2 * true_positives / (predicted_positives + actual_positives)).alias("f1"),
        )
        return deduplicate(
            threshold_metrics, [self._source], [desc("f1"), desc("threshold")]
        )


def approx_auc(
    scored: DataFrame, source_col: str, score: str, max_error: float = 0.002
) -> DataFrame:
    """Approximate the AUC to within ``max_error`` in one pass, for any score distribution.

    Each class's scores are replaced by evenly spaced quantiles from a sketch. The AUC error is
    bounded by the sum of the two classes' rank errors, half from the grid and half from the sketch.
    """
    num_quantiles = round(2 / max_error)
    grid = constant_array(
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)], "double"
    )
    class_quantiles = scored.groupBy(source_col, "label").agg(
        count("*").alias("n"),
        percentile_approx(score, grid, 2 * num_quantiles).alias("quantiles"),
    )
    is_positive = col("label") == 1
    score_window = Window.partitionBy(source_col).orderBy(desc("score"))
    tie_window = score_window.rangeBetween(Window.currentRow, Window.currentRow)
    concordant_pairs = (
        F.sum("label").over(score_window) - F.sum("label").over(tie_window) / 2
    )
    mean_concordant_pairs = avg(when(~is_positive, col("wins")))
    return (
        class_quantiles.withColumn("score", explode("quantiles"))
        .withColumn("wins", concordant_pairs)
        .groupBy(source_col)
        .agg(
            F.max(when(is_positive, col("n")).otherwise(0)).alias("n_positive"),
            F.max(when(~is_positive, col("n")).otherwise(0)).alias("n_negative"),
            when(bool_or(is_positive), mean_concordant_pairs / num_quantiles).alias(
                "auc"
            ),
        )
    )


def decile_gains(
    scored: DataFrame, source_col: str, score: str, id_col: str
) -> DataFrame:
    """Compute calibration and cumulative gains per score decile, highest risk first."""
    # Materialize because a sort evaluates its input twice: once to sample it, once to shuffle it.
    scores = materialize(scored.select(source_col, score, id_col, "label"), "scores")
    ranked = sort_into_slices(
        scores, [source_col], [desc(score), id_col]
    ).running_totals(rows=lit(1))
    decile = (
        expr("10 * (rows_so_far - 1) div rows_total + 1").cast("int").alias("decile")
    )
    deciles = ranked.groupBy(source_col, decile).agg(
        count("*").alias("n_rows"),
        F.sum("label").alias("n_positive"),
        avg(score).alias("mean_risk"),
    )
    source_window = Window.partitionBy(source_col)
    cumulative_positives = F.sum("n_positive").over(source_window.orderBy("decile"))
    return deciles.withColumns(
        {
            "readmit_rate": col("n_positive") / col("n_rows"),
            "captured_share": try_divide(
                cumulative_positives, F.sum("n_positive").over(source_window)
            ),
        }
    )
