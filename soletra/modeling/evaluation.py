"""Holdout evaluation, error analysis and batch scoring with a saved classifier."""

from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soletra.modeling.classifiers import load_model, score
from soletra.modeling.split import select_model_features
from soletra.operators import classification
from soletra.operators.distribution import histograms
from soletra.schema import DOUBLE, KEY, LONG, TEXT, table_schema
from soletra.session import run_concurrently, small_frame
from soletra.sources.parquet import read_with_schema
from soletra.sources.sinks import write_partitioned, write_summary, write_table
from soletra.storage import checkpointed

ERROR_BINS = 20
_PREDICTOR_METRICS_SCHEMA = table_schema(
    predictor=TEXT,
    **dict.fromkeys(classification.CONFUSION_CELLS, LONG),
    roc_auc=DOUBLE,
)


def evaluate_holdout(test_df: DataFrame, model_dir: str, report_dir: str) -> DataFrame:
    """Score the test set once with the saved model, without refitting, and compare it with constant baselines.

    Writes the predictions, ROC curve and per-class report to `report_dir`.
    """
    spark = test_df.sparkSession
    path = f"{report_dir}/test_predictions"
    scored_df = score(load_model(spark, model_dir), test_df)
    write_table(scored_df, path)
    predictions_df = read_with_schema(spark, path, scored_df.schema)

    outcomes_df = predictions_df.selectExpr(
        "probability AS score", "label AS positives", "1 - label AS negatives"
    )
    confusion_df = classification.confusion_counts(predictions_df)
    actions = (
        confusion_df.first,
        lambda: classification.roc_area(outcomes_df).first().roc_auc,
        lambda: write_table(
            classification.roc_curve(outcomes_df), f"{report_dir}/roc_points"
        ),
        lambda: write_summary(
            classification.class_report(confusion_df),
            f"{report_dir}/class_report",
            ["line"],
        ),
    )
    counts, roc_auc, *_ = run_concurrently(spark, call, actions)

    baselines = classification.constant_guesses(
        counts.tp + counts.fn, counts.tn + counts.fp
    )
    metrics_df = small_frame(
        spark,
        [{"predictor": "model", "roc_auc": roc_auc, **counts.asDict()}, *baselines],
        _PREDICTOR_METRICS_SCHEMA,
    )
    return classification.with_scores(metrics_df).selectExpr(
        "predictor",
        "tn + fp + fn + tp AS test_rows",
        "tp + fn AS positives",
        *classification.CONFUSION_CELLS,
        *("accuracy", "balanced_accuracy", "precision", "recall", "f1", "roc_auc"),
    )


def summarize_errors_by(predictions_df: DataFrame, column: str) -> DataFrame:
    """Return counts and the actual positive, predicted positive and error rates per non-null value of `column`."""
    return classification.confusion_counts(
        predictions_df.filter(F.col(column).isNotNull()), [column]
    ).selectExpr(
        column,
        "tn + fp + fn + tp AS row_count",
        "tp + fn AS positives",
        "fp AS false_positives",
        "fn AS false_negatives",
        "bround((tp + fn) / row_count, 3) AS true_share",
        "bround((tp + fp) / row_count, 3) AS predicted_share",
        "bround((fp + fn) / row_count, 3) AS error_share",
    )


def compute_error_histogram(predictions_df: DataFrame) -> DataFrame:
    """Compute histograms of predicted probability for false positives and false negatives."""
    error_kind_expr = "CASE prediction - label WHEN 1 THEN 'false_positive' WHEN -1 THEN 'false_negative' END AS error_kind"
    errors_df = checkpointed(
        predictions_df.selectExpr(error_kind_expr, "probability AS value")
    )
    bins = {"false_positive": ERROR_BINS, "false_negative": ERROR_BINS}
    return histograms(errors_df, "error_kind", bins).withColumnRenamed(
        "value_count", "row_count"
    )


def score_panel(panel_df: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Score all panel rows, labelled or not, with the saved model and write the scores partitioned by year."""
    spark = panel_df.sparkSession
    path = f"{output_dir}/scores"
    scored_df = score(
        load_model(spark, model_dir), select_model_features(panel_df, "row_no", *KEY)
    )
    output_df = scored_df.select("row_no", *KEY, "probability", "prediction")
    write_partitioned(output_df, path, ["year"])
    return read_with_schema(spark, path, output_df.schema)
