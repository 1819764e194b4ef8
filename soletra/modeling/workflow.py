"""End-to-end pipeline from Bronze tables to test-year predictions, resumable after any persisted step."""

from pyspark.sql import DataFrame, SparkSession

from soletra.modeling import classifiers, split
from soletra.modeling.classifiers import SELECTED_SETTING, Setting
from soletra.modeling.split import DEFAULT_BACKTEST, Backtest
from soletra.modeling.training_set import build_full_training_set
from soletra.plans import export, silver
from soletra.plans.cleaning import CleanTables
from soletra.schema import DOUBLE, INT, TEXT, table_schema
from soletra.sources.panel import EXPORT_TABLE, SILVER_TABLE
from soletra.sources.parquet import read_with_schema
from soletra.sources.sinks import write_table
from soletra.sources.stamps import produce_if_stale

PREDICTIONS_SCHEMA = table_schema(
    municipality_id=TEXT, state_code=TEXT, label=INT, probability=DOUBLE, prediction=INT
)


def run_raw_to_model(
    spark: SparkSession,
    tables: CleanTables,
    events: DataFrame | None,
    input_version: str,
    output_dir: str,
    backtest: Backtest = DEFAULT_BACKTEST,
    setting: Setting = SELECTED_SETTING,
) -> DataFrame:
    """Write Silver, its export, the split, the model and its predictions to `output_dir`, and return the predictions.

    `input_version` identifies the raw inputs, e.g. via `stamps.fingerprint`. A step runs only if its output is
    incomplete or its upstream step has changed. A failed quality gate stops the run before training.
    """
    silver_path = f"{output_dir}/{SILVER_TABLE}"
    export_path = f"{output_dir}/{EXPORT_TABLE}"
    predictions_path = f"{output_dir}/predictions"

    def build_silver_layer() -> dict:
        return silver.build_silver(
            tables, events, output_dir, f"{output_dir}/reports"
        ).row_counts

    def train_model() -> None:
        training_set = build_full_training_set(
            split.train_rows(split.read_split(spark, output_dir))
        )
        classifiers.save_model(classifiers.fit(training_set, setting), output_dir)

    def write_predictions() -> None:
        test_df = split.holdout_rows(split.read_split(spark, output_dir))
        scored_df = classifiers.score(
            classifiers.load_model(spark, output_dir), test_df
        )
        municipalities_df = silver.read_silver(spark, output_dir).filter(
            f"year = {backtest.test_year}"
        )
        predictions_df = scored_df.join(
            municipalities_df.select("municipality_id", "state_code"), "municipality_id"
        )
        write_table(predictions_df.select(*PREDICTIONS_SCHEMA.names), predictions_path)

    silver_stamp = produce_if_stale(
        spark, silver_path, input_version, build_silver_layer
    )
    produce_if_stale(
        spark,
        export_path,
        silver_stamp.version,
        lambda: export.export_translated(spark, [silver_path], output_dir),
    )
    split_stamp = split.prepare_split(spark, export_path, output_dir, backtest)
    model_stamp = produce_if_stale(
        spark, f"{output_dir}/model", f"{split_stamp.version} {setting}", train_model
    )
    produce_if_stale(spark, predictions_path, model_stamp.version, write_predictions)
    return read_with_schema(spark, predictions_path, PREDICTIONS_SCHEMA)
