"""Named modelling queries over a dataset directory. All train on 2023 and, where applicable, test on 2024."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from soletra import storage
from soletra.modeling import (
    classifiers,
    clusters,
    evaluation,
    features,
    folds,
    forecast,
    interpretation,
    labels,
    split,
    target_chance,
)
from soletra.modeling.classifiers import CANDIDATE_SETTINGS, SELECTED_SETTING, Setting
from soletra.modeling.training_set import build_full_training_set
from soletra.modeling.workflow import run_raw_to_model
from soletra.operators.reshape import union_all
from soletra.plans.cleaning import clean_tables
from soletra.schema import KEY
from soletra.session import run_concurrently
from soletra.sources import dataset
from soletra.sources.panel import read_panel
from soletra.sources.stamps import fingerprint


def _load_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.temporal_split(dataset.panel(spark, data_dir))


def _load_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.train_rows(_load_split(spark, data_dir))


def _fit_model(rows: DataFrame, setting: Setting = SELECTED_SETTING) -> PipelineModel:
    return classifiers.fit(build_full_training_set(split.train_rows(rows)), setting)


def _save_model(spark: SparkSession, model: PipelineModel) -> str:
    model_dir = storage.scratch_folder(spark, "model")
    classifiers.save_model(model, model_dir)
    return model_dir


def _fit_and_score(spark: SparkSession, data_dir: str, model_family: str) -> DataFrame:
    split_df = _load_split(spark, data_dir)
    model = _fit_model(split_df, CANDIDATE_SETTINGS[model_family])
    _save_model(spark, model)
    return classifiers.score(model, split_df).select(
        "row_no", "split", "label", "probability", "prediction"
    )


def _holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    split_df = _load_split(spark, data_dir)
    return classifiers.score(_fit_model(split_df), split.holdout_rows(split_df))


def label_by_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row by whether its literacy rate is at or above the overall median."""
    labelled_df = labels.label_by_threshold(dataset.panel(spark, data_dir))
    return labelled_df.select("row_no", *KEY, "literacy_rate", "threshold", "label")


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the derived features for each row."""
    return features.derive_features(dataset.panel(spark, data_dir), keep=["row_no"])


def unusable_train_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each column is usable as a feature, with the reason if it is not."""
    train_df = dataset.panel(spark, data_dir).filter(
        f"year = {split.DEFAULT_BACKTEST.train_year}"
    )
    return features.screen_feature_columns(labels.label_by_target(train_df))


def training_split_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled train/test split with its six features, then read it back."""
    split_dir = storage.scratch_folder(spark, "split")
    split.prepare_split(spark, dataset.path(data_dir, "literacy_panel"), split_dir)
    return split.read_split(spark, split_dir)


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class proportions, class weights and municipality overlap for the train and test years."""
    return split.class_balance(_load_split(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, scale and encode the features of both years, and save the preprocessing fitted on the train year."""
    split_df = _load_split(spark, data_dir)
    preparation = build_full_training_set(split.train_rows(split_df)).preparation
    preparation.save(f"{storage.scratch_folder(spark, 'features')}/preparation")
    return preparation.matrix(split_df, "row_no", "split")


def group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to cross-validation folds, grouped by municipality."""
    return folds.group_folds(_load_train_rows(spark, data_dir)).select(
        "row_no", "municipality_id", "fold"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to shuffled cross-validation folds, stratified by label."""
    return folds.stratified_folds(
        _load_train_rows(spark, data_dir).select("row_no", "label")
    )


def logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a class-balanced logistic regression model, and score both years."""
    return _fit_and_score(spark, data_dir, "logistic")


def tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a class-balanced decision tree, and score both years."""
    return _fit_and_score(spark, data_dir, "tree")


def forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a class-balanced random forest, and score both years."""
    return _fit_and_score(spark, data_dir, "forest")


def boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save gradient-boosted trees, and score both years."""
    return _fit_and_score(spark, data_dir, "boosted")


def model_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the selected model, then evaluate it on the test year against constant baselines."""
    split_df = _load_split(spark, data_dir)
    model_dir = _save_model(spark, _fit_model(split_df))
    return evaluation.evaluate_holdout(
        split.holdout_rows(split_df), model_dir, model_dir
    )


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the selected model, then score every panel row."""
    panel = dataset.panel(spark, data_dir)
    model_dir = _save_model(spark, _fit_model(split.temporal_split(panel)))
    return evaluation.score_panel(panel, model_dir, model_dir)


def errors_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the selected model's test-year errors by region."""
    return evaluation.summarize_errors_by(
        _holdout_predictions(spark, data_dir), "region"
    )


def error_probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the predicted probabilities of the selected model's false positives and false negatives."""
    return evaluation.compute_error_histogram(_holdout_predictions(spark, data_dir))


def logistic_feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected model's top 20 features by coefficient magnitude."""
    return interpretation.get_top_coefficients(
        spark, _fit_model(_load_split(spark, data_dir))
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's top 20 features by importance."""
    return interpretation.get_top_importances(
        spark, _fit_model(_load_split(spark, data_dir), CANDIDATE_SETTINGS["forest"])
    )


def linear_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature contributions to each of the selected model's test-year predictions."""
    split_df = _load_split(spark, data_dir)
    return interpretation.compute_linear_contributions(
        _fit_model(split_df), split.holdout_rows(split_df)
    )


def vulnerability_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign municipalities to four clusters by literacy rate, gap to target and year-over-year change."""
    return clusters.cluster_by_vulnerability(dataset.panel(spark, data_dir)).drop(
        "region"
    )


def clusters_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each region's municipalities in each vulnerability cluster."""
    return clusters.summarize_clusters_by_region(
        clusters.cluster_by_vulnerability(dataset.panel(spark, data_dir))
    )


def next_year_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each municipality's literacy rate one year past the latest year in the data."""
    return forecast.forecast_next_year(dataset.panel(spark, data_dir))


def next_year_target_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and save a model, then predict each municipality's probability of meeting next year's target."""
    return target_chance.predict_target_probabilities(
        dataset.panel(spark, data_dir), storage.scratch_folder(spark, "target-chance")
    )
