"""Tests comparing the logistic regression model and its reports against an exact reference solution."""

from pathlib import Path

import numpy as np
import pytest

from soletra.errors import MissingInputError
from soletra.modeling import classifiers, evaluation, interpretation, queries, split
from soletra.modeling.classifiers import SELECTED_SETTING
from soletra.modeling.training_set import build_full_training_set
from soletra.sources import dataset
from tests import exact_models
from tests.helpers import collect_by_key, collect_rows, collect_sorted_values


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    return split.temporal_split(dataset.panel(spark, data_dir))


@pytest.fixture(scope="module")
def train(rows):
    return split.train_rows(rows).toPandas().set_index("row_no")


@pytest.fixture(scope="module")
def holdout(rows, train):
    test_pdf = split.holdout_rows(rows).toPandas().set_index("row_no")
    probabilities = exact_models.predict_probabilities(
        train, test_pdf, SELECTED_SETTING.c_value
    )
    return test_pdf.assign(
        probability=probabilities, prediction=(probabilities > 0.5).astype(int)
    )


@pytest.fixture(scope="module")
def model(rows):
    return classifiers.fit(
        build_full_training_set(split.train_rows(rows)), SELECTED_SETTING
    )


@pytest.fixture(scope="module")
def model_folder(model, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model"))
    classifiers.save_model(model, folder)
    return folder


def test_train_and_test_probabilities_match_reference(spark, data_dir, rows, train):
    actual = (
        queries.logistic_classifier(spark, data_dir)
        .toPandas()
        .set_index("row_no")["probability"]
    )
    expected = exact_models.predict_probabilities(
        train, rows.toPandas().set_index("row_no"), 1.0
    )
    assert actual.to_dict() == pytest.approx(expected.to_dict(), abs=1e-3)


def test_top_coefficients_match_reference(spark, model, train):
    _, expected = exact_models.fit_exact_logistic(train, SELECTED_SETTING.c_value)
    actual = collect_rows(interpretation.get_top_coefficients(spark, model))
    assert [abs(row["weight"]) for row in actual] == pytest.approx(
        list(expected.abs().nlargest(20)), abs=2e-3
    )
    for row in actual:
        assert row["weight"] == pytest.approx(expected[row["feature"]], abs=2e-3)
        assert row["pulls"] == ("reached" if row["weight"] > 0 else "missed")


def test_feature_contributions_sum_to_log_odds(model, rows, train, holdout):
    actual = interpretation.compute_linear_contributions(
        model, split.holdout_rows(rows)
    ).toPandas()
    _, coefficients = exact_models.fit_exact_logistic(train, SELECTED_SETTING.c_value)
    features = exact_models.build_design_matrix(train, holdout)
    expected = (
        ((features - features.mean()) * coefficients)
        .T.groupby(lambda name: name.partition("=")[0])
        .sum()
        .T
    )
    contributions = actual.pivot(
        index="row_no", columns="feature", values="contribution"
    )
    assert np.allclose(
        contributions.loc[expected.index, expected.columns], expected, atol=0.01
    )
    per_row = actual.groupby("row_no").first()
    assert np.allclose(
        per_row["base_value"] + contributions.sum(axis=1), per_row["log_odds"]
    )


def test_holdout_evaluation(spark, rows, holdout, model_folder, folder):
    report = collect_by_key(
        evaluation.evaluate_holdout(split.holdout_rows(rows), model_folder, folder),
        "predictor",
    )
    saved_pdf = (
        spark.read.parquet(f"{folder}/test_predictions").toPandas().set_index("row_no")
    )
    assert saved_pdf["probability"].to_dict() == pytest.approx(
        holdout["probability"].to_dict(), abs=1e-3
    )
    assert report["model"]["f1"] == pytest.approx(
        exact_models.f1_score(saved_pdf["label"], saved_pdf["prediction"])
    )
    expected_auc = exact_models.area_under_curve(
        saved_pdf["label"], saved_pdf["probability"]
    )
    assert report["model"]["roc_auc"] == pytest.approx(expected_auc)
    assert (
        report["always_1"]["tp"] == report["always_0"]["fn"] == holdout["label"].sum()
    )
    assert (report["always_1"]["balanced_accuracy"], report["always_1"]["roc_auc"]) == (
        0.5,
        None,
    )
    assert (
        spark.read.parquet(f"{folder}/roc_points").count()
        == saved_pdf["probability"].nunique()
    )
    assert (
        collect_by_key(spark.read.parquet(f"{folder}/class_report"), "line")["class_1"][
            "f1"
        ]
        == report["model"]["f1"]
    )


def test_evaluation_requires_saved_model(rows, folder):
    with pytest.raises(MissingInputError):
        evaluation.evaluate_holdout(rows, folder, folder)
    assert not list(Path(folder).iterdir())


def test_error_analysis(model, rows):
    scored_df = classifiers.score(model, split.holdout_rows(rows))
    scored_pdf = scored_df.toPandas().assign(
        wrong=lambda pdf: pdf["label"] != pdf["prediction"]
    )
    error_rates = dict(
        collect_sorted_values(
            evaluation.summarize_errors_by(scored_df, "region"), "region", "error_share"
        )
    )
    assert error_rates == pytest.approx(
        scored_pdf.groupby("region")["wrong"].mean().to_dict(), abs=5.01e-4
    )
    bins = collect_by_key(
        evaluation.compute_error_histogram(scored_df), "error_kind", "bin_no"
    )
    for error_kind, label in (("false_positive", 0), ("false_negative", 1)):
        counts, edges = np.histogram(
            scored_pdf.query(f"wrong and label == {label}")["probability"], 20
        )
        assert [bins[error_kind, bin_no]["row_count"] for bin_no in range(20)] == list(
            counts
        )
        assert [
            bins[error_kind, bin_no]["upper_edge"] for bin_no in range(20)
        ] == pytest.approx(edges[1:])


def test_score_panel_scores_all_rows_idempotently(
    spark, data_dir, train, model_folder, folder
):
    panel_df = dataset.panel(spark, data_dir)
    for _ in range(2):
        scores_df = evaluation.score_panel(panel_df, model_folder, folder)
    features = (
        split.select_model_features(panel_df, "row_no").toPandas().set_index("row_no")
    )
    actual = {
        row_no: row["probability"]
        for row_no, row in collect_by_key(scores_df, "row_no").items()
    }
    assert actual == pytest.approx(
        exact_models.predict_probabilities(
            train, features, SELECTED_SETTING.c_value
        ).to_dict(),
        abs=1e-3,
    )
