"""Tests that the next-year target probability model trains only on earlier years and beats any constant baseline."""

import pytest
from pyspark.sql import functions as F

from soletra.errors import TrainingError
from soletra.modeling import classifiers, queries, target_chance
from soletra.sources import dataset
from tests import exact_models
from tests.helpers import make_panel, collect_sorted_values


@pytest.fixture(scope="module")
def chances(spark, data_dir):
    return (
        queries.next_year_target_chance(spark, data_dir)
        .toPandas()
        .set_index("municipality_id")
    )


def test_prediction_coverage_training_size_and_model_quality(spark, data_dir, chances):
    panel_pdf = dataset.panel(spark, data_dir).toPandas().sort_values("row_no")
    panel_pdf = panel_pdf.drop_duplicates(
        ["municipality_id", "year"], keep="last"
    ).dropna(subset="literacy_rate")
    for target_col, year_offset in (("target", 0), ("next_target", 1)):
        panel_pdf[target_col] = [
            row.get(f"municipality_target_literacy_{row['year'] + year_offset}")
            for row in panel_pdf.to_dict("records")
        ]
    features_pdf = panel_pdf.dropna(subset="next_target")
    outcomes_pdf = panel_pdf.dropna(subset="target")
    outcomes_pdf = outcomes_pdf.assign(
        year=outcomes_pdf["year"] - 1,
        label=(outcomes_pdf["literacy_rate"] >= outcomes_pdf["target"]) * 1,
    )
    labeled_pdf = features_pdf.merge(outcomes_pdf, on=["municipality_id", "year"])
    latest_year = features_pdf["year"].max()

    assert sorted(chances.index) == sorted(
        features_pdf[features_pdf["year"] == latest_year]["municipality_id"]
    )
    assert set(zip(chances["forecast_year"], chances["train_examples"])) == {
        (latest_year + 1, sum(labeled_pdf["year"] < latest_year))
    }
    holdout_pdf = panel_pdf[panel_pdf["year"] == latest_year + 1][
        ["municipality_id", "literacy_rate"]
    ].merge(chances, on="municipality_id")
    holdout_pdf["label"] = (
        holdout_pdf["literacy_rate"] >= holdout_pdf["next_target"]
    ) * 1
    assert (
        exact_models.area_under_curve(holdout_pdf["label"], holdout_pdf["probability"])
        > 0.8
    )
    assert (
        (holdout_pdf["label"] - holdout_pdf["probability"]) ** 2
    ).mean() < holdout_pdf["label"].var(ddof=0)


def test_forecast_year_rates_do_not_leak_and_best_model_is_saved(
    spark, data_dir, chances, folder
):
    masked_rate = F.expr(
        f"IF(year = {chances['forecast_year'].max()}, 0D, literacy_rate)"
    )
    predictions_df = target_chance.predict_target_probabilities(
        dataset.panel(spark, data_dir).withColumn("literacy_rate", masked_rate), folder
    )
    assert dict(
        collect_sorted_values(predictions_df, "municipality_id", "probability")
    ) == pytest.approx(chances["probability"].to_dict())
    scores = [
        float(row.cv_f1)
        for row in spark.read.csv(f"{folder}/model_comparison", header=True).collect()
    ]
    assert scores == sorted(scores, reverse=True) and len(scores) == len(
        target_chance.CANDIDATES
    )
    assert "last_margin" in classifiers.load_model(spark, folder).stages[0].features


def test_training_requires_both_classes(spark, folder):
    target_met_row = {
        "literacy_rate": 70,
        "municipality_target_literacy_2024": 60,
        "municipality_target_literacy_2025": 65,
    }
    for panel in (
        make_panel(spark),
        make_panel(spark, {"year": 2023, **target_met_row}, target_met_row),
    ):
        with pytest.raises(TrainingError, match="both labels"):
            target_chance.predict_target_probabilities(panel, folder)
