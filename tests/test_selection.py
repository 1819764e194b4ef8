"""Tests for tree models, cross-validation and model selection, mostly on synthetic, linearly inseparable data."""

import random
from dataclasses import replace

import numpy as np
import pytest

from soletra.errors import TrainingError
from soletra.modeling import classifiers, folds, interpretation, preparation, queries
from soletra.modeling.classifiers import CANDIDATE_SETTINGS, Setting
from soletra.modeling.split import SPLIT_SCHEMA
from soletra.modeling.training_set import (
    FIT_TASKS_SETTING,
    repartition_for_fit,
    build_full_training_set,
)
from soletra.session import overridden, small_frame
from tests import exact_models
from tests.helpers import collect_rows, collect_sorted_values

PARTICIPATION_COLUMN = "municipality_target_participation_rate"
SMALL_ENSEMBLES = {
    "forest": Setting("forest", trees=10, max_depth=5, min_leaf_rows=1),
    "boosted": Setting("boosted", trees=4, max_depth=2, learning_rate=0.1),
}


def create_banded_df(spark, num_rows, seed):
    """Generate rows labeled 1 when participation is in [80, 88), with some label noise and missing values."""
    rng, rows = random.Random(seed), []
    for i in range(num_rows):
        participation = rng.randrange(70, 100)
        rows.append(
            {
                "row_no": i,
                "municipality_id": str(i // 2),
                "label": int((80 <= participation < 88) != (rng.random() < 0.03)),
                "region": rng.choice(["Sul", "Norte", None]),
                PARTICIPATION_COLUMN: (
                    None if rng.random() < 0.02 else float(participation)
                ),
            }
        )
    return small_frame(spark, rows, SPLIT_SCHEMA)


@pytest.fixture(scope="module")
def train(spark):
    return create_banded_df(spark, 300, seed=1)


@pytest.fixture(scope="module")
def data(train):
    return build_full_training_set(train)


def predict_probabilities(model, df):
    return [
        prob
        for _, prob in collect_sorted_values(
            classifiers.score(model, df), "row_no", "probability"
        )
    ]


@pytest.mark.parametrize(
    "setting",
    [CANDIDATE_SETTINGS["tree"], *SMALL_ENSEMBLES.values()],
    ids=lambda setting: setting.family,
)
def test_tree_models_generalize_and_round_trip_through_save_and_load(
    spark, data, setting, folder
):
    model = classifiers.fit(data, setting)
    test_df = create_banded_df(spark, 200, seed=2)
    scored_pdf = classifiers.score(model, test_df).toPandas()
    assert (
        exact_models.area_under_curve(scored_pdf["label"], scored_pdf["probability"])
        > 0.85
    )
    classifiers.save_model(model, folder)
    assert predict_probabilities(
        classifiers.load_model(spark, folder), test_df
    ) == pytest.approx(predict_probabilities(model, test_df))
    importances = collect_rows(interpretation.get_top_importances(spark, model))
    assert importances[0]["feature"] == PARTICIPATION_COLUMN
    assert sum(row["importance"] for row in importances) == pytest.approx(1)


@pytest.mark.parametrize(
    "query", [queries.forest_classifier, queries.boosted_classifier]
)
def test_full_size_ensembles_outperform_random_baseline_on_holdout(
    spark, data_dir, query
):
    splits = query(spark, data_dir).toPandas().groupby("split")
    auc_by_split = {
        split: exact_models.area_under_curve(pdf["label"], pdf["probability"])
        for split, pdf in splits
    }
    assert auc_by_split["train"] > 0.65 and auc_by_split["test"] > 0.6


def test_random_forest_is_independent_of_input_partitioning(train, data):
    repartitioned = build_full_training_set(train.orderBy("region").repartition(5))
    model_a, model_b = (
        classifiers.fit(dataset, SMALL_ENSEMBLES["forest"])
        for dataset in (data, repartitioned)
    )
    assert predict_probabilities(model_a, train) == pytest.approx(
        predict_probabilities(model_b, train)
    )


def test_truncated_boosted_model_matches_fit_with_fewer_trees(train, data):
    small_setting = replace(SMALL_ENSEMBLES["boosted"], trees=2)
    truncated_model, _ = classifiers.fit_variants(
        data, [small_setting, SMALL_ENSEMBLES["boosted"]]
    )
    assert predict_probabilities(truncated_model, train) == pytest.approx(
        predict_probabilities(classifiers.fit(data, small_setting), train)
    )


@pytest.mark.parametrize(
    ("setting", "error"),
    [(CANDIDATE_SETTINGS["tree"], 1e-9), (Setting("forest", trees=20), 0.05)],
)
def test_leaves_with_same_majority_class_keep_distinct_probabilities(
    spark, setting, error
):
    probs = [0.1, 0.4, 0.6, 0.9]
    rows = [
        {
            "row_no": i,
            "label": int(i // 4 < 100 * probs[i % 4]),
            PARTICIPATION_COLUMN: i % 4,
        }
        for i in range(400)
    ]
    df = small_frame(spark, rows, SPLIT_SCHEMA)
    assert predict_probabilities(
        classifiers.fit(build_full_training_set(df), setting), df
    )[:4] == pytest.approx(probs, abs=error)


def test_one_bin_per_value_produces_pure_leaves(spark):
    labels = random.Random(0).choices([0, 1], k=200)
    df = small_frame(
        spark,
        [
            {"row_no": i, "label": labels[i], PARTICIPATION_COLUMN: i}
            for i in range(200)
        ],
        SPLIT_SCHEMA,
    )
    coarse_model, fine_model = (
        classifiers.fit(build_full_training_set(df), Setting("tree", split_bins=n))
        for n in (None, 200)
    )
    assert (
        predict_probabilities(coarse_model, df)
        != pytest.approx(labels)
        == predict_probabilities(fine_model, df)
    )


def test_training_partition_count_is_configurable(spark, train):
    with overridden(spark, {FIT_TASKS_SETTING: "5"}):
        assert (
            repartition_for_fit(train, ["row_no"])
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            == 5
        )


def test_fits_high_cardinality_feature_and_enforces_max_categories(spark, monkeypatch):
    rows = [
        {"row_no": i, "label": i % 2, "state_name": f"spelling {i % 6000}"}
        for i in range(12_000)
    ]
    df = small_frame(spark, rows, SPLIT_SCHEMA).repartition(4)
    probs = np.array(
        predict_probabilities(
            classifiers.fit(
                build_full_training_set(df), CANDIDATE_SETTINGS["logistic"]
            ),
            df,
        )
    )
    # At the optimum, a category's coefficient equals the summed residuals of its two rows.
    assert np.log(probs / (1 - probs)) == pytest.approx(
        2 * (np.arange(12_000) % 2 - probs), abs=1e-4
    )
    monkeypatch.setattr(preparation, "MAX_CATEGORIES", 5000)
    with pytest.raises(TrainingError, match="different values"):
        build_full_training_set(df)


def test_single_class_training_fails_for_logistic_and_boosted_but_not_tree(train):
    training_set = build_full_training_set(train.where("label = 0"))
    for family in ("logistic", "boosted"):
        with pytest.raises(TrainingError, match="both labels"):
            classifiers.fit(training_set, CANDIDATE_SETTINGS[family])
    assert set(
        predict_probabilities(
            classifiers.fit(training_set, CANDIDATE_SETTINGS["tree"]), train
        )
    ) == {0}


def test_predicts_equal_class_probabilities_without_usable_features(spark):
    df = small_frame(
        spark, [{"row_no": i, "label": int(i == 0)} for i in range(4)], SPLIT_SCHEMA
    )
    assert (
        predict_probabilities(
            classifiers.fit(
                build_full_training_set(df), CANDIDATE_SETTINGS["logistic"]
            ),
            df,
        )
        == [0.5] * 4
    )
