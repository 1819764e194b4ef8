"""Test that tree training scales to more rows and features by adding tasks while keeping task size bounded."""

from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from soletra.modeling import queries
from soletra.modeling.classifiers import CANDIDATE_SETTINGS
from soletra.modeling.split import SPLIT_SCHEMA
from soletra.modeling.training_set import build_full_training_set
from soletra.schema import PANEL_SCHEMA
from soletra.session import overridden, small_frame
from soletra.sources import dataset

TASK_ROWS = 100


@pytest.fixture
def row_count(spark):
    """Yield a row count that would give each task 3 * TASK_ROWS if split over a quarter of the cores."""
    with overridden(spark, {"spark.soletra.fitTaskRows": str(TASK_ROWS)}):
        yield 3 * TASK_ROWS * -(-spark.sparkContext.defaultParallelism // 4)


@pytest.fixture
def panel_dir(spark, folder, row_count):
    """Write a synthetic panel in which municipalities with high participation reach their target."""
    rows = [
        {
            "row_no": i,
            "municipality_id": f"{i:07}",
            "year": 2023 if i < row_count else 2024,
            "state_code": "SP",
            "literacy_rate": float(i % 100),
            "municipality_target_literacy_2024": 70.0,
            "municipality_target_participation_rate": i % 100 + i / 1e6,
        }
        for i in range(row_count + 100)
    ]
    small_frame(spark, rows, PANEL_SCHEMA).write.parquet(
        dataset.path(folder, "literacy_panel")
    )
    return folder


@pytest.fixture
def wide_panel_dir(spark, folder):
    """Like `panel_dir`, but each training row has a unique synthetic state name, encoded as a separate feature."""
    rows = [
        {
            "row_no": i,
            "municipality_id": f"{i:07}",
            "year": 2023,
            "state_code": "SP",
            "state_name": f"spelling {i}",
            "literacy_rate": float(i % 100),
            "municipality_target_literacy_2024": 70.0,
            "municipality_target_participation_rate": i % 100 + i / 1e6,
        }
        for i in range(1000)
    ]
    small_frame(spark, rows, PANEL_SCHEMA).write.parquet(
        dataset.path(folder, "literacy_panel")
    )
    with overridden(spark, {"spark.soletra.fitTaskRows": str(TASK_ROWS)}):
        yield folder


@pytest.fixture
def largest_tasks(monkeypatch):
    """Record the largest partition's row count for each fit. Tree size does not affect it, so use small trees."""
    max_partition_sizes = []
    original_fit = RandomForestRegressor.fit

    def record_size_and_fit(estimator, df):
        max_partition_sizes.append(
            df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
        return original_fit(estimator, df)

    for estimator_cls in (DecisionTreeRegressor, RandomForestRegressor, GBTClassifier):
        monkeypatch.setattr(estimator_cls, "fit", record_size_and_fit)
    for family in ("tree", "forest", "boosted"):
        params = CANDIDATE_SETTINGS[family]
        monkeypatch.setitem(
            CANDIDATE_SETTINGS,
            family,
            replace(params, trees=params.trees and 2, max_depth=2),
        )
    return max_partition_sizes


def test_forest_classifier_limits_rows_per_task(
    spark, panel_dir, row_count, largest_tasks
):
    assert queries.forest_classifier(spark, panel_dir).count() == row_count + 100
    assert len(largest_tasks) == 1 and max(largest_tasks) < 1.5 * TASK_ROWS


def test_sample_weight_sum_is_order_independent(spark, row_count):
    split_df = small_frame(
        spark,
        [{"row_no": i, "label": int(i % 7 == 0)} for i in range(row_count)],
        SPLIT_SCHEMA,
    )
    weights_pdf = (
        build_full_training_set(split_df)
        .vectors(merge_copies=False)
        .select("label", "weight")
        .toPandas()
    )
    totals = {
        np.cumsum(np.random.default_rng(seed).permutation(weights_pdf["weight"]))[-1]
        for seed in range(10)
    }
    assert totals == {float(sum(map(Fraction, weights_pdf["weight"])))}
    assert list(weights_pdf.groupby("label")["weight"].sum()) == pytest.approx(
        [row_count / 2] * 2, rel=1e-9
    )


def test_forest_feature_importance_limits_rows_per_task(
    spark, panel_dir, largest_tasks
):
    (importance_row,) = queries.forest_feature_importance(spark, panel_dir).collect()
    assert tuple(importance_row) == (
        1,
        "municipality_target_participation_rate",
        pytest.approx(1),
    )
    assert len(largest_tasks) == 1 and max(largest_tasks) < 1.5 * TASK_ROWS


def test_forest_with_many_features_uses_fewer_rows_per_task(
    spark, wide_panel_dir, largest_tasks
):
    assert queries.forest_feature_importance(spark, wide_panel_dir).count() == 20
    assert len(largest_tasks) == 1 and max(largest_tasks) < TASK_ROWS / 2
