"""Tests for labeling, the persisted train/test split, cross-validation folds and feature preprocessing."""

from collections import Counter

import pytest

from soletra.errors import MissingColumnsError, TrainingError
from soletra.modeling import folds, labels, queries, split
from soletra.modeling.training_set import build_full_training_set
from soletra.schema import PANEL_SCHEMA
from soletra.sources.sinks import write_table
from tests.helpers import (
    collect_by_key,
    list_data_files,
    make_panel,
    make_panel_rows,
    collect_rows,
    collect_sorted_values,
    write_parquet,
)


def make_labelled_row(year, rate=50.0, **features):
    return {
        "year": year,
        "literacy_rate": rate,
        "municipality_target_literacy_2024": 60.0,
        **features,
    }


def test_threshold_labeling_requires_percentage_and_keeps_null_rates(spark):
    panel = make_panel(spark, {"literacy_rate": 61.0}, {"literacy_rate": 62.0}, {})
    assert collect_sorted_values(
        labels.label_by_threshold(panel, 62), "row_no", "label"
    ) == [(1, 0), (2, 1), (3, 0)]
    median_labeled_df = split.temporal_split(
        panel, split.Backtest(labelling="threshold")
    )
    assert collect_sorted_values(median_labeled_df, "row_no", "label") == [
        (1, 0),
        (2, 1),
        (3, 0),
    ]
    with pytest.raises(ValueError, match="percentage"):
        labels.label_by_threshold(panel, 743)


@pytest.mark.parametrize("arguments", [{"strategy": "random"}, {"train_year": 2024}])
def test_backtest_rejects_non_temporal_split(arguments):
    with pytest.raises(ValueError):
        split.Backtest(**arguments)


def test_temporal_split_requires_target_column(spark):
    with pytest.raises(MissingColumnsError):
        split.temporal_split(make_panel(spark).drop(labels.LABEL_TARGET))


def test_persisted_split_is_reused_only_when_complete_and_up_to_date(spark, folder):
    source_path = f"{folder}/panel.parquet"
    split_path = f"{folder}/{split.TABLE_NAME}"
    rows = [
        make_labelled_row(2023, region="Sul"),
        make_labelled_row(2023, 60.0, region="Sul"),
        make_labelled_row(2023, None),
        make_labelled_row(2024),
    ]
    write_parquet(source_path, make_panel_rows(*rows), PANEL_SCHEMA)
    initial_split = split.prepare_split(spark, source_path, folder)
    assert (
        initial_split.report["rows_without_label"],
        initial_split.report["reached_share"],
    ) == (1, {"train": 0.5, "test": 0})
    assert (
        initial_split.report["unusable_features"].items()
        >= {"region": "constant", "state_name": "all_null"}.items()
    )
    initial_files = list_data_files(split_path)
    assert (
        split.prepare_split(spark, source_path, folder) == initial_split
        and list_data_files(split_path) == initial_files
    )

    write_table(spark.range(0), f"{split_path}/split=test")
    assert (
        split.prepare_split(spark, source_path, folder).version != initial_split.version
    )
    assert split.read_split(spark, folder).count() == 3

    write_parquet(source_path, make_panel_rows(*rows[:2]), PANEL_SCHEMA)
    with pytest.raises(TrainingError, match="test side"):
        split.prepare_split(spark, source_path, folder)


def test_group_folds_are_balanced_and_assign_one_fold_per_municipality(spark, data_dir):
    rows = collect_rows(queries.group_folds(spark, data_dir))
    assert len({(row["municipality_id"], row["fold"]) for row in rows}) == len(
        {row["municipality_id"] for row in rows}
    )
    fold_sizes = Counter(row["fold"] for row in rows)
    max_group_size = max(Counter(row["municipality_id"] for row in rows).values())
    assert (
        set(fold_sizes) == set(range(5))
        and max(fold_sizes.values()) - min(fold_sizes.values()) <= max_group_size
    )


def test_each_group_gets_own_fold_when_fewer_groups_than_folds(spark):
    panel = make_panel(
        spark, *({"municipality_id": municipality_id} for municipality_id in "aabc")
    )
    assert collect_sorted_values(folds.group_folds(panel), "fold") == [
        (0,),
        (0,),
        (1,),
        (2,),
    ]


def test_stratified_folds_balance_each_label_and_are_shuffled(spark, data_dir):
    rows = collect_sorted_values(
        queries.stratified_folds(spark, data_dir), "row_no", "label", "fold"
    )
    for class_label in (0, 1):
        fold_ids = [fold for _, label, fold in rows if label == class_label]
        fold_sizes = [fold_ids.count(fold) for fold in range(5)]
        assert (
            max(fold_sizes) - min(fold_sizes) <= 1
            and fold_ids != sorted(fold_ids)
            and fold_ids[5:] != fold_ids[:-5]
        )


@pytest.mark.parametrize("assign", [folds.group_folds, folds.stratified_folds])
def test_folds_are_independent_of_row_order_and_partitioning(spark, assign):
    df = spark.range(60).selectExpr(
        "id AS row_no", "string(id % 23) AS municipality_id", "id % 2 AS label"
    )
    shuffled_df = df.orderBy("municipality_id").repartition(7)
    assert collect_sorted_values(assign(df), "row_no", "fold") == collect_sorted_values(
        assign(shuffled_df), "row_no", "fold"
    )


def test_preprocessing_is_fitted_on_train_year_only(spark):
    rate_col = "municipality_target_participation_rate"
    constant_col = "state_target_participation_rate"
    common_features = {"region": "Sul", "state_name": "d'Oeste ${x}", constant_col: 0.1}
    train_rows = [
        make_labelled_row(2023, **common_features, **{rate_col: value})
        for value in (1.0, 2.0, 4.0, 10.0)
    ]
    edge_case_rows = make_labelled_row(2023, region="Sul"), make_labelled_row(
        2024, region="Norte", state_name="new", **{rate_col: 99.0, constant_col: 2.1}
    )
    split_df = split.temporal_split(make_panel(spark, *train_rows, *edge_case_rows))
    feature_matrix = collect_by_key(
        build_full_training_set(split.train_rows(split_df)).preparation.matrix(
            split_df, "row_no"
        ),
        "row_no",
        "feature",
    )

    def get_feature_values(row_no):
        return {
            feature: row["feature_value"]
            for (matrix_row_no, feature), row in feature_matrix.items()
            if matrix_row_no == row_no
        }

    stddev = 10**0.5
    assert get_feature_values(1) == pytest.approx(
        {rate_col: -3 / stddev, constant_col: 0, "state_name=d'Oeste ${x}": 1}
    )
    assert get_feature_values(5) == pytest.approx(
        {rate_col: -1 / stddev, constant_col: 0, "state_name=missing": 1}
    )
    assert get_feature_values(6) == pytest.approx(
        {rate_col: 95 / stddev, constant_col: 2}
    )
