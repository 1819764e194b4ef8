"""Tests for the public modeling and sketch queries: output columns, keys and fitted models."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from soletra.modeling import queries
from soletra.modeling.classifiers import CANDIDATE_SETTINGS
from soletra.sources import dataset
from tests.helpers import collect_sorted_values


@pytest.mark.parametrize("family", ["logistic", "tree", "forest", "boosted"])
def test_holdout_rows_do_not_leak_into_training(
    spark, data_dir, folder, monkeypatch, family
):
    if CANDIDATE_SETTINGS[family].trees:
        monkeypatch.setitem(
            CANDIDATE_SETTINGS,
            family,
            replace(CANDIDATE_SETTINGS[family], trees=3, max_depth=3),
        )
    overrides = {
        "literacy_rate": "0D",
        "municipality_target_participation_rate": "1e6",
        "state_name": "'Elsewhere'",
    }
    override_exprs = {
        column: F.expr(f"IF(year = 2024, {value}, {column})")
        for column, value in overrides.items()
    }
    dataset.panel(spark, data_dir).withColumns(override_exprs).write.parquet(
        dataset.path(folder, "literacy_panel")
    )
    query = getattr(queries, f"{family}_classifier")
    baseline_df, modified_df = (
        query(spark, source).filter("split = 'train'") for source in (data_dir, folder)
    )
    assert dict(
        collect_sorted_values(modified_df, "row_no", "probability")
    ) == pytest.approx(
        dict(collect_sorted_values(baseline_df, "row_no", "probability"))
    )
