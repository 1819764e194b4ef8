"""Tests for the data quality checks, report and quality gate."""

import json

import pytest
from soletra.quality import queries
from soletra.quality.checks import UniqueKey, standard_checks
from tests.helpers import make_panel, collect_sorted_values

VALID_ROWS = [{"literacy_rate": 0.0}, {"literacy_rate": 100.0, "year": 2023}]


@pytest.fixture(scope="module")
def checks(spark):
    return standard_checks(
        spark.sql(
            "SELECT explode(array('1100015', '1100015', NULL)) AS municipality_id"
        )
    )


def test_unique_key_treats_null_keys_as_duplicates(spark):
    panel_df = make_panel(spark, {"year": None}, {"year": None}, {})
    assert collect_sorted_values(UniqueKey().failing_rows(panel_df), "row_no") == [
        (1,),
        (2,),
    ]
