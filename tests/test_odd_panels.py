"""Tests for panel queries on synthetic tables: skewed (one municipality has a third of the rows) and empty."""

import random

import pytest

from soletra.analysis import queries as analysis
from soletra.modeling import queries as modeling
from soletra.plans import queries as plans
from soletra.schema import MEASURES, PANEL_SCHEMA, TARGET_BAND
from soletra.sources import dataset
from tests.helpers import NAN, make_panel_rows, write_parquet


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    rng = random.Random(4)
    folder = str(tmp_path_factory.mktemp("skewed"))

    def sample_measure():
        return rng.choices(
            [rng.randrange(-10, 440) / 4, 100.0, 0.0, -0.0, NAN, None],
            [30, 6, 1, 1, 1, 1],
        )[0]

    rows = [
        {
            "municipality_id": "hot" if i % 3 == 0 else str(rng.randrange(40)),
            "year": rng.choice([2023, 2023, 2024, 2024, 2025, 2026, 2031]),
            "state_code": rng.choice(["RO", "RO", "BA", "XX"]),
            "state_name": rng.choice(["Bahia", "bahia", "", None]),
            "region": rng.choice(["Sul", "Norte", "SUL", None]),
            TARGET_BAND: rng.choice(["10", "2", None]),
            **{
                name: sample_measure()
                for name in MEASURES
                if name != "national_target_base_rate"
            },
        }
        for i in range(240)
    ]
    write_parquet(
        dataset.path(folder, "literacy_panel"), make_panel_rows(*rows), PANEL_SCHEMA
    )
    return folder


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (analysis.describe_numeric, 40),
        (analysis.column_cardinality, 47),
        (analysis.level_coverage, 2),
        (analysis.level_rate_correlation, 9),
        (analysis.rate_leakage_screen, 38),
        (analysis.target_trajectory, 21),
        (analysis.numeric_histograms, 0),
        (analysis.null_profile, 0),
        (analysis.category_counts, 0),
        (analysis.rate_stats_by_group, 0),
        (analysis.support_priority_queue, 0),
        (modeling.split_class_balance, 4),
        (modeling.label_by_median, 0),
        (plans.municipality_top_bottom, 0),
    ],
)
def test_empty_panel_returns_only_fixed_report_rows(spark, folder, query, rows):
    write_parquet(dataset.path(folder, "literacy_panel"), [], PANEL_SCHEMA)
    assert len(query(spark, folder).collect()) == rows
