"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re
from unittest.mock import Mock

import pytest

from soletra.analysis import queries as analysis
from soletra.modeling import queries as modeling
from soletra.operators import ranking
from soletra.plans import queries as plans
from soletra.quality import queries as quality
from soletra.schema import PANEL_SCHEMA
from soletra.sources import queries as sources
from soletra.sources.parquet import read_with_schema
from soletra.sources.sinks import filter_partitions, partitions_of, write_partitioned
from tests.helpers import make_panel, explain_plan


def get_scanned_columns(df):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", explain_plan(df))
    ]


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (sources.source_file_resolution, {"file_id", "folder", "file_name"}),
        (quality.check_value_range, {"literacy_percentage"}),
        (analysis.approx_rate_quantiles, {"year", "literacy_percentage"}),
        (
            analysis.category_counts,
            {
                "municipality_id",
                "region",
                "state_name",
                "municipality_target_literacy_level",
            },
        ),
    ],
)
def test_query_uses_single_scan_with_column_pruning(
    spark, data_dir, monkeypatch, query, columns
):
    """Checkpointing truncates lineage, so also count the scans in the plans being checkpointed."""
    checkpoint_spy = Mock(wraps=ranking.checkpointed)
    monkeypatch.setattr(ranking, "checkpointed", checkpoint_spy)
    dfs = [
        query(spark, data_dir),
        *(call.args[0] for call in checkpoint_spy.call_args_list),
    ]
    assert [scan for df in dfs for scan in get_scanned_columns(df)] == [columns]


def test_split_year_filter_is_pushed_down(spark, data_dir):
    assert "In(year, [2023,2024])" in explain_plan(
        modeling.split_class_balance(spark, data_dir)
    )


def test_merge_uses_partial_aggregation_and_single_shuffle(spark, data_dir):
    plan = explain_plan(plans.batch_stream_priority_merge(spark, data_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert "partial_min" in plan and "Window" not in plan


def test_top_bottom_query_avoids_global_sort(spark, data_dir):
    plan = explain_plan(plans.municipality_top_bottom(spark, data_dir))
    assert (
        "TakeOrderedAndProject" in plan
        and "rangepartitioning" not in plan
        and plan.count("ReadSchema") == 2
    )


def test_filter_partitions_applies_partition_pruning(spark, folder):
    panel_df = make_panel(spark, {}, {"state_code": "BA"}, {"state_code": None})
    write_partitioned(panel_df, folder)
    pruned_df = filter_partitions(
        read_with_schema(spark, folder, PANEL_SCHEMA),
        partitions_of(panel_df.filter("row_no > 1")),
    )
    assert (
        "PartitionFilters: [array_contains" in explain_plan(pruned_df)
        and pruned_df.count() == 2
    )
