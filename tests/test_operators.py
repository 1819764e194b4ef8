"""Tests comparing the generic operators against brute-force results, with groups in one task or split across tasks."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from soletra.operators.correlation import (
    linear_regression_by_group,
    pairwise_correlations,
)
from soletra.operators.dedup import first_per_key
from soletra.operators.distribution import box_plots, histograms, summarize_values
from soletra.operators.joins import lookup_join, many_to_many_join
from soletra.operators.ranking import running_totals, with_row_number
from soletra.schema import DOUBLE, LONG, TEXT, table_schema
from soletra.session import overridden, small_frame
from tests.helpers import (
    MANY_SLICES_SETTINGS,
    collect_by_key,
    explain_plan,
    collect_rows,
    collect_sorted_values,
)

VALUES_SCHEMA = table_schema(id=LONG, group=TEXT, value=DOUBLE)


@pytest.fixture(params=[{}, MANY_SLICES_SETTINGS], ids=["one_slice", "many_slices"])
def sliced(spark, request):
    with overridden(spark, request.param):
        yield spark


def create_grouped_values_df(spark, groups):
    pairs = [(group, value) for group, values in groups.items() for value in values]
    random.Random(1).shuffle(pairs)
    return small_frame(
        spark,
        [{"id": i, "group": g, "value": v} for i, (g, v) in enumerate(pairs)],
        VALUES_SCHEMA,
    )


def generate_skewed_groups():
    rng = random.Random(2)
    return {
        "hot": [float(rng.randrange(40)) for _ in range(90)] + [500.0, -300.0],
        "tied": [0.1] * 30,
        "single": [3.0],
        "even": [1.0, 2.0, 4.0, 10.0],
    }


def test_running_totals_match_sequential_sum(sliced):
    df = create_grouped_values_df(
        sliced, {**generate_skewed_groups(), None: [1.0] * 20}
    )
    actual = collect_rows(
        running_totals(df, ["group"], [F.desc("value"), "id"], ["value"])
    )
    assert len(actual) == df.count()
    for group in {row["group"] for row in actual}:
        rows = sorted(
            (row for row in actual if row["group"] == group),
            key=lambda row: (-row["value"], row["id"]),
        )
        expected_totals = list(itertools.accumulate(row["value"] for row in rows))
        assert [row["value_upto"] for row in rows] == pytest.approx(expected_totals)
        assert [row["value_total"] for row in rows] == pytest.approx(
            [expected_totals[-1]] * len(rows)
        )


def test_row_numbers_are_contiguous_across_partitions(sliced):
    rows = collect_rows(
        with_row_number(
            create_grouped_values_df(sliced, generate_skewed_groups()),
            "position",
            ["value", "id"],
        )
    )
    rows.sort(key=lambda row: (row["value"], row["id"]))
    assert [row["position"] for row in rows] == list(range(1, 128))


def test_summary_statistics_match_numpy(sliced):
    groups = generate_skewed_groups()
    actual = collect_by_key(
        summarize_values(
            create_grouped_values_df(sliced, {**groups, "empty": [None]}), ["group"]
        ),
        "group",
    )
    assert set(actual) == set(groups)
    for group, values in groups.items():
        quantiles = [
            actual[group][name]
            for name in ("min_value", "q1", "median", "q3", "max_value")
        ]
        assert quantiles == pytest.approx(np.quantile(values, [0, 0.25, 0.5, 0.75, 1]))
        assert actual[group]["mean"] == pytest.approx(np.mean(values))
    assert actual["hot"]["std"] == pytest.approx(np.std(groups["hot"], ddof=1))
    assert (actual["tied"]["std"], actual["single"]["std"]) == (0.0, None)


def test_box_plot_whiskers_exclude_outliers(sliced):
    groups = {
        "spread": [-50.0, 1.0, 2.0, 3.0, 4.0, 5.0, 90.0],
        "lopsided": [0.0, 0.0, 0.0, 100.0],
    }
    box_plots_df = box_plots(create_grouped_values_df(sliced, groups), ["group"])
    assert collect_sorted_values(
        box_plots_df, "group", "whisker_low", "whisker_high", "outliers"
    ) == [
        ("lopsided", 0.0, 25.0, 1),
        ("spread", 1.0, 5.0, 2),
    ]


def test_histograms_keep_empty_bins_and_expand_zero_width_range(spark):
    df = create_grouped_values_df(
        spark,
        {
            "wide": [0.0, 1.0, 8.0, None],
            "flat": [5.0, 5.0],
            "blank": [None],
            "unasked": [1.0],
        },
    )
    bins_df = histograms(df, "group", {"wide": 4, "flat": 2, "blank": 3})
    assert collect_sorted_values(
        bins_df, "group", "lower_edge", "upper_edge", "value_count"
    ) == [
        ("flat", 4.5, 5.0, 0),
        ("flat", 5.0, 5.5, 2),
        ("wide", 0.0, 2.0, 2),
        ("wide", 2.0, 4.0, 0),
        ("wide", 4.0, 6.0, 0),
        ("wide", 6.0, 8.0, 1),
    ]


def test_first_per_key_keeps_entire_row_and_groups_null_keys(spark):
    rows = [{"id": 2, "value": 1.0}, {"id": 1}, {"id": 3, "group": "a", "value": 2.0}]
    deduped_df = first_per_key(
        small_frame(spark, rows, VALUES_SCHEMA),
        ["group"],
        ["id"],
        F.expr("count(*) AS copies"),
    )
    assert collect_sorted_values(deduped_df, "group", "id", "value", "copies") == [
        (None, 1, None, 2),
        ("a", 3, 2.0, 1),
    ]


def test_many_to_many_join_matches_inner_join(sliced):
    left_df = create_grouped_values_df(
        sliced,
        {"hot": [1.0] * 20, "cold": [2.0], "left only": [3.0] * 9, None: [4.0] * 9},
    )
    right_df = create_grouped_values_df(
        sliced, {"hot": [5.0] * 10, "cold": [6.0], None: [7.0] * 9}
    ).selectExpr("group", "id AS other")
    joined_df = many_to_many_join(left_df, right_df, "group")
    assert collect_sorted_values(joined_df, "*") == collect_sorted_values(
        left_df.join(right_df, "group"), "*"
    )


def test_lookup_join_to_aggregate_splits_skewed_partition(spark):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id) AS key", "sha(string(id)) AS text"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with overridden(spark, skew_join_conf):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        assert sum(row["count"] for row in joined_df.collect()) == 10_000**2 + 20_000
        assert "skew=true" in explain_plan(joined_df)


def test_correlation_is_null_for_constant_column(spark):
    df = create_grouped_values_df(spark, {"tied": [0.1] * 30}).repartition(7)
    assert collect_sorted_values(
        linear_regression_by_group(df, [], "value", "id"),
        "correlation",
        "slope",
        "intercept",
    ) == [(None,) * 3]
    (constant_y_fit,) = collect_rows(linear_regression_by_group(df, [], "id", "value"))
    assert constant_y_fit == {
        "pair_count": 30,
        "correlation": None,
        "slope": 0.0,
        "intercept": pytest.approx(0.1),
    }


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [
        {"a": 1.0, "b": 2.0},
        {"a": 2.0, "b": 1.0, "c": 1.0},
        {"a": 4.0, "b": 9.0},
        {"c": 5.0},
    ]
    df = small_frame(spark, rows, table_schema(a=DOUBLE, b=DOUBLE, c=DOUBLE))
    corr_matrix = collect_by_key(
        pairwise_correlations(df, ["a", "b", "c"]), "column_a", "column_b"
    )
    assert (
        len(corr_matrix)
        == pairwise_correlations(df.limit(0), ["a", "b", "c"]).count()
        == 9
    )
    assert corr_matrix["b", "a"]["correlation"] == pytest.approx(
        np.corrcoef([1, 2, 4], [2, 1, 9])[0, 1]
    )
    assert (
        corr_matrix["a", "c"]["pair_count"],
        corr_matrix["a", "c"]["correlation"],
    ) == (1, None)
    assert corr_matrix["c", "c"]["correlation"] == 1
