"""Tests for the exploratory report's contents and the error bounds of approximate aggregations."""

import numpy as np
import pytest

from soletra.analysis import feed, queries, report
from soletra.schema import EVENT_SCHEMA
from soletra.session import empty_frame
from soletra.sources import dataset
from tests.helpers import collect_rows, collect_sorted_values


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    events_pdf = (
        dataset.table(spark, data_dir, "measurement_events")
        .toPandas()
        .query("0 <= literacy_percentage <= 100")
    )
    estimates = collect_rows(queries.approx_rate_quantiles(spark, data_dir))
    assert len(estimates) == 5 * events_pdf["year"].nunique()
    for row in estimates:
        rates = events_pdf[events_pdf["year"] == row["year"]][
            "literacy_percentage"
        ].to_numpy()
        quantile = row["percent_point"] / 100
        assert row["value_count"] == len(rates) and row["estimate"] in rates
        assert np.sum(rates < row["estimate"]) <= (quantile + 0.001) * len(rates) + 1
        assert np.sum(rates <= row["estimate"]) >= (quantile - 0.001) * len(rates) - 1


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(200_000).selectExpr(
        "string(id) AS event_id",
        "IF(id % 3 = 0, ' 0', '') || (id % 50000) AS municipality_id",
        "IF(id < 9, NULL, 2026) AS year",
    )
    columns = "scope", "year", "approx_municipalities", "approx_events"
    baseline = collect_sorted_values(feed.estimate_distinct_counts(df), *columns)
    expected_counts = pytest.approx(50_000, rel=0.05), pytest.approx(200_000, rel=0.05)
    assert baseline == [
        ("all", None, *expected_counts),
        ("year", None, 9, 9),
        ("year", 2026, *expected_counts),
    ]
    assert (
        collect_sorted_values(
            feed.estimate_distinct_counts(df.union(df).repartition(3)), *columns
        )
        == baseline
    )


def test_empty_feed_returns_zero_counts(spark):
    assert collect_sorted_values(
        feed.estimate_distinct_counts(empty_frame(spark, EVENT_SCHEMA)), "*"
    ) == [("all", None, 0, 0, 0)]
