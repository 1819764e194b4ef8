"""Test the expected properties of the clustering and forecast models, which have no single correct output."""

import random

import numpy as np
import pytest

from soletra.modeling import clusters, forecast, queries
from soletra.sources import dataset
from tests.helpers import collect_by_key, make_panel, collect_sorted_values


def test_clusters_converge_to_stable_local_optimum(spark, data_dir):
    clusters_pdf = (
        queries.vulnerability_clusters(spark, data_dir)
        .toPandas()
        .set_index("municipality_id")
    )
    features = clusters_pdf[list(clusters.CLUSTER_FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(clusters_pdf["cluster_no"]).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids["literacy_rate"].is_monotonic_increasing
    )
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.allclose(
        clusters_pdf["distance"],
        distances[np.arange(len(clusters_pdf)), clusters_pdf["cluster_no"] - 1],
    )
    assert np.mean(distances.argmin(axis=1) + 1 == clusters_pdf["cluster_no"]) >= 0.99

    reclustered_df = clusters.cluster_by_vulnerability(
        dataset.panel(spark, data_dir).repartition(5)
    )
    assert (
        dict(collect_sorted_values(reclustered_df, "municipality_id", "cluster_no"))
        == clusters_pdf["cluster_no"].to_dict()
    )
    expected_shares = (
        reclustered_df.toPandas()
        .groupby("region")["cluster_no"]
        .value_counts(normalize=True)
    )
    region_summary = collect_by_key(
        clusters.summarize_clusters_by_region(reclustered_df).dropna(),
        "region",
        "cluster_no",
    )
    assert {
        key: row["share_of_region"] for key, row in region_summary.items()
    } == pytest.approx(expected_shares.to_dict())


def test_few_distinct_points_give_fewer_clusters(spark):
    rows = [
        {
            "municipality_id": municipality_id,
            "year": year,
            "literacy_rate": rate,
            "municipality_target_literacy_2024": 60.0,
        }
        for municipality_id, rate in {"a": 80.0, "b": 40.0, "c": 80.0}.items()
        for year in (2023, 2024)
    ]
    clustered_df = clusters.cluster_by_vulnerability(make_panel(spark, *rows))
    actual = collect_sorted_values(
        clustered_df, "municipality_id", "cluster_no", "distance"
    )
    assert actual == [
        ("a", 2, pytest.approx(0)),
        ("b", 1, 0),
        ("c", 2, pytest.approx(0)),
    ]
    assert clusters.cluster_by_vulnerability(make_panel(spark)).collect() == []


def test_forecast_beats_persistence_baseline_on_held_out_year(spark):
    rng = random.Random(5)
    rows = []
    held_out_rates = {}
    for i in range(150):
        base_rate, region = rng.uniform(30, 70), rng.choice(["Sul", "Norte", None])
        growth = 4 if region == "Sul" else 1
        *train_rates, held_out_rates[str(i)] = (
            base_rate + growth * step + rng.gauss(0, 3) for step in range(4)
        )
        municipality = {"municipality_id": str(i), "region": region}
        rows += [
            {**municipality, "year": year, "literacy_rate": rate}
            for year, rate in enumerate(train_rates, 2023)
        ]
    forecasts = collect_by_key(
        forecast.forecast_next_year(make_panel(spark, *rows)), "municipality_id"
    )
    assert {
        (row["forecast_year"], row["train_examples"]) for row in forecasts.values()
    } == {(2026, 300)}
    model_mse, persistence_mse = (
        np.mean(
            [
                (forecasts[municipality_id][column] - rate) ** 2
                for municipality_id, rate in held_out_rates.items()
            ]
        )
        for column in ("predicted_rate", "last_rate")
    )
    assert model_mse < 0.8 * persistence_mse


def test_forecast_falls_back_to_clipped_last_rate_without_training_examples(spark):
    panel_df = make_panel(
        spark,
        {"year": 2022, "literacy_rate": 10.0},
        {"literacy_rate": 130.0},
        {"year": 2025},
    )
    assert collect_sorted_values(forecast.forecast_next_year(panel_df), "*") == [
        ("1100015", 2025, 130.0, 100.0, 0)
    ]


def test_forecast_with_single_training_example(spark):
    panel_df = make_panel(
        spark, {"year": 2023, "literacy_rate": 50.0}, {"literacy_rate": 55.0}
    )
    assert collect_sorted_values(
        forecast.forecast_next_year(panel_df), "predicted_rate"
    ) == [(pytest.approx(60),)]
