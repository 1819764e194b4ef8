"""K-means clustering of municipalities by literacy rate, gap to target and yearly change."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from soletra.errors import TrainingError
from soletra.modeling.folds import SEED
from soletra.modeling.split import DEFAULT_BACKTEST, Backtest
from soletra.modeling.training_set import repartition_for_fit
from soletra.schema import DOUBLE, INT, table_schema
from soletra.session import small_frame
from soletra.storage import checkpointed

CLUSTER_FEATURES = ("literacy_rate", "gap", "yearly_change")
NUM_CLUSTERS = 4
_MAX_INIT_ATTEMPTS = 10
_CENTERS_SCHEMA = table_schema(
    cluster=INT,
    cluster_no=INT,
    **{f"{feature}_center": DOUBLE for feature in CLUSTER_FEATURES},
)


def _build_profiles(panel_df: DataFrame, backtest: Backtest) -> DataFrame:
    """Return each municipality's region and features from its last-loaded rows, dropping any with a missing feature."""

    def latest_value_expr(column: str, year: int) -> str:
        return f"max_by({column}, IF(year = {year}, row_no, NULL))"

    rate_expr = latest_value_expr("literacy_rate", backtest.test_year)
    return (
        panel_df.filter(f"year IN ({backtest.train_year}, {backtest.test_year})")
        .groupBy("municipality_id")
        .agg(
            F.expr(f"{latest_value_expr('region', backtest.test_year)} AS region"),
            F.expr(f"{rate_expr} AS literacy_rate"),
            F.expr(
                f"{rate_expr} - {latest_value_expr(backtest.target, backtest.test_year)} AS gap"
            ),
            F.expr(
                f"{rate_expr} - {latest_value_expr('literacy_rate', backtest.train_year)} AS yearly_change"
            ),
        )
        .dropna(subset=CLUSTER_FEATURES)
    )


def _standardize(profiles_df: DataFrame) -> DataFrame | None:
    """Add a z-score per feature and assemble them into a `features` vector. Return None for empty input."""
    stats_exprs = [
        f"struct(avg({feature}), IF(min({feature}) = max({feature}), 0, stddev_pop({feature})))"
        for feature in CLUSTER_FEATURES
    ]
    row_count, *stats = profiles_df.selectExpr("count(*)", *stats_exprs).first()
    if not row_count:
        return None
    z_score_exprs = [
        (
            f"({feature} - double('{mean}')) / double('{stddev}') AS {feature}_z"
            if stddev
            else f"0D AS {feature}_z"
        )
        for feature, (mean, stddev) in zip(CLUSTER_FEATURES, stats, strict=True)
    ]
    vector = array_to_vector(F.array(*(f"{feature}_z" for feature in CLUSTER_FEATURES)))
    scaled_df = repartition_for_fit(
        profiles_df, ["municipality_id"], row_count
    ).selectExpr("*", *z_score_exprs)
    return checkpointed(scaled_df.withColumn("features", vector))


def _fit_kmeans(scaled_df: DataFrame, num_clusters: int) -> tuple[DataFrame, list[Row]]:
    """Return cluster assignments and centers, retrying with a new seed if a cluster is left empty."""
    center_exprs = [
        F.expr(f"avg({feature}_z) AS {feature}_center") for feature in CLUSTER_FEATURES
    ]
    for seed in range(SEED, SEED + _MAX_INIT_ATTEMPTS):
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=300, tol=1e-3, predictionCol="cluster"
        ).fit(scaled_df)
        clustered_df = model.transform(scaled_df)
        centers = clustered_df.groupBy("cluster").agg(*center_exprs).collect()
        if (
            len(centers) == num_clusters
            or len(centers) == scaled_df.select(*CLUSTER_FEATURES).distinct().count()
        ):
            return clustered_df, centers
    raise TrainingError(
        f"k-means left a cluster empty in each of {_MAX_INIT_ATTEMPTS} starts"
    )


def cluster_by_vulnerability(
    panel_df: DataFrame,
    backtest: Backtest = DEFAULT_BACKTEST,
    num_clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Return each municipality's k-means cluster, numbered by ascending mean rate, and its distance to the center."""
    profiles_df = checkpointed(_build_profiles(panel_df, backtest))
    scaled_df = _standardize(profiles_df)
    if scaled_df is None:
        return profiles_df.selectExpr(
            "*", "int(NULL) AS cluster_no", "double(NULL) AS distance"
        )
    clustered_df, centers = _fit_kmeans(scaled_df, num_clusters)
    sorted_centers = sorted(centers, key=lambda center: center[1:])
    ranked_centers = [
        {"cluster_no": rank, **center.asDict()}
        for rank, center in enumerate(sorted_centers, 1)
    ]
    squared_distance_expr = " + ".join(
        f"pow({feature}_z - {feature}_center, 2)" for feature in CLUSTER_FEATURES
    )
    return clustered_df.join(
        small_frame(panel_df.sparkSession, ranked_centers, _CENTERS_SCHEMA), "cluster"
    ).selectExpr(
        *profiles_df.columns, "cluster_no", f"sqrt({squared_distance_expr}) AS distance"
    )


def summarize_clusters_by_region(clustered_df: DataFrame) -> DataFrame:
    """Summarize the distribution of each region's municipalities across clusters to show regional inequality."""
    return (
        clustered_df.groupBy("region", "cluster_no")
        .agg(
            F.expr("count(*) AS municipalities"),
            *(
                F.expr(f"avg({feature}) AS avg_{feature}")
                for feature in CLUSTER_FEATURES
            ),
        )
        .selectExpr(
            "*",
            "municipalities / sum(municipalities) OVER (PARTITION BY region) AS share_of_region",
        )
    )
