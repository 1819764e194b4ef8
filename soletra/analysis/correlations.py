"""Correlations among the panel's measures and with the literacy rate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soletra.operators.correlation import (
    linear_regression_by_group,
    pairwise_correlations,
)
from soletra.operators.ranking import summary_rank
from soletra.operators.reshape import columns_to_array, posexplode_cells, column_name_at
from soletra.schema import LEVEL_COLUMNS, MEASURES

CORRELATION_COLUMNS = (
    "literacy_rate",
    "avg_portuguese_score",
    *LEVEL_COLUMNS,
    "municipality_target_base_rate",
    "municipality_target_participation_rate",
    "municipality_target_literacy_2024",
)


def correlation_matrix(
    panel: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS
) -> DataFrame:
    """Compute pairwise Pearson correlations for `columns`, which defaults to the main measures."""
    return pairwise_correlations(panel, columns)


def level_rate_correlation(panel: DataFrame) -> DataFrame:
    """Compute each proficiency level's mean share and its correlation with the literacy rate.

    Correlations use only rows where all nine levels are non-null.
    """
    is_complete = " AND ".join(f"{column} IS NOT NULL" for column in LEVEL_COLUMNS)
    level_arrays = columns_to_array(
        panel,
        LEVEL_COLUMNS,
        [f"IF({is_complete}, literacy_rate, NULL) AS rate"],
        never_empty=True,
    )
    shares = posexplode_cells(level_arrays).withColumnRenamed("position", "level_no")
    regression_stats = linear_regression_by_group(
        shares, ["level_no"], "value", "rate", F.expr("avg(value) AS mean_share")
    )
    order_by_flag = {
        "most_negative": F.asc_nulls_last("correlation"),
        "most_positive": F.desc_nulls_last("correlation"),
    }
    has_correlation = F.col("correlation").isNotNull()
    return regression_stats.selectExpr(
        "level_no", "mean_share", "pair_count AS complete_rows", "correlation"
    ).withColumns(
        {
            name: has_correlation & (summary_rank(order, "level_no") == 1)
            for name, order in order_by_flag.items()
        }
    )


def rate_leakage_screen(panel: DataFrame) -> DataFrame:
    """Rank measures by absolute correlation with the literacy rate to screen for target leakage."""
    feature_columns = [measure for measure in MEASURES if measure != "literacy_rate"]
    values = posexplode_cells(
        columns_to_array(panel, feature_columns, ["literacy_rate"], never_empty=True)
    )
    return (
        linear_regression_by_group(values, ["position"], "value", "literacy_rate")
        .selectExpr(
            f"{column_name_at(feature_columns)} AS column_name",
            "pair_count",
            "correlation",
            "slope",
            "intercept",
        )
        .withColumn(
            "rank_no",
            summary_rank(F.abs("correlation").desc_nulls_last(), "column_name"),
        )
    )
