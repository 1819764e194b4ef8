"""Distribution statistics for the panel's measures. All quantiles are exact."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soletra.analysis.profile import explode_dimensions
from soletra.functions.parsing import to_sql_literals
from soletra.operators.distribution import box_plots, histograms, summarize_values
from soletra.operators.ranking import running_totals
from soletra.operators.reshape import (
    columns_to_array,
    posexplode_cells,
    unpivot_columns,
)
from soletra.schema import LEVEL_COLUMNS, MEASURES, TARGET_BAND
from soletra.storage import checkpointed

# Number of histogram bins for each of the main measures.
HISTOGRAM_BINS = {
    "literacy_rate": 50,
    "avg_portuguese_score": 50,
    "municipality_target_base_rate": 40,
    "municipality_target_participation_rate": 40,
}


def describe_numeric(panel: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, quartiles, min and max of `year` and every measure."""
    columns = ["year", *MEASURES]
    column_lookup = panel.sparkSession.sql(
        f"SELECT posexplode(array({to_sql_literals(columns)})) AS (position, column_name)"
    )
    summaries = summarize_values(
        posexplode_cells(columns_to_array(panel, columns)), ["position"]
    )
    stat_columns = "mean", "std", "min_value", "q1", "median", "q3", "max_value"
    return column_lookup.join(summaries, "position", "left").selectExpr(
        "column_name", "coalesce(value_count, 0) AS value_count", *stat_columns
    )


def rate_stats_by_group(panel: DataFrame) -> DataFrame:
    """Summarize literacy rates by region, state and target band, flagging the top and bottom five means per dimension."""
    rates = explode_dimensions(
        panel.withColumnRenamed("literacy_rate", "value"), ["value"]
    ).filter("category IS NOT NULL")
    # Checkpoint first: floating-point differences could move a recomputed mean into another range partition.
    summaries = checkpointed(
        summarize_values(rates, ["dimension", "category"])
    ).selectExpr("*", "1 AS place")
    return running_totals(
        summaries, ["dimension"], ["mean", "category"], ["place"]
    ).selectExpr(
        *(
            "dimension",
            "category",
            "value_count",
            "mean",
            "median",
            "std",
            "min_value",
            "max_value",
        ),
        "place_upto <= 5 AS lowest_five",
        "place_total - place_upto < 5 AS highest_five",
    )


def numeric_histograms(
    panel: DataFrame, bins: Mapping[str, int] = HISTOGRAM_BINS
) -> DataFrame:
    """Compute equal-width histograms for the columns in `bins`, which defaults to the main measures."""
    return histograms(unpivot_columns(panel, list(bins)), "column_name", bins)


def box_plot_statistics(panel: DataFrame) -> DataFrame:
    """Compute box plot statistics for the main measures and levels overall, and for the rate by region and target band."""
    overall = unpivot_columns(panel, [*HISTOGRAM_BINS, *LEVEL_COLUMNS]).selectExpr(
        "*", "'all' AS dimension", "'all' AS category"
    )
    by_dimension = explode_dimensions(
        panel, ["literacy_rate"], ["region", TARGET_BAND]
    ).selectExpr(
        "'literacy_rate' AS column_name",
        "literacy_rate AS value",
        "dimension",
        "category",
    )
    combined = overall.unionByName(by_dimension.filter("category IS NOT NULL"))
    return box_plots(combined, ["column_name", "dimension", "category"])
