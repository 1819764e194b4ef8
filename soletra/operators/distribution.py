"""Exact quantiles, box plots and histograms of a `value` column.

Spark's built-in exact percentile holds all of a group's distinct values in a single task's memory. This module
instead aggregates rows into value counts and ranks them with distributed running totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soletra.functions.parsing import to_sql_literals
from soletra.operators.ranking import running_totals

WHISKER_IQR_MULTIPLIER = 1.5


def _ranked_values(
    df: DataFrame, group_cols: Sequence[str], weight_expr: str
) -> DataFrame:
    counts_df = (
        df.filter("value IS NOT NULL")
        .groupBy(*group_cols, "value")
        .agg(F.expr(f"sum({weight_expr}) AS n"))
    )
    return running_totals(
        counts_df.selectExpr("*", "n * value AS mass"),
        group_cols,
        ["value"],
        ["n", "mass"],
    )


def _quantile(probability: float) -> str:
    """Build a SQL aggregate that linearly interpolates ranked values at zero-based position probability * (n - 1)."""
    position = f"{probability}D * (n_total - 1)"
    lower, upper = (
        f"min(IF(n_upto > {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"IF({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * (max({position}) % 1))"


def _summarize(ranked_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    agg_exprs = (
        "coalesce(sum(n), 0) AS value_count",
        "IF(count(*) = 1, min(value), sum(mass) / sum(n)) AS mean",
        "IF(count(*) = 1, 0, sum(n * pow(value - mass_total / n_total, 2))) AS squared_deviations",
        "min(value) AS min_value",
        f"{_quantile(0.25)} AS q1",
        f"{_quantile(0.5)} AS median",
        f"{_quantile(0.75)} AS q3",
        "max(value) AS max_value",
    )
    summary_df = ranked_df.groupBy(*group_cols).agg(*map(F.expr, agg_exprs))
    return summary_df.selectExpr(
        "*", "sqrt(try_divide(squared_deviations, value_count - 1)) AS std"
    )


def summarize_values(
    df: DataFrame, group_cols: Sequence[str], weight_expr: str = "1"
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each group's non-null values.

    `weight_expr` is a frequency weight: the number of observations each row represents.
    """
    return _summarize(_ranked_values(df, group_cols, weight_expr), group_cols)


def box_plots(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per group. The group columns must not be null."""
    ranked_df = _ranked_values(df, group_cols, "1")
    summary_cols = [*group_cols, "value_count", "q1", "median", "q3"]
    max_whisker_length = f"{WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
    is_inlier = (
        f"(value BETWEEN q1 - {max_whisker_length} AND q3 + {max_whisker_length})"
    )
    return (
        ranked_df.select(*group_cols, "value", "n")
        .join(_summarize(ranked_df, group_cols).select(*summary_cols), list(group_cols))
        .groupBy(*summary_cols)
        .agg(
            F.expr(f"least(q1, min(IF({is_inlier}, value, NULL))) AS whisker_low"),
            F.expr(f"greatest(q3, max(IF({is_inlier}, value, NULL))) AS whisker_high"),
            F.expr(f"sum(IF({is_inlier}, 0, n)) AS outliers"),
        )
    )


def histograms(
    df: DataFrame, series_col: str, bin_counts: Mapping[str, int]
) -> DataFrame:
    """Compute an equal-width histogram, including empty bins, for each `series_col` value in `bin_counts`.

    The maximum falls in the last bin. A series with a single distinct value uses a range of that value +/- 0.5.
    """
    map_entries = ", ".join(
        f"{to_sql_literals([name])}, {count}" for name, count in bin_counts.items()
    )
    values_df = df.filter(
        f"value IS NOT NULL AND {series_col} IN ({to_sql_literals(bin_counts)})"
    )
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    ranges_df = values_df.groupBy(series_col).agg(
        F.expr(f"min(value) - {padding} AS low"),
        F.expr(f"max(value) + {padding} AS high"),
        F.expr(f"map({map_entries})[{series_col}] AS bins"),
    )
    # Safe to broadcast: `ranges_df` has at most one row per entry in `bin_counts`.
    binned_df = values_df.join(F.broadcast(ranges_df), series_col).selectExpr(
        *ranges_df.columns,
        "int(least(floor((value - low) / (high - low) * bins), bins - 1)) AS bin_no",
        "1 AS n",
    )
    all_bins_df = ranges_df.selectExpr(
        "*", "explode(sequence(0, bins - 1)) AS bin_no", "0 AS n"
    )
    return (
        binned_df.unionByName(all_bins_df)
        .groupBy(*ranges_df.columns, "bin_no")
        .agg(F.expr("sum(n) AS value_count"))
        .selectExpr(
            series_col,
            "bin_no",
            "low + bin_no * (high - low) / bins AS lower_edge",
            "low + (bin_no + 1) * (high - low) / bins AS upper_edge",
            "value_count",
        )
    )
