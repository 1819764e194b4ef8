"""Compute the dashboard's chart data from the Gold tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soletra.operators.ranking import summary_rank, top_rows
from soletra.operators.reshape import union_all
from soletra.plans.gold import GOLD_TABLES
from soletra.plans.serving import GoldSources
from soletra.session import run_concurrently

TOP_BOTTOM_COUNT = 15


def _filter_latest_year(df: DataFrame, condition: str = "true") -> DataFrame:
    """Filter to the latest year with a row matching `condition`. The year is collected once and pushed down to every scan."""
    (latest_year,) = df.filter(condition).selectExpr("max(year)").first()
    return df.filter(F.col("year") == latest_year)


def state_target_gap(comparison_df: DataFrame) -> DataFrame:
    """Rank states by mean gap to target in the latest year that has targets, largest shortfall first."""
    return (
        _filter_latest_year(comparison_df, "target_state IS NOT NULL")
        .filter("state_name IS NOT NULL")
        .groupBy("year", "state_code", "state_name")
        .agg(
            F.expr("avg(literacy_rate) AS avg_result"),
            F.expr("avg(target_state) AS avg_target"),
            F.expr("avg(gap_state) AS avg_gap"),
            F.expr("coalesce(avg(gap_state) >= 0, false) AS reached"),
        )
        .filter("avg_target IS NOT NULL")
        .withColumn(
            "rank_no",
            summary_rank(
                F.asc_nulls_last("avg_gap"), "state_code", "state_name", within=["year"]
            ),
        )
    )


def state_ranking(indicator_df: DataFrame) -> DataFrame:
    """Rank states by mean literacy rate in the latest year, highest first."""
    state_columns = "state_code", "state_name", "region"
    return (
        _filter_latest_year(indicator_df)
        .filter("state_name IS NOT NULL AND region IS NOT NULL")
        .groupBy("year", *state_columns)
        .agg(F.expr("avg(literacy_rate) AS avg_literacy_rate"))
        .withColumn(
            "rank_no",
            summary_rank(
                F.desc_nulls_last("avg_literacy_rate"), *state_columns, within=["year"]
            ),
        )
    )


def top_and_bottom(indicator_df: DataFrame, count: int = TOP_BOTTOM_COUNT) -> DataFrame:
    """Return the top and bottom `count` municipalities by literacy rate in the latest year.

    For a panel, ties are broken by load order, earliest first. Gold has no load order, so it uses state, id and label.
    """
    tiebreakers = (
        ["row_no"]
        if "row_no" in indicator_df.columns
        else ["state_code", "municipality_id", "label"]
    )
    label_expr = "concat(municipality_name, ' (', state_code, ')') AS label"
    rates_df = (
        _filter_latest_year(indicator_df)
        .filter("literacy_rate IS NOT NULL")
        .selectExpr("*", label_expr)
    )
    sort_orders = {"top": F.desc("literacy_rate"), "bottom": F.asc("literacy_rate")}
    return union_all(
        [
            top_rows(
                rates_df, count, [sort_order, *map(F.asc_nulls_last, tiebreakers)]
            ).selectExpr(
                f"'{side}' AS side",
                "rank_no",
                "year",
                "municipality_id",
                "label",
                "literacy_rate",
            )
            for side, sort_order in sort_orders.items()
        ]
    )


def chart_points(
    indicator_df: DataFrame, comparison_df: DataFrame, evolution_df: DataFrame
) -> DataFrame:
    """Return one row per data point for the six charts: national, states, gap, ranking, top and bottom."""
    sort_order = map(F.asc_nulls_last, ("state_code", "year", "state_name", "region"))
    series_df = evolution_df.withColumn(
        "rank_no", summary_rank(*sort_order, within=["aggregation_level"])
    )
    series_name_expr = "IF(aggregation_level = 'state', 'states', 'national')"

    def select_points(
        df: DataFrame, chart: str, label: str, rate: str, target: str = "double(NULL)"
    ) -> DataFrame:
        return df.selectExpr(
            f"{chart} AS chart",
            "rank_no",
            f"{label} AS label",
            "year",
            f"{rate} AS rate",
            f"{target} AS target",
        )

    return union_all(
        [
            select_points(
                series_df,
                series_name_expr,
                "state_code",
                "avg_literacy_rate",
                "literacy_target",
            ),
            select_points(
                state_target_gap(comparison_df),
                "'gap'",
                "state_code",
                "avg_result",
                "avg_target",
            ),
            select_points(
                state_ranking(indicator_df),
                "'ranking'",
                "state_code",
                "avg_literacy_rate",
            ),
            select_points(
                top_and_bottom(indicator_df), "side", "label", "literacy_rate"
            ),
        ]
    )


def refresh_dashboard(
    spark: SparkSession, sources: GoldSources
) -> tuple[DataFrame, dict[str, str]]:
    """Return the chart points and a mapping of each Gold table to the source it was loaded from."""
    loaded_tables = run_concurrently(
        spark, lambda table: sources.load(spark, table), GOLD_TABLES
    )
    source_by_table = {
        table.name: loaded.source
        for table, loaded in zip(GOLD_TABLES, loaded_tables, strict=True)
    }
    return chart_points(*(loaded.rows for loaded in loaded_tables)), source_by_table
