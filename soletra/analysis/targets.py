"""Track municipal and state progress toward literacy targets and prioritize municipalities for support."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soletra.analysis.profile import explode_dimensions
from soletra.functions.indicator import (
    first_non_null_by_load_order,
    target_for_row_year,
)
from soletra.modeling.labels import LABEL_TARGET, label_by_target
from soletra.operators.correlation import linear_regression_by_group
from soletra.operators.dedup import keep_last_loaded
from soletra.operators.ranking import with_row_number
from soletra.schema import KEY, TARGET_LEVELS, TARGET_YEARS, target_column


def target_trajectory(panel: DataFrame) -> DataFrame:
    """Compute the mean target across all rows for each administrative level and target year."""
    stack_rows = []
    for level in TARGET_LEVELS:
        for year in TARGET_YEARS:
            target = target_column(level, year)
            null_percent_expr = (
                f"try_divide(100D * (count(*) - count({target})), count(*))"
            )
            stack_rows.append(
                f"'{level}', {year}, avg({target}), count({target}), {null_percent_expr}"
            )
    aliases = "target_level, target_year, mean_target, value_count, null_percent"
    return panel.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({aliases})"
    )


def target_attainment(
    panel: DataFrame,
    target: str = LABEL_TARGET,
    dimensions: Sequence[str] = ("year", "region", "state_name"),
) -> DataFrame:
    """Compute the share of rows that meet a municipal target, overall and per category of each dimension."""
    labelled = label_by_target(panel, target).selectExpr("*", "'all' AS `all`")
    by_dimension = explode_dimensions(
        labelled, [target, "literacy_rate", "label"], ["all", *dimensions]
    )
    reached_expr = F.expr("sum(label) AS reached")
    regression_stats = linear_regression_by_group(
        by_dimension, ["dimension", "category"], target, "literacy_rate", reached_expr
    )
    return regression_stats.filter("category IS NOT NULL").selectExpr(
        "dimension",
        "category",
        "pair_count AS row_count",
        "reached",
        "reached / pair_count AS reached_share",
        "(pair_count - reached) / pair_count AS missed_share",
        "correlation",
    )


def rank_by_support_priority(panel: DataFrame, year: int = 2023) -> DataFrame:
    """Rank municipalities nationally and per state by their shortfall in `year` against the next year's target."""
    next_target_expr = f"{target_column('municipality', year + 1)} AS next_target"
    records = panel.filter(F.col("year") == year).selectExpr(
        "row_no", *KEY, "state_code", "literacy_rate", next_target_expr
    )
    shortfalls = (
        keep_last_loaded(records, KEY)
        .drop("year", "row_no")
        .selectExpr("*", "next_target - literacy_rate AS shortfall")
        .filter("shortfall IS NOT NULL")
    )
    ranked = with_row_number(
        shortfalls, "national_rank", [F.desc("shortfall"), "municipality_id"]
    )
    return with_row_number(
        ranked, "state_rank", ["national_rank"], group=["state_code"]
    )


def find_worsening_gaps(panel: DataFrame) -> DataFrame:
    """Find municipalities with at least two years of data that miss their target by a wider margin every year."""
    gap_expr = f"literacy_rate - {target_for_row_year('municipality')} AS gap"
    is_worsening = "forall(transform(gaps, (this, i) -> this.gap < coalesce(get(gaps, i - 1).gap, 0)), fell -> fell)"
    records = panel.filter(F.col("year").isin(*TARGET_YEARS)).selectExpr(
        "row_no", *KEY, "state_code", gap_expr
    )
    # collect_list is bounded: each municipality has at most one entry per target year.
    return (
        keep_last_loaded(records, KEY)
        .filter("gap IS NOT NULL")
        .groupBy("municipality_id")
        .agg(F.expr("sort_array(collect_list(struct(year, gap, state_code))) AS gaps"))
        .filter(f"size(gaps) >= 2 AND {is_worsening}")
        .selectExpr(
            "municipality_id",
            "element_at(gaps, -1).state_code AS state_code",
            "size(gaps) AS years_compared",
            "gaps[0].year AS first_year",
            "element_at(gaps, -1).year AS last_year",
            "gaps[0].gap AS first_gap",
            "element_at(gaps, -1).gap AS last_gap",
        )
    )


def project_years_to_target(panel: DataFrame) -> DataFrame:
    """Project the years each state needs to reach its 2030 target, assuming its average annual growth continues."""
    yearly = panel.groupBy("state_code", "year").agg(
        F.expr("avg(literacy_rate) AS rate"),
        F.expr("IF(count(literacy_rate) > 0, year, NULL) AS rated_year"),
        F.expr(
            f"{first_non_null_by_load_order(target_column('state', 2030))} AS target"
        ),
    )
    rate_change_expr = "max_by(rate, rated_year) - min_by(rate, rated_year)"
    years_needed_expr = """CASE
        WHEN last_rate >= target_2030 THEN 0 WHEN yearly_growth > 0 THEN (target_2030 - last_rate) / yearly_growth
    END AS years_needed"""
    return (
        yearly.groupBy("state_code")
        .agg(
            F.expr("min(rated_year) AS first_year"),
            F.expr("max(rated_year) AS last_year"),
            F.expr("max_by(rate, rated_year) AS last_rate"),
            F.expr(
                f"try_divide({rate_change_expr}, bigint(max(rated_year)) - min(rated_year)) AS yearly_growth"
            ),
            F.expr("max_by(target, IF(target IS NULL, NULL, year)) AS target_2030"),
        )
        .filter("last_year IS NOT NULL")
        .selectExpr("*", years_needed_expr)
    )
