"""Exploratory data analysis (EDA) report that combines the panel's summaries into one long-format table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soletra.analysis import correlations, distributions, profile, targets
from soletra.schema import DOUBLE, PANEL_SCHEMA, TEXT, table_schema
from soletra.session import run_concurrently
from soletra.sources.parquet import read_with_schema, add_missing_columns
from soletra.sources.sinks import write_summary

REPORT_SCHEMA = table_schema(
    section=TEXT, subject=TEXT, metric=TEXT, number=DOUBLE, text=TEXT
)


def overview(panel: DataFrame) -> DataFrame:
    """Compute row, municipality and duplicate counts and the mean literacy rate per year."""
    per_key = panel.groupBy("year", "municipality_id").agg(
        F.expr("count(*) AS rows"),
        F.expr("count(literacy_rate) AS rates"),
        F.expr("sum(literacy_rate) AS rate_sum"),
    )
    return per_key.groupBy("year").agg(
        F.expr("sum(rows) AS row_count"),
        F.expr("count(*) AS municipalities"),
        F.expr("sum(rows - 1) AS repeated_rows"),
        F.expr("try_divide(sum(rate_sum), sum(rates)) AS avg_literacy_rate"),
    )


# Maps each section function to the key columns of its output, ordered slowest first.
SECTIONS: dict[Callable[[DataFrame], DataFrame], Sequence[str]] = {
    distributions.describe_numeric: ["column_name"],
    distributions.box_plot_statistics: ["column_name", "dimension", "category"],
    distributions.rate_stats_by_group: ["dimension", "category"],
    correlations.correlation_matrix: ["column_a", "column_b"],
    profile.column_cardinality: ["column_name"],
    correlations.rate_leakage_screen: ["column_name"],
    distributions.numeric_histograms: ["column_name", "bin_no"],
    profile.null_profile: ["column_name", "year"],
    profile.category_counts: ["dimension", "category"],
    correlations.level_rate_correlation: ["level_no"],
    targets.target_attainment: ["dimension", "category"],
    targets.target_trajectory: ["target_level", "target_year"],
    profile.level_coverage: ["has_levels"],
    overview: ["year"],
}


def _unpivot_metrics(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    stack_rows = [
        (
            f"'{field.name}', double(NULL), {field.name}"
            if field.dataType == TEXT
            else f"'{field.name}', double({field.name}), string(NULL)"
        )
        for field in df.schema
        if field.name not in key_columns
    ]
    concat_args = ", ".join(
        f"coalesce(string({column}), 'all')" for column in key_columns
    )
    return df.selectExpr(
        f"concat_ws(' / ', {concat_args}) AS subject",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (metric, number, text)",
    )


def write_report(panel: DataFrame, report_dir: str) -> DataFrame:
    """Compute the sections concurrently, write them to one table partitioned by section, and return it.

    Each row holds one `metric` for one `subject`, such as the median of `literacy_rate`. Booleans are stored as 0 or 1.
    """
    spark = panel.sparkSession
    path = f"{report_dir}/exploratory_report"
    conformed_panel = add_missing_columns(panel, PANEL_SCHEMA)

    def write_section(section_fn: Callable[[DataFrame], DataFrame]) -> None:
        metrics = _unpivot_metrics(section_fn(conformed_panel), SECTIONS[section_fn])
        write_summary(
            metrics, f"{path}/section={section_fn.__name__}", ["subject", "metric"]
        )

    run_concurrently(spark, write_section, SECTIONS)
    return read_with_schema(spark, path, REPORT_SCHEMA)
