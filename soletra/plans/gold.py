"""Gold layer: three analytical tables derived from the panel."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from soletra.errors import require_columns
from soletra.functions.indicator import (
    first_non_null_by_load_order,
    target_for_row_year,
)
from soletra.operators.reshape import union_all
from soletra.schema import (
    BOOLEAN,
    DOUBLE,
    INT,
    KEY,
    LEVEL_COLUMNS,
    LONG,
    PANEL_SCHEMA,
    PARTITION_COLUMNS,
    TARGET_LEVELS,
    TEXT,
    table_schema,
)
from soletra.session import run_concurrently
from soletra.sources.panel import find_panel
from soletra.sources.parquet import read_with_schema, add_missing_columns
from soletra.sources.sinks import write_partitioned, write_summary

_RESULT_FIELDS = {
    "year": INT,
    "state_code": TEXT,
    "state_name": TEXT,
    "region": TEXT,
    "municipality_id": TEXT,
    "municipality_name": TEXT,
    "literacy_rate": DOUBLE,
}


def municipality_indicator(panel_df: DataFrame) -> DataFrame:
    """Select literacy rates, proficiency levels and place names."""
    return panel_df.selectExpr(*MUNICIPALITY_INDICATOR.schema.names)


def target_vs_result(panel_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Compare each result with the municipal, state and national targets for its year.

    `reached_target_municipality` is null if there is no municipal target, and false if there is a target but no rate.
    """
    comparison_exprs = []
    for level in TARGET_LEVELS:
        target_expr = target_for_row_year(level)
        comparison_exprs += [
            f"{target_expr} AS target_{level}",
            f"literacy_rate - {target_expr} AS gap_{level}",
        ]
    target_expr = target_for_row_year("municipality")
    reached_expr = f"IF({target_expr} IS NULL, NULL, coalesce(literacy_rate >= {target_expr}, false)) AS reached_target_municipality"
    return panel_df.selectExpr(
        *_RESULT_FIELDS, *comparison_exprs, reached_expr, *extra_columns
    )


def time_evolution(panel_df: DataFrame) -> DataFrame:
    """Compute the yearly unweighted mean rate, target and gap at national and state level in a single scan."""
    levels_expr = f"""stack(2,
        'national', NULL, NULL, NULL, {target_for_row_year("national")}, NULL,
        'state', state_code, state_name, region, {target_for_row_year("state")}, state_indicator_literacy_rate
    ) AS (aggregation_level, state_code, state_name, region, target, official_rate)"""
    return (
        panel_df.selectExpr(
            "row_no", "municipality_id", "year", "literacy_rate", levels_expr
        )
        .groupBy("aggregation_level", "year", "state_code", "state_name", "region")
        .agg(
            F.expr("count(DISTINCT municipality_id) AS municipalities_assessed"),
            F.expr("bround(avg(literacy_rate), 2) AS avg_literacy_rate"),
            F.expr(f"{first_non_null_by_load_order('target')} AS literacy_target"),
            F.expr(
                f"{first_non_null_by_load_order('official_rate')} AS official_state_indicator_rate"
            ),
            F.expr(
                f"bround(avg(literacy_rate) - {first_non_null_by_load_order('target')}, 2) AS gap"
            ),
        )
    )


@dataclass(frozen=True)
class GoldTable:
    """A Gold table's transformation, schema and partitioning; `value_column` is its primary measure."""

    name: str
    derive: Callable[[DataFrame], DataFrame]
    schema: StructType
    value_column: str
    partition_by: Sequence[str] = PARTITION_COLUMNS

    def write(self, panel_df: DataFrame, gold_folder: str) -> None:
        """Derive the table from the panel and overwrite it in `gold_folder`."""
        df = self.derive(panel_df)
        path = f"{gold_folder}/{self.name}"
        if self.partition_by:
            write_partitioned(df, path, self.partition_by)
        else:
            write_summary(df, path, self.schema.names)

    def read(self, spark: SparkSession, gold_folder: str) -> DataFrame:
        """Read the table from `gold_folder` with its declared schema."""
        return read_with_schema(spark, f"{gold_folder}/{self.name}", self.schema)


MUNICIPALITY_INDICATOR = GoldTable(
    "municipality_indicator",
    municipality_indicator,
    table_schema(
        **_RESULT_FIELDS,
        avg_portuguese_score=DOUBLE,
        source=TEXT,
        **dict.fromkeys(LEVEL_COLUMNS, DOUBLE),
    ),
    value_column="literacy_rate",
)
TARGET_VS_RESULT = GoldTable(
    "target_vs_result",
    target_vs_result,
    table_schema(
        **_RESULT_FIELDS,
        **{
            f"{metric}_{level}": DOUBLE
            for level in TARGET_LEVELS
            for metric in ("target", "gap")
        },
        reached_target_municipality=BOOLEAN,
    ),
    value_column="gap_municipality",
)
TIME_EVOLUTION = GoldTable(
    "time_evolution",
    time_evolution,
    table_schema(
        aggregation_level=TEXT,
        year=INT,
        state_code=TEXT,
        state_name=TEXT,
        region=TEXT,
        municipalities_assessed=LONG,
        avg_literacy_rate=DOUBLE,
        literacy_target=DOUBLE,
        official_state_indicator_rate=DOUBLE,
        gap=DOUBLE,
    ),
    value_column="gap",
    partition_by=(),
)
GOLD_TABLES = (MUNICIPALITY_INDICATOR, TARGET_VS_RESULT, TIME_EVOLUTION)


def write_gold(panel_df: DataFrame, gold_folder: str) -> None:
    """Overwrite all three Gold tables with data derived from the panel."""
    run_concurrently(
        panel_df.sparkSession,
        lambda table: table.write(panel_df, gold_folder),
        GOLD_TABLES,
    )


def build_gold(spark: SparkSession, silver_location: str, gold_folder: str) -> None:
    """Build and write all three Gold tables from a stored Silver table, which must not be empty."""
    silver_df = find_panel(spark, silver_location).rows
    require_columns(silver_df, [*KEY, "state_code"])
    write_gold(add_missing_columns(silver_df, PANEL_SCHEMA), gold_folder)


def describe_gold(spark: SparkSession, gold_folder: str) -> DataFrame:
    """Count rows and non-null `value_column` values per Gold table and partition."""
    summary_dfs = [
        table.read(spark, gold_folder)
        .groupBy(*table.partition_by)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"count({table.value_column}) AS rows_with_value"),
        )
        .selectExpr(f"'{table.name}' AS table_name", "*")
        for table in GOLD_TABLES
    ]
    return union_all(summary_dfs)
