"""Data profiling for the panel: null counts, cardinality and category sizes. Duplicate rows are included."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soletra.functions.indicator import region_code
from soletra.functions.parsing import identifier, to_sql_literals
from soletra.operators.cardinality import distinct_counts
from soletra.operators.ranking import running_totals
from soletra.operators.reshape import unpivot_columns
from soletra.schema import (
    LEVEL_COLUMNS,
    TARGET_BAND,
    TARGET_LEVELS,
    TARGET_YEARS,
    target_column,
)

DIMENSIONS = ("region", "state_name", TARGET_BAND)


def explode_dimensions(
    panel: DataFrame,
    keep_columns: Sequence[str],
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Unpivot `dimensions` into (`dimension`, `category`) rows so that a single aggregation covers all of them."""
    return unpivot_columns(
        panel,
        dimensions,
        keep_columns,
        name="dimension",
        value="category",
        kind="STRING",
    )


def null_profile(panel: DataFrame) -> DataFrame:
    """Count nulls per year and overall for each column that has any. Overall rows have a null `year`."""
    map_args = ", ".join(
        f"{to_sql_literals([column])}, count({identifier(column)})"
        for column in panel.columns
    )
    return (
        panel.groupBy("year")
        .agg(F.expr("count(*) AS rows"), F.expr(f"map({map_args}) AS filled"))
        .selectExpr("rows", "filled", "posexplode(array(year, NULL)) AS (scope, year)")
        .selectExpr(
            "scope", "year", "rows", "explode(filled) AS (column_name, filled_rows)"
        )
        .repartition("column_name")
        .groupBy("column_name", "scope", "year")
        .agg(
            F.expr("sum(rows) AS total_rows"),
            F.expr("sum(rows - filled_rows) AS null_rows"),
        )
        .withColumn(
            "most_nulls", F.max("null_rows").over(Window.partitionBy("column_name"))
        )
        .filter("most_nulls > 0")
        .selectExpr(
            "column_name",
            "year",
            "total_rows",
            "null_rows",
            "100D * null_rows / total_rows AS null_percent",
        )
    )


def summarize_missing_by_family(panel: DataFrame) -> DataFrame:
    """Count complete, partial and empty rows and compute the null percentage for each column family and year."""
    families = {"proficiency_levels": LEVEL_COLUMNS}
    families |= {
        f"{level}_targets": [target_column(level, year) for year in TARGET_YEARS]
        for level in TARGET_LEVELS
    }
    stack_args = ", ".join(
        f"'{family}', {len(columns)}, {' + '.join(f'int({column} IS NULL)' for column in columns)}"
        for family, columns in families.items()
    )
    return (
        panel.selectExpr(
            "year", f"stack({len(families)}, {stack_args}) AS (family, width, missing)"
        )
        .groupBy("family", "year")
        .agg(
            F.expr("count_if(missing = 0) AS complete_rows"),
            F.expr("count_if(missing > 0 AND missing < width) AS partial_rows"),
            F.expr("count_if(missing = width) AS empty_rows"),
            F.expr("100D * sum(missing) / sum(width) AS null_percent"),
        )
    )


def column_cardinality(panel: DataFrame) -> DataFrame:
    """Count distinct non-null values per column. Flag columns with at most one as constant and report their value."""
    return distinct_counts(panel.drop("row_no")).selectExpr(
        "column_name",
        "distinct_values",
        "distinct_values <= 1 AS is_constant",
        "IF(distinct_values = 1, least_text, NULL) AS only_text",
        "IF(distinct_values = 1, least_number, NULL) AS only_number",
    )


def category_counts(panel: DataFrame) -> DataFrame:
    """Count rows and municipalities per category, ranking regions north to south, states by row count and bands by name.

    Null categories count only toward the `share` denominator. Categories are free text, so cardinality is unbounded.
    """
    order = (
        F.isnull("category"),
        F.expr(
            f"IF(dimension = 'region', {region_code('category')}, NULL)"
        ).asc_nulls_last(),
        F.expr(f"IF(dimension = '{TARGET_BAND}', 0, -row_count)"),
        "category",
    )
    counts = (
        explode_dimensions(panel, ["municipality_id"])
        .groupBy("dimension", "category")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT municipality_id) AS municipalities"),
        )
    )
    return (
        running_totals(
            counts.selectExpr("*", "1 AS place"),
            ["dimension"],
            order,
            ["row_count", "place"],
        )
        .filter("category IS NOT NULL")
        .selectExpr(
            *counts.columns,
            "row_count / row_count_total AS share",
            "int(place_upto) AS rank_no",
        )
    )


def level_coverage(panel: DataFrame) -> DataFrame:
    """Compute the count, share and mean literacy rate of rows with and without any proficiency level data."""
    flagged = panel.selectExpr(
        f"coalesce({', '.join(LEVEL_COLUMNS)}) IS NOT NULL AS covered", "literacy_rate"
    )
    stack_args = ", ".join(
        f"{has_levels}, count_if(covered = {has_levels}), try_divide(count_if(covered = {has_levels}), count(*)), "
        f"avg(IF(covered = {has_levels}, literacy_rate, NULL))"
        for has_levels in ("true", "false")
    )
    return flagged.selectExpr(
        f"stack(2, {stack_args}) AS (has_levels, row_count, share, avg_literacy_rate)"
    )
