"""Validation of multiple logical tables stored in one DataFrame and identified by a grouping column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soletra.functions.parsing import identifier, to_sql_literals
from soletra.operators.reshape import union_all
from soletra.quality.checks import Check, ValidCategories
from soletra.quality.report import SAMPLE_ROWS


def _lowest_values_per_key(
    df: DataFrame, key: Sequence[str], output_column: str
) -> DataFrame:
    """Collect the `SAMPLE_ROWS` lowest values per key into a sorted array.

    Each task applies the limit locally before the shuffle.
    """
    ranked = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*key).orderBy("value"))
    )
    return (
        ranked.filter(f"place <= {SAMPLE_ROWS}")
        .groupBy(*key)
        .agg(F.sort_array(F.collect_list("value")).alias(output_column))
    )


def validate_groups(
    df: DataFrame, group_column: str, checks: Sequence[Check]
) -> DataFrame:
    """Return one report per non-null value of `group_column`, with its `status`, `total_rows` and `verdicts`.

    Key checks must be scoped to the group. As in a single-table report, each check result includes up to ten
    failing rows in `evidence` and up to ten `invalid_values`. Processing stays distributed regardless of the
    number of groups.
    """
    key = [group_column, "check_name"]
    sample_columns = dict.fromkeys(
        identifier(column)
        for check in checks
        for column in check.columns
        if column != group_column
    )
    failing_dfs = []
    invalid_value_dfs = [
        df.selectExpr(group_column, "'' AS check_name", "'' AS value").filter("false")
    ]
    for check in checks:
        name_expr = f"'{check.name}' AS check_name"
        failing_dfs.append(
            check.failing_rows(df).selectExpr(
                group_column, name_expr, f"struct({', '.join(sample_columns)}) AS value"
            )
        )
        if isinstance(check, ValidCategories):
            invalid_value_dfs.append(check.invalid_values(df, group_column, name_expr))

    stack_args = ", ".join(
        to_sql_literals([check.name, check.description]) for check in checks
    )
    result_expr = """struct(
        check_name, description, count IS NULL AS passed, coalesce(count, 0) AS failed_rows,
        coalesce(evidence, array()) AS evidence, coalesce(invalid_values, array()) AS invalid_values
    )"""
    return (
        df.groupBy(group_column)
        .agg(F.expr("count(*) AS total_rows"))
        .selectExpr(
            "*", f"stack({len(checks)}, {stack_args}) AS (check_name, description)"
        )
        .join(union_all(failing_dfs).groupBy(*key).count(), key, "left")
        .join(
            _lowest_values_per_key(union_all(failing_dfs), key, "evidence"), key, "left"
        )
        .join(
            _lowest_values_per_key(union_all(invalid_value_dfs), key, "invalid_values"),
            key,
            "left",
        )
        .groupBy(group_column, "total_rows")
        .agg(
            F.expr("IF(every(count IS NULL), 'PASSED', 'FAILED') AS status"),
            F.expr(f"sort_array(collect_list({result_expr})) AS verdicts"),
        )
    )
