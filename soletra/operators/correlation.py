"""Pearson correlation and simple linear regression over pairwise-complete observations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soletra.operators.reshape import columns_to_array, column_name_at


def linear_regression_by_group(
    df: DataFrame, group_cols: Sequence[str], x: str, y: str, *aggregates: Column
) -> DataFrame:
    """Regress y on x per group, returning `pair_count`, `correlation`, `slope` and `intercept`.

    Constant variables are detected by comparing min and max, because floating-point error can give identical
    values a nonzero variance. Additional `aggregates` cover all rows in the group, including incomplete pairs.
    """
    pairs_df = df.selectExpr(
        "*",
        f"IF(({y}) IS NULL, NULL, {x}) AS _x",
        f"IF(({x}) IS NULL, NULL, {y}) AS _y",
    )
    x_varies = "min(_x) < max(_x)"
    y_varies = "min(_y) < max(_y)"
    corr = "try_divide(covar_pop(_x, _y), sqrt(var_pop(_x) * var_pop(_y)))"
    slope = f"IF({x_varies}, IF({y_varies}, try_divide(covar_pop(_x, _y), var_pop(_x)), 0), NULL)"
    return pairs_df.groupBy(*group_cols).agg(
        F.expr("count(_x) AS pair_count"),
        F.expr(
            f"IF({x_varies} AND {y_varies}, IF(abs({corr}) > 1, sign({corr}), {corr}), NULL) AS correlation"
        ),
        F.expr(f"{slope} AS slope"),
        F.expr(f"avg(_y) - {slope} * avg(_x) AS intercept"),
        *aggregates,
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the full correlation matrix in long format in one scan, using pairwise-complete observations.

    Only the lower triangle is computed; the upper triangle is filled in by symmetry.
    """
    lower_triangle_df = (
        columns_to_array(df, columns, never_empty=True)
        .selectExpr("cells", "posexplode(cells) AS (a, x)")
        .selectExpr("a", "x", "posexplode(slice(cells, 1, a + 1)) AS (b, y)")
    )
    return (
        linear_regression_by_group(lower_triangle_df, ["a", "b"], "x", "y")
        .selectExpr(
            "*", "explode(array_distinct(array(array(a, b), array(b, a)))) AS cell"
        )
        .selectExpr(
            f"{column_name_at(columns, 'cell[0]')} AS column_a",
            f"{column_name_at(columns, 'cell[1]')} AS column_b",
            "pair_count",
            "IF(a = b, sign(correlation), correlation) AS correlation",
        )
    )
