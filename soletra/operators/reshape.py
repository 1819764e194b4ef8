"""Reshaping helpers for processing many columns in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from soletra.functions.parsing import identifier, null_if_nan, to_sql_literals


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    select_exprs = []
    for field in df.schema:
        name = identifier(field.name)
        is_float = isinstance(field.dataType, DoubleType | FloatType)
        select_exprs.append(f"{null_if_nan(name)} AS {name}" if is_float else name)
    return df.selectExpr(*select_exprs)


def columns_to_array(
    df: DataFrame,
    columns: Sequence[str],
    passthrough_exprs: Sequence[str] = (),
    kind: str = "DOUBLE",
    never_empty: bool = False,
) -> DataFrame:
    """Cast `columns` to the SQL type `kind` and pack them into a `cells` array alongside `passthrough_exprs`.

    `never_empty` appends an all-null row. Statistics ignore it, but it gives every column a group even on empty input.
    """
    cast_exprs = ", ".join(
        f"CAST({identifier(column)} AS {kind})" for column in columns
    )
    array_df = df.selectExpr(
        *passthrough_exprs, f"CAST(array({cast_exprs}) AS ARRAY<{kind}>) AS cells"
    )
    if not never_empty:
        return array_df
    null_row_df = df.sparkSession.sql(
        f"SELECT array_repeat(CAST(NULL AS {kind}), {len(columns)}) AS cells"
    )
    return array_df.unionByName(null_row_df, allowMissingColumns=True)


def posexplode_cells(array_df: DataFrame) -> DataFrame:
    """Explode `columns_to_array` output into (`position`, `value`) rows. Grouping by position is faster than by name."""
    return array_df.selectExpr("*", "posexplode(cells) AS (position, value)").drop(
        "cells"
    )


def column_name_at(columns: Sequence[str], position: str = "position") -> str:
    """Return a SQL expression for the name of the column at `position`."""
    return f"string(array({to_sql_literals(columns)})[{position}])"


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    name: str = "column_name",
    value: str = "value",
    kind: str = "DOUBLE",
) -> DataFrame:
    """Unpivot `columns` into name/value rows, casting values to the SQL type `kind` and preserving nulls."""
    cells_df = columns_to_array(df, columns, id_cols, kind).selectExpr(
        *id_cols, f"posexplode(cells) AS (position, {value})"
    )
    return cells_df.selectExpr(*id_cols, f"{column_name_at(columns)} AS {name}", value)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    combined_df = dfs[0]
    for df in dfs[1:]:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df
