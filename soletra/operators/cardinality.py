"""Exact distinct counts for all columns of a table. Each column is read once, and only distinct values are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from soletra.operators.reshape import (
    columns_to_array,
    posexplode_cells,
    column_name_at,
    union_all,
)


def _count_values(
    df: DataFrame, columns: Sequence[str], data_type: str, min_alias: str
) -> DataFrame:
    cells_df = posexplode_cells(
        columns_to_array(df, columns, ["true AS is_row"], data_type, never_empty=True)
    )
    return (
        cells_df.distinct()
        .groupBy(F.expr(f"{column_name_at(columns)} AS column_name"))
        .agg(
            F.expr("count(value) AS distinct_values"),
            F.expr("count_if(is_row AND value IS NULL) > 0 AS has_nulls"),
            F.expr(f"min(value) AS {min_alias}"),
        )
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact count of non-null `distinct_values`, `has_nulls` flag and minimum value."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    non_numeric_cols = [column for column in df.columns if column not in numeric_cols]
    return union_all(
        [
            _count_values(df, non_numeric_cols, "STRING", "least_text"),
            _count_values(df, numeric_cols, "DOUBLE", "least_number"),
        ]
    )
