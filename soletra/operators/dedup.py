"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soletra.functions.parsing import identifier, to_sql_literals


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key, sorted by the `order` expressions in ascending order.

    Null keys are treated as equal, and ties are broken by the remaining column values. Using an aggregation
    instead of a window reduces each task to one row per key before the shuffle, which avoids skew from hot keys
    and also works on streaming DataFrames. Additional `aggregates` are computed over all rows for the key.
    """
    non_key_cols = ", ".join(
        identifier(column) for column in df.columns if column not in key_cols
    )
    first_row = F.expr(
        f"min(struct(struct({', '.join(order)}) AS position, struct({non_key_cols}) AS kept)).kept AS _kept"
    )
    return (
        df.groupBy(*key_cols)
        .agg(first_row, *aggregates)
        .select("*", "_kept.*")
        .drop("_kept")
    )


def keep_last_loaded(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `row_no` regardless of its values."""
    return first_per_key(df, key_cols, ["-row_no"])


def duplicate_counts(key_counts_df: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """Compute deduplication statistics per dataset from one row per `dataset` and key, with its count in `copies`.

    Every entry in `datasets` gets an output row, even if the dataset is empty.
    """
    placeholders_df = key_counts_df.sparkSession.sql(
        f"SELECT explode(array({to_sql_literals(datasets)})) AS dataset, 0L AS copies"
    )
    return (
        key_counts_df.unionByName(placeholders_df)
        .groupBy("dataset")
        .agg(
            F.expr("sum(copies) AS rows_before"),
            F.expr("count_if(copies > 0) AS rows_after"),
            F.expr("sum(copies) - count_if(copies > 0) AS rows_removed"),
            F.expr("max(copies) AS largest_group"),
        )
    )
