"""Idempotent table writers. Each overwrites previous output, so rerunning a job never duplicates rows."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from soletra.schema import PARTITION_COLUMNS


def write_table(rows: DataFrame, path: str) -> None:
    """Write an unpartitioned Parquet table."""
    rows.write.mode("overwrite").parquet(path)


def write_summary(rows: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write a pre-aggregated table as a single sorted Parquet file."""
    write_table(rows.repartition(1).sortWithinPartitions(*order), path)


def write_partitioned(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = PARTITION_COLUMNS,
    order: Sequence[str] = ("municipality_id",),
    keep_other_partitions: bool = False,
) -> None:
    """Write Parquet with Hive-style partitioning, sorting each file by `order`.

    Rebalancing writes small partitions as single files and splits large ones across tasks.
    `keep_other_partitions` enables dynamic partition overwrite, replacing only the partitions present in `rows`.
    Empty-string partition values would be read back as null, so they fail the write before anything is overwritten.
    """
    for column in (
        name
        for name, dtype in rows.dtypes
        if name in partition_by and dtype == "string"
    ):
        empty_value_error = F.raise_error(f"an empty {column} cannot name a partition")
        rows = rows.withColumn(
            column,
            F.when(F.col(column) == "", empty_value_error).otherwise(F.col(column)),
        )
    (
        rows.hint("rebalance", *partition_by)
        .sortWithinPartitions(*partition_by, *order)
        .write.mode("overwrite")
        .option(
            "partitionOverwriteMode", "dynamic" if keep_other_partitions else "static"
        )
        .partitionBy(*partition_by)
        .parquet(path)
    )


def partitions_of(rows: DataFrame) -> set[Row]:
    """Collect the distinct (year, state) partition values in `rows`, one per partition folder."""
    return set(rows.select(*PARTITION_COLUMNS).distinct().collect())


def filter_partitions(df: DataFrame, partitions: Iterable[Row]) -> DataFrame:
    """Filter to the given partitions using a predicate that supports partition pruning."""
    values_json = json.dumps(
        [
            {column: partition[column] for column in PARTITION_COLUMNS}
            for partition in partitions
        ]
    )
    struct_type = df.select(*PARTITION_COLUMNS).schema.simpleString()
    return df.filter(
        F.array_contains(
            F.from_json(F.lit(values_json), f"array<{struct_type}>"),
            F.struct(*PARTITION_COLUMNS),
        )
    )
