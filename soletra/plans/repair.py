"""Repair partitioned tables that contain duplicates from repeated loads."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soletra import storage
from soletra.errors import require_columns
from soletra.functions.parsing import identifier, null_if_nan
from soletra.operators.dedup import keep_last_loaded
from soletra.operators.reshape import union_all
from soletra.plans import gold
from soletra.plans.silver import read_silver
from soletra.schema import PARTITION_COLUMNS
from soletra.session import run_concurrently
from soletra.sources.panel import SILVER_TABLE, as_panel
from soletra.sources.parquet import read_with_schema, read_with_merged_schema
from soletra.sources.sinks import filter_partitions, partitions_of, write_partitioned

log = logging.getLogger(__name__)

_PARTITIONED_KEY = (*PARTITION_COLUMNS, "municipality_id")
# Table readers skip folders whose names start with an underscore.
_RECOVERY_FOLDER = "_repair"
_RECOVERED = "_RECOVERED"
_MEAN_RATE_EXPR = f"avg({null_if_nan('literacy_rate')})"


def repair_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Deduplicate a table partitioned by year and state after repeated loads, and return a per-partition report.

    If the table has `row_no`, keep the last loaded row per municipality in each partition. Otherwise, as in Silver
    and Gold, the load order is unknown, so only exact duplicate rows are removed.

    Only partitions with duplicates are rewritten. Partition overwrites are not atomic, so the deduplicated rows
    are first saved to a recovery folder inside the table's folder. Recovery data left by an interrupted repair
    is merged back in on the next run, so no rows are lost.
    """
    pending_folders = [
        folder
        for folder in storage.finished_folders(spark, f"{path}/{_RECOVERY_FOLDER}")
        if not storage.exists(spark, f"{folder}/{_RECOVERED}")
    ]
    recovered_dfs = [
        read_with_merged_schema(spark, folder) for folder in pending_folders
    ]
    existing_df = (
        read_with_schema(spark, path, recovered_dfs[0].schema)
        if recovered_dfs
        else read_with_merged_schema(spark, path)
    )
    require_columns(existing_df, ["literacy_rate", *_PARTITIONED_KEY])
    df = existing_df
    has_row_no = "row_no" in existing_df.columns
    for recovered_df in recovered_dfs:
        df = df.unionByName(recovered_df.select(*df.columns).subtract(df))

    dedup_key = (
        "municipality_id" if has_row_no else ", ".join(map(identifier, df.columns))
    )
    agg_exprs = (
        "count(*) AS rows_before",
        f"count(DISTINCT struct({dedup_key})) AS kept",
        f"{_MEAN_RATE_EXPR} AS avg_rate_before",
    )
    stats_before_df = storage.checkpointed(
        df.groupBy(*PARTITION_COLUMNS).agg(*map(F.expr, agg_exprs))
    )
    affected_partitions = partitions_of(
        stats_before_df.filter("rows_before > kept")
    ).union(*map(partitions_of, recovered_dfs))
    if affected_partitions:
        affected_df = filter_partitions(df, affected_partitions)
        deduplicated_df = (
            keep_last_loaded(affected_df, _PARTITIONED_KEY)
            if has_row_no
            else affected_df.distinct()
        )
        with storage.recovery_folder(
            spark, f"{path}/{_RECOVERY_FOLDER}"
        ) as recovery_path:
            deduplicated_df.select(*df.columns).write.parquet(recovery_path)
            write_partitioned(
                read_with_schema(spark, recovery_path, df.schema),
                path,
                keep_other_partitions=True,
            )
    for folder in pending_folders:
        storage.write_text(spark, f"{folder}/{_RECOVERED}", "")
    log.info("rewrote %d partitions of %s", len(affected_partitions), path)

    stats_after_df = (
        read_with_schema(spark, path, df.schema)
        .groupBy(F.struct(*PARTITION_COLUMNS).alias("partition"))
        .agg(
            F.expr("count(*) AS rows_after"),
            F.expr(f"{_MEAN_RATE_EXPR} AS avg_rate_after"),
        )
    )
    return stats_before_df.join(
        stats_after_df, F.struct(*PARTITION_COLUMNS) == F.col("partition")
    ).selectExpr(
        *PARTITION_COLUMNS,
        *(
            "rows_before",
            "rows_after",
            "rows_after < rows_before AS rewritten",
            "avg_rate_before",
            "avg_rate_after",
        ),
    )


def repair_layers(
    spark: SparkSession, silver_folder: str, gold_folder: str
) -> DataFrame:
    """Repair Silver and both partitioned Gold tables, and rebuild the time series from the repaired Silver.

    Bronze is not required. Return the union of the `repair_partitions` reports with a `table_name` column.
    """
    paths = {
        table.name: f"{gold_folder}/{table.name}"
        for table in gold.GOLD_TABLES
        if table.partition_by
    }
    paths["silver"] = f"{silver_folder}/{SILVER_TABLE}"
    report_dfs = run_concurrently(
        spark, lambda path: repair_partitions(spark, path), paths.values()
    )
    gold.TIME_EVOLUTION.write(as_panel(read_silver(spark, silver_folder)), gold_folder)
    return union_all(
        [
            report_df.selectExpr(f"'{name}' AS table_name", "*")
            for name, report_df in zip(paths, report_dfs)
        ]
    )
