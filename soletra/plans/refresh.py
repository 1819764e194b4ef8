"""Incrementally refresh one year of Silver and Gold, for example after its official results are published."""

from pyspark.sql import DataFrame

from soletra.plans import gold, silver
from soletra.plans.cleaning import CleanTables
from soletra.plans.medallion import Lake
from soletra.schema import DOUBLE, INT, KEY, SILVER_SCHEMA, TEXT, table_schema
from soletra.session import empty_frame, run_concurrently
from soletra.sources.panel import SILVER_TABLE, as_panel
from soletra.sources.parquet import read_with_schema
from soletra.sources.sinks import write_partitioned, write_table
from soletra.storage import exists

CHANGES_SCHEMA = table_schema(
    municipality_id=TEXT,
    year=INT,
    state_code=TEXT,
    change_type=TEXT,
    old_source=TEXT,
    old_rate=DOUBLE,
    new_source=TEXT,
    new_rate=DOUBLE,
)


def silver_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Diff two Silver snapshots, returning one row per key 'inserted', 'deleted' or 'updated' (in any column)."""
    old_df = before_df.selectExpr(
        *KEY, f"struct({', '.join(SILVER_SCHEMA.names)}) AS old"
    )
    new_df = after_df.selectExpr(
        *KEY, f"struct({', '.join(SILVER_SCHEMA.names)}) AS new"
    )
    return (
        old_df.join(new_df, list(KEY), "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *KEY,
            "coalesce(new, old).state_code",
            "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END",
            *("old.source", "old.literacy_rate", "new.source", "new.literacy_rate"),
        )
        .toDF(*CHANGES_SCHEMA.names)
    )


def refresh_year(
    tables: CleanTables, events_df: DataFrame | None, year: int, lake: Lake
) -> DataFrame:
    """Rebuild `year` from the current inputs and return the Silver changes, which are also written to `lake.reports`.

    Only that year's rows are merged and joined; other partitions are untouched. A failed quality check leaves both
    layers unchanged. The year's partitions are fully overwritten from the inputs, so an interrupted run is safe to retry.
    """
    spark = tables.results.sparkSession
    year_filter = f"year = {year:d}"
    silver_path = f"{lake.silver}/{SILVER_TABLE}"
    changes_path = f"{lake.reports}/changes_{year}"
    tables = CleanTables(
        *(df.filter(year_filter) if "year" in df.columns else df for df in tables)
    )
    existing_df = (
        silver.read_silver(spark, lake.silver)
        if exists(spark, silver_path)
        else empty_frame(spark, SILVER_SCHEMA)
    )

    def overwrite_year_partition(path: str) -> None:
        write_partitioned(
            dfs_by_path[path].drop("year"), f"{path}/year={year}", ["state_code"]
        )

    with silver.gated_rows(
        tables,
        None if events_df is None else events_df.filter(year_filter),
        lake.reports,
    ) as (valid_df, _, _):
        write_table(
            silver_changes(existing_df.filter(year_filter), valid_df), changes_path
        )
        dfs_by_path = {
            f"{lake.gold}/{table.name}": table.derive(valid_df)
            for table in gold.GOLD_TABLES
            if table.partition_by
        }
        dfs_by_path[silver_path] = valid_df
        run_concurrently(spark, overwrite_year_partition, dfs_by_path)
    gold.TIME_EVOLUTION.write(
        as_panel(silver.read_silver(spark, lake.silver)), lake.gold
    )
    return read_with_schema(spark, changes_path, CHANGES_SCHEMA)
