"""Gold serving layer: external catalog tables, the published query, and loading with fallback."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from soletra import storage
from soletra.errors import JobError, MissingInputError
from soletra.functions.parsing import identifier, to_sql_literals
from soletra.plans.gold import GOLD_TABLES, MUNICIPALITY_INDICATOR, GoldTable
from soletra.session import run_concurrently
from soletra.sources.csv_files import read_text_export
from soletra.sources.fallback import LoadedTable, load_first_non_empty, cast_to_schema

PUBLISHED_YEAR = 2024
_STATE_MEANS_SQL = """
    SELECT state_code, year, avg(literacy_rate) AS avg_rate,
           row_number() OVER (PARTITION BY year ORDER BY avg(literacy_rate) DESC NULLS LAST, state_code) AS rank_no
    FROM IDENTIFIER(:table)
    WHERE year = :year
    GROUP BY state_code, year
"""


def _catalog_name(database: str, table: GoldTable) -> str:
    return f"{identifier(database)}.{table.name}"


def register_gold(spark: SparkSession, gold_folder: str, database: str) -> None:
    """Register the Gold folders as external tables in the session catalog and sync their partitions.

    Rerun after every build. If a table with the same name points elsewhere, raise `JobError` instead of replacing it.
    """
    root = storage.qualify_path(spark, gold_folder)
    # Give the database a separate location so that dropping it does not delete the table data.
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {identifier(database)} LOCATION {to_sql_literals([f'{root}/_database'])}"
    )

    def register_table(table: GoldTable) -> None:
        name = _catalog_name(database, table)
        location = f"{root}/{table.name}"
        if spark.catalog.tableExists(name):
            location_row = (
                spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
                .filter("col_name = 'Location'")
                .first()
            )
            if (
                location_row is None
                or storage.qualify_path(spark, location_row.data_type) != location
            ):
                raise JobError(
                    f"{name} already exists and does not point to {location}"
                )
        else:
            partition_clause = (
                f"PARTITIONED BY ({', '.join(table.partition_by)})"
                if table.partition_by
                else ""
            )
            spark.sql(
                f"CREATE EXTERNAL TABLE IF NOT EXISTS {name} ({table.schema.toDDL()}) "
                f"USING PARQUET {partition_clause} LOCATION {to_sql_literals([location])}"
            )
        spark.sql(
            f"REPAIR TABLE {name} SYNC PARTITIONS"
            if table.partition_by
            else f"REFRESH TABLE {name}"
        )

    run_concurrently(spark, register_table, GOLD_TABLES)


def state_means(spark: SparkSession, database: str, year: int) -> DataFrame:
    """Run the published query: rank states by mean literacy rate in `year`, scanning only that year's partitions."""
    return spark.sql(
        _STATE_MEANS_SQL,
        {"table": _catalog_name(database, MUNICIPALITY_INDICATOR), "year": year},
    )


@dataclass(frozen=True)
class GoldSources:
    """Gold data sources in priority order: a catalog database, Parquet folders, then a CSV export."""

    database: str | None = None
    folders: Sequence[str] = ()
    text_export: str | None = None

    def load(self, spark: SparkSession, table: GoldTable) -> LoadedTable:
        """Load the table with its declared schema from the first non-empty source."""
        loaders = {}
        if self.database:
            loaders["catalog"] = partial(self._from_catalog, spark, table)
        for position, folder in enumerate(self.folders, 1):
            loaders["folder" if position == 1 else f"folder_{position}"] = partial(
                table.read, spark, folder
            )
        if self.text_export:
            loaders["text_export"] = partial(self._from_text, spark, table)
        return load_first_non_empty(table.name, loaders)

    def _from_catalog(self, spark: SparkSession, table: GoldTable) -> DataFrame:
        name = _catalog_name(self.database, table)
        if not spark.catalog.tableExists(name):
            raise MissingInputError(f"{name} is not registered")
        return spark.table(name).selectExpr(*table.schema.names)

    def _from_text(self, spark: SparkSession, table: GoldTable) -> DataFrame:
        return cast_to_schema(
            read_text_export(spark, f"{self.text_export}/{table.name}"), table.schema
        )
