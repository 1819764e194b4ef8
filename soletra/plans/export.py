"""Export Silver with Portuguese column names for analysts."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from soletra import storage
from soletra.errors import JobError, require_columns
from soletra.schema import SILVER_SCHEMA
from soletra.sources.panel import EXPORT_TABLE, find_panel
from soletra.sources.parquet import read_with_schema
from soletra.sources.sinks import write_partitioned
from soletra.sources.translation import PORTUGUESE_NAMES, translate

log = logging.getLogger(__name__)

EXPORT_SCHEMA = StructType(
    [
        StructField(PORTUGUESE_NAMES[field.name], field.dataType)
        for field in SILVER_SCHEMA
    ]
)


def export_translated(
    spark: SparkSession, locations: Sequence[str], export_folder: str
) -> int:
    """Write Silver with Portuguese column names, partitioned by year, and return the partition count."""
    panel = find_panel(spark, *locations)
    export_path = f"{export_folder}/{EXPORT_TABLE}"
    if storage.qualify_path(spark, panel.source) == storage.qualify_path(
        spark, export_path
    ):
        raise JobError(f"the export would replace its own source, {export_path}")
    require_columns(panel.rows, ["literacy_rate", "year"])
    export_df = translate(panel.rows.drop("row_no"), PORTUGUESE_NAMES)
    sort_columns = [
        column for column in ("sigla_uf", "id_municipio") if column in export_df.columns
    ]
    write_partitioned(export_df, export_path, ["ano"], sort_columns)
    partition_count = sum(
        name.startswith("ano=") for name in storage.list_names(spark, export_path)
    )
    log.info(
        "exported %s to %s in %d partitions", panel.source, export_path, partition_count
    )
    return partition_count


def read_export(spark: SparkSession, export_folder: str) -> DataFrame:
    """Read the table written by `export_translated`."""
    return read_with_schema(spark, f"{export_folder}/{EXPORT_TABLE}", EXPORT_SCHEMA)
