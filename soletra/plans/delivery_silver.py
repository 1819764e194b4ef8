"""Build Silver from downloaded files, processing each delivery independently within a single query plan.

Every key includes `delivery`, so deliveries stay isolated even when they share municipalities.
"""

import logging
from datetime import UTC, datetime
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from soletra import storage
from soletra.errors import JobError
from soletra.functions.parsing import to_sql_literals
from soletra.operators.reshape import union_all
from soletra.plans import bronze, silver
from soletra.plans.cleaning import MUNICIPAL_NETWORK, CleanTables, clean_tables
from soletra.plans.medallion import Lake
from soletra.quality.checks import standard_checks
from soletra.quality.grouped import validate_groups
from soletra.schema import SILVER_SCHEMA, TEXT
from soletra.session import run_concurrently
from soletra.sources.deliveries import (
    MUNICIPALITY_RESULTS,
    SOURCE_TABLES,
    STATE_RESULTS,
    STATES,
)
from soletra.sources.panel import SILVER_TABLE
from soletra.sources.parquet import read_with_schema
from soletra.sources.sinks import write_partitioned, write_table

log = logging.getLogger(__name__)

PUBLISHED = "published"
# Source columns required to build Silver. State results without a network column default to the municipal network.
_REQUIRED_COLUMNS = {source: source.columns for source in SOURCE_TABLES} | {
    STATES: ("sigla",),
    MUNICIPALITY_RESULTS: tuple(
        column for column in MUNICIPALITY_RESULTS.columns if column != "serie"
    ),
    STATE_RESULTS: ("ano", "sigla_uf", "taxa_alfabetizacao"),
}


def _summarize_ingest_report(report_df: DataFrame) -> DataFrame:
    """Return each delivery's failure reason (`stopped`), if any, and whether its state results have a network column."""
    required_cases = " ".join(
        f"WHEN '{source.name}' THEN array({to_sql_literals(columns)})"
        for source, columns in _REQUIRED_COLUMNS.items()
    )
    has_missing_column = (
        f"size(array_except(CASE table_name {required_cases} END, present)) > 0"
    )
    failure_expr = f"CASE WHEN NOT every(folder_ok) THEN 'ingest_failed' WHEN any({has_missing_column}) THEN 'missing_column' END"
    has_network = (
        f"any(table_name = '{STATE_RESULTS.name}' AND array_contains(present, 'rede'))"
    )
    parsed_df = report_df.selectExpr(
        "*", "folder AS delivery", "split(column_names, ',') AS present"
    )
    return parsed_df.groupBy("delivery").agg(
        F.expr(f"{failure_expr} AS stopped"), F.expr(f"{has_network} AS by_network")
    )


def _clean_deliveries(ingest_summary_df: DataFrame, bronze_folder: str) -> CleanTables:
    valid_deliveries_df = ingest_summary_df.filter("stopped IS NULL").drop("stopped")
    bronze_tables = {
        source: bronze.read_deliveries(
            ingest_summary_df.sparkSession, bronze_folder, source
        ).join(valid_deliveries_df, "delivery")
        for source in SOURCE_TABLES
    }
    network_expr = F.expr(f"IF(by_network, rede, '{MUNICIPAL_NETWORK}')")
    return clean_tables(
        bronze_tables
        | {STATE_RESULTS: bronze_tables[STATE_RESULTS].withColumn("rede", network_expr)}
    )


def _row_counts(enriched_df: DataFrame, tables: CleanTables) -> DataFrame:
    """Count rows per delivery and outcome, including rows removed as duplicates."""
    unpivot_expr = "stack(2, outcome, 1L, 'duplicates_in_results', batch_rows - 1) AS (outcome, row_count)"
    lookups = {
        "directory": tables.municipalities,
        "targets": tables.municipality_targets,
    }
    duplicate_counts = [
        df.selectExpr(
            "delivery", f"'duplicates_in_{name}' AS outcome", "copies - 1 AS row_count"
        )
        for name, df in lookups.items()
    ]
    by_outcome = union_all(
        [enriched_df.selectExpr("delivery", unpivot_expr), *duplicate_counts]
    ).groupBy("delivery", "outcome")
    return by_outcome.agg(F.expr("sum(row_count) AS row_count"))


def publish_deliveries(
    files_df: DataFrame, lake: Lake, delivery: str | None = None
) -> DataFrame:
    """Overwrite the lake's Bronze and Silver with all downloaded deliveries, or only `delivery` if given.

    Return each `delivery` with its `status`, the first that applies of 'ingest_failed', 'missing_column', 'empty',
    'gate_failed' and 'published'; only published deliveries have rows in Silver. Write the row counts, and one JSON
    line per delivery that reaches the quality gate, to `lake.reports`. Use `require_published` to raise on failures.
    """
    selected_df = (
        files_df if delivery is None else files_df.filter(F.col("folder") == delivery)
    )
    ingest_summary_df = storage.stage_to_parquet(
        _summarize_ingest_report(bronze.ingest_downloads(selected_df, lake.bronze)),
        "intake",
    )
    tables = silver.with_staged_lookups(
        _clean_deliveries(ingest_summary_df, lake.bronze)
    )
    checks = standard_checks(tables.municipalities, within=["delivery"])
    now = datetime.now(UTC)
    with storage.staging(
        silver.merge_and_enrich(tables, None), "silver"
    ) as enriched_df:
        valid_df = silver.select_valid_rows(enriched_df)
        quality_reports_df = storage.stage_to_parquet(
            validate_groups(valid_df, "delivery", checks), "reports"
        )
        passed_df = valid_df.join(
            quality_reports_df.filter("status = 'PASSED'"), "delivery", "semi"
        )
        write_tasks = (
            lambda: quality_reports_df.write.json(
                f"{lake.reports}/deliveries-{now:%Y%m%dT%H%M%S.%fZ}"
            ),
            lambda: write_table(
                _row_counts(enriched_df, tables), f"{lake.reports}/delivery_row_counts"
            ),
            lambda: write_partitioned(
                passed_df,
                f"{lake.silver}/{SILVER_TABLE}",
                order=["delivery", "municipality_id"],
            ),
        )
        run_concurrently(files_df.sparkSession, call, write_tasks)
    gate_status_expr = f"CASE status WHEN 'PASSED' THEN '{PUBLISHED}' WHEN 'FAILED' THEN 'gate_failed' ELSE 'empty' END"
    status_expr = f"coalesce(stopped, {gate_status_expr}) AS status"
    statuses_df = ingest_summary_df.join(
        quality_reports_df, "delivery", "left"
    ).selectExpr("delivery", status_expr)
    log.info(
        "deliveries by status: %s",
        dict(statuses_df.groupBy("status").count().collect()),
    )
    return statuses_df


def require_published(statuses_df: DataFrame) -> None:
    """Raise `JobError` if there are no deliveries or any delivery was not published."""
    failure_expr = f"IF(status = '{PUBLISHED}', NULL, concat(delivery, ': ', status))"
    delivery_count, failure_count, example = statuses_df.selectExpr(
        "count(*)", f"count({failure_expr})", f"min({failure_expr})"
    ).first()
    if not delivery_count:
        raise JobError("there is no such delivery")
    if failure_count:
        raise JobError(
            f"{failure_count} of {delivery_count} deliveries were not published, such as {example}"
        )


def read_published(spark: SparkSession, silver_folder: str) -> DataFrame:
    """Read the table written by `publish_deliveries`: a `delivery` column followed by the Silver columns."""
    return read_with_schema(
        spark,
        f"{silver_folder}/{SILVER_TABLE}",
        StructType([StructField("delivery", TEXT), *SILVER_SCHEMA]),
    )
