"""Named queries that run the batch jobs on a dataset folder. Any output is written to new scratch folders."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from soletra import storage
from soletra.plans import (
    cleaning,
    dashboard,
    delivery_silver,
    export,
    gold,
    repair,
    serving,
    silver,
)
from soletra.plans.medallion import Lake
from soletra.schema import KEY
from soletra.sources import dataset
from soletra.sources.sinks import write_partitioned

log = logging.getLogger(__name__)


def _load_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_municipalities(
        dataset.table(spark, data_dir, "municipality_directory")
    )


def _load_municipality_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_targets(
        dataset.table(spark, data_dir, "municipality_targets"), "municipality"
    )


def _load_merged_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    results_df = clean_municipality_results(spark, data_dir)
    projected_df = results_df.select(
        "line_no", *KEY, "literacy_rate", "avg_portuguese_score", "source"
    )
    return silver.merge_measurements(projected_df, clean_events(spark, data_dir))


def _publish_gold_table(
    spark: SparkSession, data_dir: str, table: gold.GoldTable
) -> DataFrame:
    folder = storage.scratch_folder(spark, "gold")
    table.write(dataset.panel(spark, data_dir), folder)
    return table.read(spark, folder)


def _build_gold_folder(spark: SparkSession, data_dir: str) -> str:
    folder = storage.scratch_folder(spark, "gold")
    gold.build_gold(spark, dataset.path(data_dir, "literacy_panel"), folder)
    return folder


def clean_municipality_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipality directory deduplicated by normalized id."""
    return _load_municipalities(spark, data_dir).drop("copies")


def clean_municipality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipal network's official results with typed columns."""
    return cleaning.clean_results(
        dataset.table(spark, data_dir, "municipality_results")
    )


def clean_municipality_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed municipal targets deduplicated by municipality and year, and log the number of duplicates removed."""
    targets_df = _load_municipality_targets(spark, data_dir)
    duplicate_count = targets_df.selectExpr("coalesce(sum(copies - 1), 0)").first()[0]
    log.info(
        "removed %d rows that repeat a key of the municipal targets", duplicate_count
    )
    return targets_df.drop("copies")


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed events with normalized ids and UTC timestamps."""
    return cleaning.clean_events(dataset.table(spark, data_dir, "measurement_events"))


def batch_stream_priority_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priority measurement per municipality and year, with batch and event candidate counts."""
    measurement_columns = "literacy_rate", "avg_portuguese_score", "source", "event_id"
    return _load_merged_measurements(spark, data_dir).select(
        *KEY, *measurement_columns, "batch_rows", "event_rows"
    )


def dedup_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each deduplication step of the Silver build."""
    return silver.dedup_statistics(
        _load_municipalities(spark, data_dir),
        _load_municipality_targets(spark, data_dir),
        _load_merged_measurements(spark, data_dir),
    )


def silver_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the merged rows dropped by each Silver validation rule."""
    states_df = cleaning.clean_states(dataset.table(spark, data_dir, "state_directory"))
    return silver.drop_audit(
        silver.with_location(
            _load_merged_measurements(spark, data_dir),
            _load_municipalities(spark, data_dir),
            states_df,
        )
    )


def bronze_delivery_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return Silver rows per downloaded delivery; an unpublished delivery yields a single status row."""
    lake = Lake.under(storage.scratch_folder(spark, "deliveries"))
    statuses_df = delivery_silver.publish_deliveries(
        dataset.table(spark, data_dir, "download_files"), lake
    )
    published_df = delivery_silver.read_published(spark, lake.silver)
    return statuses_df.join(published_df, "delivery", "left").withColumnRenamed(
        "delivery", "folder"
    )


def silver_export_translated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the panel with Portuguese column names and read it back."""
    folder = storage.scratch_folder(spark, "export")
    export.export_translated(spark, [dataset.path(data_dir, "literacy_panel")], folder)
    return export.read_export(spark, folder)


def partition_rerun_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a partitioned copy of the panel and report which partitions were rewritten."""
    path = f"{storage.scratch_folder(spark, 'repair')}/panel"
    write_partitioned(dataset.table(spark, data_dir, "literacy_panel"), path)
    return repair.repair_partitions(spark, path).drop("avg_rate_before")


def gold_municipality_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish literacy rates and proficiency levels per municipality and year, and read them back."""
    return _publish_gold_table(spark, data_dir, gold.MUNICIPALITY_INDICATOR)


def gold_target_vs_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the comparison of results with targets and read it back."""
    return _publish_gold_table(spark, data_dir, gold.TARGET_VS_RESULT)


def gold_time_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the yearly national and state time series and read them back."""
    return _publish_gold_table(spark, data_dir, gold.TIME_EVOLUTION)


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three Gold tables and return row counts per table and partition."""
    return gold.describe_gold(spark, _build_gold_folder(spark, data_dir))


def gold_catalog_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold, register it in a new session catalog database, and rank states by querying the catalog table."""
    database = f"literacy_gold_{uuid.uuid4().hex}"
    serving.register_gold(spark, _build_gold_folder(spark, data_dir), database)
    return serving.state_means(spark, database, serving.PUBLISHED_YEAR)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold, read it back, and return the data points for every dashboard chart."""
    points_df, _ = dashboard.refresh_dashboard(
        spark, serving.GoldSources(folders=[_build_gold_folder(spark, data_dir)])
    )
    return points_df


def state_target_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's gap to target in the latest year that has targets."""
    return dashboard.state_target_gap(
        gold.target_vs_result(dataset.panel(spark, data_dir))
    )


def state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by mean literacy rate in the latest year."""
    return dashboard.state_ranking(dataset.panel(spark, data_dir))


def municipality_top_bottom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom 15 municipalities by literacy rate in the latest year."""
    return dashboard.top_and_bottom(dataset.panel(spark, data_dir))
