"""Hybrid pipeline: ingest stream records into the landing folder, then run the batch stages on all landed data."""

from pyspark.sql import DataFrame

from soletra.plans import gold, silver
from soletra.plans.cleaning import CleanTables
from soletra.plans.medallion import Lake
from soletra.sources.landing import landed_events
from soletra.sources.parquet import read_with_schema
from soletra.sources.sinks import write_partitioned
from soletra.streaming.records import land_records
from soletra.streaming.runner import catch_up


def records_to_gold(
    records_df: DataFrame, tables: CleanTables, lake: Lake, job_folder: str
) -> DataFrame:
    """Ingest a record stream, validate and write Silver, and publish the target comparison with each row's source.

    Reruns with the same job folder ingest only new records, even after an interruption, and rebuild Silver and Gold.
    """
    spark = records_df.sparkSession
    output_path = f"{lake.gold}/{gold.TARGET_VS_RESULT.name}"
    catch_up(land_records(records_df, lake.landing, job_folder))
    events_df = landed_events(spark, lake.landing, f"{lake.reports}/corrupt_lines")
    silver.build_silver(tables, events_df, lake.silver, lake.reports)
    comparison_df = gold.target_vs_result(
        silver.read_silver(spark, lake.silver), "source"
    )
    write_partitioned(comparison_df, output_path)
    return read_with_schema(spark, output_path, comparison_df.schema)
