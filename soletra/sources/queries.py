"""Named queries over the raw files of a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from soletra import storage
from soletra.schema import EVENT_SCHEMA
from soletra.sources import csv_bytes, dataset, deliveries, landing


def source_file_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downloaded file selected for each source table in each delivery."""
    resolved_df = deliveries.resolve_files(
        dataset.table(spark, data_dir, "download_files")
    )
    deliveries.warn_of_ambiguous_files(resolved_df)
    return resolved_df


def csv_text_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cells of the readable CSV downloads as strings, logging unreadable and Latin-1 files."""
    parsed_df = csv_bytes.parse_files(
        dataset.table(spark, data_dir, "download_files").drop("folder")
    )
    csv_bytes.warn_of_irregular_files(parsed_df)
    return csv_bytes.text_cells(parsed_df)


def csv_header_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized column name for each header field in the readable downloads."""
    return csv_bytes.header_names(dataset.table(spark, data_dir, "download_files"))


def landed_jsonl_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landing files into typed events, flagging and quarantining corrupt lines."""
    lines_df = landing.archive_lines(
        dataset.read_optional_table(spark, data_dir, "landing_files")
    )
    parsed_df = landing.parse_and_quarantine(
        lines_df, f"{storage.scratch_folder(spark, 'landing-scan')}/corrupt_lines"
    )
    return parsed_df.select("file_id", "line_no", "dt", "corrupt", *EVENT_SCHEMA.names)
