"""Decode stream records, ingest the valid ones into Bronze, and count records per delivery."""

import logging
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from soletra import storage
from soletra.schema import BOOLEAN, LONG, TEXT, table_schema
from soletra.session import run_concurrently, small_frame
from soletra.sources.json_events import SEQUENCE_FIELD, with_json
from soletra.streaming.runner import for_each_batch, job_id
from soletra.streaming.tables import AppendTable, KeyedTable

log = logging.getLogger(__name__)

_COUNT_EXPRS = {
    "records_received": "count(*)",
    "records_written": "count_if(reason IS NULL)",
    "errors": "count(reason)",
}
_BATCH_COUNTS_SCHEMA = table_schema(batch_no=LONG, **dict.fromkeys(_COUNT_EXPRS, LONG))
_DELIVERY_COUNTS_SCHEMA = table_schema(
    request_id=TEXT, **dict.fromkeys(_COUNT_EXPRS, LONG), landed=BOOLEAN
)
_REJECTED_SCHEMA = table_schema(
    sequence_number=LONG, request_id=TEXT, reason=TEXT, payload_base64=TEXT
)


def decode(records_df: DataFrame) -> DataFrame:
    """Add the decoded `payload`, its `json_kind`, and a rejection `reason` that is null for valid records.

    Any single non-null JSON value is valid. Event fields are validated later, in Silver.
    """
    is_base64 = r"length(payload_base64) % 4 = 0 AND payload_base64 RLIKE r'^[A-Za-z0-9+/]*+={0,2}\z'"
    decoded_df = records_df.selectExpr(
        "*", f"string(unbase64(IF({is_base64}, payload_base64, NULL))) AS payload"
    )
    reason_expr = """CASE
        WHEN coalesce(payload_base64, '') = '' THEN 'no_data'
        WHEN payload IS NULL THEN 'bad_base64'
        WHEN NOT is_valid_utf8(payload) THEN 'bad_utf8'
        WHEN json_kind IS NULL THEN 'bad_json'
        WHEN json_kind = 'null' THEN 'json_null'
    END AS reason"""
    return with_json(decoded_df, "payload").selectExpr(
        *decoded_df.columns, "json_kind", reason_expr
    )


def _count_columns() -> list[Column]:
    return [
        F.expr(f"{count_expr} AS {name}") for name, count_expr in _COUNT_EXPRS.items()
    ]


def _to_json_lines(valid_df: DataFrame, batch_name: str) -> DataFrame:
    """Format each raw payload as a single JSON line, appending the sequence number as the last field.

    Non-object payloads are wrapped in an object. Line breaks are only whitespace in valid JSON, so are safe to replace.
    """
    text_expr = r"btrim(replace(replace(payload, '\r', ' '), '\n', ' '), ' \t') AS text"
    prefix_expr = r"""CASE
        WHEN json_kind != 'object' THEN concat('{"_payload":', text, ',')
        WHEN text RLIKE r'^\{\s*\}' THEN '{'
        ELSE concat(left(text, length(text) - 1), ',')
    END"""
    return valid_df.selectExpr(
        "arrived_at", "sequence_number", "json_kind", text_expr
    ).selectExpr(
        f"""concat({prefix_expr}, '"{SEQUENCE_FIELD}":', coalesce(string(sequence_number), 'null'), '}}') AS line""",
        "date(arrived_at) AS dt",
        f"'{batch_name}' AS batch",
    )


def rejected_records_table(spark: SparkSession, job_folder: str) -> AppendTable:
    """Return a landing job's quarantine table of rejected records and their rejection reasons."""
    return AppendTable(spark, f"{job_folder}/rejected_records", _REJECTED_SCHEMA)


def batch_counts_table(spark: SparkSession, job_folder: str) -> AppendTable:
    """Return a landing job's table of received, written and error counts per micro-batch."""
    return AppendTable(spark, f"{job_folder}/batch_counts", _BATCH_COUNTS_SCHEMA)


def land_records(
    records_df: DataFrame, landing_folder: str, job_folder: str
) -> DataStreamWriter:
    """Write valid records as JSON Lines under `dt=<UTC arrival date>` and quarantine invalid ones.

    Each (job, batch) overwrites its own partition, making replays idempotent. Payloads are written as text
    to preserve their content. Files become visible to readers once they are renamed to `.json`.
    """
    spark = records_df.sparkSession
    quarantine_table = rejected_records_table(spark, job_folder)
    counts_table = batch_counts_table(spark, job_folder)

    def write_json_lines(valid_df: DataFrame, batch_id: int) -> None:
        batch_name = f"{job_id(spark, job_folder)}-{batch_id}"
        writer = _to_json_lines(valid_df, batch_name).write.partitionBy("dt", "batch")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(
            landing_folder
        )
        storage.replace_file_suffixes(
            spark, landing_folder, f"dt=*/batch={batch_name}/part-*", ".txt", ".json"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            counts = {
                "batch_no": batch_id,
                **batch_df.agg(*_count_columns()).first().asDict(),
            }
            write_tasks = [
                lambda: counts_table.append(
                    small_frame(spark, [counts], _BATCH_COUNTS_SCHEMA), batch_id
                )
            ]
            if counts["records_written"]:
                write_tasks.append(
                    lambda: write_json_lines(
                        batch_df.filter("reason IS NULL"), batch_id
                    )
                )
            if counts["errors"]:
                write_tasks.append(
                    lambda: quarantine_table.append(
                        batch_df.filter("reason IS NOT NULL"), batch_id
                    )
                )
            run_concurrently(spark, call, write_tasks)
            log.info("landed %s", counts)
        finally:
            batch_df.unpersist()

    rejected_payload = F.expr("IF(reason IS NULL, NULL, payload_base64)")
    return for_each_batch(
        decode(records_df).withColumn("payload_base64", rejected_payload),
        job_folder,
        process_batch,
    )


def delivery_counts_table(spark: SparkSession, job_folder: str) -> KeyedTable:
    """Return the table maintained by `count_deliveries`."""
    return KeyedTable(
        spark, f"{job_folder}/delivery_counts", _DELIVERY_COUNTS_SCHEMA, ["request_id"]
    )


def count_deliveries(records_df: DataFrame, job_folder: str) -> DataStreamWriter:
    """Upsert running record counts for each delivery (`request_id`) across micro-batches."""
    counts_df = (
        decode(records_df)
        .groupBy("request_id")
        .agg(*_count_columns())
        .selectExpr("*", "records_written > 0 AS landed")
    )
    return for_each_batch(
        counts_df,
        job_folder,
        delivery_counts_table(records_df.sparkSession, job_folder).upsert,
    )
