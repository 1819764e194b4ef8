"""Read JSON Lines from the landing folder. Malformed lines are flagged and quarantined without failing the read."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from soletra import storage
from soletra.functions.parsing import trim_whitespace
from soletra.schema import EVENT_SCHEMA, TEXT, table_schema
from soletra.session import empty_frame
from soletra.sources.json_events import event_fields, with_json
from soletra.sources.sinks import write_table

_FILE_EXTENSIONS = ("json", "ndjson", "jsonl")
_DATE_PARTITION_PATTERN = r"/dt=(\d{4}-\d\d-\d\d)/"


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Recursively read JSON Lines files into `file_path` and `line` columns."""
    extension_globs = [
        "*." + "".join(f"[{char}{char.upper()}]" for char in ext)
        for ext in _FILE_EXTENSIONS
    ]
    glob_filter = "{" + ",".join(extension_globs) + "}"
    lines_df = reader.text(
        folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=glob_filter
    )
    return lines_df.selectExpr("_metadata.file_path", "value AS line")


def archive_lines(files_df: DataFrame) -> DataFrame:
    """Explode a table of JSON Lines files into numbered lines, rebalancing to avoid skew from large files."""
    return (
        files_df.filter(rf"file_path RLIKE r'(?i)\.({'|'.join(_FILE_EXTENSIONS)})\z'")
        .selectExpr(
            "file_id",
            "file_path",
            r"posexplode(split(content, '\n')) AS (position, line)",
        )
        .selectExpr("file_id", "file_path", "position + 1L AS line_no", "line")
        .hint("rebalance")
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and add the landing date `dt`, a `corrupt` flag and the event fields."""
    parsed_df = with_json(
        lines_df.filter(f"{trim_whitespace('line')} != ''"), "line"
    ).selectExpr(
        "*",
        f"try_cast(regexp_extract('/' || file_path, r'{_DATE_PARTITION_PATTERN}') AS DATE) AS dt",
        "json_kind IS DISTINCT FROM 'object' AS corrupt",
    )
    return event_fields(parsed_df, "line", *lines_df.columns, "dt", "corrupt")


def parse_and_quarantine(lines_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse the lines once, quarantine corrupt ones with their source file and raw text, and return all rows."""
    parsed_df = parse_lines(lines_df)
    other_columns = [column for column in parsed_df.columns if column != "line"]
    staged_df = storage.stage_to_parquet(
        parsed_df.selectExpr(*other_columns, "IF(corrupt, line, NULL) AS line"),
        "landed-lines",
    )
    write_table(staged_df.filter("corrupt").select(*lines_df.columns), quarantine_path)
    return staged_df


def well_formed_events(parsed_df: DataFrame) -> DataFrame:
    """Return the non-corrupt events with their sequence number and landing date."""
    return parsed_df.filter("NOT corrupt").select(
        "sequence_number", "dt", *EVENT_SCHEMA.names
    )


def landed_events(spark: SparkSession, folder: str, quarantine_path: str) -> DataFrame:
    """Read the well-formed events in a landing folder, or return an empty DataFrame if it does not exist."""
    if storage.exists(spark, folder):
        return well_formed_events(
            parse_and_quarantine(read_lines(spark.read, folder), quarantine_path)
        )
    return well_formed_events(
        parse_lines(empty_frame(spark, table_schema(file_path=TEXT, line=TEXT)))
    )
