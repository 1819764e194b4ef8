"""Read CSV data of any size from a single file (plain or gzip) or a folder of part files with the same header.

Spark's CSV source skips whitespace-only lines, treats a bare CR as a line ending, ignores unclosed quotes and
reads each multiline file in a single task. This module instead reads lines as text and parses them with SQL
expressions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soletra import storage
from soletra.errors import JOB_FAILURES, JobError, summarize_error, is_input_error
from soletra.functions.headers import normalize_header
from soletra.functions.parsing import identifier, null_if_marker
from soletra.operators.ranking import running_totals, with_row_number

_TO_CLOSING_QUOTE = '(?:[^"]++|"")*+'
_CLOSED_FIELD = f'(?:"{_TO_CLOSING_QUOTE}"|(?!"))[^,]*+'
_ENDS_INSIDE_QUOTES = rf'^(?:{_CLOSED_FIELD},)*+"{_TO_CLOSING_QUOTE}\z'
# Spark reads a quoted empty string as null unless `nullValue` is set to a sentinel that never occurs in the data.
_NULL_SENTINEL = "\x00null\x00"


class UnreadableFileError(JobError):
    """Raised when a CSV file cannot be read or parsed."""


def _ends_inside_quotes(text_expr: str) -> str:
    return f"""(contains({text_expr}, '"') AND {text_expr} RLIKE r'{_ENDS_INSIDE_QUOTES}')"""


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as undecoded `text` without the trailing LF, with a `position` that sorts in file order."""
    position_expr = "struct(_metadata.file_name, _metadata.file_block_start, monotonically_increasing_id() AS row)"
    try:
        lines = spark.read.text(path, lineSep="\n").selectExpr(
            f"{position_expr} AS position", "value AS text"
        )
        return storage.stage_to_parquet(lines, "csv-lines")
    except JOB_FAILURES as error:
        if not is_input_error(error):
            raise
        raise UnreadableFileError(f"{path}: {summarize_error(error)}") from error


def _join_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records without a sequential scan of the file.

    Each line either preserves the quote state, toggles it, or resets it to a value independent of earlier lines.
    The state after a line is therefore the parity of the running sum of `flip`, starting at the last reset.
    """
    open_from_outside = _ends_inside_quotes("text")
    open_from_inside = _ends_inside_quotes("""concat('"', text)""")
    transitions = lines.selectExpr(
        "*",
        "position.file_name",
        f"int({open_from_outside}) AS flip",
        f"int({open_from_outside} = {open_from_inside}) AS decides",
    )
    segments = running_totals(transitions, ["file_name"], ["position"], ["decides"])
    quote_states = running_totals(
        segments, ["file_name", "decides_upto"], ["position"], ["flip"]
    )
    boundaries = running_totals(
        quote_states.selectExpr("*", "1 - flip_upto % 2 AS ends"),
        ["file_name"],
        ["position"],
        ["ends"],
    )
    text_expr = F.expr(
        r"array_join(sort_array(collect_list(struct(position, text))).text, '\n') AS text"
    )
    records = boundaries.groupBy("file_name", F.expr("ends_upto - ends")).agg(
        F.min("position").alias("position"), text_expr
    )
    return storage.stage_to_parquet(records.select("position", "text"), "csv-records")


def _split_fields_expr(record: str) -> str:
    """Build a SQL expression that splits a record into fields, preserving any text after a closing quote."""
    quoted_text, suffix = (
        f"""regexp_extract(field, r'(?s)^"({_TO_CLOSING_QUOTE})"(.*)', {group})"""
        for group in (1, 2)
    )
    unquoted = f"""IF(startswith(field, '"'), concat(replace({quoted_text}, r'""', '"'), {suffix}), field)"""
    fields = f"regexp_extract_all(concat({record}, ','), r'({_CLOSED_FIELD}),')"
    return f"""IF(contains({record}, '"'), transform({fields}, field -> {unquoted}), split({record}, ','))"""


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the `position` and `cells` of each non-empty record. `is_open` flags an unclosed quote at EOF."""
    lines = _read_lines(spark, path)
    is_utf8, is_multiline = lines.selectExpr(
        "every(is_valid_utf8(text))", f"any({_ends_inside_quotes('text')})"
    ).first()
    decoded = (
        lines
        if is_utf8
        else lines.withColumn("text", F.expr("decode(binary(text), 'ISO-8859-1')"))
    )
    records = _join_multiline_records(decoded) if is_multiline else decoded
    return (
        records.withColumn(
            "text",
            F.expr(r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)"),
        )
        .filter("text != ''")
        .selectExpr(
            "position",
            f"{_split_fields_expr('text')} AS cells",
            f"{_ends_inside_quotes('text')} AS is_open",
        )
    )


def _column_names(part_summaries: DataFrame, path: str) -> list[str]:
    """Return the normalized column names, or raise `UnreadableFileError` if the summaries show malformed input."""
    header, max_header, max_field_count, has_unclosed_quote = part_summaries.selectExpr(
        "min(first.cells)", "max(first.cells)", "max(widest)", "any(is_open)"
    ).first()
    names = [normalize_header(name) for name in header or ()]
    error_conditions = {
        "a quote is never closed": has_unclosed_quote,
        "there is no header": not names,
        "its parts have different headers": header != max_header,
        "a record is longer than the header": names and max_field_count > len(names),
        f"headers collide in {','.join(names)}": len(set(names)) < len(names),
    }
    for message, failed in error_conditions.items():
        if failed:
            raise UnreadableFileError(f"{path}: {message}")
    return names


def read_source_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV columns as strings with normalized names, converting null markers and adding `line_no` for file order.

    Falls back to Latin-1 if any of the input is invalid UTF-8. Uncompressed files are split across tasks.
    The whole input is validated eagerly, so malformed files raise `UnreadableFileError` before output is written.
    """
    records = _read_records(spark, path)
    summary_exprs = (
        "min(struct(position, cells)) AS first",
        "max(size(cells)) AS widest",
        "any(is_open) AS is_open",
    )
    part_summaries = storage.stage_to_parquet(
        records.groupBy("position.file_name").agg(*map(F.expr, summary_exprs)),
        "csv-headers",
    )
    names = _column_names(part_summaries, path)
    column_exprs = [
        f"{null_if_marker(f'get(cells, {index})')} AS {identifier(name)}"
        for index, name in enumerate(names)
    ]
    df = records.join(
        part_summaries.select("first.position"), "position", "anti"
    ).selectExpr("position AS _position", *column_exprs)
    if "line_no" in names:
        return df.withColumn("line_no", F.expr("try_cast(line_no AS BIGINT)")).drop(
            "_position"
        )
    return with_row_number(df, "line_no", ["_position"]).drop("_position")


def read_text_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a query engine's CSV export as raw strings. An empty field is null and `""` is an empty string."""
    return spark.read.csv(
        path, header=True, escape='"', multiLine=True, nullValue=_NULL_SENTINEL
    )
