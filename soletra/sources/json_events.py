"""Strict parsing of JSON events using built-in Spark SQL functions that run in the JVM."""

from pyspark.sql import DataFrame

from soletra.functions.parsing import number, whole_number
from soletra.schema import DOUBLE, EVENT_SCHEMA, INT

# JSON field in which the landing job stores a record's stream sequence number.
SEQUENCE_FIELD = "_sequence_number"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_NUMBER_PARSERS = {INT: whole_number, DOUBLE: number}


def with_json(df: DataFrame, json_column: str) -> DataFrame:
    """Add `json_kind`: 'object', 'null' or 'other', or SQL NULL if `json_column` is not exactly one JSON value.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped in an array
    with its own hash appended as a sentinel. The sentinel is the second element only if the text is a single value.
    """
    sentinel = f"string(xxhash64({json_column}))"
    array_expr = f"from_json(concat('[', {json_column}, ',', {sentinel}, ']'), 'ARRAY<STRING>', {_STRICT_JSON_OPTIONS})"
    first_char = rf"left(btrim({json_column}, ' \t\r\n'), 1)"
    kind_expr = f"CASE {first_char} WHEN '{{' THEN 'object' WHEN 'n' THEN 'null' ELSE 'other' END"
    return df.selectExpr(
        "*",
        f"CASE WHEN get({array_expr}, 1) = {sentinel} THEN {kind_expr} END AS json_kind",
    )


def _text_field(json_column: str, field_name: str) -> str:
    """Build SQL to read a JSON string or integer as text. Numbers over 64 bits are reparsed to keep their digits."""
    variant_type = f"schema_of_variant(_raw.{field_name})"
    raw_text = f"from_json({json_column}, '{field_name} STRING').{field_name}"
    return rf"""CASE
        WHEN {variant_type} IN ('STRING', 'BIGINT') THEN try_cast(_raw.{field_name} AS STRING)
        WHEN {variant_type} RLIKE '^(DECIMAL|DOUBLE)' THEN regexp_substr({raw_text}, r'^-?\d+$')
    END"""


def event_fields(
    parsed_df: DataFrame, json_column: str, *passthrough_columns: str
) -> DataFrame:
    """Select `passthrough_columns`, `sequence_number` and the typed event fields from the output of `with_json`.

    A field that is missing or has the wrong type becomes null without affecting the others. For duplicate keys,
    the last value is used.
    """
    ddl_fields = [f"{SEQUENCE_FIELD} BIGINT"]
    text_exprs = []
    typed_exprs = []
    for field in EVENT_SCHEMA:
        name = field.name
        number_parser = _NUMBER_PARSERS.get(field.dataType)
        ddl_fields.append(f"{name} {'STRING' if number_parser else 'VARIANT'}")
        text_exprs.append(
            f"_raw.{name}"
            if number_parser
            else f"{_text_field(json_column, name)} AS {name}"
        )
        typed_exprs.append(
            f"{number_parser(name)} AS {name}" if number_parser else name
        )
    struct_expr = f"from_json(IF(json_kind = 'object', {json_column}, NULL), '{', '.join(ddl_fields)}') AS _raw"
    return (
        parsed_df.selectExpr("*", struct_expr)
        .selectExpr(
            *passthrough_columns,
            f"_raw.{SEQUENCE_FIELD} AS sequence_number",
            *text_exprs,
        )
        .selectExpr(*passthrough_columns, "sequence_number", *typed_exprs)
    )
