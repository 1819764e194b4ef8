"""Load a table from an ordered list of fallback sources."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from soletra.errors import (
    JOB_FAILURES,
    MissingInputError,
    summarize_error,
    is_input_error,
    require_columns,
)
from soletra.functions.parsing import flag, number, trim_whitespace, whole_number
from soletra.schema import BOOLEAN, DOUBLE, INT, LONG

log = logging.getLogger(__name__)

_TEXT_PARSERS = {
    DOUBLE: number,
    INT: whole_number,
    LONG: lambda column: f"try_cast({trim_whitespace(column)} AS BIGINT)",
    BOOLEAN: flag,
}


@dataclass(frozen=True)
class LoadedTable:
    """A loaded DataFrame, its source, and the reason each earlier source was skipped."""

    rows: DataFrame
    source: str
    passed_over: dict[str, str]


def load_first_non_empty(
    table_name: str, loaders: Mapping[str, Callable[[], DataFrame]]
) -> LoadedTable:
    """Load the first readable, non-empty source. Non-input errors, such as cluster failures, are re-raised."""
    skip_reasons = {}
    for source, loader in loaders.items():
        try:
            df = loader()
            if not df.isEmpty():
                log.info("%s is served by %s", table_name, source)
                return LoadedTable(df, source, skip_reasons)
            skip_reasons[source] = "it has no rows"
        except JOB_FAILURES as error:
            if not is_input_error(error):
                raise
            skip_reasons[source] = summarize_error(error)
        log.info("%s: passed over %s: %s", table_name, source, skip_reasons[source])
    raise MissingInputError(f"no source has rows for {table_name}: {skip_reasons}")


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the types in `schema`. Unparseable values become null."""
    require_columns(df, schema.names)
    return df.selectExpr(
        *(
            f"{_TEXT_PARSERS.get(field.dataType, str)(field.name)} AS {field.name}"
            for field in schema
        )
    )
