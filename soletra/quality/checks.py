"""The five data quality checks. Values are compared as stored, so NaN must be converted to null beforehand.

Every check provides aggregated `findings` and the underlying `failing_rows`.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soletra.errors import require_columns
from soletra.functions.parsing import identifier, to_sql_literals
from soletra.operators.joins import lookup_join
from soletra.schema import KEY, RATE_RANGE, STATE_CODES

log = logging.getLogger(__name__)


class Check(ABC):
    """Base class for data quality checks. A check fails if any of its `columns` is missing."""

    name: str
    description: str
    columns: Sequence[str]

    def absent_columns(self, df: DataFrame) -> list[str]:
        """Return the required columns that are missing from `df`."""
        return [column for column in self.columns if column not in df.columns]

    @abstractmethod
    def failing_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail the check."""


class RowCheck(Check):
    """A row-level check. Rows are evaluated independently, so multiple checks can share a single scan.

    `violation` is a SQL predicate that never evaluates to null. `details` is a SQL aggregate expression that
    produces a one-line message.
    """

    violation: str
    details: str

    def failing_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(self.violation)


class KeyCheck(Check):
    """A cross-row or cross-table check that operates on row counts aggregated by key."""

    @abstractmethod
    def summary(self, df: DataFrame) -> DataFrame:
        """Return a single row with the `failed_rows` count and a `details` message."""


class NotNull(RowCheck):
    """Check that required columns contain no nulls."""

    name = "not_null"

    def __init__(self, columns: Sequence[str]):
        self.columns = columns
        self.description = f"Every row has {', '.join(columns)}"
        self.violation = " OR ".join(
            f"{identifier(column)} IS NULL" for column in columns
        )
        null_counts = ", ".join(
            f"{to_sql_literals([column])}, count_if({identifier(column)} IS NULL)"
            for column in columns
        )
        self.details = f"'nulls by column: ' || to_json(map({null_counts}))"

    def findings(self, df: DataFrame) -> DataFrame:
        """Count rows with a null in each column and in 'any' column. Missing columns are treated as all null."""
        missing = self.absent_columns(df)
        predicates = {
            column: "true" if column in missing else f"{identifier(column)} IS NULL"
            for column in self.columns
        }
        row_specs = [
            (column, predicate, column not in missing)
            for column, predicate in predicates.items()
        ]
        row_specs.append(("any", " OR ".join(predicates.values()), not missing))
        stack_args = ", ".join(
            f"{to_sql_literals([name])}, count(*), count_if({predicate}), {is_present} AND count_if({predicate}) = 0"
            for name, predicate, is_present in row_specs
        )
        return df.selectExpr(
            f"stack({len(row_specs)}, {stack_args}) AS (column_name, total_rows, failed_rows, passed)"
        )


class ValueRange(RowCheck):
    """Check that values fall within an inclusive range. Nulls are ignored; use `NotNull` to reject them."""

    name = "value_range"

    def __init__(
        self, column: str, low: float = RATE_RANGE[0], high: float = RATE_RANGE[1]
    ):
        self.columns = [column]
        self.description = f"{column} lies within {low}..{high}"
        self._value = f"try_cast({identifier(column)} AS DOUBLE)"
        self.violation = f"coalesce({self._value} NOT BETWEEN {low} AND {high}, false)"
        self.details = f"coalesce('values from ' || min({self._value}) || ' to ' || max({self._value}), 'no values')"

    def findings(self, df: DataFrame) -> DataFrame:
        """Return a single row of counts and min/max values. All rows fail if the column is missing."""
        is_present = not self.absent_columns(df)
        value, violation = (
            (self._value, self.violation) if is_present else ("double(NULL)", "true")
        )
        return df.selectExpr(
            "count(*) AS total_rows",
            f"count({value}) AS checked_rows",
            f"count_if({violation}) AS failed_rows",
            f"min({value}) AS min_value",
            f"max({value}) AS max_value",
            f"{is_present} AND count_if({violation}) = 0 AS passed",
        )


class ValidCategories(RowCheck):
    """Check that values belong to an allowed set. Nulls are invalid."""

    name = "valid_categories"

    def __init__(self, column: str, allowed: Sequence[str] = STATE_CODES):
        self.columns = [column]
        self.description = f"{column} is one of {len(allowed)} allowed values"
        self.violation = (
            f"coalesce({identifier(column)} NOT IN ({to_sql_literals(allowed)}), true)"
        )
        example = f"min(IF({self.violation}, coalesce(string({identifier(column)}), 'null'), NULL))"
        self.details = (
            f"coalesce('invalid values include ' || {example}, 'no invalid values')"
        )

    def invalid_values(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Return each distinct non-null invalid `value` as a string, along with `extra_columns`."""
        values = self.failing_rows(df).selectExpr(
            *extra_columns, f"string({identifier(self.columns[0])}) AS value"
        )
        return values.filter("value IS NOT NULL").distinct()

    def findings(self, df: DataFrame) -> DataFrame:
        """Return each invalid value with its row count and share of all rows."""
        require_columns(df, self.columns)
        counts = (
            self.failing_rows(df)
            .groupBy(*self.columns)
            .agg(F.expr("count(*) AS failed_rows"))
        )
        return counts.withColumn(
            "share", F.col("failed_rows") / df.selectExpr("count(*)").scalar()
        )


class UniqueKey(KeyCheck):
    """Check key uniqueness using null-safe equality. All rows with a duplicate key fail, including the first."""

    name = "unique_key"

    def __init__(self, columns: Sequence[str] = KEY):
        self.columns = columns
        self.description = f"No two rows share {', '.join(columns)}"

    def findings(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Return each duplicate key with its row count and any additional `aggregates`."""
        require_columns(df, self.columns)
        count_exprs = F.expr("count(*) AS failed_rows"), F.expr(
            "count(*) - 1 AS extra_rows"
        )
        return (
            df.groupBy(*self.columns)
            .agg(*count_exprs, *aggregates)
            .filter("extra_rows > 0")
        )

    def summary(self, df: DataFrame) -> DataFrame:
        return self.findings(df).selectExpr(
            "coalesce(sum(failed_rows), 0) AS failed_rows",
            "count(*) || ' keys repeat, with ' || coalesce(sum(extra_rows), 0) || ' extra rows' AS details",
        )

    def failing_rows(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.findings(df), self.columns, "left_semi")


class KnownIds(KeyCheck):
    """Check referential integrity against the column of the same name in `directory`.

    The check is `skipped` if the directory has no IDs. Columns in `within` are added to the join key, so they
    must also match the directory row.
    """

    name = "referential_integrity"

    def __init__(
        self, column: str, directory: DataFrame | None, within: Sequence[str] = ()
    ):
        self.columns = [*within, column]
        self.description = f"Every {column} is in the directory"
        ids = None if directory is None else directory.select(*self.columns).dropna()
        self.skipped = ids is None or ids.isEmpty()
        self._known = None if self.skipped else ids.distinct()
        if self.skipped:
            log.warning(
                "%s is skipped: there are no directory ids to compare %s with",
                self.name,
                column,
            )

    def findings(self, df: DataFrame) -> DataFrame:
        """Return each unknown ID, including null, with its row count."""
        require_columns(df, self.columns)
        return self.failing_rows(
            df.groupBy(*self.columns).agg(F.expr("count(*) AS failed_rows"))
        )

    def summary(self, df: DataFrame) -> DataFrame:
        details = (
            "'skipped: the directory has no ids'"
            if self.skipped
            else "count(*) || ' ids are unknown'"
        )
        return self.findings(df).selectExpr(
            "coalesce(sum(failed_rows), 0) AS failed_rows", f"{details} AS details"
        )

    def failing_rows(self, df: DataFrame) -> DataFrame:
        return (
            df.filter("false")
            if self.skipped
            else lookup_join(df, self._known, self.columns, "left_anti")
        )

    def passing_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass the check."""
        return (
            df
            if self.skipped
            else lookup_join(df, self._known, self.columns, "left_semi")
        )


def standard_checks(
    directory: DataFrame | None, within: Sequence[str] = ()
) -> list[Check]:
    """Build the standard checks for a literacy table. `directory` provides the cleaned `municipality_id` values.

    Uniqueness and referential integrity checks are scoped by the `within` columns.
    """
    return [
        NotNull([*KEY, "literacy_rate"]),
        UniqueKey([*within, *KEY]),
        ValueRange("literacy_rate"),
        ValidCategories("state_code"),
        KnownIds("municipality_id", directory, within),
    ]
