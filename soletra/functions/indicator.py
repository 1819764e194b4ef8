"""SQL expressions for the literacy indicator columns: targets, rates, regions and load order."""

from soletra.functions.parsing import to_sql_literals
from soletra.schema import RATE_RANGE, REGIONS, TARGET_YEARS, target_column


def target_for_row_year(level: str, years_ahead: int = 0) -> str:
    """Select the level's target for the row's year plus `years_ahead`, or null if that year has no target column."""
    when_clauses = " ".join(
        f"WHEN {year - years_ahead} THEN {target_column(level, year)}"
        for year in TARGET_YEARS
    )
    return f"CASE year {when_clauses} END"


def is_percentage(rate: str) -> str:
    """Check whether a rate is within the valid range (inclusive)."""
    return f"({rate} BETWEEN {RATE_RANGE[0]} AND {RATE_RANGE[1]})"


def region_code(region: str) -> str:
    """Map a region name to its ordinal code (north to south), or null if there is no exact match."""
    return (
        f"int(nullif(array_position(array({to_sql_literals(REGIONS)}), {region}), 0))"
    )


def first_non_null_by_load_order(value: str) -> str:
    """Build an aggregate expression for the group's first non-null value in load order."""
    return f"min_by({value}, IF({value} IS NULL, NULL, row_no))"
