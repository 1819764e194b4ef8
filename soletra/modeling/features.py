"""Feature engineering and selection. Models may only use data available before each year's assessment."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from soletra.functions.indicator import region_code
from soletra.functions.parsing import to_sql_literals
from soletra.operators.cardinality import distinct_counts
from soletra.schema import (
    LEVEL_COLUMNS,
    TARGET_BAND,
    TARGET_LEVELS,
    TARGET_YEARS,
    target_column,
)


class FeatureSet(NamedTuple):
    """A model's numeric and categorical input columns."""

    numeric: Sequence[str]
    categorical: Sequence[str]


CATEGORICAL_FEATURES = ("state_name", "region")
NUMERIC_FEATURES = (
    "municipality_target_participation_rate",
    "state_target_participation_rate",
    "state_target_literacy_2024",
    "region_code",
)
FEATURES = (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
MODEL_FEATURES = FeatureSet(NUMERIC_FEATURES, CATEGORICAL_FEATURES)
REGION_CODE_EXPR = f"{region_code('region')} AS region_code"

IDENTIFIERS = ("municipality_id", "year", "municipality_name", "source")
# The outcome and any Silver or Gold columns measured alongside it or derived from it.
LEAKAGE_COLUMNS = (
    "literacy_rate",
    "avg_portuguese_score",
    "municipality_target_base_rate",
    TARGET_BAND,
    *(f"gap_{level}" for level in TARGET_LEVELS),
    "reached_target_municipality",
)
# These leak the outcome indirectly: target trajectories start from an observed rate, and level shares sum to one.
TRAJECTORY_COLUMNS = (
    *(target_column("municipality", year) for year in TARGET_YEARS),
    *LEVEL_COLUMNS,
    "state_target_base_rate",
    *(target_column("state", year) for year in TARGET_YEARS if year != 2024),
)


def _sum_non_null(columns: Sequence[str]) -> str:
    sum_expr = " + ".join(f"coalesce({column}, 0)" for column in columns)
    return f"IF(coalesce({', '.join(columns)}) IS NULL, NULL, {sum_expr})"


def derive_features(panel_df: DataFrame, keep: Sequence[str] = ("*",)) -> DataFrame:
    """Select `keep` plus level sums, non-null flags, the municipality-state target difference and the region code."""
    municipality_target = target_column("municipality", 2024)
    state_target = target_column("state", 2024)
    return panel_df.selectExpr(
        *keep,
        f"int({' AND '.join(f'{column} IS NOT NULL' for column in LEVEL_COLUMNS)}) AS has_all_levels",
        f"{_sum_non_null(LEVEL_COLUMNS[:4])} AS low_levels_sum",
        f"{_sum_non_null(LEVEL_COLUMNS[6:])} AS high_levels_sum",
        f"{municipality_target} - {state_target} AS target_difference",
        f"int({municipality_target} IS NOT NULL) AS has_target_2024",
        REGION_CODE_EXPR,
    )


def screen_feature_columns(train_df: DataFrame) -> DataFrame:
    """Mark each training column 'usable' or give its first exclusion reason. Null counts as a distinct value."""
    verdict_expr = f"""CASE
        WHEN column_name IN ({to_sql_literals(IDENTIFIERS)}) THEN 'identifier'
        WHEN column_name IN ({to_sql_literals(LEAKAGE_COLUMNS)}) THEN 'leakage'
        WHEN distinct_values = 0 THEN 'all_null'
        WHEN distinct_values = 1 AND NOT has_nulls THEN 'constant'
        WHEN column_name IN ({to_sql_literals(TRAJECTORY_COLUMNS)}) THEN 'trajectory'
        ELSE 'usable'
    END AS verdict"""
    counts_df = distinct_counts(train_df.drop("row_no", "split", "label"))
    return counts_df.selectExpr(
        "column_name",
        "distinct_values + int(has_nulls) AS distinct_values",
        verdict_expr,
    )
