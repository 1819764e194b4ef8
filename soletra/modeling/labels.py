"""Binary labels indicating whether a municipality reached a given literacy rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soletra.errors import InvalidRequestError, require_columns
from soletra.operators.distribution import summarize_values
from soletra.schema import RATE_RANGE, target_column

LABEL_TARGET = target_column("municipality", 2024)


def label_by_target(panel_df: DataFrame, target_col: str = LABEL_TARGET) -> DataFrame:
    """Label rows 1 if the rate meets the target and 0 otherwise, dropping rows where either is null."""
    require_columns(panel_df, ["literacy_rate", target_col])
    valid_df = panel_df.filter(
        f"literacy_rate IS NOT NULL AND {target_col} IS NOT NULL"
    )
    return valid_df.selectExpr("*", f"int(literacy_rate >= {target_col}) AS label")


def label_by_threshold(
    panel_df: DataFrame, threshold: float | None = None
) -> DataFrame:
    """Label rows 1 if the rate meets the threshold (default: the exact median), and 0 if it is lower or null."""
    require_columns(panel_df, ["literacy_rate"])
    if threshold is None:
        threshold = (
            summarize_values(panel_df.selectExpr("literacy_rate AS value"), ())
            .select("median")
            .first()[0]
        )
    elif threshold > RATE_RANGE[1]:
        raise InvalidRequestError(
            f"the threshold is a percentage, not a test score: {threshold} is too high"
        )
    return panel_df.withColumn("threshold", F.lit(threshold).cast("double")).selectExpr(
        "*", "IF(literacy_rate >= threshold, 1, 0) AS label"
    )
