"""Next-year literacy rate forecasts based on each municipality's history, state and region."""

import logging

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from soletra.modeling.preparation import (
    InputVector,
    fit_preparations,
    double_array_expr,
    linear_predictor_expr,
)
from soletra.operators.dedup import keep_last_loaded
from soletra.schema import KEY, RATE_RANGE
from soletra.storage import checkpointed

log = logging.getLogger(__name__)

_HISTORY_FEATURES = ("last_rate", "previous_rate", "mean_rate")
_LOCATION_FEATURES = ("state_code", "region")


def _build_history_features(panel_df: DataFrame) -> DataFrame:
    """Build lag and running-mean features per municipality-year with a rate, plus `next_rate` if year + 1 has one."""
    rates_df = panel_df.selectExpr(
        "row_no", *KEY, *_LOCATION_FEATURES, "literacy_rate AS last_rate"
    )
    deduped_df = keep_last_loaded(rates_df, KEY).filter("last_rate IS NOT NULL")
    window_clause = "OVER (PARTITION BY municipality_id ORDER BY year)"
    return deduped_df.selectExpr(
        "*",
        f"coalesce(lag(last_rate) {window_clause}, last_rate) AS previous_rate",
        f"avg(last_rate) {window_clause} AS mean_rate",
        f"IF(lead(year) {window_clause} = year + 1L, lead(last_rate) {window_clause}, NULL) AS next_rate",
    )


def _with_expected_change(history_df: DataFrame, example_count: int) -> DataFrame:
    """Add `expected_change` using ridge regression. Modeling the change shrinks forecasts toward the last rate."""
    if not example_count:
        return history_df.selectExpr("*", "0D AS expected_change")
    train_df = history_df.filter("next_rate IS NOT NULL").selectExpr(
        "*", "next_rate - last_rate AS label", "0 AS scope", "1L AS copies"
    )
    preprocessor = fit_preparations(
        train_df, {0: example_count}, _HISTORY_FEATURES, _LOCATION_FEATURES
    )[0]
    estimator = LinearRegression(
        solver="normal", regParam=1 / example_count, standardization=False
    )
    model = estimator.fit(
        InputVector(len(preprocessor.input_names)).transform(
            preprocessor.transform(train_df)
        )
    )
    change_expr = linear_predictor_expr(
        double_array_expr([model.intercept, *model.coefficients.toArray()])
    )
    return preprocessor.transform(history_df).selectExpr(
        *history_df.columns, f"{change_expr} AS expected_change"
    )


def forecast_next_year(panel_df: DataFrame) -> DataFrame:
    """Forecast next year's rate, clipped to [0, 100], for each municipality with a rate in the latest observed year."""
    history_df = checkpointed(_build_history_features(panel_df))
    example_count, latest_year = history_df.selectExpr(
        "count(next_rate)", "coalesce(max(year), 0)"
    ).first()
    min_rate, max_rate = RATE_RANGE
    predictions_df = _with_expected_change(history_df, example_count).selectExpr(
        "*",
        f"least(greatest(last_rate + expected_change, {min_rate}), {max_rate}) AS predicted_rate",
    )
    mse_df = predictions_df.selectExpr(
        "avg(pow(next_rate - predicted_rate, 2))", "avg(pow(next_rate - last_rate, 2))"
    )
    log.info(
        "mean squared error on %d examples: %s for the model, %s for persistence",
        example_count,
        *mse_df.first(),
    )
    return predictions_df.filter(f"year = {latest_year}").selectExpr(
        "municipality_id",
        "year + 1 AS forecast_year",
        "last_rate",
        "predicted_rate",
        f"{example_count}L AS train_examples",
    )
