"""Predict each municipality's probability of meeting next year's published target from its history, state and region."""

from functools import partial

from pyspark.sql import DataFrame

from soletra.errors import TrainingError
from soletra.functions.indicator import target_for_row_year
from soletra.modeling import classifiers
from soletra.modeling.classifiers import Setting
from soletra.modeling.features import FeatureSet
from soletra.modeling.folds import NUM_FOLDS, group_folds
from soletra.modeling.selection import CrossValidation, parameter_grid, write_comparison
from soletra.operators.dedup import keep_last_loaded
from soletra.schema import KEY
from soletra.storage import checkpointed

# Include margins to the target so that a tree needs one split where raw rates alone would need many.
FEATURES = FeatureSet(
    ("last_rate", "last_margin", "previous_margin", "mean_margin"),
    ("state_code", "region"),
)
# All candidates use balanced class weights.
CANDIDATES = (
    *parameter_grid("logistic", c_value=(0.03, 0.3, 3.0)),
    Setting("tree", max_depth=4, min_leaf_rows=20),
)


def _build_examples(panel: DataFrame) -> DataFrame:
    """Build examples from deduplicated rows that have a rate and next year's target, with that year's `label` if known."""
    target_exprs = (
        f"{target_for_row_year('municipality')} AS target",
        f"{target_for_row_year('municipality', 1)} AS next_target",
    )
    rates_df = panel.selectExpr(
        "row_no",
        *KEY,
        *FEATURES.categorical,
        "literacy_rate AS last_rate",
        *target_exprs,
    )
    year_window = "OVER (PARTITION BY municipality_id ORDER BY year)"
    return (
        keep_last_loaded(rates_df, KEY)
        .filter("last_rate IS NOT NULL")
        .selectExpr(
            "*",
            "last_rate - next_target AS last_margin",
            f"coalesce(lag(last_rate) {year_window}, last_rate) - next_target AS previous_margin",
            f"avg(last_rate) {year_window} - next_target AS mean_margin",
            f"IF(lead(year) {year_window} = year + 1L, int(lead(last_rate >= target) {year_window}), NULL) AS label",
        )
        .filter("next_target IS NOT NULL")
    )


def predict_target_probabilities(
    panel: DataFrame, model_dir: str, folds: int = NUM_FOLDS, metric: str = "f1"
) -> DataFrame:
    """Predict a `probability` for each latest-year example, using the best candidate cross-validated on earlier years.

    Folds are grouped by municipality. The best model and the candidate comparison are saved to `model_dir`. The
    model is fitted with balanced class weights, so its odds are corrected for the base rate of meeting the target.
    """
    examples_df = checkpointed(_build_examples(panel))
    (latest_year,) = examples_df.selectExpr("coalesce(max(year), 0)").first()
    train_df = examples_df.filter(f"year < {latest_year} AND label IS NOT NULL")
    positive_count, negative_count = train_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not (positive_count and negative_count):
        raise TrainingError("the examples must have both labels")

    cv = CrossValidation(train_df, partial(group_folds, folds=folds), metric, FEATURES)
    write_comparison(
        cv.scoreboard({str(setting): setting for setting in CANDIDATES}), model_dir
    )
    model = cv.refit(cv.ranked(CANDIDATES)[0])
    classifiers.save_model(model, model_dir)
    return classifiers.score(
        model, examples_df.filter(f"year = {latest_year}")
    ).selectExpr(
        *("municipality_id", "year + 1 AS forecast_year", "last_rate", "next_target"),
        f"probability * {positive_count} / (probability * {positive_count} + (1 - probability) * {negative_count}) AS probability",
        f"{positive_count + negative_count}L AS train_examples",
    )
