"""Global feature importance and per-row feature contributions for fitted classifiers."""

from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from soletra.modeling.features import FEATURES
from soletra.modeling.preparation import double_array_expr
from soletra.schema import DOUBLE, INT, TEXT, table_schema
from soletra.session import small_frame

TOP_N_FEATURES = 20


def _rank_top_features(
    spark: SparkSession,
    model: PipelineModel,
    values: Iterable[float],
    value_col: str,
    top_n: int,
) -> DataFrame:
    feature_values = zip(model.stages[0].input_names, values, strict=False)
    top_features = sorted(feature_values, key=lambda pair: (-abs(pair[1]), pair[0]))[
        :top_n
    ]
    rows = [
        {"rank_no": rank, "feature": feature, value_col: value}
        for rank, (feature, value) in enumerate(top_features, 1)
    ]
    return small_frame(
        spark, rows, table_schema(rank_no=INT, feature=TEXT, **{value_col: DOUBLE})
    )


def get_top_coefficients(
    spark: SparkSession, model: PipelineModel, top_n: int = TOP_N_FEATURES
) -> DataFrame:
    """Return a logistic model's top features by absolute coefficient, with the direction of each effect."""
    weights_df = _rank_top_features(
        spark, model, model.stages[-1].coefficients, "weight", top_n
    )
    return weights_df.selectExpr("*", "IF(weight > 0, 'reached', 'missed') AS pulls")


def get_top_importances(
    spark: SparkSession, model: PipelineModel, top_n: int = TOP_N_FEATURES
) -> DataFrame:
    """Return the top features by impurity-based importance for a tree, forest or boosted model."""
    return _rank_top_features(
        spark, model, model.stages[-1].featureImportances.toArray(), "importance", top_n
    )


def compute_linear_contributions(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Compute each feature's contribution to each row's log odds, relative to the mean over `df`.

    For a linear model these are the exact Shapley values: their sum plus `base_value` equals `log_odds`.
    """
    preprocessor, scorer = model.stages
    weights_expr = double_array_expr([0, *scorer.coefficients])
    effect_exprs = dict.fromkeys(FEATURES, "0D")
    for index, feature in enumerate(preprocessor.features):
        effect_exprs[feature] = (
            f"terms[{index}].value * {weights_expr}[terms[{index}].position]"
        )
    effects_df = model.transform(df).selectExpr(
        "row_no",
        "municipality_id",
        "log_odds",
        *(f"{effect_exprs[name]} AS {name}" for name in FEATURES),
    )
    means = effects_df.selectExpr(
        *(f"coalesce(avg({name}), 0) AS {name}" for name in (*FEATURES, "log_odds"))
    ).first()
    stack_args = ", ".join(
        f"'{name}', {name} - double('{means[name]}')" for name in FEATURES
    )
    return effects_df.selectExpr(
        "*", f"stack({len(FEATURES)}, {stack_args}) AS (feature, contribution)"
    ).selectExpr(
        "row_no",
        "feature",
        "municipality_id",
        "contribution",
        f"double('{means.log_odds}') AS base_value",
        "log_odds",
    )
