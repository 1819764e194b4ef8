"""Training and scoring for the five classifier families. Each model is a preprocessing and classifier pipeline."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soletra import storage
from soletra.errors import MissingInputError, TrainingError
from soletra.modeling import logistic
from soletra.modeling.folds import SEED
from soletra.modeling.forest_depths import truncate_forest_to_depths
from soletra.modeling.preparation import (
    InputVector,
    double_array_expr,
    linear_predictor_expr,
)
from soletra.modeling.training_set import TrainingSet

# Maximum tree depth supported by Spark ML, used when no depth limit is set.
MAX_TREE_DEPTH = 30
DEFAULT_SPLIT_BINS = 64
_SATURATED_LOG_ODDS = 40.0
# Smaller gains are floating-point error in the weighted variance and would split nodes that are already pure.
_MIN_INFO_GAIN = 1e-12


@dataclass(frozen=True)
class Setting:
    """A model family and its hyperparameters. None means unused by the family, or unlimited for `max_depth`.

    Trees split numeric features only at the boundaries of `split_bins` quantile bins (default `DEFAULT_SPLIT_BINS`).
    With one bin per distinct value, every split point is evaluated.
    """

    family: str
    c_value: float | None = None
    trees: int | None = None
    max_depth: int | None = None
    min_leaf_rows: int | None = None
    learning_rate: float | None = None
    split_bins: int | None = None

    @property
    def shared_fit(self) -> "Setting":
        """Grouping key for settings that can share a fit. Ignores C, boosted tree count and forest depth.

        Truncating a boosted model to fewer trees, or a forest to a lower depth, is equivalent to refitting it.
        This does not hold for truncating a forest to fewer trees.
        """
        if self.family == "forest":
            return replace(self, c_value=None, max_depth=None)
        return replace(
            self, c_value=None, trees=None if self.family == "boosted" else self.trees
        )

    def __str__(self) -> str:
        return ", ".join(
            f"{name}={value}"
            for name, value in asdict(self).items()
            if value is not None
        )


CANDIDATE_SETTINGS = {
    setting.family: setting
    for setting in (
        Setting("majority"),
        Setting("logistic", c_value=1.0),
        Setting("tree", min_leaf_rows=1),
        Setting("forest", trees=100, min_leaf_rows=1),
        Setting("boosted", trees=100, max_depth=3, learning_rate=0.1),
    )
}
# Default setting for evaluation, interpretation and scoring.
SELECTED_SETTING = Setting("logistic", c_value=0.1)


class LinearScorer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Transformer that adds `log_odds` as a linear function of the preprocessed features."""

    line = Param(
        Params._dummy(), "line", "the intercept, followed by one coefficient per input"
    )

    def __init__(self, intercept: float = 0.0, coefficients: Sequence[float] = ()):
        super().__init__()
        self._set(line=[float(value) for value in (intercept, *coefficients)])

    @property
    def coefficients(self) -> list[float]:
        """One coefficient per encoded feature, excluding the intercept."""
        return self.getOrDefault(self.line)[1:]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*",
            f"{linear_predictor_expr(double_array_expr(self.getOrDefault(self.line)))} AS log_odds",
        )


def _require_both_labels(data: TrainingSet) -> None:
    if len(data.label_rows) < 2:
        raise TrainingError("the train rows must have both labels")


def _fit_majority(
    data: TrainingSet, settings: Sequence[Setting]
) -> list[PipelineModel]:
    sign = 1 if data.label_rows[1] > data.label_rows[0] else -1
    constant_scorer = LinearScorer(
        sign * _SATURATED_LOG_ODDS, [0.0] * len(data.preparation.input_names)
    )
    return [PipelineModel([data.preparation, constant_scorer]) for _ in settings]


def _fit_logistic(
    data: TrainingSet, settings: Sequence[Setting]
) -> list[PipelineModel]:
    _require_both_labels(data)
    c_values = [setting.c_value for setting in settings]
    coefs = logistic.fit_logistic_coefficients(
        data.weighted(data.examples), len(data.preparation.input_names), c_values
    )
    return [
        PipelineModel([data.preparation, LinearScorer(coef[0], coef[1:])])
        for coef in coefs
    ]


def _fit_tree(data: TrainingSet, settings: Sequence[Setting]) -> list[PipelineModel]:
    """Fit a regression tree, because Spark ML's classifier merges sibling leaves that predict the same label.

    For 0/1 labels, variance is half the Gini impurity, so the splits match and each leaf's mean is its positive rate.
    """
    estimator = DecisionTreeRegressor(weightCol="weight", predictionCol="leaf_share")
    return [
        _build_tree_pipeline(data, _fit_tree_learner(estimator, data, settings[0]))
    ] * len(settings)


def _fit_forest(data: TrainingSet, settings: Sequence[Setting]) -> list[PipelineModel]:
    def fit_at_depth(depth: int) -> Transformer:
        estimator = RandomForestRegressor(
            weightCol="weight", predictionCol="leaf_share", cacheNodeIds=True
        )
        estimator.setNumTrees(settings[0].trees).setFeatureSubsetStrategy("sqrt")
        return _fit_tree_learner(estimator, data, replace(settings[0], max_depth=depth))

    depths = [setting.max_depth or MAX_TREE_DEPTH for setting in settings]
    *lower_depths, max_depth = sorted(set(depths))
    forests = {max_depth: fit_at_depth(max_depth)}
    if lower_depths:
        forests |= truncate_forest_to_depths(
            data.rows.sparkSession, forests[max_depth], lower_depths
        )
    forests |= {
        depth: fit_at_depth(depth) for depth in lower_depths if depth not in forests
    }
    return [_build_tree_pipeline(data, forests[depth]) for depth in depths]


def _fit_boosted(data: TrainingSet, settings: Sequence[Setting]) -> list[PipelineModel]:
    _require_both_labels(data)
    max_trees = max(setting.trees for setting in settings)
    spark = data.rows.sparkSession
    estimator = GBTClassifier(
        maxIter=max_trees, stepSize=settings[0].learning_rate, weightCol="copies"
    )
    full_model = _fit_tree_learner(
        estimator.setProbabilityCol("class_probabilities"), data, settings[0]
    )
    return [
        _build_tree_pipeline(
            data, _truncate_gbt_model(spark, full_model, setting.trees)
        )
        for setting in settings
    ]


def _fit_tree_learner(
    estimator: Estimator, data: TrainingSet, setting: Setting
) -> Transformer:
    """Fit a tree-based estimator, merging duplicate rows unless bootstrapping or a minimum leaf size needs them."""
    estimator.setMaxDepth(setting.max_depth or MAX_TREE_DEPTH).setMinInstancesPerNode(
        setting.min_leaf_rows or 1
    )
    estimator.setMaxBins(setting.split_bins or DEFAULT_SPLIT_BINS).setMinInfoGain(
        _MIN_INFO_GAIN
    ).setSeed(SEED)
    keep_duplicates = (
        isinstance(estimator, RandomForestRegressor)
        or estimator.getMinInstancesPerNode() > 1
    )
    return estimator.fit(data.vectors(merge_copies=not keep_duplicates))


def _build_tree_pipeline(data: TrainingSet, tree_model: Transformer) -> PipelineModel:
    return PipelineModel(
        [data.preparation, InputVector(len(data.preparation.input_names)), tree_model]
    )


def _truncate_gbt_model(
    spark: SparkSession, model: GBTClassificationModel, num_trees: int
) -> GBTClassificationModel:
    """Return a model with the first `num_trees` trees. PySpark has no API for this, so call the JVM constructor."""
    if num_trees == model.getNumTrees:
        return model
    java_model = model._to_java()
    java_class = spark._jvm.org.apache.spark.ml.classification.GBTClassificationModel
    truncated_model = java_class(
        model.uid, java_model.trees()[:num_trees], java_model.treeWeights()[:num_trees]
    )
    return GBTClassificationModel(truncated_model).setProbabilityCol(
        model.getProbabilityCol()
    )


_LEARNERS = {
    "majority": _fit_majority,
    "logistic": _fit_logistic,
    "tree": _fit_tree,
    "forest": _fit_forest,
    "boosted": _fit_boosted,
}


def fit_variants(data: TrainingSet, settings: Sequence[Setting]) -> list[PipelineModel]:
    """Fit one model per setting at the cost of the most expensive one. All must have the same `shared_fit`.

    All families except 'boosted' and 'majority' use balanced class weights.
    """
    if not data.label_rows:
        raise TrainingError("there are no train rows")
    (shared_setting,) = {setting.shared_fit for setting in settings}
    return _LEARNERS[shared_setting.family](data, settings)


def fit(data: TrainingSet, setting: Setting) -> PipelineModel:
    """Fit a model for a single setting."""
    return fit_variants(data, [setting])[0]


def score_prepared(
    model: PipelineModel, prepared_df: DataFrame, *keep: str
) -> DataFrame:
    """Score already preprocessed rows, returning the `keep` columns, `probability` and `prediction`."""
    for stage in model.stages[1:]:
        prepared_df = stage.transform(prepared_df)
    if isinstance(model.stages[-1], LinearScorer):
        probability = F.expr("1 / (1 + exp(-log_odds))")
    elif isinstance(model.stages[-1], GBTClassificationModel):
        probability = vector_to_array("class_probabilities")[1]
    else:
        probability = F.expr("least(greatest(leaf_share, 0D), 1D)")
    scored_df = prepared_df.withColumn("probability", probability)
    return scored_df.selectExpr(
        *keep, "probability", "int(probability > 0.5) AS prediction"
    )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the positive-class `probability` and a `prediction` that is 1 when the probability exceeds 0.5."""
    return score_prepared(model, model.stages[0].transform(df), *df.columns)


def save_model(model: PipelineModel, model_dir: str) -> None:
    """Save the pipeline, including preprocessing, to `<model_dir>/model`, overwriting any existing model."""
    model.write().overwrite().save(f"{model_dir}/model")


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the pipeline from `<model_dir>/model`."""
    if not storage.exists(spark, f"{model_dir}/model/stages"):
        raise MissingInputError(f"no model is saved in {model_dir}")
    return PipelineModel.load(f"{model_dir}/model")
