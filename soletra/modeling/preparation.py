"""Feature imputation, scaling and one-hot encoding, with all statistics computed from training data only.

Spark ML's imputer approximates the median and its scaler uses the sample standard deviation. This stage uses the
exact median and the population standard deviation, and computes them for all cross-validation folds in one pass.
"""

import json
import math
import zlib
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from operator import call

from pyspark.ml import Transformer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from soletra.errors import TrainingError
from soletra.operators.distribution import summarize_values
from soletra.operators.reshape import unpivot_columns
from soletra.session import run_concurrently

MISSING_CATEGORY = "missing"
# The model stores every category seen in training, so cap the number collected to the driver.
MAX_CATEGORIES = 100_000


def _string_array_literal(values: Sequence[str]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<string>")


def _slot(text: Column, values: Sequence[str]) -> Column:
    """Return the 1-based index of `text` in `values`, or 0. Hash buckets avoid Spark's linear scan of a large map."""
    buckets = [{} for _ in values]
    for index, value in enumerate(values, 1):
        buckets[zlib.crc32(value.encode()) % len(values)][value] = index
    hash_table = F.from_json(F.lit(json.dumps(buckets)), "array<map<string, int>>")
    return F.coalesce(
        hash_table[F.crc32(text.cast("binary")) % len(values)][text], F.lit(0)
    )


def double_array_expr(values: Iterable[float]) -> str:
    """Build a SQL expression for an array of doubles without losing precision."""
    return f"from_json('{json.dumps([float(value) for value in values])}', 'array<double>')"


def linear_predictor_expr(line: str) -> str:
    """Build a SQL expression for a linear predictor over `terms`. `line` holds the intercept, then the coefficients."""
    return f"aggregate(terms, {line}[0], (total, term) -> total + term.value * {line}[term.position])"


class FeaturePreparation(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Transformer that adds sparse `terms`: scaled numeric features followed by one-hot indicators.

    Each feature produces one term with a 1-based `position` and a `value`, so the cost per row is
    independent of category cardinality. Unseen categories get the value 0.
    """

    scaling = Param(
        Params._dummy(),
        "scaling",
        "per numeric feature, its fill value, mean and scale",
    )
    categories = Param(
        Params._dummy(),
        "categories",
        "per categorical feature, the values seen in training",
    )

    def __init__(self, scaling: dict | None = None, categories: dict | None = None):
        super().__init__()
        self._set(scaling=scaling or {}, categories=categories or {})

    @property
    def features(self) -> list[str]:
        """Names of the retained features, in `terms` order."""
        return [*self.getOrDefault(self.scaling), *self.getOrDefault(self.categories)]

    @property
    def input_names(self) -> list[str]:
        """Names of the encoded features. One-hot indicators are named like `region=Sul`."""
        categories = self.getOrDefault(self.categories)
        indicators = [
            f"{feature}={value}"
            for feature, values in categories.items()
            for value in values
        ]
        return [*self.getOrDefault(self.scaling), *indicators]

    def _transform(self, rows: DataFrame) -> DataFrame:
        scaled_exprs = [
            f"(coalesce(nanvl(double({feature}), NULL), double('{fill_value}')) - double('{mean}')) / double('{scale}')"
            for feature, (fill_value, mean, scale) in self.getOrDefault(
                self.scaling
            ).items()
        ]
        index_cols = {}
        terms = list(enumerate(scaled_exprs, 1))
        offset = len(scaled_exprs)
        for feature, values in self.getOrDefault(self.categories).items():
            index_col = f"_{feature}_slot"
            index_cols[index_col] = _slot(
                F.expr(f"coalesce({feature}, '{MISSING_CATEGORY}')"), values
            )
            terms.append((f"{offset} + greatest({index_col}, 1)", f"sign({index_col})"))
            offset += len(values)
        term_structs = ", ".join(
            f"struct(int({position}) AS position, {value} AS value)"
            for position, value in terms
        )
        terms_expr = f"CAST(array({term_structs}) AS ARRAY<STRUCT<position INT, value DOUBLE>>) AS terms"
        return rows.withColumns(index_cols).selectExpr(*rows.columns, terms_expr)

    def matrix(self, rows: DataFrame, *keep: str) -> DataFrame:
        """Return the feature matrix in long format, with all scaled numeric features and only nonzero indicators."""
        feature_name = F.element_at(
            _string_array_literal(self.input_names), F.col("position")
        )
        return (
            self.transform(rows)
            .selectExpr(*keep, "inline(terms) AS (position, feature_value)")
            .filter(
                f"position <= {len(self.getOrDefault(self.scaling))} OR feature_value = 1"
            )
            .select(*keep, feature_name.alias("feature"), "feature_value")
        )


class InputVector(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Assembles `terms` into a sparse `features` vector. Spark ML rejects empty vectors, so those become [0]."""

    size = Param(Params._dummy(), "size", "the number of inputs")

    def __init__(self, size: int = 0):
        super().__init__()
        self._set(size=max(size, 1))

    def _transform(self, rows: DataFrame) -> DataFrame:
        # Spark SQL has no sparse vector constructor, so parse one from the JSON form of its underlying struct.
        fields = "transform(terms, term -> term.position - 1) AS indices, terms.value AS values"
        vector_json = F.expr(
            f"to_json(array(struct(0 AS type, {self.getOrDefault(self.size)} AS size, {fields})))"
        )
        return rows.withColumn(
            "features", F.from_json(vector_json, ArrayType(VectorUDT()))[0]
        )


def _compute_scaling_params(summary: Row | None, rows: int) -> list[float] | None:
    """Derive the fill value and post-imputation mean and scale from raw statistics; None if constant or all null."""
    if summary is None:
        return None
    null_count = rows - summary.value_count
    if summary.min_value == summary.max_value:
        return [summary.median, summary.median, 1.0] if null_count else None
    shift = summary.median - summary.mean
    squared_deviations = (
        summary.squared_deviations + shift**2 * null_count * summary.value_count / rows
    )
    return [
        summary.median,
        summary.mean + shift * null_count / rows,
        math.sqrt(squared_deviations / rows) or 1.0,
    ]


def fit_preparations(
    examples_df: DataFrame,
    rows_per_scope: Mapping[int, int],
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> dict[int, FeaturePreparation]:
    """Fit one `FeaturePreparation` per `scope`, using `copies` as each example's frequency weight.

    Features that are constant within a scope are dropped for that scope. Null counts as a distinct value.
    """
    numeric_df = unpivot_columns(
        examples_df, numeric_cols, ["scope", "copies"], name="feature"
    )
    categorical_df = unpivot_columns(
        examples_df, categorical_cols, ["scope"], name="feature", kind="STRING"
    )
    category_limit = MAX_CATEGORIES * len(rows_per_scope)
    actions = (
        lambda: summarize_values(numeric_df, ["scope", "feature"], "copies").collect(),
        categorical_df.distinct().limit(category_limit + 1).collect,
    )
    summary_rows, category_rows = run_concurrently(
        examples_df.sparkSession, call, actions
    )
    if len(category_rows) > category_limit:
        raise TrainingError(
            f"{', '.join(categorical_cols)} have over {MAX_CATEGORIES} different values; clean them first"
        )
    summaries = {(row.scope, row.feature): row for row in summary_rows}
    distinct_values = defaultdict(set)
    for row in category_rows:
        distinct_values[row.scope, row.feature].add(row.value)

    preprocessors = {}
    for scope, row_count in rows_per_scope.items():
        scaling = {
            feature: _compute_scaling_params(summaries.get((scope, feature)), row_count)
            for feature in numeric_cols
        }
        categories = {
            feature: sorted(
                {
                    MISSING_CATEGORY if value is None else value
                    for value in distinct_values[scope, feature]
                }
            )
            for feature in categorical_cols
            if len(distinct_values[scope, feature]) > 1
        }
        non_constant_scaling = {
            feature: params for feature, params in scaling.items() if params
        }
        preprocessors[scope] = FeaturePreparation(non_constant_scaling, categories)
    return preprocessors
