"""Build encoded, class-weighted and deterministically partitioned training sets."""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soletra.modeling.features import MODEL_FEATURES, FeatureSet
from soletra.modeling.preparation import (
    FeaturePreparation,
    InputVector,
    fit_preparations,
)
from soletra.session import MAX_TASKS
from soletra.storage import checkpointed

FIT_TASKS_SETTING = "spark.soletra.fitTasks"
FIT_TASK_ROWS_SETTING = "spark.soletra.fitTaskRows"
# Spark ML trees store features densely, so a row with more features than this counts as multiple rows.
_INPUTS_PER_ROW = 200


def _required_task_count(
    spark: SparkSession, row_count: int, feature_count: int
) -> int:
    """Return the minimum task count for a fit. A 100-tree forest reads over 1 KB per row at each tree level."""
    effective_row_count = row_count * max(feature_count / _INPUTS_PER_ROW, 1)
    return min(
        math.ceil(
            effective_row_count / int(spark.conf.get(FIT_TASK_ROWS_SETTING, "50000"))
        ),
        MAX_TASKS,
    )


def repartition_for_fit(
    df: DataFrame,
    key_cols: Sequence[str],
    row_count: int | None = None,
    feature_count: int = 1,
) -> DataFrame:
    """Repartition and sort by a unique key so that seeded sampling depends only on the partition count.

    Uses one partition per `spark.soletra.fitTaskRows` rows, counting them unless `row_count` is given. A high
    `feature_count` reduces the rows per partition proportionally. Small inputs still get a quarter of the cores,
    since several fits run concurrently. `spark.soletra.fitTasks` overrides both rules; set it to make random forest
    and clustering results reproducible across Spark clusters of different sizes.
    """
    spark = df.sparkSession
    partition_count = spark.conf.get(FIT_TASKS_SETTING, None) or max(
        math.ceil(spark.sparkContext.defaultParallelism / 4),
        _required_task_count(
            spark, df.count() if row_count is None else row_count, feature_count
        ),
    )
    return df.repartition(int(partition_count), *key_cols).sortWithinPartitions(
        *key_cols
    )


@dataclass
class TrainingSet:
    """Training data for one fit. `examples` holds the deduplicated `rows`, with their counts in `copies`."""

    rows: DataFrame
    examples: DataFrame
    example_count: int
    label_rows: Counter
    preparation: FeaturePreparation
    _vectors: dict[bool, DataFrame] = field(default_factory=dict, init=False)
    _locks: tuple[Lock, Lock] = field(
        default_factory=lambda: (Lock(), Lock()), init=False
    )

    @property
    def row_tasks(self) -> int:
        """Minimum number of tasks needed to fit on the rows without deduplication."""
        spark = self.rows.sparkSession
        feature_count = len(self.preparation.input_names)
        required_tasks = _required_task_count(
            spark, self.label_rows.total(), feature_count
        )
        return int(spark.conf.get(FIT_TASKS_SETTING, None) or max(required_tasks, 1))

    def weighted(self, df: DataFrame) -> DataFrame:
        """Preprocess `df` and return its `terms`, `label` and `copies` with a class-balancing `weight`."""
        weight_per_class = self.label_rows.total() / len(self.label_rows)
        weight_expr = f"copies * {weight_per_class}D / IF(label = 1, {self.label_rows[1]}, {self.label_rows[0]}) AS weight"
        return self.preparation.transform(df).selectExpr(
            "terms", "label", "copies", weight_expr
        )

    def vectors(self, merge_copies: bool) -> DataFrame:
        """Return weighted rows with a Spark ML `features` vector, cached for all fits that share this set.

        Estimators that only sum weights can use the deduplicated examples, which are far fewer in a large table.
        """
        with self._locks[merge_copies]:
            if merge_copies not in self._vectors:
                if merge_copies:
                    df, key_cols, row_count = (
                        self.examples,
                        self.examples.columns,
                        self.example_count,
                    )
                else:
                    df, key_cols, row_count = (
                        self.rows.selectExpr("*", "1L AS copies"),
                        ["row_no"],
                        self.label_rows.total(),
                    )
                feature_count = len(self.preparation.input_names)
                weighted_df = self.weighted(
                    repartition_for_fit(df, key_cols, row_count, feature_count)
                )
                if _required_task_count(df.sparkSession, row_count, feature_count) > 2:
                    weighted_df = self._with_exact_sums(weighted_df)
                vectors_df = InputVector(feature_count).transform(weighted_df)
                self._vectors[merge_copies] = checkpointed(vectors_df.drop("terms"))
            return self._vectors[merge_copies]

    def _with_exact_sums(self, weighted_df: DataFrame) -> DataFrame:
        """Quantize the weights so that floating-point sums over all rows are exact.

        Partial sums from three or more tasks are merged in arbitrary order. Their rounding errors would otherwise
        break ties between equally good splits and make random forest training nondeterministic.
        """
        step = math.ulp(4 * self.label_rows.total())
        return weighted_df.withColumn("weight", F.rint(F.col("weight") / step) * step)


def build_training_sets(
    df: DataFrame, folds: int, features: FeatureSet = MODEL_FEATURES
) -> list[TrainingSet]:
    """Build one training set per held-out `fold`, followed by one containing all rows."""
    grouped = df.groupBy(*features.categorical, *features.numeric, "label", "fold")
    examples_df = checkpointed(grouped.agg(F.expr("count(*) AS copies")))
    scoped_df = examples_df.selectExpr(
        "*", f"explode(array_remove(sequence(0, {folds}), fold)) AS scope"
    )
    label_counts = defaultdict(Counter)
    example_counts = Counter()
    label_counts_df = scoped_df.groupBy("scope", "label").agg(
        F.sum("copies"), F.count("*")
    )
    for scope, label, row_count, example_count in label_counts_df.collect():
        label_counts[scope][label] = row_count
        example_counts[scope] += example_count
    row_counts = {scope: label_counts[scope].total() for scope in range(folds + 1)}
    preparations = fit_preparations(
        scoped_df, row_counts, features.numeric, features.categorical
    )
    return [
        TrainingSet(
            df.filter(f"fold != {scope}"),
            examples_df.filter(f"fold != {scope}"),
            example_counts[scope],
            label_counts[scope],
            preparations[scope],
        )
        for scope in row_counts
    ]


def build_full_training_set(df: DataFrame) -> TrainingSet:
    """Build a single training set from all rows, without cross-validation."""
    return build_training_sets(df.selectExpr("*", "-1 AS fold"), 0)[0]
