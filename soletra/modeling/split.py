"""Temporal train/test split for backtesting: train on one year and evaluate on a later one."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soletra.errors import InvalidRequestError, TrainingError, require_columns
from soletra.modeling.features import FEATURES, REGION_CODE_EXPR, screen_feature_columns
from soletra.modeling.labels import LABEL_TARGET, label_by_target, label_by_threshold
from soletra.schema import DOUBLE, INT, KEY, LONG, PANEL_SCHEMA, TEXT, table_schema
from soletra.session import run_concurrently
from soletra.sources.panel import find_panel
from soletra.sources.parquet import read_with_schema, add_missing_columns
from soletra.sources.sinks import write_partitioned
from soletra.sources.stamps import Stamp, fingerprint, produce_if_stale

log = logging.getLogger(__name__)

TABLE_NAME = "training_split"
LABELLINGS = ("target", "threshold")
SIDES = ("train", "test")
SPLIT_SCHEMA = table_schema(
    row_no=LONG,
    split=TEXT,
    municipality_id=TEXT,
    label=INT,
    state_name=TEXT,
    region=TEXT,
    municipality_target_participation_rate=DOUBLE,
    state_target_participation_rate=DOUBLE,
    state_target_literacy_2024=DOUBLE,
    region_code=INT,
)


@dataclass(frozen=True)
class Backtest:
    """Backtest configuration: the train year, test year and labelling rule.

    A row is labelled 1 if its rate meets the cutoff selected by `labelling`: 'target' uses the row's value in the
    `target` column, and 'threshold' uses a fixed percentage that defaults to the median across all years. Any
    `strategy` other than 'temporal' is rejected, because a random split would leak future data into training.
    """

    train_year: int = 2023
    test_year: int = 2024
    target: str = LABEL_TARGET
    labelling: str = "target"
    threshold: float | None = None
    strategy: str = "temporal"

    def __post_init__(self):
        if self.strategy != "temporal":
            raise InvalidRequestError(
                f"only a split by year is allowed, not {self.strategy!r}"
            )
        if self.labelling not in LABELLINGS:
            raise InvalidRequestError(f"unknown labelling {self.labelling!r}")
        if self.train_year >= self.test_year:
            raise InvalidRequestError("the train year must come before the test year")


DEFAULT_BACKTEST = Backtest()


def _filter_backtest_years(panel: DataFrame, backtest: Backtest) -> DataFrame:
    require_columns(panel, KEY)
    return panel.filter(f"year IN ({backtest.train_year}, {backtest.test_year})")


def select_model_features(panel: DataFrame, *passthrough_exprs: str) -> DataFrame:
    """Select `passthrough_exprs` and the six model features, dropping all other columns to prevent target leakage."""
    return add_missing_columns(panel, PANEL_SCHEMA).selectExpr(
        *passthrough_exprs,
        *(
            REGION_CODE_EXPR if feature == "region_code" else feature
            for feature in FEATURES
        ),
    )


def temporal_split(
    panel: DataFrame, backtest: Backtest = DEFAULT_BACKTEST
) -> DataFrame:
    """Return labelled rows for both years with their `split`, features and `municipality_id` group key."""
    split_expr = f"IF(year = {backtest.train_year}, 'train', 'test') AS split"
    if backtest.labelling == "target":
        labelled_df = label_by_target(panel, backtest.target)
    else:
        labelled_df = label_by_threshold(panel, backtest.threshold)
    return select_model_features(
        _filter_backtest_years(labelled_df, backtest),
        "row_no",
        split_expr,
        "municipality_id",
        "label",
    )


def train_rows(split_df: DataFrame) -> DataFrame:
    """Return the training rows."""
    return split_df.filter("split = 'train'")


def holdout_rows(split_df: DataFrame) -> DataFrame:
    """Return the test rows, which are held out for final evaluation."""
    return split_df.filter("split = 'test'")


def class_balance(split_df: DataFrame) -> DataFrame:
    """Compute row count, share and class weight per split and label, plus per-split and shared municipality counts."""
    split_label_pairs = [(split, label) for split in SIDES for label in (0, 1)]
    municipality_counts_df = split_df.groupBy("municipality_id").agg(
        *(
            F.expr(
                f"count_if(split = '{split}' AND label = {label}) AS {split}_{label}"
            )
            for split, label in split_label_pairs
        ),
        *(F.expr(f"count_if(split = '{split}') AS {split}_rows") for split in SIDES),
    )
    stack_rows = []
    for split, label in split_label_pairs:
        row_count = f"sum({split}_{label})"
        total = f"sum({split}_rows)"
        class_count = f"sign(sum({split}_0)) + sign(sum({split}_1))"
        stack_rows.append(
            f"'{split}', {label}, coalesce({row_count}, 0), try_divide({row_count}, {total}), "
            f"try_divide({total}, ({class_count}) * {row_count}), "
            f"count_if({split}_rows > 0), count_if(train_rows > 0 AND test_rows > 0)"
        )
    output_cols = "split, label, row_count, share, class_weight, municipalities, shared_municipalities"
    return municipality_counts_df.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({output_cols})"
    )


def _store_split(panel: DataFrame, path: str, backtest: Backtest) -> dict:
    spark = panel.sparkSession
    write_partitioned(temporal_split(panel, backtest), path, ["split"], ["row_no"])
    split_df = read_with_schema(spark, path, SPLIT_SCHEMA)
    unusable_df = screen_feature_columns(train_rows(split_df).select(*FEATURES)).filter(
        "verdict != 'usable'"
    )
    stats_df = split_df.groupBy("split").agg(
        F.expr("count(*) AS rows"), F.expr("avg(label) AS reached_share")
    )
    split_stats, unusable_features, input_row_count = run_concurrently(
        spark,
        call,
        [
            stats_df.collect,
            unusable_df.collect,
            _filter_backtest_years(panel, backtest).count,
        ],
    )
    return {
        "rows": {stats.split: stats.rows for stats in split_stats},
        "reached_share": {stats.split: stats.reached_share for stats in split_stats},
        "rows_without_label": input_row_count
        - sum(stats.rows for stats in split_stats),
        "unusable_features": {
            row.column_name: row.verdict for row in unusable_features
        },
    }


def prepare_split(
    spark: SparkSession,
    silver_location: str,
    split_dir: str,
    backtest: Backtest = DEFAULT_BACKTEST,
    required_sides: Sequence[str] = SIDES,
) -> Stamp:
    """Write the split to `split_dir` unless it is complete and up to date, and return the stamp with its report."""
    panel = find_panel(spark, silver_location)
    path = f"{split_dir}/{TABLE_NAME}"
    input_version = f"{fingerprint(spark, panel.source)} {backtest}"
    stamp = produce_if_stale(
        spark, path, input_version, lambda: _store_split(panel.rows, path, backtest)
    )
    log.info("training split: %s", stamp.report)
    for split in required_sides:
        if split not in stamp.report["rows"]:
            raise TrainingError(f"the {split} side of {backtest} has no labelled rows")
    return stamp


def read_split(spark: SparkSession, split_dir: str) -> DataFrame:
    """Read the split that `prepare_split` wrote to `split_dir`."""
    return read_with_schema(spark, f"{split_dir}/{TABLE_NAME}", SPLIT_SCHEMA)
