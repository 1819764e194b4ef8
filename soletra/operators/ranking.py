"""Running totals and row numbers over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from soletra.storage import checkpointed

Ordering = Sequence[Column | str]


def running_totals(
    rows: DataFrame, group: Sequence[str], order: Ordering, value_cols: Sequence[str]
) -> DataFrame:
    """Add `<column>_upto` (cumulative sum in `order`) and `<column>_total` (group total) for each of `value_cols`.

    `order` must be unique within a group. A plain window would process each group in a single task. Instead,
    rows are range-partitioned evenly and summed within each partition, and offsets are joined back for groups that
    span partitions. Range boundaries are sampled, so the partitions are checkpointed before the plan branches.
    """
    partitioned_df = rows.repartitionByRange(*group, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    local_window = Window.partitionBy("_slice", *group).orderBy(*order)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_exprs = {"_opens": F.row_number().over(local_window) == 1}
    global_exprs = {}
    for column in value_cols:
        local_exprs |= {
            f"{column}_upto": F.sum(column).over(running_window),
            f"{column}_total": F.sum(column).over(_unbounded_window(local_window)),
        }
        global_exprs[f"{column}_upto"] = F.expr(
            f"{column}_upto + coalesce(_carry.{column}_before, 0)"
        )
        global_exprs[f"{column}_total"] = F.expr(
            f"coalesce(_carry.{column}_total, {column}_total)"
        )
    local_sums_df = checkpointed(partitioned_df.withColumns(local_exprs)).withColumn(
        "_piece", F.struct("_slice", *group)
    )
    with_offsets_df = local_sums_df.join(
        F.broadcast(_slice_offsets(local_sums_df.filter("_opens"), group, value_cols)),
        "_piece",
        "left",
    )
    return with_offsets_df.withColumns(global_exprs).drop(
        "_slice", "_opens", "_piece", "_carry"
    )


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _slice_offsets(
    subtotals_df: DataFrame, group: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute offsets for groups that span partitions: at most two rows per partition, its first and last group."""
    group_window = Window.partitionBy(*group).orderBy("_slice")
    frames = {
        "before": group_window.rowsBetween(Window.unboundedPreceding, -1),
        "total": _unbounded_window(group_window),
    }
    sum_exprs = [
        F.sum(f"{column}_total").over(frame).alias(f"{column}_{suffix}")
        for column in value_cols
        for suffix, frame in frames.items()
    ]
    offsets_df = subtotals_df.select(
        "_piece",
        F.struct(*sum_exprs).alias("_carry"),
        F.count("*").over(_unbounded_window(group_window)).alias("_n"),
    )
    return offsets_df.filter("_n > 1").drop("_n")


def with_row_number(
    rows: DataFrame, name: str, order: Ordering, group: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based bigint row number within each group. Scales to groups and tables of any size."""
    numbered_df = running_totals(
        rows.selectExpr("*", "1L AS _row"), group, order, ["_row"]
    )
    return numbered_df.withColumnRenamed("_row_upto", name).drop("_row", "_row_total")


def summary_rank(*order: Column | str, within: Sequence[str] = ()) -> Column:
    """Return a row number expression for summaries with one row per state, category or column. Not for large tables."""
    return F.row_number().over(Window.partitionBy(*within).orderBy(*order))


def top_rows(
    rows: DataFrame, count: int, order: Ordering, name: str = "rank_no"
) -> DataFrame:
    """Return the top `count` rows, ranked from 1. Uses a per-partition top-k to avoid a full sort."""
    return rows.orderBy(*order).limit(count).withColumn(name, summary_rank(*order))
