"""Deterministic cross-validation folds, independent of row order and partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soletra.errors import InvalidRequestError
from soletra.operators.joins import lookup_join
from soletra.operators.ranking import with_row_number

NUM_FOLDS = 5
SEED = 42


def group_folds(
    rows: DataFrame, group: str = "municipality_id", folds: int = NUM_FOLDS
) -> DataFrame:
    """Add a `fold` column, keeping all rows of a group in the same fold.

    Groups are assigned round-robin by descending size, with pseudorandom tie-breaking. Unlike hashing the ID,
    this leaves no fold empty given enough groups, and fold sizes differ by at most the size of the largest group.
    """
    if folds < 2:
        raise InvalidRequestError("cross-validation needs at least two folds")
    groups_df = rows.groupBy(group).agg(
        F.expr("count(*) AS _size"), F.expr(f"xxhash64({group}, {SEED}) AS _draw")
    )
    ranked_df = with_row_number(groups_df, "_turn", [F.desc("_size"), "_draw", group])
    return lookup_join(
        rows,
        ranked_df.selectExpr(group, f"int((_turn - 1) % {folds}) AS fold"),
        [group],
    )


def stratified_folds(
    rows: DataFrame, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a `fold` column, assigning each label's rows round-robin in pseudorandom order to preserve class balance."""
    hashed_df = rows.selectExpr("*", f"xxhash64(row_no, {seed}) AS _draw")
    ranked_df = with_row_number(hashed_df, "_turn", ["label", "_draw", "row_no"])
    return ranked_df.selectExpr(*rows.columns, f"int((_turn - 1) % {folds}) AS fold")
