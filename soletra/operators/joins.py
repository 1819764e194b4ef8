"""Join operators that handle skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soletra.session import MAX_TASKS, slice_rows
from soletra.storage import checkpointed

# Half a million short keys take about 50 MB in a join's hash table.
MAX_BROADCAST_KEYS = 500_000


def make_key_filter(
    df: DataFrame, join_keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the keys in `df` with a semi join.

    Triggers a count of `df`. Small key sets are broadcast to avoid a shuffle; larger ones use a shuffle join.
    """
    keys_df = df.select(*join_keys)
    filter_keys_df = (
        F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df
    )
    return lambda target_df: target_df.join(filter_keys_df, list(join_keys), "semi")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate with one row per key, using null-safe key equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle,
    which an aggregate grouped by the join key does not. Joining on a struct of the keys forces that shuffle.
    """
    key_struct = F.struct(*join_keys)
    keyed_lookup_df = lookup_df.withColumn("_key", key_struct).drop(*join_keys)
    return (
        df.withColumn("_key", key_struct)
        .join(keyed_lookup_df, "_key", how)
        .drop("_key")
    )


def many_to_many_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Inner join distinct rows on a key that may repeat on both sides, salting skewed keys.

    A key with few input rows can produce a very large output, which AQE cannot detect. Such keys are found by
    counting. Their left rows are hashed into salt buckets of about `slice_rows` output rows each, and
    their right rows are replicated to every bucket.
    """
    keys_df = left.selectExpr(join_key, "true AS is_left").unionByName(
        right.selectExpr(join_key, "false AS is_left")
    )
    output_count_expr = "double(count_if(is_left)) * count_if(NOT is_left)"
    buckets_expr = F.expr(
        f"int(least(count_if(is_left), ceil({output_count_expr} / {slice_rows(left.sparkSession)}))) AS _blocks"
    )
    skewed_keys_df = checkpointed(
        keys_df.groupBy(join_key).agg(buckets_expr).filter("_blocks > 1")
    )
    partition_count = skewed_keys_df.selectExpr("sum(_blocks)").first()[0]
    if not partition_count:
        return left.join(right, join_key)

    bucket_count = F.expr("coalesce(_blocks, 1)")
    salted_df = lookup_join(left, skewed_keys_df, [join_key], "left").withColumn(
        "_block", F.pmod(F.hash(*left.columns), bucket_count)
    )
    replicated_df = lookup_join(right, skewed_keys_df, [join_key], "left")
    replicated_df = replicated_df.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), bucket_count - 1))
    )
    partition_count = max(
        min(partition_count, MAX_TASKS),
        left.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        salted_df.repartition(partition_count, join_key, "_block")
        .join(replicated_df, [join_key, "_block"])
        .drop("_blocks", "_block")
    )
