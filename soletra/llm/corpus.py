"""Helpers for reading, normalizing, joining and sampling document and label tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from soletra.errors import require_columns
from soletra.functions.parsing import identifier
from soletra.session import small_frame
from soletra.sources import dataset
from soletra.storage import stage_to_parquet, staging

# Two million labelled ids take about 50 MB in a join's hash table.
MAX_BROADCAST_LABELS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, such as `documents`, `labels` or `conversations`, from a dataset directory."""
    return spark.read.parquet(dataset.path(data_dir, name))


def to_non_null_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only `doc_id`, the full `text` and `extra_columns`, to avoid name collisions with output columns."""
    require_columns(documents, ["doc_id", "text"])
    return documents.select(
        F.col("doc_id").cast("long"), to_non_null_text().alias("text"), *extra_columns
    )


def text_hash() -> Column:
    """Hash the text. Together with `doc_id`, the hash identifies a row even if ids are duplicated or null."""
    return F.xxhash64(to_non_null_text()).alias("text_hash")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def repeat_rows(
    documents: DataFrame, copy_counts: DataFrame, merge_repeats: bool = False
) -> DataFrame:
    """Replicate each row of `documents` according to `copy_counts` (doc_id, text_hash, copies; one row per key).

    With `merge_repeats`, rows are first deduplicated by id and text. Texts are shuffled once.
    """
    key_col, copies_col, index_col = (
        unique_column_name(documents, name) for name in ("_key", "_copies", "_place")
    )
    keyed_df = documents.withColumn(
        key_col, F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_hash())
    )
    if merge_repeats:
        tiebreaker = F.to_json(
            F.struct(
                *(identifier(name) for name in documents.columns if name != "text")
            )
        )
        row_number = F.row_number().over(
            Window.partitionBy(key_col).orderBy(tiebreaker)
        )
        keyed_df = keyed_df.withColumn(index_col, row_number).filter(
            F.col(index_col) == 1
        )
    # If the hash were nullable on only one side, Spark would cast the join keys and shuffle the texts again.
    join_key = F.struct("doc_id", F.coalesce("text_hash", F.lit(0)).alias("text_hash"))
    counts_df = copy_counts.filter("copies > 0").select(
        join_key.alias(key_col), "copies"
    )
    joined_df = keyed_df.join(
        counts_df.withColumnRenamed("copies", copies_col), key_col
    )
    return joined_df.withColumn(
        index_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(key_col, copies_col, index_col)


def in_fold(folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `folds`, equals `fold`; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def with_labels(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Inner join `df` to `labels` on `doc_id`, adding the 0/1 value of `column` as `label`.

    Null and non-binary labels are ignored, and ids with conflicting labels count as unlabelled. The labels are
    counted, and broadcast only if there are at most `MAX_BROADCAST_LABELS`; otherwise both sides are shuffled.
    """
    require_columns(labels, ["doc_id", column])
    typed_df = labels.select(
        F.col("doc_id").cast("long"), F.col(column).cast("int").alias("value")
    )
    ranges_df = (
        typed_df.filter("value IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("value"), F.max("value"))
    )
    valid_df = stage_to_parquet(
        ranges_df.toDF("doc_id", "label", "highest")
        .filter("label = highest")
        .drop("highest"),
        "labels",
    )
    return df.join(
        F.broadcast(valid_df) if valid_df.count() <= MAX_BROADCAST_LABELS else valid_df,
        "doc_id",
    )


def sample_balanced(labelled: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample distinct full texts (label, text_hash, text) for training, giving each label half of each limit.

    Texts are selected in hash order, so the sample is independent of ids and partitioning.
    """
    hashed_df = labelled.select("label", text_hash(), "text")
    sampled_rows = []
    with staging(
        hashed_df.select(
            "label", "text_hash", F.octet_length("text").alias("size")
        ).distinct(),
        "draw",
    ) as sizes_df:
        for label in (0, 1):
            remaining_bytes = max_bytes // 2
            for row in (
                sizes_df.filter(F.col("label") == label)
                .orderBy("text_hash")
                .limit(max_rows // 2)
                .collect()
            ):
                if row.size <= remaining_bytes:
                    remaining_bytes -= row.size
                    sampled_rows.append(row.asDict())
    keys_df = small_frame(
        labelled.sparkSession,
        sampled_rows,
        StructType().add("label", "integer").add("text_hash", "long"),
    )
    return hashed_df.join(F.broadcast(keys_df), keys_df.columns, "semi").dropDuplicates(
        keys_df.columns
    )
