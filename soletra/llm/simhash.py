"""Near-duplicate detection using SimHash fingerprints and exact search in a hierarchical Gray-order index.

Fingerprints are deduplicated first, so any number of identical documents needs only one index entry. The distinct
fingerprints are sorted by Gray rank and partitioned into evenly sized blocks, which also splits dense clusters.
The upper index levels route each fingerprint to the blocks that may contain a neighbour: about log2(blocks)^2 / 2
blocks, at eight bytes each. The index levels within each block then find the neighbours.
"""

import math
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soletra.errors import InvalidRequestError
from soletra.llm.batches import rebatch_by_bytes, split_words, xxh64
from soletra.llm.components import connected_components, merge_components
from soletra.llm.corpus import repeat_rows, text_hash, select_texts
from soletra.llm.gray_index import GrayIndex, find_common_bits, with_gray_rank
from soletra.operators.joins import lookup_join
from soletra.session import MAX_TASKS
from soletra.storage import stage_to_parquet

HASH_SEED = 42
BLOCK_SIZE = 1_000_000
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _extract_shingles(texts: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Return space-joined shingles of `size` words and their document indices. A shorter text is a single shingle."""
    words, doc_idx = split_words(pc.ascii_lower(texts).cast(pa.large_string()))
    separator = pa.scalar(" ", words.type)
    num_windows = max(len(words) - size + 1, 0)
    same_doc = doc_idx[:num_windows] == doc_idx[size - 1 :]
    shingles = pc.binary_join_element_wise(
        *(words[i : i + num_windows] for i in range(size)), separator
    ).filter(same_doc)

    in_short_doc = np.bincount(doc_idx)[doc_idx] < size
    short_doc_idx, offsets = np.unique(doc_idx[in_short_doc], return_index=True)
    short_doc_words = pa.LargeListArray.from_arrays(
        np.append(offsets, in_short_doc.sum()), words.filter(in_short_doc)
    )
    return pa.concat_arrays(
        [shingles, pc.binary_join(short_doc_words, separator)]
    ), np.concatenate([doc_idx[:num_windows][same_doc], short_doc_idx])


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    shingles, doc_idx = _extract_shingles(texts, shingle_words)
    hash_bytes = xxh64(shingles, HASH_SEED).astype("<u8").view(np.uint8).reshape(-1, 8)
    histograms = (
        np.bincount(doc_idx * 256 + byte, minlength=len(texts) * 256)
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    majority = 2 * bit_counts > np.bincount(doc_idx, minlength=len(texts))[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def compute_simhash_fingerprints(
    documents: DataFrame, shingle_words: int = 3
) -> DataFrame:
    """Return `doc_id`, `text_hash` and the 64-bit SimHash `fingerprint` (a bigint) for each row.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles, after lowercasing A-Z.
    A text shorter than `shingle_words` is a single shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise InvalidRequestError("a shingle needs at least one word")

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            fingerprints = pa.array(_simhash(batch["text"], shingle_words))
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    return select_texts(documents, text_hash()).mapInArrow(
        add_fingerprints, "doc_id long, text_hash long, fingerprint long"
    )


def _build_gray_blocks(fingerprints: DataFrame, num_blocks: int) -> DataFrame:
    """Split distinct fingerprints into at most `num_blocks` Gray-ordered blocks, each one row with its root node."""

    def build_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if len(batch)]:
            rows = pa.concat_batches(non_empty_batches)
            codes = rows["fingerprint"].to_numpy()
            pattern, mask = find_common_bits(codes, ~np.zeros_like(codes), len(codes))
            code_list = pa.ListArray.from_arrays([0, len(codes)], codes)
            yield pa.record_batch(
                {
                    "block": rows["block"][:1],
                    "pattern": pattern,
                    "mask": mask,
                    "codes": code_list,
                }
            )

    ranked_df = with_gray_rank(
        fingerprints.select("fingerprint").distinct(), "fingerprint"
    )
    sorted_df = ranked_df.repartitionByRange(
        num_blocks, "gray_rank"
    ).sortWithinPartitions("gray_rank")
    assigned_df = sorted_df.selectExpr(
        "bigint(spark_partition_id()) AS block", "fingerprint"
    )
    return stage_to_parquet(
        assigned_df.mapInArrow(
            build_block, "block long, pattern long, mask long, codes array<long>"
        ),
        "blocks",
    )


def _route_to_blocks(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Route a block's `codes` to each `target`: itself, and any later block whose root is within `max_distance`."""
    roots = (
        np.array(sorted(blocks.select("block", "pattern", "mask").collect()), np.int64)
        .reshape(-1, 3)
        .T.copy()
    )

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = roots[0]
        root_index = GrayIndex(roots[1], roots[2])
        for row in chain.from_iterable(batch.to_struct_array() for batch in batches):
            block_id = row["block"].as_py()
            codes = row["codes"].values.to_numpy()
            for chunk in np.array_split(codes, math.ceil(len(codes) / 16_384)):
                probe_idx, leaf_idx = np.hstack(
                    list(root_index.search(chunk, max_distance))
                )
                order = np.argsort(leaf_idx, kind="stable")
                order = order[block_ids[leaf_idx[order]] > block_id]
                targets, offsets = np.unique(
                    block_ids[leaf_idx[order]], return_index=True
                )
                routed_codes = pa.ListArray.from_arrays(
                    np.append(offsets, len(order)), chunk[probe_idx[order]]
                )
                yield pa.record_batch(
                    {
                        "target": targets,
                        "block": np.full(len(targets), block_id),
                        "codes": routed_codes,
                    }
                )

    routed_df = blocks.select("block", "codes").mapInArrow(
        route, "target long, block long, codes array<long>"
    )
    return blocks.selectExpr("block AS target", "block", "codes").unionByName(routed_df)


def _find_spanning_edges(
    code_batches: Iterator[np.ndarray], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per code to connect the matches in one block. The block's own codes must come first.

    Merging components scans the whole block, so matches are buffered until their count reaches the block size.
    """
    block_codes = next(code_batches)
    index = GrayIndex(block_codes)
    roots = np.arange(len(block_codes))
    pending_pairs, num_pending = [], 0
    for probes in chain([block_codes], code_batches):
        for probe_idx, leaf_idx in index.search(probes, max_distance):
            matched_idx, first_idx, inverse_idx = np.unique(
                probe_idx, return_index=True, return_inverse=True
            )
            pairs = roots[np.stack([leaf_idx, leaf_idx[first_idx][inverse_idx]])]
            if (needs_merge := pairs[0] != pairs[1]).any():
                pending_pairs.append(pairs[:, needs_merge])
                num_pending += needs_merge.sum()
            if num_pending >= len(block_codes):
                roots = merge_components(roots, *np.hstack(pending_pairs))
                pending_pairs = []
                num_pending = 0
            if probes is not block_codes and len(matched_idx):
                yield pa.record_batch(
                    {
                        "a": probes[matched_idx],
                        "b": block_codes[roots[leaf_idx[first_idx]]],
                    }
                )
    if pending_pairs:
        roots = merge_components(roots, *np.hstack(pending_pairs))
    is_non_root = roots != np.arange(len(block_codes))
    yield pa.record_batch(
        {"a": block_codes[is_non_root], "b": block_codes[roots[is_non_root]]}
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 2, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all pairs within Hamming distance `max_distance`.

    Blocks hold about `block_size` fingerprints. They are smaller if cores would otherwise be idle, and larger only
    if the block count would exceed `MAX_TASKS`. Only the root of each block is collected to the driver.
    """
    num_rows = fingerprints.count()
    num_cores = fingerprints.sparkSession.sparkContext.defaultParallelism
    num_blocks = min(max(math.ceil(num_rows / block_size), num_cores), MAX_TASKS)

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_struct_array() for batch in batches)
        for _, target_rows in groupby(rows, lambda row: row["target"].as_py()):
            yield from _find_spanning_edges(
                (row["codes"].values.to_numpy() for row in target_rows), max_distance
            )

    routed_df = _route_to_blocks(
        _build_gray_blocks(fingerprints, num_blocks), max_distance
    )
    partitioned_df = routed_df.repartitionById(num_blocks, F.col("target").cast("int"))
    return partitioned_df.sortWithinPartitions("target", F.desc("block")).mapInArrow(
        search_blocks, "a long, b long"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `text_hash`, `fingerprint`, `component_id` and `is_first` per row.

    Fingerprints are connected if they differ in at most `max_distance` bits. `component_id` is the smallest id in
    the connected component, and `is_first` marks its first row. Null and empty texts have fingerprint 0, which is
    matched like any other. Duplicate rows are preserved. Null ids are grouped but sort last, so `component_id` is
    null only if all ids in the group are null. Empty input returns no rows, and other columns are ignored.
    """
    fingerprints = stage_to_parquet(
        compute_simhash_fingerprints(documents, shingle_words), "fingerprints"
    )
    components = connected_components(
        build_fingerprint_edges(fingerprints, max_distance, block_size)
    )
    grouped_df = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    sort_key = F.expr("struct(doc_id IS NULL AS unnamed, doc_id, text_hash)")
    grouped_df = grouped_df.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    joined_df = lookup_join(
        grouped_df,
        grouped_df.groupBy("component").agg(F.min(sort_key).alias("first")),
        ["component"],
    )
    group_columns = {
        "component_id": F.col("first.doc_id"),
        "is_first": sort_key == F.col("first"),
    }
    return joined_df.withColumns(group_columns).select(
        *fingerprints.columns, *group_columns
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, preserving all columns."""
    first_rows = find_near_duplicate_groups(
        documents, shingle_words, max_distance
    ).filter("is_first")
    copy_counts = first_rows.selectExpr("doc_id", "text_hash", "1 AS copies").distinct()
    return repeat_rows(documents, copy_counts, merge_repeats=True)
