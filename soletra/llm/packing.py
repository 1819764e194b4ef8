"""Pack documents into fixed-length training sequences while minimizing padding.

Pieces shorter than a sequence are randomly assigned to shards of bounded size. Each shard is a bin-packing problem
solved by an island-model grouping genetic algorithm, with one Spark group per island. Between epochs, a shuffle
migrates each island's best packing to the next island in a ring. Only lengths are used; token ids stay on disk.
Pieces from underfilled sequences are pooled across shards and repacked as long as that reduces the sequence count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soletra.errors import InvalidRequestError
from soletra.llm.batches import rebatch_by_bytes
from soletra.llm.bin_evolution import Island
from soletra.llm.corpus import unique_column_name, select_texts
from soletra.llm.tokenization import ENCODE_BYTES, broadcast_vocabulary, encode
from soletra.operators.ranking import with_row_number
from soletra.session import MAX_TASKS
from soletra.storage import stage_to_parquet

SEQUENCE_LENGTH = 2048
_ID_BYTES = 4
_ISLANDS_PER_TASK = 64
_PACKING_SCHEMA = "shard long, island int, place int, cost double, bins binary"


@dataclass(frozen=True)
class EvolutionSettings:
    """Genetic algorithm settings for packing. Each task processes at most `shard_size` pieces at a time."""

    shard_size: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 40
    seed: int = 42

    def __post_init__(self):
        if min(self.shard_size, self.islands, self.population, self.epochs) < 1:
            raise InvalidRequestError(
                "shard size, islands, population and epochs must be positive"
            )


def tokenize_into_pieces(
    documents: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and return rows of (doc_id, piece, start, length, ids).

    Only documents longer than `capacity` are split: the first piece holds the remainder and the rest are full.
    `ids` holds little-endian unsigned 32-bit integers. Null or empty text yields only `eos_id`. Duplicate rows and
    rows with null ids are processed individually, empty input returns no rows, and other columns are ignored.
    """
    vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, ENCODE_BYTES):
            encoded = encode(vocabulary.value, batch["text"])
            doc_offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], eos_id).astype(
                "<u4", copy=False
            )
            num_full_pieces, remainder = np.divmod(np.diff(doc_offsets), capacity)
            doc_idx = np.repeat(np.arange(len(batch)), num_full_pieces + 1)
            piece_idx = np.arange(len(doc_idx)) - np.searchsorted(doc_idx, doc_idx)
            lengths = np.where(piece_idx == 0, remainder[doc_idx] + 1, capacity)
            byte_offsets = pa.py_buffer(np.append(0, np.cumsum(lengths)) * _ID_BYTES)
            id_bytes = pa.Array.from_buffers(
                pa.large_binary(), len(doc_idx), [None, byte_offsets, pa.py_buffer(ids)]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": remainder[doc_idx] + 1 + piece_idx * capacity - lengths,
                    "length": lengths,
                    "ids": id_bytes.cast(pa.binary()),
                }
            )

    return select_texts(documents).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _run_epoch(
    population_df: DataFrame, epoch: int, capacity: int, settings: EvolutionSettings
) -> DataFrame:
    """Evolve each island for one epoch. One row per island holds `lengths`; the others hold packings in `bins`."""
    population_size = settings.population
    generations = settings.generations
    seed = settings.seed

    def evolve_island(group: pa.Table) -> pa.Table:
        shard_id = group["shard"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"].drop_null()[0].values.to_numpy()
        island = Island(
            lengths, capacity, np.random.default_rng([seed, shard_id, island_id, epoch])
        )
        packings = [
            np.frombuffer(bins, np.int32)
            for bins in sorted(group["bins"].drop_null().to_pylist())
        ]
        packings = packings or [
            island.founder(noise=0.002 * (island_id + i))
            for i in range(population_size)
        ]
        costs, survivors = zip(*island.evolve(packings, population_size, generations))
        return pa.table(
            {
                "shard": pa.repeat(group["shard"][0], len(costs)),
                "island": pa.repeat(group["island"][0], len(costs)),
                "place": np.arange(len(costs), dtype=np.int32),
                "cost": costs,
                "bins": [packing.astype(np.int32).tobytes() for packing in survivors],
            }
        )

    return population_df.groupBy("shard", "island").applyInArrow(
        evolve_island, _PACKING_SCHEMA
    )


def _find_best_packings(
    shards: DataFrame, num_shards: int, capacity: int, settings: EvolutionSettings
) -> DataFrame:
    """Return the `bins` of the lowest-cost packing across all islands for each (shard, lengths) row."""
    islands = shards.selectExpr(
        "shard", f"explode(sequence(0, {settings.islands - 1})) AS island", "lengths"
    )
    parallelism = shards.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        max(math.ceil(num_shards * settings.islands / _ISLANDS_PER_TASK), parallelism),
        MAX_TASKS,
    )
    target_islands = F.expr(
        f"explode(IF(place = 0, array(island, (island + 1) % {settings.islands}), array(island)))"
    )
    population_df = islands.withColumn("bins", F.lit(None).cast("binary"))
    for epoch in range(settings.epochs):
        packings = _run_epoch(
            population_df.repartition(num_partitions, "shard", "island"),
            epoch,
            capacity,
            settings,
        )
        migrated_df = packings.select("shard", target_islands.alias("island"), "bins")
        population_df = islands.unionByName(migrated_df, allowMissingColumns=True)
    return packings.groupBy("shard").agg(
        F.expr("min(struct(cost, island, bins)).bins AS bins")
    )


def _pack_shards(
    ranked_df: DataFrame, num_shards: int, capacity: int, settings: EvolutionSettings
) -> DataFrame:
    """Shard pieces (row, number, length) round-robin by `rank` and pack them, adding `sequence_id`, `offset`, `fill`."""
    sharded_df = ranked_df.selectExpr(
        "*",
        f"(rank - 1) % {max(num_shards, 1)} AS shard",
        f"(rank - 1) DIV {max(num_shards, 1)} AS slot",
    )
    members = F.expr(
        "sort_array(collect_list(struct(slot, number, row, length))) AS members"
    )
    shards = stage_to_parquet(sharded_df.groupBy("shard").agg(members), "shards")
    best_packings = _find_best_packings(
        shards.selectExpr("shard", "members.length AS lengths"),
        num_shards,
        capacity,
        settings,
    )

    binned_df = shards.join(best_packings, "shard").selectExpr(
        "shard", "bins", "inline(members)"
    )
    binned_df = binned_df.selectExpr(
        "shard",
        "substring(bins, int(slot) * 4 + 1, 4) AS bin",
        "row",
        "number",
        "length",
    )
    sequence_window = Window.partitionBy("shard", "bin").orderBy("number")
    unbounded_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return binned_df.select(
        "row",
        "number",
        "length",
        F.min("number").over(sequence_window).alias("sequence_id"),
        (F.sum("length").over(sequence_window) - F.col("length")).alias("offset"),
        F.sum("length").over(unbounded_window).alias("fill"),
    )


def _pack_short_pieces(
    numbered_df: DataFrame, num_pieces: int, capacity: int, settings: EvolutionSettings
) -> DataFrame:
    """Run `_pack_shards`, then repack underfilled sequences until they fit in one shard or the count stops falling."""
    num_shards = math.ceil(num_pieces / settings.shard_size)
    packed_df = _pack_shards(
        numbered_df.withColumn("rank", F.col("number")), num_shards, capacity, settings
    )
    packed_df = stage_to_parquet(packed_df, "placed") if num_shards > 1 else packed_df
    completed_dfs = []
    while num_shards > 1:
        underfilled_df = packed_df.filter(F.col("fill") < capacity)
        num_pieces, num_sequences, num_tokens, num_large_pieces = (
            underfilled_df.selectExpr(
                "count(*)",
                "count_if(offset = 0)",
                "coalesce(sum(length), 0)",
                f"count_if(2 * length > {capacity})",
            ).first()
        )
        if num_sequences <= max(-(-num_tokens // capacity), num_large_pieces):
            break
        pooled_df = underfilled_df.selectExpr(
            "row", "number", "length", f"xxhash64(number, {len(completed_dfs)}) AS draw"
        )
        ranked_df = with_row_number(pooled_df, "rank", ["draw", "number"])
        num_shards = math.ceil(num_pieces / settings.shard_size)
        repacked_df = stage_to_parquet(
            _pack_shards(ranked_df, num_shards, capacity, settings), "placed"
        )
        if repacked_df.filter("offset = 0").count() >= num_sequences:
            break
        completed_dfs.append(packed_df.filter(F.col("fill") == capacity))
        packed_df = repacked_df
    return reduce(lambda acc, df: acc.union(df), completed_dfs, packed_df)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    settings: EvolutionSettings = EvolutionSettings(),
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each piece (doc_id, piece, length), preserving any other columns.

    Offsets are contiguous from 0, and no sequence exceeds `capacity`. No shard uses more sequences than
    best-fit decreasing would. The result is independent of input partitioning. Duplicate rows and rows with null
    ids are packed individually, and existing `sequence_id` and `offset` columns are overwritten. Raises
    `InvalidRequestError` if a length is null or not between 1 and `capacity`.
    """
    row_id_col = unique_column_name(pieces, "_row")
    staged_df = stage_to_parquet(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        ),
        "pieces",
    )
    num_short, num_full, num_pieces = staged_df.selectExpr(
        f"count_if(length BETWEEN 1 AND {capacity - 1})",
        f"count_if(length = {capacity})",
        "count(*)",
    ).first()
    if num_short + num_full < num_pieces:
        raise InvalidRequestError(
            f"every piece must hold between 1 and {capacity} tokens"
        )

    lengths_df = staged_df.selectExpr(
        f"{row_id_col} AS row",
        "bigint(length) AS length",
        "xxhash64(doc_id, piece) AS draw",
    )
    numbered_df = with_row_number(
        lengths_df, "number", [F.col("length") == capacity, "draw", "length", "row"]
    )
    packed_df = _pack_short_pieces(
        numbered_df.filter(F.col("length") < capacity), num_short, capacity, settings
    )
    short_assignments = packed_df.select("row", "sequence_id", "offset")
    full_assignments = numbered_df.filter(F.col("length") == capacity).selectExpr(
        "row", "number", "0L"
    )
    return staged_df.join(
        short_assignments.union(full_assignments).toDF(
            row_id_col, "sequence_id", "offset"
        ),
        row_id_col,
    ).drop(row_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and `length`, and the `doc_ids` and `offsets` of its pieces."""
    pieces = F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces, F.sum("length").alias("length"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (head, tail) -> concat(head, tail)) AS ids",
            "length",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
