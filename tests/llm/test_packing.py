"""Tests that packing places every token exactly once and that evolutionary search improves on best-fit decreasing."""

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from soletra.errors import InvalidRequestError
from soletra.llm import packing, queries
from soletra.llm.bin_evolution import Island
from soletra.llm.packing import EvolutionSettings
from soletra.schema import LONG, table_schema
from soletra.session import small_frame
from tests.helpers import collect_rows, collect_sorted_values
from tests.llm.helpers import (
    sort_rows,
    edge_case_rows,
    read_stored_rows,
    with_clashing_columns,
)


def reference_pieces(tokenizer, doc_id, text, capacity):
    ids = np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )
    bounds = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
    return [
        (doc_id, i, start, end - start, ids[start:end].tobytes())
        for i, (start, end) in enumerate(zip(bounds, bounds[1:]))
    ]


def count_valid_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


def best_fit_decreasing(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=None
        )
        if best_load is not None:
            bin_loads.remove(best_load)
        bin_loads.append(length + (best_load or 0))
    return len(bin_loads)


def generate_triplet_lengths(num_triplets):
    """Generate lengths in triplets that exactly fill a bin of 100, a known hard case for greedy packing."""
    rng = random.Random(0)
    pairs = [(rng.randint(36, 49), rng.randint(25, 30)) for _ in range(num_triplets)]
    return [length for a, b in pairs for length in (a, b, 100 - a - b)]


def create_pieces_df(spark, lengths):
    rows = [
        {"doc_id": doc_id, "piece": 0, "length": length}
        for doc_id, length in enumerate(lengths)
    ]
    return small_frame(spark, rows, table_schema(doc_id=LONG, piece=LONG, length=LONG))


def test_edge_cases_round_trip_through_packed_sequences(odd_documents, tokenizer):
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(odd_documents, 64),
        64,
        EvolutionSettings(shard_size=5),
    ).cache()
    expected = [
        piece
        for row in edge_case_rows()
        for piece in reference_pieces(tokenizer, *row, 64)
    ]
    assert collect_sorted_values(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == sort_rows(expected)
    packed_rows = collect_rows(packed_df)
    sequences = dict(
        collect_sorted_values(
            packing.assemble_sequences(packed_df), "sequence_id", "ids"
        )
    )
    assert count_valid_sequences(packed_rows, 64) == len(sequences)
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])
        for row in packed_rows
    )


def test_crossover_assigns_each_item_once_and_inherits_whole_donor_bins():
    lengths = np.array(generate_triplet_lengths(20))
    island = Island(lengths, 100, np.random.default_rng(0))
    receiver = island.founder(noise=0)
    donor = np.arange(60) // 3
    assert receiver.max() + 1 == best_fit_decreasing(lengths, 100)
    for _ in range(50):
        child = island.crossover(receiver, donor)
        assert (child.reshape(-1, 3) == child[::3, None]).all(axis=1).any()
        for assignment in (child, island.mutate(child)):
            bin_loads = np.bincount(assignment, lengths)
            assert 0 < bin_loads.min() and bin_loads.max() <= 100


def test_evolution_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    lengths = generate_triplet_lengths(40)
    pieces_df = with_clashing_columns(create_pieces_df(spark, lengths))
    coalesced_rows, repartitioned_rows = (
        collect_rows(packing.pack_pieces(df, 100))
        for df in (pieces_df.coalesce(1), pieces_df.repartition(5))
    )
    assert (
        40
        <= count_valid_sequences(coalesced_rows, 100)
        < best_fit_decreasing(lengths, 100) - 1
    )
    assert sort_rows(row.values() for row in coalesced_rows) == sort_rows(
        row.values() for row in repartitioned_rows
    )


def test_repacks_underfilled_sequences_across_shards(spark):
    packed_rows = collect_rows(
        packing.pack_pieces(
            create_pieces_df(spark, [25] * 60), 100, EvolutionSettings(shard_size=5)
        )
    )
    assert sorted(row["doc_id"] for row in packed_rows) == list(range(60))
    assert count_valid_sequences(packed_rows, 100) == 15


def test_handles_empty_input_and_full_pieces_and_rejects_invalid_lengths(
    spark, no_documents
):
    assert queries.packing_manifest(no_documents).collect() == []
    assert (
        count_valid_sequences(
            collect_rows(packing.pack_pieces(create_pieces_df(spark, [8, 8]), 8)), 8
        )
        == 2
    )
    for length in (None, 0, 9):
        with pytest.raises(InvalidRequestError):
            packing.pack_pieces(create_pieces_df(spark, [length]), 8)


def test_packing_is_lossless_and_near_optimal_on_stored_documents(
    spark, data_dir, tokenizer
):
    packed_rows = collect_rows(queries.packed_sequences(spark, data_dir))
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (*metadata, zlib.crc32(ids))
        for row in rows
        for *metadata, ids in reference_pieces(tokenizer, *row, 2048)
    ]
    columns = "doc_id", "piece", "start", "length", "ids_crc32"
    assert sort_rows(map(row.get, columns) for row in packed_rows) == sort_rows(
        expected
    )
    assert count_valid_sequences(packed_rows, 2048) <= math.ceil(
        sum(row["length"] for row in packed_rows) / 2048 * 1.005
    )
