"""Local and distributed connected components."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soletra.llm.batches import rebatch_by_rows
from soletra.session import slice_rows
from soletra.storage import stage_to_parquet


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's root (the smallest node in its component) after adding edges between `src` and `dst`."""
    roots = roots.copy()
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _propose_local_leaders(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """For each slice of `size` edges, map every node to the lowest-hash node in its component within that slice."""
    for edges in rebatch_by_rows(batches, size):
        a, b, hash_a, hash_b = (column.to_numpy() for column in edges.columns)
        nodes, first_indices, endpoint_indices = np.unique(
            np.append(a, b), return_index=True, return_inverse=True
        )
        hashes = np.append(hash_a, hash_b)[first_indices]
        order = np.argsort(hashes)
        leaders = order[
            merge_components(
                np.arange(len(nodes)), *np.split(np.argsort(order)[endpoint_indices], 2)
            )
        ]
        yield pa.record_batch(
            {"node": nodes[order], "leader": nodes[leaders], "draw": hashes[leaders]}
        )


def _select_leaders(edges: DataFrame, num_edges: int, seed: int) -> DataFrame:
    """Select each node's lowest-hash candidate leader as its `component`. Hub nodes get one candidate per slice."""
    size = slice_rows(edges.sparkSession)
    hashed_edges = edges.selectExpr(
        "a",
        "b",
        *(f"xxhash64({endpoint}, {seed}) AS draw_{endpoint}" for endpoint in "ab"),
    )
    coalesced_edges = hashed_edges.coalesce(math.ceil(num_edges / size))
    candidates = coalesced_edges.mapInArrow(
        partial(_propose_local_leaders, size=size), "node long, leader long, draw long"
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "draw").alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (a, b) edges, return the `component` of each non-isolated `node`, identified by one of its members.

    Uses randomized contraction: tasks find local components in slices of `slice_rows` edges, each node is
    assigned to the lowest-hash node it reaches in any slice, and the edges between groups form the next graph. The
    graph shrinks by a constant fraction per iteration, even for long chains, and a component contained in one slice
    is resolved immediately. High-degree nodes are reduced before any shuffle, and adaptive query execution can split
    skewed partitions in every join. Self-loops and edges with a null endpoint are ignored.
    """
    edges = stage_to_parquet(
        edges.selectExpr("bigint(a) a", "bigint(b) b").filter("a <> b"), "links"
    )
    contractions = []
    while num_edges := edges.count():
        leaders = stage_to_parquet(
            _select_leaders(edges, num_edges, seed=len(contractions)), "leaders"
        )
        contractions.append(leaders)
        relabeled_edges = edges.join(leaders.toDF("a", "from_a"), "a").join(
            leaders.toDF("b", "from_b"), "b"
        )
        cross_edges = relabeled_edges.filter("from_a <> from_b").selectExpr(
            "least(from_a, from_b) a", "greatest(from_a, from_b) b"
        )
        edges = stage_to_parquet(cross_edges.distinct(), "links")

    components = contractions.pop() if contractions else edges.toDF("node", "component")
    for leaders in reversed(contractions):
        joined_df = leaders.join(
            components.toDF("component", "merged"), "component", "left"
        )
        components = joined_df.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return components
