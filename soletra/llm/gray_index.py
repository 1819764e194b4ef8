"""A hierarchical index for Hamming distance search over 64-bit codes in Gray order (Tang et al., EDBT 2015)."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FANOUT = 4
_PROBE_BATCH_SIZE = 256


def with_gray_rank(codes: DataFrame, column: str) -> DataFrame:
    """Add each code's position in the cyclic Gray sequence as `gray_rank`. Nearby codes share most high bits."""
    ranked_df = codes.withColumn("gray_rank", F.col(column))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked_df = ranked_df.withColumn(
            "gray_rank", F.expr(f"gray_rank ^ shiftrightunsigned(gray_rank, {shift})")
        )
    return ranked_df


def find_common_bits(
    patterns: np.ndarray, masks: np.ndarray, group_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pattern and mask of the bits fixed to the same value in each run of `group_size` nodes."""
    group_starts = np.arange(0, len(patterns), group_size)
    ones, zeros = (
        np.bitwise_and.reduceat(bits & masks, group_starts)
        for bits in (patterns, ~patterns)
    )
    return ones, ones | zeros


class GrayIndex:
    """A tree whose leaves are in Gray order. Each leaf is a code or, if `masks` is given, a group of codes.

    Each bit is stored once per path, in the highest node whose leaves all share it. A search accumulates the
    Hamming distance as it descends, and prunes a subtree as soon as the distance exceeds the limit.
    """

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None):
        patterns = patterns.view(np.uint64)
        masks = ~np.zeros_like(patterns) if masks is None else masks.view(np.uint64)
        self._levels = []
        while len(patterns) > FANOUT:
            parent_patterns, parent_masks = find_common_bits(patterns, masks, FANOUT)
            self._add_level(
                patterns, masks & ~np.repeat(parent_masks, FANOUT)[: len(masks)]
            )
            patterns, masks = parent_patterns, parent_masks
        self._add_level(patterns, masks)

    def _add_level(self, patterns: np.ndarray, node_masks: np.ndarray) -> None:
        """Prepend a level to the tree, with one row of children per parent node."""
        rows = (
            np.pad(bits, (0, -len(bits) % FANOUT)).reshape(-1, FANOUT)
            for bits in (patterns, node_masks)
        )
        self._levels.insert(0, (*rows, len(patterns)))

    def search(
        self, probes: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe indices, leaf indices) for all pairs within Hamming distance `max_distance`."""
        probes = probes.view(np.uint64)
        for batch_start in range(0, len(probes), _PROBE_BATCH_SIZE):
            probe_ids = np.arange(
                batch_start, min(batch_start + _PROBE_BATCH_SIZE, len(probes))
            )
            node_ids = np.zeros_like(probe_ids)
            distances = np.zeros(len(probe_ids), np.uint8)
            for patterns, masks, node_count in self._levels:
                diff_bits = (
                    patterns.take(node_ids, axis=0) ^ probes[probe_ids, None]
                ) & masks.take(node_ids, axis=0)
                child_distances = (
                    np.bitwise_count(diff_bits) + distances[:, None]
                ).ravel()
                matches = np.flatnonzero(child_distances <= max_distance)
                node_ids = node_ids[matches // FANOUT] * FANOUT + matches % FANOUT
                matches = matches[node_ids < node_count]
                node_ids = node_ids[node_ids < node_count]
                probe_ids = probe_ids[matches // FANOUT]
                distances = child_distances[matches]
            yield probe_ids, node_ids
