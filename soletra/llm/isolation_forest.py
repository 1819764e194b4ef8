"""An isolation forest (Liu, Ting and Zhou, ICDM 2008) over features in the range [0, 1]."""

import math

import numpy as np


def _expected_path_length(point_count: int) -> float:
    """Return the expected number of additional splits needed to isolate one of `point_count` points."""
    if point_count <= 2:
        return max(point_count - 1, 0)
    return (
        2 * (math.log(point_count - 1) + np.euler_gamma)
        - 2 * (point_count - 1) / point_count
    )


class IsolationForest:
    """An ensemble of random trees fitted on inliers. Points isolated after few splits are anomalies.

    Split thresholds are sampled from the node's cell of the unit cube, not from the range of its points. A feature
    that is constant in the training data can therefore still isolate outliers, with fewer splits for distant ones.
    """

    def __init__(
        self,
        points: np.ndarray,
        trees: int,
        points_per_tree: int,
        max_depth: int,
        seed: int,
    ):
        rng, nodes = np.random.default_rng(seed), []

        def build_tree(
            subset: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
        ) -> int:
            node_id = len(nodes)
            nodes.append(
                (0, 0.0, node_id, node_id, depth + _expected_path_length(len(subset)))
            )
            if len(subset) > 1 and depth < max_depth:
                feature = rng.integers(len(low))
                threshold = rng.uniform(low[feature], high[feature])
                axis_mask = np.arange(len(low)) == feature
                left = build_tree(
                    subset[subset[:, feature] < threshold],
                    low,
                    np.where(axis_mask, threshold, high),
                    depth + 1,
                )
                right = build_tree(
                    subset[subset[:, feature] >= threshold],
                    np.where(axis_mask, threshold, low),
                    high,
                    depth + 1,
                )
                nodes[node_id] = feature, threshold, left, right, 0.0
            return node_id

        sample_size = min(points_per_tree, len(points))
        origin = np.zeros(points.shape[1])
        samples = (
            points[rng.permutation(len(points))[:sample_size]] for _ in range(trees)
        )
        self._roots = np.array(
            [build_tree(sample, origin, origin + 1, 0) for sample in samples]
        )
        self._feature, self._cut, self._left, self._right, self._path = map(
            np.array, zip(*nodes, strict=True)
        )
        self._max_depth = max_depth
        self._usual_path = max(_expected_path_length(sample_size), 1)

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores between 0 and 1. A shorter mean path length gives a higher score."""
        nodes = np.tile(self._roots, (len(points), 1))
        rows = np.arange(len(points))[:, None]
        for _ in range(self._max_depth):
            nodes = np.where(
                points[rows, self._feature[nodes]] < self._cut[nodes],
                self._left[nodes],
                self._right[nodes],
            )
        return 2 ** (-self._path[nodes].mean(axis=1) / self._usual_path)
