"""Random forest truncation, so that one fit at the maximum depth covers several depth limits."""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from soletra import storage

_CHILDREN = ("leftChild", "rightChild")
# To split a node, Spark ML stores four 8-byte aggregates per bin of each sampled feature.
_BYTES_PER_BIN = 32


def _levels(nodes: pa.Table) -> np.ndarray:
    """Return the depth of each node. `nodes` must be sorted by tree ID and node ID."""
    ids = nodes["id"].to_numpy()
    children = np.array([nodes[child_col].to_numpy() for child_col in _CHILDREN])
    levels = np.zeros(len(ids), np.int32)
    parents = np.flatnonzero(ids == 0)
    while len(parents := parents[children[0, parents] >= 0]):
        child_indices = parents - ids[parents] + children[:, parents]
        levels[child_indices] = levels[parents] + 1
        parents = child_indices.ravel()
    return levels


def _nodes_per_pass(forest: RandomForestRegressionModel) -> int:
    """Return a lower bound on the nodes Spark ML can split in one pass, assuming "sqrt" feature subsampling."""
    node_bytes = (
        math.ceil(math.sqrt(forest.numFeatures)) * forest.getMaxBins() * _BYTES_PER_BIN
    )
    return (forest.getMaxMemoryInMB() << 20) // node_bytes


def truncate_forest_to_depths(
    spark: SparkSession, forest: RandomForestRegressionModel, depths: Iterable[int]
) -> dict[int, RandomForestRegressionModel]:
    """Return truncated forests keyed by depth, each equivalent to refitting with the same data and seed.

    Spark ML grows all trees level by level, so a lower depth limit just stops training earlier. Once a level is
    too wide for one pass, the random sampling order changes and this no longer holds; those depths are omitted.
    """
    model_path = f"{storage.scratch_folder(spark, 'forest')}/model"
    forest.save(model_path)
    model_df = spark.read.parquet(f"{model_path}/data")
    nodes = (
        model_df.select("treeID", "nodeData.*")
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    levels = _levels(nodes)
    nodes_df = spark.createDataFrame(nodes.append_column("level", pa.array(levels)))
    nodes_per_level = np.bincount(levels)
    node_struct = F.struct(*model_df.schema["nodeData"].dataType.names).alias(
        "nodeData"
    )
    forests = {}
    for depth in depths:
        if nodes_per_level[:depth].max() > _nodes_per_pass(forest):
            continue
        truncated_df = nodes_df.withColumns(
            {
                child_col: F.expr(f"IF(level < {depth}, {child_col}, -1)")
                for child_col in _CHILDREN
            }
        )
        truncated_df.select("treeID", node_struct).write.parquet(
            f"{model_path}/data", mode="overwrite"
        )
        forests[depth] = RandomForestRegressionModel.load(model_path)
    return forests
