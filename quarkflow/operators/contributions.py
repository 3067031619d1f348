"""How much each feature raised or lowered a boosted-tree margin: Shapley values along tree paths.

A feature that is not known sends a row down both branches of a split, weighted by
the training rows that went each way.  On the way to one leaf only few features
matter, and a row either meets all of a feature's conditions there or not.  So each
leaf has a small table of contributions, one line for every combination of met
features, and scoring a row means looking its lines up.
"""

from __future__ import annotations

import math
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, Row, SparkSession
from pyspark.sql import functions as F


class Leaf(NamedTuple):
    """The features on the way to a leaf, where each must lie (low < value <= high), and contributions by what is met."""

    features: list[int]
    low: list[float]
    high: list[float]
    table: np.ndarray


def shapley_table(value: float, shares: list[float]) -> np.ndarray:
    """Contributions of each feature for every set of met features (bit j for feature j).

    ``shares`` are the parts of training rows that go on to the leaf where a feature is unknown.
    """
    size = len(shares)
    met = np.arange(2**size)[:, None] >> np.arange(size) & 1
    table = np.zeros((2**size, size))
    for i in range(size):
        # coefficient k: summed over all sets of k known features, the others unknown
        sums = np.ones((2**size, 1))
        for j in range(size):
            if j != i:
                unknown, known = sums * shares[j], sums * met[:, [j]]
                sums = np.pad(unknown, ((0, 0), (0, 1))) + np.pad(known, ((0, 0), (1, 0)))
        orders = [math.factorial(k) * math.factorial(size - k - 1) / math.factorial(size) for k in range(size)]
        table[:, i] = value * (met[:, i] - shares[i]) * (sums @ orders)
    return table


def tree_leaves(nodes: dict[int, Row], weight: float) -> tuple[float, list[Leaf]]:
    """The mean margin of a tree over its training rows, and its leaves; ``nodes`` as a saved model stores them."""
    mean, leaves = 0.0, []
    todo = [(nodes[0], {}, {})]
    while todo:
        node, bounds, shares = todo.pop()
        if node.leftChild < 0:
            value = weight * node.prediction
            mean += value * math.prod(shares.values())
            low, high = zip(*bounds.values()) if bounds else ((), ())
            leaves.append(Leaf(list(bounds), list(low), list(high), shapley_table(value, list(shares.values()))))
            continue
        feature, limit = node.split.featureIndex, node.split.leftCategoriesOrThreshold[0]
        low, high = bounds.get(feature, (-math.inf, math.inf))
        for child, inside in ((nodes[node.leftChild], (low, min(high, limit))), (nodes[node.rightChild], (max(low, limit), high))):
            share = shares.get(feature, 1.0) * child.rawCount / node.rawCount
            todo.append((child, bounds | {feature: inside}, shares | {feature: share}))
    return mean, leaves


def read_leaves(spark: SparkSession, model: PipelineModel, path: str) -> tuple[float, list[Leaf]]:
    """Mean margin and leaves of the boosted trees that end the pipeline saved under ``path``."""
    trees: dict[int, dict[int, Row]] = defaultdict(dict)
    stage = f"{path}/stages/{len(model.stages) - 1}_{model.stages[-1].uid}/data"
    for tree, node in spark.read.parquet(stage).collect():  # as many rows as the trees have nodes
        trees[tree][node.id] = node
    found = [tree_leaves(trees[i], weight) for i, weight in enumerate(model.stages[-1].treeWeights)]
    return sum(mean for mean, _ in found), [leaf for _, leaves in found for leaf in leaves if leaf.features]


def contributions(features: Column, leaves: list[Leaf]) -> Column:
    """Contributions to the margin of each row's ``features``, an array without nulls, in the same order."""

    def of(rows: pa.Array) -> pa.Array:
        values = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
        columns = np.ascontiguousarray(values.T)
        out = np.zeros_like(columns)
        for leaf in leaves:
            met = np.zeros(len(rows), np.int64)
            for bit, (feature, low, high) in enumerate(zip(leaf.features, leaf.low, leaf.high)):
                column = columns[feature]
                met |= ((column > low) & (column <= high)).astype(np.int64) << bit
            for bit, feature in enumerate(leaf.features):
                out[feature] += leaf.table[met, bit]
        ends = np.arange(len(rows) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(out.T.ravel()))

    return F.arrow_udf(of, "array<double>")(features)
