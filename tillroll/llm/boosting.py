"""Small gradient-boosted trees for a few numeric features, fitted to all rows of a Spark table.

Features are cut into bins at their quantiles. Each tree is grown level by level, so that a row reaches its
leaf by ``depth`` comparisons, done for all rows at once. What a level needs are sums for each node, feature
and bin: every task adds up its own rows, and only these sums reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BINS = 32


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``cut`` hold the inner nodes of each tree by level, ``leaf`` its values."""

    start: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of ``x``."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def bin_edges(values: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Where a feature is cut, given its distinct values and how often each occurs."""
    order = np.argsort(values)
    below = np.cumsum(times[order]) / times.sum()
    return np.unique(values[order][np.searchsorted(below, np.linspace(0, 1, BINS + 1)[1:-1])])


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(-1, width)


def fit_trees(rows: DataFrame, edges: list[np.ndarray], trees: int = 40, depth: int = 3, rate: float = 0.3, penalty: float = 1.0) -> Trees:
    """Trees for the labels of ``rows`` by logistic loss, each fitted to what the former ones left.

    ``rows`` has ``x`` (the bin of each feature between its ``edges``), ``y`` (0 or 1) and ``n`` (how often the
    row counts); it is read once for each level of each tree, so it should be a stored table.
    """
    total, right = rows.selectExpr("sum(n)", "sum(n * y)").first()
    share, inner, wide = np.clip(right / total, 1e-6, 1 - 1e-6), 2**depth - 1, len(edges)
    features, cuts, leaves = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    start = float(np.log(share / (1 - share)))
    for t in range(trees):
        former = Trees(start, features[:t], cuts[:t], leaves[:t])
        for level in range(depth):
            first, width = 2**level - 1, 2**level

            def sums(batches: Iterator[pa.RecordBatch], former=former, feature=features[t], cut=cuts[t], first=first, width=width):
                found = np.zeros((2, wide, width * BINS))
                for batch in batches:
                    x, y, n = matrix(batch["x"], wide), batch["y"].to_numpy(), batch["n"].to_numpy()
                    p, node = former.score(x), np.zeros(len(x), np.int64)
                    while node.size and node[0] < first:
                        node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
                    for f in range(wide):
                        at = (node - first) * BINS + x[:, f]
                        found[0, f] += np.bincount(at, n * (y - p), width * BINS)
                        found[1, f] += np.bincount(at, n * p * (1 - p), width * BINS)
                yield pa.RecordBatch.from_arrays([pa.array([found.ravel()], pa.list_(pa.float64()))], ["sums"])

            parts = [r["sums"] for r in rows.mapInArrow(sums, "sums array<double>").collect()]
            # Rounded, so that the order in which rows are added up makes no difference.
            g, h = np.sum(parts, axis=0).round(6).reshape(2, wide, width, BINS).cumsum(axis=3)
            all_g, all_h = g[0, :, -1], h[0, :, -1]
            best, at = np.zeros(width), np.arange(width)
            below = np.stack([all_g, all_h])  # sums of the rows that go left; all of them where no cut helps
            for f, own in enumerate(edges):
                left = g[f] ** 2 / (h[f] + penalty) + (all_g[:, None] - g[f]) ** 2 / (all_h[:, None] - h[f] + penalty)
                gain = (left - (all_g**2 / (all_h + penalty))[:, None])[:, : len(own)]
                top = gain.argmax(1)
                better = gain[at, top] > best + 1e-6
                best = np.where(better, gain[at, top], best)
                features[t, first : first + width][better] = f
                cuts[t, first : first + width][better] = top[better]
                below = np.where(better, [g[f][at, top], h[f][at, top]], below)
        slope, bend = np.stack([below, [all_g, all_h] - below], axis=2).reshape(2, -1)
        leaves[t] = rate * slope / (bend + penalty)
    values = [[edges[f][int(c)] if np.isfinite(c) else c for f, c in zip(*tree, strict=True)] for tree in zip(features, cuts, strict=True)]
    return Trees(start, features, np.array(values), leaves)
