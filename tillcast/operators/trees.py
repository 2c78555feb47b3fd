"""Tree ensembles as flat numpy arrays, for batched prediction and exact attribution on
executors.

A model is saved as one row per node and read back into flat arrays. They are bounded by the
model's parameters (trees × 2^(depth+1) nodes), not by the data.

Attribution is path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018): each leaf is a
product game over the distinct features on its root path, where a feature either follows
the row (o = 1 if the row satisfies every split on that feature along the path, else 0) or
its cover share (z = product of child/parent cover ratios of the feature's splits). The
Shapley value of feature i is v · (o_i − z_i) · ∫0^1 Π_{j≠i}(z_j(1−t) + o_j t) dt, which
Gauss–Legendre quadrature evaluates exactly (the identity behind Linear TreeSHAP, Yu et al., 2022).
The value depends on a row only through the splits that it satisfies. Near the leaves few patterns
of them occur, so contributions are worked out once per pattern and then handed to its rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A saved model's columns.
NODE_COLUMNS = {
    "tree": "int", "id": "int", "prediction": "double", "cover": "double", "left_child": "int", "right_child": "int",
    "feature": "int", "threshold": "double", "weight": "double",
}
MAX_SHARED_BYTES = 1 << 30
# Trees are loaded in turns of about so many nodes.
NODES_AT_ONCE = 1_000_000
# Subtrees of up to this many splits are explained once per pattern of rows.
GROUPED_SPLITS = 8


@dataclass
class FlatForest:
    feature: np.ndarray  # int32, -1 on leaves
    threshold: np.ndarray  # float64; rows with x <= threshold go left
    left: np.ndarray  # int64 global node index, -1 on leaves
    right: np.ndarray
    value: np.ndarray  # float64 leaf prediction
    cover: np.ndarray  # float64 weighted training rows reaching the node
    roots: np.ndarray  # int64 global index of each tree's root
    weights: np.ndarray  # float64 weight of each tree in the ensemble sum
    max_depth: int

    def to_arrays(self) -> dict:
        """Plain arrays (picklable without this package) for a broadcast variable."""
        return dict(self.__dict__)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Ensemble prediction for rows ``x`` (n × features), vectorised over rows."""
        n, inputs = x.shape
        values, first, out = np.ascontiguousarray(x).ravel(), np.arange(n) * inputs, np.zeros(n)
        for root, w in zip(self.roots, self.weights):
            at = np.full(n, root, dtype=np.int64)
            while n:
                goes_left = values.take(first + self.feature.take(at), mode="wrap") <= self.threshold.take(at)
                following = np.where(goes_left, self.left.take(at), self.right.take(at))
                ended = following < 0
                if ended.all():
                    break
                at = np.where(ended, at, following)
            out += w * self.value.take(at)
        return out

    def expected_value(self) -> float:
        """The ensemble's mean prediction over its training rows, by the cover of the leaves."""
        sizes = np.diff(np.append(self.roots, len(self.value)))
        share = np.repeat(self.weights / self.cover[self.roots], sizes) * self.cover
        return float(np.sum(np.where(self.left < 0, share * self.value, 0.0)))


def saved_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """One row per node of a saved model, with the weight of its tree in the prediction."""
    return spark.read.parquet(f"{model_path}/data")


def shared(spark: SparkSession, forest: FlatForest) -> Broadcast:
    """The model's arrays for all tasks. Their size follows from the model's settings, not from the data."""
    # Predictions need the value of leaves, the threshold of other nodes and no cover.
    either = forest.value if forest.value is forest.threshold else np.where(forest.left < 0, forest.value, forest.threshold)
    arrays = {**forest.to_arrays(), "threshold": either, "value": either, "cover": np.zeros(0)}
    size = sum(a.nbytes for a in arrays.values() if isinstance(a, np.ndarray))
    if size > MAX_SHARED_BYTES:
        raise ValueError(f"the model takes {size >> 20} MB; fit one with fewer or shallower trees")
    return spark.sparkContext.broadcast(arrays)


def flatten(nodes: pd.DataFrame) -> FlatForest:
    """The trees of ``saved_nodes`` rows as flat arrays."""
    nodes = nodes.sort_values(["tree", "id"], kind="stable")
    tree_sizes = nodes.groupby("tree").size().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(tree_sizes)[:-1]]).astype(np.int64)
    tree_offset = np.repeat(offsets, tree_sizes)
    left = nodes["left_child"].to_numpy(dtype=np.int64)
    right = nodes["right_child"].to_numpy(dtype=np.int64)
    is_leaf = left < 0
    forest = FlatForest(
        feature=np.where(is_leaf, -1, nodes["feature"].fillna(-1).to_numpy()).astype(np.int32),
        threshold=nodes["threshold"].fillna(0.0).to_numpy(dtype=float),
        left=np.where(is_leaf, -1, left + tree_offset),
        right=np.where(is_leaf, -1, right + tree_offset),
        value=nodes["prediction"].to_numpy(dtype=float),
        cover=nodes["cover"].to_numpy(dtype=float),
        roots=offsets,
        weights=nodes["weight"].to_numpy(dtype=float)[offsets],
        max_depth=0,
    )
    forest.max_depth = _depth(forest)
    return forest


def load_forest(spark: SparkSession, model_path: str) -> FlatForest:
    """A saved model as flat arrays, for predictions inside tasks.

    A forest has millions of nodes, so they come to the driver as narrow columns, some trees at a time.
    A node has either a threshold or, as a leaf, a prediction; one array holds both."""
    nodes = saved_nodes(spark, model_path)
    trees = nodes.groupBy("tree").agg(F.count("id").alias("size"), F.max("weight").alias("weight")).orderBy("tree").toPandas()
    sizes = trees["size"].to_numpy(dtype=np.int64)
    roots = np.cumsum(sizes) - sizes
    either = F.when(F.col("left_child") < 0, F.col("prediction")).otherwise(F.col("threshold")).alias("either")
    columns = [F.col("feature").cast("short"), "left_child", "right_child", either, F.col("cover").cast("float")]
    feature, left, right, values, cover = (np.empty(sizes.sum(), kind) for kind in (np.int16, np.int32, np.int32, float, np.float32))
    for turn in np.unique(roots // NODES_AT_ONCE):
        own = np.flatnonzero(roots // NODES_AT_ONCE == turn)
        chosen = F.col("tree").between(*trees["tree"].iloc[[own[0], own[-1]]].tolist())
        table = nodes.where(chosen).select("tree", "id", *columns).toArrow()
        order = np.lexsort((table["id"].to_numpy(), table["tree"].to_numpy()))
        place = slice(roots[own[0]], roots[own[0]] + len(order))
        for into, column in zip((feature, left, right, values, cover), table.columns[2:]):
            into[place] = column.to_numpy()[order]
        for side in (left, right):
            side[place] += np.where(side[place] < 0, 0, np.repeat(roots[own], sizes[own])).astype(np.int32)
    forest = FlatForest(feature, values, left, right, values, cover, roots, trees["weight"].to_numpy(), 0)
    forest.max_depth = _depth(forest)
    return forest


def _depth(f: FlatForest) -> int:
    depth, level = 0, f.roots
    while True:
        inner = level[f.left[level] >= 0]
        if not len(inner):
            return depth
        depth, level = depth + 1, np.concatenate([f.left[inner], f.right[inner]])


def tree_shap(forest: FlatForest, x: np.ndarray, n_features: int, block: int = 8192) -> np.ndarray:
    """Path-dependent Shapley values (n × n_features) of rows ``x`` for the ensemble."""
    if forest.max_depth + GROUPED_SPLITS > 63:
        raise ValueError(f"trees of depth {forest.max_depth} are too deep to explain")
    phi = np.zeros((n_features, len(x)))
    for start in range(0, len(x), block):
        columns = np.ascontiguousarray(x[start : start + block].T)
        for root, weight in zip(forest.roots, forest.weights):
            _add_tree(forest, int(root), weight, columns, phi[:, start : start + block])
    return phi.T


def _add_tree(forest: FlatForest, root: int, weight: float, x: np.ndarray, phi: np.ndarray) -> None:
    """Add the contributions of the tree at ``root`` for the columns ``x`` to ``phi`` (features × rows).

    ``path`` holds the cover share of each feature split on so far. Bit i of ``follows`` tells
    whether a row satisfies all splits on the i-th of them."""
    below: dict[int, list[int]] = {}  # the splits from a node on, where they are few

    def collect(node: int) -> int:
        if forest.left[node] < 0:
            below[node] = []
            return 0
        left, right = int(forest.left[node]), int(forest.right[node])
        splits = 1 + collect(left) + collect(right)
        if splits <= GROUPED_SPLITS:
            below[node] = [node, *below[left], *below[right]]
        return splits

    def children(node: int, goes_left: np.ndarray, follows: np.ndarray, path: dict[int, float]):
        feature = int(forest.feature[node])
        place = list(path).index(feature) if feature in path else len(path)
        for child, misses in ((int(forest.left[node]), ~goes_left), (int(forest.right[node]), goes_left)):
            share = path.get(feature, 1.0) * forest.cover[child] / forest.cover[node]
            yield child, follows & ~(misses.astype(np.int64) << place), {**path, feature: share}

    def visit(node: int, follows: np.ndarray, path: dict[int, float]) -> None:
        if node in below:
            return explain(node, follows, path)
        goes_left = x[forest.feature[node]] <= forest.threshold[node]
        for child in children(node, goes_left, follows, path):
            visit(*child)

    def explain(top: int, follows: np.ndarray, path: dict[int, float]) -> None:
        """Rows that agree on the path and on all splits below ``top`` are worked out once."""
        pattern = follows & ((1 << len(path)) - 1)
        for i, node in enumerate(below[top], len(path)):
            pattern |= (x[forest.feature[node]] <= forest.threshold[node]).astype(np.int64) << i
        group, pattern = pd.factorize(pattern)
        goes_left = {node: (pattern >> i) & 1 == 1 for i, node in enumerate(below[top], len(path))}
        found: dict[int, np.ndarray] = {}
        open_nodes = [(top, pattern | (-1 << len(path)), path)]
        while open_nodes:
            node, follows, path = open_nodes.pop()
            if node in goes_left:
                open_nodes.extend(children(node, goes_left[node], follows, path))
            elif path:
                for feature, part in zip(path, _leaf_game(follows, np.array(list(path.values())), weight * forest.value[node])):
                    found[feature] = found[feature] + part if feature in found else part
        for feature, part in found.items():
            phi[feature] += part[group]

    collect(root)
    visit(root, np.full(x.shape[1], -1, dtype=np.int64), {})


def _leaf_game(follows: np.ndarray, shares: np.ndarray, value: float) -> np.ndarray:
    """Shapley values (features × rows) of a leaf worth ``value`` for the features on its path."""
    t, weights = _quadrature((len(shares) + 1) // 2)
    missed = shares[:, None] * (1.0 - t)
    met = missed + t
    meets = (follows & (1 << np.arange(len(shares)))[:, None]) != 0
    product = np.exp(np.log(met / missed).T @ meets.astype(float)) * (value * weights * missed.prod(axis=0))[:, None]
    return np.where(meets, ((1.0 - shares)[:, None] / met) @ product, (-shares[:, None] / missed) @ product)


@cache
def _quadrature(points: int) -> tuple[np.ndarray, np.ndarray]:
    """Gauss–Legendre nodes and weights on [0, 1]."""
    nodes, weights = np.polynomial.legendre.leggauss(points)
    return (nodes + 1.0) / 2.0, weights / 2.0
