"""Trees grow along the best splits and predict, and TreeSHAP equals brute-force Shapley values."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.operators import growing
from tillcast.operators import models as M
from tillcast.operators import trees
from tillcast.operators.growing import Growth, bin_inputs, grow, join_inputs
from tillcast.operators.trees import FlatForest, load_forest, shared, tree_shap


def _hand_forest(seed=0, trees=3, depth=3, n_features=4):
    rng = np.random.default_rng(seed)
    cols = {k: [] for k in ("feature", "threshold", "left", "right", "value", "cover")}
    roots = []

    def build(d, cover):
        i = len(cols["feature"])
        for k, v in (("feature", -1), ("threshold", 0.0), ("left", -1), ("right", -1), ("value", rng.normal()), ("cover", cover)):
            cols[k].append(v)
        if d < depth:
            cols["feature"][i] = int(rng.integers(n_features))
            cols["threshold"][i] = float(rng.normal())
            share = cover * rng.uniform(0.2, 0.8)
            cols["left"][i] = build(d + 1, share)
            cols["right"][i] = build(d + 1, cover - share)
        return i

    for _ in range(trees):
        roots.append(build(0, 100.0))
    return FlatForest(
        np.array(cols["feature"], dtype=np.int32), np.array(cols["threshold"]), np.array(cols["left"]), np.array(cols["right"]),
        np.array(cols["value"]), np.array(cols["cover"]), np.array(roots), np.linspace(1.0, 0.5, trees), depth,
    )


def _conditional_expectation(forest, x, subset):
    total = 0.0
    for root, w in zip(forest.roots, forest.weights):
        def walk(n):
            if forest.left[n] < 0:
                return forest.value[n]
            f = forest.feature[n]
            if f in subset:
                return walk(forest.left[n] if x[f] <= forest.threshold[n] else forest.right[n])
            cl, cr = forest.cover[forest.left[n]], forest.cover[forest.right[n]]
            return (cl * walk(forest.left[n]) + cr * walk(forest.right[n])) / (cl + cr)
        total += w * walk(root)
    return total


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_tree_shap_equals_brute_force(seed):
    n_features = 4
    forest = _hand_forest(seed, n_features=n_features)
    x = np.random.default_rng(seed + 10).normal(size=(6, n_features))
    phi = tree_shap(forest, x, n_features)
    for r in range(len(x)):
        expected = np.zeros(n_features)
        for i in range(n_features):
            others = [j for j in range(n_features) if j != i]
            for k in range(n_features):
                for subset in itertools.combinations(others, k):
                    w = math.factorial(k) * math.factorial(n_features - k - 1) / math.factorial(n_features)
                    expected[i] += w * (_conditional_expectation(forest, x[r], set(subset) | {i}) - _conditional_expectation(forest, x[r], set(subset)))
        assert np.allclose(phi[r], expected, atol=1e-9)


def test_unused_feature_gets_zero_and_sum_is_prediction():
    forest = _hand_forest(3, n_features=3)
    x = np.random.default_rng(4).normal(size=(20, 5))
    phi = tree_shap(forest, x, 5)
    assert np.all(phi[:, 3:] == 0.0)
    assert np.allclose(phi.sum(axis=1) + forest.expected_value(), forest.predict(x), atol=1e-9)


def sales_like(n=3000, seed=7):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.integers(0, 5, n), rng.normal(size=(n, 2)), rng.integers(0, 2, n)]).astype(float)
    y = 3 * x[:, 0] + np.where(x[:, 1] > 0.3, 4.0, 0.0) * x[:, 3] + rng.normal(scale=0.1, size=n)
    return x, y


def test_first_split_is_the_best_of_all():
    x, y = sales_like(400)
    cuts = [np.unique(c)[:-1][:: max(1, len(np.unique(c)) // 50)] for c in x.T]
    tree, ends = grow(bin_inputs(x, cuts), cuts, y, np.ones(len(y)), np.arange(4), Growth(1, 5))
    errors = {}
    for f in range(4):
        for cut in cuts[f]:
            parts = [y[x[:, f] <= cut], y[x[:, f] > cut]]
            if min(map(len, parts)) >= 5:
                errors[f, cut] = sum(((p - p.mean()) ** 2).sum() for p in parts)
    best = min(errors, key=errors.get)
    assert errors[tree.feature[0], tree.threshold[0]] == pytest.approx(errors[best])
    assert [tree.prediction[1], tree.prediction[2]] == pytest.approx([y[ends == 1].mean(), y[ends == 2].mean()])
    assert tree.cover == [400, (ends == 1).sum(), (ends == 2).sum()]


def test_growing_sums_the_smaller_of_two_siblings_only(monkeypatch):
    x, y = sales_like(4000)
    cuts = [np.quantile(c, np.linspace(0.05, 0.95, 19)) for c in x.T]
    summed, bincount = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda at, *rest: summed.append(len(at)) or bincount(at, *rest))
    tree, ends = grow(bin_inputs(x, cuts), cuts, y, np.ones(len(y)), np.arange(4), Growth(6, 5))
    assert sum(summed) <= 2 * x.size * (1 + 5 / 2)  # the root in full, at most half of the rows of each later level
    assert np.allclose(tree.cover, [4000] + [(np.isin(ends, _below(tree, n))).sum() for n in range(1, len(tree.cover))])
    leaves = np.unique(ends)
    assert np.allclose([tree.prediction[n] for n in leaves], [y[ends == n].mean() for n in leaves])


def test_inputs_of_few_values_are_summed_together(monkeypatch):
    rng = np.random.default_rng(3)
    x = np.column_stack([*rng.integers(0, 2, (5, 3000)), rng.normal(size=3000)]).astype(float)
    y = x @ np.arange(6.0)
    cuts = [np.array([0.0])] * 5 + [np.quantile(x[:, 5], np.linspace(0.05, 0.95, 19))]
    bins = bin_inputs(x, cuts)
    joined = join_inputs(bins)
    assert sorted(map(sorted, (one.inputs for one in joined))) == [[0, 1, 2, 3, 4], [5]]
    for one in joined:
        assert all((part[one.column] == bins[number]).all() for number, part in zip(one.inputs, one.bins))
    calls, bincount = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda *args: calls.append(1) or bincount(*args))
    tree, ends = grow(bins, cuts, y, np.ones(len(y)), np.arange(6), Growth(1), joined)
    assert len(calls) == 4  # weight and target of two columns instead of six
    assert tree.feature[0] == 5 and tree.prediction[1] == pytest.approx(y[ends == 1].mean())


def test_nodes_of_many_rows_are_summed_over_two_columns_at_once(monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(9000, 3))
    y = np.round(100 * (x[:, 0] + np.abs(x[:, 1]) + (x[:, 2] > 0.5)))  # whole numbers add up exactly in any order
    cuts = [np.quantile(c, np.arange(1, 64) / 64) for c in x.T]
    calls, bincount = [], np.bincount
    arguments = bin_inputs(x, cuts), cuts, y, np.ones(len(y)), np.arange(3), Growth(5, 3), join_inputs(bin_inputs(x, cuts))
    monkeypatch.setattr(np, "bincount", lambda *args: calls.append(len(args[0])) or bincount(*args))
    tree, ends = grow(*arguments)
    assert calls.count(9000) == 4  # weight and target of a pair and of a third column
    monkeypatch.setattr(growing, "PAIRED_ROWS", len(y))
    alone, same_ends = grow(*arguments)
    assert alone == tree and (same_ends == ends).all()


@pytest.mark.parametrize("kept, error", [(200_000, 1), (5_000, 50)])
def test_cut_points_part_rows_evenly(spark, monkeypatch, kept, error):
    monkeypatch.setattr(M, "KEPT_VALUES", kept)
    rows = spark.range(50_000).selectExpr("id * 0.5 as a", "id % 3 as b").repartition(4)
    a, b = M._cut_points(rows, ["a", "b"], 50_000)
    assert np.allclose(a, 25_000 * np.arange(1, 64) / 64, rtol=0, atol=error) and b.tolist() == [0.0, 1.0, 2.0]


def test_a_row_travels_once_for_several_trees(spark):
    rows = spark.range(2000).selectExpr("id as store_id", "date'2024-01-01' as sale_date", "id % 50 as a", "double(id % 50) as y")
    nodes = M.fit_random_forest(rows, ["a"], "y", ["store_id"], numTrees=M.TREES_PER_TASK + 2, maxDepth=3)
    assert nodes.rdd.getNumPartitions() == 2
    assert nodes.where("id = 0").select("tree").distinct().count() == M.TREES_PER_TASK + 2


def test_a_model_is_loaded_some_trees_at_a_time(spark, tmp_path, monkeypatch):
    rows = spark.range(2000).selectExpr("id as store_id", "date'2024-01-01' as sale_date", "id % 50 as a", "double(id % 50) as y")
    M.fit_random_forest(rows, ["a"], "y", ["store_id"], numTrees=12, maxDepth=5).write.parquet(str(tmp_path / "data"))
    whole = load_forest(spark, str(tmp_path))
    sent, to_arrow = [], type(rows).toArrow
    monkeypatch.setattr(type(rows), "toArrow", lambda df: sent.append(to_arrow(df)) or sent[-1])
    monkeypatch.setattr(trees, "NODES_AT_ONCE", 100)
    forest = load_forest(spark, str(tmp_path))
    assert sum(table.num_rows for table in sent) == len(forest.value) > 500
    assert max(table.num_rows for table in sent) < 200  # at most one tree more than asked for
    for name, found in vars(forest).items():
        assert np.array_equal(found, getattr(whole, name))


def _below(tree, node):
    """The leaves under a node."""
    if tree.left_child[node] < 0:
        return [node]
    return _below(tree, tree.left_child[node]) + _below(tree, tree.right_child[node])


@pytest.mark.parametrize("kind, params", [("random_forest", dict(numTrees=12, maxDepth=9)), ("boosted_trees", dict(maxIter=60, maxDepth=4, stepSize=0.2))])
def test_fitted_models_predict_held_out_rows(spark, tmp_path, kind, params, monkeypatch):
    monkeypatch.setattr(M, "ROWS_PER_MODEL", 1500)  # two boosted models side by side
    x, y = sales_like()
    rows = [(int(i), f"2024-01-{1 + i % 28:02d}", *map(float, r), float(t)) for i, (r, t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "store_id int, d string, a double, b double, c double, e double, y double").withColumn("sale_date", F.to_date("d"))
    inputs, fit = ["a", "b", "c", "e"], M.fit_random_forest if kind == "random_forest" else M.fit_boosted_trees
    fit(df.where("store_id < 2500"), inputs, "y", ["store_id"], **params).write.parquet(str(tmp_path / "model/data"))
    forest = load_forest(spark, str(tmp_path / "model"))
    assert forest.weights[forest.cover[forest.roots] > 0].sum() > 0
    assert sum(a.nbytes for a in {id(a): a for a in shared(spark, forest).value.values() if isinstance(a, np.ndarray)}.values()) < 20 * len(forest.value) + 10_000
    scored = M.score(forest, df.where("store_id >= 2500"), inputs).toPandas()
    assert np.mean((scored.prediction - scored.y) ** 2) < 0.05 * np.var(y)
    values = scored[inputs].to_numpy()
    phi = tree_shap(forest, values, 4)
    assert np.allclose(phi.sum(axis=1) + forest.expected_value(), forest.predict(values), atol=1e-6)
    again = fit(df.where("store_id < 2500").repartition(3), inputs, "y", ["store_id"], **params).toPandas()
    assert np.allclose(np.sort(again.prediction), np.sort(spark.read.parquet(str(tmp_path / "model/data")).toPandas().prediction))
