"""Regression forests and boosted trees for study areas, grown in parallel tasks and returned as Spark ML models.

Deep trees with few shots per leaf have many small nodes. Here the work of a node follows its shots, not its
bins: shots are kept in order of every feature, and only places between two bins are tried as splits. Each task
grows some of the trees. The method is that of Spark ML: features in at most ``maxBins`` bins of about equal
counts, shots drawn with replacement for every tree of a forest, and the split that lowers the variance most.
"""

from __future__ import annotations

import json
import time

import numpy as np
import pandas as pd
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.session import run_folder

# Shots times trees that one task grows, and the most tasks of one forest. Every task gets the rows of the fit.
# A tree takes as long as so many shots, however few it has.
SHOTS_AND_TREES = 100_000
SHOTS_OF_A_TREE = 2000
MAX_TREE_TASKS = 16
# A task holds all shots of a fit, so larger fits are left to Spark ML, which deals the shots to tasks instead.
MOST_SHOTS = 250_000
# With up to so many bins per shot, sums per bin find a level's splits faster than shots in order.
BINS_PER_SHOT = 4
# Predictions are summed in steps of 2^-30 m.
SUM_STEPS = 1 << 30
# What tells shots apart, where a table has it.
SHOT_KEYS = ("aoi_id", "shot_id", "copy")
# Settings of Spark ML's trees that are only known here by these values.
PLAIN = dict(featureSubsetStrategy="all", subsamplingRate=1.0, minInfoGain=0.0, minWeightFractionPerNode=0.0)
NODE = ("tree int, id int, prediction double, impurity double, n double, total double, squares double, gain double, "
        "left int, right int, feature int, threshold double")
NODE_DATA = """named_struct('id', id, 'prediction', prediction, 'impurity', impurity, 'impurityStats', array(n, total, squares),
    'rawCount', cast(n as long), 'gain', gain, 'leftChild', left, 'rightChild', right, 'split', named_struct('featureIndex', feature,
    'leftCategoriesOrThreshold', if(feature < 0, cast(array() as array<double>), array(threshold)), 'numCategories', -1)) as nodeData"""


def fits_here(estimator, n_rows: int) -> bool:
    """Whether ``fit_trees`` can fit ``estimator`` on so many rows."""
    return n_rows <= MOST_SHOTS and all(estimator.getOrDefault(name) == value for name, value in PLAIN.items())


def thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Midpoints between neighbouring values that part them into at most ``max_bins`` bins of about equal counts."""
    found, counts = np.unique(values, return_counts=True)
    middles, below = (found[:-1] + found[1:]) / 2, np.cumsum(counts)[:-1]
    if len(middles) < max_bins:
        return middles
    wanted = np.arange(1, max_bins) * (len(values) / max_bins)
    after = np.clip(np.searchsorted(below, wanted), 1, len(below) - 1)
    return middles[np.unique(np.where(wanted - below[after - 1] < below[after] - wanted, after - 1, after))]


def best_splits(order: np.ndarray, bins: np.ndarray, node: np.ndarray, weight: np.ndarray, label: np.ndarray,
                sums: np.ndarray, min_leaf: int, n_bins: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes that one feature can split, the score of the best split of each, and the last bin on its left.

    ``order`` holds the shots by node and bin; ``sums`` are each node's weight and sum of labels. With ``n_bins`` the
    shots come in any order and are summed per bin; then ``node``, ``weight`` and ``label`` hold a value for each of them.
    """
    if n_bins:
        return best_sums(node * n_bins + bins[order], weight, label, sums, min_leaf, n_bins)
    b, k = bins[order], node[order]
    ends = np.flatnonzero((b[1:] != b[:-1]) & (k[1:] == k[:-1]))
    first = np.searchsorted(k, np.arange(sums.shape[1]))  # where each node's shots begin
    k = k[ends]
    before = [np.r_[0.0, np.cumsum(v[order])] for v in (weight, label)]
    n = before[0][ends + 1] - before[0][first][k]
    large = np.flatnonzero((n >= min_leaf) & (sums[0][k] - n >= min_leaf))
    if not len(large):
        return k[:0], n[:0], ends[:0]
    k, n, ends = k[large], n[large], ends[large]
    s = before[1][ends + 1] - before[1][first][k]
    rest = sums[0][k] - n
    score = s * s / n + (sums[1][k] - s) ** 2 / rest
    starts = np.flatnonzero(np.r_[True, k[1:] != k[:-1]])
    top = np.maximum.reduceat(score, starts)
    hits = np.flatnonzero(score == np.repeat(top, np.diff(np.r_[starts, len(k)])))
    hits = hits[np.r_[True, k[hits][1:] != k[hits][:-1]]]
    return k[hits], top, b[ends[hits]]


def best_sums(keys: np.ndarray, weight: np.ndarray, label: np.ndarray, sums: np.ndarray, min_leaf: int,
              n_bins: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``best_splits``, from sums per bin; ``keys`` holds node * n_bins + bin of every shot."""
    n, s = (np.bincount(keys, v, sums.shape[1] * n_bins).reshape(-1, n_bins).cumsum(1) for v in (weight, label))
    rest = sums[0][:, None] - n
    places = np.flatnonzero((n >= min_leaf) & (rest >= min_leaf))
    n, s, rest, total = n.ravel()[places], s.ravel()[places], rest.ravel()[places], sums[1][places // n_bins]
    score = np.full((sums.shape[1], n_bins), -np.inf)
    score.ravel()[places] = s * s / n + (total - s) ** 2 / rest
    last = score.argmax(1)
    top = score[np.arange(len(last)), last]
    k = np.flatnonzero(top > -np.inf)
    return k, top[k], last[k]


def grow(bins: np.ndarray, orders: list[np.ndarray], cuts: list[np.ndarray], weight: np.ndarray, label: np.ndarray,
         max_depth: int, min_leaf: int) -> tuple[pd.DataFrame, np.ndarray]:
    """The nodes of one tree, grown level by level, and the prediction for each shot of positive weight.

    ``orders`` holds the shots in order of each feature's bins.
    """
    active, node, n_bins = np.flatnonzero(weight), np.zeros(len(weight), np.int64), max(map(len, cuts)) + 1
    predicted, weighted, squares = np.zeros(len(weight)), weight * label, weight * label * label
    levels, next_id, n_nodes = [], 0, 1
    for depth in range(max_depth + 1):
        n, s, q = (np.bincount(node[active], v[active], n_nodes) for v in (weight, weighted, squares))
        predicted[active] = (s / n)[node[active]]
        least = s * s / n + 1e-10 * q
        score, feature, last = least.copy(), np.full(n_nodes, -1), np.zeros(n_nodes, np.int64)
        large = np.flatnonzero(n >= 2 * min_leaf)  # smaller nodes have no place for two leaves
        slot = np.full(n_nodes, -1)
        slot[large] = np.arange(len(large))
        rows = active[slot[node[active]] >= 0]
        few = len(large) * n_bins <= BINS_PER_SHOT * len(rows)
        if few:
            own = slot[node[rows]], weight[rows], weighted[rows], np.array([n, s])[:, large]
        elif depth < max_depth:
            kept = np.zeros(len(weight), bool)
            kept[rows] = True
            small = node.astype(np.uint16) if n_nodes < 1 << 16 else node
            orders = [order[kept[order]] for order in orders]
            orders = [order[np.argsort(small[order], kind="stable")] for order in orders]
        for f in range(len(bins) if depth < max_depth else 0):
            if few:
                k, top, b = best_splits(rows, bins[f], *own, min_leaf, n_bins)
                k = large[k]
            else:
                k, top, b = best_splits(orders[f], bins[f], node, weight, weighted, np.array([n, s]), min_leaf)
            better = top > score[k]
            k = k[better]
            score[k], feature[k], last[k] = top[better], f, b[better]
        split = feature >= 0
        child = 2 * (np.cumsum(split) - 1)
        left = np.where(split, next_id + n_nodes + child, -1)
        levels.append({
            "id": next_id + np.arange(n_nodes), "prediction": s / n, "impurity": np.maximum(q / n - (s / n) ** 2, 0), "n": n, "total": s, "squares": q,
            "gain": np.where(split, (score - s * s / n) / n, -1.0), "left": left, "right": np.where(split, left + 1, -1), "feature": feature,
            "threshold": [cuts[f][b] if f >= 0 else 0.0 for f, b in zip(feature, last)]})
        next_id, n_nodes = next_id + n_nodes, 2 * int(split.sum())
        if not n_nodes:
            break
        active = active[split[node[active]]]
        own = node[active]
        node[active] = child[own] + (bins[feature[own], active] > last[own])
    return pd.DataFrame({c: np.concatenate([level[c] for level in levels]) for c in levels[0]}), predicted


def trees_of(rows: pd.DataFrame, trees: list[int], features: list[str], label: str, params: dict):
    """The nodes of the trees with these numbers: of a forest, or of all boosting rounds where ``stepSize`` is given."""
    rows = rows.take(np.lexsort([rows[c] for c in rows.columns[::-1]]))  # the same trees however the rows come
    cuts = [thresholds(rows[f].to_numpy(), params["maxBins"]) for f in features]
    bins = np.array([np.searchsorted(c, rows[f].to_numpy()) for f, c in zip(features, cuts)], np.int16)
    orders = [np.argsort(b, kind="stable") for b in bins]
    rest, once = rows[label].to_numpy(float), np.ones(len(rows))
    for tree in trees:
        boosted = "stepSize" in params
        weight = once if boosted else np.random.default_rng([params["seed"] % (1 << 63), tree]).poisson(1.0, len(rows)).astype(float)
        if not weight.any():
            weight = once
        nodes, predicted = grow(bins, orders, cuts, weight, rest, params["maxDepth"], params["minInstancesPerNode"])
        if boosted:  # later trees learn twice what is left, the slope of the squared error
            rest = 2 * (rest - predicted) if tree == 0 else rest - 2 * params["stepSize"] * predicted
        yield nodes.assign(tree=tree)


def tree_tasks(n_rows: int, n_trees: int, forests: int = 1) -> int:
    """Tasks that share the trees of ``forests`` forests on so many rows."""
    return min(n_trees, MAX_TREE_TASKS, -(-(n_rows + SHOTS_OF_A_TREE) * n_trees * forests // SHOTS_AND_TREES))


def follow(nodes: pd.DataFrame, values: np.ndarray) -> np.ndarray:
    """What one tree predicts for each column of ``values``, which has a row per feature."""
    feature, threshold, left = (nodes[c].to_numpy() for c in ("feature", "threshold", "left"))
    at = np.zeros(values.shape[1], np.int64)
    inside = np.flatnonzero(feature[at] >= 0)
    while len(inside):
        k = at[inside]
        at[inside] = left[k] + (values[feature[k], inside] > threshold[k])
        inside = inside[feature[at[inside]] >= 0]
    return nodes["prediction"].to_numpy()[at]


def predict_held_out(rows: DataFrame, estimator, features: list[str], fold: str, areas: dict[int, tuple[int, int]]) -> DataFrame:
    """``rows`` with ``predicted``: what a forest of the same area's other folds predicts for each row.

    ``areas`` holds the rows and folds of each area. Features are valid, and ``learned`` is the label to learn from.
    All forests grow in one job: a task gets the rows of an area once, grows some trees of each of its forests, and
    hands on the sum of their predictions. So no forest is gathered, stored or sent out again.
    """
    spark, params = rows.sparkSession, {p.name: v for p, v in estimator.extractParamMap().items()}
    n_trees, tasks = params["numTrees"], []
    for area, (n_rows, folds) in areas.items():
        parts = tree_tasks(n_rows, n_trees, folds)
        tasks += [(area, len(tasks) + part, part, parts) for part in range(parts)]
    known, plain = [c for c in SHOT_KEYS if c in rows.columns], [c for c in rows.columns if c not in (*features, "learned")]

    def predicted(batches):
        batches = list(batches)
        for (_, part, parts), own in pd.concat(batches).groupby(["task", "part", "parts"]) if batches else ():
            own = own.take(np.lexsort([own[c] for c in own.columns[::-1]]))  # every task numbers the rows alike
            values, total = own[features].to_numpy(float).T, np.full(len(own), np.nan)
            learned = own[[*known, "learned", *features]].astype(dict.fromkeys(features, "float32")).astype(dict.fromkeys(features, float))
            for k in own[fold].unique():
                out = (own[fold] == k).to_numpy()
                if not out.all():
                    trees = trees_of(learned[~out], list(range(part, n_trees, parts)), features, "learned", params)
                    total[out] = sum(follow(nodes, values[:, out]) for nodes in trees)
            # Sums of such steps are exact, so they do not depend on the order in which tasks end.
            yield own[plain].assign(row=np.arange(len(own)), total=np.round(total * SUM_STEPS) / SUM_STEPS)

    dealt = rows.join(F.broadcast(spark.createDataFrame(tasks, "aoi_id long, task int, part int, parts int")), "aoi_id")
    kinds = dict(rows.dtypes)
    sums = dealt.repartitionById(len(tasks), F.col("task")).mapInPandas(
        predicted, ", ".join([*(f"`{c}` {kinds[c]}" for c in plain), "row long", "total double"]))
    return sums.groupBy("aoi_id", "row").agg(*(F.first(c).alias(c) for c in plain if c != "aoi_id"),
                                             (F.sum("total") / n_trees).alias("predicted")).drop("row")


def fit_trees(rows: DataFrame, estimator, features: list[str], n_rows: int):
    """The fitted model of ``estimator``, a forest or boosted trees, for ``n_rows`` rows with valid features.

    Trees of a forest are dealt to tasks; boosting rounds follow each other in one. The nodes are written in the
    layout of a saved Spark ML model, which is then loaded.
    """
    spark, label = rows.sparkSession, estimator.getLabelCol()
    params = {p.name: v for p, v in estimator.extractParamMap().items()}
    boosted = isinstance(estimator, GBTRegressor)
    n_trees = params["maxIter" if boosted else "numTrees"]
    parts = 1 if boosted else tree_tasks(n_rows, n_trees)
    columns = [f.split()[0] for f in NODE.split(", ")]

    def grown(batches):
        batches = list(batches)
        for part, own in pd.concat(batches).groupby("part") if batches else ():
            yield pd.concat(trees_of(own, list(range(part, n_trees, parts)), features, label, params))[columns]

    dealt = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).repartitionById(parts, F.col("part"))
    folder = run_folder(spark, "stages/trees")
    dealt.mapInPandas(grown, NODE).selectExpr("tree as treeID", NODE_DATA).write.parquet(f"{folder}/data")

    kind = GBTRegressionModel if boosted else RandomForestRegressionModel
    about = {"timestamp": int(time.time() * 1000), "sparkVersion": spark.version, "defaultParamMap": {}}
    whole = about | {"class": f"org.apache.spark.ml.regression.{kind.__name__}", "uid": estimator.uid, "paramMap": params,
                     "numFeatures": len(features), "numTrees": n_trees}
    shared = ("featuresCol", "labelCol", "predictionCol", "maxDepth", "maxBins", "minInstancesPerNode", "seed")
    tree = about | {"class": "org.apache.spark.ml.regression.DecisionTreeRegressionModel", "paramMap": {k: params[k] for k in shared}}
    weights = [params["stepSize"] if boosted and i else 1.0 for i in range(n_trees)]
    spark.createDataFrame([(json.dumps(whole),)], "value string").coalesce(1).write.text(f"{folder}/metadata")
    spark.createDataFrame([(i, json.dumps(tree | {"uid": f"{estimator.uid}_{i}"}), w) for i, w in enumerate(weights)],
                          "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{folder}/treesMetadata")
    return kind.load(folder)
