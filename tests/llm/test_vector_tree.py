"""Approximate nearest vectors against brute force."""

import numpy as np
import pytest

from sylva.llm import vector_tree
from sylva.llm.vector_tree import nearest_in_tree

SCHEMA = "vec_id long, vector array<double>, leaf string, block string"


def clustered_vectors(n=6000, width=12):
    """Invented vectors in loose clusters, with a third of them equal."""
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(40, width))
    vectors = centres[draw.integers(0, 40, n)] + draw.normal(scale=0.4, size=(n, width))
    vectors[draw.random(n) < 0.33] = vectors[0]
    return vectors


def exact(vectors, query, k=20):
    scores = (vectors * vectors[query]).sum(axis=1)
    scores[query] = -np.inf
    return np.lexsort((np.arange(len(vectors)), -scores))[:k]


@pytest.mark.parametrize("blocks", [8192, 300])
def test_recall_and_ties(spark, monkeypatch, blocks):
    monkeypatch.setattr(vector_tree, "CANDIDATE_BLOCK", blocks)
    monkeypatch.setattr(vector_tree, "QUERY_BLOCK", blocks)
    monkeypatch.setattr(vector_tree, "LEAF_VECTORS", 100)
    vectors = clustered_vectors()
    rows = spark.createDataFrame([(i, v.tolist(), "clash", "clash") for i, v in enumerate(vectors)], SCHEMA)
    found = nearest_in_tree(rows.where("vec_id % 20 = 0"), rows).toPandas().sort_values(["query_id", "rank"])
    assert len(found) == 300 * 20
    score = (vectors[found.query_id] * vectors[found.vec_id]).sum(axis=1)
    np.testing.assert_allclose(found.score, score, rtol=1e-12)
    hits = 0
    for query, own in found.groupby("query_id"):
        best = exact(vectors, query)
        hits += len(set(best) & set(own.vec_id))
        order = np.lexsort((own.vec_id, -own.score))
        assert (order == np.arange(20)).all() and list(own["rank"]) == list(range(1, 21))
    assert hits / len(found) >= 0.9


def test_few_and_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, []), (7, [float("inf"), 1.0]), (8, [-1.0, 3.0]), (9, [2.0])]
    table = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    found = nearest_in_tree(table.where("vec_id < 9"), table).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [
        (0, 1, 2.0), (0, 9, 2.0), (0, 8, -1.0), (1, 9, 4.0), (1, 0, 2.0), (1, 8, -2.0), (8, 0, -1.0), (8, 1, -2.0), (8, 9, -2.0)]


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, [1.0], "", "")], SCHEMA)
    assert nearest_in_tree(nothing, nothing).count() == nearest_in_tree(some, nothing).count() == nearest_in_tree(nothing, some).count() == 0
