"""Approximate nearest vectors by inner product, with a tree of k-means clusters."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sylva.session import cut_lineage
from sylva.sources.tables import load

BRANCHES = 8
ROUNDS = 8
LEAF_VECTORS = 2000  # vectors that a leaf should hold
# The tree is fitted on vectors of at most so many bytes (as doubles), drawn by a hash of their ids.
SAMPLE_BYTES = 32 << 20
LEAST_IN_LEAF = 16  # of the sample
# Queries whose exact neighbours tell how many leaves to visit.
CALIBRATION_QUERIES = 256
# Each ring of visits reaches this many times as many leaves as those before it.
WIDER = 3
# Vectors that a search task holds of either side at once.
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192


class Tree:
    """Clusters of clusters of vectors: each inner node's children are the k-means clusters of its vectors."""

    def __init__(self, sample: np.ndarray, leaf_size: float):
        draw = np.random.default_rng(7)
        self.width = sample.shape[1]
        centres, spreads, self.children = [], [], []
        waiting, added = [np.arange(len(sample))], 1
        for rows in waiting:  # grows while it is read, so that siblings get neighbouring numbers
            own = sample[rows]
            centre = own.mean(axis=0) if len(rows) else np.zeros(self.width)
            centres.append(centre)
            spreads.append(np.sqrt(((own - centre) ** 2).sum(axis=1).mean()) if len(rows) else 0.0)
            parts = self._split(own, draw) if len(rows) > leaf_size else []
            self.children.append(range(added, added + len(parts)))
            waiting += [rows[p] for p in parts]
            added += len(parts)
        self.centres, self.spreads = np.array(centres), np.array(spreads)
        self.leaves = [node for node, inner in enumerate(self.children) if not inner]

    @staticmethod
    def _split(own: np.ndarray, draw: np.random.Generator) -> list[np.ndarray]:
        centres = np.unique(own[draw.choice(len(own), min(len(own), 4 * BRANCHES), replace=False)], axis=0)
        centres = centres[draw.permutation(len(centres))[:BRANCHES]]
        for _ in range(ROUNDS):
            nearest = np.argmin((centres ** 2).sum(axis=1) - 2 * own @ centres.T, axis=1)
            centres = np.array([own[nearest == c].mean(axis=0) for c in np.unique(nearest)])
        nearest = np.argmin((centres ** 2).sum(axis=1) - 2 * own @ centres.T, axis=1)
        parts = [np.flatnonzero(nearest == c) for c in np.unique(nearest)]
        return parts if len(parts) > 1 else []

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector comes to by going to the nearest centre at every node."""
        node = np.zeros(len(vectors), np.int64)
        moving = np.arange(len(vectors))
        while len(moving := moving[[bool(self.children[n]) for n in node[moving]]]):
            for at in np.unique(node[moving]):
                here, below = moving[node[moving] == at], self.children[at]
                centres = self.centres[below.start:below.stop]
                node[here] = below.start + np.argmin((centres ** 2).sum(axis=1) - 2 * vectors[here] @ centres.T, axis=1)
        return node

    def best_leaves(self, queries: np.ndarray) -> Iterator[Iterator[int]]:
        """For each query its leaves, best bin first: a priority queue holds the nodes next to those visited.

        A node promises the product of query and centre, and half of what its spread could add.
        """
        lengths = np.sqrt((queries ** 2).sum(axis=1))
        promise = queries @ self.centres.T + lengths[:, None] * self.spreads / 2

        def leaves(own: list[float]) -> Iterator[int]:
            queue = [(0.0, 0)]
            while queue:
                _, node = heappop(queue)
                if not self.children[node]:
                    yield node
                for child in self.children[node]:
                    heappush(queue, (-own[child], child))

        return (leaves(row.tolist()) for row in promise)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles, shorter ones padded with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    filled = np.zeros((len(vectors), width))
    filled[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return filled


def _unpacked(values: pa.Buffer, width: int, n: int) -> np.ndarray:
    """Packed vectors, which keep the precision they came in, as rows of doubles."""
    return np.frombuffer(values, np.float32 if len(values) == 4 * width * n else np.float64).reshape(n, width).astype(np.float64)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner product of each row pair, added up in one fixed order, so that equal vectors score alike."""
    total = np.zeros(len(queries))
    for d in range(queries.shape[1]):
        total += queries[:, d] * vectors[:, d]
    return total


def nearest_of(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k candidates of highest inner product for each query, itself excepted: query rows, candidate rows, scores."""
    if not len(queries) or not len(vectors):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    floor = np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k] if len(ids) > k else np.full(len(queries), -np.inf)
    slack = 1e-12 * np.sqrt((queries ** 2).sum(axis=1) * (vectors ** 2).sum(axis=1).max())
    q, c = np.nonzero((rough >= (floor - slack)[:, None]) & (rough > -np.inf))
    scores = _products(queries[q], vectors[c])
    order = np.lexsort((ids[c], -scores, q))
    q, c, scores = q[order], c[order], scores[order]
    first = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[first], c[first], scores[first]


def _not_hidden(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Rows with at most k equal vectors of smaller id. The others stand behind those in every result."""
    order = np.lexsort((ids, np.unique(vectors, axis=0, return_inverse=True)[1].reshape(-1)))
    new = np.ones(len(ids), bool)
    new[1:] = (vectors[order[1:]] != vectors[order[:-1]]).any(axis=1)
    place = np.arange(len(ids)) - np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
    return order[place <= k]


def usable(vector: Column) -> Column:
    """Whether a vector is finite throughout and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _sampled(vectors: DataFrame, n: int, n_all: int) -> tuple[np.ndarray, pa.Table]:
    """At most ``n`` of the vectors, drawn by a hash of their ids."""
    drawn = F.xxhash64("vec_id", F.lit(1))
    share = vectors.where(F.pmod(drawn, F.lit(1 << 20)) <= (1 << 20) * 1.2 * n / max(1, n_all) + 64) if n_all > 2 * n else vectors
    return share.orderBy(drawn, "vec_id").limit(n).toArrow()


def _exact(queries: pa.Table, width: int, k: int):
    """The nearest vectors of a few queries among all rows of a task."""
    query_ids, wanted = queries["vec_id"].to_numpy(), _matrix(queries["vector"], width)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        for batch in batches:
            q, c, scores = nearest_of(query_ids, wanted, ids := batch["vec_id"].to_numpy(), _matrix(batch["vector"], width), k)
            both = [np.concatenate(x) for x in zip(best, (q, ids[c], batch["leaf"].to_numpy()[c], scores))]
            order = np.lexsort((both[1], -both[3], both[0]))
            order = order[np.arange(len(order)) - np.searchsorted(both[0][order], both[0][order]) < k]
            best = [x[order] for x in both]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["query", "vec_id", "leaf", "score"])

    return scan


def leaves_to_visit(tree: Tree, queries: DataFrame, placed: DataFrame, k: int, recall: float) -> int:
    """How many leaves must be visited for the wanted recall, by the exact neighbours of some queries."""
    some = queries.orderBy(F.xxhash64("vec_id", F.lit(2)), "vec_id").limit(CALIBRATION_QUERIES).toArrow()
    if not some.num_rows:
        return 1
    found = placed.mapInArrow(_exact(some, tree.width, k), "query long, vec_id long, leaf long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    leaves = found.withColumn("rank", rank).where(F.col("rank") <= k).groupBy("query").agg(F.collect_list("leaf").alias("leaves")).collect()
    orders = [{leaf: at for at, leaf in enumerate(order)} for order in tree.best_leaves(_matrix(some["vector"], tree.width))]
    depth = np.sort([orders[r["query"]][leaf] for r in leaves for leaf in r["leaves"]])
    return int(depth[int(np.ceil(recall * len(depth))) - 1]) + 1 if len(depth) else 1


def _packed(rows: DataFrame, size: int, width: int, hide_after: int | None = None) -> DataFrame:
    """The rows of each leaf in blocks of about ``size``, one row a block: ids, vectors and floors end to end.

    A leaf's blocks are counted first. There is one count a leaf, and the tree has at most one leaf for a few
    vectors of its bounded sample.
    """
    blocks = rows.groupBy("leaf").agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    kind = np.float32 if rows.schema["vector"].dataType.simpleString() == "array<float>" else np.float64

    def pack(group: pa.Table) -> pa.Table:
        ids, vectors, floors = group["vec_id"].to_numpy(), _matrix(group["vector"], width), group["floor"].to_numpy()
        if hide_after is not None:
            shown = _not_hidden(ids, vectors, hide_after)
            ids, vectors, floors = ids[shown], vectors[shown], floors[shown]
        packed = [[x.tobytes()] for x in (ids, vectors.astype(kind), floors)]
        return pa.table([group["leaf"][:1], group["block"][:1], group["blocks"][:1], *packed], ["leaf", "block", "blocks", "ids", "vectors", "floors"])

    placed = rows.join(F.broadcast(blocks), "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    return cut_lineage(placed.groupBy("leaf", "block").applyInArrow(
        pack, "leaf long, block int, blocks int, ids binary, vectors binary, floors binary"), "packed_vectors")


def _searched(queries: DataFrame, leaves: DataFrame, width: int, k: int) -> DataFrame:
    """The nearest vectors of packed queries in the leaves they visit, if not below a query's floor.

    Each pair of a query block and a vector block of the same leaf is searched in one step.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                query_ids, ids = (np.frombuffer(batch[c][row].as_buffer(), np.int64) for c in ("query_ids", "ids"))
                wanted, vectors = (_unpacked(batch[c][row].as_buffer(), width, len(i)) for c, i in (("queries", query_ids), ("vectors", ids)))
                q, c, scores = nearest_of(query_ids, wanted, ids, vectors, k)
                near = scores >= np.frombuffer(batch["floors"][row].as_buffer())[q]
                yield pa.RecordBatch.from_arrays([pa.array(x[near]) for x in (query_ids[q], ids[c], scores)], ["query_id", "vec_id", "score"])

    # Both sides name the pair of blocks, so that a leaf with many of them is spread over tasks.
    count = F.broadcast(leaves.select("leaf", F.col("blocks").alias("others")).distinct())
    query_count = F.broadcast(queries.select("leaf", F.col("blocks").alias("others")).distinct())
    every = F.explode(F.sequence(F.lit(0), F.col("others") - 1))
    left = queries.join(count, "leaf").select(
        "leaf", F.col("block").alias("query_block"), every.alias("block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), "floors")
    right = leaves.join(query_count, "leaf").select("leaf", every.alias("query_block"), "block", "ids", "vectors")
    return left.join(right, ["leaf", "block", "query_block"]).select("query_ids", "queries", "floors", "ids", "vectors").mapInArrow(
        search, "query_id long, vec_id long, score double")


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", "vec_id", "score").withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_in_tree(queries: DataFrame, candidates: DataFrame, k: int = 20, recall: float = 0.95) -> DataFrame:
    """About the ``k`` candidates of highest inner product for each query: query_id, rank, vec_id, score.

    Both tables have vec_id (unique) and vector; other columns are ignored. Vectors that are null, zero, or
    hold a null, NaN or infinity take no part; shorter vectors count as padded with zeros. A query is never
    its own match. Ties go to the smaller vec_id. With fewer than ``k`` candidates, all are returned.

    The tree is fitted on a sample of at most ``SAMPLE_BYTES``; every candidate is placed in a leaf of it. The
    exact neighbours of ``CALIBRATION_QUERIES`` queries tell how many leaves to visit so that ``recall`` of
    them are found. Visits widen ring by ring, best leaves first; from the second ring on only
    candidates count that reach the query's ``k``-th best score so far.
    """
    candidates = candidates.select("vec_id", "vector").where(usable(F.col("vector")))
    queries = queries.select("vec_id", "vector").where(usable(F.col("vector")))
    n, width = candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 1, queries.agg(F.max(F.size("vector"))).first()[0] or 1)
    n_sample = max(BRANCHES * LEAST_IN_LEAF, SAMPLE_BYTES // (8 * width))
    sample = _matrix(_sampled(candidates, n_sample, n)["vector"], width)
    tree = Tree(sample, max(LEAST_IN_LEAF, LEAF_VECTORS * len(sample) / max(1, n)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.leaf_of(_matrix(batch["vector"], width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

    kind = candidates.schema["vector"].dataType.simpleString()
    placed = cut_lineage(candidates.mapInArrow(place, f"vec_id long, vector {kind}, leaf long"), "placed_vectors")
    visits = leaves_to_visit(tree, queries, placed, k, recall)
    sizes = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()}
    leaves = _packed(placed.withColumn("floor", F.lit(0.0)), CANDIDATE_BLOCK, width, hide_after=k)

    def ring(first: int, end: int):
        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, visited = [], []
                for row, order in enumerate(tree.best_leaves(_matrix(batch["vector"], width))):
                    seen = 0
                    for at, leaf in enumerate(order):
                        if at >= end or at >= visits and seen > k:
                            break
                        seen += sizes.get(leaf, 0)
                        if at >= first:
                            rows.append(row)
                            visited.append(leaf)
                for part in np.array_split(np.arange(len(rows)), 1 + len(rows) // 10_000):
                    taken = batch.take(pa.array(np.array(rows, np.int64)[part]))
                    yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(np.array(visited, np.int64)[part])], [*batch.schema.names, "leaf"])

        return visit

    asking, best, first = queries.withColumn("floor", F.lit(-np.inf)), None, 0
    while first < len(tree.leaves):
        end = max(1, WIDER * first)
        end = len(tree.leaves) if end >= visits else end
        visiting = cut_lineage(asking.mapInArrow(ring(first, end), f"vec_id long, vector {kind}, floor double, leaf long"), "visits")
        found = _searched(_packed(visiting, QUERY_BLOCK, width), leaves, width, k)
        best = cut_lineage(_best(found if best is None else found.unionByName(best.drop("rank")), k), "nearest")
        floors = best.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
        asking, first = queries.join(floors, "vec_id", "left").select("vec_id", "vector", F.coalesce("floor", F.lit(-np.inf)).alias("floor")), end
    return best.select("query_id", "rank", "vec_id", "score")


def neighbouring_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest embeddings found for every twentieth one."""
    vectors = load(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_in_tree(vectors.where("vec_id % 20 = 0"), vectors)
