"""Exact nearest vectors by inner product, with branch-and-bound over blocks of dimensions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sylva.sources.tables import load

# Vectors per block: a task holds one block of queries and one of candidates at a time.
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 8192
DIMENSIONS_AT_ONCE = 16
# Pairs are compacted once fewer than this share survives; before that, whole blocks are faster.
DENSE_SHARE = 0.1


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, columns: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest inner products of each query with the candidates: query rows, candidate rows, scores.

    ``columns`` holds the candidates vertically, one row a dimension. After each block of dimensions,
    what the remaining ones can add or take away is at most the product of the remaining lengths.
    A candidate whose best case is below a query's k-th best worst case is given up. Ties stay in.
    """
    n_queries, n = len(queries), columns.shape[1]
    if not n or not n_queries:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    blocks = [slice(d, d + DIMENSIONS_AT_ONCE) for d in range(0, columns.shape[0], DIMENSIONS_AT_ONCE)]
    blocks.sort(key=lambda b: -float((columns[b] ** 2).sum()))
    own = query_ids[:, None] == ids[None, :]
    scores = np.zeros((n_queries, n))
    pairs = None
    for step, block in enumerate(blocks):
        rest = blocks[step + 1:]
        query_rest = np.sqrt(sum(((queries[:, b] ** 2).sum(axis=1) for b in rest), np.zeros(n_queries)))
        column_rest = np.sqrt(sum(((columns[b] ** 2).sum(axis=0) for b in rest), np.zeros(n)))
        if pairs is None:
            scores += queries[:, block] @ columns[block]
            slack = query_rest[:, None] * column_rest[None, :] * (1 + 1e-9)
            worst = np.where(own, -np.inf, scores - slack)
            floor = np.partition(worst, n - k, axis=1)[:, n - k] if n > k else np.full(n_queries, -np.inf)
            alive = (scores + slack >= floor[:, None]) & ~own
            if not rest or alive.mean() < DENSE_SHARE:
                pairs = np.nonzero(alive)
                left = scores[pairs]
        else:
            q, c = pairs
            left = left + np.einsum("ij,ij->i", queries[q][:, block], columns[block][:, c].T)
            keep = left + query_rest[q] * column_rest[c] * (1 + 1e-9) >= floor[q]
            pairs, left = (q[keep], c[keep]), left[keep]
    q, c = pairs
    order = np.lexsort((ids[c], -left, q))
    q, c, left = q[order], c[order], left[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return q[place < k], c[place < k], left[place < k]


def _blocks(vectors: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Pack vectors into rows of about ``size`` (block, ids and values end to end), and the number of blocks."""
    n_blocks = max(1, -(-vectors.count() // size))

    def pack(group: pa.Table) -> pa.Table:
        width = max(1, *(len(v) for v in group["vector"]))
        values = np.zeros((group.num_rows, width))
        for row, v in enumerate(group["vector"]):
            values[row, :len(v)] = v.values.to_numpy(zero_copy_only=False)
        return pa.table({"block": group["block"][:1], "ids": [group["vec_id"].to_numpy().tobytes()], "values": [values.tobytes()]})

    return vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")).groupBy("block").applyInArrow(
        pack, "block int, ids binary, values binary"), n_blocks


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates of highest inner product for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and vector (array<double> of whole numbers). A query is never its own match;
    ties go to the smaller vec_id. Shorter vectors count as padded with zeros. Sums are exact up to 2^53.

    Every block of queries meets every block of candidates in a task of its own; a block pair
    returns at most ``k`` rows a query, which are ranked again over all pairs.
    """
    left, n_left = _blocks(queries, QUERY_BLOCK)
    right, _ = _blocks(candidates, CANDIDATE_BLOCK)
    numbered = right.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(n_left - 1))))
    left = left.toDF("query_block", "query_ids", "query_values")
    pairs = numbered.join(left, "query_block").repartition("query_block", "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                query_ids, ids = (np.frombuffer(batch[c][row].as_py(), np.int64) for c in ("query_ids", "ids"))
                query_values = np.frombuffer(batch["query_values"][row].as_py()).reshape(len(query_ids), -1)
                values = np.frombuffer(batch["values"][row].as_py()).reshape(len(ids), -1)
                width = min(query_values.shape[1], values.shape[1])
                q, c, score = best_matches(query_ids, query_values[:, :width], ids, np.ascontiguousarray(values[:, :width].T), k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[q]), pa.array(ids[c]), pa.array(score.astype(np.int64))], ["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(vector: Column) -> Column:
    """floor(256 x) of each component; null for vectors that are null or hold a null, NaN or infinity."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("double")))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, by exact integer inner product."""
    vectors = load(spark, root, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector")).where("vector is not null")
    return nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors)
