"""Document quality by the votes of similar labelled documents in a latent semantic space."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sylva.llm.text_hash import LOWER_AZ, text_blocks
from sylva.sources.tables import load

# Labelled rows to learn from, at most. They are drawn by a hash of doc_id, and their term counts
# (rows x TERMS x 4 bytes) and latent vectors (rows x TOPICS x 4 bytes) bound what moves at once.
TRAINING_ROWS = 4000
TERMS = 2048
TOPICS = 48
NEIGHBOURS = 15
KEEP_FROM = 0.7


def term_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Damped counts of hashed byte triples and single bytes, one row per text.

    The first half of the columns counts triples without regard to case, the next 256 single bytes.
    """
    n, triples = len(offsets) - 1, TERMS - 256
    owner = np.repeat(np.arange(n), np.diff(offsets))
    counts = np.zeros((n, TERMS), np.float32)
    counts[:, triples:] = np.bincount(owner * 256 + data, minlength=n * 256).reshape(n, 256)
    if len(data) > 2:
        low = LOWER_AZ[data].astype(np.uint32)
        code = (low[:-2] * np.uint32(0x9E3779B1) + low[1:-1] * np.uint32(0x85EBCA77) + low[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(12)
        inside = owner[:-2] == owner[2:]
        cells = owner[:-2][inside] * triples + (code[inside] % np.uint32(triples))
        counts[:, :triples] = np.bincount(cells, minlength=n * triples).reshape(n, triples)
    # Shares of the text, so that long and short texts compare; the root damps frequent terms.
    return np.sqrt(counts / np.maximum(1, np.diff(offsets)).astype(np.float32)[:, None])


def _labelled_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_blocks(batch["text"]):
            yield pa.RecordBatch.from_arrays(
                [pa.array([r.tobytes() for r in term_counts(data, offsets)], pa.binary()), batch["label"].slice(row, end - row)],
                ["terms", "label"])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


class Votes(NamedTuple):
    """Labelled documents as unit vectors in the latent space, and the way into it."""

    centre: np.ndarray
    axes: np.ndarray
    known: np.ndarray
    label: np.ndarray

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Exact cosine products with all labelled rows, in blocks of texts, then the vote."""
        scores = np.full(len(offsets) - 1, 0.5)
        k = min(NEIGHBOURS, len(self.known))
        for first in range(0, len(scores) if k else 0, 256):
            part = offsets[first:first + 257]
            texts = term_counts(data[part[0]:part[-1]], part - part[0])
            near = _unit((texts - self.centre) @ self.axes) @ self.known.T
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(near, best, axis=1), 0) ** 2 + 1e-9
            scores[first:first + 256] = (weight * self.label[best]).sum(axis=1) / weight.sum(axis=1)
        scores[np.diff(offsets) == 0] = 0
        return np.clip(scores, 0, 1)


def fit_votes(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Votes:
    """Learn the latent space from (doc_id, text, label).

    A text's score is the mean label of its nearest rows, weighted by squared cosine similarity.
    Rows without text or with a label other than 0 and 1 are not learned from. Without any rows,
    every text but the empty one scores 0.5.
    """
    usable = labelled.where("label in (0, 1) and length(text) > 0")
    # Only ids are ranked; texts are read again where they lie, so none of them moves.
    drawn = usable.select("doc_id", F.xxhash64("doc_id").alias("draw")).distinct().orderBy("draw", "doc_id").limit(rows)
    sample = usable.join(F.broadcast(drawn.select("doc_id")), "doc_id", "left_semi").select("text", F.col("label").cast("int"))
    found = sample.mapInArrow(_labelled_counts, "terms binary, label int").toArrow()
    terms = np.frombuffer(b"".join(x.as_py() for x in found["terms"]), np.float32).reshape(-1, TERMS)
    if not len(terms):
        return Votes(np.zeros(TERMS), np.zeros((TERMS, TOPICS)), np.zeros((0, TOPICS)), np.zeros(0))
    centre = terms.mean(axis=0)
    spread = 1 / np.maximum(terms.std(axis=0), 1e-3)
    weighted = (terms - centre) * spread
    _, axes = np.linalg.eigh(weighted.T @ weighted)
    axes = axes[:, ::-1][:, :TOPICS] * spread[:, None]
    return Votes(centre, axes, _unit((terms - centre) @ axes), found["label"].to_numpy().astype(np.float32))


def score_quality(docs: DataFrame, labelled: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Score the whole text of every document from 0 to 1; higher means label 1 is likelier.

    Returns doc_id and score. Only the text is an input. An empty or null text scores 0.
    """
    return _scores(docs, fit_votes(labelled, rows))


def _scores(docs: DataFrame, votes: Votes) -> DataFrame:
    model = docs.sparkSession.sparkContext.broadcast(votes)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, end - row), pa.array(model.value.score(data, offsets))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scores, "doc_id long, score double")


def _held_out():
    """A quarter of the documents, by a checksum of the id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text").join(labels.where(~_held_out()).select("doc_id", F.col("quality").alias("label")), "doc_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, with the documents kept for testing marked."""
    docs = load(spark, root, "documents")
    scores = score_quality(docs, _labelled(docs, load(spark, root, "labels")))
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least ``KEEP_FROM``; all of them if there is no label to learn from."""
    votes = fit_votes(_labelled(docs, labels))
    if not len(votes.known):
        return docs
    good = _scores(docs, votes).where(F.col("score") >= KEEP_FROM).select("doc_id")
    return docs.join(good, "doc_id", "left_semi")
