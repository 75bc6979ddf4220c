"""Packing of tokenised documents into fixed-length training sequences with little padding."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from sylva.session import cut_lineage
from sylva.sources.tables import load

WINDOW = 2048
END_OF_TEXT = 1
VOCABULARY = "byte_bpe_50k.tiktoken"
# The vocabulary's one special token; where a text spells it out, it is this single id.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# The split pattern that belongs to the vocabulary's rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SOLVER_ROUNDS = 300
# The fast tokeniser fails on white space much longer than this; such texts go to the slower one of the same vocabulary.
LONG_SPACE = re.compile(r"(?<!\s)\s{100000}")


@cache
def _tokenizer(rank_file: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


@cache
def _patient_tokenizer(rank_file: str) -> Tokenizer:
    return Tokenizer.from_file(rank_file.removesuffix(".tiktoken") + ".json")


def token_ids(text: str, rank_file: str) -> list[int]:
    """Ids of a whole text of any length."""
    if LONG_SPACE.search(text):
        return _patient_tokenizer(rank_file).encode(text, add_special_tokens=False).ids
    return _tokenizer(rank_file).encode(text, allowed_special="all")


def cut_pieces(docs: DataFrame, rank_file: str, window: int = WINDOW) -> DataFrame:
    """Tokenise every text, end it with an end-of-text id, and cut it into pieces of at most ``window`` ids.

    Returns, written to the shared folder once: doc_id, doc_tokens, start, length, ids (little-endian
    unsigned 32-bit), and the piece's place among those of its length: part and place.
    A null text counts as empty and gives one piece, the end-of-text id. Repeated rows are kept.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(window + 1, np.int64)
        for batch in batches:
            for first in range(0, len(batch), 64):
                rows = []
                for doc_id, text in zip(batch["doc_id"].slice(first, 64).to_pylist(), batch["text"].slice(first, 64).to_pylist()):
                    ids = np.array([*token_ids(text or "", rank_file), END_OF_TEXT], "<u4")
                    for start in range(0, len(ids), window):
                        piece = ids[start:start + window]
                        rows.append((doc_id, len(ids), start, len(piece), piece.tobytes(), int(seen[len(piece)])))
                        seen[len(piece)] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()))],
                    ["doc_id", "doc_tokens", "start", "length", "ids", "place"])

    cut = docs.select("doc_id", "text").mapInArrow(
        pieces, "doc_id long, doc_tokens long, start long, length long, ids binary, place long")
    return cut_lineage(cut.withColumn("part", F.spark_partition_id()), "pieces")


def _combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """Shallow combinations (one, two or three pieces) that fill a window, as rows of three lengths."""
    have = np.zeros(window + 1, bool)
    have[lengths] = True
    pairs = [(a, window - a, 0) for a in lengths if a >= window - a > 0 and have[window - a]]
    # Triples share a coarse grid of middle lengths, so that their number stays in the thousands.
    middles = lengths[:: max(1, len(lengths) // 24)]
    triples = [(a, b, window - a - b) for a in lengths for b in middles if a >= b >= window - a - b > 0 and have[window - a - b]]
    return np.array([(window, 0, 0)] * bool(have[window]) + pairs + triples, np.int64).reshape(-1, 3)


def _repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares: how often to use each combination to use up the histogram.

    Accelerated projected gradient on the sparse system, with weights that make all lengths count alike.
    """
    size = len(histogram)
    weight = 1 / np.sqrt(np.maximum(histogram, 1))
    weight[0] = 0
    target = histogram * weight
    used = weight[combinations]
    step = 1 / max(1e-12, (np.bincount(combinations.ravel(), used.ravel() ** 2, size).max() * 3))
    x = ahead = np.zeros(len(combinations))
    pace = 1.0
    for _ in range(SOLVER_ROUNDS):
        short = np.bincount(combinations.ravel(), (used * ahead[:, None]).ravel(), size) - target
        after = np.maximum(0, ahead - step * (used * short[combinations]).sum(axis=1))
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = after + (pace - 1) / next_pace * (after - x)
        x, pace = after, next_pace
    return x


def plan_sequences(histogram: np.ndarray, window: int = WINDOW) -> list[tuple[int, tuple[int, ...]]]:
    """How to fill windows with a histogram of piece lengths: (repeats, lengths) that use up every piece.

    Solves repeat counts of shallow combinations by least squares and rounds them down to what
    is there. What is left is packed greedily: the longest piece, then the longest that still fits.
    """
    left = histogram.astype(np.int64).copy()
    plan = []
    combinations = _combinations(np.flatnonzero(left), window)
    solved = _repeat_counts(combinations, histogram) if len(combinations) else np.zeros(0)
    for j in np.argsort(-solved, kind="stable"):
        lengths, need = np.unique(combinations[j][combinations[j] > 0], return_counts=True)
        repeats = min(int(solved[j] + 0.5), int((left[lengths] // need).min()))
        if repeats > 0:
            left[lengths] -= repeats * need
            plan.append((repeats, tuple(int(v) for v in combinations[j] if v)))
    while left.any():
        room, sequence, free = window, [], left.copy()
        while room and (fits := np.flatnonzero(free[:room + 1])).size:
            sequence.append(int(fits[-1]))
            free[fits[-1]] -= 1
            room -= sequence[-1]
        lengths, need = np.unique(sequence, return_counts=True)
        repeats = int((left[lengths] // need).min())
        left[lengths] -= repeats * need
        plan.append((repeats, tuple(sequence)))
    return plan


def assign_sequences(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add sequence_id and offset to the rows of ``cut_pieces``.

    Only counts per length reach the driver. Each piece finds its sequence from its number among
    the pieces of its length, so no rows are gathered or sorted.
    """
    counts = pieces.groupBy("length", "part").count()
    before = counts.withColumn("before", F.sum("count").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))).na.fill(0, ["before"]).drop("count")
    histogram = np.zeros(window + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("count")).collect():
        histogram[length] = n
    slots, first = [], 0  # length, pieces of it in earlier slots, first sequence, offset
    taken = np.zeros(window + 1, np.int64)
    for repeats, lengths in plan_sequences(histogram, window):
        offset = 0
        for length in lengths:
            slots.append((length, taken[length], first, offset))
            taken[length] += repeats
            offset += length
        first += repeats
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
    of_length = np.searchsorted(slots[:, 0], np.arange(window + 2))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["place"].to_numpy() + batch["before"].to_numpy()
            slot = np.zeros(len(length), np.int64)
            for v in np.unique(length):
                rows = length == v
                low, high = of_length[v], of_length[v + 1]
                slot[rows] = low + np.searchsorted(slots[low:high, 1], number[rows], "right") - 1
            columns = {n: batch[n] for n in kept.names}
            columns |= {"sequence_id": pa.array(slots[slot, 2] + number - slots[slot, 1]), "offset": pa.array(slots[slot, 3])}
            yield pa.RecordBatch.from_pydict(columns)

    kept = pieces.drop("part", "place").schema
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return pieces.join(before, ["length", "part"]).mapInArrow(placed, f"{fields}, sequence_id long, offset long")


def pack(docs: DataFrame, rank_file: str, window: int = WINDOW) -> DataFrame:
    """Pack all documents: every piece with its ids, its sequence and its offset there."""
    return assign_sequences(cut_pieces(docs, rank_file, window), window)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = cut_pieces(load(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return assign_sequences(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
