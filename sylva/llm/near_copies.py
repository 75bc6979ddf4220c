"""Near-duplicate documents by SuperMinHash signatures, banding and exact confirmation."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sylva.llm.components import connected_components
from sylva.llm.text_hash import MULTIPLIER, mix, shingle_sets, text_blocks
from sylva.session import cut_lineage
from sylva.sources.tables import load

ROWS = 5  # slots of a band
MISSED = 1e-5  # chance at most that a pair just similar enough shares no band
# Shingles that one comparison task holds; larger groups are compared block against block.
GROUP_SHINGLES = 8_000_000


def superminhash(elements: np.ndarray, owner: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """SuperMinHash signatures of many sets at once, one row per set.

    Each element walks its own random permutation of the slots, one step a round, and offers
    round + fraction to the slot it meets. A set is done when all of its slots hold less than
    the next round could offer, so most sets need two or three rounds.

    ``elements`` are 64-bit hashes, grouped by ``owner``. An empty set keeps the largest value.
    """
    empty = np.iinfo(np.int64).max
    signature = np.full((n_sets, size), empty)
    flat = signature.reshape(-1)
    slots = np.tile(np.arange(size, dtype=np.uint8 if size <= 256 else np.int32), (len(elements), 1))
    for step in range(size):
        if not len(elements):
            break
        draw = mix(elements + np.uint64((step + 1) * MULTIPLIER & (1 << 64) - 1))
        rows = np.arange(len(elements))
        pick = step + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(size - step) >> np.uint64(32)).astype(np.int64)
        slot = slots[rows, pick]
        slots[rows, pick] = slots[:, step]
        np.minimum.at(flat, owner * size + slot, (step << 32) + (draw >> np.uint64(32)).astype(np.int64))
        open_sets = signature.max(axis=1) >= (step + 1) << 32
        stay = open_sets[owner]
        elements, owner, slots = elements[stay], owner[stay], slots[stay]
    return signature


def bands_for(percent: int) -> int:
    """Bands that a pair of ``percent`` similarity needs to share one, but for a chance of ``MISSED``."""
    return ceil(log(MISSED) / log(1 - (percent / 100) ** ROWS)) if percent < 100 else 1


def _signatures(n_bands: int):
    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch["text"]):
                hashes, owner = shingle_sets(data, offsets)
                n = end - row
                counts = np.bincount(owner, minlength=n)
                signature = superminhash(hashes, owner, n, n_bands * ROWS)
                bands = np.zeros((n, n_bands), np.uint64)
                for k in range(ROWS):
                    bands = mix(bands * np.uint64(MULTIPLIER) + signature[:, k::ROWS].astype(np.uint64))
                bands += np.arange(n_bands, dtype=np.uint64)
                # Two sums over the whole set tell equal sets apart from all others.
                sums = np.zeros((2, n), np.uint64)
                np.add.at(sums[0], owner, mix(hashes))
                np.add.at(sums[1], owner, mix(hashes ^ np.uint64(MULTIPLIER)))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(row, n), pa.array(counts.astype(np.int64)),
                    pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * n_bands, bands.view(np.int64).reshape(-1)),
                ], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return signatures


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_blocks(batch["text"]):
            hashes, owner = shingle_sets(data, offsets)
            edges = np.searchsorted(owner, np.arange(end - row + 1)) * 8
            sets = pa.Array.from_buffers(pa.large_binary(), end - row, [
                None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(hashes))])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(row, end - row), batch["candidates"].slice(row, end - row),
                 batch["blocks"].slice(row, end - row), sets.cast(pa.binary())],
                ["doc_id", "candidates", "blocks", "shingles"])


def similar_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Join all documents whose sets reach ``percent`` Jaccard similarity, directly or over others.

    Returns each joined document with the smallest id of its group.

    Exact: a pair that similar must share one of the rarest shingles of either side, so each
    set looks up only those, and its partners are confirmed on full sets. A union-find skips
    partners that are connected already, so a group of n close copies costs about n checks.
    """
    sizes = np.array([len(s) for s in sets])
    keys, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    starts = np.cumsum(sizes) - sizes
    postings = owner[np.argsort(codes, kind="stable")]
    ends = np.cumsum(counts)
    root = np.arange(len(sets))
    members = {i: [i] for i in range(len(sets))}
    mark = np.zeros(len(keys), bool)
    for i in np.argsort(ids, kind="stable"):
        own = codes[starts[i]:starts[i] + sizes[i]]
        need = -(-percent * sizes[i] // 100)
        rare = own[np.argsort(counts[own], kind="stable")][:sizes[i] - need + 1]
        rare = rare[counts[rare] > 1]
        if not len(rare):
            continue
        near = np.unique(np.concatenate([postings[ends[c] - counts[c]:ends[c]] for c in rare]))
        near = near[(root[near] != root[i]) & (100 * np.minimum(sizes[near], sizes[i]) >= percent * np.maximum(sizes[near], sizes[i]))]
        if not len(near):
            continue
        mark[own] = True
        for part in np.array_split(near, 1 + int(sizes[near].sum()) // 4_000_000):
            spans = np.arange(sizes[part].sum()) + np.repeat(starts[part] - np.cumsum(sizes[part]) + sizes[part], sizes[part])
            shared = np.add.reduceat(mark[codes[spans]], np.cumsum(sizes[part]) - sizes[part], dtype=np.int64)
            for j in part[100 * shared >= percent * (sizes[part] + sizes[i] - shared)]:
                a, b = root[i], root[j]
                if a != b:
                    a, b = (a, b) if len(members[a]) >= len(members[b]) else (b, a)
                    root[members[b]] = a
                    members[a] += members.pop(b)
        mark[own] = False
    groups = [(ids[m], ids[m].min()) for m in members.values() if len(m) > 1]
    return [(int(i), int(low)) for own, low in groups for i in own if i != low]


def _confirm(percent: int):
    def links(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in group["shingles"]]
        found = similar_links(group["doc_id"].to_numpy(), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})
    return links


def near_copy_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose sets of 5-word shingles are at least ``percent`` similar.

    Takes doc_id (unique, not null) and text; other columns are ignored. Returns one row per
    document: doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and
    kept (true for that document). Null and empty texts, and texts without words, stand alone.
    Equal texts count as linked, in any number.

    Signatures have as many bands as ``percent`` needs (20 of 5 slots for 85 %), so that a link is
    missed with a chance under 1 in 100,000.
    Equal sets are collapsed first. Texts that share a band form candidate groups, in which links
    are confirmed on full sets. A group too large for one task is cut into blocks, and each
    pair of blocks is compared in a task of its own.
    """
    docs = docs.select("doc_id", "text")
    signed = cut_lineage(docs.mapInArrow(
        _signatures(bands_for(percent)), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "signatures")
    some = signed.where("n_shingles > 0")
    firsts = cut_lineage(some.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id")), "equal_sets")
    banded = some.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").select(
        "doc_id", "n_shingles", F.explode("bands").alias("band"))
    lowest = banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.count("*").alias("n")).where("n > 1")
    candidates = connected_components(
        banded.join(lowest, "band").select(F.col("doc_id").alias("a"), F.col("low").alias("b")))
    candidates = candidates.select(F.col("node").alias("doc_id"), F.col("component").alias("candidates"))
    sizes = candidates.join(signed.select("doc_id", "n_shingles"), "doc_id").groupBy("candidates").agg(
        F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).cast("int").alias("blocks"))
    texts = candidates.join(sizes, "candidates").join(docs, "doc_id").select("doc_id", "candidates", "blocks", "text")
    sets = texts.mapInArrow(_shingles, "doc_id long, candidates long, blocks int, shingles binary")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != own))
    paired = sets.withColumn("other", F.explode(others)).withColumn("own", own)
    links = paired.groupBy("candidates", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).applyInArrow(
        _confirm(percent), "a long, b long")
    classes = connected_components(links).select(F.col("node").alias("first_id"), "component")
    named = firsts.join(classes, "first_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "first_id").alias("component_id"))
    grouped = some.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"]).select(
        "doc_id", "n_shingles", "component_id")
    alone = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy groups of all documents at 85 % shingle similarity."""
    return near_copy_groups(load(spark, root, "documents"))


def keep_one_of_each_group(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    kept = near_copy_groups(docs, percent).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
