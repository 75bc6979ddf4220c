"""Removal of text that repeats across documents, found by column-wise suffix sorting.

Any two equal strings of REPEAT bytes have the same rarest-looking ANCHOR bytes at the same place.
So only the surroundings of anchors that occur more than once need comparing, each with those of equal
anchors. A task lines such surroundings up by their anchor and inserts one symbol of each a round, from the
last column to the first, while it updates the suffix order and the common prefixes of neighbours.
Where neighbours share REPEAT bytes, all but the first occurrence go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sylva.llm.text_hash import mix, running_hash, span_hash, text_blocks
from sylva.session import cut_lineage
from sylva.sources.tables import load

REPEAT = 100
ANCHOR = 20
STARTS = REPEAT - ANCHOR + 1  # strings around one anchor
WIDTH = STARTS - 1 + REPEAT   # bytes that they cover together
NOTHING = 0xFF                # never a byte of UTF-8
READS_AT_ONCE = 40_000
# Anchors with more occurrences are compared in groups first; what may still be a first occurrence meets again.
GROUP_READS = 200_000


def anchor_positions(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of all strings of REPEAT bytes: position in ``data`` and 64-bit hash.

    A string's anchor is its window with the smallest hash, the first of equals.
    """
    n = len(data) - ANCHOR + 1
    if len(data) < REPEAT:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(n)
    hashes = mix(span_hash(running_hash(data), at, at + ANCHOR))
    bits = np.uint64(int(n).bit_length())
    low = (hashes >> bits << bits) | at.astype(np.uint64)
    size = 1
    while 2 * size <= STARTS:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:len(low) - (STARTS - size)], low[STARTS - size:])
    ends = np.repeat(offsets[1:], np.diff(offsets))[:len(low)]
    low = low[np.arange(len(low)) + REPEAT <= ends]
    chosen = np.zeros(n, bool)
    chosen[(low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)] = True
    found = np.flatnonzero(chosen)
    return found, hashes[found]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_blocks(batch["text"]):
            at, hashes = anchor_positions(data, offsets)
            edges = np.searchsorted(at, offsets).astype(np.int32)
            owner = np.searchsorted(offsets, at, "right") - 1
            lists = [pa.ListArray.from_arrays(edges, v) for v in (hashes.view(np.int64), (at - offsets[owner]).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, end - row), *lists], ["doc_id", "anchors", "places"])


def _reads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The surroundings of each repeated anchor, padded where the text ends."""
    for batch in batches:
        for row, end, data, offsets in text_blocks(batch["text"]):
            found = batch["found"].slice(row, end - row)
            owner = np.repeat(np.arange(end - row), pa.compute.list_value_length(found).to_numpy())
            flat = found.flatten()
            place, anchor, groups = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            at = place + offsets[owner]
            for first in range(0, len(at), 8192):
                part = slice(first, first + 8192)
                cells = at[part, None] - (STARTS - 1) + np.arange(WIDTH)
                outside = (cells < offsets[owner[part], None]) | (cells >= offsets[owner[part] + 1, None])
                text = data[np.clip(cells, 0, len(data) - 1)]
                text[outside] = NOTHING
                values = pa.Array.from_buffers(pa.binary(), len(text), [
                    None, pa.py_buffer(np.arange(len(text) + 1, dtype=np.int32) * WIDTH), pa.py_buffer(text)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[part]), pa.array(groups[part]), batch["doc_id"].slice(row, end - row).take(pa.array(owner[part])),
                     pa.array(place[part].astype(np.int64)), values], ["anchor", "groups", "doc_id", "place", "read"])


def later_occurrences(reads: np.ndarray) -> np.ndarray:
    """Which strings of REPEAT bytes occur in an earlier row at the same column; one column a start.

    Each round inserts one symbol of every row in front of its suffix. Rows with equal symbols keep their order,
    and two new neighbours share one symbol more than all that lay between them shared before.
    """
    n = len(reads)
    columns = np.ascontiguousarray(reads.T)
    later = np.zeros((STARTS, n), bool)
    order, common = np.arange(n), np.zeros(n, np.int16)
    for column in range(WIDTH - 1, -1, -1):
        symbols = columns[column][order]
        moved = np.argsort(symbols, kind="stable")
        ends = np.cumsum(np.bincount(symbols))
        shared = np.zeros(n, np.int16)
        for first, last in zip(np.concatenate([[0], ends[:-1]]), ends):
            if last - first > 1:
                span = moved[first:last]
                shared[first + 1:last] = 1 + np.minimum.reduceat(common[:span[-1] + 1], span[:-1] + 1)
        order, common = order[moved], shared if column < WIDTH - 1 else np.minimum(shared, 1)
        if column < STARTS:
            new = np.flatnonzero(common < REPEAT)
            firsts = np.minimum.reduceat(order, new)
            later[column, order] = order != np.repeat(firsts, np.diff(np.append(new, n)))
            later[column] &= (columns[column] != NOTHING) & (columns[column + REPEAT - 1] != NOTHING)
    return later.T


def _compare(again: bool):
    """Sort whole anchor groups, about READS_AT_ONCE rows at a time; returns removed spans, and rows to compare again."""
    def spans(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by([("doc_id", "ascending"), ("place", "ascending")]).combine_chunks()
        reads = np.frombuffer(b"".join(rows["read"].to_pylist()), np.uint8).reshape(-1, WIDTH)
        later = later_occurrences(reads)
        edge = np.diff(np.pad(later, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, first = np.nonzero(edge == 1)
        last = np.nonzero(edge == -1)[1] - 1
        doc_id, place = rows["doc_id"].to_numpy(), rows["place"].to_numpy()
        start = place[row] - (STARTS - 1) + first
        removed = pa.table({"doc_id": doc_id[row], "start": start, "end": start + last - first + REPEAT})
        if not again:
            return removed
        whole = (reads[:, :STARTS] != NOTHING) & (reads[:, REPEAT - 1:] != NOTHING)
        open_rows = np.flatnonzero((whole & ~later).any(axis=1) & (rows["groups"].to_numpy() > 1))
        return pa.concat_tables([removed, rows.take(pa.array(open_rows)).drop_columns(["group"])], promote_options="default")

    names = ["doc_id", "start", "end"] + ["anchor", "groups", "place", "read"] * again

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) < READS_AT_ONCE:
                continue
            rows = pa.Table.from_batches(waiting)
            keys = rows["anchor"].to_numpy()
            whole = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
            if whole:
                yield from spans(rows.slice(0, whole)).select(names).combine_chunks().to_batches()
                waiting = rows.slice(whole).combine_chunks().to_batches()
        if waiting:
            yield from spans(pa.Table.from_batches(waiting)).select(names).combine_chunks().to_batches()

    return compare


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, copy, spans in zip(*(batch[c] for c in ("doc_id", "text", "is_copy", "spans"))):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            change = np.zeros(len(data) + 1, np.int32)
            if copy.as_py() and len(data) >= REPEAT:
                change[0] = 1
            elif spans.is_valid:
                np.add.at(change, spans.values.field("start").to_numpy(), 1)
                np.add.at(change, spans.values.field("end").to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
            rows.append((doc_id.as_py(), len(data), [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)], data[~gone].tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()))],
            ["doc_id", "n_bytes", "removed", "kept"]) if rows else batch.slice(0, 0)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a string of 100 bytes that also starts earlier.

    Takes doc_id (unique, not null) and text. Earlier means in a document of smaller doc_id, or further ahead in
    the same one. Strings are judged on the texts as given, and never cross documents. Returns doc_id, n_bytes,
    removed (maximal spans of bytes) and kept (the other bytes, which may cut a character).
    Null, empty and shorter texts stay as they are.

    Equal texts are found by digest first; the later ones go whole and are not compared.
    """
    docs = docs.select("doc_id", "text")
    digests = docs.select("doc_id", F.sha2("text", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = cut_lineage(digests.join(firsts, "digest").where("doc_id <> first_id").select("doc_id"), "copies")
    anchored = docs.mapInArrow(_anchors, "doc_id long, anchors array<long>, places array<int>")
    anchored = anchored.join(copies, "doc_id", "left_anti")
    anchors = cut_lineage(anchored.select("doc_id", F.explode(F.arrays_zip("anchors", "places")).alias("a")).select(
        F.col("a.anchors").alias("anchor"), "doc_id", F.col("a.places").alias("place")), "anchors")
    repeated = anchors.groupBy("anchor").count().where("count > 1").select(
        "anchor", F.ceil(F.col("count") / GROUP_READS).cast("int").alias("groups"))
    found = anchors.join(repeated, "anchor").groupBy("doc_id").agg(
        F.collect_list(F.struct("place", "anchor", "groups")).alias("found"))
    reads = docs.join(found, "doc_id").mapInArrow(_reads, "anchor long, groups int, doc_id long, place long, read binary")
    grouped = reads.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.col("groups")).cast("int"))
    # The key of a task's groups takes in the group number, so a very common anchor is spread over tasks.
    keyed = grouped.repartition("anchor", "group").sortWithinPartitions("anchor", "group")
    first = cut_lineage(keyed.mapInArrow(
        _compare(True), "doc_id long, start long, end long, anchor long, groups int, place long, read binary"), "spans")
    open_reads = first.where("read is not null").repartition("anchor").sortWithinPartitions("anchor")
    spans = first.where("read is null").select("doc_id", "start", "end").unionByName(
        open_reads.mapInArrow(_compare(False), "doc_id long, start long, end long"))
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    marks = spans.withColumn("is_copy", F.lit(False)).unionByName(
        copies.select("doc_id", F.lit(None).cast("array<struct<start:bigint,end:bigint>>").alias("spans"), F.lit(True).alias("is_copy")))
    return docs.join(marks, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, removed array<struct<start:bigint,end:bigint>>, kept binary")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What the removal of repeated text takes from each document, with a digest of the rest."""
    lengths = F.aggregate("removed", F.lit(0).cast("long"), lambda s, r: s + r["end"] - r["start"])
    return remove_repeats(load(spark, root, "documents")).select(
        "doc_id", "n_bytes", lengths.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
