"""Periodic runs of words: stretches of a text that repeat the same words over and over."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sylva.llm.text_hash import MULTIPLIER, mix

# Words that are searched together; one longer text is searched alone.
WORDS_AT_ONCE = 250_000
# Word pairs compared at once while runs are extended.
PAIRS_AT_ONCE = 2_000_000

RUNS = "runs array<struct<start:long,length:long,period:long>>"


def _grown(words: np.ndarray, at: np.ndarray, period: np.ndarray, most: int, step: int) -> np.ndarray:
    """How many words from ``at`` on, in direction ``step``, equal the word one period towards the run."""
    grown = np.zeros(len(at), np.int64)
    ahead = np.arange(most)
    for part in np.array_split(np.arange(len(at)), 1 + len(at) * most // PAIRS_AT_ONCE):
        place = np.clip(at[part, None] + step * ahead, 0, len(words) - 1)
        differs = words[place] != words[np.clip(place - step * period[part, None], 0, len(words) - 1)]
        grown[part] = np.where(differs.any(axis=1), differs.argmax(axis=1), most)
    return grown


def periodic_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every maximal run of at least three periods.

    ``words`` are numbers that stand for words. The first and last one, and those between two texts,
    must occur only once; ``longest`` is the length of the longest text.

    Squares (two equal neighbours of ``period`` words) are caught with blocks of 1, 2, 4, ... words.
    A completed block of ``size`` words stays on watch while the next words arrive: each new place
    from ``size`` to under twice ``size`` words after the block's start is compared with it, which
    tells whether a period of that distance may have begun. A second comparison, one period on,
    completes the square. So each word is compared once for each block size. Squares of neighbouring
    blocks merge into a run, which then grows by less than a block at both ends. Squares inside a run
    of a smaller period only repeat that run and are left out.
    """
    n = len(words)
    found = [np.zeros((3, 0), np.int64)]
    reach = np.zeros(n, np.int64)  # the farthest end of the runs that start here or before
    window = mix(words.astype(np.uint64) + np.uint64(1))
    size = 1
    while 3 * size <= longest:
        blocks = window[:len(window) // size * size].reshape(-1, size)
        rest = window[blocks.size:]
        caught = np.flatnonzero(blocks[1:] == blocks[:-1, :1])
        if len(rest) and len(blocks):
            caught = np.concatenate([caught, blocks.size - size + np.flatnonzero(rest == blocks[-1, 0])])
        start = caught // size * size
        period = caught + size - start
        ends = caught + period
        inside = ends < len(window)
        start, period, caught, ends = start[inside], period[inside], caught[inside], ends[inside]
        square = (window[caught] == window[ends]) & (reach[start] < start + 2 * period)
        start, period = start[square], period[square]
        if len(start):
            order = np.lexsort((start, period))
            start, period = start[order], period[order]
            first = np.ones(len(start), bool)
            first[1:] = (period[1:] != period[:-1]) | (start[1:] != start[:-1] + size)
            last = np.append(first[1:], True)
            period, low, high = period[first], start[first], start[last] + 2 * period[last]
            low = low - _grown(words, low - 1, period, size, -1)
            high = high + _grown(words, high, period, size, 1)
            np.maximum.at(reach, low, high)
            reach = np.maximum.accumulate(reach)
            found.append(np.stack([low, high - low, period]))
        window = mix(window[:-size] * np.uint64(MULTIPLIER) + window[size:])
        size *= 2
    start, length, period = np.concatenate(found, axis=1)
    whole = length >= 3 * period
    start, length, period = start[whole], length[whole], period[whole]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _batches(texts: list[bytes | None]) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The words of consecutive texts, about ``WORDS_AT_ONCE`` at a time, with the first text's number."""
    first, held, n = 0, [], 0
    for number, text in enumerate(texts):
        held.append((text or b"").split())
        n += len(held[-1])
        if n >= WORDS_AT_ONCE:
            yield first, held
            first, held, n = number + 1, [], 0
    if held:
        yield first, held


def _search(min_length: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            for first, held in _batches(texts):
                sizes = np.array([len(words) for words in held])
                begins = 1 + np.cumsum(sizes + 1) - (sizes + 1)  # a number of its own stands between texts
                number = defaultdict(count(len(held) + 1).__next__)
                coded = np.zeros(begins[-1] + sizes[-1] + 1, np.int64)
                coded[begins + sizes] = np.arange(1, len(held) + 1)
                for begin, words in zip(begins, held):
                    coded[begin:begin + len(words)] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
                start, length, period = periodic_runs(coded, int(sizes.max()))
                long_enough = length >= min_length
                start, length, period = start[long_enough], length[long_enough], period[long_enough]
                owner = np.searchsorted(begins, start, "right") - 1
                change = np.zeros(len(coded) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                kept = np.cumsum(change) == 0
                for text in np.unique(owner):
                    begin = begins[text]
                    held[text] = [w for w, stays in zip(held[text], kept[begin:begin + sizes[text]]) if stays]
                runs = pa.StructArray.from_arrays(
                    [pa.array(start - begins[owner]), pa.array(length), pa.array(period)], ["start", "length", "period"])
                edges = np.searchsorted(owner, np.arange(len(held) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(first, len(held)), pa.array(sizes), pa.ListArray.from_arrays(edges, runs),
                    pa.array([b" ".join(words) for words in held], pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"])

    return search


def find_runs(docs: DataFrame, min_length: int = 24) -> DataFrame:
    """Find stretches of at least ``min_length`` words that repeat their first words three times or more.

    Takes doc_id and text; other columns are ignored. Words are parted by ASCII white space and compared
    as they are. Returns one row per row of ``docs``: doc_id, n_words, runs (start, length and smallest
    period in words, by start, then period; a run is never part of a longer one with its period) and
    collapsed (the words, joined by one space, without those that a run repeats after its first period).
    Null and empty texts have no words, no runs and an empty collapsed text. Repeated rows give repeated
    results.

    Each text is searched on its own, without a shuffle, in time that grows with its words times the
    logarithm of their number.
    """
    return docs.select("doc_id", "text").mapInArrow(_search(min_length), f"doc_id long, n_words long, {RUNS}, collapsed string")


def run_report(docs: DataFrame, min_length: int = 24) -> DataFrame:
    """Per document the number of runs, the run with the most periods, and digests of runs and collapsed text.

    Equal numbers of periods go to the smaller start, then to the smaller period.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return find_runs(docs, min_length).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
