"""Vectorised hashing of words and byte windows inside Arrow batches.

A batch's texts lie end to end in one byte buffer. Running sums of per-byte random values
times powers of an odd multiplier give the hash of any span in constant time, modulo 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
BLOCK_BYTES = 2 << 20

_byte_values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {MULTIPLIER: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}

# Lower case for A-Z only, and the bytes that part words: space and \t \n \v \f \r.
LOWER_AZ = np.arange(256, dtype=np.uint8)
LOWER_AZ[65:91] += 32
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    if len(_powers[base]) < n:
        values = np.full(n, base, np.uint64)
        values[0] = 1
        _powers[base] = np.cumprod(values, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of rows of at most ``max_bytes`` (or one longer row).

    Yields first row, row after the last, the run's UTF-8 bytes, and the offsets of its
    texts in them. A null counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def running_hash(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hash`` reads the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values[data] * powers(MULTIPLIER, len(data) or 1)[:len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of all words; a word never crosses texts."""
    inside = ~IS_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word shingles of every text, sorted by text number and hash.

    A text of fewer words is one shingle, its whole word sequence; a text without words has none.
    """
    data = LOWER_AZ[data]
    starts, ends, text = word_spans(data, offsets)
    word_hash = mix(span_hash(running_hash(data), starts, ends) + (ends - starts).astype(np.uint64))
    counts = np.bincount(text, minlength=len(offsets) - 1)
    before = np.cumsum(counts) - counts
    left = (before + counts)[text] - np.arange(len(text))  # words from here to the end of the text
    hashes = np.zeros(len(text), np.uint64)
    for k in range(words):
        ahead = np.zeros(len(text), np.uint64)
        ahead[:len(text) - k] = word_hash[k:]
        ahead[left <= k] = 0
        hashes = mix(hashes * np.uint64(MULTIPLIER) + ahead + np.uint64(k + 1))
    keep = (left >= words) | ((counts[text] < words) & (left == counts[text]))
    hashes, text = hashes[keep], text[keep]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], text[new]
