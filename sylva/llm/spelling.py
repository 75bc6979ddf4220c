"""Groups spelling variants: words one letter apart, with the far more frequent one as the right form."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sylva.llm.text_hash import mix
from sylva.session import cut_lineage

MIN_LETTERS = 6
WORDS = re.compile(f"[a-zÀ-ÿ]{{{MIN_LETTERS},}}")
MIN_COUNT = 5
# A word is the form of another if it is at least this many times as frequent.
TIMES_AS_FREQUENT = 5

# Blocks of a filter have eight lanes of 32 bits; a word sets one bit in each lane of one block.
LANES = np.array([0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D, 0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31], np.uint64)
WORDS_PER_BLOCK = 16
SEGMENT_BLOCKS = 4096
# Filter bytes that are broadcast at once; larger vocabularies are probed in several passes.
BROADCAST_BYTES = 64 << 20
EDITS_AT_ONCE = 2_000_000
WORDS_PER_TASK = 10_000
DISTINCT_AT_ONCE = 500_000


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch["text"]:
            if text.is_valid:
                counts.update(WORDS.findall(text.as_py().encode().lower().decode()))
            if len(counts) > DISTINCT_AT_ONCE:
                yield rows()
                counts.clear()
    yield rows()


def word_counts(docs: DataFrame) -> DataFrame:
    """Words of the whole texts with their number of occurrences, n.

    A word is an unbroken run of letters (A-Z, a-z and U+00C0 to U+00FF), of which only A-Z are lower-cased.
    Words of fewer than ``MIN_LETTERS`` letters or ``MIN_COUNT`` occurrences are left out. Every row of
    ``docs`` counts, repeated ones too; null and empty texts have no words.
    """
    return docs.select("text").mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _letter_hash(letters: np.ndarray, places: np.ndarray) -> np.ndarray:
    return mix(letters.astype(np.uint64) + (places.astype(np.uint64) + np.uint64(1) << np.uint64(32)))


def _by_length(words: pa.Array) -> Iterator[tuple[int, list[str], np.ndarray]]:
    """The words of each length, also as a matrix of code points."""
    words = words.to_pylist()
    sizes = np.array([len(w) for w in words], np.int64)
    for size in np.unique(sizes[sizes > 0]):
        same = [words[i] for i in np.flatnonzero(sizes == size)]
        yield int(size), same, np.frombuffer("".join(same).encode("utf-32-le"), np.uint32).reshape(-1, size)


def _block(hashes: np.ndarray, n_blocks: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32)).astype(np.int64)


def _bit(hashes: np.ndarray, lane: int) -> np.ndarray:
    """The bit that a word sets in one lane of its block."""
    return np.uint32(1) << ((hashes & np.uint64(0xFFFFFFFF)) * LANES[lane] >> np.uint64(27) & np.uint64(31)).astype(np.uint32)


def _filters(words: DataFrame, n_blocks: dict[int, int]) -> DataFrame:
    """Blocked Bloom filters of all words, one for each word length, in segments: size, segment, bits."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, _, letters in _by_length(batch["word"]):
                hashes = mix(_letter_hash(letters, np.arange(size)).sum(axis=1, dtype=np.uint64))
                segment = _block(hashes, n_blocks[size]) // SEGMENT_BLOCKS
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), size)), pa.array(segment), pa.array(hashes.view(np.int64))],
                                                 ["size", "segment", "hash"])

    def fill(group: pa.Table) -> pa.Table:
        hashes = group["hash"].to_numpy().view(np.uint64)
        size, segment = group["size"][0].as_py(), group["segment"][0].as_py()
        first = segment * SEGMENT_BLOCKS
        bits = np.zeros((min(SEGMENT_BLOCKS, n_blocks[size] - first), len(LANES)), np.uint32)
        for lane in range(len(LANES)):
            np.bitwise_or.at(bits[:, lane], _block(hashes, n_blocks[size]) - first, _bit(hashes, lane))
        return pa.table({"size": pa.array([size]), "segment": pa.array([segment]), "bits": [bits.tobytes()]})

    return words.mapInArrow(place, "size long, segment long, hash long").groupBy("size", "segment").applyInArrow(
        fill, "size long, segment long, bits binary")


def _edits(letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Every word that lacks one letter, and every one with a letter replaced by a later one.

    Yields the edits' length, word number, place, new letter (0: deleted) and hash. The other edits are these, seen from the other word.
    """
    n, size = letters.shape
    places = np.arange(size)
    own = _letter_hash(letters, places)
    total = own.sum(axis=1, dtype=np.uint64)
    if size > 1:
        moved = np.zeros_like(own)
        moved[:, :-1] = _letter_hash(letters[:, 1:], places[:-1])
        after = moved[:, ::-1].cumsum(axis=1, dtype=np.uint64)[:, ::-1]
        before = own.cumsum(axis=1, dtype=np.uint64) - own
        new = np.ones(letters.shape, bool)
        new[:, 1:] = letters[:, 1:] != letters[:, :-1]  # deleting either of two equal neighbours gives the same word
        word, place = np.nonzero(new)
        yield size - 1, word, place, np.zeros(len(word), np.uint32), mix((before + after)[word, place])
    for place in places:
        later = _letter_hash(alphabet, place)
        word, letter = np.nonzero(alphabet[None, :] > letters[:, place, None])
        yield size, word, np.full(len(word), place), alphabet[letter], mix(total[word] - own[word, place] + later[letter])


def _probe(alphabet: np.ndarray, n_blocks: dict[int, int], filters):
    """Pairs of a word and an edit of it that the filters may know."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = {key: np.frombuffer(data, np.uint32).reshape(-1, len(LANES)) for key, data in filters.value.items()}
        for batch in batches:
            for size, words, letters in _by_length(batch["word"]):
                step = max(1, EDITS_AT_ONCE // len(alphabet))
                for start in range(0, len(words), step):
                    found = [[], []]
                    for length, word, place, letter, hashes in _edits(letters[start:start + step], alphabet):
                        if length not in n_blocks:
                            continue
                        block = _block(hashes, n_blocks[length])
                        for segment in range(-(-n_blocks[length] // SEGMENT_BLOCKS)):
                            if (length, segment) not in bits:
                                continue
                            known, at = bits[length, segment], block - segment * SEGMENT_BLOCKS
                            left = np.flatnonzero((at >= 0) & (at < len(known)))
                            for lane in range(len(LANES)):
                                left = left[known[at[left], lane] & _bit(hashes[left], lane) != 0]
                            for i in left:
                                own = words[start + word[i]]
                                found[0].append(own)
                                found[1].append(own[:place[i]] + (chr(letter[i]) if letter[i] else "") + own[place[i] + 1:])
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in found], ["word", "near"])

    return probe


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by exactly one inserted, deleted or replaced letter.

    ``words`` is a written table with word (unique, not empty) and n, which is read several times. Returns each
    pair in both directions: word, near, n and near_n.

    Edits of each word are looked up in Bloom filters of the vocabulary, one for each word length, with
    two bytes a word. The filters are broadcast, at most ``BROADCAST_BYTES`` at once. Only edits that
    they may know are shuffled, to the join with the vocabulary that drops the false ones.
    """
    sizes = {r[0]: r[1] for r in words.groupBy(F.length("word")).count().collect()}
    if not sizes:
        return words.select("word", F.col("word").alias("near"), "n", F.col("n").alias("near_n"))
    n_blocks = {size: -(-n // WORDS_PER_BLOCK) for size, n in sizes.items()}
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).where("letter <> ''").distinct()
    alphabet = np.array(sorted(ord(r[0]) for r in letters.collect()), np.uint32)
    filters = cut_lineage(_filters(words, n_blocks), "filters")
    spread = words.repartition(-(-sum(sizes.values()) // WORDS_PER_TASK), "word")
    segments = sorted((size, segment) for size, n in n_blocks.items() for segment in range(-(-n // SEGMENT_BLOCKS)))
    at_once = BROADCAST_BYTES // (SEGMENT_BLOCKS * 4 * len(LANES))
    pairs = None
    for start in range(0, len(segments), at_once):
        (low, first), (high, last) = segments[start], segments[min(start + at_once, len(segments)) - 1]
        part = filters.where(F.struct("size", "segment").between(
            F.struct(F.lit(low).cast("long"), F.lit(first).cast("long")), F.struct(F.lit(high).cast("long"), F.lit(last).cast("long"))))
        held = words.sparkSession.sparkContext.broadcast({(r[0], r[1]): bytes(r[2]) for r in part.collect()})
        found = cut_lineage(spread.where(F.length("word").between(low, high + 1)).mapInArrow(
            _probe(alphabet, n_blocks, held), "word string, near string"), "edits")
        held.destroy()
        pairs = found if pairs is None else pairs.unionByName(found)
    known = pairs.join(words.toDF("near", "near_n"), "near").join(words, "word").select("word", "near", "n", "near_n")
    return known.unionByName(known.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("near_n").alias("n"), F.col("n").alias("near_n")))


def spelling_variants(words: DataFrame) -> DataFrame:
    """The usual form of each word, and the root that forms lead to.

    ``words`` has word (unique) and n. A word's form is its most frequent near word (ties: the smallest),
    if that is at least ``TIMES_AS_FREQUENT`` times as frequent; else null. Returns one row per word: word,
    form, root (the last of the chain of forms, or the word itself), n, n_near (number of near words) and
    form_n. Null and empty words are left out.
    """
    words = cut_lineage(words.select("word", "n").where("word <> ''"), "vocabulary")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    common = -F.col("best.n") >= TIMES_AS_FREQUENT * F.col("n")
    forms = cut_lineage(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.n")).alias("form_n")), "forms")
    # Each pass doubles the steps taken along the chains, whose counts grow at least five-fold a step.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return forms.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
