"""Near copies, components and repeated text against brute force."""

import hashlib
import random
import re

import pytest

import corpus_pipeline
from sylva.llm.components import connected_components
from sylva.llm.near_copies import keep_one_of_each_group, near_copy_groups
from sylva.llm.repeated_text import remove_repeats

SCHEMA = "doc_id long, text string, bands string, place string"


def made_up_documents():
    """Invented texts: close and distant copies, repeats, empty texts and nulls."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(400)]
    base = [" ".join(draw.choices(words, k=n)) for n in (3, 40, 120, 300, 700)]
    texts = [None, "", " \t\n", "one", "One", "one two", *base, *base]
    for text in base[1:]:
        for changes in (1, 2, 4, 9, 20):
            parts = text.split(" ")
            for _ in range(changes):
                parts[draw.randrange(len(parts))] = draw.choice(words)
            texts.append(" ".join(parts))
    texts += ["a" * 400, "q" + "a" * 250, "é" * 130, "x" * 99, "y" * 100, "y" * 100, "ab" * 150 + "é", base[3][:500] + base[4][100:900]]
    return [(i * 3, text, "clash", "clash") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


def shingles(text):
    lower = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    words = re.findall(rb"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def lowest_of_groups(sets, percent):
    lowest = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = sorted((lowest[a], lowest[b]), reverse=True)
                lowest = {i: new if c == old else c for i, c in lowest.items()}
    return lowest


def test_near_copies_match_all_pairs(spark, rows):
    sets = {i: shingles(text) for i, text, *_ in rows}
    lowest = lowest_of_groups(sets, 85)
    found = {r.doc_id: r for r in near_copy_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: r.component_id for i, r in found.items()} == lowest
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    kept = keep_one_of_each_group(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(lowest.values()))


def test_one_document_stays_of_those_that_share_four_fifths(spark, rows):
    # Invented words, made up for this test.
    words = [f"w{i}" for i in range(104)]
    # 100 and 90 shingles, of which 85 are shared: 81 % of all 105.
    close = [(1000, " ".join(words), "clash", "clash"), (1001, " ".join(words[:89] + ["x1", "x2", "x3", "x4", "x5"]), "clash", "clash")]
    sets = {i: shingles(text) for i, text, *_ in rows + close}
    assert 80 * 105 <= 100 * len(sets[1000] & sets[1001]) < 85 * len(sets[1000] | sets[1001])
    kept = corpus_pipeline.near_copies(spark, spark.createDataFrame(rows + close, SCHEMA), "")
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(lowest_of_groups(sets, 80).values()))


def test_repeats_match_a_scan_of_all_strings(spark, rows):
    seen, expected = set(), {}
    for doc_id, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for start in range(len(data) - 99):
            part = data[start:start + 100]
            if part in seen:
                gone[start:start + 100] = [True] * 100
            seen.add(part)
        expected[doc_id] = hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest(), sum(gone)
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (hashlib.sha256(r.kept).hexdigest(), sum(s.end - s.start for s in r.removed)) for r in found} == expected


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert near_copy_groups(nothing).count() == 0
    assert remove_repeats(nothing).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)] + [(7, 7), (200, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 260)]}
