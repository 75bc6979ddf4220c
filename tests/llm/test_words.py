"""Periodic runs of words and spelling variants against brute force."""

import random
import re
from collections import Counter

import pytest

from sylva.llm.spelling import near_words, spelling_variants, word_counts
from sylva.llm.word_runs import find_runs, run_report
from sylva.session import cut_lineage


def looping_texts():
    """Invented texts of few different words, which loop for a while, with odd ones among them."""
    draw = random.Random(3)
    texts = [None, "", " \t\r\n ", "one", "a " * 23, "a " * 24, "a\x0bb\tc " * 9, "É é " * 30, "x y " * 2000 + "z " * 2000, "ab " * 3000 + "c"]
    for _ in range(300):
        words = draw.choices("abcdefgh"[:draw.randint(1, 8)], k=draw.randint(1, 150))
        start, period = draw.randrange(len(words)), draw.randint(1, 40)
        words = [w if i < start else words[start + (i - start) % min(period, len(words) - start)] for i, w in enumerate(words)]
        if draw.random() < 0.3:
            words[draw.randrange(len(words))] = "odd"
        texts.append(" ".join(words))
    return [(i, text, "clash", 0) for i, text in enumerate(texts + texts[4:9])]


def all_runs(words):
    """Every maximal run of 24 or more words and at least three periods, by trying all periods."""
    runs = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i - start + period
                if length >= max(24, 3 * period):
                    runs.setdefault((start, length), period)  # the smallest period comes first
                start = None
    return sorted((start, length, period) for (start, length), period in runs.items())


def test_runs_match_all_periods(spark):
    rows = looping_texts()
    found = {r.doc_id: r for r in find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if len(words) > 3500:
            continue
        runs = all_runs(words)
        assert [tuple(r) for r in found[doc_id].runs] == runs
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found[doc_id].collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
        assert found[doc_id].n_words == len(words)


def test_run_report_names_the_run_with_most_periods(spark):
    text = "a b c " * 10 + "x " + "d e " * 20 + "y " + "f g " * 20
    rows = run_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert rows[0][1:6] == (3, 31, 40, 2, 20000)
    assert rows[1][1:6] == (0, None, None, None, None)


def test_runs_of_an_empty_table(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    """Invented words with many near ones, doubled letters and letters outside ASCII, and their counts."""
    draw = random.Random(11)
    words = {"".join(draw.choices("abé", k=draw.randint(6, 8))) for _ in range(600)}
    words |= {"mississippi", "missisippi", "misisippi", "misisipi", "alonehere"}
    return {w: draw.choice([5, 6, 24, 25, 125, 700, 4000]) for w in words} | {"mississippi": 625, "missisippi": 125, "misisippi": 25, "misisipi": 5}


def edits(word, letters):
    parts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in parts if b} | {a + c + b[1:] for a, b in parts if b for c in letters} | {a + c + b for a, b in parts for c in letters}) - {word}


def test_variants_match_all_edits(spark, vocabulary):
    letters = set("".join(vocabulary))
    near = {w: [x for x in edits(w, letters) if x in vocabulary] for w in vocabulary}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-vocabulary[x], x), default=None)
        forms[word] = best if best and vocabulary[best] >= 5 * vocabulary[word] else None
    roots = {}
    for word in vocabulary:
        root = word
        while forms[root]:
            root = forms[root]
        roots[word] = root
    rows = [(w, n, "clash", "clash") for w, n in vocabulary.items()] + [(None, 9, "", ""), ("", 9, "", "")]
    found = {r.word: r for r in spelling_variants(spark.createDataFrame(rows, "word string, n long, near string, form string")).collect()}
    assert {w: (r.form, r.root, r.n, r.n_near, r.form_n) for w, r in found.items()} == {
        w: (forms[w], roots[w], n, len(near[w]), vocabulary.get(forms[w])) for w, n in vocabulary.items()}
    assert found["misisipi"].root == "mississippi"


def test_filters_too_large_for_one_broadcast_give_the_same_pairs(spark, vocabulary, monkeypatch):
    words = cut_lineage(spark.createDataFrame(list(vocabulary.items()), "word string, n long"))
    whole = sorted(near_words(words).collect())
    monkeypatch.setattr("sylva.llm.spelling.BROADCAST_BYTES", 4096 * 32)
    assert sorted(near_words(words).collect()) == whole and whole


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straße straße STRAßE", "übermut Übermut", "garden,garden;GARDEN garden1garden", "short " * 50, None, "", "x" * 100_000 + " strasse"]
    rows = [(i, t, 1) for i, t in enumerate(texts * 2)]
    expected = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for _, t, _ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    found = {r.word: r.n for r in word_counts(spark.createDataFrame(rows, "doc_id long, text string, n int")).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 6 and n >= 5}


def test_variants_of_an_empty_table(spark):
    assert spelling_variants(word_counts(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
