"""Web archives, vector search, fingerprints and preference formatting."""

import base64
import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from sylva.llm.preference_chat import format_preferences
from sylva.llm.vector_search import best_matches, nearest_vectors, whole_numbers
from sylva.llm.warc_archive import page_record, parse_record, read_archives, write_archives
from sylva.llm.weighted_fingerprints import fingerprints, likeness
from sylva.session import run_folder


def test_archives_return_what_was_written(spark):
    pages = [(i, f"http://example.com/{i % 7}?q=a b\r\nx", f"<p>{'page ' * (i % 50)}{i}</p>" * 40) for i in range(300)]
    pages += [(300, None, None), (301, None, ""), (302, "http://example.com", pages[5][2]), (-4, "http://example.com", pages[5][2])]
    archives = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), run_folder(spark, "test_warc"))
    found = {int(re.search(r"-?\d+", r.record_id)[0]): r for r in read_archives(archives).collect()}
    assert found.keys() == {i for i, *_ in pages}
    for page_id, _, html in pages:
        payload, record = (html or "").encode(), found[page_id]
        first = min(i for i, _, h in pages if (h or "") == (html or ""))
        assert record.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (record.record_type, record.refers_to) == (("response", None) if first == page_id else ("revisit", f"<urn:page:{first}>"))
        assert record.payload == (payload if first == page_id else None)


def test_damaged_records_are_refused():
    digest = base64.b32encode(hashlib.sha1(b"abc").digest()).decode()
    record = page_record(1, "http://example.com", b"abc", digest, None)
    assert parse_record(record)[1] == b"abc"
    # Deliberately corrupted, to be refused.
    for damaged in (record[:-1], record.replace(b"abc", b"abd"), record.replace(b"WARC-Type", b"Type"), record[4:], b""):
        with pytest.raises(ValueError):
            parse_record(damaged)


def test_search_matches_all_products(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(400, 24))
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [(1000, None, "clash"), (1001, [1.0, None], "clash"), (1002, [float("nan")] * 24, "clash"), (1003, [float("inf")] * 24, "clash")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, block string").select(
        "vec_id", whole_numbers("embedding").alias("vector")).where("vector is not null")
    whole = np.floor(vectors * 256).astype(int)
    found = nearest_vectors(table.where("vec_id % 20 = 0"), table).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        expected += [(q, rank + 1, i, scores[i]) for rank, i in enumerate(order)]
    assert [tuple(r) for r in found] == expected


def test_pruned_search_keeps_ties_and_small_tables():
    draw = np.random.default_rng(2)
    vectors = draw.integers(-3, 4, (300, 40)).astype(float)
    vectors[:, 16:] *= 0.01 * (draw.random((300, 24)) < 0.1)
    vectors = np.round(vectors * 100)
    for n in (1, 3, 300):
        q, c, scores = best_matches(np.arange(20), vectors[:20], np.arange(n), vectors[:n].T.copy(), 5)
        for i in range(20):
            every = vectors[:n] @ vectors[i]
            order = [j for j in np.lexsort((np.arange(n), -every)) if j != i][:5]
            assert c[q == i].tolist() == order and scores[q == i].tolist() == every[order].tolist()


def test_fingerprints_estimate_weighted_similarity(spark):
    words = [f"w{i % 97}" for i in range(600)]
    texts = [(1, " ".join(words), " ".join(words[:400] + ["new"] * 150), "clash"), (2, None, "", "clash"), (3, "a", "b", "clash"), (4, "x y", "x  y", "clash")]
    table = fingerprints(spark.createDataFrame(texts, "doc_id long, a string, b string, term string"), ["doc_id"], ["a", "b"])
    near = {r.doc_id: r.near for r in table.select("doc_id", likeness(table.a, table.b).alias("near")).collect()}
    pairs = [Counter(zip(["", *t.split()], t.split())) for t in texts[0][1:3]]
    similarity = sum((pairs[0] & pairs[1]).values()) / sum((pairs[0] | pairs[1]).values())
    assert near[1] == pytest.approx(similarity, abs=0.27)  # three standard errors of 32 slots
    assert (near[2], near[3], near[4]) == (1, 0, 1)


def test_preferences_share_their_prompt(spark):
    # Invented chat turns, made up for this test.
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "More?"), (1, 3, "assistant", "Yes"), (2, 0, "user", None),
              (3, 0, None, "same"), (3, 0, None, "same"), (4, 0, "user", "only here")]
    rejected = [*chosen[:3], (1, 3, "assistant", "No"), (1, 4, "user", "Oh"), (2, 0, "user", ""), (3, 0, "user", "same"), (5, 0, "assistant", "only there")]
    schema = "conv_id long, turn long, role string, text string"
    found = {r.conv_id: r for r in format_preferences(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    one = found[1]
    assert one.prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\nMore?<|end|>\n"
    assert (one.chosen, one.rejected) == ("<|assistant|>\nYes<|end|>\n", "<|assistant|>\nNo<|end|>\n<|user|>\nOh<|end|>\n")
    learned = lambda text, spans: [text[s.start:s.start + s.length] for s in spans]
    assert learned(one.chosen, one.chosen_learned) == ["Yes<|end|>\n"]
    assert learned(one.rejected, one.rejected_learned) == ["No<|end|>\n"]
    assert (found[2].prompt_turns, found[3].prompt_turns, found[3].chosen) == (1, 1, "")
    assert found[4].prompt == found[4].rejected == "" and "only here" in found[4].chosen
    assert found[5].chosen == "" and "only there" in found[5].rejected
