"""Packing, mixing, quality, secrets and the pipeline."""

import math
import os
import re
from zlib import crc32

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from sylva.llm.mixing import hypergeometric, mix_sources, mixed_documents, shard_quotas, source_targets
from sylva.llm.packing import pack, plan_sequences
from sylva.llm.quality_votes import document_quality, keep_good_documents, score_quality
from sylva.llm.secret_scan import find_candidates, find_secrets, redact_secrets, remove_false_positives, vocabulary_file
from sylva.sources.tables import load

SCHEMA = "doc_id long, text string, source string, length string, size string"
ODD = [(1, None, None, "clash", "clash"), (2, "", "a", "clash", "clash"), (3, "word " * 5000, "a", "clash", "clash"),
       (4, "same text", "b", "clash", "clash"), (5, "same text", "b", "clash", "clash"), (6, "<|endoftext|> \x00 é", "", "clash", "clash")]


def test_packed_ids_are_those_of_the_tokenizer(spark):
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack(spark.createDataFrame(ODD, SCHEMA), vocabulary_file()).collect()
    for doc_id, text, *_ in ODD:
        own = sorted((p.start, p.ids) for p in pieces if p.doc_id == doc_id)
        ids = np.frombuffer(b"".join(ids for _, ids in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 2048


def test_plan_uses_every_piece_with_little_padding():
    draw = np.random.default_rng(3)
    histogram = np.bincount(np.clip(draw.lognormal(5.5, 1, 50_000), 1, 2048).astype(int), minlength=2049)
    plan = plan_sequences(histogram)
    used = np.zeros(2049, int)
    for repeats, lengths in plan:
        assert sum(lengths) <= 2048
        np.add.at(used, list(lengths), repeats)
    assert (used == histogram).all()
    tokens = (histogram * np.arange(2049)).sum()
    assert tokens / (2048 * sum(repeats for repeats, _ in plan)) > 0.99


def test_targets_follow_the_weights_up_to_full_sources(spark):
    sizes = {"a": 1000, "b": 5000, "c": 100, "d": 0, None: 400}
    found = {r.source: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weights = dict(zip(["a", "b", "c", "d", None], (3, 1, 2, 3, 1)))
    full = {}
    while True:
        rest = [s for s in sizes if s not in full]
        level = (1.5 * sum(sizes.values()) - sum(full.values())) / sum(weights[s] for s in rest)
        over = {s: 2 * sizes[s] for s in rest if level * weights[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    assert found == pytest.approx(full | {s: level * weights[s] for s in rest})


def test_hypergeometric_counts_follow_their_law(spark):
    """Small counts against exact chances, large ones by mean and deviation, and the cases with one outcome."""
    cases = [(10, 4, 5), (7, 7, 3), (9, 0, 4), (6, 2, 6), (1, 1, 0), (50, 3, 25), (80_000, 30_000, 40_000)]
    rows = spark.createDataFrame([(i, *c) for i, c in enumerate(cases)], "case long, total long, marked long, drawn long")
    draws = rows.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(399)))).withColumn("u", (F.col("i") + 0.5) / 400)
    found = draws.withColumn("n", hypergeometric(*map(F.col, ("u", "total", "marked", "drawn")))).toPandas()
    for i, (total, marked, drawn) in enumerate(cases):
        n = found[found.case == i].sort_values("i").n
        assert n.is_monotonic_increasing and n.min() >= max(0, drawn + marked - total) and n.max() <= min(marked, drawn)
        if total <= 50:
            chances = [math.comb(marked, k) * math.comb(total - marked, drawn - k) / math.comb(total, drawn) for k in range(min(marked, drawn) + 1)]
            assert all(abs((n == k).mean() - p) <= 1 / 400 + 1e-9 for k, p in enumerate(chances))
        else:
            share = marked / total
            deviation = math.sqrt(drawn * share * (1 - share) * (total - drawn) / (total - 1))
            assert abs(n.mean() - drawn * share) < 0.01 * deviation and abs(n.std() / deviation - 1) < 0.02


def test_shards_get_disjoint_runs_of_equal_size(spark):
    sizes = {5: 4000, -7: 1, 9: 0, 12: 777}
    found = shard_quotas(spark.createDataFrame(list(sizes.items()), "source_no long, blocks long"), 11).toPandas()
    per_shard = found.groupby("shard").quota.sum()
    assert len(per_shard) == 11 and per_shard.max() - per_shard.min() <= 4 and per_shard.sum() == sum(sizes.values())
    for source, own in found.sort_values("shard").groupby("source_no"):
        assert own["first"].tolist() == [0, *own.quota.cumsum()[:-1]] and own.quota.sum() == sizes[source]


def test_mix_meets_its_targets_and_repeats_itself(spark, sf0001):
    docs = load(spark, sf0001, "documents")
    mix = mix_sources(docs, block_words=2000, shard_words=20_000).toPandas()
    by_source = mix.groupby("source", dropna=False)
    assert (by_source.words.sum() == np.floor(by_source.target.first())).all()
    assert (mix.groupby("doc_id").words.sum() <= 2 * mix.groupby("doc_id")["size"].first()).all()
    again = mix_sources(docs.repartition(5), block_words=2000, shard_words=20_000).toPandas()
    order = ["doc_id", "copy"]
    assert mix.sort_values(order).reset_index(drop=True).equals(again.sort_values(order).reset_index(drop=True))
    odd = mix_sources(spark.createDataFrame(ODD, SCHEMA)).collect()
    assert {r.doc_id for r in odd} == {1, 2, 3, 4, 5, 6}
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    mixed = mixed_documents(spark.createDataFrame(ODD, SCHEMA))
    assert mixed.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert {tuple(r) for r in mixed.collect()} <= set(ODD)


def test_quality_on_documents_kept_for_testing(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    scores = document_quality(spark, root).join(load(spark, root, "labels").select("doc_id", "quality"), "doc_id").toPandas()
    assert (scores.held_out == [crc32(str(i).encode()) % 4 == 2 for i in scores.doc_id]).all()
    tested = scores[scores.held_out]
    assert (tested.predicted == tested.quality).mean() > 0.95


def test_quality_without_labels_or_text(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    none = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, label int")
    assert {r.doc_id: r.score for r in score_quality(docs, none).collect()} == {1: 0, 2: 0, 3: 0.5, 4: 0.5, 5: 0.5, 6: 0.5}


def test_all_documents_stay_without_labels(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    for labels in ([], [(99, 1)], [(4, None)]):
        kept = keep_good_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 5, 6]


def test_secrets_are_found_and_replaced(spark):
    # Invented credentials, card numbers and prose, made up for this test.
    digits = [hex(crc32(str(i).encode()) * 0x123456789ABCDEF01234567)[2:].rjust(40, "7")[:40] for i in range(40)]
    rows = [(i, f'some words token = "{d}" and more', None) for i, d in enumerate(digits)]
    rows += [(100 + i, f"paid with {4000_0000_0000_0000 + i * 7919} on monday", None) for i in range(40)]
    rows += [(200, None, None), (201, "", None), (202, "plain", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, value string")
    assert {(r.doc_id, r.value) for r in find_secrets(docs, vocabulary_file()).collect()} == set(enumerate(digits))
    clean = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert clean == {i: text if i >= 40 else 'some words token = "<secret>" and more' for i, text, _ in rows}


def test_secrets_assigned_without_quotes_or_spaces(spark):
    # Invented credentials and card numbers, made up for this test.
    keys = [hex(crc32(str(i).encode()) * 0x123456789ABCDEF01234567)[2:].rjust(40, "7")[:40] for i in range(60)]
    forms = ["run API_KEY={} now", "see https://example.org/a?token={}&page=2 there", "SECRET={}== end"]
    rows = [(i, forms[i % 3].format(k)) for i, k in enumerate(keys)]
    rows += [(100 + i, f"paid with {4000_0000_0000_0000 + i * 7919} on monday") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.value) for r in find_secrets(docs, vocabulary_file()).collect()}
    assert found == {(i, k + "==" * (i % 3 == 2)) for i, k in enumerate(keys)}


def test_rare_secrets_are_learned_among_many_other_findings(spark):
    # Invented credentials and card numbers, made up for this test; one number has very many copies.
    keys = [hex(crc32(str(i).encode()) * 0x123456789ABCDEF01234567)[2:].rjust(40, "7")[:40] for i in range(10)]
    rows = [(i, f'token = "{k}"') for i, k in enumerate(keys)]
    rows += [(100 + i, f"paid with {4000_0000_0000_0000 + max(0, i - 1000) * 7919} on monday") for i in range(2000)]
    findings = find_candidates(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary_file())
    labelled = findings.selectExpr("features", "cast(doc_id < 100 as int) as label")
    assert {r.value for r in remove_false_positives(findings, labelled, rows=20).collect()} == set(keys)


def test_secrets_of_known_form_are_found_without_a_name(spark):
    # Invented credentials, made up for this test.
    keys = [hex(crc32(str(i).encode()) * 0x123456789ABCDEF01234567)[2:].rjust(40, "7")[:40] for i in range(80)]
    lines = "\n".join(("MII" + k + k)[:64] for k in keys[:5]) + "\nQx9=\n"
    secrets = [f"ghp_{keys[0][:36]}", "AKIA" + keys[1][:16].upper(), keys[2], f"eyJ{keys[3]}.eyJ{keys[4]}.{keys[5]}", lines, keys[6]]
    texts = ["we use {} here", "the key {} is old", "curl -H 'Authorization: Bearer {}' x", "sent {} back",
             "-----BEGIN RSA PRIVATE KEY-----\n{}-----END RSA PRIVATE KEY-----", "the new key is {} for all"]
    rows = [(i, t.format(v)) for i, (t, v) in enumerate(zip(texts, secrets))]
    rows += [(100 + i, f'token = "{k}"') for i, k in enumerate(keys[10:])]
    rows += [(200 + i, f"paid with {4000_0000_0000_0000 + i * 7919} on monday") for i in range(80)]
    rows += [(300, "see /usr/share/documents/version2/readme for more")]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary_file()).collect()
    assert {r.doc_id: r.value for r in found if r.doc_id < 100} == dict(enumerate(secrets))
    assert {r.doc_id for r in found if r.doc_id >= 100} == set(range(100, 170))


def test_whole_assigned_values_are_secrets(spark):
    # Invented passwords and prose, made up for this test.
    cases = [("password: Tr4cksuit", "Tr4cksuit"), ('say é, pwd = "correct horse battery" ok', "correct horse battery"),
             ("passphrase: correct horse battery staple. Then go on.", "correct horse battery staple"),
             ("DB_PASSWORD=ab!cd&ef#9 next", "ab!cd&ef#9"), ("u?secret=x!7&page=2", "x!7"), ('{"api_key": "k!1"}', "k!1"),
             ("author: Smith2 wrote", None), ("max_tokens: 512, token: the smallest part", None), ("token = read_token()", None)]
    rows = [(i, f"{text}") for i, (text, _) in enumerate(cases)] + [(50, "paid with 4000000000000000 on monday")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.value for r in find_secrets(docs, vocabulary_file()).collect()}
    assert found == {i: v for i, (_, v) in enumerate(cases) if v}
    clean = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert clean == {i: text.replace(found[i], "<secret>") if i in found else text for i, text in rows}


def test_pipeline_ends_in_packed_sequences(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001).toPandas()
    assert packed.groupby("sequence_id").length.sum().max() <= 2048
    texts = b"".join(packed.ids.map(bytes))
    assert len(texts) == 4 * packed.length.sum()
    secret = re.compile(r'token = "[0-9a-f]{40}"')
    stage = corpus_pipeline.secrets(spark, load(spark, sf0001, "documents"), sf0001)
    assert not any(secret.search(r.text or "") for r in stage.select("text").collect())
