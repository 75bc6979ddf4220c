"""Texts that once stopped a whole job: endless white space, endless lines, empty vectors, clashing names."""

import time


from sylva.llm.packing import _tokenizer, token_ids
from sylva.llm.secret_scan import _whole_secrets, redact_secrets, vocabulary_file
from sylva.llm.vector_search import nearest_vectors


def test_two_million_spaces_are_tokenised():
    ids = token_ids("one" + " " * 2_000_000 + "two", vocabulary_file())
    short = token_ids("one" + " " * 20 + "two", vocabulary_file())
    assert ids[0] == short[0] and ids[-1] == short[-1] and len(ids) > len(short)


def test_both_tokenisers_agree_on_long_white_space():
    for space in (" " * 100_000, "\n" * 100_001, "\t " * 60_000):
        text = f"A line.{space}It's 12 <|endoftext|> é"
        assert token_ids(text, vocabulary_file()) == _tokenizer(vocabulary_file()).encode(text, allowed_special="all")


def test_long_lines_take_time_in_proportion():
    # Made up for this test: names of credentials again and again on one line.
    for part in (b"passphrase: a ", b"eyJabcdefgh", b"token=x1", b"password: 'b "):
        text = part * (1_000_000 // len(part))
        began = time.process_time()
        _whole_secrets(text)
        assert time.process_time() - began < 30


def test_redaction_keeps_columns_of_any_name(spark):
    # An invented key.
    rows = [(1, "password = hunter2hunter2X9 end", "a", "b", 1.5), (2, None, "c", "d", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, places string, found string, `a.row` double")
    found = redact_secrets(docs).orderBy("doc_id").collect()
    assert found[0].__fields__ == docs.columns
    assert "hunter2" not in found[0].text and found[0][2:] == ("a", "b", 1.5) and found[1][1:] == (None, "c", "d", None)


def test_vectors_without_components_score_nothing(spark):
    rows = spark.createDataFrame([(0, []), (1, []), (2, [])], "vec_id long, vector array<double>")
    found = nearest_vectors(rows.where("vec_id = 0"), rows).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 0), (0, 2, 2, 0)]
