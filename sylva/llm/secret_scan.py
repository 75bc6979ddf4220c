"""Secrets in document texts: candidate strings, and a random forest that removes false positives."""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from sylva.llm.text_hash import text_blocks
from sylva.session import cut_lineage
from sylva.sources.tables import load

SHORTEST = 16
CONTEXT_BYTES = 48
NEIGHBOUR_BINS = 24
VALUE_FEATURES = 7  # the first ones, which describe the value alone
TRAINING_FINDINGS = 20_000
SECRET_FROM = 0.5
REPLACEMENT = "<secret>"
# Words that name a credential, and how one is assigned to them.
NAME = r"(token|secret(?!ar)|passw(or)?d|passphrase|passcode|pwd|(api|access|private|account)[ _-]?key|credential|auth(?!or(?!i[sz])))"
CREDENTIAL = rf"(?i){NAME}\w*[\\\"'\]]*\s*[=:]{{1,3}}>?\s*((bearer|basic|token)\s+)?\\?[\"'`]?$"
PASSWORD = r"(?i)(passw(or)?d|passphrase|passcode|pwd)\w*\W*$"
PHRASE_BEFORE = r"(?i)passphrase\w*\W*$"
BEARER = r"(?i)\bbearer\s+$"
PRIVATE_KEY = r"PRIVATE KEY( BLOCK)?-----(\s|\\[nr])*$"
# How keys of well-known providers begin.
PROVIDER = (r"^((AKIA|ASIA)[0-9A-Z]{16}$|gh[opsur]_|github_pat_|glpat-|sk-\w{16}|sk-(ant|proj)-|[rs]k_(live|test)_|xox[abeprs]-|AIza|npm_|hf_"
            r"|SG\.|eyJ[\w-]+\.)")
# A name before an equals sign or colon, and the value behind it: in quotes, or up to white space or the next NAME=.
NAMED = re.compile(rf"(?i){NAME}\w*[\\\"'\]]*\s*$".encode())
PHRASE_NAMED = re.compile(rb"(?i)passphrase\w*[\\\"'\]]*\s*$")
ASSIGNED = re.compile(
    rb"[=:]{1,3}>?[ \t]*(?:(?i:bearer|basic|token)[ \t]+)?(?!-----BEGIN)"
    rb"(?:(?P<quote>\\?[\"'`])(?P<quoted>(?:(?!(?P=quote))(?:\\.|[^\n\\]))+)(?P=quote)|\\?[\"'`]?(?P<bare>(?:(?![;,&][\w.-]+=|</|<br)\S)+))")
VALUE_BEGINS = re.compile(rb"[=:]{1,3}>?[ \t]*(?:(?i:bearer|basic|token)[ \t]+)?\\?[\"'`]?")
PHRASE = re.compile(rb"[=:]{1,3}>?[ \t]*(?P<bare>[^\s\"'`.](?:[^\s.]|\.(?=\S)|[ \t]+(?=[^\s.]))*)")
# Secrets that are more than one run of key characters: private keys in PEM form, and tokens with dots.
WHOLE_FORMS = [
    re.compile(rb"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----(?:\s|\\[nr])*+"
               rb"((?:(?!-----)[\s\S])++(?=-----END)|[A-Za-z0-9+/=]{40,}+(?:(?:\s|\\[nr])++[A-Za-z0-9+/=]{40,}+)*+)"),
    # A run without a dot is passed over whole, so that long ones take no longer.
    re.compile(rb"(?=(eyJ[\w-]{8,}+\.[\w-]+(?:\.[\w-]+)*)?)eyJ[\w-]{8,}+(?:\.[\w-]+)*"),
    re.compile(rb"(SG\.[\w-]{16,}\.[\w-]{16,})"),
]

_in_secret = np.zeros(256, bool)
_in_secret[[*range(48, 58), *range(65, 91), *range(97, 123), *b"+/_-"]] = True
_is_digit = np.zeros(256, np.int64)
_is_digit[48:58] = 1


@cache
def _dictionary(rank_file: str) -> tuple[frozenset[str], np.ndarray]:
    """Ordinary words of a public vocabulary, and how often one letter follows another in them."""
    import base64

    with open(rank_file, "rb") as lines:
        tokens = (base64.b64decode(line.split()[0]) for line in lines)
        words = frozenset(t[1:].decode().lower() for t in tokens if re.fullmatch(rb" [A-Za-z]{4,}", t))
    pairs = Counter(a + b for w in words for a, b in zip(w, w[1:]))
    follows = np.ones((128, 128))
    for (a, b), n in pairs.items():
        follows[ord(a), ord(b)] += n
    return words, np.log(follows / follows.sum(axis=1, keepdims=True))


def describe(value: str, before: str, after: str, rank_file: str) -> list[float]:
    """What the forest sees of a candidate: length, character transitions, dictionary cover, path, neighbours."""
    words, follows = _dictionary(rank_file)
    low = value.lower()
    codes = np.frombuffer(value.encode("ascii", "replace").lower(), np.uint8)
    kinds = re.sub("[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))
    shares = np.bincount(codes) / len(codes)
    covered, at = 0, 0
    while at < len(low):
        size = next((n for n in range(min(14, len(low) - at), 3, -1) if low[at:at + n] in words), 0)
        covered += size
        at += size or 1
    neighbours = [0.0] * NEIGHBOUR_BINS
    for word in re.findall(r"[^\W\d_]+", before.lower())[-2:] + re.findall(r"[^\W\d_]+", after.lower())[:1]:
        neighbours[crc32(word.encode()) % NEIGHBOUR_BINS] = 1.0
    return [
        float(len(value)),
        float(follows[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / len(kinds),
        float(-(shares[shares > 0] * np.log2(shares[shares > 0])).sum()),
        kinds.count("0") / len(kinds),
        covered / len(low),
        float(value.count("/")),
        float(bool(re.search(r"[/\\.]$", before)) or bool(re.match(r"\.\w", after))),
        float(bool(re.search(r"[=:]\s*[\"']?$", before))),
        float(bool(re.search(r"[\"']$", before)) and bool(re.match("[\"']", after))),
        *neighbours,
    ]


def _whole_secrets(text: bytes) -> list[tuple[int, int]]:
    """Places of secrets that can be told as a whole, none over another."""
    found = [m.span(1) for form in WHOLE_FORMS for m in form.finditer(text)]
    # A private key or dotted token inside a value is taken by its own form.
    found = _apart(found)
    ends = [end for _, end in found]
    assigned, done = [], 0
    for sign in re.finditer(rb"[=:]", text):
        # What is assigned inside a value that was taken already begins in it and would be left out.
        if sign.start() < done and VALUE_BEGINS.match(text, sign.start()).end() < done:
            continue
        before = text[max(0, sign.start() - CONTEXT_BYTES):sign.start()]
        if not NAMED.search(before):
            continue
        value = PHRASE_NAMED.search(before) and PHRASE.match(text, sign.start()) or ASSIGNED.match(text, sign.start())
        if not value:
            continue
        kind = "bare" if value["bare"] else "quoted"
        own = value[kind]
        if kind == "bare":
            # Marks that end a sentence or close a bracket opened before the name are not part of it.
            own = own.rstrip(b".,;:\"'`\\" + (b"" if re.search(rb"[(\[{]", own) else b")]}"))
        if re.search(rb"[^\W_]|[\x80-\xff]", own):
            start, end = value.start(kind), value.start(kind) + len(own)
            near = bisect_right(ends, start)
            if near == len(found) or found[near][0] >= end:
                assigned.append((start, end))
                done = max(done, end)
    return _apart(found + assigned)


def _apart(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, without those that begin inside an earlier one."""
    kept: list[tuple[int, int]] = []
    for start, end in sorted(spans, key=lambda s: (s[0], -s[1])):
        if end > start and (not kept or start >= kept[-1][1]):
            kept.append((start, end))
    return kept


def find_candidates(docs: DataFrame, rank_file: str) -> DataFrame:
    """Strings that may be secrets, in the whole text of every document.

    These are private keys and tokens of known form, all that is assigned to a credential's name, and elsewhere runs of 16 or more key characters with a digit.
    An equals sign parts a name from its value; only as padding at the end does it belong to the run.

    Returns doc_id, start and length in bytes, value, before (the text just before it) and features.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_blocks(batch["text"]):
                inside = np.zeros(len(data) + 1, np.int8)
                inside[:-1] = _in_secret[data]
                whole = [(low + a, low + b) for low, high in zip(offsets[:-1], offsets[1:]) for a, b in _whole_secrets(data[low:high].tobytes())]
                for start, end in whole:
                    inside[start:end] = 0
                change = np.diff(inside, prepend=np.int8(0))
                # A run that goes on from one text into the next is cut at the border.
                edges = offsets[1:-1]
                edges = np.unique(edges[(edges > 0) & (edges < len(data))])
                edges = edges[(inside[edges - 1] == 1) & (inside[edges] == 1)]
                starts = np.sort(np.concatenate([np.flatnonzero(change == 1), edges]))
                ends = np.sort(np.concatenate([np.flatnonzero(change == -1), edges]))
                digits = np.concatenate([[0], np.cumsum(_is_digit[data])])
                keep = (ends - starts >= SHORTEST - 2) & (digits[ends] > digits[starts])
                rows = []
                for start, end, is_run in [*((a, b, False) for a, b in whole), *((a, b, True) for a, b in zip(starts[keep], ends[keep]))]:
                    text = int(np.searchsorted(offsets, start, "right")) - 1
                    low, high = offsets[text], offsets[text + 1]
                    padding = re.match(rb"={1,2}(?![\w+/=-])", data[end:min(high, end + 3)].tobytes())
                    end += padding.end() if padding and is_run else 0
                    if is_run and end - start < SHORTEST:
                        continue
                    value = data[start:end].tobytes().decode()
                    before = data[max(low, start - CONTEXT_BYTES):start].tobytes().decode(errors="ignore")
                    after = data[end:min(high, end + CONTEXT_BYTES)].tobytes().decode(errors="ignore")
                    rows.append((batch["doc_id"][row + text].as_py(), int(start - low), int(end - start), value, before,
                                 describe(value, before, after, rank_file)))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.float64())))],
                        ["doc_id", "start", "length", "value", "before", "features"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, start long, length long, value string, before string, features array<double>")


def label_by_form(findings: DataFrame) -> DataFrame:
    """Label findings where no reviewed ones exist: 1 for secrets, 0 for other strings, null where the form does not tell.

    Secrets are assigned to a name such as token or password, follow the word bearer, lie in a private key
    or begin like a provider's keys. Card numbers, paths and joined words are none. Neither is what only
    looks assigned: short numbers (tokens: 512), code that reads the secret elsewhere, and plain words without
    quotes. After a password's name, a plain word may be either.
    """
    before, value, covered = F.col("before"), F.col("value"), F.col("features")[5]
    quoted, password = before.rlike("[\"'`]$"), before.rlike(PASSWORD)
    plain = ~quoted & value.rlike(r"^[\p{L}_.-]+$")
    code = ~quoted & value.rlike(r"^(\$\{?\w+\}?|\{\{.*|[A-Za-z_.]+(\(.*\)?|\[.*\])[,;)]*)$")
    number = ~password & value.rlike(r"^[\d.,]{1,9}$")
    assigned = F.when(code | number, 0.0).when(before.rlike(PHRASE_BEFORE) | ~plain, 1.0).when(~password, 0.0)
    secret = before.rlike(BEARER) | before.rlike(PRIVATE_KEY) | value.rlike(PROVIDER)
    other = value.rlike(r"^[\d_/-]+$") | (covered >= 0.7) | (value.contains("/") & (covered >= 0.4))
    return findings.withColumn("label", F.when(secret, 1.0).when(before.rlike(CREDENTIAL), assigned).when(other, 0.0))


def remove_false_positives(findings: DataFrame, labelled: DataFrame, rows: int = TRAINING_FINDINGS) -> DataFrame:
    """Train a random forest on labelled findings and keep the findings that it takes for secrets.

    ``labelled`` has features and label (0 or 1). Copies of a value count once, and of each label at most
    half of ``rows``, drawn by a hash, are learned from; so a rare label is learned as well as a common one.
    With labels of one kind only, or none, that label (or 1) holds for every finding.
    """
    distinct = labelled.where("label in (0, 1)").groupBy("label", F.slice("features", 1, VALUE_FEATURES).alias("value_features")).agg(
        F.min_by("features", F.xxhash64("features")).alias("features"))
    distinct = cut_lineage(distinct.select("features", F.col("label").cast("double").alias("label")), "labelled")
    drawn = [distinct.where(F.col("label") == k).orderBy(F.xxhash64("features"), "features").limit(rows // 2) for k in (0, 1)]
    sample = cut_lineage(drawn[0].unionByName(drawn[1]).select(array_to_vector("features").alias("vector"), "label"), "findings")
    kinds = [r[0] for r in sample.select("label").distinct().collect()]
    if len(kinds) < 2:
        return findings.withColumn("probability", F.lit(float(kinds[0] if kinds else 1))).where(F.col("probability") >= SECRET_FROM)
    forest = RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=30, maxDepth=6, seed=7).fit(sample)
    scored = forest.transform(findings.withColumn("vector", array_to_vector("features")))
    return scored.withColumn("probability", vector_to_array("probability")[1]).where(
        F.col("probability") >= SECRET_FROM).select(*findings.columns, "probability")


def find_secrets(docs: DataFrame, rank_file: str, labelled: DataFrame | None = None) -> DataFrame:
    """Secrets in all documents: doc_id, start, length (bytes), value and probability.

    Without reviewed findings in ``labelled``, those of clear form are settled by it and teach the forest,
    which judges the others. Null and empty texts have none. Equal secrets are found in every document that holds them.
    """
    candidates = find_candidates(docs, rank_file)
    if labelled is not None:
        kept = remove_false_positives(cut_lineage(candidates, "candidates"), labelled)
    else:
        findings = cut_lineage(label_by_form(candidates), "candidates")
        unclear = remove_false_positives(findings.where("label is null"), findings)
        kept = findings.where("label = 1").withColumn("probability", F.lit(1.0)).unionByName(unclear)
    return kept.select("doc_id", "start", "length", "value", "probability")


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where secrets lie in the documents; the report carries a digest instead of the secret."""
    return find_secrets(load(spark, root, "documents"), vocabulary_file()).withColumn("value_sha256", F.sha2("value", 256)).drop("value")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret replaced by a mark.

    Secrets go where they were found; those of 16 or more characters also wherever else the document repeats them.
    """
    secrets = find_secrets(docs, vocabulary_file()).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("places"),
        F.array_sort(F.collect_set(F.when(F.length("value") >= SHORTEST, F.col("value")))).alias("found"))
    data = F.col("text").cast("binary")
    size = F.octet_length("text").cast("long")
    stops = F.concat("places", F.array(F.struct(size.alias("start"), size.alias("end"))))

    def text_before(stop, i):
        first = F.when(i == 0, F.lit(0).cast("long")).otherwise(F.get("places", i - 1)["end"])
        return F.substring(data, (first + 1).cast("int"), (stop["start"] - first).cast("int")).cast("string")

    cut = F.array_join(F.transform(stops, text_before), REPLACEMENT)
    longest_first = F.reverse(F.array_sort(F.transform("found", lambda v: F.struct(F.length(v).alias("n"), v.alias("v")))))
    clean = F.aggregate(longest_first, cut, lambda text, s: F.replace(text, s["v"], F.lit(REPLACEMENT)))
    # Other columns travel in one of their own, so that their names clash with none.
    packed = docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    text = F.when(F.col("places").isNull(), F.col("text")).otherwise(clean)
    return packed.join(secrets, "doc_id", "left").select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
