"""Document fingerprints by consistent weighted sampling, in SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sylva.sources.tables import load

SLOTS = 32
# Slots drawn in one row. More would make generated code too large to be compiled, fewer make more rows.
SLOTS_A_ROW = 4
BUCKET_CHARS = 2_000_000


def word_pairs(text: Column) -> Column:
    """Each word with the one before it; one pair without words for a text that has none."""
    spaces = " \t\n\v\f\r"
    words = F.array_remove(F.split(F.translate(text, spaces, " " * len(spaces)), " "), "")
    # The last row of the zipped arrays has no second word and is cut.
    pairs = F.slice(F.arrays_zip(F.concat(F.array(F.lit("")), words).alias("before"), words.alias("word")), F.lit(1), F.greatest(F.size(words), F.lit(1)))
    return pairs.cast("array<struct<before:string,word:string>>")


def _sample(slot: Column, log_weights: list[Column]) -> list[Column]:
    """One slot's bid of a term for each weight; the smallest bid over a document's terms wins the slot.

    The term draws r and c from Gamma(2, 1) and b from 0 to 1. With level t = floor(ln w / r + b), its bid is
    ln c - r (t - b + 1). Equal terms with equal levels draw equal bids in all documents, and a term wins
    with a chance in proportion to its weight. The bid fills the upper half of a long, the identity
    of term and level the lower half, so a plain minimum finds the winner. No weight, no bid.
    """
    first = F.xxhash64("term", slot)
    second = F.xxhash64(first)
    part = lambda h, shift, bits: (F.shiftrightunsigned(h, shift).bitwiseAND((1 << bits) - 1) + F.lit(0.5)) / F.lit(float(1 << bits))
    r = -F.ln(part(first, 0, 32) * part(first, 32, 32))
    ln_c = F.ln(-F.ln(part(second, 0, 24) * part(second, 24, 20)))
    b = part(second, 44, 20)
    bids = []
    for log_weight in log_weights:
        level = F.floor(log_weight / r + b)
        bid = ((ln_c - r * (level - b + 1) + 100) * float(1 << 23)).cast("long")
        bids.append(F.shiftleft(bid, 32) + (first + level * 0x9E3779B1).bitwiseAND(0xFFFFFFFF))
    return bids


def fingerprints(texts: DataFrame, keys: list[str], columns: list[str], slots: int = SLOTS) -> DataFrame:
    """Fingerprints of one or more texts a row: ``keys`` and, under each text's name, ``slots`` numbers.

    The share of equal slots of two fingerprints estimates the generalised Jaccard similarity of the
    texts' counted word pairs. Null and empty texts have the fingerprint of no words. Texts of one
    row share their terms' draws. If the rows are partitioned by some of the keys, nothing is shuffled.
    """
    each = F.explode(F.array(*(F.struct(F.lit(i).alias("text_no"), word_pairs(F.coalesce(c, F.lit(""))).alias("pairs")) for i, c in enumerate(columns))))
    pairs = texts.select(*keys, each.alias("t")).select(*keys, "t.text_no", F.explode("t.pairs").alias("pair"))
    terms = pairs.select(*keys, "text_no", F.xxhash64("pair.before", "pair.word").alias("term"))
    # The logarithm of no occurrences is null.
    counts = [F.ln(F.sum((F.col("text_no") == i).cast("int"))).alias(f"weight_{i}") for i in range(len(columns))]
    weighted = terms.groupBy(*keys, "term").agg(*counts)
    weights = [F.col(f"weight_{i}") for i in range(len(columns))]
    drawn = weighted.withColumn("first_slot", F.explode(F.array(*map(F.lit, range(0, slots, SLOTS_A_ROW)))))
    bids = [F.min(bid).alias(f"bid_{i}_{n}") for n in range(SLOTS_A_ROW) for i, bid in enumerate(_sample(F.col("first_slot") + n, weights))]
    won = drawn.groupBy(*keys, "first_slot").agg(*bids)
    identities = lambda i: F.array(*(F.col(f"bid_{i}_{n}").bitwiseAND(0xFFFFFFFF) for n in range(SLOTS_A_ROW)))
    parts = won.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("first_slot", *(identities(i).alias(f"part_{i}") for i in range(len(columns)))))).alias("parts"))
    return parts.select(*keys, *(F.slice(F.flatten(F.col("parts")[f"part_{i}"]), 1, slots).alias(c) for i, c in enumerate(columns)))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal slots."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x) / F.size(a)


def as_text(fingerprint: Column) -> Column:
    """Eight hexadecimal digits a slot."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def with_next(docs: DataFrame, bucket_chars: int = BUCKET_CHARS) -> DataFrame:
    """Put each document beside the one that follows by descending doc_id; the first follows the last.

    Documents are bucketed by ranges of doc_id that hold about ``bucket_chars`` of text. Each bucket also gets a
    copy of the document that follows its last one (column is_guest), so neighbours are found within
    buckets. Adds bucket, is_guest and next_text, partitioned by bucket.
    """
    buckets = 1 + (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // bucket_chars
    bounds = docs.agg(F.percentile_approx("doc_id", [i / buckets for i in range(1, buckets)] or [0.5], max(10_000, 10 * buckets))).first()[0]
    bounds = sorted(set(bounds or []))
    # Two short searches instead of a long one: first among every step-th bound, then among those up to the next.
    step = int(len(bounds) ** 0.5) + 1
    below = lambda a: F.size(F.filter(a, lambda b: b < F.col("doc_id")))
    coarse = F.greatest(below(F.array(*map(F.lit, bounds[::step])).cast("array<bigint>")) - 1, F.lit(0)) * step
    bucket = coarse + below(F.slice(F.array(*map(F.lit, bounds)).cast("array<bigint>"), coarse + 1, F.lit(step)))
    placed = docs.select("doc_id", "text", bucket.alias("bucket"))
    heads = placed.groupBy("bucket").agg(F.max("doc_id").alias("doc_id"))
    order = Window.orderBy("bucket")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    guests = heads.withColumn("to", F.coalesce(F.lead("bucket").over(order), F.first("bucket").over(everything))).select("doc_id", F.col("to").alias("bucket"))
    guests = docs.select("doc_id", "text").join(F.broadcast(guests), "doc_id").withColumn("is_guest", F.lit(True))
    in_bucket = Window.partitionBy("bucket").orderBy("is_guest", F.desc("doc_id"))
    beside = placed.withColumn("is_guest", F.lit(False)).unionByName(guests).repartition(buckets, "bucket")
    return beside.withColumn("next_text", F.lead("text").over(in_bucket))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and a version of it whose second half comes from the next document."""
    docs = load(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    beside = with_next(docs)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    texts = beside.select("bucket", "is_guest", "doc_id", "text", edited.alias("edited"))
    keys = ["bucket", "is_guest", "doc_id"]
    prints = fingerprints(texts, keys, ["text", "edited"])
    in_bucket = Window.partitionBy("bucket").orderBy("is_guest", F.desc("doc_id"))
    prints = prints.withColumn("next", F.lead("text").over(in_bucket)).where("not is_guest")
    facts = texts.where("not is_guest").select("bucket", "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    return facts.join(prints, ["bucket", "doc_id"]).select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("text")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("text"), F.col("edited")).alias("near_edited"), likeness(F.col("text"), F.col("next")).alias("near_next"))
