"""Mixing sources to target weights: exact word quotas, dealt to output shards by a splitting tree."""

from __future__ import annotations

import math
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sylva.session import cut_lineage
from sylva.sources.tables import load

SOURCE_WEIGHTS = (3, 1, 2)
SHARE_PERCENT = 150
MOST_REPEATS = 2
BLOCK_WORDS = 50_000
SHARD_WORDS = 5_000_000


def word_count(text: Column) -> Column:
    """Words parted by spaces, tabs and line ends; a null text has none."""
    spaces = " \t\n\v\f\r"
    marked = F.translate(text, spaces, " " * len(spaces))
    return F.coalesce(F.size(F.array_remove(F.split(marked, " "), "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, percent: int = SHARE_PERCENT) -> DataFrame:
    """Words to take of each source: shares by weight, none above ``MOST_REPEATS`` times its size.

    ``sizes`` has source and source_size, one row a source; weights repeat over the sources by code
    point, null last. What a full source cannot take is shared out again by weight: sources fill
    up in the order of room per weight, so one pass over them in that order finds where it ends.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighted = ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int")))
    weighted = weighted.withColumn("room", F.col("source_size") * F.lit(MOST_REPEATS)).withColumn("level", F.col("room") / F.col("weight"))
    order = Window.orderBy("level", "rank")
    filled = (weighted
              .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(percent) / 100)
              .withColumn("full_before", F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("weight_from", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("share", (F.col("wanted") - F.col("full_before")) / F.col("weight_from")))
    # The first source that stays below its room sets the common share per weight.
    level = F.min(F.when(F.col("share") <= F.col("level"), F.struct("level", "rank", "share"))).over(everything)["share"]
    target = F.least(F.col("room").cast("double"), F.coalesce(level * F.col("weight"), F.col("room").cast("double")))
    return filled.select("source", "source_size", target.alias("target"))


def _draw(*parts: Column) -> Column:
    """A repeatable number from 0 to 1 for the given values."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series, taken eight steps higher, where it is exact to ten digits."""
    m = n + F.lit(8.0)
    series = (m + 0.5) * F.log(m) - m + 0.5 * math.log(2 * math.pi) + 1 / (12 * m) - 1 / (360 * m * m * m) + 1 / (1260 * F.pow(m, 5))
    return series - F.log(reduce(mul, (n + F.lit(float(i)) for i in range(1, 9))))


def _bind(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def hypergeometric(u: Column, total: Column, marked: Column, drawn: Column) -> Column:
    """How many of ``marked`` items are among ``drawn`` of ``total`` ones, for a number ``u`` from 0 to 1.

    Walks the distribution from ten deviations below its mean to ten above it, so the work grows with
    the square root of the counts; ``u`` is too coarse to reach what lies beyond.
    """
    share = marked / F.greatest(total, F.lit(1))
    mean = drawn * share
    reach = 10 * F.sqrt(F.greatest(F.lit(0.0), mean * (1 - share) * (total - drawn) / F.greatest(total - 1, F.lit(1)))) + 10
    ends = F.struct(F.greatest(F.lit(0), drawn + marked - total, F.floor(mean - reach)).cast("long").alias("low"),
                    F.least(marked, drawn, F.ceil(mean + reach)).cast("long").alias("high"))

    def walk(r: Column) -> Column:
        ways = lambda n, k: _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
        start = F.exp(ways(marked, r["low"]) + ways(total - marked, drawn - r["low"]) - ways(total, drawn))

        def step(s: Column, k: Column) -> Column:
            ratio = (marked - k + 1) * (drawn - k + 1).cast("double") / (k * (total - marked - drawn + k).cast("double"))
            return F.when(s["rest"] >= s["p"], F.struct(k.alias("taken"), (s["p"] * ratio).alias("p"), (s["rest"] - s["p"]).alias("rest"))).otherwise(s)

        return F.when(r["low"] == r["high"], r["low"]).otherwise(F.aggregate(
            F.sequence(r["low"] + 1, F.greatest(r["high"], r["low"] + 1)),
            F.struct(r["low"].alias("taken"), start.alias("p"), u.alias("rest")), step)["taken"])

    return _bind(ends, walk)


def shard_quotas(blocks: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal each source's drawn blocks to shards of equal block counts: (source_no, shard, quota, first).

    ``blocks`` has source_no and blocks. A tree halves the shards level by level. At each node the
    left half gets its exact number of blocks, and how many come from each source follows the
    multivariate hypergeometric law: source by source, among the blocks still to be dealt. ``first``
    counts the source's blocks in earlier shards, so shards get disjoint runs of blocks.
    """
    root = blocks.groupBy().agg(F.array_sort(F.collect_list(F.struct("source_no", "blocks"))).alias("quotas"), F.sum("blocks").alias("total"))
    nodes = root.select(F.lit(0).alias("low"), F.lit(shards).alias("high"), "quotas", "total")
    for level in range((shards - 1).bit_length()):
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        room = F.floor(F.col("total") * (middle - F.col("low")) / (F.col("high") - F.col("low"))).cast("long")

        def source(state, quota):
            u = _draw(quota["source_no"], F.col("low"), F.col("high"), F.lit(seed + level))
            return _bind(hypergeometric(u, state["total"], quota["blocks"], state["room"]), lambda taken: F.struct(
                (state["room"] - taken).alias("room"), (state["total"] - quota["blocks"]).alias("total"),
                F.concat(state["left"], F.array(taken)).alias("left")))

        split = nodes.withColumn("middle", middle).withColumn("left", F.aggregate(
            "quotas", F.struct(room.alias("room"), F.col("total").alias("total"), F.array().cast("array<bigint>").alias("left")), source)["left"])
        part = lambda taken: F.zip_with("quotas", "left", lambda q, t: F.struct(q["source_no"].alias("source_no"), taken(q, t).alias("blocks")))
        halves = F.array(
            F.struct(F.col("low").alias("low"), F.col("middle").alias("high"), part(lambda q, t: t).alias("quotas")),
            F.struct(F.col("middle").alias("low"), F.col("high").alias("high"), part(lambda q, t: q["blocks"] - t).alias("quotas")))
        nodes = cut_lineage(split.select(F.explode(halves).alias("half")).select("half.*").where("high > low").withColumn(
            "total", F.aggregate("quotas", F.lit(0).cast("long"), lambda s, q: s + q["blocks"])), "split")
    leaves = nodes.select(F.col("low").alias("shard"), F.explode("quotas").alias("q")).select("q.source_no", "shard", F.col("q.blocks").alias("quota"))
    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return leaves.withColumn("first", F.coalesce(F.sum("quota").over(earlier), F.lit(0))).where("quota > 0")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, percent: int = SHARE_PERCENT, seed: int = 0,
                block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Draw a mix of the documents by source weight and deal it to shuffled output shards.

    Takes doc_id, source and text. Returns one row per drawn copy: doc_id, source, size,
    source_size, target, copy (from 1), words (how many of its first words the mix takes), shard and
    place (a random number to sort the shard by). Documents that the mix leaves out, and those
    without words, come once with copy 0 and words 0, without a shard.

    Each source's documents lie in a random order, cut into blocks of about ``block_words`` words.
    The mix takes blocks in that order, round after round, up to the source's target; only the last
    document of a source may be cut, so a source's words equal its target, rounded down.
    Equal inputs give equal mixes, whatever the partitioning.
    """
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, percent)
    targets = cut_lineage(targets.withColumn("source_no", F.xxhash64("source")).withColumn(
        "n_blocks", F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words))), "targets")
    plan = targets.select(F.col("source").alias("source_"), "source_size", "target", "source_no", "n_blocks")
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("source_"))).drop("source_").withColumn(
        "block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("n_blocks")))
    # Sums per block, then a running sum over a source's blocks: no window spans a source's documents.
    blocks = placed.groupBy("source_no", "target", "source_size", "block").agg(F.sum("size").alias("block_size"))
    in_source = Window.partitionBy("source_no").orderBy("block")
    blocks = blocks.withColumn("before", F.sum("block_size").over(in_source) - F.col("block_size"))
    copies = blocks.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(MOST_REPEATS)))).withColumn(
        "before", F.col("before") + (F.col("copy") - 1) * F.col("source_size")).where("before < floor(target)")
    drawn = cut_lineage(copies.select("source_no", "block", "copy", "before", F.least("block_size", F.floor("target") - F.col("before")).alias("block_words"),
                                      (F.row_number().over(Window.partitionBy("source_no").orderBy("copy", "block")) - 1).alias("turn")), "blocks")
    total = drawn.agg(F.coalesce(F.sum("block_words"), F.lit(0))).first()[0]
    quotas = shard_quotas(drawn.groupBy("source_no").agg(F.count("*").alias("blocks")), max(1, -(-total // shard_words)), seed)
    turns = quotas.select("source_no", "shard", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("quota") - 1)).alias("turn"))
    dealt = drawn.withColumn("turn", F.col("turn").cast("long")).join(turns, ["source_no", "turn"]).select("source_no", "block", "copy", "block_words", "shard")
    in_block = Window.partitionBy("source_no", "block").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id")
    ordered = placed.withColumn("before", F.sum("size").over(in_block) - F.col("size"))
    shards = dealt.groupBy("source_no", "block").agg(F.collect_list(F.struct("copy", "block_words", "shard")).alias("copies"))
    mixed = ordered.join(shards, ["source_no", "block"], "left")
    taken = F.filter(F.transform("copies", lambda c: F.struct(
        c["copy"].alias("copy"), F.greatest(F.lit(0), F.least(F.col("size"), c["block_words"] - F.col("before"))).alias("words"), c["shard"].alias("shard"))),
        lambda c: c["words"] > 0)
    return mixed.select("doc_id", "source", "size", "source_size", "target", F.explode_outer(taken).alias("c")).select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("c.copy", F.lit(0)).alias("copy"), F.coalesce("c.words", F.lit(0)).alias("words"),
        "c.shard", F.when(F.col("c").isNotNull(), _draw(F.col("doc_id"), F.col("c.copy"), F.lit(seed + 2))).alias("place"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of each document, against its source's size and target, and where its copies go.

    ``copies`` lists each copy with its words, its output shard and its place there.
    """
    copy = F.when(F.col("copy") > 0, F.struct("copy", "words", "shard", "place"))
    return mix_sources(load(spark, root, "documents")).groupBy("doc_id").agg(
        F.first("size").alias("size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"),
        F.sum("words").alias("taken"), F.array_sort(F.collect_list(copy)).alias("copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, twice where it repeats them, shard by shard in a random order.

    Documents stay whole: the one that ends a source's share comes in if the mix takes half of it or more.
    """
    mix = mix_sources(docs).where("copy > 0 and 2 * words >= size").select(F.col("doc_id").alias("_drawn"), F.struct("shard", "place").alias("_at"))
    placed = docs.join(mix, docs["doc_id"] == F.col("_drawn")).repartition("_at.shard").sortWithinPartitions("_at")
    return placed.select(*(docs[c] for c in docs.columns))
