"""Preference pairs of conversations as one prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

TURN_START, TURN_END = "<|{role}|>\n", "<|end|>\n"


def _rendered(turns: Column) -> Column:
    """Each turn as text: its role mark, its words and an end mark."""
    start, end = TURN_START.split("{role}")
    return F.transform(turns, lambda t: F.concat(F.lit(start), t["role"], F.lit(end), t["text"], F.lit(TURN_END)))


def _learned_spans(turns: Column) -> Column:
    """Where a completion's assistant turns lie in its text: start and length in characters, end mark included."""
    marks = len(TURN_START) - len("{role}")
    step = lambda s, t: F.struct(
        (s["at"] + marks + F.length(t["role"]) + F.length(t["text"]) + len(TURN_END)).cast("long").alias("at"),
        F.when(t["role"] == "assistant", F.concat(s["spans"], F.array(F.struct(
            (s["at"] + marks + F.length(t["role"])).cast("long").alias("start"), (F.length(t["text"]) + len(TURN_END)).cast("long").alias("length")))))
        .otherwise(s["spans"]).alias("spans"))
    empty = F.array().cast("array<struct<start:bigint,length:bigint>>")
    return F.aggregate(turns, F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans")), step)["spans"]


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Render pairs of a preferred and a rejected conversation for preference training.

    Both tables have conv_id, turn, role and text, one row a turn; a pair shares its conv_id. Returns
    per pair: conv_id, prompt_turns, prompt (the longest common run of first turns, rendered once),
    chosen and rejected (the turns after it) and for each the spans to learn, which are its
    assistant turns; all else is masked.

    Turns are ordered by turn, then role and text; a null turn comes first, and repeated rows count
    once. A null role reads as "user", a null text as empty. A conversation on one side only
    has an empty other side, and so an empty prompt. A pair without any difference is all prompt.
    A conversation is one training record, so its turns meet in one row.
    """
    turns = lambda side, name: side.select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t")
    ).groupBy("conv_id").agg(F.array_sort(F.collect_set("t")).alias(name))
    pairs = turns(chosen, "chosen_turns").withColumnRenamed("conv_id", "id").join(
        turns(rejected, "rejected_turns").withColumnRenamed("conv_id", "other_id"), F.col("id").eqNullSafe(F.col("other_id")), "full")
    nothing = F.array().cast("array<struct<turn:bigint,role:string,text:string>>")
    a, b = F.coalesce("chosen_turns", nothing), F.coalesce("rejected_turns", nothing)
    same = F.zip_with(a, b, lambda x, y: F.coalesce((x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False)))
    first_difference = F.array_position(same, False)
    common = F.when(first_difference > 0, first_difference - 1).otherwise(F.size(a)).cast("int")
    cut = pairs.select(F.coalesce("id", "other_id").alias("conv_id"), a.alias("a"), b.alias("b"), common.alias("prompt_turns"))
    after = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.lit(0), F.size(side) - F.col("prompt_turns")))
    cut = cut.select("conv_id", "prompt_turns", F.slice("a", F.lit(1), F.col("prompt_turns")).alias("p"), after("a").alias("a"), after("b").alias("b"))
    return cut.select(
        "conv_id", "prompt_turns", F.array_join(_rendered(F.col("p")), "").alias("prompt"),
        F.array_join(_rendered(F.col("a")), "").alias("chosen"), _learned_spans(F.col("a")).alias("chosen_learned"),
        F.array_join(_rendered(F.col("b")), "").alias("rejected"), _learned_spans(F.col("b")).alias("rejected_learned"))
