"""Renders preference pairs as one shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: How one turn is written.
TURN_START, ROLE_END, TURN_END = "<|im_start|>", "\n", "<|im_end|>\n"


def _common_turns(chosen: Column, rejected: Column) -> Column:
    """Number of leading turns that both conversations share; nulls equal nulls."""
    same = F.zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b))
    return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(same)).cast("int")


def _piece(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("")), F.lit(ROLE_END),
                    F.coalesce(turn["content"], F.lit("")), F.lit(TURN_END))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _piece), "")


def _completion(turns: Column, learned_role: str) -> Column:
    """The text, and the spans of its characters that a model should learn.

    Those are the contents of the learned role's turns with their end marks.
    """
    header = len(TURN_START) + len(ROLE_END)

    def add(state: Column, turn: Column) -> Column:
        end = state["end"] + F.length(_piece(turn))
        first = state["end"] + header + F.length(F.coalesce(turn["role"], F.lit("")))
        span = F.struct(first.alias("first"), end.alias("end"))
        learned = turn["role"].eqNullSafe(F.lit(learned_role))
        return F.struct(end.alias("end"), F.when(learned, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("end"),
                     F.expr("cast(array() as array<struct<first:int,end:int>>)").alias("spans"))
    return F.struct(_render(turns).alias("text"),
                    F.aggregate(turns, start, add, lambda state: state["spans"]).alias("learn"))


def format_preferences(pairs: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per pair: prompt, and the chosen and rejected completions with masks.

    Takes pair_id and the arrays chosen and rejected of turns (role, content);
    other columns are ignored. The longest run of leading turns that both share
    is rendered once, as `prompt`; what follows in each conversation becomes
    `chosen` and `rejected`, structs of the text and `learn`, the [first, end)
    character spans that count for training. `usable` is false if either has
    nothing to learn: equal conversations, one that ends where the other goes on,
    a null or empty one. A null role or content is written as an empty string.
    """
    no_turns = F.expr("cast(array() as array<struct<role:string,content:string>>)")
    turns = {side: F.coalesce(F.transform(side, lambda t: F.struct(
        t["role"].cast("string").alias("role"), t["content"].cast("string").alias("content"))), no_turns)
        for side in ("chosen", "rejected")}
    aligned = pairs.select("pair_id", *(c.alias(side) for side, c in turns.items())).withColumn(
        "shared", _common_turns(F.col("chosen"), F.col("rejected")))
    rest = {side: F.slice(side, F.col("shared") + 1, F.greatest(F.size(side) - F.col("shared"), F.lit(0)))
            for side in turns}
    rendered = aligned.select(
        "pair_id", F.col("shared").alias("n_shared_turns"),
        _render(F.slice("chosen", F.lit(1), F.col("shared"))).alias("prompt"),
        *(_completion(part, learned_role).alias(side) for side, part in rest.items()))
    return rendered.withColumn("usable", (F.size("chosen.learn") > 0) & (F.size("rejected.learn") > 0))
