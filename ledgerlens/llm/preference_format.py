"""Formatting pairs of a preferred and a rejected conversation for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn.role, F.lit("")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn.text, F.lit("")), F.lit("\n"))


def _completion(turns: Column, trained_role: str) -> Column:
    """Segments with a mask: only what the trained role says is learned."""
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                F.struct(_header(t).alias("text"), F.lit(False).alias("learn")),
                F.struct(_body(t).alias("text"), F.coalesce(t.role == trained_role, F.lit(False)).alias("learn")),
            ),
        )
    )


def format_preferences(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``turns(pair_id, chosen, turn, role, text, ...)``, where ``chosen`` tells the two
    conversations of a pair apart, becomes one row per pair: ``prompt`` (the longest common
    prefix of turns, rendered once), ``prompt_turns``, and ``chosen`` and ``rejected``, the
    rest of each conversation as segments ``(text, learn)``.

    Turns are taken by ``turn``, then role and text, so repeated turn numbers have a fixed
    order. Null roles and texts equal each other and render as empty. If the two are equal,
    or one is the beginning of the other, a completion is empty. A pair with one side only
    has an empty prefix and an empty other side. A null ``chosen`` counts as rejected; other
    columns are ignored; an empty table gives no pairs."""
    side = F.coalesce("chosen", F.lit(False))
    turn = F.struct("turn", "role", "text")
    pairs = turns.groupBy("pair_id").agg(
        F.sort_array(F.collect_list(F.when(side, turn))).alias("a"),
        F.sort_array(F.collect_list(F.when(~side, turn))).alias("b"),
    )
    same = F.zip_with(
        "a",
        "b",
        lambda x, y: x.isNotNull() & y.isNotNull() & x.role.eqNullSafe(y.role) & x.text.eqNullSafe(y.text),
    )
    length = F.array_position(same, F.lit(False))
    common = F.when(length > 0, length - 1).otherwise(F.size(same)).cast("int")
    rest = {c: F.slice(c, F.col("prompt_turns") + 1, F.size(c)) for c in "ab"}
    prompt = F.transform(F.slice("a", F.lit(1), F.col("prompt_turns")), lambda t: F.concat(_header(t), _body(t)))
    return pairs.withColumn("prompt_turns", common).select(
        "pair_id",
        F.array_join(prompt, "").alias("prompt"),
        "prompt_turns",
        _completion(rest["a"], trained_role).alias("chosen"),
        _completion(rest["b"], trained_role).alias("rejected"),
    )
