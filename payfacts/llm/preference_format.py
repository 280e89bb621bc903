"""Preference pairs for training from chosen and rejected conversations.

Both conversations of a pair begin alike. Their longest common prefix of turns
is rendered once, as the prompt. What follows is rendered for each side as
segments, and each says whether the model learns from it: only what the
assistant writes, with its end mark, counts. All of it is column expressions on
the turns of one conversation.

Defined results for odd input: turns repeated in full count once. Turns with one
number stand in order of role and text. A null role or text is rendered as empty.
A conversation without a partner is left out. If both sides are equal, all turns
are the prompt and the completions are empty. Rows with a null id form one
conversation. Other columns don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEACHER = "assistant"


def _conversations(turns: DataFrame, name: str) -> DataFrame:
    turn = F.struct("turn", "role", "text")
    return (
        turns.select("conv_id", "turn", "role", "text")
        .distinct()
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias(name))
    )


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    """The text with its end mark; marks within the text are broken up, so they cannot end a turn."""
    return F.concat(F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |")), F.lit("<|end|>\n"))


def _segments(turns: Column) -> Column:
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                F.struct(_head(t).alias("text"), F.lit(False).alias("learnt")),
                F.struct(_body(t).alias("text"), t["role"].eqNullSafe(F.lit(TEACHER)).alias("learnt")),
            ),
        )
    )


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """``(conv_id, n_common, prompt, chosen, rejected)`` from turns ``(conv_id, turn, role, text)`` of both sides.

    ``chosen`` and ``rejected`` are arrays of ``(text, learnt)``.
    """
    sides = _conversations(chosen, "a").join(
        _conversations(rejected, "b").withColumnRenamed("conv_id", "other"), F.col("conv_id").eqNullSafe(F.col("other"))
    )
    same = F.zip_with(
        "a",
        "b",
        lambda x, y: x.isNotNull() & y.isNotNull() & x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"]),
    )
    first_other = F.array_position(same, False)
    common = F.when(first_other == 0, F.size("a")).otherwise(first_other - 1).cast("int")
    sides = sides.withColumn("n_common", common)

    def rest(turns: str) -> Column:
        return _segments(F.slice(turns, F.col("n_common") + 1, F.size(turns)))

    prompt = F.transform(F.slice("a", F.lit(1), F.col("n_common")), lambda t: F.concat(_head(t), _body(t)))
    return sides.select(
        "conv_id",
        "n_common",
        F.array_join(prompt, "").alias("prompt"),
        rest("a").alias("chosen"),
        rest("b").alias("rejected"),
    )
