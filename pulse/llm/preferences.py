"""Format pairs of preferred and rejected conversations for preference training.

Both conversations of a pair begin alike.  Their longest common run of turns is rendered
once, as the prompt; what follows is rendered as two completions.  Each completion comes
in segments with a mark that says whether training should learn from it: only the
assistant's turns are learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|{role}|>\n", "<|end|>\n"


def _turns(conversations: DataFrame, key: str, name: str) -> DataFrame:
    """Each conversation's turns in order; exact repeats of a turn's row count once."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = conversations.where(F.col(key).isNotNull()).select(F.col(key).alias("pair"), turn.alias("t"))
    return rows.distinct().groupBy("pair").agg(F.sort_array(F.collect_list("t")).alias(name))


def _segments(turns: Column) -> Column:
    before, after = OPEN.split("{role}")
    return F.transform(
        turns,
        lambda t: F.struct(
            F.concat(F.lit(before), t["role"], F.lit(after), t["text"], F.lit(CLOSE)).alias("text"),
            (t["role"] == "assistant").alias("learn"),
        ),
    )


def format_preferences(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row for each pair: ``prompt``, ``chosen``, ``rejected`` and ``common_turns``.

    Both inputs have ``(key, turn, role, text)``, and a pair has the same key in both;
    keys that only one has, or null, are left out.  Turns are ordered by number, null
    first, then by role and text.  Null roles and texts count as empty.  The completions
    are arrays of ``(text, learn)``; both are empty where the conversations are equal, as
    such a pair expresses no preference.
    """
    both = _turns(chosen, key, "a").join(_turns(rejected, key, "b"), "pair")
    alike = F.zip_with(
        "a", "b", lambda x, y: (x["role"].eqNullSafe(y["role"])) & (x["text"].eqNullSafe(y["text"]))
    )
    first = F.array_position(alike, F.lit(False)).cast("int")
    common = F.when(first == 0, F.size("a")).otherwise(first - 1)
    cut = both.withColumn("common_turns", common)
    rest = {
        name: F.filter(F.col(turns), lambda _, i: i >= F.col("common_turns"))
        for name, turns in (("chosen", "a"), ("rejected", "b"))
    }
    start = F.filter(F.col("a"), lambda _, i: i < F.col("common_turns"))
    prompt = F.array_join(F.transform(_segments(start), lambda s: s["text"]), "")
    return cut.select(
        F.col("pair").alias(key),
        prompt.alias("prompt"),
        _segments(rest["chosen"]).alias("chosen"),
        _segments(rest["rejected"]).alias("rejected"),
        "common_turns",
    )
