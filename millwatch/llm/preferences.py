"""Preference pairs rendered for training: one shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def _opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _text(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit("<|end|>\n"))


def format_preferences(turns: DataFrame) -> DataFrame:
    """Render each pair of a chosen and a rejected conversation.

    `turns` has one row per turn: `pair_id`, `side` (`chosen` or `rejected`), `turn`, `role`
    and `text`; other columns are ignored. The longest run of equal first turns (role and
    text) becomes `prompt`, of `n_common` turns. What follows on each side becomes `chosen`
    and `rejected`: segments of text in order, each with `trained`, true for what the
    assistant says and the mark that ends it, false for all that a model shall not learn.

    Rows repeated as a whole count once; turns of the same number are ordered by role and
    text. A null role is `user`, a null text is empty, and rows without a pair, a side or a
    turn number are left out. A side without turns gives no segments, as does a conversation
    that the other one only continues.
    """
    known = turns.filter("pair_id is not null and turn is not null and side in ('chosen', 'rejected')")
    once = known.select("pair_id", "side", "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()

    def side(name: str) -> Column:
        turn = F.when(F.col("side") == name, F.struct("turn", "role", "text"))
        return F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name)

    pairs = once.groupBy("pair_id").agg(side("chosen"), side("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce(a == b, F.lit(False)))
    # The shorter side is filled up with nulls, so a false entry ends the run if any turn differs.
    differs = F.array_position(same, False)
    pairs = pairs.withColumn("n_common", F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int"))

    def completion(name: str) -> Column:
        rest = F.slice(name, F.col("n_common") + 1, F.greatest(F.size(name), F.lit(1)))
        parts = F.transform(
            rest,
            lambda t: F.array(
                F.struct(_opening(t).alias("text"), F.lit(False).alias("trained")),
                F.struct(_text(t).alias("text"), (t["role"] == TRAINED_ROLE).alias("trained")),
            ),
        )
        return F.flatten(parts).alias(name)

    common = F.slice("chosen", F.lit(1), F.col("n_common"))
    prompt = F.array_join(F.transform(common, lambda t: F.concat(_opening(t), _text(t))), "")
    return pairs.select("pair_id", "n_common", prompt.alias("prompt"), completion("chosen"), completion("rejected"))
