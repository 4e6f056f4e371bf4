"""Preference pairs as training text: one shared prompt and two masked completions.

A pair is a chosen and a rejected conversation. Their longest common prefix of turns is rendered
once, as the prompt. The turns after it form the two completions, in which only the assistant's
words are to be learned. The result has one row per rendered turn with its offset, so a
conversation of any length is spread over tasks; the rows of a segment, joined in order, are its
text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.storage import materialize

# Turns whose lengths are summed in one step when offsets are taken.
TURNS_TOGETHER = 1_000
SIDES = ("chosen", "rejected")


def render_turn(role: Column, text: Column) -> tuple[Column, Column, Column]:
    """The text around and of one turn: header, body and end."""
    return F.concat(F.lit("<|"), role, F.lit("|>\n")), text, F.lit("\n<|end|>\n")


def _turns(conversations: DataFrame, side: str) -> DataFrame:
    """One role and text per pair and turn; of repeated turns the smallest counts."""
    said = F.struct(F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.where("pair_id IS NOT NULL AND turn IS NOT NULL").groupBy("pair_id", "turn").agg(F.min(said).alias(side))


def format_preferences(chosen: DataFrame, rejected: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Format the pairs of two tables ``(pair_id, turn, role, text)``.

    Returns ``pair_id, segment, turn, rendered, start, learn_from, learn_to``: ``segment`` is
    prompt, chosen or rejected; ``start`` is the turn's offset in its segment, and the characters
    from ``learn_from`` to ``learn_to`` of the segment are to be learned (null in prompts and in
    turns of other roles).

    Turns are compared by number, role and text, and the prefix ends where either side has no
    equal turn. Completions always come in pairs: a side that has no turn after the prefix, or none
    at all, gets one row without turn and text. A null role is the user's, a null text is empty. Rows
    without pair or turn number are left out; empty tables give an empty result.
    """
    both = materialize(_turns(chosen, "chosen").join(_turns(rejected, "rejected"), ["pair_id", "turn"], "full"), "preference-turns")
    parts = both.groupBy("pair_id").agg(
        F.min(F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), F.col("turn"))).alias("parting"),
        *[F.max(F.when(F.col(side).isNotNull(), F.col("turn"))).alias(f"last_{side}") for side in SIDES],
    )
    placed = both.join(parts.select("pair_id", "parting"), "pair_id").withColumn("shared", F.col("parting").isNull() | (F.col("turn") < F.col("parting")))

    prompt = F.array(F.struct(F.lit("prompt").alias("segment"), F.col("chosen").alias("said")))
    apart = F.array(*[F.struct(F.lit(side).alias("segment"), F.col(side).alias("said")) for side in SIDES])
    turns = placed.select("pair_id", "turn", F.explode(F.when(F.col("shared"), prompt).otherwise(apart)).alias("part")).where("part.said IS NOT NULL")
    header, body, end = render_turn(F.col("part.said.role"), F.col("part.said.text"))
    rendered = turns.select(
        "pair_id",
        F.col("part.segment").alias("segment"),
        "turn",
        F.concat(header, body, end).alias("rendered"),
        F.char_length(header).alias("_before"),
        F.char_length(body).alias("_size"),
        ((F.col("part.segment") != "prompt") & (F.col("part.said.role") == learned_role)).alias("_learned"),
        F.floor(F.col("turn") / TURNS_TOGETHER).alias("_stretch"),
    )

    # Offsets: sums over stretches of turns first, then inside each stretch.
    segment, length = ["pair_id", "segment"], F.char_length("rendered")
    stretches = rendered.groupBy(*segment, "_stretch").agg(F.sum(length).alias("_sum"))
    earlier = Window.partitionBy(*segment).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select(*segment, "_stretch", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_first"))
    inside = Window.partitionBy(*segment, "_stretch").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_first") + F.coalesce(F.sum(length).over(inside), F.lit(0))
    silent = [F.when(~F.coalesce(F.col(f"last_{side}") >= F.col("parting"), F.lit(False)), F.lit(side)) for side in SIDES]
    nothing, nowhere = F.lit(None).cast(both.schema["turn"].dataType), F.lit(None).cast("bigint")
    empty = parts.select("pair_id", F.explode(F.array_compact(F.array(*silent))).alias("segment")).select(
        *segment, nothing.alias("turn"), F.lit("").alias("rendered"), F.lit(0).cast("bigint").alias("start"), nowhere.alias("learn_from"), nowhere.alias("learn_to")
    )
    return (
        rendered.join(stretches, [*segment, "_stretch"])
        .withColumn("start", start)
        .withColumn("learn_from", F.when(F.col("_learned"), F.col("start") + F.col("_before")))
        .withColumn("learn_to", F.col("learn_from") + F.col("_size"))
        .select(*segment, "turn", "rendered", "start", "learn_from", "learn_to")
        .union(empty)
    )
