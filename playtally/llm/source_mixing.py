"""Mixing documents to target weights over a domain - language - source tree.

A word budget flows down the tree by weight. A node never gets more than its documents can
fill in the allowed number of epochs; what it cannot use goes to its siblings by their weights,
and only what all siblings together cannot use goes back to their parent's siblings. Each leaf
then takes whole epochs of its documents and, from one more seeded order, the longest prefix
that its budget covers.

Everything is built-in Spark expressions. The tree has one row per leaf. The prefix of a leaf is
found from sums over hash ranges, and only the range in which it ends is sorted, so a source that
holds a third of all documents is never sorted in one task. Texts are not shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.storage import materialize
from playtally.operators.joins import broadcast_if_small

LEVELS = ("_domain", "_lang", "_source")
# Documents of a leaf that fall into one hash range.
RANGE_DOCUMENTS = 20_000
# A node without a target weight weighs its number of words to this power.
SIZE_POWER = 0.7


def length_domain(text: Column) -> Column:
    """The form of a text by its length: brief, standard or long."""
    size = F.coalesce(F.char_length(text), F.lit(0))
    return F.when(size < 1_000, "brief").when(size < 10_000, "standard").otherwise("long")


def _word_count(text: Column) -> Column:
    body = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(body != "", F.size(F.split(body, "[\\x20\\x09-\\x0D]+"))).otherwise(0).cast("long")


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    own = F.pow(F.greatest(F.col("words"), F.lit(1)), F.lit(SIZE_POWER))
    for value, weight in weights.items():
        own = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(own)
    return own


def share_budget(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, up to their ``capacity``.

    Children fill up in the order of capacity per weight. The others share what is left at one
    level of budget per weight. Adds ``share``.
    """
    ratio = F.col("capacity") / F.col("weight")
    family = Window.partitionBy(*parents)
    order = family.orderBy(ratio, *LEVELS[: len(parents) + 1])
    filled = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        nodes.withColumn("_level", (F.col("budget") - filled) / open_weight)
        .withColumn("_full", ratio <= F.col("_level"))
        .withColumn("_common", F.max(F.when(~F.col("_full"), F.col("_level"))).over(family))
        .withColumn("share", F.when(F.col("_full"), F.col("capacity")).otherwise(F.col("weight") * F.greatest("_common", F.lit(0.0))))
        .drop("_level", "_full", "_common")
    )


def leaf_budgets(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]], budget_share: float, max_epochs: int) -> DataFrame:
    """Give every leaf of ``leaves(_domain, _lang, _source, words, documents)`` its ``share`` of words."""
    total = leaves.agg((F.sum("words") * budget_share).alias("budget"))
    above = leaves.select("_domain").distinct().crossJoin(F.broadcast(total))  # one total row
    for depth, level in enumerate(LEVELS):
        keys, parents = list(LEVELS[: depth + 1]), list(LEVELS[:depth])
        nodes = leaves.groupBy(*keys).agg(F.sum("words").alias("words"), F.sum("documents").alias("documents"))
        nodes = nodes.withColumn("capacity", F.col("words") * F.lit(float(max_epochs))).withColumn("weight", _weight(level, weights.get(level.strip("_"), {})))
        shared = share_budget(nodes.join(above, parents or ["_domain"]), parents)
        above = shared.select(*keys, F.col("share").alias("budget"))
    return shared.select(*LEVELS, "words", "documents", "share")


def mix_documents(
    docs: DataFrame,
    weights: Mapping[str, Mapping[str, float]],
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 1,
    domain: Column | None = None,
) -> DataFrame:
    """Select documents of ``docs(doc_id, text, lang, source, ...)`` so that words follow the weights.

    ``weights`` maps ``domain``, ``lang`` and ``source`` to target weights by value; a value
    without one weighs by its size. ``budget_share`` is the budget as a part of all words, and
    ``domain`` an expression over the row (by default the form of its text). All columns are
    kept, and ``epoch`` (0 upwards) is added or replaced: a document chosen for several epochs
    has one row for each.

    Null languages and sources count as ``unknown``. Documents without words cost nothing and
    come with every epoch of their leaf that is complete. Repeated rows are chosen together. An
    empty table gives an empty result.
    """
    domain = length_domain(F.col("text")) if domain is None else domain
    levels = {"_domain": F.coalesce(domain, F.lit("unknown")), "_lang": F.coalesce("lang", F.lit("unknown")), "_source": F.coalesce("source", F.lit("unknown"))}
    keyed = docs.withColumns(levels).withColumn("_key", F.xxhash64("doc_id", "text"))
    words = materialize(keyed.select(*LEVELS, "_key", _word_count(F.col("text")).alias("words")), "mix-words")
    leaves = words.groupBy(*LEVELS).agg(F.sum("words").alias("words"), F.count("*").alias("documents"))
    budgets = (
        leaf_budgets(materialize(leaves, "mix-leaves"), weights, budget_share, max_epochs)
        .withColumn("_whole", F.when(F.col("words") > 0, F.floor(F.col("share") / F.col("words") + F.lit(1e-9))).otherwise(1).cast("long"))
        .withColumn("_rest", F.greatest(F.floor("share") - F.col("_whole") * F.col("words"), F.lit(0)))
        .withColumn("_ranges", F.ceil(F.col("documents") / RANGE_DOCUMENTS))
        .select(*LEVELS, "_whole", "_rest", "_ranges")
    )
    budgets = materialize(budgets, "mix-budgets")

    order = F.xxhash64(F.lit(seed), F.col("_whole"), F.col("_key"))
    position = F.floor((F.col("_order") / F.lit(2.0**64) + 0.5) * F.col("_ranges"))
    ordered = words.join(broadcast_if_small(budgets), list(LEVELS)).withColumn("_order", order).withColumn("_range", position)
    ranges = ordered.groupBy(*LEVELS, "_range", "_rest").agg(F.sum("words").alias("sum"))
    through = F.sum("sum").over(Window.partitionBy(*LEVELS).orderBy("_range"))
    ends = (
        ranges.withColumn("through", through)
        .where("through > _rest and through - sum <= _rest")
        .select(*LEVELS, "_range", (F.col("through") - F.col("sum")).alias("before"))
        .groupBy(*LEVELS)
        .agg(F.min(F.struct("_range", "before")).alias("end"))
        .select(*LEVELS, "end._range", "end.before")
    )
    # Rows with equal order values are peers of the running sum, so they are taken together.
    inside = Window.partitionBy(*LEVELS, "_range").orderBy("_order")
    last = (
        ordered.join(broadcast_if_small(ends), [*LEVELS, "_range"])
        .withColumn("through", F.col("before") + F.sum("words").over(inside))
        .groupBy(*LEVELS, F.col("_range").alias("_end"))
        .agg(F.max(F.when(F.col("through") <= F.col("_rest"), F.col("_order"))).alias("_last"))
    )
    plan = materialize(budgets.join(last, list(LEVELS), "left"), "mix-plan")

    chosen = (F.col("_range") < F.col("_end")) | ((F.col("_range") == F.col("_end")) & (F.col("_order") <= F.col("_last")))
    return (
        keyed.join(broadcast_if_small(plan), list(LEVELS))
        .withColumn("_order", order)
        .withColumn("_range", position)
        .withColumn("_copies", F.col("_whole") + F.coalesce(chosen, F.lit(False)).cast("long"))
        .where("_copies > 0")
        .drop("epoch")
        .withColumn("epoch", F.explode(F.expr("sequence(0, CAST(_copies AS int) - 1)")))
        .select(*[c for c in docs.columns if c != "epoch"], "epoch")
    )
