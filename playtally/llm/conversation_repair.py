"""Repair of conversations with lost, repeated, blank or mislabelled turns.

Turns are judged and then edited at the least cost so that speakers alternate properly
(``turn_edits``). Finding the cheapest edits is a walk over the turns backwards, then forwards.
Long conversations are cut into chunks of ``CHUNK_TURNS`` turn numbers that are walked at the same
time: each chunk starts from a guess of what its neighbour hands over, and those that guessed wrong
are walked again until all agree. Costs agree when they differ only by a constant, which few turns
bring about, so one or two passes nearly always do; each pass settles at least one more chunk.

Turns are ordered by their number (null first), then by role and a hash of the text. A null role
or text counts as empty. A turn is blank without any character but white space, repeated when the
conversation has its role and text before, and truncated when it does not end with ``.``, ``!`` or
``?``; the first of these that holds counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playtally.llm import turn_edits
from playtally.llm.storage import materialize

CHUNK_TURNS = 1_000
_SPACE = " \t\n\v\f\r"
_UNNUMBERED = -(1 << 62)
_COSTS = T.ArrayType(T.IntegerType())


@F.arrow_udf(_COSTS)
def _walk_back(letters: pa.Array, after: pa.Array, old_after: pa.Array, old_before: pa.Array) -> pa.Array:
    found = []
    for text, costs, *former in zip(letters.to_pylist(), after.to_pylist(), old_after.to_pylist(), old_before.to_pylist(), strict=True):
        former = tuple(map(tuple, former)) if former[0] else None
        found.append(None if text is None else turn_edits.costs_through(text, tuple(costs), former))
    return pa.array(found, pa.list_(pa.int32()))


@F.arrow_udf(T.IntegerType())
def _walk_on(letters: pa.Array, after: pa.Array, state: pa.Array) -> pa.Array:
    rows = zip(letters.to_pylist(), after.to_pylist(), state.to_pylist(), strict=True)
    return pa.array([None if text is None else turn_edits.trace(text, tuple(costs), at, False)[2] for text, costs, at in rows], pa.int32())


@F.arrow_udf(T.StructType([T.StructField("audit", T.StringType()), T.StructField("cost", T.LongType())]))
def _edits(letters: pa.Array, after: pa.Array, state: pa.Array, last: pa.Array) -> pa.Array:
    rows = zip(letters.to_pylist(), after.to_pylist(), state.to_pylist(), last.to_pylist(), strict=True)
    found = [turn_edits.trace(text, tuple(costs), at, end)[:2] for text, costs, at, end in rows]
    return pa.StructArray.from_arrays([pa.array([a for a, _ in found], pa.string()), pa.array([c for _, c in found], pa.int64())], ["audit", "cost"])


def _keyed(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    chunk = F.coalesce(F.floor(F.col("turn") / CHUNK_TURNS), F.lit(_UNNUMBERED)).alias("chunk")
    return turns.select("conv_id", chunk, "turn", role, text).withColumn("text_key", F.unhex(F.md5("text")))


def _chunks(turns: DataFrame) -> DataFrame:
    """``conv_id, chunk, letters`` and turn numbers of each chunk; texts are left behind."""
    ending = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    fault = F.when(ending == "", 3).when(ending.isin(".", "!", "?"), 0).otherwise(1)
    keys = ["conv_id", "chunk", "turn", "role", "text_key"]
    distinct = _keyed(turns).select(*keys, fault.alias("fault")).groupBy(*keys).agg(F.first("fault").alias("fault"), F.count("*").alias("copies"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text_key").orderBy(F.asc_nulls_first("turn"))) > 1
    speaker = F.when(F.col("role").startswith("s"), 1).when(F.col("role").startswith("u"), 2).when(F.col("role").startswith("a"), 3).otherwise(4)

    def letter(kind: Column) -> Column:
        return F.substring(F.lit(turn_edits.LETTERS), (4 * kind + speaker).cast("int"), F.lit(1))

    again = F.greatest("fault", F.lit(2))
    letters = F.concat(letter(F.when(earlier, again).otherwise(F.col("fault"))), F.repeat(letter(again), (F.col("copies") - 1).cast("int")))
    in_order = F.array_sort(F.collect_list(F.struct("turn", "role", "text_key", "letters")))
    return (
        distinct.withColumn("letters", letters)
        .groupBy("conv_id", "chunk")
        .agg(
            F.array_join(F.transform(in_order, lambda t: t["letters"]), "").alias("letters"),
            F.min("turn").alias("first_turn"),
            F.max("turn").alias("last_turn"),
            F.size(F.collect_set("turn")).alias("turns"),
        )
    )


def _settle(chunks: DataFrame, order: Column, given: str, result: str, known: Column, guess: Column, walk: Callable[..., Column]) -> DataFrame:
    """Walk all chunks at once until each was ``given`` the ``result`` of the one before in ``order``.

    The first chunk of a conversation is given ``known``, the others start from ``guess``.
    """
    in_order = Window.partitionBy("conv_id").orderBy(order)
    started = chunks.withColumn(given, F.when(F.row_number().over(in_order) == 1, known).otherwise(guess))
    nothing = F.lit(None).cast(started.schema[given].dataType)
    walked = materialize(started.withColumn(result, walk(F.col("letters"), F.col(given), nothing, nothing)), f"repair-{result}")
    while True:
        checked = walked.withColumn("_due", F.coalesce(F.lag(result).over(in_order), known))
        wrong = F.col("_due") != F.col(given)
        if checked.where(wrong).isEmpty():
            return walked
        again = walk(F.when(wrong, F.col("letters")), F.col("_due"), F.col(given), F.col(result))
        fixed = checked.withColumn("_again", again).withColumn(result, F.coalesce("_again", result)).withColumn(given, F.col("_due"))
        walked = materialize(fixed.drop("_due", "_again"), f"repair-{result}")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Edits of ``conv_id, turn, role, text`` rows: one row per conversation and chunk.

    ``audit`` holds the edits' initials (Keep, Rerole, Delete, Insert) in the order of the turns; of
    equally cheap ones, the alphabetically first. ``cost`` is what they cost, ``letters`` says what
    each turn was like, and ``state`` what the repaired turns before the chunk end with.
    """
    end, level, start = (F.array(*[F.lit(c) for c in costs]) for costs in (turn_edits.END_COSTS, (0,) * 4, (0,) * 4))
    costed = _settle(_chunks(turns), F.desc("chunk"), "after", "before", end, level, _walk_back)
    forward = F.asc("chunk")
    traced = _settle(costed, forward, "state", "next_state", F.lit(turn_edits.START), F.lit(turn_edits.ASSISTANT), lambda letters, state, *_: _walk_on(letters, F.col("after"), state))
    last = F.lead("chunk").over(Window.partitionBy("conv_id").orderBy(forward)).isNull()
    edited = traced.withColumn("last", last).withColumn("_edits", _edits("letters", "after", "state", "last"))
    return materialize(edited.select("conv_id", "chunk", "letters", "first_turn", "last_turn", "turns", "state", "_edits.audit", "_edits.cost"), "repair-plan")


def conversation_report(plan: DataFrame) -> DataFrame:
    """Faults and edits of each conversation of a plan.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbours that
    are not system-user, user-assistant or assistant-user, ``blank``, ``duplicate`` and
    ``truncated`` turns with these faults.
    """
    system, user, assistant, _ = ("[" + turn_edits.LETTERS[k::4] + "]" for k in range(4))
    proper = f"{system}(?={user})|{user}(?={assistant})|{assistant}(?={user})"
    before = F.lag(F.substring("letters", -1, 1)).over(Window.partitionBy("conv_id").orderBy("chunk"))
    run = F.concat(F.coalesce(before, F.lit("")), F.col("letters"))
    illegal = F.length(run) - 1 - F.regexp_count(run, F.lit(proper))
    faults = {name: F.sum(F.regexp_count("letters", F.lit("[" + turn_edits.LETTERS[4 * k : 4 * k + 4] + "]"))) for name, k in (("blank", 3), ("duplicate", 2), ("truncated", 1))}
    pieces = F.array_sort(F.collect_list(F.struct("chunk", "audit")))
    return (
        plan.withColumn("illegal", illegal)
        .groupBy("conv_id")
        .agg(
            F.coalesce(F.max("last_turn").cast("long") - F.min("first_turn") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
            *[count.alias(name) for name, count in faults.items()],
            F.sum("illegal").alias("illegal"),
            F.sum("cost").alias("cost"),
            F.array_join(F.transform(pieces, lambda p: p["audit"]), "").alias("audit"),
        )
    )


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """``conv_id, chunk, place, role, text``: the turns of the repaired conversations.

    ``place`` orders the turns of a chunk. Each chunk's edits travel as a row ahead of its turns, so
    a task edits turns as they pass by and holds none of them.
    """
    heads = plan.select("conv_id", "chunk", "audit", "state")
    stream = heads.unionByName(_keyed(turns), allowMissingColumns=True)
    stream = stream.repartition("conv_id", "chunk").sortWithinPartitions("conv_id", "chunk", F.asc_nulls_last("audit"), F.asc_nulls_first("turn"), "role", "text_key")
    fields = [turns.schema["conv_id"], *[T.StructField(n, t) for n, t in (("chunk", T.LongType()), ("place", T.LongType()), ("role", T.StringType()), ("text", T.StringType()))]]
    return stream.select("conv_id", "chunk", "audit", "state", "role", "text").mapInArrow(_edit_turns, T.StructType(fields))


def _edit_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation = chunk = None
    edits, place, state = "", 0, 0
    for batch in batches:
        out: list[tuple] = []
        columns = [batch.column(k).to_pylist() for k in range(5)]
        for row, (conv_id, number, audit, start, role) in enumerate(zip(*columns, strict=True)):
            if audit is not None:
                conversation, chunk, edits, place, state = conv_id, number, audit, 0, start
            else:
                if edits[place] != "D":
                    role, state = turn_edits.next_speaker(state, edits[place], role)
                    out.append((conversation, chunk, place, role, row))
                place += 1
            while edits[place : place + 1] == "I":
                role, state = turn_edits.next_speaker(state, "I", None)
                out.append((conversation, chunk, place, role, None))
                place += 1
        names = ["conv_id", "chunk", "place", "role"]
        values = list(zip(*out, strict=True)) or [()] * 5
        kinds = [batch.column(0).type, pa.int64(), pa.int64(), pa.string()]
        texts = batch.column(5).take(pa.array(values[4], pa.int64())).fill_null("")
        yield pa.RecordBatch.from_arrays([*[pa.array(v, k) for v, k in zip(values, kinds, strict=False)], texts], [*names, "text"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each repaired conversation, written as ``role:text`` lines.

    Turns are hashed as they pass by, so a conversation of any length needs no memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, kind = None, None, None
        for batch in batches:
            kind, done = batch.column(0).type, []
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if digest is None or conv_id != current:
                    done += [(current, digest.hexdigest())] if digest else []
                    current, digest = conv_id, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield _digest_rows(done, kind)
        if digest:
            yield _digest_rows([(current, digest.hexdigest())], kind)

    lines = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "chunk", "place").select("conv_id", F.concat_ws(":", "role", "text"))
    return lines.mapInArrow(run, T.StructType([repaired.schema["conv_id"], T.StructField("sha256", T.StringType())]))


def _digest_rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"])
