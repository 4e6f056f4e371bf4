"""Documents rearranged for training a model to fill in a missing middle.

A text is cut in three at two places that a hash of its id chooses, and written either as
``<P>prefix<S>suffix<M>middle`` (form ``psm``) or as ``<S>suffix<P>prefix<M>middle`` (form
``spm``). A part of the texts stays as it is (form ``plain``), as do empty texts and those
that contain a marker themselves. The choice depends on nothing but the id and the seed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playtally.llm.boundary_set import BoundarySet

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


_PLACES = ("chars", "first", "second", "first_byte", "second_byte")


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in _PLACES]))
def _cut_places(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Length of each text and the two places to cut it at, in characters and in bytes.

    The places are the two numbers modulo the length plus one. The texts of a batch lie in one
    buffer, so one boundary set answers for all of them.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offset_buffer, data_buffer = texts.buffers()
    ends = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data_buffer, np.uint8)[ends[0] : ends[-1]] if data_buffer else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    boundaries = BoundarySet(data)
    ranks = boundaries.rank(ends)
    chars = np.diff(ranks)
    cuts = np.sort(np.stack([one.to_numpy(False) % (chars + 1), other.to_numpy(False) % (chars + 1)], axis=1), axis=1)
    places = boundaries.select((ranks[:-1, None] + cuts).ravel()).reshape(-1, 2) - ends[:-1, None]
    columns = [chars, *cuts.T, *places.T]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], _PLACES)


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain_percent: int = 10, spm_percent: int = 20
) -> DataFrame:
    """Add ``n_chars, form, prefix_chars, middle_chars, output`` to every row.

    Lengths count code points. ``plain_percent`` of the texts stay plain, ``spm_percent`` of the
    others put the suffix first. A null text counts as empty and a null id as an empty one; rows
    with equal id and text get equal output. Other columns are kept, but those named like an
    added one are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)]
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when((text == "") | marked | (draws[2] % 100 >= 100 - plain_percent), "plain").when(draws[3] % 100 < spm_percent, "spm").otherwise("psm")
    added = ("n_chars", "form", "prefix_chars", "middle_chars", "output")
    kept = [F.col(c) for c in docs.columns if c not in added]
    cut = docs.select(*kept, text.alias("_text"), form.alias("form"), _cut_places(text, draws[0], draws[1]).alias("_cut"))
    raw, first, second = F.col("_text").cast("binary"), F.col("_cut.first_byte"), F.col("_cut.second_byte")
    prefix = F.substring(raw, F.lit(1), first.cast("int")).cast("string")
    middle = F.substring(raw, (first + 1).cast("int"), (second - first).cast("int")).cast("string")
    suffix = F.substring(raw, (second + 1).cast("int"), F.octet_length(raw)).cast("string")
    parts = {"psm": (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle), "spm": (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)}
    output = F.col("_text")
    for name, pieces in parts.items():
        output = F.when(F.col("form") == name, F.concat(*[F.lit(p) if isinstance(p, str) else p for p in pieces])).otherwise(output)
    whole = F.col("form") != "plain"
    return cut.select(
        *[F.col(c) for c in docs.columns if c not in added],
        F.col("_cut.chars").alias("n_chars"),
        "form",
        F.when(whole, F.col("_cut.first")).alias("prefix_chars"),
        F.when(whole, F.col("_cut.second") - F.col("_cut.first")).alias("middle_chars"),
        output.alias("output"),
    )


def restore_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
