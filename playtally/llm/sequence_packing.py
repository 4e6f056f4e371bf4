"""Packing of tokenized documents into training sequences of bounded length.

Texts are tokenized and cut in tasks; the driver sees only how many pieces have each length
(at most one number per possible length) and plans the packing from that. Each piece then
finds its place by its length and its rank among the pieces of that length. Ranks are taken in
groups of bounded size, so a length that a third of all pieces share is no hot spot.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playtally.llm.best_fit_plan import plan_packing
from playtally.llm.storage import materialize

SEQUENCE_LENGTH = 4096
END_OF_TEXT = 1
TEXTS_TOGETHER = 250
# Pieces ranked together in one task group.
GROUP_PIECES = 500_000


class ChunkEncoder:
    """Token ids, as little-endian 32-bit bytes, of texts.

    The tokenizer drops white space and never joins text across it, so the ids of a text are
    those of its chunks between spaces and line feeds in turn. Chunks recur, so their ids are
    remembered, up to a limit; new ones are encoded together.
    """

    LIMIT = 1_000_000

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        texts = [text.replace("\n", " ").split(" ") for text in texts]
        new = list(set(chain.from_iterable(texts)).difference(self.known))
        if len(self.known) + len(new) > self.LIMIT:
            self.known.clear()
            new = list(set(chain.from_iterable(texts)))
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update((chunk, np.array(e.ids, "<u4").tobytes()) for chunk, e in zip(new, encoded, strict=True))
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in texts]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> ChunkEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use every core
    return ChunkEncoder(Tokenizer.from_str(definition))


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of each text's ids, closed by an end mark.

    ``docs`` has ``doc_id, text``; a null text is empty. Only ids beyond ``length`` are cut.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end, step = np.array([END_OF_TEXT], "<u4").tobytes(), 4 * length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            rows, pieces, lengths, sums = [], [], [], []
            for first in range(0, batch.num_rows, TEXTS_TOGETHER):
                texts = batch.column(1).slice(first, TEXTS_TOGETHER).to_pylist()
                for row, ids in enumerate(encoder.encode([text or "" for text in texts]), first):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), step)):
                        part = ids[at : at + step]
                        rows.append(row)
                        pieces.append(piece)
                        lengths.append(len(part) // 4)
                        sums.append(zlib.crc32(part))
            starts = pa.array(np.array(pieces, np.int64) * length)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), starts, pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _with_rank(pieces: DataFrame, counts: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0."""
    groups = counts.select("length", F.ceil(F.col("pieces") / GROUP_PIECES).alias("groups"))
    dealt = pieces.join(F.broadcast(groups), "length").withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.col("groups"))).drop("groups")
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "group").agg(F.count("*").alias("size"))
    firsts = sizes.select("length", "group", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")
    numbered = dealt.withColumn("place", F.row_number().over(inside) - 1)
    return numbered.join(firsts, ["length", "group"]).withColumn("rank", F.col("first") + F.col("place")).drop("group", "first", "place")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Place every document of ``docs(doc_id, text, ...)`` in sequences of at most ``length`` ids.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Documents are whole unless longer than a sequence. The pieces of a sequence follow each
    other without gaps from offset 0. A null or empty text is its end mark alone; rows that
    repeat an id are packed as separate documents; a null id stays null. ``tokenizer_file``
    defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = materialize(tokenized_pieces(docs, tokenizer_file, length), "pieces")
    counts = materialize(pieces.groupBy("length").agg(F.count("*").alias("pieces")), "piece-lengths")
    plan = plan_packing({row["length"]: row["pieces"] for row in counts.collect()}, length)  # one row per length
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                places = plan.locate(batch["length"].to_numpy(), batch["rank"].to_numpy())
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), *map(pa.array, places)], [*columns, "sequence_id", "offset"])

    ranked = _with_rank(pieces, counts).select(*columns, "rank")
    return ranked.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
