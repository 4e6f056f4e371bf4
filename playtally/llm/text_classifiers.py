"""Text quality and toxicity models: fitted on a bounded labelled sample, applied to every text.

Both read the text alone. Quality is a logistic regression on hashed word n-grams, fitted by
follow-the-regularised-leader updates; toxicity is a factorization machine on hashed words
and word beginnings. A fitted model is a few thousand weights, sent along with each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playtally.llm.factorization_machine import FactorizationMachine, train_factorization_machine
from playtally.llm.ftrl import Rows, train_ftrl
from playtally.llm.hashed_terms import TermFunction, ngram_terms, stem_terms

TERM_BITS = 20
# Labelled rows of each class that a model is fitted on, taken in hash order of their ids.
ROWS_PER_CLASS = 3_000


def is_held_out(id_col: str = "doc_id") -> Column:
    """True for the third of the ids (crc32 of the id as text, modulo 3, is 1) kept for tests."""
    remainder = F.crc32(F.col(id_col).cast("string").cast("binary")) % 3
    return F.coalesce(remainder == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int = ROWS_PER_CLASS) -> DataFrame:
    """``text, label`` of at most ``per_class`` labelled ids of each class, held-out ids excluded.

    Null labels and ids are left out. Where an id has several texts, the smallest counts.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(~is_held_out() & F.col("doc_id").isNotNull()).distinct()
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = usable.where("label = 1").orderBy(*order).limit(per_class).union(usable.where("label = 0").orderBy(*order).limit(per_class))
    # At most 2 * per_class rows, so this side is always small enough to broadcast.
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("text", "label")


def _training_rows(sample: DataFrame, terms: TermFunction) -> tuple[Rows, np.ndarray]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for ids, values, bounds in terms(batch.column(0), TERM_BITS):
                offsets = pa.array(bounds.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(offsets, pa.array(ids)), pa.ListArray.from_arrays(offsets, pa.array(values)), batch.column(1).slice(first, len(bounds) - 1)],
                    ["ids", "values", "label"],
                )
                first += len(bounds) - 1

    table = sample.mapInArrow(run, "ids array<int>, values array<float>, label int").toArrow()
    rows: Rows = []
    for ids, values in zip(table["ids"].chunks, table["values"].chunks, strict=True):
        rows += [(np.asarray(i.values), np.asarray(v.values)) for i, v in zip(ids, values, strict=True)]
    labels = np.asarray(table["label"].to_numpy(), np.float64)
    # Fit in an order that does not depend on how the sample was partitioned.
    keys = [(labels[i], len(ids), int(ids.sum(dtype=np.int64))) for i, (ids, _) in enumerate(rows)]
    order = sorted(range(len(rows)), key=keys.__getitem__)
    return [rows[i] for i in order], labels[order]


def _steady(labels: np.ndarray, part: float) -> float:
    """L1 penalty in step with the chance part of a weight's evidence, which grows as a root."""
    return part * float(np.sqrt(min(labels.sum(), len(labels) - labels.sum())))


def fit_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = ROWS_PER_CLASS) -> FactorizationMachine:
    """Logistic regression on word n-grams. Without any labelled text it scores 0.5."""
    rows, y = _training_rows(labelled_sample(docs, labels, label, per_class), ngram_terms)
    weights, bias = train_ftrl(rows, y, 1 << TERM_BITS, l1=min(0.5, _steady(y, 0.08)))
    terms = np.flatnonzero(weights)
    return FactorizationMachine(terms, weights[terms].astype(np.float64), np.zeros((len(terms), 0)), bias)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = ROWS_PER_CLASS) -> FactorizationMachine:
    """Factorization machine on words and their beginnings. Without any labelled text it scores 0.5."""
    rows, y = _training_rows(labelled_sample(docs, labels, label, per_class), stem_terms)
    return train_factorization_machine(rows, y, 1 << TERM_BITS, l1=_steady(y, 0.4))


def _with_score(df: DataFrame, model: FactorizationMachine, terms: TermFunction, text_col: str, score_col: str) -> DataFrame:
    df = df.drop(score_col)
    place = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(*block) for block in terms(batch.column(place), TERM_BITS)]
            column = pa.array(np.concatenate(scores) if scores else np.zeros(0))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, score_col])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(score_col, T.DoubleType())]))


def with_quality_score(df: DataFrame, model: FactorizationMachine, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that a text is of good quality to every row.

    All other columns are kept; one already named ``score_col`` is replaced. A null or empty
    text gets the model's score of no words. Equal texts get equal scores.
    """
    return _with_score(df, model, ngram_terms, text_col, score_col)


def with_toxicity_score(df: DataFrame, model: FactorizationMachine, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that a text is toxic to every row; same rules as ``with_quality_score``."""
    return _with_score(df, model, stem_terms, text_col, score_col)
