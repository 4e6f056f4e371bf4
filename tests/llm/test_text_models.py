"""Quality and toxicity models on labelled texts made up for the test."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtally.llm.factorization_machine import train_factorization_machine
from playtally.llm.text_classifiers import fit_quality_model, fit_toxicity_model, is_held_out, with_quality_score, with_toxicity_score


def _labelled(spark, mark):
    rng = random.Random(3)
    vocabulary = [f"word{i}" for i in range(200)]
    rows = []
    for i in range(600):
        words = rng.choices(vocabulary, k=rng.randint(5, 60))
        label = int(rng.random() < 0.4)
        rows.append((i, " ".join(mark(words, label, rng)), label, label))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, a, b) for i, _, a, b in rows] + [(None, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    return docs, labels


def _junk(words, good, rng):
    return words if good else [w + "***" for w in words]


def _insult(words, toxic, rng):
    return words + [rng.choice(["foulone", "foultwo", "foulthree"])] if toxic else words


@pytest.mark.parametrize("fit,score,mark,label", [(fit_quality_model, with_quality_score, _junk, "quality"), (fit_toxicity_model, with_toxicity_score, _insult, "toxic")])
def test_held_out_accuracy(spark, fit, score, mark, label):
    docs, labels = _labelled(spark, mark)
    scored = score(docs, fit(docs, labels)).where(is_held_out()).join(labels.dropna(), "doc_id").collect()
    assert len(scored) > 100
    assert sum((r.score >= 0.5) == (r[label] == 1) for r in scored) >= 0.95 * len(scored)


def test_odd_rows_are_scored_and_columns_kept(spark):
    docs, labels = _labelled(spark, _junk)
    model = fit_quality_model(docs, labels)
    odd = spark.createDataFrame([(None, None, "a"), (1, "", "b"), (1, "", "b"), (2, "word1 " * 50_000, "c")], "doc_id long, text string, score string")
    rows = with_quality_score(odd, model).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert with_quality_score(odd.limit(0), model).count() == 0


def test_no_labels_score_one_half(spark):
    docs, labels = _labelled(spark, _junk)
    assert with_toxicity_score(docs, fit_toxicity_model(docs, labels.limit(0))).agg(F.max("score")).first()[0] == 0.5


def test_held_out_ids(spark):
    got = spark.range(200).withColumnRenamed("id", "doc_id").select("doc_id", is_held_out().alias("h")).collect()
    assert all(r.h == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in got)


def test_factorization_machine_learns_a_pair():
    # Terms 1 and 2 are harmless alone and toxic together.
    cases = [([1], 0), ([2], 0), ([1, 2], 1), ([3], 0)] * 100
    rows = [(np.array(ids, np.int32), np.ones(len(ids), np.float32)) for ids, _ in cases]
    model = train_factorization_machine(rows, np.array([y for _, y in cases], float), 8, l1=0.1, epochs=30)
    scores = model.scores(np.array([1, 2, 1, 2]), np.ones(4), np.array([0, 1, 2, 4]))
    assert scores[0] < 0.3 and scores[1] < 0.3 and scores[2] > 0.7


def test_toxic_only_together(spark):
    # Made-up texts: each of the two words says nothing alone; one without the other is harmless.
    rng = random.Random(11)
    rows = []
    for i in range(6_000):
        first, second = rng.random() < 0.5, rng.random() < 0.5
        words = rng.choices([f"word{k}" for k in range(2_000)], k=25) + ["zebra"] * first + ["quartz"] * second
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(first == second)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = with_toxicity_score(docs, fit_toxicity_model(docs, docs.drop("text"))).where(is_held_out()).collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in scored) >= 0.97 * len(scored)
