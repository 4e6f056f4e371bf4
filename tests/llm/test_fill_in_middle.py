"""Boundary sets against plain positions, and cut texts against a plain version of the rule.

All texts are made up for the test.
"""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtally.llm.boundary_set import ArrayContainer, BitmapContainer, BoundarySet, RunContainer
from playtally.llm.fill_in_middle import fill_in_middle, restore_text

ALPHABETS = {"ascii": "ab <>PSM\n", "mixed": "aé漢😀ß ", "wide": "漢字😀", "rare": "a" * 300 + "é"}


@pytest.mark.parametrize("letters", ALPHABETS.values(), ids=ALPHABETS)
@pytest.mark.parametrize("length", [0, 1, 5, 3_000, 65_536, 200_000])
def test_boundaries(letters, length):
    text = "".join(random.Random(length).choices(letters, k=length))
    data = np.frombuffer(text.encode(), np.uint8)
    want = np.cumsum([0, *[len(c.encode()) for c in text]])
    boundaries = BoundarySet(data)
    ranks = np.arange(length + 1)
    assert (boundaries.select(ranks) == want).all() and (boundaries.rank(want) == ranks).all()
    assert (boundaries.rank(np.arange(len(data) + 1)) == np.searchsorted(want, np.arange(len(data) + 1))).all()


def test_every_container_is_used():
    kinds = {type(c) for letters in ALPHABETS.values() for c in BoundarySet(np.frombuffer("".join(random.Random(1).choices(letters, k=70_000)).encode(), np.uint8)).containers}
    kinds |= {type(c) for c in BoundarySet(np.frombuffer("漢".encode() * 1_000, np.uint8)).containers}
    assert kinds == {ArrayContainer, BitmapContainer, RunContainer}


def _plain_version(doc_id, text, seed=1):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, keep, first = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    low, high = sorted((one % (len(text) + 1), other % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or keep % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if first % 100 < 20:
        return len(text), "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cut_and_restored(spark):
    rng = random.Random(8)
    texts = [None, "", "é", "<", "a<P>b", "<P", "x" * 300_000, *["".join(rng.choices(rng.choice(list(ALPHABETS.values())), k=rng.randint(0, 90))) for _ in range(600)]]
    rows = [(i if i % 50 else None, t, "kept", -1) for i, t in enumerate(texts)] + [(7, "same", "kept", -1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string, form int")
    got = fill_in_middle(docs).withColumn("restored", restore_text(F.col("output"), F.col("form"))).collect()
    assert sorted(map(repr, [(r.doc_id, r.text, r.n_chars, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got])) == sorted(
        map(repr, [(i, t, *_plain_version(i, t)) for i, t, *_ in rows])
    )
    assert all(r.restored == (r.text or "") and r.other == "kept" for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
