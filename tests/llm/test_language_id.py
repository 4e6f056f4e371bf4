"""Language identification against a plain version of the rule, on made-up languages."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from playtally.llm.language_id import LONGEST_NGRAM, SMOOTHING, fit_language_model, in_held_out_fifth, with_language

SOUNDS = {"aa": ["ka", "to", "ri"], "bb": ["ße", "ün", "ga"], "cc": ["xo", "漢", "to"]}
SCHEMA = "doc_id long, text string, lang string, score string"


def _text(rng, language, words):
    return "".join("".join(rng.choices(SOUNDS[language], k=rng.randint(1, 4))).title() + rng.choice([" ", ", ", "\n", " 12-"]) for _ in range(words))


def _rows(count, words):
    rng = random.Random(4)
    return [(i, _text(rng, language, rng.randint(0, words)), language, "") for i in range(count) for language in [rng.choice(list(SOUNDS))]]


def _words(text):
    return re.findall(r"[^\W\d_]+", (text or "").lower())


def _grams(word, length):
    word = f" {word} "
    return [(length, word[i : i + length]) for i in range(len(word) - length + 1)]


class PlainModel:
    def __init__(self, rows):
        counts = {language: Counter() for language in SOUNDS}
        for _, text, language, _ in rows:
            for word in _words(text):
                counts[language].update([(0, word), *(g for n in range(1, LONGEST_NGRAM + 1) for g in _grams(word, n))])
        total = sum(counts.values(), Counter())
        known = [term for term, count in total.items() if count > 1]
        sizes = {(language, n): sum(counts[language][t] for t in known if t[0] == n) for language in SOUNDS for n in range(LONGEST_NGRAM + 1)}
        self.scores = {t: [math.log(counts[x][t] + SMOOTHING) - math.log(sizes[x, t[0]] + SMOOTHING * len(known)) for x in SOUNDS] for t in known}

    def predict(self, text):
        sums = [0.0] * len(SOUNDS)
        for word in _words(text):
            for terms in ([(0, word)], *(_grams(word, n) for n in range(LONGEST_NGRAM, 0, -1))):
                found = [self.scores[t] for t in terms if t in self.scores]
                if found:
                    sums = [s + sum(column) / len(found) for s, column in zip(sums, zip(*found, strict=True), strict=True)]
                    break
        best = max(sums)
        return list(SOUNDS)[sums.index(best)], 1 / sum(math.exp(s - best) for s in sums)


def test_same_as_plain_version(spark):
    train = _rows(60, 12)
    model, plain = fit_language_model(spark.createDataFrame(train, SCHEMA)), PlainModel(train)
    rng = random.Random(9)
    texts = [_text(rng, language, words) for language in SOUNDS for words in (1, 1, 1, 2, 5, 30)] + ["Kaxyz", "ßß qq", "qqq"]
    got = with_language(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA), model).collect()
    for row in got:
        if _words(row.text):
            language, score = plain.predict(row.text)
            assert abs(row.score - score) < 1e-9 and (row.lang_pred == language or score < 0.5)


def test_held_out_accuracy(spark):
    docs = spark.createDataFrame(_rows(600, 40), SCHEMA).where(F.length("text") > 20)
    scored = with_language(docs, fit_language_model(docs.where(~in_held_out_fifth()))).where(in_held_out_fifth()).collect()
    assert len(scored) > 80 and all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in scored)
    assert sum(r.lang_pred == r.lang for r in scored) >= 0.98 * len(scored)


def test_odd_rows(spark):
    docs = spark.createDataFrame(_rows(50, 20) + [(None, "ka", None, None), (None, None, "aa", None)], SCHEMA)
    model = fit_language_model(docs)
    odd = [(1, None, "aa", "x"), (1, "", None, "x"), (1, "", None, "x"), (None, "12 - \n", None, None), (2, "katori " * 50_000, "aa", None)]
    got = with_language(spark.createDataFrame(odd, SCHEMA), model)
    assert got.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    assert sorted((r.lang_pred, r.score) for r in got.collect()) == [("aa", 1.0), *[("und", 0.0)] * 4]
    assert with_language(docs.limit(0), model).count() == 0
    unlabelled = fit_language_model(docs.where("lang is null"))
    assert {(r.lang_pred, r.score) for r in with_language(docs, unlabelled).collect()} == {("und", 0.0)}
