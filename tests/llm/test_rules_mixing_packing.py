"""Quality rules, mixing and packing on rows made up for the test."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playtally.llm import sequence_packing, source_mixing
from playtally.llm.best_fit_plan import plan_packing
from playtally.llm.line_rules import document_verdicts, keep_good_documents
from playtally.llm.sequence_packing import pack_documents
from playtally.llm.source_mixing import mix_documents

DOCS = "doc_id long, text string, lang string, source string, kept string, length int"


def _words(rng, count):
    return " ".join(f"t{rng.randrange(5_000)}" for _ in range(count))


def test_counts_and_boilerplate(spark):
    rng = random.Random(2)
    notice = _words(rng, 60)
    rows = [(i, f"{notice}\n{_words(rng, 3)}", "en", "a", "k", 1) for i in range(30)]  # almost only the notice
    rows += [(100 + i, f"{notice}\n{_words(rng, 300)}", "en", "a", "k", 1) for i in range(30)]  # articles with it
    rows += [(200 + i, notice, "en", "b", "k", 1) for i in range(20)]  # copies of one text elsewhere
    rows += [(300, None, None, None, None, None), (301, "", "en", "a", "", 0), (None, "x | y\nx | y\n\nz " + "q w e " * 40, "en", None, "", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    verdicts = {r.doc_id: r for r in document_verdicts(docs).collect()}
    assert not any(verdicts[i].kept for i in range(30))
    assert all(verdicts[i].kept for i in [*range(100, 130), *range(200, 220)])
    assert verdicts[300].n_words == 0 and verdicts[300].base_failed
    odd = verdicts[None]
    assert (odd.n_words, odd.word_chars, odd.n_symbols, odd.n_dup_lines, odd.n_repeat_words) == (127, 127, 2, 1, 126)
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns and kept.count() == 50
    assert document_verdicts(docs.limit(0)).count() == 0


def test_kept_documents_lose_shared_lines_only(spark):
    rng = random.Random(12)
    notices, rows, want = [_words(rng, 12), "Share  this page", "© ACME\r"], [], {}
    for i in range(30):
        own = [_words(rng, 70), "", f" {_words(rng, 5)} ", notices[0] + " but changed"][: rng.choice([3, 3, 3, 4]) if i < 8 else 3]
        lines = own + rng.sample([*notices, "share this\tpage "], 3)
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines), "en", "a", "k", 1))
        want[i] = "\n".join(line for line in lines if line in own)
    rows += [(99, "\n".join([_words(rng, 60), notices[0]]), "en", "b", "k", 1)]  # another host
    want[99] = rows[-1][1]
    assert {r.doc_id: r.text for r in keep_good_documents(spark.createDataFrame(rows, DOCS)).collect()} == want


def test_counts_equal_a_plain_version(spark):
    rng = random.Random(13)
    texts = ["".join(rng.choices(["a", "b", "c ", " ", "\n", "\r\n", "é#", "|", "\u00a0"], k=rng.randint(0, 120))) for _ in range(300)] + ["x y z " * 40_000, None]
    got = {r.doc_id: r for r in document_verdicts(spark.createDataFrame([(i, t, "en", "a", "k", 1) for i, t in enumerate(texts)], DOCS)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


@pytest.mark.parametrize("notice_words,own_words,pages", [(60, 3, 100), (200, 10, 200)])
def test_host_of_notice_pages_only(spark, notice_words, own_words, pages):
    rng = random.Random(5)
    notice = "\n".join(_words(rng, notice_words // 4) for _ in range(4))
    rows = [(i, f"{notice}\n{_words(rng, own_words)}", "en", "a", "k", 1) for i in range(pages)]
    assert keep_good_documents(spark.createDataFrame(rows, DOCS)).count() == 0


def test_line_limit_does_not_depend_on_host_size(spark):
    rng = random.Random(7)
    notice = _words(rng, 60)
    pages = [(i, f"{notice}\n{_words(rng, 3)}", "en", "a", "k", 1) for i in range(12)]
    others = [(100 + i, _words(rng, 50), "en", "a", "k", 1) for i in range(3_000)]
    for rows, kept in ((pages, 0), (pages + others, 3_000)):
        assert keep_good_documents(spark.createDataFrame(rows, DOCS)).count() == kept


def test_near_copies_count_once(spark):
    rng = random.Random(6)
    article = [_words(rng, 60).split(" ") for _ in range(5)]
    rows = [(0, "\n".join(map(" ".join, article)), "en", "a", "k", 1)]
    for i in range(1, 80):
        edited = [list(line) for line in article]
        edited[rng.randrange(5)][rng.randrange(60)] = f"edit{i}"
        rows.append((i, "\n".join(map(" ".join, edited)), "en", "a", "k", 1))
    assert keep_good_documents(spark.createDataFrame(rows, DOCS)).count() == 80


def test_mix_follows_weights_and_budget(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "RANGE_DOCUMENTS", 20)
    rows = [(i, "w " * 10, "en" if i < 900 else "de", f"s{i % 3}", "k", 1) for i in range(1_200)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mix_documents(docs, {"lang": {"en": 1, "de": 1}}, budget_share=0.4)
    by_lang = {r["lang"]: r["count"] for r in mixed.groupBy("lang").count().collect()}
    assert abs(by_lang["en"] - 240) <= 3 and abs(by_lang["de"] - 240) <= 3
    # German fills two epochs at most; English takes the rest.
    whole = mix_documents(docs, {"lang": {"en": 1, "de": 3}}, budget_share=1.0)
    by_lang = {r["lang"]: r["count"] for r in whole.groupBy("lang").count().collect()}
    assert by_lang["de"] == 600 and abs(by_lang["en"] - 600) <= 3
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, mix_documents(docs.repartition(7), {"lang": {"en": 1, "de": 3}}).collect()))


def test_mix_odd_rows(spark):
    rows = [(1, None, None, None, None, 1), (1, None, None, None, None, 1), (None, "a b", "en", None, "x", 2), (2, "", "en", "s", "x", 2)]
    docs = spark.createDataFrame(rows, DOCS)
    assert mix_documents(docs, {}).select(docs.columns).distinct().count() == 3
    assert mix_documents(docs.limit(0), {}).count() == 0


def test_plan_fills_bins_without_overlap_and_no_worse_than_best_fit():
    rng = random.Random(1)
    for _ in range(200):
        capacity = rng.choice([10, 17, 50, 200])
        counts = {rng.randint(1, capacity): rng.randint(1, 30) for _ in range(rng.randint(0, 20))}
        plan, bins = plan_packing(counts, capacity), defaultdict(list)
        for size, count in counts.items():
            for b, offset in zip(*plan.locate(np.full(count, size), np.arange(count)), strict=True):
                bins[b].append((offset, size))
        for items in bins.values():
            ends = np.cumsum([size for _, size in sorted(items)])
            assert [o for o, _ in sorted(items)] == [0, *ends[:-1]] and ends[-1] <= capacity
        rooms: list[int] = []
        for size in sorted((s for s, n in counts.items() for _ in range(n)), reverse=True):
            room = min((r for r in rooms if r >= size), default=capacity)
            if room in rooms:
                rooms.remove(room)
            rooms.append(room - size)
        assert len(bins) == plan.bins <= len([r for r in rooms if r < capacity])


@pytest.mark.parametrize("length,group", [(64, 500_000), (64, 10)])
def test_packed_ids_are_those_of_the_tokenizer(spark, monkeypatch, length, group):
    monkeypatch.setattr(sequence_packing, "GROUP_PIECES", group)
    rng = random.Random(4)
    texts = [None, "", " \n ", "Héllo, WORLD's end x\n\n#1", "é <|endoftext|> y", *[_words(rng, rng.choice([1, 9, 40, 200])) for _ in range(60)]]
    docs = spark.createDataFrame([(i // 2, t, "en", "s", "k", 1) for i, t in enumerate(texts)], DOCS)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, want = Tokenizer.from_file(file), []
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), length):
            part = ids[at : at + length]
            want.append((i // 2, at // length, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    packed = pack_documents(docs, file, length).collect()
    assert sorted(tuple(r)[:5] for r in packed) == sorted(want)
    for key in {r.sequence_id for r in packed}:
        items = sorted((r.offset, r.length) for r in packed if r.sequence_id == key)
        assert [o for o, _ in items] == [sum(n for _, n in items[:k]) for k in range(len(items))]
    assert pack_documents(docs.limit(0), file, length).agg(F.count("*")).first()[0] == 0
