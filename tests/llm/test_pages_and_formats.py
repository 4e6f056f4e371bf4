"""Page text, archives, fingerprints and preference formatting on rows made up for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import zlib
from itertools import product
from pathlib import Path

from pyspark.sql import functions as F

from playtally.llm import phrase_fingerprint
from playtally.llm.min_cut import min_cut_labels
from playtally.llm.page_text import PRIOR_WEIGHTS, fit_block_weights, main_text, with_main_text
from playtally.llm.phrase_fingerprint import edited_fingerprints, lz_phrases
from playtally.llm.preference_format import format_preferences
from playtally.llm.queries import archived_pages
from playtally.llm.web_archives import assemble_captures, read_records, resolve_revisits, write_archives

# A made-up page with every kind of text that is not the article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="page with-sidebar"><header><div>Site</div>
<nav><ul><li><a href=x>Home</a></li></ul></nav></header><div class="cookie-notice">We use cookies to improve your visit. Accept.</div>
<div class="sidebar"><h3>Popular</h3><p>Some long teaser text about something else entirely.</p></div>
<div class="content"><h1>Title of it</h1><p>First para<b>graph</b> with &lt;text&gt; &amp; more, long enough to count.</p>
<div class="ad">Buy now! Great offer, only today for you.</div><p>Second&nbsp;paragraph.<br>Line<ul><li>One item</ul><form>Your mail <button>Go</button></form></div>
<section class="comments"><article><p>I really disagree with all of this text.</p></article></section><script>var a = "</p>";</script>
<footer>&copy; Site. All rights reserved.</footer>"""


def test_main_text_of_a_page(spark):
    want = "Title of it First paragraph with <text> & more, long enough to count. Second paragraph. Line One item"
    assert main_text(PAGE) == want
    pages = spark.createDataFrame([(1, PAGE, "old", 5), (None, None, None, None), (2, "", "", 0), (2, "<", "", 0)], "page_id long, html string, text string, n_chars int")
    rows = with_main_text(pages).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in rows[:3]] == [(1, want, len(want)), (None, "", 0), (2, "", 0)] and len(rows) == 4
    assert with_main_text(pages.limit(0)).count() == 0


def test_block_classifier_learns_from_declared_sections(spark):
    rng = random.Random(4)

    def words(count):
        return " ".join(rng.choices(["lorem", "ipsum", "dolor", "sit", "amet"], k=count)).capitalize()

    def page(article, menu, foot):
        links = "".join(f"<li><a href=x>{words(1)}</a></li>" for _ in range(8))
        body = "".join(f"<p>{words(rng.randint(15, 60))}.</p>" for _ in range(6))
        return f"<{menu}><ul>{links}</ul></{menu}><{article}>{body}</{article}><{foot}>{words(4)}</{foot}>", body

    declared = spark.createDataFrame([(page("article", "nav", "footer")[0],) for _ in range(40)] + [(None,)], "html string")
    weights = fit_block_weights(declared)
    assert fit_block_weights(declared) == weights != list(PRIOR_WEIGHTS.values())
    for _ in range(20):
        html, body = page("div", "div", "div")
        assert main_text(html, weights) == body.replace("</p><p>", " ").removeprefix("<p>").removesuffix("</p>")
    assert fit_block_weights(declared.limit(0)) == list(PRIOR_WEIGHTS.values())


def test_min_cut_is_the_cheapest_labelling():
    rng = random.Random(6)
    for _ in range(60):
        count = rng.randint(1, 7)
        costs = [rng.uniform(-3, 3) for _ in range(count)]
        edges = [(i, rng.randrange(count), rng.random() * 2) for i in range(count) if count > 1]
        edges = [e for e in edges if e[0] != e[1]]

        def price(labels, costs=costs, edges=edges):
            own = sum(max(c, 0) if not on else max(-c, 0) for c, on in zip(costs, labels, strict=True))
            return own + sum(w for i, j, w in edges if labels[i] != labels[j])

        assert abs(price(min_cut_labels(costs, edges)) - min(map(price, product([False, True], repeat=count)))) < 1e-6


def test_minimum_cut_of_a_long_page():
    rng = random.Random(7)
    costs = [(1 if i // 50 % 2 else -1) * rng.uniform(-0.2, 1) for i in range(100_000)]
    labels = min_cut_labels(costs, [(i - 1, i, 0.4) for i in range(1, len(costs))])
    # On a chain the cheapest labelling is found step by step.
    off = on = 0.0
    for cost in costs:
        off, on = min(off, on + 0.4) + max(cost, 0), min(on, off + 0.4) + max(-cost, 0)
    own = sum(max(c, 0) if not kept else max(-c, 0) for c, kept in zip(costs, labels, strict=True))
    assert abs(own + 0.4 * sum(a != b for a, b in zip(labels, labels[1:], strict=False)) - min(off, on)) < 1e-3


def test_neighbours_decide_about_a_doubtful_block():
    # The same line with a link is part of an article, or of a list of links.
    doubtful, sentence = "<p>There is more in <a href=x>our report</a> of May</p>", "<p>" + "word " * 40 + "end.</p>"
    links = "<p><a href=x>Some other page</a></p>"
    assert "There is more in our report of May" in main_text(f"<div>{sentence}{doubtful}{sentence}</div>")
    assert main_text(f"<div>{links}{doubtful}{links}</div>") == ""


def test_archives_round_trip(spark, scratch):
    tricky = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nü"
    rows = [(1, "http://a/", tricky), (5, "http://b/\r\nX: y", tricky), (3, None, tricky), (4, "u", None), (6, "u", ""), (None, "u", "alone"), (8, "u", "z"), (8, "u", "z")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/w")
    captures = resolve_revisits(assemble_captures(read_records(spark, f"{scratch}/w"))).collect()
    assert all(c.request and c.metadata for c in captures)
    got = sorted(((c.page_id, c.response.record_type, c.refers_to, c.response.payload_bytes, c.response.payload_digest) for c in captures), key=str)

    def row(page, text, kind="response", refers=None):
        data = text.encode()
        return page, kind, refers, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode()

    want = [row(1, tricky, "revisit", 5), row(3, tricky, "revisit", 5), row(5, tricky), row(4, "", "revisit", 6), row(6, ""), row(None, "alone"), row(8, "z"), row(8, "z")]
    assert got == sorted(want, key=str)
    assert next(bytes(c.response.payload) for c in captures if c.page_id == 5) == tricky.encode()
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")


def test_archived_pages_of_a_table(spark, data_dir):
    digests = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet").collect()}
    keepers: dict[bytes, int] = {}
    for page, payload in digests.items():
        keepers[payload] = max(page, keepers.get(payload, page))
    want = []
    for page, payload in digests.items():
        own = keepers[payload] == page
        want.append((page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response" if own else "revisit", None if own else keepers[payload]))
    assert sorted(map(tuple, archived_pages(spark, f"{data_dir}/sf0.001").collect())) == sorted(want)


def test_every_record_is_a_gzip_member(spark, scratch):
    # Files of a few records, and a page too long for one member.
    rng = random.Random(9)
    pages = {i: "".join(rng.choices("abcdefgh <>", k=300)) for i in range(20)} | {20: "long " * 4_000_000}
    write_archives(spark.createDataFrame([(i, "u", t) for i, t in pages.items()], "page_id long, url string, html string").coalesce(1), f"{scratch}/w", file_bytes=2_000)
    files = [f.read_bytes() for f in Path(f"{scratch}/w").glob("part-*")]
    assert len(files) > 5 and sum(len(f) > 2_000 for f in files) == 1
    starts = 0
    for rest in files:
        while rest:
            member = zlib.decompressobj(31)
            starts += member.decompress(rest).startswith(b"WARC/1.1\r\n")
            assert member.eof
            rest = member.unused_data
    assert starts == 3 * len(pages)
    payloads = read_records(spark, f"{scratch}/w").where("payload IS NOT NULL").select(F.sha2("payload", 256)).collect()
    assert sorted(r[0] for r in payloads) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in pages.values())


def test_captures_are_assembled_along_chains(spark, scratch):
    def record(kind, name, *named, block="HTTP/1.1 200 OK\r\n\r\nhello"):
        others = "".join(f"WARC-Concurrent-To: <{n}>\r\n" for n in named)
        return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\n{others}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()

    # Made-up archives of other writers: chains, records that name each other or several, lone records.
    chain = record("request", "q1") + record("response", "r1", "q1") + record("metadata", "m1", "r1")
    mutual = record("response", "r2", "q2") + record("request", "q2", "r2")
    several = record("request", "q3") + record("response", "r3") + record("metadata", "m3", "q3", "r3")
    Path(f"{scratch}/a.warc").write_bytes(record("warcinfo", "w") + chain + record("response", "r4"))
    Path(f"{scratch}/b.warc.gz").write_bytes(gzip.compress(mutual + several))
    captures = assemble_captures(read_records(spark, scratch)).collect()
    parts = [tuple(bool(p) for p in (c.request, c.response, c.metadata)) for c in captures]
    assert sorted(parts) == sorted([(True, True, True)] * 2 + [(True, True, False), (False, True, False), (False, False, False)])


def test_fingerprints_follow_the_next_document(spark, monkeypatch):
    monkeypatch.setattr(phrase_fingerprint, "RANGE_DOCUMENTS", 7)
    rng = random.Random(8)
    texts = {i * 3: " ".join(rng.choices(["ab", "cde", "fghi", "ü", "jk"], k=rng.choice([0, 1, 50, 400]))) for i in range(50)}
    texts[21] = texts[24]
    rows = {r.doc_id: r for r in edited_fingerprints(spark.createDataFrame([(i, t, 1.0) for i, t in texts.items()], "doc_id long, text string, near_next double")).collect()}
    ids = sorted(texts, reverse=True)
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        cut = len(texts[i]) // 3
        edited = texts[i][: len(texts[i]) - cut] + texts[after][:cut]
        assert rows[i].n_chars == len(texts[i]) and rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[21].fingerprint == rows[24].fingerprint and rows[24].near_next == 1
    odd = spark.createDataFrame([(None, None), (None, "x"), (1, "y"), (1, "y")], "doc_id long, text string")
    assert edited_fingerprints(odd).count() == 4 and edited_fingerprints(odd.limit(0)).count() == 0
    assert lz_phrases("aaabab") == ["a", "aa", "b", "ab"]


def test_preferences_share_a_prompt_and_mask_the_rest(spark):
    turns = "pair_id long, turn int, role string, text string, start int"
    chosen = spark.createDataFrame([(1, 0, "user", "Hi", 0), (1, 1, "assistant", "Good", 0), (1, 2, "user", "Bye", 0), (2, 0, None, None, 0), (2, 0, None, None, 0), (None, 0, "user", "x", 0), (3, 0, "user", "Only one side", 0), (4, 0, "user", "Hi", 0)], turns)
    rejected = spark.createDataFrame([(1, 0, "user", "Hi", 0), (1, 1, "assistant", "Bad one", 0), (2, 0, "user", "", 0), (4, 0, "user", "Hi", 0), (4, 1, "assistant", "Longer", 0)], turns)
    rows = format_preferences(chosen, rejected).collect()
    segments = {}
    for r in sorted(rows, key=lambda r: r.start):
        text = segments.get((r.pair_id, r.segment), "")
        assert r.start == len(text)
        segments[r.pair_id, r.segment] = text + r.rendered
    assert set(segments) == {(pair, side) for pair in range(1, 5) for side in ("chosen", "rejected")} | {(1, "prompt"), (2, "prompt"), (4, "prompt")}
    assert {key for key, text in segments.items() if not text} == {(2, "chosen"), (2, "rejected"), (3, "rejected"), (4, "chosen")}
    learned = {(r.pair_id, r.segment): segments[r.pair_id, r.segment][r.learn_from : r.learn_to] for r in rows if r.learn_from is not None}
    assert learned == {(1, "chosen"): "Good", (1, "rejected"): "Bad one", (4, "rejected"): "Longer"}
    assert format_preferences(chosen.limit(0), rejected.limit(0)).agg(F.count("*")).first()[0] == 0
