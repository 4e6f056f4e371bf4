"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is read into blocks of text between block-level tags. A linear classifier gives each
block a cost for either label, from the elements around it, its links, length and punctuation.
It is trained on the pages themselves: many blocks stand in elements that declare what they are,
such as an article or a navigation bar, and these teach it what text looks like anywhere else.
Neighbouring blocks, and blocks under the same parent, pay for different labels. The minimum cut
then separates the article from everything else.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from html import unescape
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.min_cut import min_cut_labels

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Za-z]+")

# Elements whose content is never text of the page.
_SILENT = frozenset("script style noscript template title svg math iframe object textarea select canvas audio video".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
# Elements and names (of classes, ids and roles) around text that is not the article.
_SIDE_ELEMENTS = frozenset("nav footer aside form button dialog menu".split())
_SIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs byline comment comments complementary contentinfo cookie cookies consent "
    "disclaimer disqus feedback footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice overlay pager pagination "
    "paywall popup promo promoted promotion related replies reply respond search share sharing sidebar signup skip social sponsor sponsored "
    "subscribe subscription tags toolbar topbar widget".split()
)
_MAIN_ELEMENTS = frozenset(["article", "main"])
_MAIN_NAMES = frozenset("article body content entry main post story text".split())
# A name with one of these parts describes the layout around several sections.
_LAYOUT_NAMES = frozenset("col columns container grid has inner layout no outer page row site with without wrap wrapper".split())

# Where training starts, and what it keeps to when few blocks are declared; positive speaks for the article.
PRIOR_WEIGHTS = {"bias": -0.5, "in_main": 3.5, "in_side": -7.0, "in_header": -3.0, "heading": 0.5, "links": -4.0, "length": 0.5, "sentence": 0.8}
NEXT_WEIGHT = 0.4
SIBLING_WEIGHT = 0.4
# The classifier is fitted on about this many pages.
TRAINING_PAGES = 5_000
# How many training blocks the declared ones count as, against one for the prior.
_EVIDENCE = 2_000.0


@dataclass
class Block:
    """Text between block-level tags, with what surrounds it."""

    parent: int
    section: str
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(unescape("".join(self.parts)).split())


def _section(name: str, attributes: str, outer: str) -> str:
    """The kind of section that an element's text is in: main, side, header or none."""
    words = [_WORD.findall(w.lower()) for m in _NAMES.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").split()] if attributes else []
    words = [w for w in words if w and not _LAYOUT_NAMES.intersection(w)]
    side = name in _SIDE_ELEMENTS or any(w[0] in _SIDE_NAMES or w[-1] in _SIDE_NAMES for w in words)
    if outer == "side" or (side and name not in ("html", "body", "main")):
        return "side"
    if name in _MAIN_ELEMENTS or any(_MAIN_NAMES.intersection(w) for w in words):
        return "main"
    return "header" if name == "header" and outer != "main" else outer


def page_blocks(html: str) -> list[Block]:
    """All text blocks in page order."""
    blocks: list[Block] = []
    stack: list[tuple[str, int, str]] = [("", 0, "")]
    links = serial = 0
    block: Block | None = None
    at = 0

    def add(text: str) -> None:
        nonlocal block
        if text:
            if block is None:
                if text.isspace():
                    return
                block = Block(stack[-1][1], stack[-1][2], any(s[0] in ("h1", "h2", "h3", "h4", "h5", "h6") for s in stack[-3:]))
                blocks.append(block)
            block.parts.append(text)
            if links:
                block.linked += len(text)

    while (found := _MARKUP.search(html, at)) is not None:
        add(html[at : found.start()])
        at = found.end()
        name = (found[2] or found[5] or "").lower()
        if not name:
            continue
        closing, attributes = found[1] or found[4], found[3] or found[6] or ""
        if name == "br":
            add(" ")
        elif name == "a":
            links = 0 if closing else 1
        elif name in _SILENT:
            if not closing and not attributes.endswith("/"):
                end = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif name in _INLINE or name in _VOID:
            if name == "hr":
                block = None
        elif closing:
            block = None
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        else:
            block = None
            if stack[-1][0] == "p" or (stack[-1][0] == name and name in ("li", "dt", "dd", "tr", "td", "th", "option")):
                stack.pop()
            if name in ("body", "article", "main", "section", "nav", "footer", "aside", "header"):
                links = 0
            serial += 1
            # Paragraphs, headings and list items are siblings under their container.
            parent = stack[-1][1] if name in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "td", "th", "tr") else serial
            stack.append((name, parent, _section(name, attributes, stack[-1][2])))
    add(html[at:])
    return blocks


def _features(block: Block, text: str) -> list[float]:
    """What the classifier sees of a block, in the order of its weights."""
    section = [float(block.section == kind) for kind in ("main", "side", "header")]
    return [1.0, *section, float(block.heading), min(1.0, block.linked / len(text)), math.log10(1 + len(text)), float(text[-1] in ".!?…。\"”»")]


def _declared_blocks(pages: DataFrame, html_col: str) -> np.ndarray:
    """Features, rounded to a tenth, of the blocks in declared sections, and how often each occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[tuple[float, ...]] = Counter()
            for html in batch.column(0):
                for block in page_blocks(html.as_py() or ""):
                    if block.section and (text := block.text()):
                        found[tuple(round(f, 1) for f in _features(block, text))] += 1
            yield pa.RecordBatch.from_arrays([pa.array([list(f) for f in found], pa.list_(pa.float64())), pa.array(found.values(), pa.int64())], ["features", "blocks"])

    blocks = pages.select(html_col).mapInArrow(run, "features array<double>, blocks long")
    rows = blocks.groupBy("features").agg(F.sum("blocks").alias("blocks")).collect()  # rounding leaves a few thousand kinds
    return np.array([[*row["features"], row["blocks"]] for row in sorted(rows)]).reshape(-1, len(PRIOR_WEIGHTS) + 1)


def fit_block_weights(pages: DataFrame, html_col: str = "html", sample: int = TRAINING_PAGES) -> list[float]:
    """Train the block classifier on about ``sample`` of the ``pages`` by logistic regression.

    A block in a declared section is an example twice, with its section shown and hidden, so the
    other features learn to do without it. Both labels weigh the same. Without declared
    sections of both kinds the weights stay at their prior.
    """
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    count = pages.count()
    blocks = _declared_blocks(pages.sample(min(1.0, sample / count), seed=1) if count else pages, html_col)
    shown, blocks_of_kind, label = blocks[:, :-1], blocks[:, -1], blocks[:, 1]
    if len(set(label)) < 2:
        return prior.tolist()
    hidden = shown.copy()
    hidden[:, 1:4] = 0.0
    totals = np.array([blocks_of_kind[label == kind].sum() for kind in (0.0, 1.0)])
    weight = np.tile(_EVIDENCE / 4 * blocks_of_kind / totals[label.astype(int)], 2)
    x, y, w = np.concatenate([shown, hidden]), np.tile(label, 2), prior.copy()
    # The curvature never exceeds this bound, so every step improves the fit.
    curvature = (x * (weight / 4)[:, None]).T @ x + np.eye(len(prior))
    for _ in range(500):
        missed = weight * (1 / (1 + np.exp(-(x @ w))) - y)
        w -= np.linalg.solve(curvature, x.T @ missed + w - prior)
    return w.tolist()


def main_text(html: str, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())) -> str:
    """The article of a page, its blocks joined by one space; empty if there is none."""
    blocks = [(block, text) for block in page_blocks(html) if (text := block.text())]
    edges, last = [], {}
    for i, (block, _) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT_WEIGHT))
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLING_WEIGHT))
        last[block.parent] = i
    costs = [sum(map(mul, weights, _features(*block))) for block in blocks]
    return " ".join(text for (_, text), kept in zip(blocks, min_cut_labels(costs, edges), strict=True) if kept)


def with_main_text(pages: DataFrame, html_col: str = "html", weights: Sequence[float] | None = None) -> DataFrame:
    """Replace ``html_col`` of every row of ``pages`` by the page's ``text`` and its ``n_chars``.

    Other columns are kept, but for those of these two names. Pages are read whole. A null or empty page, and one without an article, has an empty text.
    The block classifier is trained on ``pages`` unless its ``weights`` are given.
    """
    weights = fit_block_weights(pages, html_col) if weights is None else weights
    pages = pages.drop("text", "n_chars") if html_col not in ("text", "n_chars") else pages
    place = pages.columns.index(html_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", weights) for html in batch.column(place)]
            others = [c for i, c in enumerate(batch.columns) if i != place]
            names = [n for i, n in enumerate(batch.schema.names) if i != place]
            yield pa.RecordBatch.from_arrays([*others, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], [*names, "text", "n_chars"])

    others = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema.fields if f.name != html_col)
    return pages.mapInArrow(run, f"{others}, text string, n_chars long" if others else "text string, n_chars long")
