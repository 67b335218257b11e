"""Main text of web pages: boosted trees over the nodes of each page.

A page's block elements and text blocks are nodes.  Their tag, class and id
tokens, subtree text and link density, depth and siblings are the features.
The trees score every node, and the choice over the whole page is the one with
the largest total score in which nothing inside a dropped node is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .boosted_trees import BoostedTrees
from .page_samples import MARK, sample_pages
from .text_batches import map_texts

#: Elements whose content is no text of the page.
_SKIPPED = "script|style|title|noscript|template|svg|textarea|select|iframe|object"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SKIPPED})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)([^>"']*(?:"[^"]*"[^>"']*|'[^']*'[^>"']*)*)>|<[!?/a-zA-Z][^>]*(?:>|\Z)""",
    re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_TOKENS = re.compile(r"[a-z]+")
#: Elements inside a line of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i kbd label mark q ruby rt rp s "
                    "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content or end tag.
_EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
#: Elements that end an open one of the listed kinds when they begin.
_ENDS = {"li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("td", "th", "tr", "p"),
         "td": ("td", "th", "p"), "th": ("td", "th", "p"), "option": ("option",)}


class Page:
    """Nodes in page order, each with its parent, and the text blocks among them."""

    def __init__(self, html: str):
        self.parents, self.tags, self.names = [-1], ["page"], [()]
        self.blocks: list[tuple[int, list[str]]] = []
        self.linked = [0]
        stack, at, link, current = [0], 0, False, None
        # How many elements of each tag are open: an end tag without any is skipped at once.
        unclosed: Counter[str] = Counter()

        def add(parent: int, tag: str, names: tuple[str, ...]) -> int:
            self.parents.append(parent)
            self.tags.append(tag)
            self.names.append(names)
            self.linked.append(0)
            return len(self.tags) - 1

        def say(text: str) -> None:
            nonlocal current
            if current is None:
                if text.isspace():
                    return
                current = add(stack[-1], "text", ())
                self.blocks.append((current, []))
            self.blocks[-1][1].append(text)
            if link:
                self.linked[current] += len(text)

        for m in _MARKUP.finditer(html):
            if m.start() > at:
                say(html[at:m.start()])
            at = m.end()
            tag = m[3]
            if tag is None:
                continue
            tag = tag.lower()
            if tag == "a":
                link = not m[2]
            if tag == "br" and current is not None:
                say(" ")
            if tag in _INLINE or tag == "br":
                continue
            current, link = None, False
            if m[2]:
                while unclosed[tag]:
                    closed = self.tags[stack.pop()]
                    unclosed[closed] -= 1
                    if closed == tag:
                        break
            elif tag not in _EMPTY:
                while self.tags[stack[-1]] in _ENDS.get(tag, ("p",)):
                    unclosed[self.tags[stack.pop()]] -= 1
                names = tuple(t for found in _NAMES.findall(m[4]) for t in _TOKENS.findall("".join(found).lower())) \
                    if "=" in m[4] else ()
                stack.append(add(stack[-1], tag, names))
                unclosed[tag] += 1
        if at < len(html):
            say(html[at:])


class MainText:
    """Scores nodes with trees trained on sample pages; see :func:`trained`."""

    def __init__(self) -> None:
        self.tag_odds: dict[str, float] = {}
        self.name_odds: dict[str, float] = {}
        self.trees = BoostedTrees()

    def features(self, page: Page) -> np.ndarray:
        """One row per node."""
        n, parents = len(page.tags), page.parents
        text, links, inside, children = [0] * n, list(page.linked), [1] * n, [0] * n
        for node, pieces in page.blocks:
            text[node] = sum(map(len, pieces))
        order, own = [0] * n, text.copy()
        for i in range(1, n):
            order[i] = children[parents[i]]
            children[parents[i]] += 1
        for i in range(n - 1, 0, -1):
            p = parents[i]
            text[p] += text[i]
            links[p] += links[i]
            inside[p] += inside[i]
        tag = [self.tag_odds.get(t, 0.0) for t in page.tags]
        name = [sum(self.name_odds.get(t, 0.0) for t in names) for names in page.names]
        low_tag, low_name, high, depth = tag.copy(), name.copy(), [t + v for t, v in zip(tag, name)], [0] * n
        for i in range(1, n):
            p = parents[i]
            low_tag[i], low_name[i] = min(tag[i], low_tag[p]), min(name[i], low_name[p])
            high[i], depth[i] = max(high[i], high[p]), depth[p] + 1
        up = np.maximum(np.array(parents), 0)
        size, before = np.array(text, float), np.cumsum(own) - own
        total, siblings = max(1, text[0]), np.maximum(np.array(children)[up], 1)
        return np.stack([
            tag, name, low_tag, low_name, high, np.log1p(size), np.array(links) / np.maximum(size, 1),
            np.log1p(size / np.array(inside)), depth, siblings, np.array(order) / siblings, before / total,
            size / total, size[up] / total, np.log1p(size[up] / siblings), np.array(links)[up] / np.maximum(size[up], 1),
        ], axis=1)

    def fit(self, pages: list[str]) -> None:
        """Learns from pages whose main text begins with the mark."""
        parsed, labels = [Page(p) for p in pages], []
        tags, names = (Counter(), Counter()), (Counter(), Counter())
        for page in parsed:
            main, size = [0] * len(page.tags), [0] * len(page.tags)
            for node, pieces in page.blocks:
                size[node] = sum(map(len, pieces))
                main[node] = size[node] * any(MARK in p for p in pieces)
            for i in range(len(size) - 1, 0, -1):
                size[page.parents[i]] += size[i]
                main[page.parents[i]] += main[i]
            label = [2 * m > s for m, s in zip(main, size)]
            labels += label
            for tag, found, good in zip(page.tags, page.names, label):
                tags[good][tag] += 1
                names[good].update(set(found))
        for odds, (bad, good) in ((self.tag_odds, tags), (self.name_odds, names)):
            odds.update({k: float(np.log((good[k] + 1) / (bad[k] + 1))) for k in good | bad})
        self.trees.fit(np.concatenate([self.features(p) for p in parsed]), np.array(labels, float))

    def extract(self, pages: list[str]) -> list[str]:
        """Main text of each page, its blocks joined by line feeds."""
        parsed = [Page(p) for p in pages]
        scores = self.trees.logits(np.concatenate([self.features(p) for p in parsed])).tolist() if parsed else []
        out, first = [], 0
        for page in parsed:
            n, parents = len(page.tags), page.parents
            score = scores[first:first + n]
            first += n
            # Best total of a node's subtree if the node is kept or dropped.
            keep, drop = score, [-s for s in score]
            for i in range(n - 1, 0, -1):
                keep[parents[i]] += max(keep[i], drop[i])
                drop[parents[i]] += drop[i]
            kept = [True] * n
            for i in range(1, n):
                kept[i] = kept[parents[i]] and keep[i] > drop[i]
            texts = (" ".join(unescape("".join(pieces)).split()) for node, pieces in page.blocks if kept[node])
            out.append("\n".join(t for t in texts if t))
        return out


@cache
def trained(pages: int = 500) -> MainText:
    """An extractor fitted to invented pages."""
    model = MainText()
    model.fit(sample_pages(pages))
    return model


def extract_main_text(pages: DataFrame, model: MainText | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    ``pages`` needs these first two columns and ``html``; others are ignored.
    The text is the article without menus, headers, footers, sidebars, notices,
    adverts, forms and comments.  White space inside a block becomes one space,
    and blocks are joined by line feeds.  A null or empty page gives an empty
    text; repeated rows are extracted each.
    """
    model = model or trained()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = model.extract([h or "" for h in batch.column(2).to_pylist()])
        return pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                               names=["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html")
    kind = rows.schema["page_id"].dataType.simpleString()
    return map_texts(rows, run, f"page_id {kind}, url string, text string", text="html").withColumn(
        "n_chars", F.length("text").cast("long"))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{base_dir}/pages.parquet"))
