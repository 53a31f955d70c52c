"""Main text of web pages by minimum-cut labelling.

A page is read into blocks, the runs of text between the starts and ends of block elements. A
classifier scores each block from the elements around it, its links, length and punctuation; the
score becomes the capacity to one of two terminals, content or boilerplate. Neighbouring blocks, and
neighbouring blocks of one parent element, are joined by smoothness edges, which are weak where the elements
around the two say different things. The minimum cut
separates the terminals at the least total cost, so a block with weak evidence of its own, such as a short
line in a page of plain ``div`` elements, goes with the blocks around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never shown as part of a page.
UNSEEN = {"head", "script", "style", "noscript", "template", "title", "iframe", "object", "svg", "canvas",
          "audio", "video", "select", "textarea", "datalist"}
#: Elements that hold boilerplate and elements that hold the article.
BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "fieldset"}
CONTENT_TAGS = {"article", "main"}
#: Parts of class names, ids and roles that say the same.
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion",
    "banner", "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "toolbar", "header", "masthead",
    "footer", "contentinfo", "sidebar", "aside", "complementary", "widget", "related", "recommended", "cookie",
    "cookies", "consent", "gdpr", "notice", "notices", "alert", "disclaimer", "popup", "modal", "dialog", "overlay",
    "newsletter", "subscribe", "subscription", "signup", "login", "search", "form", "share", "sharing", "social",
    "comment", "comments", "commentlist", "disqus", "replies", "respond", "pagination", "pager", "tags", "copyright"}
#: First parts of class names that sort an article under a topic and say nothing of the element.
TOPIC_NAMES = {"category", "tag", "topic", "term", "type", "format", "status", "section"}
CONTENT_NAMES = {"article", "content", "main", "body", "post", "entry", "story", "text"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "input", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: A start of one of the values ends an open element of the key.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}
_TOKEN = re.compile(
    r"<!--.*?-->|<!--.*|<[!?][^>]*+>|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)"
    r"(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>", re.DOTALL)
_RAW = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in ("script", "style", "textarea", "title", "iframe",
                                                                  "noscript")}
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Evidence that an element gives for the blocks in it, by its tag and by its names.
BOILERPLATE_TAG, BOILERPLATE_NAME, CONTENT_NAME, CONTENT_TAG = -8.0, -6.0, 3.0, 4.0
#: Elements whose text is likely running text; bare text of the page is taken as such too.
PARAGRAPHS = {"p", "blockquote", "pre", "h1", "h2", "h3", "h4", "h5", "h6", "", "html", "body"}
#: Part of a smoothness edge that remains between blocks with different evidence around them.
CONTRAST = 0.15


@dataclass
class Block:
    """A run of text in one block element."""

    parent: int
    tag: str
    evidence: float
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _named(name: str, in_content: bool) -> float:
    """What one class name, id or role says; in an element for content, only its first part can speak against it."""
    parts = [p.lower() for p in _PART.findall(name)]
    if not parts or parts[0] in TOPIC_NAMES or not {"with", "has", "no", "without"}.isdisjoint(parts):
        return 0.0
    if parts[0] in BOILERPLATE_NAMES or parts[-1] in BOILERPLATE_NAMES and not in_content:
        return BOILERPLATE_NAME
    return CONTENT_NAME if parts[0] in CONTENT_NAMES or parts[-1] in CONTENT_NAMES else 0.0


@lru_cache(maxsize=4096)
def _evidence(tag: str, attributes: str) -> float | None:
    """Below 0 for an element of boilerplate, above for one of content, 0 for others, None for one not shown."""
    if tag in UNSEEN:
        return None
    names: list[str] = []
    for match in _ATTRIBUTE.finditer(attributes):
        key, value = match[1].lower(), match[2] or match[3] or match[4] or ""
        if key == "hidden" or key == "aria-hidden" and value.lower() == "true" or key == "style" and _NOT_DISPLAYED.search(value):
            return None
        if key in ("class", "id", "role"):
            names += value.split()
    if tag in BOILERPLATE_TAGS:
        return BOILERPLATE_TAG
    if tag in ("html", "body"):
        return 0.0
    said = [0.0, *(_named(name, tag in CONTENT_TAGS) for name in names)]
    against, favour = min(said), max(said)
    if tag in CONTENT_TAGS:
        return against or CONTENT_TAG
    return 0.0 if against and favour else against or favour


def read_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, without those that have no text."""
    blocks: list[Block] = []
    # Open elements: tag, number, evidence of it and all around it (boilerplate wins), inside a link, parent's number.
    stack: list[tuple[str, int, float | None, bool, int]] = [("", 0, 0.0, False, 0)]
    block: Block | None = None
    number = at = 0

    def add(raw: str) -> None:
        nonlocal block
        if not raw or stack[-1][2] is None:
            return
        text = unescape(raw) if "&" in raw else raw
        if block is None:
            if text.isspace():
                return
            holder = next(x for x in reversed(stack) if x[0] not in INLINE)
            block = Block(holder[4], holder[0], stack[-1][2])
            blocks.append(block)
        block.parts.append(text)
        if stack[-1][3]:
            block.linked += len(text)

    tags_end = html.rfind(">") + 1
    while match := _TOKEN.search(html, at, tags_end):
        add(html[at:match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE and tag != "br":
            block = None
        if match["close"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
            continue
        if tag == "br":
            add(" ")
        if tag in VOID:
            continue
        if tag not in INLINE:
            ends = CLOSED_BY.get(tag, ())
            while len(stack) > 1 and (stack[-1][0] in INLINE or stack[-1][0] == "p" or stack[-1][0] in ends):
                stack.pop()
        attributes = match["attributes"]
        own, around = _evidence(tag, attributes), stack[-1][2]
        number += 1
        if own is not None and around is not None:
            own = min(own, around) if min(own, around) < 0 else own or around
        else:
            own = None
        if tag in _RAW:
            end = _RAW[tag].search(html, at)
            at = end.end() if end else len(html)
        elif not attributes.endswith("/") or tag not in ("path", "g", "use"):
            stack.append((tag, number, own, stack[-1][3] or tag == "a", stack[-1][1]))
    add(html[at:])
    for found in blocks:
        found.text = " ".join("".join(found.parts).split())
    return [b for b in blocks if b.text]


def score(block: Block) -> float:
    """Evidence that a block is content (above 0) or boilerplate."""
    length = len(block.text)
    links = min(1.0, block.linked / length)
    sentence = 0.6 if block.text[-1] in ".!?…»\"”" else 0.0
    running = 1.0 if block.tag in PARAGRAPHS else 0.0
    return block.evidence - 0.6 + running + min(2.5, length / 60) + sentence - 4.0 * links


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node is on the content side of the minimum cut.

    A node whose own score outweighs all of its edges keeps its side in every minimum cut, so it is
    settled first and its edges pass to its neighbours' scores. What remains is cut by maximum flow.
    """
    near: list[dict[int, float]] = [{} for _ in scores]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    scores = list(scores)
    side: list[bool | None] = [None] * len(scores)
    waiting = list(range(len(scores)))
    while waiting:
        node = waiting.pop()
        if side[node] is None and abs(scores[node]) >= sum(near[node].values()):
            side[node] = scores[node] > 0
            for other, weight in near[node].items():
                scores[other] += weight if side[node] else -weight
                del near[other][node]
                waiting.append(other)
            near[node] = {}
    open_nodes = [n for n, s in enumerate(side) if s is None]
    if open_nodes:
        for node, content in zip(open_nodes, _flow(open_nodes, scores, near)):
            side[node] = content
    return [bool(s) for s in side]


def _flow(nodes: list[int], scores: list[float], near: list[dict[int, float]]) -> list[bool]:
    """Content side of ``nodes`` by Dinic's maximum flow from the content to the boilerplate terminal."""
    source, sink = -1, -2
    left = {n: dict(near[n]) for n in nodes} | {source: {}, sink: {}}
    for n in nodes:
        left[source][n], left[n][source] = max(0.0, scores[n]), 0.0
        left[n][sink], left[sink][n] = max(0.0, -scores[n]), 0.0
    while True:
        level, queue = {source: 0}, [source]
        for node in queue:
            for other, room in left[node].items():
                if room > 1e-9 and other not in level:
                    level[other] = level[node] + 1
                    queue.append(other)
        if sink not in level:
            return [n in level for n in nodes]
        choices = {n: iter(list(left[n])) for n in level}
        path = [source]
        while path:
            node = path[-1]
            if node == sink:
                amount = min(left[a][b] for a, b in zip(path, path[1:]))
                for a, b in zip(path, path[1:]):
                    left[a][b] -= amount
                    left[b][a] += amount
                full = next(i for i, (a, b) in enumerate(zip(path, path[1:])) if left[a][b] <= 1e-9)
                choices[path[full]] = iter(list(left[path[full]]))
                del path[full + 1:]
                continue
            for other in choices[node]:
                if left[node][other] > 1e-9 and level.get(other) == level[node] + 1:
                    path.append(other)
                    break
            else:
                level[node] = -1
                path.pop()


def smoothness(blocks: list[Block], adjacency: float, proximity: float) -> list[tuple[int, int, float]]:
    """Edges between neighbouring blocks, and between each block and the last one of the same parent."""
    edges, last = [], {}
    for i, block in enumerate(blocks):
        near = [(i - 1, adjacency)] if i else []
        if block.parent in last:
            near.append((last[block.parent], proximity))
        edges += [(other, i, weight if blocks[other].evidence == block.evidence else weight * CONTRAST) for other, weight in near]
        last[block.parent] = i
    return edges


def main_text(html: str | None, adjacency: float = 0.8, proximity: float = 1.2) -> str:
    """The article of a page: its content blocks joined by spaces; empty if there is none.

    ``adjacency`` joins neighbouring blocks, ``proximity`` neighbouring blocks of one parent element.
    """
    blocks = read_blocks(html or "")
    chosen = minimum_cut([score(b) for b in blocks], smoothness(blocks, adjacency, proximity))
    return " ".join([b.text for b, content in zip(blocks, chosen) if content])


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text) of every page; a NULL or empty page has empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        F.col(html_col).cast("string").alias("text"))
    return rows.mapInArrow(run, rows.schema)
