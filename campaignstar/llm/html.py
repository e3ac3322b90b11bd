"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is read as text blocks with their place in the document tree. A linear
classifier says how much each block looks like content or boilerplate; these
costs are the capacities between the block and the two terminals of a flow
network. Neighbouring blocks, and blocks of one parent, are joined by edges
that make it costly to part them. The minimum cut then labels all blocks
together: a short paragraph stays with the article around it, an advert inside
the article doesn't.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignstar.llm.batches import map_texts

# Elements whose start and end separate blocks.
BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select
summary table tbody td tfoot th thead tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open element of the same kind.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
# Elements and class or id words that mark boilerplate or content.
BOILERPLATE_TAGS = frozenset("nav footer aside form button select menu dialog fieldset input label iframe".split())
BOILERPLATE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
consent cookie cookies copyright disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter
notice notification pagination pager popup promo promotion related replies reply respond share sharing sidebar signup
social sponsor sponsored subscribe subscription toolbar widget""".split())
CONTENT_TAGS = frozenset("article main".split())
CONTENT_WORDS = frozenset("article content entry main post story".split())
# With one of these in it, a name says what an element has, is about or allows, as in "comments-open" or "tag-ads".
STATE_WORDS = frozenset("""active allowed category closed disabled enabled free has hidden is no off on open tag with
without""".split())
# Words that are also found in the names of elements around a whole article.
WRAPPER_WORDS = frozenset("banner login masthead modal popup share sharing sidebar social subscribe subscription toolbar".split())
# Boilerplate in which an article is a comment or a teaser. Other marked elements may be wrappers around the page's
# columns, such as "content-sidebar-wrap", but not those that are called a sidebar and nothing else.
CLOSED_TAGS = BOILERPLATE_TAGS - {"form", "fieldset"}
CLOSED_WORDS = frozenset("""ad ads advert advertisement adverts comment comments disqus footer menu nav navbar navigation
promo promotion related replies reply respond sponsor sponsored widget""".split())
SIDEBAR_WORDS = frozenset("sidebar left right primary secondary".split())

UNREAD = re.compile(r"""<!--.*?(?:-->|\Z)
  | <(?P<raw>script|style|template|noscript|title|textarea|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)""", re.S | re.I | re.X)
TAG = re.compile(r"""<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.I)
# A tag with an opening quote that nothing closes, and declarations.
LOOSE_TAG = re.compile(r"<(?:(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>[^>]*)|[!?/][^>]*)>", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
MAIN = re.compile(r"""(?:^|\s)(?:role\s*=\s*["']?main|id\s*=\s*["']?(?:main|content|main-?content))(?:["'\s]|$)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

# Weights of the block classifier: positive speaks for content.
BASE, PER_WORD, MOST_WORDS, LINKED, BOILERPLATE, CONTENT, HEADING = 0.2, 0.08, 40, -4.0, -9.0, 3.5, 1.0
# Capacities between neighbours, and between blocks of the same parent.
ADJACENT, SIBLING = 0.3, 1.2


@dataclass(eq=False)
class Element:
    tag: str
    score: float = 0.0
    in_content: bool = False
    closed: bool = False
    holder: Element | None = None  # what holds the nearest element that separates blocks
    block_tag: str = ""
    doubt: Element | None = None  # the nearest element that may or may not be boilerplate, itself included
    outer_doubt: Element | None = None
    likely: int = 0  # characters of likely content in it


@dataclass
class Block:
    text: str
    parent: Element
    score: float
    doubt: Element | None = None
    score_in_doubt: float = 0.0


@dataclass
class _Reader:
    """Collects the blocks of one page."""

    blocks: list[Block] = field(default_factory=list)
    open: list[Element] = field(default_factory=lambda: [Element("")])
    names: Counter = field(default_factory=Counter)
    doubted: list[Element] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self, raw: str) -> None:
        if raw:
            self.parts.append(raw)
            if any(element.tag == "a" for element in self.open[-4:]):
                self.linked += len(raw)

    def flush(self) -> None:
        text = " ".join(unescape("".join(self.parts)).split()) if self.parts else ""
        if text:
            inner = self.open[-1]
            words = text.count(" ") + 1
            score = BASE + PER_WORD * min(words, MOST_WORDS) + LINKED * min(1.0, self.linked / len(text))
            score += HEADING * (inner.block_tag in ("h1", "h2", "h3"))
            # Blocks are joined by what holds their element: the list, not its item.
            self.blocks.append(Block(text, inner.holder or self.open[0], score + inner.score, inner.doubt,
                                     score + min(inner.score, 0) + BOILERPLATE))
        self.parts, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in SELF_ENDING and any(element.tag == tag for element in self.open[-3:]):
            self.end(tag)
        outer = self.open[-1]
        element = Element(tag, outer.score, outer.in_content or tag in CONTENT_TAGS, outer.closed, outer.holder,
                          outer.block_tag, outer.doubt)
        if tag in BLOCK_TAGS:
            element.holder, element.block_tag = outer, tag
        if tag not in ("html", "body"):
            self._judge(element, outer, attributes)
        self.open.append(element)
        self.names[tag] += 1

    def _judge(self, element: Element, outer: Element, attributes: str) -> None:
        tag = element.tag
        main, hidden = tag == "main" or MAIN.search(attributes), HIDDEN.search(attributes)
        content, boilerplate, words = _marks(attributes)
        if tag in CONTENT_TAGS:  # an article's classes list its topics and settings
            boilerplate = set()
        elif tag == "form":
            boilerplate -= {"form"}
        # The header of an article holds its title, that of a page its menus.
        marked = (tag in BOILERPLATE_TAGS and tag != "form") or (tag == "header" and not outer.in_content)
        wrapper = boilerplate <= WRAPPER_WORDS
        marked = marked or (boilerplate and not (wrapper and content))
        if hidden or (marked and not (main and tag not in BOILERPLATE_TAGS)):
            element.closed |= bool(hidden or tag in CLOSED_TAGS or boilerplate & CLOSED_WORDS
                                   or "sidebar" in words and words <= SIDEBAR_WORDS)
            if element.closed or not (boilerplate and wrapper) or tag in BOILERPLATE_TAGS or tag == "header":
                element.score = min(element.score, 0) + BOILERPLATE
            else:
                self._doubt(element)
        elif (main or tag in CONTENT_TAGS) and not outer.closed:
            element.score, element.doubt = max(outer.score, CONTENT), None
        elif content and 0 <= outer.score < CONTENT:
            element.score = CONTENT
        if tag == "form":
            self._doubt(element)

    def _doubt(self, element: Element) -> None:
        """Whether this is boilerplate shows at the page's end."""
        if element.doubt is not element:
            element.outer_doubt, element.doubt = element.doubt, element
            self.doubted.append(element)

    def end(self, tag: str) -> None:
        while self.names[tag]:
            last = self.open.pop()
            self.names[last.tag] -= 1
            if last.tag == tag:
                return

    def settle_doubts(self) -> None:
        """An element in doubt is boilerplate unless it holds most of the
        page's likely content."""
        likely = 0
        for block in self.blocks:
            if block.score > 0:
                likely += len(block.text)
                if block.doubt:
                    block.doubt.likely += len(block.text)
        for element in reversed(self.doubted):
            if element.outer_doubt:
                element.outer_doubt.likely += element.likely
        rejected: set[Element] = set()
        for element in self.doubted:
            if 2 * element.likely <= likely or element.outer_doubt in rejected:
                rejected.add(element)
        for block in self.blocks:
            if block.doubt in rejected:
                block.score = block.score_in_doubt


def _marks(attributes: str) -> tuple[bool, set[str], set[str]]:
    """Whether a class, id or role names content; the words in them that mark
    boilerplate; and all their words."""
    content, boilerplate, every = False, set(), set()
    for found in NAMES.findall(attributes):
        for name in "".join(found).lower().split():
            words = {word for word in re.split("[^a-z]+", name) if word}
            every |= words
            if not words & STATE_WORDS:
                boilerplate |= words & BOILERPLATE_WORDS
                content |= bool(words & CONTENT_WORDS) and not words & BOILERPLATE_WORDS
    return content, boilerplate, every


def _markup(html: str) -> Iterator[tuple[int, int, re.Match | None]]:
    """(start, end, match) of each tag, comment or element whose text isn't
    read; there is a match for tags only. A "<" that no ">" follows is text.

    Every character is passed once or twice, however broken the page is: after
    a quote that stays open to the page's end, quotes no longer count.
    """
    at, last, quotes = html.find("<"), html.rfind(">"), True
    while at >= 0:
        found, tag = UNREAD.match(html, at), None
        if not found and at < last:
            found = tag = quotes and TAG.match(html, at)
            if not found:
                found = tag = LOOSE_TAG.match(html, at)
                quotes = quotes and not (found and found["tag"])
        if found:
            yield at, found.end(), tag if tag and tag["tag"] else None
        at = html.find("<", found.end() if found else at + 1)


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded and
    white space turned into single spaces. Scripts, styles and comments are no
    text."""
    reader, at = _Reader(), 0
    for start, end, found in _markup(html):
        reader.text(html[at:start])
        at = end
        if not found:
            continue
        tag = found["tag"].lower()
        if tag in BLOCK_TAGS:
            reader.flush()
        elif tag == "br":
            reader.text(" ")
        if found["end"]:
            reader.end(tag)
        elif tag not in VOID_TAGS and not found["attributes"].endswith("/"):
            reader.start(tag, found["attributes"])
    reader.text(html[at:])
    reader.flush()
    reader.settle_doubts()
    return reader.blocks


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for the nodes on the source side of a minimum cut.

    A positive score is a capacity from the source, a negative one to the
    sink; edges have a capacity both ways. Nodes whose score exceeds all their
    edges keep their side in any minimum cut and are settled first, which
    mostly settles their neighbours too. Maximum flow decides the rest.
    """
    scores, near = list(scores), [{} for _ in scores]
    for a, b, capacity in edges:
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + capacity
    settled: list[bool | None] = [None] * len(scores)
    waiting = deque(range(len(scores)))
    while waiting:
        node = waiting.popleft()
        if settled[node] is None and abs(scores[node]) > sum(near[node].values()):
            settled[node] = scores[node] > 0
            for other, capacity in near[node].items():
                scores[other] += capacity if settled[node] else -capacity
                del near[other][node]
                waiting.append(other)
    rest = [i for i, side in enumerate(settled) if side is None]
    if rest:
        source_side = _flow(rest, scores, near)
        for node in rest:
            settled[node] = node in source_side
    return settled


def _flow(nodes: list[int], scores: list[float], near: list[dict[int, float]]) -> set[int]:
    """Saturate the network by blocking flows on shortest paths (Dinic) and
    return the nodes that the source still reaches."""
    source, sink = -1, -2
    room = {node: dict(near[node]) for node in nodes} | {source: {}, sink: {}}
    for node in nodes:
        a, b = (source, node) if scores[node] > 0 else (node, sink)
        room[a][b], room[b][a] = abs(scores[node]), 0.0
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            node = queue.popleft()
            for other, left in room[node].items():
                if left > 1e-9 and other not in level:
                    level[other] = level[node] + 1
                    queue.append(other)
        if sink not in level:
            return set(level)
        options = {node: iter(list(room[node])) for node in level}
        path = [source]
        while path:
            if path[-1] == sink:
                steps = list(zip(path, path[1:]))
                pushed = min(room[a][b] for a, b in steps)
                for a, b in steps:
                    room[a][b] -= pushed
                    room[b][a] += pushed
                full = next(i for i, (a, b) in enumerate(steps) if room[a][b] <= 1e-9)
                del path[full + 1:]
                continue
            onward = next((x for x in options[path[-1]]
                           if room[path[-1]][x] > 1e-9 and level.get(x) == level[path[-1]] + 1), None)
            if onward is None:
                path.pop()
            else:
                path.append(onward)


def main_text(html: str | None) -> str:
    """The page's content blocks joined by an empty line; "" if there are none
    or the page is NULL."""
    blocks = page_blocks(html or "")
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, ADJACENT))
        if id(block.parent) in last:
            edges.append((last[id(block.parent)], i, SIBLING))
        last[id(block.parent)] = i
    content = minimum_cut([block.score for block in blocks], edges)
    return "\n\n".join(block.text for block, keep in zip(blocks, content) if keep)


def extract_pages(pages: DataFrame, key: str = "page_id", html: str = "html", address: str = "url") -> DataFrame:
    """(page_id, url, text) for every row, repeated ones included. A NULL or
    empty page has the text ""; an empty table gives an empty result. Other
    columns are not read."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(page) for page in batch.column(0).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(texts, pa.string())],
                                          names=["page_id", "url", "text"])

    rows = pages.select(F.col(html).alias("html"), F.col(key).cast("long").alias("page_id"),
                        F.col(address).cast("string").alias("url"))
    return map_texts(rows, run, "page_id long, url string, text string")
