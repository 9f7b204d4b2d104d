"""The main text of web pages, separated from menus, adverts and other boilerplate
by a minimum cut.

A page becomes a row of text blocks. A classifier gives each block a cost for being
called content and one for being called boilerplate; blocks that follow each other
or share a parent element pay for getting different labels. The cheapest labelling
is a minimum cut of that graph, found by maximum flow. Short or odd blocks so take
the label of their surroundings, while clear ones keep their own.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .batches import free_name, strings, text_slices

#: Elements whose text is never shown as text of the page.
HIDDEN = {"head", "script", "style", "noscript", "template", "svg", "math", "object", "iframe", "canvas", "select", "textarea", "button", "datalist"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that run on inside a block of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that end when another of the same set starts beside them.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: What an element's name says about the text inside it, in favour of content.
BY_ELEMENT = {"article": 4.0, "main": 3.0, "nav": -12.0, "footer": -12.0, "aside": -12.0, "form": -12.0, "menu": -12.0, "dialog": -12.0, "header": -12.0}
#: The same for words in an element's class, id and role.
GOOD_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|post|story|main|body|text)(?:$|[\s_-])", re.I)
BAD_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertorial|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|gdpr|"
    r"header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|notification|pagination|popup|promo|promotion|recommended|"
    r"related|replies|reply|search|share|sharing|sidebar|signup|skyscraper|social|sponsor|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
#: Cost of different labels for neighbours with the same parent, and for others.
NEAR, FAR = 1.0, 0.4


class Block:
    """A stretch of text between block-level tags."""

    def __init__(self, parent: int, score: float):
        self.parent, self.score = parent, score
        self.parts: list[str] = []
        self.linked = 0


class Element(NamedTuple):
    """An open element. What a tag or text asks about the elements around it is carried
    along here, so that deeply nested pages take no longer."""

    name: str = ""
    number: int = 0
    score: float = 0.0
    hidden: bool = False
    article: bool = False  # inside an article or the main part
    link: bool = False
    block: int = 0  # index of the innermost element that is neither inline nor a paragraph
    paragraph: int = 0  # index of a paragraph inside that one; 0: none
    parent: int = 0  # number of the element at ``block``


class PageBlocks(HTMLParser):
    """Collects the text blocks of one page. Missing end tags are tolerated."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Element()]
        self.names: Counter[str] = Counter()
        self.elements = 0
        self.current: Block | None = None

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Takes a marked section of an unknown kind for a comment, as browsers do."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.current = None
            self._close(CLOSES.get(tag, ()) or ({"p"} if tag not in VOID else ()))
        if tag == "br" and self.current:
            self.current.parts.append(" ")
        if tag in VOID:
            return
        outer = self.open[-1]
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        own = 0.0 if tag == "header" and outer.article else BY_ELEMENT.get(tag, 0.0)
        article = tag in ("article", "main")
        if named and tag not in ("html", "body"):
            own += -12.0 if BAD_NAMES.search(named) and not article else 2.0 if GOOD_NAMES.search(named) else 0.0
        self.elements += 1
        self.names[tag] += 1
        at = len(self.open)
        if tag in INLINE:
            place = outer.block, outer.paragraph, outer.parent
        elif tag == "p":
            place = outer.block, at, outer.parent
        else:
            place = at, 0, self.elements
        hidden = outer.hidden or tag in HIDDEN or any(k == "hidden" for k, _ in attrs)
        self.open.append(Element(tag, self.elements, outer.score + own, hidden, outer.article or article, outer.link or tag == "a", *place))

    def _cut(self, at: int) -> None:
        self.names.subtract(x.name for x in self.open[at:])
        del self.open[at:]

    def _close(self, names) -> None:
        """Ends the open element of one of ``names`` that the start of another tag ends."""
        inner = self.open[-1]
        if "p" in names and inner.paragraph:
            self._cut(inner.paragraph)
        elif inner.block and self.open[inner.block].name in names:
            self._cut(inner.block)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.current = None
        if self.names[tag] > 0:
            self._cut(next(i for i in range(len(self.open) - 1, 0, -1) if self.open[i].name == tag))

    def handle_data(self, data: str) -> None:
        inner = self.open[-1]
        if inner.hidden:
            return
        if self.current is None:
            if not data.strip():
                return
            self.current = Block(inner.parent, inner.score)
            self.blocks.append(self.current)
        self.current.parts.append(data)
        if inner.link:
            self.current.linked += len(data)


def content_margin(block: Block, text: str) -> float:
    """How much cheaper it is to call the block content than boilerplate."""
    words = text.count(" ") + 1
    linked = block.linked / max(1, len(text))
    return block.score + min(words, 40) / 20 - 0.5 - 3.0 * (linked > 0.5) + 0.5 * (text[-1] in ".!?…\"'”»")


def cheapest_labels(margins: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Labels (true: content) with the least total cost. A label against a node's
    margin costs its size; an edge between different labels costs its weight.

    A node whose margin outweighs all its edges keeps its own label in every minimum
    cut, so it is settled first and its edges become margins of its neighbours; the
    maximum flow then runs over the nodes in doubt only."""
    flow: list[dict[int, float]] = [{} for _ in margins]
    for (a, b), weight in edges.items():
        flow[a][b] = flow[a].get(b, 0.0) + weight
        flow[b][a] = flow[b].get(a, 0.0) + weight
    margins, label = list(margins), [None] * len(margins)
    waiting = deque(range(len(margins)))
    while waiting:
        a = waiting.popleft()
        if label[a] is None and abs(margins[a]) > sum(flow[a].values()):
            label[a] = margins[a] > 0
            for b, weight in flow[a].items():
                margins[b] += weight if label[a] else -weight
                del flow[b][a]
                waiting.append(b)
            flow[a] = {}
    doubt = [a for a in range(len(margins)) if label[a] is None]
    source, sink = len(margins), len(margins) + 1
    flow += [{}, {}]
    for a in doubt:
        flow[source][a], flow[a][source] = max(0.0, margins[a]), 0.0
        flow[a][sink], flow[sink][a] = max(0.0, -margins[a]), 0.0
    while True:  # shortest paths with room left, until the sink is cut off
        came = {source: source}
        queue = deque([source])
        while queue and sink not in came:
            a = queue.popleft()
            for b, room in flow[a].items():
                if room > 1e-9 and b not in came:
                    came[b] = a
                    queue.append(b)
        if sink not in came:
            break
        path, b = [], sink
        while b != source:
            path.append((came[b], b))
            b = came[b]
        pushed = min(flow[a][b] for a, b in path)
        for a, b in path:
            flow[a][b] -= pushed
            flow[b][a] += pushed
    for a in doubt:
        label[a] = a in came
    return label


def main_text(html: str) -> str:
    """The blocks of the main text in page order, one per line; empty if there are
    none. Character references are decoded and white space becomes one space."""
    page = PageBlocks()
    page.feed(html)
    page.close()
    texts = [" ".join("".join(b.parts).split()) for b in page.blocks]
    blocks = [(b, t) for b, t in zip(page.blocks, texts) if t]
    edges, last = {}, {}
    for i, (block, _) in enumerate(blocks):
        if i:
            edges[i - 1, i] = NEAR if blocks[i - 1][0].parent == block.parent else FAR
        before = last.get(block.parent)
        if before is not None and before != i - 1:
            edges[before, i] = NEAR
        last[block.parent] = i
    labels = cheapest_labels([content_margin(b, t) for b, t in blocks], edges)
    return "\n".join(t for (_, t), content in zip(blocks, labels) if content)


def extract_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``pages`` (default: all but the page itself) with
    ``text``, the page's main text. A null, empty or broken page gives what text it
    has, if need be the empty string. An input column ``text`` is replaced."""
    names = [c for c in ([c for c in pages.columns if c != html] if keep is None else keep) if c != "text"]
    schema = T.StructType([pages.schema[c] for c in names]).add("text", T.StringType())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, page):
            texts = pa.array([main_text(x) for x in strings(part.column(page))], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns[: len(names)], texts], names=schema.names)

    page = free_name("html", names)
    return pages.select(*(pages[c] for c in names), pages[html].alias(page)).mapInArrow(extract, schema)
