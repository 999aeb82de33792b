"""Extract the main text of web pages by a minimum cut.

Every block of text pays for the label it gets: content or boilerplate, by its
place in the page and its wording.  Blocks next to each other, and blocks of
one container, pay for labels that differ.  The cheapest labelling is a minimum
cut.  Blocks with at most two neighbours are folded into these, which settles
nearly every page in one pass; maximum flow separates what is left.  All steps
take time in proportion to the page, however broken it is.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .words import pieces

#: Elements whose text is never shown as text.
HIDDEN = frozenset("head script style noscript template svg math iframe object canvas select textarea datalist".split())
#: Elements that hold navigation and notices, and forms.
AROUND = frozenset("nav footer aside menu dialog button".split())
FORM = frozenset("form fieldset".split())
#: Elements that hold the article.
INSIDE = frozenset("article main".split())
#: Elements that stand within a line; all others begin a new block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small
    span strike strong sub sup time tt u var wbr""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that mark boilerplate: by what it says, by its place in the page, and headers; and the article.
APART = re.compile(r"(?:^|[\W_])(?:ads?|advert\w*|comments?|consent|cookies?|disqus|newsletter|promo\w*|related|replies|reply"
                   r"|sponsor\w*|subscribe)(?:$|[\W_])", re.I)
PLACE = re.compile(r"(?:^|[\W_])(?:banner|breadcrumbs?|footer|menu|nav\w*|notices?|pagination|popup|share|sharing|side-?bar|social"
                   r"|toolbar|widget|complementary|contentinfo|search)(?:$|[\W_])", re.I)
HEADER = re.compile(r"(?:^|[\W_])(?:header|masthead)(?:$|[\W_])", re.I)
GOOD = re.compile(r"(?:^|[\W_])(?:article|article-?body|content|entry|main|post|post-?body|story|text)(?:$|[\W_])", re.I)
#: A tag, comment or declaration begins; white space or a number after the sign means text.
OPENS = re.compile(r"<[^ \n=0-9]")
#: Cost of a label against the page's structure, and of labels that differ between neighbours and in a container.
STRONG, STRUCTURE, NEXT, SAME = 12.0, 4.0, 0.5, 1.0


@dataclass
class Element:
    """What the name of an element says, and what it holds."""
    parent: int
    tag: str = ""
    apart: bool = False     # navigation, comments, notices
    place: bool = False     # a form, or named after a part of the layout
    header: bool = False
    good: bool = False
    chars: int = 0          # text outside links
    titled: bool = False    # holds the page's main element or a first heading


class Blocks(HTMLParser):
    """Blocks of a page in order: text, characters in links, element, container."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool, int]] = []   # tag, element, hidden, container
        self.within = [Counter()]   # open tags by name, from each open article, form or menu on
        self.elements = [Element(0)]
        self.blocks: list[tuple[str, int, int, int]] = []
        self.parts: list[str] = []
        self.linked = self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            # A paragraph's own element is left out, so paragraphs of one article share their container.
            _, element, _, container = self.open[-1] if self.open else ("", 0, False, 0)
            self.blocks.append((text, self.linked, element, container))
            self.elements[element].chars += max(0, len(text) - self.linked)
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        self.end_block()
        if tag in EMPTY:
            return
        if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and self.open and self.open[-1][0] == tag:
            self.leave()   # these need no end tag
        _, parent, hidden, container = self.open[-1] if self.open else ("", 0, False, 0)
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")) if tag not in ("html", "body") else ""
        own = len(self.elements)
        self.elements.append(Element(
            parent, tag, tag in AROUND or bool(APART.search(named)), tag in FORM or bool(PLACE.search(named)),
            tag == "header" or bool(HEADER.search(named)), tag in INSIDE or bool(GOOD.search(named)), titled=tag in ("main", "h1")))
        same = tag in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre")
        self.open.append((tag, own, hidden or tag in HIDDEN, container if same else own))
        if tag in INSIDE | AROUND | FORM:
            self.within.append(Counter())
        self.within[-1][tag] += 1

    def leave(self) -> str:
        """Close the innermost element; returns its tag."""
        tag = self.open.pop()[0]
        if tag in INSIDE | AROUND | FORM:
            self.within.pop()
        else:
            self.within[-1][tag] -= 1
        return tag

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.end_block()
        if self.within[-1][tag] > 0:   # a stray end tag does not close what surrounds it
            while self.leave() != tag:
                pass
        self.links = 0

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.parts.append(data)
            self.linked += len(data) * (self.links > 0)


    def leans(self) -> list[float]:
        """How much more it costs, by the page's structure, to call the text of each element boilerplate than content.

        An element with most of the page's text is a wrapper, whatever its name
        says of the layout.  One named after comments or notices must hold the
        page's title, too, as a long discussion may outweigh an article.  The
        main element, and the longest article that is not set apart, are content
        whatever surrounds them.
        """
        elements = self.elements
        for e in reversed(elements[1:]):
            elements[e.parent].chars += e.chars
            elements[e.parent].titled |= e.titled
        apart, inside, lean = [False], [False], [0.0]
        for e in elements[1:]:
            most = 2 * e.chars > elements[0].chars
            apart.append(e.tag != "main" and (apart[e.parent] or e.apart and not (most and e.titled)))
            inside.append(inside[e.parent] or e.tag in INSIDE)
        longest = max((e.chars for e, a in zip(elements, apart, strict=True) if e.tag == "article" and not a), default=0)
        for i, e in enumerate(elements[1:], 1):
            above, most = lean[e.parent], 2 * e.chars > elements[0].chars
            if e.tag == "main" or e.tag == "article" and not apart[i] and e.chars == longest:
                lean.append(STRUCTURE)
            elif apart[i] or not most and (e.place or e.header and not (inside[e.parent] or e.tag == "header" and above > 0)):
                lean.append(-STRONG)
            else:
                lean.append(STRUCTURE if above >= 0 and e.good else above)
        return lean


def lean_of(text: str, linked: int, structure: float) -> float:
    """How much more it costs to call a block boilerplate than content; negative for boilerplate."""
    words = text.count(" ") + 1
    wording = min(words, 40) / 20 - 0.5 + 0.5 * (text[-1] in ".!?…\"”»") - 3 * (linked > len(text) / 2)
    return structure + wording


def minimum_cut(lean: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source: positive ones hang on it, negative ones on the sink.

    The cheapest label of a node with two neighbours depends on theirs alone.  So
    the node gives way to costs of theirs and an edge between them, and takes its
    label once they have one.  Of several cheapest cuts, the one with the fewest
    nodes on the source's side counts.
    """
    lean = list(lean)
    near: list[dict[int, float]] = [{} for _ in lean]
    for a, b, weight in edges:
        near[a][b] = near[b][a] = near[a].get(b, 0) + weight
    folded, waiting = [], [i for i, own in enumerate(near) if len(own) < 3]
    gone = [False] * len(lean)
    while waiting:
        i = waiting.pop()
        if gone[i] or len(near[i]) > 2:
            continue
        gone[i] = True
        ends = list(near[i].items())
        folded.append((i, ends))
        for j, _ in ends:
            del near[j][i]
        # Cheapest cost of the node by the labels of its neighbours: both, only the first or only the second on the source's side, none.
        (a, wa), (b, wb) = [*ends, (i, 0.0), (i, 0.0)][:2]
        both, first, second, none = (min(lean[i] + wa * x + wb * y, wa * (1 - x) + wb * (1 - y)) for x, y in ((1, 1), (1, 0), (0, 1), (0, 0)))
        weight = (first + second - both - none) / 2
        if len(ends) > 0:
            lean[a] += second - both - weight
        if len(ends) > 1:
            lean[b] += first - both - weight
            if weight > 1e-12:
                near[a][b] = near[b][a] = near[a].get(b, 0) + weight
        waiting += [j for j, _ in ends if len(near[j]) < 3]
    left = [i for i, out in enumerate(gone) if not out]
    place = {i: k for k, i in enumerate(left)}
    content = [False] * len(lean)
    for i, label in zip(left, maximum_flow([lean[i] for i in left], [
            {place[j]: weight for j, weight in near[i].items()} for i in left]), strict=True):
        content[i] = label
    for i, ends in reversed(folded):
        content[i] = lean[i] + sum(w if content[j] else -w for j, w in ends) > 1e-9
    return content


def maximum_flow(rest: list[float], room: list[dict[int, float]]) -> list[bool]:
    """The nodes that the source still reaches once no more can flow from positive nodes to negative ones.

    Sends flow over the shortest paths with room left until none remains.
    """
    while True:
        by = {i: i for i, x in enumerate(rest) if x > 1e-9}
        queue, reached = deque(by), False
        while queue:
            a = queue.popleft()
            if rest[a] < -1e-9:   # push what the path allows, and go on with this search
                path, b = [], a
                while by[b] != b:
                    path.append((by[b], b))
                    b = by[b]
                flow = min(rest[b], -rest[a], *(room[x][y] for x, y in path))
                if flow > 1e-9:
                    reached = True
                    rest[b] -= flow
                    rest[a] += flow
                    for x, y in path:
                        room[x][y] -= flow
                        room[y][x] += flow
            for b, free in room[a].items():
                if free > 1e-9 and b not in by:
                    by[b] = a
                    queue.append(b)
        if not reached:
            return [i in by for i in range(len(rest))]


def main_text(html: str | None) -> str:
    """Blocks of the article, joined by an empty line; empty if there is none."""
    html = html or ""
    if broken := OPENS.search(html, html.rfind(">") + 1):
        html = html[:broken.start()]   # the page breaks off within a tag
    closed = html.rfind("-->") + 1
    html = html[:closed] + html[closed:].replace("<!--", " ")   # comments without an end
    page = Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    structure = page.leans()
    lean = [lean_of(text, linked, structure[element]) for text, linked, element, _ in page.blocks]
    edges = [(i, i + 1, NEXT) for i in range(len(lean) - 1)]
    last: dict[int, int] = {}
    for i, (_, _, _, container) in enumerate(page.blocks):
        if container in last:
            edges.append((last[container], i, SAME))
        last[container] = i
    return "\n\n".join(b[0] for b, content in zip(page.blocks, minimum_cut(lean, edges), strict=True) if content)


def extract(pages: DataFrame) -> DataFrame:
    """Main text of each page: page_id, url, text and n_chars (code points).

    Character references are decoded and white space inside a block becomes one
    space.  NULL or empty html gives an empty text.  Pages are independent, so
    repeated rows give repeated results.
    """
    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            found = pa.array([main_text(h) for h in batch["html"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], found], names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    out = pages.select("page_id", "url", "html").mapInArrow(texts, f"page_id {kind}, url string, text string")
    return out.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract(spark.read.parquet(f"{sf_dir}/pages.parquet"))
