"""Main text of web pages by minimum-cut labelling.

A page becomes a list of text blocks. A classifier gives each block the cost of calling it content and the cost of
calling it boilerplate; these are the capacities of its edges to the two terminals. Smoothness edges tie each block to
the next one and to the blocks with the same parent element, the weaker the farther apart they are in the document
tree. The minimum cut, found by maximum flow, is the cheapest labelling, so a short paragraph between long
ones stays with them, and a long teaser inside a menu goes with the menu.

Scripts, styles, markup and comments are never text. Character references are decoded, white space inside a
block becomes one space, and the content blocks are joined by line breaks in page order. Unclosed tags end with their
parent. Null and empty pages, and pages without content, give an empty text. Repeated rows are extracted one by
one; columns other than the page pass through.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentscope.sources.tables import read_table

_OTHER = r"|<!--.*?(?:-->|$)|<[!?][^>]*>|[^<]+|<"
#: Tags, comments, declarations and text. As in browsers, a quote holds a tag open only after an equals sign.
_TOKEN = re.compile(r"""<(/?)([A-Za-z][A-Za-z0-9:-]*)((?>[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+)>""" + _OTHER, re.S)
#: The same without regard to quotes, for the rest of a page whose quotes never close a tag.
_PLAIN_TOKEN = re.compile(r"<(/?)([A-Za-z][A-Za-z0-9:-]*)([^>]*)>" + _OTHER, re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content isn't text.
_RAW = frozenset("script style noscript template svg textarea title iframe object select math canvas".split())
#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that don't end a block.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small"
                    " span strike strong sub sup time tt u var wbr".split())
#: Elements that a new one of the same kind closes.
_SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: What an open paragraph can't hold.
_ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main"
                            " nav ol p pre section table ul".split())

#: Evidence for content (positive) or boilerplate of the elements around a block.
_ELEMENT = {"article": 4.0, "main": 3.0, "nav": -8.0, "footer": -8.0, "aside": -8.0, "header": -6.0, "form": -8.0,
            "button": -8.0, "menu": -8.0, "dialog": -8.0, "head": -9.0, "address": -2.0}
#: Names that tell what an element has or belongs to, such as has-sidebar or category-social, not what it is.
_TRAITS = re.compile(r"(?:^|(?<=\s))(?:has|with|without|no|is|category|cat|tag|topic|format|layout)-\S+", re.I)
#: Words in class, id and role attributes, with their evidence.
_NAMED = (
    (re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
                r"nav\w*|menu|breadcrumbs?|side-?bar|footer|header|masthead|comments?|comment-?list|replies|disqus|respond|related|"
                r"recommend\w*|share|social|toolbar|widget|pagination|pager|login|search|contentinfo|complementary|navigation)"
                r"(?:$|[\s_-])", re.I), -8.0),
    (re.compile(r"(?:^|[\s_-])(?:article|content|post|entry|story|main|body|text)(?:$|[\s_-])", re.I), 2.0),
)


class Block(NamedTuple):
    """A block of text: its words, the characters inside links, the evidence around it, and its element's number."""

    text: str
    linked: int
    around: float
    element: int


def text_blocks(page: str) -> tuple[list[Block], list[int]]:
    """The blocks of a page in order, and the parent of each element that can hold them (the page itself is 0)."""
    blocks: list[Block] = []
    parents = [0]
    # Open elements. Inline ones come last, as a new block ends them, and carry the number of the element they are in.
    stack: list[tuple[str, int, float]] = [("", 0, 0.0)]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked = links = 0
    raw = ""

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, linked, stack[-1][2], stack[-1][1]))
        parts, linked = [], 0

    def leave() -> None:
        opened[stack.pop()[0]] -= 1

    at, end, last = 0, len(page), page.rfind(">")
    tokens = _TOKEN
    while at < end:
        if raw:
            found = re.compile(rf"</{raw}\b[^>]*>?", re.I).search(page, at)
            at, raw = found.end() if found else end, ""
            continue
        if at > last:
            parts.append(page[at:].partition("<!--")[0])
            linked += len(parts[-1]) if links else 0
            break
        token = tokens.match(page, at)
        if token[0] == "<" and page[at + 1:at + 2].isalpha():
            tokens = _PLAIN_TOKEN
            token = tokens.match(page, at)
        at = token.end()
        name = token[2]
        if name is None:
            if token[0][0] != "<" or token[0] == "<":
                parts.append(token[0])
                linked += len(token[0]) if links else 0
            continue
        name = name.lower()
        if token[1]:
            if name not in _INLINE:
                close()
            if name == "a":
                links = 0
            if opened[name]:
                while stack[-1][0] != name:
                    leave()
                leave()
            continue
        if name not in _INLINE:
            close()
            while stack[-1][0] in _INLINE:
                leave()
            links = 0
            if stack[-1][0] == "p" and name in _ENDS_PARAGRAPH or stack[-1][0] in _SIBLINGS.get(name, ()):
                leave()
        if name in _RAW:
            raw = name if not token[3].endswith("/") else ""
        elif name not in _VOID:
            links = links or name == "a"
            element = stack[-1][1]
            if name not in _INLINE:
                parents.append(element)
                element = len(parents) - 1
            evidence = _ELEMENT.get(name, 0.0)
            if "=" in token[3] and name not in ("html", "body"):
                names = _TRAITS.sub("", " ".join(filter(None, (y for x in _NAMES.findall(token[3]) for y in x))))
                evidence += sum(weight for pattern, weight in _NAMED if pattern.search(names)) if names else 0
            stack.append((name, element, stack[-1][2] + evidence))
            opened[name] += 1
    close()
    return blocks, parents


def label_costs(block: Block) -> tuple[float, float]:
    """What it costs to call a block boilerplate, and to call it content."""
    length = len(block.text)
    links = min(block.linked / length, 1)
    score = block.around + min(length / 80, 3.0) - 4 * links - (0.5 if length < 25 else 0)
    return max(score, 0.0), max(-score, 0.0)


def smoothness(blocks: list[Block], parents: list[int]) -> list[tuple[int, int, float]]:
    """Edges between neighbours in the page and between blocks of one parent element."""
    edges, last = [], {}
    for i, block in enumerate(blocks):
        parent = parents[block.element]
        if i:
            # Elements are numbered in page order, so the later of two can't hold the earlier one.
            a, b, up, down = blocks[i - 1].element, block.element, 0, 0
            while a != b:
                if a > b:
                    a, up = parents[a], up + 1
                else:
                    b, down = parents[b], down + 1
            edges.append((i - 1, i, 1.0 / (1 + max(up, down))))
        if parent in last and last[parent] != i - 1:
            edges.append((last[parent], i, 0.5))
        last[parent] = i
    return edges


def minimum_cut(gain: list[tuple[float, float]], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which items stay on the source's side of the cheapest cut.

    Each item has the capacities of its edges from the source and to the sink. Dinic's algorithm: levels by breadth,
    then paths that follow the levels, until the sink can't be reached.
    """
    n = len(gain)
    source, sink = n, n + 1
    out: list[list[int]] = [[] for _ in range(n + 2)]
    head: list[int] = []
    room: list[float] = []

    def connect(a: int, b: int, there: float, back: float) -> None:
        out[a].append(len(head))
        out[b].append(len(head) + 1)
        head.extend((b, a))
        room.extend((there, back))

    for i, (keep, drop) in enumerate(gain):
        if keep > 0:
            connect(source, i, keep, 0.0)
        if drop > 0:
            connect(i, sink, drop, 0.0)
    for a, b, weight in edges:
        connect(a, b, weight, weight)
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] > 1e-9 and level[head[e]] < 0:
                    level[head[e]] = level[a] + 1
                    queue.append(head[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        turn = [0] * (n + 2)
        path: list[int] = []
        a = source
        while True:
            if a == sink:
                flow = min(room[e] for e in path)
                for k, e in enumerate(path):
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(k for k, e in enumerate(path) if room[e] <= 1e-9)
                a = head[path[full] ^ 1]
                del path[full:]
            while turn[a] < len(out[a]):
                e = out[a][turn[a]]
                if room[e] > 1e-9 and level[head[e]] == level[a] + 1:
                    break
                turn[a] += 1
            else:
                if a == source:
                    break
                e = path.pop()
                a = head[e ^ 1]
                turn[a] += 1
                continue
            path.append(e)
            a = head[e]


def main_text(page: str | None) -> str:
    """The content blocks of a page, joined by line breaks."""
    blocks, parents = text_blocks(page or "")
    if not blocks:
        return ""
    kept = minimum_cut([label_costs(b) for b in blocks], smoothness(blocks, parents))
    return "\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """The pages with ``text`` in place of their HTML."""
    fields = [f for f in pages.schema.fields if f.name not in (column, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = pa.array([main_text(x.as_py()) for x in rows[column]], pa.string())
            yield pa.RecordBatch.from_arrays([*(rows[f.name] for f in fields), texts], [*(f.name for f in fields), "text"])

    return pages.mapInArrow(run, T.StructType([*fields, T.StructField("text", T.StringType())]))


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all ``pages`` and its length in code points."""
    texts = extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
