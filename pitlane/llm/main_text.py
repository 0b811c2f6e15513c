"""The main text of web pages, by inference on the page's tree.

Every element is content or not. What an element looks like speaks for one or the other,
and so does its parent: content stands in content. Potentials for both are counted on
labelled pages, and messages passed up and down the tree (the sum-product algorithm) give
each element's exact marginal probability of being content.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from math import log
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame

from pitlane.llm.labelled_pages import LABELLED_PAGES
from pitlane.llm.texts import slices

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>?")
_ATTRIBUTE = re.compile(r"([a-zA-Z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")

_NO_TEXT = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "head"}
_RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
#: These stand within a line of text without parting it, and what they hold is no text of the page.
_OBJECTS = {"annotation", "annotation-xml", "audio", "button", "canvas", "datalist", "object", "select", "svg", "video"}
_WITHIN_LINE = _OBJECTS | {"script", "style", "noscript", "template", "textarea", "iframe", "input", "embed", "link", "meta", "area"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "map", "math", "mfrac", "mi", "mn", "mo", "mrow", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtext", "output", "picture", "q", "rp", "rt", "ruby",
    "s", "samp", "semantics", "small", "source", "span", "strike", "strong", "sub", "sup", "time", "track", "tt", "u", "var", "wbr",
}
#: An element of the first kind ends an open one of the second kind, whose end tag may be left out.
_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
#: What can stand in a head; anything else ends an open one, whose end tag may be left out.
_IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
_ITEMS = {"li", "dt", "dd"}
_LISTS = {"ul", "ol", "dl", "table"}


@dataclass
class Element:
    tag: str
    parent: int
    names: str = ""
    runs: list[tuple[int, str]] = field(default_factory=list)  # place on the page, text
    links: int = 0
    items: int = 0  # of a list, with their characters, and those of them in links
    item_chars: int = 0
    item_links: int = 0
    label: bool | None = None

    @property
    def has_text(self) -> bool:
        return any(not text.isspace() for _, text in self.runs)


def parse(page: str) -> tuple[list[Element], list[int]]:
    """Block elements in page order, each after its parent, and the places at which blocks part texts.

    Inline elements belong to the block around them. Unclosed and stray tags are mended the
    way browsers do for paragraphs, list items and table cells.
    """
    elements, breaks = [Element("html", -1)], []
    open_: list[tuple[str, int]] = [("html", 0)]
    at, in_link, unclosed = 0, 0, set()

    def add(text: str, place: int) -> None:
        if text:
            if open_[-1][0] == "head" and not text.isspace():
                open_.pop()
            if open_[-1][0] in ("html", "body") and not text.isspace():  # a paragraph without a tag
                elements.append(Element("p", open_[-1][1]))
                open_.append(("p", len(elements) - 1))
            element = elements[open_[-1][1]]
            element.runs.append((place, text))
            if in_link:
                element.links += len(text)

    while at < len(page):
        begin = page.find("<", at)
        if begin < 0:
            add(page[at:], at)
            break
        found = _TOKEN.match(page, begin) or _LOOSE_TAG.match(page, begin)
        if not found:
            add(page[at : begin + 1], at)
            at = begin + 1
            continue
        add(page[at:begin], at)
        at = found.end()
        if not found.lastindex or found.group(2) is None:
            continue
        closing, tag, rest = found.group(1), found.group(2).lower(), found.group(3)
        if tag == "a":
            in_link = 0 if closing else 1
        if tag in _INLINE:
            if tag == "br":
                add(" ", begin)
            continue
        within_line = tag in _WITHIN_LINE
        if not within_line:
            breaks.append(begin)
        if closing:
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth][0] == tag:
                    del open_[depth:]
                    in_link = in_link if within_line else 0
                    break
            continue
        if open_[-1][0] == "p" and not within_line or open_[-1][0] == "head" and tag not in _IN_HEAD:
            open_.pop()
        for depth in range(len(open_) - 1, 0, -1):
            if open_[depth][0] in _ENDS.get(tag, ()):
                del open_[depth:]
                break
            if open_[depth][0] in _LISTS:
                break
        element = Element(tag, open_[-1][1])
        for name, *values in _ATTRIBUTE.findall(rest) if rest else ():
            value = next(filter(None, values), "")
            if name.lower() in ("class", "id", "role", "itemprop", "aria-label"):
                element.names += " " + value
            elif name.lower() == "data-content":
                element.label = value == "1"
        elements.append(element)
        if tag in _OBJECTS:
            end = None if rest.endswith("/") or tag in unclosed else re.compile(f"</{tag}\\s*>", re.I).search(page, at)
            if end:
                at = end.end()
            elif not rest.endswith("/"):
                unclosed.add(tag)
            continue
        if tag in _RAW:
            end = re.compile(f"</{tag}", re.I).search(page, at)
            at = end.start() if end else len(page)
        if tag not in _VOID and not rest.endswith("/") or tag in _RAW:
            open_.append((tag, len(elements) - 1))
    for element in elements:
        if element.tag in _ITEMS and element.has_text:
            held = elements[element.parent]
            held.items += 1
            held.item_chars += sum(len(text.strip()) for _, text in element.runs)
            held.item_links += element.links
    return elements, breaks


def _signs(element: Element) -> list[str]:
    """What an element looks like: its tag, the words in its names, its length and its links.

    Signs of elements with and without text of their own are told apart. List items look alike
    in menus and in articles, and a list has many: only their names count, and the list has
    one sign for how long its items are and whether they are links.
    """
    text = "".join(run for _, run in element.runs).strip()
    size = 0 if not text else min(5, 1 + len(text) // 40)
    share = element.links / len(text) if text else 0
    signs = [f"tag {element.tag}", f"size {size}"]
    if text:
        signs.append(f"links {min(2, int(3 * share))}")
    signs = [f"{'text' if text else 'box'} {sign}" for sign in signs]
    if element.tag in _ITEMS:
        signs = []
    if element.items:
        signs.append(f"box items {min(2, 3 * element.item_links // max(1, element.item_chars))} {min(3, element.item_chars // element.items // 12)}")
    return signs + [f"name {part.lower()}" for part in {*_NAME_PART.findall(element.names)}]


def _link(elements: list[Element], k: int) -> int:
    """The sort of link to the parent: 0 for elements that only hold others, at which content
    mostly begins, 1 for those with text, 2 for those with text that stand in no other block,
    3 for lists and tables without names, which mostly are what surrounds them."""
    if elements[k].tag in _LISTS and not elements[k].names:
        return 3
    return 0 if not elements[k].has_text else 2 if elements[elements[k].parent].tag in ("html", "body") else 1


@dataclass
class TreeModel:
    """Log potentials of the root and of each sign, for content minus for the rest, and those of parent and child.

    ``child_of`` has the chance of each kind of child under each kind of parent, for each
    sort of link (see ``_link``).
    """

    root: float
    child_of: tuple[tuple[tuple[float, float], tuple[float, float]], ...]
    signs: dict[str, float]


def train(pages: tuple[str, ...] = LABELLED_PAGES, variants: int = 30) -> TreeModel:
    """Count potentials on pages whose elements carry ``data-content="1"`` or ``"0"``; the label holds for what is inside.

    Each page counts in ``variants`` forms whose longer texts have other lengths, so that the
    model learns layouts and not how long the texts of these pages happen to be.
    """
    chance = Random(1)
    other = lambda found: ">" + ("word " * round(2 ** chance.uniform(0, 7))).strip() + "."
    pages = [re.sub(r">[^<>]{12,}(?=<)", other, page) for page in pages for _ in range(variants)]
    moves, signs, totals = [[[0.5, 0.5], [0.5, 0.5]] for _ in range(4)], defaultdict(lambda: [0.1, 0.1]), [[0.2, 0.2], [0.2, 0.2]]
    for page in pages:
        elements, _ = parse(page)
        for k, element in enumerate(elements):
            if element.label is None:
                element.label = elements[element.parent].label if element.parent >= 0 else False
            if element.parent >= 0:
                moves[_link(elements, k)][elements[element.parent].label][element.label] += 1
            totals[element.has_text][element.label] += 1
            for sign in _signs(element):
                signs[sign][element.label] += 1
    child_of = tuple(tuple(tuple(n / sum(row) for n in row) for row in kind) for kind in moves)
    everywhere = [sum(column) for column in zip(*totals)]
    groups = {"box": totals[0], "text": totals[1], "name": everywhere}
    weights = {sign: log(yes / groups[sign.split()[0]][1]) - log(no / groups[sign.split()[0]][0]) for sign, (no, yes) in signs.items()}
    return TreeModel(-2.0, child_of, weights)


def content_marginals(elements: list[Element], model: TreeModel) -> list[float]:
    """Each element's probability of being content, given the whole page."""
    n = len(elements)
    own = [(1.0, 2.718281828 ** max(-30.0, min(30.0, sum(model.signs.get(sign, 0.0) for sign in _signs(element))))) for element in elements]
    child_of = [model.child_of[_link(elements, k)] for k in range(n)]
    below, up = [list(x) for x in own], [(1.0, 1.0)] * n
    for k in range(n - 1, 0, -1):  # children come after their parents
        no, yes = below[k]
        total = no + yes
        no, yes = no / total, yes / total
        (stay, enter), (leave, keep) = child_of[k]
        message = (stay * no + enter * yes, leave * no + keep * yes)
        up[k] = message
        above = below[elements[k].parent]
        above[0] *= message[0]
        above[1] *= message[1]
        if above[0] + above[1] < 1e-200 or above[0] + above[1] > 1e200:
            total = above[0] + above[1]
            above[0], above[1] = above[0] / total, above[1] / total
    belief = [(0.0, 0.0)] * n
    no, yes = below[0][0], below[0][1] * 2.718281828**model.root
    belief[0] = (no / (no + yes), yes / (no + yes))
    for k in range(1, n):
        no, yes = belief[elements[k].parent]
        no, yes = no / max(up[k][0], 1e-300), yes / max(up[k][1], 1e-300)  # the parent without this child
        total = no + yes
        no, yes = no / total, yes / total
        (stay, enter), (leave, keep) = child_of[k]
        no, yes = below[k][0] * (stay * no + leave * yes), below[k][1] * (enter * no + keep * yes)
        belief[k] = (no / (no + yes), yes / (no + yes))
    return [yes for _, yes in belief]


def main_text(page: str | None, model: TreeModel) -> str:
    """The texts of a page's content blocks in page order, one line each."""
    if not page:
        return ""
    elements, breaks = parse(page)
    silent = [False] * len(elements)
    for k, element in enumerate(elements):
        silent[k] = element.tag in _NO_TEXT or element.parent >= 0 and silent[element.parent]
    chance = content_marginals(elements, model)
    runs = sorted((place, text, k) for k, element in enumerate(elements) if not silent[k] and chance[k] > 0.5 for place, text in element.runs)
    blocks, held, next_break = [], [], 0
    for place, text, _ in runs:
        crossed = next_break < len(breaks) and breaks[next_break] < place
        while next_break < len(breaks) and breaks[next_break] < place:
            next_break += 1
        if crossed and held:
            blocks.append("".join(held))
            held = []
        held.append(text)
    blocks.append("".join(held))
    lines = (_SPACE.sub(" ", html.unescape(block) if "&" in block else block).strip() for block in blocks)
    return "\n".join(line for line in lines if line)


def _text_batches(batches: Iterator[pa.RecordBatch], model: TreeModel) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "html"):
        texts = [main_text(page, model) for page in part.column(2).to_pylist()]
        texts = [text.encode("utf-8", "replace").decode() for text in texts]  # references to half characters
        lengths = pa.array([len(text) for text in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), lengths], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every row of ``pages`` (page_id, url, html).

    The text is the article without menus, headers, footers, sidebars, notices, adverts,
    forms, comments, scripts and markup. White space inside a block is one space, and
    blocks are joined by line breaks. Null, empty and contentless pages give an empty text.
    """
    rows = pages.select("page_id", "url", "html")
    kinds = {name: rows.schema[name].dataType.simpleString() for name in ("page_id", "url")}
    schema = f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long"
    return rows.mapInArrow(partial(_text_batches, model=model or train()), schema)
