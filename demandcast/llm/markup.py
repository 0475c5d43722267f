"""Visible text of web pages, laid out as a reader would see it.

A tree builder closes elements that HTML lets authors leave open. The renderer
walks the tree, skips what a browser would not show, keeps blocks apart, marks
list items and lines up the cells of tables.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from demandcast.session import ship_package
from demandcast.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head title script style template noscript iframe object video audio canvas svg select datalist".split())
#: Elements that belong in the head; anything else closes it.
HEAD_PARTS = frozenset("base link meta noframes noscript script style template title".split())
#: Blocks that stand apart by a blank line, and those that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
BLOCKS = SPACED | frozenset(
    "html body address article aside details dd div dt fieldset figcaption footer form header hr legend li main nav section summary tr".split()
)
#: An opening tag closes these elements if they are open, up to the nearest boundary.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "body": ({"head"}, {"html"}),
}
#: Parts of a table, and the elements that take them. Whatever else is open inside those ends before the part.
TABLE_PARTS = {
    "caption": {"table"},
    "colgroup": {"table"},
    "thead": {"table"},
    "tbody": {"table"},
    "tfoot": {"table"},
    "tr": {"thead", "tbody", "tfoot", "table"},
    "td": {"tr"},
    "th": {"tr"},
}
#: Any block closes an open paragraph, but not one outside these.
PARAGRAPH_BOUNDS = {"td", "th", "table", "li", "div", "section", "article", "blockquote", "button", "body"}
HIDDEN_STYLE = re.compile(r"(display\s*:\s*none|visibility\s*:\s*(hidden|collapse))\b", re.I)
BLANKS = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Element:
    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    #: The rows of a table once they are laid out.
    text: str = ""

    def visible(self) -> bool:
        style = self.attributes.get("style") or ""
        return not (self.tag in UNSEEN or "hidden" in self.attributes or HIDDEN_STYLE.search(style))


class TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.depths: dict[str, list[int]] = {"html": [0]}
        self.tables: list[Element] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if self.open[-1].tag == "head" and tag not in HEAD_PARTS:
            self.cut(len(self.open) - 1)
        if tag in BLOCKS:
            self.end({"p"}, PARAGRAPH_BOUNDS)
        if tag in IMPLIED_ENDS:
            self.end(*IMPLIED_ENDS[tag])
        if tag in TABLE_PARTS:
            self.enter_table(tag)
        element = Element(tag, dict(attrs))
        if tag == "table":
            self.tables.append(element)
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.depths.setdefault(tag, []).append(len(self.open))
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag(tag, [])
        elif tag not in ("html", "body"):
            bounds = {"table"} if tag in ("tr", "tbody", "thead", "tfoot", "table") else {"td", "th", "table"}
            self.end({tag}, bounds - {tag})

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and not BLANKS.fullmatch(data):
            self.cut(len(self.open) - 1)
        self.open[-1].children.append(data)

    def enter_table(self, tag: str) -> None:
        """Go back to the part of the innermost table that takes ``tag``; a cell without a row opens one."""
        around = {"noscript", "template", "table"} | TABLE_PARTS[tag]
        depth = max(self.innermost(name) for name in around)
        outer = self.open[depth].tag
        if outer in TABLE_PARTS[tag]:
            self.cut(depth + 1)
        elif outer == "table":
            self.handle_starttag("tr", [])

    def end(self, tags: set[str], bounds: set[str]) -> None:
        """Close the outermost open element of ``tags`` inside the nearest of ``bounds``, and all within it.

        Of a single tag, the innermost one ends. The depths of all open elements
        are known by tag, so tags that close nothing take no time however deep the page is.
        """
        limit = max((self.innermost(name) for name in bounds - tags), default=0)
        if len(tags) == 1:
            found = [self.innermost(name) for name in tags]
        else:
            found = [own[k] for own in map(self.depths.get, tags) if own and (k := bisect_right(own, limit)) < len(own)]
        if found and min(found) > limit:
            self.cut(min(found))

    def innermost(self, tag: str) -> int:
        """Depth of the innermost open element of a tag; 0 if there is none."""
        own = self.depths.get(tag)
        return own[-1] if own else 0

    def cut(self, depth: int) -> None:
        """Close all elements from a depth on."""
        while len(self.open) > depth:
            self.depths[self.open.pop().tag].pop()


class Page:
    """Text under construction; blanks and line breaks are held back until more text follows."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.blank, self.mark = 0, False, ""

    def write(self, text: str, as_is: bool = False) -> None:
        if as_is:
            words, before, after = text, False, False
        else:
            words = BLANKS.sub(" ", text)
            before, after, words = words[:1] == " ", words[-1:] == " ", words.strip(" ")
        if not words:
            self.blank |= before
            return
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        elif self.parts and (self.blank or before):
            self.parts.append(" ")
        self.parts += [self.mark, words]
        self.breaks, self.blank, self.mark = 0, after, ""

    def block(self, breaks: int) -> None:
        self.breaks, self.blank = max(self.breaks, breaks), False

    def text(self) -> str:
        return "".join(self.parts)


def table_parts(element: Element) -> list[Element]:
    """The parts directly inside a table or a part of it; what stands between two of them becomes one block."""
    parts: list[Element] = []
    for is_part, run in groupby(element.children, lambda c: isinstance(c, Element) and c.tag in TABLE_PARTS):
        parts += run if is_part else [Element("div", children=list(run))]
    return parts


def span(cell: Element, name: str, most: int) -> int:
    """How many columns or rows a cell takes; none given or nonsense counts as one."""
    number = re.match(r"\s*\+?(\d{1,6})", cell.attributes.get(name) or "1", re.ASCII)
    return min(max(int(number[1]), 1), most) if number else 1


def table_text(table: Element) -> str:
    """Rows as lines, with the cells of each column starting at the same place. Text outside cells has its own lines.

    A merged cell takes all its columns, and its place in the rows below stays free.
    """
    rows: list[list[tuple[int, int, str]]] = []  # first column, the one after the last, text
    number, column, new_row = 0, 0, True
    taken: dict[int, int] = {}  # by column, the first row in which it is free again
    waiting = table_parts(table)[::-1]
    while waiting:
        part = waiting.pop()
        if not part.visible():
            continue
        if part.tag in ("td", "th"):
            if new_row:
                rows.append([])
                row, column, new_row = rows[-1], 0, False
            while taken.get(column, 0) > number:
                column += 1
            end, down = column + span(part, "colspan", 1000), span(part, "rowspan", 65534)
            row.append((column, end, " ".join(element_text(part).split())))
            if down > 1:
                taken |= dict.fromkeys(range(column, end), number + down)
            column = end
        elif part.tag in ("caption", "div"):
            rows.append([(0, 1, element_text(part))])
        else:
            new_row = True
            if part.tag == "tr":
                number += 1
            else:
                taken.clear()  # cells end with their group of rows
            waiting += reversed(table_parts(part))
    return "\n".join(line for line in aligned(rows) if line)


def aligned(rows: list[list[tuple[int, int, str]]]) -> Iterator[str]:
    """Each row as a line. A row of one cell in the first column, such as a caption, widens nothing."""
    cells = [cell for row in rows if len(row) > 1 or row[0][0] for cell in row]
    starts = sorted({begin for begin, _, _ in cells})
    widths = [0] * len(starts)
    merged = []
    for begin, end, text in cells:
        first, after = bisect_left(starts, begin), bisect_left(starts, end)
        if after - first == 1:
            widths[first] = max(widths[first], len(text))
        else:
            merged.append((first, after, len(text)))
    for first, after, size in sorted(set(merged)):
        widths[after - 1] += max(0, size - sum(widths[first:after]) - 2 * (after - first - 1))
    places = dict(zip(starts, accumulate((width + 2 for width in widths), initial=0), strict=False))
    for row in rows:
        line = ""
        for begin, _, text in row:
            line = line.ljust(places.get(begin, 0)) + text
        yield line.rstrip()


def element_text(root: Element) -> str:
    """Visible text inside an element. The walk keeps its own stack, so nesting may be of any depth.

    Tables inside it must be laid out already.
    """
    page, lists, preformatted = Page(), [], 0
    waiting: list[tuple[Element | str, bool]] = [(child, False) for child in reversed(root.children)]
    while waiting:
        node, leaving = waiting.pop()
        if isinstance(node, str):
            page.write(node, as_is=preformatted > 0)
            continue
        breaks = 2 if node.tag in SPACED and not (lists and node.tag in ("ul", "ol")) else int(node.tag in BLOCKS)
        if leaving:
            page.block(breaks)
            preformatted -= node.tag == "pre"
            if node.tag in ("ul", "ol"):
                lists.pop()
            continue
        if not node.visible():
            continue
        if node.tag == "br":
            page.block(min(page.breaks + 1, 2))
            continue
        page.block(breaks)
        if node.tag == "table":
            page.write(node.text, as_is=True)
            page.block(breaks)
            continue
        if node.tag in ("ul", "ol"):
            lists.append([node.tag, 0])
        elif node.tag == "li":
            kind = lists[-1] if lists else ["ul", 0]
            kind[1] += 1
            page.mark = "  " * (len(lists) - 1) + (f"{kind[1]}. " if kind[0] == "ol" else "- ")
        preformatted += node.tag == "pre"
        waiting.append((node, True))
        waiting += [(child, False) for child in reversed(node.children)]
    return page.text()


def page_text(html: str) -> str:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    for table in reversed(builder.tables):  # inner tables first
        table.text = table_text(table)
    return element_text(builder.root)


def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [page_text(html) if html is not None else None for html in batch["html"].to_pylist()]
        yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """The visible text of each page.

    ``pages`` has ``page_id, url, html``; other columns are ignored. One row per
    input row: ``page_id, url, text``. Paragraphs, headings, lists and tables
    stand apart by a blank line, other blocks by a line break. A null page stays
    null, a page without visible text gives an empty text, and broken markup is
    read as far as it goes. An empty table gives an empty result.
    """
    ship_package(pages.sparkSession)
    rows = pages.select("page_id", "url", "html")
    kinds = {column.name: column.dataType.simpleString() for column in rows.schema}
    return rows.mapInArrow(extract_batches, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def pages_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the visible text of all pages."""
    return extract_text(read_table(spark, tables_dir, "pages"))
