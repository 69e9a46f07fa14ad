"""Reading saved athletics-site pages into plain values.

This is the only per-row Python in the engine: each task turns a batch of
page HTML into the few values the Spark jobs need (cell texts, link hrefs,
structure flags). Everything after it -- normalizing, carrying state,
grading, folding drives -- runs as Spark expressions and windows.

The tree builder uses the standard library's tolerant ``html.parser``:
entities are decoded, unclosed cells and rows close when a sibling opens,
and stray end tags are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html import unescape
from html.parser import HTMLParser

VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                       "meta", "param", "source", "track", "wbr"})
# Class names the saved athletics-site markup uses for play-by-play tables,
# schedule box-score links and their list items.
BLOCK_TABLE_CLASSES = ("sidearm-table", "overall-stats", "highlight-hover", "collapse-on-small")
SCHEDULE_LINKS_CLASSES = ("sidearm-schedule-game-links", "hide-on-medium-only", "print-el")
BOXSCORE_LI_CLASS = "sidearm-schedule-game-links-boxscore"

# A start tag of the elements that pages are mostly made of, with double-quoted attributes,
# and the text and end tag after it if the element holds only text.
USUAL_TAG = re.compile(r'<(a|dd|div|dt|li|section|span|table|tbody|td|tfoot|th|thead|tr|ul)'
                       r'((?: [a-z][a-z-]*="[^"&]*")*)>(?:([^<]*)</\1>)?')
USUAL_ATTRIBUTE = re.compile(r' ([a-z-]+)="([^"]*)"')


class Node:
    """An element. It doesn't refer to its parent, so a page's tree is freed as soon as the page is read."""

    __slots__ = ("tag", "attrs", "classes", "children", "elements", "sections")

    def __init__(self, tag: str, attrs: dict, parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.classes = frozenset((attrs.get("class") or "").split())
        self.children: list = []      # text and elements, in document order
        self.elements: list = []      # elements only
        self.sections = parent.sections + (parent.tag == "section") if parent else 0  # how many enclose it

    def has(self, tag: str, *classes: str) -> bool:
        return self.tag == tag and all(c in self.classes for c in classes)

    def text(self) -> str:
        parts: list[str] = []
        stack: list = [self]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                parts.append(item)
            else:
                stack.extend(reversed(item.children))
        return "".join(parts)

    def iter(self, pred: Callable[[Node], bool]) -> Iterator[Node]:
        """Descendants matching ``pred``, in document order."""
        stack = self.elements[::-1]
        while stack:
            node = stack.pop()
            if pred(node):
                yield node
            stack.extend(node.elements[::-1])

    def first(self, pred: Callable[[Node], bool]) -> Node | None:
        return next(self.iter(pred), None)

    def child_elements(self, tag: str) -> list[Node]:
        return [c for c in self.elements if c.tag == tag]

    def part(self, tag: str) -> Node | None:
        """The first child with ``tag``, else the first descendant with it."""
        for c in self.elements:
            if c.tag == tag:
                return c
        return self.first(lambda n: n.tag == tag)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.stack = [self.root]

    def _close_while(self, tags) -> None:
        while len(self.stack) > 1 and self.stack[-1].tag in tags:
            self.stack.pop()

    def parse_starttag(self, i):
        """Read a usual tag, or an element with only text, in one step.

        ``HTMLParser`` takes several steps for each tag and text. It still reads all other markup.
        """
        usual = USUAL_TAG.match(self.rawdata, i)
        if usual is None:
            return super().parse_starttag(i)
        tag, attrs, text = usual.groups()
        self.handle_starttag(tag, USUAL_ATTRIBUTE.findall(attrs) if attrs else ())
        if text is not None:
            node = self.stack.pop()
            if text:
                node.children.append(unescape(text))
        return usual.end()

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "th"):
            self._close_while(("td", "th"))
        elif tag == "tr":
            self._close_while(("td", "th", "tr"))
        elif tag in ("tbody", "tfoot", "thead"):
            self._close_while(("td", "th", "tr", "tbody", "tfoot", "thead"))
        elif tag == "li":
            self._close_while(("li",))
        elif tag in ("dd", "dt"):
            self._close_while(("dd", "dt"))
        node = self._add(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def _add(self, tag, attrs) -> Node:
        parent = self.stack[-1]
        node = Node(tag, {k: (v or "") for k, v in attrs}, parent)
        parent.children.append(node)
        parent.elements.append(node)
        return node

    def handle_startendtag(self, tag, attrs):
        self._add(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_tree(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def structure_flags(root: Node) -> tuple[bool, int]:
    """(has a play-by-play section holding an overall-stats table, number of stats boxes)."""
    has_pbp = False
    for section in root.iter(lambda n: n.tag == "section" and n.attrs.get("id") == "play-by-play"):
        if section.first(lambda n: n.has("table", "overall-stats")) is not None:
            has_pbp = True
            break
    n_fullbox = sum(1 for _ in root.iter(lambda n: n.has("div", "stats-fullbox", "clearfix")))
    return has_pbp, n_fullbox


def block_page(root: Node) -> dict:
    """Date text, the two team names and every play-by-play block of a block-layout page."""
    out = {"date_text": None, "team1": None, "team2": None, "blocks": []}
    dl = root.first(lambda n: n.has("dl", "text-center", "inline"))
    if dl is not None:
        dd = dl.first(lambda n: n.tag == "dd")
        if dd is not None:
            out["date_text"] = dd.text()
    score = root.first(lambda n: n.has("table", "sidearm-table"))
    if score is not None:
        body = score.first(lambda n: n.tag == "tbody")
        rows = body.child_elements("tr") if body is not None else []
        for key, row in zip(("team1", "team2"), rows[:2]):
            spans = list(row.iter(lambda n: n.tag == "span"))
            if len(spans) > 1:
                out[key] = spans[1].text()
    pbp = root.first(lambda n: n.tag == "section" and n.attrs.get("id") == "play-by-play")
    if pbp is None:
        return out
    for table in pbp.iter(lambda n: n.has("table", *BLOCK_TABLE_CLASSES)):
        if table.sections == pbp.sections + 1:  # in no section below this one
            continue
        head = table.part("thead")
        th = (head or table).first(lambda n: n.tag == "th")
        if th is None and head is not None:
            th = table.first(lambda n: n.tag == "th")
        footer = None
        tfoot = table.part("tfoot")
        if tfoot is not None:
            cell = tfoot.first(lambda n: n.has("td", "text-bold-on-small"))
            if cell is not None:
                footer = cell.text()
        body = table.part("tbody")
        rows = []
        for tr in (body.child_elements("tr") if body is not None else []):
            cells = tr.child_elements("td")
            rows.append({
                "n_cells": len(cells),
                "situation": cells[0].text() if cells else None,
                "detail": cells[1].text() if len(cells) > 1 else None,
            })
        out["blocks"].append({"header": th.text() if th is not None else None,
                              "footer": footer, "rows": rows})
    return out


def flat_page(root: Node) -> dict:
    """Matchup title and play-by-play line texts of a flat-layout page."""
    out = {"title": None, "lines": []}
    wrapper = root.first(lambda n: n.has("div", "stats-wrapper", "clearfix"))
    if wrapper is not None:
        tr = wrapper.first(lambda n: n.tag == "tr")
        if tr is not None:
            out["title"] = tr.text()
    boxes = list(root.iter(lambda n: n.has("div", "stats-fullbox", "clearfix")))
    if len(boxes) > 1:
        body = boxes[1].first(lambda n: n.tag == "tbody")
        if body is not None:
            out["lines"] = [tr.text() for tr in body.child_elements("tr")[1:]]
    return out


def schedule_hrefs(root: Node) -> list[str]:
    """Box-score hrefs of a schedule page in document order (repeats kept)."""
    hrefs = []

    def is_link_holder(n: Node) -> bool:
        return n.has("div", *SCHEDULE_LINKS_CLASSES) or n.has("li", BOXSCORE_LI_CLASS)

    for holder in root.iter(is_link_holder):
        if holder.tag == "div":
            li = holder.first(lambda n: n.tag == "li")
            anchor = li.first(lambda n: n.tag == "a") if li is not None else None
        else:
            anchor = holder.first(lambda n: n.tag == "a")
        if anchor is not None and "href" in anchor.attrs:
            hrefs.append(anchor.attrs["href"])
    return hrefs


# Arrow batch functions run by ``mapInArrow``. Each keeps the input batch's
# columns except ``html`` (so light page columns travel with the page, with no
# join back) and appends what it read from the page.

PAGE_FIELDS_DDL = (
    "has_pbp BOOLEAN, n_fullbox INT, date_text STRING, team1 STRING, team2 STRING, "
    "title STRING, "
    "blocks ARRAY<STRUCT<header: STRING, footer: STRING, "
    "rows: ARRAY<STRUCT<n_cells: INT, situation: STRING, detail: STRING>>>>, "
    "lines ARRAY<STRING>, read_error STRING"
)

# What html.parser raises on malformed declarations.
PARSER_ERRORS = (AssertionError, ValueError)

LINK_FIELDS_DDL = "hrefs ARRAY<STRING>"


def _page_fields():
    import pyarrow as pa
    row = pa.struct([("n_cells", pa.int32()), ("situation", pa.string()), ("detail", pa.string())])
    block = pa.struct([("header", pa.string()), ("footer", pa.string()), ("rows", pa.list_(row))])
    return [
        ("has_pbp", pa.bool_()), ("n_fullbox", pa.int32()), ("date_text", pa.string()),
        ("team1", pa.string()), ("team2", pa.string()), ("title", pa.string()),
        ("blocks", pa.list_(block)), ("lines", pa.list_(pa.string())),
        ("read_error", pa.string()),
    ]


def read_page(layout: str | None, html: str | None) -> dict:
    """Everything the jobs need from one game page; one that breaks the parser yields only its ``read_error``."""
    out = {"has_pbp": False, "n_fullbox": 0, "date_text": None, "team1": None, "team2": None,
           "title": None, "blocks": [], "lines": [], "read_error": None}
    if html is None:
        return out
    try:
        root = parse_tree(html)
    except PARSER_ERRORS as error:
        return out | {"read_error": str(error) or type(error).__name__}
    out["has_pbp"], out["n_fullbox"] = structure_flags(root)
    if layout == "block":
        out.update(block_page(root))
    elif layout == "flat":
        out.update(flat_page(root))
    return out


def _without_html(batch):
    keep = [i for i, name in enumerate(batch.schema.names) if name != "html"]
    return batch.select(keep)


# Bytes of HTML turned into Python values at a time; a longer page goes alone.
SLICE_BYTES = 1 << 20


def page_slices(batches):
    """Cut batches into runs of pages with little HTML, so memory doesn't grow with the pages of a batch."""
    import pyarrow.compute as pc
    for batch in batches:
        start = held = 0
        for i, size in enumerate(pc.binary_length(batch.column("html")).to_pylist()):
            if i > start and held + (size or 0) > SLICE_BYTES:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size or 0
        yield batch.slice(start)


def parse_page_batches(batches):
    """mapInArrow body: pages with ``layout`` and ``html`` to one parsed row per page."""
    import pyarrow as pa
    fields = _page_fields()
    for batch in page_slices(batches):
        layouts = batch.column("layout").to_pylist()
        htmls = batch.column("html").to_pylist()
        values = {name: [] for name, _ in fields}
        for layout, html in zip(layouts, htmls):
            for key, value in read_page(layout, html).items():
                values[key].append(value)
        out = _without_html(batch)
        for name, typ in fields:
            out = out.append_column(pa.field(name, typ), pa.array(values[name], type=typ))
        yield out


def schedule_href_batches(batches):
    """mapInArrow body: schedule pages with ``html`` to the box-score hrefs of each."""
    import pyarrow as pa
    for batch in page_slices(batches):
        hrefs = []
        for html in batch.column("html").to_pylist():
            try:
                root = parse_tree(html or "")
            except PARSER_ERRORS:
                hrefs.append([])
            else:
                hrefs.append(schedule_hrefs(root))
        yield _without_html(batch).append_column(
            pa.field("hrefs", pa.list_(pa.string())), pa.array(hrefs, type=pa.list_(pa.string())))
