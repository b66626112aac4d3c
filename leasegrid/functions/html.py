"""Page tree as an array column, and selectors as array expressions over it.

``parse_nodes`` turns each HTML body into an array of nodes in document
order (elements and text nodes); elements also keep their direct text
children in ``own_texts``. Every node carries its position ``pre``
(its own index in the array), the last index of its subtree ``post``, its
``parent`` and the indexes of all its ancestors ``anc``. Selector steps are
then plain Spark higher-order expressions evaluated inside the row:

* descendant of X: ``exists(d.anc, a -> X(nodes[a]))``
* child of X: ``X(nodes[d.parent])``
* inside element e: ``e.pre < d.pre <= e.post``

so selection needs no shuffle and no per-row Python beyond the one parse.

The tree builder follows the HTML rules that matter for tag soup: void
elements take no children; an open ``p`` closes before a block element;
``li``, ``dt``/``dd``, ``td``/``th``, ``tr`` and ``option`` close their open
sibling; an end tag closes up to its open element or is ignored when none
is open. Raw text of ``script`` and ``style`` is one text node, comments are
dropped, and nothing is implied that the source does not write.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html import unescape
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, MapType, StringType, StructField,
                               StructType)

from leasegrid.functions.text import strip_ws

NODE_TYPE = ArrayType(StructType([
    StructField("pre", IntegerType()),
    StructField("post", IntegerType()),
    StructField("parent", IntegerType()),
    StructField("pos", IntegerType()),
    StructField("anc", ArrayType(IntegerType())),
    StructField("tag", StringType()),
    StructField("attrs", MapType(StringType(), StringType())),
    StructField("classes", ArrayType(StringType())),
    StructField("text", StringType()),
    StructField("own_texts", ArrayType(StringType())),
]))

TEXT = "#text"

# Bytes of HTML that are parsed at a time; a larger page is parsed alone. While it is
# built, a tree takes many times the memory of its page.
PARSED_BYTES = 1 << 20

# Elements that never have content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
        "param", "source", "track", "wbr"}
# Start tags that close an open paragraph.
CLOSES_P = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset",
            "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
            "header", "hgroup", "hr", "main", "menu", "nav", "ol", "p", "pre", "section",
            "table", "ul"}
# Elements that bound the search for an open paragraph.
P_SCOPE = {"applet", "button", "caption", "html", "marquee", "object", "table", "td",
           "template", "th"}
# Start tag -> (open elements it closes, elements that stop the search).
SIBLING_CLOSE = {
    "li": ({"li"}, {"ul", "ol", "table"}),
    "dt": ({"dt", "dd"}, {"dl", "table"}),
    "dd": ({"dt", "dd"}, {"dl", "table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "option": ({"option"}, {"select", "datalist"}),
}
# Start tags after which the parser may read text by other rules.
RAW_TEXT = {"iframe", "noembed", "noframes", "noscript", "plaintext", "script", "style", "textarea",
            "title", "xmp"}

_NAME = r"[a-zA-Z][-:a-zA-Z0-9]*"
_VALUE = r"""(?:"[^"]*"|'[^']*'|[^\s"'=>][^\s"'>]*)"""
# Text up to a tag or comment in its usual spelling. Groups: the text, an end tag's name, or a
# start tag's name, attributes and closing slash.
USUAL_MARKUP = re.compile(rf"""([^<]*)<(?:
    /({_NAME})>
    | ({_NAME}) ((?:[ \t\r\n\f]+[-:.\w]+(?:={_VALUE})?)*) [ \t\r\n\f]*(/?)>
    | !--(?![->])[^-]*(?:-[^-]+)*-->)""", re.VERBOSE)
NAME_AND_VALUE = re.compile(rf"([-:.\w]+)(?:=({_VALUE}))?")


class _TreeBuilder(HTMLParser):
    """Nodes of many pages, field by field, so that Arrow columns need no object per node."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags: list[str] = []
        self.parents: list[int] = []
        self.posts: list[int] = []
        self.positions: list[int | None] = []
        self.texts: list[str | None] = []
        self.depths: list[int] = []
        self.ancestors: list[int] = []
        self.names: list[str] = []
        self.values: list[str] = []
        self.name_counts: list[int] = []
        self.classes: list[str] = []
        self.class_counts: list[int] = []
        self.first = 0
        self.stack: list[int] = []
        self.open_tags: list[str] = []
        self.child_counts: list[int] = [0]

    def updatepos(self, i, j):
        """Line numbers are not needed."""
        return j

    def parse_starttag(self, i):
        """Read on from the start tag at ``i`` for as long as tags are spelled as usual; returns the end.

        One match for each tag takes a fraction of the base class's time. The base class
        reads all other markup and calls this again at the next start tag.
        """
        html, end = self.rawdata, i
        while found := USUAL_MARKUP.match(html, end):
            text, closed, opened, attrs, slash = found.groups()
            if opened and (opened := opened.lower()) in RAW_TEXT:
                break
            if text:
                self.handle_data(unescape(text))
            if closed:
                self.handle_endtag(closed.lower())
            elif opened:
                values = [(name.lower(), unescape(value[1:-1] if value[:1] in "\"'" else value))
                          for name, value in NAME_AND_VALUE.findall(attrs)] if attrs else []
                (self.handle_startendtag if slash else self.handle_starttag)(opened, values)
            end = found.end()
        return end if end > i else super().parse_starttag(i)

    def _add(self, tag: str, text: str | None) -> int:
        stack = self.stack
        pre = len(self.tags) - self.first
        self.tags.append(tag)
        self.texts.append(text)
        self.posts.append(pre)
        self.parents.append(stack[-1] if stack else -1)
        self.depths.append(len(stack))
        self.ancestors += stack
        return pre

    def _close_to(self, depth: int) -> None:
        last = len(self.tags) - self.first - 1
        for node in self.stack[depth:]:
            self.posts[self.first + node] = last
        del self.stack[depth:], self.open_tags[depth:], self.child_counts[depth + 1:]

    def _close_open(self, names: set[str], stops: set[str]) -> None:
        """Close the innermost open element in ``names``, unless one in ``stops`` comes first."""
        for depth in range(len(self.open_tags) - 1, -1, -1):
            tag = self.open_tags[depth]
            if tag in names:
                self._close_to(depth)
                return
            if tag in stops:
                return

    def _element(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        self.child_counts[-1] += 1
        self.positions.append(self.child_counts[-1])
        own = {}
        for name, value in attrs:
            own.setdefault(name, value or "")
        self.names += own
        self.values += own.values()
        self.name_counts.append(len(own))
        classes = own["class"].split() if "class" in own else []
        self.classes += classes
        self.class_counts.append(len(classes))
        return self._add(tag, None)

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P and "p" in self.open_tags:
            self._close_open({"p"}, P_SCOPE)
        if tag in SIBLING_CLOSE:
            self._close_open(*SIBLING_CLOSE[tag])
        pre = self._element(tag, attrs)
        if tag not in VOID:
            self.stack.append(pre)
            self.open_tags.append(tag)
            self.child_counts.append(0)

    def handle_startendtag(self, tag, attrs):
        if tag in CLOSES_P and "p" in self.open_tags:
            self._close_open({"p"}, P_SCOPE)
        self._element(tag, attrs)

    def handle_endtag(self, tag):
        if tag in self.open_tags:
            self._close_to(len(self.open_tags) - 1 - self.open_tags[::-1].index(tag))

    def handle_data(self, data):
        if data:
            self.positions.append(None)
            self._add(TEXT, data)

    def page(self, html: str) -> int:
        """Add a page; returns its number of nodes."""
        self.reset()
        self.first = len(self.tags)
        self.feed(html)
        self.close()
        self._close_to(0)
        self.child_counts = [0]
        return len(self.tags) - self.first


def _starts(counts: np.ndarray, present: np.ndarray | None = None) -> pa.Array:
    """List offsets from the lengths; lists that are not ``present`` are null."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.array(offsets, mask=None if present is None else np.append(~present, False))


def node_arrays(pages: pa.Array) -> pa.Array:
    """The node array of each HTML text, null for null."""
    trees = _TreeBuilder()
    sizes = np.array([trees.page(html.as_py()) if html.is_valid else 0 for html in pages], np.int64)
    elements = np.array([text is None for text in trees.texts], bool)
    parents = np.array(trees.parents, np.int32)
    firsts = np.repeat(np.cumsum(sizes) - sizes, sizes)

    def of_elements(counts: list[int]) -> np.ndarray:
        out = np.zeros(len(elements), np.int64)
        out[elements] = counts
        return out

    # Texts directly inside an element, by element and in page order.
    texts = pa.array(trees.texts, pa.string())
    inner = np.flatnonzero(~elements & (parents >= 0))
    holders = parents[inner] + firsts[inner]
    own_texts = texts.take(pa.array(inner[np.argsort(holders, kind="stable")]))
    own_counts = np.bincount(holders, minlength=len(elements))
    fields = {
        "pre": pa.array((np.arange(len(elements)) - firsts).astype(np.int32)),
        "post": pa.array(trees.posts, pa.int32()),
        "parent": pa.array(parents),
        "pos": pa.array(trees.positions, pa.int32()),
        "anc": pa.ListArray.from_arrays(_starts(trees.depths), pa.array(trees.ancestors, pa.int32())),
        "tag": pa.array(trees.tags, pa.string()),
        "attrs": pa.MapArray.from_arrays(_starts(of_elements(trees.name_counts), elements),
                                         pa.array(trees.names, pa.string()), pa.array(trees.values, pa.string())),
        "classes": pa.ListArray.from_arrays(_starts(of_elements(trees.class_counts), elements), pa.array(trees.classes, pa.string())),
        "text": texts,
        "own_texts": pa.ListArray.from_arrays(_starts(own_counts, elements), own_texts),
    }
    nodes = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(_starts(sizes, np.array(pages.is_valid(), bool)), nodes)


def node_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The node arrays of all HTML texts, in parts of about ``PARSED_BYTES``.

    So the memory does not depend on how many pages come in a batch.
    """
    for pages in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(pages), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(pages):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + PARSED_BYTES, "right")))
            yield node_arrays(pages[first:last])
            first = last


def with_nodes(pages: DataFrame, source: Column | None = None) -> DataFrame:
    """Add the node array of ``source`` (default: body) and drop the body."""
    src = F.col("body") if source is None else source
    return pages.withColumn("nodes", parse_nodes(src)).drop("body")


# Marked non-deterministic so that Catalyst never repeats the parse in several projections.
parse_nodes = F.arrow_udf(node_batches, NODE_TYPE).asNondeterministic()


def place_cells(cells: list[dict] | None) -> list[tuple[int, int, str]]:
    """The grid slots that table cells cover, as (row, column, text), from 0.

    A cell takes the first free columns of its row; one with spans covers several
    slots. Spans end with the table, and a row span of 0 goes on to its end.
    """
    slots: dict[tuple[int, int], str] = {}
    taken: dict[int, int] = {}  # columns from the left that are known to be covered, by row
    last = max((cell["row"] for cell in cells), default=0) if cells is not None else 0
    for cell in cells if cells is not None else ():
        row = cell["row"]
        column = taken.get(row, 0)
        while (row, column) in slots:
            column += 1
        taken[row] = column
        down = cell["rowspan"] if cell["rowspan"] > 0 else last + 1
        for r in range(row, min(row + down, last + 1)):
            for c in range(column, column + min(max(cell["colspan"], 1), 1000)):
                slots.setdefault((r, c), cell["text"])
    return [(r, c, text) for (r, c), text in sorted(slots.items())]


def _place_batch(tables: pd.Series) -> pd.Series:
    return tables.map(place_cells)


# Non-deterministic for the same reason: else a filter on the slots places the cells once more.
_grid = F.pandas_udf(_place_batch, ArrayType(StructType([
    StructField("row", IntegerType()), StructField("col", IntegerType()), StructField("text", StringType())]))).asNondeterministic()


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time.

    An expression that a lambda takes from outside is else computed again for every
    element that the lambda sees.
    """
    return F.transform(F.array(value), use)[0]


# Node predicates ---------------------------------------------------------

def node_at(nodes: Column, index: Column) -> Column:
    """The node at page position ``index``; ``nodes`` is a page or one subtree of it."""
    return F.element_at(nodes, index - nodes[0].pre + 1)


def tag_is(name: str):
    return lambda n: n.tag == name


def has_class(name: str):
    return lambda n: F.coalesce(F.array_contains(n.classes, name), F.lit(False))


def attr(n: Column, name: str) -> Column:
    return F.try_element_at(n.attrs, F.lit(name))


def has_attr(name: str):
    return lambda n: attr(n, name).isNotNull()


def attr_equals(name: str, value: str):
    return lambda n: F.coalesce(attr(n, name) == value, F.lit(False))


def attr_contains(name: str, value: str):
    return lambda n: F.coalesce(attr(n, name).contains(value), F.lit(False))


def attr_starts(name: str, value: str):
    return lambda n: F.coalesce(attr(n, name).startswith(value), F.lit(False))


def id_is(value: str):
    return attr_equals("id", value)


def nth_child(k: int):
    return lambda n: n.pos == k


def all_of(*preds):
    def pred(n):
        out = preds[0](n)
        for p in preds[1:]:
            out = out & p(n)
        return out
    return pred


def has_ancestor(nodes: Column, pred):
    """Predicate: some ancestor satisfies ``pred``."""
    return lambda n: F.exists(n.anc, lambda a: pred(node_at(nodes, a)))


def parent_matches(nodes: Column, pred):
    """Predicate: the parent element satisfies ``pred``."""
    return lambda n: F.when(n.parent >= 0, pred(node_at(nodes, n.parent))).otherwise(F.lit(False))


def select(nodes: Column, pred) -> Column:
    """Nodes satisfying ``pred`` in document order."""
    return F.filter(nodes, lambda n: pred(n))


def subtree(nodes: Column, element: Column) -> Column:
    """Descendants of ``element`` in document order (empty for a null element).

    Nodes are stored in document order, so a subtree is the contiguous
    slice after the element up to its ``post``: selecting inside an element
    costs the size of the element, not of the page. ``nodes`` is a page or a
    subtree that :func:`cut_out` made.
    """
    inner = F.slice(nodes, element.pre - F.get(nodes, F.lit(0)).pre + 2, element.post - element.pre)
    return F.coalesce(inner, F.slice(nodes, 1, 0))


def cut_out(nodes: Column, pred) -> Column:
    """Each matching element with its descendants, as an array of its own.

    Explode this rather than the elements: a row then carries its own part of
    the page only. The element itself is the first node of its array.
    """
    return F.transform(select(nodes, pred), lambda e: F.slice(nodes, e.pre + 1, e.post - e.pre + 1))


def within(nodes: Column, element: Column, pred) -> Column:
    """Nodes inside ``element`` (descendants) satisfying ``pred``, in document order."""
    return F.filter(subtree(nodes, element), lambda d: pred(d))


def table_cells(nodes: Column, table: Column) -> Column:
    """The cells of a table for :func:`table_grid`: row, row span, column span and text.

    Tables inside its cells count as text.
    """
    def span(cell: Column, name: str) -> Column:
        return F.coalesce(strip_ws(attr(cell, name)).try_cast("int"), F.lit(1)).alias(name)

    def own(table: Column) -> Column:
        """Rows and cells of this table: no other table lies between."""
        return within(nodes, table, lambda d: d.tag.isin("tr", "td", "th") & ~F.exists(
            d.anc, lambda a: (a > table.pre) & (node_at(nodes, a).tag == "table")))

    def cells(own: Column) -> Column:
        return once(F.transform(F.filter(own, tag_is("tr")), lambda r: r.pre), lambda rows: F.transform(
            F.filter(own, lambda c: c.tag != "tr"), lambda c: F.struct(
                (F.array_position(rows, c.parent) - 1).cast("int").alias("row"), span(c, "rowspan"), span(c, "colspan"),
                strip_ws(F.array_join(texts(subtree(nodes, c)), "")).alias("text"))))

    return F.filter(once(once(table, own), cells), lambda c: c.row >= 0)


def table_grid(rows: DataFrame, cells: Column, name: str) -> DataFrame:
    """Add the slots of a table as an array of (row, col, text), with row and column spans resolved.

    ``cells`` comes from :func:`table_cells`. It passes through a generator, as Spark
    does not hand nested lambdas to Python.
    """
    return rows.select("*", F.explode(F.array(cells)).alias(name)).withColumn(name, _grid(name))


def texts(node_list: Column) -> Column:
    """Text values of the text nodes of a node array."""
    return F.transform(F.filter(node_list, lambda d: d.tag == TEXT), lambda d: d.text)


def own_texts(element: Column) -> Column:
    """Direct text children of an element, in order (kept on the node by the parse)."""
    return element.own_texts


def first_own_text(element: Column) -> Column:
    return F.try_element_at(element.own_texts, F.lit(1))


def first(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(1))


def last(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(-1))
