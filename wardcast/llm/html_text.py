"""Render the visible content of an HTML page as plain text.

Paragraphs are separated by blank lines, list items get markers and indentation, and table
cells are aligned. Visibility follows the default style sheet, the ``hidden`` attribute and inline
styles. A page's own style sheets and scripts are not applied.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.batches import map_texts
from wardcast.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    Element,
    build_tree,
)
from wardcast.llm.text_layout import TextFlow, TableGrid, collapse_whitespace

# Tags grouped by their default browser rendering.
_INVISIBLE_TAGS = frozenset(
    """audio canvas datalist desc iframe noembed noframes noscript rp script style template title
    video""".split()
)
_LIST_TAGS = frozenset("dir menu ol ul".split())
_MARGIN_TAGS = (
    HEADING_TAGS
    | _LIST_TAGS
    | frozenset("blockquote dl figure hr p pre table xmp".split())
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option"}
_PREFORMATTED_TAGS = frozenset("pre textarea xmp".split())
_INDENTED_TAGS = frozenset(["blockquote", "dd"])

# Each level of nesting copies a table's lines. Cells of deeper tables are laid out as plain blocks.
_MAX_NESTED_GRIDS = 8

_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame) -> DataFrame:
    """Render each row's ``html`` and return ``page_id``, ``url``, ``title`` and visible ``text``.

    Each page is rendered in full and independently, without a shuffle. Malformed markup never
    raises. A null or empty page yields empty text, and a missing title yields null. Duplicate rows
    are preserved, and other columns are ignored.
    """

    def render_batch(sources: pa.Array) -> list[pa.Array]:
        html_bytes = sources.cast(pa.binary()).fill_null(b"").to_pylist()
        rendered = [render(source.decode(errors="replace")) for source in html_bytes]
        return [pa.array(column, pa.string()) for column in zip(*rendered)]

    sources = pages.select("page_id", "url", F.col("html").alias("text"))
    return map_texts(sources, render_batch, "title string, text string")


@dataclass
class _ListCounter:
    """Tracks a list's next item number, which is None for bulleted lists."""

    number: int | None
    step: int = 1

    def marker(self, item: Element) -> str:
        if self.number is None:
            return "* "
        number = _get_int_attribute(item, "value", self.number)
        self.number = number + self.step
        return f"{number}. "


class _RenderContext(NamedTuple):
    """Rendering state inherited by an element's children."""

    flow: TextFlow
    visible: bool = True
    verbatim: bool = False
    numbering: _ListCounter | None = None
    grid: TableGrid | None = None
    tables: int = 0


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of one page."""
    title, page = None, TextFlow()
    stack = [(iter([build_tree(html)]), _RenderContext(page), None)]
    while stack:
        children, context, on_exit = stack[-1]
        node = next(children, None)
        if node is None:
            stack.pop()
            if on_exit:
                on_exit()
        elif isinstance(node, str):
            if context.visible:
                (
                    context.flow.write_verbatim
                    if context.verbatim
                    else context.flow.write
                )(node)
        elif node.tag == "title" and title is None:
            title = collapse_whitespace("".join(node.children)).strip()
        elif _is_displayed(node, style := _parse_style(node)):
            stack.append(
                (_visible_children(node), *_enter_element(node, style, context))
            )
    return title, "\n".join(page.lines())


def _parse_style(element: Element) -> dict[str, str]:
    if "style" not in element.attributes:
        return {}
    declarations = (
        part.partition(":") for part in element.attributes["style"].lower().split(";")
    )
    return {
        name.strip(): value.partition("!")[0].strip() for name, _, value in declarations
    }


def _is_displayed(element: Element, style: dict[str, str]) -> bool:
    tag, attributes, _ = element
    hidden = "hidden" in attributes or tag == "dialog" and "open" not in attributes
    return (
        tag not in _INVISIBLE_TAGS
        and style.get("display", "none" if hidden else "") != "none"
    )


def _visible_children(element: Element) -> Iterator[Element | str]:
    tag, attributes, children = element
    if tag == "details" and "open" not in attributes:
        return iter(_children_by_tag(element, "summary")[:1])
    if tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
        return iter([children[0].removeprefix("\n"), *children[1:]])
    return iter(children)


def _enter_element(
    element: Element, style: dict[str, str], context: _RenderContext
) -> tuple[_RenderContext, Callable[[], None] | None]:
    """Start rendering an element and return its child context and an optional exit callback."""
    tag, flow = element.tag, context.flow
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(visible=style["visibility"] == "visible")
    if tag in _PREFORMATTED_TAGS or "white-space" in style:
        context = context._replace(
            verbatim=style.get("white-space", "pre").startswith("pre")
        )

    display = style.get("display", "block" if tag in _LINE_BREAK_TAGS else "inline")
    if tag == "br":
        flow.line_break()
    elif tag == "tr" and context.grid:
        context.grid.add_row()
    elif tag in CELL_TAGS and context.grid:
        spans = [
            max(_get_int_attribute(element, name, 1), 1)
            for name in ("colspan", "rowspan")
        ]
        context = context._replace(flow=context.grid.add_cell(*spans), numbering=None)
    elif tag == "table" or not display.startswith(("inline", "contents")):
        return _enter_block(element, context)
    return context, None


def _enter_block(
    element: Element, context: _RenderContext
) -> tuple[_RenderContext, Callable[[], None]]:
    tag, flow = element.tag, context.flow
    margin = (
        2
        if tag in _MARGIN_TAGS and not (tag in _LIST_TAGS and context.numbering)
        else 1
    )
    marker = "  " if tag in _INDENTED_TAGS else ""
    if tag == "li":
        marker = (context.numbering or _ListCounter(None)).marker(element)
    elif tag in _LIST_TAGS:
        context = context._replace(numbering=_make_list_counter(element))
    elif tag == "table":
        grid = TableGrid() if context.tables < _MAX_NESTED_GRIDS else None
        context = context._replace(grid=grid, tables=context.tables + 1)
    flow.margin(margin)
    flow.indent(marker)

    def exit_block() -> None:
        if tag == "table" and context.grid:
            flow.margin(1)
            flow.write_verbatim("\n".join(context.grid.lines()))
        flow.dedent(marker)
        flow.margin(margin)

    return context, exit_block


def _make_list_counter(element: Element) -> _ListCounter:
    if element.tag != "ol":
        return _ListCounter(None)
    if "reversed" in element.attributes:
        return _ListCounter(
            _get_int_attribute(element, "start", len(_children_by_tag(element, "li"))),
            -1,
        )
    return _ListCounter(_get_int_attribute(element, "start", 1))


def _children_by_tag(element: Element, tag: str) -> list[Element]:
    return [
        child
        for child in element.children
        if isinstance(child, Element) and child.tag == tag
    ]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
