"""Parse real-world HTML into an element tree, inferring omitted tags.

The parser avoids recursion and backtracking, so it runs in linear time even on malformed pages.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

# Tags grouped by their role in parsing, following the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li main menu nav ol p pre section summary table ul
    xmp""".split()
)
CELL_TAGS = frozenset(["td", "th"])
_TABLE_SECTION_TAGS = frozenset("caption colgroup tbody tfoot thead".split())
_TABLE_PART_TAGS = CELL_TAGS | _TABLE_SECTION_TAGS | {"tr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_SCOPE_TAGS = ("table", "template", "object", "button")
_CONTAINER_TAGS = BLOCK_TAGS | _TABLE_PART_TAGS | set(_SCOPE_TAGS)

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": (["li"], ["ul", "ol", "menu", *_SCOPE_TAGS]),
    "option": (["option"], ["select"]),
    "optgroup": (["option", "optgroup"], ["select"]),
    "rt": (["rp", "rt"], ["ruby"]),
    "tr": (["td", "th", "tr", "caption", "colgroup"], ["table"]),
    **dict.fromkeys(["dd", "dt"], (["dd", "dt"], ["dl", *_SCOPE_TAGS])),
    **dict.fromkeys(HEADING_TAGS, (sorted(HEADING_TAGS), _SCOPE_TAGS)),
    **dict.fromkeys(CELL_TAGS, (["td", "th", "caption", "colgroup"], ["table"])),
    **dict.fromkeys(_TABLE_SECTION_TAGS, (sorted(_TABLE_PART_TAGS), ["table"])),
}

_MARKUP = re.compile(
    r"""<(?: (/?)([A-Za-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*) >?
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)|'([^']*)|(\S*))["']?)?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"(?ai)</{tag}(?=[\s/>])|\Z") for tag in _RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Element(NamedTuple):
    """A tree node whose children are elements and decoded text."""

    tag: str
    attributes: dict[str, str]
    children: list["Element | str"]


def build_tree(html: str) -> Element:
    """Parse a page and return its body. Head elements are left in place, as none are visible."""
    tree, position = _OpenElementStack(), 0
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    while markup := _MARKUP.search(html, position):
        tree.add_text(_decode(html[position : markup.start()]))
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if is_end_tag:
            tree.end(tag.lower())
        elif tag:
            tree.start(tag := tag.lower(), attributes)
            if tag in _RAW_TEXT_TAGS and tree.stack[-1].tag == tag:
                text = html[
                    position : _RAW_TEXT_ENDS[tag].search(html, position).start()
                ]
                tree.add_text(_decode(text) if tag in ("title", "textarea") else text)
                position += len(text)
    tree.add_text(_decode(html[position:]))
    return tree.stack[0]


def _decode(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Parse attributes into a dict keyed by lowercase name, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE.findall(raw_attrs))
    return {name.lower(): "".join(values) for name, *values in matches}


class _OpenElementStack:
    """The stack of open elements from the body to the current node, with depths indexed by tag."""

    def __init__(self) -> None:
        self.stack = [Element("body", {}, [])]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._container_depths = [0]

    def add_text(self, text: str) -> None:
        if text:
            self.stack[-1].children.append(text)

    def start(self, tag: str, raw_attrs: str = "") -> None:
        attributes = _parse_attributes(raw_attrs) if raw_attrs else {}
        if tag in ("html", "body"):
            self.stack[0].attributes.update(attributes)
        if (
            tag in ("html", "head", "body")
            or tag in _TABLE_PART_TAGS
            and not self._depth(["table"])
        ):
            return
        if tag in BLOCK_TAGS:
            self._close(["p"], _SCOPE_TAGS)
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        for name in tags_to_close:
            self._close([name], scope_tags)
        if tag in CELL_TAGS and self._depth(["tr"]) < self._depth(["table"]):
            self.start("tr")

        element = Element(tag, attributes, [])
        self.stack[-1].children.append(element)
        is_self_closing = raw_attrs.endswith("/") and (
            tag == "svg" or self._depth(["svg", "math"])
        )
        if tag not in _VOID_TAGS and not is_self_closing:
            self._depths[tag].append(len(self.stack))
            if tag in _CONTAINER_TAGS:
                self._container_depths.append(len(self.stack))
            self.stack.append(element)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag)
        elif tag in _CONTAINER_TAGS:
            scope_tags = (
                ["table"] if tag == "table" or tag in _TABLE_PART_TAGS else _SCOPE_TAGS
            )
            if (
                not self._close(
                    HEADING_TAGS if tag in HEADING_TAGS else [tag], scope_tags
                )
                and tag == "p"
            ):
                self.stack[-1].children.append(Element("p", {}, []))
        elif (depth := self._depths[tag][-1]) > self._container_depths[-1]:
            self._pop_from(depth)
        elif depth:
            # Blocks inside the element stay open. Content after them is appended to its parent.
            self.stack[depth] = self.stack[depth - 1]._replace(tag=tag)

    def _depth(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none does."""
        return max([self._depths[tag][-1] for tag in tags])

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        depth = self._depth(tags)
        in_scope = depth > 0 and depth >= self._depth(scope_tags)
        if in_scope:
            self._pop_from(depth)
        return in_scope

    def _pop_from(self, depth: int) -> None:
        while len(self.stack) > depth:
            tag = self.stack.pop().tag
            self._depths[tag].pop()
            if tag in _CONTAINER_TAGS:
                self._container_depths.pop()
