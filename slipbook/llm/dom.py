"""Parses HTML into a tree of block elements and text nodes using the standard library parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags grouped by their effect on text layout: block elements, line breaks, elements not
# rendered as text, and the open elements that each start tag implicitly closes.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_NON_RENDERED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# A numeric character reference long enough to risk exceeding Python's int conversion limit.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{600,};?")
_INCOMPLETE_MARKUP_PATTERN = re.compile(r"<[a-zA-Z/!?]")


@dataclass(eq=False, slots=True)
class Node:
    """A block element, or a run of inline content with an empty `tag`.

    Counts exclude descendants until `extraction` aggregates them up the tree.
    """

    tag: str
    parent: Node | None
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list[Node] = field(default_factory=list)
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0


def parse(html: str) -> list[Node]:
    """Parse `html` and return its nodes in document order, starting with the body.

    For truncated input, open elements are closed and an incomplete tag or comment is dropped.
    """
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    if not _INCOMPLETE_MARKUP_PATTERN.match(builder.rawdata):
        builder.close()
    builder.end_run()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._current = Node("body", None)
        self.nodes = [self._current]
        self._open: Counter[str] = Counter()
        self._unshown: list[str] = []
        self._link_opened_in: Node | None = None
        self._run: list[str] = []
        self._link_chars = self._link_tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unshown:
            if tag == self._unshown[-1]:
                self._unshown.append(tag)
        elif tag in _BLOCK_TAGS:
            self._open_block(tag, dict(attrs))
        elif tag in _BREAK_TAGS:
            self.end_run()
        elif tag in _NON_RENDERED_TAGS or (tag == "span" and is_hidden(dict(attrs))):
            self._unshown.append(tag)
        elif tag == "a" and "href" in dict(attrs):
            self._link_opened_in = self._current
            self._link_tags += 1

    def handle_endtag(self, tag: str) -> None:
        if self._unshown and tag == self._unshown[-1]:
            self._unshown.pop()
        elif self._unshown:
            return
        elif tag == "a":
            self._link_opened_in = None
        elif tag in _BLOCK_TAGS:
            self.end_run()
            while self._open[tag] and self._close_block() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unshown:
            self._run.append(data)
            if self._link_opened_in:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(start, report)

    def end_run(self) -> None:
        """Flush the buffered inline content, creating a text node unless it is blank."""
        if self._run and (text := " ".join("".join(self._run).split())):
            text_node = self._add(Node("", self._current, text=text, chars=len(text)))
            text_node.link_chars = min(self._link_chars, len(text))
            text_node.tags = text_node.link_tags = self._link_tags
        self._run.clear()
        self._link_chars = self._link_tags = 0

    def _open_block(self, tag: str, attributes: dict[str, str | None]) -> None:
        self.end_run()
        while self._current.tag == "p" or self._current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close_block()
        self._current = self._add(Node(tag, self._current, attributes))
        self._open[tag] += 1

    def _close_block(self) -> str:
        closed, self._current = self._current, self._current.parent
        self._open[closed.tag] -= 1
        if closed is self._link_opened_in:
            self._link_opened_in = None
        return closed.tag

    def _add(self, node: Node) -> Node:
        self.nodes.append(node)
        self._current.children.append(node)
        return node


def is_hidden(attributes: dict[str, str | None]) -> bool:
    """Return whether an element is hidden by its `hidden` attribute or inline style."""
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
