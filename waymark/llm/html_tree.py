"""A lenient HTML parser that builds the element tree and text blocks needed for content scoring."""

import html
import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

# Element categories, based on the HTML standard.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
METADATA_TAGS = frozenset("base link meta noscript script style template title".split())
BLOCK_LEVEL_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)

# Maps a start tag to the open tags it implicitly closes and the tags that limit the scope of that rule.
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ("td", "th")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}
# Unterminated markup extends to the end of the page, as in a browser, so nothing is scanned twice.
_MARKUP = re.compile(
    r"""<(?:(?P<end>/)?(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
    |!--(?:-?>|.*?(?:--!?>|\Z))
    |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
# Python rejects integer strings with thousands of digits, and values that large are not valid code points anyway.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?:0*+[0-9]{8,}+;?|(?P<zeros>0{8,})(?=[0-9]))")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``container`` is the nearest block-level element enclosing its text, possibly itself."""

    tag: str
    attributes: str
    parent: "Element | None"
    container: "Element | None" = None
    hidden: bool = False
    in_link: bool = False


class Block(NamedTuple):
    """Text between two block boundaries. ``linked`` is the number of characters inside links."""

    container: Element
    text: str
    linked: int


class Page:
    """A page's ``elements`` and ``blocks`` in document order, omitting the text of elements matched by ``hides``."""

    def __init__(self, source: str, hides: Callable[[Element], bool]):
        root = Element("html", "", None)
        root.container = root
        self.elements = [root]
        self.blocks: list[Block] = []
        self._hides = hides
        self._open = [root]
        self._depths: dict[str, list[int]] = {}
        self._pending: list[str] = []
        self._linked = 0

        pos = 0
        while markup := _MARKUP.search(source, pos):
            self._add_text(source[pos : markup.start()])
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            if (
                tag in RAW_TEXT_TAGS
                and not markup["end"]
                and not markup["attributes"].endswith("/")
            ):
                end_tag = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                    source, pos
                )
                pos = end_tag.start() if end_tag else len(source)
            elif tag == "br":
                self._end_block()
            elif tag not in ("", "html", "body"):
                (
                    self._end(tag)
                    if markup["end"]
                    else self._start(tag, markup["attributes"])
                )
            elif tag == "body":
                self._close(self._depth("head"))
        self._add_text(source[pos:])
        self._close(1)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].hidden:
            if "&" in text:
                text = html.unescape(
                    _LONG_CHAR_REFERENCE.sub(
                        lambda match: "&#" if match["zeros"] else "�", text
                    )
                )
            self._pending.append(text)
            self._linked += len(text.strip()) if self._open[-1].in_link else 0

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append(
                    Block(self._open[-1].container, text, min(self._linked, len(text)))
                )
            self._pending, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in METADATA_TAGS:
            self._close(self._depth("head"))
        if tag in _IMPLICIT_CLOSE_RULES:
            tags_to_close, scope_tags = _IMPLICIT_CLOSE_RULES[tag]
            if (depth := self._depth(*tags_to_close)) and depth > self._depth(
                *scope_tags
            ):
                self._close(depth)
        if tag in BLOCK_LEVEL_TAGS:
            self._end_block()
            self._close(self._depth("p"))
        is_self_closing = f" {attributes}".endswith(("'/", '"/', " /"))
        if tag in VOID or is_self_closing:
            return
        parent = self._open[-1]
        element = Element(tag, attributes, parent)
        element.in_link = parent.in_link or (
            tag == "a" and "href" in attributes.lower()
        )
        element.container = element if tag in BLOCK_LEVEL_TAGS else parent.container
        element.hidden = parent.hidden or self._hides(element)
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(element)
        self.elements.append(element)

    def _end(self, tag: str) -> None:
        if tag in BLOCK_LEVEL_TAGS:
            self._end_block()
        self._close(
            self._depth(*HEADING_TAGS) if tag in HEADING_TAGS else self._depth(tag)
        )

    def _depth(self, *tags: str) -> int:
        """Return the depth of the innermost open element matching any of ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close(self, depth: int) -> None:
        """Close the element at ``depth`` and all of its open descendants. The root is never closed."""
        while 0 < depth < len(self._open):
            if self._open[-1].tag in BLOCK_LEVEL_TAGS:
                self._end_block()
            self._depths[self._open.pop().tag].pop()
