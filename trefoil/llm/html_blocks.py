"""Parse HTML into text blocks in a single pass that runs in linear time, even on malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import batched

ARTICLE = "article"
MAIN = "main"
CONTENT = "content"
HEADER = "header"
FURNITURE = "furniture"

# Block-level elements delimit text blocks. Void elements never have an end tag.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that are implicitly closed by a sibling with the same tag.
ITEM_TAGS = frozenset("dd dt li td th tr".split())

# Page role implied by each tag. FURNITURE marks boilerplate.
TAG_ROLES = {
    "article": ARTICLE,
    "main": MAIN,
    "header": HEADER,
    **dict.fromkeys(
        "aside audio button canvas dialog footer form menu nav object select svg video".split(),
        FURNITURE,
    ),
}
# Page roles implied by keywords in a class, id, role or itemprop attribute. Earlier entries take precedence.
NAME_ROLES = {
    FURNITURE: frozenset(
        "ad ads adsbygoogle advert adverts advertisement advertising alertdialog aside banner breadcrumb breadcrumbs "
        "comment comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr "
        "menu menubar modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
        "search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
    ),
    HEADER: frozenset("header masthead".split()),
    CONTENT: frozenset("article content entry main post story".split()),
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?"
    rf"|(script|style|title|textarea|noscript|iframe|template)(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\b[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
# Classes such as has-sidebar or tag-social describe an element's state or metadata, not its role.
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S*+")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]++|[A-Z]++")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,}+;?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the blocks from `first` (inclusive) to `end` (exclusive)."""

    tag: str
    attributes: str
    role: str | None
    parent: Element | None
    first: int
    end: int = 0

    @property
    def blocks(self) -> range:
        """Indices of the blocks in this element."""
        return range(self.first, self.end)


@dataclass(slots=True)
class Block:
    """Whitespace-normalized text, with its count of characters inside links and its enclosing element."""

    text: str
    linked: int
    element: Element


class Page:
    """A parsed page: its `blocks` in document order and its `elements` that have a role, outermost first."""

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._current = Element("", "", None, None, 0)
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._link_in: Element | None = None

        for text, _, closing_slash, tag, attributes in batched(
            [*_MARKUP_PATTERN.split(html.removeprefix("\ufeff")), *[None] * 4], 5
        ):
            if text:
                self._add_text(text)
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._close("")

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
        self._pieces.append(text)
        if self._link_in:
            self._linked += len(" ".join(text.split()))

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            if tag == "br":
                self._pieces.append(" ")
            elif tag in BLOCK_TAGS:
                self._end_block()
            return
        if tag == "a":
            self._link_in = self._current if "href" in attributes.lower() else None
        role = self._role(tag, attributes)
        if tag in BLOCK_TAGS:
            if self._open_tags["p"]:
                self._close("p")
            if tag in ITEM_TAGS and self._current.tag == tag:
                self._close(tag)
        elif attributes.endswith("/") or not (
            role == FURNITURE or self._open_tags[tag]
        ):
            return
        self._end_block()
        self._current = Element(tag, attributes, role, self._current, len(self.blocks))
        self._open_tags[tag] += 1
        if role:
            self.elements.append(self._current)

    def _end_tag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in BLOCK_TAGS:
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
        if tag == "a":
            self._link_in = None

    def _role(self, tag: str, attributes: str) -> str | None:
        tag_role = TAG_ROLES.get(tag)
        # Syntax-highlighted code uses classes such as "comment", and classes on <body> describe the whole page.
        if (
            not attributes
            or tag_role == FURNITURE
            or tag == "body"
            or self._open_tags["pre"]
        ):
            return tag_role
        words = set()
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
            name = name.lower()
            if name == "hidden" or (
                name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
            ):
                return FURNITURE
            # Ignore heading ids, which are generated from the heading text.
            if name in ("class", "role", "itemprop") or (
                name == "id" and tag not in HEADINGS
            ):
                words.update(
                    map(
                        str.lower,
                        _NAME_WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", value)),
                    )
                )
        attribute_role = next(
            (role for role, keywords in NAME_ROLES.items() if words & keywords), None
        )
        return (
            attribute_role
            if attribute_role == FURNITURE
            else tag_role or attribute_role
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        self._end_block()
        while True:
            element, self._current = self._current, self._current.parent
            element.end = len(self.blocks)
            self._open_tags[element.tag] -= 1
            if self._link_in is element:
                self._link_in = None
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, min(self._linked, len(text)), self._current)
                )
            self._pieces, self._linked = [], 0
