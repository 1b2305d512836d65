"""Parse HTML into text blocks, each with its preceding tags and a content zone inferred from the markup.

The parser makes a single linear-time pass and tolerates unclosed and unmatched tags.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Content zones inferred from the markup, from least to most likely to be main text. FURNITURE marks boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

# HTML elements grouped by parsing behavior.
_SKIPPED_TAGS = "script style title textarea noscript iframe template".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table td th tr ul""".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("li dd dt td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav select svg video".split()
)

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice popup promo related
    replies share sidebar social sponsor sponsored subscribe""".split()
)

_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
    | (?P<opaque>{"|".join(_SKIPPED_TAGS)})(?=[\s/>]).*?(?:</(?P=opaque)\s*>|\Z)
    | (?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | [!?/][^>]*(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Python rejects integer strings with thousands of digits. Eight digits are enough to detect an invalid code point.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Names such as `has-sidebar` or `tag-cookies` describe a wrapper or a topic, not the element itself.
_DESCRIPTIVE_NAME = re.compile(r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]")


class Block(NamedTuple):
    """A text block. `tags` holds the space-separated tags since the previous block, without their attributes."""

    tags: str
    text: str
    zone: int


def parse_blocks(html: str) -> tuple[Block, ...]:
    """Return a page's non-empty blocks in order, with character references decoded and whitespace collapsed."""
    html, state, position = _NUMERIC_CHAR_REF.sub(r"&#\1", html), _PageState(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            state.add_text(html[position : match.start()])
        position = match.end()
        if match["end"]:
            state.close(match["tag"].lower())
        elif match["tag"]:
            state.open(match["tag"].lower(), match["attributes"])
    state.add_text(html[position:])
    state.end_block()
    return tuple(state.blocks)


class _PageState:
    """Parser state for one page: the completed blocks and the stack of open elements."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [("", UNMARKED)]
        self._open: dict[str, int] = defaultdict(int)
        self._tags: list[str] = []
        self._texts: list[tuple[str, int]] = []
        self._linked = 0

    def add_text(self, text: str) -> None:
        if self._open["a"]:
            self._linked += len(text)
        self._texts.append((unescape(text), self._stack[-1][1]))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            if tag != "br":
                self._pop_to("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1][0] == tag:
                self._pop_to(tag)
        self._tags.append(f"<{tag}>")
        is_self_closing = tag not in _BLOCK_TAGS and attributes[-2:] in (
            "/",
            " /",
            '"/',
            "'/",
        )
        if tag not in _VOID_TAGS and not is_self_closing:
            self._stack.append((tag, self._zone_of(tag, attributes)))
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._tags.append(f"</{tag}>")
        self._pop_to(tag)

    def end_block(self) -> None:
        """Finalize the current block, dropping boilerplate such as buttons that is inline with other text."""
        if not self._texts:
            return
        zone = max(
            [zone for text, zone in self._texts if text.strip()], default=FURNITURE
        )
        text = " ".join(
            "".join(
                [text for text, text_zone in self._texts if text_zone == zone]
            ).split()
        )
        if text:
            is_link_list = zone == UNMARKED and self._linked > 0.8 * len(text)
            self.blocks.append(
                Block(" ".join(self._tags), text, FURNITURE if is_link_list else zone)
            )
            self._tags = []
        self._texts, self._linked = [], 0

    def _pop_to(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag, _ = self._stack.pop()
            self._open[closed_tag] -= 1

    def _zone_of(self, tag: str, attributes: str) -> int:
        parent_tag, parent_zone = self._stack[-1]
        attribute_values = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes.lower())
        }
        if tag == "main" or attribute_values.get("role") == "main":
            return max(parent_zone, MAIN)
        if tag == "h1" and parent_tag == "header" and self._stack[-2][1] == ARTICLE:
            return ARTICLE
        if parent_zone == FURNITURE or tag in ("html", "body"):
            return parent_zone
        if tag in _BOILERPLATE_TAGS or (
            attribute_values and _has_boilerplate_attributes(attribute_values)
        ):
            return FURNITURE
        return ARTICLE if tag == "article" else parent_zone


def _has_boilerplate_attributes(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        return True
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split()
    words = (
        word
        for name in names
        if not _DESCRIPTIVE_NAME.search(name)
        for word in re.split("[-_]", name)
    )
    return not _BOILERPLATE_KEYWORDS.isdisjoint(words)
