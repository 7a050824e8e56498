"""Lenient HTML parser that extracts block-level elements and the text blocks between them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

ROOT_ROLE = 0

# Tag categories: layout containers, boilerplate (never content), body text, and raw text (not parsed as markup).
LAYOUT_TAGS = frozenset("body article main section div td center".split())
BOILERPLATE_TAGS = frozenset(
    "nav aside header footer menu dialog form template select".split()
)
TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre address figure figcaption details summary "
    "fieldset table caption tr th".split()
)
RAW_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_IGNORED_INLINE_TAGS = frozenset("button label svg canvas object audio video".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr html head body".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Words in a class, id or ARIA role that indicate boilerplate rather than main content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies dialog disclaimer discussion foot footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination paywall popup promo recommended "
    "related replies reply share sharing sidebar signup social sponsor sponsored subscribe tags toolbar topbar "
    "widget".split()
)
# Names containing these words describe the surrounding page, not the element, e.g. "has-sidebar" or "tag-social".
_STATE_WORDS = frozenset(
    "has no with without tag category open closed enabled disabled".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Matches page-specific IDs as in "post-1234", but not short layout numbers as in "col-8".
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d{3,}")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Keep at most eight digits: that already exceeds any code point, and int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")


class _AttributeInfo(NamedTuple):
    """Metadata parsed from an element's attributes, including its first class or id and any boilerplate words."""

    name: str = ""
    furniture_words: frozenset[str] = frozenset()
    is_hidden: bool = False
    is_main: bool = False


@dataclass(slots=True)
class Element:
    """A block-level element. ``role`` is a hash of its DOM path and is stable across pages with the same layout.

    A leaf has no child elements except at most one paragraph. ``is_header`` means boilerplate only for being a header.
    """

    parent: int
    tag: str
    name: str
    place: int
    is_furniture: bool
    is_header: bool = False
    is_main: bool = False
    is_leaf: bool = True
    role: int = ROOT_ROLE


@dataclass(slots=True)
class Block:
    """Contiguous text directly inside an element, with character references decoded and whitespace collapsed."""

    element: int
    text: str
    link_chars: int
    place: int


def hash_token(role: int, text: str) -> int:
    """Hash text or a DOM path segment to a non-negative 63-bit integer, using the parent's ``role`` as the seed."""
    return xxh3_64_intdigest(text.encode(errors="replace"), role) >> 1


def parse(html: str) -> tuple[list[Element], list[Block]]:
    """Parse HTML into elements (root first, parents before children) and text blocks in document order."""
    parser, pos = _PageParser(), 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            parser.add_text(html[pos : match.start()])
        pos = match.end()
        is_end_tag, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            parser.close(tag)
        elif tag not in RAW_TAGS:
            parser.open(tag, attributes)
        elif not _is_self_closing(attributes):
            end_match = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                html, pos
            )
            pos = end_match.start() if end_match else len(html)
    parser.add_text(html[pos:])
    parser.end_block()
    _assign_roles(parser.elements)
    return parser.elements, parser.blocks


class _PageParser:
    def __init__(self) -> None:
        self.elements = [Element(-1, "body", "", 0, False)]
        self.blocks = []
        self._open, self._n_open = [0], Counter()
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False
        self._silent_tag, self._silent_depth = None, 0

    def add_text(self, raw_text: str) -> None:
        if not self._silent_depth:
            text = unescape(
                _DECIMAL_REFERENCE.sub(r"&#\1", raw_text)
                if "&#" in raw_text
                else raw_text
            )
            self._parts.append(text)
            self._link_chars += len(text.strip()) * self._in_link
            self._after_break = self._after_break and text.isspace()

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(
                        self._open[-1],
                        text,
                        min(self._link_chars, len(text)),
                        self._next_place(),
                    )
                )
            self._parts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            return
        if tag in TEXT_TAGS or tag in LAYOUT_TAGS or tag in BOILERPLATE_TAGS:
            self._open_element(tag, attributes)
        elif tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif self._silent_depth:
            self._silent_depth += tag == self._silent_tag
        elif self._is_silent(tag, attributes) and not _is_self_closing(attributes):
            self._silent_tag, self._silent_depth = tag, 1
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def close(self, tag: str) -> None:
        if self._n_open.get(tag):
            self.end_block()
            while self._pop() != tag:
                pass
        elif self._silent_depth:
            self._silent_depth -= tag == self._silent_tag
        elif tag == "a":
            self._in_link = False
        elif tag == "p":
            self.end_block()

    def _is_silent(self, tag: str, attributes: str) -> bool:
        """Return whether an inline element's text should be skipped.

        Boilerplate names are ignored in ``<pre>`` (syntax highlighting) and on mid-sentence links or emphasis.
        """
        attribute_info = _parse_attributes(tag, attributes)
        if tag in _IGNORED_INLINE_TAGS or attribute_info.is_hidden:
            return True
        if not attribute_info.furniture_words or self._n_open["pre"]:
            return False
        return tag in ("span", "ins") or not any(map(str.strip, self._parts))

    def _open_element(self, tag: str, attributes: str) -> None:
        self.end_block()
        tags_to_close = ["p", *_IMPLIED_END_TAGS.get(tag, "").split()]
        while self.elements[self._open[-1]].tag in tags_to_close:
            self._pop()
        name, boilerplate_words, is_hidden, is_main = _parse_attributes(tag, attributes)
        boilerplate_words |= BOILERPLATE_TAGS & {tag}
        parent = self._open[-1]
        position = self._next_place()
        is_boilerplate = is_hidden or bool(boilerplate_words)
        is_header = not is_hidden and boilerplate_words == {"header"}
        self.elements[parent].is_leaf = tag == "p" and parent == len(self.elements) - 1
        self.elements.append(
            Element(
                parent,
                tag,
                name,
                position,
                is_boilerplate,
                is_header,
                is_main or tag == "main",
            )
        )
        self._open.append(len(self.elements) - 1)
        self._n_open[tag] += 1

    def _pop(self) -> str:
        """Close the innermost element, along with any unclosed inline elements, and return its tag."""
        tag = self.elements[self._open.pop()].tag
        self._n_open[tag] -= 1
        self._in_link, self._silent_depth = False, 0
        return tag

    def _next_place(self) -> int:
        return len(self.elements) + len(self.blocks)


def _is_self_closing(attributes: str) -> bool:
    """Check for a self-closing slash. A slash ending an unquoted value, as in ``src=//host/``, does not count."""
    return attributes.endswith("/") and attributes[-2:-1] in "\"' \t\r\n"


def _parse_attributes(tag: str, raw_attributes: str) -> _AttributeInfo:
    if not raw_attributes:
        return _AttributeInfo()
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(raw_attributes)
    }
    # A heading's id is a slug of its text, e.g. "social-media", so don't use it as a name.
    name_attributes = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
    names = " ".join(attributes.get(name, "") for name in name_attributes).split()
    words = frozenset().union(
        *map(_find_boilerplate_words, names),
        _BOILERPLATE_WORDS & {attributes.get("id")},
    )
    if tag in HEADINGS or tag in ("tr", "th"):
        words -= {"header"}
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    is_hidden |= bool(_HIDING_STYLE.search(attributes.get("style", "")))
    name = _SERIAL_NUMBER.sub("", names[0]) if names else ""
    return _AttributeInfo(name, words, is_hidden, attributes.get("role") == "main")


def _find_boilerplate_words(name: str) -> set[str]:
    # Ignore letters between digits, which come from auto-generated names such as "c3ad9".
    parts = (part.rstrip("0123456789") for part in re.split("[-_]", name))
    words = {
        word.lower()
        for part in parts
        if part.isalpha()
        for word in _NAME_WORD.findall(part)
    }
    return words & _BOILERPLATE_WORDS if words.isdisjoint(_STATE_WORDS) else set()


def _assign_roles(elements: list[Element]) -> None:
    """Set each element's ``role`` to its DOM path hash, distinguishing unnamed containers by sibling index."""
    sibling_counts = Counter()
    for element in elements[1:]:
        segment = f"<{element.tag}.{element.name}>"
        if not element.name and (
            element.tag == "td" or element.tag == "div" and not element.is_leaf
        ):
            sibling_counts[element.parent, segment] += 1
            segment += str(sibling_counts[element.parent, segment])
        element.role = hash_token(elements[element.parent].role, segment)
