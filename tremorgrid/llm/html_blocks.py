"""Parse possibly malformed HTML into leaf text blocks, each linked to its element in the tree."""

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

PATH_BITS = 48

# Page zones inferred from the markup around a block. FURNITURE is boilerplate such as navigation.
FURNITURE, ARTICLE_HEADER, UNMARKED, MAIN, ARTICLE = range(5)

# Element names and parsing rules from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:=\s*+"[^"]*"|=\s*+'[^']*'|[^>])*+)>?"""
    r"|<[!?/][^>]*>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Tags, and keywords in class, id and role attributes, that identify page zones.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form label menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog discussion "
    "footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_MAIN_WORDS = frozenset("content main".split())
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_MODIFIER = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. `path` is a bitmask of its own and its ancestors' hashed tags and class words."""

    tag: str
    parent: "Element | None" = None
    enclosing_block: "Element | None" = None
    depth: int = 0
    path: int = 0
    zone: int = UNMARKED
    in_link: bool = False
    hidden: bool = False

    @property
    def block(self) -> "Element":
        """The enclosing block-level element if this one is inline, otherwise the element itself."""
        return self.enclosing_block or self


class Block(NamedTuple):
    text: str
    link_share: float
    element: Element


def extract_leaf_blocks(html: str) -> list[Block]:
    """Split the visible text into blocks at block-level tags and line breaks, in document order.

    Character references are decoded, whitespace is collapsed, and blank blocks are dropped.
    """
    parser, position = _BlockParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if tag and is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(html[position:])
    parser.finish_block()
    return parser.blocks


def hashed_bit(name: str, num_bits: int) -> int:
    return 1 << zlib.crc32(name.encode()) % num_bits


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._current = Element("")
        self._open_tags: Counter[str] = Counter()
        self._runs: list[tuple[str, Element]] = []

    def text(self, raw_text: str) -> None:
        if not self._current.hidden:
            self._runs.append((_decode_char_refs(raw_text), self._current))

    def start(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE_TAGS and tag not in _NON_RENDERED_TAGS:
            while self._current.block.tag in (
                "p",
                "head",
                *_IMPLICITLY_CLOSED_TAGS.get(tag, ()),
            ):
                self._close(self._current.block.tag)
            if not self._current.hidden:
                self.finish_block()
        elif tag == "a" and self._current.tag == "a":
            self._close("a")
        if tag not in _VOID_TAGS and not (
            tag in _NON_RENDERED_TAGS and attributes.endswith("/")
        ):
            self._current = _make_child_element(self._current, tag, attributes)
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and not self._current.hidden:
            self.finish_block()
        if self._open_tags[tag]:
            self._close(tag)

    def finish_block(self) -> None:
        runs, self._runs = self._runs, []
        if runs and (text := " ".join("".join(run for run, _ in runs).split())):
            non_blank_runs = [
                (len(run), element) for run, element in runs if run.strip()
            ]
            link_chars = sum(
                length for length, element in non_blank_runs if element.in_link
            )
            outermost = min(
                (element for _, element in non_blank_runs),
                key=lambda element: element.depth,
            )
            self.blocks.append(
                Block(
                    text,
                    link_chars / sum(length for length, _ in non_blank_runs),
                    outermost,
                )
            )

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and any unclosed elements inside it."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open_tags[closed_tag] -= 1


def _decode_char_refs(raw_text: str) -> str:
    """Decode character references, replacing overlong numeric references with U+FFFD."""
    return (
        unescape(re.sub(r"&#[0-9]{64,};?", "\ufffd", raw_text))
        if "&" in raw_text
        else raw_text
    )


def _make_child_element(parent: Element, tag: str, attributes: str) -> Element:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    identifiers = " ".join(
        attrs[name] for name in ("class", "id", "role", "itemprop") if name in attrs
    )
    words = {
        word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", identifiers))
    }
    path = parent.path | hashed_bit(tag, PATH_BITS)
    for word in words:
        path |= hashed_bit(word, PATH_BITS)
    is_hidden = (
        tag in _NON_RENDERED_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    return Element(
        tag,
        parent,
        parent.block if tag in _INLINE_TAGS else None,
        parent.depth + 1,
        path,
        _classify_zone(parent, tag, words),
        parent.in_link or tag == "a" and "href" in attrs,
        parent.hidden or bool(is_hidden),
    )


def _classify_zone(parent: Element, tag: str, words: set[str]) -> int:
    if tag in ("html", "body"):
        return UNMARKED
    if tag == "main":
        return max(parent.zone, MAIN)
    if (
        parent.zone == FURNITURE
        or tag in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_WORDS
    ):
        return FURNITURE
    if parent.zone == ARTICLE_HEADER:
        return ARTICLE if tag in HEADING_TAGS else ARTICLE_HEADER
    if tag == "header" or "header" in words and tag not in HEADING_TAGS:
        return ARTICLE_HEADER if parent.zone == ARTICLE else FURNITURE
    if tag == "article" or words & _ARTICLE_WORDS:
        return ARTICLE
    return max(parent.zone, MAIN) if words & _MAIN_WORDS else parent.zone
