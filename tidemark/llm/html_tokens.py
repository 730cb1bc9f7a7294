"""Tokenize an HTML page into block-element start and end tokens and the text blocks between them.

A token's key includes its ancestor path, so the same tag or text under different paths produces different tokens.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import takewhile

from xxhash import xxh3_64_intdigest

# Token kinds. ``FRAME`` and above mark the start of an element.
TEXT, END, FRAME, CONTAINER, PARAGRAPH, HEADLINE, MAIN, ARTICLE = range(8)

_TAG_KINDS = {
    **dict.fromkeys("body head html".split(), FRAME),
    **dict.fromkeys(
        "aside center details dialog div fieldset footer form header menu nav section".split(),
        CONTAINER,
    ),
    **dict.fromkeys("table tbody td tfoot th thead tr".split(), CONTAINER),
    **dict.fromkeys(
        "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre".split(),
        PARAGRAPH,
    ),
    **dict.fromkeys("h2 h3 h4 h5 h6 summary ul".split(), PARAGRAPH),
    "h1": HEADLINE,
    "main": MAIN,
    "article": ARTICLE,
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block element also closes <p> and <head>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("tr", "td", "th")

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!no-)(?<!with-)(?:ads?|adsbygoogle|advert[a-z]*|banner|breadcrumbs?|comments?|complementary"
    r"|consent|contentinfo|cookies?|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo"
    r"|related|share|sidebar|social|sponsor[a-z]*|subscribe)(?![a-z])"
)
_HEADER_NAME_PATTERN = re.compile(r"(?<![a-z])header(?![a-z])")
_CONTAINER_TAGS = frozenset("div form section".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (iframe|noscript|script|style|textarea|title)(?=[\s/>]) (?:[^>]*+(?<=/)> | .*?(?:</\1\s*+>|\Z))
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_DIGITS = str.maketrans("", "", "0123456789")


@dataclass(slots=True)
class Token:
    """An element start, element end or text block.

    ``parent`` is the key of the enclosing element. ``furniture`` flags content that is hidden or marked up as
    boilerplate. ``chars`` counts prose characters, which excludes links and flagged content.
    """

    key: int
    parent: int
    kind: int
    furniture: bool
    chars: int = 0
    text: str = ""


@dataclass(slots=True)
class _Element:
    """An open element, with the start token and tag of its nearest block element (possibly itself)."""

    tag: str
    furniture: bool
    block: Token
    block_tag: str


def tokenize(html: str | None) -> list[Token]:
    """Return a page's tokens in document order, properly nested even for malformed HTML. Runs in linear time.

    If the whole page is classified as boilerplate, it is parsed again, treating the containers around an article with
    a headline as layout wrappers, such as ``<div class="sidebar-left">`` or a form that wraps the whole page.
    """
    page = _parse_page(html or "", layout=frozenset())
    if not page.tokens[0].chars and page.around_article:
        page = _parse_page(html, layout=page.around_article)
    return page.tokens


def _parse_page(html: str, layout: frozenset[int]) -> "_Page":
    page, offset = _Page(layout), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > offset:
            page.add_text(html[offset : match.start()])
        offset = match.end()
        _, slash, tag, attributes = match.groups()
        if tag and slash:
            page.end(tag.lower())
        elif tag:
            page.start(tag.lower(), attributes)
    page.add_text(html[offset:])
    page.end("")
    return page


class _Page:
    def __init__(self, layout: frozenset[int]):
        self.tokens = [Token(key=1, parent=0, kind=FRAME, furniture=False)]
        self.around_article: frozenset[int] | None = None
        self._layout = layout
        self._stack = [_Element("", False, self.tokens[0], "")]
        self._open = Counter([""])
        self._pieces: list[str] = []
        self._prose = 0

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if element.furniture == element.block.furniture:
            self._pieces.append(text := unescape(text))
            if not element.furniture and not self._open["a"]:
                self._prose += len(text.strip(" \t\r\n|·•»/-"))

    def start(self, tag: str, attributes: str) -> None:
        kind = _TAG_KINDS.get(tag)
        if kind or tag in ("br", "hr"):
            self._end_text()
        if tag in _VOID_TAGS or not kind and tag != "a" and attributes.endswith("/"):
            return
        while kind and self._stack[-1].block_tag in (
            "p",
            "head",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.end(self._stack[-1].block_tag)
        parent = self._stack[-1]
        names, is_hidden = (
            _parse_attributes(attributes)
            if attributes and kind != FRAME
            else ("", False)
        )
        key = _key(f"<{tag} {names}", parent.block) if kind else None
        has_boilerplate_marker = key not in self._layout and self._is_furniture(
            tag, names
        )
        is_boilerplate = kind != MAIN and (
            parent.furniture or is_hidden or has_boilerplate_marker
        )
        if kind == HEADLINE and self._open["article"] and self.around_article is None:
            ancestors = takewhile(lambda element: element.tag != "article", self._stack)
            self.around_article = frozenset(
                element.block.key
                for element in ancestors
                if element.tag in _CONTAINER_TAGS
            )
        if kind:
            self.tokens.append(Token(key, parent.block.key, kind, is_boilerplate))
            self._stack.append(_Element(tag, is_boilerplate, self.tokens[-1], tag))
        else:
            self._stack.append(
                _Element(tag, is_boilerplate, parent.block, parent.block_tag)
            )
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in ("p", "br"):
            self._end_text()
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            element = self._stack[-1]
            if element.tag == element.block_tag:
                self._end_text()
                self.tokens.append(
                    Token(-element.block.key, element.block.key, END, element.furniture)
                )
                if len(self._stack) > 1:
                    self._stack[-2].block.chars += element.block.chars
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1

    def _is_furniture(self, tag: str, names: str) -> bool:
        if (
            tag in _BOILERPLATE_TAGS
            or names
            and _BOILERPLATE_NAME_PATTERN.search(names)
        ):
            return True
        # Treat a nested article as a user comment. Keep an article's own header, since it contains the headline.
        if tag == "article":
            return self._open["article"] > 0
        is_header = tag == "header" or bool(
            names and _HEADER_NAME_PATTERN.search(names)
        )
        return is_header and not self._open["article"] and not self._open["main"]

    def _end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                block = self._stack[-1].block
                self.tokens.append(
                    Token(
                        _key(f">{text}", block),
                        block.key,
                        TEXT,
                        block.furniture,
                        self._prose,
                        text,
                    )
                )
                block.chars += self._prose
            self._pieces, self._prose = [], 0


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's class, id and role, stripped of digits (which vary by page), and whether it is hidden."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(
        values[name] for name in ("class", "id", "role") if name in values
    ).translate(_DIGITS)
    return names, "hidden" in values or "display:none" in values.get(
        "style", ""
    ).replace(" ", "")


def _key(content: str, parent: Token) -> int:
    return xxh3_64_intdigest(content.encode(errors="replace"), parent.key) >> 1
