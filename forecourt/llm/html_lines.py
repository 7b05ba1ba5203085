"""Extract the visible lines of an HTML page with structural context from the markup."""

import re
from collections import Counter
from functools import reduce
from html import unescape
from operator import and_
from typing import NamedTuple

# Bit flags describing a line's structural context.
HEADER, MAIN, ARTICLE, PROSE, HEADLINE, LINKS, _FURNITURE, _UNSEEN = (
    1 << n for n in range(8)
)

# HTML tags grouped by role.
_PROSE_TAGS = (
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption".split()
)
_BOILERPLATE_TAGS = "nav menu aside footer dialog form".split()
_BLOCK_TAGS = frozenset(
    "html body main article section div center header hgroup address fieldset legend figure "
    "details summary ul ol dl table thead tbody tfoot tr br hr".split()
    + _PROSE_TAGS
    + _BOILERPLATE_TAGS
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "template svg object canvas audio video button select datalist".split()
)
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes"
_CLOSED_BY_SIBLING = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_TAG_FLAGS = {
    **dict.fromkeys(_PROSE_TAGS, PROSE),
    **dict.fromkeys(_BOILERPLATE_TAGS, _FURNITURE),
    **dict.fromkeys(_HIDDEN_TAGS, _UNSEEN),
    "h1": PROSE | HEADLINE,
    "header": HEADER,
    "main": MAIN,
    "article": ARTICLE,
}

# Words that commonly mark boilerplate in a class, id or role attribute.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disqus "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# Qualifiers that make a boilerplate word describe content, as in "has-sidebar" or "tag-cookies".
_QUALIFIERS = frozenset("has with without no tag category".split())
_ARTICLE_NAME = re.compile(r"(article|entry|post|story)(body|content|text)|article")

_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:-->|\Z))
            | ({_RAW_TEXT_TAGS})(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1(?=[\s/>])[^>]*>?|\Z))
            | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
            | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """The text and structural context of one block.

    Attributes:
        place: flags that apply to the whole line. `LINKS` only needs to cover two thirds of it.
        furniture: number of enclosing boilerplate elements, such as menus, ads and forms.
        shared_depth: number of ancestors shared with the previous line. Sections and elements
            inside an article are not counted, since they only subdivide a single text.
    """

    text: str
    place: int
    furniture: int
    shared_depth: int


def extract_visible_lines(html: str) -> list[Line]:
    """Return text blocks in order, with character references decoded and whitespace collapsed.

    As in a browser, unclosed elements are allowed and unmatched end tags are ignored.
    """
    parser = _ParserState()
    position = int(html.startswith("\ufeff"))
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups("")
        if (tag := tag.lower()) in _BLOCK_TAGS:
            parser.end_line()
        if is_end_tag:
            parser.end(tag)
        elif (
            tag
            and tag not in _VOID_TAGS
            and attributes[-2:] not in ("/", " /", '"/', "'/")
        ):
            parser.start(tag, attributes)
    parser.add_text(html[position:])
    parser.end_line()
    return parser.lines


class _Element(NamedTuple):
    """An open element, with flags and counts accumulated over it and its ancestors."""

    tag: str
    bits: int
    furniture: int
    depth: int


class _ParserState:
    """Tracks completed lines, fragments of the current line and the stack of open elements."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._pieces: list[tuple[str, _Element]] = []
        self._open = [_Element("", 0, 0, 0)]
        self._counts: Counter[str] = Counter()
        self._lowest_depth = self._shared_depth = 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "a":
            self.end("a" if tag == "a" else "p")
        while self._open[-1].tag in _CLOSED_BY_SIBLING.get(tag, ()):
            self.end(self._open[-1].tag)
        own_flags, (_, flags, boilerplate_depth, depth) = (
            _element_flags(tag, attributes),
            self._open[-1],
        )
        if not flags & ARTICLE and (tag != "section" or own_flags & ARTICLE):
            depth += 1
        flags = own_flags | (flags & ~PROSE if own_flags & ARTICLE else flags)
        self._open.append(
            _Element(
                tag, flags, boilerplate_depth + bool(own_flags & _FURNITURE), depth
            )
        )
        self._counts[tag] += 1

    def end(self, tag: str) -> None:
        closed_tag = None
        while self._counts.get(tag) and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._counts[closed_tag] -= 1
            self._lowest_depth = min(self._lowest_depth, self._open[-1].depth)

    def add_text(self, text: str) -> None:
        if not self._open[-1].bits & _UNSEEN:
            if not self._pieces:
                self._shared_depth = self._lowest_depth
            decoded = (
                unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
            )
            self._pieces.append((decoded, self._open[-1]))

    def end_line(self) -> None:
        parts, self._pieces = self._pieces, []
        if parts and (text := " ".join("".join(part for part, _ in parts).split())):
            non_blank = [
                (len(part.strip()), element) for part, element in parts if part.strip()
            ]
            flags = reduce(and_, (element.bits for _, element in non_blank))
            if 3 * sum(
                size for size, element in non_blank if element.bits & LINKS
            ) >= 2 * len(text):
                flags |= LINKS
            boilerplate_depth = min(element.furniture for _, element in non_blank)
            self.lines.append(Line(text, flags, boilerplate_depth, self._shared_depth))
            self._lowest_depth = self._open[-1].depth


def _element_flags(tag: str, attributes: str) -> int:
    flags = _TAG_FLAGS.get(tag, 0)
    if not attributes or tag in ("html", "body"):
        return flags
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in values or _INVISIBLE_STYLE.search(values.get("style", "")):
        return _UNSEEN
    if tag == "a" and "href" in values:
        flags |= LINKS
    # A heading's id is usually a slug of its text, so it says nothing about its role.
    role_attrs = ("class", "role", "itemprop") + (
        () if re.fullmatch(r"h\d", tag) else ("id",)
    )
    for name in " ".join(values.get(attr, "") for attr in role_attrs).split():
        words = [word.lower() for word in _NAME_PART.findall(name)]
        if _ARTICLE_NAME.fullmatch("".join(words)):
            flags |= ARTICLE
        elif words in (["main"], ["main", "content"]):
            flags |= MAIN
        elif _QUALIFIERS.isdisjoint(words) and not _BOILERPLATE_WORDS.isdisjoint(words):
            flags |= _FURNITURE
        elif (
            _QUALIFIERS.isdisjoint(words)
            and "header" in words
            and tag not in ("tr", "th", "td")
        ):
            flags |= HEADER
    return flags
