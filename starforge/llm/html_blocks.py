"""Parse HTML into visible text blocks, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Block-level elements, void elements, and elements whose content is not rendered as readable text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Start tag -> (tags it implicitly closes, scope boundary tags that stop the search for an open element).
IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Tags and class/id/role tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus "
    "foot footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply respond responses search share sharing side "
    "sidebar signup social sponsor sponsored subscribe tagcloud toolbar topbar trending widget".split()
)
# Names with these prefixes are ignored because they describe a state or topic, e.g. `has-sidebar`, `tag-cookies`.
MODIFIER_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-", "without-")

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    |<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</(?P=raw)\b[^>]*+>?|\Z))
    |<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |<[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None = None
    depth: int = 0
    in_link: bool = False
    hidden: bool = False
    marked_boilerplate: bool = False
    marked_article: bool = False
    marked_main: bool = False


@dataclass(eq=False)
class Block:
    """A text block in `owner`. `shared_depth` is the depth of its lowest common ancestor with the previous block."""

    text: str
    link_share: float
    owner: Element
    shared_depth: int


class Page:
    """A parsed HTML page, with its `elements` and text `blocks` in document order."""

    def __init__(self, html: str) -> None:
        root = Element("")
        self.elements, self.blocks = [root], []
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        self._texts = []
        self._link_chars = 0
        self._shallowest = 0
        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > position:
                self._text(html[position : match.start()])
            position = match.end()
            if match["closing"]:
                self._end(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"])
        self._text(html[position:])
        self._end_block()

    def _text(self, text: str) -> None:
        element = self._open[-1]
        if not element.hidden:
            self._texts.append(
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", text))
                if "&" in text
                else text
            )
            if element.in_link:
                self._link_chars += len(self._texts[-1].strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if tag != "br":
                self._close("p")
        if tag in IMPLIED_END_TAGS:
            self._close_implied(*IMPLIED_END_TAGS[tag])
        if tag in VOID_TAGS or (attributes.endswith("/") and tag in NON_TEXT_TAGS):
            return
        element = self._element(tag, attributes)
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self._open_blocks.append(element)

    def _element(self, tag: str, attributes: str) -> Element:
        parent = self._open[-1]
        element = Element(
            tag,
            parent,
            parent.depth + 1,
            parent.in_link,
            parent.hidden or tag in NON_TEXT_TAGS,
        )
        element.marked_article, element.marked_main = tag == "article", tag == "main"
        markers = {tag} & BOILERPLATE_TAGS
        if attributes and tag not in ("html", "body"):
            values = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
            }
            element.in_link |= tag == "a" and "href" in values
            element.hidden |= "hidden" in values or bool(
                _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
            )
            element.marked_article |= (
                values.get("itemprop") == "articleBody"
                or values.get("role") == "article"
            )
            element.marked_main |= values.get("role") == "main"
            markers |= _extract_name_tokens(values) & BOILERPLATE_NAMES
        element.marked_boilerplate = bool(markers)
        # Hide inline ads without splitting the sentence. In code, `comment` is a syntax-highlighting class.
        if markers and tag in ("a", "ins", "span"):
            element.marked_boilerplate = False
            element.hidden |= not (
                self._open_tags["pre"]
                or self._open_tags["code"]
                or markers == {"header"}
            )
        return element

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def _close_implied(
        self, tags_to_close: tuple[str, ...], scope_tags: tuple[str, ...]
    ) -> None:
        if any(self._open_tags[tag] for tag in tags_to_close):
            nearest = next(
                el.tag
                for el in reversed(self._open)
                if el.tag in tags_to_close or el.tag in scope_tags
            )
            if nearest in tags_to_close:
                self._close(nearest)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        while self._open_tags[tag]:
            element = self._open[-1]
            if element is self._open_blocks[-1]:
                self._end_block()
                self._open_blocks.pop()
            self._open.pop()
            self._open_tags[element.tag] -= 1
            self._shallowest = min(self._shallowest, element.depth - 1)
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            owner = self._open_blocks[-1]
            link_density = min(self._link_chars / len(text), 1.0)
            self.blocks.append(
                Block(text, link_density, owner, min(self._shallowest, owner.depth))
            )
            self._shallowest = owner.depth
        self._texts, self._link_chars = [], 0


def _extract_name_tokens(attributes: dict[str, str]) -> set[str]:
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    non_modifier_names = (
        name for name in names if not name.startswith(MODIFIER_PREFIXES)
    )
    return {
        token.lower()
        for name in non_modifier_names
        for token in _NAME_TOKEN_PATTERN.findall(name)
    }
