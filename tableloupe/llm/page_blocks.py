"""Parse a web page into leaf blocks: runs of visible text between block-level tags, with their DOM context."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# On a labelled page, data-main="1" marks an element as main content and data-main="0" excludes a nested element.
LABEL_ATTRIBUTE = "data-main"

_LANDMARK_TAGS = set("article aside dialog footer form header main menu nav".split())
_CONTAINER_TAGS = _LANDMARK_TAGS | set(
    "center details div fieldset section td tr".split()
)
_TEXT_TAGS = set(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary th".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _TEXT_TAGS | set("dl figure ol table ul".split())
_INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_IGNORED_TAGS = set(
    "area base body col embed html img input link meta source track wbr".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords commonly used in class, id and role attributes, grouped by the page region they indicate.
REGION_KEYWORDS = {
    "advert": "ad ads adsense advert advertisement advertising adverts banner promo promoted sponsor sponsored",
    "comments": "comment commentlist comments discussion feedback replies reply respond responses",
    "content": "article body content entry main post prose story text",
    "footer": "bottom colophon contentinfo copyright foot footer imprint legal",
    "form": "form login newsletter search signup subscribe subscription",
    "header": "header",
    "masthead": "brand logo masthead topbar",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination share sharing social tags toolbar",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
}
_KEYWORD_TO_REGION = {
    keyword: region
    for region, keywords in REGION_KEYWORDS.items()
    for keyword in keywords.split()
}
_ATTRIBUTE_WORD_PATTERN = re.compile(
    r"(?:(?<![A-Za-z0-9])[A-Za-z]|(?<=[a-z])[A-Z])(?:[a-z]++|[A-Z]++)(?![0-9]++[a-z])"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class Container(NamedTuple):
    """A structural element: its parent container's index, and a signature (``look``) of its tag, class and marker."""

    parent: int
    look: str


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    ancestry: frozenset[str] = frozenset()
    marker: str = "none"
    container: int = 0
    hidden: bool = False
    is_main: bool = False


@dataclass(slots=True)
class Block:
    text: str
    link_chars: int
    element: _Element

    @property
    def prose_chars(self) -> int:
        return max(len(self.text) - self.link_chars, 0)

    @property
    def is_main(self) -> bool:
        """Whether the block is labelled as main content. Only meaningful on a labelled page."""
        return self.element.is_main


class Page(HTMLParser):
    """Lenient HTML parser that accepts any text, closes open elements like a browser and ignores unmatched end tags."""

    def __init__(self, html: str):
        super().__init__()
        self.blocks: list[Block] = []
        self.containers = [Container(0, "")]
        self._stack = [_Element("body")]
        self._open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        # Sanitize marked sections and overlong numeric character references, which make HTMLParser raise.
        # close() is not called, so a truncated trailing tag is left unparsed.
        self.feed(
            _OVERLONG_CHARREF_PATTERN.sub(
                "\ufffd", html.removeprefix("\ufeff").replace("<![", "<!")
            )
            + " "
        )
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        hidden = (
            tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        )
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._stack[-1].tag == "p" or self._stack[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self._push(tag, attributes, hidden)
        elif tag in ("br", "hr"):
            self.handle_data(" ")
        elif (
            hidden or self._stack[-1].hidden and self._open[tag]
        ) and tag not in _IGNORED_TAGS:
            self._push(tag, attributes, hidden)
        elif tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if tag == "a":
            self._in_link = False
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].hidden:
            self._pieces.append(data)
            self._link_chars += self._in_link * len(data)

    def _push(self, tag: str, attributes: dict[str, str | None], hidden: bool) -> None:
        parent, regions = self._stack[-1], set()
        if attributes:
            attr_text = " ".join(
                attributes.get(attribute) or "" for attribute in ("class", "id", "role")
            )
            regions = {
                _KEYWORD_TO_REGION.get(word.lower())
                for word in _ATTRIBUTE_WORD_PATTERN.findall(attr_text)
            } - {None}
        marker = _infer_element_marker(tag, regions, parent)
        container_id = parent.container
        if marker != "headline" and (tag in _CONTAINER_TAGS or marker):
            self.containers.append(
                Container(container_id, f"{tag}.{attributes.get('class')}.{marker}")
            )
            container_id = len(self.containers) - 1
        is_main = (
            attributes[LABEL_ATTRIBUTE] != "0"
            if LABEL_ATTRIBUTE in attributes
            else parent.is_main
        )
        ancestry = parent.ancestry | {f"in:{name}" for name in (tag, marker) if name}
        marker, hidden = marker or parent.marker, hidden or parent.hidden
        self._stack.append(
            _Element(tag, ancestry, marker, container_id, hidden, is_main)
        )
        self._open[tag] += 1

    def _pop(self) -> str:
        tag = self._stack.pop().tag
        self._open[tag] -= 1
        self._in_link &= tag not in _LANDMARK_TAGS and tag != "li"
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(Block(text, self._link_chars, self._stack[-1]))
        self._pieces, self._link_chars = [], 0


def _infer_element_marker(tag: str, regions: set[str], parent: _Element) -> str | None:
    """Infer an element's semantic marker from its tag and the page ``regions`` that its attributes indicate."""
    if (tag == "header" or "header" in regions) and regions <= {"header", "content"}:
        if (
            parent.marker in ("article", "main", "content")
            or "content" in regions
            and parent.marker != "none"
        ):
            return "headline"
    if tag == "main" or tag == "article" and ("content" in regions or not regions):
        return tag
    if regions - {"content"} or tag in _LANDMARK_TAGS:
        return "furniture"
    return "content" if regions else None
