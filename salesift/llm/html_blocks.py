"""Parse an HTML page into text blocks, each linked to its element in the DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements whose content is never rendered as page text.
_INVISIBLE_TAGS = frozenset(
    "script style title noscript template svg iframe object canvas select textarea button".split()
)
# Inline elements, which do not start a new text block.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
_OPTIONAL_END_TAGS = frozenset("li dt dd td th tr option".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags and class, id or role keywords that mark an element as boilerplate or content.
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer "
    "contentinfo copyright sidebar complementary widget related share social notice alert cookie "
    "cookies consent popup modal dialog newsletter subscribe signup login search comment comments "
    "reply replies".split()
)
_CONTENT_TAGS = frozenset("article main".split())
_CONTENT_WORDS = frozenset("article main content post entry story".split())
# Names such as has-sidebar describe the page layout, not the element itself.
_LAYOUT_NAME = re.compile(r"(?<![a-z])(?:has|with|no)[-_]\S*")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,}")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    """A DOM element and its inherited state. ``region`` is its enclosing content element."""

    tag: str
    parent: "Element | None" = None
    region: "Element | None" = None
    is_boilerplate: bool = False
    is_invisible: bool = False
    classes: str = ""


@dataclass
class Block:
    text: str
    link_share: float
    element: Element


def parse_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # HTMLParser fails on overlong numeric character references, and on unknown marked sections,
    # which browsers treat as comments.
    parser.feed(_OVERLONG_CHAR_REF.sub("&#0", html).replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        HTMLParser.__init__(self)
        self.blocks: list[Block] = []
        self._current = Element("")
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._in_link = False
        self._link_size = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _INLINE_TAGS:
            self._start_inline(tag, dict(attrs))
        elif tag in _VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
        else:
            while (
                self._current.tag in _INLINE_TAGS
                and self._open["p"]
                and tag not in _INVISIBLE_TAGS
            ):
                self.handle_endtag(self._current.tag)
            if tag not in _INVISIBLE_TAGS and not self._current.is_invisible:
                self.end_block()
            ends_paragraph = self._current.tag == "p" and tag not in _INVISIBLE_TAGS
            if ends_paragraph or (
                tag in _OPTIONAL_END_TAGS and self._current.tag == tag
            ):
                self.handle_endtag(self._current.tag)
            self._enter(_create_child(self._current, tag, dict(attrs)))

    def _start_inline(self, tag: str, attributes: dict[str, str | None]) -> None:
        """Track only hidden elements and adverts, plus nested same-name tags to match end tags."""
        if self._open[tag] or _is_hidden(attributes) or _is_advert(attributes):
            self._enter(Element(tag, self._current, is_invisible=True))
        else:
            self._in_link |= tag == "a" and "href" in attributes

    def _enter(self, element: Element) -> None:
        self._current = element
        self._open[element.tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            if not self._current.is_invisible:
                self.end_block()
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1
            # An unclosed link shouldn't make the rest of the page look like navigation.
            self._in_link &= closed_tag in HEADINGS

    def handle_data(self, data: str) -> None:
        if not self._current.is_invisible:
            self._parts.append(data)
            self._link_size += len(data.strip()) if self._in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(text, min(1.0, self._link_size / len(text)), self._current)
            )
        self._parts, self._link_size = [], 0


def _create_child(
    parent: Element, tag: str, attributes: dict[str, str | None]
) -> Element:
    child = Element(tag, parent, parent.region, parent.is_boilerplate)
    child.classes = attributes.get("class") or ""
    child.is_invisible = (
        parent.is_invisible or tag in _INVISIBLE_TAGS or _is_hidden(attributes)
    )

    names = (
        _tokenize_attributes(attributes)
        if attributes and tag not in ("html", "body")
        else []
    )
    boilerplate_names = [words for words in names if words & _BOILERPLATE_WORDS]
    has_content_hint = any(
        words & _CONTENT_WORDS for words in names if words not in boilerplate_names
    )
    # A content hint overrides multi-word boilerplate names like "comments-open", but not "comment".
    has_boilerplate_hint = any(
        len(words) == 1 or not has_content_hint for words in boilerplate_names
    )
    is_title = parent.region and (
        tag == "h1" or (tag in HEADINGS and parent.tag == "header")
    )
    if tag == "main" or (is_title and not parent.parent.is_boilerplate):
        child.is_boilerplate = False
    elif tag in _BOILERPLATE_TAGS or has_boilerplate_hint:
        child.is_boilerplate = True

    in_article = parent.region and parent.region.tag == "article"
    if (
        (tag in _CONTENT_TAGS or has_content_hint)
        and not in_article
        and not child.is_boilerplate
    ):
        child.region = child
    return child


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _is_advert(attributes: dict[str, str | None]) -> bool:
    return "class" in attributes and any(
        words & _ADVERT_WORDS for words in _tokenize_attributes(attributes)
    )


def _tokenize_attributes(attributes: dict[str, str | None]) -> list[set[str]]:
    """Split each class, id, role and itemprop name into a set of lowercase words."""
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    names = _LAYOUT_NAME.sub("", attribute_text).split()
    return [{word.lower() for word in _NAME_WORD.findall(name)} for name in names]
