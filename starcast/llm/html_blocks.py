"""Extract a page's visible text blocks, each with a content signal derived from the markup."""

import enum
import functools
import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their effect on text, and the class, id and role keywords that sites use for boilerplate.
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
IMPLICITLY_CLOSED_TAGS = set("dd dt li option td th tr".split())
BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# A name containing one of these words is a modifier, as in "has-sidebar", and does not identify the element itself.
QUALIFIERS = set("category has is no tag with without".split())


class ContentSignal(enum.IntEnum):
    """How strongly the markup indicates that a block is the page's main content."""

    FURNITURE = 0
    NONE = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    tag: str
    text: str
    claim: ContentSignal
    mostly_links: bool


def parse_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


class _Element(NamedTuple):
    tag: str
    block_tag: str
    claim: ContentSignal
    unseen: bool


class _BlockParser(HTMLParser):
    """Tracks the open elements, and tolerates missing and unmatched end tags as browsers do."""

    def __init__(self):
        super().__init__()
        self.blocks, self.texts, self.linked = [], [], 0
        self.open = [_Element("", "", ContentSignal.NONE, False)]
        self.open_tags = Counter()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        is_inline = tag in INLINE_TAGS or tag in NON_CONTENT_TAGS
        if not is_inline and not self.open[-1].unseen:
            self.end_block()
            enclosing_tag = self.open[-1].block_tag
            if tag != "br" and (
                enclosing_tag == "p"
                or enclosing_tag == tag
                and tag in IMPLICITLY_CLOSED_TAGS
            ):
                self.handle_endtag(enclosing_tag)
        if tag not in VOID_TAGS:
            parent, attributes = self.open[-1], dict(attrs)
            signal = _get_content_signal(tag, attributes, parent.claim)
            skip_text = (
                parent.unseen
                or tag in NON_CONTENT_TAGS
                or _is_hidden(attributes)
                or is_inline
                and signal < parent.claim
            )
            self.open.append(
                _Element(tag, parent.block_tag if is_inline else tag, signal, skip_text)
            )
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            while True:
                element = self.open[-1]
                if element.tag == element.block_tag and not element.unseen:
                    if tag in INLINE_TAGS:
                        return
                    self.end_block()
                self.open_tags[self.open.pop().tag] -= 1
                if element.tag == tag:
                    return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.texts.append(data)
            self.linked += len(data) if self.open_tags["a"] else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if self.texts:
            if text := " ".join("".join(self.texts).split()):
                element = self.open[-1]
                self.blocks.append(
                    Block(
                        element.block_tag,
                        text,
                        element.claim,
                        2 * self.linked > len(text),
                    )
                )
            self.texts, self.linked = [], 0


def _get_content_signal(
    tag: str, attributes: dict, parent_signal: ContentSignal
) -> ContentSignal:
    role = attributes.get("role")
    if tag == "main" or role == "main":
        return max(parent_signal, ContentSignal.MAIN)
    if (
        parent_signal == ContentSignal.FURNITURE
        or tag in BOILERPLATE_TAGS
        or tag == "header"
        and parent_signal < ContentSignal.MAIN
    ):
        return ContentSignal.FURNITURE
    if attributes and tag not in ("html", "body"):
        if any(
            map(
                _has_boilerplate_name,
                (attributes.get("class"), attributes.get("id"), role),
            )
        ):
            return ContentSignal.FURNITURE
    return (
        ContentSignal.ARTICLE
        if "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
        else parent_signal
    )


@functools.lru_cache(maxsize=4096)
def _has_boilerplate_name(names: str | None) -> bool:
    word_sets = (
        set(re.findall("[a-z]+", name)) for name in (names or "").lower().split()
    )
    return any(
        words & BOILERPLATE_NAMES and not words & QUALIFIERS for words in word_sets
    )


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", "")
