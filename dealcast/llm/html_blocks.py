"""Parse an HTML page into blocks of visible text, each linked to its DOM element."""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

# Labels derived from the markup of an element or its ancestors; FURNITURE means boilerplate. Some
# sites wrap the whole page in a form, so an article may be inside a form but not other boilerplate.
FURNITURE, FORM, UNMARKED, ARTICLE = range(4)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tag categories: void elements, elements with no visible text, and block-level elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that identify boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright disqus footer gdpr login "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Names such as "has-sidebar" or "tag-social" describe the page rather than the element itself.
_DESCRIPTIVE_NAME = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Minimum number of characters for text to qualify as an article by length alone.
ARTICLE_LENGTH = 200


@dataclass(eq=False)
class Element:
    """An HTML element spanning the blocks with indices in ``[first, stop)``.

    ``parent`` is the nearest block-level ancestor, ``article`` the nearest enclosing ``<article>``
    (including this element), and ``position`` the line and column of its start tag.
    """

    tag: str
    parent: "Element | None"
    mark: int = UNMARKED
    is_unseen: bool = False
    is_link: bool = False
    classes: str | None = None
    article: "Element | None" = None
    position: tuple[int, int] = (0, 0)
    first: int = 0
    stop: int = 0

    def container(self) -> "Element":
        """Return the nearest element with multiple blocks, skipping single-block wrappers."""
        element = self
        while element.parent and element.stop - element.first < 2:
            element = element.parent
        return element


@dataclass(frozen=True)
class Block:
    """A contiguous run of text with its link density and containing element."""

    text: str
    link_share: float
    element: Element

    @property
    def may_be_content(self) -> bool:
        """Whether the block is labelled as neither boilerplate nor a form."""
        return self.element.mark in (UNMARKED, ARTICLE)

    @property
    def is_headline(self) -> bool:
        """Whether the block is a top-level heading that may be content."""
        return self.element.tag == "h1" and self.may_be_content


def extract_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in order, with entities decoded and whitespace collapsed.

    Handles unclosed tags, unmatched tags and arbitrarily deep nesting.

    A form or a wrapper such as "layout-sidebar" may enclose the whole article. If the first pass
    finds no headline and almost no content, the page is reparsed ignoring markup hints on the
    ancestors of the most likely headline. That result is used only if it contains an article.
    """
    blocks = _parse_blocks(html)
    headings = [block.element for block in blocks if block.element.tag == "h1"]
    length = _content_length(blocks)
    if (
        not headings
        or length >= ARTICLE_LENGTH
        or any(block.is_headline for block in blocks)
    ):
        return blocks
    cumulative_lengths = [
        0,
        *accumulate(len(block.text) * (1 - block.link_share) for block in blocks),
    ]

    def score_heading(heading: Element) -> tuple[bool, float]:
        container = heading.container()
        return (
            heading.article is not None,
            cumulative_lengths[container.stop] - cumulative_lengths[container.first],
        )

    headline = element = max(headings, key=score_heading)
    wrappers = set()
    while element := element.parent:
        wrappers.add(element.position)
    reparsed_blocks = _parse_blocks(html, wrappers)
    has_article = (
        headline.article or _content_length(reparsed_blocks) >= length + ARTICLE_LENGTH
    )
    return reparsed_blocks if has_article else blocks


def _content_length(blocks: list[Block]) -> float:
    return sum(
        len(block.text) * (1 - block.link_share)
        for block in blocks
        if block.may_be_content
    )


def _parse_blocks(html: str, wrappers: Collection[tuple[int, int]] = ()) -> list[Block]:
    parser = _BlockParser(wrappers)
    # Browsers treat "<![" sections as comments, but HTMLParser fails on most of them.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    for unclosed in parser.open:
        unclosed.stop = len(parser.blocks)
    return parser.blocks


def _classify_element(tag: str, attributes: dict, parent_label: int) -> int:
    if tag == "main" or attributes.get("role") == "main":
        return ARTICLE
    if parent_label == FURNITURE or tag in _BOILERPLATE_TAGS:
        return FURNITURE
    if tag in ("html", "body"):
        return parent_label
    words = _name_words(tag, attributes) if attributes else set()
    if words & _BOILERPLATE_WORDS:
        return FURNITURE
    if tag == "article" or words & _ARTICLE_WORDS:
        return ARTICLE
    if parent_label != ARTICLE and (tag == "header" or "header" in words):
        return FURNITURE
    return FORM if tag == "form" else parent_label


def _name_words(tag: str, attributes: dict) -> set[str]:
    # Ignore heading ids, which are anchors generated from the heading text.
    attribute_keys = (
        ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    )
    names = " ".join(attributes.get(key) or "" for key in attribute_keys)
    return {
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names))
    }


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


class _BlockParser(HTMLParser):
    def __init__(self, wrappers: Collection[tuple[int, int]]) -> None:
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.blocks: list[Block] = []
        self.open = [Element("html", None)]
        self.open_tags = Counter()
        self.parts: list[str] = []
        self.linked = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            tags_to_close = {"p", *_IMPLIED_END_TAGS.get(tag, ())}
            while self._holder().tag in tags_to_close:
                self.handle_endtag(self._holder().tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        parent, attributes = self.open[-1], dict(attrs)
        label = self._mark_here(tag, attributes)
        # Drop inline boilerplate because it cannot be labelled separately from its block.
        is_inline_boilerplate = (
            tag not in _BLOCK_TAGS and label == FURNITURE != parent.mark
        )
        is_excluded = (
            parent.is_unseen
            or is_inline_boilerplate
            or tag in _NON_TEXT_TAGS
            or _is_hidden(attributes)
        )
        is_link = parent.is_link or tag == "a" and "href" in attributes
        element = Element(
            tag, self._holder(), label, is_excluded, is_link, attributes.get("class")
        )
        element.article = element if tag == "article" else parent.article
        element.position, element.first = self.getpos(), len(self.blocks)
        self.open.append(element)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        remaining = self.open_tags[tag] - 1
        while self.open_tags[tag] > remaining >= 0:
            if (
                self.open[-1].tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and tag not in _NON_TEXT_TAGS
            ):
                return
            closed = self.open.pop()
            closed.stop = len(self.blocks)
            self.open_tags[closed.tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self.open[-1].is_unseen:
            self.parts.append(data)
            if self.open[-1].is_link:
                self.linked += len(" ".join(data.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append(
                Block(text, min(self.linked / len(text), 1.0), self._holder())
            )
        self.parts, self.linked = [], 0

    def _mark_here(self, tag: str, attributes: dict) -> int:
        parent_label = self.open[-1].mark
        if self.getpos() in self.wrappers:
            return (
                parent_label
                if tag == "form"
                else _classify_element(tag, {}, parent_label)
            )
        # Inside code blocks, class names such as "comment" are only for syntax highlighting.
        in_code_block = self.open_tags["pre"] or self.open_tags["code"]
        return _classify_element(
            tag,
            {} if in_code_block and tag not in _BLOCK_TAGS else attributes,
            parent_label,
        )

    def _holder(self) -> Element:
        innermost = self.open[-1]
        return innermost if innermost.tag in _BLOCK_TAGS else innermost.parent
