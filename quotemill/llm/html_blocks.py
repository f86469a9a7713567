"""Parse a web page into a sequence of text blocks, each linked to its element in the DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q s samp small span strike strong sub sup "
    "time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "li",
    "dd",
    "dt",
    "pre",
    "blockquote",
    "figcaption",
}
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in a class, id or ARIA role that indicate main content or boilerplate.
MAIN_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr "
    "header legal login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related replies reply respond search share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block-level element. ``marks`` holds its own boilerplate keywords and tag, excluding inherited ones."""

    tag: str
    parent: "Element | None" = None
    style_class: str = ""
    marks: frozenset[str] = frozenset()
    unseen: bool = False
    named_story: bool = False
    n_blocks: int = 0
    chars: int = 0
    holds_headline: bool = False
    holds_main: bool = False
    furniture: bool = False
    article: "Element | None" = None
    in_story: bool = False

    @property
    def container(self) -> "Element":
        """The element that groups this element's text with its sibling blocks: either itself or its parent."""
        has_paragraphs = (
            self.tag in ("article", "main", "body", "td") or self.n_blocks > 1
        )
        return (
            self
            if self.parent is None or has_paragraphs and self.tag not in PARAGRAPH_TAGS
            else self.parent
        )


@dataclass
class Block:
    """Text between two block boundaries, with whitespace collapsed. ``link_share`` is its link density."""

    text: str
    link_share: float
    element: Element


def parse_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order. Tolerates malformed HTML and runs in linear time."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    _mark_headlines(parser.blocks, " ".join("".join(parser.title).split()))
    _mark_boilerplate(parser.elements)
    _mark_main_content(
        parser.elements,
        [block for block in parser.blocks if not block.element.furniture],
    )
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("document")]
        self.blocks = []
        self.title = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag, attrs):
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
            return
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = (
            tag in HIDDEN_TAGS
            or "hidden" in attributes
            or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        if tag == "a":
            self._in_link = "href" in attributes
        if tag in INLINE_TAGS and not is_hidden and not self._open[-1].unseen:
            return
        if not is_hidden and not self._open[-1].unseen:
            self.end_block()
            while self._open[-1].tag in (
                "p",
                "head",
            ) or tag in IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
                self._close_innermost()
        names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        tokens = {token.lower() for token in NAME_TOKEN_PATTERN.findall(names)}
        parent = self._open[-1]
        boilerplate_hints = BOILERPLATE_KEYWORDS & tokens | BOILERPLATE_TAGS & {tag}
        has_content_hint = not MAIN_CONTENT_KEYWORDS.isdisjoint([tag, *tokens])
        self.elements.append(
            Element(
                tag,
                parent,
                attributes.get("class", ""),
                boilerplate_hints,
                is_hidden or parent.unseen,
                has_content_hint,
            )
        )
        self._open.append(self.elements[-1])
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag == "a":
            self._in_link = False
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag in ("p", "br"):
            self.end_block()

    def handle_data(self, data):
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0
        elif self._open[-1].tag == "title":
            self.title.append(data)

    def parse_marked_section(self, i, report=True):
        # Browsers parse "<![" as a comment; the base class raises on unknown keywords.
        return self.parse_bogus_comment(i, report)

    def end_block(self):
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            element.n_blocks += 1
            element.chars += len(text)
            self.blocks.append(
                Block(text, min(1.0, self._link_chars / len(text)), element)
            )
        self._pieces, self._link_chars = [], 0

    def _close_innermost(self) -> str:
        if not self._open[-1].unseen:
            self.end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.tag == "li" or element.marks:
            self._in_link = False
        return element.tag


def _mark_headlines(blocks: list[Block], title: str) -> None:
    """Mark headings that are a prefix of the page title as headlines, falling back to every ``<h1>``."""
    headings = [block for block in blocks if block.element.tag in HEADING_TAGS]
    title_matches = [block for block in headings if title.startswith(block.text)]
    for block in title_matches or [
        block for block in headings if block.element.tag == "h1"
    ]:
        block.element.holds_headline = True


def _mark_boilerplate(elements: list[Element]) -> None:
    """Mark boilerplate elements and their descendants, exempting main content wrappers and the article's header."""
    for element in reversed(elements[1:]):
        element.holds_main |= element.tag == "main"
        element.parent.holds_headline |= element.holds_headline
        element.parent.holds_main |= element.holds_main
        element.parent.chars += element.chars
    for element in elements[1:]:
        parent = element.parent
        wraps_content = (
            element.holds_headline
            and 2 * element.chars > elements[0].chars
            and "header" not in element.marks
        )
        is_wrapper = (
            element.tag in ("html", "body") or element.holds_main or wraps_content
        )
        is_article_header = (
            element.marks == {"header"}
            and element.holds_headline
            and parent.article is not None
        )
        element.furniture = (
            parent.furniture
            or bool(element.marks)
            and not is_wrapper
            and not is_article_header
        )
        element.article = parent.article or (
            element if element.tag == "article" else None
        )


def _mark_main_content(elements: list[Element], blocks: list[Block]) -> None:
    """Mark the main content subtree, along with siblings of the same CSS class and a headline outside it."""
    if not blocks:
        return
    content_root = _find_main_content_element(blocks)
    for element in elements:
        is_continuation = (
            element.parent is content_root.parent
            and element.style_class == content_root.style_class != ""
        )
        is_headline = (
            element.tag in HEADING_TAGS
            and element.holds_headline
            and not content_root.holds_headline
        )
        parent_in_content = element.parent is not None and element.parent.in_story
        element.in_story = (
            element is content_root
            or is_continuation
            or is_headline
            or parent_in_content
        )


def _find_main_content_element(blocks: list[Block]) -> Element:
    """Return the highest-scoring article or container, scored by its amount of non-link text.

    The headline or a main content keyword boosts the score. Text also counts towards its container's ancestors,
    with a weight that decays at each level.
    """
    text_scores = Counter()
    for block in blocks:
        element, non_link_chars = block.element.article or block.element.container, len(
            block.text
        ) * (1 - block.link_share)
        for weight in (1, 1 / 3, 1 / 9):
            if element:
                text_scores[element] += weight * non_link_chars
                element = element.parent
    headline_containers = {
        block.element.container for block in blocks if block.element.holds_headline
    }
    headline_containers &= {
        block.element.container for block in blocks if not block.element.holds_headline
    }

    def score_element(element: Element) -> float:
        is_article = element.tag == "article"
        has_headline = (
            element.holds_headline
            and is_article
            or element in headline_containers
            and element.tag != "body"
        )
        return (
            text_scores[element]
            * (10 if has_headline else 1)
            * (5 if is_article else 2 if element.named_story else 1)
        )

    return max(text_scores, key=score_element)
