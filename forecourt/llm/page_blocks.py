"""Parse a web page into leaf blocks (text runs between block tags) and compute their features."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

# Inline elements do not break a line, void elements have no content, and ignored elements have
# content that is not rendered as text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q"
    " ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset("area base col embed hr input link meta param track".split())
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that hold text or items, as opposed to layout containers.
_TEXT_LEVEL_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody td tfoot th thead tr"
    " ul".split()
)
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "body": {"head"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in tag names, roles, classes and IDs that commonly identify each part of a page.
PART_NAMES = {
    "comments": "comment comments commentlist discussion disqus replies reply respond responses",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog gdpr modal notice overlay paywall popup",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination tags toc",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser widget",
    "form": "form login newsletter search share sharing signup social subscribe",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "banner header logo masthead top topbar",
    "main": "article body content entry main post story text",
}
_HEADLINE_RANKS = {"h1": 3, "h2": 2}
_STORY_DEPTH = 5
_MIN_STORY_SHARE = 0.1
_PART_BY_NAME = {
    name: part for part, names in PART_NAMES.items() for name in names.split()
}
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_BOILERPLATE_PATTERN = re.compile(
    r"©|[Cc]ookies|rights reserved|[Ss]ubscribe|[Aa]dvertisement|[Ss]ponsored"
)


@dataclass(eq=False)
class _Element:
    """An HTML element and its inherited state, spanning block indices [`first`, `after`).

    `parts` holds the page part labels of the element and its ancestors; `part` is the nearest one.
    """

    tag: str = "body"
    parent: "_Element | None" = None
    tags: frozenset = frozenset()
    parts: frozenset = frozenset()
    part: str = "none"
    unseen: bool = False
    container: "_Element | None" = None
    first: int = 0
    after: int = 1 << 62

    def nearest(self, tag: str) -> "_Element | None":
        element = self
        while element and element.tag != tag:
            element = element.parent
        return element

    def holds(self, block_index: int) -> bool:
        return self.first <= block_index < self.after


@dataclass
class Block:
    """A run of visible text, with character references decoded and whitespace collapsed."""

    text: str
    link_share: float
    element: _Element
    features: list[str] = field(default_factory=list)

    @property
    def prose(self) -> float:
        """The length of the text outside links."""
        return len(self.text) * (1 - self.link_share)


class _BlockParser(HTMLParser):
    """HTML parser that tracks block element nesting and tolerates missing end tags."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.elements: list[_Element] = []
        self.element = _Element()
        self.element.container = self.element
        self.open_tags = Counter()
        self.pieces = []
        self.linked = 0
        self.in_link = False

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append(
                    Block(text, min(self.linked / len(text), 1), self.element)
                )
                self.in_link = self.in_link and self.element.tag not in _TEXT_LEVEL_TAGS
            self.pieces, self.linked = [], 0

    def _pop(self) -> str:
        closed_element, self.element = self.element, self.element.parent
        closed_element.after = len(self.blocks)
        self.open_tags[closed_element.tag] -= 1
        return closed_element.tag

    def _push(self, tag: str, attributes: dict) -> None:
        parent = self.element
        parts = {_PART_BY_NAME.get(tag)}
        is_hidden = tag in _IGNORED_TAGS
        if attributes:
            names = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            parts.update(
                _PART_BY_NAME.get(name.lower()) for name in _NAME.findall(names)
            )
            style = attributes.get("style") or ""
            is_hidden |= "hidden" in attributes or bool(_HIDDEN_STYLE.search(style))
        self.element = _Element(tag, parent, parent.tags | {tag}, parts - {None})
        self.elements.append(self.element)
        self.element.unseen = parent.unseen or is_hidden
        self.element.first = len(self.blocks)
        self.element.container = (
            parent.container if tag in _TEXT_LEVEL_TAGS else self.element
        )
        if parent.tag == "td" and (tag == "p" or tag in _HEADING_TAGS):
            self.element.container = parent
        self.open_tags[tag] += 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag in _INLINE_TAGS:
            self.in_link |= tag == "a" and any(name == "href" for name, _ in attrs)
        elif tag in _IGNORED_TAGS or not _IGNORED_TAGS.isdisjoint(self.element.tags):
            if tag not in _VOID_TAGS:
                self._push(tag, {})
        else:
            self.end_block()
            while self.element.tag == "p" or self.element.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._pop()
            if tag not in _VOID_TAGS:
                self._push(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            self.in_link &= tag != "a"
        elif self.open_tags[tag]:
            closed_tag = None
            while closed_tag != tag:
                if not self.element.unseen:
                    self.end_block()
                closed_tag = self._pop()

    def handle_data(self, data: str) -> None:
        if not self.element.unseen:
            self.pieces.append(data)
            self.linked += self.in_link * len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...` as a comment, as browsers do; the base class may reject the page."""
        return self.parse_bogus_comment(i, report)


def _propagate_parts(elements: list[_Element], blocks: list[Block]) -> None:
    """Propagate page part labels to descendants, ignoring boilerplate labels on page wrappers.

    A wrapper contains the whole page, or a headline and most of the text. Its names, such as
    "has-sidebar", describe its contents rather than the wrapper itself.
    """
    cum_prose = [0, *accumulate(block.prose for block in blocks)]
    cum_headlines = [0, *accumulate(block.element.tag == "h1" for block in blocks)]
    for element in elements:
        own_parts, start, end = (
            element.parts,
            element.first,
            min(element.after, len(blocks)),
        )
        is_wrapper = (
            cum_headlines[end] > cum_headlines[start]
            and cum_prose[end] - cum_prose[start] > cum_prose[-1] / 2
        )
        if element.tag in ("html", "body") or (is_wrapper and element.tag != "header"):
            own_parts = own_parts & {"main"}
        element.part = (
            next(part for part in PART_NAMES if part in own_parts)
            if own_parts
            else element.parent.part
        )
        element.parts = element.parent.parts | own_parts


def _relative_position(element: _Element | None, block_index: int) -> str:
    if element is None:
        return "none"
    return (
        "inside"
        if element.holds(block_index)
        else "before" if block_index < element.first else "after"
    )


def _find_content_containers(blocks: list[Block]) -> tuple[_Element, _Element | None]:
    """Return the container with the most direct text and the top-ranked headline's story container.

    A story container is the headline's nearest ancestor with enough text after the headline.
    Text in boilerplate parts is heavily downweighted.
    """
    content_mask = [
        b.element.part in ("none", "main") and "comments" not in b.element.parts
        for b in blocks
    ]
    weights = [
        block.prose * (1 if is_content else 0.05)
        for block, is_content in zip(blocks, content_mask)
    ]
    container_weights = Counter()
    cum_weights = [0, *accumulate(weights)]
    for block, weight in zip(blocks, weights):
        container_weights[block.element.container] += weight
    densest = max(container_weights, key=container_weights.get)
    best_rank = (0, 0)
    story = None
    for index, block in enumerate(blocks):
        element = block.element
        if element.tag in _HEADLINE_RANKS and block.link_share < 1:
            for level in range(_STORY_DEPTH):
                element = element.parent or element
                weight_after = (
                    cum_weights[min(element.after, len(blocks))]
                    - cum_weights[index + 1]
                )
                if weight_after >= container_weights[densest] * _MIN_STORY_SHARE:
                    is_whole_page = level > 0 and element.tag in ("body", "form")
                    rank = (
                        _HEADLINE_RANKS[block.element.tag] - 1.5 * is_whole_page,
                        weight_after / 2**level,
                    )
                    best_rank, story = (
                        (rank, element) if rank > best_rank else (best_rank, story)
                    )
                    break
    return densest, story


def _add_block_features(blocks: list[Block]) -> None:
    """Set block features from ancestors, text and position relative to the content containers."""
    densest, story = _find_content_containers(blocks)
    has_article = any("article" in block.element.tags for block in blocks)
    has_main = any("main" in block.element.parts for block in blocks)

    prev_container = None
    for index, block in enumerate(blocks):
        element, text = block.element, block.text
        kind = "heading" if element.tag in _HEADING_TAGS else element.tag
        word_bucket = min(text.count(" ").bit_length(), 6)
        link_bucket = round(block.link_share * 3)
        densest_pos = (
            "own"
            if element.container is densest
            else _relative_position(densest, index)
        )
        story_pos = (
            "own" if element.container is story else _relative_position(story, index)
        )
        block.features = [
            f"tag={element.tag}",
            f"part={element.part}",
            f"part={element.part},tag={element.tag},main={'main' in element.parts}",
            f"article={has_article},{'article' in element.tags},{element.parts <= {'main'}}",
            f"main={has_main},{'main' in element.parts},{element.parts <= {'main'}}",
            f"words={word_bucket}",
            f"links={link_bucket}",
            f"links={link_bucket},kind={kind}",
            f"sentence={text[-1] in '.!?:\"”。'}",
            f"small_print={len(text) < 300 and bool(_BOILERPLATE_PATTERN.search(text))}",
            f"dense={densest_pos}",
            f"titled={story_pos}",
            f"dense={densest_pos},titled={story_pos}",
            f"titled={story_pos},part={element.part},article={has_article}",
            f"continues={element.container is prev_container},dense={densest_pos}",
            *(f"in={tag}" for tag in element.tags),
            *(f"within={part}" for part in element.parts),
        ]
        prev_container = element.container


def leaf_blocks(html: str) -> list[Block]:
    """Return the visible blocks of a page in document order."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    parser.end_block()
    if parser.blocks:
        _propagate_parts(parser.elements, parser.blocks)
        _add_block_features(parser.blocks)
    return parser.blocks
