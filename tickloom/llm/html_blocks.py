"""Parse a web page into visible text blocks, each with its position in the element tree.

The standard library tokenizes the HTML. This module builds the tree, tolerating missing and
unmatched end tags as browsers do, and infers each block's page region from the markup.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from itertools import pairwise
from typing import NamedTuple

# Tags grouped by their effect on text: invisible content, no content, or a block boundary.
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search "
    "section summary table tbody td tfoot th thead tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate or content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search toolbar".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb "
    "breadcrumbs comment commentlist comments consent cookie cookies copyright discussion disqus "
    "foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related replies reply share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
# Class names with these prefixes describe the page rather than the element, e.g. "has-sidebar".
STATE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
# Comment section titles in English, French, German and Spanish.
COMMENT_TITLE_PATTERN = (
    "comments?|replies|responses?|commentaires?|kommentare?|comentarios?"
)

_COMMENT_HEADING = re.compile(
    rf"(?P<before>\d+ )?(reader )?({COMMENT_TITLE_PATTERN})(?P<after> \(\d+\))?:?",
    re.IGNORECASE,
)
# Eight digits already exceed the maximum code point, and int() rejects thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_TAG_START = re.compile("<[A-Za-z/!?]")
_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Region(IntEnum):
    """Page region inferred from markup. When regions nest, the highest value takes precedence."""

    UNMARKED = 0
    NAMED_CONTENT = 1
    MAIN = 2
    ARTICLE = 3
    BOILERPLATE = 4


@dataclass(eq=False)
class Box:
    """A block-level element. The last four fields are aggregated over its subtree."""

    tag: str
    parent: "Box | None"
    depth: int
    region: Region
    is_header: bool = False
    blocks_before: int = 0
    chars: int = 0
    has_main: bool = False
    has_article: bool = False
    has_headline: bool = False


class Block(NamedTuple):
    """A run of text delimited by block-level tags."""

    text: str
    # Link density: the fraction of text inside links or inline elements marked as boilerplate.
    linked: float
    box: Box


def text_blocks(html: str | None) -> list[Block]:
    """Return blocks in page order, with character references decoded and whitespace collapsed."""
    parser = _PageBuilder()
    markup = (html or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", markup))
    # Any input still buffered is either text, which is flushed, or a truncated tag, which is dropped.
    if not _TAG_START.match(parser.rawdata):
        parser.close()
    parser.end_block()
    root, *boxes = parser.boxes
    for box in reversed(boxes):
        box.parent.chars += box.chars
        box.parent.has_main |= box.has_main
        box.parent.has_article |= box.has_article
        box.parent.has_headline |= box.has_headline
    for box in _find_comment_sections(parser.blocks):
        box.region = Region.BOILERPLATE
    for box in boxes:
        if box.region == Region.BOILERPLATE and _is_page_wrapper(box, root):
            box.region = Region.ARTICLE if box.tag == "article" else Region.UNMARKED
        # The headline in an article's own header belongs to the article.
        is_header_headline = box.tag == "h1" and box.parent.is_header
        if is_header_headline and box.parent.parent.region in (
            Region.MAIN,
            Region.ARTICLE,
        ):
            box.region = box.parent.parent.region
        else:
            box.region = max(box.region, box.parent.region)
    return parser.blocks


def _find_comment_sections(blocks: list[Block]) -> Iterator[Box]:
    """Yield elements after the article's first paragraph that start with a heading like "3 comments".

    A heading that has no count and is directly followed by a sibling paragraph is treated as a
    section heading of the article instead.
    """
    in_article_body = False
    for index, (block, next_block) in enumerate(pairwise(blocks)):
        box = block.box
        if box.tag in ("h1", "p"):
            in_article_body = box.tag == "p"
        elif in_article_body and box.tag in HEADING_TAGS:
            heading_match = _COMMENT_HEADING.fullmatch(block.text)
            is_section_heading = (
                next_block.box.tag == "p" and next_block.box.parent is box.parent
            )
            if heading_match and (
                heading_match["before"]
                or heading_match["after"]
                or not is_section_heading
            ):
                while box.parent.blocks_before == index and not box.parent.has_headline:
                    box = box.parent
                    yield box


def _is_page_wrapper(box: Box, root: Box) -> bool:
    """Check whether apparent boilerplate is a page-wide form or layout, or an unclosed element."""
    is_layout = box.has_article or box.tag == "form" or box.tag not in BOILERPLATE_TAGS
    return box.has_main or (
        is_layout and box.has_headline and 2 * box.chars > root.chars
    )


class _OpenElement(NamedTuple):
    """An open element, with the box that receives its text and that box's index on the stack."""

    tag: str
    box: Box
    box_level: int
    unseen: bool
    linked: bool


class _PageBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.boxes = [Box("body", None, 0, Region.UNMARKED)]
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("body", self.boxes[0], 0, False, False)]
        self._levels_of: defaultdict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._linked_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "a" and self._stack[-1].tag == "a":
            self.handle_endtag("a")
        elif tag in BLOCK_TAGS:
            while (current := self._stack[-1]).box.tag in (
                "p",
                *IMPLICITLY_CLOSED_BY.get(tag, ()),
            ):
                self._close_down_to(current.box_level)
            if not current.unseen:
                self.end_block()
        if tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            self._open(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if levels := self._levels_of[tag]:
            level = levels[-1]
            # A misnested inline end tag, e.g. a late </b>, does not close blocks opened inside it.
            if (
                tag in BLOCK_TAGS
                or self._stack[level].unseen
                or level >= self._stack[-1].box_level
            ):
                self._close_down_to(level)
            else:
                levels.pop()
                self._stack[level] = self._stack[level]._replace(tag="", linked=False)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._parts.append(data)
            if self._stack[-1].linked:
                self._linked_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip from ``<![`` to the next ``>`` like browsers; the base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            box = self._stack[-1].box
            box.chars += len(text)
            self.blocks.append(Block(text, self._linked_chars / len(text), box))
        self._parts, self._linked_chars = [], 0

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        _, box, box_level, is_hidden, is_linked = self._stack[-1]
        is_hidden = is_hidden or tag in INVISIBLE_TAGS or _is_hidden(attributes)
        name_words = _extract_name_words(attributes)
        region = _infer_region(tag, attributes, name_words)
        if tag in BLOCK_TAGS:
            box = Box(
                tag,
                box,
                box.depth + 1,
                region,
                is_header="header" in (tag, *name_words),
            )
            box.has_main, box.has_article = region == Region.MAIN, tag == "article"
            box.has_headline, box.blocks_before = tag == "h1", len(self.blocks)
            box_level = len(self._stack)
            self.boxes.append(box)
        else:
            is_linked = (
                is_linked
                or (tag == "a" and "href" in attributes)
                or region == Region.BOILERPLATE
            )
        self._levels_of[tag].append(len(self._stack))
        self._stack.append(_OpenElement(tag, box, box_level, is_hidden, is_linked))

    def _close_down_to(self, level: int) -> None:
        if level <= self._stack[-1].box_level and not self._stack[level].unseen:
            self.end_block()
        while len(self._stack) > level:
            if tag := self._stack.pop().tag:
                self._levels_of[tag].pop()


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _extract_name_words(attributes: dict[str, str]) -> set[str]:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    relevant_names = (name for name in names if not name.startswith(STATE_PREFIXES))
    return {
        word.lower() for name in relevant_names for word in _NAME_WORDS.findall(name)
    }


def _infer_region(tag: str, attributes: dict[str, str], name_words: set[str]) -> Region:
    role = attributes.get("role")
    if "main" in (tag, role):
        return Region.MAIN
    # Ignore keywords on headings, whose ids are usually generated from the heading text.
    has_boilerplate_name = tag not in HEADING_TAGS and name_words & BOILERPLATE_WORDS
    if tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES or has_boilerplate_name:
        return Region.BOILERPLATE
    if "article" in (tag, role) or attributes.get("itemprop") == "articleBody":
        return Region.ARTICLE
    return Region.NAMED_CONTENT if name_words & CONTENT_WORDS else Region.UNMARKED
