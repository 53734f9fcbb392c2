"""Parse possibly malformed HTML into blocks of visible text, each with its position in the document tree."""

import collections
import dataclasses
import enum
import html
import itertools
import re


class Region(enum.IntEnum):
    """The type of a page region, as inferred from its markup."""

    BOILERPLATE = -1
    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2


# HTML tags, grouped by how their content is handled.
_RAW_TEXT_TAGS = {
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
_NON_TEXT_TAGS = {
    "audio",
    "button",
    "canvas",
    "datalist",
    "object",
    "select",
    "svg",
    "template",
    "video",
}
_IGNORED_TAGS = {
    "b",
    "big",
    "em",
    "font",
    "head",
    "i",
    "s",
    "small",
    "strike",
    "strong",
    "tt",
    "u",
}
_INLINE_TAGS = {
    "a",
    "abbr",
    "acronym",
    "bdi",
    "bdo",
    "cite",
    "code",
    "data",
    "del",
    "dfn",
    "ins",
    "kbd",
    "label",
    "mark",
    "nobr",
    "picture",
    "q",
    "rp",
    "rt",
    "ruby",
    "samp",
    "span",
    "sub",
    "sup",
    "time",
    "var",
} | _NON_TEXT_TAGS
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADING_TAGS,
}

# Tags and id, class or role keywords used to classify regions.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BOILERPLATE_WORDS = {
    "ad",
    "ads",
    "adsbygoogle",
    "advert",
    "advertisement",
    "advertising",
    "adverts",
    "alert",
    "banner",
    "breadcrumb",
    "breadcrumbs",
    "comment",
    "commentlist",
    "comments",
    "complementary",
    "consent",
    "contentinfo",
    "cookie",
    "cookies",
    "copyright",
    "dialog",
    "discussion",
    "disqus",
    "foot",
    "footer",
    "gdpr",
    "login",
    "masthead",
    "menu",
    "modal",
    "nav",
    "navbar",
    "navigation",
    "newsletter",
    "notice",
    "pager",
    "pagination",
    "popup",
    "promo",
    "recommended",
    "related",
    "replies",
    "reply",
    "respond",
    "search",
    "share",
    "sharing",
    "side",
    "sidebar",
    "signup",
    "social",
    "sponsor",
    "sponsored",
    "subscribe",
    "toolbar",
    "topbar",
    "widget",
}
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_MAIN_WORDS = {"content", "main"}

_MARKUP = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Class names such as has-sidebar or tag-cookies describe an element's context or topic, not the element itself.
_MODIFIER_CLASS = re.compile(r"(?:\b(?:category|has|no|tag|with|without)[-_])\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclasses.dataclass(eq=False, repr=False)
class Element:
    """An HTML element that starts at ``offset`` and contains the blocks from index ``first`` to ``end`` (exclusive)."""

    tag: str
    attributes: str
    parent: "Element | None"
    region: int
    is_link: bool
    is_hidden: bool
    offset: int
    depth: int
    first: int
    end: int = 0

    @property
    def blocks(self) -> range:
        """The indices of the blocks in this element."""
        return range(self.first, self.end)


@dataclasses.dataclass
class Block:
    """Contiguous text in one ``element``. ``distance`` is the tree distance from the previous block's element."""

    text: str
    element: Element
    region: int
    link_share: float
    distance: int


class BlockParser:
    """A linear-time HTML parser. Unclosed elements end with their parent, and unmatched end tags are ignored."""

    def __init__(self):
        self._raw_ends = {
            tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
            for tag in _RAW_TEXT_TAGS
        }

    def __call__(self, page: str) -> list[Block]:
        """Return the blocks in document order, with character references decoded and whitespace collapsed."""
        blocks = self._read(page, set())
        return (
            self._read(page, wrapper_offsets)
            if (wrapper_offsets := _frames(blocks))
            else blocks
        )

    def _read(self, page: str, wrapper_offsets: set[int]) -> list[Block]:
        self._frames, root = wrapper_offsets, Element(
            "", "", None, Region.UNMARKED, False, False, 0, 0, 0
        )
        self._open, self._open_blocks, self._open_tags = (
            [root],
            [root],
            collections.Counter(),
        )
        self._blocks, self._parts, self._shallowest = [], [], 0
        pos, last_br_end = 0, None
        while match := _MARKUP.search(page, pos):
            if match.start() > pos:
                self._add_text(page[pos : match.start()])
            closing_slash, tag, attributes = match.groups()
            tag, pos = tag and tag.lower(), match.end()
            if tag == "br":
                is_consecutive_br = (
                    last_br_end is not None
                    and not page[last_br_end : match.start()].strip()
                )
                self._end_block() if is_consecutive_br else self._add_text(" ")
                last_br_end = pos
            elif tag == "hr":
                self._end_block()
            elif not tag or tag in _IGNORED_TAGS or tag in _VOID_TAGS:
                continue
            elif closing_slash:
                self._close(tag)
            elif tag not in _RAW_TEXT_TAGS:
                self._start(tag, attributes, pos)
            elif not attributes.endswith("/"):
                pos = self._raw_ends[tag].search(page, pos).end()
        self._add_text(page[pos:])
        while self._open:
            self._pop()
        return self._blocks

    def _add_text(self, text: str) -> None:
        if not self._open[-1].is_hidden:
            self._parts.append(
                (_unescape(text) if "&" in text else text, self._open[-1])
            )

    def _end_block(self) -> None:
        parts, self._parts = self._parts, []
        if parts and (text := " ".join("".join([part for part, _ in parts]).split())):
            element = self._open_blocks[-1]
            link_chars = sum(
                [len(part.strip()) for part, container in parts if container.is_link]
            )
            region = max(
                [container.region for part, container in parts if part.strip()]
            )
            previous_depth = self._blocks[-1].element.depth if self._blocks else 0
            distance = element.depth + previous_depth - 2 * self._shallowest
            self._blocks.append(
                Block(text, element, region, min(link_chars / len(text), 1.0), distance)
            )
            self._shallowest = element.depth

    def _start(self, tag: str, attributes: str, offset: int) -> None:
        is_block = tag not in _INLINE_TAGS and not (
            self._open[-1].is_hidden and self._open[-1] is not self._open_blocks[-1]
        )
        if is_block:
            self._end_block()
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        elif tag == "a":
            self._close(tag)
        enclosing = self._open[-1]
        parent = self._open_blocks[-1]
        keywords, is_hidden = _parse_attributes(
            "" if tag in ("html", "body") else attributes
        )
        is_link = enclosing.is_link or (tag == "a" and "href" in attributes.lower())
        is_hidden = is_hidden or enclosing.is_hidden or tag in _NON_TEXT_TAGS
        region = (
            enclosing.region
            if self._open_tags["pre"] or offset in self._frames
            else _classify_region(tag, keywords, enclosing.region)
        )
        position = offset, parent.depth + is_block, len(self._blocks)
        element = Element(
            tag, attributes, parent, region, is_link, is_hidden, *position
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self._open_blocks.append(element)
        if is_hidden and attributes.endswith("/"):
            self._pop()

    def _close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop().tag != tag:
                continue
        elif tag == "p":
            self._end_block()

    def _pop(self) -> Element:
        if (element := self._open.pop()) is self._open_blocks[-1]:
            self._end_block()
            self._open_blocks.pop()
            self._shallowest = min(self._shallowest, element.depth - 1)
        self._open_tags[element.tag] -= 1
        element.end = len(self._blocks)
        return element


def _frames(blocks: list[Block]) -> set[int]:
    """Return the offsets of wrapper elements marked as boilerplate that contain the headline and most non-link text.

    Examples are a form that wraps the whole page and a layout container named after its sidebar.
    """
    headline = next(
        (
            block
            for block in blocks
            if block.element.tag == "h1" and not block.link_share
        ),
        None,
    )
    if headline is None or headline.region != Region.BOILERPLATE:
        return set()
    cumulative_chars = [
        0,
        *itertools.accumulate(
            len(block.text) * (1 - block.link_share) for block in blocks
        ),
    ]
    element = headline.element.parent
    wrapper_offsets = set()
    while element.region == Region.BOILERPLATE:
        if (
            element.tag != "article"
            and 2 * (cumulative_chars[element.end] - cumulative_chars[element.first])
            > cumulative_chars[-1]
        ):
            wrapper_offsets.add(element.offset)
        element = element.parent
    return wrapper_offsets


def _unescape(text: str) -> str:
    """Decode HTML character references.

    Python rejects integers with thousands of digits, so decimal references are truncated to eight digits, which is
    still outside the Unicode range.
    """
    return html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))


def _parse_attributes(attributes: str) -> tuple[set[str], bool]:
    """Return the keywords in an element's class, id, itemprop and role attributes, and whether it is hidden."""
    keywords, is_hidden = set(), False
    for name, value in _ATTRIBUTE.findall(attributes):
        if (name := name.lower()) in ("class", "id", "itemprop", "role"):
            keywords.update(
                map(str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub("", value)))
            )
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE.search(value.lower())
        ):
            is_hidden = True
    return keywords, is_hidden


def _classify_region(tag: str, keywords: set[str], parent_region: int) -> int:
    """Classify an element's region from its tag, its keywords and the enclosing region.

    Descendants inherit boilerplate status, since comments may be marked up as articles. Only ``<main>`` overrides it.
    """
    if tag == "main":
        return max(parent_region, Region.MAIN)
    if tag in HEADING_TAGS and parent_region == Region.ARTICLE:
        return parent_region
    if (
        parent_region == Region.BOILERPLATE
        or tag in _BOILERPLATE_TAGS
        or keywords & _BOILERPLATE_WORDS
    ):
        return Region.BOILERPLATE
    if tag == "article" or keywords & _ARTICLE_WORDS:
        return Region.ARTICLE
    if parent_region == Region.UNMARKED and (tag == "header" or "header" in keywords):
        return Region.BOILERPLATE
    return max(parent_region, Region.MAIN) if keywords & _MAIN_WORDS else parent_region
