"""Split an HTML page into text blocks and classify each block from its markup."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from html import unescape


class BlockRole(IntEnum):
    """Block classification: boilerplate (`FURNITURE`), undecided (`OPEN`) or content (`PROSE`)."""

    FURNITURE = 0
    OPEN = 1
    PROSE = 2


# Elements whose content is neither parsed as markup nor extracted as text.
RAW_TAGS = "iframe noscript script style template textarea title".split()
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
CONTENT_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
BOILERPLATE_TAGS = set("aside button dialog footer form menu nav select svg".split())
BLOCK_TAGS = CONTENT_TAGS | set(
    "address article aside body center details dialog div dl fieldset figure footer form header "
    "hr html main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
# Elements that are implicitly closed by the next sibling with the same tag.
SIBLING_TAGS = set("dd dt li td th tr".split())
# Keywords in a class, id or role attribute that commonly indicate boilerplate.
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies footer masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe toolbar".split()
)

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{'|'.join(RAW_TAGS)})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)"
    r"""(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<[!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# A name such as "has-sidebar" describes the surrounding layout, not the element itself.
_LAYOUT_NAME = re.compile(r"\b(?:has|no|with|without)[-_]\S*")
# Character references far outside the Unicode range, which may exceed Python's int parsing limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN = 1
_ARTICLE = 2
_MAIN = 4
_PROSE = 8
_LINK = 16


def extract_blocks(html: str) -> list[tuple[str, BlockRole]]:
    """Return non-empty blocks in page order, with entities decoded and whitespace normalized.

    If the page has an article or main region, everything outside those regions is boilerplate.
    Malformed markup is handled much as in a browser: unmatched end tags are ignored, and an end
    tag closes all elements still open inside it.

    Some sites wrap the whole page in a form, or give the article a class such as `tag-cookies`.
    If that marks every article as boilerplate, fall back to the article containing the headline,
    unless doing so yields less text.
    """
    html = _OVERLONG_REFERENCE.sub("\ufffd", html)
    page = _read(html, frozenset())
    if page.around_headline and not page.shows(_ARTICLE):
        return max(
            page.roles(),
            _read(html, page.around_headline).roles(),
            key=_main_text_length,
        )
    return page.roles()


def _read(html: str, wrapper_offsets: frozenset[int]) -> _PageParser:
    page, offset = _PageParser(wrapper_offsets), 0
    for match in _MARKUP.finditer(html):
        if match.start() > offset:
            page.add_text(html[offset : match.start()])
        offset = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            page.close(tag.lower())
        elif tag:
            page.open(tag.lower(), attributes, offset)
    page.add_text(html[offset:])
    page.end_block()
    return page


def _main_text_length(blocks: list[tuple[str, BlockRole]]) -> int:
    return sum(len(text) for text, role in blocks if role != BlockRole.FURNITURE)


def _classify_block(flags: int, has_main_region: bool) -> BlockRole:
    if flags & (_ARTICLE | _HIDDEN) == _ARTICLE:
        return BlockRole.PROSE if flags & _PROSE else BlockRole.OPEN
    if flags & (_HIDDEN | _LINK) or has_main_region and not flags & _MAIN:
        return BlockRole.FURNITURE
    return BlockRole.OPEN


class _PageParser:
    """Tracks the stack of open elements, their inherited flags and the blocks parsed so far.

    Elements are identified by their offset in the page. Those in `wrapper_offsets` are treated
    as plain containers for the main content.
    """

    def __init__(self, wrapper_offsets: frozenset[int]) -> None:
        self.blocks: list[tuple[str, int]] = []
        self.around_headline: frozenset[int] = frozenset()
        self._wrappers = wrapper_offsets
        self._open: list[tuple[str, int, int]] = [("", 0, 0)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[tuple[str, int]] = []

    def shows(self, region_mask: int) -> bool:
        return any(
            flags & region_mask and not flags & _HIDDEN for _, flags in self.blocks
        )

    def roles(self) -> list[tuple[str, BlockRole]]:
        has_main_region = self.shows(_ARTICLE | _MAIN)
        return [
            (text, _classify_block(flags, has_main_region))
            for text, flags in self.blocks
        ]

    def add_text(self, text: str) -> None:
        self._parts.append((unescape(text), self._open[-1][1]))

    def open(self, tag: str, attributes: str, offset: int) -> None:
        if tag in BLOCK_TAGS:
            self.close("p")
            if tag in SIBLING_TAGS and self._open[-1][0] == tag:
                self.close(tag)
        if tag == "br":
            self.add_text(" ")
        if tag not in VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            flags = _element_flags(
                tag, attributes, self._open[-1][1], offset in self._wrappers
            )
            self._open.append((tag, flags, offset))
            self._open_tags[tag] += 1
            if tag == "h1" and flags & _ARTICLE and not self.around_headline:
                self.around_headline = frozenset(offset for *_, offset in self._open)

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._open_tags[self._open.pop()[0]] -= 1

    def end_block(self) -> None:
        """Emit a block with the flags common to its text; drop boilerplate mixed with content."""
        if not self._parts:
            return
        parts, self._parts = self._parts, []
        visible_parts = [part for part in parts if not part[1] & _HIDDEN]
        for candidate_parts in (visible_parts, parts):
            if text := " ".join("".join([text for text, _ in candidate_parts]).split()):
                common_flags = -1
                for fragment, flags in candidate_parts:
                    common_flags &= -1 if fragment.isspace() or not fragment else flags
                self.blocks.append((text, common_flags))
                return


def _element_flags(tag: str, attributes: str, flags: int, is_wrapper: bool) -> int:
    if tag in ("html", "body"):
        return flags
    attr_values = dict(_ATTRIBUTE.findall(attributes.lower())) if attributes else {}
    if tag == "main" or attr_values.get("role", "").strip("\"'") == "main":
        return flags & _ARTICLE | _MAIN
    if tag == "article":
        flags = flags & ~_PROSE | _ARTICLE
    elif tag in CONTENT_TAGS:
        flags |= _PROSE
    elif tag == "a" and "href" in attr_values:
        flags |= _LINK
    if flags & _HIDDEN or is_wrapper and (tag == "form" or tag not in BOILERPLATE_TAGS):
        return flags
    return flags | _HIDDEN if _is_boilerplate(tag, attr_values, flags) else flags


def _is_boilerplate(tag: str, attrs: dict[str, str], flags: int) -> bool:
    names = {tag}
    if attrs:
        if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
            " ", ""
        ):
            return True
        labels = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        names.update(re.findall("[a-z]+", _LAYOUT_NAME.sub("", labels)))
    is_page_header = "header" in names and not flags & _ARTICLE
    return (
        tag in BOILERPLATE_TAGS
        or is_page_header
        or not BOILERPLATE_NAMES.isdisjoint(names)
    )
