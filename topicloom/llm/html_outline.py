"""Parse an HTML page into text blocks and hash each element subtree that contains text."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby

import xxhash

from topicloom.llm.article_choice import BlockFlag, iter_covered_blocks

# HTML tag categories. Any other element is inline and adds no whitespace around its text.
_LAYOUT_TAGS = set(
    "aside center details dialog div fieldset footer form header menu nav search section".split()
)
_PROSE_TAGS = set(
    "address article blockquote body caption dd dl dt figcaption figure hgroup hr legend li main"
    " ol p pre summary table tbody td tfoot th thead tr ul".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _LAYOUT_TAGS | _PROSE_TAGS | _HEADING_TAGS
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and ARIA roles of menus, headers, footers, sidebars, notices and forms.
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav search".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar navigation"
    " search".split()
)
# Class and id keywords that indicate boilerplate, including ads and reader comments.
_AD_AND_COMMENT_WORDS = set(
    "ad ads advert advertisement adverts comment comments promo replies sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _AD_AND_COMMENT_WORDS | set(
    "alert banner breadcrumb breadcrumbs consent cookie cookies dialog footer header masthead menu"
    " menubar modal nav navbar navigation newsletter notice pagination popup search sidebar"
    " subscribe".split()
)
# Position and shape words that are ignored when matching. A name with any other extra word, such
# as "binary-search" or "comments-allowed", is not treated as boilerplate.
_NEUTRAL_WORDS = set(
    "area bar block body bottom box column container form global inner item left link links list"
    " main mobile outer page panel primary reader right secondary section side site slot text top"
    " unit user widget wrap wrapper".split()
)
# Boilerplate keywords that can also describe a whole-page layout, as in "sidebar-right".
_NAVIGATION_WORDS = set("menu nav navbar navigation sidebar".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z0-9]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Elements that can legitimately repeat across a site's articles, such as an "Ingredients" heading.
_PART_TAGS = _HEADING_TAGS | set(
    "caption dd dt figcaption legend li summary td th thead tr".split()
)
_WORD_CHAR_PATTERN = re.compile(r"\w")

# Matches a comment, declaration or tag. Unterminated markup consumes the rest of the page, so no
# text is scanned twice; the standard library's parser takes quadratic time on such pages.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    | <[!?/][^>]*+>?""",
    re.S | re.X,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)
# End patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?=</{tag}[\s/>])|\Z", re.I)
    for tag in "iframe noembed noframes script style textarea title".split()
}
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")


@dataclass
class Outline:
    """A page's visible text ``blocks`` in order, with a ``BlockFlag`` mask for each in ``marks``.

    Each subtree has a ``hash`` of its tags and text and spans blocks ``first`` to ``last``.
    ``layout`` flags plain containers that neither overlap the article nor hold most of the text.
    An article's individual headings, list items and table cells are not listed as subtrees.
    """

    blocks: list[str]
    marks: list[int]
    subtrees: list[dict]


def outline_of(html: str) -> Outline:
    builder, pos = _OutlineBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        attributes = markup["attributes"]
        if markup["end"]:
            builder.end_tag(tag)
        elif tag and not (tag in _INVISIBLE_TAGS and attributes.endswith("/")):
            attr_matches = reversed(_ATTRIBUTE_PATTERN.findall(attributes))
            builder.start_tag(
                tag, {name.lower(): "".join(value) for name, *value in attr_matches}
            )
            if tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
    builder.add_text(html[pos:])
    return builder.finish()


@dataclass(slots=True)
class _Element:
    tag: str
    first: int
    depth: int = 0
    unseen: bool = False
    furniture: bool = False
    may_frame: bool = False
    declares: int = 0
    in_article: bool = False
    in_main: bool = False
    in_code: bool = False
    holds_title: bool = False
    holds_article: bool = False
    holds_content: bool = False
    digest: xxhash.xxh3_64 = field(default_factory=xxhash.xxh3_64)


class _OutlineBuilder:
    """Builds an outline by tracking open elements and closing those with missing end tags.

    Each tag has its own stack of open elements, and an element flags its blocks as a single range.
    This keeps the running time linear in the page length, regardless of nesting depth.
    """

    def __init__(self):
        self._open = [_Element("", 0)]
        self._open_blocks = self._open[:]
        self._open_by_tag: dict[str, list[_Element]] = defaultdict(list)
        self._text: list[str] = []
        self._links, self._has_plain_words = 0, False
        self._blocks: list[str] = []
        self._sizes = [0]
        self._bare_links: list[int] = []
        self._marked: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._closed: list[tuple[_Element, int]] = []

    def finish(self) -> Outline:
        while len(self._open) > 1:
            self._pop()
        self._end_block()
        flags = []
        # A run of link-only blocks with at least two links is probably a menu.
        for _, run in groupby(self._bare_links, bool):
            link_counts = list(run)
            flags += [BlockFlag.LINKS * (sum(link_counts) > 1)] * len(link_counts)
        for flag, spans in self._marked.items():
            for block in iter_covered_blocks(spans):
                flags[block] |= flag
        return Outline(self._blocks, flags, self._subtrees())

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS and not self._in_unseen_inline():
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end_tag(open_tag)
            self._end_block()
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS:
            return
        element = _classify_element(tag, attributes, self._open[-1], len(self._blocks))
        self._open.append(element)
        self._open_by_tag[tag].append(element)
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def end_tag(self, tag: str) -> None:
        stack = self._open_by_tag[tag]
        if not stack:
            if tag == "p" and not self._open[-1].unseen:
                self._end_block()
        elif (
            tag in _BLOCK_TAGS
            or tag in _INVISIBLE_TAGS
            or stack[-1].depth > self._open_blocks[-1].depth
        ):
            while self._pop().tag != tag:
                pass

    def add_text(self, source: str) -> None:
        if source and not self._open[-1].unseen:
            text = (
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", source))
                if "&" in source
                else source
            )
            self._text.append(text)
            if _WORD_CHAR_PATTERN.search(text):
                self._links += bool(self._open_by_tag["a"])
                self._has_plain_words |= not self._open_by_tag["a"]

    def _subtrees(self) -> list[dict]:
        def has_most_text(element: _Element, stop: int) -> bool:
            return (
                2 * (self._sizes[stop] - self._sizes[element.first]) >= self._sizes[-1]
            )

        # If no article is declared, assume it is the innermost container with most of the text.
        containers = (
            closed for closed in self._closed if closed[0].tag in _LAYOUT_TAGS
        )
        content_range = next(
            (
                range(elem.first, stop)
                for elem, stop in containers
                if has_most_text(elem, stop)
            ),
            (),
        )
        return [
            {
                "hash": element.digest.intdigest() >> 1,
                "first": element.first,
                "last": stop - 1,
                "layout": element.tag in _LAYOUT_TAGS
                and not (
                    element.in_article
                    or element.holds_content
                    or has_most_text(element, stop)
                ),
            }
            for element, stop in self._closed
            if not (
                element.tag in _PART_TAGS
                and (element.in_main or element.first in content_range)
            )
        ]

    def _in_unseen_inline(self) -> bool:
        return self._open[-1].unseen and not self._open_blocks[-1].unseen

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            parent = self._open_blocks[-1]
            is_prose = (
                self._has_plain_words or parent.tag in ("h1", "p") and self._links == 1
            )
            self._bare_links.append(0 if is_prose else self._links)
            self._blocks.append(text)
            self._sizes.append(self._sizes[-1] + len(text))
            parent.digest.update(text.encode())
        self._text, self._links, self._has_plain_words = [], 0, False

    def _pop(self) -> _Element:
        if self._open[-1].tag in _BLOCK_TAGS:
            self._close_block(self._open[-1])
        return self._open_by_tag[self._open.pop().tag].pop()

    def _close_block(self, element: _Element) -> None:
        if not element.unseen:
            self._end_block()
        self._open_blocks.pop()
        parent = self._open_blocks[-1]
        stop = len(self._blocks)
        if element.first == stop:
            return
        element.holds_title |= element.tag == "h1"
        element.holds_article |= element.declares == BlockFlag.ARTICLE
        is_titled_article = (
            element.declares == BlockFlag.ARTICLE and element.holds_title
        )
        element.holds_content |= is_titled_article or element.declares == BlockFlag.MAIN
        parent.holds_title |= element.holds_title
        parent.holds_article |= element.holds_article
        parent.holds_content |= element.holds_content
        flags = [element.declares, BlockFlag.TITLED * is_titled_article]
        if element.furniture and not element.holds_content:
            wraps_content = element.may_frame and (
                element.holds_title or element.holds_article
            )
            flags.append(BlockFlag.FRAMED if wraps_content else BlockFlag.FURNITURE)
        if element.tag in _HEADING_TAGS:
            flags.append(BlockFlag.HEADING | BlockFlag.TITLE * (element.tag == "h1"))
        for flag in filter(None, flags):
            self._marked[flag].append((element.first, stop))
        element.digest.update(f"</{element.tag}>".encode())
        parent.digest.update(element.digest.digest())
        self._closed.append((element, stop))


def _classify_element(
    tag: str, attributes: dict[str, str], parent: _Element, first_block: int
) -> _Element:
    """Create an element and classify it by its tag, attributes and parent."""
    element = _Element(
        tag, first_block, parent.depth + 1, parent.unseen or tag in _INVISIBLE_TAGS
    )
    role, kinds = attributes.get("role"), set()
    element.in_code = parent.in_code or tag in ("code", "pre")
    if attributes.keys() - {"href"}:
        # Ignore classes inside code, where they are used for syntax highlighting.
        kinds = (
            set()
            if parent.in_code
            else _match_boilerplate_kinds(tag, attributes, parent)
        )
        element.unseen |= (
            "hidden" in attributes or attributes.get("aria-hidden") == "true"
        )
        element.unseen |= bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
    # An explicit articleBody is as strong a signal as a title.
    element.holds_title = attributes.get("itemprop") == "articleBody"
    if "article" in (tag, role) or element.holds_title:
        element.declares = BlockFlag.ARTICLE
    elif "main" in (tag, role):
        element.declares = BlockFlag.MAIN
    element.in_article = parent.in_article or element.declares == BlockFlag.ARTICLE
    element.in_main = parent.in_main or bool(element.declares)
    if tag not in ("html", "body"):
        is_page_header = (tag == "header" or "header" in kinds) and not element.in_main
        is_nested_article = tag == "article" and parent.in_article
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or bool(kinds - {"header"})
        )
        element.furniture = is_page_header or is_nested_article or is_boilerplate
        is_generic_container = tag in ("div", "form", "section") and not (
            role or is_page_header
        )
        element.may_frame = is_generic_container and kinds <= _NAVIGATION_WORDS
    element.unseen |= element.furniture and tag not in _BLOCK_TAGS
    return element


def _match_boilerplate_kinds(
    tag: str, attributes: dict[str, str], parent: _Element
) -> set[str]:
    """Return the boilerplate kinds matched by an entire class name or the id of an element."""

    def match_kinds(name: str) -> set[str]:
        words = {
            word.lower().rstrip("0123456789")
            for word in _NAME_WORD_PATTERN.findall(name)
        }
        keywords = words - _NEUTRAL_WORDS - {""}
        return keywords if keywords <= _BOILERPLATE_WORDS else set()

    # Heading and section ids in an article are slugs of their titles, such as "Navigation".
    id_kinds = set() if tag in _HEADING_TAGS else match_kinds(attributes.get("id", ""))
    class_kinds = map(match_kinds, attributes.get("class", "").split())
    return (id_kinds & _AD_AND_COMMENT_WORDS if parent.in_article else id_kinds).union(
        *class_kinds
    )
