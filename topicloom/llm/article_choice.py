"""Main content extraction: select a page's article blocks after removing the site template."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

# An article with its own heading is only treated as a possible teaser if the remaining text is
# longer by more than this margin.
_MIN_SENTENCE_LENGTH = 80


class BlockFlag:
    """Bit flags describing the markup context of a text block."""

    # Boilerplate: inside a menu, header, footer, sidebar, notice, advert, form or comment.
    FURNITURE = 1
    # Inside a form or layout container that has a title or article, and so may wrap the whole page.
    FRAMED = 2
    # Part of a group of link-only blocks.
    LINKS = 4
    MAIN = 8
    ARTICLE = 16
    # Inside an article that contains a title.
    TITLED = 32
    HEADING = 64
    TITLE = 128


def iter_covered_blocks(spans: Iterable[tuple[int, int]]) -> Iterator[int]:
    """Yield each block index covered by the ``(start, stop)`` spans once, even if spans overlap."""
    max_stop = 0
    for start, stop in sorted(spans):
        yield from range(max(start, max_stop), stop)
        max_stop = max(max_stop, stop)


def select_article_blocks(
    flags: Sequence[int], lengths: Sequence[int], template_blocks: Iterable[int] = ()
) -> list[int]:
    """Return the indices of the article's blocks, given every block's flags and length.

    Template and boilerplate blocks are dropped. An article declared in the markup is selected
    along with the main section and any lead-in from a preceding title. If an article has a title,
    untitled ones are treated as teasers or replies. An article with neither the page's only title
    nor most of its text may itself be a teaser, in which case the remaining content is kept too.
    """

    def with_flags(mask: int, blocks: Iterable[int]) -> list[int]:
        return [block for block in blocks if flags[block] & mask]

    def without_flags(mask: int, blocks: Iterable[int]) -> list[int]:
        return [block for block in blocks if not flags[block] & mask]

    content = without_flags(
        BlockFlag.FURNITURE, sorted(set(range(len(flags))).difference(template_blocks))
    )
    content = (
        without_flags(BlockFlag.FRAMED, content)
        if without_flags(BlockFlag.FRAMED | BlockFlag.LINKS, content)
        else content
    )
    article = with_flags(BlockFlag.TITLED, content) or with_flags(
        BlockFlag.ARTICLE, content
    )
    main = with_flags(BlockFlag.MAIN, without_flags(BlockFlag.ARTICLE, content))
    remaining = without_flags(
        BlockFlag.ARTICLE | BlockFlag.MAIN | BlockFlag.LINKS, content
    )
    declared = sorted(article + main)
    if not declared:
        return remaining
    titles = (
        []
        if with_flags(BlockFlag.TITLE, declared)
        else with_flags(BlockFlag.TITLE, remaining)
    )
    has_sole_title = with_flags(BlockFlag.TITLED, article) and not with_flags(
        BlockFlag.TITLE, remaining
    )
    if not (has_sole_title or with_flags(BlockFlag.MAIN, declared)):
        margin = (
            _MIN_SENTENCE_LENGTH
            if with_flags(BlockFlag.HEADING, article) and not titles
            else 0
        )
        if sum(lengths[block] for block in remaining) > margin + sum(
            lengths[block] for block in article
        ):
            return sorted(article + remaining)
    start = max((title for title in titles if title < declared[0]), default=declared[0])
    return [block for block in remaining if start <= block < declared[0]] + declared
