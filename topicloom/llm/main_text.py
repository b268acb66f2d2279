"""Main text extraction for web pages, by removing boilerplate repeated across a site."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    collect_list,
    countDistinct,
    explode,
    greatest,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    size,
    transform,
    when,
)

from topicloom.llm.article_choice import select_article_blocks, iter_covered_blocks
from topicloom.llm.html_outline import Outline, outline_of
from topicloom.llm.texts import Texts
from topicloom.operators.joins import lookup_join
from topicloom.runtime.batches import Columns, derive_columns, derive_columns_lazily
from topicloom.runtime.storage import materialize, materialize_columns

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
_SUBTREE_TYPE = pa.struct(
    {"hash": pa.int64(), "first": pa.int32(), "last": pa.int32(), "layout": pa.bool_()}
)


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum count and fraction of a host's pages a subtree must appear on to be boilerplate."""

    pages: int
    share: float

    def is_met(self) -> Column:
        return F.col("n_pages") >= greatest(
            lit(self.pages), self.share * F.col("host_pages")
        )


def extract_main_text(
    pages: DataFrame,
    layout_threshold: RecurrenceThreshold = RecurrenceThreshold(pages=3, share=0.01),
    prose_threshold: RecurrenceThreshold = RecurrenceThreshold(pages=6, share=0.75),
) -> DataFrame:
    """Extract ``(page_id, url, text, n_blocks, n_template_blocks)`` from ``(page_id, url, html)``.

    Every element subtree is hashed and counted per host, and recurring subtrees are removed. Layout
    containers use ``layout_threshold``. Paragraphs, parts of the declared article and subtrees
    covering most of a page use ``prose_threshold``, since articles also quote one another.
    Duplicate articles count as one page. An article's individual headings, list items and table
    cells are removed only as part of an enclosing subtree.

    Counting cannot detect boilerplate that varies between pages, such as adverts and comments, or
    the template of a host with few pages. Elements are therefore also removed if their tag, role or
    exact class name marks them as a menu, header, footer, sidebar, notice, advert, form or comment;
    see :func:`select_article_blocks`. The remaining blocks are joined by single spaces, with
    character references decoded.

    Each input row produces one output row regardless of its id, so empty input produces empty
    output. Pages are parsed in full, with no length or depth limit. Null or empty HTML yields empty
    text, a page whose URL has no host has no template, and other columns are ignored.
    """
    outlines = materialize_columns(_parse_outlines(pages))
    templates = materialize(_templates(outlines, layout_threshold, prose_threshold))
    matched_hashes = {
        kind: array_intersect("subtrees.hash", kind) for kind in ("layout", "prose")
    }
    joined = (
        lookup_join(outlines, templates, "host", "left", spread_by=["row"])
        .withColumns(matched_hashes)
        .withColumn("sizes", transform("blocks", lambda block: length(block)))
    )
    input_cols = ["marks", "sizes", "subtrees", "layout", "prose"]
    articles = derive_columns_lazily(
        joined, input_cols, _extract_articles, "kept array<int>, n_deleted int", 1 << 16
    )
    return articles.select(
        "page_id",
        "url",
        array_join(transform("kept", lambda index: F.col("blocks")[index]), " ").alias(
            "text"
        ),
        size("blocks").alias("n_blocks"),
        F.col("n_deleted").alias("n_template_blocks"),
    )


def _extract_articles(pages: pa.RecordBatch) -> Columns:
    """Remove each page's boilerplate subtrees and select the article blocks from the rest."""
    article_indices, n_deleted = [], []
    for marks, sizes, subtrees, *template_hashes in zip(
        *(col.to_pylist() for col in pages.columns)
    ):
        layout_hashes, prose_hashes = (set(hashes or ()) for hashes in template_hashes)
        spans = (
            (subtree["first"], subtree["last"] + 1)
            for subtree in subtrees
            if subtree["hash"] in prose_hashes
            or subtree["layout"]
            and subtree["hash"] in layout_hashes
        )
        template_indices = list(iter_covered_blocks(spans))
        article_indices.append(select_article_blocks(marks, sizes, template_indices))
        n_deleted.append(len(template_indices))
    return {
        "kept": pa.array(article_indices, pa.list_(pa.int32())),
        "n_deleted": pa.array(n_deleted),
    }


def _parse_outlines(pages: DataFrame) -> DataFrame:
    """Parse each page once into its host, blocks, marks, subtrees and ``article`` hash."""

    def parse_batch(batch: pa.RecordBatch) -> Columns:
        sources = (
            html.decode("utf-8-sig", "replace") for html in Texts.of(batch["html"])
        )
        outlines = list(map(outline_of, sources))
        return {
            "blocks": pa.array(
                [page.blocks for page in outlines], pa.list_(pa.string())
            ),
            "marks": pa.array([page.marks for page in outlines], pa.list_(pa.int32())),
            "article": pa.array(map(_article_hash, outlines), pa.int64()),
            "subtrees": pa.array(
                [page.subtrees for page in outlines], pa.list_(_SUBTREE_TYPE)
            ),
        }

    parsed = derive_columns(
        pages.select("page_id", "url", "html"),
        parse_batch,
        "blocks array<string>, marks array<int>, article bigint,"
        " subtrees array<struct<hash: bigint, first: int, last: int, layout: boolean>>",
        dropped=["html"],
        sized_by="html",
        budget=1 << 20,
    )
    return parsed.withColumns(
        {
            "host": nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit("")),
            "row": monotonically_increasing_id(),
        }
    )


def _article_hash(page: Outline) -> int:
    """Hash the article text selected from markup alone, for use as a deduplication key."""
    indices = select_article_blocks(page.marks, list(map(len, page.blocks)))
    return (
        xxhash.xxh3_64_intdigest("\n".join(page.blocks[i] for i in indices).encode())
        >> 1
    )


def _templates(
    outlines: DataFrame,
    layout_threshold: RecurrenceThreshold,
    prose_threshold: RecurrenceThreshold,
) -> DataFrame:
    """Collect the subtree hashes that meet the layout and prose thresholds for each host.

    The fractional thresholds cap each list at about 100 pages' worth of subtrees, for any host size.
    """
    with_host = outlines.filter("host IS NOT NULL")
    host_sizes = materialize(
        with_host.groupBy("host").agg(countDistinct("article").alias("host_pages"))
    )
    subtree_counts = (
        with_host.select("host", "article", explode("subtrees.hash").alias("hash"))
        .groupBy("host", "hash")
        .agg(countDistinct("article").alias("n_pages"))
        .filter(F.col("n_pages") >= min(layout_threshold.pages, prose_threshold.pages))
    )
    return (
        lookup_join(subtree_counts, host_sizes, "host", spread_by=["hash"])
        .filter(layout_threshold.is_met() | prose_threshold.is_met())
        .groupBy("host")
        .agg(
            collect_list(when(layout_threshold.is_met(), F.col("hash"))).alias(
                "layout"
            ),
            collect_list(when(prose_threshold.is_met(), F.col("hash"))).alias("prose"),
        )
    )
