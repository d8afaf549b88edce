"""Main-text extraction from web pages, using per-host voting on DOM paths.

On a single page, a long teaser list or comment thread can outscore a short article. However, a host
renders its pages from a few templates, so the content path of most pages also applies to outliers.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.markup import Page, parse_page
from tillstar.llm.texts import ColumnBatch, map_text_batches
from tillstar.llm.workspace import workspace
from tillstar.operators.joins import join_unique
from tillstar.sources.scratch import stage

# Text gets full weight in its own container, decayed by this factor at each ancestor level.
ANCESTOR_SCORE_DECAY = 0.7
# Score multipliers for semantic content tags.
TAG_WEIGHTS = {"article": 3.0, "main": 1.5}


def extract_main_text(
    pages: DataFrame, min_share: float = 0.2, min_votes: int = 2
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and the ``path`` of that text.

    Uses the host's top-ranked path from ``select_content_paths`` that exists on the page, falling
    back to the page's own highest-scoring path. Text blocks are joined with newlines. Null or empty
    ``html`` yields empty text, and pages without a host always use the fallback. Duplicate rows
    each vote and are each returned. Null ids are preserved, other columns are ignored, and empty
    input returns no rows.
    """
    content_paths_df = select_content_paths(pages, min_share, min_votes)
    html = F.col("html").alias("text")
    host_pages_df = pages.select(
        "page_id", "url", extract_host("url").alias("host"), html
    )
    return map_text_batches(
        join_unique(host_pages_df, content_paths_df, ["host"]),
        _extract_batch,
        "page_id long, url string, text string, path string",
    )


def select_content_paths(
    pages: DataFrame, min_share: float = 0.2, min_votes: int = 2
) -> DataFrame:
    """Return the ``paths`` that meet the vote thresholds per ``host``, ranked by votes, then name.

    Each page votes for its highest-scoring path. A path identifies nested containers by tag and
    class, e.g. ``main>div.post``. A host has at most 1 / ``min_share`` selected paths.
    """
    host_pages_df = pages.select(
        extract_host("url").alias("host"), F.col("html").alias("text")
    ).dropna()
    page_votes_df = map_text_batches(
        host_pages_df, _vote_for_paths, "host string, path string"
    ).dropna()
    with workspace(pages.sparkSession) as keep:
        votes_df = stage(
            page_votes_df.groupBy("host", "path").agg(F.count("*").alias("votes"))
        )
        host_totals_df = votes_df.groupBy("host").agg(F.sum("votes").alias("turnout"))
        vote_threshold = F.greatest(F.lit(min_votes), min_share * F.col("turnout"))
        with_totals_df = join_unique(
            votes_df, host_totals_df, ["host"], sized_like=votes_df
        )
        selected_df = with_totals_df.filter(F.col("votes") >= vote_threshold)
        ranked_paths = F.sort_array(F.collect_list(F.struct(-F.col("votes"), "path")))
        return keep(
            selected_df.groupBy("host").agg(ranked_paths["path"].alias("paths"))
        )


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without the ``www.`` prefix, or null if it has no host."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)"
    return F.nullif(F.regexp_extract(F.lower(url), pattern, 1), F.lit(""))


def _find_best_path(page: Page) -> str | None:
    """Return the highest-scoring path, or None if the page has no text blocks.

    Paths are scored by non-link text length, decayed by nesting distance. Ties go to the first.
    """
    scores: Counter[str] = Counter()
    for container in {
        id(block.container): block.container for block in page.blocks
    }.values():
        score = container.characters - container.linked_characters
        for depth in range(len(container.path), -1, -1):
            tag = container.path[depth - 1].partition(".")[0] if depth else "body"
            scores[">".join(container.path[:depth])] += score * TAG_WEIGHTS.get(tag, 1)
            score *= ANCESTOR_SCORE_DECAY
    return max(scores, key=scores.get, default=None)


def _split_path(path: str | None) -> tuple[str, ...]:
    return tuple(path.split(">")) if path else ()


def _get_text_at_path(page: Page, segments: tuple[str, ...]) -> str:
    """Return the text blocks under a path, joined with newlines.

    Many templates place the headline before the content container, in which case it is prepended.
    """
    headline_blocks, content_blocks = [], []
    for block in page.blocks:
        if block.container.path[: len(segments)] == segments:
            content_blocks.append(block)
        elif block.is_headline and not content_blocks:
            headline_blocks = [block]
    if content_blocks and not any(block.is_headline for block in content_blocks):
        content_blocks = headline_blocks + content_blocks
    return "\n".join(block.text for block in content_blocks)


def _vote_for_paths(pages: pa.RecordBatch) -> ColumnBatch:
    return {
        "path": [
            _find_best_path(parse_page(html)) for html in pages["text"].to_pylist()
        ]
    }


def _extract_batch(pages: pa.RecordBatch) -> ColumnBatch:
    texts, paths = [], []
    for html, host_paths in zip(pages["text"].to_pylist(), pages["paths"].to_pylist()):
        page = parse_page(html or "")
        matched_path = next(
            (path for path in host_paths or () if _split_path(path) in page.paths), None
        )
        paths.append(matched_path or _find_best_path(page))
        texts.append(_get_text_at_path(page, _split_path(paths[-1])))
    return {"text": texts, "path": paths}
