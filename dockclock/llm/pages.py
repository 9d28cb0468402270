"""Extract the main text of web pages using per-host voting on content paths.

Scoring a page in isolation can fail when a long teaser or thread outweighs a short article.
However, a host generates its pages from a few templates. Each page therefore votes for the
tag-and-class path of its top-scoring container, votes are aggregated per host, and each page is
parsed again to extract the text at the winning paths. The aggregation shuffles only the votes,
which are partially aggregated within each task first.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockclock.llm.arrays import iter_text_slices, text_slices, to_utf8_bytes
from dockclock.llm.frames import (
    add_derived_columns,
    salted_lookup_join,
    struct_field_outputs,
    temp_column_name,
)
from dockclock.llm.page_outline import Outline
from dockclock.operators.skew import equi_join
from dockclock.sources.scratch import stage

HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def extract_main_text(
    pages: DataFrame,
    min_share: float = 0.2,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add each page's article as ``text``, and the ``content_path`` it was extracted from.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and hidden
    elements are removed. Character references are decoded, whitespace within a block is collapsed,
    and blocks are separated by a blank line. Among paths with at least ``min_share`` of the host's
    votes, the most-voted one that yields text is used. If the page matches none of these paths, or
    its URL is null or has no host, extraction falls back to the page's top-scoring container.

    Null or empty HTML and pages without an article produce an empty string. Malformed markup is
    parsed on a best-effort basis. Duplicate rows each vote and are preserved in the output. Empty
    input returns an empty DataFrame.
    """

    @F.arrow_udf("text string, content_path string")
    def extract_text(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        result_type = pa.struct({"text": pa.string(), "content_path": pa.string()})
        for html, host_paths in batches:
            for chunk in text_slices(html):
                yield pa.array(
                    map(
                        _extract_content,
                        _parse_outlines(html[chunk]),
                        host_paths[chunk].to_pylist(),
                    ),
                    result_type,
                )

    paths_col = temp_column_name()
    pages_with_paths = salted_lookup_join(
        pages,
        select_content_paths(pages, min_share, url_col, html_col),
        {"host": _extract_host(url_col)},
        id_col,
        lambda host: {paths_col: host["paths"]},
    )
    outputs = struct_field_outputs(["text", "content_path"])
    return add_derived_columns(
        pages_with_paths, extract_text(html_col, paths_col), outputs
    ).drop(paths_col)


def select_content_paths(
    pages: DataFrame,
    min_share: float = 0.2,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return up to ``1 / min_share`` ``paths`` per ``host``, by descending votes, then length."""
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")

    @F.arrow_udf("string")
    def find_best_path(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html in iter_text_slices(batches):
            yield pa.array(
                (outline.best_path() for outline in _parse_outlines(html)), pa.string()
            )

    pages_with_host = pages.select(
        _extract_host(url_col).alias("host"), F.col(html_col).alias("html")
    ).dropna()
    page_paths = pages_with_host.select("host", find_best_path("html").alias("path"))
    votes = stage(
        page_paths.groupBy("host", "path").agg(F.count("*").alias("votes"))
    ).dropna()
    host_totals = votes.groupBy("host").agg(F.sum("votes").alias("all_votes"))
    return (
        equi_join(votes, host_totals, ["host"])
        .filter(F.col("votes") / F.col("all_votes") >= min_share)
        .groupBy("host")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(-votes, -length(path), path))).path AS paths"
            )
        )
    )


def _extract_host(url_col: str) -> Column:
    return F.nullif(F.lower(F.regexp_extract(url_col, HOST_PATTERN, 1)), F.lit(""))


def _parse_outlines(html: pa.Array) -> Iterator[Outline]:
    return (Outline(page.decode(errors="replace")) for page in to_utf8_bytes(html))


def _extract_content(
    outline: Outline, winners: list[str] | None
) -> tuple[str, str | None]:
    matches_template = False
    for path in winners or []:
        if text := outline.text_at(path):
            return text, path
        matches_template |= text is not None
    fallback_path = None if matches_template else outline.best_path()
    return (outline.text_at(fallback_path) if fallback_path else ""), fallback_path
