"""Tests for extracting the main text from HTML pages."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dockclock.llm import queries
from dockclock.llm.page_outline import Outline
from dockclock.llm.pages import extract_main_text, select_content_paths
from tests.llm.support import assert_passed_through, with_clashing_columns
from tests.support import row_counts, create_dataframe, run_duckdb_sql

PAGE_SCHEMA = "page_id long, url string, html string"
FILLER_TEXT = "Words that are not part of the article at all. " * 20
ARTICLE_HTML = "<h1>Title</h1><p>First <a href=x>linked</a> paragraph.<p>Second<br>one &amp; <b>l</b>ast."
ARTICLE_TEXT = "Title\n\nFirst linked paragraph.\n\nSecond one & last."
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/c>Contact</a></ul>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU_HTML}</header><main><article>{ARTICLE_HTML}</article>"
    f"<aside>{FILLER_TEXT}</aside><section id=comments><article>{FILLER_TEXT}</article></section></main>"
    f"<footer>{FILLER_TEXT}</footer>",
    "classes": f"<div class='page has-sidebar'><div class=cookieNotice>{FILLER_TEXT}</div>"
    f"<div class='post post-17 tag-ads'>{ARTICLE_HTML}<div class='ad-slot'>Buy</div></div>"
    f"<div id=sidebar>{FILLER_TEXT}</div><div class=comment-list><p>{FILLER_TEXT}</div></div>",
    "nameless": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div>Small print</div></div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>Small print</table>",
    "wrapped in a form": f"<form><nav>{MENU_HTML}</nav><div>{ARTICLE_HTML}</div></form>",
    "headline apart": "<div class=x><h1>Title</h1><div class=y><p>First <i>linked</i> paragraph."
    "<p>Second one &#38; last.</div></div><div>Small print</div>",
    "header in the article": "<article><header><h1>Title</h1></header><section>First linked "
    f"paragraph.</section>{MENU_HTML}<section>Second one &amp; last.</section><footer>Tags</footer>"
    "<form><label>Your mail</label><input></form></article>",
    "unseen": f"<title>Tab</title><style>p{{}}</style><article>{ARTICLE_HTML}<script>a='</article>'</script>"
    "<!-- <p>note --><p hidden>x</p><span style='display: none'>y</span><noscript>z</noscript>",
    "bare": ARTICLE_HTML,
}


def extract_single_page(page):
    outline = Outline(page)
    return outline.text_at(outline.best_path()) if outline.best_path() else ""


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    expected = Counter()
    for page_id, url, page in row_counts(run_duckdb_sql(data_dir, "FROM pages")):
        article = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(re.sub("<.*?>", "", part)) for part in article.split("<p>")
        )
        text = "\n\n".join(" ".join(block.split()) for block in blocks if block.strip())
        expected[page_id, url, text, len(text)] += 1
    assert row_counts(queries.html_extraction(spark, data_dir)) == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text_from_single_page(layout):
    assert extract_single_page(LAYOUTS[layout]) == ARTICLE_TEXT


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <td> <a> </a> <svg> <![ <!-- &# < a".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert isinstance(extract_single_page("".join(fragments)), str)


def test_host_content_path_takes_precedence_when_teaser_is_longer_than_article(
    strained_spark,
):
    def make_page(number, article, teaser):
        return (
            f"<div class='a n{number}'><p>{article}</div><div class=b><p>{teaser}</div>"
        )

    long_teaser_page = make_page(99, "Brief.", FILLER_TEXT)
    rows = [
        (n, f"https://News.example:80/{n}", make_page(n, FILLER_TEXT, "Teaser"))
        for n in range(10, 30)
    ]
    rows += [
        (n, "//news.example", "<section><p>Gallery</section>") for n in range(30, 40)
    ]
    rows += [
        (1, "http://news.example/1", long_teaser_page),
        (2, "http://other.example", long_teaser_page),
    ]
    rows += [
        (3, "news.example/3", make_page(3, "", FILLER_TEXT)),
        (4, "news.example?4", LAYOUTS["table"]),
    ]
    pages_df = create_dataframe(strained_spark, PAGE_SCHEMA, rows)
    assert dict(select_content_paths(pages_df).collect())["news.example"] == [
        "body div.a.n*",
        "body section",
    ]
    text_by_id = dict(extract_main_text(pages_df).select("page_id", "text").collect())
    assert [text_by_id[n] for n in (1, 2, 3, 4, 30)] == [
        "Brief.",
        FILLER_TEXT.strip(),
        "",
        ARTICLE_TEXT,
        "Gallery",
    ]


def test_handles_edge_case_rows_and_column_collisions(spark):
    long_page = "<article>" + "<p><b>Again" * 30_000 + "<div>" * 5_000 + "End"
    rows = [
        (1, "http://a", None),
        (2, "http://a", ""),
        (3, "http://b", f"<nav>{FILLER_TEXT}</nav>"),
    ]
    rows += [
        (None, None, ARTICLE_HTML),
        (None, None, ARTICLE_HTML),
        (4, "::: %", ARTICLE_HTML),
        (5, "http://c", long_page),
    ]
    result_df = extract_main_text(
        with_clashing_columns(create_dataframe(spark, PAGE_SCHEMA, rows))
    )
    assert row_counts(result_df, "text") == {
        ("",): 3,
        (ARTICLE_TEXT,): 3,
        ("Again\n\n" * 30_000 + "End",): 1,
    }
    assert_passed_through(result_df)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_dataframe(spark, PAGE_SCHEMA, [])).collect() == []
