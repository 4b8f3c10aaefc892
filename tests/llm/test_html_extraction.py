"""Tests for main text extraction from synthetic HTML pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventweir.llm.html_extraction import extract_main_text, winning_paths
from eventweir.llm.html_page import Page
from tests.helpers import create_df, rows_of
from tests.llm.corpus import prose, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
A = prose("a", 30)
B = prose("b", 25)
LONG = prose("long", 300)
BODY = f"<h1>Title</h1><p>{A}</p><p>{B}</p>"
TEXT = f"Title\n{A}\n{B}"
MENU = "<ul>" + '<li><a href="/">Home</a>' * 4 + "</ul>"
BOILERPLATE_HTML = (
    f"<nav>{LONG}</nav><aside><p>{LONG}</p></aside><form><p>{LONG}</p></form>"
    f'<div class="cookieBanner">{LONG}</div><div id="ad-3">{LONG}</div><p hidden>{LONG}</p>'
    f'<section class="comments"><article><p>{LONG}</p></article></section>'
    f'<script>var a = "</p>{LONG}";</script><style>p {{}}</style><!-- {LONG} -->'
    f"<div>{MENU}</div><footer>{LONG}</footer>"
)


def extract_page_text(html: str) -> str:
    return Page(html).main_text([])[0]


@pytest.mark.parametrize(
    "html",
    [
        f"<title>Site</title><header>{LONG}</header>{BOILERPLATE_HTML}<article>{BODY}</article>",
        f"<article>{BODY}{BOILERPLATE_HTML}</article>",
        f'<div class="page has-sidebar"><div class="c7">{BODY}</div>{BOILERPLATE_HTML}</div>',
        f"<table><tr><td>{MENU}<td>{BODY}<td>Small print<tr><td>Copyright</table>",
        f"<article><header><h1>Title</h1></header><section>{A}</section><div>{B}</div></article>",
        f"<main><h1>Title</h1><div><p>{A}</p></div><div class='ad'>Buy</div><div>{B}</div></main>",
        f'<div class="post"><h1>Title</h1><div class="text"><p>{A}<p>{B}</div></div>',
        f'<div class="f3ad09"><![if x]><h1 id="related-work">Title</h1><p>{A}<p>{B}</div>',
        f"<form><div>{MENU}</div><div>{BODY}</div></form>",
        f"<body>{MENU}{BODY}<footer>{LONG}</footer>",
        f"<div><h1>Title</h1><p><b>{A}<br><p>{B}</span></div>",
    ],
    ids=lambda html: html[:30],
)
def test_extracts_article_across_layouts(html):
    assert extract_page_text(html) == TEXT


def test_excludes_long_comment_section_with_opaque_class_names():
    comments = "".join(f'<div class="k4"><p>{prose(n, 25)}</p></div>' for n in range(8))
    html = f'<div class="k1"><div class="k2">{BODY}</div><div class="m3">{comments}</div></div>'
    assert extract_page_text(html) == TEXT


def test_handles_html_entities_whitespace_and_inline_markup():
    html = (
        "<article><p> Fish &amp;amp;\n\t<i>chi</i>ps &lt;b&gt; &#x1F6D2;&eacute; 1 < 2</p><p> </p>"
        '<p><a href="/" title="a>b">A whole line of link</a></p><ul><li>one<li>one</ul></article>'
    )
    assert (
        extract_page_text(html)
        == "Fish &amp; chips <b> 🛒é 1 < 2\nA whole line of link\none\none"
    )


def test_boilerplate_only_page_returns_empty_text():
    assert extract_page_text(BOILERPLATE_HTML) == ""


def test_parses_deeply_nested_and_long_pages_without_truncation():
    assert extract_page_text("<div>" * 20_000 + A) == A
    assert extract_page_text(f"<p>&#{'9' * 20_000};") == "\ufffd"
    assert extract_page_text(f"<article>{f'<p><b>{A}' * 20_000}") == "\n".join(
        [A] * 20_000
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from('< > / <! [ -- <? & # ; " = a p td div svg script x'.split())
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(extract_page_text("".join(fragments)), str)


def render_page_template(article: str, sidebar: str, class_suffix: int = 0) -> str:
    return f'<div class="k-{class_suffix} one"><p>{article}</p></div><div class="two"><p>{sidebar}</p></div>'


def test_host_consensus_path_overrides_page_level_choice(spark):
    outlier_html = render_page_template("Brief.", LONG, 99)
    rows = [
        (n, f"https://Site.example/{n}", render_page_template(prose(n, 80), "Box", n))
        for n in range(5)
    ]
    rows += [
        (5, "http://site.example:80/", outlier_html),
        (6, "https://other.example", outlier_html),
    ]
    rows += [(7, "https://site.example/other-template", f"<article>{BODY}</article>")]
    pages = create_df(spark, rows, PAGE_SCHEMA).repartition(3)
    votes = winning_paths(pages).selectExpr("host", "inline(winners)")
    assert rows_of(votes, "host", "spelled", "n_votes") == [
        ("site.example", "div.k-.one", 5)
    ]
    assert rows_of(
        extract_main_text(pages).select("page.page_id", "text", "consensus_path")
    ) == [
        *((n, prose(n, 80), "div.k-.one") for n in range(5)),
        (5, "Brief.", "div.k-.one"),
        (6, LONG, None),
        (7, TEXT, None),
    ]


def test_uses_separate_path_for_each_host_template(spark):
    common_html = f"<div>{BODY}</div>"
    rare_html = f'<div>Buy now</div><div class="k">{BODY}</div>'
    rows = [
        (n, "https://site.example", common_html if n % 3 else rare_html)
        for n in range(30)
    ]
    assert (
        rows_of(extract_main_text(create_df(spark, rows, PAGE_SCHEMA)), "text")
        == [(TEXT,)] * 30
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, None, None),
        (1, "::", ""),
        *[(2, None, BODY)] * 2,
        (3, "a.example", "x"),
    ]
    pages = with_conflicting_columns(
        create_df(spark, rows, PAGE_SCHEMA), "text", "host", "page", "winners"
    )
    result_df = extract_main_text(pages).select("page.page_id", "text")
    assert rows_of(result_df) == [(None, ""), (1, ""), (2, TEXT), (2, TEXT), (3, "x")]
    assert extract_main_text(pages.limit(0)).isEmpty()
