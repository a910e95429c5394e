import html
import re

import pytest

from pactmill.llm import queries
from pactmill.llm.html_extraction import (
    extract_main_text,
    page_text,
    select_consensus_paths,
)
from tests.llm.support import prose, read_stored_rows, table, sort_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_blog_page(page_id: int, article: str, comments: str) -> str:
    return (
        f'<body class="has-sidebar"><div class="wrap"><div class="story s{page_id}"><p>{article}</div>'
        f'</div><div class="wrap2"><div class="talk"><p>{comments}</div></div>'
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        ("", ""),
        ("bare  text\n", "bare text"),
        ("<p>un<b>bro</b>ken<br>line<p>next", "unbroken line next"),
        ("<p>1 < 2 &amp;&lt;p&gt; &copy &#x1F600; &am", "1 < 2 &<p> © 😀 &am"),
        (
            '<title>t</title><script>"</p>no"</script><STYLE>p{}</STYLE><!-- <p>no --><p>yes',
            "yes",
        ),
        ('<p title="a > b">kept<p>cut off <a href="x', "kept cut off"),
        ("<p>kept<!-- never closed <p>lost", "kept"),
        ("<nav>menu</nav><div class='top-ad'>buy</div><footer>legal</footer>", ""),
        (
            "<article><h1>T</h1><div><p>body</div><aside>x</aside><p hidden>x</article>",
            "T body",
        ),
        (
            "<article><p>a<div id=comments><article>long reply</article></div><p>b",
            "a b",
        ),
        ("<form><input>search<main><p>inside</main></form>", "inside"),
        (
            "<div><p>see <a>this</a><ul><li><a>one<li><a>two<li><a>three</ul></div>",
            "see this",
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul>",
            "a b c d e",
        ),
        ("</div></p>stray</b> ends", "stray ends"),
        pytest.param(
            "<p>&#" + "9" * 5_000 + ";", "\N{REPLACEMENT CHARACTER}", id="huge number"
        ),
        pytest.param("<div><span>" * 30_000 + "deep", "deep", id="deep nesting"),
    ],
)
def test_extracts_text_from_single_page(markup, text):
    assert page_text(markup.encode()) == text


def test_extracts_articles_from_stored_pages(spark, data_dir):
    def extract_article(markup: str) -> str:
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_stored_rows(data_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(markup), len(extract_article(markup)))
        for page_id, url, markup in pages
    ]
    result_df = queries.main_text(spark, data_dir).select(
        "page_id", "url", "text", "n_chars"
    )
    assert sort_rows(result_df) == sort_rows(expected)


@pytest.mark.parametrize("limits", ["spark", "tiny_limits"])
def test_host_consensus_selects_article_over_longer_comments(spark, request, limits):
    request.getfixturevalue(limits)
    typical_rows = [
        (n, f"http://Blog.test/{n}", make_blog_page(n, prose(n, 80), "Nice."))
        for n in range(6)
    ]
    outlier = make_blog_page(77, "A short story.", prose("replies", 200))
    rows = [
        *typical_rows,
        (77, "https://blog.test/", outlier),
        (78, "http://other.test/", outlier),
    ]

    result_df = (
        extract_main_text(table(spark, rows, PAGES_SCHEMA))
        .where("page_id > 70")
        .drop("url")
    )
    assert sort_rows(result_df) == [
        (77, "A short story.", "body>div.wrap>div.s#.story", True),
        (78, prose("replies", 200), "body>div.wrap#>div.talk", False),
    ]


def test_consensus_includes_both_tied_templates(spark):
    layouts = ["<article>news</article>", "<div class=recipe>soup</div>"] * 3
    pages_df = table(
        spark,
        [(n, "http://a.test/", markup) for n, markup in enumerate(layouts)],
        PAGES_SCHEMA,
    )
    (host,) = select_consensus_paths(pages_df).collect()
    assert len(host.winning_paths) == 2 and host.winning_paths == sorted(
        host.winning_paths
    )
    texts_df = extract_main_text(pages_df).select("text", "by_consensus").distinct()
    assert sort_rows(texts_df) == [("news", True), ("soup", True)]


def test_returns_one_result_per_edge_case_row(spark):
    long_text = prose("long", 100_000)
    rows = [(None, None, None), (1, "x", ""), (2, None, "<p>hi"), (2, None, "<p>hi")]
    pages_df = table(spark, [*rows, (3, "http://a/", f"<p>{long_text}")], PAGES_SCHEMA)
    expected = [(None, ""), (1, ""), (2, "hi"), (2, "hi"), (3, long_text)]
    assert sort_rows(
        extract_main_text(pages_df).select("page_id", "text")
    ) == sort_rows(expected)


def test_empty_input(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []
