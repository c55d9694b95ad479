"""Tests for HTML main text extraction. All pages here, including malformed ones, are synthetic."""

import html
import re

import pytest

from spokewise.llm import queries
from spokewise.llm.html_text import extract, extract_main_text
from tests.llm.corpus import sort_rows, documents, given

LONG_PARAGRAPH = " ".join(
    ["The ferry was late, and the riders on the quay had to wait for it."] * 4
)
MEDIUM_PARAGRAPH = (
    "It is not yet clear what the council will do about the docks in the old town."
)
KEYWORD_SPAM = " ".join(["bikes cheap rental best deal"] * 5)
NAV_HTML = '<ul><li><a href="/">Home</a><li><a href="/n">News</a></ul>'
ARTICLE_HTML = (
    f"<h1>Title</h1><p>{LONG_PARAGRAPH}</p><p>Why?</p><p>{LONG_PARAGRAPH}</p>"
)
UNRELATED_PARAGRAPH = " ".join(
    ["We think that this is not what you came to the page for."] * 4
)
TEASER_HTML = (
    '<article><h3><a href="/next">Next story</a></h3><p>A word on it.</p></article>'
)


def test_classifies_short_blocks_by_context_without_semantic_markup():
    page = f"""{NAV_HTML}<div>Log in</div><div>{MEDIUM_PARAGRAPH}</div>{NAV_HTML}<h2>Late ferry</h2>
        <div><p>{LONG_PARAGRAPH}<p>Why?<p>{MEDIUM_PARAGRAPH}<p>{LONG_PARAGRAPH}<p>The end.</div>
        <div>© 2025</div><div>{KEYWORD_SPAM}</div>"""
    assert extract(page).split("\n") == [
        "Late ferry",
        LONG_PARAGRAPH,
        "Why?",
        MEDIUM_PARAGRAPH,
        LONG_PARAGRAPH,
        "The end.",
    ]


def test_extracts_short_article_without_semantic_markup():
    assert extract(f"{NAV_HTML}<p>{MEDIUM_PARAGRAPH}</p>{NAV_HTML}") == MEDIUM_PARAGRAPH


def test_removes_boilerplate_that_resembles_prose():
    page = f"""<body class="sidebar"><header><h1>Site</h1></header>
        <div id="cookieNotice">{LONG_PARAGRAPH}</div><form><main class="has-comments">
        <article><header><h1><a href="/t">Title</a></h1>By us</header>
        <p>One.</p><div class="ad-slot">{LONG_PARAGRAPH}</div><p>Two <span class="ad">buy</span>.</p>
        <aside>{LONG_PARAGRAPH}</aside><p>{KEYWORD_SPAM}</p><p hidden>{LONG_PARAGRAPH}</p>{NAV_HTML}<p>Share</p>{NAV_HTML}
        <form><p>{LONG_PARAGRAPH}</p></form><section class="comments"><article>{LONG_PARAGRAPH}</article></section>
        </article><div>{LONG_PARAGRAPH}</div></main></form><footer>{LONG_PARAGRAPH}</footer>"""
    assert extract(page).split("\n") == ["Title", "One.", "Two .", KEYWORD_SPAM]


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="content-sidebar-wrap"><article>{story}</article><aside>{other}</aside></div>',
        '<div class="sidebar-right"><div>{story}</div><div class="sidebar">{other}</div></div>',
        '<form>{links}<div class="content">{story}</div><div id="footer">{other}</div></form>',
        "<form>{links}<div>{story}</div>{links}</form>",
        '<div>{story}</div><div class="sidebar"><h1>About</h1>{other}</div><form>{other}</form>',
        '<div class="top-content">{other}</div><div role="main">{story}</div>',
        '<article class="post comments-open">{story}</article>',
        "<main>{story}</main><section>{teaser}{teaser}</section>",
        "<div>{story}</div>{teaser}",
        "<article>{story}</article><section><h2>More</h2>{teaser}</section>",
        "<article>{story}<article><p>{other}</article></article>",
        "<div><h1>Site</h1><p>{other}<p>{other}<p>{other}</div><main>{story}</main>",
        "{links}<div>{story}</div><div><h3>3 Comments</h3><div><p>{other}</div></div>",
        "<main>{story}<section><h2><b>Kommentare (2)</b></h2><p>{other}</section></main>",
        '<main><div role="alert">{other}</div>{story}<div id="disqus_thread">{other}</div></main>',
        '<article>{story}<ins class="adsbygoogle">Buy</ins><div id="ad1">{other}</div></article>',
        "<table><tr><td>{links}<td>{story}<tr><td>All rights reserved</table>",
        "<div>{story}</div><p>© 2025 by the owners of the site, and not to be copied in any form.",
    ],
)
def test_extracts_only_main_content_across_layouts(layout):
    page = layout.format(
        story=ARTICLE_HTML,
        other=UNRELATED_PARAGRAPH,
        links=NAV_HTML,
        teaser=TEASER_HTML,
    )
    assert extract(page).split("\n") == [
        "Title",
        LONG_PARAGRAPH,
        "Why?",
        LONG_PARAGRAPH,
    ]


def test_keeps_article_content_with_boilerplate_keywords():
    page = f"""<article><h1>Comments</h1><p>{LONG_PARAGRAPH}<h2 id="related-work">Related work</h2>
        <h2>Comments</h2><pre>x = 1 <span class="token comment"># one</span></pre></article>"""
    assert (
        extract(page)
        == f"Comments\n{LONG_PARAGRAPH}\nRelated work\nComments\nx = 1 # one"
    )


def test_keeps_all_untitled_articles():
    page = f"<h1>Live</h1><p>{MEDIUM_PARAGRAPH}</p><article>{LONG_PARAGRAPH}</article><article>{UNRELATED_PARAGRAPH}</article>"
    assert extract(page) == f"{LONG_PARAGRAPH}\n{UNRELATED_PARAGRAPH}"


def test_handles_entities_whitespace_and_line_breaks():
    page = """<title>x</title><article><p> a &amp;amp; &lt;b&gt;\n\t&#233;<b>c</b><br>d<br> <br>e
        <!-- <p>no --><script>var t = "</p><p>no";</script><style>p {}</style></article>"""
    assert extract(page) == "a &amp; <b> éc d\ne"


def test_handles_malformed_html():
    for malformed in [
        "<![if",
        "<![x]>",
        "</p>",
        "<div>" * 50_000,
        "<a href=",
        "&#" + "1" * 5_000,
    ]:
        assert extract(f"<article><p>Kept.</article>{malformed}") == "Kept."


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, NAV_HTML),
        (3, f"<p>{LONG_PARAGRAPH}" * 5_000),
        (4, LONG_PARAGRAPH),
        (4, LONG_PARAGRAPH),
    ]
    actual = (
        documents(spark, rows).select("doc_id", extract_main_text("text")).collect()
    )
    assert sort_rows(actual) == sort_rows(
        [
            (1, ""),
            (2, ""),
            (None, ""),
            (3, "\n".join([LONG_PARAGRAPH] * 5_000)),
            *rows[4:],
        ]
    )
    assert documents(spark, []).select(extract_main_text("text")).collect() == []


def test_query_extracts_article_text_from_input_pages(spark, data_dir):
    expected = []
    for page_id, url, page in given(data_dir, "pages", "page_id", "url", "html"):
        article = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert sort_rows(queries.page_texts(spark, data_dir).collect()) == sort_rows(
        expected
    )
