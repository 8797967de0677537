"""Test main-text extraction on synthetic HTML pages."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lockweave.llm import queries
from lockweave.llm.html_text import extract_main_text, extract_page_text
from tests.llm.support import prose, run_sql
from tests.support import collect_multiset, collect_rows

FIRST = prose(1, 60)
SECOND = prose(2, 40)
OTHER = prose(3, 200)
BODY = f"<h1>Title</h1><p>{FIRST}<p>Short.</p><div class='ad-slot'>Buy</div><p>{SECOND}</p>"
BODY_WITH_H2 = BODY.replace("h1>", "h2>")
LINKS = "".join(f'<li><a href="/{n}?a>b">Section {n}</a>' for n in range(5))
TEASER = "<article><h1>Next week</h1><p>Read on soon.</p></article>"
HTML_FRAGMENTS = (
    "< > </ <p> </p> <a> <div> </div> <nav> <svg> <h1> <li> <article> x & ' =".split()
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article><footer>Bye",
        f"<div>{OTHER}</div><article>{BODY}<section id=comments>{OTHER}</section></article>",
        f"<main>{BODY}<aside>{OTHER}</aside><form><label>Name</label></form></main><p>Imprint",
        f"<div><ul>{LINKS}</ul></div><div>We use biscuits</div><div>{BODY}</div><div>Bye</div>",
        f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>Imprint</table>",
        f"<body class=sidebar><form><div class='page has-sidebar'>{BODY}</div></form>",
        f"<div>{BODY}</div><div class=userComments><article>{OTHER}</article></div>",
        f"<div>{BODY}</div><article>Next week</article>",
        f"<title>x</title><SCRIPT>a = '</p>{OTHER}'</SCRIPT><!-- <p>{OTHER} -->{BODY}<p hidden>No",
        f"<div>{OTHER}</div><div>{BODY}</div><div><h3>1 reader</h3><div>{OTHER}</div></div>",
        f"<div><h1>Title</h1></div><div><p>{FIRST}<p>Short.<ul>{LINKS}</ul><p>{SECOND}</div><p>Bye",
        f"<div class=sidebar><h1>About</h1><p>{OTHER}</div><div>{BODY}</div>",
        f"<div class=sidebar><h1 class=widget-title>About</h1><p>{OTHER}</div><div>{BODY_WITH_H2}",
        f"<div>{BODY}</div><div id=comments><h1>Comments</h1><p>{OTHER}</div>",
        f"<div><h1>Site</h1></div><div class=content-sidebar><div>{BODY}</div><aside>{OTHER}",
        f"<form id=page><nav>{LINKS}</nav><div>{BODY_WITH_H2}</div><footer>Bye</footer></form>",
        f"<div class=content-sidebar-wrap><div>{BODY_WITH_H2}</div><div class=sidebar>{OTHER}</div>",
        f"<div>{BODY}<h3>12 Comments</h3><p>{OTHER}<div>{OTHER}</div></div>",
        f"<article>{BODY}<section><h2>Leave a reply</h2><p>{OTHER}</section></article>",
        f"<div>{OTHER}</div><h4>3 comments</h4><div>{BODY}</div>",
    ],
    ids=range(20),
)
def test_extracts_article_across_page_layouts(page):
    assert extract_page_text(page) == f"Title {FIRST} Short. {SECOND}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &lt;b&gt; &amp;amp; &#233;&#x1F600;\n\t c</p>",
            "a <b> &amp; é\U0001f600 c",
        ),
        ("<p>un<b>believ</b>able<br>x < y<button>Go</button>!", "unbelievable x < y!"),
        ("<p>See <a href=x>this</a> for more</p>", "See this for more"),
        (f"<div class=ad>{OTHER}</div><article><p>Hi.</p></article>", "Hi."),
        (f"<nav>{LINKS}</nav><footer>Bye</footer>", ""),
        (
            "<header>Site</header><div class=post><header><h1>Hi</h1></header><p>all",
            "Hi all",
        ),
        (f"<nav>{LINKS}</nav><form><p>{OTHER}<button>Join</button></form>", ""),
        (f"<div class=sidebar><p>{OTHER}<div class=ad>Buy</div></div>", ""),
        (f"<p>{FIRST}<h2>Comments</h2><p>{SECOND}", f"{FIRST} Comments {SECOND}"),
        (f"<h1>Hi</h1><h4>3 comments</h4><p>{FIRST}", f"Hi 3 comments {FIRST}"),
        ("text<script>never closed", "text"),
        ("text<a href='cut off", "text"),
        ("&#" + "9" * 5000, "�"),
    ],
    ids=range(13),
)
def test_decodes_entities_and_preserves_text_blocks(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{BODY}</div>{TEASER}",
        f"{TEASER}<div>{BODY}</div>",
        f"<div>{BODY_WITH_H2}</div>{TEASER}",
        f"<article>{BODY_WITH_H2}</article>{TEASER}",
        f"<div>{BODY}</div><main>{TEASER}</main>",
        f"<div>{BODY}</div><article><h2>Next week</h2><p>{prose(4, 50)}</article>",
        f"<article><h1>Title</h1></article><div><p>{FIRST}<p>Short.<p>{SECOND}</div>",
        f"<h1>Title</h1><article><p>{FIRST}<p>Short.<p>{SECOND}</article>",
    ],
    ids=range(8),
)
def test_article_element_does_not_override_main_content(page):
    assert extract_page_text(page) == f"Title {FIRST} Short. {SECOND}"


def test_extracts_body_after_article_element_containing_only_the_lead():
    paragraphs = [prose(seed, 40) for seed in range(10, 16)]
    body_html = "".join(f"<div><p>{paragraph}</p></div>" for paragraph in paragraphs)
    page = f"<article><h1>Title</h1><p>The lead.</p></article>{body_html}<div>Bye</div>"
    assert extract_page_text(page) == " ".join(["Title The lead.", *paragraphs])


def test_surge_threshold_applies_across_article_elements():
    words = SECOND.split()
    page = f"<article><p>{FIRST}</article><article><p>{'<p>'.join(words)}</article>"
    assert (extract_page_text(page), extract_page_text(page, surge=10)) == (
        FIRST,
        f"{FIRST} {SECOND}",
    )


def test_article_elements_extend_and_trim_extracted_text():
    def make_article(text):
        return f"<article><div><h1>Hi</h1><p>By me</div><div><p>{text}</div><p>End</article>"

    assert (
        extract_page_text(f"{make_article(OTHER)}<div>Bye</div>")
        == f"Hi By me {OTHER} End"
    )
    assert (
        extract_page_text(make_article(FIRST) + make_article(SECOND))
        == f"Hi By me {FIRST} End Hi By me {SECOND} End"
    )
    assert (
        extract_page_text(f"<div><p>{SECOND}</div><article><p>{FIRST}</article>")
        == FIRST
    )


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalises_whitespace_in_malformed_html(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_page_texts_query_returns_article_text(spark, medium_dir):
    expected = []
    for page_id, url, page in collect_rows(
        run_sql(medium_dir, "SELECT page_id, url, html FROM pages")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_multiset(queries.page_texts(spark, medium_dir)) == Counter(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    cases = [(None, ""), ("", ""), ("<p>x", "x"), ("<p>x", "x")]
    cases += [
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>ab" * 50_000, " ".join(["ab"] * 50_000)),
    ]
    rows = [(None, page, "clash") for page, _ in cases]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert collect_multiset(extract_main_text(pages)) == Counter(
        (None, *case) for case in cases
    )
    assert collect_rows(extract_main_text(pages.limit(0))) == []
