"""Test article extraction on synthetic HTML pages with a variety of layouts."""

import html
import re

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchup_analytics.llm.jobs import page_texts
from matchup_analytics.llm.main_text import extract_article, extract_main_text
from matchup_analytics.runtime import create_local_dataframe
from tests.compare import assert_rows
from tests.llm.corpus import with_clashing_columns

A, B, C = (
    f"Paragraph {number} says one thing, then another, and goes on for a while."
    for number in range(3)
)
BODY = f"<p>{A}</p><p>{B}</p><p>{C}</p>"
NOISE = "<p>" + "Noise, noise, and more noise. " * 40 + "</p>"
LINKS = (
    "<ul>"
    + '<li><a href="/x">A link, with a comma, and a long title to go with it</a></li>'
    * 12
    + "</ul>"
)

LAYOUTS = {
    "semantic tags": f"<header>Site</header><nav>Menu</nav><article>{BODY}</article><aside>{NOISE}</aside><footer>End",
    "telling names": f'<div id="cookieNotice">{NOISE}</div><div class="post">{BODY}</div><div class=sidebar>{NOISE}',
    "no hints at all": f"<div>{LINKS}</div><div>{BODY}</div><div>Made in 1999</div>",
    "meaningless names": f"<div class=c1>We use cookies, sorry.</div><div class=c2>{BODY}</div><div class=c3><p>{A}!",
    "parts of one class": f"<div class=c1><p>{A}<p>{B}</div><div class=c2>Buy this, now</div><div class=c1>{C}</div>",
    "a header in the main wrapper": f'<div id="main"><header>Site</header><div class="post">{BODY}</div></div>',
    "comments longer than the article": f'<main><article>{BODY}</article><div id="comments"><article>{NOISE * 5}',
    "unnamed comments": f"<main><article>{BODY}</article><section><h2>3 Comments</h2><div>{NOISE * 3}</div></section>",
    "more text beside a marked article": f"<article>{BODY}</article><div>{BODY.upper() * 2}</div>",
    "clutter inside": f'<article><p>{A}</p><div class="ad-slot">Buy</div><p>{B}<form><p>Sign up</form><p>{C}</article>',
    "a list of links inside": f"<article>{BODY}<div><h3>More</h3>{LINKS}</div></article>",
    "split among siblings": f"<div><div><p>{A}</p><p>{B}</p></div><div>{LINKS}</div><div><p>{C}</p></div></div>",
    "a wrapper for each paragraph": "<div>"
    + "".join(f"<div><div><p>{text}</div></div>" for text in (A, B, C)),
    "laid out by a table": f"<table><tr><td>{LINKS}<td>{A}<br><br>{B}<br>{C}<tr><td>Made in 1999</table>",
    "a form around everything": f"<form><nav>Menu</nav><div>{BODY}</div><input value=x></form>",
    "names of state": f'<div class="has-sidebar"><article class="tag-cookies">{BODY}</article></div>',
    "hidden text": f'<div>{BODY}<p hidden>No<p style="DISPLAY: none">No<p><span aria-hidden="true">No</span></div>',
    "scripts and comments": f'<title>T</title><script>x="<p>No</p>"</SCRIPT><!-- <p>No --><style>p{{}}</style>{BODY}',
    "unclosed and stray tags": f"</div></b><DIV><P><b>{A}<br><p>{B}</span><p title='a>b'>{C}<a href=\"cut off",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert extract_article(LAYOUTS[layout]).split("\n") == [A, B, C]


def test_preserves_article_content_in_document_order():
    page = f"""<article><header><h1>Title</h1></header><div class="text">{BODY * 3}</div>
        <ul><li>One<li>T<i>w</i>o <a href="/">and a link</a></ul><blockquote>Said</blockquote>
        <table><tr><th>Key<td>Value</table><section><h2 id="related-work">Related work</h2>Loose</section>
        <pre>x = 1 <span class="comment"># why</span></pre></article>"""
    trailing_lines = [
        "One",
        "Two and a link",
        "Said",
        "Key",
        "Value",
        "Related work",
        "Loose",
        "x = 1 # why",
    ]
    assert extract_article(page).split("\n") == [
        "Title",
        *[A, B, C] * 3,
        *trailing_lines,
    ]


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = (
        "<p>\n a&nbsp;\t&amp;lt; &#233;&#xE9; 1 < 2 &lt;b&gt; &unknown; &#"
        + "9" * 5000
        + "; </p>"
    )
    assert extract_article(page) == "a &lt; éé 1 < 2 <b> &unknown; \ufffd"


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "<", "<a ", '<a b="', "<!--", "</p>", "<li><ul>", "<a b= "]
)
def test_pathological_markup_parses_in_linear_time(unit):
    assert extract_article(f"<article>{A}</article>{unit * 30_000}").rstrip("<\n") == A


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from(re.split("(?=<)", "".join(LAYOUTS.values())))
        | st.text(max_size=5),
        max_size=30,
    )
)
def test_arbitrary_input_yields_trimmed_lines(fragments):
    article = extract_article("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in article.splitlines())


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<nav>Menu</nav>"),
        (None, "bare"),
        (None, "bare"),
        (4, BODY * 5000),
    ]
    pages_df = with_clashing_columns(
        create_local_dataframe(spark, rows, "page_id long, html string")
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (None, "bare"),
        (None, "bare"),
        (4, "\n".join([A, B, C] * 5000)),
    ]
    assert_rows(pages_df.select("page_id", extract_main_text()), expected)
    assert pages_df.limit(0).select(extract_main_text()).collect() == []


def test_sample_page_text_matches_article_element(spark, sample_dir):
    expected = []
    for page in pd.read_parquet(f"{sample_dir}/pages.parquet").itertuples():
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(node).split()) for node in text_nodes))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows(page_texts(spark, sample_dir), expected)
