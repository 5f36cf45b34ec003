"""Tests for main-text extraction on synthetic pages, with and without semantic markup."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import generate_text, add_conflicting_columns
from tests.support import create_df, rows_of
from txmetrics.llm import queries
from txmetrics.llm.html_text import extract_main_text, with_main_text

MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 3)}</a>' for n in range(30))
    + "</ul>"
)
BLOCKS = ["A title", generate_text(1), "Short.", generate_text(2), "The end."]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
LONG_PARAGRAPH_HTML = f"<p>{generate_text(3, 300)}</p>"

TAGS = "a article aside b br div form h1 h2 header li main p script table td".split()
FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    *[" ", "x ", generate_text(5)] * 6,
]

LAYOUTS = {
    "no hints at all": f"<div>{MENU_HTML}</div><div>Buy now</div><div>{ARTICLE_HTML}</div><div>© Us</div>",
    "a table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><p>About us</table><center>1999</center>",
    "comments without a telling name": (
        f"<div><h1>Site</h1></div><div class=a><p>{generate_text(4, 30)}</div><div class=b>{ARTICLE_HTML}</div>"
        + "".join(
            f"<div class=c><p>{generate_text(n, 200)}</p></div>" for n in range(3)
        )
    ),
    "links inside": f"<article>{ARTICLE_HTML}{MENU_HTML}</article>",
    "one div per block": f"<div>{MENU_HTML}</div>"
    + "".join(f"<div>{x}</div>" for x in BLOCKS),
    "one wrapped paragraph per block": (
        "".join(f"<div class=t><p>{x}</p></div>" for x in BLOCKS)
        + "<div><p>© Us</p></div>"
    ),
    "a title set apart": "<div>"
    + ARTICLE_HTML.replace("</h1>", "</h1></div><div>")
    + "</div>",
    "semantic tags": (
        f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article></main>"
        f"<aside><article>{LONG_PARAGRAPH_HTML}</article></aside><form>{LONG_PARAGRAPH_HTML}</form><footer>{LONG_PARAGRAPH_HTML}</footer>"
    ),
    "class names": (
        f"<div id='cookieNotice'>{LONG_PARAGRAPH_HTML}</div><div class='post has-sidebar'>{ARTICLE_HTML}</div>"
        f"<div class=sidebar>{LONG_PARAGRAPH_HTML}</div><div id=comments><article>{LONG_PARAGRAPH_HTML * 9}</article></div>"
    ),
    "furniture inside": (
        "<article><header>"
        + ARTICLE_HTML.replace("</h1>", "</h1></header>").replace(
            "<p>Short", '<p class="ad">Buy<p>Short'
        )
        + f"<div hidden>x</div><button>Share</button><section class=comments>{LONG_PARAGRAPH_HTML}</article>"
    ),
    "a form around everything": f"<form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "a teaser marked as an article": f"<div>{ARTICLE_HTML}</div><div><article>Read on</article></div>",
    "teasers with half of the text": (
        f"<div>{ARTICLE_HTML}</div>"
        + "".join(f"<article><p>{generate_text(n, 40)}</p></article>" for n in range(4))
    ),
    "a teaser with a title": f"<div>{ARTICLE_HTML}</div><article><h1>Next</h1><p>Read on</p></article>",
    "a story outside the main element": f"<main><p>Welcome</p></main><div>{ARTICLE_HTML}</div>",
    "a lead before the article": ARTICLE_HTML.replace("<p>Short", "<article><p>Short")
    + "</article>",
}


def test_query_extracts_text_blocks_from_each_article(spark, data_dir):
    expected = []
    for page_id, url, page in rows_of(pq.read_table(f"{data_dir}/pages.parquet")):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(x).split()) for x in blocks if x.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert rows_of(queries.page_texts(spark, data_dir)) == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<head><title>Site</title><script>let x = '</p><p>' < 1;</script><style>p>a{}</style>"
    assert extract_main_text(
        f"<!doctype html>{head}<body>{LAYOUTS[layout]}"
    ) == "\n".join(BLOCKS)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("bare text", "bare text"),
        (
            "<P>a\n\t<B>b</B>c&nbsp; &amp;lt; &#x1F600;<!-- <p>x --> 1 < 2</P>",
            "a bc &lt; 😀 1 < 2",
        ),
        ('<p title="a > b">one<br>two<p>three', "one\ntwo\nthree"),
        (
            "<article><a href=x>Only a link</a></article><p>" + generate_text(1),
            generate_text(1),
        ),
        (
            "<article><h1>T</h1><p><a href=x>A link</a></article><p>"
            + generate_text(1),
            "T\nA link\n" + generate_text(1),
        ),
        ("</div></article><p>a<script>never closed", "a"),
        (f"<nav>{LONG_PARAGRAPH_HTML}</nav><div>{MENU_HTML}</div>", ""),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=range(8),
)
def test_handles_blocks_character_references_and_malformed_markup(page, expected):
    assert extract_main_text(page) == expected


def test_keeps_title_and_short_lead_in_separate_container():
    page = f"<div><h1>A title</h1><p>A lead.</p></div><article>{LONG_PARAGRAPH_HTML}</article><div>© Us</div>"
    assert extract_main_text(page) == f"A title\nA lead.\n{generate_text(3, 300)}"


def test_keeps_table_between_article_paragraphs():
    table = "<table><tr><td>1</td><td>2</td></tr><tr><td>3</td></tr></table>"
    assert extract_main_text(
        f"<div>{ARTICLE_HTML}{table}{LONG_PARAGRAPH_HTML}</div>"
    ).split("\n")[5:-1] == ["1", "2", "3"]


@pytest.mark.parametrize(
    "unit", ["<div>", "<a href='", "<!--", "</p>", "<b class=ad>", "<"]
)
def test_handles_very_long_malformed_markup(unit):
    assert extract_main_text(
        f"<article>{ARTICLE_HTML}</article>" + unit * 30_000
    ) == "\n".join(BLOCKS)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_arbitrary_tag_soup_yields_trimmed_lines_without_markup(page):
    text = extract_main_text(page)
    assert "<" not in text
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


def test_handles_null_duplicate_and_very_long_pages(spark):
    long_page = "<p>word</p>" * 50_000
    df = create_df(spark, [(None,), ("",), ("",), (long_page,)], "html string")
    result_df = with_main_text(add_conflicting_columns(df, "text"))
    assert rows_of(result_df.select("text")) == [("",)] * 3 + [
        ("\n".join(["word"] * 50_000),)
    ]
    assert with_main_text(df.limit(0)).isEmpty()
