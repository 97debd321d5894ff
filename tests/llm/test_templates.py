"""Tests for HTML main-text extraction. All pages and hosts are synthetic."""

import html
import re

import pytest

from shoptrail.llm import queries, steps
from shoptrail.llm.markup import Token, tokenize_html
from shoptrail.llm.slots import Template, hash_token
from shoptrail.llm.templates import extract_main_text
from tests.llm.support import COLUMNS, generate_prose, read_rows, with_clashing_columns
from tests.support import make_dataframe, rows


def article(seed):
    body = [generate_prose(100 * seed + i, 30) for i in range(1, 3 + seed % 3)]
    return [generate_prose(100 * seed, 4), *body]


def unmarked_page(seed, blocks):
    """Build a page whose markup does not distinguish boilerplate from main content."""
    paragraphs = "".join(f"<p>{text}" for text in blocks[1:])
    return (
        f"<div class=a><div class=b>{generate_prose(-1, 150)}</div>"
        f"<div class=c>{generate_prose(-seed - 9, 6)}</div>"
        f"<div class=d><h1>{blocks[0]}</h1>{paragraphs}<p>Tell your friends about us.</div>"
        f"<div class=e>All rights reserved</div></div>"
    )


def extract_text_rows(spark, pages):
    pages_df = with_clashing_columns(make_dataframe(spark, pages, COLUMNS["pages"]))
    return rows(extract_main_text(pages_df), "page_id", "text")


def extract_without_template(page):
    return Template().main_blocks(tokenize_html(page))


def test_extracts_articles_from_sample_pages(spark, realistic_dir):
    expected = []
    for page_id, url, page in read_rows(realistic_dir, "pages", *COLUMNS["pages"]):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert rows(queries.html_extraction(spark, realistic_dir)) == sorted(expected)


@pytest.mark.parametrize("broadcast_bytes", [0, steps.MAX_BROADCAST_BYTES])
def test_template_detects_boilerplate_without_semantic_markup(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(steps, "MAX_BROADCAST_BYTES", broadcast_bytes)
    pages = [
        (n, f"https://Plain.example/{n}", unmarked_page(n, article(n)))
        for n in range(8)
    ]
    assert extract_without_template(pages[0][2]) != article(0)
    assert extract_text_rows(spark, pages) == [
        (n, "\n".join(article(n))) for n in range(8)
    ]


def test_duplicate_pages_and_common_lines_are_not_treated_as_template(spark):
    articles = [article(1)] * 4 + [
        [*article(n), "A much quoted line."] for n in range(2, 8)
    ]
    pages = [
        (n, "http://mixed.example/", unmarked_page(n, blocks))
        for n, blocks in enumerate(articles)
    ]
    duplicates = [
        (20, "http://copies.example/", "<article><h1>One</h1><p>Two<p>Three</article>")
    ] * 4
    expected = [*enumerate(map("\n".join, articles)), *[(20, "One\nTwo\nThree")] * 4]
    assert extract_text_rows(spark, pages + duplicates) == expected


def test_out_of_order_or_interleaved_token_classes_are_invalid():
    tokens = [Token("p/", text) for text in "abcdefgh"]

    def get_fixed_positions(*token_classes):
        keys = [
            [hash_token("p/", text) for text in token_class]
            for token_class in token_classes
        ]
        return Template(keys).fixed_places(tokens)

    assert get_fixed_positions("bcd", "aeh") == {0, 1, 2, 3, 4, 7}
    assert (
        get_fixed_positions("aeh", "cbd")
        == get_fixed_positions("aeh", "cdf")
        == get_fixed_positions("aeh", "bcx")
        == {0, 4, 7}
    )


def test_removes_boilerplate_from_single_page():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head>
    <body class="has-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
    <div id="cookie-banner">We use cookies</div><script>var p = "<p>no</p>";</script>
    <main><article><header><h1>Fish &amp; chips</h1><p>by someone</p></header><!-- <p>no</p> -->
    <P title="a > b">One <b>bo</b>ld\n  <a href=x>link</a>&nbsp;&#x263A; 1 < 2
    <div class="ad-3">Buy</div>
    <ul><li>first<li>second</ul><form><label>Mail</label></form><p hidden>no</p>
    <section id="comments"><article><p>Nice one</p></article></section></article></main>
    <aside>More</aside><footer>&copy; someone"""
    assert extract_without_template(page) == [
        "Fish & chips",
        "One bold link ☺ 1 < 2",
        "first",
        "second",
    ]


def test_keeps_main_content_when_form_wraps_whole_page():
    assert extract_without_template(
        "<form><p>Search<main><p>The story</p></main></form>"
    ) == ["The story"]


def test_handles_edge_case_pages(spark):
    long_text = generate_prose(1, 50_000)
    pages = [
        (1, None, None),
        (2, "no url", ""),
        (3, "http://a.example", "bare text"),
        (4, "http://a.example", "<div>" * 5_000 + "deep"),
        (5, "http://a.example", f"</p></div><p>{long_text}<a href='cut"),
        (6, "http://a.example", "<p>kept<!-- never closed" + "<a " * 20_000),
        (None, None, "<p>no id"),
    ]
    texts = ["", "", "bare text", "deep", long_text, "kept", "no id"]
    assert extract_text_rows(spark, pages) == [
        (page[0], text) for page, text in zip(pages, texts)
    ]
    assert extract_text_rows(spark, []) == []
