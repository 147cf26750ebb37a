"""Tests for main text extraction, using synthetic HTML pages."""

import html
import re

import pytest

from playledger.llm import queries
from playledger.llm.tables import read_dataset
from playledger.llm.text_density import composite_density, extract_main_text, main_text
from playledger.sources.readers import inline_table
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import to_sorted_tuples

A, B, C, D = (" ".join(generate_text(seed, 48).split()) for seed in range(4))
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
REPLIES = "".join(
    f"<div><b>Reader {n}</b><p>{generate_text(n, 90)}</p></div>" for n in range(9)
)

PAGES = {
    "semantic tags": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1>"
        f"<p>Posted today</p></header><p>{A}</p><aside>{D}</aside><p>{B}</p><footer>Share</footer>"
        f"</article></main><form><label>Name</label><input></form><footer>{C}</footer>",
        f"Title {A} {B}",
    ),
    "nothing but unnamed divs": (
        f"<div>{LINKS}</div><div>Buy the best things today.</div><div><h1>Title</h1><div><p>{A}</p>"
        f"<p>Yes.</p><p>{B}</p><div><h3>More</h3>{LINKS}</div><p>{C}</p></div></div>"
        '<div>All rights reserved. <a href="/">Imprint</a></div>',
        f"Title {A} Yes. {B} {C}",
    ),
    "comments longer than the article": (
        f'<div class="cookieNotice">{D}</div><div class="post"><p>{A}</p><div class="ad-slot">{C}'
        f'</div><p>{B}</p></div><div id="comments">{REPLIES}</div>',
        f"{A} {B}",
    ),
    "unnamed comments beside an article": (
        f"{LINKS}<article><h1>Title</h1><p>{A}</p></article><div>{REPLIES}</div>",
        f"Title {A}",
    ),
    "sections": (
        f"{LINKS}<div><h1>Title</h1><section><p>{A}</p><p>{B}</p><p>{C}</p></section>"
        "<section><h2>End</h2><p>Short.</p></section></div>",
        f"Title {A} {B} {C} End Short.",
    ),
    "an article in two containers": (
        f'{LINKS}<div class="t"><p>{A}</p><p>{B}</p></div><div class="x">Buy now.</div>'
        f'<div class="t"><p>{C}</p><p>{D}</p></div>',
        f"{A} {B} {C} {D}",
    ),
    "a table layout": (
        f"<table><tr><td>{LINKS}<td><p>{A}<p>{B}<tr><td>Imprint</table>",
        f"{A} {B}",
    ),
    "a wrapper with a misleading name": (
        f'<form><div class="sidebar-layout">{LINKS}<div><h1>Title</h1><p>{A}</p><p>{B}</p></div>',
        f"Title {A} {B}",
    ),
    "inline markup, references and hidden text": (
        '<title>T</title><script>a="</p>"</script><style>p{}</style><article><p>Un<b>bro</b>ken '
        f'&amp;&#233;&lt;i&gt;\n\t<a href="/">link</a>,<br>{A}<!-- no --><span hidden>no</span>'
        f'<p style="display: none">no<p>{B}',
        f"Unbroken &é<i> link, {A} {B}",
    ),
    "only furniture": (f"<nav>{LINKS}</nav>{LINKS}<footer>{A}</footer>", ""),
    "bare text": ("Just  words.", "Just words."),
    "stray markup": (f"</div><![oops]><p>{A}</p></p><p>1 < 2", f"{A} 1 < 2"),
    "deep nesting": ("<div>" * 20_000 + A, A),
    "a very long article": ("<article>" + f"<p>{A}</p>" * 5_000, " ".join([A] * 5_000)),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, expected = PAGES[name]
    assert main_text(page) == expected


def test_density_decreases_with_more_tags_and_links():
    def density(plain_chars, tags, links):
        return composite_density(400, plain_chars, tags, links, page_link_share=0.2)

    assert (
        density(400, 2, 0)
        > density(400, 8, 0)
        > density(200, 8, 4)
        > density(0, 8, 8)
        == 0
    )


def test_handles_null_empty_and_duplicate_pages(spark):
    rows = [(None, None), (2, ""), (3, "<p>é🙂</p>"), (3, "<p>é🙂</p>")]
    pages = inline_table(spark, rows, "page_id long, html string").selectExpr(
        "*", "1 AS text"
    )
    actual = to_sorted_tuples(
        extract_main_text(add_conflicting_columns(pages)), "page_id", "text", "n_chars"
    )
    assert actual == [(None, "", 0), (2, "", 0), (3, "é🙂", 2), (3, "é🙂", 2)]


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article_text(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages = to_sorted_tuples(
        read_dataset(spark, sample_dir, "pages"), "page_id", "html"
    )
    actual = to_sorted_tuples(queries.page_texts(spark, sample_dir), "page_id", "text")
    assert actual == [(page_id, extract_article_text(page)) for page_id, page in pages]
