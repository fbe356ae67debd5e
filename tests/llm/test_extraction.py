"""The main text of pages that are made up for the tests."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from slipbook.llm.extraction import extract_main_text, html_to_main_text
from tests.compare import assert_same_rows
from tests.llm.made_up import generate_text

ONE, TWO, THREE, FOUR, OTHER = (generate_text(seed, 40) for seed in range(5))
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
ARTICLE = [ONE, TWO, THREE]
HTML_FRAGMENTS = "<div> </div> <p> </p> <a href=x> </a> <li> <![ <!-- < & x".split()

PAGES = {
    "semantic elements": (
        f"<header>Site</header><nav><ul>{LINKS}</ul></nav><article><h1>Title</h1>{BODY}</article>"
        f"<aside>{OTHER}</aside><footer>&copy; Site</footer>",
        ["Title", *ARTICLE],
    ),
    "unnamed divisions": (
        f"<div><ul>{LINKS}</ul></div><div><div><h2>Title</h2>{BODY}<p>Short.</p></div>"
        f"<div><ul>{LINKS}</ul></div></div><div>All rights reserved. <a href=/>Home</a></div>",
        ["Title", *ARTICLE, "Short."],
    ),
    "table layout": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{ONE}<br><br>{TWO}<br>{THREE}<tr><td>Imprint</table>",
        ARTICLE,
    ),
    "comments longer than the article": (
        f'<div>{BODY}</div><div id="comments">{f"<p>{OTHER}</p>" * 9}</div>',
        ARTICLE,
    ),
    "boilerplate inside the article": (
        f'<article><p>{ONE}</p><div class="ad-slot">{OTHER}</div><p>{TWO}</p><ul>{LINKS}</ul>'
        f"<form><p>Sign up</p><input></form><script>a='<p>'</script><p hidden>x</p><p>{THREE}</p>",
        ARTICLE,
    ),
    "article in two parts": (
        f'<div class="text"><p>{ONE}</p><p>{TWO}</p></div><div><ul>{LINKS}</ul></div>'
        f'<div class="text"><p>{THREE}</p><p>{FOUR}</p></div>',
        [*ARTICLE, FOUR],
    ),
    "lists, quotes and inline markup": (
        f"<nav>{LINKS}</nav><main>{BODY}<ul><li>a<li>b</ul><blockquote>c</blockquote>"
        "<p> x&amp;y&#33; <b>bo</b>ld\n\t<a href=/>link</a> &lt;p&gt;</p></main>",
        [*ARTICLE, "a", "b", "c", "x&y! bold link <p>"],
    ),
    "only links": (f"<ul>{LINKS}</ul>", []),
    "no markup": ("just  some\ntext", ["just some text"]),
    "odd syntax": (f"<![if IE]>a<![ b>&#{'9' * 5000};", ["a\N{REPLACEMENT CHARACTER}"]),
    "cut off within a tag": (f'{BODY}<p>a <a href="/b', [*ARTICLE, "a"]),
    "tags that never end": (BODY + "<a " * 50_000, ARTICLE),
    "deep nesting": ("<div>" * 20_000 + BODY, ARTICLE),
    "very long": (f"<article>{BODY * 3000}</article>", ARTICLE * 3000),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(name):
    html, expected_blocks = PAGES[name]
    assert html_to_main_text(html).splitlines() == expected_blocks


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_nonempty_blocks(fragments):
    assert all(
        line and line == line.strip()
        for line in html_to_main_text(" ".join(fragments)).splitlines()
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<p>é😀</p>"),
        (2, "u", "<p>é😀</p>"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    extracted = extract_main_text(pages.selectExpr("*", "1 AS text", "'x' AS n_chars"))
    expected = [
        (1, None, "", 0),
        (None, "u", "", 0),
        (2, "u", "é😀", 2),
        (2, "u", "é😀", 2),
    ]
    assert_same_rows(extracted.collect(), expected)
    assert extract_main_text(pages.limit(0)).count() == 0
