"""Tests for HTML main-text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.llm.html_blocks import Page
from starforge.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_weights,
    html_to_main_text,
)
from starforge.llm.jobs import main_texts, read_table
from starforge.llm.min_cut import solve_min_cut
from tests.llm.corpus import generate_text
from tests.support import to_multiset

LINES = [
    "The title",
    f"{generate_text(1, 70)}.",
    "Short.",
    "A heading",
    "one item",
    "All rights reserved.",
    f"{generate_text(2, 50)}.",
]
ARTICLE_HTML = (
    "<h1>{}</h1><p>{}<p>{}</p><h2>{}</h2><ul><li>{}</ul><p>{}</p><p>{}</p>".format(
        *LINES
    )
)
TITLE = ARTICLE_HTML[: ARTICLE_HTML.index("<p>")]
BODY = ARTICLE_HTML[ARTICLE_HTML.index("<p>") :]
LINKS_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a>' for word in generate_text(3, 6).split()
    )
    + "</ul>"
)
REMARK = f"<p>{generate_text(4, 150)}.</p>"
SENTENCE = f"{generate_text(5, 14)}."

LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1>{LINKS_HTML}</header><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside>{REMARK}</aside><footer>{SENTENCE}</footer>",
    "class names": f'<div id="topNav">{LINKS_HTML}</div><div class="cookie-notice">{REMARK}</div>'
    f"<div class=post>{ARTICLE_HTML}</div><div class='user-comments'><h3>Replies</h3>{REMARK * 3}</div>",
    "no hints": f"<div>{LINKS_HTML}</div><div>{SENTENCE}</div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{LINKS_HTML}</div></div>"
    f"<div>© {SENTENCE}</div>",
    "tables": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>© {SENTENCE}</table>",
    "bare divs": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML.replace('<p>Short', '</p><p>Short').replace('p>', 'div>')}</div>",
    "flat": f"{LINKS_HTML}{ARTICLE_HTML}{LINKS_HTML}",
    "clutter inside": f"<article><header>{TITLE}</header><div class=share>{SENTENCE}</div>{BODY}{LINKS_HTML}"
    f"<form><p>{SENTENCE}</p></form><section id=comments><article>{REMARK}</article></section></article>",
    "wrapped": f'<body class="sidebar"><form><div class="layout-sidebar"><nav>{LINKS_HTML}</nav>'
    f"<div>{ARTICLE_HTML}</div></div></form>",
    "long replies without hints": f"<div><div>{ARTICLE_HTML}</div><div>{f'<div>{REMARK}</div>' * 3}</div></div>",
    "boxes known by heading": f"<article>{ARTICLE_HTML}<section><h3>3 Comments</h3>{REMARK * 3}</section></article>",
    "one long section": f"<div>{TITLE}<section>{BODY.replace('<p>All', '</section><p>All')}</div><p>{SENTENCE}",
    "main element": f"<main>{ARTICLE_HTML}</main><div>{REMARK * 4}</div>",
    "large masthead": f"<header><h1>Site</h1>{REMARK}</header><div>{ARTICLE_HTML}</div>",
    "unmarked replies": f"<article>{ARTICLE_HTML}</article><div><article>{REMARK}</article><div>{REMARK}</div></div>",
    "title apart": f"<div>{LINKS_HTML}</div><div>{TITLE}<div>{BODY}</div></div><div>{SENTENCE}</div>",
}


@pytest.fixture(scope="module")
def fitted(spark, medium_tables):
    return fit_block_weights(read_table(spark, medium_tables, "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_every_layout(fitted, layout):
    for weights in (np.array(list(PRIOR_WEIGHTS.values())), fitted):
        assert html_to_main_text(LAYOUTS[layout].encode(), weights).split("\n") == LINES


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p> a\n b&nbsp;<B>c</b>d &amp;lt; &#x1F600;<br>e", ["a b cd &lt; 😀", "e"]),
        (
            '<script>"</p><p>no"</SCRIPT ><style>p{}</style><!-- <p>no --><title>no</title>yes',
            ["yes"],
        ),
        ('<p title="a>b" x=\'"\'>1 < 2 <3</p></div></p>after', ["1 < 2 <3", "after"]),
        (
            'a<span class="ad">no</span> b<div hidden>no</div><i style="display: none">no</i><svg/>c',
            ["a b", "c"],
        ),
        (
            '<pre><span class="comment"># kept</span></pre><button>no</button>',
            ["# kept"],
        ),
        ("<p>cut off<a href='", ["cut off"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
)
def test_extracts_visible_text_from_malformed_markup(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


@settings(max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_cost_matches_brute_force_minimum(node_scores, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(node_scores, labels)
            if (score > 0) != label
        )
        return unary_cost + sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )

    assert compute_cost(solve_min_cut(node_scores, edges)) == min(
        map(compute_cost, product([False, True], repeat=7))
    )


def test_returns_text_for_every_edge_case_page(frame):
    paragraphs = [f"Paragraph number {number}." for number in range(20_000)]
    cases = [
        (None, ""),
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS_HTML}</nav>", ""),
        ("no markup at all", "no markup at all"),
        ("<div><b>" * 30_000 + SENTENCE, SENTENCE),
        ("<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    pages = frame(
        "page_id bigint, text int, html string",
        *((None, 1, markup) for markup, _ in cases),
    )
    assert to_multiset(
        extract_main_text(pages, fit_block_weights(pages)), "text"
    ) == to_multiset([(text,) for _, text in cases])
    assert fit_block_weights(pages.limit(0)).tolist() == list(PRIOR_WEIGHTS.values())
    assert extract_main_text(pages.limit(0)).count() == 0


def test_job_output_matches_article_element_text(spark, medium_tables):
    def build_expected_row(page):
        parts = re.split(
            "</?(?:h1|p|br)>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part.replace("<b>", "")).split())
                    for part in parts
                ),
            )
        )
        return page.page_id, page.url, text, len(text)

    pages = read_table(spark, medium_tables, "pages").collect()
    assert to_multiset(main_texts(spark, medium_tables)) == to_multiset(
        list(map(build_expected_row, pages))
    )
