"""Tests for separating main text from site boilerplate. All sites and texts are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftally.llm import queries
from rooftally.llm.kernels.outlines import outline
from rooftally.llm.style_tree import (
    extract_main_text,
    outline_pages,
    build_site_style_tree,
)
from tests.llm.corpus import generate_prose, read_sample_column, sample_dir, table

_SMALL_PRINT = generate_prose(-1, 200)


def _make_non_semantic_page(seed: int) -> str:
    """Build a page without semantic markup, so boilerplate can only be detected by comparing pages."""
    return (
        f"<div>Welcome to our site</div><div><h1>{generate_prose(seed, 4)}</h1><p>{generate_prose(seed + 100)}<p>Same last words.</div>"
        f"<div>Visitor number {seed}</div><div><div>{_SMALL_PRINT}</div><div>{generate_prose(seed + 200, 2)}</div></div>"
    )


def _make_semantic_page(seed: int, article: str) -> str:
    """Build a page with semantic markup whose boilerplate text all varies from page to page."""
    return (
        f"<head><title>{generate_prose(seed, 3)}</title><script>if (a<b) x='</p>'</script><style>p{{}}</style></head>"
        f"<body class='has-sidebar'><header>{generate_prose(seed + 1, 5)}</header><ul><li><a href=/x>{generate_prose(seed + 2, 2)}</a></ul>"
        f"<div class='cookie-notice'>{generate_prose(seed + 3)}</div><article>{article}<div class='adSlot'>{generate_prose(seed + 4)}</div>"
        f"<section id='comments'><article><p>{generate_prose(seed + 5)}</article></section><form>Email <input></form></article>"
        f"<aside>{generate_prose(seed + 6)}</aside><div>{generate_prose(seed + 7, 9)}</div><!-- <p>old</p> --><footer>{generate_prose(seed + 8)}"
    )


_SHARED_LINE = "<div class='box'>Printed from our archive.</div>"
_PAGES = {
    **{
        f"http://Plain.example:80/{i}": (
            _make_non_semantic_page(i),
            f"{generate_prose(i, 4)}\n{generate_prose(i + 100)}\nSame last words.",
        )
        for i in range(8)
    },
    **{
        f"https://rich.example/{i}": (
            _make_semantic_page(i * 10, generate_prose(i) + _SHARED_LINE),
            generate_prose(i),
        )
        for i in range(8)
    },
    **{
        f"https://copies.example/{i}": (
            _make_semantic_page(i * 10, generate_prose(7)),
            generate_prose(7),
        )
        for i in range(8)
    },
    **{
        f"https://two.example/{i}": (
            f"<div>Our motto</div><div>{generate_prose(i)}</div>",
            generate_prose(i),
        )
        for i in range(2)
    },
    "https://single.example": (
        _make_semantic_page(
            0,
            "<header><h1>A &amp; B</h1></header><p>x\n\t y<b>z</b>&nbsp;&#x41;<br>1 < 2<p hidden>no",
        ),
        "A & B\nx yz A\n1 < 2",
    ),
    "https://long.example": (
        f"<p>{generate_prose(1, 50)}" * 3000,
        "\n".join([generate_prose(1, 50)] * 3000),
    ),
    "https://deep.example": ("<div>" * 3000 + "bottom", "bottom"),
    "https://digits.example": (
        f"a&#{'1' * 5000};b<script>" + "</script " * 100_000,
        "a\ufffdb",
    ),
    "https://menu.example": ("<nav>Only a menu</nav>", ""),
    "https://null.example": (None, ""),
    "not a url": ("", ""),
    None: ("bare <a title='>' href=", "bare"),
}


def _make_pages_df(spark, rows):
    return table(spark, rows, "page_id long, url string, html string")


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(i or None, url, page) for i, (url, (page, _)) in enumerate(_PAGES.items())]
    return extract_main_text(_make_pages_df(spark, [*rows, rows[3]])).collect()


@pytest.mark.parametrize("url", _PAGES)
def test_extracts_main_text(extracted, url):
    assert {row.text for row in extracted if row.url == url} == {_PAGES[url][1]}


def test_preserves_duplicate_rows(extracted):
    assert len(extracted) == len(_PAGES) + 1


def test_node_importance_equals_entropy_across_site_pages(spark):
    bodies = ["<p>same</p>", "<p>same</p>", "<h2>abcd</h2>", "<h2>efgh</h2>"]
    rows = [
        (i, "http://a.example", f"<div>fixed</div><div>{body}</div>{'x' * i}y")
        for i, body in enumerate(bodies)
    ]
    nodes_by_chars = {
        node.chars: node
        for node in build_site_style_tree(
            outline_pages(_make_pages_df(spark, rows))
        ).collect()
    }
    fixed = nodes_by_chars[4 * len("fixed")]
    varying = nodes_by_chars[4 * len("same")]
    assert (fixed.presentation, fixed.content, fixed.noisy) == (
        pytest.approx(0),
        pytest.approx(0),
        True,
    )
    assert (varying.presentation, varying.content, varying.noisy) == (
        pytest.approx(0.5),
        pytest.approx(0.75),
        False,
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > / <!-- <div <p> </div> <li> <td> <script> = ' & a".split() + [" "]
        )
    ).map("".join)
)
def test_arbitrary_markup_yields_trimmed_blocks_with_valid_node_ids(page):
    parsed = outline("site", page)
    node_ids = {path[-1] for path, _, _ in parsed["nodes"]}
    assert all(
        text == text.strip() != "" and usage[0] in node_ids
        for text, usage in parsed["blocks"]
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(_make_pages_df(spark, [])).collect() == []


def test_extracts_article_text_from_sample_pages(spark):
    def extract_article_text(page: str) -> str:
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in read_sample_column("pages", "html").items()
    }
    actual = queries.page_main_texts(spark, sample_dir()).collect()
    assert {row.page_id: (row.text, row.n_chars) for row in actual} == {
        page_id: (text, len(text)) for page_id, text in expected.items()
    }
