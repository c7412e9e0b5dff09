from __future__ import annotations

import html
import re

import pytest

from hubbub.llm.html_tree import parse_html
from hubbub.llm.main_text import extract_main_text, extract_article_text, measure
from hubbub.llm.queries import page_texts
from tests.helpers import make_df, sort_rows, collect_rows, read_stored_records
from tests.llm.texts import generate_text

ONE, TWO, THREE = (generate_text(n, n) for n in (60, 45, 30))
ARTICLE = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO} <a href=/x>a link</a>.</p>"
TEXT = f"Title {ONE} Short. {TWO} a link."
LINKS = "".join(f"<li><a href='/{n}'>{generate_text(3, n)}</a>" for n in range(8))
USER_COMMENTS = "".join(
    f"<div><a href='/u{n}'>user{n}</a><p>{generate_text(25, n)}</p></div>"
    for n in range(6)
)

LAYOUTS = {
    "semantic": f"<header>x</header><nav>{LINKS}</nav><main>{ARTICLE}</main><aside>{THREE}</aside><footer>x</footer>",
    "named": f"<div id=topMenu>x</div><div class='post has-sidebar'>{ARTICLE}</div><div class=comments>{ONE * 9}</div>",
    "unnamed": f"<div><ul>{LINKS}</ul></div><div>{generate_text(12, 1)}</div><div>{ARTICLE}</div><div>{USER_COMMENTS}</div>",
    "titled": f"<main><header><h1 id=ads>Title</h1></header>{ARTICLE[14:]}<div><a href=/>{THREE}</a></div></main>",
    "long discussion": f"<div><div>{ARTICLE}</div><div>{USER_COMMENTS * 5}</div></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE}<tr><td>&copy; 2020 <a href=/>Home</a></table>",
    "wrapped in a form": f"<form><ul>{LINKS}</ul><div>{ARTICLE}</div></form>",
    "clutter inside": f"<article>{ARTICLE}<div class=ad>{THREE}</div><ul>{LINKS}</ul><form>Mail</form></article>",
    "long advert": f"<div>{ONE * 20}</div><article>{ARTICLE}<article>{THREE}</article></article>",
    "hidden": f"<div>{ARTICLE}<p hidden>x</p><p style='display: none'>y</p><script>'</p>z'</script><!-- <p>c --></div>",
    "no wrapper": f"<head><title>Name</title></head><ul>{LINKS}</ul>{ARTICLE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_article_text(LAYOUTS[layout]) == TEXT


def test_extracts_short_untitled_article_nested_in_boilerplate():
    page = f"<div><div><ul>{LINKS}</ul><div><p>{THREE}</p></div><div class=comments>{ONE * 9}</div></div></div>"
    assert extract_article_text(page) == THREE


def test_extracts_all_parts_of_multipart_article():
    parts = f"<div class=c1><p>{ONE}</p></div><div><a href=/ad>{THREE}</a></div><div class=c1><p>{THREE}</p></div>"
    assert (
        extract_article_text(f"<ul>{LINKS}</ul><div>{parts}</div>") == f"{ONE} {THREE}"
    )
    paragraphs = f"<h1>Title</h1><div>{ONE}</div><div>Short.</div><div>{THREE}</div>"
    assert (
        extract_article_text(f"<ul>{LINKS}</ul><div>{paragraphs}</div>")
        == f"Title {ONE} Short. {THREE}"
    )


@pytest.mark.parametrize("heading", ["", "<h1>More</h1>"])
def test_merges_text_split_across_article_elements(heading):
    parts = f"<article><h1>Title</h1><p>{ONE}</p></article><article>{heading}<p>{TWO}</p></article>"
    assert (
        extract_article_text(f"<ul>{LINKS}</ul><div>{parts}</div>")
        == f"Title {ONE} {heading and 'More '}{TWO}"
    )


@pytest.mark.parametrize("tag", ["div", "article"])
def test_ignores_titled_teaser_next_to_longer_article(tag):
    teaser = f"<article><h1>Next</h1><p>{generate_text(20, 2)}</p></article>"
    assert (
        extract_article_text(f"<ul>{LINKS}</ul>{teaser}<{tag}>{ARTICLE}</{tag}>")
        == TEXT
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#x1F600; &amp &am", "a&b <i> é😀 & &am"),
        (
            "<p>un<b>broken</b>\n\t word<br>next<p>block</p>after",
            "unbroken word next block after",
        ),
        ("<P TITLE='a > b'>1 < 2</P>", "1 < 2"),
        ("<p>cut <a href='x", "cut"),
        ("<p>a</p><script>never closed", "a"),
        ("&#" + "9" * 5000 + ";", "�"),
        (f"<nav>{LINKS}</nav><footer>{ONE}</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p><b>x<br>" * 20_000, " ".join("x" * 20_000)),
    ],
    ids=range(9),
)
def test_handles_edge_case_markup(markup, text):
    assert extract_article_text(markup) == text


def test_links_lower_density_and_parent_sums_child_densities():
    nodes = parse_html(
        f"<div><p>{ONE} word</p><p>{ONE} <a href=/>word</a></p><p><a href=/>{ONE}</a></p></div>"
    )
    metrics = measure(nodes)
    plain, linked, all_link = (
        metrics[node].density for node in nodes if node.tag == "p"
    )
    assert plain > linked > all_link == 0
    assert metrics[nodes[1]].density_sum == pytest.approx(plain + linked)


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_stored_records(sample_dir, "pages"):
        article_html = re.search("<article>(.*)</article>", page.html, re.DOTALL)[
            1
        ].replace("<b>", "")
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert collect_rows(page_texts(spark, sample_dir)) == sort_rows(expected)


def test_extracts_article_by_density_without_semantic_hints(sample_dir):
    def strip_semantic_hints(markup: str) -> str:
        generic_markup = re.sub(
            r"<(/?)(?:article|aside|footer|header|main|nav)\b", r"<\1div", markup
        )
        return re.sub(r' (?:class|id|role)="[^"]*"', "", generic_markup)

    matches = [
        extract_article_text(strip_semantic_hints(page.html))
        == extract_article_text(page.html)
        for page in read_stored_records(sample_dir, "pages")
    ]
    assert sum(matches) >= 0.99 * len(matches) > 0


def test_handles_nulls_duplicates_and_empty_input(spark):
    schema = "page_id bigint, text string, html string"
    rows = [(None, "old", None), (1, "old", "<p>a"), (1, "old", "<p>a")]
    assert collect_rows(extract_main_text(make_df(spark, rows, schema))) == [
        (None, ""),
        (1, "a"),
        (1, "a"),
    ]
    assert collect_rows(extract_main_text(make_df(spark, [], schema))) == []
