"""Tests for HTML article extraction. All pages, names and comments defined here are synthetic."""

import itertools
import random
import re
from html import unescape

import numpy as np
import pytest

from rehabtally.llm.html_extraction import (
    extract_article_text,
    extract_articles,
    fit_block_classifier,
)
from rehabtally.llm.html_features import PRIOR_WEIGHTS
from rehabtally.llm.min_cut import find_source_partition
from rehabtally.sources.tables import read_table
from tests.llm.corpora import generate_text
from tests.support import make_df, collect_sorted_tuples

FIRST, SECOND, THIRD, REMARK = (
    generate_text(random.Random(n), 45) + "." for n in range(4)
)
ARTICLE = "\n".join(["A title", FIRST, "Short.", SECOND, THIRD])
OPENING_HTML = f"<h1>A title</h1><p>{FIRST}<p>Short.</p>"
CLOSING_HTML = f"<p>{SECOND}</p><p>{THIRD}</p>"
MENU_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>All the news</a></ul>"
COMMENT_HTML = f"<div><b>reader1</b><p>{REMARK}</p></div>"
H2_ARTICLE_HTML = (OPENING_HTML + CLOSING_HTML).replace("h1>", "h2>")
LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{OPENING_HTML}
        <div class="ad-slot">{REMARK}</div>{CLOSING_HTML}<form><label>Your mail</label></form></article>
        <section id=comments><article><p>{REMARK}</p></article></section></main>
        <aside><p>{REMARK}</p></aside><footer>Contact us.</footer>""",
    "class names": f"""<body class="has-sidebar"><div id=cookieNotice><p>{REMARK}</p></div>
        <div class="with-sidebar"><div class=post-body>{OPENING_HTML}{CLOSING_HTML}{MENU_HTML}</div>
        <div class=sidebar><p>{REMARK}</p></div></div>""",
    "no names": f"""<div>{MENU_HTML}</div><div><div>{OPENING_HTML}{CLOSING_HTML}</div></div>
        <div><div><b>reader1</b><p>{REMARK}</p></div></div><div>&copy; Somebody</div>""",
    "long discussion": f"""<article class="post has-comments"><section>{OPENING_HTML}</section>
        <section>{CLOSING_HTML}</section></article><ol class=responses>{f"<li>{REMARK}" * 9}</ol>""",
    "headline apart": f"""<title>A title</title><div>Site</div><h1>A title</h1>
        <div class=content><p>{FIRST}</p><p>Short.</p>{CLOSING_HTML}</div>""",
    "table in a form": f"<form><table><tr><td>{MENU_HTML}<td>{OPENING_HTML}{CLOSING_HTML}<tr><td>Imprint</table>",
    "article header": f"""<article><header><h1>A title</h1></header><p>{FIRST}</p><p>Short.</p>
        <p hidden>{REMARK}</p><script>let end = "</p>";</script><!-- <p>old</p> -->{CLOSING_HTML}""",
    "topic classes": f"""<nav>{MENU_HTML}</nav>
        <article class="post category-social tag-search">{H2_ARTICLE_HTML}</article>""",
    "frame without h1": f"""<form><div class=sidebar-layout><div class=entry>{H2_ARTICLE_HTML}</div>
        <div class=sidebar><h2>About</h2><p>{REMARK}</p></div></div></form>""",
    "unnamed comments": f"<main><article>{OPENING_HTML}{CLOSING_HTML}</article><div>{COMMENT_HTML * 9}</div>",
    "comments under a heading": f"""<div><div>{OPENING_HTML}{CLOSING_HTML}</div>
        <div><h3>Comments (9)</h3>{COMMENT_HTML * 9}</div></div>""",
    "nested comments": f"""<article>{OPENING_HTML}{CLOSING_HTML}
        <section>{f"<article>{COMMENT_HTML}</article>" * 2}</section></article>""",
    "nested body": f"""<article><h1>A title</h1>
        <article><p>{FIRST}</p><p>Short.</p>{CLOSING_HTML}</article></article>""",
    "teaser": f"""<main><article>{OPENING_HTML}{CLOSING_HTML}</article>
        <div><article><h2><a href=x>Other</a></h2><p>{REMARK}</p></article></div></main>""",
    "site name in the frame": f"""<div id=content><header><h1>Site</h1></header>
        <article>{OPENING_HTML}{CLOSING_HTML}</article></div>""",
}


@pytest.fixture(scope="module", params=["prior", "fitted"])
def weights(request, spark, medium_dir):
    if request.param == "prior":
        return np.array(list(PRIOR_WEIGHTS.values()))
    return fit_block_classifier(
        read_table(spark, medium_dir, "pages"), sample_pages=100
    )


def test_min_cut_cost_matches_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        terminals = [rng.randint(-9, 9) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 6)) for _ in range(10)]

        def compute_cut_cost(labels):
            terminal_cost = sum(
                abs(t) for t, label in zip(terminals, labels) if label != (t > 0)
            )
            return terminal_cost + sum(
                capacity for a, b, capacity in edges if labels[a] != labels[b]
            )

        min_cost = min(
            map(compute_cut_cost, itertools.product([False, True], repeat=7))
        )
        assert compute_cut_cost(find_source_partition(terminals, edges)) == min_cost


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(weights, layout):
    assert extract_article_text(LAYOUTS[layout], weights) == ARTICLE


def test_extracted_text_matches_article_element_on_sample_pages(
    spark, medium_dir, weights
):
    def extract_expected_text(html):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1].replace(
            "<br>", " "
        )
        blocks = (
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:h1|p)>", inner_html)
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    articles = extract_articles(
        read_table(spark, medium_dir, "pages"), weights, keep=["html"]
    )
    pages = articles.collect()
    assert pages and [page.text for page in pages] == [
        extract_expected_text(page.html) for page in pages
    ]


def test_keeps_content_section_whose_id_matches_its_heading(weights):
    html = f"""<article>{OPENING_HTML}<h2 id=social-history>Social history</h2><p>{SECOND}</p>
        <section id=the-search-for-water><h2>The search for water</h2><p>{THIRD}</p></section>
        <section id=newsletter><h2>Newsletter</h2><p>{REMARK}</p></section></article>"""
    sections = ["Social history", SECOND, "The search for water", THIRD]
    assert extract_article_text(html, weights).split("\n") == [
        "A title",
        FIRST,
        "Short.",
        *sections,
    ]


def test_smoothing_keeps_ambiguous_block_between_content_blocks():
    weights = np.array(list(PRIOR_WEIGHTS.values()))
    html = f"<article><p>{FIRST}<p><a href=x>{REMARK}</a><p>{SECOND}</article>"
    assert REMARK in extract_article_text(html, weights)
    assert REMARK not in extract_article_text(html, weights, smoothness=0)


def test_decodes_entities_and_normalizes_whitespace(weights):
    html = "<article><p title='a>b'> 1 < 2 &amp;&amp;\n\tx&#233;<b>y</b><br>&lt;i&gt;&amp;lt; </p>"
    assert extract_article_text(html, weights) == "1 < 2 && xéy <i>&lt;"


def test_handles_empty_malformed_and_oversized_pages(spark):
    long_page = "<article>" + f"<p>{FIRST}" * 5000
    deeply_nested_page, oversized_entity = (
        "<div>" * 50_000 + FIRST,
        "<p>&#" + "9" * 5000,
    )
    htmls = [
        None,
        "",
        "<",
        "<p",
        "<!-- open",
        deeply_nested_page,
        oversized_entity,
        long_page,
    ]
    pages = make_df(
        spark, "page_id long, url string, html string", [(1, None, h) for h in htmls]
    )
    articles = extract_articles(pages, fit_block_classifier(pages))
    texts = [text for (text,) in collect_sorted_tuples(articles, "text")]
    assert texts == sorted(["", "", "<", "", "", FIRST, "�", "\n".join([FIRST] * 5000)])
