"""Test main-text extraction on hand-written pages, sample pages and unseen layouts. All pages are synthetic."""

import html
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.dom import Forest
from starmart.llm.dom_features import ForestArrays, node_features
from starmart.llm.extraction import decode, fit_extractor, main_text
from starmart.llm.layouts import generate_page, generate_synthetic_pages
from tests.llm.support import table, with_conflicting_columns
from tests.support import rows_of

FIRST_PARAGRAPH = "The river rose overnight and the old bridge was closed to all traffic until the engineers had seen it."
SECOND_PARAGRAPH = "Residents were asked to use the ferry, which will run every twenty minutes for the rest of the week."
READER_COMMENT = "I have crossed that bridge every day for thirty years and I never thought that I would see it closed."
STORY = f"Bridge closed {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
LINKS = "<a href='/'>Home</a> <a href='/a'>News</a> <a href='/b'>About</a>"

PAGES = {
    "html5": f"""<!DOCTYPE html><title>Gazette</title><header><h1>Gazette</h1><nav>{LINKS}</nav></header><main><article>
        <header><h1>Bridge closed</h1></header><p>{FIRST_PARAGRAPH}<aside>Read also: floods of the century</aside><p>{SECOND_PARAGRAPH}
        <footer>Filed under roads</footer></article><section id="comments"><h2>Comments</h2><article><p>{READER_COMMENT}</p>
        </article><form><textarea>Write</textarea><button>Send</button></form></section></main><footer>&copy; Us""",
    "classes": f"""<div id="page" class="has-sidebar"><div class="cookieBanner">We use cookies to improve this site.
        </div><div class="top-menu">{LINKS}</div><div class="post"><h1>Bridge closed</h1><div class="entry-content">
        <p>{FIRST_PARAGRAPH}</p><div class="ad-slot">Buy boats today</div><p>{SECOND_PARAGRAPH}</p></div><div class="share">{LINKS}</div>
        </div><div class="comment-list">{f'<div class="comment"><p>{READER_COMMENT}</p></div>' * 12}</div>
        <div id="sidebar"><p>{READER_COMMENT}</p></div><div id="footer">All rights reserved</div></div>""",
    "unnamed": f"""<div>{LINKS}</div><div><h1>Bridge closed</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>
        <div><ul><li>{LINKS}<li>{LINKS}</ul></div><div>Imprint</div>""",
    "boxes": f"""<nav>{LINKS}</nav><div class="post tag-social has-comments"><h1>Bridge closed</h1><div>{FIRST_PARAGRAPH}</div>
        <div>{SECOND_PARAGRAPH}</div></div><footer>Imprint</footer>""",
    "table": f"<TABLE><TR><TD>{LINKS}<TD class=content><H1>Bridge closed</H1>{FIRST_PARAGRAPH}<BR><BR>{SECOND_PARAGRAPH}</TABLE>",
}


@pytest.fixture(scope="module")
def extract(spark):
    model = fit_extractor(generate_synthetic_pages(spark))

    def extract_texts(pages: list[str | None]) -> list[str]:
        pages_df = with_conflicting_columns(
            table(spark, enumerate(pages), "page_id bigint, html string"), "text"
        )
        return [
            text
            for _, text in rows_of(pages_df.select("page_id", main_text("html", model)))
        ]

    return extract_texts


def test_extracts_article_across_markup_styles(extract):
    assert dict(zip(PAGES, extract(list(PAGES.values())))) == dict.fromkeys(
        PAGES, STORY
    )


def test_decodes_entities_normalizes_whitespace_and_strips_markup(extract):
    page = """<nav><a>Menu</a></nav><article><h1>Fish &amp;amp; chips</h1><p title="a > b">un<b>bro</b>ken\n\t 1 < 2
        &#x1F600;&eacute;<script>if (a < b) write("</p>")</script><!-- <p>no</p> --> end<br>line<p>next</article>"""
    assert extract([page]) == ["Fish &amp; chips unbroken 1 < 2 😀é end line next"]


def test_edge_case_pages(extract):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 5000}"
    nested_page = f"<article>{'<span>' * 20_000}{FIRST_PARAGRAPH}"
    huge_entity_page = f"<article><p>{FIRST_PARAGRAPH} &#{'9' * 5000};"
    actual = extract(
        [
            None,
            "",
            "<html></html>",
            "<script>unclosed",
            long_page,
            long_page,
            nested_page,
            huge_entity_page,
            "<div>" * 20_000,
        ]
    )
    assert actual == [
        "",
        "",
        "",
        "",
        *[" ".join([FIRST_PARAGRAPH] * 5000)] * 2,
        FIRST_PARAGRAPH,
        f"{FIRST_PARAGRAPH} \ufffd",
        "",
    ]
    assert extract([]) == []


def test_model_fit_on_empty_input_extracts_nothing(spark):
    pages_df = table(spark, [(PAGES["html5"],)], "html string")
    assert rows_of(
        pages_df.select(main_text("html", fit_extractor(pages_df.limit(0))))
    ) == [("",)]


def test_exact_match_rate_on_unseen_layouts(extract):
    pages = [generate_page(seed) for seed in range(10_000, 10_300)]
    expected_texts = []
    for forest in (Forest([page]) for page in pages):
        runs = [
            text
            for text, (_, size, _, is_main) in zip(forest.texts, forest.runs)
            if is_main or not size
        ]
        expected_texts.append(" ".join("".join(runs).split()))
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(extract(pages), expected_texts)
            ]
        )
        > 0.88
    )


def test_extracts_exact_article_text_from_every_sample_page(spark, medium_dir):
    expected = []
    for page_id, url, page in rows_of(
        spark.read.parquet(f"{medium_dir}/pages.parquet")
    ):
        text = " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )
        expected.append((page_id, url, text, len(text)))
    assert rows_of(queries.page_texts(spark, medium_dir)) == expected


@given(st.lists(st.tuples(st.integers(0, 99), st.integers(-5, 5)), max_size=8))
def test_decode_selects_highest_scoring_rooted_subtree(nodes):
    parents = np.array(
        [0, *(parent_seed % (node + 1) for node, (parent_seed, _) in enumerate(nodes))]
    )
    log_odds = np.array([0.0, *(value for _, value in nodes)])
    masks = (
        np.array([True, *labels])
        for labels in itertools.product([False, True], repeat=len(nodes))
    )
    best_score = max(
        log_odds[mask].sum() for mask in masks if mask[parents[mask]].all()
    )
    mask = decode(parents, log_odds)
    assert mask[parents[mask]].all() and log_odds[mask].sum() == best_score


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <li> <td> <tr> <label> </label> <input> < x".split()
        )
    )
)
def test_malformed_html_parses_to_valid_tree_without_losing_text(fragments):
    forest = Forest([" ".join(fragments)] * 2)
    trees = ForestArrays(forest)
    assert (
        "".join(forest.texts).count("x") == 2 * fragments.count("x")
        and np.isfinite(node_features(trees)).all()
    )
    assert (
        trees.end - trees.node == 1 + trees.among_children(trees.end - trees.node)
    ).all()
