"""Test main-text extraction on synthetic pages with known article content."""

from __future__ import annotations

import html
import random
import re

import pyarrow.parquet as pq
import pytest

from linkloom.llm.page_outline import Outline
from linkloom.llm.queries import main_texts
from linkloom.llm.style_tree import extract_main_text
from tests.comparing import assert_rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.made_up import make_df

# Boilerplate is detectable only by repetition in the first two templates, and only by markup in the rest.
TEMPLATES = {
    "plain": """<div>The Daily Example, since 1901</div><div>{article}</div>
        <div><p>All rights reserved.<p>Write to the editors at any time.</div>""",
    "table": """<table><tr><td class=c1>Today's weather is like yesterday's<td class=c2>{article}
        <div class=c3>Was this page helpful?</div></table>
        <div class=c4><div>Our most read articles of all time, chosen by the editors for you:</div>
        <div>{word}</div></div>""",
    "semantic": """<header><h1>{word}</h1></header><nav>{word}</nav><main><article>{article}
        <div class="adSlot">{chatter}</div></article><section id="comments"><article>{chatter}
        </article></section></main><aside>{chatter}</aside><form>{word}</form><div>{word}</div>""",
    "wrapped": """<form><div class="page with-sidebar"><div><a href=/>{word}</a>
        <a href=/a>{word}</a></div><div class=text>{article}</div>
        <div class="cookie-bar">{word}</div></div></form>""",
}


def run_extraction(spark, rows):
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )
    return extract_main_text(pages_df).select("page_id", "text")


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "a <b>bo</b>ld\n\t<i>one<p>two<br>lines<P>three",
            ["a bold one", "two lines", "three"],
        ),
        ("<p>&lt;p&gt; &amp;amp; &#233;&nbsp;&copy 1 < 2", ["<p> &amp; é © 1 < 2"]),
        ("<title>t</title><script>'</p>'</SCRIPT>a<!-- <p> -->b<style>open", ["ab"]),
        ('<div title="a > b">x</p>y</span></div></div>z', ["x", "y", "z"]),
        ("<ul><li>a<li>b<ul><li>c</ul></ul><hr>d", ["a", "b", "c", "d"]),
        ("<p>a <button>b</button>c<svg/><div hidden><p>d</div>e", ["a c", "e"]),
        ("&#" + "9" * 5000 + ";<p x='", ["\ufffd"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert [text for _, text in Outline(page).blocks] == blocks


def test_extracts_articles_from_each_template(strained):
    rng, rows, expected = random.Random(1), [], []
    for site, num_pages in {
        "plain": 60,
        "table": 4,
        "semantic": 1,
        "wrapped": 1,
    }.items():
        for i in range(num_pages):
            if not 0 < i < num_pages / 3:
                blocks = [
                    generate_text(rng, 5),
                    *(generate_text(rng, 30) for _ in range(1 + i % 4)),
                    "End.",
                ]
            article = f"<h1>{blocks[0]}</h1>" + "".join(
                f"<p>{text}" for text in blocks[1:]
            )
            template_vars = {
                "article": article,
                "word": generate_text(rng, 2),
                "chatter": generate_text(rng, 200),
            }
            page = TEMPLATES[site].format(**template_vars)
            expected.append((len(rows), "\n\n".join(blocks)))
            rows.append((len(rows), f"https://{site}.test/{i}", page))
    assert_rows(run_extraction(strained, rows), expected)


def test_extracts_article_despite_misleading_tag_and_class_names(spark):
    pages = [
        '<article class="post has-comments tag-cookies">{}</article>',
        '<div class="content no-sidebar">{}</div>',
        "<form><nav>Home</nav><div>{}</div></form>",
        '<div class="col-main"></div><div>{}</div>',
        "<div>{}</div><article><a href=/next>Next</a></article>",
        "<article><header><h2>{}</h2></header><footer>Tags</footer></article>",
    ]
    rows = [
        (page_id, None, page.format("The whole story."))
        for page_id, page in enumerate(pages)
    ]
    assert_rows(
        run_extraction(spark, rows),
        [(page_id, "The whole story.") for page_id, *_ in rows],
    )


def test_edge_case_rows(spark):
    paragraphs = [generate_text(random.Random(seed), 20) for seed in range(10_000)]
    rows = [
        (1, "x://a/", None),
        (2, "x://a/", ""),
        (3, "x://a/", "<nav>only a menu</nav>"),
    ]
    rows += [
        (None, None, "<p>no url"),
        (4, None, "<p>no url"),
        (5, "nowhere", "no markup"),
    ]
    rows += [(6, "x://copies/", "<p>again")] * 2 + [(7, "x://copies/2", "<p>again")]
    rows += [
        (8, "x://long/", "<p>".join(paragraphs)),
        (9, "x://deep/", "<div>" * 5000 + "deep"),
    ]
    expected_texts = [
        "",
        "",
        "",
        "no url",
        "no url",
        "no markup",
        *["again"] * 3,
        "\n\n".join(paragraphs),
        "deep",
    ]
    assert_rows(
        run_extraction(spark, rows),
        [(row[0], text) for row, text in zip(rows, expected_texts)],
    )


def test_empty_table(spark):
    assert_rows(run_extraction(spark, []), [])


def test_query_returns_only_article_tag_content(spark, test_data):
    expected = []
    for page in pq.read_table(test_data / "sf0.1" / "pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        parts = re.split("</?(?:p|h1)>", re.sub("<br?>", "", article))
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(main_texts(spark, str(test_data / "sf0.1")), expected)
