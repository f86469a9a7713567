"""Tests for the minimum cut solver against brute force, and for main text extraction from synthetic HTML pages."""

import html
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from quotemill.llm import queries
from quotemill.llm.html_extraction import BlockClassifier, extract_main_text
from quotemill.llm.min_cut import solve_min_cut
from tests.llm.samples import (
    assert_input_preserved,
    make_corpus,
    make_edge_case_corpus,
    prose,
)

FIRST, SECOND, NOISE = (" ".join(prose(seed, 50).split()) for seed in range(3))
ARTICLE_HTML = f"<h1>Head line</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"Head line {FIRST} Yes. {SECOND}"
LINKS_HTML = "<ul>" + '<li><a href="/x">Some page</a>' * 5 + "</ul>"

PAGES = {
    f"<header><h1>Site</h1><nav>{LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><article><p>{NOISE * 3}</article></section></main><footer>{NOISE}</footer>": ARTICLE_TEXT,
    f"<body class=has-sidebar><div class=a>{LINKS_HTML}</div><div class=b>{ARTICLE_HTML}</div><div class=c><p>{NOISE}</div>": ARTICLE_TEXT,
    f"<table><tr><td>{LINKS_HTML}<td>{FIRST}<br><br>{SECOND}<td>Buy now</table>": f"{FIRST} {SECOND}",
    f"<form><div class=cookieNotice>{NOISE}</div><div>{ARTICLE_HTML}</div><input name=q></form>": ARTICLE_TEXT,
    f"<div><h1>Head line</h1><div class=part><p>{FIRST}<p>Yes.</div><div>{LINKS_HTML}</div>"
    f"<div class=part><p>{SECOND}": ARTICLE_TEXT,
    f"<article><header><h1>Head line</h1></header><p>{FIRST}<div class=ad-slot>{NOISE}</div><p>Yes."
    f"<aside>{NOISE}</aside><p>{SECOND}<form><label>Your mail</label><button>Send</button></form></article>": ARTICLE_TEXT,
    f'<article><p>{FIRST}<p><a href="/source">A source</a><p>{SECOND}</article>': f"{FIRST} A source {SECOND}",
    '<title>No</title><style>p{}</style><script>a="</p>"</script><article><p>A&amp;B &#233;\n\t<b>bo</b>ld<!-- no -->'
    "<span hidden>no<i>no</i></span>!<![bad[ x ]]> 1 < 2": "A&B é bold! 1 < 2",
    "<div>" * 5_000
    + "<article>"
    + "<p><b>Word." * 20_000: " ".join(["Word."] * 20_000),
    f"<title>Short | Site</title><div><h1>Site</h1>Our motto</div><div><h2>Short</h2><p>A brief note of a dozen words "
    f"is all that there is.</div><div><div><p>{NOISE}</div><div><p>{NOISE}</div></div>": (
        "Short A brief note of a dozen words is all that there is."
    ),
    f"<div><h1>Head line</h1><p>Yes.<ul><li>{FIRST}<li>{SECOND}</ul></div><div>Imprint</div>": (
        f"Head line Yes. {FIRST} {SECOND}"
    ),
    "Only text.": "Only text.",
    f"<nav>{LINKS_HTML}</nav><article></article><footer>{NOISE}</footer>": "",
    None: "",
}


def test_min_cut_cost_matches_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        node_scores = [rng.randint(-6, 6) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 5)) for _ in range(10)]

        def compute_cost(labels):
            unary_cost = sum(
                abs(score)
                for score, label in zip(node_scores, labels)
                if label != (score > 0)
            )
            return unary_cost + sum(
                capacity for a, b, capacity in edges if labels[a] != labels[b]
            ), sum(labels)

        assert compute_cost(solve_min_cut(node_scores, edges)) == min(
            map(compute_cost, itertools.product([False, True], repeat=7))
        )


def test_extracts_main_text_across_layouts_before_and_after_training(spark, small_dir):
    pages_df = make_corpus(spark, list(PAGES)).withColumnRenamed("text", "html")
    trained_classifiers = [
        BlockClassifier.train(df)
        for df in (queries.read_table(spark, small_dir, "pages"), pages_df)
    ]
    assert BlockClassifier() not in trained_classifiers
    for classifier in (BlockClassifier(), *trained_classifiers):
        assert [
            row.text for row in extract_main_text(pages_df, classifier).collect()
        ] == list(PAGES.values())


def test_query_extracts_article_text_from_every_page(spark, small_dir):
    expected = {}
    for page in queries.read_table(spark, small_dir, "pages").collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page.page_id] = (page.url, text, len(text))
    assert {
        row.page_id: row[1:4] for row in queries.main_text(spark, small_dir).collect()
    } == expected


def test_handles_edge_cases_and_empty_tables(spark):
    pages_df = make_edge_case_corpus(spark).withColumn("html", F.col("text"))
    assert [
        row.text for row in assert_input_preserved(extract_main_text(pages_df))[:4]
    ] == ["", "", "", "one"]
    assert BlockClassifier.train(pages_df.limit(0)).weights == pytest.approx(
        BlockClassifier().weights
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()
