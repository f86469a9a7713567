"""Tests for boilerplate removal and text statistics."""

import re

import duckdb
from pyspark.sql import functions as F

from quotemill.llm import queries
from quotemill.llm.expected import TEXT_STATISTICS_SQL
from quotemill.llm.quality_rules import (
    QualityLimits,
    apply_quality_rules,
    remove_frequent_lines,
)
from tests.comparison import assert_same_rows, run_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_input_preserved,
    make_corpus,
    make_edge_case_corpus,
    prose,
)

COOKIE_BANNER = "Accept our cookies, says notice 17."


def test_query_matches_reference_sql_without_python_udfs(spark, small_dir, capsys):
    result = queries.quality_rules(spark, small_dir)
    expected = run_sql(TEXT_STATISTICS_SQL, small_dir)
    assert_same_rows(result.select(expected.column_names).toArrow(), expected)
    assert result.where("base_failed AND kept").isEmpty()
    result.where("kept").explain()
    assert not re.search("Arrow|Python|Pandas", capsys.readouterr().out)


def test_edge_case_text_statistics_match_reference_sql(spark):
    corpus_df = make_corpus(
        spark,
        [
            *EDGE_CASE_TEXTS,
            "a b c d e x a b c d e f",
            "a a a a a a",
            "a a a a a",
            "<#> $1 & 2% | *",
        ],
    )
    documents = corpus_df.toArrow()
    expected = (
        duckdb.from_arrow(documents)
        .query("documents", TEXT_STATISTICS_SQL)
        .to_arrow_table()
    )
    assert_same_rows(
        apply_quality_rules(corpus_df).select(expected.column_names).toArrow(), expected
    )


def test_removes_line_only_from_hosts_where_it_is_frequent(spark, either_join):
    banner_variants = [
        COOKIE_BANNER,
        COOKIE_BANNER.upper(),
        f"  {COOKIE_BANNER}\r",
        "accept our cookies says notice 2024",
    ]
    frequent_banner_texts = {
        doc_id: f"{banner_variants[doc_id % 4]}\n{prose(doc_id)}\n\n{COOKIE_BANNER}"
        for doc_id in range(6)
    }
    depleted_texts = {6: f"{COOKIE_BANNER}\nshort"}
    rare_banner_texts = {
        doc_id: f"{COOKIE_BANNER}\n{prose(doc_id)}" for doc_id in range(10, 15)
    }
    documents = make_corpus(spark, frequent_banner_texts | depleted_texts, None).union(
        make_corpus(spark, rare_banner_texts, "other")
    )
    rows = {row.doc_id: row for row in remove_frequent_lines(documents).collect()}
    assert [rows[doc_id].clean_text for doc_id in frequent_banner_texts] == [
        f"{prose(doc_id)}\n" for doc_id in frequent_banner_texts
    ]
    assert (rows[0].n_removed_lines, rows[0].removed_chars) == (
        2,
        2 * len(COOKIE_BANNER),
    )
    assert [doc_id for doc_id, row in rows.items() if row.depleted] == [6]
    assert {
        doc_id: rows[doc_id].clean_text for doc_id in rare_banner_texts
    } == rare_banner_texts


def test_line_frequency_ignores_duplicate_documents_and_repeats_within_a_document(
    spark,
):
    texts = [prose("copied")] * 20 + ["\n".join([COOKIE_BANNER] * 20)]
    assert (
        remove_frequent_lines(make_corpus(spark, texts))
        .where("n_removed_lines > 0")
        .isEmpty()
    )


def test_removes_line_only_above_max_line_share(spark):
    documents = make_corpus(
        spark,
        [
            f"{prose(doc_id, 20)}\n{COOKIE_BANNER * (doc_id < 10)}"
            for doc_id in range(40)
        ],
    )
    for max_share, expected_count in ((0.25, 0), (0.24, 10)):
        cleaned_df = remove_frequent_lines(
            documents, QualityLimits(max_line_share=max_share)
        )
        assert cleaned_df.where("n_removed_lines > 0").count() == expected_count


def test_handles_edge_case_rows_and_empty_corpus(spark):
    rows = assert_input_preserved(
        apply_quality_rules(
            make_edge_case_corpus(spark).withColumn("KEPT", F.lit("stale"))
        )
    )
    assert [row.doc_id for row in rows if row.kept] == [50, 50, None, None]
    assert (rows[0].clean_text, rows[0].n_words, rows[0].depleted) == ("", 0, False)
    assert apply_quality_rules(make_corpus(spark, [])).isEmpty()
