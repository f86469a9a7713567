"""Tests for greedy string tiling against brute force, and for detecting benchmark items in synthetic documents."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import queries
from quotemill.llm.decontamination import (
    TilingSettings,
    find_benchmark_matches,
    with_contamination,
)
from quotemill.llm.text import mix64
from quotemill.llm.tiling import greedy_string_tiling
from tests.llm.samples import (
    assert_input_preserved,
    make_corpus,
    replace_words,
    make_edge_case_corpus,
    prose,
)

ITEM = prose("item", 40)
sequences = st.lists(
    st.tuples(st.integers(5, 7), st.sampled_from([1, 1, 1, 2, 18])), max_size=12
).map(lambda runs: [word for word, count in runs for _ in range(count)])


def make_benchmark(spark, texts):
    return make_corpus(spark, texts).withColumnRenamed("doc_id", "item_id")


def brute_force_tiles(pattern, text, min_match):
    pattern, text, tiles = [*pattern, "end"], [*text, None], []

    def get_match_length(pattern_pos, text_pos):
        return next(
            length
            for length in range(len(pattern))
            if pattern[pattern_pos + length] != text[text_pos + length]
        )

    while True:
        neg_length, pattern_pos, text_pos = min(
            (-get_match_length(i, j), i, j)
            for i in range(len(pattern))
            for j in range(len(text))
        )
        if -neg_length < min_match:
            return sorted(tiles)
        tiles.append((pattern_pos, text_pos, -neg_length))
        (
            pattern[pattern_pos : pattern_pos - neg_length],
            text[text_pos : text_pos - neg_length],
        ) = ["marked"] * -neg_length, [None] * -neg_length


@settings(deadline=None, database=None, max_examples=300)
@given(sequences, sequences, st.integers(1, 5))
def test_greedy_tiling_matches_brute_force(pattern, text, min_match):
    hashed = [mix64(np.array(words, np.uint64)) for words in (pattern, text)]
    assert greedy_string_tiling(*hashed, min_match) == brute_force_tiles(
        pattern, text, min_match
    )


def test_detects_reordered_scattered_and_edited_items_across_block_sizes(spark):
    sentences = ITEM.rstrip(".").split(". ")
    texts = [
        f"{prose(0, 30)} {ITEM.upper()} {prose(1)}",
        ", ".join(reversed(sentences)),
        " ".join(f"{prose(sentence, 3000)} {sentence}" for sentence in sentences),
        replace_words(ITEM, 9, 25),
        " ".join(sentences[:2]),
        " ".join([sentences[0]] * 9),
        " ".join(reversed(ITEM.split())),
        prose("clean"),
    ]
    benchmark_df = make_benchmark(
        spark, [prose("other", 40), ITEM, ITEM, None, "", "ba de", prose("third", 40)]
    )
    for block_bytes in (1 << 20, 300):
        matches_df = find_benchmark_matches(
            make_corpus(spark, texts),
            benchmark_df,
            TilingSettings(block_bytes=block_bytes),
        )
        rows = matches_df.orderBy("doc_id").collect()
        assert [row[:3] for row in rows] == [
            (0, 1, 1.0),
            (1, 1, 1.0),
            (2, 1, 1.0),
            (3, 1, 0.95),
            (4, 1, 0.5),
        ]
    assert rows[0].tiles == [(0, 30, 40)]
    assert rows[1].tiles == [(0, 30, 10), (10, 20, 10), (20, 10, 10), (30, 0, 10)]


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, small_dir):
    def read_normalized_texts(table_name):
        rows = queries.read_table(spark, small_dir, table_name).collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.lower())) for row in rows}

    items = read_normalized_texts("benchmark").values()
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in read_normalized_texts("documents").items()
    }
    assert any(expected.values())
    result_df = queries.benchmark_contamination(spark, small_dir)
    assert dict(result_df.select("doc_id", "contaminated").collect()) == expected


def test_handles_edge_cases_and_empty_tables(spark, either_join):
    benchmark_df = make_benchmark(spark, [prose(1), prose(2), "again and " * 10])
    rows = assert_input_preserved(
        with_contamination(make_edge_case_corpus(spark), benchmark_df)
    )
    assert [
        (row.doc_id, row.item_id, row.n_items) for row in rows if row.contaminated
    ] == [
        (9, 2, 1),
        (50, 0, 1),
        (50, 0, 1),
        (None, 1, 1),
    ]
    assert (
        with_contamination(make_edge_case_corpus(spark), benchmark_df.limit(0))
        .filter("contaminated")
        .isEmpty()
    )
    assert with_contamination(make_corpus(spark, []), benchmark_df).isEmpty()
