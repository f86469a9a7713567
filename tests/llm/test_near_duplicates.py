"""Tests for weighted MinHash, connected components and near-duplicate clustering against brute force."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from quotemill.llm import queries
from quotemill.llm.components import connected_components
from quotemill.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    with_duplicate_classes,
)
from quotemill.llm.weighted_minhash import compute_minhash_signature
from tests.llm.samples import (
    EDGE_CASE_ROW_COUNT,
    assert_input_preserved,
    make_corpus,
    replace_words,
    make_edge_case_corpus,
    prose,
)


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted([labels[a], labels[b]])
        labels = {
            node: low if component_id == high else component_id
            for node, component_id in labels.items()
        }
    return labels


def brute_force_clusters(texts):
    def count_shingles(text):
        words = re.sub(r"[^\w\s]|_", "", text.lower()).split()
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    shingle_counts = {text: count_shingles(text) for text in texts.values()}
    doc_freq = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        shingle: math.sqrt(1 + math.log((1 + len(shingle_counts)) / (1 + count)))
        for shingle, count in doc_freq.items()
    }
    weights = {
        text: {key: (1 + math.log(n)) * idf[key] for key, n in counts.items()}
        for text, counts in shingle_counts.items()
    }

    def is_near_duplicate(a, b):
        intersection = sum(min(a[key], b[key]) for key in a.keys() & b.keys())
        return (
            intersection
            and intersection / (sum(a.values()) + sum(b.values()) - intersection) >= 0.8
        )

    pairs = itertools.combinations(texts, 2)
    return find_connected_components(
        texts,
        [
            (a, b)
            for a, b in pairs
            if is_near_duplicate(weights[texts[a]], weights[texts[b]])
        ],
    )


def test_minhash_match_rate_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(5)
    for size, noise_sigma in ((8, 1.0), (700, 0.2), (700, 1.5)):
        keys = rng.integers(0, 2**64, size, np.uint64)
        a = rng.uniform(0.1, 9, size).astype(np.float32)
        b = (a * rng.lognormal(0, noise_sigma, size)).astype(np.float32)
        matches = compute_minhash_signature(keys, a, 4000) == compute_minhash_signature(
            keys[::-1], b[::-1], 4000
        )
        assert matches.mean() == pytest.approx(
            np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03
        )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [
        *itertools.pairwise(rng.sample(range(40), 40)),
        *((199, node) for node in range(150, 199)),
        (7, 7),
    ]
    edges += [tuple(rng.sample(range(50, 150), 2)) for _ in range(60)]
    actual = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    ).collect()
    assert sorted(actual) == sorted(
        find_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def test_query_matches_brute_force_clusters(spark, small_dir):
    texts = dict(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = (
        queries.near_duplicate_classes(spark, small_dir)
        .select("doc_id", "class_id")
        .collect()
    )
    assert sorted(actual) == sorted(brute_force_clusters(texts).items())


def test_clusters_are_preserved_with_small_tiles_and_non_broadcast_frequencies(
    spark, either_join
):
    base_text = prose("family", 200)
    chain_text = prose("chain", 200)
    variants = [
        base_text,
        base_text.upper(),
        *(replace_words(base_text, pos) for pos in range(10, 190, 15)),
    ]
    # The texts in each pair are near-duplicates of each other, but not of the base text.
    paired_texts = [
        replace_words(base_text, *range(start, 170, 25), extra_pos)
        for start in range(5, 25, 4)
        for extra_pos in (180, 190)
    ]
    edit_chain = [
        replace_words(chain_text, *range(10, 10 + 20 * step, 10)) for step in range(7)
    ]
    non_duplicates = [
        prose(seed, 60) + " " + prose("shared passage", 60) for seed in range(5)
    ]
    texts = dict(
        enumerate(
            [
                *non_duplicates,
                *paired_texts,
                *variants,
                *edit_chain,
                base_text,
                "Two words",
                "two WORDS!",
                "two",
            ]
        )
    )
    expected = brute_force_clusters(texts)
    assert sorted(Counter(expected.values()).values()) == [1] * 6 + [2] * 6 + [7, 15]

    settings = NearDuplicateSettings(tile_bytes=12_000, max_broadcast_bytes=0)
    actual = (
        with_duplicate_classes(make_corpus(spark, texts), settings)
        .select("doc_id", "class_id")
        .collect()
    )
    assert sorted(actual) == sorted(expected.items())


def test_keeps_longest_text_per_duplicate_id_regardless_of_row_order(spark):
    doc_lengths = [(1, 30), (1, 90), (1, 60), (2, 90), (2, 60), (2, 30)]
    rows = [
        (doc_id, prose((doc_id, n_words), n_words), n_words)
        for doc_id, n_words in doc_lengths
    ]
    deduplicated_df = drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id BIGINT, text STRING, n_words INT")
    )
    assert sorted(deduplicated_df.select("doc_id", "n_words").collect()) == [
        (1, 90),
        (2, 90),
    ]


def test_handles_edge_cases_and_empty_tables(spark):
    rows = assert_input_preserved(with_duplicate_classes(make_edge_case_corpus(spark)))
    assert [(row.doc_id, row.class_id) for row in rows if row.is_duplicate] == [(1, 0)]
    assert [row.class_id for row in rows[-4:]] == [50, 50, None, None]
    deduplicated_df = drop_near_duplicates(make_edge_case_corpus(spark))
    assert (deduplicated_df.columns, deduplicated_df.count()) == (
        make_edge_case_corpus(spark).columns,
        EDGE_CASE_ROW_COUNT - 2,
    )
    assert drop_near_duplicates(make_corpus(spark, [])).isEmpty()
