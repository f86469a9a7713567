"""Tests for the Bloom filter and both language models against exact counts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from quotemill.llm import queries
from quotemill.llm.language_model import (
    BloomLanguageModel,
    LogFrequencyBloomFilter,
    UnigramModel,
)
from tests.llm.samples import (
    EDGE_CASE_ROW_COUNT,
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_corpus,
    prose,
)


def tokens(text):
    return [
        word.lower()
        for word in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
    ] + [None]


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(1)
    bloom_filter = LogFrequencyBloomFilter()
    keys, unseen_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = rng.zipf(2, len(keys))
    payload = bloom_filter.pack(keys, counts)
    level_errors = bloom_filter.probe(payload, keys) - [
        int(count).bit_length() for count in counts
    ]
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.025
    assert (bloom_filter.probe(payload, unseen_keys) > 0).mean() < 0.025
    assert bloom_filter.counts(np.arange(5)).tolist() == [0, 1, 2.5, 5.5, 11.5]


def test_query_matches_exact_token_counts(spark, small_dir):
    texts = dict(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if doc_id not in held_out_ids
        for token in tokens(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    rows = queries.language_model_scores(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        token_counts = [counts[token] for token in tokens(texts[row.doc_id])]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts)
        )
        assert 2 * row.base_score < row.score < 0


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 20, 0], ids=["broadcast", "shuffled"]
)
def test_trigram_scores_match_quantized_count_reference(spark, max_broadcast_bytes):
    train_texts = [*EDGE_CASE_TEXTS, *(prose(i % 7, 60) for i in range(20))]
    eval_texts = [
        *train_texts,
        prose("unseen"),
        " ".join(reversed(prose(1, 60).split())),
    ]
    ngram_counts = Counter(
        tuple(doc_tokens[start : start + size])
        for doc_tokens in map(tokens, train_texts)
        for size in (1, 2, 3)
        for start in range(len(doc_tokens) - size + 1)
    )
    smoothed_total = (
        sum(count + 0.5 for ngram, count in ngram_counts.items() if len(ngram) == 1)
        + 0.5
    )

    def get_quantized_count(ngram):
        return (
            0.75 * 2 ** ngram_counts[tuple(ngram)].bit_length() - 0.5
            if ngram_counts[tuple(ngram)]
            else 0
        )

    def compute_expected_score(doc_tokens):
        log_prob = 0
        for end in range(1, len(doc_tokens) + 1):
            prob = (
                get_quantized_count(doc_tokens[end - 1 : end]) + 0.5
            ) / smoothed_total
            for start in range(end - 2, max(end - 4, -1), -1):
                if context_count := get_quantized_count(doc_tokens[start : end - 1]):
                    weight = 0.4 * context_count / (context_count + 4)
                    prob = (
                        weight
                        * get_quantized_count(doc_tokens[start:end])
                        / context_count
                        + (1 - weight) * prob
                    )
            log_prob += math.log10(prob)
        return log_prob

    model = BloomLanguageModel.train(
        make_corpus(spark, train_texts), 3, LogFrequencyBloomFilter(bits_per_entry=2000)
    )
    rows = (
        model.score(
            make_corpus(spark, eval_texts), max_broadcast_bytes=max_broadcast_bytes
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        [compute_expected_score(tokens(text)) for text in eval_texts]
    )
    assert (
        rows[len(EDGE_CASE_TEXTS) + 1].perplexity
        < rows[-1].perplexity
        < rows[-2].perplexity
    )


def test_handles_edge_cases_and_empty_tables(spark, tmp_path):
    make_edge_case_corpus(spark).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.language_model_scores(spark, str(tmp_path)).collect()
    assert len(rows) == EDGE_CASE_ROW_COUNT and all(
        math.isfinite(row.score) for row in rows
    )
    assert {row.n_tokens for row in rows if row.doc_id in (0, 1, 2)} == {1}

    empty_df = make_corpus(spark, [])
    for model in (UnigramModel.train(empty_df), BloomLanguageModel.train(empty_df)):
        assert model.score(empty_df).isEmpty()
        assert model.score(make_corpus(spark, ["some words"])).first().score == 0


def test_non_broadcast_scoring_supports_composite_keys(spark):
    documents_df = make_corpus(spark, [*EDGE_CASE_TEXTS, prose(1), prose(2)])
    keyed_df = documents_df.selectExpr(
        "struct(doc_id, xxhash64(text) AS content) AS key", "text"
    )
    model = BloomLanguageModel.train(documents_df)
    non_broadcast_rows = model.score(keyed_df, "key", max_broadcast_bytes=0).collect()
    assert len(non_broadcast_rows) == len(EDGE_CASE_TEXTS) + 2
    assert sorted(non_broadcast_rows) == sorted(model.score(keyed_df, "key").collect())
