"""Tests that sharded counts match collections.Counter for both broadcast and shuffle lookups."""

from collections import Counter

import pyarrow as pa
import pytest

from quotemill.llm import shards
from quotemill.llm.text import Words
from tests.llm.samples import make_corpus, prose

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def tiny_batches(spark):
    """Shrink Arrow batches to simulate a large corpus: many blocks, with each shard's lookups spanning batches."""
    spark.conf.set(ARROW_BATCH_SIZE_KEY, 3)
    yield
    spark.conf.unset(ARROW_BATCH_SIZE_KEY)


def test_counts_are_exact_with_many_shards_and_a_hot_key(
    spark, monkeypatch, tiny_batches
):
    monkeypatch.setattr(shards, "TEXT_BYTES_PER_SHARD", 20)
    monkeypatch.setattr(shards, "SLICE_BYTES", 500)
    texts = [f"everywhere {prose(doc_id, 20)}" for doc_id in range(60)]
    count_table = shards.CountTable.build(
        make_corpus(spark, texts[:20]),
        lambda batch: Words.of(batch).hashes(),
        shards.ExactCounts(),
    )
    assert shards.MIN_SHARDS < count_table.shards.count() < count_table.n_shards

    def prepare_lookup(batch):
        words = Words.of(batch["text"])

        def build_output_batch(counts):
            return pa.record_batch(
                {
                    "text": batch["text"],
                    "counts": pa.ListArray.from_arrays(words.offsets, counts),
                }
            )

        return words.hashes(), build_output_batch

    word_counts = Counter(" ".join(texts[:20]).split())
    lookup_texts = [*texts, *[""] * 8]
    expected = sorted(
        (text, [word_counts[word] for word in text.split()]) for text in lookup_texts
    )
    for broadcast_threshold in (0, shards.MAX_BROADCAST_BYTES):
        result = count_table.map(
            make_corpus(spark, lookup_texts),
            prepare_lookup,
            "text string, counts array<long>",
            broadcast_threshold,
        )
        assert sorted(result.collect()) == expected
