"""Language model scoring from n-gram counts stored in a log-frequency Bloom filter (Talbot and Osborne, 2007).

Text is tokenized into ASCII-lowercased words followed by an end token, so a null or empty text has one token.
Scoring returns one row per input row regardless of its id, and training does not deduplicate rows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.frames import sanitize_text
from quotemill.llm.shards import (
    MAX_BROADCAST_BYTES,
    CountTable,
    ExactCounts,
    PrepareFunction,
)
from quotemill.llm.text import (
    GOLDEN_RATIO,
    Words,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_windows,
)

END_TOKEN = np.uint64(0x2545F4914F6CDD1D)


@dataclass(frozen=True)
class LogFrequencyBloomFilter:
    """A shard layout that quantises a count c to the level ``1 + floor(log(c, base))`` and stores it in unary.

    A key is inserted once for each level up to its own, and a lookup probes successive levels until the first miss.
    Levels are never underestimated; with ``bits_per_entry=10`` they are overestimated about 2% of the time. An
    entry's five bits are in the same 64-bit word, so each probe is a single read.
    """

    base: float = 2.0
    bits_per_entry: int = 10

    def levels(self, counts: np.ndarray) -> np.ndarray:
        """Quantise counts to levels. Counts must be at least 1."""
        return 1 + np.floor(np.log(counts) / math.log(self.base) + 1e-9).astype(
            np.int64
        )

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Return the midpoint of each level's count range, or 0 for level 0."""
        lower_bounds = np.ceil(
            self.base ** np.arange(levels.max(initial=0) + 1.0) - 1e-9
        )
        return np.concatenate(
            [
                [0],
                (
                    lower_bounds[:-1]
                    + np.maximum(lower_bounds[1:] - 1, lower_bounds[:-1])
                )
                / 2,
            ]
        )[levels]

    def pack(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        """Serialize one shard as a bit array sized for its number of entries."""
        levels = self.levels(counts)
        bit_array = np.zeros(levels.sum() * self.bits_per_entry // 64 + 1, np.uint64)
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(bit_array, *self._places(keys, level, len(bit_array)))
        return bit_array.tobytes()

    def probe(self, payload: bytes, keys: np.ndarray) -> np.ndarray:
        """Return the level of each key, or 0 if the key is not found."""
        bit_array = np.frombuffer(payload, np.uint64)
        levels = np.zeros(len(keys), np.int64)
        active_indices = np.arange(len(keys))
        level = 0
        while len(active_indices):
            level += 1
            word_indices, masks = self._places(
                keys[active_indices], level, len(bit_array)
            )
            active_indices = active_indices[bit_array[word_indices] & masks == masks]
            levels[active_indices] = level
        return levels

    @staticmethod
    def _places(
        keys: np.ndarray, level: int, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each entry's word index (from the upper half of its hash) and bit mask (from the lower half)."""
        hashes = mix64(keys + np.uint64(level * int(GOLDEN_RATIO) % 2**64))
        masks = np.zeros_like(hashes)
        for shift in range(0, 30, 6):
            masks |= 1 << (hashes >> shift & 63)
        return ((hashes >> 32) * n_words >> 32).view(np.int64), masks


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model with exact counts, add-half smoothing and one bucket for all out-of-vocabulary tokens."""

    table: CountTable

    @classmethod
    def train(cls, documents: DataFrame, text_column: str = "text") -> "UnigramModel":
        """Train the model by counting the tokens in all documents."""
        texts_df = documents.select(sanitize_text(text_column).alias("text"))
        return cls(
            CountTable.build(texts_df, lambda batch: _tokenize(batch)[0], ExactCounts())
        )

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return self.table.total

    @property
    def mass(self) -> float:
        """The sum of all smoothed counts."""
        return self.table.total + 0.5 * (self.table.n_keys + 1)

    def score(
        self,
        documents: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Return the id, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``score`` (log10 probability) per row."""
        mass = self.mass

        def prepare_batch(batch: pa.RecordBatch):
            tokens, offsets = _tokenize(batch["text"])

            def score_batch(counts: np.ndarray) -> pa.RecordBatch:
                is_known = (counts > 0).astype(np.int64)
                return _sum_per_document(
                    batch,
                    offsets,
                    n_known=is_known,
                    score=np.log10((counts + 0.5) / mass),
                )

            return tokens, score_batch

        fields_ddl = "n_known long, score double"
        return _score_documents(
            self.table,
            documents,
            id_column,
            text_column,
            prepare_batch,
            fields_ddl,
            max_broadcast_bytes,
        )


@dataclass(frozen=True)
class BloomLanguageModel:
    """An interpolated n-gram model that stores the counts of all orders in one sharded Bloom filter.

    The filter uses about ten bits per distinct n-gram, with no pruning. Each order's relative frequency is
    interpolated with the next lower order, using a weight that approaches ``max_weight`` as the context count
    grows. Unigrams are smoothed as in :class:`UnigramModel`, so every score is finite. An n-gram's count is capped
    at the counts of its subsequences, which removes most false positives. Because counts are quantised,
    probabilities sum to 1 only approximately. A model trained on an empty corpus scores every text as 0.
    """

    table: CountTable
    order: int
    unigram_mass: float
    max_weight: float = 0.4
    context_prior: float = 4.0

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        order: int = 2,
        layout: LogFrequencyBloomFilter = LogFrequencyBloomFilter(),
        unigrams: UnigramModel | None = None,
        text_column: str = "text",
    ) -> "BloomLanguageModel":
        """Count all n-grams up to ``order``. Pass ``unigrams`` to reuse a model trained on the same documents."""
        if order < 1:
            raise ValueError("order must be at least 1")
        unigrams = unigrams or UnigramModel.train(documents, text_column)
        texts_df = documents.select(sanitize_text(text_column).alias("text"))
        table = CountTable.build(
            texts_df, lambda batch: _hash_ngrams(*_tokenize(batch), order)[0], layout
        )
        return cls(table, order, unigrams.mass)

    def score(
        self,
        documents: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Return the id, ``n_tokens``, ``score`` (log10 probability) and ``perplexity`` of each document.

        The filter is broadcast if it fits in ``max_broadcast_bytes``; otherwise lookups are shuffled to its shards.
        """
        layout = self.table.layout
        order = self.order
        mass = self.unigram_mass
        max_weight = self.max_weight
        context_prior = self.context_prior

        def prepare_batch(batch: pa.RecordBatch):
            tokens, offsets = _tokenize(batch["text"])
            keys, ends_by_order = _hash_ngrams(tokens, offsets, order)

            def score_batch(levels: np.ndarray) -> pa.RecordBatch:
                lower_order_counts, *higher_order_counts = np.split(
                    layout.counts(levels),
                    lengths_to_offsets([len(ends) for ends in ends_by_order])[1:-1],
                )
                probs = (lower_order_counts + 0.5) / mass
                for ends, raw_counts in zip(ends_by_order[1:], higher_order_counts):
                    context_counts = lower_order_counts[ends - 1]
                    counts = np.zeros(len(tokens))
                    counts[ends] = np.minimum(
                        raw_counts, np.minimum(context_counts, lower_order_counts[ends])
                    )
                    probs[ends] += (
                        max_weight
                        * (counts[ends] - context_counts * probs[ends])
                        / (context_counts + context_prior)
                    )
                    lower_order_counts = counts
                return _sum_per_document(
                    batch, offsets, score=np.log10(np.minimum(probs, 1))
                )

            return keys, score_batch

        scored_df = _score_documents(
            self.table,
            documents,
            id_column,
            text_column,
            prepare_batch,
            "score double",
            max_broadcast_bytes,
        )
        return scored_df.withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    return np.insert(words.hashes(), words.offsets[1:], END_TOKEN), lengths_to_offsets(
        words.counts + 1
    )


def _hash_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the hashes of the n-grams within each text, lowest order first, and their end positions per order."""
    keys, ends_by_order = [], []
    for ngram_size in range(1, order + 1):
        starts = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - ngram_size + 1, 0)
        )
        keys.append(hash_windows(tokens, ngram_size)[starts])
        ends_by_order.append(starts + ngram_size - 1)
    return np.concatenate(keys), ends_by_order


def _sum_per_document(
    batch: pa.RecordBatch, offsets: np.ndarray, **token_values: np.ndarray
) -> pa.RecordBatch:
    sums = {
        name: np.add.reduceat(values, offsets[:-1])
        for name, values in token_values.items()
    }
    return pa.record_batch({"id": batch["id"], "n_tokens": np.diff(offsets), **sums})


def _score_documents(
    table: CountTable,
    documents: DataFrame,
    id_column: str,
    text_column: str,
    prepare_batch: PrepareFunction,
    fields_ddl: str,
    max_broadcast_bytes: int,
) -> DataFrame:
    texts_df = documents.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    schema = f"id {texts_df.schema['id'].dataType.simpleString()}, n_tokens long, {fields_ddl}"
    return table.map(
        texts_df, prepare_batch, schema, max_broadcast_bytes
    ).withColumnRenamed("id", id_column)
