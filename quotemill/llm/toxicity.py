"""Compression-based toxicity scoring: compare each text window's compressed size under two zstandard dictionaries.

Abuse is usually a few words in otherwise ordinary text, so dictionaries of each class's most frequent words are nearly
identical and noise dominates the difference. The toxic dictionary is therefore trained on discriminative words and the
ordinary one on common non-toxic words, and windows are short. Case and punctuation are ignored.
"""

import functools
import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.frames import (
    map_column_slices,
    sample_labelled_documents,
    map_slices,
    sanitize_text,
    with_struct_fields,
)
from quotemill.llm.logistic import fit_logistic, log_loss, sigmoid
from quotemill.llm.text import Words, lengths_to_offsets, concat_ranges
from quotemill.sources.folders import materialize

# Bins per axis of the window histogram: bytes per word under the toxic dictionary, and bytes saved by using it.
LEVELS = 10
MAX_ENTRY_BYTES = 64
SEGMENT_BYTES = 1024
MAX_CACHED_WINDOWS = 1 << 18

# zstandard stores tiny inputs uncompressed and does not search their last bytes for matches, so each window is padded.
PADDING = bytes(24)
# Compressed sizes are whole bytes. A wide separator makes a partial-word match cost clearly more than a full match.
GAP = " | "


@dataclass(frozen=True)
class WindowCompressor:
    """Compresses windows of ``window_words`` words with the trained toxic and ordinary dictionaries."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    def start(self, max_cost: int = LEVELS) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that builds window histograms indexed by (text, toxic cost, saving). Call within a task.

        The saving is only computed up to a toxic cost of ``max_cost``. Results for short windows are cached.
        """
        toxic_cost = _make_cost_function(self.toxic)
        ordinary_cost = _make_cost_function(self.ordinary)
        window_size = self.window_words
        max_level = LEVELS - 1

        def get_bin(window: bytes) -> int:
            cost = toxic_cost(window)
            level = min(max(cost // window_size, 0), max_level)
            saving = (
                min(max(ordinary_cost(window) - cost, 0), max_level)
                if level <= max_cost
                else 0
            )
            return level * LEVELS + saving

        get_bin_cached = functools.lru_cache(MAX_CACHED_WINDOWS)(get_bin)

        def build_histograms(texts: pa.Array) -> np.ndarray:
            windows = _split_into_windows(Words.of(texts).normalised(), window_size)
            vocab_bytes = windows.vocabulary.cast(pa.large_binary()).to_numpy(
                zero_copy_only=False
            )
            bins = np.array(
                [
                    get_bin_cached(w) if len(w) <= MAX_ENTRY_BYTES else get_bin(w)
                    for w in vocab_bytes
                ],
                int,
            )
            flat_indices = windows.owners() * LEVELS**2 + bins[windows.codes]
            return np.bincount(
                flat_indices, minlength=len(texts) * LEVELS**2
            ).reshape(len(texts), LEVELS, LEVELS)

        return build_histograms


@dataclass(frozen=True)
class ToxicityModel:
    """Flags windows where the toxic dictionary uses at most ``max_cost`` bytes per word and saves ``min_saving`` or more.

    ``weights`` are logistic regression coefficients that map a document's toxic and total window counts to a probability.
    """

    compressor: WindowCompressor
    max_cost: int
    min_saving: int
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_labelled: int = 20_000,
        dictionary_words: int = 8_000,
        window_words: int = 1,
        min_llr: float = 8.0,
        stem_letters: int = 5,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
    ) -> "ToxicityModel":
        """Train both dictionaries and calibrate the thresholds on at most ``max_labelled`` labelled documents.

        A word is added to the toxic dictionary if most documents containing it are toxic, with a log-likelihood ratio
        of at least ``min_llr`` against chance. Counts are also aggregated by the first ``stem_letters`` letters, so
        inflected forms of an insult are learnt even if each is rare. The thresholds are chosen by grid search to
        minimise log loss. Without toxic examples, nothing is flagged as toxic.
        """
        sample_df = sample_labelled_documents(
            documents, labels, (id_column, text_column, label_column), max_labelled
        )
        sample_df = materialize(
            sample_df.withColumnRenamed("value", "text"), "toxicity-sample"
        )
        dictionaries = _train_dictionaries(
            _count_documents_per_word(sample_df),
            dictionary_words,
            min_llr,
            stem_letters,
        )
        compressor = WindowCompressor(*dictionaries, window_words)

        def make_histogram_fn() -> Callable[[pa.Array], pa.Array]:
            build_histograms = compressor.start()
            return lambda texts: pa.array(
                list(build_histograms(texts).reshape(len(texts), -1))
            )

        histograms_df = sample_df.withColumn(
            "tally", map_column_slices(F.col("text"), "array<long>", make_histogram_fn)
        )
        table = histograms_df.drop("text").toArrow().sort_by("key")
        histograms = (
            pc.list_flatten(table["tally"]).to_numpy().reshape(-1, LEVELS, LEVELS)
        )
        targets = table["label"].to_numpy()

        def fit_model(thresholds: tuple[int, int]) -> tuple[float, "ToxicityModel"]:
            features = _build_features(*_count_windows(histograms, *thresholds))
            weights = fit_logistic(
                features, targets, penalty=0.1, prior=np.array([-4.0, 4.0, 0.0, 0.0])
            )
            return log_loss(features @ weights, targets), cls(
                compressor, *thresholds, weights
            )

        return min(
            map(fit_model, itertools.product(range(LEVELS), range(1, LEVELS))),
            key=lambda fit: fit[0],
        )[1]

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``n_windows``, ``n_toxic_windows`` and ``score`` (the toxicity probability) to every row.

        Null and empty texts are scored as documents with zero windows.
        """

        def make_scorer() -> Callable[[pa.Array], pa.Array]:
            build_histograms = self.compressor.start(self.max_cost)

            def score_batch(texts: pa.Array) -> pa.Array:
                counts = _count_windows(
                    build_histograms(texts), self.max_cost, self.min_saving
                )
                probabilities = sigmoid(_build_features(*counts) @ self.weights)
                return pa.StructArray.from_arrays(
                    [*counts, probabilities], ["n_windows", "n_toxic_windows", "score"]
                )

            return score_batch

        schema = "n_windows long, n_toxic_windows long, score double"
        return with_struct_fields(
            documents,
            map_column_slices(sanitize_text(text_column), schema, make_scorer),
        )


def _count_documents_per_word(sample_df: DataFrame) -> DataFrame:
    """Compute the document frequency of each ``word`` in the ``toxic`` and ``ordinary`` classes."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words.of(batch["text"]).normalised()
            size = len(words.vocabulary)
            doc_indices, codes = np.divmod(
                np.unique(words.owners() * size + words.codes, return_counts=True)[0],
                size,
            )
            is_toxic = batch["label"].to_numpy()[doc_indices] == 1
            counts = [
                np.bincount(codes[mask], minlength=size)
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch(
                [words.vocabulary, *counts], ["word", "toxic", "ordinary"]
            )

    counts_df = map_slices(
        sample_df, count_documents, "word string, toxic long, ordinary long"
    )
    counts_df = counts_df.filter(F.octet_length("word").between(1, MAX_ENTRY_BYTES))
    return materialize(counts_df.groupBy("word").agg(*_class_sums()), "word-counts")


def _class_sums() -> list[Column]:
    return [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("toxic", "ordinary")
    ]


def _train_dictionaries(
    counts_df: DataFrame, max_words: int, min_llr: float, stem_letters: int
) -> tuple[bytes, bytes]:
    totals = counts_df.agg(*_class_sums()).first()

    def llr_term(label: str) -> Column:
        expected = (
            (F.col("toxic") + F.col("ordinary"))
            * (totals[label] + 1)
            / (sum(totals) + 2)
        )
        return F.when(
            F.col(label) > 0, F.col(label) * F.log(F.col(label) / expected)
        ).otherwise(0)

    def train_on_top_words(words_df: DataFrame, score: Column) -> bytes:
        top_words = (
            words_df.orderBy(score.desc(), "word")
            .limit(max_words)
            .select("word")
            .collect()
        )
        return _train_dictionary([row.word for row in top_words])

    llr = llr_term("toxic") + llr_term("ordinary")
    indicates_toxicity = (
        (F.col("toxic") > F.col("ordinary"))
        & (llr_term("toxic") > 0)
        & (llr >= min_llr)
    )
    stem = F.substring("word", 1, stem_letters)
    stems = (
        counts_df.groupBy(stem.alias("stem"))
        .agg(*_class_sums())
        .filter(indicates_toxicity)
    )
    stems = stems.orderBy(llr.desc(), "stem").limit(max_words).select("stem").collect()
    is_toxic = indicates_toxicity | stem.isin([row.stem for row in stems]) & (
        F.col("toxic") >= F.col("ordinary")
    )
    ordinary_df = counts_df.filter(~is_toxic & (F.col("ordinary") > 0))
    return train_on_top_words(counts_df.filter(is_toxic), llr), train_on_top_words(
        ordinary_df, F.col("ordinary")
    )


def _train_dictionary(words: list[str]) -> bytes:
    """Train a zstandard dictionary on the given words.

    Samples are repeated because the trainer only keeps recurring content and needs several segments of input.
    """
    samples = [
        f"{GAP}{GAP.join(group)}{GAP}".encode()
        for group in itertools.batched(words, 32)
    ]
    if not (size := sum(map(len, samples))):
        return b""
    samples *= 8 + 4 * SEGMENT_BYTES // size
    capacity = 2 * max(size, SEGMENT_BYTES)
    return zstandard.train_dictionary(
        capacity, samples, k=SEGMENT_BYTES, d=6, split_point=1.0, level=6
    ).as_bytes()


def _make_cost_function(dictionary_bytes: bytes) -> Callable[[bytes], int]:
    """Return a function that measures a padded window's compressed size, minus that of the padding alone."""
    dictionary = zstandard.ZstdCompressionDict(dictionary_bytes)
    parameters = zstandard.ZstdCompressionParameters.from_level(
        6,
        source_size=64,
        dict_size=len(dictionary_bytes),
        min_match=4,
        search_log=6,
        write_content_size=False,
    )
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress
    template = f"{GAP}%b{GAP}".encode() + PADDING
    baseline_size = len(compress(PADDING))
    return lambda window: len(compress(template % window)) - baseline_size


def _split_into_windows(words: Words, size: int) -> Words:
    """Split each text into non-overlapping windows of ``size`` words. Each window is one word in the result."""
    if size == 1:
        return words
    counts = -(-words.counts // size)
    starts = np.repeat(words.offsets[:-1], counts) + size * concat_ranges(
        np.zeros_like(counts), counts
    )
    groups = pa.LargeListArray.from_arrays(
        np.append(starts, len(words.codes)), words.vocabulary.take(words.codes)
    )
    encoded = pc.binary_join(
        groups, pa.scalar(GAP, words.vocabulary.type)
    ).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)
    )


def _count_windows(
    histograms: np.ndarray, max_cost: int, min_saving: int
) -> tuple[np.ndarray, np.ndarray]:
    return histograms.sum(axis=(1, 2)), histograms[:, : max_cost + 1, min_saving:].sum(
        axis=(1, 2)
    )


def _build_features(n_windows: np.ndarray, n_toxic: np.ndarray) -> np.ndarray:
    density = np.sqrt(100 * n_toxic / (n_windows + 100))
    return np.column_stack(
        [np.ones(len(n_windows)), np.log1p(n_toxic), np.log1p(n_windows / 100), density]
    )
