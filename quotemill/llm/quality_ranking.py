"""Document quality ranking with a Bradley-Terry model trained on preference pairs.

The probability that one document is preferred to another is the logistic function of the difference in their
strengths. Strength is linear in a few surface text features, none of which depends on a language's vocabulary.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.frames import (
    map_column_slices,
    sample_labelled_documents,
    sanitize_text,
    with_struct_fields,
)
from quotemill.llm.logistic import fit_logistic, sigmoid
from quotemill.llm.text import Words, raw_bytes, hash_windows

# The fraction of a text's bytes in each class is a feature, with one more feature for all other bytes.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,;:",
    "!?",
    "#$%&*+<=>@\\^_|~",
)
N_FEATURES = len(BYTE_CLASSES) + 6

# Strengths are clipped to this magnitude and rounded to three decimals to bound the number of distinct values.
MAX_STRENGTH = 50.0


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: square roots of byte class fractions, word count, word lengths, repetition."""
    n_texts = len(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(BYTE_CLASSES, 1):
        byte_to_class[list(chars.encode())] = class_id
    data, offsets = raw_bytes(texts)
    n_classes = len(BYTE_CLASSES) + 1
    bin_indices = (
        np.repeat(np.arange(n_texts) * n_classes, np.diff(offsets))
        + byte_to_class[data]
    )
    byte_fractions = (
        np.bincount(bin_indices, minlength=n_texts * n_classes).reshape(
            n_texts, n_classes
        )
        / np.diff(offsets).clip(1)[:, None]
    )

    words = Words.of(texts)
    row_indices = words.owners()
    hashes = words.hashes()
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]

    def average_per_word(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, n_texts) / words.counts.clip(1)

    bigram_starts, (trigram_starts, trigram_offsets) = words.window_starts(2)[
        0
    ], words.window_starts(3)
    trigrams = hash_windows(hashes, 3)[trigram_starts]
    for start, end in zip(trigram_offsets[:-1], trigram_offsets[1:]):
        trigrams[start:end].sort()
    is_repeated = (trigrams[1:] == trigrams[:-1]) & (
        row_indices[trigram_starts[1:]] == row_indices[trigram_starts[:-1]]
    )
    return np.column_stack(
        [
            np.sqrt(byte_fractions),
            np.log1p(words.counts),
            np.log1p(average_per_word(row_indices, lengths)),
            average_per_word(row_indices, lengths <= 3),
            average_per_word(
                row_indices[bigram_starts],
                hashes[bigram_starts] == hashes[bigram_starts + 1],
            ),
            average_per_word(row_indices[trigram_starts[1:]], is_repeated),
        ]
    )


@dataclass(frozen=True)
class QualityRanker:
    """Linear ranker: ``strength = extract_text_features(texts) @ weights + offset``, or 0 without training pairs."""

    weights: np.ndarray
    offset: float = 0.0

    @classmethod
    def from_pairs(
        cls,
        pairs: DataFrame,
        max_pairs: int = 50_000,
        better_column: str = "better",
        worse_column: str = "worse",
    ) -> "QualityRanker":
        """Train on at most ``max_pairs`` text pairs, sampled by hash. The sample's mean strength is 0."""
        texts = pairs.select(
            sanitize_text(better_column).alias("better"),
            sanitize_text(worse_column).alias("worse"),
        )
        keyed = texts.withColumn("pair", F.xxhash64("better", "worse"))
        sampled_keys = keyed.select("pair").distinct().orderBy("pair").limit(max_pairs)
        sample = keyed.join(F.broadcast(sampled_keys), "pair").dropDuplicates(["pair"])
        table = (
            sample.withColumns({name: _feature_column(name) for name in texts.columns})
            .toArrow()
            .sort_by("pair")
        )
        features = np.vstack(
            [_to_feature_matrix(table[name]) for name in texts.columns]
        )
        row_indices = np.arange(len(table))
        return cls._fitted(features, row_indices, row_indices + len(table))

    @classmethod
    def from_labels(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_labelled: int = 20_000,
        pairs_per_document: int = 4,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> "QualityRanker":
        """Train on pairs that prefer label 1 to label 0, sampled from at most ``max_labelled`` documents.

        Pairwise training does not determine the offset, so it is calibrated to make strength the log odds of label 1.
        """
        sample = sample_labelled_documents(
            documents,
            labels,
            (id_column, text_column, label_column),
            max_labelled,
            _feature_column,
        )
        table = sample.toArrow().sort_by("key")
        features = _to_feature_matrix(table["value"])
        is_positive = table["label"].to_numpy() == 1
        if is_positive.all() or not is_positive.any():
            return cls(np.zeros(N_FEATURES))
        random_choice = np.random.default_rng(0).choice
        n_pairs = pairs_per_document * len(table)
        ranker = cls._fitted(
            features,
            random_choice(np.flatnonzero(is_positive), n_pairs),
            random_choice(np.flatnonzero(~is_positive), n_pairs),
        )
        strengths = features @ ranker.weights + ranker.offset
        low = -MAX_STRENGTH
        high = MAX_STRENGTH
        while high - low > 1e-6:
            middle = (low + high) / 2
            low, high = (
                (middle, high)
                if sigmoid(strengths + middle).sum() < is_positive.sum()
                else (low, middle)
            )
        return cls(ranker.weights, ranker.offset + low)

    @classmethod
    def _fitted(
        cls, features: np.ndarray, winners: np.ndarray, losers: np.ndarray
    ) -> "QualityRanker":
        if not len(winners):
            return cls(np.zeros(N_FEATURES))
        scale = np.maximum(features.std(axis=0), 0.05)
        differences = (features[winners] - features[losers]) / scale
        weights = fit_logistic(differences, np.ones(len(winners)), penalty=0.01) / scale
        return cls(weights, -float((features @ weights).mean()))

    def strength(self, text_column: str = "text") -> Column:
        """Return a column with each text's strength. Null and empty texts are scored as all-zero features."""

        def compute_strengths(texts: pa.Array) -> pa.Array:
            raw_strengths = extract_text_features(texts) @ self.weights + self.offset
            return pa.array(raw_strengths.clip(-MAX_STRENGTH, MAX_STRENGTH).round(3))

        return map_column_slices(
            sanitize_text(text_column), "double", lambda: compute_strengths
        )

    def quantile_cut(
        self,
        documents: DataFrame,
        reject_share: float | None = None,
        text_column: str = "text",
    ) -> float:
        """Return the strength threshold at the ``reject_share`` quantile, computed from an exact histogram.

        ``reject_share`` defaults to the fraction the model expects to be low quality. Tied documents all fall on
        whichever side of the threshold gets closer to that fraction, and are kept if both sides are equally close.
        """
        histogram = (
            documents.select(self.strength(text_column).alias("strength"))
            .groupBy("strength")
            .count()
        )
        table = histogram.toArrow().sort_by("strength")
        strengths = table["strength"].to_numpy()
        counts = table["count"].to_numpy()
        if not len(table):
            return 0.0
        target_rejections = (
            counts @ sigmoid(-strengths)
            if reject_share is None
            else reject_share * counts.sum()
        )
        split_index = np.count_nonzero(
            np.cumsum(counts) - counts / 2 < target_rejections
        )
        return float(
            np.concatenate([strengths[:1] - 1, strengths, strengths[-1:] + 1])[
                split_index : split_index + 2
            ].mean()
        )

    def classify(
        self,
        documents: DataFrame,
        reject_share: float | None = None,
        text_column: str = "text",
    ) -> DataFrame:
        """Add ``strength``, ``score`` and ``kept`` to every row, using :meth:`quantile_cut` as the threshold.

        ``score`` is the probability of being preferred to a document at the threshold, so ``kept`` is ``score >= 0.5``.
        """
        threshold = self.quantile_cut(documents, reject_share, text_column)
        ranked = with_struct_fields(
            documents, F.struct(self.strength(text_column).alias("strength"))
        )
        score = 1 / (1 + F.exp(threshold - F.col("strength")))
        return ranked.withColumns({"score": score, "kept": score >= 0.5})


def _feature_column(column: str) -> Column:
    def extract_feature_lists(texts: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(
            extract_text_features(texts).ravel(), N_FEATURES
        ).cast(pa.list_(pa.float64()))

    return map_column_slices(
        F.col(column), "array<double>", lambda: extract_feature_lists
    )


def _to_feature_matrix(feature_lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(feature_lists).to_numpy().reshape(-1, N_FEATURES)
