"""Word shingling and weighted MinHash using improved consistent weighted sampling (Ioffe, 2010)."""

import numpy as np
import pyarrow as pa

from quotemill.llm.text import (
    GOLDEN_RATIO,
    Words,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_windows,
)

# Shingles per batch, sized so that the intermediate arrays fit in the CPU cache.
SHINGLES_PER_STEP = 256


def count_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, their counts within that text, and the per-text offsets.

    Words are normalised first. A text with fewer than ``shingle_size`` words yields one shingle, and a text
    with no words yields none.
    """
    words = Words.of(texts).normalised()
    padding = np.where(words.counts > 0, np.maximum(shingle_size - words.counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    lengths = words.counts + padding
    window_counts = np.maximum(lengths - shingle_size + 1, 0)
    keys = hash_windows(hashes, shingle_size)[
        concat_ranges(lengths_to_offsets(lengths)[:-1], window_counts)
    ]
    offsets = lengths_to_offsets(window_counts)
    for start, end in zip(offsets[:-1], offsets[1:]):
        keys[start:end].sort()
    is_run_start = np.ones(len(keys) + 1, bool)
    is_run_start[1:-1] = keys[1:] != keys[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        keys[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def compute_minhash_signature(
    keys: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute a MinHash signature of length ``num_hashes`` for a weighted set.

    Two signatures match at each position with probability equal to the sets' weighted Jaccard similarity.

    Each sample draws r and c from Gamma(2, 1) and b from U(0, 1) for every shingle, seeded by the shingle and
    the sample index. With ``t = floor(ln(weight) / r + b)``, it selects the shingle that minimises
    ``ln(c) - r * (t - b + 1)`` and hashes it together with its t.
    """
    sample_indices = np.arange(num_hashes)
    streams = mix64(
        np.arange(1, 5 * num_hashes + 1, dtype=np.uint64) * GOLDEN_RATIO
    ).reshape(5, num_hashes, 1)
    multipliers = streams.astype(np.uint32) | 1
    min_scores = np.full(num_hashes, np.inf)
    signature = np.zeros(num_hashes, np.uint64)
    for start in range(0, len(keys), SHINGLES_PER_STEP):
        batch = slice(start, start + SHINGLES_PER_STEP)
        seeds = mix64(keys[batch] + streams[:, :1]).astype(np.uint32)
        uniform = (
            (seeds * multipliers >> 9).view(np.int32).astype(np.float32) + 0.5
        ) * np.float32(2.0**-23)
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        b = uniform[4]
        t = np.floor(np.log(weights[batch]) / r + b)
        scores = np.log(c) - r * (t - b + 1)
        min_indices = scores.argmin(axis=1)
        candidates = mix64(
            keys[batch][min_indices]
            + t[sample_indices, min_indices].astype(np.int64).view(np.uint64)
            * GOLDEN_RATIO
        )
        signature = np.where(
            scores[sample_indices, min_indices] < min_scores, candidates, signature
        )
        min_scores = np.minimum(scores[sample_indices, min_indices], min_scores)
    return signature


def compute_band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band to a signed 64-bit key, salted by position to avoid collisions across bands."""
    salted_hashes = mix64(signature + np.arange(len(signature), dtype=np.uint64))
    return salted_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)
