"""Vectorised word tokenisation and n-gram hashing for Arrow batches of text."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text that a task processes at a time. Intermediate arrays are about 20 times as large.
SLICE_BYTES = 2 << 20

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices of at most ``max_bytes`` of text, not counting each slice's last row."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    slice_starts = np.flatnonzero(
        np.diff(byte_offsets // max_bytes, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data buffer, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_numbers(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a contiguous array into one binary value per offset range, without copying the data."""
    buffers = [None, pa.py_buffer(numbers.itemsize * offsets), pa.py_buffer(numbers)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each text's token ids into a binary value of little-endian unsigned 32-bit integers."""
    return pack_numbers(np.ascontiguousarray(ids, "<u4"), offsets)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so every output bit depends on every input bit."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash for each sliding window of ``size`` word hashes."""
    n_windows = max(len(hashes) - size + 1, 0)
    keys = hashes[:n_windows].copy()
    for offset in range(1, size):
        keys *= GOLDEN_RATIO
        keys += hashes[offset : offset + n_windows]
    return keys


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. String operations run once per distinct word."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. The input must not contain nulls."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        )._without_empty_word()

    def normalised(self) -> "Words":
        """Lowercase words and keep only letters, marks and digits. Words that become empty are dropped."""
        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(self.vocabulary), r"[^\pL\pM\pN]+", ""
        ).dictionary_encode()
        return Words(
            cleaned.dictionary, cleaned.indices.to_numpy()[self.codes], self.offsets
        )._without_empty_word()

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def window_starts(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts of all ``size``-word windows that fit within a text, and per-text offsets into them."""
        window_counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.offsets[:-1], window_counts), lengths_to_offsets(
            window_counts
        )

    def _without_empty_word(self) -> "Words":
        empty = np.flatnonzero(self.codes == self.vocabulary.index("").as_py())
        return Words(
            self.vocabulary,
            np.delete(self.codes, empty),
            self.offsets - np.searchsorted(empty, self.offsets),
        )
