"""Tokenisation with a ``tokenizers`` vocabulary file, caching the token ids of each distinct word."""

import os
from array import array
from collections.abc import Callable
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quotemill.llm.text import Words, pack_token_ids, raw_bytes

MAX_CACHED_WORDS = 500_000
WORDS_PER_CALL = 200
SEPARATOR = "~"
PROBE_TEXT = " It's  two\nlines,\tand 12 more words. "


class WordTokenizer:
    """Caching wrapper for a tokenizer that encodes each word independently.

    The tokenizer must drop whitespace and split off punctuation. Most words in a corpus repeat, so each Python
    worker caches the token ids of the first :data:`MAX_CACHED_WORDS` distinct words it sees. The output is
    identical to ``encode(text, add_special_tokens=False)``. The vocabulary file is read on the driver and
    broadcast, so executors do not need a local copy.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer_json = Path(path).read_text("utf-8")
        text_ids, *per_word_ids = _encode_texts(
            _load_tokenizer(tokenizer_json), [PROBE_TEXT, *PROBE_TEXT.split()]
        )
        if text_ids.tobytes() != b"".join(per_word_ids):
            raise ValueError(f"{path} does not tokenise word by word")
        self._shared = spark.sparkContext.broadcast(
            {"definition": tokenizer_json, "known": {}}
        )

    def start(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Return a function that encodes texts as flat token ids and per-text offsets. Call this inside a task."""
        worker_state = self._shared.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = _load_tokenizer(worker_state["definition"])
        tokenizer = worker_state["tokenizer"]
        cache = worker_state["known"]

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            words = Words.of(texts)
            pre_tokens = Words.of(_split_trailing_punctuation(words.vocabulary))
            vocabulary = pre_tokens.vocabulary.to_numpy(zero_copy_only=False).tolist()
            packed_ids = list(map(cache.get, vocabulary))
            cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
            for batch in batched(cache_misses, WORDS_PER_CALL):
                for i, ids in zip(
                    batch, _encode_words(tokenizer, [vocabulary[i] for i in batch])
                ):
                    packed_ids[i] = ids
            cache.update(
                (vocabulary[i], packed_ids[i])
                for i in cache_misses[: MAX_CACHED_WORDS - len(cache)]
            )
            return _concat_token_ids(
                pack_token_ids(
                    *_concat_token_ids(pa.array(packed_ids, pa.binary()), pre_tokens)
                ),
                words,
            )

        return encode


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Insert a space before each word's trailing full stop or comma if it follows a lowercase ASCII letter."""
    data, offsets = raw_bytes(words)
    last_indices = offsets[1:][np.diff(offsets) > 1] - 1
    split_indices = last_indices[
        np.isin(data[last_indices], list(b".,"))
        & (data[last_indices - 1] >= ord("a"))
        & (data[last_indices - 1] <= ord("z"))
    ]
    buffers = [
        offsets + np.searchsorted(split_indices, offsets),
        np.insert(data, split_indices, ord(" ")),
    ]
    return pa.LargeStringArray.from_buffers(len(words), *map(pa.py_buffer, buffers))


def _concat_token_ids(
    ids_by_code: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    ids, word_offsets = raw_bytes(ids_by_code.take(words.codes))
    return ids.view(np.uint32), word_offsets[words.offsets] // 4


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """Return the packed token ids of each word.

    The words are joined with a separator and encoded as one text, which is much faster than encoding each one.
    Falls back to per-word encoding if the separator is not a single token or its id also appears elsewhere.
    """
    separator_ids, joined_ids = _encode_texts(
        tokenizer, [SEPARATOR, f" {SEPARATOR} ".join(words)]
    )
    if (
        len(separator_ids) != 1
        or len(boundaries := np.flatnonzero(np.equal(joined_ids, separator_ids)))
        != len(words) - 1
    ):
        return [ids.tobytes() for ids in _encode_texts(tokenizer, words)]
    data = joined_ids.tobytes()
    return [
        data[4 * boundary + 4 : 4 * end]
        for boundary, end in pairwise([-1, *boundaries.tolist(), len(joined_ids)])
    ]


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[array]:
    return [
        array("I", encoding.ids)
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
