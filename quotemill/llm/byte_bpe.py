"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file.

Token ids are packed into one binary value per document as little-endian unsigned 32-bit integers. Training
loaders read this format, and it transfers between Python and the JVM in a single copy.
"""

import base64
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.frames import map_column_slices, sanitize_text, with_struct_fields
from quotemill.llm.text import lengths_to_offsets, pack_token_ids

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions that no SPLIT_PATTERN match spans: the start of whitespace, or punctuation after a letter or digit.
SAFE_BOUNDARY = regex.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[\p{L}\p{N}])(?=\p{P})")


class BytePairCodec:
    """BPE codec for a ``.tiktoken`` rank file, with no special tokens.

    The ranks are broadcast, so executors do not need the file. Text is encoded in chunks of about ``chunk_chars``
    that end on split pattern boundaries, so chunking does not change the ids. A much longer span with no such
    boundary would overflow the stack of tiktoken's regex engine, so it is pre-tokenised in Python and tiktoken
    only applies the BPE merges to each match.
    """

    def __init__(self, spark: SparkSession, rank_file: str, chunk_chars: int = 50_000):
        entries = (
            line.split() for line in Path(rank_file).read_bytes().splitlines() if line
        )
        self._ranks = spark.sparkContext.broadcast(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )
        self._chunk_chars = chunk_chars

    def encode(
        self, df: DataFrame, text_column: str = "text", round_trip: bool = False
    ) -> DataFrame:
        """Add ``token_ids`` and ``n_tokens`` to every row. Null or empty text produces no ids.

        With ``round_trip``, also decode the ids in the same pass and add the bytes as ``decoded``.
        """

        def create_batch_encoder() -> Callable[[pa.Array], pa.Array]:
            encode = self.start()
            decode = self._decoder() if round_trip else None

            def encode_batch(texts: pa.Array) -> pa.Array:
                ids, offsets = encode(texts)
                fields = {
                    "token_ids": pack_token_ids(ids, offsets),
                    "n_tokens": pa.array(np.diff(offsets)),
                }
                if round_trip:
                    fields["decoded"] = decode(fields["token_ids"])
                return pa.StructArray.from_arrays(list(fields.values()), list(fields))

            return encode_batch

        schema = "token_ids binary, n_tokens long" + (
            ", decoded binary" if round_trip else ""
        )
        return with_struct_fields(
            df,
            map_column_slices(sanitize_text(text_column), schema, create_batch_encoder),
        )

    def decode(self, df: DataFrame, ids_column: str = "token_ids") -> DataFrame:
        """Add ``decoded`` as raw bytes, since a truncated id sequence may end mid-character.

        The result is null if the ids are null, are not a multiple of 4 bytes, or include an id not in the rank file.
        """
        return df.withColumn(
            "decoded", map_column_slices(F.col(ids_column), "binary", self._decoder)
        )

    def start(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Create a per-task encoder that maps texts to their concatenated token ids and per-text offsets."""
        encoding = self._encoding(SPLIT_PATTERN)
        get_merge_only_encoding = cache(lambda: self._encoding(r"(?s).+"))

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            ids, lengths = array("I"), []
            for text in texts.to_pylist():
                start_offset = len(ids)
                for chunk in split_at_safe_boundaries(text, self._chunk_chars):
                    if len(chunk) <= 2 * self._chunk_chars:
                        ids.fromlist(encoding.encode_ordinary(chunk))
                        continue
                    for match in regex.finditer(SPLIT_PATTERN, chunk):
                        ids.fromlist(
                            get_merge_only_encoding().encode_ordinary(match[0])
                        )
                lengths.append(len(ids) - start_offset)
            return np.array(ids, np.uint32), lengths_to_offsets(lengths)

        return encode

    def _decoder(self) -> Callable[[pa.Array], pa.Array]:
        encoding = self._encoding(SPLIT_PATTERN)

        def try_decode(ids: bytes | None) -> bytes | None:
            if ids is None or len(ids) % 4:
                return None
            try:
                return encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())
            except KeyError:
                return None

        return lambda packed_ids: pa.array(
            map(try_decode, packed_ids.to_pylist()), pa.binary()
        )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local",
            pat_str=pattern,
            mergeable_ranks=self._ranks.value,
            special_tokens={},
        )


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Yield chunks of ``text`` that end at the first safe boundary after ``chunk_chars`` characters."""
    start = 0
    while len(text) - start > chunk_chars and (
        boundary := SAFE_BOUNDARY.search(text, start + chunk_chars)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
