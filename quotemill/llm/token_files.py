"""Binary files of Simple-8b encoded token ids, in document order, for training data loaders.

A folder contains ``.s8b`` files and a Parquet ``manifest`` listing each file's starting token offset. Each task
attempt writes its own file and the manifest is committed last, so orphaned files from a lost executor are
never read. A file is a sequence of segments. All numbers are little-endian, and each section is padded to 8 bytes:

=================  ==========================================================================
header             ``S8B1``, then uint32 block size, documents, blocks and bytes per escape
document ids       int64 each
null flags         uint8 each: 1 if the document id is null
document lengths   uint32 each, including the end id
word offsets       uint32 per block, plus a final end offset
escape offsets     uint32 per block, plus a final end offset
words              uint64 each
escapes            uint16 or uint32 each
=================  ==========================================================================
"""

import os
import struct
import uuid
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.llm import simple8b
from quotemill.llm.frames import map_slices, sanitize_text
from quotemill.llm.text import lengths_to_offsets, pack_token_ids
from quotemill.sources.folders import materialize

MAGIC = b"S8B1"
HEADER_FORMAT = "<4s4I4x"


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_size: int = 1024,
) -> None:
    """Tokenise each document, append ``end_id`` and write the token ids in ascending order of integer document id.

    ``tokenizer`` is a ``WordTokenizer`` or a ``BytePairCodec``. ``folder`` must be accessible to all executors through
    ``pyarrow.fs`` and must not already contain a manifest. A null or empty text produces only the end id. Null ids
    sort first, ties are broken by a hash of the text, and duplicate rows are kept.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encode = tokenizer.start()
        partition_id = TaskContext.get().partitionId()
        n_tokens = 0
        file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.s8b"
        file_system, root = _resolve_filesystem(folder)
        file_system.create_dir(root)
        with file_system.open_output_stream(f"{root}/{file_name}") as out:
            for batch in chain([first_batch], batches):
                token_ids, offsets = encode(batch["text"])
                token_ids = np.insert(token_ids, offsets[1:], end_id)
                _write_segment(
                    out, batch["id"], np.diff(offsets) + 1, token_ids, block_size
                )
                n_tokens += len(token_ids)
        yield pa.RecordBatch.from_pylist(
            [{"part": partition_id, "file": file_name, "n_tokens": n_tokens}]
        )

    df = documents.select(
        F.col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    sort_keys = ["id", F.xxhash64("text")]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    files_df = materialize(
        map_slices(sorted_df, write_partition, "part long, file string, n_tokens long"),
        "token-files",
    )
    # There is only one row per task, so an unpartitioned window is safe.
    start_offset = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    files_df.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, id_column: str = "doc_id"
) -> DataFrame:
    """Read one row per stored document: its id, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is a binary column of little-endian unsigned 32-bit integers.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_filesystem(folder)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            start = entry["start"]
            with file_system.open_input_stream(f"{root}/{entry['file']}") as source:
                for document_ids, lengths, packed in read_segments(source):
                    offsets = lengths_to_offsets(lengths)
                    columns = {
                        "id": document_ids,
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                    yield pa.record_batch(
                        columns
                        | {"token_ids": pack_token_ids(packed.decode(), offsets)}
                    )
                    start += offsets[-1]
            if start != entry["start"] + entry["n_tokens"]:
                raise ValueError(
                    f"{entry['file']} does not hold what the manifest says"
                )

    manifest_df = spark.read.parquet(f"{folder}/manifest")
    files_df = manifest_df.repartition(max(1, manifest_df.count()))
    documents = files_df.mapInArrow(
        read_partition, "id long, start long, n_tokens long, token_ids binary"
    )
    return documents.withColumnRenamed("id", id_column)


def read_segments(
    source: BinaryIO,
) -> Iterator[tuple[pa.Array, np.ndarray, simple8b.PackedIds]]:
    """Yield (document ids, lengths, encoded token ids) for each segment of an open file. Does not require Spark."""

    def read_array(count: int, dtype: str) -> np.ndarray:
        n_bytes = int(count) * np.dtype(dtype).itemsize
        return np.frombuffer(source.read(n_bytes + -n_bytes % 8), dtype, count)

    while header := source.read(struct.calcsize(HEADER_FORMAT)):
        magic, _, n_documents, n_blocks, escape_bytes = struct.unpack(
            HEADER_FORMAT, header
        )
        if magic != MAGIC:
            raise ValueError("Not a Simple-8b token file")
        document_ids = pa.array(
            read_array(n_documents, "<i8"), mask=read_array(n_documents, "?")
        )
        lengths = read_array(n_documents, "<u4")
        word_offsets = read_array(n_blocks + 1, "<u4")
        escape_offsets = read_array(n_blocks + 1, "<u4")
        words = read_array(word_offsets[-1], "<u8")
        escapes = read_array(escape_offsets[-1], f"<u{escape_bytes}")
        yield document_ids, lengths, simple8b.PackedIds(
            words, escapes, word_offsets, escape_offsets
        )


def _write_segment(
    out: BinaryIO,
    document_ids: pa.Array,
    lengths: np.ndarray,
    token_ids: np.ndarray,
    block_size: int,
) -> None:
    packed = simple8b.encode(token_ids, block_size)
    n_blocks = len(packed.word_offsets) - 1
    out.write(
        struct.pack(
            HEADER_FORMAT,
            MAGIC,
            block_size,
            len(lengths),
            n_blocks,
            packed.escapes.itemsize,
        )
    )
    for section in (
        document_ids.fill_null(0).to_numpy().astype("<i8"),
        document_ids.is_null().to_numpy(zero_copy_only=False),
        lengths.astype("<u4"),
        packed.word_offsets.astype("<u4"),
        packed.escape_offsets.astype("<u4"),
        packed.words,
        packed.escapes,
    ):
        out.write(section.tobytes() + bytes(-section.nbytes % 8))


def _resolve_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        folder if urlsplit(folder).scheme else os.path.abspath(folder)
    )
