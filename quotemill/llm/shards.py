"""Corpus-wide counts of 64-bit keys, stored in bounded-size shards that support lookups.

A corpus has about as many n-grams as words, so one row per n-gram would be far larger than the text. Keys are
shuffled as packed sorted arrays instead, one per task slice and shard. The number of shards scales with the corpus,
and tasks pre-aggregate their keys, so hot keys do not cause skew.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.llm.frames import map_slices
from quotemill.llm.text import SLICE_BYTES, pack_numbers, raw_bytes
from quotemill.sources.folders import create_scratch_folder

TEXT_BYTES_PER_SHARD = 8 << 20
MIN_SHARDS = 16
KEYS_PER_FLUSH = 1_000_000
MAX_BROADCAST_BYTES = 128 << 20

# Takes a batch and returns the lookup keys and a callback that builds the output batch from their values.
PrepareFunction = Callable[
    [pa.RecordBatch], tuple[np.ndarray, Callable[[np.ndarray], pa.RecordBatch]]
]


class ExactCounts:
    """Shard layout that stores sorted keys followed by their counts, using the smallest dtype that fits."""

    def pack(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        """Serialise keys and counts into a shard payload."""
        counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        return keys.tobytes() + counts.tobytes() + bytes([counts.itemsize])

    def probe(self, payload: bytes, wanted: np.ndarray) -> np.ndarray:
        """Return the count of each key in ``wanted``, or 0 if the key is missing."""
        count_width = payload[-1]
        size = len(payload) // (8 + count_width)
        if not size:
            return np.zeros(len(wanted), np.int64)
        keys = np.frombuffer(payload, np.uint64, size)
        counts = np.frombuffer(payload, f"u{count_width}", size, 8 * size)
        indices = np.minimum(np.searchsorted(keys, wanted), size - 1)
        return np.where(keys[indices] == wanted, counts[indices], 0).astype(np.int64)


@dataclass(frozen=True)
class CountTable:
    """A materialised, sharded table of key counts. ``layout`` packs and probes shards; see :class:`ExactCounts`.

    ``n_keys`` is the number of stored keys, ``total`` the sum of their counts, ``n_bytes`` the size of all shards.
    """

    shards: DataFrame
    layout: object
    n_shards: int
    n_keys: int
    total: int
    n_bytes: int

    @classmethod
    def build(
        cls,
        texts: DataFrame,
        extract_keys: Callable[[pa.Array], np.ndarray],
        layout: object,
        min_count: int = 1,
    ) -> "CountTable":
        """Count keys across the ``text`` column and store those that occur at least ``min_count`` times."""
        text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        n_shards = max(MIN_SHARDS, math.ceil(text_bytes / TEXT_BYTES_PER_SHARD))

        def flush(pending: list[np.ndarray]) -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(pending), return_counts=True)
            pending.clear()
            return _partition_by_shard(
                n_shards, keys=keys, counts=counts.astype(np.uint32)
            )

        def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            _release_memory()
            pending = []
            for batch in batches:
                pending.append(extract_keys(batch["text"]))
                if sum(map(len, pending)) >= KEYS_PER_FLUSH:
                    yield flush(pending)
            if pending:
                yield flush(pending)

        def merge(
            group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            _release_memory()
            parts = []
            for batch in batches:
                parts.append(
                    (
                        _unpack_numbers(batch["keys"], np.uint64),
                        _unpack_numbers(batch["counts"], np.uint32),
                    )
                )
                if sum(len(keys) for keys, _ in parts[1:]) >= 2 * KEYS_PER_FLUSH:
                    parts = [_merge_counts(parts)]
            keys, counts = _merge_counts(parts)
            keys, counts = keys[counts >= min_count], counts[counts >= min_count]
            row = {"shard": group_key[0].as_py(), "payload": layout.pack(keys, counts)}
            yield pa.RecordBatch.from_pylist(
                [row | {"n_keys": len(keys), "total": int(counts.sum())}]
            )

        partial_df = map_slices(
            texts.select("text"), count_keys, "shard long, keys binary, counts binary"
        )
        merged_df = partial_df.groupBy("shard").applyInArrow(
            merge, "shard long, payload binary, n_keys long, total long"
        )
        shards_df = _stored(merged_df)
        totals = shards_df.agg(
            F.sum("n_keys"), F.sum("total"), F.sum(F.octet_length("payload"))
        ).first()
        return cls(
            shards_df.select("shard", "payload"),
            layout,
            n_shards,
            *(value or 0 for value in totals),
        )

    def map(
        self,
        df: DataFrame,
        prepare: PrepareFunction,
        schema: str,
        max_broadcast_bytes: int,
    ) -> DataFrame:
        """Transform a DataFrame with a ``text`` column using values looked up in this table.

        A table of up to ``max_broadcast_bytes`` is broadcast to avoid a shuffle. For a larger table, the lookup keys
        are shuffled to their shards and the values are joined back. Both strategies give the same result.
        """
        if self.n_bytes > max_broadcast_bytes:
            return self._map_by_shuffle(df, prepare, schema)
        layout, n_shards = self.layout, self.n_shards
        payloads = df.sparkSession.sparkContext.broadcast(
            {
                shard: bytes(payload)
                for shard, payload in self.shards.toLocalIterator(
                    prefetchPartitions=True
                )
            }
        )

        def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            _release_memory()
            for batch in batches:
                keys, build_output = prepare(batch)
                keys, inverse = np.unique(keys, return_inverse=True)
                values = np.zeros(len(keys), np.int64)
                shards, offsets = _find_shard_offsets(_assign_shards(keys, n_shards))
                for shard, (start, end) in zip(shards.tolist(), pairwise(offsets)):
                    if shard in payloads.value:
                        values[start:end] = layout.probe(
                            payloads.value[shard], keys[start:end]
                        )
                yield build_output(values[inverse])

        return map_slices(df, transform, schema)

    def _map_by_shuffle(
        self, df: DataFrame, prepare: PrepareFunction, schema: str
    ) -> DataFrame:
        """Look up keys with a shuffle. Slices are materialised as numbered blocks so task retries see the same keys.

        Every block may request the same hot key, so a task holds one shard at a time and streams its lookup requests.
        """
        layout, n_shards = self.layout, self.n_shards
        out_schema = to_arrow_schema(StructType.fromDDL(schema))

        def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(
                    sink,
                    batch.schema,
                    options=pa.ipc.IpcWriteOptions(compression="zstd"),
                ) as out:
                    out.write(batch)
                yield pa.record_batch({"content": [sink.getvalue().to_pybytes()]})

        def deserialize(content: pa.Scalar) -> pa.RecordBatch:
            return pa.ipc.open_stream(content.as_py()).read_next_batch()

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, content in zip(batch["block"], batch["content"]):
                    keys, _ = np.unique(
                        prepare(deserialize(content))[0], return_counts=True
                    )
                    requests = _partition_by_shard(n_shards, keys=keys)
                    yield requests.append_column(
                        "block", pa.repeat(block_id, len(requests))
                    )

        def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cache = {}
            for batch in batches:
                shards, shard_offsets = _find_shard_offsets(batch["shard"].to_numpy())
                for shard, (start, end) in zip(
                    shards.tolist(), pairwise(shard_offsets)
                ):
                    if (payload := batch["payload"][start]).is_valid:
                        cache = {shard: payload.as_py()}
                    requests = batch[start:end].drop_columns("payload").drop_null()
                    keys, offsets = raw_bytes(requests["keys"])
                    keys = keys.view(np.uint64)
                    values = (
                        layout.probe(cache[shard], keys)
                        if shard in cache
                        else np.zeros(len(keys), np.int64)
                    )
                    yield requests.drop_columns("keys").append_column(
                        "values", pack_numbers(values, offsets // 8)
                    )

        def transform_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            keys, build_output = prepare(deserialize(block["content"][0]))
            values = _unpack_numbers(
                responses.sort_by("shard")["values"].combine_chunks(), np.int64
            )
            # Grouped results must match the output schema exactly, including the nullability of nested fields.
            return pa.Table.from_batches(
                [build_output(values[np.unique(keys, return_inverse=True)[1]])]
            ).cast(out_schema)

        blocks_df = _stored(
            map_slices(df, serialize, "content binary").withColumn(
                "block", F.monotonically_increasing_id()
            )
        )
        # If the input is much larger than the counted corpus, salt each shard's requests across several tasks.
        n_salts = max(
            1, blocks_df.count() * SLICE_BYTES // (n_shards * TEXT_BYTES_PER_SHARD)
        )
        requests_df = blocks_df.mapInArrow(
            build_requests, "shard long, keys binary, block long"
        )
        requests_df = requests_df.withColumn(
            "lane", F.pmod(F.hash("block"), F.lit(n_salts))
        )
        shards_df = self.shards.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        union_df = (
            requests_df.unionByName(shards_df, allowMissingColumns=True)
            .repartition("shard", "lane")
            .drop("lane")
        )
        union_df = union_df.sortWithinPartitions("shard", F.asc_nulls_first("block"))
        responses_df = union_df.mapInArrow(
            probe_shards, "shard long, block long, values binary"
        )
        return (
            blocks_df.groupBy("block")
            .cogroup(responses_df.groupBy("block"))
            .applyInArrow(transform_block, schema)
        )


def _release_memory() -> None:
    """Release unused Arrow memory, since allocators in reused Python workers retain what earlier tasks freed."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _merge_counts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[group_starts], np.add.reduceat(
        counts[order], group_starts, dtype=np.int64
    )


def _assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Assign keys to shards by equal-width ranges, so each shard is contiguous in a sorted array."""
    return ((keys >> 32) * np.uint64(n_shards) >> 32).astype(np.int64)


def _find_shard_offsets(shards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids in a sorted array and their boundary offsets."""
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    return shards[starts], np.append(starts, len(shards))


def _partition_by_shard(n_shards: int, **arrays: np.ndarray) -> pa.RecordBatch:
    shards, offsets = _find_shard_offsets(_assign_shards(arrays["keys"], n_shards))
    packed = {name: pack_numbers(values, offsets) for name, values in arrays.items()}
    return pa.record_batch({"shard": shards, **packed})


def _unpack_numbers(packed: pa.Array, dtype: type) -> np.ndarray:
    return raw_bytes(packed)[0].view(dtype)


def _stored(df: DataFrame) -> DataFrame:
    """Materialise rows of about 1 MB each as Parquet in the shared folder, with row groups that fit in memory."""
    spark = df.sparkSession
    options = {
        "parquet.block.size": 8 << 20,
        "parquet.page.size.row.check.min": 1,
        "parquet.enable.dictionary": False,
    }
    path = create_scratch_folder(spark, "shards").path
    df.write.options(**options).parquet(path, "append", compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
