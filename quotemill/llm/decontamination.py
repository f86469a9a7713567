"""Detect benchmark contamination in training documents, even when an item's sentences are reordered or separated.

Benchmark items are indexed by their word n-grams (seeds), and each document's n-grams are looked up in that index.
Candidates whose shared seeds could meet the coverage threshold are verified with greedy string tiling. The index is
broadcast in blocks of bounded size, with one corpus scan per block, so matching never shuffles the documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.frames import Lookup, map_slices, sanitize_text
from quotemill.llm.text import Words, concat_ranges, hash_windows
from quotemill.llm.tiling import greedy_string_tiling
from quotemill.sources.folders import materialize

TILE_TYPE = pa.struct(
    {"item_start": pa.int64(), "document_start": pa.int64(), "n_words": pa.int64()}
)
TILES_DDL = "array<struct<item_start long, document_start long, n_words long>>"

# A lookup table on this many leading bits of the seed hashes rejects most document n-grams before the binary search.
PREFILTER_BITS = 24


@dataclass(frozen=True)
class TilingSettings:
    """Settings for matching documents against benchmark items.

    A document matches an item if tiles of at least ``min_match`` words cover ``min_coverage`` of the item's words.
    ``block_bytes`` is the approximate amount of benchmark text per broadcast; it affects the plan, not the results.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    block_bytes: int = 16 << 20


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = TilingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per matching document and item, with the document id, ``item_id``, ``coverage`` and ``tiles``.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. Matching ignores case and punctuation, and
    tile offsets and lengths refer to the normalised words. Items shorter than ``min_match`` words, including null
    and empty ones, never match. Items are deduplicated by text, keeping the smallest id; documents are not
    deduplicated.
    """
    items_df = benchmark.groupBy(sanitize_text("text").alias("text")).agg(
        F.min(F.col("item_id").cast("long")).alias("item_id")
    )
    n_bytes = items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(n_bytes / settings.block_bytes))
    texts_df = documents.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    match_dfs = [
        _find_matches_in_block(
            texts_df,
            items_df.filter(
                F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block
            ).toArrow(),
            settings,
        )
        for block in range(n_blocks)
    ]
    return reduce(DataFrame.union, match_dfs).withColumnRenamed("id", id_column)


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = TilingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the ``item_id`` and ``coverage`` of the match with the highest coverage.

    Ties are broken by the smallest item id. Uncontaminated documents get a null ``item_id`` and coverage 0. Each row
    is evaluated on its own text, even if its id is null or duplicated.
    """
    join_keys = {
        "document": F.xxhash64(id_column),
        "content": F.xxhash64(sanitize_text(text_column)),
    }
    row_key = F.struct(*(value.alias(name) for name, value in join_keys.items()))
    keyed_df = documents.select(
        row_key.alias("key"), sanitize_text(text_column).alias("text")
    )
    matches_df = (
        find_benchmark_matches(keyed_df, benchmark, settings, "key")
        .select("key.*", "item_id", "coverage")
        .distinct()
    )
    summary_df = matches_df.groupBy(*join_keys).agg(
        F.count("*").alias("n_items"),
        F.min(F.struct(-F.col("coverage"), "item_id")).item_id.alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    output_columns = {
        "n_items": F.coalesce("n_items", F.lit(0)),
        "coverage": F.coalesce("coverage", F.lit(0.0)),
        "contaminated": F.col("n_items").isNotNull(),
    }
    return (
        Lookup(summary_df, "contaminated")
        .attach(documents, join_keys)
        .withColumns(output_columns)
    )


def _find_matches_in_block(
    texts_df: DataFrame, items: pa.Table, settings: TilingSettings
) -> DataFrame:
    ngram_size = settings.min_match
    broadcast_index = texts_df.sparkSession.sparkContext.broadcast(
        _build_seed_index(items, ngram_size)
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = broadcast_index.value
        prefilter = np.zeros(1 << PREFILTER_BITS, bool)
        prefilter[index["seeds"] >> (64 - PREFILTER_BITS)] = True
        for batch in batches:
            words = Words.of(batch["text"]).normalised()
            hashes, (starts, offsets) = words.hashes(), words.window_starts(ngram_size)
            ngrams = hash_windows(hashes, ngram_size)[starts]
            hits = np.flatnonzero(prefilter[ngrams >> (64 - PREFILTER_BITS)])
            hits = hits[
                index["seeds"].take(
                    np.searchsorted(index["seeds"], ngrams[hits]), mode="clip"
                )
                == ngrams[hits]
            ]
            hit_offsets = np.searchsorted(hits, offsets)
            matches = [
                (row, *match)
                for row in np.flatnonzero(np.diff(hit_offsets)).tolist()
                for match in _tile_candidate_items(
                    hashes[words.offsets[row] : words.offsets[row + 1]],
                    np.unique(ngrams[hits[hit_offsets[row] : hit_offsets[row + 1]]]),
                    index,
                    settings,
                )
            ]
            if matches:
                row_indices, item_ids, coverages, tiles = map(list, zip(*matches))
                columns = [
                    pa.array(item_ids, pa.int64()),
                    coverages,
                    pa.array(tiles, pa.list_(TILE_TYPE)),
                ]
                yield pa.record_batch(
                    [batch["id"].take(row_indices), *columns],
                    ["id", "item_id", "coverage", "tiles"],
                )

    schema = f"id {texts_df.schema['id'].dataType.simpleString()}, item_id long, coverage double, tiles {TILES_DDL}"
    matches_df = materialize(
        map_slices(texts_df, match_batches, schema), "benchmark-matches"
    )
    broadcast_index.unpersist()
    return matches_df


def _build_seed_index(items: pa.Table, ngram_size: int) -> dict:
    """Build an index of the items' concatenated word hashes, their sorted seeds and each seed's word position."""
    words = Words.of(items["text"].combine_chunks()).normalised()
    hashes, (starts, _) = words.hashes(), words.window_starts(ngram_size)
    seeds = hash_windows(hashes, ngram_size)[starts]
    order = np.argsort(seeds)
    ids = items["item_id"].to_pylist()
    return {
        "ids": ids,
        "words": hashes,
        "offsets": words.offsets,
        "seeds": seeds[order],
        "positions": starts[order],
    }


def _tile_candidate_items(
    word_hashes: np.ndarray, seeds: np.ndarray, index: dict, settings: TilingSettings
) -> Iterator[tuple]:
    """Yield ``(item_id, coverage, tiles)`` for each item that matches the document.

    Seed coverage is an upper bound on tile coverage, so items with too little of it are pruned before tiling.
    """
    starts, ends = (
        np.searchsorted(index["seeds"], seeds, side) for side in ("left", "right")
    )
    positions = np.sort(index["positions"][concat_ranges(starts, ends - starts)])
    n_newly_covered = np.minimum(
        np.diff(positions, prepend=-settings.min_match), settings.min_match
    )
    items, seed_offsets = np.unique(
        np.searchsorted(index["offsets"], positions, "right") - 1, return_index=True
    )
    lengths = index["offsets"][items + 1] - index["offsets"][items]
    for item in items[
        np.add.reduceat(n_newly_covered, seed_offsets) / lengths
        >= settings.min_coverage
    ]:
        pattern = index["words"][index["offsets"][item] : index["offsets"][item + 1]]
        tiles = greedy_string_tiling(pattern, word_hashes, settings.min_match)
        if (
            coverage := sum(length for _, _, length in tiles) / len(pattern)
        ) >= settings.min_coverage:
            yield index["ids"][item], coverage, tiles
