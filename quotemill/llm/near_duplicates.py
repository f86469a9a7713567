"""Near-duplicate document clustering using weighted MinHash over TF-IDF shingles.

1. Link exact duplicates to the copy with the smallest id and exclude them from later stages.
2. Compute shingle document frequencies over the remaining texts. Prune texts whose unique shingles carry too much
   weight for any match to reach the threshold, which removes most of a corpus.
3. Compute MinHash signatures and LSH bands for the rest. In each bucket, the text with the smallest fraction of
   unique weight is the pivot. A pivot and the members of its buckets form a candidate group, or *star*.
4. Partition each star into size-bounded tiles that all include the pivot. Within a tile, compute exact weighted
   Jaccard similarity for all pairs that are not yet connected, and emit only edges that merge components.
5. In multi-tile stars, compare members still outside the pivot's component against every other tile. No candidate
   is dropped, while a large group of near duplicates costs about one comparison per member.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.components import connected_components
from quotemill.llm.frames import Lookup, sanitize_text
from quotemill.llm.shards import MAX_BROADCAST_BYTES, CountTable, ExactCounts
from quotemill.llm.text import lengths_to_offsets, concat_ranges, raw_bytes
from quotemill.llm.weighted_minhash import (
    compute_band_keys,
    count_shingles,
    compute_minhash_signature,
)
from quotemill.sources.folders import materialize

SKETCH_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "total": pa.float64(),
        "shared": pa.float64(),
        "size": pa.int64(),
        "buckets": pa.list_(pa.int64()),
        "keys": pa.binary(),
        "weights": pa.binary(),
    }
)
SKETCH_DDL = "node long, total double, shared double, size long, buckets array<long>, keys binary, weights binary"

# Fixed per-member overhead added to a tile's size, so that tiles of very short texts are bounded too.
MEMBER_BYTES = 2048
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity and candidate generation settings for near-duplicate detection.

    A shingle's weight is ``(1 + ln tf) * (1 + ln((1 + N) / (1 + df))) ** idf_power`` for N distinct texts. Full IDF
    weighting lowers similarity within a large cluster purely because of its size; the default square root dampens
    this. With the default bands, the LSH false negative rate is 1 in 14,000 for a pair at the threshold and 1 in
    two billion at similarity 0.9. ``tile_bytes`` and ``max_broadcast_bytes`` affect only the execution plan.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_power: float = 0.5
    bands: int = 24
    samples_per_band: int = 5
    tile_bytes: int = 4 << 20
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES


def with_duplicate_classes(
    documents: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``class_id`` (the smallest integer id among transitive near duplicates) and ``is_duplicate``.

    Case and punctuation are ignored. Texts without words, including null and empty ones, match only exact
    duplicates. Rows with the same id are treated as one document and share a class. Rows with a null id are excluded
    from matching: their class is null and they are not flagged. Returns one output row per input row.
    """
    classes = Lookup(
        _find_duplicate_classes(documents, settings, id_column, text_column), "classes"
    )
    doc_id = F.col(id_column).cast("long")
    classified = classes.attach(documents, {"node": doc_id}).withColumn(
        "class_id", F.coalesce("class_id", doc_id)
    )
    return classified.withColumn("is_duplicate", ~doc_id.eqNullSafe(F.col("class_id")))


def drop_near_duplicates(
    documents: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`with_duplicate_classes` class, plus all rows with null ids.

    Among rows with the same id, keep the longest text, breaking ties by the largest text hash.
    """
    classes = _find_duplicate_classes(documents, settings, id_column, text_column)
    join_key = {"node": F.col(id_column).cast("long")}
    retained = Lookup(
        classes.filter("node != class_id").select("node"), "duplicates"
    ).attach(documents, join_key, "left_anti")
    # Only rows with duplicate ids need a shuffle to be deduplicated.
    id_counts = documents.groupBy(join_key["node"].alias("node")).count()
    duplicate_ids = Lookup(
        id_counts.filter("count > 1 AND node IS NOT NULL").select("node"), "repeated"
    )
    if not duplicate_ids.size:
        return retained
    text = sanitize_text(text_column)
    longest_row = F.max_by(
        F.struct("*"), F.struct(F.length(text), F.xxhash64(text))
    ).alias("row")
    deduplicated = (
        duplicate_ids.attach(retained, join_key, "left_semi")
        .groupBy(join_key["node"].alias("node"))
        .agg(longest_row)
        .select("row.*")
    )
    return duplicate_ids.attach(retained, join_key, "left_anti").union(deduplicated)


def _find_duplicate_classes(
    documents: DataFrame,
    settings: NearDuplicateSettings,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``node`` and ``class_id`` for documents in classes with more than one member."""
    texts = documents.select(
        F.col(id_column).cast("long").alias("node"),
        sanitize_text(text_column).alias("text"),
    )
    texts = texts.filter("node IS NOT NULL")
    fingerprint = F.unhex(F.md5("text"))
    fingerprints = materialize(
        texts.select("node", fingerprint.alias("print")), "fingerprints"
    )
    groups = fingerprints.groupBy("print").agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    canonical_ids = Lookup(groups.filter("first < last").drop("last"), "originals")
    exact_matches = canonical_ids.join(
        fingerprints, {"print": "print"}, spread_by="node"
    )
    exact_duplicates = Lookup(
        exact_matches.filter("node != first").distinct(), "copies"
    )

    n_texts = groups.count()
    sketches = _build_sketches(
        exact_duplicates.attach(
            texts, {"node": "node", "print": fingerprint}, "left_anti"
        ),
        n_texts,
        settings,
    )
    if fingerprints.count() > n_texts + exact_duplicates.size:
        # Some rows have both the same id and the same text.
        sketches = sketches.dropDuplicates(["node", "total"])
    sketches = materialize(sketches, "sketches")
    members, stars = _build_candidate_stars(sketches, settings)
    exact_edges = exact_duplicates.rows.selectExpr("node AS a", "first AS b")
    components = connected_components(
        exact_edges.union(
            _verify_candidates(_build_pivot_tiles(members, stars), sketches, settings)
        )
    )
    if (
        tiles := _build_unmatched_tiles(members, stars, components, settings)
    ) is not None:
        components = connected_components(
            components.toDF("a", "b").union(
                _verify_candidates(tiles, sketches, settings)
            )
        )
    return components.toDF("node", "class_id")


def _build_sketches(
    texts: DataFrame, n_texts: int, settings: NearDuplicateSettings
) -> DataFrame:
    """Compute the LSH buckets and shared shingles of each text that could have a near duplicate.

    ``shared`` is the weight of the shingles that also occur in other texts; ``total`` is the weight of all of them.
    """
    shingle_words = settings.shingle_words
    frequencies = CountTable.build(
        texts,
        lambda batch: count_shingles(batch, shingle_words)[0],
        ExactCounts(),
        min_count=2,
    )

    def prepare_batch(batch: pa.RecordBatch):
        keys, term_freqs, offsets = count_shingles(batch["text"], shingle_words)

        def build_sketch_batch(doc_freqs: np.ndarray) -> pa.RecordBatch:
            idf = 1 + np.log((1 + n_texts) / (1 + doc_freqs.clip(1, n_texts)))
            weights = ((1 + np.log(term_freqs)) * idf**settings.idf_power).astype(
                np.float32
            )
            row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
            total, shared = (
                np.bincount(row_indices, part, len(batch))
                for part in (weights, weights * (doc_freqs > 0))
            )
            rows = []
            for row in np.flatnonzero(
                (shared > 0)
                & (shared >= (settings.threshold - ROUNDING_TOLERANCE) * total)
            ):
                row_slice = slice(offsets[row], offsets[row + 1])
                signature = compute_minhash_signature(
                    keys[row_slice],
                    weights[row_slice],
                    settings.bands * settings.samples_per_band,
                )
                vector = [
                    values[row_slice][doc_freqs[row_slice] > 0].tobytes()
                    for values in (keys, weights)
                ]
                size = MEMBER_BYTES + sum(map(len, vector))
                buckets = compute_band_keys(signature, settings.bands)
                values = [
                    batch["node"][row].as_py(),
                    total[row],
                    shared[row],
                    size,
                    buckets,
                    *vector,
                ]
                rows.append(dict(zip(SKETCH_SCHEMA.names, values)))
            return pa.RecordBatch.from_pylist(rows, SKETCH_SCHEMA)

        return keys, build_sketch_batch

    return frequencies.map(
        texts, prepare_batch, SKETCH_DDL, settings.max_broadcast_bytes
    )


def _build_candidate_stars(
    sketches: DataFrame, settings: NearDuplicateSettings
) -> tuple[DataFrame, Lookup]:
    """Return each star's non-pivot members, and a lookup of its tile count and minimum member total weight."""
    entries = sketches.select(
        F.explode("buckets").alias("bucket"), "node", "total", "shared", "size"
    )
    pivot_node = F.min(F.struct(1 - F.col("shared") / F.col("total"), "node")).node
    buckets = entries.groupBy("bucket").agg(
        pivot_node.alias("pivot"), F.count("*").alias("n")
    )
    pivots = Lookup(buckets.filter("n > 1").drop("n"), "pivots")
    members = (
        pivots.join(entries, {"bucket": "bucket"}, spread_by="node")
        .filter("node != pivot")
        .drop("bucket")
    )
    members = materialize(members.distinct(), "stars")
    stars = members.groupBy("pivot").agg(
        _tile_count(settings).alias("tiles"), F.min("total").alias("least_total")
    )
    return members, Lookup(stars, "star-sizes")


def _build_pivot_tiles(members: DataFrame, stars: Lookup) -> DataFrame:
    member_tiles = stars.join(members, {"pivot": "pivot"}, spread_by="node").select(
        "pivot", _hash_bucket("tiles"), "node"
    )
    pivot_tiles = stars.rows.select("pivot", _explode_buckets("tiles"), "pivot")
    return (
        member_tiles.union(pivot_tiles)
        .toDF("pivot", "tile", "node")
        .withColumn("component", F.col("node"))
    )


def _build_unmatched_tiles(
    members: DataFrame,
    stars: Lookup,
    components: DataFrame,
    settings: NearDuplicateSettings,
) -> DataFrame | None:
    """Pair each block of members outside the pivot's component with every tile of its star; None if none qualify."""
    if stars.rows.filter("tiles > 1").isEmpty():
        return None
    component_lookup = Lookup(components, "components")
    members = stars.join(members, {"pivot": "pivot"}, spread_by="node").filter(
        "tiles > 1"
    )
    members = component_lookup.join(
        members, {"node": "pivot"}, spread_by="node", how="left"
    )
    members = members.withColumn("hub", F.coalesce("component", "pivot"))
    members = component_lookup.attach(members, {"node": "node"}).withColumn(
        "component", F.coalesce("component", "node")
    )
    members = materialize(members, "large-stars")
    # Upper bound: assume all of a member's shared shingles occur in the member with the smallest total weight.
    max_similarity = F.col("shared") / (
        F.col("total") - F.col("shared") + F.col("least_total")
    )
    unmatched = members.filter(
        (F.col("component") != F.col("hub"))
        & (max_similarity >= settings.threshold - ROUNDING_TOLERANCE)
    )
    block_counts = Lookup(
        unmatched.groupBy("pivot").agg(_tile_count(settings).alias("blocks")),
        "outsiders",
    )
    if not block_counts.size:
        return None

    def assign_tiles(df: DataFrame, block: Column, tile: Column) -> DataFrame:
        df = block_counts.join(df, {"pivot": "pivot"}, spread_by="node")
        df = df.withColumn("block", block).withColumn("tile", tile)
        return df.selectExpr(
            "pivot", "block * tiles + tile AS tile", "node", "component"
        )

    unmatched_tiles = assign_tiles(
        unmatched, _hash_bucket("blocks"), _explode_buckets("tiles")
    )
    return unmatched_tiles.union(
        assign_tiles(members, _explode_buckets("blocks"), _hash_bucket("tiles"))
    )


def _tile_count(settings: NearDuplicateSettings) -> Column:
    return F.least(F.ceil(F.sum("size") / settings.tile_bytes), F.count("*"))


def _hash_bucket(count_column: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count_column))


def _explode_buckets(count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))


def _verify_candidates(
    tiles: DataFrame, sketches: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return edges connecting all texts within a tile whose weighted Jaccard similarity meets the threshold."""
    threshold = settings.threshold - ROUNDING_TOLERANCE

    def find_edges(tile: pa.Table) -> pa.Table:
        initial_component, total, shared = (
            tile[name].to_numpy() for name in ("component", "total", "shared")
        )
        component = initial_component.copy()
        keys, offsets = raw_bytes(tile["keys"].combine_chunks())
        weights = raw_bytes(tile["weights"].combine_chunks())[0].view(np.float32)
        starts = offsets[:-1] // 8
        lengths = np.diff(offsets) // 8
        shingles, shingle_ids = np.unique(keys.view(np.uint64), return_inverse=True)
        row_weights = np.zeros(len(shingles))
        order = np.argsort(-shared / total)
        for position, row in enumerate(order):
            candidates = order[position + 1 :]
            max_overlap = np.minimum(shared[row], shared[candidates])
            could_match = max_overlap >= threshold * (
                total[row] + total[candidates] - max_overlap
            )
            candidates = candidates[
                could_match & (component[candidates] != component[row])
            ]
            if not len(candidates):
                continue
            row_slice = slice(starts[row], starts[row] + lengths[row])
            candidate_indices = concat_ranges(starts[candidates], lengths[candidates])
            row_weights[shingle_ids[row_slice]] = weights[row_slice]
            overlap = np.minimum(
                row_weights[shingle_ids[candidate_indices]], weights[candidate_indices]
            )
            overlap = np.add.reduceat(
                overlap, lengths_to_offsets(lengths[candidates])[:-1]
            )
            row_weights[shingle_ids[row_slice]] = 0
            merged = component[
                [
                    row,
                    *candidates[
                        overlap
                        >= threshold * (total[row] + total[candidates] - overlap)
                    ],
                ]
            ]
            component[np.isin(component, merged)] = merged.min()
        return pa.table(
            {
                "a": initial_component[initial_component != component],
                "b": component[initial_component != component],
            }
        )

    vectors = sketches.select("node", "total", "shared", "keys", "weights")
    return (
        tiles.join(vectors, "node")
        .groupBy("pivot", "tile")
        .applyInArrow(find_edges, "a long, b long")
    )
