"""Corpus pipeline from raw documents to token ids: filter, rank, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
directory containing ``documents``, ``labels`` and ``benchmark``. Every stage except the last preserves its input
columns, including extra ones, and all stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.byte_bpe import BytePairCodec
from quotemill.llm.decontamination import with_contamination
from quotemill.llm.near_duplicates import drop_near_duplicates
from quotemill.llm.quality_ranking import QualityRanker
from quotemill.llm.quality_rules import apply_quality_rules
from quotemill.llm.queries import (
    BYTE_BPE_RANKS,
    read_table,
    round_trip_digests,
    vocabulary_path,
)
from quotemill.sources.folders import materialize


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, and drop null, short, repetitive and boilerplate-heavy texts."""
    filtered_df = apply_quality_rules(_select_with_row_struct(docs, "source")).filter(
        "kept"
    )
    row = (
        F.col("row")
        .withField("text", F.col("clean_text"))
        .withField("n_chars", F.length("clean_text").cast("long"))
    )
    return filtered_df.select(row.alias("row")).select("row.*")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the fraction of documents that the pairwise ranker predicts to be low quality.

    No documents are dropped unless both label classes are present.
    """
    ranker = QualityRanker.from_labels(docs, read_table(spark, sf_dir, "labels"))
    return ranker.classify(_select_with_row_struct(docs)).filter("kept").select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    flagged_df = with_contamination(
        _select_with_row_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with byte-level BPE and add digests of the ids and decoded text. Null text yields no ids."""
    encoded_df = BytePairCodec(spark, vocabulary_path(BYTE_BPE_RANKS)).encode(
        docs, round_trip=True
    )
    return encoded_df.select("doc_id", "n_tokens", *round_trip_digests(), "token_ids")


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("byte_bpe", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _select_with_row_struct(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's input columns plus a ``row`` struct, so its output cannot overwrite original columns."""
    return docs.select("doc_id", "text", *extra_cols, F.struct("*").alias("row"))
