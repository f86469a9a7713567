"""Predefined corpus jobs with the signature ``query(spark, data_dir)``, each processing a full table.

``data_dir`` contains the ``documents``, ``pages``, ``benchmark`` and ``labels`` Parquet tables. Vocabulary files are
loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.byte_bpe import BytePairCodec
from quotemill.llm.decontamination import with_contamination
from quotemill.llm.html_extraction import BlockClassifier, extract_main_text
from quotemill.llm.language_model import BloomLanguageModel, UnigramModel
from quotemill.llm.near_duplicates import with_duplicate_classes
from quotemill.llm.quality_ranking import QualityRanker
from quotemill.llm.quality_rules import apply_quality_rules
from quotemill.llm.token_files import read_token_files, write_token_files
from quotemill.llm.toxicity import ToxicityModel
from quotemill.llm.word_tokenizer import WordTokenizer
from quotemill.sources.folders import create_scratch_folder

BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
WORD_BPE_VOCABULARY = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file on the submitting machine."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``n_folds`` uniform folds. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def round_trip_digests() -> list[Column]:
    """Return hex SHA-256 digest columns for ``token_ids`` and the ``decoded`` bytes."""
    return [
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word statistics, boilerplate removal counts and quality flags for each document."""
    statistic_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_columns = ["base_failed", "kept", "n_removed_lines", "removed_chars"]
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id", *statistic_columns, *result_columns
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the Bloom filter and exact unigram models, holding out a fifth."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 1)
    unigrams = UnigramModel.train(documents.filter(~held_out))
    model = BloomLanguageModel.train(documents.filter(~held_out), unigrams=unigrams)
    # Include the text hash in the join key to distinguish rows with null or duplicate ids.
    keyed = documents.select(
        F.struct("doc_id", F.xxhash64("text").alias("content")).alias("key"), "text"
    )
    unigram_scores = unigrams.score(keyed, "key").select(
        "key", "n_known", F.col("score").alias("base_score")
    )
    scores = (
        model.score(keyed, "key")
        .join(unigram_scores.dropDuplicates(["key"]), "key")
        .select("key.doc_id", "*")
    )
    train_tokens = F.lit(unigrams.n_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to Simple-8b token files, read them back, and return each document's offset and checksum."""
    tokenizer = WordTokenizer(
        spark, vocabulary_path(WORD_BPE_VOCABULARY, tokenizer_dir)
    )
    output_dir = create_scratch_folder(spark, "tokens").path
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer, end_id=1
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, BlockClassifier.train(pages))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_content_blocks"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, identified by the smallest id in the class."""
    return with_duplicate_classes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "is_duplicate"
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and decoded bytes."""
    codec = BytePairCodec(spark, vocabulary_path(BYTE_BPE_RANKS, tokenizer_dir))
    encoded = codec.encode(read_table(spark, data_dir, "documents"), round_trip=True)
    return encoded.select("doc_id", "n_tokens", *round_trip_digests())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the item with the highest coverage."""
    flagged = with_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "coverage")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from 0 to 1. A third of the labels are held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    ranker = QualityRanker.from_labels(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = F.col("kept").cast("int").alias("predicted")
    return ranker.classify(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "strength"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Return toxicity probabilities, flagging those at or above ``threshold``. A quarter of the labels are held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = ToxicityModel.train(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "n_windows",
        "n_toxic_windows",
    )
