"""Builders for test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "?! ... ---",
    "Ünï\u00a0côde ΣΑΣ 文字 🙂\x00 e\u0301 \u0301x\x1c\x85\u2028",
    "it's 12,345 <|endoftext|>  two  spaces\r\nand\n\n\nlines \n",
    "same line\nsame line\n\n \nsame line",
    "x" * 30_000,
    "again and " * 8_000,
]


def prose(seed: object, n_words: int = 120) -> str:
    """Generate random text in ten-word sentences, with a line break after every fourth sentence."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = [
        ".\n" if pos % 40 == 0 else ". " if pos % 10 == 0 else " "
        for pos in range(1, n_words + 1)
    ]
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def replace_words(text: str, *positions: int, tag: str = "") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    return " ".join(
        f"edit{tag}x{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def make_corpus(
    spark: SparkSession, texts: Iterable[str | None] | dict, source: str | None = "site"
) -> DataFrame:
    """Build a DataFrame of documents from one source. IDs start at 0 unless ``texts`` is a dict keyed by ID."""
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    rows = [(doc_id, text, source) for doc_id, text in id_text_pairs]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING")


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Build a corpus with edge-case texts, a duplicate row, two null IDs and columns that clash with internal names."""
    extra_dfs = [
        make_corpus(spark, {doc_id: prose(seed)}, None)
        for doc_id, seed in ((50, 1), (50, 1), (None, 2), (None, 3))
    ]
    df = (
        make_corpus(spark, EDGE_CASE_TEXTS)
        .union(extra_dfs[0])
        .union(extra_dfs[1])
        .union(extra_dfs[2])
        .union(extra_dfs[3])
        .coalesce(3)
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


EDGE_CASE_ROW_COUNT = len(EDGE_CASE_TEXTS) + 4
CONFLICTING_COLUMNS = "_work0 _removal0 _salt id node key row line lines content document count label features print".split()


def assert_input_preserved(result_df: DataFrame) -> list:
    """Assert the row count and extra columns of :func:`make_edge_case_corpus` are intact; return rows sorted by ID."""
    rows = result_df.orderBy(F.asc_nulls_last("doc_id")).collect()
    assert len(rows) == EDGE_CASE_ROW_COUNT
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}
    return rows
