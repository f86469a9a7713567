"""Rule-based filtering: remove boilerplate lines by per-host frequency, and flag short or repetitive texts.

Uses only built-in Spark SQL functions. Boilerplate detection shuffles only line hashes and lengths.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.frames import (
    Lookup,
    evaluate_once,
    sanitize_text,
    unique_column_name,
    with_struct_fields,
)
from quotemill.sources.folders import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for boilerplate removal and document rejection.

    A line is removed if its document frequency within a host exceeds both the count ``max_line_documents`` and the
    fraction ``max_line_share``. A document is marked ``depleted`` if the fraction of its line characters remaining
    after removal is below ``min_kept_share``.
    """

    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_kept_share: float = 0.25
    min_words: int = 10
    max_repeat_percent: int = 20


def apply_quality_rules(
    documents: DataFrame,
    limits: QualityLimits = QualityLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Add the columns from :func:`with_text_statistics` and :func:`remove_frequent_lines`, plus two quality flags.

    ``base_failed`` marks texts that are too short (including null and empty ones) or too repetitive. ``kept`` is
    true when neither ``base_failed`` nor ``depleted`` is set. Returns one output row per input row.
    """
    columns = (id_column, text_column, host_column)
    removals = _find_removals(documents, limits, *columns)
    cleaned = _apply_removals(
        with_text_statistics(documents, text_column), removals, limits, *columns
    )
    too_short = F.col("n_words") < limits.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col(
        "n_words"
    )
    failed = too_short | too_repetitive
    return cleaned.withColumns(
        {"base_failed": failed, "kept": ~failed & ~F.col("depleted")}
    )


def remove_frequent_lines(
    documents: DataFrame,
    limits: QualityLimits = QualityLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Add ``clean_text`` (per-host boilerplate removed), ``n_removed_lines``, ``removed_chars`` and ``depleted``.

    Lines are compared after lowercasing, stripping punctuation and whitespace, and replacing numbers with 0. Lines
    that normalize to an empty string are kept. Identical texts within a host count once, so exact duplicates are
    left to deduplication rather than removed as boilerplate. Duplicate rows get the same result, null hosts are
    grouped as one host, and ids may be null. A text with no lines removed, such as an empty one, is never ``depleted``.
    """
    columns = (id_column, text_column, host_column)
    return _apply_removals(
        documents, _find_removals(documents, limits, *columns), limits, *columns
    )


def with_text_statistics(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add five count columns, all 0 for null or empty text. Words are split on ASCII whitespace.

    * ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    * ``n_symbols``: characters in :data:`SYMBOLS`.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.
    """

    def build_statistics(text: Column, words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")),
            "n_dup_lines": evaluate_once(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def tokenize_and_count(text: Column) -> Column:
        return evaluate_once(
            F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            lambda words: build_statistics(text, words),
        )

    return with_struct_fields(
        documents, evaluate_once(sanitize_text(text_column), tokenize_and_count)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams using an O(n log n) sort, which is skipped if no n-gram repeats."""

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            return (F.get(sorted_ngrams, i - 1).window == entry.window) | (
                F.get(sorted_ngrams, i + 1).window == entry.window
            )

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        has_repeats = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_repeats,
            evaluate_once(
                evaluate_once(F.sort_array(indexed), find_repeat_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    return evaluate_once(
        F.transform(
            starts,
            lambda start: F.xxhash64(
                F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
            ),
        ),
        count_from_ngrams,
    )


def _row_key(id_column: str, text_column: str, host_column: str) -> dict[str, Column]:
    """Build a join key that identifies host and text. The id is only a salt to spread duplicates across tasks."""
    return {
        "document": F.xxhash64(id_column, F.lit(0), host_column),
        "content": F.xxhash64(sanitize_text(text_column)),
    }


def _line_key(line: Column) -> Column:
    normalized = F.regexp_replace(
        F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", ""), r"\p{N}+", "0"
    )
    return evaluate_once(
        normalized, lambda value: F.when(value != "", F.xxhash64(value))
    )


def _find_removals(
    documents: DataFrame,
    limits: QualityLimits,
    id_column: str,
    text_column: str,
    host_column: str,
) -> Lookup:
    """Return boilerplate line indices, with removed and total character counts, for each affected document."""
    line_metadata = F.transform(
        F.split(sanitize_text(text_column), "\n"),
        lambda line, i: F.struct(
            i.alias("number"),
            _line_key(line).alias("line"),
            F.length(line).alias("chars"),
        ),
    )
    key_columns = [
        value.alias(name)
        for name, value in _row_key(id_column, text_column, host_column).items()
    ]
    hashed_docs = documents.select(
        *key_columns,
        F.xxhash64(host_column).alias("host"),
        line_metadata.alias("lines"),
    )
    hashed_docs = materialize(hashed_docs, "lines")

    distinct_docs = hashed_docs.select(
        "host", "content", F.array_distinct("lines.line").alias("lines")
    )
    distinct_docs = distinct_docs.dropDuplicates(["host", "content"])
    host_sizes = Lookup(
        distinct_docs.groupBy("host").agg(F.count("*").alias("host_size")), "hosts"
    )
    repeated_lines = (
        distinct_docs.select("host", F.explode("lines").alias("line"))
        .groupBy("host", "line")
        .count()
        .filter(
            F.col("line").isNotNull() & (F.col("count") > limits.max_line_documents)
        )
    )
    frequent_lines = host_sizes.join(
        repeated_lines, {"host": "host"}, spread_by="line"
    ).filter(F.col("count") > limits.max_line_share * F.col("host_size"))
    boilerplate = Lookup(frequent_lines.select("host", "line"), "boilerplate")

    all_chars = F.aggregate(
        "lines.chars", F.lit(0), lambda total, chars: total + chars
    ).alias("all_chars")
    lines = hashed_docs.select("*", all_chars).select(
        "document", "content", "host", "all_chars", F.inline("lines")
    )
    removals = (
        boilerplate.join(
            lines,
            {"host": "host", "line": "line"},
            spread_by="document",
            how="left_semi",
        )
        .distinct()
        .groupBy("document", "content", "all_chars")
        .agg(F.collect_list("number").alias("numbers"), F.sum("chars").alias("chars"))
        .select(
            "document",
            "content",
            F.struct("numbers", "chars", "all_chars").alias(_removal_column(documents)),
        )
    )
    return Lookup(
        removals, "removals", size=F.size(F.col(_removal_column(documents)).numbers)
    )


def _apply_removals(
    documents: DataFrame,
    removals: Lookup,
    limits: QualityLimits,
    id_column: str,
    text_column: str,
    host_column: str,
) -> DataFrame:
    column_name = _removal_column(documents)
    removal = F.col(column_name)
    text = sanitize_text(text_column)

    def join_retained_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removal.numbers
        )
        return F.array_join(
            F.transform(retained_indices, lambda i: F.get(lines, i)), "\n"
        )

    below_min_share = (
        removal.all_chars - removal.chars < limits.min_kept_share * removal.all_chars
    )
    output_columns = {
        "clean_text": F.when(removal.isNull(), text).otherwise(
            evaluate_once(F.split(text, "\n"), join_retained_lines)
        ),
        "n_removed_lines": F.coalesce(F.array_size(removal.numbers), F.lit(0)).cast(
            "long"
        ),
        "removed_chars": F.coalesce(removal.chars, F.lit(0)),
        "depleted": F.coalesce(below_min_share, F.lit(False)),
    }
    return (
        removals.attach(documents, _row_key(id_column, text_column, host_column))
        .withColumns(output_columns)
        .drop(column_name)
    )


def _removal_column(documents: DataFrame) -> str:
    return unique_column_name(documents, "removal")
