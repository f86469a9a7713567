"""Join helpers for validating cardinality, reducing shuffles and attaching group aggregates."""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

from quotemill.functions.formulas import quoted
from quotemill.functions.numeric import finite

Cardinality = Literal["many_to_one", "one_to_one"]

# At most 64 MB of fixed-width values.
MAX_BROADCAST_CELLS = 4_000_000
# Limits task memory: keys are nearly unique, and a task holds one aggregation entry per key.
KEYS_PER_TASK = 500_000
# Size of the bitmap in split_by_changed_months, in 64-bit words.
BITMAP_WORDS = 1 << 19
# Number of hash buckets, which caps how many dates join_from_dates broadcasts.
TICKER_BUCKETS = 1 << 20


class DuplicateKeyError(ValueError):
    """Raised when a join key has duplicates on a side where it must be unique."""


def find_duplicate_keys(df: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """Return each duplicate key with its ``row_count`` and number of distinct finite values.

    Eagerly counts the rows, then shuffles once into enough partitions to bound the number of keys per task.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / KEYS_PER_TASK),
    )
    projected_df = df.select(*key, F.expr(finite(quoted(value))).alias("_value"))
    value_counts = (
        projected_df.repartition(num_partitions, *key).groupBy(*key, "_value").count()
    )
    key_counts = value_counts.groupBy(*key).agg(
        F.sum("count").alias("row_count"), F.count("_value").alias("distinct_values")
    )
    return key_counts.filter("row_count > 1")


def require_unique(df: DataFrame, key: Sequence[str], side: str = "table") -> int:
    """Raise :class:`DuplicateKeyError` if there are duplicate keys; otherwise return the row count."""
    key_counts = df.groupBy(*key).count()
    stats = key_counts.agg(
        F.count("*").alias("keys"),
        F.count_if(F.col("count") > 1).alias("repeated"),
        F.min(F.when(F.col("count") > 1, F.struct(*key))).alias("example"),
    ).first()
    if stats.repeated:
        raise DuplicateKeyError(
            f"{stats.repeated} keys repeat in the {side}, such as {stats.example.asDict()}."
        )
    return stats["keys"]


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if all columns are fixed-width and the table fits within :data:`MAX_BROADCAST_CELLS`."""
    is_fixed_width = all(
        isinstance(field.dataType, (NumericType, DateType, BooleanType))
        for field in df.schema
    )
    return (
        F.broadcast(df)
        if is_fixed_width and row_count * len(df.columns) <= MAX_BROADCAST_CELLS
        else df
    )


def validated_left_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    cardinality: Cardinality = "many_to_one",
) -> DataFrame:
    """Left join without fan-out. Join keys must be unique on the right, or on both sides for ``one_to_one``.

    Validation runs eagerly. It also counts the right side, which gets a broadcast hint only if it is small
    enough; otherwise Spark chooses the join strategy.
    """
    if cardinality not in ("many_to_one", "one_to_one"):
        raise ValueError(f"Unknown cardinality {cardinality!r}.")
    if cardinality == "one_to_one":
        require_unique(left, on, "left side")
    row_count = require_unique(right, on, "right side")
    joined_df = left.join(broadcast_if_small(right, row_count), list(on), "left")
    return joined_df.selectExpr(
        *map(quoted, dict.fromkeys([*left.columns, *right.columns]))
    )


def split_by_changed_months(
    bars: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split bars into those that may share a ticker and month with a change, and those that can skip the join.

    Neither output is shuffled. The changes are hashed into a bounded-size bitmap, which is broadcast. Hash
    collisions only add false positives to the first output.
    """
    hash_expr = "xxhash64(ticker, trunc(date, 'month'))"
    word_index = f"pmod(shiftright({hash_expr}, 6), {BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, int({hash_expr} & 63))"
    bitmap = changes.groupBy(F.expr(word_index).alias("_word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    joined_df = bars.join(F.broadcast(bitmap), F.expr(f"{word_index} = _word"), "left")
    is_candidate = F.expr(f"(coalesce(_bits, 0L) & {bit_mask}) != 0")
    return joined_df.filter(is_candidate).drop(*bitmap.columns), joined_df.filter(
        ~is_candidate
    ).drop(*bitmap.columns)


def sparse_left_join(bars: DataFrame, sparse_df: DataFrame) -> DataFrame:
    """Left join on ticker and date, shuffling only the bars in months that may contain a match."""
    candidate_df, unmatched_df = split_by_changed_months(bars, sparse_df)
    return candidate_df.join(sparse_df, ["ticker", "date"], "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def join_from_dates(bars: DataFrame, tickers: DataFrame, start: str) -> DataFrame:
    """Join each ticker to its bars on or after the date in its ``start`` column, or to all its bars if that is null.

    Bars are pre-filtered before any shuffle: tickers are hashed into a bounded number of buckets, and each bucket's
    earliest start date is broadcast. Hash collisions only let extra bars through to the join.
    """
    bucket = F.pmod(F.xxhash64("ticker"), F.lit(TICKER_BUCKETS))
    earliest_start = F.when(F.count(start) == F.count("*"), F.min(start))
    buckets = tickers.groupBy(bucket.alias("_bucket")).agg(
        earliest_start.alias("_earliest")
    )
    candidate_df = bars.join(F.broadcast(buckets), bucket == F.col("_bucket")).filter(
        "_earliest IS NULL OR date >= _earliest"
    )
    return (
        candidate_df.drop(*buckets.columns)
        .join(tickers, "ticker")
        .filter(f"{start} IS NULL OR date >= {start}")
    )


def with_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join the per-group aggregates in ``summary`` onto each row.

    Without ``by`` the summary must have a single row, which is evaluated once as a scalar subquery.
    """
    if by:
        return df.join(summary, list(by))
    nested_df = df.withColumn("_summary", summary.select(F.struct("*")).scalar())
    return nested_df.select("*", "_summary.*").drop("_summary")
