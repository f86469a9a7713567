"""Row numbers and running totals for groups of any size.

A window function processes an entire group in one task. These operators instead range-partition the rows,
compute within each partition, and add an offset from the group's preceding partitions. Range boundaries come
from a random sample, so the partitioned data is materialised once to keep it stable across task retries.

Callers with a verified upper bound on group size can pass it as ``max_group_size``. Up to
:data:`MAX_WINDOW_ROWS`, a plain window is safe and avoids the write.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.sources.folders import materialize

Order = Sequence[str | Column]

MAX_WINDOW_ROWS = 1_000_000


def with_row_number(
    df: DataFrame,
    output_col: str,
    by: Sequence[str],
    order: Order,
    max_group_size: float = math.inf,
) -> DataFrame:
    """Add a 1-based row number within each group. The columns in ``by`` must not be null."""
    if max_group_size <= MAX_WINDOW_ROWS:
        return df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long"),
        )
    sorted_df = _range_partition(df, by, order).sortWithinPartitions(*by, *order)
    partitioned_df = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id()), "order"
    )
    partition_stats = partitioned_df.groupBy(*by, "_slice").agg(
        F.count("*").alias("_size"), F.min("_place").alias("_first")
    )
    return (
        partitioned_df.join(
            _with_partition_offset(partition_stats, by), [*by, "_slice"]
        )
        .withColumn(output_col, F.expr("_earlier + _place - _first + 1"))
        .select(*df.columns, output_col)
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    value_col: str,
    by: Sequence[str],
    order: Order,
    max_group_size: float = math.inf,
) -> DataFrame:
    """Add an inclusive running total of ``value_col`` within each group. The columns in ``by`` must not be null."""

    def running_sum(*partition_cols: str) -> Column:
        return F.sum(value_col).over(
            Window.partitionBy(*partition_cols)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    if max_group_size <= MAX_WINDOW_ROWS:
        return df.withColumn(output_col, running_sum(*by))
    partitioned_df = materialize(_range_partition(df, by, order), "order")
    partition_stats = partitioned_df.groupBy(*by, "_slice").agg(
        F.sum(value_col).alias("_size")
    )
    return (
        partitioned_df.join(
            _with_partition_offset(partition_stats, by), [*by, "_slice"]
        )
        .withColumn(output_col, F.col("_earlier") + running_sum(*by, "_slice"))
        .select(*df.columns, output_col)
    )


def top_n_rows(df: DataFrame, n: int, order: Order) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``position``. Each task emits only its local top ``n``."""
    return with_position(df.orderBy(*order).limit(n), order)


def with_position(report: DataFrame, order: Order) -> DataFrame:
    """Prepend a 1-based ``position`` column. The window is unpartitioned, so apply a limit to ``report`` first."""
    return report.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "*"
    ).orderBy(*order)


def _range_partition(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    return df.repartitionByRange(*by, *order).withColumn(
        "_slice", F.spark_partition_id()
    )


def _with_partition_offset(partition_stats: DataFrame, by: Sequence[str]) -> DataFrame:
    running_total = F.sum("_size").over(Window.partitionBy(*by).orderBy("_slice"))
    return partition_stats.withColumn("_earlier", running_total - F.col("_size"))
