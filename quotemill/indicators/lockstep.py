"""Evaluate recurrences in a single Arrow UDF, vectorised across tickers.

A recurrence must process a history bar by bar, but tickers are independent. Each task therefore pivots its
data into matrices with a row per bar and a column per ticker, so each update is one array operation.
Histories are bucketed by length to minimise padding.
"""

from collections.abc import Container, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quotemill.functions.formulas import quoted
from quotemill.indicators.recurrences import Step

# Maximum cells per matrix, to bound worker memory. A matrix holding a single history may exceed it.
MAX_CELLS = 200_000


def with_recurrences(
    bars_df: DataFrame,
    steps: Sequence[Step],
    resume_if: str | None = None,
    max_cells: int = MAX_CELLS,
    wanted: Container[str] | None = None,
) -> DataFrame:
    """Run the steps on each ticker's history and add or replace their output columns, converting NaN to null.

    If ``wanted`` is given, only those outputs are written. Only the columns that the steps read are sent to Python.
    Spark skips the shuffle and sort if window formulas have already partitioned and ordered the rows the same way.
    """
    output_cols = [
        name
        for step in steps
        for name in step.outputs
        if wanted is None or name in wanted
    ]
    input_cols = [
        name
        for name in bars_df.columns
        if any(name in (*step.inputs, *step.outputs) for step in steps)
    ]

    @F.arrow_udf(StructType([StructField(name, DoubleType()) for name in output_cols]))
    def evaluate_steps(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for table, lengths in _batch_by_ticker(
            map(pa.RecordBatch.from_struct_array, batches), max_cells
        ):
            _require_unique_dates(table, np.repeat(np.arange(len(lengths)), lengths))
            offsets = np.cumsum(lengths) - lengths
            input_arrays = {name: table[name].to_numpy() for name in input_cols}
            output_arrays = np.empty((len(output_cols), len(table)))
            for bucket in _bucket_by_length(lengths, max_cells):
                ticker_idx, bar_idx = np.nonzero(
                    np.arange(lengths[bucket[0]]) < lengths[bucket, None]
                )
                row_idx = offsets[bucket][ticker_idx] + bar_idx
                cell_idx = bar_idx * len(bucket) + ticker_idx

                series = {
                    name: np.full((lengths[bucket[0]], len(bucket)), np.nan)
                    for name in input_cols
                }
                for name, matrix in series.items():
                    matrix.put(cell_idx, input_arrays[name].take(row_idx))
                resumed = (
                    table[resume_if].take(offsets[bucket]).to_numpy()
                    if resume_if
                    else None
                )
                with np.errstate(all="ignore"):
                    for step in steps:
                        series.update(
                            zip(
                                step.outputs,
                                step.evaluate(series, resumed),
                                strict=True,
                            )
                        )
                for name, values in zip(output_cols, output_arrays):
                    values[row_idx] = series[name].take(cell_idx)

            yield pa.StructArray.from_arrays(
                [pa.array(values, from_pandas=True) for values in output_arrays],
                output_cols,
            )

    # Each row depends on earlier rows. Mark the UDF nondeterministic, or Spark may drop the sort or push down filters.
    results = evaluate_steps.asNondeterministic()(
        F.struct("ticker", "date", *input_cols, *filter(None, [resume_if]))
    )
    sorted_df = bars_df.repartition("ticker").sortWithinPartitions("ticker", "date")
    passthrough_cols = [
        quoted(name) for name in bars_df.columns if name not in output_cols
    ]
    return sorted_df.withColumn("_results", results).selectExpr(
        *passthrough_cols, "_results.*"
    )


def _require_unique_dates(table: pa.Table, ticker_idx: np.ndarray) -> None:
    dates = table["date"].to_numpy()
    duplicates = np.flatnonzero(
        (ticker_idx[1:] == ticker_idx[:-1]) & (dates[1:] == dates[:-1])
    )
    if len(duplicates):
        raise ValueError(
            f"{table['ticker'][duplicates[0]]} has more than one bar on {dates[duplicates[0]]}."
        )


def _batch_by_ticker(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch ticker-sorted rows into (table, history lengths) pairs of about ``target_rows``, never splitting a ticker."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            table = pa.Table.from_batches(buffer)
            if len(complete_lengths := _history_lengths(table)[:-1]):
                yield table.slice(0, complete_lengths.sum()), complete_lengths
                buffer = table.slice(complete_lengths.sum()).to_batches()
    if buffer:
        table = pa.Table.from_batches(buffer)
        yield table, _history_lengths(table)


def _history_lengths(table: pa.Table) -> np.ndarray:
    return np.diff(
        pc.run_end_encode(table["ticker"].combine_chunks()).run_ends, prepend=0
    )


def _bucket_by_length(lengths: np.ndarray, max_cells: int) -> Iterator[np.ndarray]:
    """Yield the history indices for each matrix, longest first. Histories are padded to the longest in their bucket."""
    remaining = np.argsort(-lengths, kind="stable")
    while len(remaining):
        bucket, remaining = np.split(
            remaining, [max(1, max_cells // lengths[remaining[0]])]
        )
        yield bucket
