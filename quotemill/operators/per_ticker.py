"""Apply a user-defined pandas function to each ticker's history."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quotemill.operators.bars import BAR_KEY

SeriesFunction = Callable[[pd.DataFrame], pd.DataFrame]


def apply_per_ticker(
    bars: DataFrame, func: SeriesFunction, schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each ticker's bars in date order and combine the results.

    ``schema`` is the output schema; NaN values in the output become null. ``bars`` must have one row per ticker
    and date, which bounds each group's size by the number of calendar days.
    """
    ticker_col, date_col = BAR_KEY

    def sort_and_apply(pdf: pd.DataFrame) -> pd.DataFrame:
        return func(pdf.sort_values(date_col, ignore_index=True))

    return bars.groupBy(ticker_col).applyInPandas(sort_and_apply, schema)
