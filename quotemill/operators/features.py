"""Build the wide feature table used for modelling and profiling."""

from pyspark.sql import DataFrame

from quotemill.indicators import standard_indicators, with_indicators
from quotemill.indicators.candles import candle_patterns
from quotemill.operators.joins import validated_left_join


def with_technical_features(prices: DataFrame) -> DataFrame:
    """Add all 55 indicator and 61 candlestick pattern columns. Warm-up uses the input rows, not earlier history."""
    return with_indicators(prices, [*standard_indicators(), candle_patterns()])


def with_market_context(
    df: DataFrame, indices: DataFrame, macro: DataFrame
) -> DataFrame:
    """Left join the macro and index columns on the exact date, leaving nulls where a table has no match.

    Fails if either table has duplicate dates.
    """
    return validated_left_join(
        df, macro.drop("month").join(indices, "date", "full"), ["date"]
    )


def feature_table(prices: DataFrame, indices: DataFrame, macro: DataFrame) -> DataFrame:
    """Enrich the stock table with indicators, candlestick patterns, macro measures and index growth."""
    return with_market_context(with_technical_features(prices), indices, macro)
