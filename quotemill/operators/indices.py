"""Growth features for market indices, funds, futures and cryptocurrencies, pivoted to one row per date."""

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.formulas import quoted, text, with_formulas
from quotemill.operators.bars import DEFAULT_START_DATE, drop_invalid_bars, filter_since
from quotemill.operators.prices import GROWTH_PERIODS, growth

# DAX, S&P 500, Dow Jones, an India ETF, VIX, gold, WTI crude, Brent crude and Bitcoin.
MARKET_SYMBOLS = (
    "^GDAXI",
    "^GSPC",
    "^DJI",
    "EPI",
    "^VIX",
    "GC=F",
    "CL=F",
    "BZ=F",
    "BTC-USD",
)


def column_labels(symbols: Sequence[str]) -> dict[str, str]:
    """Map each symbol to a sanitised label for use in column names, e.g. ``GC=F`` to ``gc_f``."""
    labels = {
        symbol: re.sub(r"[^a-z0-9]+", "_", symbol.lower()).strip("_")
        for symbol in symbols
    }
    if len(set(labels.values())) < len(labels):
        raise ValueError(f"Some symbols would share a column name: {labels}")
    return labels


def index_growth(
    quotes: DataFrame, periods: Sequence[int] = GROWTH_PERIODS
) -> DataFrame:
    """Add growth ratios over each symbol's own trading calendar. Duplicate dates count as separate periods."""
    return with_formulas(
        quotes, growth(periods, series="PARTITION BY symbol ORDER BY date, quote_id")
    )


def first_non_null_per_key(
    df: DataFrame, key: Sequence[str], columns: Sequence[str], order: str
) -> DataFrame:
    """Deduplicate by ``key``, taking the first non-null value of each column when sorted by ``order``."""
    agg_exprs = [
        F.expr(f"min_by({name}, if({name} IS NULL, NULL, {quoted(order)})) AS {name}")
        for name in map(quoted, columns)
    ]
    return df.groupBy(*key).agg(*agg_exprs)


def pivot_index_growth(
    growth_df: DataFrame,
    symbols: Sequence[str],
    periods: Sequence[int],
    fill: float | None = 0.0,
) -> DataFrame:
    """Pivot one row per symbol and date into ``growth_{symbol}_{n}d`` columns, using ``fill`` for missing values."""
    fill_expr = "NULL" if fill is None else f"double({fill})"
    pivot_exprs = [
        F.expr(
            f"coalesce(max(if(symbol = {text(symbol)}, growth_{period}d, NULL)), {fill_expr})"
            f" AS growth_{label}_{period}d"
        )
        for symbol, label in column_labels(symbols).items()
        for period in periods
    ]
    return growth_df.groupBy("date").agg(*pivot_exprs)


def index_features(
    index_bars: DataFrame,
    symbols: Sequence[str] = MARKET_SYMBOLS,
    periods: Sequence[int] = GROWTH_PERIODS,
    start: dt.date = DEFAULT_START_DATE,
    fill: float | None = 0.0,
) -> DataFrame:
    """Build the index table, with one row for each date from ``start`` on which any symbol has a valid close.

    Missing ratios, e.g. on a symbol's market holidays or for a symbol with no data, are set to ``fill``.
    """
    quotes = drop_invalid_bars(index_bars).filter(F.col("symbol").isin(*symbols))
    growth_df = filter_since(index_growth(quotes, periods), start)
    deduplicated_df = first_non_null_per_key(
        growth_df, ("symbol", "date"), list(growth(periods)), order="quote_id"
    )
    return pivot_index_growth(deduplicated_df, symbols, periods, fill)
