"""Clean and deduplicate raw bars to one row per ticker and date."""

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.formulas import quoted, with_formulas
from quotemill.functions.numeric import finite, is_finite
from quotemill.functions.windows import bar_index
from quotemill.sources.landed import UNIVERSE_SCHEMA

BAR_KEY = ("ticker", "date")
OHLCV = ("open", "high", "low", "close", "volume")
MEASURES = (*OHLCV, "dividends", "stock_splits")
DEFAULT_START_DATE = dt.date(2000, 1, 1)


def with_typed_measures(bars: DataFrame) -> DataFrame:
    """Cast any measure columns present to double, replacing NaN and infinity with null."""
    return with_formulas(
        bars, {name: finite(name) for name in MEASURES if name in bars.columns}
    )


def drop_invalid_bars(bars: DataFrame) -> DataFrame:
    """Drop rows without a finite close. Other measures may be missing."""
    return bars.filter(is_finite("close"))


def filter_since(df: DataFrame, start: dt.date = DEFAULT_START_DATE) -> DataFrame:
    """Filter to rows dated on or after ``start``."""
    return df.filter(f"date >= DATE '{start.isoformat()}'")


def get_latest_bars(raw_bars: DataFrame, version_col: str = "bar_id") -> DataFrame:
    """Return the latest version with a finite close for each ticker and date.

    A newer invalid version never overwrites a valid one. Rows with the same version must be exact duplicates.

    Uses a hash aggregate on ticker *and* date: partial aggregation removes duplicates within each task before
    the shuffle, and a frequently downloaded ticker is spread across all reducers, avoiding skew. The result has
    at most one row per calendar day for each ticker, so downstream steps can safely partition by ticker alone.
    """
    valid_df = drop_invalid_bars(raw_bars).drop("fetched_at")
    latest_exprs = [
        F.expr(f"max_by({quoted(name)}, {quoted(version_col)}) AS {quoted(name)}")
        for name in valid_df.columns
        if name not in BAR_KEY
    ]
    return with_typed_measures(valid_df.groupBy(*BAR_KEY).agg(*latest_exprs))


def universe_from_lists(
    spark: SparkSession, tickers_by_country: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build the universe table from configured ticker lists, keeping the first occurrence of each ticker."""
    country_by_ticker: dict[str, str] = {}
    for country, tickers in tickers_by_country.items():
        for ticker in tickers:
            country_by_ticker.setdefault(ticker, country)
    rows = [
        (ticker, country, ordinal)
        for ordinal, (ticker, country) in enumerate(country_by_ticker.items())
    ]
    return spark.createDataFrame(rows, UNIVERSE_SCHEMA)


def filter_to_universe(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Filter to rows whose ticker exactly matches one in the universe.

    There is no broadcast hint because the universe grows with the data. Spark broadcasts it while it is small
    enough and otherwise shuffles by ticker, which downstream window functions require anyway.
    """
    return df.join(universe.select("ticker"), "ticker", "left_semi")


def with_listing(
    df: DataFrame, universe: DataFrame, keep_unlisted: bool = False
) -> DataFrame:
    """Add ``country`` and ``ordinal`` from the universe. Other tickers are dropped, or get nulls if ``keep_unlisted``."""
    return df.join(universe, "ticker", "left" if keep_unlisted else "inner")


def ingest_status(raw_bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Return row counts and a status (``loaded``, ``no_data`` or ``no_valid_close``) for each configured ticker."""
    daily_counts = raw_bars.groupBy(*BAR_KEY).agg(
        F.count("*").alias("versions"),
        F.expr(f"bool_or({is_finite('close')})").alias("valid"),
    )
    ticker_counts = daily_counts.groupBy("ticker").agg(
        F.sum("versions").alias("rows_landed"), F.count_if("valid").alias("valid_bars")
    )
    return (
        universe.join(ticker_counts, "ticker", "left")
        .fillna(0, ["rows_landed", "valid_bars"])
        .selectExpr(
            "ticker",
            "country",
            """CASE WHEN rows_landed = 0 THEN 'no_data'
                    WHEN valid_bars = 0 THEN 'no_valid_close'
                    ELSE 'loaded' END AS status""",
            "rows_landed",
            "valid_bars",
        )
    )


def ticker_history(bars: DataFrame, ticker: str) -> DataFrame:
    """Return one ticker's bars with a 1-based ``position`` in date order. The filter is pushed down to the scan."""
    ticker_bars = bars.filter(F.col("ticker") == ticker)
    return with_formulas(ticker_bars, {"position": f"{bar_index()} + 1"})


def union_panels(panels: Mapping[str, DataFrame], label: str = "panel") -> DataFrame:
    """Union panels by column name, recording each panel's name in the ``label`` column. Missing columns are null."""
    labelled_dfs = [
        panel.select(F.lit(name).alias(label), "*") for name, panel in panels.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
