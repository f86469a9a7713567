"""Queries that compute one family of technical indicators for every ticker and date."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from quotemill.indicators import Indicator, cycles, smoothed, windowed, with_indicators
from quotemill.operators import per_ticker
from quotemill.operators.bars import BAR_KEY, OHLCV
from quotemill.queries.panels import load_all_bars

# Spark cannot prune columns through a Python UDF stage, so queries that use one select their inputs explicitly.
CLOSE_COLUMNS = ("close",)
HLC_COLUMNS = ("high", "low", "close")


def indicator_bar_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average, median, typical and weighted prices, and the balance of power."""
    return _compute_indicators(load_all_bars(spark, data_dir), windowed.bar_prices())


def indicator_rate_of_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-bar momentum and the four rate-of-change (ROC) measures."""
    return _compute_indicators(
        load_all_bars(spark, data_dir), windowed.rate_of_change()
    )


def indicator_price_oscillators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price oscillators and MACD lines from simple moving averages."""
    return _compute_indicators(
        load_all_bars(spark, data_dir), windowed.price_oscillators()
    )


def indicator_aroon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Aroon, which measures how recently each ticker reached its 15-bar low and high."""
    return _compute_indicators(load_all_bars(spark, data_dir), windowed.aroon())


def indicator_commodity_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the commodity channel index (CCI) over 14 bars."""
    return _compute_indicators(
        load_all_bars(spark, data_dir), windowed.commodity_channel()
    )


def indicator_money_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the money flow index (MFI) over 14 bars."""
    return _compute_indicators(load_all_bars(spark, data_dir), windowed.money_flow())


def indicator_stochastic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow stochastics and Williams %R, which locate the close within its recent range."""
    return _compute_indicators(
        load_all_bars(spark, data_dir),
        windowed.stochastic(),
        windowed.williams_percent_r(),
    )


def indicator_ultimate_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ultimate oscillator from buying pressure over 7, 14 and 28 bars."""
    return _compute_indicators(
        load_all_bars(spark, data_dir), windowed.ultimate_oscillator()
    )


def indicator_relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index (RSI), momentum oscillator and stochastic RSI."""
    bars = load_all_bars(spark, data_dir, CLOSE_COLUMNS)
    return _compute_indicators(
        bars, smoothed.relative_strength(), smoothed.stochastic_relative_strength()
    )


def indicator_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard and fixed-rate MACD, each with its signal line and histogram."""
    return _compute_indicators(
        load_all_bars(spark, data_dir, CLOSE_COLUMNS),
        smoothed.macd(),
        smoothed.fixed_rate_macd(),
    )


def indicator_trix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TRIX, the one-bar percentage change of the triple-smoothed close."""
    return _compute_indicators(
        load_all_bars(spark, data_dir, CLOSE_COLUMNS), smoothed.trix()
    )


def indicator_directional_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute directional movement, the directional index and its averages over 14 bars."""
    return _compute_indicators(
        load_all_bars(spark, data_dir, HLC_COLUMNS), smoothed.directional_movement()
    )


def indicator_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average true range (ATR) over 14 bars, absolute and as a percentage of the close."""
    return _compute_indicators(
        load_all_bars(spark, data_dir, HLC_COLUMNS), smoothed.average_true_range()
    )


def indicator_volume_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accumulation/distribution line, its oscillator, and on-balance volume (OBV)."""
    bars = load_all_bars(spark, data_dir)
    return _compute_indicators(
        bars, smoothed.accumulation_distribution(), windowed.on_balance_volume()
    )


def indicator_cycle_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dominant cycle period of the close and its phasor components."""
    return _compute_indicators(
        load_all_bars(spark, data_dir, CLOSE_COLUMNS), cycles.cycle_period()
    )


def indicator_cycle_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dominant cycle phase with its sine and lead-sine waves."""
    return _compute_indicators(
        load_all_bars(spark, data_dir, CLOSE_COLUMNS), cycles.cycle_phase()
    )


def indicator_trend_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each bar is in trend mode or cycle mode."""
    return _compute_indicators(
        load_all_bars(spark, data_dir, CLOSE_COLUMNS), cycles.trend_mode()
    )


def apply_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an example user-defined pandas function that numbers each ticker's bars and adds a 30-bar EMA."""

    def add_bar_number_and_ema(history: pd.DataFrame) -> pd.DataFrame:
        close = history["close"]
        seeded_close = close.where(history.index >= 30, close.rolling(30).mean())
        ema = seeded_close.ewm(span=30, adjust=False).mean()
        return history[list(BAR_KEY)].assign(bar_number=history.index, ema30=ema)

    schema = "ticker STRING, date DATE, bar_number INT, ema30 DOUBLE"
    return per_ticker.apply_per_ticker(
        load_all_bars(spark, data_dir, CLOSE_COLUMNS), add_bar_number_and_ema, schema
    )


def _compute_indicators(bars: DataFrame, *indicators: Indicator) -> DataFrame:
    return with_indicators(bars, indicators).drop(*OHLCV)
