"""Queries that flag one family of candlestick patterns for every ticker and date."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.indicators import candles, with_indicators
from quotemill.operators.bars import OHLCV
from quotemill.operators.prices import with_outcomes
from quotemill.queries.panels import load_all_bars, load_universe_bars
from quotemill.statistics.outcomes import summarize_signal_outcomes


def candles_doji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the six doji patterns, where the open and close are nearly equal."""
    return _compute_pattern_flags(
        load_all_bars(spark, data_dir), candles.doji_patterns()
    )


def candles_body_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag marubozu, belt hold, closing marubozu, long and short line, spinning top and high wave."""
    return _compute_pattern_flags(
        load_all_bars(spark, data_dir), candles.body_shape_patterns()
    )


def candles_hammers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hammer, hanging man, inverted hammer and shooting star."""
    return _compute_pattern_flags(
        load_all_bars(spark, data_dir), candles.hammer_patterns()
    )


def candles_nested_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag engulfing, harami, harami cross, homing pigeon, three inside and three outside."""
    return _compute_pattern_flags(
        load_all_bars(spark, data_dir), candles.engulfing_and_harami_patterns()
    )


def candles_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag doji star, morning and evening stars and abandoned baby, with no penetration required."""
    return _compute_pattern_flags(
        load_all_bars(spark, data_dir), candles.star_patterns()
    )


def candles_necklines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dark cloud cover, on-neck, in-neck, thrusting and piercing."""
    return _compute_pattern_flags(
        load_all_bars(spark, data_dir), candles.neckline_patterns()
    )


def candles_matching_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag counterattack, matching low, separating lines and stick sandwich."""
    return _compute_pattern_flags(
        load_all_bars(spark, data_dir), candles.matching_price_patterns()
    )


def candles_gap_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag kicking, kicking by length and tristar."""
    return _compute_pattern_flags(
        load_all_bars(spark, data_dir), candles.gap_reversal_patterns()
    )


def candles_gap_continuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag side-by-side white lines, tasuki gap and gap three methods."""
    return _compute_pattern_flags(
        load_all_bars(spark, data_dir), candles.gap_continuation_patterns()
    )


def candles_crows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag two crows, upside gap two crows, three black crows and identical three crows."""
    return _compute_pattern_flags(
        load_all_bars(spark, data_dir), candles.crow_patterns()
    )


def candles_white_advances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag three white soldiers, stalled pattern and advance block."""
    return _compute_pattern_flags(
        load_all_bars(spark, data_dir), candles.white_advance_patterns()
    )


def candles_bottoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag three stars in the south, concealing baby swallow, ladder bottom and unique three river."""
    return _compute_pattern_flags(
        load_all_bars(spark, data_dir), candles.bottom_reversal_patterns()
    )


def candles_strike_breakaway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag three-line strike and breakaway."""
    return _compute_pattern_flags(
        load_all_bars(spark, data_dir), candles.strike_and_breakaway_patterns()
    )


def candles_five_bar_continuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rising or falling three methods, and mat hold with no penetration allowed."""
    return _compute_pattern_flags(
        load_all_bars(spark, data_dir), candles.five_bar_continuation_patterns()
    )


def candles_hikkake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag standard and modified hikkake (false breakouts from an inside bar) and their confirmations."""
    return _compute_pattern_flags(
        load_all_bars(spark, data_dir), candles.hikkake_patterns()
    )


def candle_signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and 30-bar future growth of each pattern and signal."""
    patterns = candles.candle_patterns()
    flagged_bars = with_indicators(
        with_outcomes(load_universe_bars(spark, data_dir)), [patterns]
    )
    return summarize_signal_outcomes(flagged_bars, list(patterns.outputs))


def _compute_pattern_flags(bars: DataFrame, patterns: candles.Patterns) -> DataFrame:
    return with_indicators(bars, [candles.candle_patterns(patterns)]).drop(*OHLCV)
