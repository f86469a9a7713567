"""Indicators built on running averages over a ticker's full history.

Each starts at the first bar with all its inputs. If a later bar is missing an input, the indicator is null from
then on. Definitions follow Wilder, *New Concepts in Technical Trading Systems* (1978), where applicable.
"""

import numpy as np

from quotemill.functions.numeric import only_if, ratio_or_zero
from quotemill.functions.windows import lag, running_total, in_first_non_null_run
from quotemill.indicators.panel import Indicator
from quotemill.indicators.recurrences import (
    Derivation,
    Exponential,
    Smoothing,
    WilderMean,
    WilderSum,
    earlier,
)
from quotemill.indicators.windowed import PREVIOUS_CLOSE, TRUE_RANGE

# During a trading halt the RSI varies only by rounding noise, so ranges below this threshold are treated as zero.
FLAT_RSI_RANGE = 1e-9

_PREVIOUS_BAR = {
    **PREVIOUS_CLOSE,
    "_high_1": lag("high"),
    "_low_1": lag("low"),
    "_ranged": in_first_non_null_run("high + low"),
}
_HAS_CONSECUTIVE_RANGES = "_ranged AND _high_1 + _low_1 IS NOT NULL"
_TRUE_RANGE = {"_true_range": only_if(_HAS_CONSECUTIVE_RANGES, TRUE_RANGE)}
_GAIN_AND_LOSS = {
    "_gain": "if(close < _close_1, 0D, close - _close_1)",
    "_loss": "if(close > _close_1, 0D, _close_1 - close)",
}


def relative_strength(bars: int = 14) -> Indicator:
    """Return the relative strength index (``rsi``) and the Chande momentum oscillator (``cmo``), Wilder-smoothed."""
    gain, loss = steps = _mean_gain_and_loss(bars)
    total_movement = f"{gain.output} + {loss.output}"
    return Indicator(
        helpers=[PREVIOUS_CLOSE, _GAIN_AND_LOSS],
        steps=steps,
        outputs={
            "rsi": ratio_or_zero(f"100 * {gain.output}", total_movement),
            "cmo": ratio_or_zero(
                f"100 * ({gain.output} - {loss.output})", total_movement
            ),
        },
    )


def stochastic_relative_strength(
    bars: int = 14, span: int = 5, signal: int = 3
) -> Indicator:
    """Return the stochastic RSI: %K of the RSI over the last ``span`` bars, and its moving average %D."""
    gain, loss = _mean_gain_and_loss(bars)
    stochastic_step = Derivation(
        ("_rsi_k", "_rsi_d"),
        _compute_stochastic_rsi,
        (gain.output, loss.output),
        (span, signal),
    )
    return Indicator(
        helpers=[PREVIOUS_CLOSE, _GAIN_AND_LOSS],
        steps=[gain, loss, stochastic_step],
        outputs={
            "fastk_rsi": only_if("_rsi_d IS NOT NULL", "_rsi_k"),
            "fastd_rsi": "_rsi_d",
        },
    )


def macd(fast: int = 12, slow: int = 26, signal: int = 9) -> Indicator:
    """Return the MACD line (fast EMA minus slow EMA), its signal line and the histogram."""
    return _build_macd(
        Exponential.over(fast), Exponential.over(slow), signal, suffix=""
    )


def fixed_rate_macd(signal: int = 9) -> Indicator:
    """Return :func:`macd` over 12 and 26 bars with the traditional rounded smoothing factors 0.15 and 0.075."""
    return _build_macd(
        Exponential(12, 0.15), Exponential(26, 0.075), signal, suffix="_fix"
    )


def trix(bars: int = 30) -> Indicator:
    """Return TRIX, the one-bar percentage change in the triple-smoothed EMA of the close."""
    ema = Exponential.over(bars)
    return Indicator(
        steps=[
            Smoothing("_smoothed_once", "close", ema),
            Smoothing("_smoothed_twice", "_smoothed_once", ema),
            Smoothing("_smoothed_thrice", "_smoothed_twice", ema),
            Derivation(("_smoothed_thrice_1",), earlier, ("_smoothed_thrice",), (1,)),
        ],
        outputs={
            "trix": "if(_smoothed_thrice_1 = 0, 0D, 100 * (_smoothed_thrice / _smoothed_thrice_1 - 1))"
        },
    )


def average_true_range(bars: int = 14) -> Indicator:
    """Return the average true range, in price units (``atr``) and as a percentage of the close (``natr``)."""
    return Indicator(
        helpers=[_PREVIOUS_BAR, _TRUE_RANGE],
        steps=[Smoothing("_true_range_mean", "_true_range", WilderMean(bars))],
        outputs={
            "atr": "_true_range_mean",
            "natr": only_if(
                "_true_range_mean IS NOT NULL",
                ratio_or_zero("100 * _true_range_mean", "close"),
            ),
        },
    )


def directional_movement(bars: int = 14) -> Indicator:
    """Return directional movement, the directional index (``dx``) and its averages (``adx``, ``adxr``).

    ``dm`` is the smoothed +DM and ``minus_di``, despite its name, is the smoothed -DM.
    Only ``plus_di`` is a percentage of the true range.
    """
    up, down = "(high - _high_1)", "(_low_1 - low)"
    dm_formulas = {
        "_up": only_if(
            _HAS_CONSECUTIVE_RANGES, f"if({up} > greatest({down}, 0D), {up}, 0D)"
        ),
        "_down": only_if(
            _HAS_CONSECUTIVE_RANGES, f"if({down} > greatest({up}, 0D), {down}, 0D)"
        ),
    }
    return Indicator(
        helpers=[_PREVIOUS_BAR, {**_TRUE_RANGE, **dm_formulas}],
        steps=[
            Smoothing("_up_sum", "_up", WilderSum(bars)),
            Smoothing("_down_sum", "_down", WilderSum(bars)),
            Smoothing("_true_range_sum", "_true_range", WilderSum(bars)),
            Derivation(("_dx",), _directional_index, ("_up_sum", "_down_sum")),
            Smoothing("_adx", "_dx", WilderMean(bars)),
            Derivation(("_adx_before",), earlier, ("_adx",), (bars - 1,)),
        ],
        outputs={
            "dm": "_up_sum",
            "minus_di": "_down_sum",
            "plus_di": only_if(
                "_dx IS NOT NULL", ratio_or_zero("100 * _up_sum", "_true_range_sum")
            ),
            "dx": "_dx",
            "adx": "_adx",
            "adxr": "(_adx + _adx_before) / 2",
        },
    )


def accumulation_distribution(
    fast: int = 3, slow: int = 10, resume_if: str | None = None
) -> Indicator:
    """Return the accumulation/distribution line (``ad``) and the Chaikin oscillator (``adosc``).

    A resumed ticker starts from ``_ad_total``.
    """
    money_flow_volume = (
        "if(high > low, volume * ((close - low) - (high - close)) / (high - low), 0D)"
    )
    return Indicator(
        helpers=[
            {
                "_ad": only_if(
                    in_first_non_null_run("high + low + volume"),
                    running_total(money_flow_volume, "_ad_total", resume_if),
                )
            }
        ],
        steps=[
            Smoothing("_ad_fast", "_ad", Exponential.over(fast, seed_bars=1)),
            Smoothing("_ad_slow", "_ad", Exponential.over(slow, seed_bars=1)),
            Derivation(("_ad_before",), earlier, ("_ad",), (max(fast, slow) - 1,)),
        ],
        outputs={
            "ad": "_ad",
            "adosc": only_if("_ad_before IS NOT NULL", "_ad_fast - _ad_slow"),
        },
    )


def _mean_gain_and_loss(bars: int) -> tuple[Smoothing, Smoothing]:
    return (
        Smoothing(f"_gain_mean_{bars}", "_gain", WilderMean(bars)),
        Smoothing(f"_loss_mean_{bars}", "_loss", WilderMean(bars)),
    )


def _build_macd(
    fast: Exponential, slow: Exponential, signal: int, suffix: str
) -> Indicator:
    if fast.seed_bars > slow.seed_bars:
        raise ValueError("The fast average must not span more bars than the slow one.")
    fast_col, slow_col, macd_col, signal_col = (
        f"_macd_{part}{suffix}" for part in ("fast", "slow", "line", "signal")
    )
    return Indicator(
        steps=[
            Smoothing(fast_col, "close", fast, skip=slow.seed_bars - fast.seed_bars),
            Smoothing(slow_col, "close", slow),
            Derivation((macd_col,), np.subtract, (fast_col, slow_col)),
            Smoothing(signal_col, macd_col, Exponential.over(signal)),
        ],
        outputs={
            f"macd{suffix}": only_if(f"{signal_col} IS NOT NULL", macd_col),
            f"macdsignal{suffix}": signal_col,
            f"macdhist{suffix}": f"{macd_col} - {signal_col}",
        },
    )


def _percentage(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.where(denominator == 0, 0.0, 100 * numerator / denominator)


def _directional_index(up: np.ndarray, down: np.ndarray) -> np.ndarray:
    """Compute the directional index (DX), starting one bar after the sums are seeded."""
    return np.where(
        np.isnan(earlier(up, 1)), np.nan, _percentage(np.abs(up - down), up + down)
    )


def _compute_stochastic_rsi(
    gain: np.ndarray, loss: np.ndarray, span: int, signal: int
) -> tuple[np.ndarray, np.ndarray]:
    rsi = _percentage(gain, gain + loss)
    rsi_window = [earlier(rsi, offset) for offset in range(span)]
    rsi_min = np.min(rsi_window, axis=0)
    rsi_range = np.max(rsi_window, axis=0) - rsi_min
    fast_k = np.where(
        rsi_range < FLAT_RSI_RANGE, 0.0, 100 * (rsi - rsi_min) / rsi_range
    )
    return fast_k, sum(earlier(fast_k, offset) for offset in range(signal)) / signal
