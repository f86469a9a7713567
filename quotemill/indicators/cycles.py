"""Dominant cycle indicators for the close price, based on Ehlers, *Rocket Science for Traders* (2001).

The period estimated on one bar tunes the filters for the next, so the estimate is a recurrence. Every series
is 0 before its start bar, except for resumed tickers, which supply saved state for their first 63 bars.
Angles are in degrees.
"""

from collections.abc import Callable

import numpy as np

from quotemill.functions.numeric import only_if
from quotemill.functions.windows import lag
from quotemill.indicators.panel import Indicator
from quotemill.indicators.recurrences import Derivation, Feedback, earlier
from quotemill.indicators.windowed import BAR_INDEX

# The bar on which each estimate starts, and the first bar reported after warm-up.
PERIOD_START, PERIOD_REPORTED = 12, 32
PHASE_START, PHASE_REPORTED = 37, 63
# Bounds on the cycle period and on the factor by which it may change per bar.
MIN_PERIOD, MAX_PERIOD = 6, 50
MIN_CHANGE, MAX_CHANGE = 0.67, 1.5
# Outer and inner coefficients of the truncated Hilbert transform.
OUTER_TAP, INNER_TAP = 0.0962, 0.5769
# Fourier sums within this tolerance, relative to the price, are treated as rounding noise.
NOISE_TOLERANCE = 1e-10
# Relative distance from the trend line at which the price counts as trending, regardless of the cycle.
TREND_DISTANCE = 0.015

_WEIGHTED_CLOSE = {
    **BAR_INDEX,
    "_weighted": f"(4 * close + 3 * {lag('close')} + 2 * {lag('close', 2)} + {lag('close', 3)}) / 10",
}


def cycle_period() -> Indicator:
    """Return the dominant cycle period in bars, with its in-phase and quadrature components."""
    is_warmed_up = f"_bar >= {PERIOD_REPORTED}"
    return Indicator(
        helpers=[_WEIGHTED_CLOSE],
        steps=[_period_step("", PERIOD_START)],
        outputs={
            "ht_dcperiod": only_if(is_warmed_up, "_period"),
            "ht_phasor_inphase": only_if(is_warmed_up, "_in_phase"),
            "ht_phasor_quadrature": only_if(is_warmed_up, "_quadrature"),
        },
    )


def cycle_phase() -> Indicator:
    """Return the dominant cycle phase, its sine, and the lead sine (45 degrees ahead)."""
    is_warmed_up = f"_bar >= {PHASE_REPORTED}"
    return Indicator(
        helpers=[_WEIGHTED_CLOSE],
        steps=_phase_steps(),
        outputs={
            "ht_dcphase": only_if(is_warmed_up, "_phase"),
            "ht_sine_sine": only_if(is_warmed_up, "sin(radians(_phase))"),
            "ht_sine_leadsine": only_if(is_warmed_up, "sin(radians(_phase + 45))"),
        },
    )


def trend_mode() -> Indicator:
    """Return the trend mode: 1 while the close is trending, 0 while it is cycling or during warm-up.

    The close counts as cycling for half a period after the sine lines cross, and while the phase advances at
    about the rate expected for the period, unless the price has diverged from the trend line.
    """
    context_step = Derivation(
        ("_trend_line", "_since_crossing", "_phase_step"),
        _trend_context,
        ("close", "_phase", "_phase_period"),
    )
    expected_rate = "(360 / _phase_period)"
    mode_expr = f"""CASE
        WHEN _bar < {PHASE_REPORTED} THEN 0
        WHEN _trend_line != 0 AND abs(_weighted - _trend_line) >= {TREND_DISTANCE}D * abs(_trend_line) THEN 1
        WHEN _since_crossing < _phase_period / 2 THEN 0
        WHEN _phase_step > {MIN_CHANGE}D * {expected_rate} AND _phase_step < {MAX_CHANGE}D * {expected_rate} THEN 0
        ELSE 1 END"""
    return Indicator(
        helpers=[_WEIGHTED_CLOSE],
        steps=[*_phase_steps(), context_step],
        outputs={"ht_trendmod": mode_expr},
    )


def _period_step(prefix: str, start: int) -> Feedback:
    series_names = (
        "period",
        "in_phase",
        "quadrature",
        "detrended",
        "i",
        "q",
        "real",
        "imaginary",
        "raw_period",
    )
    return Feedback(
        tuple(f"{prefix}_{name}" for name in series_names),
        _estimate_period,
        ("_weighted",),
        (start,),
    )


def _phase_steps() -> list[Feedback]:
    return [
        _period_step("_phase", PHASE_START),
        Feedback(("_phase",), _estimate_phase, ("_weighted", "_phase_period")),
    ]


def _hilbert_transform(series: np.ndarray, bar: int) -> np.ndarray:
    """Return the Hilbert transform of ``series`` at ``bar``, without the period-dependent gain."""
    current = series[bar]
    lag_2 = series[bar - 2]
    lag_4 = series[bar - 4]
    lag_6 = series[bar - 6]
    return (
        OUTER_TAP * current + INNER_TAP * lag_2 - INNER_TAP * lag_4 - OUTER_TAP * lag_6
    )


def _estimate_period(
    series: list[np.ndarray], resumed: np.ndarray, prices: np.ndarray, start: int
) -> None:
    """Estimate the period in place from the phase change between consecutive bars (homodyne discriminator)."""
    smoothed, in_phase, quadrature, detrended, i, q, real, imaginary, period = series
    prices = np.where(resumed, prices, _zero_before(prices, start))
    for bar in range(start, len(prices)):
        prev = bar - 1
        gain = 0.075 * period[prev] + 0.54
        detrended[bar] = _hilbert_transform(prices, bar) * gain
        quadrature[bar] = _hilbert_transform(detrended, bar) * gain
        in_phase[bar] = detrended[bar - 3]

        i[bar] = (
            0.2 * (in_phase[bar] - _hilbert_transform(quadrature, bar) * gain)
            + 0.8 * i[prev]
        )
        q[bar] = (
            0.2 * (quadrature[bar] + _hilbert_transform(in_phase, bar) * gain)
            + 0.8 * q[prev]
        )
        real[bar] = 0.2 * (i[bar] * i[prev] + q[bar] * q[prev]) + 0.8 * real[prev]
        imaginary[bar] = (
            0.2 * (i[bar] * q[prev] - q[bar] * i[prev]) + 0.8 * imaginary[prev]
        )

        phase_delta = np.degrees(np.arctan(imaginary[bar] / real[bar]))
        estimate = np.where(
            np.logical_and(real[bar], imaginary[bar]), 360 / phase_delta, period[prev]
        )
        estimate = np.minimum(
            np.maximum(estimate, MIN_CHANGE * period[prev]), MAX_CHANGE * period[prev]
        )
        period[bar] = (
            0.2 * np.minimum(np.maximum(estimate, MIN_PERIOD), MAX_PERIOD)
            + 0.8 * period[prev]
        )
        smoothed[bar] = 0.33 * period[bar] + 0.67 * smoothed[prev]


def _estimate_phase(
    series: list[np.ndarray],
    resumed: np.ndarray,
    prices: np.ndarray,
    period: np.ndarray,
) -> None:
    """Estimate the phase in place from the Fourier component that spans the last full cycle."""
    (phase,) = series
    prices = np.where(resumed, prices, _zero_before(prices, PHASE_START))

    def fourier_sum(basis_fn: np.ufunc) -> np.ndarray:
        total = _cycle_sum(
            prices,
            period,
            lambda offset, length: basis_fn(np.radians(360 * offset / length)),
        )
        return np.where(np.abs(total) <= NOISE_TOLERANCE * np.abs(prices), 0.0, total)

    sine = fourier_sum(np.sin)
    cosine = fourier_sum(np.cos)
    correction = 90 + 360 / period + np.where(cosine < 0, 180, 0)
    update_mask = np.arange(len(prices))[:, None] >= np.where(
        resumed, PHASE_REPORTED, PHASE_START
    )
    np.copyto(
        phase,
        _wrap_phase(np.degrees(np.arctan(sine / cosine)) + correction),
        where=update_mask,
    )
    undefined_mask = update_mask & (cosine == 0)
    for bar in np.flatnonzero(undefined_mask.any(axis=1)):
        fallback_phase = _wrap_phase(
            phase[bar - 1] + 90 * np.sign(sine[bar]) + correction[bar]
        )
        np.copyto(phase[bar], fallback_phase, where=undefined_mask[bar])


def _trend_context(
    close: np.ndarray, phase: np.ndarray, period: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the trend line, the number of bars since the sine lines crossed, and the one-bar phase change."""
    mean = _cycle_sum(close, period, lambda offset, length: 1.0) / np.maximum(
        _round_period(period), 1
    )
    trend_line = (
        4 * mean
        + 3 * earlier(mean, 1, 0.0)
        + 2 * earlier(mean, 2, 0.0)
        + earlier(mean, 3, 0.0)
    ) / 10

    diff_sign = np.sign(np.sin(np.radians(phase)) - np.sin(np.radians(phase + 45)))
    is_crossover = (diff_sign != 0) & (diff_sign != earlier(diff_sign, 1, 0.0))
    bar = np.arange(len(close))[:, None]
    bars_since_crossover = (
        bar - np.maximum.accumulate(np.where(is_crossover, bar, 0)) + 1.0
    )
    return trend_line, bars_since_crossover, phase - earlier(phase, 1, 0.0)


def _cycle_sum(
    values: np.ndarray, period: np.ndarray, weight_fn: Callable
) -> np.ndarray:
    """Sum ``values`` over each bar's last full cycle, weighted by ``weight_fn(lag offset, cycle length)``."""
    cycle_lengths = _round_period(period)
    candidate_lengths = np.arange(MAX_PERIOD + 1)
    total = np.zeros_like(values)
    for offset in range(min(cycle_lengths.max(), len(values))):
        weights = np.where(
            offset < candidate_lengths, weight_fn(offset, candidate_lengths), 0.0
        )
        total[offset:] += (
            weights[cycle_lengths[offset:]] * values[: len(values) - offset]
        )
    return total


def _zero_before(values: np.ndarray, start: int) -> np.ndarray:
    return np.concatenate([np.zeros_like(values[:start]), values[start:]])


def _round_period(period: np.ndarray) -> np.ndarray:
    return np.floor(np.nan_to_num(period) + 0.5).astype(int)


def _wrap_phase(angle: np.ndarray) -> np.ndarray:
    return angle - 360 * (angle > 315)
