"""Indicators that window functions compute exactly. They run entirely in the JVM.

A value is null during warm-up and whenever a required price is missing from its window frame.
"""

from quotemill.functions.formulas import Formulas
from quotemill.functions.numeric import only_if, ratio_or_zero
from quotemill.functions.windows import (
    bar_index,
    lag,
    rolling,
    running_total,
    trailing_aggregate,
    in_first_non_null_run,
)
from quotemill.indicators.panel import Indicator

BAR_INDEX = {"_bar": bar_index()}
PREVIOUS_CLOSE = {"_close_1": lag("close")}
TRUE_RANGE = "greatest(high - low, abs(high - _close_1), abs(low - _close_1))"
_TYPICAL_PRICE = {"_typical": "(high + low + close) / 3"}


def bar_prices() -> Indicator:
    """Return the average, median, typical and weighted close prices, and the balance of power."""
    return Indicator(
        helpers=[_TYPICAL_PRICE],
        outputs={
            "avgprice": "(open + high + low + close) / 4",
            "medprice": "(high + low) / 2",
            "typprice": "_typical",
            "wclprice": "(high + low + 2 * close) / 4",
            "bop": only_if(
                "open + high + low IS NOT NULL",
                "if(high > low, (close - open) / (high - low), 0D)",
            ),
        },
    )


def rate_of_change(bars: int = 10) -> Indicator:
    """Return momentum and the close's rate of change as a percentage, a fraction, a ratio and 100 times that ratio."""
    lagged_close = f"_close_{bars}"
    fraction = ratio_or_zero(f"close - {lagged_close}", lagged_close)
    ratio = ratio_or_zero("close", lagged_close)
    return Indicator(
        helpers=[{lagged_close: lag("close", bars)}],
        outputs={
            "mom": f"close - {lagged_close}",
            "roc": f"100 * {fraction}",
            "rocp": fraction,
            "rocr": ratio,
            "rocr100": f"100 * {ratio}",
        },
    )


def price_oscillators(fast: int = 12, slow: int = 26, signal: int = 9) -> Indicator:
    """Return the absolute and percentage price oscillators and a MACD, all based on simple moving averages."""
    slow_sma = f"_slow_sum / {slow}"
    signal_line = f"_gap_sum / {signal}"
    warmup_bars = max(fast, slow) - 1
    has_signal = f"_bar >= {warmup_bars + signal - 1}"
    return Indicator(
        helpers=[
            {
                **BAR_INDEX,
                "_fast_sum": trailing_aggregate("sum(close)", fast),
                "_slow_sum": trailing_aggregate("sum(close)", slow),
            },
            {
                "_gap": only_if(
                    f"_bar >= {warmup_bars}", f"_fast_sum / {fast} - {slow_sma}"
                )
            },
            {"_gap_sum": trailing_aggregate("sum(_gap)", signal)},
        ],
        outputs={
            "apo": "_gap",
            "ppo": only_if("_gap IS NOT NULL", ratio_or_zero("100 * _gap", slow_sma)),
            "macd_ext": only_if(has_signal, "_gap"),
            "macdsignal_ext": only_if(has_signal, signal_line),
            "macdhist_ext": only_if(has_signal, f"_gap - {signal_line}"),
        },
    )


def aroon(bars: int = 14) -> Indicator:
    """Return Aroon down (``aroon_1``), Aroon up (``aroon_2``) and the Aroon oscillator.

    Down and up measure how recent the lowest low and highest high are: 100 on the current bar, 0 at ``bars`` ago.
    Ties resolve to the most recent bar.
    """

    def build_aroon_expr(prices_col: str, extreme_fn: str) -> str:
        bars_since_extreme = (
            f"(array_position(reverse({prices_col}), {extreme_fn}({prices_col})) - 1)"
        )
        return only_if(
            f"size({prices_col}) = {bars + 1}",
            f"100D * ({bars} - {bars_since_extreme}) / {bars}",
        )

    return Indicator(
        helpers=[
            {
                "_lows": trailing_aggregate("collect_list(low)", bars + 1),
                "_highs": trailing_aggregate("collect_list(high)", bars + 1),
            },
            {
                "_aroon_down": build_aroon_expr("_lows", "array_min"),
                "_aroon_up": build_aroon_expr("_highs", "array_max"),
            },
        ],
        outputs={
            "aroon_1": "_aroon_down",
            "aroon_2": "_aroon_up",
            "aroonosc": "_aroon_up - _aroon_down",
        },
    )


def commodity_channel(bars: int = 14) -> Indicator:
    """Return the commodity channel index: typical price minus its mean, over 1.5% of its mean absolute deviation."""
    mean = f"_typical_sum / {bars}"
    deviation = f"aggregate(_typicals, 0D, (total, price) -> total + abs(price - {mean})) / {bars}"
    cci = f"try_divide(_typical - {mean}, 0.015D * ({deviation}))"
    is_flat = "array_min(_typicals) = array_max(_typicals)"
    return Indicator(
        helpers=[
            _TYPICAL_PRICE,
            {
                "_typicals": trailing_aggregate("collect_list(_typical)", bars),
                "_typical_sum": trailing_aggregate("sum(_typical)", bars),
            },
        ],
        outputs={
            "cci": only_if(f"size(_typicals) = {bars}", f"if({is_flat}, 0D, {cci})")
        },
    )


def money_flow(bars: int = 14) -> Indicator:
    """Return the money flow index: positive flow as a percentage of total flow, or 0 if the total is below 1."""
    mfi = "if(_inflows + _outflows < 1, 0D, 100 * _inflows / (_inflows + _outflows))"
    return Indicator(
        helpers=[
            _TYPICAL_PRICE,
            {"_typical_1": lag("_typical")},
            {
                "_inflow": "_typical * volume * int(_typical > _typical_1)",
                "_outflow": "_typical * volume * int(_typical < _typical_1)",
            },
            {
                "_inflows": trailing_aggregate("sum(_inflow)", bars),
                "_outflows": trailing_aggregate("sum(_outflow)", bars),
                "_known_flows": trailing_aggregate("count(_inflow)", bars),
            },
        ],
        outputs={"mfi": only_if(f"_known_flows = {bars}", mfi)},
    )


def stochastic(bars: int = 5, smoothing: int = 3, signal: int = 3) -> Indicator:
    """Return the fast and slow stochastic oscillators (%K and %D), from 0 to 100.

    Each %K/%D pair starts on the first bar where both values are available.
    """
    highest = f"_highest_{bars}"
    lowest = f"_lowest_{bars}"
    fast_start = bars + smoothing - 2

    def build_smoothed_k(offset: int) -> str:
        return _mean([f"_k_{offset + i}" for i in range(smoothing)])

    return Indicator(
        helpers=[
            {**BAR_INDEX, **_price_range(bars)},
            {
                "_k_0": ratio_or_zero(
                    f"100 * (close - {lowest})", f"{highest} - {lowest}"
                )
            },
            {
                f"_k_{offset}": lag("_k_0", offset)
                for offset in range(1, smoothing + signal - 1)
            },
        ],
        outputs={
            "fastk": only_if(f"_bar >= {fast_start}", "_k_0"),
            "fastd": build_smoothed_k(0),
            "slowk": only_if(f"_bar >= {fast_start + signal - 1}", build_smoothed_k(0)),
            "slowd": _mean([build_smoothed_k(offset) for offset in range(signal)]),
        },
    )


def williams_percent_r(bars: int = 14) -> Indicator:
    """Return Williams %R: 0 at the top of the recent range and -100 at the bottom."""
    highest = f"_highest_{bars}"
    lowest = f"_lowest_{bars}"
    return Indicator(
        helpers=[_price_range(bars)],
        outputs={
            "willr": ratio_or_zero(
                f"100 * (close - {highest})", f"{highest} - {lowest}"
            )
        },
    )


def ultimate_oscillator(short: int = 7, medium: int = 14, long: int = 28) -> Indicator:
    """Return the ultimate oscillator: buying pressure divided by true range over three windows, weighted 4:2:1."""
    max_bars = max(short, medium, long)
    aggregates = {"_known_movements": trailing_aggregate("count(_movement)", max_bars)}
    weighted_ratios = []
    for weight, bars in ((4, short), (2, medium), (1, long)):
        aggregates[f"_pressure_{bars}"] = trailing_aggregate("sum(_pressure)", bars)
        aggregates[f"_movement_{bars}"] = trailing_aggregate("sum(_movement)", bars)
        weighted_ratios.append(
            f"{weight} * {ratio_or_zero(f'_pressure_{bars}', f'_movement_{bars}')}"
        )
    return Indicator(
        helpers=[
            PREVIOUS_CLOSE,
            {
                "_pressure": "close - least(low, _close_1)",
                "_movement": only_if("high + low + _close_1 IS NOT NULL", TRUE_RANGE),
            },
            aggregates,
        ],
        outputs={
            "ultosc": only_if(
                f"_known_movements = {max_bars}",
                f"100 * ({' + '.join(weighted_ratios)}) / 7",
            )
        },
    )


def on_balance_volume(resume_if: str | None = None) -> Indicator:
    """Return on-balance volume: the first volume, plus volume on rising closes and minus volume on falling closes.

    Once started, a missing volume makes it null from that bar on. A resumed ticker starts from ``_obv_total``.
    """
    signed_volume = "if(_volume_1 IS NULL, volume, signum(close - _close_1) * volume)"
    return Indicator(
        helpers=[{**PREVIOUS_CLOSE, "_volume_1": lag("volume")}],
        outputs={
            "obv": only_if(
                in_first_non_null_run("volume"),
                running_total(signed_volume, "_obv_total", resume_if),
            )
        },
    )


def _mean(terms_newest_first: list[str]) -> str:
    return f"(({' + '.join(reversed(terms_newest_first))}) / {len(terms_newest_first)})"


def _price_range(bars: int) -> Formulas:
    return {
        f"_highest_{bars}": rolling("max", "high", bars),
        f"_lowest_{bars}": rolling("min", "low", bars),
    }
