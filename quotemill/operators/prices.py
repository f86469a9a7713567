"""Per-ticker price features: growth, moving averages, volatility and the target label."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions.dates import calendar_parts
from quotemill.functions.formulas import Formulas, with_formulas
from quotemill.functions.windows import TICKER_WINDOW, lag, lead, rolling, rolling_mean
from quotemill.operators.bars import (
    DEFAULT_START_DATE,
    get_latest_bars,
    filter_to_universe,
    filter_since,
)

GROWTH_PERIODS = (1, 3, 7, 30, 90, 365)
HORIZON = 30
BARS_PER_YEAR = 252
# Relative tolerance for floating-point error, so that two averages of a constant price compare as equal.
SUMMATION_TOLERANCE = 1e-14

FUTURE_GROWTH = f"growth_future_{HORIZON}d"
LABEL = f"is_positive_growth_{HORIZON}d_future"
TREND = "growing_moving_average"


def growth(
    periods: Sequence[int] = GROWTH_PERIODS, series: str = TICKER_WINDOW
) -> Formulas:
    """Return formulas for ``growth_{n}d``, the close divided by the close n bars earlier."""
    return {
        f"growth_{period}d": f"try_divide(close, {lag('close', period, series)})"
        for period in periods
    }


def future_growth(horizon: int = HORIZON) -> Formulas:
    """Return the formula for ``growth_future_{n}d``, the close n bars later divided by the current close."""
    return {f"growth_future_{horizon}d": f"try_divide({lead('close', horizon)}, close)"}


def growth_label(
    horizon: int = HORIZON, threshold: float = 1.0, keep_unknown: bool = False
) -> Formulas:
    """Return the binary label formula: 1 if :func:`future_growth` exceeds ``threshold``, otherwise 0.

    A ticker's most recent bars have no outcome yet. They are labelled 0, or null if ``keep_unknown`` is set.
    """
    label_expr = f"int(growth_future_{horizon}d > {threshold})"
    return {
        f"is_positive_growth_{horizon}d_future": (
            label_expr if keep_unknown else f"coalesce({label_expr}, 0)"
        )
    }


def moving_averages(periods: Sequence[int] = (10, 20)) -> Formulas:
    """Return formulas for ``sma{n}``, the simple moving average of the last n closes."""
    return {f"sma{period}": rolling_mean("close", period) for period in periods}


def moving_average_trend(fast: int = 10, slow: int = 20) -> Formulas:
    """Return a flag comparing two :func:`moving_averages`: 1 if fast is above slow, else 0 (including warm-up)."""
    return {
        TREND: f"if(sma{fast} - sma{slow} > {SUMMATION_TOLERANCE}D * abs(sma{slow}), 1, 0)"
    }


def relative_range() -> Formulas:
    """Return the formula for the high-low range as a fraction of the close."""
    return {"high_minus_low_relative": "try_divide(high - low, close)"}


def volatility(
    period: int = 30, value: str = "close", bars_per_year: int = BARS_PER_YEAR
) -> Formulas:
    """Return the formula for annualised rolling sample standard deviation. Defaults to price levels, not returns."""
    return {
        "volatility": f"{rolling('stddev_samp', value, period)} * sqrt({bars_per_year})"
    }


def with_outcomes(bars: DataFrame) -> DataFrame:
    """Add future growth and its label."""
    return with_formulas(with_formulas(bars, future_growth()), growth_label())


def price_features(bars: DataFrame, start: dt.date = DEFAULT_START_DATE) -> DataFrame:
    """Return the bars on or after ``start`` with date parts, price features and the label added.

    ``bars`` must have one row per ticker and date; its other columns pass through. The date filter is applied
    last, so earlier bars are still available to the lookback windows.
    """
    trend = moving_average_trend()
    label = growth_label()
    formulas = {
        **calendar_parts(),
        **growth(),
        **future_growth(),
        **moving_averages(),
        **trend,
        **relative_range(),
        **volatility(),
        **label,
    }
    flags = {**trend, **label}
    features = with_formulas(
        bars, {name: formulas[name] for name in formulas if name not in flags}
    )
    return filter_since(with_formulas(features, flags), start).select(
        *bars.columns, *formulas
    )


def build_stock_table(
    raw_bars: DataFrame, universe: DataFrame, start: dt.date = DEFAULT_START_DATE
) -> DataFrame:
    """Deduplicate the raw bars and compute :func:`price_features` for every ticker in the universe."""
    return price_features(
        filter_to_universe(get_latest_bars(raw_bars), universe).drop("bar_id"), start
    )
