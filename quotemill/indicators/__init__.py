"""Technical indicators and candlestick patterns computed across a panel of tickers."""

from quotemill.indicators import candles, cycles, smoothed, windowed
from quotemill.indicators.panel import Indicator, with_indicators

__all__ = [
    "Indicator",
    "candles",
    "cycles",
    "smoothed",
    "standard_indicators",
    "windowed",
    "with_indicators",
]


def standard_indicators(resume_if: str | None = None) -> list[Indicator]:
    """Return the feature table's indicators with default periods (55 columns, excluding candlestick patterns)."""
    return [
        smoothed.directional_movement(),
        windowed.price_oscillators(),
        windowed.aroon(),
        windowed.commodity_channel(),
        smoothed.relative_strength(),
        smoothed.stochastic_relative_strength(),
        smoothed.macd(),
        smoothed.fixed_rate_macd(),
        windowed.money_flow(),
        windowed.rate_of_change(),
        windowed.stochastic(),
        windowed.williams_percent_r(),
        smoothed.trix(),
        windowed.ultimate_oscillator(),
        smoothed.accumulation_distribution(resume_if=resume_if),
        windowed.on_balance_volume(resume_if),
        smoothed.average_true_range(),
        cycles.cycle_period(),
        cycles.cycle_phase(),
        cycles.trend_mode(),
        windowed.bar_prices(),
    ]
