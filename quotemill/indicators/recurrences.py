"""Recurrence steps for series that depend on their own previous values.

An exponential moving average depends on a ticker's full history, so no window frame can compute it exactly.
Spark computes the inputs and final outputs; only the recurrence itself is a step. Steps operate on matrices
with a row per bar and a column per ticker, where NaN marks a missing value.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Exponential:
    """Exponential moving average (EMA) with smoothing factor ``rate``, seeded with the mean of ``seed_bars`` values."""

    seed_bars: int
    rate: float

    @classmethod
    def over(cls, bars: int, seed_bars: int | None = None) -> "Exponential":
        """Create a standard EMA over ``bars``, with smoothing factor 2 / (bars + 1)."""
        return cls(seed_bars or bars, 2 / (bars + 1))

    def seed(self, total: np.ndarray) -> np.ndarray:
        return total / self.seed_bars

    def advance(self, previous: np.ndarray, value: np.ndarray) -> np.ndarray:
        return previous + self.rate * (value - previous)


@dataclass(frozen=True)
class WilderMean:
    """Wilder's moving average: seeded with the mean of ``seed_bars`` values, with smoothing factor 1 / ``seed_bars``."""

    seed_bars: int

    def seed(self, total: np.ndarray) -> np.ndarray:
        return total / self.seed_bars

    def advance(self, previous: np.ndarray, value: np.ndarray) -> np.ndarray:
        return ((self.seed_bars - 1) * previous + value) / self.seed_bars


@dataclass(frozen=True)
class WilderSum:
    """Wilder's smoothed sum: seeded with the sum of ``bars - 1`` values, decaying by 1 / ``bars`` before each addition."""

    bars: int

    @property
    def seed_bars(self) -> int:
        return self.bars - 1

    def seed(self, total: np.ndarray) -> np.ndarray:
        return total

    def advance(self, previous: np.ndarray, value: np.ndarray) -> np.ndarray:
        return previous * (self.bars - 1) / self.bars + value


Average = Exponential | WilderMean | WilderSum


@dataclass(frozen=True)
class Smoothing:
    """A step that computes a running average of ``source``, ignoring its first ``skip`` values."""

    output: str
    source: str
    average: Average
    skip: int = 0

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.source,)

    @property
    def outputs(self) -> tuple[str, ...]:
        return (self.output,)

    def evaluate(
        self, series: Mapping[str, np.ndarray], resumed: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        """Compute the running average, seeded from the first non-missing values.

        The result is NaN until it is seeded, and any later NaN propagates to all remaining bars.
        A ``resumed`` ticker is instead seeded from the first bar of its output column.
        """
        values = series[self.source]
        ticker_idx = np.arange(values.shape[1])
        seed_rows = (
            np.argmax(~np.isnan(values), axis=0)
            + self.skip
            + np.arange(self.average.seed_bars)[:, None]
        )
        seed = self.average.seed(
            sum(values[np.minimum(seed_rows, len(values) - 1), ticker_idx])
        )
        start_bars = seed_rows[-1]
        if resumed is not None:
            seed = np.where(resumed, series[self.output][0], seed)
            start_bars = np.where(resumed, 0, start_bars)

        distinct_start_bars = set(start_bars.tolist())
        result = np.full_like(values, np.nan)
        for bar, value in enumerate(values):
            result[bar] = self.average.advance(result[max(bar - 1, 0)], value)
            if bar in distinct_start_bars:
                np.copyto(result[bar], seed, where=start_bars == bar)
        return (result,)


@dataclass(frozen=True)
class Derivation:
    """A stateless step that calls ``function`` with the ``inputs`` series followed by ``arguments``."""

    outputs: tuple[str, ...]
    function: Callable[..., np.ndarray | tuple[np.ndarray, ...]]
    inputs: tuple[str, ...]
    arguments: tuple[float, ...] = ()

    def evaluate(
        self, series: Mapping[str, np.ndarray], resumed: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        """Return the function's results as a tuple. ``resumed`` is ignored because the step is stateless."""
        result = self.function(*(series[name] for name in self.inputs), *self.arguments)
        return result if isinstance(result, tuple) else (result,)


@dataclass(frozen=True)
class Feedback:
    """A stateful step whose ``function`` updates several series in place, computing each bar from earlier bars.

    The function receives the output series, the mask of resumed tickers, the ``inputs`` series and then ``arguments``.
    """

    outputs: tuple[str, ...]
    function: Callable[..., None]
    inputs: tuple[str, ...]
    arguments: tuple[float, ...] = ()

    def evaluate(
        self, series: Mapping[str, np.ndarray], resumed: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        """Run the function on state initialised to 0, or to the existing output values for ``resumed`` tickers."""
        inputs = [series[name] for name in self.inputs]
        if resumed is None:
            resumed, state = np.zeros(inputs[0].shape[1], bool), [
                np.zeros_like(inputs[0]) for _ in self.outputs
            ]
        else:
            state = [np.where(resumed, series[name], 0.0) for name in self.outputs]
        self.function(state, resumed, *inputs, *self.arguments)
        return tuple(state)


Step = Smoothing | Derivation | Feedback


def earlier(values: np.ndarray, bars: int, before_start: float = np.nan) -> np.ndarray:
    """Lag ``values`` by ``bars`` rows, padding the start with ``before_start``."""
    return np.concatenate([np.full((bars, values.shape[1]), before_start), values])[
        : len(values)
    ]
