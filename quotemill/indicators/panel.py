"""Evaluate any number of indicators with a single shuffle by ticker."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import zip_longest

from pyspark.sql import DataFrame

from quotemill.functions.formulas import Formulas, quoted, with_formulas
from quotemill.functions.windows import has_window
from quotemill.indicators.lockstep import with_recurrences
from quotemill.indicators.recurrences import Derivation, Step


@dataclass(frozen=True)
class Indicator:
    """A declarative definition of a group of related columns.

    ``helpers`` are layers of formulas, each of which may reference earlier layers. ``steps`` are recurrences
    that no window frame can express; most indicators have none. ``outputs`` are formulas over both. If an
    indicator has steps, its outputs must not use window functions, which would cause a second shuffle.
    """

    outputs: Formulas
    helpers: Sequence[Formulas] = ()
    steps: Sequence[Step] = ()

    def only(self, *names: str) -> "Indicator":
        """Return a copy with only the named outputs. Spark prunes the unused helpers."""
        return replace(self, outputs={name: self.outputs[name] for name in names})


def output_columns(indicators: Iterable[Indicator]) -> list[str]:
    """Return the names of the columns that the indicators add."""
    return [name for indicator in indicators for name in indicator.outputs]


def state_columns(indicators: Iterable[Indicator]) -> list[str]:
    """Return the state columns (running averages and filter values) needed to resume the indicators."""
    return [
        name
        for step in _deduplicate_steps(indicators)
        if not isinstance(step, Derivation)
        for name in step.outputs
    ]


def with_indicators(
    bars_df: DataFrame, indicators: Sequence[Indicator], resume_if: str | None = None
) -> DataFrame:
    """Add the indicator columns to ``bars_df``, which must have one row per ticker and date and no null close.

    Layers of equal depth share one window operator, shared helpers and steps are computed once, and all
    recurrences run in one final Arrow UDF that reuses the window partitioning.

    ``resume_if`` names a boolean column. If it is true on a ticker's first row, the ticker resumes from that
    row's :func:`state_columns` instead of warming up. ``bars_df`` must contain those columns, and they are
    updated in the result. The cycle indicators need state on the first 63 rows.
    """
    output_cols = output_columns(indicators)
    duplicate_cols = [
        name
        for name, count in Counter([*bars_df.columns, *output_cols]).items()
        if count > 1
    ]
    if duplicate_cols:
        raise ValueError(f"These columns would appear twice: {duplicate_cols}")

    df = bars_df
    stacks = [
        (
            indicator.helpers
            if indicator.steps
            else [*indicator.helpers, indicator.outputs]
        )
        for indicator in indicators
    ]
    for layer in _merge_layers(stacks):
        df = with_formulas(df, layer)

    final_formulas = {
        name: formula
        for indicator in indicators
        if indicator.steps
        for name, formula in indicator.outputs.items()
    }
    steps = _deduplicate_steps(indicators)
    if steps:
        referenced_names = re.findall(r"\w+", " ".join(final_formulas.values()))
        required_cols = {*bars_df.columns, *output_cols, *referenced_names}
        unused_cols = (
            set(df.columns)
            - required_cols
            - {name for step in steps for name in step.inputs}
        )
        df = with_recurrences(
            df.drop(*unused_cols), steps, resume_if, wanted=required_cols
        )
    return df.selectExpr(
        *(
            (
                f"{final_formulas[name]} AS {name}"
                if name in final_formulas
                else quoted(name)
            )
            for name in (*bars_df.columns, *output_cols)
        )
    )


def _merge_layers(stacks: Sequence[Sequence[Formulas]]) -> list[Formulas]:
    seen_formulas: dict[str, str] = {}
    merged = []
    for layers in zip_longest(*map(_align_window_layers, stacks), fillvalue={}):
        new_formulas = {}
        for name, formula in (item for layer in layers for item in layer.items()):
            if name not in seen_formulas:
                seen_formulas[name] = new_formulas[name] = formula
            elif seen_formulas[name] != formula:
                raise ValueError(f"Two indicators define {name} differently.")
        merged.append(new_formulas)
    return merged


def _align_window_layers(stack: Sequence[Formulas]) -> list[Formulas]:
    """Pad a stack with empty layers so that its window layers align with those of other stacks."""
    padded: list[Formulas] = []
    for layer in stack:
        if len(padded) % 2 == 0 and any(map(has_window, layer.values())):
            padded.append({})
        padded.append(layer)
    return padded


def _deduplicate_steps(indicators: Iterable[Indicator]) -> list[Step]:
    steps = list(
        dict.fromkeys(step for indicator in indicators for step in indicator.steps)
    )
    output_counts = Counter(name for step in steps for name in step.outputs)
    for name, count in output_counts.items():
        if count > 1:
            raise ValueError(f"Two indicators define {name} differently.")
    return steps
