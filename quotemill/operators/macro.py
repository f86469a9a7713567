"""Align quarterly, monthly and daily economic series to a single daily calendar."""

import datetime as dt
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import period_start
from quotemill.functions.formulas import quoted, text, with_formulas
from quotemill.functions.numeric import finite
from quotemill.functions.windows import lag
from quotemill.operators.bars import DEFAULT_START_DATE, filter_since


class Measure(NamedTuple):
    """A series with one value per ``day``, ``month`` or ``quarter``, reported as a level or a relative change."""

    series_id: str
    period: str
    change_over: int | None = None
    fill_forward: bool = True


# Treasury yields, the federal funds rate, potential GDP and core CPI, identified by series id.
MEASURES = {
    "dgs1": Measure("DGS1", "day"),
    "dgs5": Measure("DGS5", "day"),
    "dgs10": Measure("DGS10", "day"),
    "fedfunds": Measure("FEDFUNDS", "month"),
    "gdppot_us_yoy": Measure("GDPPOT", "quarter", change_over=4, fill_forward=False),
    "gdppot_us_qoq": Measure("GDPPOT", "quarter", change_over=1, fill_forward=False),
    "cpi_core_yoy": Measure("CPILFESL", "month", change_over=12),
    "cpi_core_mom": Measure("CPILFESL", "month", change_over=1),
}
MACRO_COLUMNS = tuple(MEASURES)
CALENDAR_SERIES = "DGS1"


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Deduplicate to one row per series and date. The job fails if duplicates have conflicting values."""
    value_expr = finite("value")
    bounds = observations.groupBy("series_id", "date").agg(
        F.expr(f"min({value_expr}) AS lowest"), F.expr(f"max({value_expr}) AS highest")
    )
    conflict_error = "raise_error(concat('Series ', series_id, ' has different values for ', string(date)))"
    return bounds.selectExpr(
        "series_id", "date", f"if(lowest < highest, {conflict_error}, lowest) AS value"
    )


def compute_measure_values(
    observations: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    """Compute one ``value`` per ``measure`` and observation date.

    Relative changes use a row-based lag within each series. Null observations count towards the lag.
    """

    def build_value_expr(measure: Measure) -> str:
        if measure.change_over is None:
            return "value"
        return f"try_divide(value, {lag('value', measure.change_over, 'PARTITION BY series_id ORDER BY date')}) - 1"

    candidate_structs = ", ".join(
        f"struct({text(name)} AS measure, {text(measure.series_id)} AS source, {build_value_expr(measure)} AS value)"
        for name, measure in measures.items()
    )
    return (
        observations.selectExpr(
            "series_id", "date", f"array({candidate_structs}) AS candidates"
        )
        .selectExpr("series_id", "date", "inline(candidates)")
        .filter("source = series_id")
        .select("measure", "date", "value")
    )


def align_to_calendar(
    values_df: DataFrame, calendar_df: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    """For each date and measure, look up the value dated at the start of that period, or null if there is none.

    This introduces look-ahead bias: a value applies from the first day of its period, before it is published.
    """
    stack_args = ", ".join(
        f"{text(name)}, {period_start(measure.period)}"
        for name, measure in measures.items()
    )
    spine_df = calendar_df.selectExpr(
        "date", f"stack({len(measures)}, {stack_args}) AS (measure, dated)"
    )
    return spine_df.join(
        values_df.withColumnRenamed("date", "dated"), ["measure", "dated"], "left"
    ).drop("dated")


def forward_fill(column: str, by: Sequence[str]) -> Column:
    """Forward-fill nulls in ``column`` within each group, with no limit on gap length. Expects one row per date."""
    window = (
        Window.partitionBy(*by)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.last(column, ignorenulls=True).over(window)


def macro_features(
    macro_obs: DataFrame,
    measures: Mapping[str, Measure] = MEASURES,
    calendar_series: str = CALENDAR_SERIES,
    start: dt.date = DEFAULT_START_DATE,
) -> DataFrame:
    """Build the macro table, with one column per measure and one row per date in ``calendar_series``.

    Observations before ``start`` are excluded, so year-over-year changes are null in the first year.
    """
    observations = filter_since(macro_obs, start)
    measure_obs = observations.filter(
        F.col("series_id").isin([measure.series_id for measure in measures.values()])
    )
    calendar_df = (
        observations.filter(F.col("series_id") == calendar_series)
        .select("date")
        .distinct()
    )
    daily_df = align_to_calendar(
        compute_measure_values(deduplicate_observations(measure_obs), measures),
        calendar_df,
        measures,
    )
    pivot_exprs = [
        F.expr(
            f"max(if(measure = {text(name)}, {'filled' if measure.fill_forward else 'value'}, NULL))"
        ).alias(name)
        for name, measure in measures.items()
    ]
    pivoted_df = (
        daily_df.withColumn("filled", forward_fill("value", by=["measure"]))
        .groupBy("date")
        .agg(*pivot_exprs)
    )
    period_starts = {period: period_start(period) for period in ("quarter", "month")}
    return with_formulas(pivoted_df, period_starts).select(
        "date", *period_starts, *map(quoted, measures)
    )
