"""Statistics on price growth following a signal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.formulas import quoted, text
from quotemill.operators.prices import FUTURE_GROWTH


def summarize_signal_outcomes(
    bars_df: DataFrame,
    pattern_columns: Sequence[str],
    growth_column: str = FUTURE_GROWTH,
) -> DataFrame:
    """Aggregate occurrence counts and future growth by pattern column and non-zero signal value."""
    signals_expr = f"posexplode(array({', '.join(map(quoted, pattern_columns))})) AS (place, signal)"
    outcomes_df = (
        bars_df.selectExpr(signals_expr, quoted(growth_column))
        .filter("signal != 0")
        .groupBy("place", "signal")
        .agg(
            F.count("*").alias("bar_count"),
            F.count(growth_column).alias("known_count"),
            F.count_if(F.col(growth_column) > 1).alias("rise_count"),
            F.avg(growth_column).alias("mean_growth"),
        )
    )
    return outcomes_df.selectExpr(
        f"array({', '.join(map(text, pattern_columns))})[place] AS pattern",
        "* EXCEPT (place)",
    )
