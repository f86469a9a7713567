"""SQL window expressions partitioned by ticker and ordered by date.

Offsets count bars, not days. All expressions share the same partitioning and ordering, so any number of them
costs a single shuffle and sort. They expect one row per ticker and date, so partition size is bounded by the
number of dates, regardless of how often a ticker was ingested.
"""

TICKER_WINDOW = "PARTITION BY ticker ORDER BY date"


def bar_index() -> str:
    """Return the bar's zero-based index within its ticker's history."""
    return f"(row_number() OVER ({TICKER_WINDOW}) - 1)"


def lag(
    value: str, offset: int = 1, window_spec: str = TICKER_WINDOW, default: str = "NULL"
) -> str:
    """Return the value ``offset`` bars earlier, or ``default`` if there is no such bar."""
    return f"lag({value}, {offset}, {default}) OVER ({window_spec})"


def lead(value: str, offset: int = 1) -> str:
    """Return the value ``offset`` bars later."""
    return f"lead({value}, {offset}) OVER ({TICKER_WINDOW})"


def trailing_aggregate(agg_expr: str, window_size: int, ending: int = 0) -> str:
    """Aggregate over a frame of up to ``window_size`` bars that ends ``ending`` bars before the current row."""
    return f"{agg_expr} OVER ({TICKER_WINDOW} ROWS BETWEEN {_format_frame_bound(1 - window_size - ending)} AND {_format_frame_bound(-ending)})"


def rolling(agg_func: str, value: str, window_size: int) -> str:
    """Aggregate the last ``window_size`` values, returning null if any are missing."""
    is_complete = (
        f"{trailing_aggregate(f'count({value})', window_size)} = {window_size}"
    )
    return f"if({is_complete}, {trailing_aggregate(f'{agg_func}({value})', window_size)}, NULL)"


def rolling_mean(value: str, window_size: int) -> str:
    """Return the mean of the last ``window_size`` values, or null if any are missing."""
    return f"({rolling('sum', value, window_size)} / {window_size})"


def running_aggregate(agg_expr: str, end_offset: int = 0) -> str:
    """Aggregate from the first bar through ``end_offset`` bars after the current row (before it, if negative)."""
    return f"{agg_expr} OVER ({TICKER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND {_format_frame_bound(end_offset)})"


def running_total(value: str, stored_total: str, resume_if: str | None) -> str:
    """Return the cumulative sum. If ``resume_if`` is true on the first bar, resume from that bar's ``stored_total``."""
    total = running_aggregate(f"sum({value})")
    return (
        f"({running_aggregate(f'first(if({resume_if}, {stored_total} - ({value}), 0D))')} + {total})"
        if resume_if
        else total
    )


def in_first_non_null_run(value: str) -> str:
    """Check whether the bar is in the first run of consecutive non-null values."""
    first_non_null_date = running_aggregate(f"min(if({value} IS NULL, NULL, date))")
    last_null_date = running_aggregate(f"max(if({value} IS NULL, date, NULL))")
    return f"({value} IS NOT NULL AND coalesce({last_null_date} < {first_non_null_date}, true))"


def has_window(formula: str) -> bool:
    """Check whether a formula contains an ``OVER`` clause, as generated by the functions above."""
    return " OVER (" in formula


def _format_frame_bound(offset: int) -> str:
    if offset == 0:
        return "CURRENT ROW"
    return f"{-offset} PRECEDING" if offset < 0 else f"{offset} FOLLOWING"
