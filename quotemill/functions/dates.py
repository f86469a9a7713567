"""SQL date expressions that are independent of the session time zone and locale."""

from quotemill.functions.formulas import Formulas

SECONDS_PER_DAY = 86_400


def is_valid_timezone(timezone: str) -> str:
    """Whether the text names a time zone, such as ``Asia/Kolkata``. Never raises."""
    return (
        rf"({timezone} RLIKE r'\A[A-Za-z][\w/+-]*\z'"
        f" AND try_cast(concat('2000-01-01 00:00:00 ', {timezone}) AS TIMESTAMP) IS NOT NULL)"
    )


def trading_date(timestamp: str, timezone: str) -> str:
    """Convert a timestamp to the exchange's local date. The time zone must be valid."""
    local_seconds = f"unix_seconds(from_utc_timestamp({timestamp}, {timezone}))"
    return f"date_from_unix_date(int(floor({local_seconds} / {SECONDS_PER_DAY})))"


def period_start(period: str, date: str = "date") -> str:
    """Truncate the date to the start of its ``day``, ``month`` or ``quarter``."""
    return date if period == "day" else f"trunc({date}, '{period}')"


def month_name(date: str = "date") -> str:
    """Return the English month name, such as ``January``."""
    return f"date_format({date}, 'MMMM')"


def weekday_text(date: str = "date") -> str:
    """Return the weekday as a string, from ``'0'`` for Monday to ``'6'`` for Sunday."""
    return f"string(weekday({date}))"


def calendar_parts(date: str = "date") -> Formulas:
    """Return formulas for the integer year, month and weekday (Monday is 0)."""
    return {
        "year": f"year({date})",
        "month": f"month({date})",
        "weekday": f"weekday({date})",
    }


def calendar_labels(date: str = "date") -> Formulas:
    """Return formulas for the date categories and period start dates that models and reports group by."""
    return {
        "date_text": f"string({date})",
        "year_text": f"string(year({date}))",
        "month_name": month_name(date),
        "weekday_text": weekday_text(date),
        "month_start": period_start("month", date),
        "quarter_start": period_start("quarter", date),
    }
