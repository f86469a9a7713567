"""Numeric SQL expressions that use null as the only missing value.

Spark sorts NaN above every number, so ``NaN > 1`` is true. NaN and infinite values are therefore converted
to null on ingestion, and divisions handle a zero divisor explicitly.
"""


def is_finite(value: str) -> str:
    """Check that the value is neither NaN nor infinite. Uses a range filter to allow Parquet predicate pushdown."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def finite(value: str) -> str:
    """Cast the value to double, returning null if it is NaN or infinite."""
    return f"if({is_finite(f'double({value})')}, double({value}), NULL)"


def finite_or_zero(value: str) -> str:
    """Cast the value to double, returning 0 if it is null, NaN or infinite."""
    return f"if({is_finite(f'double({value})')}, double({value}), 0D)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the ratio, or 0 if the denominator is 0."""
    return f"if(({denominator}) = 0, 0D, ({numerator}) / ({denominator}))"


def only_if(condition: str, value: str) -> str:
    """Return the value if the condition is true, otherwise null."""
    return f"if({condition}, {value}, NULL)"


def log_volume(volume: str = "volume") -> str:
    """Return the natural logarithm of the volume if it is positive, otherwise null."""
    return only_if(f"{volume} > 0", f"ln({volume})")
