"""Models that predict whether a ticker closes higher 30 bars ahead."""
