"""DataFrame transformations for price bars, index levels and economic series."""
