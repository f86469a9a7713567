"""Data profiles, distributions and correlations. Chart data is returned as tables rather than plotted."""
