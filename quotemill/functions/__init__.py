"""Helpers for building column formulas.

Formulas are Spark SQL expression strings. They read like the definitions they implement, and a table with two
hundred derived columns is planned in a few JVM calls instead of one call per arithmetic operator.
"""
