"""Ready-made queries. Each takes a session and a folder of landed tables and returns a DataFrame.

Queries that store something do so in a temporary warehouse of their own. To keep results between runs, call
the jobs in :mod:`quotemill.plans` and :mod:`quotemill.streaming` with a lasting one.
"""
