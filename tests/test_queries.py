"""Tests that queries expressible in SQL match their reference SQL results."""

import pytest

from quotemill.plans.exploration import write_exploration_reports
from quotemill.queries import exploration
from tests.comparison import run_sql


def test_approx_active_ticker_counts_are_within_tolerance(spark, odd_dir):
    exact = run_sql(
        """SELECT coalesce(month, 'all') AS period, count(*) AS row_count, count(DISTINCT ticker) AS tickers
           FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM bars WHERE isfinite(close) AND year(date) >= 2000)
           GROUP BY ROLLUP (month)""",
        odd_dir,
    ).to_pylist()
    estimated = {
        row.period: row
        for row in exploration.active_tickers_approx(spark, odd_dir).collect()
    }
    assert len(estimated) == len(exact)
    for row in exact:
        assert estimated[row["period"]].row_count == row["row_count"]
        assert estimated[row["period"]].approx_tickers == pytest.approx(
            row["tickers"], rel=0.05
        )
