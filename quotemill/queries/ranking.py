"""Queries that rank tickers within each date, using 30-bar growth as the score."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import ranking
from quotemill.operators.bars import BAR_KEY, get_latest_bars, with_listing
from quotemill.operators.prices import FUTURE_GROWTH, price_features
from quotemill.sources.folders import materialize
from quotemill.sources.landed import LandingZone

REPORT_COLUMNS = ("position", "date", "score_rank", "ticker", "close", "score")


def daily_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank bars by score within each date."""
    ticker_count = LandingZone(spark, data_dir).universe().count()
    return ranking.daily_rank(
        _compute_momentum_scores(spark, data_dir), ticker_count=ticker_count
    ).drop("ordinal")


def top_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten rows of the daily top three."""
    return ranking.top_picks(_compute_momentum_scores(spark, data_dir, "close")).select(
        *REPORT_COLUMNS
    )


def bottom_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten rows that rank as low as the latest date's bottom three."""
    scores = materialize(_compute_momentum_scores(spark, data_dir, "close"), "scores")
    return ranking.bottom_picks(scores).select(*REPORT_COLUMNS)


def latest_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-ranked bars from the most recent dates."""
    return ranking.latest_leaderboard(
        _compute_momentum_scores(spark, data_dir, "close")
    ).select(*REPORT_COLUMNS)


def top_pick_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of daily top-three picks that subsequently rose, by year and rank."""
    return ranking.top_pick_hit_rate(
        _compute_momentum_scores(spark, data_dir, FUTURE_GROWTH), FUTURE_GROWTH
    )


def _compute_momentum_scores(
    spark: SparkSession, data_dir: str, *keep: str
) -> DataFrame:
    landing_zone = LandingZone(spark, data_dir)
    prices = price_features(
        with_listing(get_latest_bars(landing_zone.bars()), landing_zone.universe())
    )
    return prices.selectExpr(*BAR_KEY, "ordinal", "growth_30d AS score", *keep)
