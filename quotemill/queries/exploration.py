"""Queries that profile the panel and the feature table."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions import dates
from quotemill.functions.formulas import with_formulas
from quotemill.ml.inputs import with_log_volume
from quotemill.operators import bars
from quotemill.operators.bars import BAR_KEY, OHLCV
from quotemill.operators.ordering import top_n_rows
from quotemill.operators.prices import FUTURE_GROWTH, with_outcomes
from quotemill.plans import exploration
from quotemill.queries.panels import (
    load_all_bars,
    build_feature_df,
    load_universe_bars,
    build_stock_df,
    create_feature_warehouse,
)
from quotemill.sources.folders import materialize
from quotemill.sources.landed import LandingZone
from quotemill.statistics import correlation, describe, distribution, summaries


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five bars of the panel, ordered by ticker and date."""
    return top_n_rows(load_universe_bars(spark, data_dir), 5, BAR_KEY)


def distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's distinct tickers, with counts overall and on the latest date."""
    return summaries.distinct_tickers(load_universe_bars(spark, data_dir))


def active_tickers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tickers with prices, per month and overall, directly from the landed bars."""
    return summaries.active_tickers(
        bars.filter_since(bars.drop_invalid_bars(LandingZone(spark, data_dir).bars()))
    )


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first date, last date and bar count for each ticker."""
    return summaries.ticker_coverage(load_universe_bars(spark, data_dir))


def ticker_history(
    spark: SparkSession, data_dir: str, ticker: str = "ZUVOQX"
) -> DataFrame:
    """Return one ticker's cleaned history, with rows numbered in date order."""
    return bars.ticker_history(load_all_bars(spark, data_dir), ticker).select(
        *BAR_KEY, "position", *OHLCV
    )


def ticker_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's close and 30-bar future growth, along with its ticker's mean future growth."""
    return summaries.ticker_trend(with_outcomes(load_universe_bars(spark, data_dir)))


def portfolio_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean close across all tickers for each date."""
    return summaries.portfolio_average(load_universe_bars(spark, data_dir))


def compound_annual_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's compound annual growth rate (CAGR), assuming 252 bars per year."""
    return summaries.compound_annual_growth(load_universe_bars(spark, data_dir))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's bars by label: whether or not the close is higher 30 bars later."""
    return summaries.label_counts(with_outcomes(load_universe_bars(spark, data_dir)))


def calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categorical calendar labels, period start dates and log volume for each bar."""
    return with_log_volume(
        with_formulas(load_universe_bars(spark, data_dir), dates.calendar_labels())
    ).drop(*OHLCV)


def describe_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of 30-bar future growth in the train, validation and test splits."""
    outcomes = with_outcomes(load_universe_bars(spark, data_dir)).select(
        "date", FUTURE_GROWTH
    )
    return exploration.describe_by_split(materialize(outcomes, "outcomes"))


def volatility_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of volatility over the whole panel."""
    return distribution.histogram(
        _materialize_volatility(spark, data_dir), "volatility"
    )


def volatility_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of volatility over the whole panel."""
    return distribution.kernel_density(
        _materialize_volatility(spark, data_dir), "volatility"
    )


def future_growth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of 30-bar future growth for each ticker."""
    return distribution.histogram(
        with_outcomes(load_universe_bars(spark, data_dir)), FUTURE_GROWTH, by=["ticker"]
    )


def growth_skew_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness and excess kurtosis of each ticker's 30-bar future growth."""
    return distribution.skew_kurtosis(
        with_outcomes(load_universe_bars(spark, data_dir)), FUTURE_GROWTH, by=["ticker"]
    )


def growth_normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each ticker's 30-bar future growth for normality."""
    return distribution.normality_test(
        with_outcomes(load_universe_bars(spark, data_dir)), FUTURE_GROWTH, by=["ticker"]
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, model role and non-null count of each feature table column."""
    return describe.column_profile(with_log_volume(build_feature_df(spark, data_dir)))


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each numeric and dummy column."""
    return exploration.describe_features(_load_features(spark, data_dir))


def describe_features_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every numeric feature table column in a single pass, using approximate quartiles."""
    features = build_feature_df(spark, data_dir)
    return describe.describe_approx(features, exploration.get_numeric_columns(features))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each feature and dummy variable with future growth and its label."""
    return exploration.target_correlation(build_feature_df(spark, data_dir))


def correlation_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most negatively and eight most positively correlated features for each target."""
    return correlation.correlation_extremes(target_correlation(spark, data_dir))


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all fifteen exploration tables from one stored feature table and return their row counts."""
    return exploration.write_exploration_reports(
        create_feature_warehouse(spark, data_dir)
    )


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return create_feature_warehouse(spark, data_dir).feature_table.read()


def _materialize_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        build_stock_df(spark, data_dir).select("volatility"), "volatility"
    )
