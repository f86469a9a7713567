"""Exploratory analysis job that writes profile, distribution and correlation reports for the feature table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.ml.inputs import with_log_volume
from quotemill.ml.roles import numeric_features
from quotemill.ml.split import split_summary, with_split
from quotemill.operators.bars import union_panels
from quotemill.operators.prices import FUTURE_GROWTH, LABEL
from quotemill.plans.parallel import run_side_by_side
from quotemill.plans.warehouse import Warehouse
from quotemill.statistics import correlation, describe, distribution, summaries
from quotemill.statistics.long_form import numeric_columns

TARGETS = (FUTURE_GROWTH, LABEL)


def get_numeric_columns(features: DataFrame) -> list[str]:
    """Return the numeric column names, excluding ``year``, which is categorical."""
    return [name for name in numeric_columns(features) if name != "year"]


def describe_features(features: DataFrame) -> DataFrame:
    """Compute exact summary statistics for the numeric columns, log volume and dummy variables."""
    df = with_log_volume(features)
    return describe.describe(df, get_numeric_columns(df)).unionByName(
        describe.describe_dummies(df)
    )


def describe_by_split(features: DataFrame) -> DataFrame:
    """Compute exact summary statistics of future growth for the train, validation and test splits."""
    return describe.describe(with_split(features), [FUTURE_GROWTH], by=["split"]).drop(
        "column_name"
    )


def target_correlation(features: DataFrame, stored: bool = False) -> DataFrame:
    """Correlate every model feature, dummy variable and target with future growth and its label."""
    df = with_log_volume(features)
    numeric_correlations = correlation.feature_correlations(
        df, [*numeric_features(df.columns), *TARGETS], TARGETS, stored
    )
    return numeric_correlations.unionByName(correlation.dummy_correlations(df, TARGETS))


REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "describe_features": describe_features,
    "target_correlation": partial(target_correlation, stored=True),
    "describe_by_split": describe_by_split,
    "column_profile": lambda features: describe.column_profile(
        with_log_volume(features)
    ),
    "volatility_histogram": partial(distribution.histogram, column="volatility"),
    "volatility_density": partial(distribution.kernel_density, column="volatility"),
    "ticker_coverage": summaries.ticker_coverage,
    "portfolio_average": summaries.portfolio_average,
    "ticker_trend": summaries.ticker_trend,
    "compound_annual_growth": summaries.compound_annual_growth,
    "future_growth_histogram": partial(
        distribution.histogram, column=FUTURE_GROWTH, by=["ticker"]
    ),
    "growth_normality_test": partial(
        distribution.normality_test, column=FUTURE_GROWTH, by=["ticker"]
    ),
    "label_counts": summaries.label_counts,
    "split_summary": lambda features: split_summary(with_split(features)),
}
CORRELATION_EXTREMES_REPORT = "correlation_extremes"


def write_exploration_reports(warehouse: Warehouse) -> DataFrame:
    """Write each feature table report to the warehouse under its name, and return the row count per report."""
    features = warehouse.feature_table.read()

    def write_report(name: str) -> None:
        warehouse.report(name).replace(REPORTS[name](features))

    run_side_by_side(features.sparkSession, write_report, REPORTS)
    extremes = correlation.correlation_extremes(
        warehouse.report("target_correlation").read()
    )
    warehouse.report(CORRELATION_EXTREMES_REPORT).replace(extremes)
    row_counts = {
        name: warehouse.report(name).read().agg(F.count("*").alias("row_count"))
        for name in (*REPORTS, CORRELATION_EXTREMES_REPORT)
    }
    return union_panels(row_counts, label="report")
