"""Shared input datasets for the queries."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.bars import (
    BAR_KEY,
    OHLCV,
    get_latest_bars,
    filter_to_universe,
    filter_since,
)
from quotemill.operators.features import feature_table
from quotemill.operators.indices import index_features
from quotemill.operators.macro import macro_features
from quotemill.operators.prices import build_stock_table
from quotemill.plans.refresh import refresh_features, refresh_sources
from quotemill.plans.warehouse import Warehouse
from quotemill.sources.folders import Folder, materialize, create_scratch_folder
from quotemill.sources.landed import LandingZone
from quotemill.sources.provider_csv import land_lines


def load_all_bars(
    spark: SparkSession, data_dir: str, measures: tuple[str, ...] = OHLCV
) -> DataFrame:
    """Load the latest version of each bar since the start date, including tickers outside the universe."""
    return filter_since(get_latest_bars(LandingZone(spark, data_dir).bars())).select(
        *BAR_KEY, *measures
    )


def load_universe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of each bar since the start date for tickers in the universe."""
    return filter_to_universe(
        load_all_bars(spark, data_dir), LandingZone(spark, data_dir).universe()
    )


def build_stock_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stock table without materializing it, so Spark can prune the columns a query does not use."""
    landing_zone = LandingZone(spark, data_dir)
    return build_stock_table(landing_zone.bars(), landing_zone.universe())


def build_feature_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table without materializing it, for queries that scan its indicators only once."""
    landing_zone = LandingZone(spark, data_dir)
    indices = materialize(index_features(landing_zone.index_bars()), "indices")
    macro = materialize(macro_features(landing_zone.macro_obs()), "macro")
    return feature_table(build_stock_df(spark, data_dir), indices, macro)


def create_temp_inbox(
    spark: SparkSession, data_dir: str, file_format: str = "json"
) -> Folder:
    """Create a temporary inbox and write the downloaded lines to it as files."""
    inbox = create_scratch_folder(spark, "inbox")
    land_lines(LandingZone(spark, data_dir).bar_lines(), inbox, file_format)
    return inbox


def create_feature_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse populated with the source tables and the feature table."""
    warehouse = Warehouse.temporary(spark)
    refresh_sources(LandingZone(spark, data_dir), warehouse)
    refresh_features(warehouse)
    return warehouse
