"""Queries that build a table from older bars, then apply the last 30 days of fetches as one incremental update."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.bars import BAR_KEY
from quotemill.operators.joins import sparse_left_join, split_by_changed_months
from quotemill.plans import incremental
from quotemill.plans.maintenance import IncrementalTable
from quotemill.plans.warehouse import Warehouse
from quotemill.sources.folders import materialize
from quotemill.sources.landed import LandingZone

RECENT_HOURS = 720
MICROS_PER_HOUR = 3_600_000_000


def incremental_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stock table incrementally, matching a full rebuild. ``is_new`` flags inserted rows."""
    landing_zone = LandingZone(spark, data_dir)
    table = incremental.maintained_price_features(
        Warehouse.temporary(spark), landing_zone.universe()
    )
    return _run_incremental_update(table, landing_zone.bars())


def incremental_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update recursive indicators incrementally, matching a full rebuild. ``is_new`` flags inserted rows."""
    table = incremental.maintained_indicators(Warehouse.temporary(spark))
    return _run_incremental_update(table, LandingZone(spark, data_dir).bars())


def _run_incremental_update(
    table: IncrementalTable, incoming_bars: DataFrame
) -> DataFrame:
    fetched_micros = F.unix_micros("fetched_at")
    max_fetched_micros = incoming_bars.agg(F.max(fetched_micros)).first()[0] or 0
    is_before_cutoff = (
        fetched_micros < max_fetched_micros - RECENT_HOURS * MICROS_PER_HOUR
    )

    table.apply(incoming_bars.filter(is_before_cutoff))
    initial_snapshot = table.read()
    recent_bars = incoming_bars.filter(~is_before_cutoff)
    table.apply(recent_bars)

    join_key = list(BAR_KEY)
    changed_month_rows, _ = split_by_changed_months(initial_snapshot, recent_bars)
    new_keys = (
        recent_bars.select(join_key)
        .distinct()
        .join(changed_month_rows, join_key, "left_anti")
        .withColumn("is_new", F.lit(True))
    )
    return sparse_left_join(table.read(), materialize(new_keys, "added")).fillna(
        False, "is_new"
    )
