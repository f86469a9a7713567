"""Tests for cleaning, price features, market context, joins and ranking against hand-computed results."""

import datetime as dt
import math
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quotemill.functions.formulas import with_formulas
from quotemill.operators import bars, indices, joins, macro, ordering, prices
from quotemill.operators.features import with_market_context
from quotemill.sources.landed import INDEX_BARS_SCHEMA, MACRO_OBS_SCHEMA
from tests.samples import (
    INF,
    NAN,
    make_bars_from_closes,
    day,
    make_raw_bars_df,
    make_raw_bar,
)


def test_deduplication_keeps_all_columns_of_latest_valid_version(spark):
    versions = [
        make_raw_bar(1, "A", day(0), 10.0),
        make_raw_bar(2, "A", day(0), 11.0, open=None, high=INF),
        make_raw_bar(2, "A", day(0), 11.0, open=None, high=INF),
        make_raw_bar(3, "A", day(0), NAN, open=5.0),
        make_raw_bar(4, "A", day(1), None),
    ]
    (bar,) = bars.get_latest_bars(make_raw_bars_df(spark, versions)).collect()
    assert (bar.bar_id, bar.open, bar.high, bar.low, bar.close) == (
        2,
        None,
        None,
        11.0,
        11.0,
    )


def test_universe_from_lists_preserves_configured_order(spark):
    universe = bars.universe_from_lists(
        spark, {"USA": ["B", "A"], "INDIA": ["M&M.NS", "B"]}
    )
    assert [tuple(row) for row in universe.collect()] == [
        ("B", "USA", 0),
        ("A", "USA", 1),
        ("M&M.NS", "INDIA", 2),
    ]


def test_ticker_history_is_empty_for_unknown_ticker(spark):
    assert bars.ticker_history(make_bars_from_closes(spark, {"A": [1]}), "a").isEmpty()


def test_price_features_for_linear_uptrend(spark):
    rows = (
        prices.price_features(
            make_bars_from_closes(spark, {"A": range(1, 401)}), start=day(9)
        )
        .orderBy("date")
        .collect()
    )
    assert (
        rows[0].sma10,
        rows[0].sma20,
        rows[0].growth_7d,
        rows[0].growing_moving_average,
    ) == (5.5, None, 10 / 3, 0)
    assert [row.growth_365d for row in rows[355:357]] == [None, 366]
    assert [row.volatility for row in rows[19:21]] == [
        None,
        pytest.approx(math.sqrt(77.5 * 252)),
    ]
    assert [row[prices.LABEL] for row in rows[-31:]] == [1] + [0] * 30


def test_constant_price_has_no_trend_despite_floating_point_error(spark):
    constant_price_df = make_bars_from_closes(
        spark, {f"T{cents}": [cents / 100] * 25 for cents in range(1, 60)}
    )
    assert (
        prices.price_features(constant_price_df).where(f"{prices.TREND} = 1").isEmpty()
    )


def test_growth_label_can_keep_unknown_outcomes_null(spark):
    growth_df = with_formulas(
        make_bars_from_closes(spark, {"A": [1, 2, 2]}), prices.future_growth(1)
    )
    labelled_df = with_formulas(
        growth_df, prices.growth_label(1, keep_unknown=True)
    ).orderBy("date")
    assert [row.is_positive_growth_1d_future for row in labelled_df.collect()] == [
        1,
        0,
        None,
    ]


def test_index_ratios_use_first_non_null_value_for_duplicate_dates(spark):
    quotes = [
        (1, "^X", day(0), 2.0),
        (2, "^X", day(0), 4.0),
        (3, "^X", day(0), 12.0),
        (4, "Y=F", day(1), 1.0),
    ]
    quotes_df = spark.createDataFrame(quotes, INDEX_BARS_SCHEMA)
    features_df = indices.index_features(
        quotes_df, ["^X", "Y=F", "it's"], periods=[1, 2], fill=-1
    ).orderBy("date")
    assert features_df.columns[1:4] == ["growth_x_1d", "growth_x_2d", "growth_y_f_1d"]
    assert [tuple(row)[1:] for row in features_df.collect()] == [
        (2, 6, -1, -1, -1, -1),
        (-1,) * 6,
    ]


def test_rejects_symbols_with_colliding_column_names():
    with pytest.raises(ValueError, match="share a column name"):
        indices.column_labels(["^GSPC", "^gspc"])


def test_macro_gaps_are_forward_filled_except_for_gdp(spark):
    april = dt.date(2000, 4, 3)
    july = dt.date(2000, 7, 3)
    observations = [
        ("DGS1", april, 5.0),
        ("DGS1", july, NAN),
        ("DGS5", dt.date(2000, 5, 1), 6.0),
        ("FEDFUNDS", dt.date(2000, 4, 1), 4.0),
        ("GDPPOT", dt.date(2000, 1, 1), 100.0),
        ("GDPPOT", dt.date(2000, 4, 1), 150.0),
    ]
    features_df = macro.macro_features(
        spark.createDataFrame(observations * 2, MACRO_OBS_SCHEMA)
    ).orderBy("date")
    actual = [
        (row.date, row.dgs1, row.dgs5, row.fedfunds, row.gdppot_us_qoq)
        for row in features_df.collect()
    ]
    assert actual == [(april, 5.0, None, 4.0, 0.5), (july, 5.0, None, 4.0, None)]


def test_rejects_conflicting_macro_observations(spark):
    observations = spark.createDataFrame(
        [("DGS1", day(0), 5.0), ("DGS1", day(0), 5.1)], MACRO_OBS_SCHEMA
    )
    with pytest.raises(
        PySparkException, match="DGS1 has different values for 2000-01-03"
    ):
        macro.macro_features(observations).collect()


def test_validated_join_enforces_cardinality(spark):
    unique_keys_df = spark.createDataFrame([(1, "a"), (2, "b")], "id INT, name STRING")
    duplicate_keys_df = spark.createDataFrame(
        [(10, 1), (11, 1), (12, 3)], "amount INT, id INT"
    )
    joined_df = joins.validated_left_join(duplicate_keys_df, unique_keys_df, ["id"])
    assert sorted(map(tuple, joined_df.collect())) == [
        (10, 1, "a"),
        (11, 1, "a"),
        (12, 3, None),
    ]
    with pytest.raises(joins.DuplicateKeyError, match="right side"):
        joins.validated_left_join(unique_keys_df, duplicate_keys_df, ["id"])
    with pytest.raises(joins.DuplicateKeyError, match="left side"):
        joins.validated_left_join(
            duplicate_keys_df, unique_keys_df, ["id"], "one_to_one"
        )


def test_market_context_rejects_duplicate_macro_dates(spark):
    duplicate_macro_df = spark.createDataFrame(
        [(day(0), 1.0)] * 2, "date DATE, dgs1 DOUBLE"
    )
    empty_index_df = spark.createDataFrame([], "date DATE, growth_dji_1d DOUBLE")
    with pytest.raises(joins.DuplicateKeyError):
        with_market_context(
            make_bars_from_closes(spark, {"A": [1]}), empty_index_df, duplicate_macro_df
        )


def test_row_numbers_and_running_totals_continue_across_partitions(spark):
    positions = random.Random(5).sample(range(3000), 3000)
    skewed_df = spark.createDataFrame(
        [("hot" if position % 10 else "cold", position) for position in positions],
        "kind STRING, at INT",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = ordering.with_row_number(
            skewed_df, "number", ["kind"], [F.desc("at")]
        )
        actual = (
            ordering.with_running_total(numbered_df, "total", "at", ["kind"], ["at"])
            .toPandas()
            .sort_values("at")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        actual.number.tolist()
        == actual.groupby("kind")["at"].rank(ascending=False).tolist()
    )
    assert actual.total.tolist() == actual.groupby("kind")["at"].cumsum().tolist()


@pytest.fixture
def scored(spark):
    """Return six tickers with tied scores on the first day, then four scored and one unscored on the second."""
    rows = [(f"T{ordinal}", day(0), ordinal, 1.0) for ordinal in range(6)]
    rows += [
        (f"T{ordinal}", day(1), ordinal, score)
        for ordinal, score in enumerate([0.1, None, 0.9, 0.5, 0.5])
    ]
    return spark.createDataFrame(
        rows[::-1], "ticker STRING, date DATE, ordinal INT, score DOUBLE"
    )
