"""Tests for technical indicators: hand-computed values and invariants shared by all indicators."""

import math
import random

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from quotemill.indicators import (
    smoothed,
    standard_indicators,
    windowed,
    with_indicators,
)
from quotemill.indicators.lockstep import with_recurrences
from quotemill.indicators.panel import output_columns
from quotemill.indicators.recurrences import Derivation, Exponential, Smoothing
from quotemill.operators.per_ticker import apply_per_ticker
from tests.comparison import assert_same_rows
from tests.samples import make_bars_from_closes

# Indicator columns keyed by warm-up period: the number of leading nulls in a complete history.
INDICATORS_BY_WARMUP = {
    0: "avgprice medprice typprice wclprice bop ad obv ht_trendmod",
    6: "fastk fastd",
    8: "slowk slowd",
    9: "adosc",
    10: "mom roc rocp rocr rocr100",
    13: "cci willr dm minus_di",
    14: "aroon_1 aroon_2 aroonosc mfi rsi cmo plus_di dx atr natr",
    20: "fastk_rsi fastd_rsi",
    25: "apo ppo",
    27: "adx",
    28: "ultosc",
    32: "ht_dcperiod ht_phasor_inphase ht_phasor_quadrature",
    33: "macd macdsignal macdhist macd_ext macdsignal_ext macdhist_ext macd_fix macdsignal_fix macdhist_fix",
    40: "adxr",
    63: "ht_dcphase ht_sine_sine ht_sine_leadsine",
    88: "trix",
}


def generate_random_walk(n_bars, seed=1):
    rng = random.Random(seed)
    return list(pd.Series([rng.gauss(0, 1) for _ in range(n_bars)]).cumsum() + 200)


@pytest.fixture(scope="module")
def series(spark):
    closes_by_ticker = {
        "ramp": range(1, 401),
        "flat": [16] * 120,
        "cycle": [
            1000 + 5 * math.sin(2 * math.pi * index / 20) for index in range(400)
        ],
        "walk": generate_random_walk(300),
        "walk so far": generate_random_walk(300)[:150],
        "single": [5],
    }
    indicators_pdf = with_indicators(
        make_bars_from_closes(spark, closes_by_ticker), standard_indicators()
    ).toPandas()
    return {
        ticker: group.sort_values("date", ignore_index=True)
        for ticker, group in indicators_pdf.groupby("ticker")
    }


def test_all_55_columns_are_null_only_during_warmup(series):
    expected = {
        name: warmup
        for warmup, names in INDICATORS_BY_WARMUP.items()
        for name in names.split()
    }
    columns = output_columns(standard_indicators())
    assert len(columns) == 55
    assert {
        name: series["walk"][name].first_valid_index() for name in columns
    } == expected
    assert series["walk"][columns].isna().sum().to_dict() == expected


def test_linear_uptrend_matches_expected_values(series):
    expected = {
        "rsi": 100,
        "cmo": 100,
        "mom": 10,
        "rocr": 400 / 390,
        "apo": 7,
        "macd": 7,
        "macdhist": 0,
        "macd_fix": 0.925 / 0.075 - 0.85 / 0.15,
        "aroon_1": 0,
        "aroon_2": 100,
        "cci": 6.5 / (0.015 * 3.5),
        "mfi": 100,
        "fastk": 90,
        "slowd": 90,
        "willr": -50 / 14,
        "ultosc": 100 / 1.5,
        "atr": 1.5,
        "dm": 14,
        "minus_di": 0,
        "plus_di": 100 / 1.5,
        "adxr": 100,
        "obv": 40_000,
        "ad": 0,
        "trix": 100 / (399 - 3 * 14.5),
        "ht_trendmod": 1,
    }
    assert series["ramp"].iloc[-1][list(expected)].to_dict() == pytest.approx(
        expected, abs=1e-8
    )


def test_constant_price_returns_zeros_without_errors(series):
    zero_columns = [
        "rsi",
        "cmo",
        "fastk_rsi",
        "cci",
        "mfi",
        "dx",
        "adx",
        "macd",
        "trix",
        "roc",
        "aroonosc",
    ]
    assert series["flat"].iloc[-1][zero_columns].tolist() == [0] * len(zero_columns)


def test_hilbert_transform_detects_sine_wave_period_and_cycle_mode(series):
    steady_state_pdf = series["cycle"].iloc[200:]
    assert steady_state_pdf.ht_dcperiod.between(19.5, 20.5).all()
    assert steady_state_pdf.ht_sine_sine.corr(steady_state_pdf.close) > 0.95
    assert not steady_state_pdf.ht_trendmod.any()


def test_oscillators_satisfy_bounds_and_identities(series):
    walk_pdf = series["walk"].iloc[88:]
    assert (
        walk_pdf[["rsi", "mfi", "fastk", "slowd", "ultosc", "adx"]]
        .stack()
        .between(0, 100)
        .all()
    )
    assert walk_pdf.cmo.tolist() == pytest.approx((2 * walk_pdf.rsi - 100).tolist())


def test_indicators_have_no_lookahead_bias(series):
    prefix_pdf, full_pdf = (
        series[name].drop(columns="ticker") for name in ("walk so far", "walk")
    )
    pd.testing.assert_frame_equal(prefix_pdf, full_pdf.iloc[:150])


def test_indicator_periods_are_configurable(spark):
    prices = pd.Series(generate_random_walk(40))
    indicators = [
        smoothed.relative_strength(bars=5).only("rsi"),
        windowed.rate_of_change(bars=3).only("mom"),
    ]
    actual = (
        with_indicators(
            make_bars_from_closes(spark, {"A": prices.tolist()}), indicators
        )
        .orderBy("date")
        .toPandas()
    )

    def apply_wilder_smoothing(changes):
        return (
            changes.where(changes.index > 5, changes.rolling(5).mean())
            .ewm(alpha=1 / 5, adjust=False)
            .mean()
        )

    expected_rsi = (
        100
        * apply_wilder_smoothing(prices.diff().clip(lower=0))
        / apply_wilder_smoothing(prices.diff().abs())
    )
    assert actual.rsi.tolist() == pytest.approx(expected_rsi.tolist(), nan_ok=True)
    assert actual.mom.tolist() == pytest.approx(prices.diff(3).tolist(), nan_ok=True)


def test_rejects_conflicting_indicators(spark):
    bars = make_bars_from_closes(spark, {"A": [1]})
    with pytest.raises(ValueError, match="appear twice"):
        with_indicators(bars, [smoothed.macd(), smoothed.macd(5, 35)])
    with pytest.raises(ValueError, match="differently"):
        with_indicators(
            bars, [smoothed.macd().only("macd"), smoothed.macd(5, 35).only("macdhist")]
        )
    with pytest.raises(ValueError, match="differently"):
        with_indicators(
            bars, [windowed.aroon().only("aroon_1"), windowed.aroon(25).only("aroon_2")]
        )


def test_rejects_duplicate_bars(spark):
    bars = make_bars_from_closes(spark, {"A": [1]})
    with pytest.raises(PySparkException, match="A has more than one bar on 2000-01-03"):
        with_indicators(bars.union(bars), [smoothed.trix()]).collect()


def test_recurrences_are_independent_of_batch_and_block_boundaries(spark):
    bars = make_bars_from_closes(
        spark,
        {
            f"T{seed}": generate_random_walk(1 + 7 * seed % 60, seed)
            for seed in range(40)
        },
    )
    steps = [Smoothing("average", "close", Exponential.over(5))]
    expected = with_recurrences(bars, steps).toArrow()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        for max_cells in (10, 130):
            assert_same_rows(
                with_recurrences(bars, steps, max_cells=max_cells).toArrow(),
                expected,
                absolute=0,
            )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_short_histories_are_not_padded_to_longest_history(spark):
    lengths = {"A": 40, "B": 3, "C": 40, "D": 3, "E": 3, "F": 3}
    bars = make_bars_from_closes(
        spark, {ticker: [1] * length for ticker, length in lengths.items()}
    )
    block_length_step = Derivation(
        ("height",), lambda close: close * len(close), ("close",)
    )
    actual = (
        with_recurrences(bars, [block_length_step], max_cells=100)
        .select("ticker", "height")
        .collect()
    )
    assert dict(actual) == lengths


def test_apply_per_ticker_passes_sorted_history_and_allows_any_output_shape(spark):
    def compute_max_drawdown(history):
        trough_to_peak_ratio = (history.close / history.close.cummax()).min()
        return pd.DataFrame(
            {"ticker": history.ticker[:1], "fall": trough_to_peak_ratio}
        )

    bars = make_bars_from_closes(spark, {"A": [4, 8, 2, 16], "B": [3]}).orderBy("close")
    assert dict(
        apply_per_ticker(
            bars, compute_max_drawdown, "ticker STRING, fall DOUBLE"
        ).collect()
    ) == {"A": 0.25, "B": 1}
