"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from quotemill.operators import joins
from quotemill.operators.features import with_technical_features
from quotemill.queries import candles, exploration, indicators, panels, ranking


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan):
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", key) for key in reversed(keys)]


def test_all_features_share_one_shuffle_by_ticker_after_deduplication(
    spark, small_dir, plan_of
):
    plan = plan_of(with_technical_features(panels.build_stock_df(spark, small_dir)))
    assert extract_shuffle_keys(plan) == ["ticker, date", "ticker"]
    assert "partial_max_by" in plan and "SortAggregate" not in plan
    assert plan.count("+- Sort ") == 1
    (udf_inputs,) = re.findall(r"ArrowEvalPython \[run\(struct\((.*?)\)", plan)
    assert "more fields" not in udf_inputs and udf_inputs.count("#") == 10


def test_per_ticker_histograms_reuse_input_scan_and_shuffle(spark, small_dir, plan_of):
    plan = plan_of(exploration.future_growth_histogram(spark, small_dir))
    assert plan.count("FileScan parquet [bar_id") == 1
    assert extract_shuffle_keys(plan) == ["ticker, date", "ticker"]


def test_non_broadcast_universe_join_adds_no_shuffle_of_bars(spark, small_dir, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(panels.build_stock_df(session, small_dir))
    assert "Broadcast" not in plan
    assert sorted(extract_shuffle_keys(plan)) == ["ticker", "ticker", "ticker, date"]


@pytest.mark.parametrize(
    "query", [indicators.indicator_stochastic, candles.candle_signal_outcomes]
)
def test_window_formulas_use_no_python_udfs(spark, small_dir, plan_of, query):
    assert not re.search("Arrow|Python|Pandas", plan_of(query(spark, small_dir)))


def test_ticker_lookup_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, plan_of
):
    plan = plan_of(
        exploration.ticker_history(spark, small_dir, "ABC").select("position", "close"),
        "formatted",
    )
    assert (
        "EqualTo(ticker,ABC)" in plan and "GreaterThanOrEqual(date,2000-01-01)" in plan
    )
    assert (
        "ReadSchema: struct<bar_id:bigint,ticker:string,date:date,close:double>" in plan
    )


@pytest.mark.parametrize(
    "query", [ranking.top_picks, ranking.bottom_picks, ranking.top_pick_hit_rate]
)
def test_ranking_reports_apply_window_group_limit_before_shuffle(
    spark, small_dir, plan_of, query
):
    assert re.search(
        r"WindowGroupLimit \[date.*Partial", plan_of(query(spark, small_dir))
    )


@pytest.mark.parametrize(
    "query", [exploration.distinct_tickers, exploration.volatility_density]
)
def test_global_aggregates_avoid_cross_joins_and_global_windows(
    spark, small_dir, plan_of, query
):
    assert not re.search(
        "NestedLoop|Cartesian|Window ", plan_of(query(spark, small_dir))
    )


def test_validated_join_adds_broadcast_hint_only_within_size_limit(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_CELLS", 100)
    for n_rows, expect_hint in ((100, True), (101, False)):
        joined_df = joins.validated_left_join(
            spark.range(5), spark.range(n_rows), ["id"]
        )
        assert ("strategy=broadcast" in plan_of(joined_df, "extended")) == expect_hint


def test_duplicate_key_check_shuffles_once_and_scales_partitions_with_row_count(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "KEYS_PER_TASK", 10)
    duplicate_keys_df = joins.find_duplicate_keys(
        spark.range(130).selectExpr("id % 129 AS key", "id"), ["key"], "id"
    )
    assert extract_shuffle_keys(plan_of(duplicate_keys_df)) == ["key"]
    assert duplicate_keys_df.rdd.getNumPartitions() == 13
    assert duplicate_keys_df.collect() == [(0, 2, 2)]


@pytest.mark.parametrize(
    "query",
    [
        exploration.describe_features_approx,
        exploration.correlation_extremes,
        exploration.column_profile,
    ],
)
def test_single_pass_queries_compute_indicators_once_without_materializing_bars(
    spark, small_dir, plan_of, query
):
    result = query(spark, small_dir)
    assert plan_of(result).count("ArrowEvalPython") == 1
    assert not any("calendar_year=" in path for path in result.inputFiles())
