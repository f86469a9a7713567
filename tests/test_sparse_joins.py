"""Tests that sparse changes to a large table of bars shuffle only the affected months."""

import pytest

from quotemill.operators import joins
from quotemill.plans.downloads import with_source
from quotemill.plans.maintenance import get_changed_bars
from quotemill.sources.store import merge_changes


@pytest.fixture(scope="module")
def bars(spark):
    """Return 300 daily bars for each of ten tickers."""
    columns = [
        "string(id % 10) AS ticker",
        "date_add('2001-01-01', int(id DIV 10)) AS date",
        "1D AS close",
    ]
    return spark.range(3000).selectExpr(
        *columns, "id AS bar_id", "bigint(NULL) AS line_id"
    )


@pytest.fixture(scope="module")
def changes(bars):
    """Return downloaded bars that restate the first day of ticker 0 and add a new ticker."""
    columns = [
        "if(bar_id = 0, ticker, 'new') AS ticker",
        "date",
        "2D AS close",
        "bar_id",
        "bar_id AS line_id",
    ]
    return bars.filter("bar_id < 2").selectExpr(*columns)


def uses_bitmap_filter(df, capsys):
    df.explain()
    return "bit_or" in capsys.readouterr().out


def test_merge_joins_only_changed_months(bars, changes, capsys):
    assert [
        split_df.count() for split_df in joins.split_by_changed_months(bars, changes)
    ] == [31, 2969]
    merged_df = merge_changes(bars, changes, ["ticker", "date"])
    assert uses_bitmap_filter(merged_df, capsys)
    assert sorted(merged_df.collect()) == sorted(
        bars.filter("bar_id > 0").union(changes).collect()
    )


def test_bitmap_collisions_do_not_drop_or_duplicate_rows(bars, monkeypatch):
    monkeypatch.setattr(joins, "BITMAP_WORDS", 1)
    sparse_df = bars.filter("bar_id % 97 = 0").selectExpr(
        "ticker", "date", "true AS found"
    )
    expected_df = bars.join(sparse_df, ["ticker", "date"], "left")
    assert sorted(joins.sparse_left_join(bars, sparse_df).collect()) == sorted(
        expected_df.collect()
    )


def test_sources_are_looked_up_only_in_months_with_downloads(
    bars, changes, warehouse, capsys
):
    warehouse.daily_bars.replace(changes)
    with_source_df = with_source(bars, warehouse)
    assert uses_bitmap_filter(with_source_df, capsys)
    assert dict(with_source_df.groupBy("source").count().collect()) == {
        "download": 1,
        "stored": 2999,
    }


def test_change_detection_compares_only_months_with_incoming_bars(
    bars, changes, capsys
):
    changed_df = get_changed_bars(changes.drop("bar_id"), bars)
    assert uses_bitmap_filter(changed_df, capsys)
    assert sorted(changed_df.select("ticker", "bar_id", "line_id").collect()) == [
        ("0", 0, 0),
        ("new", None, 1),
    ]


@pytest.mark.parametrize("buckets", [1, joins.TICKER_BUCKETS])
def test_bars_before_start_date_are_dropped_despite_bucket_collisions(
    spark, bars, monkeypatch, buckets
):
    monkeypatch.setattr(joins, "TICKER_BUCKETS", buckets)
    starts_df = spark.sql(
        "VALUES ('0', DATE '2001-10-27'), ('1', DATE '2001-01-11'), ('2', NULL) AS t(ticker, start)"
    )
    for lookup_df, full_history_counts in (
        (starts_df, {"2": 300}),
        (starts_df.dropna(), {}),
    ):
        counts_df = (
            joins.join_from_dates(bars, lookup_df, "start").groupBy("ticker").count()
        )
        assert dict(counts_df.collect()) == {"0": 1, "1": 290, **full_history_counts}
