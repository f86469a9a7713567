"""Tests for the daily run, research jobs and CLI, using synthetic market data and a small random forest."""

import shutil

import pyarrow.parquet as pq
import pytest

from quotemill import cli
from quotemill.plans import refresh
from quotemill.sources.landed import LandingZone
from tests.comparison import assert_same_rows


def collect_source_statuses(warehouse):
    return {
        row.table_name: (row.status, row.row_count)
        for row in refresh.get_source_status(warehouse).collect()
    }


def test_refresh_fails_with_clear_error_without_fresh_or_stored_data(
    spark, tmp_path, capsys
):
    assert (
        cli.main(
            [
                "refresh",
                "--landed",
                str(tmp_path / "none"),
                "--warehouse",
                str(tmp_path / "empty"),
            ]
        )
        == 1
    )
    assert "neither fresh nor stored data" in capsys.readouterr().err


def test_raw_download_is_upserted_into_price_features_and_persists_after_refresh(
    spark, warehouse, odd_dir, tmp_path
):
    landing_zone = LandingZone(spark, odd_dir)
    refresh.refresh_sources(landing_zone, warehouse)
    latest_bar = (
        warehouse.price_features.read()
        .orderBy("date", "ticker", ascending=False)
        .first()
    )
    for index, factor in enumerate((3, 2)):
        path = (
            tmp_path
            / f"raw-{index}"
            / f"ticker={latest_bar.ticker}"
            / "exchange_zone=UTC"
            / "today.csv"
        )
        path.parent.mkdir(parents=True)
        path.write_text(
            f"Date,Open\n2031-01-06 00:00:00+00:00,1,2,1,{factor * latest_bar.close},100,0,0\n"
        )
        inbox_args = ["--inbox", str(path.parents[2]), "--inbox-format", "raw"]
        assert (
            cli.main(["merge", *inbox_args, "--warehouse", warehouse.folder.path]) == 0
        )
    merged_df = warehouse.price_features.read()
    assert [
        (row.ticker, row.growth_1d) for row in merged_df.filter("year = 2031").collect()
    ] == [(latest_bar.ticker, 2.0)]
    refresh.refresh_sources(landing_zone, warehouse)
    assert_same_rows(warehouse.price_features.read().toArrow(), merged_df.toArrow())


def test_feature_table_is_written_unpartitioned(odd_warehouse):
    files = odd_warehouse.feature_table.read().inputFiles()
    assert len({path.rpartition("/")[0] for path in files}) == 1
