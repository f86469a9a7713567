"""Tests for reading landing zone files, parsing provider lines, and storing tables."""

import datetime as dt
import os
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from quotemill.sources.folders import Folder, materialize, create_scratch_folder
from quotemill.sources.landed import LandingZone
from quotemill.sources.store import NotStoredError, StoredTable

TIMESTAMP = "2024-01-02 00:00:00+05:30"
# Synthetic provider lines, most of them deliberately malformed.
EXPECTED_STATUS_BY_LINE = {
    f"{TIMESTAMP},1,2,0.5,1.5,100,0,0": "ok",
    f"{TIMESTAMP},,NaN,-.5,1E+2,7.,0,0": "ok",
    "2024-01-01 18:30:00+00:00,1,2,0.5,1.5,100,0,0": "ok",
    "2024-01-02 13:29:59-05:00,1,2,0.5,1.5,100,0,0": "ok",
    f"{TIMESTAMP},1,2,0.5,NaN,100,0,0": "no_close",
    f"{TIMESTAMP},,,,,,,": "no_close",
    "Date,Open": "header",
    "date,Open,High,Low,Close,Volume,Dividends,Stock Splits": "malformed",
    f"{TIMESTAMP},1,2,0.5,1.5,100,0": "malformed",
    f"{TIMESTAMP},1,2,0.5,1,5,100,0,0": "malformed",
    f"{TIMESTAMP},1,2,0.5,1.5,100,0,0\n": "malformed",
    f"{TIMESTAMP},1,2,0.5, 1.5,100,0,0": "malformed",
    f'{TIMESTAMP},1,2,0.5,"1.5",100,0,0': "malformed",
    f"{TIMESTAMP},1,2,0.5,1.5d,100,0,0": "malformed",
    f"{TIMESTAMP},1,2,0.5,nan,100,0,0": "malformed",
    f"{TIMESTAMP},1,2,0.5,Infinity,100,0,0": "malformed",
    f"{TIMESTAMP},1e999,2,0.5,1.5,100,0,0": "malformed",
    f"{TIMESTAMP},1,2,0.5,१,100,0,0": "malformed",
    "2023-02-29 00:00:00+05:30,1,2,0.5,1.5,100,0,0": "malformed",
    "2024-01-02 24:00:00+05:30,1,2,0.5,1.5,100,0,0": "malformed",
    "2024-01-02 00:00:00+05:99,1,2,0.5,1.5,100,0,0": "malformed",
    "2024-01-02,1,2,0.5,1.5,100,0,0": "malformed",
    "": "malformed",
    None: "malformed",
}


def test_landing_zone_csv_applies_schema_and_reads_invalid_field_as_null(
    spark, tmp_path
):
    (tmp_path / "macro_obs.csv").write_text(
        "series_id,date,value\nDGS1,2000-01-03,6.09\nDGS1,2000-01-17,.\n"
    )
    rows = (
        LandingZone(spark, str(tmp_path), "csv").macro_obs().orderBy("date").collect()
    )
    assert [tuple(row) for row in rows] == [
        ("DGS1", dt.date(2000, 1, 3), 6.09),
        ("DGS1", dt.date(2000, 1, 17), None),
    ]


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert create_scratch_folder(spark, "test").path.startswith(checkpoint_dir)
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3), "test").inputFiles()
    )


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        Folder(spark, str(tmp_path / "table")),
        key=["id"],
        partition_by=["kind"],
        max_patches=2,
    )


def make_df(spark, *rows):
    return spark.createDataFrame(rows, "kind STRING, id INT, value DOUBLE")


def collect_sorted_rows(df):
    return sorted((tuple(row) for row in df.collect()), key=lambda row: row[1])


def test_reading_missing_table_raises_not_stored_error(table):
    assert not table.exists()
    with pytest.raises(NotStoredError, match="Nothing is stored"):
        table.read()


def test_replace_does_not_duplicate_rows_or_affect_existing_readers(spark, table):
    table.replace(make_df(spark, ("a", 1, 1.0)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", snapshot_df.value + 1))
    assert collect_sorted_rows(snapshot_df) == [("a", 1, 1.0)]
    assert collect_sorted_rows(table.read()) == [("a", 1, 2.0)]
    assert [Path(path).name for path in table.versions.superseded()] == [
        "00000001-full"
    ]


def test_empty_table_preserves_columns(spark, table):
    table.replace(make_df(spark))
    assert table.read().columns == ["kind", "id", "value"]
    assert table.read().isEmpty()


def test_read_returns_latest_upsert_before_and_after_compaction(spark, table):
    expected = {}
    for step in range(5):
        changes = [
            ("ab"[step % 2], 0, None if step == 2 else float(step)),
            ("a", step + 1, 0.0),
        ]
        table.upsert(make_df(spark, *changes))
        expected.update({row[1]: row for row in changes})
        assert collect_sorted_rows(table.read()) == list(expected.values())
        assert len(table.versions.current()) <= 1 + table.max_patches


def test_compaction_rewrites_only_changed_year_partitions(spark, tmp_path):
    table = StoredTable(
        Folder(spark, str(tmp_path)), key=["date"], by_year=True, max_patches=2
    )
    expected = {dt.date(year, 1, 1): 0 for year in range(2000, 2004)}
    table.replace(spark.createDataFrame(list(expected.items()), "date DATE, value INT"))
    for step, year in enumerate([2001, 2003, 2003, 2003, 2003, 2004, 2003], start=1):
        changes = {dt.date(year, 1, 1): step, dt.date(year, 2, step): step}
        table.upsert(
            spark.createDataFrame(list(changes.items()), "date DATE, value INT")
        )
        expected |= changes
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert dict(table.read([2003]).collect()) == {
        date: value for date, value in expected.items() if date.year == 2003
    }
    years_per_version = [
        [name[-4:] for name in version.find("*=*")]
        for version in table.versions.current()
    ]
    assert years_per_version == [
        ["2000", "2001", "2002", "2003"],
        ["2001", "2003"],
        ["2003", "2004"],
        ["2003"],
    ]
    assert len(table.versions.superseded()) == 7


def test_failed_write_preserves_existing_rows_and_can_be_retried(spark, table):
    table.replace(make_df(spark, ("a", 1, 1.0)))
    changes_df = make_df(spark, ("a", 1, 5.0), ("a", 2, 6.0))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.upsert(changes_df.filter("id = 1 OR raise_error('stopped') IS NULL"))
    assert not table.versions.last_write_finished()
    assert collect_sorted_rows(table.read()) == [("a", 1, 1.0)]
    table.upsert(changes_df)
    assert table.versions.last_write_finished()
    assert collect_sorted_rows(table.read()) == [("a", 1, 5.0), ("a", 2, 6.0)]
