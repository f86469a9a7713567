"""Test data builders. All tickers, prices and error pages are synthetic."""

import datetime as dt
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

FIRST_DAY = dt.date(2000, 1, 3)
NAN, INF = math.nan, math.inf

BARS_ARROW_SCHEMA = pa.schema(
    [("bar_id", pa.int64()), ("ticker", pa.string()), ("date", pa.date32())]
    + [(name, pa.float64()) for name in ("open", "high", "low", "close")]
    + [
        ("volume", pa.int64()),
        ("dividends", pa.float64()),
        ("stock_splits", pa.float64()),
    ]
    + [("fetched_at", pa.timestamp("us", "UTC"))]
)


def day(number: int) -> dt.date:
    """Return the date `number` calendar days after the first trading day of 2000."""
    return FIRST_DAY + dt.timedelta(days=number)


def make_raw_bar(
    bar_id: int, ticker: str, date: dt.date, close: float | None, **overrides
) -> dict:
    """Build a raw bar record. Prices default to `close`, and `fetched_at` to the next morning."""
    fetched_at = dt.datetime.combine(date + dt.timedelta(days=1), dt.time(6), dt.UTC)
    defaults = dict.fromkeys(("open", "high", "low", "close"), close) | {
        "volume": 100,
        "fetched_at": fetched_at,
    }
    return (
        {
            "bar_id": bar_id,
            "ticker": ticker,
            "date": date,
            "dividends": 0.0,
            "stock_splits": 0.0,
        }
        | defaults
        | overrides
    )


def make_raw_bars_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from raw bar records."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), BARS_ARROW_SCHEMA))


def make_bars_from_closes(
    spark: SparkSession, closes_by_ticker: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Build clean bars on consecutive days, each with a high-low range of 1 centered on its close."""
    rows = [
        (
            ticker,
            day(offset),
            float(close),
            close + 0.5,
            close - 0.5,
            float(close),
            100.0,
        )
        for ticker, closes in closes_by_ticker.items()
        for offset, close in enumerate(closes)
    ]
    schema = "ticker STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE"
    return spark.createDataFrame(rows, schema)


def write_bars(landing_dir: Path, rows: Iterable[dict]) -> None:
    """Write raw bars to `bars.parquet` in the landing directory."""
    pq.write_table(
        pa.Table.from_pylist(list(rows), BARS_ARROW_SCHEMA),
        landing_dir / "bars.parquet",
    )


def write_edge_case_market_data(landing_dir: Path) -> None:
    """Write all five source tables, covering the edge cases that the jobs must handle."""
    rng = random.Random(7)
    bars = _make_edge_case_bars(rng)
    write_bars(landing_dir, bars)
    universe_tickers = [
        *sorted({row["ticker"] for row in bars} - {"long ", "STRAY"}, reverse=True),
        "NEVER",
    ]
    tables = {
        "universe": [
            {"ticker": ticker, "country": "USA", "ordinal": 3 * index}
            for index, ticker in enumerate(universe_tickers)
        ],
        "index_bars": _make_edge_case_quotes(rng),
        "macro_obs": _make_edge_case_observations(rng),
        "bar_lines": _make_edge_case_lines(),
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), landing_dir / f"{name}.parquet")


def _generate_random_walk(
    rng: random.Random, start_offset: int, n_days: int
) -> list[tuple[dt.date, dict]]:
    """Generate weekday bars with a tick size of 1/8, so that sums are exact in any order and ties occur."""
    bars, close, drift = [], 200.0, 2
    for offset in range(start_offset, start_offset + n_days):
        drift = -drift if rng.random() < 0.02 else drift
        open_price = close + rng.randint(-4, 4) / 8
        close = open_price + (drift + rng.randint(-8, 8)) / 8
        high = max(open_price, close) + rng.randint(0, 5) / 8
        low = min(open_price, close) - rng.randint(0, 5) / 8
        prices = {
            "open": open_price,
            "high": high,
            "low": low,
            "close": close,
            "volume": rng.randint(0, 50) * 100,
        }
        if day(offset).weekday() < 5:
            bars.append((day(offset), prices))
    return bars


def _make_edge_case_bars(rng: random.Random) -> list[dict]:
    histories = {
        "LONG": _generate_random_walk(rng, -200, 760),
        "long ": _generate_random_walk(rng, 0, 60),
        "M&M.NS": _generate_random_walk(rng, 100, 458),
        "ÜBER-B": _generate_random_walk(rng, 0, 300),
        "GAPPY": _generate_random_walk(rng, 0, 560),
        "LATE_RANGE": _generate_random_walk(rng, 440, 120),
        "EARLY_GAP": _generate_random_walk(rng, 0, 120),
        "STRAY": _generate_random_walk(rng, 500, 60),
        "OLD": _generate_random_walk(rng, -200, 100),
        "SHORT": _generate_random_walk(rng, 553, 7),
        "ONE": _generate_random_walk(rng, 7, 1),
        "FLAT": [
            (day(offset), {"close": 16.0, "volume": 0}) for offset in range(400, 558)
        ],
        "EMPTY": [
            (day(0), {"close": None}),
            (day(1), {"close": NAN}),
            (day(2), {"close": INF}),
        ],
    }
    histories["TWIN"] = [
        (date, dict(prices)) for date, prices in histories["LONG"][300:]
    ]
    anomalies_by_ticker = {
        "GAPPY": {
            90: {"open": None},
            150: {"high": NAN},
            200: {"volume": None},
            250: {"low": -INF},
        },
        "ÜBER-B": {
            50: {"close": 0.0},
            95: {"close": -3.0},
            120: {"high": 1.0},
            130: {"volume": 6_000_000_000},
        },
        "LATE_RANGE": {index: {"low": None, "volume": None} for index in range(55)},
        "EARLY_GAP": {1: {"high": None}, 20: {"dividends": NAN}, 30: {"volume": -5}},
    }
    for ticker, anomalies in anomalies_by_ticker.items():
        for index, overrides in anomalies.items():
            histories[ticker][index][1].update(overrides)

    rows = []
    latest_fetched_at = dt.datetime.combine(day(560), dt.time(6), dt.UTC)
    for ticker, history in histories.items():
        for date, prices in history:
            row = make_raw_bar(len(rows), ticker, date, **prices)
            rows.append(
                row | {"fetched_at": latest_fetched_at} if rng.random() < 0.002 else row
            )
            if rng.random() < 0.05:
                rows.append(rows[-1])
            if rng.random() < 0.03:
                rows.append(
                    row | {"bar_id": len(rows), "close": rng.choice([None, NAN])}
                )
            if ticker == "M&M.NS" and rng.random() < 0.01:
                rows.append(
                    row
                    | {
                        "bar_id": len(rows),
                        "close": row["close"] + 1,
                        "fetched_at": latest_fetched_at,
                    }
                )
    rng.shuffle(rows)
    return rows


def _make_edge_case_quotes(rng: random.Random) -> list[dict]:
    rows = []
    for symbol, start_offset, days_per_week in (
        ("^GSPC", -400, 5),
        ("BTC-USD", 200, 7),
        ("GC=F", 0, 4),
        ("^gspc", 0, 7),
    ):
        for date in map(day, range(start_offset, 540)):
            for _ in range(
                rng.choice([0, 2, *[1] * 20]) if date.weekday() < days_per_week else 0
            ):
                close = (
                    rng.choice([None, NAN, 0.0, -1.0])
                    if rng.random() < 0.03
                    else rng.uniform(90, 110)
                )
                rows.append(
                    {
                        "quote_id": -len(rows),
                        "symbol": symbol,
                        "date": date,
                        "close": close,
                    }
                )
    return rows


def _make_edge_case_observations(rng: random.Random) -> list[dict]:
    dates = [day(offset) for offset in range(-400, 550)]
    weekdays = [date for date in dates if date.weekday() < 5]
    month_starts = [date for date in dates if date.day == 1]
    calendars = dict.fromkeys(("DGS1", "DGS5", "DGS10", "dgs1"), weekdays) | {
        "FEDFUNDS": month_starts,
        "CPILFESL": month_starts,
        "GDPPOT": [date for date in month_starts if date.month % 3 == 1],
    }
    rows = []
    for series_id, calendar in calendars.items():
        for date in calendar:
            value = (
                rng.choice([None, NAN, 0.0])
                if rng.random() < 0.1
                else rng.uniform(1, 6)
            )
            rows += [
                {"series_id": series_id, "date": date, "value": value}
            ] * rng.choice([0, 2, *[1] * 12])
    return rows


def _make_edge_case_lines() -> list[dict]:
    lines = [
        (
            "LONG",
            "America/New_York",
            "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits",
        ),
        (
            "LONG",
            "America/New_York",
            "2000-01-04 00:00:00-05:00,1,2,0.5,1.5,100,0.0,0.0",
        ),
        (
            "LONG",
            "America/New_York",
            "2000-01-04 05:00:00+00:00,,NaN,.5,+2.e1,,0.0,0.0",
        ),
        ("LONG", "America/New_York", "2000-01-04 00:00:00-05:00,1,2,0.5,,100,0.0,0.0"),
        (
            "LONG",
            "America/New_York",
            "2003-01-06 00:00:00-05:00,1,2,0.5,1.5,100,0.0,0.0",
        ),
        (
            "M&M.NS",
            "Asia/Kolkata",
            "2000-05-01 18:30:00+00:00,1,2,0.5,-1.5,6000000000,0.0,0.0",
        ),
        ("M&M.NS", "Asia/Kolkata", "2000-02-30 00:00:00+05:30,1,2,0.5,1.5,100,0.0,0.0"),
        (
            "M&M.NS",
            "Asia/Atlantis",
            "2000-05-03 00:00:00+05:30,1,2,0.5,1.5,100,0.0,0.0",
        ),
        ("NEW", "Europe/Berlin", "2000-05-03 00:00:00+02:00,1,2,0.5,1.5,100,0.0,0.0"),
        ("BROKEN", "Europe/Berlin", '<html>"später", 稍后重试\r\n' * 2000),
        ("BROKEN", "Europe/Berlin", ""),
        ("BROKEN", "Europe/Berlin", None),
    ]
    columns = ("line_id", "ticker", "exchange_zone", "line")
    return [
        dict(zip(columns, (line_id, *line), strict=True))
        for line_id, line in enumerate(lines)
    ]
