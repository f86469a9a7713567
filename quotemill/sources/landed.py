"""Readers for the raw tables delivered by the quote provider and the statistics service."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.folders import Folder

BARS_SCHEMA = (
    "bar_id BIGINT, ticker STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume BIGINT, dividends DOUBLE, stock_splits DOUBLE, fetched_at TIMESTAMP"
)
BAR_LINES_SCHEMA = "line_id BIGINT, ticker STRING, exchange_zone STRING, line STRING"
UNIVERSE_SCHEMA = "ticker STRING, country STRING, ordinal BIGINT"
INDEX_BARS_SCHEMA = "quote_id BIGINT, symbol STRING, date DATE, close DOUBLE"
MACRO_OBS_SCHEMA = "series_id STRING, date DATE, value DOUBLE"


@dataclass(frozen=True)
class LandingZone:
    """A folder with one file or directory per table, named like ``bars.parquet``.

    Every table is read with a declared schema, so nothing is inferred. ``file_format`` is any Spark file
    source; CSV needs a header row, and a field that does not parse becomes null.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    def bars(self) -> DataFrame:
        """Read all delivered versions of the daily stock bars. A higher ``bar_id`` is a newer version."""
        return self._read("bars", BARS_SCHEMA)

    def bar_lines(self) -> DataFrame:
        """Read the raw lines of the latest CSV downloads. A higher ``line_id`` is newer."""
        return self._read("bar_lines", BAR_LINES_SCHEMA)

    def universe(self) -> DataFrame:
        """Read the configured tickers, each with its country list and ordinal position."""
        return self._read("universe", UNIVERSE_SCHEMA)

    def index_bars(self) -> DataFrame:
        """Read daily closing prices for indices, funds, futures and cryptocurrencies."""
        return self._read("index_bars", INDEX_BARS_SCHEMA)

    def macro_obs(self) -> DataFrame:
        """Read macroeconomic observations in long format, dated at the start of each period."""
        return self._read("macro_obs", MACRO_OBS_SCHEMA)

    def location(self, table_name: str) -> Folder:
        """Return the storage location of the given table."""
        return Folder(self.spark, str(self.folder)) / f"{table_name}.{self.file_format}"

    def _read(self, table_name: str, schema: str) -> DataFrame:
        reader = self.spark.read.format(self.file_format).schema(schema)
        if self.file_format == "csv":
            reader = reader.options(header=True, enforceSchema=False, mode="PERMISSIVE")
        return reader.load(self.location(table_name).path)
