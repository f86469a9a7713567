"""Named warehouse tables shared between jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from quotemill.operators.bars import BAR_KEY
from quotemill.sources.folders import Folder, create_scratch_folder
from quotemill.sources.store import StoredTable


@dataclass(frozen=True)
class Warehouse:
    """Root folder for all stage outputs, the model and the reports."""

    folder: Folder

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Warehouse":
        """Return the warehouse at ``path``, which must be accessible to all executors but need not exist yet."""
        return cls(Folder(spark, path))

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on shared storage that is deleted when the application exits."""
        return cls(create_scratch_folder(spark, "warehouse"))

    def table(
        self, name: str, key: Sequence[str] = (), partition_by: Sequence[str] = ()
    ) -> StoredTable:
        """Return the table with the given name."""
        return StoredTable(self.folder / name, key, partition_by)

    def bar_table(self, name: str) -> StoredTable:
        """Return the named table, keyed by ticker and date and partitioned by year."""
        return StoredTable(self.folder / name, BAR_KEY, by_year=True)

    def report(self, name: str) -> StoredTable:
        """Return the report table with the given name."""
        return self.table(f"reports/{name}")

    @property
    def universe(self) -> StoredTable:
        return self.table("universe", ["ticker"])

    @property
    def daily_bars(self) -> StoredTable:
        """The landed and downloaded bars that ``price_features`` was built from."""
        return self.bar_table("daily_bars")

    @property
    def price_features(self) -> StoredTable:
        return self.bar_table("price_features")

    @property
    def index_features(self) -> StoredTable:
        return self.table("index_features", ["date"])

    @property
    def macro_features(self) -> StoredTable:
        return self.table("macro_features", ["date"])

    @property
    def feature_table(self) -> StoredTable:
        """Always overwritten and read in full, so it is unpartitioned to avoid sorting wide rows by year on write."""
        return self.table("feature_table", BAR_KEY)

    @property
    def model(self) -> Folder:
        return self.folder / "model"

    @property
    def scores(self) -> StoredTable:
        return self.bar_table("scores")
