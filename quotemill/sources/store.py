"""Versioned Parquet tables that stay readable during overwrites and upserts.

Plain Parquet has no transactions: an overwrite deletes the old data first, and an interrupted job leaves a partial
table. Here each write goes to a new numbered subfolder and becomes visible only once its commit marker exists::

    price_features/00000001-full/     full snapshot
    price_features/00000002-patch/    rows upserted by key into the versions above
    price_features/00000003-years/    compacted year partitions affected by the patches above
    price_features/00000004-patch/    no commit marker: in progress or interrupted, so ignored

Versions are never deleted. Each table supports only one writer at a time.
"""

import datetime as dt
import json
from collections.abc import Container, Sequence, Set
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.functions.formulas import quoted
from quotemill.operators.joins import split_by_changed_months
from quotemill.sources.folders import Folder, write_parquet

COMMIT_MARKER = "_COMMITTED"
FULL, PATCH, YEARS = "full", "patch", "years"
PARTITION_COLUMN = "calendar_year"


class NotStoredError(LookupError):
    """Raised when the requested table or model has no committed version."""


@dataclass(frozen=True)
class StagedVersion:
    """A table version that has been written but is not yet visible to readers."""

    folder: Folder
    schema: StructType

    def read(self) -> DataFrame:
        """Read the staged rows."""
        return _read_version(self.folder, self.schema)

    def commit(self) -> None:
        """Write the commit marker, making this version visible to readers."""
        self.folder.publish_text(COMMIT_MARKER, self.schema.json())


@dataclass(frozen=True)
class VersionStore:
    """Manages the numbered version folders of a stored table or model."""

    folder: Folder

    def current(self) -> list[Folder]:
        """Return the latest committed snapshot and later active versions, or an empty list if there is no snapshot."""
        active_versions, compacted_years = [], set()
        for name in reversed(self._finished()):
            version = self.folder / name
            if name.endswith(FULL):
                return [version, *reversed(active_versions)]
            if name.endswith(YEARS) and (
                years := _list_partition_years(version) - compacted_years
            ):
                compacted_years |= years
                active_versions.append(version)
            elif name.endswith(PATCH) and not compacted_years:
                active_versions.append(version)
        return []

    def require_current(self) -> list[Folder]:
        """Return the versions from :meth:`current`, raising :class:`NotStoredError` if there are none."""
        active_versions = self.current()
        if not active_versions:
            raise NotStoredError(f"Nothing is stored in {self.folder.path}.")
        return active_versions

    def start(self, version_type: str = FULL) -> Folder:
        """Create the next version folder. Version numbers of uncommitted writes are not reused."""
        version_names = self._started()
        next_number = int(version_names[-1].split("-")[0]) + 1 if version_names else 1
        return self.folder.new_child(f"{next_number:08d}-{version_type}")

    def last_write_finished(self) -> bool:
        """Return whether the latest write was committed, or False if nothing has been written."""
        committed_names = self._finished()
        return bool(committed_names) and committed_names[-1] == self._started()[-1]

    def last_replacement_finished(self) -> bool:
        """Return whether the latest full snapshot was committed, or False if none has been written."""
        snapshot_names = [name for name in self._started() if name.endswith(FULL)]
        return bool(snapshot_names) and snapshot_names[-1] in self._finished()

    def superseded(self) -> list[str]:
        """Return obsolete version paths, which a retention job can delete once existing readers finish."""
        active_paths = [version.path for version in self.current()]
        paths = [(self.folder / name).path for name in self._started()]
        return [
            path
            for path in paths
            if active_paths and path < active_paths[-1] and path not in active_paths
        ]

    def _started(self) -> list[str]:
        return self.folder.find(f"[0-9]*-{{{FULL},{PATCH},{YEARS}}}")

    def _finished(self) -> list[str]:
        return [
            marker.split("/")[0]
            for marker in self.folder.find(f"[0-9]*/{COMMIT_MARKER}")
        ]


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table that supports full overwrites and upserts by ``key``.

    Upserts are merge-on-read and write only the changed rows. After ``max_patches`` upserts, the next one first
    compacts the patches to keep reads cheap. With ``by_year``, the table is partitioned by the year of the ``date``
    column in its key, so reads can prune by year and compaction rewrites only the changed partitions.
    """

    folder: Folder
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    by_year: bool = False
    max_patches: int = 8
    compression: str = "zstd"

    @property
    def versions(self) -> VersionStore:
        return VersionStore(self.folder)

    def exists(self) -> bool:
        """Return whether the table has a committed snapshot."""
        return bool(self.versions.current())

    def read(self, years: Container[int] | None = None) -> DataFrame:
        """Read the current rows. If the table is partitioned by year, ``years`` prunes all other partitions.

        The returned DataFrame is unaffected by later writes.
        """
        versions = self.versions.require_current()
        schema = StructType.fromJson(json.loads(versions[0].read_text(COMMIT_MARKER)))
        base_dfs, patch_dfs, seen_years = [], [], set()
        for version in reversed(versions):
            version_years = (
                _list_partition_years(version)
                if self.by_year and (years is not None or len(versions) > 1)
                else set()
            )
            excluded_years = {
                year
                for year in version_years
                if year in seen_years or years is not None and year not in years
            }
            if version.path.endswith(PATCH):
                patch_dfs.insert(0, _read_version(version, schema, excluded_years))
            else:
                base_dfs.append(_read_version(version, schema, excluded_years))
                seen_years |= version_years
        base_df = reduce(DataFrame.union, base_dfs)
        return (
            merge_changes(base_df, self._newest(patch_dfs), self.key)
            if patch_dfs
            else base_df
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.draft_replacement(df).commit()

    def upsert(self, changes_df: DataFrame) -> None:
        """Update rows with matching keys and insert the rest. Keys in ``changes_df`` must be unique."""
        self.draft_upsert(changes_df).commit()

    def draft_replacement(self, df: DataFrame) -> StagedVersion:
        """Stage a :meth:`replace` for the caller to commit once related writes have succeeded."""
        return self._write(df, FULL)

    def draft_upsert(self, changes_df: DataFrame) -> StagedVersion:
        """Stage an :meth:`upsert` for the caller to commit."""
        if not self.key:
            raise ValueError(f"{self.folder.path} has no key to upsert by.")
        active_versions = self.versions.current()
        if not active_versions:
            return self.draft_replacement(changes_df)
        patches = [
            version for version in active_versions if version.path.endswith(PATCH)
        ]
        if len(patches) >= self.max_patches:
            if not self.by_year:
                self.replace(self.read())
            elif changed_years := set().union(*map(_list_partition_years, patches)):
                self._write(self.read(changed_years), YEARS).commit()
        return self._write(changes_df, PATCH)

    def _write(self, df: DataFrame, version_type: str) -> StagedVersion:
        target = self.versions.start(version_type)
        year_partition = {PARTITION_COLUMN: F.year("date")} if self.by_year else {}
        write_parquet(
            df.withColumns(year_partition),
            target,
            [*year_partition, *self.partition_by],
            self.compression,
        )
        return StagedVersion(target, df.schema)

    def _newest(self, patch_dfs: Sequence[DataFrame]) -> DataFrame:
        if len(patch_dfs) == 1:
            return patch_dfs[0]
        indexed_dfs = [
            patch_df.withColumn("_patch", F.lit(index))
            for index, patch_df in enumerate(patch_dfs)
        ]
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_patch"))
        )
        union_df = reduce(DataFrame.unionByName, indexed_dfs)
        return (
            union_df.withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_patch", "_age")
        )


def merge_changes(
    base_df: DataFrame, changes_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Upsert ``changes_df`` into ``base_df`` by ``key_columns``, preserving the column order of ``base_df``.

    If the key includes ticker and date, only the months in which a ticker changed go through the anti join.
    """
    if {"ticker", "date"} <= set(key_columns):
        base_df, other_months_df = split_by_changed_months(base_df, changes_df)
        unchanged_df = other_months_df.unionByName(
            base_df.join(
                changes_df.select(*key_columns), list(key_columns), "left_anti"
            )
        )
        return unchanged_df.unionByName(changes_df)
    unchanged_df = base_df.join(
        changes_df.select(*key_columns), list(key_columns), "left_anti"
    )
    return unchanged_df.selectExpr(*map(quoted, base_df.columns)).unionByName(
        changes_df
    )


def years_from(start_year: int) -> range:
    """Return the range of years from ``start_year`` onward, inclusive."""
    return range(start_year, dt.MAXYEAR + 1)


def _list_partition_years(version: Folder) -> set[int]:
    return {int(name.split("=")[1]) for name in version.find(f"{PARTITION_COLUMN}=*")}


def _read_version(
    version: Folder, schema: StructType, excluded_years: Set[int] = frozenset()
) -> DataFrame:
    df = version.spark.read.schema(schema).parquet(version.path)
    if excluded_years:
        df = df.filter(
            f"{PARTITION_COLUMN} NOT IN ({', '.join(map(str, sorted(excluded_years)))})"
        )
    return (
        df if df.columns == schema.names else df.selectExpr(*map(quoted, schema.names))
    )
