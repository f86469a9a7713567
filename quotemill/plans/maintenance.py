"""Incremental table maintenance that matches a full rebuild as new, late and restated bars arrive.

Each table stores the source bars it was built from. An update detects new or changed bars, recomputes
only the affected rows and upserts them. The source bars are committed last, which makes updates
idempotent: an interrupted update can be retried, and repeating a completed one is a no-op.
"""

import datetime as dt
from collections.abc import Callable, Container, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.formulas import with_formulas
from quotemill.operators.bars import BAR_KEY, MEASURES, get_latest_bars, filter_since
from quotemill.operators.joins import split_by_changed_months
from quotemill.sources.store import NotStoredError, StoredTable, merge_changes

# Columns that order the versions of a bar, by precedence. A downloaded bar supersedes any landed bar.
VERSION_COLUMNS = ("line_id", "bar_id")


@dataclass(frozen=True)
class BarUpdate:
    """The ``changed`` bars of an update and their ``years``; ``changed`` is ``None`` for a full rebuild.

    ``bars(years)`` returns all current bars for the given years, or for every year if passed ``None``.
    """

    bars: Callable[[Container[int] | None], DataFrame]
    changed: DataFrame | None = None
    years: frozenset[int] | None = None
    cleanup: ExitStack = field(default_factory=ExitStack)

    def on_changed_dates(self) -> DataFrame:
        """Return all bars on dates with at least one changed bar."""
        bars = self.bars(self.years)
        return (
            bars
            if self.changed is None
            else bars.join(self.changed.select("date").distinct(), "date", "left_semi")
        )

    def changed_spans(self) -> DataFrame:
        """Return the ``_first_change`` and ``_last_change`` dates for each changed ticker."""
        return self.changed.groupBy("ticker").agg(
            F.min("date").alias("_first_change"), F.max("date").alias("_last_change")
        )

    def histories(self, tickers: DataFrame) -> DataFrame:
        """Return all bars for the given tickers. No year partitions are read if ``tickers`` is empty."""
        return self.bars(() if tickers.isEmpty() else None).join(
            tickers.select("ticker"), "ticker", "left_semi"
        )

    def held(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the update ends, so Spark knows its size and can broadcast it if it is small."""
        self.cleanup.callback(df.persist().unpersist)
        return df


@dataclass(frozen=True)
class IncrementalTable:
    """A stored table paired with the function that computes the rows to upsert for an update.

    Source bars are stored with only the required ``measures``, and only from ``start`` onward if it is set.
    They are written under the table's own folder unless a ``source`` table is given.
    """

    table: StoredTable
    recompute: Callable[[BarUpdate], DataFrame]
    measures: Sequence[str] = MEASURES
    start: dt.date | None = None
    source: StoredTable | None = None

    def read(self) -> DataFrame:
        """Read the table without its internal state columns, which are prefixed with an underscore."""
        df = self.table.read()
        return df.drop(*(name for name in df.columns if name.startswith("_")))

    def apply(self, incoming_bars: DataFrame) -> None:
        """Update the table from landed bars or downloaded lines, which may be late, duplicated or stale.

        Runs a full rebuild if the table was never built or its last rebuild was interrupted. Raises
        ``NotStoredError`` if the table exists but its source bars are missing.
        """
        bars_table = self.source or StoredTable(
            self.table.folder / "applied_bars", BAR_KEY, by_year=True
        )
        if self.table.exists() and not bars_table.exists():
            raise NotStoredError(
                f"{self.table.folder.path} lacks the bars that it was built from; rebuild it first."
            )
        input_bars = incoming_bars.select(
            *BAR_KEY, *self.measures, _get_version_column(incoming_bars)
        )
        input_bars = filter_since(input_bars, self.start) if self.start else input_bars
        if self.table.versions.last_replacement_finished():
            upsert_bars(
                input_bars,
                bars_table,
                before_commit=lambda update: self.table.upsert(self.recompute(update)),
            )
        else:
            upsert_bars(input_bars, bars_table)
            self.table.replace(
                self.recompute(
                    BarUpdate(
                        lambda years: bars_table.read(years).drop(*VERSION_COLUMNS)
                    )
                )
            )


def upsert_bars(
    incoming_bars: DataFrame,
    bars_table: StoredTable,
    before_commit: Callable[[BarUpdate], None] | None = None,
) -> None:
    """Upsert incoming bars that are new or newer than their stored version. Skip the write if nothing changed.

    Only the year partitions covered by the incoming bars are read.
    """
    if not bars_table.exists():
        bars_table.replace(get_versioned_bars(incoming_bars))
        return
    with ExitStack() as cleanup:
        changes = (
            get_changed_bars(
                incoming_bars, bars_table.read(_collect_years(incoming_bars))
            )
            .hint("rebalance")
            .persist()
        )
        cleanup.callback(changes.unpersist)
        if not (changed_years := _collect_years(changes)):
            return
        staged = bars_table.draft_upsert(changes)
        staged_bars = staged.read().drop(*VERSION_COLUMNS)

        def read_merged_bars(years: Container[int] | None) -> DataFrame:
            year_filter = F.year("date").isin(
                [year for year in changed_years if years is None or year in years]
            )
            return merge_changes(
                bars_table.read(years).drop(*VERSION_COLUMNS),
                staged_bars.filter(year_filter),
                BAR_KEY,
            )

        if before_commit:
            before_commit(
                BarUpdate(read_merged_bars, staged_bars, changed_years, cleanup)
            )
        staged.commit()


def get_versioned_bars(incoming_bars: DataFrame) -> DataFrame:
    """Deduplicate landed bars or downloaded lines, adding the missing one of :data:`VERSION_COLUMNS` as null."""
    version_column = _get_version_column(incoming_bars)
    missing_columns = {
        name: "bigint(NULL)" for name in VERSION_COLUMNS if name != version_column
    }
    return with_formulas(
        get_latest_bars(incoming_bars, version_column), missing_columns
    )


def get_changed_bars(incoming_bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest incoming bars that are missing from ``stored`` or newer than their stored version.

    A downloaded bar inherits the ``bar_id`` of the bar it replaces. Stored keys are first filtered to the
    incoming tickers and months, so an update scans all of them but shuffles only the matching ones.
    """
    join_key = list(BAR_KEY)
    stored_versions, _ = split_by_changed_months(
        stored.select(*join_key, F.struct(*VERSION_COLUMNS).alias("_stored")),
        incoming_bars,
    )
    joined = get_versioned_bars(incoming_bars).join(stored_versions, join_key, "left")
    changed_bars = joined.filter(
        F.col("_stored").isNull() | (F.struct(*VERSION_COLUMNS) > F.col("_stored"))
    )
    return changed_bars.withColumn(
        "bar_id", F.coalesce("bar_id", "_stored.bar_id")
    ).drop("_stored")


def _get_version_column(df: DataFrame) -> str:
    return next(name for name in VERSION_COLUMNS if name in df.columns)


def _collect_years(df: DataFrame) -> frozenset[int]:
    return frozenset(df.agg(F.collect_set(F.year("date"))).first()[0])
