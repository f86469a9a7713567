"""Ingest the provider's CSV downloads and merge them into the stored bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.formulas import with_formulas
from quotemill.operators.bars import BAR_KEY, MEASURES
from quotemill.operators.joins import sparse_left_join
from quotemill.plans.incremental import maintained_price_features
from quotemill.plans.maintenance import VERSION_COLUMNS, upsert_bars, get_versioned_bars
from quotemill.plans.warehouse import Warehouse
from quotemill.sources.folders import Folder, materialize
from quotemill.sources.provider_csv import (
    MALFORMED,
    NUMBER_FIELDS,
    OK,
    parse_lines,
    read_downloads,
    read_lines,
)
from quotemill.sources.store import StoredTable

# Numbered lines as JSON records or CSV rows, or raw provider files partitioned by ticker and exchange time zone.
INBOX_FORMATS = ("json", "csv", "raw")


def ingest_downloads(
    inbox: Folder, warehouse: Warehouse, inbox_format: str = "json"
) -> DataFrame:
    """Parse and upsert the lines in the inbox, and return them with their parse status.

    The output is written in one pass, partitioned by status: ``status=ok`` holds valid typed bars and
    ``status=malformed`` holds quarantined lines. The upsert key is ``line_id``, so ingesting numbered lines is
    idempotent. Lines from ``raw`` files get ids above the highest stored id, so they are treated as the latest.
    """
    table = parsed_lines_table(warehouse)
    if inbox_format == "raw":
        max_line_id = (
            table.read().agg(F.max("line_id")).first()[0] if table.exists() else None
        )
        lines = read_downloads(inbox, max_line_id or 0)
    else:
        lines = read_lines(inbox, inbox_format)
    staged_upsert = table.draft_upsert(parse_lines(lines))
    staged_upsert.commit()
    return staged_upsert.read()


def parsed_lines_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of all lines ingested by :func:`ingest_downloads`."""
    return warehouse.table("parsed_lines", key=["line_id"], partition_by=["status"])


def get_accepted_bars(parsed_df: DataFrame) -> DataFrame:
    """Return the well-formed lines that have a close, as typed bars."""
    return parsed_df.filter(F.col("status") == OK).select(
        "line_id", *BAR_KEY, *NUMBER_FIELDS
    )


def get_quarantined_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their full text, using the input schema so they can be reingested."""
    malformed_df = parsed_df.filter(F.col("status") == MALFORMED)
    return malformed_df.select(
        "line_id", "ticker", "exchange_zone", F.col("rejected_line").alias("line")
    )


def with_merged_downloads(raw_bars: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Combine the latest version of each raw bar with all previously merged downloads, which take precedence."""
    bars = get_versioned_bars(raw_bars)
    if not warehouse.daily_bars.exists():
        return bars
    combined_df = bars.unionByName(
        warehouse.daily_bars.read().filter("line_id IS NOT NULL")
    )
    prefer_download_exprs = [
        F.max_by(name, F.col("line_id").isNotNull()).alias(name) for name in MEASURES
    ]
    return combined_df.groupBy(*BAR_KEY).agg(
        *prefer_download_exprs, *(F.max(name).alias(name) for name in VERSION_COLUMNS)
    )


def merge_bars(updates: DataFrame, warehouse: Warehouse) -> None:
    """Upsert landed bars or accepted lines into the daily bars, and refresh the stock table if it exists."""
    if warehouse.price_features.exists():
        maintained_price_features(warehouse, warehouse.universe.read()).apply(updates)
    else:
        upsert_bars(updates, warehouse.daily_bars)


def merge_downloads(
    inbox: Folder, warehouse: Warehouse, inbox_format: str = "json"
) -> None:
    """Ingest the inbox and upsert the latest valid line for each ticker and date.

    A merged line overwrites all measures, even with nulls. An older line never replaces a newer one, so inboxes
    can be merged in any order and more than once. An interrupted merge is safe to rerun.
    """
    merge_bars(
        get_accepted_bars(ingest_downloads(inbox, warehouse, inbox_format)), warehouse
    )


def with_provenance(daily_bars: DataFrame) -> DataFrame:
    """Add ``source`` (``stored`` or ``download``) and the merge ``action`` (``kept``, ``inserted`` or ``updated``)."""
    provenance_exprs = {
        "source": "if(line_id IS NULL, 'stored', 'download')",
        "action": "CASE WHEN line_id IS NULL THEN 'kept' WHEN bar_id IS NULL THEN 'inserted' ELSE 'updated' END",
    }
    return with_formulas(daily_bars, provenance_exprs)


def with_source(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the ``source`` of the underlying bar to each row derived from the daily bars."""
    downloaded_df = with_provenance(
        warehouse.daily_bars.read().filter("line_id IS NOT NULL")
    ).select(*BAR_KEY, "source")
    return sparse_left_join(df, materialize(downloaded_df, "downloaded")).fillna(
        "stored", "source"
    )
