"""Daily pipeline: ingest, transform, train, score and select picks, storing the output of each stage."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.ml.forest import BuyModel, ForestSettings
from quotemill.ml.inputs import model_input
from quotemill.operators.bars import (
    BAR_KEY,
    MEASURES,
    filter_to_universe,
    union_panels,
    with_listing,
)
from quotemill.operators.features import feature_table
from quotemill.operators.indices import index_features
from quotemill.operators.macro import macro_features
from quotemill.operators.prices import price_features, build_stock_table
from quotemill.operators.ranking import bottom_picks, daily_rank, top_picks
from quotemill.plans.downloads import merge_downloads, with_merged_downloads
from quotemill.plans.parallel import run_side_by_side
from quotemill.plans.warehouse import Warehouse
from quotemill.sources.folders import Folder
from quotemill.sources.landed import (
    BARS_SCHEMA,
    INDEX_BARS_SCHEMA,
    MACRO_OBS_SCHEMA,
    UNIVERSE_SCHEMA,
    LandingZone,
)
from quotemill.sources.store import StagedVersion, NotStoredError, StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshStages:
    """Which stages to rebuild. The output of a disabled stage is loaded from the warehouse instead."""

    ingest: bool = True
    transform: bool = True
    train: bool = True


def refresh_sources(landing_zone: LandingZone, warehouse: Warehouse) -> None:
    """Rebuild the daily bars and the stock, index and macro tables, and snapshot the universe.

    Previously merged downloads are preserved, and later incremental updates build on these bars.
    Tables are committed only after all are staged, so a failed write leaves the stored tables unchanged.
    A table whose rebuild is empty keeps its previous version.
    """

    def stage_table(table: StoredTable, df: DataFrame) -> list[StagedVersion]:
        staged = table.draft_replacement(df)
        if staged.read().isEmpty():
            log.warning("Nothing to store in %s.", table.folder.path)
            return []
        return [staged]

    def stage_stock_tables() -> list[StagedVersion]:
        staged_bars = warehouse.daily_bars.draft_replacement(
            with_merged_downloads(landing_zone.bars(), warehouse)
        )
        universe_bars = filter_to_universe(
            staged_bars.read().select(*BAR_KEY, *MEASURES), landing_zone.universe()
        )
        staged_stocks = stage_table(
            warehouse.price_features, price_features(universe_bars)
        )
        # If the stock table keeps its previous version, keep the matching source bars too.
        return (
            [staged_bars, *staged_stocks]
            if staged_stocks or not warehouse.price_features.exists()
            else []
        )

    writes = [
        lambda: stage_table(warehouse.universe, landing_zone.universe()),
        stage_stock_tables,
        lambda: stage_table(
            warehouse.index_features, index_features(landing_zone.index_bars())
        ),
        lambda: stage_table(
            warehouse.macro_features, macro_features(landing_zone.macro_obs())
        ),
    ]
    for staged in chain.from_iterable(
        run_side_by_side(landing_zone.spark, lambda write: write(), writes)
    ):
        staged.commit()


def ingest(
    landing_zone: LandingZone,
    warehouse: Warehouse,
    downloads: Folder | None,
    inbox_format: str,
) -> None:
    """Merge the downloads folder, if given, then rebuild the source tables.

    Downloads are merged first so they reach an existing stock table even if the landed tables cannot be read.
    """
    if downloads:
        merge_downloads(downloads, warehouse, inbox_format)
    refresh_sources(landing_zone, warehouse)


def get_source_status(warehouse: Warehouse) -> DataFrame:
    """Report the stock, index and macro tables as ``loaded`` or ``missing``, with row counts and date ranges."""

    def get_table_status(table: StoredTable) -> DataFrame:
        exists = table.exists()
        df = (
            table.read()
            if exists
            else warehouse.folder.spark.createDataFrame([], "date DATE")
        )
        return df.agg(
            F.lit("loaded" if exists else "missing").alias("status"),
            F.count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )

    statuses = {
        "price_features": get_table_status(warehouse.price_features),
        "index_features": get_table_status(warehouse.index_features),
        "macro_features": get_table_status(warehouse.macro_features),
    }
    return union_panels(statuses, label="table_name")


def load_sources(warehouse: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the stock, index and macro tables.

    A missing table is treated as empty. For example, a missing macro table yields all-null macro columns.
    """
    create_empty_df = partial(warehouse.folder.spark.createDataFrame, [])

    def read_or_empty(
        table: StoredTable, empty_factory: Callable[[], DataFrame]
    ) -> DataFrame:
        if table.exists():
            return table.read()
        log.warning("Nothing is stored in %s; going on without it.", table.folder.path)
        return empty_factory()

    prices = read_or_empty(
        warehouse.price_features,
        lambda: build_stock_table(
            create_empty_df(BARS_SCHEMA), create_empty_df(UNIVERSE_SCHEMA)
        ),
    )
    indices = read_or_empty(
        warehouse.index_features,
        lambda: index_features(create_empty_df(INDEX_BARS_SCHEMA)),
    )
    macro = read_or_empty(
        warehouse.macro_features,
        lambda: macro_features(create_empty_df(MACRO_OBS_SCHEMA)),
    )
    return prices, indices, macro


def refresh_features(warehouse: Warehouse) -> None:
    """Rebuild the feature table from the stored sources. A duplicate key in any source fails the job."""
    warehouse.feature_table.replace(feature_table(*load_sources(warehouse)))


def refresh_model(
    warehouse: Warehouse, settings: ForestSettings = ForestSettings()
) -> BuyModel:
    """Fit the forest on the train and validation splits of the stored feature table, and save the model."""
    return BuyModel.train(
        model_input(warehouse.feature_table.read()), settings, folder=warehouse.model
    )


def refresh_scores(warehouse: Warehouse, model: BuyModel) -> None:
    """Score every bar in the stored feature table, rank tickers within each date, and store the result."""
    features = warehouse.feature_table.read()
    scores = model.score(model_input(features), in_batches=True)
    scores_with_listing = with_listing(
        scores, warehouse.universe.read(), keep_unlisted=True
    )
    warehouse.scores.replace(
        daily_rank(
            scores_with_listing,
            ticker_count=features.select("ticker").distinct().count(),
        )
    )


def get_latest_picks(warehouse: Warehouse) -> DataFrame:
    """Return the ``top`` and ``bottom`` reports: the three best and worst stored scores on the latest dates."""
    scores = warehouse.scores.read().drop("score_rank")
    picks = union_panels(
        {"top": top_picks(scores), "bottom": bottom_picks(scores)}, label="report"
    )
    return picks.select(
        "report", "position", "date", "score_rank", "ticker", "close", "score"
    )


def run(
    landing_zone: LandingZone,
    warehouse: Warehouse,
    stages: RefreshStages = RefreshStages(),
    settings: ForestSettings = ForestSettings(),
    downloads: Folder | None = None,
    inbox_format: str = "json",
) -> DataFrame:
    """Refresh the warehouse from the landed tables and any new downloads, and return :func:`get_latest_picks`.

    The picks are also stored as the ``latest_picks`` report. If ingestion fails, the run falls back to the stored
    sources. The feature table is rebuilt if its last write was interrupted, even when its stage is disabled.
    Raises ``NotStoredError`` if a stage can be neither built nor loaded.
    """
    ingest_error = None
    if stages.ingest:
        try:
            ingest(landing_zone, warehouse, downloads, inbox_format)
        except (PySparkException, Py4JJavaError) as error:
            log.warning(
                "The ingest failed; falling back to the stored sources: %s", error
            )
            ingest_error = error
    if not warehouse.price_features.exists():
        raise NotStoredError(
            f"There is neither fresh nor stored data for any ticker in {warehouse.folder.path}. "
            f"Check the tables in {landing_zone.folder} and run again with the ingest switched on."
        ) from ingest_error

    if stages.transform or not warehouse.feature_table.versions.last_write_finished():
        log.info("Building the feature table.")
        refresh_features(warehouse)
    log.info("Training the model." if stages.train else "Loading the model.")
    model = (
        refresh_model(warehouse, settings)
        if stages.train
        else BuyModel.load(warehouse.model)
    )
    refresh_scores(warehouse, model)
    picks_table = warehouse.report("latest_picks")
    picks_table.replace(get_latest_picks(warehouse))
    return picks_table.read()
