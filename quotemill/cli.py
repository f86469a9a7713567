"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quotemill.ml.forest import ForestSettings
from quotemill.plans import downloads, exploration, incremental, refresh, research
from quotemill.plans.maintenance import IncrementalTable
from quotemill.plans.warehouse import Warehouse
from quotemill.session import create_cluster_session, create_local_session
from quotemill.sources.folders import Folder
from quotemill.sources.landed import BAR_LINES_SCHEMA, BARS_SCHEMA, LandingZone
from quotemill.sources.store import NotStoredError
from quotemill.streaming import jobs, views
from quotemill.streaming.inbox import read_inbox

MAINTAINED_TABLES: dict[str, Callable[[Warehouse], IncrementalTable]] = {
    "price_features": lambda warehouse: incremental.maintained_price_features(
        warehouse, warehouse.universe.read()
    ),
    "carried_indicators": incremental.maintained_indicators,
    "portfolio_average": lambda warehouse: views.portfolio_average(
        warehouse, warehouse.universe.read()
    ),
    "latest_signals": views.latest_signals,
    "latest_scores": views.latest_scores,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print its summary and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    spark = (
        create_local_session(options.local)
        if options.local
        else create_cluster_session()
    )
    try:
        summary_df = options.job(spark, Warehouse.at(spark, options.warehouse), options)
    except NotStoredError as error:
        print(error, file=sys.stderr)
        return 1
    if summary_df is not None:
        summary_df.show(truncate=False)
    return 0


def _run_refresh(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """Ingest, build features, train and score; print the latest top and bottom picks."""
    stages = refresh.RefreshStages(options.ingest, options.transform, options.train)
    landing_zone = LandingZone(spark, options.landed, options.format)
    inbox = options.inbox and Folder(spark, options.inbox)
    picks_df = refresh.run(
        landing_zone,
        warehouse,
        stages,
        _build_forest_settings(options),
        inbox,
        options.inbox_format,
    )
    return picks_df.orderBy(picks_df.report.desc(), "position")


def _run_explore(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """Store the profile, distribution and correlation reports of the feature table."""
    return exploration.write_exploration_reports(warehouse).orderBy("report")


def _run_tune(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """Print the test precision for 60 combinations of tree depth and forest size."""
    research.tune(warehouse)
    return warehouse.report("tuning_matrix").read().orderBy("max_depth")


def _run_trial(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """Fit a forest without storing it; print its test precision and its ten latest leaders."""
    return research.trial_leaderboard(warehouse, _build_forest_settings(options))


def _run_merge(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """Merge downloads into the stored daily bars, and bring the stock table up to date with them."""
    if options.start_from:
        downloads.merge_bars(LandingZone(spark, options.start_from).bars(), warehouse)
    downloads.merge_downloads(
        Folder(spark, options.inbox), warehouse, options.inbox_format
    )
    return (
        downloads.with_provenance(warehouse.daily_bars.read())
        .groupBy("action")
        .count()
        .orderBy("action")
    )


def _run_update(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> None:
    """Apply landed bars to a stored table, recomputing only what they change."""
    MAINTAINED_TABLES[options.table](warehouse).apply(
        LandingZone(spark, options.landed, options.format).bars()
    )


def _run_stream(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> None:
    """Keep a table current from the files that arrive in an inbox."""
    inbox = Folder(spark, options.inbox)
    if options.table == "line_tally":
        lines_df = read_inbox(inbox, BAR_LINES_SCHEMA, "json", options.files_per_batch)
        jobs.wait_for(*jobs.stream_downloads(lines_df, warehouse, options.interval))
        return
    bars_df = read_inbox(inbox, BARS_SCHEMA, "parquet", options.files_per_batch)
    if options.table == "current_bars":
        jobs.wait_for(jobs.stream_current_bars(bars_df, warehouse, options.interval))
    else:
        jobs.wait_for(
            jobs.stream_into(
                bars_df, MAINTAINED_TABLES[options.table](warehouse), options.interval
            )
        )


def _build_forest_settings(options: argparse.Namespace) -> ForestSettings:
    return ForestSettings(
        options.trees, options.max_depth, options.seed, options.max_training_rows
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--warehouse",
        required=True,
        help="folder for stored tables, the model and reports",
    )
    common_parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )

    landing_parser = argparse.ArgumentParser(add_help=False)
    landing_parser.add_argument(
        "--landed", required=True, help="folder with the landed tables"
    )
    landing_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json", "orc"]
    )

    forest_parser = argparse.ArgumentParser(add_help=False)
    forest_parser.add_argument("--trees", type=int, default=ForestSettings.trees)
    forest_parser.add_argument(
        "--max-depth", type=int, default=ForestSettings.max_depth
    )
    forest_parser.add_argument("--seed", type=int, default=ForestSettings.seed)
    forest_parser.add_argument(
        "--max-training-rows", type=int, default=ForestSettings.max_training_rows
    )

    inbox_parser = argparse.ArgumentParser(add_help=False)
    inbox_parser.add_argument(
        "--inbox-format", default="json", choices=downloads.INBOX_FORMATS
    )

    parser = argparse.ArgumentParser(
        prog="quotemill", description="Daily market analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, dest="command")

    def add_command(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser, *parents],
            help=job.__doc__,
            description=job.__doc__,
        )
        subparser.set_defaults(job=job)
        return subparser

    refresh_parser = add_command(
        "refresh", _run_refresh, landing_parser, forest_parser, inbox_parser
    )
    refresh_parser.add_argument(
        "--inbox", help="folder of fresh downloads to merge first"
    )
    for stage in ("ingest", "transform", "train"):
        refresh_parser.add_argument(
            f"--no-{stage}",
            dest=stage,
            action="store_false",
            help="load this stage instead",
        )
    add_command("explore", _run_explore)
    add_command("tune", _run_tune)
    add_command("trial", _run_trial, forest_parser)
    merge_parser = add_command("merge", _run_merge, inbox_parser)
    merge_parser.add_argument("--inbox", required=True, help="folder of downloads")
    merge_parser.add_argument(
        "--start-from",
        metavar="LANDED",
        help="first merge the bars of this landed folder",
    )
    add_command("update", _run_update, landing_parser).add_argument(
        "table", choices=list(MAINTAINED_TABLES)
    )
    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument(
        "table", choices=["current_bars", "line_tally", *MAINTAINED_TABLES]
    )
    stream_parser.add_argument(
        "--inbox",
        required=True,
        help="folder of Parquet bars; for line_tally, of JSON lines",
    )
    stream_parser.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, stop once the inbox is worked off",
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    return parser
