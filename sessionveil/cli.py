"""Web-session analytics with differentially private releases."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sessionveil.catalog import discover_queries
from sessionveil.operators.resampling import CITY_SHARE
from sessionveil.plans.governance.erasure import erase_withdrawn_visitors
from sessionveil.plans.ingest.feed import run_feed
from sessionveil.plans.layers.gold import run_bronze_to_gold
from sessionveil.privacy import DEFAULT_BUDGET, Budget
from sessionveil.runs import new_run_id, run_folder_name
from sessionveil.session import create_session
from sessionveil.sinks.change_log import ChangeLog
from sessionveil.sinks.messages import FORMATS
from sessionveil.sinks.silver import get_silver_run_table
from sessionveil.sources.bronze import (
    EVENTS_FOLDER,
    LAYOUTS,
    read_bronze,
    stream_bronze,
)
from sessionveil.sources.exports import read_export_files
from sessionveil.storage import Location, resolve_output_folder
from sessionveil.streaming.capture import watch_store
from sessionveil.streaming.overwrites import OverwriteRefresh
from sessionveil.streaming.refresh import POLL_INTERVAL, GoldRefresh


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or create_session()


def _handle_feed(options: argparse.Namespace) -> None:
    spark = _get_or_create_session()
    run_folder = run_folder_name(new_run_id())
    run_feed(
        read_export_files(spark, options.export),
        Location(spark, options.messages) / run_folder,
        resolve_output_folder(spark, options.refused, "refused") / run_folder,
        file_format=options.format,
        draws=options.draws,
        city_share=options.city_share,
        seed=options.seed,
    )


def _handle_run(options: argparse.Namespace) -> None:
    run_bronze_to_gold(
        _get_or_create_session(),
        options.bronze,
        options.silver,
        options.gold,
        layout=options.layout,
        run_id=options.run_id,
        include_exact=not options.private_only,
        budget=Budget(options.epsilon, options.delta),
        honour_consent=options.honour_consent,
    ).show(truncate=False)


def _handle_refresh(options: argparse.Namespace) -> None:
    spark = _get_or_create_session()
    is_files_layout = options.layout == "files"
    uris = (options.bronze, options.silver, options.gold, options.state)
    bronze, silver, gold, state = (Location(spark, uri) for uri in uris)
    refresh = (OverwriteRefresh if is_files_layout else GoldRefresh)(
        silver,
        gold,
        state,
        include_exact=not options.private_only,
        budget=Budget(options.epsilon, options.delta),
        max_runs=options.max_runs,
    )
    if is_files_layout:
        change_log = ChangeLog(state / "changes")
        stream_df = change_log.stream()
        _poll_changes(bronze, change_log, options)
    else:
        stream_df = stream_bronze(spark, options.bronze, options.layout)
    if options.once:
        refresh.drain(stream_df)
    else:
        refresh.start(stream_df, options.every)
        spark.streams.awaitAnyTermination()


def _handle_capture(options: argparse.Namespace) -> None:
    spark = _get_or_create_session()
    _poll_changes(
        Location(spark, options.bronze),
        ChangeLog(Location(spark, options.log)),
        options,
    )
    if not options.once:
        spark.streams.awaitAnyTermination()


def _poll_changes(
    bronze: Location, change_log: ChangeLog, options: argparse.Namespace
) -> None:
    if options.once:
        change_log.poll(bronze, options.folders)
    else:
        watch_store(bronze, change_log, options.every, lambda: options.folders)


def _handle_erase(options: argparse.Namespace) -> None:
    spark = _get_or_create_session()
    bronze_df = read_bronze(spark, options.bronze, options.layout)
    erase_withdrawn_visitors(bronze_df, Location(spark, options.silver)).show(
        truncate=False
    )


def _handle_removable(options: argparse.Namespace) -> None:
    for folder in get_silver_run_table(
        Location(_get_or_create_session(), options.silver)
    ).removable():
        print(folder)


def _handle_query(options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    kwargs = {"output_dir": options.output} if accepts_output_dir else {}
    result_df = query(_get_or_create_session(), options.data, **kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=False)


def _handle_list(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sessionveil", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, summary: str, parents=()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=handler)
        return subparser

    layer_args = argparse.ArgumentParser(add_help=False)
    for layer in ("bronze", "silver", "gold"):
        layer_args.add_argument(f"--{layer}", required=True, metavar="URI")
    layer_args.add_argument(
        "--layout", choices=LAYOUTS, default="files", help="how Bronze is stored"
    )
    layer_args.add_argument(
        "--private-only", action="store_true", help="keep exact values out of Gold"
    )
    layer_args.add_argument("--epsilon", type=float, default=DEFAULT_BUDGET.epsilon)
    layer_args.add_argument("--delta", type=float, default=DEFAULT_BUDGET.delta)

    poll_args = argparse.ArgumentParser(add_help=False)
    poll_args.add_argument(
        "--every", default=POLL_INTERVAL, help="how often to look for files"
    )
    poll_args.add_argument(
        "--once", action="store_true", help="drain the backlog and stop"
    )
    poll_args.add_argument(
        "--folders",
        nargs="+",
        default=[EVENTS_FOLDER],
        help="where to look for single files",
    )

    feed = add_command(
        "feed",
        _handle_feed,
        "resample a session export and publish it as JSON messages",
    )
    feed.add_argument(
        "--export", required=True, metavar="URI", help="JSON Lines file or folder"
    )
    feed.add_argument(
        "--messages", required=True, metavar="URI", help="gets one folder per run"
    )
    feed.add_argument(
        "--refused", metavar="URI", help="where to list the refused files"
    )
    feed.add_argument("--format", choices=FORMATS, default="text")
    feed.add_argument("--draws", type=int, help="default: one per session")
    feed.add_argument("--city-share", type=float, default=CITY_SHARE)
    feed.add_argument("--seed", type=int, default=0)

    run = add_command(
        "run", _handle_run, "build Silver and Gold from all of Bronze", [layer_args]
    )
    run.add_argument("--run-id", help="yyyyMMddHHmmss; default: now, in UTC")
    run.add_argument(
        "--honour-consent", action="store_true", help="leave out withdrawn visitors"
    )

    refresh = add_command(
        "refresh",
        _handle_refresh,
        "keep Silver and Gold up to date",
        [layer_args, poll_args],
    )
    refresh.add_argument(
        "--state", required=True, metavar="URI", help="checkpoint and totals"
    )
    refresh.add_argument(
        "--max-runs", type=int, help="the most Gold runs to spend budget on"
    )

    capture = add_command(
        "capture",
        _handle_capture,
        "log every new or overwritten Bronze file",
        [poll_args],
    )
    capture.add_argument(
        "--bronze", required=True, metavar="URI", help="a store of single files"
    )
    capture.add_argument(
        "--log", required=True, metavar="URI", help="the log and its index"
    )

    erase = add_command(
        "erase", _handle_erase, "erase the visitors who withdrew consent from Silver"
    )
    erase.add_argument("--bronze", required=True, metavar="URI")
    erase.add_argument("--silver", required=True, metavar="URI")
    erase.add_argument(
        "--layout", choices=LAYOUTS, default="files", help="how Bronze is stored"
    )

    removable = add_command(
        "removable", _handle_removable, "list the snapshot folders that are not needed"
    )
    removable.add_argument("--silver", required=True, metavar="URI")

    query = add_command(
        "query", _handle_query, "run a named job or report on a data folder"
    )
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see 'list'"
    )
    query.add_argument(
        "--data", required=True, metavar="URI", help="folder of the input tables"
    )
    query.add_argument(
        "--output", metavar="URI", help="where a job keeps its tables and state"
    )
    query.add_argument("--save", metavar="URI", help="write the result as Parquet")

    add_command("list", _handle_list, "list the named jobs and reports")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sessionveil").setLevel(logging.INFO)
    options.action(options)
