"""Command-line interface for running jobs from a scheduler."""

import argparse
import os
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablewatch.operators.staging import filter_complete_names
from tablewatch.plans import ingest, profile, replay, upkeep
from tablewatch.plans.refresh import refresh
from tablewatch.plans.store import Store
from tablewatch.schemas import FILE_COLUMNS, INBOX_COLUMNS, SPEC_COLUMNS
from tablewatch.session import build_session
from tablewatch.sources.allow_list import read_allow_list
from tablewatch.sources.jdbc import scan_live_stats
from tablewatch.sources.log_table import scan_log
from tablewatch.sources.manifest import read_manifest
from tablewatch.sources.parquet import as_live_view, as_log, read_with_schema

# JDBC options that are read from the environment, so that they stay out of process listings.
_CREDENTIAL_ENV_VARS = {
    "user": "TABLEWATCH_JDBC_USER",
    "password": "TABLEWATCH_JDBC_PASSWORD",
}

Job = Callable[[SparkSession, Store, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    args.job(
        build_session(),
        Store(args.store, args.namespace, args.current_origin, args.history_origin),
        args,
    )


def _run_load(spark: SparkSession, store: Store, args: argparse.Namespace) -> None:
    ingest.load_lines(
        read_with_schema(spark, args.inbox, INBOX_COLUMNS), store, args.load_id
    )


def _run_profile(spark: SparkSession, store: Store, args: argparse.Namespace) -> None:
    specs = read_with_schema(spark, args.specs, SPEC_COLUMNS)
    files = read_with_schema(spark, args.files, FILE_COLUMNS)
    manifest_tables = (
        filter_complete_names(read_manifest(spark, args.manifest))
        if args.manifest
        else None
    )
    profile.log_registered_table_stats(
        specs, files, store, args.now, listed=manifest_tables
    )


def _run_refresh(spark: SparkSession, store: Store, args: argparse.Namespace) -> None:
    if args.jdbc_url:
        credentials = {
            option: os.environ[name]
            for option, name in _CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        live_stats = scan_live_stats(
            spark, args.jdbc_url, args.live, renames=dict(args.rename), **credentials
        )
    else:
        live_stats = as_live_view(_read_source(spark, args.live), dict(args.rename))
    refresh(live_stats, store, read_allow_list(spark, args.allow_list), now=args.now)


def _run_refresh_batch(
    spark: SparkSession, store: Store, args: argparse.Namespace
) -> None:
    allow_list = read_allow_list(spark, args.allow_list)
    refresh(
        _log(spark, store, args), store, allow_list, "replay", args.batch_id, args.now
    )


def _run_catch_up(spark: SparkSession, store: Store, args: argparse.Namespace) -> None:
    log = (
        _log(spark, store, args) if args.log else replay.read_pending_log(spark, store)
    )
    replay.catch_up(log, store, read_allow_list(spark, args.allow_list))


def _run_backfill(spark: SparkSession, store: Store, args: argparse.Namespace) -> None:
    replay.backfill(
        _log(spark, store, args),
        store,
        read_allow_list(spark, args.allow_list),
        args.until,
    )


def _run_change_allow_list(
    spark: SparkSession, store: Store, args: argparse.Namespace
) -> None:
    old_allow_list, new_allow_list = (
        read_allow_list(spark, path) for path in (args.old_allow_list, args.allow_list)
    )
    upkeep.change_allow_list(
        _log(spark, store, args), store, old_allow_list, new_allow_list, args.now
    )


def _run_maintenance(
    spark: SparkSession, store: Store, args: argparse.Namespace
) -> None:
    if args.roll_back_to:
        upkeep.roll_back(spark, store, args.roll_back_to)
    elif args.repair:
        upkeep.repair(spark, store)
    elif args.archive_until:
        upkeep.archive(spark, store, args.archive_until)
    else:
        upkeep.recluster(spark, store)


def _log(spark: SparkSession, store: Store, args: argparse.Namespace) -> DataFrame:
    return (
        as_log(_read_source(spark, args.log), dict(args.rename))
        if args.log
        else scan_log(spark, store.log)
    )


def _read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read ``source`` as a Parquet path if it contains a slash or ends in .parquet, otherwise as a catalog table."""
    return (
        spark.read.parquet(source)
        if "/" in source or source.endswith(".parquet")
        else spark.table(source)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablewatch",
        description="Monitor table statistics and keep their history.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    time_kwargs = {"type": datetime.fromisoformat, "metavar": "UTC_TIME"}

    def add_command(name: str, job: Job, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--store", required=True, help="folder of the store's tables"
        )
        subparser.add_argument(
            "--namespace",
            default=Store.namespace,
            help="catalog namespace of the store's tables",
        )
        subparser.add_argument(
            "--current-origin", help="existing current table to start from"
        )
        subparser.add_argument(
            "--history-origin", help="existing history to start from"
        )
        return subparser

    load_cmd = add_command(
        "load", _run_load, "Validate collector lines and append them to the log."
    )
    load_cmd.add_argument(
        "--inbox", required=True, help="Parquet table of collector lines"
    )
    load_cmd.add_argument(
        "--load-id", help="name of the load; a load of that name is not made twice"
    )

    profile_cmd = add_command(
        "profile",
        _run_profile,
        "Profile registered tables from their file listing into the log.",
    )
    profile_cmd.add_argument(
        "--specs", required=True, help="Parquet table of registered tables"
    )
    profile_cmd.add_argument(
        "--files", required=True, help="Parquet table of their files"
    )
    profile_cmd.add_argument(
        "--manifest",
        help="JSON file or folder that lists the tables to log; all by default",
    )

    refresh_cmd = add_command(
        "refresh",
        _run_refresh,
        "Stage the live view, upsert the current table and snapshot the history.",
    )
    refresh_cmd.add_argument(
        "--live",
        required=True,
        help="Parquet path or name of the live view, in the catalog or database",
    )
    refresh_cmd.add_argument(
        "--jdbc-url",
        help=f"database to read; credentials come from {', '.join(_CREDENTIAL_ENV_VARS.values())}",
    )

    batch_cmd = add_command(
        "refresh-batch",
        _run_refresh_batch,
        "Like refresh, with one batch of the log as the source.",
    )
    batch_cmd.add_argument("--batch-id", required=True, help="id of the batch")

    catch_up_cmd = add_command(
        "catch-up",
        _run_catch_up,
        "Replay the log's pending batches onto the current table and history.",
    )
    backfill_cmd = add_command(
        "backfill",
        _run_backfill,
        "Replay the whole log; can be stopped and resumed at any point.",
    )
    backfill_cmd.add_argument(
        "--until", **time_kwargs, help="stop after the last batch that ends by then"
    )

    upkeep_mode = add_command(
        "upkeep", _run_maintenance, "Rewrite the history in one sorted piece."
    ).add_mutually_exclusive_group()
    upkeep_mode.add_argument(
        "--repair", action="store_true", help="also close gaps and overlaps"
    )
    upkeep_mode.add_argument(
        "--archive-until",
        **time_kwargs,
        help="also move versions that ended by then to the archive",
    )
    upkeep_mode.add_argument(
        "--roll-back-to",
        **time_kwargs,
        help="also undo all later runs, in the current table too",
    )

    allow_list_cmd = add_command(
        "change-allow-list",
        _run_change_allow_list,
        "Catch up, add the past of new schemas, retire others.",
    )
    allow_list_cmd.add_argument(
        "--old-allow-list", required=True, help="the schemas that were monitored so far"
    )

    for timestamped_cmd in (profile_cmd, refresh_cmd, batch_cmd, allow_list_cmd):
        timestamped_cmd.add_argument(
            "--now", **time_kwargs, help="run time; the present by default"
        )
    for replay_cmd in (batch_cmd, catch_up_cmd, backfill_cmd, allow_list_cmd):
        replay_cmd.add_argument(
            "--log",
            help="Parquet path or catalog name of the log; the store's own by default",
        )
    for staging_cmd in (
        refresh_cmd,
        batch_cmd,
        catch_up_cmd,
        backfill_cmd,
        allow_list_cmd,
    ):
        staging_cmd.add_argument(
            "--allow-list",
            required=True,
            help="monitored schemas by group, as Parquet or .json",
        )
        staging_cmd.add_argument(
            "--rename",
            nargs=2,
            action="append",
            default=[],
            metavar=("THEIRS", "OURS"),
            help="rename a source column",
        )
    return parser
