"""Command-line interface. Commands exit with code 1 on a failed check so schedulers can detect it."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import os
import time
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail import registry
from shoptrail.plans import (
    backfill,
    compaction,
    daily,
    erasure,
    gate,
    publish,
    recovery,
    restate,
    sales,
    transform,
    user_totals,
)
from shoptrail.quality import lines
from shoptrail.reports import dashboard, status
from shoptrail.schemas import USERS
from shoptrail.session import object_store_options, start_session
from shoptrail.sources import files
from shoptrail.sources.database import DatabaseWarehouse
from shoptrail.sources.lake import Lake
from shoptrail.sources.metastore import CatalogWarehouse
from shoptrail.sources.scratch import create_local_dataframe
from shoptrail.sources.warehouse import ParquetWarehouse, WritableWarehouse
from shoptrail.streaming import behaviour, ingest, metrics

STREAM_JOBS = {
    "silver": ingest.SilverStream,
    "retention": ingest.RetentionMonitor,
    "unique-events": ingest.EventDeduplicator,
    "daily-users": metrics.DailyActiveUsers,
    "sales": metrics.ProductSales,
    "hourly-funnel": metrics.HourlyFunnel,
    "trending": metrics.TrendingProducts,
    "visits": behaviour.Visits,
    "abandoned-carts": behaviour.AbandonedCarts,
}

# Credentials are read only from the environment so they never appear in the process list.
OBJECT_STORE_ENV_VARS = (
    "AWS_ENDPOINT_URL",
    "AWS_ACCESS_KEY_ID",
    "AWS_SECRET_ACCESS_KEY",
)
DATABASE_ENV_VARS = {"user": "SHOPTRAIL_DB_USER", "password": "SHOPTRAIL_DB_PASSWORD"}

MAX_DISPLAY_ROWS = 1_000


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Transform a day's raw files into the silver and gold layers."""
    transform.transform(_build_lake(spark, args), [args.date])


def _run_quality_gate(spark: SparkSession, args: Namespace) -> bool:
    """Check that a day's bronze-to-silver retention meets the threshold."""
    results = gate.check_retention(
        _build_lake(spark, args), [args.date], args.min_retention
    )
    _write_or_show(gate.retention_report(spark, results), args.output)
    return results[0].passed


def _publish(spark: SparkSession, args: Namespace) -> bool:
    """Overwrite a date in the warehouse with its gold data."""
    warehouse = _build_warehouse(spark, args)
    loads = publish.publish(_build_lake(spark, args), warehouse, [args.date])
    _write_or_show(publish.load_report(warehouse, loads), args.output)
    return all(load.status != "rejected" for load in loads)


def _run(spark: SparkSession, args: Namespace) -> bool:
    """Run the daily pipeline end to end: silver, quality gate, gold and publish."""
    lake = _build_lake(spark, args)
    run_log = backfill.RunLog(spark, args.run_log or lake.run_log_path)
    warehouse = _build_warehouse(spark, args)
    options = _build_run_options(args)
    [report] = backfill.run_and_record(lake, warehouse, run_log, [args.date], options)
    _write_or_show(daily.stage_report(spark, [report]), args.output)
    return report.status == "published"


def _backfill(spark: SparkSession, args: Namespace) -> bool:
    """Backfill all incomplete dates in a range. Rerun the command to resume."""
    lake = _build_lake(spark, args)
    run_log = backfill.RunLog(spark, args.run_log or lake.run_log_path)
    deadline = time.monotonic() + 60 * args.max_minutes
    options = _build_run_options(
        args, should_stop=lambda stage, days: time.monotonic() > deadline
    )
    result = backfill.backfill(
        lake,
        _build_warehouse(spark, args),
        run_log,
        args.first,
        args.last,
        options,
        args.dates_per_step,
    )
    missing_days = backfill.undelivered(lake, args.first, args.last)
    outcome_by_day = {
        day: backfill.Outcome(day, "undelivered") for day in missing_days
    } | run_log.outcomes()
    outcomes = [
        outcome_by_day[day]
        for day in sorted(outcome_by_day)
        if args.first <= day <= args.last
    ]
    _write_or_show(
        create_local_dataframe(spark, outcomes, backfill.OUTCOME_COLUMNS), args.output
    )
    return bool(result) and {outcome.status for outcome in outcomes} == {"published"}


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine a day's raw lines that produce no silver row, and count them by reason."""
    lake = _build_lake(spark, args)
    lines.quarantine(lake, lines.numbered_lines(lake, [args.date]))
    quarantined_df = lake.quarantine.read(filter(lake.quarantine.has, [args.date]))
    _write_or_show(
        quarantined_df.groupBy("reason").count().orderBy("reason"), args.output
    )


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Replay lines that were quarantined because the producer renamed a key."""
    lake = _build_lake(spark, args)
    days = list(
        recovery.replay_quarantine(lake, dict(args.alias) or recovery.KEY_ALIASES)
    )
    results = gate.check_retention(lake, days, args.min_retention)
    _write_or_show(gate.retention_report(spark, results), args.output)


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Apply user erasure requests to the lake and restate the gold layer."""
    changes_df = erasure.erase_users(
        _build_lake(spark, args), spark.read.parquet(args.requests)
    )
    _write_or_show(changes_df.orderBy("run_date"), args.output)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the silver layer."""
    lake = _build_lake(spark, args)
    compaction.compact_silver(lake, args.file_rows)
    _write_or_show(compaction.file_counts(lake).orderBy("run_date"), args.output)


def _late_sales(spark: SparkSession, args: Namespace) -> None:
    """Merge a day's late-arriving purchases into earlier dates of a Parquet warehouse."""
    warehouse = _build_warehouse(spark, args)
    if not isinstance(warehouse, ParquetWarehouse):
        raise ValueError(
            "late sales can only be merged into a warehouse that is a folder"
        )
    sales.LateSales(warehouse).apply(_build_lake(spark, args).records([args.date]))


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Merge a day's records into the silver and daily users tables partitioned by event date."""
    restate.EventDateTables(spark, args.root).take_in(
        _build_lake(spark, args).records([args.date])
    )


def _user_totals(spark: SparkSession, args: Namespace) -> None:
    """Merge a day's records into the per-user lifetime totals."""
    totals = user_totals.UserTotals(spark, files.join(args.root, "user_totals"))
    totals.apply(_build_lake(spark, args).records([args.date]), [args.date])


def _status(spark: SparkSession, args: Namespace) -> bool:
    """Show the warehouse's row counts and a preview of its daily users."""
    warehouse = _build_warehouse(spark, args)
    counts_df = status.table_row_counts(warehouse)
    _write_or_show(counts_df, args.output)
    _write_or_show(status.preview_users(warehouse))
    return counts_df.filter("error IS NOT NULL").isEmpty()


def _history(spark: SparkSession, args: Namespace) -> None:
    """Show the latest run outcome for each date, newest first."""
    run_log = backfill.RunLog(
        spark, args.run_log or _build_lake(spark, args).run_log_path
    )
    _write_or_show(run_log.report().orderBy("run_date", ascending=False), args.output)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show the dashboard metrics for a date."""
    page_df = dashboard.dashboard_page(_build_warehouse(spark, args), args.on)
    _write_or_show(page_df.orderBy("panel", "position"), args.output)


def _trend(spark: SparkSession, args: Namespace) -> None:
    """Show active user and event counts for each loaded date, oldest first."""
    _write_or_show(
        dashboard.users_trend(_build_warehouse(spark, args).read(USERS)), args.output
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against the three warehouse tables."""
    _write_or_show(
        _build_warehouse(spark, args).query(args.statement, dict(args.param)),
        args.output,
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as files land in the lake."""
    job = STREAM_JOBS[args.job](spark, args.root, args.state_partitions)
    lake = _build_lake(spark, args)
    if args.every and not args.batch_files:
        job.watch(job.start(job.arrivals(lake), processingTime=f"{args.every} seconds"))
        return
    job.follow(lake, args.batch_files)
    while args.every:
        time.sleep(args.every)
        job.follow(lake, args.batch_files)
    _write_or_show(job.finish() if args.finish else job.read(), args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a registered query against a folder of input tables."""
    _write_or_show(registry.queries()[args.name](spark, args.tables), args.output)


LAKE_LAYERS = ("bronze", "silver", "gold")
LAKE_OPTIONS = ("--lake", *(f"--{layer}" for layer in LAKE_LAYERS))
STORAGE_OPTIONS = (*LAKE_OPTIONS, "--warehouse")
RUN_OPTIONS = (
    "--min-retention",
    "--retries",
    "--retry-seconds",
    "--run-log",
    "--output",
)
BACKFILL_OPTIONS = ("--dates-per-step", "--max-minutes")
STREAM_OPTIONS = (
    "--every",
    "--batch-files",
    "--state-partitions",
    "--finish",
    "--output",
)

# Maps each command to its handler, followed by the arguments it accepts.
COMMANDS = {
    "transform": (_transform, *LAKE_OPTIONS, "--date"),
    "gate": (_run_quality_gate, *LAKE_OPTIONS, "--date", "--min-retention", "--output"),
    "publish": (_publish, *STORAGE_OPTIONS, "--date", "--output"),
    "run": (_run, *STORAGE_OPTIONS, "--date", *RUN_OPTIONS),
    "backfill": (
        _backfill,
        *STORAGE_OPTIONS,
        "--first",
        "--last",
        *RUN_OPTIONS,
        *BACKFILL_OPTIONS,
    ),
    "quarantine": (_quarantine, *LAKE_OPTIONS, "--date", "--output"),
    "replay": (_replay, *LAKE_OPTIONS, "--alias", "--min-retention", "--output"),
    "erase": (_erase, *LAKE_OPTIONS, "--requests", "--output"),
    "compact": (_compact, *LAKE_OPTIONS, "--file-rows", "--output"),
    "late-sales": (_late_sales, *STORAGE_OPTIONS, "--date"),
    "restate": (_restate, *LAKE_OPTIONS, "--date", "--root"),
    "user-totals": (_user_totals, *LAKE_OPTIONS, "--date", "--root"),
    "status": (_status, "--warehouse", "--output"),
    "history": (_history, *LAKE_OPTIONS, "--run-log", "--output"),
    "dashboard": (_dashboard, "--warehouse", "--on", "--output"),
    "trend": (_trend, "--warehouse", "--output"),
    "sql": (_sql, "statement", "--warehouse", "--param", "--output"),
    "stream": (_stream, "job", *LAKE_OPTIONS, "--root", *STREAM_OPTIONS),
    "query": (_query, "name", "--tables", "--output"),
}


def _build_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(
        spark, args.lake, bronze=args.bronze, silver=args.silver, gold=args.gold
    )


def _build_warehouse(spark: SparkSession, args: Namespace) -> WritableWarehouse:
    scheme, _, location = args.warehouse.partition(":")
    if scheme == "catalog":
        return CatalogWarehouse(spark, location)
    if scheme == "jdbc":
        credentials = {
            key: os.getenv(env_var) for key, env_var in DATABASE_ENV_VARS.items()
        }
        properties = {key: value for key, value in credentials.items() if value}
        return DatabaseWarehouse(spark, args.warehouse, properties)
    return ParquetWarehouse(spark, args.warehouse)


def _build_run_options(
    args: Namespace, should_stop: Callable | None = None
) -> daily.RunOptions:
    retry_delay = dt.timedelta(seconds=args.retry_seconds)
    return daily.RunOptions(args.min_retention, args.retries, retry_delay, should_stop)


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _parse_date(text: str) -> dt.date:
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a date like 2026-06-19"
        ) from None


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _argument_specs() -> dict[str, dict]:
    def location_arg(env_var: str, help_text: str) -> dict:
        default = os.environ.get(env_var)
        return {
            "default": default,
            "required": not default,
            "help": f"{help_text} (or ${env_var})",
        }

    def numeric_arg(default: float, help_text: str) -> dict:
        return {
            "type": type(default),
            "default": default,
            "help": f"{help_text} ({default})",
        }

    defaults = daily.RunOptions()
    return {
        "--lake": {
            **location_arg("SHOPTRAIL_LAKE", "the lake's Hadoop URI"),
            "required": False,
        },
        **{
            f"--{layer}": {"help": f"another root than {layer}/ in the lake"}
            for layer in LAKE_LAYERS
        },
        "--warehouse": location_arg(
            "SHOPTRAIL_WAREHOUSE", "a folder, a JDBC URL or catalog:DATABASE"
        ),
        "--tables": location_arg("SHOPTRAIL_TABLES", "the folder of input tables"),
        "--date": {"type": _parse_date, "required": True, "help": "the run date"},
        "--first": {
            "type": _parse_date,
            "required": True,
            "help": "the first run date",
        },
        "--last": {"type": _parse_date, "required": True, "help": "the last run date"},
        "--on": {"type": _parse_date, "help": "the date to show (the newest)"},
        "--min-retention": numeric_arg(
            defaults.min_retention_pct, "the percentage that silver must keep"
        ),
        "--retries": numeric_arg(
            defaults.retries, "how often a failed stage is tried again"
        ),
        "--retry-seconds": numeric_arg(
            defaults.retry_delay.seconds, "the wait before trying again"
        ),
        "--dates-per-step": numeric_arg(
            backfill.DATES_PER_BATCH, "how many dates run together"
        ),
        "--max-minutes": numeric_arg(
            float("inf"), "stop before the next stage after this long"
        ),
        "--run-log": {"help": "the folder of recorded outcomes (runs/ in gold)"},
        "--output": {
            "help": f"write all rows to this new Parquet folder, not {MAX_DISPLAY_ROWS} here"
        },
        "--param": {
            "type": _parse_key_value,
            "action": "append",
            "default": [],
            "help": "NAME=VALUE",
        },
        "--alias": {
            "type": _parse_key_value,
            "action": "append",
            "default": [],
            "help": "FIELD=KEY",
        },
        "--requests": {
            "required": True,
            "help": "a Parquet table with each user_id to erase",
        },
        "--file-rows": numeric_arg(compaction.MAX_FILE_ROWS, "the most rows in a file"),
        "--root": {
            "required": True,
            "help": "the folder of the job's tables and progress",
        },
        "--every": {
            "type": int,
            "help": "keep running, with a batch every so many seconds",
        },
        "--batch-files": {
            "type": int,
            "help": "work off a backlog in batches of so many files",
        },
        "--state-partitions": {
            "type": int,
            "help": "fixed by the first start (one per core)",
        },
        "--finish": {
            "action": "store_true",
            "help": "also store the rows that are still waiting",
        },
        "statement": {"help": "Spark SQL, with :NAME for each parameter"},
        "job": {"choices": STREAM_JOBS},
        "name": {"choices": registry.queries(), "metavar": "name"},
    }


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    arg_specs = _argument_specs()
    for name, (handler, *arg_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
        )
        subparser.set_defaults(handler=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    query_help = (
        f"  {name}\n      {_docstring_summary(query)}"
        for name, query in registry.queries().items()
    )
    subparsers.choices["query"].epilog = "\n".join(["queries:", *query_help])
    subparsers.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. An existing SparkSession is reused and left running."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "lake" in args and not (
        args.lake or all(getattr(args, layer) for layer in LAKE_LAYERS)
    ):
        parser.error("give --lake, or --bronze, --silver and --gold")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    existing_session = SparkSession.getActiveSession()
    options = object_store_options(*map(os.environ.get, OBJECT_STORE_ENV_VARS))
    spark = existing_session or start_session(f"shoptrail {args.command}", options)
    try:
        return 1 if args.handler(spark, args) is False else 0
    finally:
        if not existing_session:
            spark.stop()
