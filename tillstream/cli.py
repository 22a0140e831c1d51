"""Ingest, maintain and report on the events of a web shop."""

import argparse
import logging
import signal
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.folders import Folder
from tillstream.jobs.daily_totals import DailyTotals, StoreTotals
from tillstream.jobs.database_copy import DatabaseCopy
from tillstream.jobs.dead_letters import replay_quarantine
from tillstream.jobs.loader import Loader, open_store, open_target
from tillstream.jobs.producer import produce
from tillstream.jobs.retention import LandingRetention
from tillstream.log_format import create_log_formatter
from tillstream.operators.events import Lookup
from tillstream.plans.index import get_named_queries
from tillstream.plans.sites import SETTINGS_FILE_CONF_KEY
from tillstream.reports import health, quality
from tillstream.session import session_defaults, start_session
from tillstream.settings import Settings, load_settings
from tillstream.sinks.database import EventDatabase
from tillstream.sinks.landing import BULK_ROWS_PER_FILE, write_landing_files
from tillstream.sources.tables import read_table
from tillstream.streaming.follower import Follower
from tillstream.streaming.ingest import IngestJob
from tillstream.streaming.intake import SlidingThroughput
from tillstream.streaming.live_metrics import LiveMetrics
from tillstream.streaming.runner import stop_between_batches
from tillstream.streaming.sales import CategoryHourly, ProductTotals
from tillstream.streaming.visits import AbandonedViews, UserSessions

Options = argparse.Namespace

_LIVE_TABLES = {
    "throughput": SlidingThroughput,
    "category_hours": CategoryHourly,
    "product_totals": ProductTotals,
    "sessions": UserSessions,
    "abandoned_views": AbandonedViews,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in sorted(get_named_queries().items()):
            print(f"{name:28}{query.__doc__.splitlines()[0]}")
        return
    _configure_logging(options.log_level)
    settings = load_settings(options.settings)
    spark = start_session(settings.spark)
    with session_defaults(spark, {SETTINGS_FILE_CONF_KEY: options.settings}):
        options.run(spark, settings, options)


def _ingest(spark: SparkSession, settings: Settings, options: Options) -> None:
    """Watch the landing folder and store each valid event once."""
    publish = LiveMetrics(spark, settings).publish if options.metrics else None
    job = IngestJob(spark, settings, after_batch=publish)
    if options.once:
        job.catch_up()
    else:
        _run_until_signalled(job.start())


def _backfill(spark: SparkSession, settings: Settings, _: Options) -> None:
    """Load the whole landing folder in one commit."""
    print(Loader(spark, settings).backfill())


def _produce(spark: SparkSession, settings: Settings, options: Options) -> None:
    """Land a data set's shop actions as event files."""
    produce(
        read_table(spark, options.data_dir, "user_actions"),
        read_table(spark, options.data_dir, "product_catalog"),
        settings.landing.folder,
        f"{settings.store.folder}/produced",
        settings.landing.rows_per_file,
    )


def _export(spark: SparkSession, settings: Settings, options: Options) -> None:
    """Write the stored events as landing files for another ingest job."""
    events = open_target(spark, settings).read()
    print(
        f"Wrote {len(write_landing_files(events, options.folder, options.rows_per_file))} files"
    )


def _replay(spark: SparkSession, settings: Settings, _: Options) -> None:
    """Store the quarantined records that pass the rules as they are now."""
    loader = Loader(spark, settings)
    replay = replay_quarantine(loader.quarantine, loader.target, settings.rules)
    print(f"Released {replay.released.count()} records")


def _ageing(spark: SparkSession, settings: Settings, options: Options) -> None:
    """Count the quarantined records, and those still open, per day of landing and reason."""
    history = Loader(spark, settings).quarantine.history()
    history = history.withColumnRenamed("modified_at", "received_at")
    _write_or_show(
        quality.quarantine_ageing(history, {}, settings.rules.clock), options
    )


def _archive(spark: SparkSession, settings: Settings, _: Options) -> None:
    """Move old files that are ingested from the landing folder to the store's archive."""
    print(f"Archived {LandingRetention(spark, settings).archive_old_files()} files")


def _waiting(spark: SparkSession, settings: Settings, options: Options) -> None:
    """List the landed files that the ingest job has not committed yet."""
    _write_or_show(LandingRetention(spark, settings).waiting(), options)


def _compact(spark: SparkSession, settings: Settings, _: Options) -> None:
    """Merge small commits, index runs, audit records and metrics, and list what they replace."""
    job = IngestJob(spark, settings)
    replaced = []
    if not settings.database:
        store = open_store(spark, settings)
        store.compact()
        replaced += store.superseded() + store.index.superseded()
    for records in (job.loader.audit, LiveMetrics(spark, settings).table):
        records.merge()
        replaced += records.superseded(keep=job.unfinished_commit())
    print(*replaced, sep="\n")


def _copy(spark: SparkSession, settings: Settings, options: Options) -> None:
    """Bring a Parquet copy of the database's event table up to date."""
    if not settings.database:
        raise SystemExit("The settings name no database to copy from")
    table = EventDatabase(spark, settings.database, settings.retry)
    print(
        f"Copied {DatabaseCopy(table, Folder(spark, options.folder)).export()} events"
    )


def _totals(spark: SparkSession, settings: Settings, options: Options) -> None:
    """Merge newly stored events into the daily product totals."""
    folder = Folder(spark, settings.store.folder)
    target = open_target(spark, settings)
    if settings.database:
        totals = DailyTotals(folder / "database_totals")
        source = target.read()
    else:
        totals = StoreTotals(folder / "store_totals")
        source = target
    before = totals.merged_until()
    totals.merge(source)
    _write_or_show(totals.read(since=before), options)


def _follow(spark: SparkSession, settings: Settings, options: Options) -> None:
    """Keep a live table current from the Parquet store."""
    table = _LIVE_TABLES[options.table](
        Folder(spark, settings.store.folder) / options.table
    )
    follower = Follower(
        open_store(spark, settings), table, settings.pace.state_partitions
    )
    if options.once:
        _write_or_show(follower.catch_up(), options)
    else:
        _run_until_signalled(follower.start(settings.pace.interval_seconds))


def _report(spark: SparkSession, settings: Settings, _: Options) -> None:
    """Show the store's health, its event mix and the events stored last."""
    events = open_target(spark, settings).read()
    health.performance_report(events, settings.rules.clock).show(vertical=True)
    health.event_type_share(events).show()
    health.recent_events(events).show(truncate=False)


def _lookup(spark: SparkSession, settings: Settings, options: Options) -> None:
    """Fetch the stored events that meet all given conditions."""
    lookup = Lookup(
        **{field.name: getattr(options, field.name) for field in fields(Lookup)}
    )
    _write_or_show(open_target(spark, settings).find(lookup), options)


def _sql(spark: SparkSession, settings: Settings, options: Options) -> None:
    """Run a Spark SQL query in which the stored events are the view user_events."""
    open_target(spark, settings).read().createOrReplaceTempView("user_events")
    _write_or_show(spark.sql(options.statement), options)


def _query(spark: SparkSession, _: Settings, options: Options) -> None:
    """Run a named query on a data set."""
    _write_or_show(get_named_queries()[options.name](spark, options.data_dir), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillstream", description=__doc__)
    parser.add_argument(
        "--settings", default="settings.toml", help="default: %(default)s"
    )
    parser.add_argument("--log-level", default="INFO", help="default: %(default)s")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=shared
        )
        added.set_defaults(run=run)
        return added

    once = argparse.ArgumentParser(add_help=False)
    once.add_argument(
        "--once", action="store_true", help="end when all waiting input is done"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", help="a new folder for all rows as Parquet; else show some"
    )

    command(_ingest, once).add_argument(
        "--metrics", action="store_true", help="publish metrics"
    )
    command(_backfill)
    command(_produce).add_argument("data_dir")
    export = command(_export)
    export.add_argument("folder")
    export.add_argument("--rows-per-file", type=int, default=BULK_ROWS_PER_FILE)
    command(_replay)
    command(_ageing, output)
    command(_archive)
    command(_waiting, output)
    command(_compact)
    command(_copy).add_argument("folder")
    command(_totals, output)
    command(_follow, once, output).add_argument("table", choices=_LIVE_TABLES)
    command(_report)
    lookup = command(_lookup, output)
    for text in ("--user-id", "--product-id", "--event-type", "--product-category"):
        lookup.add_argument(text)
    lookup.add_argument(
        "--start", type=datetime.fromisoformat, help="first event time, in UTC"
    )
    lookup.add_argument(
        "--end", type=datetime.fromisoformat, help="first event time left out"
    )
    command(_sql, output).add_argument("statement")
    query = command(_query, output)
    query.add_argument("name", choices=get_named_queries(), metavar="name")
    query.add_argument("data_dir")
    return parser


def _configure_logging(level: str) -> None:
    handler = logging.StreamHandler()
    handler.setFormatter(create_log_formatter())
    logging.basicConfig(handlers=[handler])
    logging.getLogger("tillstream").setLevel(level)


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(truncate=40)


def _run_until_signalled(query: StreamingQuery) -> None:
    """Wait until the query fails or the process is told to stop."""
    stop = Event()
    for number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(number, lambda *_: stop.set())
    while not query.awaitTermination(1):
        if stop.is_set():
            stop_between_batches(query)
