"""Set up isolated landing folders, event stores and databases for named query runs."""

from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.loader import open_store
from tillstream.plans.period import RULES
from tillstream.settings import BatchSettings, Settings, StoreSettings, load_settings
from tillstream.sinks.database import Database
from tillstream.sinks.event_store import EventStore
from tillstream.sources.archive import restore_files
from tillstream.sources.records import is_visible
from tillstream.sources.tables import read_table, table_path
from tillstream.workspace import create_workspace, is_local_mode

SETTINGS_FILE_CONF_KEY = "spark.tillstream.settings"

_BACKLOG_BATCH_SETTINGS = BatchSettings(max_files=100_000)


def load_session_settings(spark: SparkSession) -> Settings:
    """Load settings from the file set in the Spark config, or return the defaults."""
    return load_settings(spark.conf.get(SETTINGS_FILE_CONF_KEY, None))


def create_site(
    spark: SparkSession,
    batch_settings: BatchSettings = _BACKLOG_BATCH_SETTINGS,
    **store_options: bool,
) -> Settings:
    """Return the session's settings with paths for a new landing folder and Parquet store."""
    workspace = create_workspace(spark, "site")
    settings = load_session_settings(spark)
    return replace(
        settings,
        landing=replace(settings.landing, folder=(workspace / "landing").path),
        pace=batch_settings,
        store=StoreSettings((workspace / "store").path, **store_options),
        rules=RULES,
        database=None,
    )


def create_site_with_landed_files(
    spark: SparkSession,
    data_dir: str,
    batch_settings: BatchSettings = _BACKLOG_BATCH_SETTINGS,
) -> Settings:
    """Call :func:`create_site` and populate its landing folder with all of the dataset's files."""
    site = create_site(spark, batch_settings)
    restore_files(read_table(spark, data_dir, "landing_files"), site.landing.folder)
    return site


def create_store_with_history(
    spark: SparkSession, site: Settings, data_dir: str
) -> EventStore:
    """Create the site's event store, seeded with the dataset's stored events."""
    return open_store(spark, site).create(history=table_path(data_dir, "user_events"))


def batch_settings_for_backlog(files: DataFrame, num_batches: int) -> BatchSettings:
    """Return settings with the largest batch size that yields ``num_batches`` full batches.

    The size is clamped between the default and backlog values of ``max_files``.
    """
    files_per_batch = files.filter(is_visible()).count() // num_batches
    return BatchSettings(
        max_files=min(
            max(files_per_batch, BatchSettings.max_files),
            _BACKLOG_BATCH_SETTINGS.max_files,
        )
    )


def create_database_settings(spark: SparkSession) -> Database:
    """Return settings for an unused table in the configured database, or else in embedded Derby."""
    if database := load_session_settings(spark).database:
        return replace(database, table=f"events_{uuid4().hex[:16]}")
    workspace = create_workspace(spark, "database")
    if not (is_local_mode(spark) and workspace.mount_path):
        raise RuntimeError(
            "Executors cannot reach an embedded database. Name a database server in a settings "
            f"file and give that file's path as {SETTINGS_FILE_CONF_KEY}"
        )
    return Database(
        f"jdbc:derby:{workspace.mount_path};create=true", lookup_indexes=False
    )
