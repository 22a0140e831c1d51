"""Archive old landing files and list the files pending ingestion.

Both use the file names in the streaming checkpoint, so they stay correct after files are removed
from the landing folder.
"""

from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    substring_index,
    timestamp_millis,
    zeroifnull,
)

from tillstream.folders import Folder
from tillstream.functions.times import timestamp_or_now
from tillstream.moves import move_files
from tillstream.settings import Settings
from tillstream.sources.landing import scan_files
from tillstream.sources.listings import files_read, listed_paths
from tillstream.sources.originals import Originals
from tillstream.sources.records import is_visible
from tillstream.workspace import set_aside


class LandingRetention:
    """Manage landing file retention using the ingest checkpoint, with one archive folder per pass."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.settings = settings
        self.landing = Folder(spark, settings.landing.folder)
        self.archive = Folder(spark, settings.store.folder) / "archive"
        self._progress = Folder(spark, settings.store.folder) / "progress"
        self._originals = Originals(self.landing)

    def ingested(self) -> DataFrame:
        """Return ``file_name, batch_id`` for every file in a committed batch, even if moved."""
        return self._originals.restore(self._read(None).select("file_name", "batch_id"))

    def waiting(self, through_batch: int | None = None) -> DataFrame:
        """Return the names of uncommitted landing files, as of ``through_batch`` if given."""
        pending_files = self._landed(through_batch).filter("NOT is_read")
        return self._originals.restore(pending_files.select("file_name"))

    def archive_old_files(self) -> int:
        """Archive ingested files older than the retention period and return the number moved.

        Each file is moved with a single rename, so an interrupted pass neither loses nor duplicates
        files, and the next pass moves the rest. Safe to run concurrently with the ingest job.
        """
        now = self.settings.rules.clock or datetime.now(UTC)
        cutoff = timestamp_or_now(
            now - timedelta(days=self.settings.landing.archive_after_days)
        )
        files = self._landed().filter("is_read").withColumn("name", col("file_name"))
        expired = self._originals.restore(files, "modified_at").filter(
            col("modified_at") < cutoff
        )
        target = self.archive / f"pass={max(self._passes(), default=0) + 1}"
        with set_aside(expired.select("name", col("name").alias("new_name"))) as moves:
            move_files(moves, self.landing, target)
            return moves.count()

    def whereabouts(self) -> DataFrame:
        """Return ``file_name, archived_in, file_bytes`` for all landing and archived files.

        ``archived_in`` is the archive pass number, or null for files in the landing folder.
        """
        folders = {None: self.landing} | {
            n: self.archive / f"pass={n}" for n in self._passes()
        }
        listings = (
            _list_files(folder).withColumn("archived_in", lit(pass_number).cast("int"))
            for pass_number, folder in folders.items()
        )
        files = reduce(DataFrame.union, listings).select(
            "file_name", "archived_in", "file_bytes"
        )
        return self._originals.restore(files)

    def _passes(self) -> list[int]:
        return [
            int(pass_number) for pass_number in self.archive.partition_values("pass")
        ]

    def _read(self, through_batch: int | None) -> DataFrame:
        return _with_visible_file_names(files_read(self._progress, through_batch))

    def _landed(self, through_batch: int | None = None) -> DataFrame:
        """Return ``file_name, modified_at, is_read``. Files replaced since ingestion are unread."""
        files = _list_files(self.landing).join(
            self._read(through_batch), "file_name", "left"
        )
        checkpoint_mtime = timestamp_millis("millis")
        modified_at = coalesce("modified_at", checkpoint_mtime)
        is_read = coalesce(modified_at == checkpoint_mtime, lit(False))
        return files.select(
            "file_name", modified_at.alias("modified_at"), is_read.alias("is_read")
        )


def _with_visible_file_names(paths: DataFrame) -> DataFrame:
    return paths.withColumn("file_name", substring_index("path", "/", -1)).filter(
        is_visible()
    )


def _list_files(folder: Folder) -> DataFrame:
    """List visible files as ``file_name, modified_at, file_bytes``. Empty files have no mtime."""
    file_names = _with_visible_file_names(listed_paths(folder.create()))
    non_empty_files = scan_files(folder.spark, folder.path)
    return file_names.join(non_empty_files, "file_name", "left").select(
        "file_name", "modified_at", zeroifnull("file_bytes").alias("file_bytes")
    )
