"""Batch and streaming readers for the CSV files in a landing folder.

A small file is read whole by one task, which also assigns its line numbers. A large file is split
across tasks to avoid file size limits and stragglers. Both paths produce the same lines: file
content is decoded as UTF-8 text regardless of the file extension.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    current_timestamp,
    expr,
    lit,
    make_valid_utf8,
    struct,
    substring_index,
    timestamp_micros,
    unix_millis,
    when,
)

from tillstream.folders import WILDCARD_PATTERN, Folder, escape_glob, read_paths
from tillstream.schema import EVENT_FIELDS
from tillstream.session import SMALL_FILE_DEFAULTS, session_defaults
from tillstream.sources import records
from tillstream.sources.large_files import large_file_lines, packed_ending
from tillstream.sources.listings import FILE_SCHEMA
from tillstream.sources.originals import ALIAS_PREFIX, Originals
from tillstream.sources.replay import UNLIMITED_FILE_AGE
from tillstream.workspace import cached, create_workspace, get_shared_folder

WHOLE_FILE_BYTES = 8 * 1024 * 1024

# On a mounted filesystem, Hadoop cannot build the checksum path for a file name with a colon.
_DISABLE_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_DRIVER_LISTING_DEFAULTS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1)
}


def driver_side_listing(spark: SparkSession, path: str) -> AbstractContextManager[None]:
    """Return a context manager that disables parallel listing for a stream over a mounted folder.

    The driver has already listed the folder. Spark would otherwise fetch each path's status in a
    task, for all files on every start and again for the files of each batch.
    """
    is_mounted = Folder(spark, path).mount_path
    return session_defaults(spark, _DRIVER_LISTING_DEFAULTS if is_mounted else {})


def scan_files(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Return one row per visible, non-empty file, opening it only if ``file_text`` is used."""
    listing_df = read_paths(
        spark, [path], FILE_SCHEMA, "binaryFile", **_DISABLE_CHECKSUM_OPTIONS
    )
    return _select_file_columns(listing_df, Folder(spark, path), whole_file_bytes)


def stream_files(
    spark: SparkSession,
    path: str,
    max_files: int | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    backlog_only: bool = False,
) -> DataFrame:
    """Stream the same rows as :func:`scan_files`, emitting each file once, oldest first.

    Ties on modification time follow listing order, which is by name on HDFS and object stores. A
    mounted folder is listed by name only through a glob, which fails if a name contains a colon. So
    the glob is used only for ``backlog_only`` streams, whose files are known up front, and not for
    long-running ones. Process a backlog inside :func:`driver_side_listing`.
    """
    source_dir = Folder(spark, path).create()
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
    reader = reader.options(maxFileAge=UNLIMITED_FILE_AGE, **_DISABLE_CHECKSUM_OPTIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    use_glob = backlog_only and source_dir.mount_path and source_dir.takes_wildcards()
    pattern = escape_glob(source_dir.path) + ("/[^._]*" if use_glob else "")
    with driver_side_listing(spark, path):
        return _select_file_columns(reader.load(pattern), source_dir, whole_file_bytes)


def read_records(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read all records in a landing folder, including corrupt records."""
    files = scan_files(spark, path, whole_file_bytes)
    lines = _read_small_file_lines(files)
    summary = _summarize_files(
        _select_file_metadata(files.filter(col("is_large") | col("is_alias")))
    )
    if summary.large_endings:
        staging_dir = create_workspace(spark, "landing-lines")
        lines = lines.unionByName(
            _read_large_file_lines(_select_file_metadata(files), summary, staging_dir)
        )
    if summary.has_aliases:
        lines = Originals(Folder(spark, path)).restore(lines)
    return records.parse_records(lines)


def read_well_formed(
    spark: SparkSession, path: str, seq_range: range | None = None
) -> DataFrame:
    """Read ``file_name`` and the eight fields as strings from files written by this library.

    These files need no line numbers or corrupt record handling, so Spark's CSV source reads them
    directly. If ``seq_range`` is given, only files with a sequence number in it are opened.
    """
    reader = spark.read.schema(records.TEXT_SCHEMA).options(**records.CSV_DIALECT)
    df = reader.csv(escape_glob(path), header=True, mode="FAILFAST")
    file_name = col("_metadata.file_name")
    if seq_range is not None:
        df = df.filter(
            records.file_number(file_name).between(seq_range.start, seq_range.stop - 1)
        )
    return df.select(file_name, *EVENT_FIELDS)


@dataclass(frozen=True)
class FileBatch:
    """Rows read from a batch of files, with row and file counts and the earliest arrival time."""

    rows: DataFrame
    counts: dict[str, int]
    files: int
    oldest_millis: int | None


@dataclass(frozen=True)
class BatchReader:
    """Reads batches of files and applies ``transform`` to their record lines.

    The lines include ``read_at``, which a stream checkpoints with its batch so that a replay sees
    the same timestamp. ``transform`` must preserve ``file_name`` and ``line_no``. ``hold`` persists
    the rows while a batch is open, so that its files are parsed only once.
    """

    transform: Callable[[DataFrame], DataFrame]
    hold: Callable[[DataFrame], AbstractContextManager[DataFrame]] = cached

    def prepare(self, files: DataFrame) -> DataFrame:
        """Union the small files' rows with all files' metadata. A stream plans this only once."""
        lines = _read_small_file_lines(files).withColumn("read_at", current_timestamp())
        return self.transform(lines).unionByName(
            _select_file_metadata(files), allowMissingColumns=True
        )

    @contextmanager
    def open(self, batch_df: DataFrame, **conditions: Column) -> Iterator[FileBatch]:
        """Add the large files' rows to a prepared batch and persist it until the context exits.

        Rows matching each of the named ``conditions`` are counted along with the files. The staged
        copy of the large files' lines is deleted on exit.
        """
        spark = batch_df.sparkSession
        is_data_row = col("file").isNull()
        count_exprs = [
            count_if(is_data_row & cond).alias(name)
            for name, cond in conditions.items()
        ]
        with ExitStack() as stack:
            batch_df = stack.enter_context(self.hold(batch_df))
            summary = _summarize_files(batch_df, *count_exprs)
            if summary.has_wildcards:
                # Spark duplicates a micro-batch's files for each name with a glob character like "[".
                batch_df = batch_df.dropDuplicates(["file", "file_name", "line_no"])
            if summary.large_endings:
                staging_dir = stack.enter_context(get_shared_folder(spark).staging())
                lines = _read_large_file_lines(batch_df, summary, staging_dir)
                lines = lines.withColumn(
                    "read_at", timestamp_micros(lit(summary.read_at))
                )
                large_file_rows = stack.enter_context(self.hold(self.transform(lines)))
                # Without the alias, Spark flattens the two unions and misses the cache.
                batch_df = batch_df.alias("cached").unionByName(
                    large_file_rows, allowMissingColumns=True
                )
            if summary.has_wildcards or summary.large_endings:
                summary = _summarize_files(batch_df, *count_exprs)
            rows = batch_df.filter(is_data_row).drop("file")
            if summary.has_aliases:
                rows = Originals(Folder(spark, summary.folder)).restore(rows)
            yield FileBatch(
                rows=rows,
                counts={name: summary[name] for name in conditions},
                files=summary.files,
                oldest_millis=summary.oldest_millis,
            )


def _select_file_columns(
    listing_df: DataFrame, folder: Folder, whole_file_bytes: int
) -> DataFrame:
    file_name = substring_index("path", "/", -1)
    # A glob also matches subfolders, whose files must be excluded.
    is_direct_child = col("path").endswith(concat(lit(f"/{folder.name}/"), file_name))
    return (
        listing_df.filter(is_direct_child)
        .select(
            file_name.alias("file_name"),
            col("modificationTime").alias("modified_at"),
            lit(folder.path).alias("folder"),
            col("length").alias("file_bytes"),
            col("path").rlike(WILDCARD_PATTERN).alias("has_wildcards"),
            col("_metadata.file_name").startswith(ALIAS_PREFIX).alias("is_alias"),
            (col("_metadata.file_size") > whole_file_bytes).alias("is_large"),
            make_valid_utf8(col("content").cast("string")).alias("file_text"),
        )
        .filter(records.is_visible())
    )


def _select_file_metadata(files: DataFrame) -> DataFrame:
    metadata = struct(
        *files.drop("file_text").columns,
        when(col("is_large"), packed_ending(col("file_name"))).alias("large_ending"),
        current_timestamp().alias("read_at"),
    )
    return files.select(metadata.alias("file"))


def _summarize_files(df: DataFrame, *extra_aggs: Column) -> Row:
    file_aggs = (
        "count(file) AS files",
        "unix_millis(min(file.modified_at)) AS oldest_millis",
        "unix_millis(max(file.modified_at)) AS newest_millis",
        "unix_micros(max(file.read_at)) AS read_at",
        "max(file.folder) AS folder",
        "min(file.file_bytes) FILTER (WHERE file.is_large) AS least_large_bytes",
        "collect_set(file.large_ending) AS large_endings",
        "bool_or(file.has_wildcards) AS has_wildcards",
        "bool_or(file.is_alias) AS has_aliases",
    )
    summary_df = df.agg(*map(expr, file_aggs), *extra_aggs)
    with session_defaults(df.sparkSession, SMALL_FILE_DEFAULTS):
        return summary_df.first()


def _read_small_file_lines(files: DataFrame) -> DataFrame:
    return records.filter_record_lines(
        records.explode_numbered_lines(files.filter(~col("is_large")))
    )


def _read_large_file_lines(
    metadata_df: DataFrame, summary: Row, staging_dir: Folder
) -> DataFrame:
    """Read the lines of the large files in ``metadata_df``, pruning the scan by size and mtime."""
    mtime_millis = unix_millis("_metadata.file_modification_time")
    file_filter = mtime_millis.between(summary.oldest_millis, summary.newest_millis) & (
        col("_metadata.file_size") >= summary.least_large_bytes
    )
    folder = Folder(metadata_df.sparkSession, summary.folder)
    lines = large_file_lines(
        folder,
        file_filter,
        summary.large_endings,
        _DISABLE_CHECKSUM_OPTIONS,
        staging_dir,
    )
    file_names = metadata_df.filter("file.is_large").select("file.file_name")
    return lines.join(file_names, "file_name", "left_semi").select(*lines.columns)
