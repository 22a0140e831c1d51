"""Folder and I/O utilities for any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from uuid import uuid4

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.session import PARQUET_DEFAULTS, listing_defaults, session_defaults

WILDCARD_PATTERN = r"[\\*?\[\]{}]"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(WILDCARD_PATTERN, r"\\\g<0>", path)


def read_paths(
    spark: SparkSession,
    paths: Iterable[str],
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str | bool,
) -> DataFrame:
    """Read files or folders into one DataFrame, which is empty if no paths are given."""
    escaped_paths = [escape_glob(path) for path in paths]
    if not escaped_paths:
        return spark.read.load([], file_format, schema)
    with session_defaults(spark, listing_defaults(spark)):
        return spark.read.load(escaped_paths, file_format, schema, **options)


def write_parquet(
    rows: DataFrame,
    folder: Folder,
    partition_by: str | None = None,
    **options: str | int,
) -> None:
    """Write a new Parquet folder, using a timestamp encoding that supports predicate pushdown."""
    with session_defaults(rows.sparkSession, PARQUET_DEFAULTS):
        rows.write.options(**options).parquet(folder.path, partitionBy=partition_by)


class Folder:
    """A path wrapper exposing the Hadoop FileSystem operations jobs need alongside Spark I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _entry(self, name: str):
        return self._hadoop_path.suffix(f"/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, which resolves the same on every node."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def name(self) -> str:
        """The final component of the absolute path."""
        return self.uri.rpartition("/")[2]

    @property
    def mount_path(self) -> str | None:
        """The absolute path if the folder is on a mounted file system, else ``None``."""
        scheme, _, path = self.uri.partition(":")
        return path if scheme == "file" else None

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with ``prefix``, or ``[]`` for a missing folder."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM: fetching them individually costs three Py4J calls each.
        jvm = self.spark._jvm
        statuses = self._file_system.listStatus(self._hadoop_path)
        entry_paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        paths = (
            jvm.scala.Predef.genericWrapArray(entry_paths).mkString("\0").split("\0")
        )
        names = (path.rpartition("/")[2] for path in paths if path)
        return sorted(name for name in names if name.startswith(prefix))

    def takes_wildcards(self) -> bool:
        """Return whether Hadoop can glob this folder. A colon in any entry name breaks globbing."""
        pattern = Folder(self.spark, f"{escape_glob(self.path)}/*")
        try:
            self._file_system.globStatus(pattern._hadoop_path)
        except IllegalArgumentException:
            return False
        return True

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values from subfolders named ``column=value``."""
        return [name.partition("=")[2] for name in self.names(f"{column}=")]

    def move(self, name: str, destination: Folder, new_name: str) -> None:
        """Move an entry with a single rename. Raise ``FileExistsError`` if the target exists."""
        target = destination._entry(new_name)
        if self._file_system.exists(target):
            raise FileExistsError(f"{destination.path}/{new_name}")
        if not self._file_system.rename(self._entry(name), target):
            raise OSError(
                f"Could not move {self.path}/{name} to {destination.path}/{new_name}"
            )

    def set_modified(self, name: str, epoch_millis: int) -> None:
        """Set an entry's modification time."""
        self._file_system.setTimes(self._entry(name), epoch_millis, -1)

    def write_text(self, name: str, text: str) -> None:
        """Write a small new file via a temp file, so readers never see a partial write."""
        temp_name = f"_writing-{uuid4().hex}"
        with closing(self._file_system.create(self._entry(temp_name))) as stream:
            stream.write(bytearray(text.encode()))
        self.move(temp_name, self, name)

    def write_json(self, name: str, content: dict) -> None:
        """Serialise ``content`` to JSON and write it with :meth:`write_text`."""
        self.write_text(name, json.dumps(content))

    def read_json(self, name: str) -> dict:
        """Read a small JSON file."""
        with closing(self._file_system.open(self._entry(name))) as stream:
            return json.loads(stream.readAllBytes())

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new hidden staging subfolder, deleting it and any remaining files on exit."""
        staging_folder = ScratchFolder(self, "_staging").create()
        try:
            yield staging_folder
        finally:
            staging_folder.discard([staging_folder.path])


class ScratchFolder(Folder):
    """A uniquely named temporary folder. This run owns its contents and can safely delete them."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")

    def discard(self, paths: Iterable[str]) -> None:
        """Recursively delete the given paths. Raise ``ValueError`` for any outside this folder."""
        for path in paths:
            relative_path = f"{path}/".removeprefix(f"{self.path}/")
            if relative_path == f"{path}/" or ".." in relative_path.split("/"):
                raise ValueError(f"{path} is not in {self.path}")
            self._file_system.delete(Folder(self.spark, path)._hadoop_path, True)
