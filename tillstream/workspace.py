"""Shared storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillstream.folders import (
    Folder,
    ScratchFolder,
    escape_glob,
    read_paths,
    write_parquet,
)
from tillstream.session import SKEW_DEFAULTS, session_defaults

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running tasks as threads in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint directory shared by all executors."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir)


def create_workspace(spark: SparkSession, label: str) -> ScratchFolder:
    """Create a scratch folder for a single job inside the shared folder."""
    return ScratchFolder(get_shared_folder(spark), label)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so the result is broadcast only when it is actually small.
    """
    return materialize_to(rows, create_workspace(rows.sparkSession, label))


def materialize_to(rows: DataFrame, folder: Folder) -> DataFrame:
    """Like :func:`materialize`, but write to ``folder``, which must not already exist."""
    with session_defaults(rows.sparkSession, SKEW_DEFAULTS):
        rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder.path))


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics computed in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed_df, label), observation.get


@contextmanager
def set_aside(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in the shared folder until the context exits. Handles any input size."""
    with get_shared_folder(rows.sparkSession).staging() as staging_folder:
        yield materialize_to(rows, staging_folder / "rows")


@contextmanager
def split_by(
    rows: DataFrame, number: Column
) -> Iterator[Iterator[tuple[int, DataFrame]]]:
    """Partition ``rows`` by ``number`` and provide ``(value, DataFrame)`` pairs in ascending order.

    The input is computed once and written to one folder per value, so each DataFrame scans only its
    own partition. The DataFrames are valid only until the context exits.
    """
    with get_shared_folder(rows.sparkSession).staging() as staging_folder:
        folder = staging_folder / "parts"
        write_parquet(
            rows.withColumn("part", number).hint("rebalance", "part"), folder, "part"
        )
        yield (
            (
                value,
                read_paths(
                    rows.sparkSession, [f"{folder.path}/part={value}"], rows.schema
                ),
            )
            for value in sorted(map(int, folder.partition_values("part")))
        )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` ahead of expensive work if there are fewer input files than cores."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if len(rows.inputFiles()) >= parallelism
        else rows.repartition(parallelism, *keys)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
