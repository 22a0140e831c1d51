"""Create the SparkSession for the jobs and apply defaults for unset Spark configs."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Spark's default open cost is 4 MB per file, which limits each task to 32 landing files.
SMALL_FILE_DEFAULTS = {"spark.sql.files.openCostInBytes": "16k"}

# Spark's default Parquet timestamp type (INT96) has no statistics for data skipping.
PARQUET_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Optimize skewed joins even when that introduces an extra shuffle.
SKEW_DEFAULTS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_JOB_DEFAULTS = {
    "spark.app.name": "tillstream",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    **SKEW_DEFAULTS,
    # Capturing the call site of every column expression takes longer than running a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    _LISTING_PARALLELISM_KEY: "64",
}

# Number of active contexts using each applied default, keyed by (session ID, config key).
_conf_ref_counts: Counter[tuple[str, str]] = Counter()
_conf_ref_counts_lock = Lock()


def start_session(overrides: Mapping[str, str]) -> SparkSession:
    """Get or create the SparkSession. The master is set by ``spark-submit``."""
    return SparkSession.builder.config(
        map=_JOB_DEFAULTS | dict(overrides)
    ).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for configs that are not already set on the session.

    Defaults are reference-counted across jobs sharing a session and unset when the last one exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    acquired_keys = []
    with _conf_ref_counts_lock:
        for key, value in defaults.items():
            if not _conf_ref_counts[session_id, key]:
                if spark.conf.get(key, None) is not None:
                    continue
                spark.conf.set(key, value)
            _conf_ref_counts[session_id, key] += 1
            acquired_keys.append(key)
    try:
        yield
    finally:
        with _conf_ref_counts_lock:
            for key in acquired_keys:
                _conf_ref_counts[session_id, key] -= 1
                if not _conf_ref_counts[session_id, key]:
                    del _conf_ref_counts[session_id, key]
                    spark.conf.unset(key)


def listing_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the config that limits file listing to one task per core instead of one per path."""
    return {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
