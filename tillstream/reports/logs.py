"""Ingest job log reports: batches, database retries and restarts.

``logs`` has one row per collected line: ``instance_id``, ``line_no`` and ``log_line``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    struct,
    try_divide,
    when,
)

from tillstream.functions.times import micros_between, to_seconds, utc_date
from tillstream.operators.ordered import (
    RunningAggregate,
    first_after,
    last_before,
    with_running_aggregates,
)
from tillstream.sources.job_logs import (
    BATCH,
    GIVE_UP,
    RETRY,
    START,
    parse_entries,
    parse_outcomes,
)
from tillstream.workspace import materialize


def count_logged_outcomes(logs: DataFrame) -> DataFrame:
    """Sum the logged record counts by outcome and log level."""
    totals = (
        parse_outcomes(logs)
        .groupBy("outcome", "level")
        .agg(F.sum("records").alias("records"))
    )
    return totals.select("outcome", "records", "level")


def batch_log_report(logs: DataFrame, interval_seconds: float = 10) -> DataFrame:
    """Summarize batches, records, duplicates, throughput and interval overruns per job and day."""
    processed = F.sum("processed")
    inserted = F.sum("inserted")
    busy_seconds = F.sum("seconds")
    return (
        parse_entries(logs)
        .filter(col("kind") == BATCH)
        .groupBy("instance_id", utc_date("logged_at").alias("log_date"))
        .agg(
            count("*").alias("batches"),
            processed.alias("processed"),
            inserted.alias("inserted"),
            busy_seconds.cast("decimal(20,2)").alias("busy_seconds"),
            (processed - inserted).alias("duplicates_skipped"),
            count_if(col("seconds") > interval_seconds).alias("overruns"),
            try_divide(processed, busy_seconds.cast("double")).alias(
                "records_per_second"
            ),
        )
    )


def retry_episodes(logs: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Summarize each database retry episode, from its first warning to the entry that ended it.

    The outcome is ``recovered`` if a batch followed, ``failed`` if retries were exhausted,
    ``interrupted`` if the job restarted or began a new episode, and ``open`` if the log ends first.
    """
    kind = col("kind")
    starts_episode = (kind == RETRY) & col("attempt").eqNullSafe(1)
    is_boundary = starts_episode | (kind != RETRY)
    entry = struct("line_no", "logged_at", starts_episode.alias("begins"))
    entries = _with_running_log_aggregates(
        parse_entries(logs, max_attempts),
        previous=last_before(when(is_boundary, entry)),
    )

    # A first-attempt warning can belong to two episodes: it ends one and starts the next.
    ends_episode = is_boundary & (col("line_no") != col("episode.line_no"))
    ending_kind = F.max(when(ends_episode, kind))
    outcome = (
        when(ending_kind.isNull(), "open")
        .when(ending_kind == BATCH, "recovered")
        .when(ending_kind == GIVE_UP, "failed")
        .otherwise("interrupted")
    )
    duration = when(ends_episode, _seconds_between("episode.logged_at", "logged_at"))
    return (
        entries.withColumn("episode", explode(array("previous", entry)))
        .filter("episode.begins")
        .groupBy(
            "instance_id",
            "episode.line_no",
            col("episode.logged_at").alias("started_at"),
        )
        .agg(
            outcome.alias("outcome"),
            count_if(~ends_episode).alias("warnings"),
            F.max(duration).alias("duration_seconds"),
        )
    )


def restart_continuity(logs: DataFrame) -> DataFrame:
    """Check whether each job start resumed at the next batch ID, and report the downtime."""
    kind = col("kind")
    entry = struct("batch_id", "logged_at")
    entries = _with_running_log_aggregates(
        parse_entries(logs).filter(kind.isin(BATCH, START)),
        before=last_before(when(kind == BATCH, entry)),
        after=first_after(entry),
    )
    batch_id_delta = col("after.batch_id") - col("before.batch_id")
    status = (
        when(batch_id_delta == 1, "continued")
        .when(batch_id_delta == 0, "replayed")
        .when(batch_id_delta > 1, "jumped")
        .when(batch_id_delta < 0, "reset")
        .otherwise("unknown")
    )
    return entries.filter(kind == START).select(
        "instance_id",
        "line_no",
        col("logged_at").alias("started_at"),
        col("before.batch_id").alias("last_batch"),
        col("after.batch_id").alias("next_batch"),
        status.alias("verdict"),
        _seconds_between("before.logged_at", "logged_at").alias("down_seconds"),
    )


def _with_running_log_aggregates(
    entries: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    return with_running_aggregates(
        materialize(entries, "log-entries"), ["instance_id"], ["line_no"], **aggregates
    )


def _seconds_between(start_col: str, end_col: str) -> Column:
    return to_seconds(micros_between(start_col, end_col)).cast("decimal(20,3)")
