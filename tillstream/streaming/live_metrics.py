"""Publish per-batch metrics for a running ingest job and warn when it falls behind."""

import logging
import time
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillstream.folders import Folder
from tillstream.functions.measures import LATENCY_TARGET
from tillstream.jobs.loader import BatchAudit
from tillstream.jobs.retention import LandingRetention
from tillstream.settings import Settings
from tillstream.sinks.record_log import RecordLog

log = logging.getLogger(__name__)

_SCHEMA = (
    "batch_id long, files long, records long, inserted long, batch_seconds double, "
    "records_per_second double, waiting_files long, delay_seconds double, "
    "falling_behind boolean, alert string"
)


class LiveMetrics:
    """A per-batch metrics table. Pass :meth:`publish` to the ingest job as ``after_batch``.

    ``delay_seconds`` is the time from the arrival of the batch's oldest file until its events are
    stored. ``alert`` is the first matching condition: ``backlog`` (pending files exceed the batch
    limit), ``slow_batch`` (the batch overran the trigger interval) or ``delay`` (the latency target
    was exceeded).
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        latency_target: timedelta = LATENCY_TARGET,
    ):
        self.spark = spark
        self.settings = settings
        self.goal = latency_target
        self.table = RecordLog(
            Folder(spark, settings.store.folder) / "metrics", _SCHEMA
        )
        self._landing = LandingRetention(spark, settings)

    def read(self) -> DataFrame:
        """Return the metrics published so far."""
        return self.table.read()

    def publish(self, audit: BatchAudit) -> None:
        """Append the metrics row for a batch that has just been written."""
        record_count = audit.processed + audit.quarantined
        delay = time.time() - audit.oldest_file_millis / 1000 if audit.files else 0.0
        pending_files = self._landing.waiting(through_batch=audit.batch_id).count()
        trigger_settings = self.settings.pace
        alert_conditions = {
            "backlog": 0 < trigger_settings.max_files < pending_files,
            "slow_batch": audit.elapsed_seconds > trigger_settings.interval_seconds,
            "delay": delay > self.goal.total_seconds(),
        }
        alert = next(
            (name for name, is_met in alert_conditions.items() if is_met), None
        )
        if alert:
            log.warning(
                "Falling behind (%s): %d files wait, delay %.1f s",
                alert,
                pending_files,
                delay,
            )
        row = {
            "batch_id": audit.batch_id,
            "files": audit.files,
            "records": record_count,
            "inserted": audit.inserted,
            "batch_seconds": audit.elapsed_seconds,
            "records_per_second": record_count / audit.elapsed_seconds,
            "waiting_files": pending_files,
            "delay_seconds": delay,
            "falling_behind": alert is not None,
            "alert": alert,
        }
        self.table.add(audit.commit, row)
