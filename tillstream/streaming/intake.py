"""Live tables for monitoring ingestion: files, corrupt lines, rejected rows and throughput."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    grouping,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    when,
)
from pyspark.sql.types import DecimalType

from tillstream.folders import Folder
from tillstream.functions.measures import LATENCY_TARGET, latency_micros
from tillstream.functions.numbers import rounded_ratio
from tillstream.functions.times import (
    HOUR,
    MINUTE,
    duration_micros,
    time_bucket_index,
    time_bucket_start,
    to_seconds,
)
from tillstream.operators.validation import (
    DEFAULT_RULES,
    ValidationRules,
    select_valid_events,
    rejected,
    validate_rows,
)
from tillstream.schema import EVENT_COLUMNS, PARSED_COLUMNS
from tillstream.sinks.parquet_tables import AppendTable
from tillstream.sinks.quarantine import Quarantine
from tillstream.sources.landing import BatchReader
from tillstream.sources.records import corrupt_lines, parse_records
from tillstream.sources.tables import RECEIPT_SCHEMA
from tillstream.streaming.live_table import LiveAggregate, LiveLog, LiveTable
from tillstream.workspace import cached


class FileLog(LiveLog):
    """An append-only live table of the rows that ``reader`` produces from a file stream."""

    reader: BatchReader

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self.reader.prepare(stream_df)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.reader.open(batch_df) as file_batch:
            super().write(file_batch.rows, batch_id)


class LandedRecords(FileLog):
    """All records from a file stream, parsed but not validated."""

    schema = f"file_name string, line_no long, {PARSED_COLUMNS}"
    reader = BatchReader(parse_records)

    def per_file(self) -> DataFrame:
        """Return each file's ``records`` count and the ``batch_id`` of the batch that read it."""
        return (
            self.table.read_with_commit()
            .groupBy("file_name", col("commit").cast("long").alias("batch_id"))
            .agg(count("*").alias("records"))
            .select("file_name", "records", "batch_id")
        )


class CorruptLines(FileLog):
    """The raw text of every landed line that fails to parse, for debugging its producer."""

    schema = "file_name string, line_no long, corrupt_record string, fault string"
    reader = BatchReader(corrupt_lines)

    def new_rows(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.hint("rebalance")


class DeadLetterSplit(LiveTable):
    """Routes each parsed row to exactly one of the cleaned events table and the quarantine."""

    def __init__(
        self,
        folder: Folder,
        rules: ValidationRules = DEFAULT_RULES,
        lineage_schema: str = RECEIPT_SCHEMA,
    ):
        super().__init__(folder)
        self.rules = rules
        self.valid = AppendTable(folder / "valid", f"{lineage_schema}, {EVENT_COLUMNS}")
        self.quarantine = Quarantine(folder / "quarantine", lineage_schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return validate_rows(stream_df, self.rules)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.valid.append(select_valid_events(batch_df), batch_id)
            self.quarantine.add(rejected(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.quarantine.open_rows()


class RejectAlerts(LiveAggregate):
    """Hours whose reject rate exceeds the threshold, each with the file that had most rejects."""

    keys = ("hour_start",)
    schema = (
        "hour_start timestamp, records long, rejected long, alerting boolean, "
        "worst struct<negated_rejects: long, file_name: string>"
    )

    def __init__(
        self,
        folder: Folder,
        rules: ValidationRules = DEFAULT_RULES,
        tolerated_percent: int = 20,
    ):
        super().__init__(folder)
        self.rules = rules
        self.tolerated_percent = tolerated_percent

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Compute running record and reject counts per hour, and per file within each hour."""
        return (
            validate_rows(stream_df, self.rules)
            .withColumn("hour_start", time_bucket_start("received_at", HOUR))
            .groupingSets(
                [["hour_start"], ["hour_start", "file_name"]], "hour_start", "file_name"
            )
            .agg(
                (grouping("file_name") == 0).alias("is_file"),
                count("*").alias("records"),
                count("reason").alias("rejected"),
            )
        )

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        # Counts never decrease, so the worst file is either the stored one or one in this batch.
        sort_key = struct((-col("rejected")).alias("negated_rejects"), "file_name")
        updates_df = batch_df.groupBy("hour_start").agg(
            F.max("records").alias("records"),
            F.max("rejected").alias("rejected"),
            F.min(when(col("is_file"), sort_key)).alias("worst_changed"),
        )
        existing_df = self.table.read().select("hour_start", "worst")
        return updates_df.join(existing_df, "hour_start", "left").withColumns(
            {
                "worst": least("worst", "worst_changed"),
                "alerting": 100 * col("rejected")
                > self.tolerated_percent * col("records"),
            }
        )

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .filter("alerting")
            .select(
                "hour_start",
                "records",
                "rejected",
                (col("rejected") / col("records")).alias("reject_share"),
                col("worst.file_name").alias("worst_file"),
            )
        )


class SlidingThroughput(LiveAggregate):
    """Ingestion throughput and latency over sliding windows with a one-minute slide.

    The stream keeps one state row per minute, and these are rolled up into windows at read time.
    Each event therefore updates a single state row instead of one per overlapping window.
    """

    keys = ("minute",)
    schema = "minute long, events long, max_latency long, slow_events long"

    def __init__(
        self,
        folder: Folder,
        minutes: int = 10,
        latency_target: timedelta = LATENCY_TARGET,
    ):
        super().__init__(folder)
        self.minutes = minutes
        self.goal = latency_target

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(col("ingested_at").isNotNull())
            .groupBy(time_bucket_index("ingested_at", MINUTE).alias("minute"))
            .agg(
                count("*").alias("events"),
                F.max(latency_micros()).alias("max_latency"),
                count_if(latency_micros() >= duration_micros(self.goal)).alias(
                    "slow_events"
                ),
            )
        )

    def read(self) -> DataFrame:
        window_starts = sequence(col("minute") - (self.minutes - 1), "minute")
        rate = rounded_ratio(F.sum("events"), lit(self.minutes), DecimalType(20, 2))
        return (
            self.table.read()
            .withColumn("first_minute", explode(window_starts))
            .groupBy(timestamp_seconds(col("first_minute") * 60).alias("period_start"))
            .agg(
                F.sum("events").alias("events"),
                rate.alias("events_per_minute"),
                to_seconds(F.max("max_latency")).alias("max_latency_seconds"),
                F.sum("slow_events").alias("slow_events"),
            )
        )
