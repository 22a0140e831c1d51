"""Parse collected ingest job logs into structured entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    regexp_extract,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from tillstream.functions.times import EVENT_TIME_PATTERN, parse_event_time
from tillstream.log_format import (
    BATCH_MESSAGE,
    DUPLICATES_MESSAGE,
    RETRIES_EXHAUSTED_MESSAGE,
    REJECTS_MESSAGE,
    RETRY_MESSAGE,
    START_MESSAGE,
)

BATCH = "batch"
START = "start"
RETRY = "retry"
GIVE_UP = "give_up"

_ENTRY_PATTERN = rf"(?s)\A{EVENT_TIME_PATTERN},\d{{3}} - [^ ]+ - ([^ ]+) - (.*)"
_NUMBER = r"(\d+)"


def _build_message_pattern(template: str, **field_patterns: str) -> str:
    """Build a prefix regex from a message template, replacing its placeholders with patterns."""
    unquoted = {name: rf"\E{pattern}\Q" for name, pattern in field_patterns.items()}
    return rf"\A\Q{template.format(**unquoted)}\E"


def parse_entries(logs: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Parse batch, start, retry and give-up entries from ``instance_id, line_no, log_line`` rows.

    Entries are deduplicated and include ``kind``, ``logged_at`` and the message's numeric fields.
    Truncated messages, continuation lines and entries with an invalid timestamp are dropped.
    ``max_attempts`` is the attempt limit that the jobs were configured with.
    """
    field_patterns = {"batch_id": _NUMBER, "processed": _NUMBER, "inserted": _NUMBER}
    batch_pattern = (
        _build_message_pattern(BATCH_MESSAGE, **field_patterns, seconds=r"(\d+\.\d\d)")
        + r"\z"
    )
    retry_pattern = _build_message_pattern(
        RETRY_MESSAGE, attempt=_NUMBER, attempts=str(max_attempts)
    )

    line = col("log_line")
    message = col("message")
    timestamp = parse_event_time(line.substr(1, 19))
    epoch_millis = unix_millis(timestamp) + line.substr(21, 3).try_cast("int")
    kind = (
        when(message.rlike(batch_pattern), BATCH)
        .when(message == START_MESSAGE, START)
        .when(message.rlike(retry_pattern), RETRY)
        .when(message.startswith(RETRIES_EXHAUSTED_MESSAGE), GIVE_UP)
    )

    def extract_number(pattern: str, group: int, data_type: str = "long") -> Column:
        return regexp_extract(message, pattern, group).try_cast(data_type)

    entry = struct(
        timestamp_millis(epoch_millis).alias("logged_at"),
        regexp_extract(line, _ENTRY_PATTERN, 2).alias("message"),
    )
    is_batch = col("kind") == BATCH
    return (
        # The inline() generator blocks predicate pushdown, so each line is parsed only once.
        logs.select("instance_id", "line_no", inline(array(entry)))
        .withColumn("kind", kind)
        .dropna(subset=["logged_at", "kind"])
        .withColumns(
            {
                "batch_id": when(is_batch, extract_number(batch_pattern, 1)),
                "processed": when(is_batch, extract_number(batch_pattern, 2)),
                "inserted": when(is_batch, extract_number(batch_pattern, 3)),
                "seconds": when(
                    is_batch, extract_number(batch_pattern, 4, "decimal(20,2)")
                ),
                "attempt": when(col("kind") == RETRY, extract_number(retry_pattern, 1)),
            }
        )
        .drop("message")
        .distinct()
    )


def parse_outcomes(logs: DataFrame) -> DataFrame:
    """Parse ``outcome, records, level`` from each ``log_line`` that reports a record outcome.

    The outcome is ``inserted``, ``duplicate`` or the rejection reason.
    """
    batch_pattern = _build_message_pattern(
        BATCH_MESSAGE, batch_id=r"\d+", processed=r"\d+", inserted=_NUMBER, seconds=".+"
    )
    duplicates_pattern = _build_message_pattern(
        DUPLICATES_MESSAGE, load="[^:]+", records=_NUMBER
    )
    rejects_pattern = _build_message_pattern(
        REJECTS_MESSAGE, load="[^:]+", records=_NUMBER, reason=r"(\w+)"
    )
    message = col("message")
    outcomes = {
        batch_pattern: lit("inserted"),
        duplicates_pattern: lit("duplicate"),
        rejects_pattern: regexp_extract(message, rejects_pattern, 2),
    }

    def build_outcome_struct(pattern: str, outcome: Column) -> Column:
        record_count = (
            regexp_extract(message, pattern, 1).try_cast("long").alias("records")
        )
        return struct(outcome.alias("outcome"), record_count)

    level, text = (
        regexp_extract("log_line", _ENTRY_PATTERN, group) for group in (1, 2)
    )
    return (
        logs.select(level.alias("level"), text.alias("message"))
        .select(
            inline(
                array(*(build_outcome_struct(*entry) for entry in outcomes.items()))
            ),
            "level",
        )
        .filter(col("records") > 0)
    )
