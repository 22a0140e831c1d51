"""Log format and message templates, written by the ingest job and parsed by the log reports."""

import logging
import time

# Line format and messages used in existing ingest logs. Reports depend on their exact text.
LINE_FORMAT = "%(asctime)s - %(name)s - %(levelname)s - %(message)s"
START_MESSAGE = "Streaming query started successfully"
BATCH_MESSAGE = (
    "Batch {batch_id}: Processed {processed} records, inserted {inserted} in {seconds}s"
)
RETRY_MESSAGE = "Database operation failed (attempt {attempt}/{attempts})"
RETRIES_EXHAUSTED_MESSAGE = "Database operation failed after"

# Messages for records that a batch or backfill skipped or quarantined.
DUPLICATES_MESSAGE = "{load}: Skipped {records} duplicate events"
REJECTS_MESSAGE = "{load}: Quarantined {records} records as {reason}"


def create_log_formatter() -> logging.Formatter:
    """Create a formatter that uses ``LINE_FORMAT`` with UTC timestamps."""
    formatter = logging.Formatter(LINE_FORMAT)
    formatter.converter = time.gmtime
    return formatter
