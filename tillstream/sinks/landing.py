"""Write events as landing files that an ingest job can pick up."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, replace

from tillstream.folders import Folder
from tillstream.functions.numbers import format_price
from tillstream.functions.times import as_utc, format_event_time
from tillstream.schema import EVENT_FIELDS, TEXT_FIELDS
from tillstream.sources.records import CSV_DIALECT, FILE_NAME_PATTERN

ROWS_PER_FILE = 10
BULK_ROWS_PER_FILE = 1_000_000

_FILE_NAME = "events_{time:%Y%m%d_%H%M%S}_{number:06d}.csv"
_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "header": True,
    "lineSep": "\r\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MAX_CONCURRENT_RENAMES = 16


def write_landing_files(
    events: DataFrame,
    folder: str,
    rows_per_file: int = ROWS_PER_FILE,
    written_at: datetime | None = None,
    order: str | None = None,
) -> range:
    """Write events to CSV files in ``folder`` and return the files' sequence numbers.

    Executors write to a hidden staging folder. Each finished file is then renamed into place, with
    a sequence number that continues from the folder's highest. A failure during staging publishes
    nothing. If an ``order`` column is given, rows are sorted by it, and file names, modification
    times and publication order follow the same ordering.
    """
    if rows_per_file < 1:
        raise ValueError("A file must be allowed at least one row")
    landing_dir = Folder(events.sparkSession, folder)
    timestamp = as_utc(written_at) if written_at else datetime.now(UTC)
    if order:
        events = events.orderBy(order)
    with landing_dir.staging() as staging_dir:
        parts_dir = staging_dir / "parts"
        writer = _format_csv_fields(events).write.options(
            **_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file
        )
        writer.csv(parts_dir.path)
        part_files = parts_dir.names("part-")
        first_number = _next_file_number(landing_dir)
        file_numbers = range(first_number, first_number + len(part_files))

        def publish(part_file: str, number: int) -> None:
            if order:
                parts_dir.set_modified(
                    part_file, int(datetime.now(UTC).timestamp() * 1000)
                )
            parts_dir.move(
                part_file, landing_dir, _FILE_NAME.format(time=timestamp, number=number)
            )

        with ThreadPoolExecutor(1 if order else _MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(publish, part_files, file_numbers))
    return file_numbers


def _format_csv_fields(events: DataFrame) -> DataFrame:
    """Format the eight event fields for CSV. Values cannot span lines, so breaks become spaces."""
    if dict(events.dtypes)["event_timestamp"] != "string":
        events = events.withColumn(
            "event_timestamp", format_event_time("event_timestamp")
        )
    text_columns = {
        name: _replace_line_breaks(col(name))
        for name in (*TEXT_FIELDS, "event_timestamp")
    }
    return events.withColumns(
        {**text_columns, "price": format_price(col("price"))}
    ).select(*EVENT_FIELDS)


def _replace_line_breaks(text: Column) -> Column:
    return replace(replace(text, lit("\r"), lit(" ")), lit("\n"), lit(" "))


def _next_file_number(landing_dir: Folder) -> int:
    matches = (
        re.fullmatch(FILE_NAME_PATTERN, name) for name in landing_dir.names("events_")
    )
    return max((int(match[1]) + 1 for match in matches if match), default=0)
