import csv
import gzip
import re

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.support import (
    NOON,
    to_csv_text,
    make_df,
    write_landing_file,
    collect_rows,
    stored,
    uuid,
    collect_values,
    make_raw_event,
)
from tillstream.jobs.producer import produce
from tillstream.sinks.landing import write_landing_files
from tillstream.sources.landing import (
    BatchReader,
    read_records,
    scan_files,
    stream_files,
)
from tillstream.sources.records import FILE_NAME_PATTERN, parse_records
from tillstream.sources.tables import read_table
from tillstream.streaming.intake import LandedRecords
from tillstream.workspace import get_shared_folder


def list_visible_files(path):
    return sorted(file.name for file in path.iterdir() if file.name[0] not in "._")


def test_corrupt_record_detection_is_unaffected_by_column_pruning(spark, tmp_path):
    # Synthetic test data with deliberately malformed lines.
    text = (
        to_csv_text([make_raw_event(0), make_raw_event(1, price="abc")])
        + "too,few\r\n"
        + "1," * 8
    )
    write_landing_file(tmp_path, "a.csv", text)
    records_df = read_records(spark, str(tmp_path))

    assert collect_values(records_df.filter("corrupt_record IS NULL"), "user_id") == [
        "USER_000002"
    ]
    assert collect_values(
        records_df.filter("corrupt_record IS NOT NULL"), "line_no"
    ) == [3, 4, 5]


@pytest.mark.parametrize("whole_file_bytes", [10_000, 1], ids=["small", "large"])
@pytest.mark.parametrize("streamed", [False, True], ids=["batch", "stream"])
def test_small_and_large_files_parse_identically(
    spark, tmp_path, folder, whole_file_bytes, streamed
):
    # Synthetic test files with corrupt content or misleading extensions.
    landing_dir = tmp_path / "landing"
    text = to_csv_text([make_raw_event(0), make_raw_event(1)])
    for name in ("plain.csv.gz", "plain 12:00.ZSTD"):
        write_landing_file(landing_dir, name, text)
    write_landing_file(landing_dir, "marked.csv", f"\N{BYTE ORDER MARK}\n{text}")
    write_landing_file(landing_dir, "cut.csv", text[:-1])
    write_landing_file(landing_dir, "marked and cut.csv", "\N{BYTE ORDER MARK}\n\r")
    write_landing_file(landing_dir / "nested", "ignored.csv", text)
    (landing_dir / "packed.csv.gz").write_bytes(
        gzip.compress(text.encode(), compresslevel=0, mtime=0)
    )
    entries_before = get_shared_folder(spark).names()

    if streamed:
        files_df = stream_files(spark, str(landing_dir), 2, whole_file_bytes)
        records_df = LandedRecords(folder / "records").catch_up(files_df)
        assert get_shared_folder(spark).names() == entries_before
    else:
        records_df = read_records(spark, str(landing_dir), whole_file_bytes)

    timestamp = "2024-01-10 12:00:00"
    first = (uuid(0), timestamp)
    second = (uuid(1), timestamp)
    corrupt = (None, None)
    expected = {
        "cut.csv": [first, (uuid(1), f"{timestamp}\r")],
        "marked and cut.csv": [corrupt],
        "marked.csv": [corrupt, first, second],
        # Gzip level 0 leaves the CSV lines readable between the binary header and trailer.
        "packed.csv.gz": [first, second, corrupt],
        "plain 12:00.ZSTD": [first, second],
        "plain.csv.gz": [first, second],
    }
    assert collect_values(
        records_df, "file_name", "line_no", "event_id", "event_timestamp"
    ) == [
        (name, line_no, *row)
        for name in expected
        for line_no, row in enumerate(expected[name], 2)
    ]


def test_open_batch_does_not_reread_source_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    write_landing_file(landing_dir, "small.csv", to_csv_text([make_raw_event(0)]))
    write_landing_file(
        landing_dir,
        "large.csv",
        to_csv_text([make_raw_event(number) for number in range(9)]),
    )
    reader = BatchReader(parse_records)
    prepared_df = reader.prepare(
        scan_files(spark, str(landing_dir), whole_file_bytes=400)
    )

    with reader.open(prepared_df, late_lines=col("line_no") > 2) as batch:
        landing_dir.rename(tmp_path / "moved")
        assert (batch.files, batch.counts, len(collect_rows(batch.rows))) == (
            2,
            {"late_lines": 8},
            10,
        )


def test_landing_files_are_plain_csv_with_sequence_numbers(spark, tmp_path):
    product_name = ' a, "b" \\ é '
    events_df = make_df(
        spark, "user_events", [stored(n, product_name=product_name) for n in range(25)]
    )
    assert write_landing_files(
        events_df.coalesce(1), str(tmp_path), written_at=NOON
    ) == range(3)
    assert write_landing_files(
        events_df.limit(1), str(tmp_path), written_at=NOON
    ) == range(3, 4)

    file_names = list_visible_files(tmp_path)
    assert file_names == [
        f"events_20240110_120000_00000{number}.csv" for number in range(4)
    ]
    contents = [(tmp_path / name).read_text(encoding="utf-8") for name in file_names]
    records_per_file = [list(csv.DictReader(text.splitlines())) for text in contents]
    assert [len(records) for records in records_per_file] == [10, 10, 5, 1]
    assert records_per_file[0][0] == make_raw_event(
        0, product_name=product_name, price="19.99"
    )


def test_failed_write_publishes_no_files(spark, tmp_path):
    events_df = make_df(
        spark, "user_events", [stored(n, user_id=str(n)) for n in range(30)]
    )
    failing_col = when(col("user_id") == "29", raise_error("disk full")).otherwise(
        col("user_id")
    )
    with pytest.raises(Exception, match="disk full"):
        write_landing_files(
            events_df.repartition(2).withColumn("user_id", failing_col), str(tmp_path)
        )
    assert list_visible_files(tmp_path) == []


def test_producer_reports_only_files_from_current_run(spark, tmp_path):
    write_landing_file(
        tmp_path / "landing",
        "events_20240101_000000_000041.csv",
        to_csv_text([make_raw_event(0)]),
    )
    event_types = ["view"] * 12 + ["purchase"] * 4 + [None]
    actions = [
        {"action_id": n, "event_type": event_type}
        for n, event_type in enumerate(event_types)
    ]
    run = produce(
        make_df(spark, "user_actions", actions * 2),
        make_df(spark, "product_catalog", []),
        str(tmp_path / "landing"),
        str(tmp_path / "report"),
    )

    assert (run.events, run.purchases, run.views) == (17, 4, 12)
    file_stats = collect_rows(run.per_file, "file_name")
    sequence_numbers = [
        int(re.fullmatch(FILE_NAME_PATTERN, row["file_name"])[1]) for row in file_stats
    ]
    assert sequence_numbers == list(range(42, 42 + run.files))
    assert max(row["events"] for row in file_stats) <= 10
