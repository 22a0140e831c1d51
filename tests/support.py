"""Test helpers for Spark session setup, test data builders and comparison against DuckDB."""

import csv
import io
import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from hashlib import md5
from pathlib import Path
from uuid import UUID

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillstream.plans.index import expand_sql
from tillstream.schema import EVENT_FIELDS
from tillstream.session import start_session
from tillstream.sources.tables import TABLE_SCHEMAS, table_path

NOON = datetime(2024, 1, 10, 12, tzinfo=UTC)
SECOND = timedelta(seconds=1)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_STRING_FIELDS = dict.fromkeys(EVENT_FIELDS[:6], pa.string())
_COLUMNS = {
    "user_events": {
        **_STRING_FIELDS,
        "price": pa.decimal128(10, 2),
        "event_timestamp": _TIMESTAMP_TYPE,
        "ingested_at": _TIMESTAMP_TYPE,
    },
    "landing_files": {
        "file_name": "string",
        "modified_at": _TIMESTAMP_TYPE,
        "file_text": "string",
    },
    "raw_events": {
        "seq": "int64",
        "file_name": "string",
        "received_at": _TIMESTAMP_TYPE,
        **_STRING_FIELDS,
        "price": "double",
        "event_timestamp": "string",
        "corrupt_record": "string",
    },
    "sink_batches": {
        "batch_id": "int64",
        "row_no": "int64",
        **_STRING_FIELDS,
        "price": "double",
        "event_timestamp": _TIMESTAMP_TYPE,
    },
    "user_actions": {
        "action_id": "int64",
        "user_no": "int64",
        "product_id": "string",
        "event_type": "string",
        "price": "double",
        "occurred_at": _TIMESTAMP_TYPE,
    },
    "product_catalog": {
        "product_id": "string",
        "product_name": "string",
        "product_category": "string",
        "base_price": "double",
    },
    "job_logs": {"instance_id": "int64", "line_no": "int64", "log_line": "string"},
}


def create_local_session(temp_dir: Path) -> SparkSession:
    """Create a local Spark session in a non-UTC time zone to expose time zone dependencies."""
    # Tests run thousands of tiny jobs, so tune the JVM for fast JIT and a small, reused heap.
    java_options = (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages "
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn400m "
        f"-Dderby.stream.error.file={temp_dir}/derby.log"
    )
    spark = start_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.buffer.pageSize": "1m",
            "spark.checkpoint.dir": f"{temp_dir}/shared",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.warehouse.dir": f"{temp_dir}/warehouse",
            "spark.ui.enabled": "false",
            # Tests read stage metrics. Above this limit, Spark can evict even recent stages.
            "spark.ui.retainedStages": "100000",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def uuid(label: object) -> str:
    return str(UUID(md5(str(label).encode()).hexdigest()))


def make_raw_event(number: int, **changes) -> dict:
    """Build a valid purchase event in the landing file format."""
    return {
        "event_id": uuid(number),
        "user_id": "USER_000002",
        "product_id": "PROD_000001",
        "product_name": "Kettle",
        "product_category": "Kitchenware",
        "event_type": "purchase",
        "price": 19.99,
        "event_timestamp": "2024-01-10 12:00:00",
    } | changes


def make_clean_event(number: int, **changes) -> dict:
    """Build the `make_raw_event` purchase as it appears after validation."""
    return make_raw_event(number, event_timestamp=NOON) | changes


def stored(number: int, **changes) -> dict:
    """Build the `make_raw_event` purchase with the event store schema."""
    return (
        make_clean_event(number, price=Decimal("19.99"), ingested_at=NOON + 5 * SECOND)
        | changes
    )


def to_csv_text(events: list[dict], line_terminator: str = "\r\n") -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, EVENT_FIELDS, lineterminator=line_terminator)
    writer.writeheader()
    writer.writerows(events)
    return buffer.getvalue()


def write_landing_file(
    landing_dir: str | Path, name: str, text: str, offset_seconds: int = 0
) -> None:
    """Write a landing file and set its modification time to `offset_seconds` after `NOON`."""
    path = Path(landing_dir) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    os.utime(path, (NOON.timestamp() + offset_seconds,) * 2)


def write_rows(path: str | Path, table_name: str, rows: list[dict]) -> str:
    """Write rows to a Parquet file using the named table's schema."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(_COLUMNS[table_name])), path)
    return str(path)


def write_dataset(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name in TABLE_SCHEMAS:
        write_rows(table_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Missing values are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(_COLUMNS[table_name]))
    )


def columns(spark: SparkSession, **values: list) -> DataFrame:
    return spark.createDataFrame(pa.table(values))


def collect_rows(result: DataFrame | pa.Table, *sort_columns: str) -> list[dict]:
    return sorted(
        _to_utc_table(result).to_pylist(),
        key=lambda row: [row[name] for name in sort_columns],
    )


def collect_values(df: DataFrame, *column_names: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    rows = _sorted_rows(df.select(*column_names).toArrow())
    return rows if len(column_names) > 1 else [value for (value,) in rows]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL against a dataset in DuckDB, expanding any shared subqueries."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(expand_sql(sql)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats use a tolerance."""
    actual_table = _to_utc_table(actual)
    expected_table = _to_utc_table(expected)
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.schema.types == expected_table.schema.types
    actual_rows = _sorted_rows(actual_table)
    expected_rows = _sorted_rows(expected_table)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _to_utc_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = {
        f.name: _TIMESTAMP_TYPE if pa.types.is_timestamp(f.type) else f.type
        for f in table.schema
    }
    return table.cast(pa.schema(types))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if isinstance(value, float) and math.isnan(value):
            return (2,)
        return (0,) if value is None else (1, value)

    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: list(map(sort_key, row)))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each Spark stage run in the block."""
    context, stages = spark.sparkContext._jsc.sc(), []
    first_stage_id = context.dagScheduler().nextStageId()
    yield stages
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    stages.extend(map(context.statusStore().lastStageAttempt, stage_ids))
