"""JDBC sink that stores events in a relational database.

Spark's JDBC writer commits per partition and cannot skip existing keys. Executors therefore
load a staging table in parallel, and a single transaction then merges the new rows into the event
table. The same transaction records the commit name, which makes the write idempotent.
"""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from uuid import UUID, uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, pmod, xxhash64

from tillstream.functions.times import as_utc, format_utc
from tillstream.operators.dedup import first_per_key
from tillstream.operators.events import Lookup, stamp_ingested_at
from tillstream.operators.validation import check_storage_constraints
from tillstream.schema import (
    EVENT_TYPES,
    MAX_LENGTHS,
    PRICE_TYPE,
    REQUIRED_FIELDS,
    STORED_FIELDS,
    STORED_SCHEMA,
    TABLE_COMMENT,
)
from tillstream.sinks.retry import DEFAULT_RETRY_POLICY, STORE_ERRORS, RetryPolicy
from tillstream.workspace import split_by

log = logging.getLogger(__name__)

# Transfer timestamps as UTC strings, since JDBC would shift them by the JVM's time zone.
_TIMESTAMP_COLUMNS = ("event_timestamp", "ingested_at")
_TIMESTAMP_TEXT_TYPE = "VARCHAR(32)"

# Indexes for event lookups, mapping each name suffix to its columns.
_INDEXES = {
    "user": "user_id",
    "product": "product_id",
    "type": "event_type",
    "category": "product_category",
    "time": "event_timestamp",
    "time_type": "event_timestamp, event_type",
}
_EXPORT_INDEX = {"storing": "ingested_at"}


@dataclass(frozen=True)
class Database:
    """JDBC settings for the event table, including a job's limit on concurrent connections.

    ``lookup_indexes`` adds indexes for the common lookup filters, and ``export_index`` adds one
    on ``ingested_at`` for incremental exports. Input other than a single batch is written in
    transactions of about ``rows_per_transaction`` rows.
    """

    url: str
    table: str = "user_events"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_request: int = 5000
    rows_per_transaction: int = 500_000
    lookup_indexes: bool = True
    export_index: bool = False

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]{0,39}", self.table):
            raise ValueError(
                f"Not a plain table name of at most 40 characters: {self.table!r}"
            )


@dataclass(frozen=True)
class Dialect:
    """Database-specific types, SQL syntax and capabilities."""

    id_type: str
    units_per_character: int
    skip_known_ids: str
    has_comments: bool
    time_from_text: str
    time_as_text: str


DIALECTS = {
    "postgresql": Dialect(
        id_type="UUID",
        units_per_character=1,
        skip_known_ids="ON CONFLICT (event_id) DO NOTHING",
        has_comments=True,
        time_from_text="CAST({0} AS TIMESTAMP)",
        time_as_text=f"CAST({{0}} AS {_TIMESTAMP_TEXT_TYPE})",
    ),
    # Derby measures strings in UTF-16 code units, up to two per character. Its casts use the
    # JVM's time zone, which shifts timestamps that fall in a daylight saving time gap.
    "derby": Dialect(
        id_type="VARCHAR(36)",
        units_per_character=2,
        skip_known_ids=(
            "WHERE NOT EXISTS (SELECT 1 FROM {table} known WHERE known.event_id = staged.event_id)"
        ),
        has_comments=False,
        time_from_text="TIMESTAMP({0})",
        time_as_text=(
            "SUBSTR(CHAR(10000 + YEAR({0})), 2, 4) || '-' || SUBSTR(CHAR(100 + MONTH({0})), 2, 2) "
            "|| '-' || SUBSTR(CHAR(100 + DAY({0})), 2, 2) "
            "|| ' ' || SUBSTR(CHAR(100 + HOUR({0})), 2, 2) "
            "|| ':' || SUBSTR(CHAR(100 + MINUTE({0})), 2, 2) "
            f"|| SUBSTR(CAST({{0}} AS {_TIMESTAMP_TEXT_TYPE}), 17)"
        ),
    ),
}


class EventDatabase:
    """An event table accessed over JDBC. The JDBC driver JAR must be on Spark's classpath."""

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        retry: RetryPolicy = DEFAULT_RETRY_POLICY,
    ):
        dialect_name = database.url.removeprefix("jdbc:").partition(":")[0]
        if dialect_name not in DIALECTS:
            raise ValueError(
                f"Unsupported database {dialect_name!r}; use one of {sorted(DIALECTS)}"
            )
        self.spark = spark
        self.database = database
        self.retry = retry
        self.rows_per_commit = database.rows_per_transaction
        self._dialect = DIALECTS[dialect_name]
        self._ledger = f"{database.table}_commits"

    def create(self, with_indexes: bool = True) -> EventDatabase:
        """Create the event table, commit log table and indexes if they do not exist.

        A large initial load is faster if index creation is deferred to a second call afterwards.
        """
        table = self.database.table
        commit_log_schema = (
            "commit_name VARCHAR(200) NOT NULL PRIMARY KEY, inserted BIGINT NOT NULL"
        )
        ddl_by_table = {
            table: self.create_statements(),
            self._ledger: [f"CREATE TABLE {self._ledger} ({commit_log_schema})"],
        }
        indexes = dict(
            _INDEXES if with_indexes and self.database.lookup_indexes else {}
        )
        indexes |= _EXPORT_INDEX if with_indexes and self.database.export_index else {}

        def create_if_not_exists() -> None:
            with self.transaction() as connection:
                for name, statements in ddl_by_table.items():
                    if not _table_exists(connection, name):
                        for statement in statements:
                            execute(connection, statement)
                existing_indexes = get_index_names(connection, table)
                for name, columns in indexes.items():
                    if f"{table}_by_{name}".lower() not in existing_indexes:
                        execute(
                            connection,
                            f"CREATE INDEX {table}_by_{name} ON {table} ({columns})",
                        )

        self.retry.run(create_if_not_exists)
        return self

    def read(self) -> DataFrame:
        """Read all stored events in parallel, partitioned by primary key range."""
        return self._fetch([], self._id_ranges())

    def find(self, event_filter: Lookup) -> DataFrame:
        """Return the events matching the filter, with all predicates pushed down to the database.

        The read is split so that each partition can use an index: one partition for a user or
        product filter, time ranges if both time bounds are set, and primary key ranges otherwise.
        """
        conditions = [
            self._equals(name, value) for name, value in event_filter.texts().items()
        ]
        start, end = (
            bound and as_utc(bound) for bound in (event_filter.start, event_filter.end)
        )
        if start or end:
            conditions.append(self._range("event_timestamp", start, end))
        if event_filter.user_id is not None or event_filter.product_id is not None:
            return self._fetch(conditions, ["1 = 1"])
        if not (start and end):
            return self._fetch(conditions, self._id_ranges())
        num_partitions = self.database.connections
        boundaries = [
            start + (end - start) * i // num_partitions
            for i in range(num_partitions + 1)
        ]
        return self._fetch(
            conditions,
            [
                self._range("event_timestamp", *bounds)
                for bounds in pairwise(boundaries)
            ],
        )

    def last_stored_at(self) -> datetime | None:
        """Return the latest ``ingested_at`` in the table, or None if there is none."""
        subquery = (
            f"(SELECT MAX(ingested_at) AS stored_at FROM {self.database.table}) latest"
        )
        text_expr = self._dialect.time_as_text.format("stored_at")
        timestamp_text = self._first_value(f"SELECT {text_expr} FROM {subquery}")
        return (
            as_utc(datetime.fromisoformat(timestamp_text)) if timestamp_text else None
        )

    def stored_between(
        self, first: datetime | None, last: datetime | None
    ) -> DataFrame:
        """Return events whose ``ingested_at`` is null or between ``first`` and ``last`` inclusive.

        If ``first`` is None, there is no lower bound. If ``last`` is None, only nulls match.
        """
        if last is None:
            return self._fetch(["ingested_at IS NULL"], self._id_ranges())
        conditions = [
            self._range("ingested_at", first, None),
            f"ingested_at <= {self._literal(last)}",
        ]
        return self._fetch(conditions, self._id_ranges()).union(
            self.stored_between(None, None)
        )

    def insert(
        self,
        events_df: DataFrame,
        commit: str,
        order: Sequence[str],
        written_at: datetime | None = None,
        row_count: int | None = None,
    ) -> int:
        """Insert new events in one transaction and return the number of rows inserted.

        Events are deduplicated by ID, keeping the first row by ``order``. A failed attempt is
        rolled back and retried. Once retries are exhausted, the error is raised and the table
        is left unchanged.
        """
        deduped_df = stamp_ingested_at(
            first_per_key(events_df, ["event_id"], order), written_at
        )
        return self._write(deduped_df, commit, row_count)

    def load(self, source_df: DataFrame, commit: str) -> int:
        """Copy rows unchanged from another store, skipping any that violate storage constraints.

        Rows are written in transactions of bounded size, so rerunning resumes an interrupted load.
        """
        valid_df = check_storage_constraints(source_df).filter(col("reason").isNull())
        row_count = source_df.count()
        if row_count <= self.rows_per_commit:
            return self._write(valid_df, commit, row_count)
        num_chunks = math.ceil(row_count / self.rows_per_commit)
        with split_by(valid_df, pmod(xxhash64("event_id"), lit(num_chunks))) as chunks:
            return sum(
                self._write(df, f"{commit}-{i}-of-{num_chunks}", None)
                for i, df in chunks
            )

    def _write(self, events_df: DataFrame, commit: str, row_count: int | None) -> int:
        # Stage null timestamps as empty strings, since Spark cannot write null strings to Derby.
        timestamp_exprs = {
            name: coalesce(format_utc(name), lit("")) for name in _TIMESTAMP_COLUMNS
        }
        staging_df = events_df.select(*STORED_FIELDS).withColumns(timestamp_exprs)
        if row_count is not None and row_count <= self.database.rows_per_request:
            staging_df = staging_df.coalesce(1)

        def stage_and_merge() -> int:
            if (inserted_count := self._inserted_by(commit)) is not None:
                return inserted_count
            with self._staging_table() as staging_table:
                self._load(staging_df, staging_table)
                return self._merge(staging_table, commit)

        return self.retry.run(stage_and_merge)

    def create_statements(self) -> list[str]:
        """Build the DDL for the event table, its primary key, check constraints and comments."""
        table = self.database.table
        types = self._staging_types() | dict.fromkeys(_TIMESTAMP_COLUMNS, "TIMESTAMP")
        types["event_id"] = self._dialect.id_type
        allowed_event_types = ", ".join(f"'{name}'" for name in EVENT_TYPES)
        definitions = [
            *(
                f"{name} {types[name]}{' NOT NULL' * (name in REQUIRED_FIELDS)}"
                for name in types
            ),
            "PRIMARY KEY (event_id)",
            f"CHECK (event_type IN ({allowed_event_types}))",
            "CHECK (price >= 0)",
        ]
        statements = [f"CREATE TABLE {table} ({', '.join(definitions)})"]
        if self._dialect.has_comments:
            statements.append(f"COMMENT ON TABLE {table} IS '{TABLE_COMMENT}'")
            statements.extend(
                f"COMMENT ON COLUMN {table}.{column.name} IS '{column.metadata['comment']}'"
                for column in STORED_SCHEMA
            )
        return statements

    def merge_statement(self, staging_table: str) -> str:
        """Build the SQL that inserts staged rows whose IDs are not yet in the event table."""
        table = self.database.table
        to_timestamp_sql = self._dialect.time_from_text.format
        casts = {
            name: to_timestamp_sql(f"NULLIF({name}, '')") for name in _TIMESTAMP_COLUMNS
        }
        casts["event_id"] = f"CAST(event_id AS {self._dialect.id_type})"
        select_exprs = (casts.get(name, name) for name in STORED_FIELDS)
        # DISTINCT removes the duplicate rows that a retried task writes to the staging table.
        return (
            f"INSERT INTO {table} ({', '.join(STORED_FIELDS)}) "
            f"SELECT DISTINCT {', '.join(select_exprs)} FROM {staging_table} staged "
            + self._dialect.skip_known_ids.format(table=table)
        )

    @contextmanager
    def transaction(self) -> Iterator:
        """Yield a JDBC connection, committing on success and rolling back on error."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                # Rollback fails on a broken connection; that must not mask the original error.
                with suppress(*STORE_ERRORS):
                    connection.rollback()
                raise

    def _connect(self):
        """Connect through Spark's connection factory so JARs added to the session are found."""
        jvm, database = self.spark._jvm, self.database
        settings = {
            **database.properties,
            "url": database.url,
            "dbtable": database.table,
        }
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(settings)
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(database.url)
        return dialect.createConnectionFactory(options).apply(-1)

    def _staging_types(self) -> dict[str, str]:
        units_per_char = self._dialect.units_per_character
        types = {
            "event_id": "VARCHAR(36)",
            **{
                name: f"VARCHAR({max_len * units_per_char})"
                for name, max_len in MAX_LENGTHS.items()
            },
            "event_type": "VARCHAR(20)",
            "price": PRICE_TYPE.simpleString().upper(),
        }
        return types | dict.fromkeys(_TIMESTAMP_COLUMNS, _TIMESTAMP_TEXT_TYPE)

    @contextmanager
    def _staging_table(self) -> Iterator[str]:
        """Yield a new staging table per attempt, isolated from earlier attempts' zombie tasks."""
        staging_table = f"{self.database.table}_staging_{uuid4().hex[:12]}"
        columns = ", ".join(
            f"{name} {sql_type}" for name, sql_type in self._staging_types().items()
        )
        with self.transaction() as connection:
            execute(connection, f"CREATE TABLE {staging_table} ({columns})")
        try:
            yield staging_table
        finally:
            try:
                with self.transaction() as connection:
                    execute(connection, f"DROP TABLE {staging_table}")
            except Py4JJavaError:
                log.warning("The staging table %s could not be dropped", staging_table)

    def _load(self, rows: DataFrame, staging_table: str) -> None:
        writer = rows.write.options(
            numPartitions=self.database.connections,
            batchsize=self.database.rows_per_request,
        )
        writer.jdbc(
            self.database.url, staging_table, "append", dict(self.database.properties)
        )

    def _merge(self, staging_table: str, commit: str) -> int:
        with self.transaction() as connection:
            inserted_count = execute(connection, self.merge_statement(staging_table))
            execute(
                connection,
                f"INSERT INTO {self._ledger} VALUES (?, ?)",
                commit,
                inserted_count,
            )
        return inserted_count

    def _inserted_by(self, commit: str) -> int | None:
        return self._first_value(
            f"SELECT inserted FROM {self._ledger} WHERE commit_name = ?", commit
        )

    def _first_value(self, query: str, *parameters: str) -> str | int | None:
        with self.transaction() as connection, _prepare_statement(
            connection, query, *parameters
        ) as statement:
            result_set = statement.executeQuery()
            return result_set.getObject(1) if result_set.next() else None

    def _fetch(
        self, conditions: Sequence[str], partition_predicates: list[str]
    ) -> DataFrame:
        """Read the rows matching all conditions, using one connection per partition predicate."""
        text_exprs = (
            f"{self._dialect.time_as_text.format(name)} AS {name}_text"
            for name in _TIMESTAMP_COLUMNS
        )
        query = f"SELECT {', '.join([*STORED_FIELDS, *text_exprs])} FROM {self.database.table}"
        df = self.spark.read.option("fetchsize", self.database.rows_per_request).jdbc(
            self.database.url,
            f"({query} WHERE {' AND '.join(conditions) or '1 = 1'}) events",
            predicates=partition_predicates,
            properties=dict(self.database.properties),
        )
        timestamp_exprs = {
            name: concat(f"{name}_text", lit("Z")).cast("timestamp")
            for name in _TIMESTAMP_COLUMNS
        }
        return (
            df.toDF(*map(str.lower, df.columns))
            .withColumns(timestamp_exprs)
            .select(*STORED_FIELDS)
        )

    def _equals(self, column: str, text: str) -> str:
        # Also compare lengths, since some databases pad the shorter string with spaces.
        surrogate_pair_count = sum(ord(character) > 0xFFFF for character in text)
        length = len(text) + surrogate_pair_count * (
            self._dialect.units_per_character - 1
        )
        return f"{column} = {self._literal(text)} AND LENGTH({column}) = {length}"

    def _literal(self, value: str | datetime) -> str:
        """Format a string or UTC timestamp as a SQL literal.

        Values are inlined because Spark's JDBC reader cannot bind parameters.
        """
        if isinstance(value, datetime):
            timestamp_text = (
                as_utc(value).replace(tzinfo=None).isoformat(" ", "microseconds")
            )
            return self._dialect.time_from_text.format(f"'{timestamp_text}'")
        return "'" + value.replace("'", "''") + "'"

    def _range(
        self, column: str, low: str | datetime | None, high: str | datetime | None
    ) -> str:
        bounds = ((">=", low), ("<", high))
        conditions = [
            f"{column} {op} {self._literal(bound)}" for op, bound in bounds if bound
        ]
        return " AND ".join(conditions) or "1 = 1"

    def _id_ranges(self) -> list[str]:
        num_partitions = self.database.connections
        boundaries = [
            None,
            *(
                str(UUID(int=2**128 * i // num_partitions))
                for i in range(1, num_partitions)
            ),
            None,
        ]
        return [self._range("event_id", *bounds) for bounds in pairwise(boundaries)]


def execute(connection, sql: str, *parameters: str | int) -> int:
    """Execute a statement on a JDBC connection and return the number of affected rows."""
    with _prepare_statement(connection, sql, *parameters) as statement:
        return statement.executeLargeUpdate()


@contextmanager
def _prepare_statement(connection, sql: str, *parameters: str | int) -> Iterator:
    with closing(connection.prepareStatement(sql)) as statement:
        for position, value in enumerate(parameters, start=1):
            statement.setObject(position, value)
        yield statement


def get_index_names(connection, table: str) -> set[str]:
    """Return the table's index names in lowercase."""
    metadata = connection.getMetaData()
    index_names = set()
    table_identifier = (
        None,
        connection.getSchema(),
        _normalize_table_name(metadata, table),
    )
    with closing(metadata.getIndexInfo(*table_identifier, False, True)) as result_set:
        while result_set.next():
            index_names.add((result_set.getString("INDEX_NAME") or "").lower())
    return index_names


def _table_exists(connection, table: str) -> bool:
    metadata = connection.getMetaData()
    table_name = _normalize_table_name(metadata, table)
    with closing(
        metadata.getTables(None, connection.getSchema(), table_name, None)
    ) as result_set:
        # getTables treats the name as a LIKE pattern, where an underscore matches any character.
        while result_set.next():
            if result_set.getString("TABLE_NAME") == table_name:
                return True
    return False


def _normalize_table_name(metadata, table: str) -> str:
    return table.upper() if metadata.storesUpperCaseIdentifiers() else table.lower()
