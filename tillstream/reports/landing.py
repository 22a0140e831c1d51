"""Landing file reports: event counts, format checks, redeliveries, gaps and reconciliation.

``files`` is an archive table, with one row per file: ``file_name``, ``modified_at`` and
``file_text``. All reports exclude hidden files.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    sha2,
    size,
    struct,
    trim,
    zeroifnull,
)

from tillstream.functions.identifiers import is_uuid
from tillstream.functions.measures import is_purchase, is_view
from tillstream.operators.dedup import first_per_key, prepare_stored_ids_for_join
from tillstream.operators.graphs import connected_components, build_group_edges
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import last_before, with_running_aggregates
from tillstream.operators.validation import (
    DEFAULT_RULES,
    ValidationRules,
    drop_corrupt,
    validate_rows,
)
from tillstream.sources import records
from tillstream.workspace import materialize, materialize_with_metrics, spread

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def count_events_by_file(rows: DataFrame, is_event: Column) -> DataFrame:
    """Count events, purchases and views per ``file_name`` among rows matching ``is_event``."""
    return (
        rows.withColumn("event_type", lower(trim("event_type")))
        .groupBy("file_name")
        .agg(
            count_if(is_event).alias("events"),
            count_if(is_event & is_purchase()).alias("purchases"),
            count_if(is_event & is_view()).alias("views"),
        )
    )


def file_event_tally(files: DataFrame) -> DataFrame:
    """Count the events, purchases and views in each file, including invalid ones."""
    return count_events_by_file(
        records.parse_fields(_split_into_lines(files)), _is_event()
    )


def landing_file_check(files: DataFrame) -> DataFrame:
    """Check each file's name, header, trailing newline, IDs and prices against the contract."""
    has_trailing_newline = col("file_text").endswith("\n")
    lines = _split_into_lines(files.withColumn("ends_complete", has_trailing_newline))
    is_expected_header = (col("line_no") == col("header_no")) & col("line").isin(
        records.HEADER, _BYTE_ORDER_MARK + records.HEADER
    )
    has_valid_id = is_uuid(coalesce("event_id", lit("")))
    price = zeroifnull(col("price").try_cast("double"))
    has_valid_price = (price > 0) & (price < math.inf)
    return (
        records.parse_fields(lines)
        .groupBy("file_name")
        .agg(
            records.matches_file_name_pattern(col("file_name")).alias("name_ok"),
            bool_or(is_expected_header).alias("header_ok"),
            bool_or("ends_complete").alias("ends_complete"),
            count_if(records.is_record()).alias("records"),
            count_if(records.is_record() & col("fault").isNotNull()).alias("corrupt"),
            count_if(_is_event() & ~has_valid_id).alias("bad_ids"),
            count_if(_is_event() & is_view() & col("price").isNotNull()).alias(
                "priced_views"
            ),
            count_if(_is_event() & is_purchase() & ~has_valid_price).alias(
                "unpriced_purchases"
            ),
        )
    )


def redelivered_files(files: DataFrame) -> DataFrame:
    """Find files whose records exactly duplicate an earlier file, each paired with its original.

    Files are compared by the SHA-256 of their records, so no text is shuffled.
    """
    record_lines = F.slice("lines", 2, size("lines"))
    digests = (
        files.filter(records.is_visible())
        .withColumn("lines", F.filter(records.text_lines(), records.is_filled))
        .select(
            "file_name",
            "modified_at",
            size(record_lines).cast("long").alias("records"),
            sha2(array_join(record_lines, "\n"), 256).alias("digest"),
        )
    )
    digests = materialize(digests, "file-digests").filter(col("records") > 0)
    earliest_file = F.min(struct("modified_at", "file_name"))
    originals = digests.groupBy("digest").agg(
        earliest_file["file_name"].alias("original_file")
    )
    return (
        lookup_join(digests, originals, ["digest"])
        .filter(~col("file_name").eqNullSafe(col("original_file")))
        .select("file_name", "original_file", "records")
    )


def file_sequence_gaps(files: DataFrame) -> DataFrame:
    """Find ranges of missing file sequence numbers between the lowest and highest present."""
    file_numbers = files.select(
        records.file_number(col("file_name")).alias("number")
    ).dropna()
    file_numbers = materialize(file_numbers.distinct(), "file-numbers")
    number = col("number")
    previous = col("previous")
    return (
        with_running_aggregates(
            file_numbers, [], ["number"], previous=last_before(number)
        )
        .filter(number - previous > 1)
        .select(
            (previous + 1).alias("first_missing"),
            (number - 1).alias("last_missing"),
            (number - previous - 1).alias("missing_files"),
        )
    )


def ingest_reconciliation(
    files: DataFrame, stored_events: DataFrame, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Count each file's records by their outcome if all files were loaded into ``stored_events``.

    The outcomes are ``corrupt``, ``rejected``, ``already_stored``, ``repeated`` (a duplicate of an
    earlier record) and ``inserted``.
    """
    validated = validate_rows(
        records.parse_records(records.filter_record_lines(_split_into_lines(files))),
        rules,
    )
    reason = col("reason")
    validation_results, metrics = materialize_with_metrics(
        validated.select(*records.ARRIVAL_ORDER, reason, "event_id"),
        "verdicts",
        rows=count("*"),
    )
    valid_rows = validation_results.filter(reason.isNull())
    deduplicated = first_per_key(valid_rows, ["event_id"], records.ARRIVAL_ORDER)
    stored_ids = prepare_stored_ids_for_join(valid_rows, stored_events, metrics["rows"])
    rows_by_tag = {
        "listed": files.filter(records.is_visible()),
        "records": validation_results,
        "corrupt": validation_results.filter(reason == "corrupt_record"),
        "rejected": validation_results.filter(reason != "corrupt_record"),
        "already_stored": valid_rows.join(stored_ids, "event_id", "left_semi"),
        "inserted": deduplicated.join(stored_ids, "event_id", "left_anti"),
    }
    tagged = (
        rows.select("file_name", lit(tag).alias("tag"))
        for tag, rows in rows_by_tag.items()
    )
    classified_count = sum(
        col(tag) for tag in ("corrupt", "rejected", "already_stored", "inserted")
    )
    return (
        reduce(DataFrame.unionByName, tagged)
        .groupBy("file_name")
        .agg(*(count_if(col("tag") == tag).alias(tag) for tag in rows_by_tag))
        .select(
            "file_name",
            "records",
            "corrupt",
            "rejected",
            "already_stored",
            (col("records") - classified_count).alias("repeated"),
            "inserted",
        )
    )


def redelivery_clusters(rows: DataFrame) -> DataFrame:
    """Cluster the source files of parsed rows that share event IDs, directly or transitively."""
    file_event_ids = (
        drop_corrupt(rows)
        .select("seq", "file_name", lower(trim("event_id")).alias("event_id"))
        .filter(is_uuid(col("event_id")))
    )
    edges = build_group_edges(file_event_ids, group="event_id", member="file_name")
    components = connected_components(edges).withColumnRenamed("node", "file_name")

    clusters = components.groupBy("component").agg(
        F.min("file_name").alias("cluster_file"), count("*").alias("cluster_size")
    )
    return (
        rows.select("file_name")
        .distinct()
        .join(lookup_join(components, clusters, ["component"]), "file_name", "left")
        .select(
            "file_name",
            coalesce("cluster_file", "file_name").alias("cluster_file"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def _split_into_lines(files: DataFrame) -> DataFrame:
    return spread(records.explode_numbered_lines(files), "file_name", "line_no")


def _is_event() -> Column:
    return records.is_record() & col("fault").isNull()
