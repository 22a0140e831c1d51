"""Convert shop actions to events and write them to the landing folder as CSV files."""

import logging
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillstream.folders import Folder
from tillstream.functions.measures import total
from tillstream.operators.events import events_from_actions
from tillstream.reports.landing import count_events_by_file
from tillstream.sinks.landing import ROWS_PER_FILE, write_landing_files
from tillstream.sinks.parquet_tables import AppendTable
from tillstream.sources.landing import read_well_formed

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "file_name string, events long, purchases long, views long"


@dataclass(frozen=True)
class ProducerRun:
    """Total counts for one producer run, with a breakdown by output file in ``per_file``."""

    files: int
    events: int
    purchases: int
    views: int
    per_file: DataFrame


def produce(
    actions: DataFrame,
    catalog: DataFrame,
    landing_folder: str,
    report_folder: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> ProducerRun:
    """Write one event per action and append per-file counts to the table in ``report_folder``."""
    spark = actions.sparkSession
    events = events_from_actions(actions, catalog)
    file_numbers = write_landing_files(events, landing_folder, rows_per_file)

    landed_events = read_well_formed(spark, landing_folder, file_numbers)
    report = AppendTable(Folder(spark, report_folder), _REPORT_SCHEMA)
    commit_id = f"run-{uuid4().hex}"
    file_count = report.append(
        count_events_by_file(landed_events, is_event=lit(True)), commit_id
    )
    per_file = report.read_commit(commit_id)

    totals = per_file.agg(total("events"), total("purchases"), total("views")).first()
    log.info(
        "Landed %d files with %d events: %d purchases, %d views", file_count, *totals
    )
    return ProducerRun(file_count, *totals, per_file)
