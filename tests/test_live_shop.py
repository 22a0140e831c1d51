"""Test the producer writing events in ordered, evenly sized batches while the ingest job runs."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import NOON, make_df, recorded_stages
from tillstream.plans.sites import create_site
from tillstream.settings import BatchSettings
from tillstream.streaming.live_shop import RunTotals, produce_and_ingest

SAMPLE_PRODUCT = {
    "product_id": "PROD_000001",
    "product_name": "Kettle",
    "product_category": "Kitchenware",
}


@pytest.fixture
def site(spark):
    site = create_site(spark, BatchSettings(max_files=0, interval_seconds=0.1))
    return replace(site, landing=replace(site.landing, rows_per_file=10_000))


def run(spark, site, action_user_pairs, num_batches=2):
    view = {
        "product_id": SAMPLE_PRODUCT["product_id"],
        "event_type": "view",
        "occurred_at": NOON,
    }
    rows = [
        view | {"action_id": action_id, "user_no": user_no}
        for action_id, user_no in action_user_pairs
    ]
    actions_df = make_df(spark, "user_actions", rows)
    catalog_df = make_df(spark, "product_catalog", [SAMPLE_PRODUCT])
    return produce_and_ingest(actions_df, catalog_df, site, num_batches)


def read_landed_users(site):
    files = sorted(Path(site.landing.folder).glob("events_*.csv"))
    readers = (csv.DictReader(file.read_text().splitlines()) for file in files)
    return [[row["user_id"][-1:] for row in reader] for reader in readers]


def test_events_are_materialized_once_and_counted_without_extra_scan(spark, site):
    with recorded_stages(spark) as stages:
        totals = run(spark, site, [(n, n) for n in range(1000)])
    assert totals == RunTotals(produced=1000, inserted=1000)
    # Each event is written three times: when produced, to the landing folder and to the store.
    assert sum(stage.outputRecords() for stage in stages) == 3 * 1000
    assert sum(stage.inputRecords() for stage in stages) < 8 * 1000


@pytest.mark.parametrize("actions", [[], [(None, 1)], [(5, 1)]])
def test_writes_no_empty_files_with_fewer_actions_than_batches(spark, site, actions):
    assert run(spark, site, actions) == RunTotals(
        produced=len(actions), inserted=len(actions)
    )
    assert read_landed_users(site) == [["1"]] * len(actions)
