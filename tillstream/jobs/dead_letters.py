"""Replay quarantined rows after the validation rules change."""

from dataclasses import dataclass, replace
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame

from tillstream.operators.validation import (
    ValidationRules,
    select_valid_events,
    validate_rows,
)
from tillstream.sinks.quarantine import Quarantine
from tillstream.sinks.target import EventTarget
from tillstream.workspace import cached


@dataclass(frozen=True)
class ReplayResult:
    """The cleaned rows released by a replay, and the commit that inserted the new ones."""

    released: DataFrame
    commit: str


def replay_quarantine(
    quarantine: Quarantine, target: EventTarget, rules: ValidationRules
) -> ReplayResult:
    """Revalidate parsed rows still in quarantine, then insert and release the valid ones.

    Rows are inserted before they are released, so an interrupted replay loses no data and is safe
    to retry.
    """
    # Pin the clock so a row rejected as future-dated during the insert cannot be released later.
    rules = replace(rules, clock=rules.clock or datetime.now(UTC))

    def revalidate(rows: DataFrame) -> DataFrame:
        return select_valid_events(validate_rows(rows.drop("reason"), rules))

    commit_id = f"replay-{uuid4().hex}"
    with cached(revalidate(quarantine.open_rows())) as valid_events:
        if row_count := valid_events.count():
            target.insert(
                valid_events, commit_id, quarantine.origin, rules.clock, row_count
            )
            quarantine.release(valid_events, commit_id)
    return ReplayResult(revalidate(quarantine.released_rows(commit_id)), commit_id)
