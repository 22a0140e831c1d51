"""Reporting period and fixed reference time for the named queries."""

from datetime import UTC, datetime

from tillstream.operators.validation import ValidationRules

PERIOD_START = datetime(2024, 1, 1, tzinfo=UTC)
MID_PERIOD = datetime(2024, 1, 16, tzinfo=UTC)
LAST_WEEK_START = datetime(2024, 1, 24, tzinfo=UTC)
REFERENCE_TIME = datetime(2024, 1, 31, tzinfo=UTC)

RULES = ValidationRules(clock=REFERENCE_TIME)
