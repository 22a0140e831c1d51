"""Event, user and product identifiers."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_string, lit, md5, overlay, when

_UUID_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)
_HYPHEN_POSITIONS = (9, 14, 19, 24)


def is_uuid(text: Column) -> Column:
    """Check whether ``text`` is a UUID in 8-4-4-4-12 hex format, ignoring case."""
    return text.rlike(_UUID_PATTERN)


def derive_event_id(user_id: Column, product_id: Column, time_text: Column) -> Column:
    """Derive a deterministic event ID: the MD5 of user, product and timestamp, in UUID format.

    A redelivered event gets the same ID, so the store can deduplicate it. Distinct actions by the
    same user on the same product in the same second also share an ID. Null if any input is null.
    """
    event_id = md5(concat(user_id, lit("_"), product_id, lit("_"), time_text))
    for position in _HYPHEN_POSITIONS:
        event_id = overlay(event_id, lit("-"), position, 0)
    return event_id


def format_entity_id(prefix: str, number: Column) -> Column:
    """Format a number as an ID like ``USER_000042``, zero-padded to at least six digits."""
    return when(number.isNotNull(), format_string("%s_%06d", lit(prefix), number))
