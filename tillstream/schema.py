"""Event schema: field names, storage types and constraints on stored rows."""

from pyspark.sql.types import (
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

VIEW = "view"
PURCHASE = "purchase"
EVENT_TYPES = (VIEW, PURCHASE)

PRICE_TYPE = DecimalType(10, 2)

TABLE_COMMENT = (
    "Views and purchases of the web shop, one row per event. Rows are never updated."
)

STORED_SCHEMA = StructType(
    [
        StructField(name, data_type, metadata={"comment": comment})
        for name, data_type, comment in (
            (
                "event_id",
                StringType(),
                "Unique key; usually the MD5 of user, product and time",
            ),
            ("user_id", StringType(), "Who viewed or bought"),
            ("product_id", StringType(), "What was viewed or bought"),
            (
                "product_name",
                StringType(),
                "Name of the product at the time of the event",
            ),
            (
                "product_category",
                StringType(),
                "Category of the product at the time of the event",
            ),
            ("event_type", StringType(), "Either view or purchase"),
            ("price", PRICE_TYPE, "Amount paid; null on views"),
            ("event_timestamp", TimestampType(), "When the event happened"),
            (
                "ingested_at",
                TimestampType(),
                "When the row was stored; rows of one commit tie",
            ),
        )
    ]
)

STORED_FIELDS = tuple(STORED_SCHEMA.names)
EVENT_FIELDS = tuple(name for name in STORED_FIELDS if name != "ingested_at")
TEXT_FIELDS = tuple(
    field.name for field in STORED_SCHEMA if field.dataType == StringType()
)
REQUIRED_FIELDS = tuple(name for name in EVENT_FIELDS if name != "price")

# DDL schemas for the eight event fields at each stage: parsed, validated and stored.
_TEXT_COLUMNS = ", ".join(f"{name} string" for name in TEXT_FIELDS)
PARSED_COLUMNS = (
    f"{_TEXT_COLUMNS}, price double, event_timestamp string, corrupt_record string"
)
CLEANED_COLUMNS = f"{_TEXT_COLUMNS}, price double, event_timestamp timestamp"
EVENT_COLUMNS = (
    f"{_TEXT_COLUMNS}, price {PRICE_TYPE.simpleString()}, event_timestamp timestamp"
)

# Storage constraints: the maximum character length of each string field, and the smallest price
# that overflows PRICE_TYPE when rounded to cents.
MAX_LENGTHS = {
    "user_id": 20,
    "product_id": 20,
    "product_name": 255,
    "product_category": 100,
}
PRICE_UPPER_BOUND = 99999999.995
