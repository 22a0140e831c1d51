"""The landing file format: split file text into numbered *lines* and parse them into *records*.

Files whose names start with ``.`` or ``_`` are hidden. Lines end in LF or CRLF, and blank lines are
ignored. The first non-blank line is always treated as the header; fields are mapped by position.

Each line is parsed with ``from_csv`` because Spark's CSV source provides no line numbers, and the
rows it marks as corrupt depend on which columns a query selects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    from_csv,
    inline,
    length,
    ltrim,
    octet_length,
    posexplode_outer,
    regexp_extract,
    split,
    substring,
    transform,
    when,
)

from tillstream.functions.numbers import is_price_string
from tillstream.schema import EVENT_FIELDS

# The landing file contract. The file name's capture group is the producer's sequence number.
CSV_DIALECT = {"quote": '"', "escape": '"'}
HEADER = ",".join(EVENT_FIELDS)
FILE_NAME_PATTERN = r"events_[0-9]{8}_[0-9]{6}_([0-9]{6,})\.csv"

TEXT_SCHEMA = ", ".join(f"{name} string" for name in EVENT_FIELDS)

# Lineage columns. Deduplication keeps the first record in this order for each ID.
ARRIVAL_ORDER = ("modified_at", "file_name", "line_no")
ARRIVAL_SCHEMA = "modified_at timestamp, file_name string, line_no long"

# The CSV parser fails the job on a line with more fields than this, so any line long enough to
# exceed the limit must match the record pattern before it is parsed.
_PARSER_MAX_FIELDS = 20_480
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+[^,]*+'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(EVENT_FIELDS) - 1}}}\z"
)


def is_visible() -> Column:
    """Return whether ``file_name`` is visible. Producers hide a file while writing it."""
    return ~substring("file_name", 1, 1).isin(".", "_")


def matches_file_name_pattern(file_name: Column) -> Column:
    """Return whether a file name follows the producer naming convention."""
    return file_name.rlike(rf"\A{FILE_NAME_PATTERN}\z")


def file_number(file_name: Column) -> Column:
    """Extract the sequence number, or null if it exceeds 18 digits or the name does not match."""
    digits = regexp_extract(file_name, rf"\A{FILE_NAME_PATTERN}\z", 1)
    return when(length(digits) <= 18, digits.try_cast("long"))


def text_lines() -> Column:
    """Split ``file_text`` into lines, dropping the line endings."""
    return split("file_text", r"\r?\n")


def is_filled(line: Column) -> Column:
    """Return whether a line contains any character other than a space."""
    return ltrim(line) != ""


def is_record() -> Column:
    """Return whether a numbered line is a record rather than a blank line or the header."""
    return (col("line_no") > col("header_no")) & is_filled(col("line"))


def explode_numbered_lines(files: DataFrame) -> DataFrame:
    """Explode each visible file's text into one or more rows of ``header_no, line_no, line``."""
    header_no = array_position(transform("lines", is_filled), True)
    return (
        files.filter(is_visible())
        .withColumn("lines", text_lines())
        .withColumn("header_no", header_no)
        .select("*", posexplode_outer("lines").alias("index", "line"))
        .withColumn("line_no", col("index").cast("long") + 1)
        .drop("file_text", "lines", "index")
    )


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and blank lines, returning the lineage columns and ``line``."""
    return lines.filter(is_record()).select(*ARRIVAL_ORDER, "line")


def parse_fields(lines: DataFrame) -> DataFrame:
    """Add each line's eight fields as strings, plus a ``fault`` column with the parse error.

    ``fault`` is ``field_count`` or ``bad_price``, or null if the line parsed successfully.
    """
    line = col("line")
    is_safe_to_parse = (octet_length(line) < _PARSER_MAX_FIELDS) | line.rlike(
        _RECORD_PATTERN
    )
    fields = from_csv(
        when(is_safe_to_parse, line).otherwise("not eight fields"),
        f"{TEXT_SCHEMA}, misshapen string",
        {**CSV_DIALECT, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "misshapen"},
    )
    parse_error = when(col("misshapen").isNotNull(), "field_count").when(
        ~is_price_string(col("price")), "bad_price"
    )
    # Unpacking with a generator blocks predicate pushdown, so each line is parsed only once.
    return (
        lines.select("*", inline(array(fields)))
        .withColumn("fault", parse_error)
        .drop("misshapen")
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse lines into typed fields. Corrupt lines get nulls and their text in ``corrupt_record``."""
    is_parsed = col("fault").isNull()
    typed_df = parse_fields(lines).withColumn("price", col("price").try_cast("double"))
    return typed_df.select(
        *(name for name in lines.columns if name != "line"),
        *(when(is_parsed, col(name)).alias(name) for name in EVENT_FIELDS),
        when(~is_parsed, col("line")).alias("corrupt_record"),
    )


def corrupt_lines(lines: DataFrame) -> DataFrame:
    """Return the file name, line number, raw text and parse error of each corrupt line."""
    corrupt_df = parse_fields(lines).filter(col("fault").isNotNull())
    return corrupt_df.select(
        "file_name", "line_no", col("line").alias("corrupt_record"), "fault"
    )
