"""String helpers for trimming, truncation, `#`-delimited paths and failure reasons."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from portledger.functions import ColumnOrName, column

# All Unicode whitespace characters; the highest code point is U+3000.
WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
PATH_SEPARATOR = "#"


def strip(text: ColumnOrName) -> Column:
    """Remove all leading and trailing whitespace. Spark's `trim` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def empty_as_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(column(text), lit(""))


def pad_left(text: Column, width: int) -> Column:
    """Left-pad with spaces to `width` characters. Unlike `lpad`, this does not truncate longer strings."""
    return lpad(text, greatest(length(text), lit(width)), " ")


def truncate_text(text: ColumnOrName, width: int, suffix: str = "⋯") -> Column:
    """Truncate strings longer than `width` to their first `width - 1` characters followed by `suffix`."""
    truncated = concat(substring(text, 1, width - 1), lit(suffix))
    return when(length(text) > width, truncated).otherwise(column(text))


def relative_path(path: ColumnOrName, root: str) -> Column:
    """Drop a prefix the length of `root` plus its separator, without checking it matches; null if nothing remains."""
    return empty_as_null(substr(path, lit(len(root + PATH_SEPARATOR) + 1)))


def path_segment(path: ColumnOrName, depth: int) -> Column:
    """Return the path segment at `depth`, where 1 is the root and -1 is the leaf; null if out of range."""
    return try_element_at(split(path, PATH_SEPARATOR), lit(depth))


def path_ancestors(path: ColumnOrName) -> Column:
    """Return every prefix of a path, including the path itself: `A#B` gives `[A, A#B]`."""
    segments = split(path, PATH_SEPARATOR)
    return transform(
        segments,
        lambda _, index: array_join(F.slice(segments, 1, index + 1), PATH_SEPARATOR),
    )


def reason_code(reason: ColumnOrName) -> Column:
    """Extract the leading numeric code from a failure reason; null if it is missing or longer than nine digits."""
    return regexp_extract(reason, r"^([0-9]{1,9})(?![0-9])", 1).try_cast("int")


def reason_message(reason: ColumnOrName) -> Column:
    """Remove the leading numeric code from a failure reason; null if nothing remains."""
    return empty_as_null(regexp_replace(reason, r"^[0-9]+ *", ""))


def to_csv_line(fields: ColumnOrName) -> Column:
    """Serialize a string array as a CSV record, with minimal quoting, doubled quotes and nulls as empty fields."""

    def quote_field(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike('[",\r\n]'), quoted).otherwise(field)

    # Quote a record with a single empty field, or readers would skip it as a blank line.
    return coalesce(
        empty_as_null(array_join(transform(fields, quote_field), ",", "")), lit('""')
    )
