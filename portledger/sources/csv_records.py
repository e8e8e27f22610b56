"""Parallel reader for CSV files with line breaks inside quoted fields.

Spark's `multiLine` option reads each file in a single task, because a task that starts mid-file cannot tell whether
it is inside quotes. This reader scans each file block for both initial states at once. One summary row per block
then resolves the actual state, and only multi-line records need to be reassembled.

A line without quotes preserves the quote state. Any other line preserves it, toggles it, or resets it to a fixed
value, so the state follows from the parity of the toggles since the last reset. As in Python's `csv`, a quote only
opens a quoted field at the start of the field, so stray quotes are harmless.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    format_string,
    get,
    last,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_json,
    try_to_binary,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
)

from portledger.functions import evaluate_once
from portledger.functions.text import empty_as_null
from portledger.operators.joins import lookup_join
from portledger.operators.shaping import union_by_name
from portledger.workspace import materialize

ORIGIN_COLUMN = "csv_origin"
REASON_UNCLOSED_QUOTE = "unclosed quote"
REASON_TOO_LONG = "record too long"

_OUTSIDE, _INSIDE = _STATES = (0, 1)
_BLOCK_KEYS = ["file", "block"]
_RECORD_KEYS = ["file", "record_no"]
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
# A plain cast would also accept a bare year, and would drop a UTC offset without applying it.
_UTC_TIME_PATTERN = r"^\s*\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6}0*)?)?Z?)?\s*\z"


@dataclass(frozen=True)
class Dialect:
    """CSV parsing options. `padded` allows `#` comments and whitespace around fields, as in hand-edited files.

    Records over `max_record_bytes` are rejected without parsing, since a missing closing quote can turn much of a
    large file into one record.
    """

    padded: bool = False
    max_record_bytes: int = 64 * 2**20

    @property
    def opening(self) -> str:
        """Regex matching the start of a quoted field."""
        return r'[ \t]*+"' if self.padded else '"'

    @property
    def field(self) -> str:
        """Regex matching a complete field."""
        return f'(?:{self.opening}{_QUOTED_TEXT_PATTERN}"|(?!{self.opening}))[^,]*+'


def read_records(
    spark: SparkSession, path: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read raw records from UTF-8 files as `file`, `record_no` (0 for the header), `line_no`, `line_id`, `text` and `reason`.

    `line_no` is the record's first line within its file, and `line_id` is that line's number across all files in name
    order. Every LF ends a line, and blank lines between records are skipped. For an unreadable record, `reason` holds
    the error and `text` holds only the first line. The result does not depend on how files are split across tasks.
    """
    lines_df = _assign_lines_to_records(materialize(_scan_lines(spark, path, dialect)))
    line_bytes = octet_length("line") + 1
    is_complete = col("begins") & col("ends") & (line_bytes <= dialect.max_record_bytes)
    fragments_df = lines_df.where(~is_complete)

    reason = when(~bool_or("ends"), REASON_UNCLOSED_QUOTE).when(
        F.sum(line_bytes) > dialect.max_record_bytes, REASON_TOO_LONG
    )
    invalid_df = materialize(
        fragments_df.groupBy(*_RECORD_KEYS).agg(reason.alias("reason")).dropna()
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    assembled_df = (
        lookup_join(fragments_df, invalid_df, _RECORD_KEYS)
        .where(col("reason").isNull() | col("begins"))
        .groupBy(*_RECORD_KEYS, "reason")
        .agg(
            *[F.min(name).alias(name) for name in ("line_no", "line_id")],
            array_join(sorted_lines, "\n").alias("line"),
        )
    )
    text = when(col("line").endswith("\r"), left("line", length("line") - 1)).otherwise(
        col("line")
    )
    return union_by_name([lines_df.where(is_complete), assembled_df]).select(
        *_RECORD_KEYS, "line_no", "line_id", text.alias("text"), "reason"
    )


def split_fields(record: Column, dialect: Dialect = Dialect()) -> Column:
    """Split a record's text into an array of unquoted fields."""

    def trim_padding(text: Column) -> Column:
        return btrim(text, lit(" \t")) if dialect.padded else text

    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            regexp_extract(field, f'(?s)^"({_QUOTED_TEXT_PATTERN})"(.*)', group)
            for group in (1, 2)
        )
        text = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), text).otherwise(field)

    regex_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({dialect.field}),"), 1
    )
    fields = when(record.contains('"'), regex_fields).otherwise(split(record, ","))
    return transform(fields, lambda field: unquote(trim_padding(field)))


def read_typed(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    dialect: Dialect = Dialect(),
    required: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Read CSV files that each start with a header, and return the accepted and rejected records.

    Accepted rows have the `schema` columns, then any extra header columns as strings, and finally `ORIGIN_COLUMN`.
    Headers are matched by name, case-insensitively. Empty fields and columns missing from a file are null. Binary
    values are parsed as hex and nested values as JSON. Records with a null in a `required` column are rejected.

    Rejected rows have `file`, `record_no`, `line_no`, the rejection `reason` and the raw `text`.
    """
    records_df = read_records(spark, path, dialect).withColumn(
        "fields", evaluate_once(split_fields(col("text"), dialect))
    )
    header_names = transform("fields", lambda name: lower(name)).alias("names")
    headers_df = materialize(
        records_df.where(col("record_no") == 0).select("file", header_names, "reason")
    )
    column_types = (
        {field.name: field.dataType for field in StructType.fromDDL(schema)}
        if schema
        else {}
    )
    column_types |= {
        name: StringType()
        for name in _merge_header_names(headers_df)
        if name not in column_types
    }

    field_indices = array(
        *[array_position("names", name).cast("int") - 1 for name in column_types]
    ).cast("array<int>")
    layouts_df = headers_df.select(
        "file", size("names").alias("width"), field_indices.alias("places")
    )
    raw_values = transform("places", lambda index: empty_as_null(get("fields", index)))
    typed_values = [
        _cast_or_null(col("texts")[i], dtype).alias(name)
        for i, (name, dtype) in enumerate(column_types.items())
    ]
    field_errors = [
        when(
            col("texts")[i].isNotNull() & col("row")[name].isNull(),
            f"{name} is no {dtype.simpleString()}",
        )
        for i, (name, dtype) in enumerate(column_types.items())
        if dtype != StringType()
    ]
    field_errors += [
        when(col("row")[name].isNull(), f"{name} is empty") for name in required
    ]
    field_count = size("fields")
    count_error = when(
        field_count != col("width"),
        format_string("%d fields instead of %d", field_count, "width"),
    )
    validated_df = materialize(
        lookup_join(records_df.where(col("record_no") > 0), layouts_df, "file", "inner")
        .withColumn("texts", evaluate_once(raw_values))
        .withColumn(
            "row",
            struct(
                *typed_values, struct(*_RECORD_KEYS, "line_no").alias(ORIGIN_COLUMN)
            ),
        )
        .withColumn("reason", coalesce("reason", count_error, *field_errors))
        .select(
            "row", "reason", when(col("reason").isNotNull(), col("text")).alias("text")
        )
    )
    is_valid = col("reason").isNull()
    return validated_df.where(is_valid).select("row.*"), validated_df.where(
        ~is_valid
    ).select(f"row.{ORIGIN_COLUMN}.*", "reason", "text")


def _scan_lines(spark: SparkSession, path: str, dialect: Dialect) -> DataFrame:
    """Read each line with its position in its block (`place`).

    The `before`, `after` and `begun` arrays are indexed by the block's initial quote state.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
    )
    line = col("line")
    unclosed_pattern = (
        rf"^(?:{dialect.field},)*+{dialect.opening}{_QUOTED_TEXT_PATTERN}\z"
    )
    is_skippable = line.rlike(r"^(#|\s*\z)") if dialect.padded else line.isin("", "\r")
    opens_quote = line.contains('"') & ~is_skippable & line.rlike(unclosed_pattern)
    stays_in_quote = ~line.contains('"') | concat(lit('"'), line).rlike(
        unclosed_pattern
    )
    transitions_df = lines_df.withColumns(
        {
            "is_filler": is_skippable,
            "step": array(opens_quote, stays_in_quote).cast("array<int>"),
        }
    )

    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("serial")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    record_counts = [
        count_if((col("before")[state] == _OUTSIDE) & ~col("is_filler")).over(
            running_window
        )
        for state in _STATES
    ]
    return _with_state_before(transitions_df, block_window).select(
        *_BLOCK_KEYS,
        "line",
        "is_filler",
        "before",
        array(*[col("step")[col("before")[state]] for state in _STATES]).alias("after"),
        array(*record_counts).alias("begun"),
        count("*").over(running_window).alias("place"),
    )


def _with_state_before(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose the state transitions in `step` to add `before`, which maps each initial state to the state before the row."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    from_outside = col("step")[_OUTSIDE]
    from_inside = col("step")[_INSIDE]
    parity = col("parity")
    last_reset = last(
        when(from_outside == from_inside, from_outside + parity), ignorenulls=True
    ).over(preceding_window)
    return (
        df.withColumn(
            "parity",
            (count_if(from_outside > from_inside).over(preceding_window) % 2).cast(
                "int"
            ),
        )
        .withColumn("settled", last_reset)
        .withColumn(
            "before",
            array(
                *[(coalesce("settled", lit(state)) + parity) % 2 for state in _STATES]
            ),
        )
    )


def _assign_lines_to_records(lines_df: DataFrame) -> DataFrame:
    """Return the lines that belong to records, with record and line numbers and `begins` and `ends` boundary flags."""

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        return F.sum(value).over(window) - value

    last_line = F.max(struct("place", col("after").alias("step"), "begun")).alias(
        "closing"
    )
    blocks_df = (
        lines_df.groupBy(*_BLOCK_KEYS).agg(last_line).select(*_BLOCK_KEYS, "closing.*")
    )
    file_window = Window.partitionBy("file").orderBy("block")
    initial_state = col("before")[_OUTSIDE]
    offsets_df = _with_state_before(blocks_df, file_window).select(
        *_BLOCK_KEYS,
        initial_state.alias("state"),
        sum_preceding(col("begun")[initial_state], file_window).alias(
            "earlier_records"
        ),
        sum_preceding(col("place"), file_window).alias("earlier_lines"),
        sum_preceding(col("place"), Window.orderBy(*_BLOCK_KEYS)).alias(
            "all_earlier_lines"
        ),
    )
    state = col("state")
    is_record_start = col("before")[state] == _OUTSIDE
    return (
        lookup_join(lines_df, materialize(offsets_df), _BLOCK_KEYS, "inner")
        .where(~(is_record_start & col("is_filler")))
        .select(
            "file",
            (col("earlier_records") + col("begun")[state] - 1).alias("record_no"),
            (col("earlier_lines") + col("place")).alias("line_no"),
            (col("all_earlier_lines") + col("place")).alias("line_id"),
            "line",
            is_record_start.alias("begins"),
            (col("after")[state] == _OUTSIDE).alias("ends"),
        )
    )


def _merge_header_names(headers_df: DataFrame) -> list[str]:
    """Validate the headers and return their distinct column names in first-seen order."""
    distinct_headers = sorted(
        headers_df.groupBy("names", "reason").agg(F.min("file")).collect(),
        key=lambda header: header[-1],
    )
    for names, reason, file in distinct_headers:
        if reason or len(set(names)) < len(names):
            raise ValueError(
                f"The header of {file} cannot be used: {reason or 'a name comes twice'}."
            )
    return list(dict.fromkeys(name for names, *_ in distinct_headers for name in names))


def _cast_or_null(text: Column, kind: DataType) -> Column:
    """Parse `text` as the data type `kind`, returning null for invalid values."""
    match kind:
        case BinaryType():
            return try_to_binary(text, lit("hex"))
        case ArrayType() | MapType() | StructType():
            return try_parse_json(text).try_cast(kind)
        case TimestampNTZType():
            return when(text.rlike(_UTC_TIME_PATTERN), text.try_cast(kind))
    return text.try_cast(kind)
