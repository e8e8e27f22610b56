"""Column expressions for removing ranges of words or lines from text. A span has a 0-based `start` and an exclusive `stop`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    zip_with,
)

from portledger.llm.corpus import WORD_PATTERN, bind_once


def split_keeping_whitespace(text: Column | str) -> Column:
    """Split text into words that keep their trailing whitespace. The first word also keeps its leading whitespace."""
    return regexp_extract_all(text, lit(rf"\G\s*+{WORD_PATTERN}\s*"), 0)


def merged(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in sorted order.

    With starts and stops sorted independently, a gap occurs wherever a start exceeds the previous stop.
    """

    def merge_bounds(bounds: Column) -> Column:
        starts, stops = bounds["starts"], bounds["stops"]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(stops, i - 1), lit(True))
        )
        merged_stops = F.filter(
            stops, lambda stop, i: coalesce(get(starts, i + 1) > stop, lit(True))
        )
        return zip_with(
            merged_starts,
            merged_stops,
            lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
        )

    return bind_once(
        struct(
            *(
                sort_array(spans[field]).alias(f"{field}s")
                for field in ("start", "stop")
            )
        ),
        merge_bounds,
    )


def remove_spans(items: Column, spans: Column) -> Column:
    """Return the items outside `spans`, which must already be merged."""

    def slice_gaps(array: Column) -> Column:
        starts = concat(F.array(lit(0)), spans["stop"])
        stops = concat(spans["start"], F.array(size(array)))
        return zip_with(
            starts,
            stops,
            lambda start, stop: F.slice(
                array, start + 1, greatest(stop, start) - start
            ),
        )

    return flatten(bind_once(items, slice_gaps))
