"""Window functions for skewed groups that may be too large for one task.

A standard window sends each group to a single task. This module samples the input to find groups that exceed a
task's share of the rows, and range-partitions each of them into consecutive slices. The window runs per slice,
and the carry-over from preceding slices (a sum, or the last value) comes from one summary row per slice. If no
group is oversized, the plan is just the standard window.

Sampling affects only how the work is partitioned. The result does not depend on the split points.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from portledger.session import get_parallelism

SLICES_PER_TASK = 4
MIN_SLICE_ROWS = 100
SAMPLES_PER_SLICE = 20

_SLICE_COLUMN = "_slice"
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def build_ordered_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    descending: bool = False,
    row_count: int | None = None,
) -> OrderedGroups:
    """Prepare `rows` for window functions partitioned by `keys` and sorted by `order`. Empty `keys` means one group.

    This eagerly samples `rows`, and counts them unless `row_count` is given, so materialize an input that is
    expensive to compute. Rows that tie on `order` stay in one slice, so deduplicate or pre-aggregate them first.
    """
    keys, order = tuple(keys), tuple(order)
    group_hash = xxhash64(*keys) if keys else lit(0)
    boundaries = _sample_slice_boundaries(
        rows, rows.count() if row_count is None else row_count, group_hash, keys + order
    )
    splits = [
        boundary
        for previous, boundary in pairwise(boundaries)
        if boundary.group == previous.group
    ]
    if not splits:
        return OrderedGroups(rows, keys, order, descending)

    schema = ArrayType(rows.select(*keys, *order).schema)
    split_points = sort_array(
        from_json(
            lit(f"[{','.join(split.point for split in splits)}]"),
            schema,
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )
    )
    is_sliced = group_hash.isin(sorted({split.group for split in splits}))
    slice_index = _count_below(split_points, len(splits), struct(*keys, *order))
    sliced_df = rows.withColumn(
        _SLICE_COLUMN, when(is_sliced, slice_index).otherwise(0)
    )
    return OrderedGroups(sliced_df, keys, order, descending, is_sliced)


@dataclass(frozen=True)
class OrderedGroups:
    """Chainable window functions over sliced groups. Create with `build_ordered_groups` and finish with `result`."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    descending: bool
    # Whether a row's group is sliced; `None` if no group is.
    is_cut: Column | None = None

    def running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the cumulative sum of the integer `value` within the group, including the current row."""
        return self.running_sums(**{name: value})

    def running_sums(self, **values: Column) -> OrderedGroups:
        """Add several running sums in one pass."""
        sums = {name: F.sum(coalesce(value, lit(0))) for name, value in values.items()}
        cumulative_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {name: total.over(cumulative_window) for name, total in sums.items()}
        return self._completed(
            totals, sums, F.sum, lambda total, carry: total + coalesce(carry, lit(0))
        )

    def number(self, name: str) -> OrderedGroups:
        """Add the 1-based row number within the group."""
        return self.running_sum(name, lit(1))

    def previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the last non-null `value` among the preceding rows of the group."""
        last_non_null = partial(last, ignorenulls=True)
        slice_expr = last_non_null(value).over(
            self._window().rowsBetween(Window.unboundedPreceding, -1)
        )
        last_by = min_by if self.descending else max_by
        slice_last_value = last_by(value, when(value.isNotNull(), struct(*self.order)))
        return self._completed(
            {name: slice_expr}, {name: slice_last_value}, last_non_null, coalesce
        )

    def greatest_before(self, name: str, value: Column) -> OrderedGroups:
        """Add the maximum `value` among the preceding rows of the group."""
        slice_expr = F.max(value).over(
            self._window().rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._completed(
            {name: slice_expr}, {name: F.max(value)}, F.max, greatest
        )

    def result(self) -> DataFrame:
        """Return the DataFrame with the added columns."""
        return self.rows.drop(_SLICE_COLUMN)

    def _direction(self, name: str) -> Column:
        return desc(name) if self.descending else asc(name)

    def _parts(self) -> tuple[str, ...]:
        return self.keys if self.is_cut is None else (*self.keys, _SLICE_COLUMN)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._parts()).orderBy(
            *map(self._direction, self.order)
        )

    def _completed(
        self,
        slice_exprs: Mapping[str, Column],
        slice_aggs: Mapping[str, Column],
        carry_func: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Add the `slice_exprs` columns, each combined with the carry-over of `slice_aggs` from preceding slices."""
        if self.is_cut is None:
            return replace(self, rows=self.rows.withColumns(slice_exprs))
        partition_cols = self._parts()
        slice_window = Window.partitionBy(*self.keys).orderBy(
            self._direction(_SLICE_COLUMN)
        )
        preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        carry = struct(
            *[
                carry_func(col(name)).over(preceding_slices).alias(name)
                for name in slice_aggs
            ]
        )
        carry_df = (
            self.rows.where(self.is_cut)
            .groupBy(*partition_cols)
            .agg(*[agg_expr.alias(name) for name, agg_expr in slice_aggs.items()])
            .select(struct(*partition_cols).alias("_part"), carry.alias("_carry"))
        )
        # Safe to broadcast: at most two rows per split point, and split points scale with task count, not data size.
        joined_df = self.rows.join(
            broadcast(carry_df), struct(*partition_cols) == col("_part"), "left"
        )
        combined_exprs = {
            name: combine(value, col("_carry")[name])
            for name, value in slice_exprs.items()
        }
        return replace(
            self, rows=joined_df.withColumns(combined_exprs).drop("_part", "_carry")
        )


def _sample_slice_boundaries(
    rows: DataFrame, row_count: int, group_hash: Column, columns: Sequence[str]
) -> list[Row]:
    """Sample boundaries about one slice apart, sorted by `columns`. Their number scales with the task count."""
    rows_per_slice = max(
        MIN_SLICE_ROWS,
        row_count / (SLICES_PER_TASK * get_parallelism(rows.sparkSession)),
    )
    if row_count <= rows_per_slice:
        return []
    return (
        rows.select(*columns)
        .sample(SAMPLES_PER_SLICE / rows_per_slice, seed=0)
        .repartition(1)
        .sortWithinPartitions(*columns)
        .where(monotonically_increasing_id() % SAMPLES_PER_SLICE == 0)
        .select(
            group_hash.alias("group"),
            to_json(struct(*columns), _MICROSECOND_TIMESTAMP_OPTIONS).alias("point"),
        )
        .collect()
    )


def _count_below(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of an ascending array that are less than `value`, using binary search."""
    strides = lit([1 << power for power in reversed(range(length.bit_length()))])
    return aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            get(sorted_array, acc + stride - 1) < value, acc + stride
        ).otherwise(acc),
    )
