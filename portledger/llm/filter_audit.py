"""Audit how filter order determines which filter each document's removal is attributed to.

Documents that fail the same filters have the same outcome under every order, so the corpus is first aggregated into
one group per corpus subset (`part`) and failure bitmask. Each group is evaluated against the array of all orders,
which is sent to every task as a literal in the query plan. This yields one weighted struct per order and step: 600
for five filters. The groups of each subset are then summed element-wise. Only the initial aggregation scales with
the size of the corpus.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_repeat,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    from_json,
    getbit,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    transform,
    unhex,
    when,
    zip_with,
)

from portledger.llm.corpus import WORD_PATTERN, make_struct, bind_once
from portledger.operators.joins import lookup_join
from portledger.workspace import materialize, with_staging

# Six filters have 720 permutations, giving each subset up to 64 groups of 4,320 structs.
MAX_FILTERS = 6
STANDARD_FILTERS = tuple("ABCDE")


@dataclass(frozen=True)
class FilterThresholds:
    """Thresholds for the standard text quality filters."""

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capitals_percent: int = 3
    symbols: str = "[#$%&*|]"


@with_staging
def evaluate_standard_filters(
    docs: DataFrame, part: str = "lang", limits: FilterThresholds = FilterThresholds()
) -> DataFrame:
    """Return each row's `doc_id`, its corpus subset (`part`), and a failure flag for each standard filter.

    `A` flags too few words, `B` too few distinct words, `C` too many uppercase letters (A-Z), and `D` any disallowed
    symbol. `E` flags an exact duplicate of a text with a smaller `doc_id` in any subset, whether or not that document
    passes the other filters.

    Words are split on ASCII whitespace and are case-sensitive. A null text or part is treated as an empty string, and
    long texts are not truncated. Every row is evaluated: rows that share a `doc_id` are not duplicates of each other,
    and a row with a null `doc_id` is neither a duplicate nor an original. Other columns are ignored, and empty input
    gives an empty result.
    """
    text = coalesce("text", lit(""))

    def build_failure_flags(words: Column) -> Column:
        return make_struct(
            A=size(words) < limits.min_words,
            B=_scale_count(size(array_distinct(words)), 100)
            < _scale_count(size(words), limits.min_distinct_percent),
            C=_scale_count(regexp_count(text, lit("[A-Z]")), 100)
            > _scale_count(length(text), limits.max_capitals_percent),
            D=text.rlike(limits.symbols),
        )

    flagged_docs = materialize(
        docs.select(
            "doc_id",
            coalesce(col(part).cast("string"), lit("")).alias("part"),
            bind_once(
                regexp_extract_all(text, lit(WORD_PATTERN), 0), build_failure_flags
            ).alias("fails"),
            unhex(sha2(text, 256)).alias("digest"),
        )
    )
    id_ranges = flagged_docs.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicate_digests = materialize(
        id_ranges.where(col("first") < col("last")).drop("last")
    )
    is_duplicate = coalesce(col("doc_id") > col("first"), lit(False))
    return lookup_join(flagged_docs, duplicate_digests, "digest").select(
        "doc_id", "part", "fails.*", is_duplicate.alias("E")
    )


def audit_filter_orders(
    filter_results: DataFrame,
    filters: Sequence[str],
    loss_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute row counts for each step of every filter order, per `part`.

    `filters` names the boolean columns of `filter_results` that are true on failure.

    Returns `part`, `filter_order` (the concatenated filter names), a 1-based `step`, and these counts, including zeros:

    - `kept` and `removed`: rows remaining after the step, and rows removed by it;
    - `redundant`: rows that fail the step's filter but were removed earlier;
    - `unique_fails`: rows that fail only the step's filter;
    - one column per entry in `loss_conditions`: rows removed by the step that meet the condition;
    - `shapley`: rows removed by the step's filter, summed over all orders. Divide by the number of orders to get the
      filter's Shapley value.

    The last column is the step's `filter`. A null flag counts as a pass, a null condition as false, and a null `part`
    as its own subset. Duplicate rows are all counted, other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < len(set(filters)) == len(filters) <= MAX_FILTERS:
        raise ValueError(f"An audit takes from one to {MAX_FILTERS} different filters.")
    loss_conditions, filter_count = loss_conditions or {}, len(filters)
    metrics = ["kept", "removed", "redundant", "unique_fails", *loss_conditions]
    order_list = [list(order) for order in permutations(range(filter_count))]
    orders = from_json(lit(str(order_list)), "array<array<int>>")

    mask = sum(
        when(col(name), 1 << bit).otherwise(0) for bit, name in enumerate(filters)
    )
    weights = make_struct(
        rows=F.count("*"),
        **{name: count_if(condition) for name, condition in loss_conditions.items()},
    )
    mask_groups = filter_results.groupBy("part", mask.alias("mask")).agg(
        weights.alias("weights")
    )
    group_metrics = mask_groups.select(
        "part",
        flatten(
            transform(orders, lambda order: _apply_filter_order(order, metrics))
        ).alias("steps"),
    )
    part_metrics = group_metrics.groupBy("part").agg(
        _sum_elementwise(collect_list("steps"), metrics).alias("steps")
    )

    order = orders[(col("place") / filter_count).cast("int")]
    filter_names = lit(list(filters))
    filter_index = order[col("place") % filter_count]
    with_removal_totals = part_metrics.withColumn(
        "credits", _removals_by_filter(col("steps"), flatten(orders), filter_count)
    )
    return with_removal_totals.select(
        "part", "credits", posexplode("steps").alias("place", "counts")
    ).select(
        "part",
        array_join(transform(order, lambda bit: filter_names[bit]), "").alias(
            "filter_order"
        ),
        (col("place") % filter_count + 1).alias("step"),
        "counts.*",
        col("credits")[filter_index].alias("shapley"),
        filter_names[filter_index].alias("filter"),
    )


def _scale_count(count: Column, factor: int) -> Column:
    return count.cast("bigint") * factor


def _apply_filter_order(order: Column, metrics: Sequence[str]) -> Column:
    """Apply the filters in `order` to one bitmask group and return the `metrics` for each step."""
    mask, weights = col("mask"), col("weights")

    def apply_filter(acc: Column, bit: Column) -> Column:
        is_retained = acc["alive"]
        fails = getbit(mask, bit) == 1
        conditions = {
            "kept": is_retained & ~fails,
            "removed": is_retained & fails,
            "redundant": ~is_retained & fails,
            "unique_fails": fails & (bit_count(mask) == 1),
        }
        step = {
            name: condition.cast("bigint") * weights["rows"]
            for name, condition in conditions.items()
        }
        step |= {
            name: conditions["removed"].cast("bigint") * weights[name]
            for name in metrics
            if name not in conditions
        }
        return make_struct(
            alive=conditions["kept"],
            steps=concat(acc["steps"], array(make_struct(**step))),
        )

    empty_steps = array_repeat(
        make_struct(**dict.fromkeys(metrics, lit(0).cast("bigint"))), 0
    )
    return aggregate(
        order,
        make_struct(alive=lit(True), steps=empty_steps),
        apply_filter,
        lambda acc: acc["steps"],
    )


def _sum_elementwise(arrays: Column, metrics: Sequence[str]) -> Column:
    """Return the element-wise sum of one or more arrays of structs."""

    def add_arrays(left: Column, right: Column) -> Column:
        return zip_with(
            left,
            right,
            lambda a, b: make_struct(**{name: a[name] + b[name] for name in metrics}),
        )

    return bind_once(
        arrays,
        lambda terms: aggregate(F.slice(terms, 2, size(terms)), terms[0], add_arrays),
    )


def _removals_by_filter(
    steps: Column, filter_indices: Column, filter_count: int
) -> Column:
    """Return the number of rows each filter removes, summed over all orders."""

    def sum_removed(filter_index: Column) -> Column:
        removed = zip_with(
            steps,
            filter_indices,
            lambda step, index: when(index == filter_index, step["removed"]).otherwise(
                0
            ),
        )
        return aggregate(removed, lit(0).cast("bigint"), lambda acc, x: acc + x)

    return transform(sequence(lit(0), lit(filter_count - 1)), sum_removed)
