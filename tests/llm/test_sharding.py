import zlib
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from portledger.llm import sharding
from tests.llm.samples import documents, edge_case_rows
from tests.support import collect_rows, sort_rows


def check_contiguous_and_count_loads(assignments: list[tuple]) -> Counter:
    loads = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(loads) for slot in range(loads[shard])
    ]
    return loads


def numbers(spark, count: int):
    return spark.range(count).toDF("doc_id")


@pytest.mark.parametrize(("slack", "capacity"), [(0.0, 200), (0.1, 220)])
def test_rows_skip_only_full_shards_on_hash_ring(spark, slack, capacity):
    assigned_df = sharding.assign_shards(
        numbers(spark, 2000), 10, slack=slack, virtual_nodes=3
    )
    rows = collect_rows(
        assigned_df.withColumn("position", xxhash64("doc_id")),
        "position",
        "shard",
        "slot",
    )
    loads = check_contiguous_and_count_loads([row[1:] for row in rows])
    points, owners = sharding._build_hash_ring(10, 3)
    skipped = set()
    for position, shard, _ in rows:
        probe_order = np.roll(owners, -np.searchsorted(points, position)).tolist()
        skipped.update(probe_order[: probe_order.index(shard)])
    assert skipped and {loads[shard] for shard in skipped} == {capacity} == {
        max(loads.values())
    }


def reference_shard_assignment(
    positions: list[int], num_shards: int, virtual_nodes: int
) -> list[tuple]:
    """Assign rows to their primary nodes first, then each overflow row to the next node whose shard has capacity."""
    points, owners = sharding._build_hash_ring(num_shards, virtual_nodes)
    capacities = [len(positions[shard::num_shards]) for shard in range(num_shards)]
    primaries = sorted(
        (bisect_left(points.tolist(), position) % len(points), position)
        for position in positions
    )
    probes = [(primary, position) for primary, position in primaries]
    probes += [
        (node, position)
        for node in range(2 * len(points))
        for primary, position in primaries
        if primary <= node
    ]
    assignments, loads = {}, Counter()
    for node, position in probes:
        shard = owners[node % len(points)]
        if position not in assignments and loads[shard] < capacities[shard]:
            assignments[position] = (position, shard, loads[shard])
            loads[shard] += 1
    return sorted(assignments.values())


def test_shards_and_slots_match_sequential_reference(spark):
    assigned_df = sharding.assign_shards(numbers(spark, 1003), 7, virtual_nodes=4)
    rows = sorted(
        collect_rows(
            assigned_df.withColumn("position", xxhash64("doc_id")),
            "position",
            "shard",
            "slot",
        )
    )
    assert rows == reference_shard_assignment([position for position, *_ in rows], 7, 4)


def test_adding_shard_reassigns_few_rows_and_repartitioning_reassigns_none(spark):
    def collect_assignments(df, num_shards):
        return dict(
            collect_rows(sharding.assign_shards(df, num_shards), "doc_id", "shard")
        )

    before, after = (
        collect_assignments(numbers(spark, 20_000), num_shards)
        for num_shards in (20, 21)
    )
    assert sum(before[key] != after[key] for key in before) < 2 * 20_000 / 21
    assert collect_assignments(numbers(spark, 20_000).repartition(5), 20) == before


def test_handles_edge_case_rows_and_hot_key(spark):
    rows = [*edge_case_rows(), *[(None, f"text {n}") for n in range(600)]]
    assigned = sharding.assign_shards(
        documents(spark, rows), 7, ties=["text"]
    ).collect()
    assert sort_rows(row[:2] for row in assigned) == sort_rows(rows)
    assert set(
        check_contiguous_and_count_loads(
            [(row["shard"], row["slot"]) for row in assigned]
        ).values()
    ) == {87, 88}


def test_handles_empty_input(spark):
    assert sharding.assign_shards(documents(spark, []), 3).isEmpty()
