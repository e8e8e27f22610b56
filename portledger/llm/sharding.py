"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring, and a row maps to the next node clockwise from its key's hash.
If that shard is full, the row overflows clockwise to the first shard with spare capacity. The assignment depends
only on the row count of each arc between two nodes, so only those counts are collected to the driver.
"""

import math
from collections import deque
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, struct, xxhash64
from xxhash import xxh3_64_intdigest

from portledger.operators.ordered import build_ordered_groups


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    ties: Sequence[str] = (),
    slack: float = 0.0,
    virtual_nodes: int = 512,
) -> DataFrame:
    """Add or replace each row's `shard` and `slot` (its consecutive index within the shard), both zero-based.

    No shard gets more than `1 + slack` times the mean row count, rounded up; with no slack, shard sizes differ by
    at most one. Adding a shard or more rows reassigns few rows, and more slack reduces that number further.

    Every row is assigned, including duplicates. Rows with equal or null keys hash to the same ring position and
    overflow like any others, with the `ties` columns as tie-breakers. All other columns, including null and long
    texts, pass through unchanged, and empty input gives empty output.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "There must be at least one shard and one virtual node, and the slack cannot be negative."
        )
    node_positions, node_shards = _build_hash_ring(num_shards, virtual_nodes)

    @arrow_udf("bigint")
    def find_arc(positions: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(node_positions, positions.to_numpy()) % len(node_positions)
        )

    hashed_df = df.select(
        struct("*").alias("row"),
        xxhash64(key).alias("position"),
        xxhash64(key, *ties).alias("tie"),
        find_arc(xxhash64(key)).alias("arc"),
    )
    arc_counts = dict(hashed_df.groupBy("arc").count().collect())
    total_rows = sum(arc_counts.values())
    ranked_df = (
        build_ordered_groups(
            hashed_df, ["arc"], ["position", "tie"], row_count=total_rows
        )
        .number("rank")
        .result()
    )

    # Safe to broadcast: at most two routes per virtual node plus one per shard, regardless of the row count.
    routes = np.array(
        _plan_routes(
            arc_counts, node_shards, _compute_capacities(total_rows, num_shards, slack)
        ),
        np.int64,
    ).reshape(-1, 5)
    routes_df = df.sparkSession.createDataFrame(
        pa.table(list(routes.T), ["arc", "after", "through", "shard", "base"])
    )
    rank = col("rank")
    assigned_df = ranked_df.join(broadcast(routes_df), "arc").where(
        (rank > col("after")) & (rank <= col("through"))
    )
    row = col("row").withField("shard", col("shard").cast("int"))
    return assigned_df.select(
        row.withField("slot", col("base") + rank - col("after") - 1).alias("row")
    ).select("row.*")


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order returns its rows in slot order."""
    sort_cols = ["shard", "slot"]
    assigned_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.partitionBy("shard").parquet(path)


def _build_hash_ring(
    num_shards: int, virtual_nodes: int
) -> tuple[np.ndarray, list[int]]:
    """Return the sorted node positions and their shards. A position depends only on the shard and node index."""
    node_names = (
        f"{shard}/{node}".encode()
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )
    node_positions = np.fromiter(map(xxh3_64_intdigest, node_names), np.uint64).view(
        np.int64
    )
    order = np.argsort(node_positions)
    return node_positions[order], (order // virtual_nodes).tolist()


def _compute_capacities(total_rows: int, num_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * total_rows / num_shards)] * num_shards
    return [
        total_rows // num_shards + (shard < total_rows % num_shards)
        for shard in range(num_shards)
    ]


def _plan_routes(
    arc_counts: dict[int, int], node_shards: list[int], capacities: list[int]
) -> list[tuple[int, int, int, int, int]]:
    """Return routes as `(arc, after, through, shard, base)` tuples.

    Each route assigns the rows of `arc` with `after < rank <= through` to `shard`, starting at slot `base`.
    """
    routes = []
    assigned_counts = dict.fromkeys(arc_counts, 0)
    shard_sizes = [0] * len(capacities)

    def assign_arc(arc: int, shard: int) -> bool:
        count = min(
            arc_counts[arc] - assigned_counts[arc],
            capacities[shard] - shard_sizes[shard],
        )
        if count:
            routes.append(
                (
                    arc,
                    assigned_counts[arc],
                    assigned_counts[arc] + count,
                    shard,
                    shard_sizes[shard],
                )
            )
            assigned_counts[arc] += count
            shard_sizes[shard] += count
        return assigned_counts[arc] == arc_counts[arc]

    overflow_arcs = {
        arc for arc in sorted(arc_counts) if not assign_arc(arc, node_shards[arc])
    }
    pending_arcs = deque()
    for node, shard in enumerate(node_shards * 2):
        if node in overflow_arcs:
            pending_arcs.append(node)
        while pending_arcs and assign_arc(pending_arcs[0], shard):
            pending_arcs.popleft()
    return routes
