"""Graph algorithms that converge in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation after an executor
failure to part of one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from portledger.operators.joins import lookup_join
from portledger.operators.shaping import union_by_name
from portledger.workspace import materialize, materialize_and_count, materialize_split


def resolve_chains(links: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Follow `links` (`node`, `next`; one row per node) from each node to a terminal node with no outgoing link.

    Returns `node`, the `end` reached and the number of `hops`. Both are null if the chain enters a cycle or is
    longer than `max_hops`. Uses pointer jumping: each iteration doubles the distance covered by every unresolved node.
    """
    pending = links.select("node", col("next").alias("end")).withColumns(
        {"hops": lit(1).cast("bigint"), "done": lit(False)}
    )
    resolved_dfs, resolved_hops = [], 0
    while pending is not None and (max_hops is None or resolved_hops < max_hops):
        pointers = union_by_name([pending, *resolved_dfs]).select(
            col("node").alias("via"), struct("end", "hops", "done").alias("onward")
        )
        advanced = lookup_join(
            pending.withColumnRenamed("end", "via"), pointers, "via"
        ).select(
            "node",
            coalesce("onward.end", "via").alias("end"),
            (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
            coalesce("onward.done", lit(True)).alias("done"),
        )
        newly_resolved, still_pending = materialize_split(advanced, col("done"))
        if newly_resolved is None:
            # The pending node closest to a terminal node would have resolved, so all remaining chains enter cycles.
            break
        resolved_dfs.append(newly_resolved)
        pending = still_pending
        resolved_hops = 2 * resolved_hops + 1

    is_resolved = (
        col("done") if max_hops is None else col("done") & (col("hops") <= max_hops)
    )
    return union_by_name(
        resolved_dfs if pending is None else [pending, *resolved_dfs]
    ).select(
        "node",
        when(is_resolved, col("end")).alias("end"),
        when(is_resolved, col("hops")).alias("hops"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected `edges` (`a`, `b`) with its connected `component`.

    The label is one of the component's nodes. Nodes with only self-loops are omitted. Uses randomised contraction
    (Bögeholz, Brand and Todor, 2020): each node merges into the lowest-hash node among itself and its neighbours,
    until no edges remain. Each iteration removes a constant fraction of the nodes in expectation, even on long paths.
    The first iteration ranks by node ID instead of hash, which collapses a star centred on its minimum node in one step.
    """
    edges = materialize(_normalize_edges(edges))
    mappings = []
    remaining_edges = True
    while remaining_edges:
        mapping = materialize(_select_merge_targets(edges, attempt=len(mappings)))
        mappings.append(mapping)
        edges, remaining_edges = materialize_and_count(
            _normalize_edges(_relabel(_relabel(edges, "a", mapping), "b", mapping))
        )

    labels = mappings.pop()
    while mappings:
        labels = _relabel(mappings.pop(), "component", labels)
        labels = materialize(labels) if mappings else labels
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _select_merge_targets(edges: DataFrame, attempt: int) -> DataFrame:
    ranks = {
        endpoint: xxhash64(lit(attempt), endpoint) if attempt else lit(0)
        for endpoint in "ab"
    }
    ranked_endpoints = [
        struct(rank.alias("rank"), col(endpoint).alias("node"))
        for endpoint, rank in ranks.items()
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranked_endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _relabel(df: DataFrame, name: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.select(
        col("node").alias(name), col("component").alias("_label")
    )
    return (
        lookup_join(df, label_lookup, name)
        .withColumn(name, coalesce("_label", name))
        .select(*df.columns)
    )
