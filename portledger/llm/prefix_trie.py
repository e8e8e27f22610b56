"""Build a trie of conversation prefixes and count the words that caching each prefix would save.

1. Hash each turn and group consecutive turns into blocks. A block's `origin` is a prefix hash, derived from the sum
   of the preceding blocks' hashes, so a single shuffle groups conversations by prefix at every depth.
2. Sibling blocks that share a first turn diverge or end partway through, so only those are split into single turns.
   Every other block stays one segment, whose nodes all have the same members.
3. Each segment is owned by its member with the smallest id. Each conversation computes running sums over the segments
   it owns, from its last turn up to the root. A subtree total is the sum of those values over the members of the
   subtree's root, which avoids one pass per level.

Text is only shuffled when turn numbers tie. No row holds an entire conversation or an entire group.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import replace
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    inline,
    lit,
    posexplode,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from portledger.functions.numbers import int_divide
from portledger.llm.corpus import make_struct
from portledger.operators.joins import lookup_join
from portledger.operators.ordered import OrderedGroups, build_ordered_groups
from portledger.workspace import materialize, with_staging

_DIGEST_BYTES = 16
# Three 32-bit lanes form a 96-bit hash, and each lane can be summed without overflowing a bigint.
_LANE_COLUMNS = ("lane_1", "lane_2", "lane_3")
_IS_SPACE = bytes(bytes([code]).isspace() for code in range(256))
_IDS_PER_ROW = 1024
_DIGESTS_PER_BATCH = 10_000


@with_staging
def build_prefix_trie(
    conversations: DataFrame, members: DataFrame | None = None, block_turns: int = 4
) -> DataFrame:
    """Return one row per distinct prefix of turns in `conversations` (`conv_id`, `turn`, `role`, `text`).

    A node's members are the conversations that start with its prefix, and its subtree includes the node itself.
    Output columns:

    - `conv_id` (the smallest member id) and `depth`, which together identify the node. The root has depth 0 and no text;
    - `parent_conv_id` (null for the root), `n_convs`, `n_children`, and `n_leaves` in the subtree;
    - `saved_tokens`: the sum of `n_words * (n_convs - 1)` over the subtree;
    - `ends_sha256`: the hash of the ids of members that end at this node, sorted ascending and comma-separated;
    - `n_words`: the word count of the node's last turn, split on ASCII whitespace.

    Every `conv_id` in `members` is included, even if it has no turns. Turns are ordered by number (nulls first), then
    by role and text, where nulls are treated as empty strings. Duplicate rows count as separate turns, and long texts
    are compared in full. Rows with a null `conv_id` are dropped and other columns are ignored. If there are no
    conversations, there is no root row. Prefixes are compared by a 96-bit hash. `block_turns` affects performance but
    not the result.
    """
    if block_turns < 1:
        raise ValueError("A block needs at least one turn.")
    turns = build_ordered_groups(
        _hash_turns(conversations), ["conv_id"], ["turn", "tie"]
    )
    has_large_groups = turns.is_cut is not None
    blocks = materialize(
        _build_chained_blocks(
            turns.number("place").result(), block_turns, has_large_groups
        )
    )
    visits = _split_at_branches(blocks)
    visits = materialize(
        visits
        if members is None
        else visits.unionByName(_empty_conversation_visits(members, blocks))
    )

    node_aggs = (
        F.min("conv_id").alias("owner"),
        F.count("*").alias("n_convs"),
        count_if("is_end").alias("n_ends"),
    )
    shared_nodes = materialize(
        visits.groupBy("node").agg(*node_aggs).where(col("n_convs") > 1)
    )
    segments = _aggregate_segments(
        lookup_join(visits, shared_nodes, "node"), has_large_groups
    )

    skewed_nodes = shared_nodes.where(col("n_ends") > _IDS_PER_ROW).select("node")
    if not skewed_nodes.isEmpty():
        end_visits = lookup_join(
            visits.where("is_end").select("node", "conv_id"),
            materialize(skewed_nodes),
            "node",
            "left_semi",
        )
        segments = segments.join(
            _hash_large_end_groups(materialize(end_visits)).toDF("node", "streamed"),
            "node",
            "left",
        )
        segments = segments.withColumn(
            "ends_sha256", coalesce("streamed", "ends_sha256")
        )
    return _explode_nodes(segments)


def _hash_turns(conversations: DataFrame) -> DataFrame:
    """Compute each turn's `digest` and count of `words`. `tie` breaks ties between different turns with one number."""
    role = col("role")
    text = col("text")
    turn_key = xxhash64("conv_id", "turn").alias("number")
    messages = conversations.select(col("conv_id").cast("bigint"), "turn", role, text)
    messages = messages.dropna(subset="conv_id").fillna("", ["role", "text"])

    def compute_digests(df: DataFrame, tiebreaker: Column) -> DataFrame:
        stats = df.select(
            "conv_id",
            "turn",
            tiebreaker.alias("tie"),
            _turn_stats(role, text).alias("measured"),
        )
        return materialize(stats.select("conv_id", "turn", "tie", "measured.*"))

    turns = compute_digests(messages, lit(0))
    tied_keys = _find_divergent_keys(turns, turn_key, "digest")
    if tied_keys.isEmpty():
        return turns
    flagged = lookup_join(
        messages.select("*", turn_key), materialize(tied_keys), "number"
    )
    return compute_digests(flagged, when(col("differs"), struct(role, text)))


def _turn_stats(role: Column, text: Column) -> Column:
    """Compute a turn's `digest` and count of `words` from raw bytes. A regex would allocate an object per word."""

    def hash_and_count_words(role_bytes: bytes, text_bytes: bytes) -> tuple[bytes, int]:
        digest = hashlib.sha256(
            b"%d:%b:%b" % (len(role_bytes), role_bytes, text_bytes)
        ).digest()[:_DIGEST_BYTES]
        is_space = np.frombuffer((b" " + text_bytes).translate(_IS_SPACE), bool)
        return digest, np.count_nonzero(is_space[:-1] > is_space[1:])

    @arrow_udf("digest binary, words bigint")
    def measure_turns(roles: pa.Array, texts: pa.Array) -> pa.Array:
        stats = [
            hash_and_count_words(turn_role.as_py(), turn_text.as_py())
            for turn_role, turn_text in zip(roles, texts)
        ]
        return pa.array(stats, pa.struct({"digest": pa.binary(), "words": pa.int64()}))

    return measure_turns(role.cast("binary"), text.cast("binary"))


def _build_chained_blocks(
    turns: DataFrame, block_turns: int, has_large_groups: bool
) -> DataFrame:
    """Group each conversation's turns into blocks.

    Each row has the number of preceding turns (`above`), their prefix hash (`origin`), and the block's `digests` and
    word counts (`words`).
    """
    turn_offset = (int_divide(col("place") - 1, block_turns) * block_turns).alias(
        "above"
    )
    sorted_turns = sort_array(collect_list(struct("place", "digest", "words"))).alias(
        "turns"
    )
    digests = aggregate(
        "turns.digest", lit(b""), lambda acc, digest: concat(acc, digest)
    ).alias("digests")
    blocks = (
        turns.groupBy("conv_id", turn_offset)
        .agg(sorted_turns)
        .select("conv_id", "above", digests, "turns.words")
    )

    # Include the depth in each lane's hash so that the sums are sensitive to block order.
    lanes = {
        lane: shiftrightunsigned(xxhash64(lit(lane), "above", "digests"), 32)
        for lane in _LANE_COLUMNS
    }
    chained = (
        replace(
            _group_by_conversation(blocks, has_large_groups).running_sums(**lanes),
            descending=True,
        )
        .number("from_end")
        .result()
    )
    prefix_hash = _digest(
        concat_ws(
            ":",
            "above",
            *[col(lane) - block_hash for lane, block_hash in lanes.items()],
        )
    ).alias("origin")
    return chained.select(
        "conv_id",
        "above",
        prefix_hash,
        "digests",
        "words",
        (col("from_end") == 1).alias("is_end"),
    )


def _split_at_branches(blocks: DataFrame) -> DataFrame:
    """Return the segments each conversation visits (root, whole blocks or single turns), keyed by their last `node`."""
    turn_offset = col("above")
    word_counts = col("words")
    is_end = col("is_end")

    def node_id_after(n_turns: Column) -> Column:
        return _digest(
            concat("origin", substring("digests", 1, n_turns * _DIGEST_BYTES))
        )

    def turn_segment(word_count: Column, index: Column) -> Column:
        is_last = index + 1 == size(word_counts)
        return make_struct(
            node=node_id_after(index + 1),
            above=turn_offset + index,
            words=array(word_count),
            is_end=is_end & is_last,
        )

    keyed_blocks = blocks.withColumn(
        "opening", xxhash64("origin", substring("digests", 1, _DIGEST_BYTES))
    )
    branch_keys = materialize(
        _find_divergent_keys(keyed_blocks, col("opening"), "digests")
    )
    block_segment = make_struct(
        node=node_id_after(size(word_counts)),
        above=turn_offset,
        words=word_counts,
        is_end=is_end,
    )
    segments = when(col("differs"), transform(word_counts, turn_segment)).otherwise(
        array(block_segment)
    )
    root = array_repeat(_root_segment(is_end=False), (turn_offset == 0).cast("int"))
    return lookup_join(keyed_blocks, branch_keys, "opening").select(
        "conv_id", inline(concat(root, segments))
    )


def _empty_conversation_visits(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return a single root visit for each member that has no turns."""
    member_ids = members.select(
        col("conv_id").cast("bigint"), lit(False).alias("speaks")
    ).dropna()
    all_ids = (
        member_ids.union(blocks.select("conv_id", lit(True)))
        .groupBy("conv_id")
        .agg(F.max("speaks").alias("speaks"))
    )
    return all_ids.where(~col("speaks")).select(
        "conv_id", inline(array(_root_segment(is_end=True)))
    )


def _root_segment(is_end: bool) -> Column:
    """Build the root segment: a single empty turn that precedes all others."""
    word_counts = lit([0]).cast("array<bigint>")
    return make_struct(
        node=lit(b""),
        above=lit(-1).cast("bigint"),
        words=word_counts,
        is_end=lit(is_end),
    )


def _aggregate_segments(visits: DataFrame, has_large_groups: bool) -> DataFrame:
    """Return one row per segment, with the words `saved` in its subtree. A null `owner` marks an unshared segment."""
    conv_id = col("conv_id")
    is_end = col("is_end")
    unshared_defaults = {
        "owner": conv_id,
        "n_convs": lit(1),
        "n_ends": is_end.cast("bigint"),
    }
    visits = visits.withColumns(
        {name: coalesce(name, value) for name, value in unshared_defaults.items()}
    )

    is_owner = col("owner") == conv_id
    top_down = _group_by_conversation(visits, has_large_groups).previous(
        "parent_conv_id", col("owner")
    )
    bottom_up = replace(top_down, descending=True).running_sums(
        saved=when(is_owner, _saved_words(col("words"))),
        leaves=when(is_owner & (col("n_ends") == col("n_convs")), 1),
        of_others=when(~is_owner, 1),
    )
    # A conversation owns a suffix of its path, so it owns the next segment if it owns every segment below this one.
    owns_next = ~is_end & (col("of_others") == (~is_owner).cast("bigint"))
    small_group_end_ids = collect_list(
        when(is_end & (col("n_ends") <= _IDS_PER_ROW), conv_id)
    )
    return (
        bottom_up.result()
        .groupBy("node", "above", "words", "owner", "parent_conv_id", "n_convs")
        .agg(
            count_if(owns_next).alias("n_children"),
            F.sum("leaves").alias("n_leaves"),
            F.sum("saved").alias("saved"),
            sha2(_format_ids(small_group_end_ids), 256).alias("ends_sha256"),
        )
    )


def _explode_nodes(segments: DataFrame) -> DataFrame:
    index = col("at")
    is_last = index == size("words") - 1
    return segments.select("*", posexplode("words").alias("at", "n_words")).select(
        col("owner").alias("conv_id"),
        (col("above") + index + 1).alias("depth"),
        when(index == 0, col("parent_conv_id"))
        .otherwise(col("owner"))
        .alias("parent_conv_id"),
        "n_convs",
        when(is_last, col("n_children")).otherwise(1).alias("n_children"),
        "n_leaves",
        (col("saved") - _saved_words(F.slice("words", 1, index))).alias("saved_tokens"),
        when(is_last, col("ends_sha256"))
        .otherwise(sha2(lit(""), 256))
        .alias("ends_sha256"),
        "n_words",
    )


def _group_by_conversation(df: DataFrame, has_large_groups: bool) -> OrderedGroups:
    """Group rows by conversation, ordered by depth. If all turns fit a plain window, so do their blocks and visits."""
    if has_large_groups:
        return build_ordered_groups(materialize(df), ["conv_id"], ["above"])
    return OrderedGroups(df, ("conv_id",), ("above",), descending=False)


def _find_divergent_keys(df: DataFrame, key: Column, value_col: str) -> DataFrame:
    """Return the keys that have more than one distinct value in `value_col`."""
    value_hash = xxhash64(value_col)
    return (
        df.groupBy(key)
        .agg((F.min(value_hash) < F.max(value_hash)).alias("differs"))
        .where("differs")
    )


def _digest(value: Column) -> Column:
    return unhex(substring(sha2(value, 256), 1, 2 * _DIGEST_BYTES))


def _saved_words(word_counts: Column) -> Column:
    return (col("n_convs") - 1) * aggregate(
        word_counts, lit(0).cast("bigint"), lambda total, count: total + count
    )


def _format_ids(ids: Column) -> Column:
    return array_join(sort_array(ids).cast("array<string>"), ",")


def _hash_large_end_groups(end_visits: DataFrame) -> DataFrame:
    """Compute `ends_sha256` for each `node` where too many conversations end to collect their ids into one row.

    Ids are sorted and concatenated in parallel into chunks of bounded size. SHA-256 cannot be parallelized, so each
    node's chunks are then streamed through a single hasher in constant memory.
    """
    numbered = (
        build_ordered_groups(end_visits, ["node"], ["conv_id"]).number("place").result()
    )
    chunk_index = int_divide(col("place"), _IDS_PER_ROW).alias("row")
    chunks = numbered.groupBy("node", chunk_index).agg(
        _format_ids(collect_list("conv_id")).alias("ids")
    )
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "row")
    return sorted_chunks.mapInArrow(_hash_ids, "node binary, ends_sha256 string")


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_group(rows: Iterator[tuple[bytes, str]]) -> str:
        hasher = hashlib.sha256(next(rows)[1].encode())
        for _, ids in rows:
            hasher.update(f",{ids}".encode())
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
    )
    digests = (
        {"node": node, "ends_sha256": hash_group(node_rows)}
        for node, node_rows in groupby(rows, itemgetter(0))
    )
    while digest_batch := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(digest_batch)
