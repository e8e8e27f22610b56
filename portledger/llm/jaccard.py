"""An exact Jaccard self-join on word shingles, as a blocked product of a sparse matrix with its transpose.

The matrix has a row per document and a column per shingle, so a cell of the product is the intersection size of
two documents. Most of the product is never computed:

1. Columns with a single entry cannot contribute to an overlap and are dropped, as are rows left with too few
   entries for their size. Rows that become identical, such as exact copies or a template with a serial number,
   are deduplicated.
2. Rows are partitioned into blocks of bounded size, with near-duplicates co-located.
3. Prefix and length filtering: similar rows must share one of their rarest columns and have similar sizes
   (Bayardo, Ma and Srikant, 2007). A row is replicated only to the tiles (pairs of blocks) in which a candidate
   passes both filters.
4. A block sends its core (majority columns) to each tile once, with every row delta-encoded against that core.
5. Each pair belongs to exactly one tile, which multiplies its rows and returns a link count and one edge per row,
   never the pairs themselves.

In a group that spans several blocks, the rows close enough to the group's core provably form a clique, so their
links are counted without pairwise comparison. Only the remaining rows are multiplied with the group, in dense tiles
distributed across the cluster. Computing only the connected components is cheaper still: rows connected by a first
pass are never compared.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from portledger.llm.corpus import deduplicate_by_id
from portledger.llm.frequencies import STEPS_PER_DOUBLING, map_with_frequencies
from portledger.llm.sequences import RaggedArray, prefix_sums, shingle_sets, word_hashes
from portledger.llm.sieve import prefilter_by_hash
from portledger.operators.graphs import connected_components
from portledger.operators.joins import lookup_join
from portledger.workspace import materialize, with_staging

# A row with more entries than this counts as multiple rows toward its block's capacity.
_ENTRIES_PER_ROW = 2048
_MAX_DENSE_CELLS = 2**22
# The maximum number of blocks collected into one row, and the approximate maximum number of rows packed per call.
_BUNDLE_BLOCKS = 1024
_PACKED_AT_ONCE = 2**18
_PACKED_BLOCK_SCHEMA = """low_block bigint, high_block bigint, block bigint, core binary,
    rows array<struct<doc_id: bigint, n_shingles: bigint, copies: bigint, in_core: binary, extras: binary>>"""


@with_staging
def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    count_links: bool = True,
    block_rows: int = 512,
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `n_shingles`, `component_id` and optionally `n_links`.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `threshold`, and
    `component_id` is the minimum id in the connected component. Text is split on ASCII whitespace, A to Z are
    lowercased, and shingles are compared by 64-bit hash. A text shorter than a shingle yields one shingle, a null or
    blank text has no shingles or links, and long texts are not truncated. Rows with a null `doc_id` are dropped, and
    duplicate ids resolve to the greatest text. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    bound = Fraction(threshold).limit_denominator(10**6)
    matrix = materialize(_build_incidence_matrix(docs, bound, shingle_words))
    rows = materialize(_assign_blocks(_deduplicate_rows(matrix), block_rows))
    edges = (_compute_link_counts if count_links else _compute_connecting_links)(
        matrix, rows, bound, block_rows
    )

    sizes = col("n_shingles")
    entries = col("entries")
    copy_links = when(
        _meets_threshold(entries, 2 * sizes - entries, bound), col("copies") - 1
    ).otherwise(0)
    total_links = copy_links + coalesce("links", lit(0))
    linked = (
        rows.join(_assign_component_ids(edges), "doc_id", "left")
        .select(
            "pattern",
            coalesce("component_id", "doc_id").alias("component_id"),
            total_links.alias("n_links"),
        )
        .where(col("n_links") > 0)
    )
    return lookup_join(
        matrix.select("doc_id", "n_shingles", "pattern"), linked, "pattern"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        *([coalesce("n_links", lit(0)).alias("n_links")] if count_links else []),
    )


def remove_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one row per cluster, the one with the minimum id, with all columns. Rows with a null `doc_id` are kept."""
    clusters = cluster_near_duplicates(
        docs, threshold, shingle_words, count_links=False
    )
    representatives = clusters.where(col("doc_id") == col("component_id"))
    deduplicated = deduplicate_by_id(docs).join(
        representatives.select("doc_id").hint("merge"), "doc_id", "left_semi"
    )
    return docs.where(col("doc_id").isNull()).unionByName(deduplicated)


def _meets_threshold(
    part: Column | np.ndarray, whole: Column | np.ndarray, bound: Fraction
) -> Column | np.ndarray:
    return part * bound.denominator >= whole * bound.numerator


def _build_incidence_matrix(
    docs: DataFrame, bound: Fraction, shingle_words: int
) -> DataFrame:
    def extract_shingles(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        shingles = shingle_sets(word_hashes(pc.ascii_lower(texts)), shingle_words)
        return shingles, shingles

    def build_rows(
        ids: np.ndarray, shingles: RaggedArray, commonness: np.ndarray
    ) -> pa.Table:
        sizes = shingles.lengths
        entries = shingles.sums(commonness > 0)
        can_link = (entries > 0) & _meets_threshold(entries, sizes, bound)
        freq_levels = RaggedArray(commonness, shingles.bounds)
        rows = [
            (
                _build_matrix_row(shingles[i], freq_levels[i], bound)
                if can_link[i]
                else (None,) * 5
            )
            for i in range(len(ids))
        ]
        dtypes = [
            pa.int64(),
            pa.binary(),
            pa.int64(),
            pa.list_(pa.int64()),
            pa.binary(),
        ]
        columns = [pa.array(values, dtype) for values, dtype in zip(zip(*rows), dtypes)]
        names = [
            "doc_id",
            "n_shingles",
            "entries",
            "pattern",
            "anchor",
            "probes",
            "columns",
        ]
        return pa.table([ids, sizes, *columns], names)

    schema = """doc_id bigint, n_shingles bigint,
        entries bigint, pattern binary, anchor bigint, probes array<bigint>, columns binary"""
    return map_with_frequencies(docs, extract_shingles, build_rows, schema)


def _build_matrix_row(
    shingles: np.ndarray, commonness: np.ndarray, bound: Fraction
) -> tuple:
    """Return a row's shared column count, digest, anchor, prefix filter columns and serialized shared columns.

    The anchor is the blocking key: the most frequent column of at most about twice the row's median frequency.
    Most near-duplicates get the same anchor, regardless of any boilerplate they contain.
    """
    order = np.argsort(commonness, kind="stable")
    shingles = shingles.view(np.int64)[order]
    commonness = commonness[order].astype(int)
    size = len(shingles)
    n_singletons = np.searchsorted(commonness, 1)
    max_misses = size * (bound.denominator - bound.numerator) // bound.denominator
    anchor = shingles[
        np.searchsorted(commonness, commonness[size // 2] + STEPS_PER_DOUBLING, "right")
        - 1
    ]
    columns = shingles[n_singletons:].tobytes()
    return (
        size - n_singletons,
        xxh3_128_digest(columns, seed=size),
        anchor,
        shingles[n_singletons : max_misses + 1],
        columns,
    )


def _deduplicate_rows(matrix: DataFrame) -> DataFrame:
    by_pattern = matrix.where(col("pattern").isNotNull()).groupBy(
        "pattern", "n_shingles", "entries", "anchor"
    )
    return by_pattern.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))


def _assign_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition each anchor's rows into blocks, adding the `block` id and its `number` within the anchor."""
    weighted_count = F.sum(greatest(col("entries") / _ENTRIES_PER_ROW, lit(1)))
    hot_anchors = (
        rows.groupBy("anchor")
        .agg(ceil(weighted_count / block_rows).alias("blocks"))
        .where(col("blocks") > 1)
    )
    salt = pmod(xxhash64("anchor", "doc_id"), coalesce("blocks", lit(1)))
    salted = (
        lookup_join(rows, hot_anchors, "anchor")
        .withColumn("number", salt)
        .drop("blocks")
    )
    return salted.withColumn("block", xxhash64("anchor", "number"))


def _compute_link_counts(
    matrix: DataFrame, rows: DataFrame, bound: Fraction, block_rows: int
) -> DataFrame:
    """Count all links, deriving those within a clique from its size and the rest by block multiplication."""
    if rows.where(col("number") > 0).isEmpty():
        return _multiply_blocks(
            matrix, rows.withColumn("crowd", lit(None).cast("bigint")), bound
        )
    cliques = materialize(_find_cliques(matrix, rows, bound))
    totals = cliques.groupBy("crowd").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("members")
    )
    links = (col("members") - col("copies")).alias("links")
    clique_edges = (
        lookup_join(cliques, totals, "crowd", "inner")
        .select("doc_id", "root", links)
        .where(col("links") > 0)
    )

    labeled = rows.join(cliques.drop("copies"), "doc_id", "left")
    regrouped = materialize(
        _assign_blocks(
            labeled.withColumn("anchor", xxhash64("anchor", "crowd")), block_rows
        )
    )
    return clique_edges.union(_multiply_blocks(matrix, regrouped, bound))


def _find_cliques(matrix: DataFrame, rows: DataFrame, bound: Fraction) -> DataFrame:
    """Find rows guaranteed to link with every other row in their clique (`crowd`), using one comparison per row.

    Each row is compared with the highest-weight core containing its anchor. Two rows with a and b of a core's k
    columns share at least a + b - k. If each row meets the threshold under that lower bound when paired with itself,
    the two also meet it with each other. This holds for any core; a poor one only leaves more rows to multiply.
    """

    def filter_near_core(block: pa.Table, block_cores: pa.Table) -> pa.Table:
        core = pc.list_flatten(block_cores["core"]).to_numpy()
        columns = RaggedArray.unpack(block["columns"], np.int64)
        min_overlap = 2 * columns.sums(np.isin(columns.values, core)) - len(core)
        is_near = _meets_threshold(
            min_overlap, 2 * block["n_shingles"].to_numpy() - min_overlap, bound
        )
        return block.select(["doc_id", "crowd", "copies"]).filter(is_near)

    cores = materialize(_compute_anchor_cores(matrix, rows))
    candidate_cores = cores.select(
        explode("core").alias("anchor"), struct("weight", "crowd").alias("offer")
    )
    best_cores = candidate_cores.groupBy("anchor").agg(
        F.max("offer")["crowd"].alias("crowd")
    )
    members = materialize(lookup_join(rows, best_cores, "anchor", "inner"))
    target_blocks = members.select("crowd", col("block").alias("receiver")).distinct()
    block_cores = lookup_join(target_blocks, cores, "crowd", "inner").select(
        "receiver", "core"
    )
    cogrouped = (
        _join_matrix_columns(matrix, members)
        .groupBy("block")
        .cogroup(block_cores.groupBy("receiver"))
    )
    return cogrouped.applyInArrow(
        filter_near_core, "doc_id bigint, crowd bigint, copies bigint"
    )


def _compute_anchor_cores(matrix: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the majority columns of each multi-block anchor's first block, weighted by its other blocks' row count."""

    def compute_core(block: pa.Table) -> pa.Table:
        core = pa.array(
            [_majority_columns(RaggedArray.unpack(block["columns"], np.int64))],
            pa.list_(pa.int64()),
        )
        return pa.table(
            {"crowd": block["anchor"][:1], "weight": block["count"][:1], "core": core}
        )

    hot_anchors = rows.where(col("number") > 0).groupBy("anchor").count()
    first_blocks = _join_matrix_columns(
        matrix, rows.where(col("number") == 0).join(hot_anchors, "anchor")
    ).groupBy("anchor")
    return first_blocks.applyInArrow(
        compute_core, "crowd bigint, weight bigint, core array<bigint>"
    )


def _majority_columns(rows: RaggedArray) -> np.ndarray:
    """Return the sorted columns that appear in more than half of the rows."""
    columns, counts = np.unique(rows.values, return_counts=True)
    return columns[2 * counts > len(rows)]


def _join_matrix_columns(
    matrix: DataFrame, rows: DataFrame, name: str = "columns"
) -> DataFrame:
    """Join the matrix's `name` column onto `rows`, prefiltering so that few unmatched rows are shuffled."""
    id_hash = xxhash64("doc_id")
    prefiltered = prefilter_by_hash(
        matrix.select("doc_id", name), id_hash, rows.select(id_hash.alias("hash"))
    )
    return rows.hint("shuffle_hash").join(prefiltered, "doc_id")


def _compute_connecting_links(
    matrix: DataFrame, rows: DataFrame, bound: Fraction, block_rows: int
) -> DataFrame:
    """Compute enough links to give the same connected components as the full product.

    The first pass covers the tiles that include an anchor's first block, which connects nearly all of a large
    group. The second pass covers the remaining tiles, comparing only pairs that are not yet connected.
    """
    in_later_block = col("number") > 0
    first_pass = _multiply_blocks(
        matrix, rows.withColumn("crowd", when(in_later_block, 0)), bound
    )
    if rows.where(in_later_block).isEmpty():
        return first_pass
    remaining = rows.where(in_later_block).join(
        _label_components(first_pass).toDF("doc_id", "crowd"), "doc_id", "left"
    )
    regrouped = materialize(
        _assign_blocks(
            remaining.withColumn("anchor", xxhash64("anchor", "crowd")), block_rows
        )
    )
    return first_pass.union(_multiply_blocks(matrix, regrouped, bound))


def _multiply_blocks(matrix: DataFrame, rows: DataFrame, bound: Fraction) -> DataFrame:
    """Multiply `rows` with each other tile by tile, skipping pairs with the same non-null `crowd`."""
    members = materialize(
        _replicate_to_tiles(
            materialize(_join_matrix_columns(matrix, rows, "probes")), bound
        )
    )
    tiles = _parcels(matrix, members).groupBy("low_block", "high_block")
    schema = "doc_id bigint, root bigint, links bigint"
    return materialize(tiles.applyInArrow(lambda tile: _multiply(tile, bound), schema))


def _replicate_to_tiles(rows: DataFrame, bound: Fraction) -> DataFrame:
    """Emit each row once per `other` block, including its own, that may contain a match for it."""
    size = col("n_shingles")
    bundle = xxhash64("anchor", floor(col("number") / _BUNDLE_BLOCKS))
    probes = rows.withColumns({"bundle": bundle, "column": explode("probes")})
    inverted_index = materialize(
        probes.groupBy(
            "column",
            "bundle",
            col("crowd").alias("other_crowd"),
            col("block").alias("other"),
        )
        .agg(
            count("*").alias("holders"),
            F.min(size).alias("least"),
            F.max(size).alias("most"),
        )
        .groupBy("column", "bundle", "other_crowd")
        .agg(collect_list(struct("other", "holders", "least", "most")).alias("blocks"))
        .drop("bundle")
    )
    return (
        lookup_join(probes, inverted_index, "column", "inner")
        .where(coalesce(col("crowd") != col("other_crowd"), lit(True)))
        .select("doc_id", size, "copies", "block", inline("blocks"))
        .where((col("other") != col("block")) | (col("holders") > 1))
        .where(
            _meets_threshold(col("most"), size, bound)
            & _meets_threshold(size, col("least"), bound)
        )
        .select("doc_id", size, "copies", "block", "other")
        .distinct()
    )


def _parcels(matrix: DataFrame, members: DataFrame) -> DataFrame:
    """Return one packed row per block and tile. A block with very many tiles is packed in several batches."""
    batch_counts = members.groupBy("block").agg(
        ceil(count("*") / _PACKED_AT_ONCE).alias("shifts")
    )
    batch_id = pmod("other", coalesce("shifts", lit(1))).alias("shift")
    row_targets = materialize(
        lookup_join(
            members, materialize(batch_counts.where(col("shifts") > 1)), "block"
        )
        .groupBy("doc_id", "n_shingles", "copies", "block", batch_id)
        .agg(collect_list("other").alias("others"))
    )
    return (
        _join_matrix_columns(matrix, row_targets)
        .groupBy("block", "shift")
        .applyInArrow(_pack_block, _PACKED_BLOCK_SCHEMA)
    )


def _pack_block(block: pa.Table) -> pa.Table:
    """Encode a block for each of its tiles: the `core`, and each required row as a core bitmap plus `extras`."""
    columns = RaggedArray.unpack(block["columns"], np.int64)
    other_blocks = block["others"].combine_chunks()
    core = _majority_columns(columns)
    in_core = np.isin(columns.values, core)
    core_mask = np.zeros((len(block), len(core)), bool)
    core_mask[
        columns.owners[in_core], np.searchsorted(core, columns.values[in_core])
    ] = True
    fields = {
        name: block[name].combine_chunks()
        for name in ("doc_id", "n_shingles", "copies")
    }
    fields["in_core"] = pa.array(
        map(bytes, np.packbits(core_mask, axis=1)), pa.binary()
    )
    fields["extras"] = columns.where(~in_core).pack()

    block_id = block["block"][0].as_py()
    targets = other_blocks.flatten().to_numpy()
    row_indices = pc.list_parent_indices(other_blocks).take(np.argsort(targets))
    target_ids, counts = np.unique(targets, return_counts=True)
    rows = pa.StructArray.from_arrays(list(fields.values()), list(fields)).take(
        row_indices
    )
    return pa.table(
        {
            "low_block": np.minimum(target_ids, block_id),
            "high_block": np.maximum(target_ids, block_id),
            "block": np.full_like(target_ids, block_id),
            "core": pa.array([core.tobytes()] * len(target_ids), pa.binary()),
            "rows": pa.ListArray.from_arrays(
                prefix_sums(counts).astype(np.int32), rows
            ),
        }
    )


def _unpack_block(core: bytes, rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a packed block into the row index and column of every entry (COO format)."""
    core_columns = np.frombuffer(core, np.int64)
    extras = RaggedArray.unpack(rows.field("extras"), np.int64)
    bitmaps = RaggedArray.unpack(rows.field("in_core"), np.uint8).values.reshape(
        len(rows), -1
    )
    row_indices, core_indices = np.nonzero(
        np.unpackbits(bitmaps, axis=1, count=len(core_columns))
    )
    return np.concatenate([row_indices, extras.owners]), np.concatenate(
        [core_columns[core_indices], extras.values]
    )


def _multiply(tile: pa.Table, bound: Fraction) -> pa.Table:
    """Return the number of linked documents and the minimum reachable id for each row with a link in this tile."""
    packed_blocks = [rows.values for rows in tile["rows"]]
    lengths = [len(packed) for packed in packed_blocks]
    rows = pa.concat_arrays(packed_blocks)
    row_indices, columns = zip(
        *map(_unpack_block, tile["core"].to_pylist(), packed_blocks)
    )
    row_indices = np.concatenate(
        [indices + offset for indices, offset in zip(row_indices, prefix_sums(lengths))]
    )
    ids, sizes, copies = (
        rows.field(name).to_numpy() for name in ("doc_id", "n_shingles", "copies")
    )
    is_low, is_high = (
        pc.equal(tile["block"], tile[side]).to_numpy().repeat(lengths)
        for side in ("low_block", "high_block")
    )

    overlaps = _count_overlaps(row_indices, np.concatenate(columns), is_low, is_high)
    adjacency = np.zeros((len(ids), len(ids)), bool)
    adjacency[np.ix_(is_low, is_high)] = _meets_threshold(
        overlaps, sizes[is_low, None] + sizes[is_high] - overlaps, bound
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    roots = ids
    while (
        new_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)
    ).tolist() != roots.tolist():
        roots = new_roots
    has_link = adjacency.any(axis=1)
    return pa.table(
        {
            "doc_id": ids[has_link],
            "root": roots[has_link],
            "links": (adjacency @ copies)[has_link],
        }
    )


def _count_overlaps(
    row_indices: np.ndarray,
    columns: np.ndarray,
    is_low: np.ndarray,
    is_high: np.ndarray,
) -> np.ndarray:
    """Multiply the low block's rows by the high block's, summing over dense chunks of the columns they share."""
    distinct, columns = np.unique(columns, return_inverse=True)
    in_low, in_high = (
        np.bincount(columns[mask[row_indices]], minlength=len(distinct)) > 0
        for mask in (is_low, is_high)
    )
    is_shared = in_low & in_high & (np.bincount(columns) > 1)
    row_indices, columns = (
        row_indices[is_shared[columns]],
        (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]],
    )

    overlaps = np.zeros((is_low.sum(), is_high.sum()), np.int64)
    n_shared = is_shared.sum()
    chunk_width = max(_MAX_DENSE_CELLS // len(is_low), 1)
    for start in range(0, n_shared, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        chunk = np.zeros((len(is_low), min(chunk_width, n_shared - start)), np.float32)
        chunk[row_indices[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (chunk[is_low] @ chunk[is_high].T).astype(np.int64)
    return overlaps


def _label_components(edges: DataFrame) -> DataFrame:
    return connected_components(
        edges.select("doc_id", "root").toDF("a", "b")
    ).withColumnRenamed("node", "doc_id")


def _assign_component_ids(edges: DataFrame) -> DataFrame:
    link_counts = edges.groupBy("doc_id").agg(F.sum("links").alias("links"))
    members = materialize(link_counts.join(_label_components(edges), "doc_id"))
    return lookup_join(
        members,
        members.groupBy("component").agg(F.min("doc_id").alias("component_id")),
        "component",
    )
