"""Exact Jaccard self-join on word shingles, using adaptive prefix filtering.

Shingles are ordered globally, rarest first. If two sets share ``a`` shingles, their prefixes of
``size - a + m`` shingles share at least ``m``. Each document picks the prefix length, and hence the
required number of matches, that minimizes its estimated cost (Wang, Li and Feng, 2012).

1. Count shingles across the corpus. Prune documents with too many singleton shingles to match.
2. Collapse documents with identical sets into one node.
3. Group nodes that share prefix shingles into cells of bounded size, so a large cluster of near
   duplicates spans many cells. A tile is a pair of cells with a prefix shingle in common.
4. In each task, count prefix matches for a batch of one cell's tiles and verify the candidate
   pairs. Emit one row per node rather than per pair.
5. Merge the per-tile clusters into connected components.

Shingles are compared by their 64-bit hashes.
"""

import hashlib
import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dotmend.llm.arrays import lengths_to_offsets, run_start_mask, segment_sums
from dotmend.llm.components import connected_components
from dotmend.llm.identity import DOCUMENT_KEY, document_key, with_document_key
from dotmend.llm.runtime import Scratch, keep
from dotmend.llm.shards import SHARD_BYTES, Shards, lookup_corpus_counts
from dotmend.llm.words import Texts, Words, window_hashes
from dotmend.operators.joins import lookup_join, semi_join, tiled_join

# Approximate limits on the number of shingles and nodes per cell.
MAX_CELL_SHINGLES = 1 << 19
MAX_CELL_NODES = 1 << 10

# Cost of verifying one shingle, relative to scanning one inverted list entry.
VERIFY_COST = 1 / 64

_MATRIX_COLUMNS = 4096

_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc": pa.int64(),
        "text_hash": pa.int64(),
        "row": pa.int64(),
        "n_shingles": pa.int64(),
        "set_key": pa.binary(),
        "matches": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "shared": pa.binary(),
    }
)


def similarity_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Link the documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle set holds the distinct runs of ``width`` words, with A to Z lowercased; a shorter text
    yields one shingle. Null or blank text has no shingles and no links. Each row is a separate
    document, so duplicate rows link to each other. Null ids are ignored when choosing a component's
    minimum id. Only ``doc_id`` and ``text`` are read, and empty input yields empty output.

    Counting links among ``n`` distinct near duplicates takes ``n * n`` steps, spread evenly over
    tiles. ``drop_near_duplicates`` needs only the components and avoids this cost.

    Returns:
        One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its
        connected component) and ``n_links`` (the number of other rows directly linked to it).
    """
    with Scratch(docs.sparkSession) as scratch:
        clustered = _cluster_documents(
            docs, width, threshold, shard_bytes, scratch, count_links=True
        )
        return keep(clustered.select("doc_id", "n_shingles", "component_id", "n_links"))


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Keep the row with the minimum id in each ``similarity_join`` component, with all its columns.

    Ties are broken by text hash. Documents without words are retained, but rows with the same id
    and text are always deduplicated.
    """
    with Scratch(docs.sparkSession) as scratch:
        clustered = _cluster_documents(
            docs, width, threshold, shard_bytes, scratch, count_links=False
        )
        min_keys = clustered.groupBy("root").agg(
            F.min(F.struct(*DOCUMENT_KEY)).alias("key")
        )
        retained_keys = keep(min_keys.select("key.*"))
    # Duplicates are dropped map-side first, and the join then needs no additional shuffle.
    deduplicated = with_document_key(docs).dropDuplicates(DOCUMENT_KEY)
    return deduplicated.join(retained_keys, DOCUMENT_KEY, "left_semi").select("row.*")


def _cluster_documents(
    docs: DataFrame,
    width: int,
    threshold: float,
    shard_bytes: int,
    scratch: Scratch,
    count_links: bool,
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be positive, and the threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(F.col("doc_id").cast("long"), "text", *document_key())
    with Scratch(docs.sparkSession) as shard_scratch:
        shards = Shards(texts, shard_scratch, shard_bytes)
        shingle_counts = shard_scratch.store(
            shards.count(lambda texts: _build_shingle_sets(texts, width)[0])
        )
        profile_shard = partial(
            _profile_documents, width=width, threshold=min_similarity, bits=shards.bits
        )
        profiles = scratch.store(
            shards.apply(
                shingle_counts, profile_shard, from_arrow_schema(_PROFILE_SCHEMA)
            )
        )

    nodes = scratch.store(
        profiles.where(F.col("set_key").isNotNull())
        .groupBy("set_key")
        .agg(
            F.min("row").alias("node"),
            F.min("doc_id").alias("id"),
            F.count("*").alias("copies"),
        )
    )
    members, postings = _assign_cells(profiles, nodes, scratch)
    compare = _compare_all_tiles if count_links else _compare_until_connected
    links = compare(members, postings, min_similarity, scratch)

    roots = connected_components(links, scratch)
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    rooted_nodes = nodes.join(roots, "node", "left").join(degrees, "node", "left")
    rooted_nodes = scratch.store(
        rooted_nodes.withColumn("root", F.coalesce("root", "node"))
    )
    component_ids = rooted_nodes.groupBy("root").agg(F.min("id").alias("component_id"))
    labeled_nodes = lookup_join(rooted_nodes, component_ids, ["root"])
    doc_cols = ["doc_id", *DOCUMENT_KEY, "n_shingles"]
    clustered_docs = lookup_join(
        profiles, labeled_nodes, ["set_key"], "inner"
    ).selectExpr(
        *doc_cols,
        "root",
        "component_id",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
    )
    isolated_docs = profiles.where(F.col("set_key").isNull()).selectExpr(
        *doc_cols, "row", "doc_id", "0"
    )
    return clustered_docs.union(isolated_docs)


def _build_shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = Words(texts, lower=True)
    hashes = words.hashes()
    window_counts = words.window_counts(width)
    offsets = lengths_to_offsets(np.maximum(window_counts, words.counts > 0))
    shingles = np.empty(offsets[-1], np.uint64)
    windows = window_hashes(hashes, width)
    for start, word_start, n_words in zip(
        offsets.tolist(), words.bounds.tolist(), words.counts.tolist()
    ):
        if n_words >= width:
            doc_shingles = np.sort(
                windows[word_start : word_start + n_words - width + 1]
            )
            shingles[start : start + len(doc_shingles)] = doc_shingles
        elif n_words:
            shingles[start] = (
                ~window_hashes(hashes[word_start : word_start + n_words], n_words)[0]
                ^ n_words
            )
    is_distinct = run_start_mask(shingles)
    is_distinct[offsets[:-1][words.counts > 0]] = True
    return shingles[is_distinct], lengths_to_offsets(segment_sums(is_distinct, offsets))


def choose_min_prefix_matches(frequencies: np.ndarray, max_missing: int) -> int:
    """Return the required number of prefix matches that minimizes a document's estimated cost.

    Requiring ``m`` matches extends the prefix to ``max_missing + m`` shingles. The cost covers
    scanning their inverted lists and verifying the candidates, each of which takes ``m`` entries.

    Args:
        frequencies: Document frequency of each of the document's shingles, rarest first.
        max_missing: Maximum number of its shingles that a matching document may lack.
    """
    n_postings = np.cumsum(frequencies - 1)[max_missing:]
    n_candidates = n_postings / np.arange(1, len(n_postings) + 1)
    return (
        int(np.argmin(n_postings + n_candidates * len(frequencies) * VERIFY_COST)) + 1
    )


def _profile_documents(
    shard: int,
    docs: pa.Table,
    counted: pa.Table,
    width: int,
    threshold: Fraction,
    bits: int,
) -> pa.Table:
    """Profile each document, leaving the prefix and set null if it cannot match any other."""
    shingles, offsets = _build_shingle_sets(docs["text"], width)
    frequencies = lookup_corpus_counts(shingles, counted, bits)
    sizes = np.diff(offsets)
    n_singletons = segment_sums(frequencies == 1, offsets)
    max_missing = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    set_key, min_matches, prefix, shared = ([None] * len(docs) for _ in range(4))
    for i in np.flatnonzero((sizes > 0) & (n_singletons <= max_missing)):
        doc_slice = slice(offsets[i], offsets[i + 1])
        order = np.argsort(frequencies[doc_slice], kind="stable")
        rarest_first = shingles[doc_slice][order].view(np.int64)
        set_key[i] = hashlib.sha256(shingles[doc_slice]).digest()[:16]
        min_matches[i] = choose_min_prefix_matches(
            frequencies[doc_slice][order], max_missing[i]
        )
        prefix[i] = rarest_first[n_singletons[i] : max_missing[i] + min_matches[i]]
        shared[i] = rarest_first[n_singletons[i] :].tobytes()
    key_cols = [docs[name] for name in ("doc_id", *DOCUMENT_KEY)]
    row_ids = (shard << 32) + np.arange(len(docs))
    return pa.table(
        [*key_cols, row_ids, sizes, set_key, min_matches, prefix, shared],
        schema=_PROFILE_SCHEMA,
    )


def _assign_cells(
    profiles: DataFrame, nodes: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Assign nodes that share a prefix shingle to cells, returning the members and their postings.

    Each node is grouped by the minimum node it shares a prefix shingle with, so most matching
    pairs are colocated in one cell.
    """
    node_profiles = profiles.withColumnRenamed("row", "node").join(
        nodes.select("node", "copies"), "node"
    )
    postings = node_profiles.select(
        "node", "n_shingles", F.explode("prefix").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("node").alias("anchor"), F.count("*").alias("n")
    )
    postings = scratch.store(
        lookup_join(
            postings, shingle_stats.where("n > 1").drop("n"), ["shingle"], "inner"
        )
    )

    weight = F.max(_node_weight()).alias("weight")
    node_anchors = postings.groupBy("node").agg(F.min("anchor").alias("anchor"), weight)
    cell_counts = node_anchors.groupBy("anchor").agg(
        F.ceil(F.sum("weight") / MAX_CELL_SHINGLES).alias("cells")
    )
    salt = F.pmod(F.xxhash64("node"), F.col("cells"))
    cells = lookup_join(node_anchors, cell_counts, ["anchor"], "inner").select(
        "node", F.xxhash64("anchor", salt).alias("cell")
    )
    node_attrs = node_profiles.select(
        "node",
        "copies",
        "n_shingles",
        "matches",
        F.size("prefix").alias("prefix_size"),
        "shared",
    )
    members = scratch.store(node_attrs.join(cells, "node"))
    return members, postings.select("node", "shingle").join(
        members.select("node", "cell"), "node"
    )


def _node_weight() -> Column:
    """Return how much a node counts toward its cell's ``MAX_CELL_SHINGLES`` limit."""
    return F.greatest("n_shingles", F.lit(MAX_CELL_SHINGLES // MAX_CELL_NODES))


def _compare_all_tiles(
    members: DataFrame, postings: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Compare every tile to find all links."""
    shingle_cells = postings.select(
        "shingle", "cell", F.col("cell").alias("party")
    ).distinct()
    tiles = _diagonal_tiles(members).union(
        _cross_group_tiles(scratch.store(shingle_cells))
    )
    return scratch.store(_compare_tiles(members, tiles, threshold))


def _compare_until_connected(
    members: DataFrame, postings: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Compare only the tiles needed to determine the connected components.

    The first pass compares each cell with itself and with the minimum cell of each of its shingles,
    which connects a cluster of near duplicates in linear time. The second pass compares the
    remaining tiles that are not known to lie within a single component.
    """
    shingle_cells = scratch.store(postings.select("shingle", "cell").distinct())
    hubs = shingle_cells.groupBy("shingle").agg(F.min("cell").alias("hub"))
    hub_tiles = lookup_join(shingle_cells, hubs, ["shingle"], "inner").select(
        "hub", "cell"
    )
    initial_tiles = scratch.store(_diagonal_tiles(members).union(hub_tiles).distinct())
    links = scratch.store(_compare_tiles(members, initial_tiles, threshold))

    # If a shingle occurs in only two cells, the first pass has already compared them.
    frequent_postings = semi_join(
        postings,
        shingle_cells.groupBy("shingle").count().where("count > 2"),
        ["shingle"],
    )
    root = F.coalesce("root", "node")
    group_id = F.when(F.min(root) == F.max(root), F.min(root)).otherwise(F.col("cell"))
    cell_groups = (
        frequent_postings.join(connected_components(links, scratch), "node", "left")
        .groupBy("shingle", "cell")
        .agg(group_id.alias("party"))
    )
    remaining_tiles = _cross_group_tiles(scratch.store(cell_groups)).subtract(
        initial_tiles
    )
    return links.union(
        scratch.store(_compare_tiles(members, remaining_tiles, threshold))
    )


def _diagonal_tiles(members: DataFrame) -> DataFrame:
    return members.select(
        F.col("cell").alias("low"), F.col("cell").alias("high")
    ).distinct()


def _cross_group_tiles(shingle_cells: DataFrame) -> DataFrame:
    """Return the pairs of cells that share a shingle but belong to different groups (``party``).

    Pairs within a shingle's largest group are never generated, even as intermediate rows.
    """
    group_sizes = shingle_cells.groupBy("shingle", "party").count()
    shingle_stats = group_sizes.groupBy("shingle").agg(
        F.max(F.struct("count", "party")).alias("largest"),
        F.sum("count").alias("cells"),
    )
    candidate_cells = lookup_join(
        shingle_cells,
        shingle_stats.where("cells > largest.count"),
        ["shingle"],
        "inner",
    )
    minority_cells = candidate_cells.where("party != largest.party").selectExpr(
        "shingle", "cells", "cell AS other_cell", "party AS other_party"
    )
    pairs = tiled_join(
        candidate_cells.drop("largest"), minority_cells, ["shingle"], "cells"
    )
    return (
        pairs.where("party != other_party")
        .selectExpr(
            "least(cell, other_cell) AS low", "greatest(cell, other_cell) AS high"
        )
        .distinct()
    )


def _compare_tiles(
    members: DataFrame, tiles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare tiles in batches, grouped by each tile's larger cell by weight (``host``).

    The smaller cells (``guest``) are batched to about one full cell's weight, so the larger cell
    is not replicated once for each of many tiny cells.
    """

    def compare_batch(batch: pa.Table) -> pa.Table:
        return _compare_tile_batch(batch, threshold)

    weights = members.groupBy("cell").agg(F.sum(_node_weight()))
    for side in ("low", "high"):
        tiles = lookup_join(
            tiles, weights.toDF(side, f"{side}_weight"), [side], "inner"
        )
    oriented_tiles = tiles.selectExpr(
        "if(low_weight >= high_weight, low, high) AS host",
        "if(low_weight >= high_weight, high, low) AS guest",
        "least(low_weight, high_weight) AS weight",
    )
    batch_counts = oriented_tiles.groupBy("host").agg(
        F.ceil(F.sum("weight") / MAX_CELL_SHINGLES).alias("meetings")
    )
    batch_cells = (
        lookup_join(oriented_tiles, batch_counts, ["host"], "inner")
        .withColumn("cell", F.explode(F.array("host", "guest")))
        .groupBy(
            "host",
            F.pmod(F.xxhash64("guest"), F.col("meetings")).alias("meeting"),
            "cell",
        )
        .agg(F.bool_or(F.col("cell") == F.col("guest")).alias("is_guest"))
    )
    batch_members = lookup_join(batch_cells, members.hint("merge"), ["cell"], "inner")
    batches = batch_members.groupBy("host", "meeting")
    return batches.applyInArrow(compare_batch, "node long, root long, n_links long")


def _compare_tile_batch(batch: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked node with its component root and linked row count within this batch."""
    node_ids, copies, sizes, min_matches, prefix_sizes = (
        batch[name].to_numpy()
        for name in ("node", "copies", "n_shingles", "matches", "prefix_size")
    )
    sets = [np.frombuffer(shared, np.int64) for shared in batch["shared"].to_pylist()]
    prefixes = [shingles[:length] for shingles, length in zip(sets, prefix_sizes)]
    in_host_cell = batch["cell"].to_numpy() == batch["host"].to_numpy()
    left = np.flatnonzero(in_host_cell)
    right = np.flatnonzero(batch["is_guest"].to_numpy())

    is_candidate = _intersection_sizes(prefixes, left, right) >= np.minimum.outer(
        min_matches[left], min_matches[right]
    )
    is_candidate &= ~in_host_cell[right] | np.less.outer(left, right)
    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    is_candidate = is_candidate[np.ix_(row_mask, col_mask)]

    intersection = _intersection_sizes(sets, left, right)
    union = np.add.outer(sizes[left], sizes[right]) - intersection
    is_linked = is_candidate & (
        intersection * threshold.denominator >= union * threshold.numerator
    )

    n_links = np.zeros(len(node_ids), np.int64)
    n_links[left] += is_linked @ copies[right]
    n_links[right] += copies[left] @ is_linked
    roots = _propagate_min_labels(node_ids, left, right, is_linked)
    return pa.table({"node": node_ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each left and right set by multiplying binary matrices."""
    overlaps = np.zeros((len(left), len(right)), np.int64)
    if not overlaps.size:
        return overlaps
    set_indices = np.union1d(left, right)
    values = np.concatenate([sets[i] for i in set_indices])
    order = np.argsort(values)
    row_idx = np.repeat(set_indices, [len(sets[i]) for i in set_indices])[order]
    is_run_start = run_start_mask(values[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    row_idx = row_idx[is_shared]
    col_idx = np.cumsum(is_run_start[is_shared]) - 1
    n_columns = np.count_nonzero(is_run_start[is_shared])
    for block in range(math.ceil(n_columns / _MATRIX_COLUMNS)):
        start = block * _MATRIX_COLUMNS
        end = min((block + 1) * _MATRIX_COLUMNS, n_columns)
        entries = slice(*np.searchsorted(col_idx, [start, end]))
        matrix = np.zeros((len(sets), end - start), np.float32)
        matrix[row_idx[entries], col_idx[entries] - start] = 1
        overlaps += (matrix[left] @ matrix[right].T).astype(np.int64)
    return overlaps


def _propagate_min_labels(
    node_ids: np.ndarray, left: np.ndarray, right: np.ndarray, is_linked: np.ndarray
) -> np.ndarray:
    """Propagate the minimum node id along a tile's links until the labels converge."""
    rows, columns = np.nonzero(is_linked)
    src, dst = left[rows], right[columns]
    labels = node_ids.copy()
    while np.any(labels[src] != labels[dst]):
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
    return labels
