"""Partition a corpus into task-sized shards and count its word n-grams across all shards."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dotmend.llm.arrays import run_start_mask, find_runs
from dotmend.llm.identity import salted_hash
from dotmend.llm.parcels import ADDRESS_COLUMN, RecordCodec, choose_partition_bits
from dotmend.llm.runtime import Scratch, release_memory, ship_library
from dotmend.llm.words import Texts
from dotmend.session import get_shuffle_partitions

# Upper bound on the average text size per shard. A task needs about 30 times as much memory.
SHARD_BYTES = 4 << 20

_SHARDS_PER_FILE = 32
_MAX_FILES = 100_000
_FILTER_BITS = 21

_PARTIAL_COUNT_CODEC = RecordCodec(
    fingerprint=np.uint32, count=np.uint32, shard=np.uint32
)
_TOTAL_COUNT_CODEC = RecordCodec(key=np.uint64, total=np.uint32)


class Shards:
    """Documents materialized once and bucketed by shard, so later passes need not shuffle them.

    To limit skew, documents from one source, duplicate texts and heavily repeated rows are all
    spread across shards, and each shard emits only one record for a frequent n-gram.

    Attributes:
        bits: There are ``2 ** bits`` shards and the same number of hash ranges.
    """

    def __init__(
        self, docs: DataFrame, scratch: Scratch, shard_bytes: int = SHARD_BYTES
    ):
        ship_library(docs.sparkSession)
        self.bits = choose_partition_bits(docs, shard_bytes)
        n_shards = 1 << self.bits
        n_files = max(
            get_shuffle_partitions(docs.sparkSession), n_shards // _SHARDS_PER_FILE
        )
        sharded = docs.withColumn(
            ADDRESS_COLUMN, F.pmod(salted_hash("doc_id", "text"), F.lit(n_shards))
        )
        self._rows = scratch.store_bucketed(
            sharded, ADDRESS_COLUMN, min(n_files, n_shards, _MAX_FILES)
        )

    def apply(self, parcels: DataFrame, func: Callable, schema) -> DataFrame:
        """Cogroup documents and ``parcels`` by shard, and call ``func(shard, docs, parcels)``.

        Documents are sorted so that their order is the same on every pass.
        """

        def apply_sorted(
            key: tuple, docs: pa.Table, shard_parcels: pa.Table
        ) -> pa.Table:
            sorted_docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
            result = func(key[0].as_py(), sorted_docs, shard_parcels)
            release_memory()
            return result

        cogrouped = self._rows.groupBy(ADDRESS_COLUMN).cogroup(
            parcels.groupBy(ADDRESS_COLUMN)
        )
        return cogrouped.applyInArrow(apply_sorted, schema)

    def count(self, hash_func: Callable[[Texts], np.ndarray]) -> DataFrame:
        """Return, for each shard, the corpus-wide counts of its hashes that occur more than once.

        Only the partition key and a 32-bit fingerprint of each hash are shuffled. About one hash
        in 5,000 collides and is overcounted; none is undercounted. See ``lookup_corpus_counts``.
        """
        bits = self.bits

        def count_shard(key: tuple, docs: pa.Table) -> pa.Table:
            keys = np.sort(_truncate_hashes(hash_func(docs["text"]), bits))
            starts, counts = find_runs(run_start_mask(keys))
            keys = keys[starts]
            return _PARTIAL_COUNT_CODEC.pack(
                keys >> 32, fingerprint=keys, count=counts, shard=key[0].as_py()
            )

        texts = self._rows.select(ADDRESS_COLUMN, "text")
        partials = texts.groupBy(ADDRESS_COLUMN).applyInArrow(
            count_shard, _PARTIAL_COUNT_CODEC.schema
        )
        return partials.groupBy(ADDRESS_COLUMN).applyInArrow(
            _merge_partial_counts, _TOTAL_COUNT_CODEC.schema
        )


def lookup_corpus_counts(
    hashes: np.ndarray, packed_counts: pa.Table, bits: int
) -> np.ndarray:
    """Look up corpus-wide counts for a shard's hashes in the output of ``Shards.count``."""
    records = _TOTAL_COUNT_CODEC.unpack(packed_counts)
    keys = _truncate_hashes(hashes, bits)
    order = np.argsort(records.key)
    duplicate_keys = records.key[order]
    totals = records.total[order]
    # Most hashes occur only once, so a bitmap prefilter lets them skip the binary search.
    bitmap = np.zeros(1 << _FILTER_BITS, bool)
    mask = (1 << _FILTER_BITS) - 1
    bitmap[duplicate_keys.view(np.int64) & mask] = True
    candidates = np.flatnonzero(bitmap[keys.view(np.int64) & mask])
    candidates = candidates[np.argsort(keys[candidates])]
    indices = np.searchsorted(duplicate_keys[:-1], keys[candidates])
    counts = np.ones(len(hashes), np.int64)
    counts[candidates] = np.where(
        duplicate_keys[indices] == keys[candidates], totals[indices], 1
    )
    return counts


def _truncate_hashes(hashes: np.ndarray, bits: int) -> np.ndarray:
    return hashes >> (32 - bits)


def _merge_partial_counts(key: tuple, parcels: pa.Table) -> pa.Table:
    partials = _PARTIAL_COUNT_CODEC.unpack(parcels)
    # Packing each index into the low bits and sorting in place is much faster than argsort.
    sort_keys = partials.fingerprint.astype(np.uint64) << 32
    sort_keys |= np.arange(len(sort_keys), dtype=np.uint64)
    sort_keys.sort()
    fingerprints = sort_keys >> 32
    order = sort_keys.astype(np.uint32)
    starts, sizes = find_runs(run_start_mask(fingerprints))
    totals = np.repeat(
        np.add.reduceat(partials.count[order], starts, dtype=np.int64), sizes
    )
    duplicates = np.flatnonzero(totals > 1)
    return _TOTAL_COUNT_CODEC.pack(
        partials.shard[order[duplicates]],
        key=fingerprints[duplicates] | np.uint64(key[0].as_py() << 32),
        total=np.minimum(totals[duplicates], np.iinfo(np.uint32).max),
    )
