"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Orders are counted from highest to lowest. N-grams are partitioned by their own hash, so frequent
words and contexts do not cause skew. Each n-gram needs its continuation counts: the number of
distinct left and right extensions. If all higher-order n-grams were unique, both would equal its
raw count, so only the few repeated higher-order n-grams require corrections in the order below.

Each n-gram is therefore shuffled as just a hash and a count. A repeated n-gram is routed back to
one of its source text slices, which recovers its prefix and suffix and emits their corrections.

No n-grams are pruned. Each order is stored as sorted hash arrays that the scoring workers
memory-map. Unigrams keep their full 64-bit hash; lookups of unseen higher-order n-grams have a
false positive rate of about one in a million.
"""

import itertools
import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dotmend.llm.arrays import (
    GroupIndex,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from dotmend.llm.hash_arrays import PartitionedHashTable
from dotmend.llm.parcels import (
    ADDRESS_COLUMN,
    RecordCodec,
    choose_partition_bits,
    hash_to_partition,
)
from dotmend.llm.runtime import Scratch, ship_library
from dotmend.llm.words import Texts, Words, pair_hashes, iter_slices
from dotmend.sources.paths import Folder

# Bytes of text a worker processes at a time, and the maximum bytes of text per n-gram file.
SLICE_BYTES = 3 << 20
FILE_TEXT_BYTES = 6 << 20

# Each task reads one bucket of slices, with this many files' worth of text. Spark caps the bucket count.
_FILES_PER_BUCKET = 4
_MAX_BUCKETS = 100_000

# Discounts for counts of 1, 2 and 3+, used when an order has too few n-grams to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

# Sentinel hashes for the begin-of-text and end-of-text tokens.
_BEGIN, _END = 1, 2

_CORRECTION_FIELDS = ("left_repeats", "right_repeats", "lost", "twice", "often")
_NGRAM_CODEC = RecordCodec(key=np.uint64, count=np.uint32)
_CORRECTED_NGRAM_CODEC = RecordCodec(
    key=np.uint64, count=np.uint32, **dict.fromkeys(_CORRECTION_FIELDS, np.int64)
)
_REPEAT_CODEC = RecordCodec(key=np.uint64, count=np.int64, adjusted=np.int64)
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
_SUMMARY_FILE = "model.json"


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model backed by n-gram files.

    Attributes:
        folder: Location of the model files.
        bits: Each order is partitioned into ``2 ** bits`` files.
        discounts: Per-order discounts for adjusted counts of 1, 2 and 3+.
        tokens, vocabulary: Total and distinct training token counts.
        total, reserve: Sum of the unigram adjusted counts, and of their discounts (backoff mass).
    """

    folder: str
    bits: int
    discounts: list[list[float]]
    tokens: int
    vocabulary: int
    total: int
    reserve: float

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KneserNeyModel":
        """Load the model that ``train`` wrote to ``folder``."""
        model_dir = Folder(spark, folder)
        return cls(
            **json.loads(model_dir.read_text(_SUMMARY_FILE)) | {"folder": model_dir.uri}
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row's full ``text``. Null or blank text is scored as just the end token.

        Returns:
            The input rows with these columns added or replaced: ``n_tokens``, ``n_known`` (tokens
            seen in training), ``base_score`` (log10 probability under an add-one unigram model),
            ``score`` (log10 probability under this model) and ``perplexity``.
        """
        ship_library(docs.sparkSession)

        @F.arrow_udf(_SCORE_SCHEMA)
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lookups = [
                _get_ngram_table(self.folder, n, self.bits).reader(
                    partial(self._weights, n)
                )
                for n in range(1, len(self.discounts) + 1)
            ]
            for texts in batches:
                slices = iter_slices(texts, SLICE_BYTES)
                yield pa.concat_arrays(
                    [self._score(lookups, texts[row_slice]) for row_slice in slices]
                )

        scores = score_texts("text")
        columns = {
            name: scores[name]
            for name in ("n_tokens", "n_known", "base_score", "score")
        }
        perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        return docs.withColumns(columns).withColumn("perplexity", perplexity)

    def _score(self, lookups: list[Callable], texts: Texts) -> pa.StructArray:
        tokens, positions, offsets = _hash_tokens(texts)
        keys = _unigram_keys(tokens)
        count, discounted, total, backoff_mass = lookups[0](keys).T.copy()
        base_log_probs = np.log10((count + 1) / (self.tokens + self.vocabulary + 1))
        seen = count > 0
        n_known = segment_sums(seen & (positions > 0), offsets)
        # All out-of-vocabulary words share one extra vocabulary entry.
        probs = np.full(len(keys), 1 / (self.vocabulary + 1))
        if self.total:
            probs = (discounted + self.reserve * probs) / self.total

        for n, lookup in enumerate(lookups[1:], 2):
            keys = pair_hashes(np.roll(keys, 1), keys)
            idx = np.flatnonzero(np.roll(seen, 1) & (positions >= n - 1))
            weights = lookup(keys[idx])
            interpolated = (weights[:, 1] + backoff_mass[idx - 1] * probs[idx]) / total[
                idx - 1
            ]
            probs[idx] = np.minimum(interpolated, 1)
            seen = np.zeros(len(keys), bool)
            seen[idx], total[idx], backoff_mass[idx] = (
                weights[:, 0] > 0,
                weights[:, 2],
                weights[:, 3],
            )

        scores = [
            segment_sums(logp * (positions > 0), offsets)
            for logp in (base_log_probs, np.log10(probs))
        ]
        return pa.StructArray.from_arrays(
            [np.diff(offsets) - 1, n_known, *scores],
            ["n_tokens", "n_known", "base_score", "score"],
        )

    def _weights(self, n: int, count, adjusted, total, n1, n2, n3_plus) -> np.ndarray:
        """Return each n-gram's raw count, discounted count, context total and backoff mass."""
        discounted = adjusted - np.array([0, *self.discounts[n - 1]]).take(
            adjusted, mode="clip"
        )
        next_discounts = (
            self.discounts[n] if n < len(self.discounts) else FALLBACK_DISCOUNTS
        )
        backoff_mass = (
            next_discounts[0] * n1
            + next_discounts[1] * n2
            + next_discounts[2] * n3_plus
        )
        return np.stack([count, discounted, total, backoff_mass], axis=1)


def train(
    docs: DataFrame, order: int = 3, folder: str | None = None, sweeps: int = 3
) -> KneserNeyModel:
    """Count all n-grams in the ``text`` column and save them as a model.

    Each text is tokenized into words, with ASCII letters lowercased, followed by an end token. Null
    text is treated as empty, and rows are not deduplicated. A model trained on empty input assigns
    probability 1 to every token.

    Args:
        order: Maximum n-gram length.
        folder: A new folder accessible to all executors. By default, the model is stored in the
            checkpoint folder until the application ends.
        sweeps: Number of sequential shuffle passes per order. More passes use less disk but read
            the input more often; the resulting model is the same.
    """
    if order < 1 or sweeps < 1:
        raise ValueError("the order and the number of sweeps must be positive")
    spark = docs.sparkSession
    texts = docs.select("text")
    model_dir = Folder(spark, folder or Scratch(spark).new_path())
    if model_dir.has(_SUMMARY_FILE):
        raise FileExistsError(f"{model_dir.uri} already holds a model")
    ship_library(spark)
    bits = choose_partition_bits(texts, FILE_TEXT_BYTES)
    parallelism = spark.sparkContext.defaultParallelism
    n_buckets = min(max((1 << bits) // _FILES_PER_BUCKET, parallelism), _MAX_BUCKETS)

    with Scratch(spark) as scratch:
        slices_df = scratch.store_bucketed(
            _assign_slice_ids(texts), ADDRESS_COLUMN, n_buckets, shuffle=False
        )
        repeats_df = spark.createDataFrame([], _REPEAT_CODEC.schema).limit(0)
        for n in range(order, 0, -1):
            splits = np.array_split(
                np.arange(1 << bits), min(sweeps if n > 1 else 1, 1 << bits)
            )
            partition_ranges = [range(split[0], split[-1] + 1) for split in splits]
            sweep_dfs = [
                _count_order(slices_df, repeats_df, n, model_dir.uri, bits, ids)
                for ids in partition_ranges
            ]
            with Scratch(spark) as sweep_scratch:
                repeats_df = reduce(
                    DataFrame.union, map(sweep_scratch.store, sweep_dfs)
                )
                if n > 1:
                    # Every sweep of the next order reads all repeats, so bucket them to shuffle only once.
                    repeats_df = scratch.store_bucketed(
                        repeats_df, ADDRESS_COLUMN, n_buckets
                    )

    model = _summarize_model(spark, model_dir.uri, order, bits)
    model_dir.create_text(_SUMMARY_FILE, json.dumps(asdict(model)))
    return model


def estimate_discounts(count_freqs: list[int]) -> list[float]:
    """Estimate an order's discounts from the number of n-grams with adjusted counts of 1 to 4."""
    if not all(count_freqs):
        return FALLBACK_DISCOUNTS
    ratio = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    discounts = [
        k - (k + 1) * ratio * count_freqs[k] / count_freqs[k - 1] for k in (1, 2, 3)
    ]
    return [
        estimate if estimate > 0 else fallback
        for estimate, fallback in zip(discounts, FALLBACK_DISCOUNTS)
    ]


def _get_ngram_table(folder: str, n: int, bits: int) -> PartitionedHashTable:
    return PartitionedHashTable(
        folder, f"order-{n}", bits, np.uint32 if n == 1 else np.uint8
    )


def _hash_tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token hashes (including begin/end tokens), positions within each text and text offsets."""
    words = Words(texts, lower=True)
    offsets = lengths_to_offsets(words.counts + 2)
    is_word = np.ones(offsets[-1], bool)
    is_word[offsets[:-1]] = is_word[offsets[1:] - 1] = False
    tokens = np.full(offsets[-1], _END, np.uint64)
    tokens[offsets[:-1]] = _BEGIN
    tokens[is_word] = words.hashes()
    return tokens, concat_ranges(0, words.counts + 2), offsets


def _unigram_keys(tokens: np.ndarray) -> np.ndarray:
    return pair_hashes(np.zeros_like(tokens), tokens)


def _assign_slice_ids(texts: DataFrame) -> DataFrame:
    """Split each partition into slices and add a unique slice ID as the address column."""

    def add_slice_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_ids = itertools.count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row_slice in iter_slices(batch["text"], SLICE_BYTES):
                rows = batch[row_slice]
                yield rows.append_column(
                    ADDRESS_COLUMN, pa.repeat(next(slice_ids), len(rows))
                )

    return texts.mapInArrow(
        add_slice_ids, f"{texts.schema.toDDL()}, {ADDRESS_COLUMN} long"
    )


def _count_order(
    slices_df: DataFrame,
    repeats_df: DataFrame,
    n: int,
    folder: str,
    bits: int,
    partitions: range,
) -> DataFrame:
    """Write the order-``n`` files for a range of partitions and return their repeated n-grams.

    ``repeats_df`` holds the repeated n-grams from all partitions of order ``n + 1``.
    """

    def count_slice(key: tuple, texts: pa.Table, packed_repeats: pa.Table) -> pa.Table:
        packed = _count_ngrams(texts["text"], packed_repeats, n, bits, partitions)
        return packed.append_column("sender", pa.repeat(key[0], len(packed)))

    def write_partition(key: tuple, packed: pa.Table) -> pa.Table:
        return _write_ngram_partition(
            _get_ngram_table(folder, n, bits), key[0].as_py(), packed, n
        )

    cogrouped = slices_df.groupBy(ADDRESS_COLUMN).cogroup(
        repeats_df.groupBy(ADDRESS_COLUMN)
    )
    ngrams_df = cogrouped.applyInArrow(
        count_slice, f"{_CORRECTED_NGRAM_CODEC.schema}, sender long"
    )
    # Add a placeholder row per partition so that its file is written even if it has no n-grams.
    empty_columns = {"key": F.lit(b""), "count": F.lit(b""), "sender": F.lit(0)}
    placeholders_df = (
        slices_df.sparkSession.range(partitions.start, partitions.stop)
        .toDF(ADDRESS_COLUMN)
        .withColumns(empty_columns)
    )
    ngrams_df = ngrams_df.unionByName(placeholders_df, allowMissingColumns=True)
    return ngrams_df.groupBy(ADDRESS_COLUMN).applyInArrow(
        write_partition, _REPEAT_CODEC.schema
    )


def _count_ngrams(
    texts: Texts, repeats: pa.Table, n: int, bits: int, partitions: range
) -> pa.Table:
    """Count a slice's n-grams, attaching corrections to those within higher-order ``repeats``."""
    tokens, positions, _ = _hash_tokens(texts)
    keys = _unigram_keys(tokens)
    for _ in range(n - 1):
        keys = pair_hashes(np.roll(keys, 1), keys)
    partition_ids = hash_to_partition(keys, bits)
    selected = (
        (partition_ids >= partitions.start)
        & (partition_ids < partitions.stop)
        & (positions >= n - 1)
    )
    ngrams, counts = np.unique(keys[selected], return_counts=True)
    fields = {
        ADDRESS_COLUMN: hash_to_partition(ngrams, bits),
        "key": ngrams,
        "count": counts,
    }

    key_idx, corrections = _compute_continuation_corrections(
        keys, positions >= n, repeats
    )
    in_range = selected[key_idx]
    ngram_idx = np.searchsorted(ngrams, keys[key_idx[in_range]])
    corrected = _CORRECTED_NGRAM_CODEC.pack(
        **{name: values[ngram_idx] for name, values in fields.items()},
        **{name: values[in_range] for name, values in corrections.items()},
    )
    uncorrected = _NGRAM_CODEC.pack(
        **{name: np.delete(values, ngram_idx) for name, values in fields.items()}
    )
    return pa.concat_tables([corrected, uncorrected], promote_options="default")


def _compute_continuation_corrections(
    keys: np.ndarray, has_predecessor: np.ndarray, packed_repeats: pa.Table
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Compute continuation count corrections for the prefixes and suffixes of repeated n-grams.

    ``keys`` holds the lower-order n-grams in text order; a higher-order n-gram ends wherever
    ``has_predecessor`` is true. Returns one index into ``keys`` per distinct prefix or suffix,
    along with its corrections.
    """
    repeats = _REPEAT_CODEC.unpack(packed_repeats)
    ends = np.zeros(len(repeats.key), np.int64)
    if len(ends):
        higher_order_keys = pair_hashes(np.roll(keys, 1), keys)
        repeat_idx = (
            pc.index_in(higher_order_keys, pa.array(repeats.key))
            .fill_null(-1)
            .to_numpy()
        )
        matches = np.flatnonzero(has_predecessor & (repeat_idx >= 0))
        ends[repeat_idx[matches]] = matches
    key_idx = np.concatenate([ends - 1, ends])
    count = repeats.count
    adjusted = repeats.adjusted
    zeros = np.zeros_like(count)
    groups = GroupIndex(keys[key_idx])
    prefix_suffix_deltas = {
        "left_repeats": (zeros, count - 1),
        "right_repeats": (count - 1, zeros),
        "lost": (count - adjusted, zeros),
        "twice": (adjusted == 2, zeros),
        "often": (adjusted > 2, zeros),
    }
    corrections = {
        name: groups.reduce(np.concatenate(pair))
        for name, pair in prefix_suffix_deltas.items()
    }
    return key_idx[groups.any_place()], corrections


def _write_ngram_partition(
    table: PartitionedHashTable, partition_id: int, packed: pa.Table, n: int
) -> pa.Table:
    ngrams = _NGRAM_CODEC.unpack(packed)
    corrections = _CORRECTED_NGRAM_CODEC.unpack(packed.drop_null())
    groups = GroupIndex(ngrams.key)
    correction_groups = GroupIndex(corrections.key)
    count = groups.reduce(ngrams.count).astype(np.int64)
    corrected_idx = np.searchsorted(groups.keys, correction_groups.keys)

    def sum_by_ngram(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(count), np.int64)
        sums[corrected_idx] = correction_groups.reduce(values)
        return sums

    adjusted = count - sum_by_ngram(corrections.left_repeats)
    total = count - sum_by_ngram(corrections.lost)
    n2 = sum_by_ngram(corrections.twice)
    n3_plus = sum_by_ngram(corrections.often)
    n1 = count - sum_by_ngram(corrections.right_repeats) - n2 - n3_plus
    if n == 1:
        # The begin token is used as a context but is never predicted.
        adjusted[groups.keys == _unigram_keys(np.array([_BEGIN], np.uint64))] = 0
    table.write(partition_id, groups.keys, [count, adjusted, total, n1, n2, n3_plus])

    repeated = np.flatnonzero((count > 1) & (n > 1))
    record_idx = groups.any_place()[repeated]
    slice_ids = np.repeat(packed["sender"].to_numpy(), _NGRAM_CODEC.sizes(packed))
    return _REPEAT_CODEC.pack(
        slice_ids[record_idx],
        key=ngrams.key[record_idx],
        count=count[repeated],
        adjusted=adjusted[repeated],
    )


def _summarize_model(
    spark: SparkSession, folder: str, order: int, bits: int
) -> KneserNeyModel:
    """Compute per-order discounts and unigram totals from the n-gram files."""

    def read_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id in (
            partition_id
            for batch in batches
            for partition_id in batch["id"].to_pylist()
        ):
            for n in range(1, order + 1):
                (count, adjusted, *_), frequencies = _get_ngram_table(
                    folder, n, bits
                ).rows(partition_id)
                columns = [np.full(len(frequencies), n), count, adjusted, frequencies]
                yield pa.record_batch(columns, ["n", "raw", "adjusted", "grams"])

    counts_df = spark.range(1 << bits).mapInArrow(
        read_counts, "n long, raw long, adjusted long, grams long"
    )
    histogram = (
        counts_df.where("adjusted > 0")
        .groupBy("n", F.least("adjusted", F.lit(5)).alias("band"))
        .agg(
            F.sum("grams").alias("grams"),
            F.expr("sum(grams * raw)").alias("tokens"),
            F.expr("sum(grams * adjusted)").alias("total"),
        )
        .collect()
    )
    count_freqs = {(row.n, row.band): row.grams for row in histogram}
    discounts = [
        estimate_discounts([count_freqs.get((n, k), 0) for k in (1, 2, 3, 4)])
        for n in range(1, order + 1)
    ]
    unigram_rows = [row for row in histogram if row.n == 1]
    return KneserNeyModel(
        folder,
        bits,
        discounts,
        tokens=sum(row.tokens for row in unigram_rows),
        vocabulary=sum(row.grams for row in unigram_rows),
        total=sum(row.total for row in unigram_rows),
        reserve=sum(
            row.grams * discounts[0][min(row.band, 3) - 1]
            for row in sorted(unigram_rows)
        ),
    )
