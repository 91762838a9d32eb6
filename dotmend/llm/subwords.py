"""A fastText-style classifier on averaged embeddings of hashed words and character n-grams.

A document's vector is the mean of its feature embeddings, and a linear softmax layer maps it to
label probabilities (Joulin et al., 2017). Executors convert a bounded sample of labelled documents
into bags of features, and the model is trained on those with stochastic gradient descent in numpy.
As the model is linear, scoring needs only per-feature logits, and processes each distinct word
once per batch.
"""

import io
import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from itertools import groupby, islice, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dotmend.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    mix64,
    find_runs,
    segment_sums,
)
from dotmend.llm.runtime import Scratch, ship_library
from dotmend.llm.words import SPACE, Texts, Words, iter_slices
from dotmend.sources.paths import Folder

# Together with the number of buckets, this bounds the table that is broadcast for scoring.
MAX_LABELS = 256

SLICE_BYTES = 2 << 20

# Every text has one end-of-text feature (bucket 1), so the model can tell short texts from long.
_NO_FEATURE, _END_FEATURE = 0, 1

_FEATURE_BAG_TYPE = pa.struct(
    {"features": pa.binary(), "shares": pa.binary(), "n_words": pa.int64()}
)


@dataclass(frozen=True)
class FeatureConfig:
    """Feature extraction settings. Word unigrams are always included.

    Attributes:
        longest: Maximum character n-gram length. Words get a boundary marker on either side.
        word_pairs: Whether to include word bigrams. All bigrams of two identical words map to the
            same feature.
        lower: Whether to lowercase ASCII letters first.
        bits: Features are hashed into ``2 ** bits`` buckets.
    """

    longest: int = 4
    word_pairs: bool = False
    lower: bool = False
    bits: int = 18


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training a classifier.

    Attributes:
        max_examples: Maximum number of training documents, split equally among the labels.
            They are sampled by text hash, so duplicates count once, and are not truncated.
        max_features: Maximum total number of features across all bags, at 8 bytes each. Fewer
            documents are sampled if they would exceed this limit.
        steps: Number of gradient steps, each on one document.
        excerpt: Number of features subsampled from the document in three out of four steps.
            A few features suffice to classify long texts, which would leave the rest untrained.
        dimensions: Embedding size.
        rate: Initial learning rate, which decays linearly to zero.
    """

    max_examples: int = 4_000
    max_features: int = 12_000_000
    steps: int = 12_000
    excerpt: int = 100
    dimensions: int = 8
    rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class Example:
    """A labelled document, represented by its distinct features and their relative frequencies."""

    label: int
    features: np.ndarray
    shares: np.ndarray
    n_words: int

    def excerpt(self, size: int, rng: np.random.Generator) -> "Example":
        """Return an example of ``size`` features, sampled by frequency with replacement."""
        sampled = np.searchsorted(
            np.cumsum(self.shares)[:-1], np.sort(rng.random(size))
        )
        starts, counts = find_runs(run_start_mask(sampled))
        freqs = (counts / size).astype(np.float32)
        return replace(self, features=self.features[sampled[starts]], shares=freqs)


@dataclass(frozen=True)
class TrainingSample:
    """The sorted labels, their document counts before sampling, and examples in random order."""

    labels: list
    counts: np.ndarray
    examples: list[Example]


@dataclass(frozen=True)
class Classifier:
    """An embedding per feature bucket, and a linear layer from the mean embedding to the logits."""

    features: FeatureConfig
    embeddings: np.ndarray
    output: np.ndarray

    def save(self, folder: Folder, name: str, **metadata: object) -> None:
        """Write the weights and JSON-serializable metadata to a new file."""
        buffer = io.BytesIO()
        metadata_json = json.dumps([asdict(self.features), metadata])
        np.savez_compressed(
            buffer, embeddings=self.embeddings, output=self.output, notes=metadata_json
        )
        folder.create_bytes(name, buffer.getvalue())

    @classmethod
    def load(cls, folder: Folder, name: str) -> tuple["Classifier", dict]:
        """Load the classifier and metadata written by ``save``."""
        with np.load(io.BytesIO(folder.read_bytes(name))) as npz:
            features, metadata = json.loads(npz["notes"].item())
            return (
                cls(FeatureConfig(**features), npz["embeddings"], npz["output"]),
                metadata,
            )

    def logits_of(self, example: Example) -> np.ndarray:
        """Compute the logits for one example."""
        return example.shares @ self.embeddings[example.features] @ self.output

    def probabilities(
        self, spark: SparkSession, text: Column, adjust_logits: Callable
    ) -> Column:
        """Predict the probability of each label from the full text, treating null as empty.

        Args:
            adjust_logits: Maps a matrix of logits and a column of word counts to the final logits.
        """
        ship_library(spark)
        features = self.features
        logit_table = spark.sparkContext.broadcast(
            (self.embeddings @ self.output).T.copy()
        )

        @F.arrow_udf("array<double>")
        def classify(texts: pa.Array) -> pa.Array:
            batches = (
                _HashedFeatures(texts[rows], features)
                for rows in iter_slices(texts, SLICE_BYTES)
            )
            probs = softmax(
                np.vstack(
                    [
                        adjust_logits(*batch.logits(logit_table.value))
                        for batch in batches
                    ]
                )
            )
            offsets = np.arange(len(texts) + 1, dtype=np.int32) * probs.shape[1]
            return pa.ListArray.from_arrays(offsets, probs.ravel())

        return classify(text)


def draw_sample(
    labelled: DataFrame, features: FeatureConfig, config: TrainingConfig
) -> TrainingSample:
    """Draw a stratified sample, taking the lowest ``text`` hashes for each non-null ``label``."""
    spark = labelled.sparkSession
    ship_library(spark)
    sample_key = (
        F.xxhash64(F.lit(config.seed), "label", "text") / 2.0**64 + 0.5
    ).alias("draw")
    docs = labelled.where(F.col("label").isNotNull()).select(
        "label", "text", sample_key
    )
    label_stats = docs.groupBy("label").agg(
        F.count("*"), F.approx_count_distinct("draw")
    )
    label_stats = label_stats.orderBy("label").take(MAX_LABELS + 1)
    if len(label_stats) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} labels")
    if not label_stats:
        return TrainingSample([], np.zeros(0), [])
    labels, counts, n_texts = map(list, zip(*label_stats))

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [
                _HashedFeatures(batch["text"][i : i + 1], features).bag()
                for i in range(len(batch))
            ]
            yield batch.drop_columns("text").append_column(
                "bag", pa.array(bags, _FEATURE_BAG_TYPE)
            )

    def is_within_threshold(thresholds: list[float]) -> Column:
        return F.col("draw") <= F.lit(thresholds)[F.col("label")]

    # Per-label thresholds let each task filter candidates locally, without grouping rows by label.
    per_label = max(1, config.max_examples // len(labels))
    indexed = docs.withColumn(
        "label", F.array_position(F.lit(labels), F.col("label")) - 1
    )
    candidates = indexed.where(
        is_within_threshold([(1.25 * per_label + 20) / n for n in n_texts])
    ).distinct()
    schema = "label long, draw double, bag struct<features:binary, shares:binary, n_words:long>"
    with Scratch(spark) as scratch:
        repartitioned = candidates.repartition(
            spark.sparkContext.defaultParallelism, "draw"
        )
        bags = scratch.store(repartitioned.mapInArrow(extract_features, schema))
        sizes = bags.select(
            "label", "draw", F.octet_length("bag.features") / 4
        ).collect()
        selected = _select_round_robin(sizes, per_label, config.max_features)
        cutoffs = dict(sorted(selected))
        selected_bags = bags.where(
            is_within_threshold(
                [cutoffs.get(label, -1.0) for label in range(len(labels))]
            )
        )
        examples = {
            (label, sample_key): Example(
                label,
                np.frombuffer(buckets, np.int32),
                np.frombuffer(freqs, np.float32),
                n_words,
            )
            for label, sample_key, (
                buckets,
                freqs,
                n_words,
            ) in selected_bags.toLocalIterator()
        }
    return TrainingSample(labels, np.array(counts), [examples[key] for key in selected])


def _select_round_robin(
    sizes: list[tuple], per_label: int, max_features: int
) -> list[tuple[int, float]]:
    """Select the lowest sample keys round-robin by label, so a truncated sample stays balanced."""
    by_label = [
        list(group) for _, group in groupby(sorted(sizes), key=lambda row: row[0])
    ]
    selected = []
    for round_rows in islice(zip_longest(*by_label), per_label):
        candidates = list(filter(None, round_rows))
        max_features -= sum(size for _, _, size in candidates)
        if selected and max_features < 0:
            break
        selected += [(label, sample_key) for label, sample_key, _ in candidates]
    return selected


def fit(
    examples: list[Example],
    n_labels: int,
    features: FeatureConfig,
    config: TrainingConfig,
) -> Classifier:
    """Train a classifier by minimizing cross-entropy with stochastic gradient descent.

    Embeddings are initialized to zero, so unseen features contribute nothing to any label.
    """
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << features.bits, config.dimensions), np.float32)
    output = rng.normal(0, config.dimensions**-0.5, (config.dimensions, n_labels))
    output = output.astype(np.float32)
    # Writing each row as a single item is several times faster than writing it element by element.
    row_dtype = np.dtype((np.void, embeddings.strides[0]))
    for step in range(config.steps if examples else 0):
        if step % len(examples) == 0:
            order = rng.permutation(len(examples))
        example = examples[order[step % len(examples)]]
        if step % 4:
            example = example.excerpt(config.excerpt, rng)
        vectors = embeddings.take(example.features, axis=0)
        mean = example.shares @ vectors
        error = softmax(mean @ output)
        error[example.label] -= 1
        error *= config.rate * (1 - step / config.steps)
        # Scale the update so the mean embedding moves equally far for short and long documents.
        update_scale = example.shares / (example.shares @ example.shares)
        vectors -= np.dot(update_scale[:, None], (output @ error)[None, :])
        embeddings.view(row_dtype).put(example.features, vectors.view(row_dtype))
        output -= np.outer(mean, error) / (1 + mean @ mean)
    return Classifier(features, embeddings, output)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class _HashedFeatures:
    """Hashed features for a batch of texts, with n-grams extracted once per distinct word."""

    def __init__(self, texts: Texts, features: FeatureConfig):
        self._bits = features.bits
        self._words = words = Words(texts, features.lower)
        hashes = words.hashes()
        encoded = pa.array(hashes).dictionary_encode()
        self._spelling = encoded.indices.to_numpy()
        distinct = np.empty(len(encoded.dictionary), np.int64)
        distinct[self._spelling] = np.arange(len(hashes))

        # The space between two words serves as the boundary marker for both.
        padded = (
            words.spaced(distinct).decode(errors="replace") + " " * features.longest
        )
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        size = len(code_points) - features.longest - 1
        self._marks = np.flatnonzero(code_points[: size + 1] == SPACE)
        self._grams = np.empty((features.longest, size), np.int32)
        ngram_hashes = np.zeros(size, np.uint64)
        within_word = np.ones(size, bool)
        for n in range(features.longest):
            ngram_hashes = (
                ngram_hashes ^ (ngram_hashes >> 29) ^ code_points[n : n + size]
            ) * GOLDEN_RATIO_64
            if n > 1:
                within_word &= code_points[n - 1 : n - 1 + size] != SPACE
            self._grams[n] = np.where(
                within_word, self._bucket(ngram_hashes), _NO_FEATURE
            )
        # A lone boundary marker is not a feature, so its slot holds the whole-word feature.
        self._grams[0, self._marks[:-1]] = self._bucket(mix64(hashes[distinct]))

        self._pairs = np.full(len(hashes), _NO_FEATURE, np.int32)
        if features.word_pairs:
            self._pairs[1:] = self._bucket(mix64(np.diff(hashes) + GOLDEN_RATIO_64))
            self._pairs[words.bounds[:-1][words.counts > 0]] = _NO_FEATURE

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return np.maximum(
            (hashes >> (64 - self._bits)).astype(np.int32), _END_FEATURE + 1
        )

    def _sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-bucket ``values`` over all features of each text."""
        per_word = segment_sums(values.take(self._grams).sum(axis=0), self._marks)
        per_occurrence = per_word.take(self._spelling) + values.take(self._pairs)
        return segment_sums(per_occurrence, self._words.bounds) + values[_END_FEATURE]

    def logits(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean logits and word count, given a (labels, buckets) logit table."""
        sizes = self._sums(
            (np.arange(1 << self._bits) != _NO_FEATURE).astype(np.float32)
        )
        return (
            np.array([self._sums(row) / sizes for row in table]).T,
            self._words.counts[:, None],
        )

    def bag(self) -> tuple[bytes, bytes, int]:
        """Return the distinct buckets, relative frequencies and word count of all texts combined."""
        word_counts = np.bincount(self._spelling).repeat(np.diff(self._marks))
        buckets = np.concatenate([self._grams.ravel(), self._pairs, [_END_FEATURE]])
        counts = np.concatenate(
            [np.tile(word_counts, len(self._grams)), np.ones(len(self._pairs) + 1)]
        )
        order = np.argsort(buckets)[np.count_nonzero(buckets == _NO_FEATURE) :]
        starts, _ = find_runs(run_start_mask(buckets[order]))
        counts = np.add.reduceat(counts[order], starts)
        freqs = (counts / counts.sum()).astype(np.float32)
        return (
            buckets[order[starts]].astype(np.int32).tobytes(),
            freqs.tobytes(),
            len(self._pairs),
        )
